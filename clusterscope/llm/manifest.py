"""A Merkle tree over the rows of a dataset, with a proof for every row.

Every group of rows (a language, say) has a tree of its own, whose leaves are
in the order of their ids; the roots of the groups, in the order of their
names, have a tree above them.  A leaf's place is its rank among the ids of
its group.  Ranks come from bitmaps of the ids, merged by OR over all tasks,
with counts of the bits before each word, so the rows are never sorted.  Then
4,096 neighbours at a time meet in an array of slots, which one task reduces
by twelve levels; a tree over billions of rows takes three such steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.llm.text import materialize

WORD_BITS = 6  # a bitmap word covers 64 ids
TIER_BITS = 15  # an entry of a directory covers this many bits of the one below
TIERS = 4
SLOT_BITS = 12
NO_ID = -(1 << 63)
PATHS = "group string, index long, name string, hash string, path array<string>, subroot string, root string"
PROOFS = "name string, leaf string, subroot string, root string, proof string, folded_root string"


def row_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` if null."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def with_ranks(leaves: DataFrame, ids: DataFrame) -> DataFrame:
    """Add to each leaf its ``index`` among the ids of its group, and ``n``, their number.

    Both tables have group and id; ``ids`` may hold an id many times.
    """
    word, bit = F.shiftright("id", WORD_BITS), F.col("id").bitwiseAND((1 << WORD_BITS) - 1).cast("int")
    bitmaps = (ids.groupBy("group", word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
               .withColumn("n", F.bit_count("bits").cast("long")))
    tiers = [materialize(bitmaps, "id-bitmaps")]
    for _ in range(TIERS - 1):
        tiers.append(tiers[-1].groupBy("group", F.shiftright("word", TIER_BITS).alias("word")).agg(F.sum("n").alias("n")))
    # From the widest tier down: what lies before an entry is what lies before
    # the entry above it and before it within that entry.  No window is longer
    # than 2^15 rows, however the ids are spread.
    def before(*entry: str | Column) -> Column:
        earlier = Window.partitionBy("group", *entry).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    above = F.shiftright("word", TIER_BITS)
    directory = tiers[-1].withColumn("before", before())
    for tier in reversed(tiers[:-1]):
        upper = directory.select(F.col("group").alias("g"), F.col("word").alias("w"), F.col("before").alias("b"))
        directory = (tier.withColumn("before", before(above)).join(upper, (F.col("group") == F.col("g")) & (above == F.col("w")))
                     .withColumn("before", F.col("before") + F.col("b")).drop("g", "w", "b"))
    sizes = tiers[-1].groupBy(F.col("group").alias("g")).agg(F.sum("n").alias("n"))
    places = directory.select(F.col("group").alias("in_group"), F.col("word"), "bits", "before")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    return (leaves.join(places, (F.col("group") == F.col("in_group")) & (word == F.col("word")))
            .withColumn("index", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower)))
            .join(sizes, F.col("group") == F.col("g")).select(*leaves.columns, "index", "n"))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reduced(slots: list[str], n: int) -> list[list[str]]:
    """The levels above a run of neighbours in a tree of ``n`` nodes, up to the one node that stands for them."""
    levels = [slots]
    for _ in range(min(SLOT_BITS, (n - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[str]:
    """The other node of each pair on the way up, after ``<`` if it is the left one; empty if there is none."""
    path = []
    for level in levels[:-1]:
        other = slot ^ 1
        path.append(("<" if slot & 1 else ">") + level[other] if other < len(level) else "")
        slot >>= 1
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for step in path:
        node = digest(step[1:] + node if step[:1] == "<" else node + step[1:])
    return node


def slot_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple], dict]]:
    """For each run of neighbours its key, its rows by slot, and the row that tells what is above it, if any."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    names = ("group", "run", "slot", "n", "name", "hash", "claimed", "path", "subroot", "root")
    for key, run in groupby(rows, itemgetter(0, 1)):
        run = list(run)
        slots = [None] * sum(row[2] >= 0 for row in run)
        above = {}
        for row in run:
            if row[2] < 0:
                above = dict(zip(names, row))
            else:
                slots[row[2]] = row
        yield key, slots, above


def runs(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Nodes (and what is above them) with all rows of a run of neighbours next to each other."""
    def column(df: DataFrame, name: str, kind: str = "string") -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

    run, slot = F.shiftright("index", SLOT_BITS).alias("run"), F.col("index").bitwiseAND((1 << SLOT_BITS) - 1).alias("slot")
    rows = nodes.select("group", run, slot, "n", column(nodes, "name"), "hash", column(nodes, "claimed"),
                        *(F.lit(None).cast(k).alias(c) for c, k in (("path", "array<string>"), ("subroot", "string"), ("root", "string"))))
    if above is not None:
        rows = rows.unionByName(above.select("group", F.col("index").alias("run"), F.lit(-1).cast("long").alias("slot"),
                                             "path", "subroot", "root"), allowMissingColumns=True)
    return rows.repartition("group", "run").sortWithinPartitions("group", "run")


def climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes and all steps above them, the last of which has one node per group.

    ``largest`` is the size of the largest group.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group, run), slots, _ in slot_arrays(batches):
            n = slots[0][3]
            top = reduced([row[5] for row in slots], n)[-1][0]
            yield pa.RecordBatch.from_pylist([{"group": group, "index": run, "n": (n - 1 >> SLOT_BITS) + 1, "hash": top}])

    steps = [nodes]
    while True:
        steps.append(materialize(runs(steps[-1]).mapInArrow(reduce, "group string, index long, n long, hash string"), "tree-level"))
        largest = (largest - 1 >> SLOT_BITS) + 1
        if largest <= 1:
            return steps


def paths_below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of every node from its own level to the root, given those of the runs' nodes above."""
    schema = pa.schema([(c, pa.string()) for c in ("group", "name", "hash", "subroot", "root")]
                       + [("index", pa.int64()), ("path", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group, run), slots, top in slot_arrays(batches):
            levels = reduced([row[5] for row in slots], slots[0][3])
            yield pa.RecordBatch.from_pylist(
                [{"group": group, "index": (run << SLOT_BITS) + i, "name": row[4], "hash": row[5], "path": siblings(levels, i) + top["path"],
                  "subroot": top["subroot"], "root": top["root"]} for i, row in enumerate(slots)],
                schema).select([f.split()[0] for f in PATHS.split(", ")])

    return runs(nodes, above).mapInArrow(find, PATHS)


def proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """For every leaf the checksum of its siblings, and the root that its claimed hash leads to."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.string()) for f in PROOFS.split(", ")])
        for _, slots, top in slot_arrays(batches):
            levels = reduced([row[5] for row in slots], slots[0][3])
            found = []
            for i, row in enumerate(slots):
                path = siblings(levels, i) + top["path"]
                found.append({"name": row[4], "leaf": row[5], "subroot": top["subroot"], "root": top["root"],
                              "proof": digest("".join(s[1:] for s in path)), "folded_root": fold(row[6] or row[5], path)})
            yield pa.RecordBatch.from_pylist(found, schema)

    return runs(leaves, above).mapInArrow(prove, PROOFS)


def build_manifest(rows: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every row of a dataset, from columns group, id, hash and claimed.

    ``hash`` is what the tree is built from; ``claimed`` is a hash to check
    against it (null: the same one).  The result has doc_id, leaf, subroot (of
    the group), root, proof_sha256 (of the siblings on the way to the root),
    folded_root (where the claimed hash and the siblings lead) and verified.

    A null group is a group of its own and comes first.  Rows of a group that
    share an id, or have none, become one leaf made of their number and the
    sums of their hashes, so neither their order nor their number matters for
    memory.  An empty table gives no rows.
    """
    # '-' sorts before '=', so the group without a name comes first.
    rows = rows.select(F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-")).alias("group"),
                       F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("id"), "hash", F.coalesce("claimed", "hash").alias("claimed"))

    def joined(name: str) -> Column:
        parts = [F.sum(F.conv(F.substring(name, 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)")).cast("string") for i in range(4)]
        return F.when(F.count("*") == 1, F.max(name)).otherwise(F.sha2(F.concat_ws(":", F.count("*").cast("string"), *parts), 256)).alias(name)

    leaves = rows.groupBy("group", "id").agg(joined("hash"), joined("claimed"))
    leaves = materialize(with_ranks(leaves, rows.select("group", "id")).select(
        "group", "index", "n", F.when(F.col("id") != NO_ID, F.col("id")).cast("string").alias("name"), "hash",
        F.when(F.col("claimed") != F.col("hash"), F.col("claimed")).alias("claimed")), "tree-leaves")
    steps = climb(leaves, leaves.agg(F.max("n")).first()[0] or 0)
    # One row per group from here on.
    order = Window.orderBy("group")
    tops = materialize(steps[-1].select(F.lit("").alias("group"), (F.row_number().over(order) - 1).cast("long").alias("index"),
                                        F.count("*").over(Window.partitionBy()).alias("n"), F.col("group").alias("name"), "hash"), "group-roots")
    upper = climb(tops, tops.count())
    above = upper[-1].select("group", "index", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"),
                             F.col("hash").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = paths_below(nodes, above)
    above = above.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("index"), "path", F.col("hash").alias("subroot"), "root")
    for nodes in reversed(steps[1:-1]):
        above = paths_below(nodes, above)
    return proofs(leaves, above).select(F.col("name").cast("long").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
