"""Near-duplicate documents by BagMinHash signatures over bags of word shingles.

A document is the bag of its five-word shingles.  Each shingle owns a Poisson
process over its weight (how often it occurs), cut into intervals that double
in length; the earliest points that fall to each signature component agree
between two bags with the probability of their weighted Jaccard similarity.
Signatures are banded, and the true overlap of the bags decides.  Within a
band's bucket every document is compared with the first one.  Of the others,
those with too many shingles of their own cannot be near anything and leave;
the rest are compared in rounds, until each pair is compared, ruled out by
what its bags can share at most, or already in one class.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.components import connected_components
from clusterscope.llm.text import materialize, mix, slices, utf8_buffers, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
TOP_RANK = 16
ROUND_PAIRS = 8  # pairs per bucket entry that one round may compare, if it can choose
BOUND_PASSES = 3  # fewer rows share fewer shingles, so each pass rules out more


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle."""
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return words
    rolled = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(rolled)]
    return mix(rolled)


def uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix(seeds) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def bag_signature(keys: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Signature of a bag (distinct keys with whole weights of at least 1)."""
    levels = [(keys, np.zeros(len(keys)), np.ones(len(keys)), weights)]
    low = 1
    while (more := weights > low).any():  # intervals (1, 2], (2, 4], (4, 8] and so on
        n = int(more.sum())
        levels.append((keys[more] + np.uint64(low), np.full(n, float(low)), np.full(n, float(low)), weights[more]))
        low *= 2
    seeds, lows, rates, limits = (np.concatenate(x) for x in zip(*levels))
    seeds = mix(seeds)
    horizon = size * (math.log(size) + 3) / float(weights.sum())
    while True:
        signature, best = np.zeros(size, np.uint64), np.full(size, np.inf)
        times, active, step = np.zeros(len(seeds)), np.arange(len(seeds)), 0
        points = []
        while len(active):
            width = 1 if not step else 8 + int(horizon * rates[active].max())
            steps = np.arange(step + 1, step + width + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
            ids = mix(seeds[active][:, None] + steps)
            at = times[active][:, None] + np.cumsum(-np.log(uniform(ids + np.uint64(1))), axis=1) / rates[active][:, None]
            place = lows[active][:, None] + np.floor(rates[active][:, None] * uniform(ids + np.uint64(2)))
            hit = (at <= horizon) & (place < limits[active][:, None])
            points.append((at[hit], ids[hit]))
            times[active] = at[:, -1]
            active, step = active[at[:, -1] <= horizon], step + width
        at, ids = (np.concatenate(x) for x in zip(*points))
        order = np.argsort(-at)
        component = (mix(ids[order] + np.uint64(3)) % np.uint64(size)).astype(np.int64)
        signature[component], best[component] = ids[order], at[order]  # the earliest point is written last
        if np.isfinite(best).all():
            return signature
        horizon *= 2


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    rows = signature.reshape(BANDS, BAND_ROWS)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return hashes.view(np.int64)


def text_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Band hashes and bag of every text.

    A bag is a sorted list of 32-bit hashes of (shingle, how many-th time), so
    the overlap of two bags is that of two sets.  A text without words is one
    shingle made of its bytes.
    """
    data, offsets = utf8_buffers(texts)
    for first, last in slices(offsets):
        start = offsets[first]
        words, bounds = word_hashes(data[start:offsets[last]], offsets[first:last + 1] - start)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            shingles = shingle_hashes(words[a:b])
            if not len(shingles):
                raw = data[offsets[first + i]:offsets[first + i + 1]].tobytes()
                shingles = np.array([int.from_bytes(hashlib.md5(raw).digest()[:8], "little")], np.uint64)
            ordered = np.sort(shingles)
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            weights = np.diff(np.append(starts, len(ordered)))
            nth = np.arange(len(ordered)) - np.repeat(starts, weights)
            bag = np.unique((mix(ordered + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield band_hashes(bag_signature(ordered[starts], weights, BANDS * BAND_ROWS)), bag


def can_reach(common: Column, size: Column, other_size: Column, similarity: float) -> Column:
    """Whether bags of these sizes can be similar enough if they share at most ``common`` elements."""
    return common * (1 + similarity) + 1e-6 >= similarity * (size + other_size)


def overlapping(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose bags have at least the given weighted Jaccard similarity."""
    return (pairs.join(bags.select(F.col("row").alias("b"), F.col("bag").alias("bag_b")), "b")
            .join(bags.select(F.col("row").alias("a"), F.col("bag").alias("bag_a")), "a")
            .filter(can_reach(F.size(F.array_intersect("bag_a", "bag_b")), F.size("bag_a"), F.size("bag_b"), similarity))
            .select("a", "b"))


def of_mixed_buckets(entries: DataFrame) -> DataFrame:
    """The entries (band, class, ...) of buckets that hold more than one class."""
    mixed = entries.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    return entries.join(mixed.select("band"), "band", "left_semi")


def without_singular(entries: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """``entries`` (row, band, size, class, ...) without rows that no row of their bucket can be similar to.

    An element that only one of the rows holds is shared with none of them.
    What is left of a bag, ``common``, bounds its overlap with any other.
    """
    entries = entries.withColumn("common", F.col("size"))
    for _ in range(BOUND_PASSES):
        held = bags.join(entries.select("row").distinct(), "row", "left_semi").select("row", F.explode("bag").alias("element"))
        own = (held.groupBy("element").agg(F.count("*").alias("n"), F.min("row").alias("row")).filter("n = 1")
               .groupBy("row").agg(F.count("*").alias("own")))
        smallest = entries.groupBy("band").agg(F.min("size").alias("smallest"))
        bounded = (entries.drop("common").join(own, "row", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
                   .drop("own").join(smallest, "band")
                   .filter(can_reach(F.col("common"), F.col("size"), F.greatest("smallest", "common"), similarity)).drop("smallest"))
        entries = materialize(of_mixed_buckets(materialize(bounded, "buckets")), "buckets")
    return entries


def remaining_links(entries: DataFrame, edges: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """``edges`` with the links that are still missing among the rows of each bucket.

    ``entries`` has row, band, size (of the bag) and no row whose pairs are all
    compared.  A row has rank r or more with a chance of 1 in 4^r.  A round
    compares the rows of the highest ranks with all others of their buckets and
    then leaves them out, so few rows meet a large bucket before its classes
    have merged, and every pair has its turn in one round.
    """
    part = F.xxhash64("row").bitwiseAND((1 << 32) - 1)
    components = connected_components(edges)

    def labelled(rows: DataFrame) -> DataFrame:
        return (rows.drop("class").join(components, rows.row == components.node, "left")
                .withColumn("class", F.coalesce("component", "row")).drop("node", "component"))

    waiting = entries.withColumn("rank", F.floor(F.log(4.0, F.lit(float(1 << 32)) / (part + 1))).cast("int"))
    waiting = without_singular(materialize(of_mixed_buckets(labelled(waiting)), "buckets"), bags, similarity)
    while True:
        waiting = materialize(of_mixed_buckets(labelled(waiting)), "buckets")
        ranks = range(TOP_RANK + 1)
        sizes = waiting.groupBy("band").agg(F.count("*").alias("n"), *(F.count_if(F.col("rank") >= r).alias(f"n{r}") for r in ranks))
        total = sizes.agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(f"n{r}")).alias(f"n{r}") for r in ranks)).first()
        if not total.n:
            return edges
        highest = max(r for r in ranks if total[f"n{r}"])
        rank = min([highest, *(r for r in ranks if total[f"n{r}"] <= ROUND_PAIRS * total.n)])
        one = waiting.filter(F.col("rank") >= rank).select("band", *(F.col(c).alias(f"{c}_a") for c in ("row", "size", "class", "common")))
        pairs = (one.join(waiting, "band")
                 .filter((F.col("class") != F.col("class_a")) & ((F.col("rank") < rank) | (F.col("row_a") < F.col("row")))
                         & can_reach(F.least("common", "common_a"), F.col("size"), F.col("size_a"), similarity))
                 .select(F.least("row", "row_a").alias("a"), F.greatest("row", "row_a").alias("b")).distinct())
        found = materialize(overlapping(pairs, bags, similarity), "links")
        if found.limit(1).count():
            edges = materialize(edges.union(found), "links")
            components = connected_components(edges)
        waiting = waiting.filter(F.col("rank") < rank)


def near_duplicates(docs: DataFrame, columns: Sequence[str] = ("doc_id",), similarity: float = SIMILARITY) -> DataFrame:
    """``columns`` of every row of ``docs`` (doc_id, text, ...) with ``class_id`` and ``kept``.

    Documents in one class are linked by chains of pairs with at least the
    given similarity.  ``class_id`` is the least doc_id of the class (an id that
    several texts have may name several classes); ``kept`` is
    true for exactly one row of each class, the first by doc_id.  Equal texts
    (by a 64-bit hash) are always in one class, and so are null and empty texts.
    Input columns named class_id or kept are replaced.
    """
    columns = [c for c in columns if c not in ("class_id", "kept")]
    text = F.coalesce("text", F.lit(""))

    def sign(texts: pa.Array) -> pa.Array:
        bands, bags = [], []
        for hashes, bag in text_bags(texts):
            bands.append(hashes)
            bags.append(bag)
        return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(bags, pa.list_(pa.int32()))], ["bands", "bag"])

    # Only the text goes to Python; the other columns stay where they are.
    signature = F.arrow_udf(sign, "bands array<long>, bag array<int>")(text)
    rows = materialize(docs.select(*columns, F.xxhash64(text).alias("__key__"), signature.alias("__signature__"))
                       .withColumn("__row__", F.monotonically_increasing_id()), "bags")
    signed = rows.select(F.col("__key__").alias("key"), F.col("__row__").alias("row"), "__signature__.bands", "__signature__.bag")
    texts = materialize(signed.groupBy("key").agg(F.min("row").alias("row")), "texts")
    entries = (signed.select("row", "bands", F.size("bag").alias("size")).join(texts, "row", "left_semi")
               .select("row", "size", F.explode("bands").alias("band")))
    firsts = entries.groupBy("band").agg(F.min("row").alias("a"), F.max("row").alias("last")).filter("a < last").drop("last")
    links = materialize(entries.join(firsts, "band").filter("a < row").groupBy("a", F.col("row").alias("b")).count(), "candidates")
    likeliest = links.groupBy("b").agg(F.max_by("a", "count").alias("a"))
    edges = materialize(overlapping(likeliest, signed, similarity), "links")
    components = connected_components(edges)

    def apart(pairs: DataFrame) -> DataFrame:
        """The pairs that no chain of links connects yet."""
        label = lambda side: components.select(F.col("node").alias(side), F.col("component").alias(f"label_{side}"))
        return (pairs.join(label("a"), "a", "left").join(label("b"), "b", "left")
                .filter(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b"))

    rest = apart(links.select("a", "b").join(likeliest, ["a", "b"], "left_anti"))
    edges = materialize(edges.union(overlapping(rest, signed, similarity)), "links")
    edges = remaining_links(entries.join(firsts, "band").filter("a < row"), edges, signed, similarity)
    components = connected_components(edges)

    classes = (texts.join(components, texts.row == components.node, "left")
               .select(F.col("key").alias("__key__"), F.coalesce("component", "row").alias("__class__")))
    members = rows.drop("__signature__").join(classes, "__key__")
    first = members.groupBy("__class__").agg(F.min(F.struct("doc_id", "__row__")).alias("__first__"))
    return members.join(first, "__class__").select(
        *columns, F.col("__first__.doc_id").alias("class_id"), (F.col("__row__") == F.col("__first__.__row__")).alias("kept"))
