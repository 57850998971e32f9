"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Rows with equal texts form a group.  Groups are hashed into a bounded number
of cells; those too heavy for that have several cells of their own, so that no
task numbers the rows of a large group alone.  The cells of a group are placed
together unless it is larger than a shard.  What is placed goes, heaviest
first, to the shard whose residual capacity has the highest dot product with
its needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS_PER_SHARD = 512
NEEDS = ("bytes", "tokens", "rows")


def place(needs: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every cell.  ``needs``: cells x dimensions.

    Needs are measured as shares of a shard's equal part.  A cell goes where
    the dot product of its needs with what is left is highest.
    """
    shares = needs / np.maximum(needs.sum(axis=0), 1) * shards
    left = np.ones((shards, needs.shape[1]))
    chosen = np.zeros(len(needs), int)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        chosen[i] = int(np.argmax(left @ shares[i]))
        left[chosen[i]] -= shares[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int, cells_per_shard: int = CELLS_PER_SHARD) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (numbered from 0 within the shard).

    A row needs the UTF-8 bytes of its text plus one, its white-space-separated
    tokens, and one row; a null text has no bytes.  Equal texts share a shard
    unless they need more than an equal part of all bytes, tokens or rows.  Columns named shard
    or slot are replaced.  An empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    cells = shards * cells_per_shard
    measured = docs.withColumns({
        "__bytes__": F.octet_length(text) + F.lit(1).cast("long"),
        "__tokens__": F.length(text) - F.length(F.translate(text, " \t\n\r", "")) + F.lit(1).cast("long"),
        "__group__": F.xxhash64(text)})
    sums = [F.sum("__bytes__").alias("bytes"), F.sum("__tokens__").alias("tokens"), F.count("*").alias("rows")]
    groups = measured.groupBy("__group__").agg(*sums)
    total = groups.agg(*(F.sum(n).alias(n) for n in NEEDS)).first()
    # Groups above the size of an average cell: fewer than 3 x cells, whatever the data.
    share = F.greatest(*(F.col(n) * cells / F.lit(max(total[n] or 0, 1)) for n in NEEDS))
    heavy = (groups.filter((share > 1) & (F.col("rows") > 1))
             .select("__group__", F.least(F.ceil(share), F.col("rows")).cast("int").alias("__pieces__"),
                     (share <= cells_per_shard).alias("__fits__")))
    # Rows of a heavy group are spread over its cells by a hash of their id.
    dealt = (measured.join(F.broadcast(heavy), "__group__", "left")
             .withColumn("__cell__", F.when(
                 F.col("__pieces__").isNull(), F.pmod("__group__", F.lit(cells)))
                 .otherwise(F.xxhash64("__group__", F.pmod(F.xxhash64("doc_id"), "__pieces__"))))
             .withColumn("__unit__", F.when(F.col("__fits__"), F.col("__group__")).otherwise(F.col("__cell__"))))
    needs = [tuple(r) for r in dealt.groupBy("__cell__").agg(*sums, F.min("__unit__")).orderBy("__cell__").collect()]
    table = np.array(needs, dtype=np.int64).reshape(-1, 5)
    units, unit = np.unique(table[:, 4], return_inverse=True)
    together = np.zeros((len(units), len(NEEDS)))
    np.add.at(together, unit, table[:, 1:4])
    chosen = place(together, shards)[unit]
    firsts = np.zeros(len(table), np.int64)
    for shard in range(shards):
        own = chosen == shard
        firsts[own] = np.cumsum(table[own, 3]) - table[own, 3]
    placed = spark.createDataFrame(
        [(int(c), int(s), int(f)) for c, s, f in zip(table[:, 0], chosen, firsts)], "__cell__ long, shard int, __first__ long")
    order = Window.partitionBy("__cell__").orderBy("doc_id", "__group__")
    return (dealt.withColumn("__row__", F.row_number().over(order))
            .join(F.broadcast(placed), "__cell__")
            .withColumn("slot", F.col("__first__") + F.col("__row__") - 1)
            .select(*docs.columns, "shard", "slot"))
