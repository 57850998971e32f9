"""Order statistics over a distributed column.

``value_at_rank`` finds the exact value at a 1-based position without a
global sort: approximate quantiles (whose rank error is bounded) bracket the
position, exact counts confirm the bracket, and only the rows inside it are
kept for the next round.  Each round shrinks the candidates by a factor of
about ``4 / accuracy``; once they fit a small bound they are collected and the
position is read off.  Every round is a filter and an aggregate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate rows small enough to finish the selection on the driver.
COLLECT_LIMIT = 100_000


def value_at_rank(values: DataFrame, col: str, rank, accuracy: int = 10_000,
                  collect_limit: int = COLLECT_LIMIT) -> float | None:
    """The value at 1-based ``rank`` when non-null ``col`` values are sorted ascending.

    ``rank`` is a number, or a function of the count of non-null values
    (for example a quantile's position), evaluated after one counting pass.
    """
    cand = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    cand = cand.persist(StorageLevel.MEMORY_AND_DISK)
    persisted = [cand]
    try:
        n = cand.count()
        if callable(rank):
            rank = rank(n)
        if rank < 1 or rank > n:
            return None
        target = rank
        eps = 1.0 / accuracy
        while n > collect_limit:
            q = target / n
            spread = 2 * eps
            while True:
                qlo, qhi = max(0.0, q - spread), min(1.0, q + spread)
                lo, hi = cand.agg(F.percentile_approx("v", [qlo, qhi], accuracy)).first()[0]
                counts = cand.agg(
                    F.count(F.when(F.col("v") < lo, 1)).alias("below"),
                    F.count(F.when((F.col("v") >= lo) & (F.col("v") <= hi), 1)).alias("inside"),
                ).first()
                below, inside = counts["below"], counts["inside"]
                if below < target <= below + inside:
                    break
                spread *= 4
            if lo == hi:
                return float(lo)
            if inside == n:
                # The bracket did not shrink (heavy ties); finish by counting.
                break
            nxt = cand.filter((F.col("v") >= lo) & (F.col("v") <= hi)).persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(nxt)
            cand, target, n = nxt, target - below, inside
        if n > collect_limit:
            # Few distinct values: count per value, which is bounded by the ties.
            per_value = cand.groupBy("v").count().orderBy("v").limit(collect_limit + 1).collect()
            seen = 0
            for r in per_value:
                seen += r["count"]
                if seen >= target:
                    return float(r["v"])
            raise ValueError("too many distinct values to finish the selection")
        ordered = sorted(r["v"] for r in cand.collect())
        return float(ordered[target - 1])
    finally:
        for df in persisted:
            df.unpersist()
