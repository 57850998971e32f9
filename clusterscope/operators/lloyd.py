"""Deterministic K-means refinement (Lloyd steps) from a given start.

Each step is one distributed pass.  Within every Arrow batch the rows are
assigned to their nearest centroid (ties to the lowest id) with vectorised
NumPy arithmetic, and the batch is reduced to one partial row per
(cluster, label): count, coordinate sums, squared and plain distance totals.
Spark then combines the partials with a group-by, whose result is bounded by
clusters x labels rows.  The new centroids (the means, or the old centroid for
an empty cluster) are computed from it on the Spark driver and shipped with
the next pass, so the plan never grows with the number of steps.

The batch path is used here because a model of k centroids over d dimensions
unrolls into k x d terms; past a few thousand terms the generated code no
longer compiles and Spark would interpret it row by row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterscope.operators.assign import Centroids, with_nearest
from clusterscope.session import wide_rows


@dataclass
class Evaluation:
    """Statistics of one assignment pass under fixed centroids."""

    counts: dict[int, int]
    sums: dict[int, np.ndarray]
    cost: float
    distance_sum: float
    contingency: dict[tuple[int, object], int] = field(default_factory=dict)

    @property
    def n(self) -> int:
        return sum(self.counts.values())

    @property
    def mean_distance(self) -> float | None:
        return self.distance_sum / self.n if self.n else None

    def entropy(self) -> float | None:
        """Size-weighted label entropy given cluster (natural log)."""
        if not self.contingency or not self.n:
            return None
        total = 0.0
        for (c, _), n_cl in self.contingency.items():
            total += n_cl * (math.log(self.counts[c]) - math.log(n_cl))
        return total / self.n


def initial_centroids(vectors: DataFrame, k: int, id_col: str,
                      features_col: str = "features") -> Centroids:
    """The vectors of the ``k`` rows with the smallest ids, as clusters 0..k-1."""
    if is_packed(vectors, features_col):
        vectors = unpacked(vectors, features_col=features_col)
    rows = vectors.select(id_col, features_col).orderBy(id_col).limit(k).collect()
    return Centroids(list(range(len(rows))), [list(map(float, r[features_col])) for r in rows])


# Rows per block of packed vectors, and rows among which those of a block are picked.
BLOCK_ROWS = 2048
GATHERED_ROWS = 32 * BLOCK_ROWS


def is_packed(vectors: DataFrame, features_col: str = "features") -> bool:
    return vectors.schema[features_col].dataType == T.BinaryType()


def packed(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """The same rows in blocks: the vectors as compressed bytes, every other column as an array.

    The bytes hold one dimension after the other.  One-hot slots and fields
    that are mostly zero then take next to no room, so that passes over wide
    vectors read from memory what would not fit there as arrays.  Vectors that
    lie near each other share a block, so that few centroids can be the
    nearest of any.
    """
    if is_packed(vectors, features_col):
        return vectors
    others = [f for f in vectors.schema.fields if f.name != features_col]
    schema = T.StructType([T.StructField(features_col, T.BinaryType()),
                           *[T.StructField(f.name, T.ArrayType(f.dataType)) for f in others]])

    def near_together(x):
        """Row numbers in groups of block size: halves, halved again along the dimension that varies most."""
        import numpy as np

        waiting = [np.arange(len(x))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= BLOCK_ROWS:
                yield rows
            else:
                widest = x[rows[::8]].var(axis=0).argmax()
                order = np.argpartition(x[rows, widest], len(rows) // 2)
                waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]

    def gathered(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= GATHERED_ROWS:
                yield held
                held, n = [], 0
        if n:
            yield held

    def pack(batches):
        import numpy as np
        import pyarrow as pa

        for held in gathered(batches):
            x = np.concatenate([b.column(features_col).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
                                for b in held if b.num_rows])
            columns = [pa.concat_arrays([b.column(f.name) for b in held]) for f in others]
            for rows in near_together(x):
                n = len(rows)
                data = np.ascontiguousarray(x[rows].T, dtype=np.float64).tobytes()
                block = n.to_bytes(8, "little") + len(data).to_bytes(8, "little") + pa.compress(data, "lz4", asbytes=True)
                arrays = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), c.take(pa.array(rows))) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary()), *arrays], schema.fieldNames())

    return vectors.select(F.col(features_col).cast("array<double>").alias(features_col),
                          *[f.name for f in others]).mapInArrow(pack, schema)


def block_reader():
    """A closure that turns the bytes of a block into a matrix with one row per vector."""

    def read(block):
        import numpy as np
        import pyarrow as pa

        data = pa.decompress(block[16:], int.from_bytes(block[8:16], "little"), "lz4", asbytes=True)
        return np.frombuffer(data).reshape(-1, int.from_bytes(block[:8], "little")).T

    return read


def unpacked(blocks: DataFrame, wanted: Callable[[Column], Column] | None = None, id_col: str = "id",
             features_col: str = "features") -> DataFrame:
    """The rows of packed vectors, or those whose id is ``wanted``."""
    read, some = block_reader(), wanted is not None
    others = [f for f in blocks.schema.fields if f.name != features_col]
    schema = T.StructType([T.StructField(features_col, T.ArrayType(T.DoubleType())),
                           *[T.StructField(f.name, f.dataType.elementType) for f in others]])

    def unpack(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                x = read(batch.column(features_col)[i].as_py())
                columns = [batch.column(f.name)[i].values for f in others]
                if some:
                    rows = np.flatnonzero(batch.column("_wanted")[i].values.to_numpy(zero_copy_only=False))
                    x, columns = x[rows], [c.take(pa.array(rows)) for c in columns]
                if len(x):
                    vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                    yield pa.RecordBatch.from_arrays([vectors, *columns], schema.fieldNames())

    if some:
        blocks = blocks.withColumn("_wanted", F.transform(id_col, wanted))
    return blocks.mapInArrow(unpack, schema)


# Largest number of distinct labels tracked per cluster.
MAX_LABELS = 10_000


def nearest_kernel():
    """The assignment kernel, built as a closure so that tasks receive it by
    value and need nothing from this package on the executors.

    Given centroids it returns a function of a matrix of rows: index of the
    nearest centroid per row (ties to the lowest) and its squared distance.
    """

    known = {}

    def measured(x):
        """Squared lengths of the rows, the rows with their lengths, and the box they lie in; kept for the next model."""
        import numpy as np

        if known.get("x") is not x:
            lengths = np.einsum("ij,ij->i", x, x)
            known.update(x=x, about=(lengths, np.column_stack([x, np.sqrt(lengths)]), x.min(axis=0), x.max(axis=0)))
        return known["about"]

    def nearest_to(cents):
        import numpy as np

        # Of equal centroids only the first can be the nearest.
        firsts = np.sort(np.unique(cents, axis=0, return_index=True)[1])
        cents = cents[firsts]
        # |c|^2 - 2 x.c ranks the centroids of a row with one matrix product.  Less
        # its largest rounding error it is a lower bound; only centroids whose bound
        # does not rule them out are compared by sums of (x - c)^2.
        slack = 4 * (cents.shape[1] + 4) * 2.0 ** -52
        norms = np.einsum("ij,ij->i", cents, cents)
        factors = np.column_stack([-2 * cents, -slack * np.sqrt(norms)])
        norms *= 1 - slack

        def squared(a, b):
            diff = a - b
            return np.einsum("ij,ij->i", diff, diff)

        def within_reach(low, high):
            """The centroids that can be the nearest of some point in a box.

            The one nearest to its middle beats another everywhere if it does so
            in the corner that lies farthest towards the other.
            """
            middle = cents[squared(cents, (low + high) / 2).argmin()]
            corner = np.where(cents > middle, high, low)
            lead = squared(corner, cents) - squared(corner, middle)
            farthest = np.maximum(np.abs(cents - low), np.abs(cents - high))
            return np.flatnonzero(~(lead > 4 * slack * np.einsum("ij,ij->i", farthest, farthest)))

        def nearest(x):
            if not len(x):
                return np.zeros(0, np.int64), np.zeros(0)
            lengths, extended, low, high = measured(x)
            near = within_reach(low, high)
            some = cents[near]
            if len(near) == 1:
                return np.full(len(x), firsts[near[0]]), squared(x, some[0])
            bound = extended @ factors[near].T
            bound += norms[near]
            arg = bound.argmin(axis=1)
            best = squared(x, some[arg])
            limit = best * (1 + slack) - lengths * (1 - slack)
            row, other = np.divmod(np.flatnonzero(bound <= limit[:, None]), len(some))
            rivals = other != arg[row]
            if rivals.any():
                row, other = row[rivals], other[rivals]
                d2 = squared(x[row], some[other])
                order = np.lexsort((other, d2, row))
                order = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
                row, other, d2 = row[order], other[order], d2[order]
                closer = (d2 < best[row]) | ((d2 == best[row]) & (other < arg[row]))
                arg[row[closer]], best[row[closer]] = other[closer], d2[closer]
            return firsts[near[arg]], best

        return nearest

    return nearest_to


# Number of groups per model in the first level of combining partial sums.
COMBINE_FAN_IN = 64

# Largest total model size (centroid coordinates over all models evaluated in
# one pass) that is broadcast to the executors.
MAX_BROADCAST_COORDINATES = 50_000_000


def _partial_sums(packed_bc, features_col: str, label_col: str | None, labels: list):
    """Per partition: assign rows under every model and accumulate, per model, one
    flat vector of per-cluster counts, squared and plain distance totals,
    coordinate sums and (cluster, label) counts.  ``packed_bc`` is a broadcast
    list of centroid matrices."""
    nearest_to, read = nearest_kernel(), block_reader()
    n_labels = len(labels) + 1  # the last slot counts null labels

    def reduce_partition(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        models = packed_bc.value
        kernels = acc = None
        for batch in batches:
            for i in range(batch.num_rows):
                x = np.ascontiguousarray(read(batch.column(features_col)[i].as_py()))
                if label_col:
                    codes = pc.index_in(batch.column(label_col)[i].values, pa.array(labels, pa.string()))
                    codes = codes.fill_null(n_labels - 1).to_numpy(zero_copy_only=False)
                if acc is None:
                    kernels = [nearest_to(c) for c in models]
                    acc = [np.zeros(len(c) * (3 + x.shape[1] + (n_labels if label_col else 0))) for c in models]
                for cents, nearest, out in zip(models, kernels, acc):
                    k, d = cents.shape
                    arg, best = nearest(x)
                    counts = np.bincount(arg, minlength=k)
                    out[0:k] += counts
                    out[k:2 * k] += np.bincount(arg, weights=best, minlength=k)
                    out[2 * k:3 * k] += np.bincount(arg, weights=np.sqrt(best), minlength=k)
                    used = np.flatnonzero(counts)
                    member = (arg == used[:, None]).astype(np.float64)
                    out[3 * k:3 * k + k * d].reshape(k, d)[used] += member @ x
                    if label_col:
                        out[3 * k + k * d:] += np.bincount(arg * n_labels + codes, minlength=k * n_labels)
        for number, sums in enumerate(acc or []):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([sums], pa.list_(pa.float64()))], ["model", "v"])

    return reduce_partition


def distinct_labels(vectors: DataFrame, label_col: str, limit: int = MAX_LABELS, features_col: str = "features") -> list:
    """The distinct non-null labels (as text), at most ``limit`` of them."""
    label = F.explode(label_col) if is_packed(vectors, features_col) else F.col(label_col)
    rows = (vectors.select(label.alias("l")).select(F.col("l").cast("string")).filter(F.col("l").isNotNull())
            .distinct().limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct labels")
    return sorted(r["l"] for r in rows)


def evaluate_many(vectors: DataFrame, models: list[Centroids], features_col: str = "features",
                  label_col: str | None = None, labels: list | None = None) -> list[Evaluation]:
    """Evaluate several models in one pass over the vectors.

    Each partition emits one flat partial vector per model; Spark adds them per
    model with ``Summarizer`` and only one vector per model reaches the driver.
    """
    cols = [features_col] + ([label_col] if label_col else [])
    src = packed(vectors.select(*cols), features_col)
    if label_col:
        src = src.withColumn(label_col, F.col(label_col).cast("array<string>"))
        labels = distinct_labels(vectors, label_col, features_col=features_col) if labels is None else labels
    else:
        labels = []
    coordinates = sum(m.k * m.width for m in models)
    if coordinates > MAX_BROADCAST_COORDINATES:
        raise ValueError(f"{coordinates} centroid coordinates exceed the broadcast limit")
    packed_bc = vectors.sparkSession.sparkContext.broadcast(
        [np.asarray(m.vectors, dtype=np.float64) for m in models])
    try:
        partials = src.mapInArrow(_partial_sums(packed_bc, features_col, label_col, labels),
                                   "model int, v array<double>")
        # Two levels: partials first meet in up to COMBINE_FAN_IN groups per
        # model, so no single task adds up the partials of every partition.
        spread = partials.groupBy(
            "model", (F.spark_partition_id() % COMBINE_FAN_IN).alias("_slot")
        ).agg(Summarizer.sum(array_to_vector(F.col("v"))).alias("v"))
        combined = spread.groupBy("model").agg(
            vector_to_array(Summarizer.sum(F.col("v"))).alias("v"))
        found = combined.toArrow()
        totals = {number.as_py(): v.values.to_numpy() for number, v in zip(found["model"], found["v"])}
    finally:
        packed_bc.destroy()
    n_labels = len(labels) + 1
    out = []
    for model_no, m in enumerate(models):
        k, d = m.k, m.width
        ev = Evaluation({}, {}, 0.0, 0.0, {})
        v = totals.get(model_no)
        if v is not None:
            counts = np.rint(v[0:k]).astype(np.int64)
            ev.cost = float(v[k:2 * k].sum())
            ev.distance_sum = float(v[2 * k:3 * k].sum())
            sums = v[3 * k:3 * k + k * d].reshape(k, d)
            for i, cid in enumerate(m.ids):
                if counts[i]:
                    ev.counts[cid] = int(counts[i])
                    ev.sums[cid] = sums[i]
            if label_col:
                table = np.rint(v[3 * k + k * d:]).astype(np.int64).reshape(k, n_labels)
                for i, j in zip(*np.nonzero(table)):
                    lab = labels[j] if j < len(labels) else None
                    ev.contingency[(m.ids[i], lab)] = int(table[i, j])
        out.append(ev)
    return out


def evaluate(vectors: DataFrame, centroids: Centroids, features_col: str = "features",
             label_col: str | None = None) -> Evaluation:
    """Assign every row and aggregate counts, coordinate sums and distances per cluster."""
    return evaluate_many(vectors, [centroids], features_col, label_col)[0]


def move(centroids: Centroids, ev: Evaluation) -> tuple[Centroids, float]:
    """New centroids (means of their rows; an empty cluster stays) and the largest move."""
    old = np.asarray(centroids.vectors, dtype=np.float64)
    new = old.copy()
    for row, cid in enumerate(centroids.ids):
        n = ev.counts.get(cid, 0)
        if n:
            new[row] = np.asarray(ev.sums[cid], dtype=np.float64) / n
    moves = np.sqrt(((new - old) ** 2).sum(axis=1)) if len(old) else np.zeros(0)
    return Centroids(list(centroids.ids), new.tolist()), float(moves.max()) if len(moves) else 0.0


@dataclass
class Trace:
    """The centroids after the last step, and per pass the evaluation and how far the following move went.

    Sums of coordinates are dropped once the centroids have moved: kept for
    every step of many models, they would fill the Spark driver.
    """

    final: Centroids
    evaluations: list[Evaluation]
    moves: list[float]


def refine_many(vectors: DataFrame, starts: list[Centroids], steps: int,
                features_col: str = "features", label_col: str | None = None,
                tol: float | None = None, final_evaluation: bool = True) -> list[Trace]:
    """Run Lloyd steps for several models at once: one pass over the data per step.

    Returns, per model, the evaluation before every step and (optionally) after
    the last.  With ``tol``, a model stops after the first step whose largest
    centroid move is at most ``tol``; ``steps`` is then the cap.  ``vectors``
    should be persisted by the caller when it is expensive to recompute.
    """
    traces = [Trace(start, [], []) for start in starts]
    labels = distinct_labels(vectors, label_col, features_col=features_col) if label_col else None
    active = traces
    for _ in range(steps):
        if not active:
            break
        evs = evaluate_many(vectors, [t.final for t in active], features_col, label_col, labels)
        for trace, ev in zip(active, evs):
            trace.final, moved = move(trace.final, ev)
            ev.sums = {}
            trace.evaluations.append(ev)
            trace.moves.append(moved)
        active = [t for t in active if tol is None or t.moves[-1] > tol]
    if final_evaluation:
        for t, ev in zip(traces, evaluate_many(vectors, [t.final for t in traces], features_col, label_col, labels)):
            t.evaluations.append(ev)
    return traces


def refine(vectors: DataFrame, start: Centroids, steps: int, features_col: str = "features",
           label_col: str | None = None, tol: float | None = None,
           final_evaluation: bool = True) -> Trace:
    """Lloyd steps for one model; see ``refine_many``."""
    return refine_many(vectors, [start], steps, features_col, label_col, tol, final_evaluation)[0]


def nearest_in_batches(features: Column, centroids: Centroids, costs: Column | None = None) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centroid, worked out with NumPy per Arrow batch.

    For models too large to unroll into column expressions; the centroids
    travel with the task.  Only the vector crosses to Python, so other columns
    stay as they are.  ``costs`` may hold a further term of the squared
    distance per centroid.
    """
    ids = np.asarray(centroids.ids, dtype=np.int32)
    cents = np.asarray(centroids.vectors, dtype=np.float64)
    nearest_to, plain = nearest_kernel(), costs is None

    @F.arrow_udf("struct<d2:double,cluster:int>")
    def nearest(x: pa.Array, extra: pa.Array) -> pa.Array:
        import numpy as np
        import pyarrow as pa

        x = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), cents.shape[1])
        if plain:
            arg, best = nearest_to(cents)(x)
            return pa.StructArray.from_arrays([pa.array(best), pa.array(ids[arg])], ["d2", "cluster"])
        extra = extra.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        best = np.full(len(x), np.inf)
        arg = np.zeros(len(x), dtype=np.int64)
        for j, centroid in enumerate(cents):
            diff = x - centroid
            d2 = np.einsum("ij,ij->i", diff, diff) + extra[:, j]
            closer = d2 < best
            best = np.where(closer, d2, best)
            arg = np.where(closer, j, arg)
        return pa.StructArray.from_arrays([pa.array(best), pa.array(ids[arg])], ["d2", "cluster"])

    return nearest(features, F.array().cast("array<double>") if costs is None else costs)


def assign_batches(vectors: DataFrame, centroids: Centroids, features_col: str = "features") -> DataFrame:
    """Add ``cluster``, ``d2`` and ``distance`` to every row, batch by batch."""
    return with_nearest(vectors, nearest_in_batches(F.col(features_col), centroids))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly over at least as many partitions as the session has cores."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions", "1"))))


def persisted(df: DataFrame) -> DataFrame:
    """Keep rows reused across passes, spread evenly over the cluster's cores; storage spills to disk rather than failing."""
    return spread(df).persist(StorageLevel.MEMORY_AND_DISK)


def persisted_vectors(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """Keep packed vectors for the passes of a fit; blocks are dealt out, not single rows.

    They are worked out at once, while the setting for wide rows holds.
    """
    with wide_rows(vectors.sparkSession):
        kept = persisted(packed(vectors, features_col))
        kept.count()
    return kept
