"""Feature vectors: numeric arrays, category dictionaries, one-hot blocks, scaling.

Dictionaries and per-dimension statistics are *fitted* objects: they are
learned with one distributed aggregate, brought to the Spark driver (their
size is bounded and checked), and applied back as literal expressions, so the
per-row encoding is a narrow projection with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

# Largest dictionary (distinct values of one categorical field) that is
# fitted; a larger one would make every encoded vector too wide to be useful.
MAX_CATEGORY_VALUES = 10_000

# Largest vector width whose statistics are collected to the driver.
MAX_VECTOR_WIDTH = 100_000


def numeric_vector(columns: list[str] = NUMERIC_COLUMNS) -> Column:
    """The numeric fields as one ``array<double>``, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def learn_dictionary(records: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``(column_name, value, idx)``: dense 0-based index of each distinct value.

    Values are taken verbatim and ordered by code point (Spark compares
    strings as UTF-8 bytes, which is code-point order).  The distinct step
    aggregates partially on every task, so the shuffle carries at most one row
    per (field, value) per task.
    """
    pairs = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("p")).select("p.column_name", "p.value")
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def collect_dictionary(dictionary: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS,
                       max_values: int = MAX_CATEGORY_VALUES) -> dict[str, list[str]]:
    """Bring a dictionary table to the driver as ``{column: [value at idx 0, 1, ...]}``.

    At most ``len(columns) * max_values + 1`` rows are fetched; more raises.
    """
    limit = len(columns) * max_values + 1
    rows = (dictionary.filter(F.col("column_name").isin(*columns))
            .select("column_name", "value", "idx").limit(limit).collect())
    if len(rows) >= limit:
        raise ValueError(f"a dictionary field has more than {max_values} values")
    out: dict[str, list[str]] = {}
    for c in columns:
        chosen = sorted((r["idx"], r["value"]) for r in rows if r["column_name"] == c)
        if len(chosen) > max_values:
            raise ValueError(f"field {c!r} has {len(chosen)} values, above the limit of {max_values}")
        if [i for i, _ in chosen] != list(range(len(chosen))):
            raise ValueError(f"dictionary of {c!r} does not index its values 0..n-1")
        out[c] = [v for _, v in chosen]
    return out


def one_hot_slots(value: Column, values: list[str]) -> list[Column]:
    """One 0/1 slot per dictionary value; a value outside the dictionary sets none."""
    return [F.when(value == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values]


def one_hot(value: Column, values: list[str]) -> Column:
    return F.array(*one_hot_slots(value, values))


def unseen_flag(value: Column, values: list[str]) -> Column:
    """1 when the value is missing from the dictionary (its block is all zero)."""
    if not values:
        return F.lit(1)
    return F.when(value.isin(*values), F.lit(0)).otherwise(F.lit(1))


def mixed_slots(dictionary: dict[str, list[str]],
                numeric_columns: list[str] = NUMERIC_COLUMNS,
                categorical_columns: list[str] = CATEGORICAL_COLUMNS) -> list[Column]:
    """First numeric, then one one-hot block per categorical field, then the other numerics."""
    slots = [F.col(numeric_columns[0]).cast("double")]
    for c in categorical_columns:
        slots.extend(one_hot_slots(F.col(c), dictionary[c]))
    slots.extend(F.col(c).cast("double") for c in numeric_columns[1:])
    return slots


def mixed_vector(dictionary: dict[str, list[str]],
                 numeric_columns: list[str] = NUMERIC_COLUMNS,
                 categorical_columns: list[str] = CATEGORICAL_COLUMNS) -> Column:
    return F.array(*mixed_slots(dictionary, numeric_columns, categorical_columns))


def mixed_width(dictionary: dict[str, list[str]], n_numeric: int = len(NUMERIC_COLUMNS)) -> int:
    return n_numeric + sum(len(v) for v in dictionary.values())


def feature_stats(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """Per dimension: ``dim, n, sum, sum_sq, mean, std`` (population deviation).

    The vectors are exploded by position and aggregated by ``dim``; the
    explode is pipelined into the partial aggregate, so each task ships one
    row per dimension.  ``stddev_pop`` is the numerically stable estimator;
    a dimension whose minimum equals its maximum reports exactly 0.
    """
    exploded = vectors.select(F.posexplode(features_col).alias("dim", "x"))
    return exploded.groupBy("dim").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sum"),
        F.sum(F.col("x") * F.col("x")).alias("sum_sq"),
        F.avg("x").alias("mean"),
        F.when(F.min("x") == F.max("x"), F.lit(0.0)).otherwise(F.stddev_pop("x")).alias("std"),
    ).withColumn("dim", F.col("dim").cast("int"))


@dataclass(frozen=True)
class Scaling:
    """Fitted z-score parameters, one entry per dimension."""

    mean: list[float]
    std: list[float]

    @property
    def width(self) -> int:
        return len(self.mean)


def fit_scaling(vectors: DataFrame, features_col: str = "features",
                max_width: int = MAX_VECTOR_WIDTH) -> Scaling:
    """Fit per-dimension mean and population deviation (one distributed aggregate)."""
    rows = feature_stats(vectors, features_col).select("dim", "mean", "std").limit(max_width + 1).collect()
    if len(rows) > max_width:
        raise ValueError(f"vector width above the limit of {max_width}")
    rows.sort(key=lambda r: r["dim"])
    if [r["dim"] for r in rows] != list(range(len(rows))):
        raise ValueError("vectors have unequal widths")
    return Scaling([r["mean"] for r in rows], [r["std"] for r in rows])


def scaled_slots(slots: list[Column], scaling: Scaling) -> list[Column]:
    """``(x - mean) / std`` per slot; exactly 0 in a constant dimension."""
    if len(slots) != scaling.width:
        raise ValueError(f"vector width {len(slots)} differs from the fitted width {scaling.width}")
    out = []
    for x, m, s in zip(slots, scaling.mean, scaling.std):
        if s is None or s == 0.0:
            out.append(F.lit(0.0))
        else:
            out.append((x - F.lit(float(m))) / F.lit(float(s)))
    return out


def scaled_vector(features: Column, scaling: Scaling) -> Column:
    """Z-score an ``array<double>`` column of the fitted width."""
    return F.array(*scaled_slots([features[i] for i in range(scaling.width)], scaling))


def standardize(vectors: DataFrame, features_col: str = "features",
                scaling: Scaling | None = None) -> DataFrame:
    """Replace ``features_col`` by its z-scored vector, fitting the scaling if not given."""
    scaling = scaling or fit_scaling(vectors, features_col)
    return vectors.withColumn(features_col, scaled_vector(F.col(features_col), scaling))


@dataclass(frozen=True)
class MixedEncoder:
    """A fitted encoding of records into (optionally z-scored) mixed vectors."""

    dictionary: dict[str, list[str]]
    scaling: Scaling
    numeric_columns: tuple[str, ...] = tuple(NUMERIC_COLUMNS)
    categorical_columns: tuple[str, ...] = tuple(CATEGORICAL_COLUMNS)

    @property
    def width(self) -> int:
        return self.scaling.width

    def raw_slots(self) -> list[Column]:
        return mixed_slots(self.dictionary, list(self.numeric_columns), list(self.categorical_columns))

    def raw_vector(self) -> Column:
        return F.array(*self.raw_slots())

    def scaled_vector(self) -> Column:
        return F.array(*scaled_slots(self.raw_slots(), self.scaling))

    def new_vector(self) -> Column:
        """The scaled vector of a record that the fit has not seen: where values were constant, its difference from them."""
        return F.array(*[(x - F.lit(float(m))) / F.lit(float(s or 1.0))
                         for x, m, s in zip(self.raw_slots(), self.scaling.mean, self.scaling.std)])

    def dimensions(self) -> list[tuple[str, str]]:
        """Column and category (empty for a numeric) of every dimension, in order."""
        slots = [(c, v) for c in self.categorical_columns for v in self.dictionary[c]]
        return [(self.numeric_columns[0], ""), *slots, *((c, "") for c in self.numeric_columns[1:])]

    def dictionary_rows(self) -> list[tuple[str, str, int]]:
        return [(c, v, i) for c in self.categorical_columns for i, v in enumerate(self.dictionary[c])]


def field_profile(records: DataFrame, numeric_columns: list[str] = NUMERIC_COLUMNS,
                  categorical_columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """One aggregate describing every field: numeric moments and category counts.

    Each row is exploded into one entry per numeric field (its value) and one
    per categorical field (its category, weight 1); grouping by field and
    category yields ``n, sum, sum_sq, mean, std, min, max`` per numeric field
    and ``n`` per category.  The explode feeds the partial aggregate directly.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"),
                        F.col(c).cast("double").alias("x")) for c in numeric_columns]
    entries += [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                         F.lit(1.0).alias("x")) for c in categorical_columns]
    exploded = records.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return exploded.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sum"),
        F.sum(F.col("x") * F.col("x")).alias("sum_sq"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def fit_mixed_encoder(records: DataFrame, numeric_columns: list[str] = NUMERIC_COLUMNS,
                      categorical_columns: list[str] = CATEGORICAL_COLUMNS,
                      max_values: int = MAX_CATEGORY_VALUES) -> MixedEncoder:
    """Fit dictionaries and z-score statistics of the mixed vectors in one pass.

    A one-hot slot of a value seen ``n_v`` times among ``N`` records has mean
    ``n_v / N`` and population deviation ``sqrt(n_v (N - n_v)) / N``, so the
    slot statistics follow from the category counts and the whole fit is a
    single aggregate whose size is bounded by the number of categories.
    """
    limit = len(numeric_columns) + len(categorical_columns) * max_values + 1
    rows = field_profile(records, numeric_columns, categorical_columns).limit(limit).collect()
    if len(rows) >= limit:
        raise ValueError(f"a categorical field has more than {max_values} categories")
    numeric = {r["column_name"]: r for r in rows if r["value"] is None}
    missing = [c for c in numeric_columns if c not in numeric]
    if missing:
        raise ValueError("cannot fit an encoder on an empty table")
    total = numeric[numeric_columns[0]]["n"]
    dictionary = {c: sorted(r["value"] for r in rows
                            if r["column_name"] == c and r["value"] is not None)
                  for c in categorical_columns}
    counts = {(r["column_name"], r["value"]): r["n"] for r in rows if r["value"] is not None}

    def numeric_stat(c: str) -> tuple[float, float]:
        r = numeric[c]
        return r["mean"], 0.0 if r["min"] == r["max"] else r["std"]

    means, stds = [], []
    first = numeric_stat(numeric_columns[0])
    means.append(first[0])
    stds.append(first[1])
    for c in categorical_columns:
        for v in dictionary[c]:
            n_v = counts[(c, v)]
            means.append(n_v / total)
            stds.append(0.0 if n_v == total else (n_v * (total - n_v)) ** 0.5 / total)
    for c in numeric_columns[1:]:
        m, s = numeric_stat(c)
        means.append(m)
        stds.append(s)
    return MixedEncoder(dictionary, Scaling(means, stds), tuple(numeric_columns),
                        tuple(categorical_columns))


def fit_numeric_scaling(records: DataFrame, numeric_columns: list[str] = NUMERIC_COLUMNS) -> Scaling:
    """Fit z-score statistics of the numeric fields alone (one aggregate)."""
    rows = field_profile(records, numeric_columns, []).collect()
    by_name = {r["column_name"]: r for r in rows}
    if len(by_name) != len(numeric_columns):
        raise ValueError("cannot fit a scaling on an empty table")
    return Scaling([by_name[c]["mean"] for c in numeric_columns],
                   [0.0 if by_name[c]["min"] == by_name[c]["max"] else by_name[c]["std"]
                    for c in numeric_columns])


def mixed_feature_stats(records: DataFrame, numeric_columns: list[str] = NUMERIC_COLUMNS,
                        categorical_columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``dim, n, sum, sum_sq, mean, std`` of the mixed vectors, from one field profile.

    A one-hot slot of a value seen ``n_v`` times among ``N`` records has sum and
    sum of squares ``n_v``, mean ``n_v / N`` and population deviation
    ``sqrt(n_v (N - n_v)) / N``; dimensions are numbered after the field
    profile is aggregated, with windows over that small table only.  The
    dictionary order is code-point order, as in ``learn_dictionary``.
    """
    profile = field_profile(records, numeric_columns, categorical_columns)
    everything = Window.partitionBy()
    cat_order = F.create_map(*[x for i, c in enumerate(categorical_columns)
                               for x in (F.lit(c), F.lit(i))])
    num_order = F.create_map(*[x for i, c in enumerate(numeric_columns)
                               for x in (F.lit(c), F.lit(i))])
    is_cat = F.col("value").isNotNull()
    block = Window.partitionBy("column_name")
    earlier_blocks = Window.orderBy("_cat_pos").rangeBetween(Window.unboundedPreceding, -1)
    df = (profile
          .withColumn("_cat_pos", F.when(is_cat, cat_order[F.col("column_name")]))
          .withColumn("_num_pos", F.when(~is_cat, num_order[F.col("column_name")]))
          .withColumn("_total", F.max(F.when(F.col("_num_pos") == 0, F.col("n"))).over(everything))
          .withColumn("_n_cats", F.count(F.when(is_cat, 1)).over(everything))
          .withColumn("_idx", F.row_number().over(block.orderBy("value")) - 1)
          .withColumn("_block", F.count(F.lit(1)).over(block)))
    # Start of each categorical block: sizes of the blocks of earlier fields.
    starts = (df.filter(is_cat).select("_cat_pos", "_block").distinct()
              .withColumn("_start", F.coalesce(F.sum("_block").over(earlier_blocks), F.lit(0)))
              .select("_cat_pos", "_start"))
    df = df.join(F.broadcast(starts), "_cat_pos", "left")
    dim = F.when(is_cat, 1 + F.col("_start") + F.col("_idx")) \
        .when(F.col("_num_pos") == 0, F.lit(0)) \
        .otherwise(F.col("_num_pos") + F.col("_n_cats"))
    total = F.col("_total").cast("double")
    n_v = F.col("n").cast("double")
    return df.select(
        dim.cast("int").alias("dim"),
        F.col("_total").alias("n"),
        F.when(is_cat, n_v).otherwise(F.col("sum")).alias("sum"),
        F.when(is_cat, n_v).otherwise(F.col("sum_sq")).alias("sum_sq"),
        F.when(is_cat, n_v / total).otherwise(F.col("mean")).alias("mean"),
        F.when(is_cat, F.when(n_v == total, F.lit(0.0))
               .otherwise(F.sqrt(n_v * (total - n_v)) / total))
        .when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("std")).alias("std"),
    )
