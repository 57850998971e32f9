"""Record hygiene: first deliveries, validity, the clean table and its quarantine.

Connection records can be delivered more than once (re-deliveries differ only
in ``ingest_ts``), and a record may carry nulls, NaN or infinities.  Every
analysis works on the *clean records*: the earliest delivery of each
``conn_id``, kept only when service, label and all 38 numerics are usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.schema import CONN_RECORD_COLUMNS, NUMERIC_COLUMNS

# Quarantine reasons for a first delivery, in the order they are checked.
NULL_TEXT = "null_text"
NULL_NUMBER = "null_number"
NOT_FINITE = "not_finite"

INFINITY = float("inf")


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(INFINITY))


def finiteness_probe(numeric_columns: list[str] = NUMERIC_COLUMNS) -> Column:
    """``sum(x * 0.0)`` over the numerics: 0 when all are finite, NaN when any is
    NaN or infinite, null when any is null.  One compact expression instead of
    a null test and a finiteness test per column."""
    probe = None
    for c in numeric_columns:
        term = F.col(c) * F.lit(0.0)
        probe = term if probe is None else probe + term
    return probe


def invalid_reason(numeric_columns: list[str] = NUMERIC_COLUMNS) -> Column:
    """The first reason a record is unusable, or null for a usable record."""
    null_text = F.col("service").isNull() | F.col("label").isNull()
    probe = finiteness_probe(numeric_columns)
    return (
        F.when(null_text, F.lit(NULL_TEXT))
        .when(probe.isNull(), F.lit(NULL_NUMBER))
        .when(F.isnan(probe), F.lit(NOT_FINITE))
    )


def first_deliveries(records: DataFrame, key: str = "conn_id",
                     order: str = "ingest_ts") -> DataFrame:
    """One row per ``key``: the delivery with the least ``order`` value.

    Planned as a row-number window with limit 1, which Spark executes with a
    partial group limit before the shuffle: repeated deliveries of a hot key
    collapse to one row per map task, so a key holding a large share of rows
    never lands whole in one task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return (
        records.withColumn("_delivery_rank", F.row_number().over(w))
        .filter(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def with_invalid_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("_invalid_reason", invalid_reason())


def clean_records(records: DataFrame) -> DataFrame:
    """The clean-record set: first delivery per conn_id, usable rows only.

    Validity is computed before the de-duplicating shuffle, so only the columns
    a caller finally selects travel through it.
    """
    firsts = first_deliveries(with_invalid_reason(records))
    usable = F.col("_invalid_reason").isNull()
    # The explicit not-null tests are implied by the reason; stating them lets
    # the optimizer mark the columns non-nullable, which keeps the generated
    # code of downstream vector arithmetic small.
    for c in ["service", "label"] + NUMERIC_COLUMNS:
        if c in records.columns:
            usable = usable & F.col(c).isNotNull()
    return firsts.filter(usable).drop("_invalid_reason")


def record_quarantine(records: DataFrame) -> DataFrame:
    """First deliveries that are not usable: ``conn_id`` and the first failing reason."""
    firsts = first_deliveries(with_invalid_reason(records))
    return firsts.filter(F.col("_invalid_reason").isNotNull()).select(
        "conn_id", F.col("_invalid_reason").alias("reason"))


def split_clean_and_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (all record columns) and quarantined ids with reasons, from one plan."""
    firsts = first_deliveries(with_invalid_reason(records))
    clean = firsts.filter(F.col("_invalid_reason").isNull()).select(*CONN_RECORD_COLUMNS)
    bad = firsts.filter(F.col("_invalid_reason").isNotNull()).select(
        "conn_id", F.col("_invalid_reason").alias("reason"))
    return clean, bad


def write_clean_tables(records: DataFrame, clean_path: str, quarantine_path: str,
                       mode: str = "errorifexists") -> None:
    """Write the clean table and the quarantine.

    The de-duplicated, validated rows are written once to the clean location
    with their reason column dropped; the quarantine is derived from a second
    pass over the same plan, so each conn_id lands in exactly one output.
    """
    clean, bad = split_clean_and_quarantine(records)
    clean.write.mode(mode).parquet(clean_path)
    bad.write.mode(mode).parquet(quarantine_path)


def latest_deliveries(records: DataFrame, key: str = "conn_id",
                      order: str = "ingest_ts") -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return (
        records.withColumn("_delivery_rank", F.row_number().over(w))
        .filter(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str = "conn_id",
                 order: str = "ingest_ts") -> DataFrame:
    """Upsert ``batch`` into ``target`` keyed by ``key``, the latest delivery winning.

    Rows equal in key and order value are identical copies, so the winner is
    unique; merging the same batch again, or batches in another order, gives
    the same table.
    """
    combined = batch if target is None else target.unionByName(batch)
    return latest_deliveries(combined, key, order)


def duplicate_report(records: DataFrame) -> DataFrame:
    """conn_ids stored more than once, with delivery times and payload agreement.

    ``same_payload`` compares every column except ``ingest_ts``: each row gets
    a fingerprint of its payload in which null and NaN are spelled out, so two
    nulls agree, NaN agrees with NaN and 0.0 with -0.0.  Aggregation runs in two levels,
    (conn_id, ingest_ts) then conn_id, so exact copies of a hot id collapse
    map-side before any shuffle.
    """
    dtypes = dict(records.dtypes)
    normalised = []
    for c in records.columns:
        if c in ("conn_id", "ingest_ts"):
            continue
        col = F.col(c)
        if dtypes[c] in ("double", "float"):
            col = F.when(F.isnan(col), F.lit("NaN")).otherwise((col + F.lit(0.0)).cast("string"))
        normalised.append(F.coalesce(col.cast("string"), F.lit("\u0000null")))
    per_delivery = (
        records.withColumn("_payload", F.xxhash64(*normalised))
        .groupBy("conn_id", "ingest_ts")
        .agg(F.count(F.lit(1)).alias("_n"),
             F.min("_payload").alias("_lo"), F.max("_payload").alias("_hi"))
    )
    return (
        per_delivery.groupBy("conn_id")
        .agg(
            F.sum("_n").cast("int").alias("n_rows"),
            F.count(F.lit(1)).cast("int").alias("n_deliveries"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
            (F.min("_lo") == F.max("_hi")).alias("same_payload"),
        )
        .filter(F.col("n_rows") > 1)
    )


def delay_seconds(event_ts: str = "event_ts", ingest_ts: str = "ingest_ts") -> Column:
    """``ingest_ts - event_ts`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(F.col(ingest_ts)) - F.unix_micros(F.col(event_ts))) / F.lit(1_000_000.0)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(records: DataFrame, threshold_seconds: float = 7200.0) -> DataFrame:
    """Deliveries loaded more than ``threshold_seconds`` after the connection started.

    Exact copies (same conn_id and ingest_ts) report once.
    """
    return (
        records.select("conn_id", "sensor", "event_ts", "ingest_ts")
        .withColumn("delay_s", delay_seconds())
        .filter(F.col("delay_s") > threshold_seconds)
        .dropDuplicates(["conn_id", "ingest_ts"])
    )


def late_arrival_daily(records: DataFrame, threshold_seconds: float = 7200.0) -> DataFrame:
    """Per UTC day of event time: deliveries, late deliveries and the longest delay.

    Exact copies count once; the de-duplication groups on (day, conn_id,
    ingest_ts) together with the daily totals' partial aggregation.
    """
    deliveries = (
        records.select("conn_id", "event_ts", "ingest_ts")
        .groupBy("conn_id", "ingest_ts")
        .agg(F.min("event_ts").alias("event_ts"))
        .withColumn("delay_s", delay_seconds())
        .withColumn("day", utc_date("event_ts"))
    )
    return deliveries.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("delay_s") > threshold_seconds, 1)).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
    )
