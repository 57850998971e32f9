"""The corpus pipeline: from raw documents to training sequences.

Every stage takes (spark, docs, base_dir) and returns a DataFrame.  All but the
last return documents with the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.llm import decontaminate, language, line_dedup, near_dedup, packing
from clusterscope.llm.text import materialize
from clusterscope.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is in a known language; those without letters or without a clear language go."""
    model = language.fit_language_model(docs)
    return (language.predict_language(docs, model, "__lang__", "__score__")
            .filter((F.col("__lang__") != language.UNDETERMINED) & (F.col("__score__") >= LEAST_LANGUAGE_SCORE))
            .select(*docs.columns))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; documents of which nothing is left go."""
    cleaned = line_dedup.dedup_lines(docs).filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    return near_dedup.near_duplicates(docs, docs.columns).filter("kept").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no large part of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of the remaining documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage reads what the one before has written."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
