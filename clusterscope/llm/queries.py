"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.llm import decontaminate, fingerprints, language, line_dedup, lm_score, manifest, near_dedup, packing, secret_scan, sharding, spelling, suffix_dedup, toxicity
from clusterscope.llm.text import held_out, materialize
from clusterscope.sources.tables import read_table

SHARDS = 16
TOXIC_FROM = 0.3
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy of it, and compare them with each other and the next document."""
    return fingerprints.compare_with_edits(read_table(spark, base_dir, "documents"), fingerprints.replace_tail)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, and the spans as text."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of all documents, each with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, labels), score="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").withColumns({
        "size": F.octet_length(text) + F.lit(1).cast("long"), "text_crc32": F.crc32(text.cast("binary"))})
    return sharding.shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return (language.predict_language(docs.select("doc_id", "text"), model, score="score")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a large part."""
    return (decontaminate.contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
            .select("doc_id", "item_id", "share"))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return line_dedup.dedup_lines(read_table(spark, base_dir, "documents")).select("doc_id", "text", "removed_lines")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def texts_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that also start earlier, as counts and a checksum."""
    cleaned = suffix_dedup.remove_repeats(read_table(spark, base_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which a seventh of the lengths are off by one."""
    docs = read_table(spark, base_dir, "documents")

    def hashed(n_chars):
        return manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return manifest.build_manifest(docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), hashed(F.col("n_chars")).alias("hash"),
        F.when(tampered, hashed(F.col("n_chars") + 1)).alias("claimed")))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forms of all words of at least six letters that occur five times, in texts of which one word in 199 lacks a letter.

    Which occurrences lose a letter, and which one, follows from a checksum of
    document and word; it gives the corpus misspellings that are known.
    """
    docs = read_table(spark, base_dir, "documents")
    words = docs.select("doc_id", F.explode(spelling.letter_runs(F.col("text"), MIN_WORD_LENGTH)).alias("word"))
    check = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    at = (F.col("check") % F.length("word")).cast("int")
    shorter = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    counts = (words.withColumn("check", check).select(F.when(F.col("check") % 199 == 0, shorter).otherwise(F.col("word")).alias("word"))
              .filter(F.length("word") >= MIN_WORD_LENGTH).groupBy("word").agg(F.count("*").alias("n")))
    return spelling.group_variants(materialize(counts.filter(F.col("n") >= MIN_WORD_COUNT), "vocabulary"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents")
    return lm_score.score_texts(docs.select("doc_id", "text", (~held).alias("training"))).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
