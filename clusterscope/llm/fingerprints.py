"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts beside it.  Each piece becomes one character of a signature.
The block size (a power of two) is the smallest whose signature has at most 64
characters; a second signature at twice that size lets texts of somewhat
different length be compared.  Fingerprints are compared by edit distance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import BYTE_CODES, mix, with_fields

WINDOW = 7
LONGEST = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the (up to) seven bytes that end at each byte."""
    codes = BYTE_CODES[data] ^ (data.astype(np.uint64) << np.uint64(17))
    rolled = codes.copy()
    for back in range(1, min(WINDOW, len(data))):
        rolled[back:] += codes[:-back] * np.uint64(2 * back + 1)
    return mix(rolled)


def fingerprint(text: str) -> str:
    """``block:signature:signature at twice the block``; an empty text gives ``1::``."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return "1::"
    hashes = window_hashes(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    bits = max(0, (len(data) // LONGEST).bit_length() - 2)
    cuts = np.flatnonzero((hashes & np.uint64((1 << bits) - 1)) == 0)
    while bits and len(cuts) < LONGEST:
        bits -= 1
        cuts = np.flatnonzero((hashes & np.uint64((1 << bits) - 1)) == 0)
    while len(cuts) >= LONGEST:
        bits += 1
        cuts = cuts[(hashes[cuts] & np.uint64((1 << bits) - 1)) == 0]
    coarse = cuts[(hashes[cuts] & np.uint64((2 << bits) - 1)) == 0]

    def signature(ends: np.ndarray) -> str:
        bounds = np.unique(np.concatenate([[0], ends + 1, [len(data)]]))
        pieces = mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(58)
        return ALPHABET[pieces.astype(np.int64)].tobytes().decode()

    return f"{1 << bits}:{signature(cuts)}:{signature(coarse)}"


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1: edit distance at a block size that both have, else 0.

    Equal fingerprints have 1.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    block_a, block_b = a[0].cast("double"), b[0].cast("double")

    def closeness(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    return (F.when(left == right, 1.0)
            .when(block_a == block_b, closeness(a[1], b[1]))
            .when(block_a == 2 * block_b, closeness(a[1], b[2]))
            .when(block_b == 2 * block_a, closeness(a[2], b[1]))
            .otherwise(0.0))


def fingerprint_documents(docs: DataFrame, result: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` (null: empty) in ``result``, which replaces a column of that name."""
    docs = docs.drop(result)
    schema = with_fields(docs.schema, {result: "string"})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t or "") for t in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], schema.names)

    return docs.mapInArrow(apply, schema)


def compare_with_edits(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprints of every text, of an edited copy and of the next document, with their likeness.

    ``edit`` makes the copy from a text and the next document's text.  Columns:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.  The next document is the one with the next larger
    doc_id; the last document is followed by the first.  Rows with one doc_id
    follow each other by text; a null id comes first and a null text is empty.

    Ids are dealt into ranges by sampled bounds.  Each range also gets the first
    document of the following range as a guest, so every range is one sorted
    stream with one row of look-ahead.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / (2 * parts) for i in range(1, 2 * parts)], 0.1 / parts)))
    chunks = Bucketizer(splits=[-math.inf, *(bounds or [0.0]), math.inf], inputCol="place", outputCol="chunk")
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    rows = chunks.transform(rows.withColumn("place", place)).withColumn("chunk", F.col("chunk").cast("int")).drop("place")
    firsts = sorted(tuple(r) for r in rows.groupBy("chunk").agg(F.min("doc_id"), F.max(F.col("doc_id").isNull())).collect())
    if not firsts:
        firsts = [(0, None, True)]
    before = {c: firsts[i - 1][0] for i, (c, _, _) in enumerate(firsts)}
    guests = spark.createDataFrame([(None if null else first, before[c]) for c, first, null in firsts],
                                   "first_id long, before int")
    guests = (rows.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first_id")))
              .groupBy("doc_id", "before").agg(F.min("text").alias("text")))
    stream = (rows.withColumn("guest", F.lit(False))
              .unionByName(guests.select("doc_id", "text", F.col("before").alias("chunk"), F.lit(True).alias("guest")))
              .repartition("chunk").sortWithinPartitions("chunk", "guest", "doc_id", "text"))

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "next_fingerprint string")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest"))):
                own = fingerprint(text)
                if held and not held[3]:
                    edited = edit(held[1], text)
                    out.append((held[0], len(held[1]), hashlib.sha256(edited.encode()).hexdigest(),
                                held[2], fingerprint(edited), own))
                held = doc_id, text, own, guest
            if out:
                kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    return stream.mapInArrow(compare, schema).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def replace_tail(text: str, following: str) -> str:
    """A text whose last quarter gives way to as many characters from the start of another."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]
