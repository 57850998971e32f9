"""Helpers shared by the text operators: Arrow text buffers, word hashes, written tables.

Texts are processed as the UTF-8 bytes that Arrow already holds, a quarter
of a megabyte at a time, so memory stays flat however large an Arrow batch is.
A null text is an empty text everywhere.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 18
RADIX = 0x9E3779B97F4A7C15
RADIX_INVERSE = pow(RADIX, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code per byte, equal for both cases of a letter, and whether it belongs to words."""
    folded = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)])
    word = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return mix(folded.astype(np.uint64) + np.uint64(1)), word


BYTE_CODES, WORD_BYTES = _byte_codes()
# Codes that tell all bytes apart: the case of a letter counts.
EXACT_CODES = mix(np.arange(256, dtype=np.uint64) + np.uint64(257))


class Powers:
    """Powers of an odd 64-bit number, kept for slices of the usual size; longer texts get theirs anew."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            size = 1 << int(n).bit_length()
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            powers = np.multiply.accumulate(steps)
            if size > 4 * SLICE_BYTES:
                return powers[:n]
            self.values = powers
        return self.values[:n]


POWERS = Powers(RADIX)
INVERSE_POWERS = Powers(RADIX_INVERSE)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the offset where each begins (and the last ends)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of a sequence of codes, equal wherever the spans are equal."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * POWERS.upto(len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * INVERSE_POWERS.upto(len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run of letters, digits or non-ASCII bytes, ignoring ASCII case).

    Returns the hashes in text order and, for every row, where its words begin
    (with one more entry for the end).  ``offsets`` starts at the first byte of ``data``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTES[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[inside[cut] & inside[cut + 1]]  # words of two texts that touch
    begins[joined] = True
    stops[joined - 1] = True
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    return span_hashes(BYTE_CODES[data], starts, ends), np.searchsorted(starts, offsets)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart for evaluation: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_fields(schema: StructType, fields: dict[str, str | DataType]) -> StructType:
    """A schema with further fields at its end."""
    wider = StructType(list(schema.fields))
    for name, kind in fields.items():
        wider = wider.add(name, kind)
    return wider


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` names it.

    Only a local session without that setting gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows starts from the files, so a lost executor costs no more than
    its own tasks, and later steps reuse the result.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
