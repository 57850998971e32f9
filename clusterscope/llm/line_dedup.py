"""Removal of passages that earlier documents already hold, by pairwise alignment of lines.

Single lines are often common, so documents meet through runs of lines that are
just long enough to count as a passage.  Every run leads to the first document
that holds it: a passage shared by a million documents gives a million pairs,
not their square, and the first holder of each repeated passage is always
among them.  Each pair is aligned with a patience diff, and aligned blocks with
enough words are deleted from the later document.  So are all other runs of
lines with enough words that the earlier document holds, in any order and
however often either document repeats them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import EXACT_CODES, materialize, slices, span_hashes, utf8_buffers, with_fields

MIN_BLOCK_WORDS = 40
LEAST_SENTENCE_BYTES = 20
STOPS = np.isin(np.arange(256), list(b".!?\n"))
BLOCKS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def patience_blocks(earlier: Sequence[int], later: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned blocks as ranges [start, end) of ``later``, in order.

    Anchors are lines that occur once on either side; the longest run of
    anchors in the same order on both sides is kept and grown in both
    directions while lines agree.
    """
    once_earlier, once_later = Counter(earlier), Counter(later)
    place = {h: i for i, h in enumerate(earlier) if once_earlier[h] == 1}
    anchors = [(j, place[h]) for j, h in enumerate(later) if once_later[h] == 1 and h in place]
    tops, ends, back = [], [], {}
    for k, (_, i) in enumerate(anchors):
        at = bisect_left(tops, i)
        tops[at:at + 1], ends[at:at + 1] = [i], [k]
        back[k] = ends[at - 1] if at else None
    chain, k = [], ends[-1] if ends else None
    while k is not None:
        chain.append(anchors[k])
        k = back[k]
    blocks, low_j, low_i = [], 0, 0
    for j, i in reversed(chain):
        if j < low_j:
            continue
        a, b = j, i
        while a > low_j and b > low_i and later[a - 1] == earlier[b - 1]:
            a, b = a - 1, b - 1
        while j < len(later) and i < len(earlier) and later[j] == earlier[i]:
            j, i = j + 1, i + 1
        if blocks and blocks[-1][1] == a:
            blocks[-1] = (blocks[-1][0], j)
        else:
            blocks.append((a, j))
        low_j, low_i = j, i
    return blocks


def held_blocks(earlier: np.ndarray, later: np.ndarray, words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Ranges [start, end) of ``later``, in order, made of runs of at least ``min_words`` words that ``earlier`` holds.

    Lines are given by their hashes; ``words`` has the number of words of those of ``later``.  The shortest
    runs from each line on and up to each line cover every longer run.
    """
    if not len(earlier) or not len(later):
        return []
    lines, first = np.unique(later, return_index=True)
    at = np.minimum(np.searchsorted(lines, earlier), len(lines) - 1)
    counts = np.where(lines[at] == earlier, words[first[at]], 0)  # a run with a line that only one side has never matches

    def runs(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ends, starts = np.searchsorted(total, total[:-1] + min_words), np.searchsorted(total, total[1:] - min_words, "right") - 1
        down, up = np.flatnonzero(ends <= len(codes)), np.flatnonzero(starts >= 0)
        starts, ends = np.concatenate([down, starts[up]]), np.concatenate([ends[down], up + 1])
        return span_hashes(codes.view(np.uint64), starts, ends), starts, ends

    hashes, starts, ends = runs(later, words)
    held = np.isin(hashes, runs(earlier, counts)[0])
    change = np.bincount(starts[held], minlength=len(later) + 1) - np.bincount(ends[held], minlength=len(later) + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def line_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the lines of all texts end; a line also ends after a sentence that is not very short.

    ``offsets`` starts at the first byte of ``data`` and holds the end of every text.
    """
    stops = np.flatnonzero(STOPS[data])
    before = np.maximum(np.concatenate([[-1], stops[:-1]])[:len(stops)], offsets[np.searchsorted(offsets, stops, "right") - 1] - 1)
    spaced = np.append(data, 0)[stops + 1] == 32
    long = (stops - before > LEAST_SENTENCE_BYTES) & spaced & ~np.isin(stops + 1, offsets)
    return np.unique(np.concatenate([stops[data[stops] == 10] + 1, stops[long] + 2, offsets[1:][np.diff(offsets) > 0]]))


def text_lines(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lists of the hash (without white space at the end) and the number of words of every line of every text."""
    data, offsets = utf8_buffers(texts)
    hashes, words, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for first, last in slices(offsets):
        own, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        ends = line_ends(own, at)
        starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        solid = own > 32
        begins = solid & ~np.concatenate([[False], solid[:-1]])[:len(own)]
        begins[at[:-1][np.diff(at) > 0]] |= solid[at[:-1][np.diff(at) > 0]]
        count = np.concatenate([[0], np.cumsum(begins)])
        solid_end = np.maximum.accumulate(np.where(solid, np.arange(1, len(own) + 1), 0))
        hashes.append(span_hashes(EXACT_CODES[own], starts, np.maximum(solid_end[ends - 1], starts)).view(np.int64))
        words.append((count[ends] - count[starts]).astype(np.int32))
        sizes.append(np.diff(np.searchsorted(ends, at, "right")))
    bounds = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
    return tuple(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (hashes, words))


def line_runs(hashes: pa.ListArray, words: pa.ListArray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the shortest run of at least ``min_words`` words that begins at each line."""
    sizes = hashes.value_lengths().to_numpy(zero_copy_only=False)
    ends = np.repeat(np.cumsum(sizes), sizes)  # where the text of each line ends
    codes = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    total = np.concatenate([[0], np.cumsum(words.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)])
    stops = np.searchsorted(total, total[:-1] + min_words)
    whole = np.flatnonzero(stops <= ends)
    return np.repeat(np.arange(len(sizes)), sizes)[whole], span_hashes(codes, whole, stops[whole]).view(np.int64)


def repeated_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """(key, blocks): for each document, the ranges {start, end} of lines that an earlier document already holds.

    ``docs`` has doc_id and text.  ``key`` is {doc_id, hash of the text}.
    """
    texts = docs.filter("text is not null").select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    key_type = texts.schema["key"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), *text_lines(batch.column("text"))], ["key", "hashes", "words"])

    lines = texts.mapInArrow(split, f"key {key_type}, hashes array<long>, words array<int>")
    one = materialize(lines.groupBy("key").agg(F.first("hashes").alias("hashes"), F.first("words").alias("words")), "line-hashes")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, run = line_runs(batch.column("hashes"), batch.column("words"), min_block_words)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(run)], ["key", "run"])

    each = one.mapInArrow(runs, f"key {key_type}, run long")
    firsts = (each.groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .filter("first < last").select("run", "first"))
    pairs = each.join(firsts, "run").filter("first < key").select("key", "first").distinct()
    aligned = (pairs.join(one, "key").join(one.select(F.col("key").alias("first"), F.col("hashes").alias("earlier")), "first")
               .select("key", "hashes", "words", "earlier"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lists in zip(*(batch.column(c) for c in ("hashes", "words", "earlier"))):
                later, words, earlier = (x.values.to_numpy(zero_copy_only=False) for x in lists)
                blocks = [(a, b) for a, b in patience_blocks(earlier.tolist(), later.tolist()) if words[a:b].sum() >= min_block_words]
                blocks = dict.fromkeys(blocks + held_blocks(earlier, later, words, min_block_words))
                found.append([{"start": a, "end": b} for a, b in blocks])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, BLOCKS)], ["key", "blocks"])

    return (aligned.mapInArrow(align, f"key {key_type}, blocks array<struct<start: int, end: int>>").select("key", F.explode("blocks").alias("block"))
            .groupBy("key").agg(F.collect_set("block").alias("blocks")))


def dedup_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` without the passages that earlier documents hold, plus ``removed_lines``.

    Documents are ordered by doc_id (then by a hash of the text).  A passage is
    a block of whole lines or sentences with at least ``min_block_words`` words.
    The text of a full copy becomes empty; a null text stays null; rows that
    repeat one doc_id and text are treated alike.  A column removed_lines is replaced.
    """
    docs = docs.drop("removed_lines")
    removed = repeated_lines(docs, min_block_words)
    own = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    marked = docs.withColumn("__key__", own).join(removed.toDF("__key__", "__blocks__"), "__key__", "left").drop("__key__")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, blocks = batch.column("text"), batch.column("__blocks__")
            counts, kept = np.zeros(batch.num_rows, np.int32), []
            for i in np.flatnonzero(blocks.is_valid().to_numpy(zero_copy_only=False)):
                data, offsets = utf8_buffers(texts.slice(i, 1))
                data = data[offsets[0]:offsets[1]]
                ends = line_ends(data, offsets - offsets[0])
                gone = np.zeros(len(ends), bool)
                for block in blocks[int(i)].as_py():
                    gone[block["start"]:block["end"]] = True
                counts[i] = gone.sum()
                kept.append(data[~np.repeat(gone, np.diff(ends, prepend=0))].tobytes().decode())
            texts = pc.replace_with_mask(texts, blocks.is_valid(), pa.array(kept, texts.type))
            columns = [texts if name == "text" else batch.column(name) for name in docs_columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*docs_columns, "removed_lines"])

    docs_columns = docs.columns
    return marked.mapInArrow(cut, with_fields(docs.schema, {"removed_lines": "integer"}))
