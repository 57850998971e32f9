"""Removal of repeated byte strings by sorting sampled suffixes across the cluster.

Sorting every suffix of a corpus would multiply its size, so the work is done
in two sorts that together decide every position exactly:

1. Every window of 100 bytes is assigned to the least-hashed 32-byte string in
   it (its anchor).  Neighbouring windows with one anchor form a segment.
   Segments are range-partitioned by sampled splitters, sorted locally and
   compared with their neighbours.  A segment equal to an earlier one is
   repeated as a whole; a segment whose anchor is unique repeats nothing.
2. Only windows of the remaining segments are sorted as suffixes, by the
   hashes of their first and second half, and compared in the same way, also
   across the boundaries of the partitions.

The local sort is Spark's, which spills to disk, so no bucket must fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import EXACT_CODES, materialize, mix, span_hashes, utf8_buffers

LENGTH = 100
ANCHOR = 32
POSITION_BITS = np.uint64(32)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, content hash, first window, windows) of each run of windows with one anchor."""
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 4
    codes = EXACT_CODES[data]
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(codes, at, at + ANCHOR)
    # The upper half of the hash decides; ties go to the leftmost.
    least = (hashes >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    anchors = (least & np.uint64((1 << 32) - 1)).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(firsts, windows))
    anchor = anchors[firsts]
    content = mix(span_hashes(codes, firsts, firsts + counts + LENGTH - 1) + (anchor - firsts).astype(np.uint64))
    return hashes[anchor].view(np.int64), content.view(np.int64), firsts, counts


def neighbour_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted segments, those that are repeated (copy) or must be compared window by window.

    The first row and the last run of a partition may continue elsewhere, so they are always compared.
    """
    columns = ["doc_id", "tag", "start", "windows"]
    held = None  # the head of the last run: its row, keys, position, and whether it must be compared
    for batch in batches:
        a, g, doc, tag, start = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "content", "doc_id", "tag", "start"))
        if not len(a):
            continue
        new = np.concatenate([[held is None or (a[0], g[0]) != held["keys"]], (a[1:] != a[:-1]) | (g[1:] != g[:-1])])
        heads = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        same = np.zeros(len(a), bool)  # rows that repeat the head's own position
        inner = run >= 0
        head_of = heads[np.maximum(run, 0)] if len(heads) else np.zeros(len(a), int)
        same[inner] = ((doc == doc[head_of]) & (tag == tag[head_of]) & (start == start[head_of]))[inner]
        if held is not None and not inner.all():
            same[~inner] = ((doc == held["at"][0]) & (tag == held["at"][1]) & (start == held["at"][2]))[~inner]
        out = [batch.select(columns).filter(pa.array(~new & ~same))]
        flags = [np.ones(out[0].num_rows, bool)]
        if len(heads):
            before = np.concatenate([[held is None or a[heads[0]] == held["keys"][0]], a[heads[1:]] == a[heads[:-1]]])
            if held is not None and (held["open"] or before[0]):
                out.append(held["row"])
                flags.append(np.zeros(1, bool))
            after = np.concatenate([before[1:], [False]])
            chosen = heads[:-1][(before | after)[:-1]]
            out.append(batch.select(columns).take(pa.array(chosen)))
            flags.append(np.zeros(len(chosen), bool))
            last = int(heads[-1])
            held = {"row": batch.select(columns).slice(last, 1), "keys": (a[last], g[last]),
                    "at": (doc[last], tag[last], start[last]), "open": bool(before[-1])}
        for part, flag in zip(out, flags):
            if part.num_rows:
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(flag)], [*columns, "copy"])
    if held is not None:
        yield pa.RecordBatch.from_arrays([*held["row"].columns, pa.array([False])], [*columns, "copy"])


def repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """(doc_id, tag, start) of every suffix whose first LENGTH bytes also start earlier.

    ``suffixes``: doc_id, tag, start and the hashes ``left`` and ``right`` of the two halves.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "tag", "start", "left", "right", "edge"]
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y, doc, tag, start = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("left", "right", "doc_id", "tag", "start"))
            if last is None:
                yield pa.RecordBatch.from_arrays([*batch.slice(0, 1).select(names[:5]).columns, pa.array([1], pa.int32())], names)
            # A row repeats if the row before has the same bytes; equal rows of one position are passed over.
            prior = last or (None,) * 5
            equal = np.concatenate([[(x[0], y[0]) == prior[:2]], (x[1:] == x[:-1]) & (y[1:] == y[:-1])])
            place = np.concatenate([[(doc[0], tag[0], start[0]) == prior[2:]],
                                    (doc[1:] == doc[:-1]) & (tag[1:] == tag[:-1]) & (start[1:] == start[:-1])])
            found = batch.select(names[:5]).filter(pa.array(equal & ~place))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(np.zeros(found.num_rows, np.int32))], names)
            last, tail = (x[-1], y[-1], doc[-1], tag[-1], start[-1]), batch.slice(batch.num_rows - 1, 1)
        if last is not None:
            yield pa.RecordBatch.from_arrays([*tail.select(names[:5]).columns, pa.array([2], pa.int32())], names)

    keys = ["left", "right", "doc_id", "tag", "start"]
    doc_type = suffixes.schema["doc_id"].dataType.simpleString()
    compared = materialize(
        suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .mapInArrow(compare, f"doc_id {doc_type}, tag int, start long, left long, right long, edge int"), "suffixes")
    # Two rows per partition: the first row of one repeats if the last row of the one before has the same bytes.
    edges = compared.filter("edge > 0").collect()
    edges.sort(key=lambda r: (r.left, r.right, r.doc_id, r.tag, r.start, -r.edge))
    crossing = [(b.doc_id, b.tag, b.start) for a, b in zip(edges, edges[1:])
                if b.edge == 1 and (a.left, a.right) == (b.left, b.right) and (a.doc_id, a.tag, a.start) != (b.doc_id, b.tag, b.start)]
    extra = suffixes.sparkSession.createDataFrame(crossing, f"doc_id {doc_type}, tag int, start long")
    return compared.filter("edge = 0").select("doc_id", "tag", "start").union(extra)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): ``docs`` (doc_id, text) without repeated strings of 100 bytes.

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    document with a smaller doc_id, or further ahead in its own.  Strings do not
    cross documents and are judged on the input.  ``removed`` holds the maximal
    removed runs {start, end}; ``kept`` the remaining bytes.  A null text is
    empty, a null doc_id counts as the least.  Documents with one doc_id follow
    each other by a hash of the text; rows that repeat both are treated alike.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    least = F.lit(-(1 << 63)).cast(doc_type)
    texts = docs.select(F.coalesce("doc_id", least).alias("doc_id"), F.hash("text").alias("tag"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffers(batch.column("text"))
            for first in range(0, batch.num_rows, 500):
                parts = [segments(data[a:b]) for a, b in zip(offsets[first:first + 500], offsets[first + 1:first + 501])]
                rows = np.repeat(np.arange(first, first + len(parts)), [len(p[0]) for p in parts])
                if len(rows):
                    anchor, content, start, windows = (np.concatenate(c) for c in zip(*parts))
                    owner = batch.select(["doc_id", "tag"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(content), *owner.columns, pa.array(start), pa.array(windows.astype(np.int32))],
                        ["anchor", "content", "doc_id", "tag", "start", "windows"])

    keys = ["anchor", "content", "doc_id", "tag", "start"]
    pieces = texts.mapInArrow(cut, f"anchor long, content long, doc_id {doc_type}, tag int, start long, windows int")
    states = materialize(pieces.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        neighbour_states, f"doc_id {doc_type}, tag int, start long, windows int, copy boolean"), "segments")

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffers(batch.column("text"))
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                starts = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs]))
                codes = EXACT_CODES[data[offsets[i]:offsets[i + 1]]]
                half = LENGTH // 2
                owner = batch.select(["doc_id", "tag"]).take(pa.array(np.full(len(starts), i)))
                yield pa.RecordBatch.from_arrays(
                    [*owner.columns, pa.array(starts), *(pa.array(span_hashes(codes, starts + s, starts + s + half).view(np.int64))
                                                         for s in (0, half))], ["doc_id", "tag", "start", "left", "right"])

    runs = states.filter("not copy").groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    suffixes = texts.join(runs, ["doc_id", "tag"]).mapInArrow(
        open_windows, f"doc_id {doc_type}, tag int, start long, left long, right long")
    single = repeated_suffixes(suffixes).select("doc_id", "tag", "start", F.lit(1).alias("windows"))
    spans = (states.filter("copy").select("doc_id", "tag", "start", "windows").union(single)
             .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffers(batch.column("text"))
            sizes, removed, kept = np.diff(offsets), [], []
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                change = np.zeros(len(own) + 2, np.int64)
                for r in runs or ():
                    change[r["start"]] += 1
                    change[r["start"] + r["windows"] + LENGTH - 1] -= 1
                gone = np.cumsum(change)[:len(own)] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                removed.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(removed, SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, ["doc_id", "tag"], "left").mapInArrow(
        remove, f"doc_id {doc_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    ).withColumn("doc_id", F.when(F.col("doc_id") != least, F.col("doc_id")))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
