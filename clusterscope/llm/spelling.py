"""Grouping of spelling variants: words one edit apart, and the commoner form that each rare one belongs to.

A word is a point whose coordinates are how often it has each letter.  One
replaced letter takes one count up and another down by one; one letter more
takes one count up.  So each word is searched for twice: among the words of its
own length, where the counts may be one up and one down, and among those one
letter longer, where they may only be one up.  A k-d tree, fitted on a bounded
sample, deals all words out to boxes, and each search only goes to the boxes
within that reach.  In a box a second k-d tree finds the words in reach, whose
letters are then compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import materialize

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OTHERS = 6  # counts shared by the letters beyond a to z
WIDTH = len(SMALL) + OTHERS + 1
SAMPLE_ROWS = 1 << 16
BOX_WORDS = 4096
MOST_BOXES = 4096
LEAF_WORDS = 16
DOMINANCE = 5


def letter_runs(text: Column, min_length: int) -> Column:
    """All maximal runs of at least ``min_length`` letters, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))


def coordinates(words: list[str]) -> np.ndarray:
    """One row per word: how often it has each letter, and its length."""
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    plain = (codes >= ord("a")) & (codes <= ord("z"))
    place = np.where(plain, codes - ord("a"), len(SMALL) + codes % OTHERS)
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * WIDTH + place, minlength=len(words) * WIDTH).reshape(-1, WIDTH)
    counts[:, -1] = lengths
    return counts.astype(np.int32)


@dataclass(frozen=True)
class Split:
    """A node of a k-d tree: points up to ``at`` in one coordinate lie to the left."""

    axis: int
    at: int
    left: Split | int
    right: Split | int


def grow(points: np.ndarray, size: int) -> tuple[Split | int, list[np.ndarray]]:
    """A k-d tree whose leaves hold at most ``size`` points (more only if they are equal), and the rows in each leaf."""
    leaves: list[np.ndarray] = []

    def split(rows: np.ndarray) -> Split | int:
        inside = points[rows]
        if len(rows) > size and len(spread := np.flatnonzero(inside.min(0, initial=1 << 30) < inside.max(0, initial=0))):
            axis = int(spread[inside[:, spread].astype(float).var(0).argmax()])
            values = inside[:, axis]
            at = min(int(np.median(values)), int(values.max()) - 1)
            return Split(axis, at, split(rows[values <= at]), split(rows[values > at]))
        leaves.append(rows)
        return len(leaves) - 1

    return split(np.arange(len(points))), leaves


def in_reach(tree: Split | int, points: np.ndarray, downs: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf whose box may hold a near word of some points, with the rows of these points.

    A near word has the length given in the point, at most one letter that the
    point lacks, and lacks at most ``downs`` of its letters.
    """
    waiting = [(tree, np.arange(len(points)), np.zeros(len(points)), np.zeros(len(points)), {})]
    while waiting:
        node, rows, up, down, box = waiting.pop()
        if not isinstance(node, Split):
            yield node, rows
            continue
        x = points[rows, node.axis]
        low, high = box.get(node.axis, (-np.inf, np.inf))
        for child, start, end in ((node.left, low, node.at), (node.right, node.at + 1, high)):
            more = up + np.maximum(start - x, 0) - np.maximum(low - x, 0)
            less = down + np.maximum(x - end, 0) - np.maximum(x - high, 0)
            near = (more <= 1) & (less <= downs) if node.axis < WIDTH - 1 else (x >= start) & (x <= end)
            if near.any():
                waiting.append((child, rows[near], more[near], less[near], {**box, node.axis: (start, end)}))


def homes(tree: Split | int, points: np.ndarray) -> np.ndarray:
    """The leaf that each point lies in."""
    leaf, waiting = np.zeros(len(points), np.int64), [(tree, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, Split):
            left = points[rows, node.axis] <= node.at
            waiting += [(node.left, rows[left]), (node.right, rows[~left])]
        else:
            leaf[rows] = node
    return leaf


def letters(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one replaced letter, or one more in ``b``, tells the words in the rows of a and b apart."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= a.shape[1]


def fit_boxes(vocabulary: DataFrame) -> Split | int:
    """A k-d tree that deals the words out to boxes of about ``BOX_WORDS`` words, at most ``MOST_BOXES`` boxes.

    It is fitted on up to ``SAMPLE_ROWS`` words, chosen by a hash; all words
    are dealt out by it.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in coordinates(batch.column(0).to_pylist())], pa.binary())], ["at"])

    total = vocabulary.count()
    chosen = vocabulary.orderBy(F.xxhash64("word"), "word").limit(SAMPLE_ROWS).select("word")
    points = np.frombuffer(b"".join(r["at"] for r in chosen.mapInArrow(measure, "at binary").collect()), np.int32).reshape(-1, WIDTH)
    boxes = min(MOST_BOXES, ceil(total / BOX_WORDS)) or 1
    return grow(points, ceil(len(points) / boxes))[0]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of a word and a near word with that word's count: word, near, near_n."""
    tree = fit_boxes(vocabulary)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = coordinates(batch.column("word").to_pylist())
            home = homes(tree, points)
            for more in (0, 1):
                points[:, -1] += more
                for box, rows in in_reach(tree, points, 1 - more):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), box)), pa.array(points[rows, -1]), *batch.take(pa.array(rows)).columns,
                         pa.array((home[rows] == box) & (more == 0))], ["box", "length", "word", "n", "lives"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, length), box in groupby(rows, itemgetter(0, 1)):
            box = list(box)
            living = [row[2:4] for row in box if row[4]]
            if not living:
                continue
            words, points = letters([w for w, _ in living]), coordinates([w for w, _ in living])
            local, leaves = grow(points, LEAF_WORDS)
            for more in (0, 1):
                searching = [row[2:4] for row in box if len(row[2]) == length - more]
                if not searching:
                    continue
                texts, at = letters([w for w, _ in searching]), coordinates([w for w, _ in searching])
                at[:, -1] = length
                for leaf, found in in_reach(local, at, 1 - more):
                    held = leaves[leaf]
                    i, j = np.nonzero(np.abs(at[found][:, None] - points[held]).sum(2) <= 2 - more)
                    same = one_edit(texts[found[i]], words[held[j]])
                    pairs = [(searching[a], living[b]) for a, b in zip(found[i[same]], held[j[same]])]
                    if pairs:
                        pairs += [(b, a) for a, b in pairs] if more else []
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*((a, b, n) for (a, _), (b, n) in pairs))],
                                                         ["word", "near", "near_n"])

    dealt = vocabulary.select("word", "n").mapInArrow(deal, "box long, length int, word string, n long, lives boolean")
    return dealt.repartition("box", "length").sortWithinPartitions("box", "length").mapInArrow(compare, "word string, near string, near_n long")


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """The form and root of every word of a table of distinct words and their counts (word, n).

    A word's form is the most frequent word one edit away (ties: the smallest
    by code point), if it occurs at least five times as often as the word.
    Roots come from following forms to the last.  Words without a form are
    their own root.  The result has word, form, root, n, n_near and form_n;
    rows without a word are left out, and an empty table gives no rows.
    """
    vocabulary = vocabulary.filter(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n"))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= DOMINANCE * F.col("n")
    forms = materialize(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    # Counts grow fivefold with every step, which bounds the longest chain;
    # each round doubles how far a link reaches.
    links = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = ceil(log(max(forms.agg(F.max("n")).first()[0] or 1, DOMINANCE), DOMINANCE))
    for _ in range(steps.bit_length()):
        onward = links.select(F.col("word").alias("at"), F.col("root").alias("next"))
        links = materialize(links.join(onward, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return (forms.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
