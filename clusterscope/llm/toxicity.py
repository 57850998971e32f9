"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal on a bounded sample of labelled
documents; its L1 penalty leaves a few hundred weights, which are broadcast.
Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm import ftrl
from clusterscope.llm.text import mix, slices, utf8_buffers, with_fields, word_hashes

BITS = 18
MAX_TRAINING_ROWS = 20_000
SETTINGS = ftrl.FtrlSettings(alpha=1.0, beta=1.0, l1=10.0, l2=0.1, epochs=4)


def gram_features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature index and row of every word, word pair and pair with one word skipped."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    features, rows = [words], [row]
    for gap, salt in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        if len(words) > gap:
            same = row[gap:] == row[:-gap]
            features.append(mix(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(salt))[same])
            rows.append(row[gap:][same])
    return (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, features, row within the slice) for slices of a column of texts."""
    data, offsets = utf8_buffers(texts)
    for first, last in slices(offsets):
        start = offsets[first]
        yield first, last, *gram_features(*word_hashes(data[start:offsets[last]], offsets[first:last + 1] - start))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                 settings: ftrl.FtrlSettings = SETTINGS) -> dict[int, float]:
    """Nonzero weights by feature index; index 2**BITS is the intercept.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; other rows are ignored).  At most ``max_rows`` labelled
    documents are used, chosen by a hash of their id; they fit in one task.
    Without any, the result is empty and every score is 0.5.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .withColumn("rank", F.xxhash64("doc_id")).orderBy("rank", "doc_id").limit(max_rows))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, targets = [], []
        for batch in batches:
            targets += batch.column("toxic").to_pylist()
            for first, last, features, row in text_features(batch.column("text")):
                cuts = np.searchsorted(keys := np.unique(row * (1 << BITS) + features), np.arange(last - first + 1) << BITS)
                for i in range(last - first):
                    index = np.append(keys[cuts[i]:cuts[i + 1]] & ((1 << BITS) - 1), 1 << BITS)
                    rows.append((index, np.ones(len(index))))
        if rows:
            weights = ftrl.fit(rows, np.array(targets, float)[:, None], (1 << BITS) + 1, settings)[:, 0]
            index = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(weights[index])], ["feature", "weight"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("rank", "doc_id", "text", "toxic").repartition(1).sortWithinPartitions("rank", "doc_id", "text"))
    fitted = sample.mapInArrow(train, "feature long, weight double").collect()
    return {r.feature: r.weight for r in fitted}


def score_toxicity(docs: DataFrame, weights: dict[int, float], text: str = "text",
                   score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` between 0 and 1, which replaces one of that name.

    A feature counts once per text, however often it occurs.  An empty or null
    text gets the score of the intercept alone.
    """
    docs = docs.drop(score) if score != text else docs
    table = np.zeros((1 << BITS) + 1)
    table[list(weights)] = list(weights.values())
    shipped = docs.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped.value
        for batch in batches:
            logits = np.full(batch.num_rows, float(table[-1]))
            for first, last, features, row in text_features(batch.column(text)):
                hit = np.flatnonzero(table[features])
                keys = np.unique(row[hit] * (1 << BITS) + features[hit])
                logits[first:last] += np.bincount(keys >> BITS, table[keys & ((1 << BITS) - 1)], last - first)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ftrl.probabilities(logits[:, None])[:, 0])], [*batch.schema.names, score])

    return docs.mapInArrow(apply, with_fields(docs.schema, {score: "double"}))
