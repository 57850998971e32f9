"""Language identification with a sparse multinomial logistic model on character n-grams.

Features are hashed character n-grams of one to three characters with TF-IDF
weights.  Document frequencies are counted over every training document; the
weights are fitted with FTRL and elastic-net penalties on a bounded sample;
a temperature fitted on other sampled documents calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm import ftrl
from clusterscope.llm.text import slices, utf8_buffers, with_fields

BITS = 14
MAX_TRAINING_ROWS = 6_000
SETTINGS = ftrl.FtrlSettings(alpha=1.0, beta=1.0, l1=0.01, l2=0.01, epochs=4)
UNDETERMINED = "und"
FOLDED = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0x250)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Class names, inverse document frequencies, weights (features x classes) and temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text, how often each hashed n-gram of one to three characters occurs in it."""
    data, offsets = utf8_buffers(texts)
    for first, last in slices(offsets):
        start = offsets[first]
        part = data[start:offsets[last]]
        chars = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
        low = chars < len(FOLDED)
        chars[low] = FOLDED[chars[low]]
        cuts = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[offsets[first:last + 1] - start]
        grams, keys = [], chars
        for length in (1, 2, 3):
            if length > 1:
                keys = keys[:-1] * np.uint32(0x01000193) + chars[length - 1:]
            grams.append(((keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.bincount(np.concatenate([g[a:max(a, b - n)] for n, g in enumerate(grams)]), minlength=1 << BITS)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and how many of them hold each hashed n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for counts in ngram_counts(batch.column(0)):
                seen += counts > 0
                total += 1
        index = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(index, -1)), pa.array(np.append(seen[index], total))], ["feature", "n"])

    found = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = {r.feature: r.n for r in found.collect()}
    frequencies = np.zeros(1 << BITS)
    total = table.pop(-1, 0)
    frequencies[list(table)] = list(table.values())
    return total, frequencies


def tfidf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values (of length 1 together) of a text's features."""
    index = np.flatnonzero(counts)
    values = np.log1p(counts[index]) * idf[index]
    return index, values / max(np.sqrt(values @ values), 1e-12)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that makes the true classes likeliest."""
    def loss(temperature: float) -> float:
        p = ftrl.probabilities(logits / temperature)
        return -np.log(np.maximum(p[np.arange(len(p)), classes], 1e-12)).mean()

    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def fit_language_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                       settings: ftrl.FtrlSettings = SETTINGS) -> LanguageModel:
    """Fit on ``docs`` (doc_id, text, lang); rows without a language or without a letter are ignored.

    Document frequencies use every remaining row.  Weights use at most
    ``max_rows`` documents, chosen by a hash of their id; a fifth of them only
    sets the temperature.  Without rows the model knows no language.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    total, frequencies = document_frequencies(known)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    ids = (known.select("doc_id").filter("doc_id is not null").distinct().withColumn("rank", F.xxhash64("doc_id"))
           .orderBy("rank", "doc_id").limit(max_rows))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, names = [], []
        for batch in batches:
            names += batch.column("lang").to_pylist()
            rows += [tfidf(counts, idf) for counts in ngram_counts(batch.column("text"))]
        if not rows:
            return
        languages = sorted(set(names))
        classes = np.array([languages.index(n) for n in names])
        tuning = np.arange(len(rows)) % 5 == 4
        targets = np.eye(len(languages))[classes]
        fitting = np.flatnonzero(~tuning)
        if len(languages) == 1:
            weights, temperature = np.zeros((1 << BITS, 1)), 1.0
        else:
            weights = ftrl.fit([rows[i] for i in fitting], targets[fitting], 1 << BITS, settings)
            tuned = np.flatnonzero(tuning) if tuning.any() else fitting
            temperature = fit_temperature(np.stack([rows[i][1] @ weights[rows[i][0]] for i in tuned]), classes[tuned])
        for k, language in enumerate(languages):
            yield pa.RecordBatch.from_arrays(
                [pa.array([language]), pa.array([temperature]), pa.array([weights[:, k].astype(np.float32).tobytes()])],
                ["lang", "temperature", "weights"])

    sample = (known.join(F.broadcast(ids), "doc_id").repartition(1).sortWithinPartitions("rank", "doc_id", "lang", "text")
              .select("text", "lang"))
    fitted = sorted(sample.mapInArrow(train, "lang string, temperature double, weights binary").collect())
    weights = [np.frombuffer(r.weights, np.float32) for r in fitted]
    return LanguageModel(tuple(r.lang for r in fitted), idf.astype(np.float32),
                         np.stack(weights, 1) if fitted else np.zeros((1 << BITS, 0), np.float32),
                         fitted[0].temperature if fitted else 1.0)


def predict_language(docs: DataFrame, model: LanguageModel, language: str = "lang_pred",
                     score: str = "lang_score") -> DataFrame:
    """``docs`` with the likeliest language of ``text`` and its probability, in one pass.

    A text that is null or has no letter, and any text if the model knows no
    language, is ``und`` with score 0.  Input columns with the names of the
    two results are replaced.
    """
    docs = docs.drop(language, score).withColumn("__letters__", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.columns[:-1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            letters = batch.column("__letters__").to_pylist()
            for i, counts in enumerate(ngram_counts(batch.column("text"))):
                if letters[i] and model.languages:
                    index, values = tfidf(counts, model.idf)
                    p = (ftrl.probabilities(values @ model.weights[index] / model.temperature)
                         if len(model.languages) > 1 else np.ones(1))
                    names[i], scores[i] = model.languages[best := int(p.argmax())], p[best]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)], [*kept, language, score])

    return docs.mapInArrow(apply, with_fields(docs.drop("__letters__").schema, {language: "string", score: "double"}))
