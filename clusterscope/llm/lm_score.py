"""Scoring of texts with a language model that mixes predictions of single bits.

A text is a row of words and an end.  Up to two bits say how the next word is
chosen: among those that followed the word before it in the training texts, by
their counts; if not, among all their words; if not, it is spelled, each
byte after the two before it.  Each bit is predicted by several counters, found by a hash of what is
known so far (the word before, how common it is, how the last words were
chosen, and so on).  The predictions are mixed in the logistic domain, by a set
of weights that the context selects and that is refined after every bit.
A word's probability is the sum over all ways to choose it, and only unknown
words are spelled, so those of all texts never add up to more than one.

The counts of words and pairs come from all training texts and grow with
them, so no task ever holds them all.  Texts are taken in chunks; a chunk
sends each distinct word and pair once, to the range of hashes that counts it,
and gets the totals back.  A very frequent word costs one entry per chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import BYTE_CODES, RADIX, materialize, mix, slices, span_hashes, utf8_buffers

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])  # the white space between words
LOWER = np.array([32 if SPACES[b] else ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
PAIRS = 1 << 10  # two bytes, of which the last five bits count
END = np.uint64(0x5BD1E995A3C59AC2)
CHUNK_BYTES = 4_000_000
RANGE_BYTES = 1 << 24  # text per range of hashes and per task that scores; the counts of a range fit into one task
SLOTS = 1 << 16
CONTEXTS = 4
GATES = 32
RATE = 0.01
ABREAST = 4096  # texts whose weights are refined side by side
LEAST = -200.0  # log10 of the smallest probability that is mixed as such
TEXTS = "ids array<long>, training array<boolean>, ends array<int>, sizes array<int>, end int, codes binary, spelling binary, marks binary"
CHUNK = f"chunk string, {TEXTS}, rests binary"
COUNTED = f"{TEXTS}, word_totals binary, pair_totals binary, n_words long"


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in small letters with one space before the first and after each, and where each begins.

    ``offsets`` starts at the first byte of ``data``.
    """
    return np.insert(LOWER[data], offsets, 32), offsets[:-1] + np.arange(1, len(offsets))


def letter_events(low: np.ndarray) -> np.ndarray:
    """For every byte but the first a number for the two bytes before it and itself; what lies before a space doesn't count."""
    last = low[:-1].astype(np.int32)
    older = np.where(last == 32, 32, np.concatenate([last[:1], last[:-1]]))
    return ((older & 31) << 13) + ((last & 31) << 8) + low[1:]


def fit_spelling(docs: DataFrame) -> np.ndarray:
    """log10 of the chance of each byte after the two before it, over all training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(PAIRS << 8, np.int64)
        for batch in batches:
            data, offsets = utf8_buffers(batch.column(0))
            for first, last in slices(offsets):
                low, _ = spaced(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                seen += np.bincount(letter_events(low), minlength=len(seen))
        events = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(events), pa.array(seen[events])], ["event", "n"])

    counts = np.full(PAIRS << 8, 0.01)
    found = docs.filter("training").select("text").mapInArrow(count, "event long, n long").groupBy("event").agg(F.sum("n").alias("n"))
    for r in found.collect():  # at most 262,144 rows
        counts[r.event] += r.n
    counts = counts.reshape(PAIRS, 256)
    return np.log10(counts / counts.sum(1, keepdims=True)).ravel()


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next, so that leading zeros and sorted hashes take little room."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def arrow_schema(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_())}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def chunks(docs: DataFrame, spelling: np.ndarray) -> DataFrame:
    """Texts as codes of words, some megabytes to a row, with what it costs to spell each word.

    ``marks`` and ``rests`` are the two halves of the words' hashes.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffers(batch.column("text"))
            for first, last in slices(offsets, CHUNK_BYTES):
                cuts = offsets[first:last + 1] - offsets[first]
                low, begins = spaced(data[offsets[first]:offsets[last]], cuts)
                starts, ends = np.flatnonzero((low[:-1] == 32) & (low[1:] != 32)) + 1, np.flatnonzero((low[:-1] != 32) & (low[1:] == 32)) + 1
                bounds = np.append(np.searchsorted(starts, begins), len(starts))
                costs = np.concatenate([[0.0, 0.0], np.cumsum(spelling[letter_events(low)])])
                hashes = np.insert(span_hashes(BYTE_CODES[low], starts, ends), bounds[1:], END)
                spelled = np.insert(costs[ends + 1] - costs[starts], bounds[1:], 0.0)
                words, at, codes, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                order = np.lexsort((words, -counts))  # frequent words get small codes, which compress better
                words, at, codes = words[order], at[order], np.argsort(order)[codes]
                yield pa.RecordBatch.from_pylist([{
                    "chunk": uuid.uuid4().hex, "ids": batch.column("doc_id")[first:last].to_pylist(),
                    "training": batch.column("training")[first:last].to_pylist(), "ends": (bounds[1:] + np.arange(1, last - first + 1)).tolist(),
                    "sizes": np.diff(cuts).tolist(), "end": int(np.flatnonzero(words == END)[0]), "codes": pack(codes.astype(np.uint32)),
                    "spelling": pack(np.round(-10 * spelled[at]).astype(np.uint32)), "marks": pack((words >> np.uint64(32)).astype(np.uint32)),
                    "rests": pack(words.astype(np.uint32))}], arrow_schema(CHUNK))

    return docs.select("doc_id", "training", "text").mapInArrow(encode, CHUNK)


@dataclass(frozen=True)
class Words:
    """The words of a chunk in order: code, code of the word before, place in the list of pairs, and whether the text is for training."""

    codes: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Words:
        codes, ends = unpack(row["codes"], np.uint32).astype(np.int64), np.array(row["ends"])
        starts = np.concatenate([[0], ends[:-1]])
        before = np.concatenate([[0], codes[:-1]])
        before[starts] = row["end"]
        return cls(codes, before, *np.unique((before << 32) + codes, return_inverse=True), np.repeat(np.array(row["training"]), ends - starts))

    def pair_keys(self, marks: np.ndarray) -> np.ndarray:
        """A 64-bit hash of every pair of the list, given 32 bits of each word's hash."""
        return mix(marks[self.pairs >> 32] * np.uint64(RADIX) + marks[self.pairs & 0xFFFFFFFF])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def count_words(texts: DataFrame, ranges: int) -> DataFrame:
    """Chunks with how often their words and pairs of words occur in all training texts.

    ``n_words`` adds up to the number of distinct words in training texts.
    """
    bits = (ranges - 1).bit_length()

    def cut(keys: np.ndarray) -> np.ndarray:
        """Where each range begins in sorted keys, and where the last ends."""
        edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
        return np.append(np.searchsorted(keys, edges), len(keys))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            here, marks = Words.of(row), unpack(row["marks"], np.uint32).astype(np.uint64)
            words = (marks << np.uint64(32)) + unpack(row["rests"], np.uint32)
            by_hash = np.argsort(marks, kind="stable")
            counts = np.bincount(here.codes[here.training], minlength=len(words)).astype(np.uint32)[by_hash]
            words = words[by_hash]
            keys = here.pair_keys(marks)
            order = np.argsort(keys, kind="stable")
            pair_counts = np.bincount(here.pair[here.training], minlength=len(keys)).astype(np.uint32)[order]
            # The range and 32 more bits tell pairs apart: a pair is mistaken for one of the millions in its range once in about a thousand times.
            pairs = (keys[order] >> np.uint64(32 - bits)).astype(np.uint32)
            spans = list(zip(*(x for c in (cut(words), cut(keys[order])) for x in (c[:-1], c[1:]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(spans)), pa.int64()), pa.array([row["chunk"]] * len(spans)), *(
                    pa.array([pack(values[span[i]:span[i + 1]]) for span in spans]) for values, i in ((words, 0), (counts, 0), (pairs, 2), (pair_counts, 2)))],
                ["range", "chunk", "words", "word_counts", "pairs", "pair_counts"])

    def add_up(keys: list[bytes], kind: type, counts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The total of every distinct key, and the totals that each chunk asked for."""
        parts = [unpack(k, kind) for k in keys]
        known, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(place, np.concatenate([unpack(c, np.uint32) for c in counts]), len(known)).astype(np.uint64)
        return totals, np.split(totals[place], np.cumsum([len(part) for part in parts])[:-1])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for number, asked in groupby(rows, itemgetter(0)):
            _, names, words, word_counts, pairs, pair_counts = zip(*asked)
            known, answers = add_up(words, np.uint64, word_counts)
            _, pair_answers = add_up(pairs, np.uint32, pair_counts)
            first = np.arange(len(names)) == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([number] * len(names)), pa.array([pack(a) for a in answers]),
                 pa.array([pack(a) for a in pair_answers]), pa.array(first * int((known > 0).sum()))],
                ["chunk", "range", "word_totals", "pair_totals", "n_words"])

    def in_place(keys: np.ndarray, answers: list[bytes]) -> np.ndarray:
        """The totals in the order of the keys, given those in the order of sorted keys."""
        totals = np.empty(len(keys), np.uint64)
        totals[np.argsort(keys, kind="stable")] = np.concatenate([unpack(a, np.uint64) for a in answers])
        return totals

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            answers = sorted(row["answers"], key=itemgetter("range"))
            marks = unpack(row["marks"], np.uint32).astype(np.uint64)
            word_totals = in_place(marks, [a["word_totals"] for a in answers])
            pair_totals = in_place(Words.of(row).pair_keys(marks), [a["pair_totals"] for a in answers])
            # Only words that don't occur in other training texts are spelled.
            spelling = np.where(word_totals > 1, 0, unpack(row["spelling"], np.uint32)).astype(np.uint32)
            del row["answers"]
            row |= {"spelling": pack(spelling), "word_totals": pack(word_totals), "pair_totals": pack(pair_totals), "marks": pack((marks >> np.uint64(24)).astype(np.uint8)), "n_words": sum(a["n_words"] for a in answers)}
            yield pa.RecordBatch.from_pylist([row], arrow_schema(COUNTED))

    # As many partitions as ranges, so that no task takes several at once.
    asked = texts.mapInArrow(ask, "range long, chunk string, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = asked.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(
        total, "chunk string, range long, word_totals binary, pair_totals binary, n_words long")
    answers = answers.repartition(ranges, "chunk").groupBy("chunk").agg(
        F.collect_list(F.struct("range", "word_totals", "pair_totals", "n_words")).alias("answers"))
    return texts.repartition(ranges, "chunk").join(answers, "chunk").drop("chunk", "rests").mapInArrow(attach, COUNTED)


@dataclass(frozen=True)
class Choices:
    """For each word of a chunk its probability under each way to choose it, and the counters that predict the way.

    A training text is scored as if none of its words had been counted where it stands.
    """

    words: Words
    n_word: np.ndarray  # how often each word occurs in training texts, itself included
    by_pair: np.ndarray
    by_word: np.ndarray
    by_letters: np.ndarray
    beyond: np.ndarray  # log10 of what the letters of very long unknown words leave out above
    gate: np.ndarray
    slots: np.ndarray  # bit x context x word

    @classmethod
    def of(cls, row: dict, trained: int) -> Choices:
        words = Words.of(row)
        own = words.training.astype(np.int64)
        totals = unpack(row["word_totals"], np.uint64).astype(np.int64)
        n_pair = unpack(row["pair_totals"], np.uint64).astype(np.int64)[words.pair] - own
        n_word, n_before = totals[words.codes], totals[words.before] - own
        level = np.log2(n_before + 1.0).astype(np.int64)
        starts = np.concatenate([[0], np.array(row["ends"])[:-1]])

        def one_back(values: np.ndarray) -> np.ndarray:
            moved = np.concatenate([[0], values[:-1]])
            moved[starts] = 0
            return moved

        last = one_back(np.where(n_pair > 0, 2, n_word > own))
        spelling = unpack(row["spelling"], np.uint32)[words.codes] / -10  # stored in tenths
        hashed = unpack(row["marks"], np.uint8)[words.before].astype(np.int64)
        contexts = (level, (level * 3 + last) * 3 + one_back(last), hashed * 3 + last, level * 64 + one_back(np.log2(n_pair + 1.0).astype(np.int64)))
        slots = np.empty((2, CONTEXTS, len(level)), np.int32)
        for bit in range(2):
            for i, context in enumerate(contexts):
                slots[bit, i] = mix(context.astype(np.uint64) + np.uint64(bit * CONTEXTS + i << 40)) % np.uint64(SLOTS)
        return cls(words, n_word, n_pair / np.maximum(n_before, 1), (n_word - own) / max(trained, 1),
                   np.where(n_word > own, 0, 10.0 ** np.maximum(spelling, LEAST)),
                   np.where(n_word > own, 0, np.minimum(spelling - LEAST, 0)),
                   np.minimum(level, GATES - 1), slots)


def fit_counters(counted: DataFrame, trained: int) -> np.ndarray:
    """How often each counter saw a word chosen one way rather than the other, in all training texts, on the logistic scale."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SLOTS))
        for row in rows_of(batches):
            c = Choices.of(row, trained)
            rest = np.maximum(c.by_word, c.by_letters)
            for slots, likely, other in zip(c.slots, (c.by_pair, c.by_word), (rest, c.by_letters)):
                share = (likely / np.maximum(likely + other, 1e-300))[c.words.training]
                for context in slots[:, c.words.training]:
                    seen += [np.bincount(context, 1 - share, SLOTS), np.bincount(context, share, SLOTS)]
        used = np.flatnonzero(seen.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], ["slot", "no", "yes"])

    counts = np.full((2, SLOTS), 0.4)
    for r in counted.mapInArrow(learn, "slot long, no double, yes double").groupBy("slot").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes")).collect():
        counts[:, r.slot] += r.no, r.yes
    return np.log(counts[1] / counts[0]).astype(np.float32)


def mixed(inputs: np.ndarray, gate: np.ndarray, likely: np.ndarray, other: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The probability of each word, given those under a set and an unset bit, for texts that end at ``ends``.

    Each text has its own weights, which learn from every bit before the next
    is predicted.  Texts are taken side by side, one word of each at a time.
    """
    starts = np.concatenate([[0], ends[:-1]])
    by_size = np.argsort(starts - ends, kind="stable")
    inputs, found = np.ascontiguousarray(inputs.T), np.empty(len(gate))
    for at in range(0, len(ends), ABREAST):
        group = by_size[at:at + ABREAST]
        begins, sizes = starts[group], (ends - starts)[group]
        weights, own = np.full((len(group) * GATES, inputs.shape[1]), 1 / inputs.shape[1]), np.arange(len(group)) * GATES
        for step, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):  # n texts have more words than that
            words = begins[:n] + step
            x, chosen = inputs[words], own[:n] + gate[words]
            w = weights[chosen]
            chance = 1 / (1 + np.exp(-np.minimum(np.maximum(np.einsum("ij,ij->i", w, x), -15), 15)))
            yes = chance * likely[words]
            found[words] = both = yes + (1 - chance) * other[words]
            weights[chosen] = w + (RATE * (yes / np.maximum(both, 1e-300) - chance))[:, None] * x
    return found


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text under a model of the training texts; ``docs`` has doc_id, text and training (boolean).

    Returns doc_id, training, n_tokens (words and the end), n_known (those that
    occur in training texts), train_tokens, base_score (log10 probability under
    counts of single words plus one), score (that under the mixed model) and
    bits_per_byte.  ASCII capitals count as small letters.  Both scores cover
    the words, not the kind of white space between them.  A null text is an
    empty one: just an end.  A null in ``training`` means false.  Rows may
    share an id.  Without training texts all words are spelled.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("training", F.lit(False)).alias("training"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = materialize(chunks(docs, fit_spelling(docs)), "word-codes")
    counted = materialize(count_words(texts, -(-size // RANGE_BYTES) or 1), "counted-words")
    distinct = counted.agg(F.sum("n_words")).first()[0] or 0
    tokens = F.aggregate(F.sequence(F.lit(1), F.size("ends")), F.lit(0).cast("long"), lambda n, i: n + F.when(
        F.element_at("training", i), F.element_at("ends", i) - F.when(i > 1, F.element_at("ends", F.greatest(i - 1, F.lit(1)))).otherwise(0)).otherwise(0))
    trained = texts.agg(F.sum(tokens)).first()[0] or 0
    counters = fit_counters(counted, trained)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            c, ends = Choices.of(row, trained), np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            base = np.add.reduceat(np.log10((c.n_word + 1) / (trained + distinct + 1)), starts)
            alone = mixed(counters[c.slots[1]], c.gate, c.by_word, c.by_letters, ends)
            found = mixed(counters[c.slots[0]], c.gate, c.by_pair, alone, ends)
            total = np.add.reduceat(np.log10(np.maximum(found, 1e-300)) + c.beyond, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["training"], pa.bool_()), pa.array(ends - starts),
                 pa.array(np.add.reduceat((c.n_word > 0).astype(np.int64), starts)), pa.array(np.full(len(ends), trained)), pa.array(base),
                 pa.array(total), pa.array(-total / np.log10(2) / np.maximum(row["sizes"], 1))],
                ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    return counted.mapInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double, bits_per_byte double")
