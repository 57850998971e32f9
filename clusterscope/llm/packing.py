"""Packing of tokenised documents by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two: whole
sequences of the maximum length, then one piece for each set bit of the rest.
A piece is a training sequence by itself, so no sequence holds two documents
and none is padded; batches draw from the sequences of one length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_LENGTH = 4096
END_ID = 2
CACHE_BYTES = 96 << 20
ENTRY_BYTES = 200  # what a remembered word takes besides its letters and ids
DIVIDER = "\x01"  # a single token that hardly occurs in texts
MARKS = (".", ",")
# Characters that Python and Arrow take for white space but the tokenizer's patterns do not.
SEPARATORS = "[\x1c-\x1f]"


def ends_in_letter(word: str) -> bool:
    """Whether the last character is still a letter after normalisation and lower-casing."""
    last = word[-1]
    return last.isascii() or all(unicodedata.normalize(form, last.lower())[-1].isalpha() for form in ("NFC", "NFKC"))


class WordTokenizer:
    """Ids of texts from a tokenizer that never joins characters across white space.

    Each distinct white-space-delimited word is tokenised once and remembered,
    up to about ``CACHE_BYTES``; then the memory starts afresh.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.divider_id, = self.tokenizer.encode(DIVIDER, add_special_tokens=False).ids

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Tokenise words, a thousand in one call, kept apart by a word of their own."""
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            plain = [w for w in part if DIVIDER not in w]
            encoding, = self.tokenizer.encode_batch_fast([f" {DIVIDER} ".join([*plain, ""])], add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            ends = np.flatnonzero(ids == self.divider_id)
            packed = ids.tobytes()
            self.known.update(zip(plain, (packed[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist()))))
            self.known.update((w, self.ids(w).tobytes()) for w in part if DIVIDER in w)

    def lookup(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, packed."""
        known = self.known
        new = [w for w in words if w not in known]
        self.held += sum(map(len, new)) * 3 + len(new) * ENTRY_BYTES
        if self.held > CACHE_BYTES:
            known.clear()
            new = words
            self.held = sum(map(len, new)) * 3 + len(new) * ENTRY_BYTES
        # The mark after a word is a token of its own, so "word." follows from "word" and ".".
        # Not so where normalisation ends the word in a combining mark, which takes the full stop along.
        marked = [w for w in new if w[-1:] in MARKS and w[:-1].isalpha() and ends_in_letter(w[:-1])]
        stems = dict.fromkeys([*MARKS, *(w[:-1] for w in marked), *set(new).difference(marked)])
        self.learn([w for w in stems if w not in known])
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; a null text has none."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, SEPARATORS).to_pylist()
        lists = pc.utf8_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        known = self.lookup(distinct)
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = np.frombuffer(b"".join(known), "<u4")
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        codes = words.indices.to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if odd[i]:
                yield self.ids(texts[i].as_py())
                continue
            part = codes[a:b]
            counts = lengths[part]
            ends = np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else 0
            yield ids[np.repeat(starts[part] - (ends - counts), counts) + np.arange(total)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path)


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then the set bits of the rest, longest first."""
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """One row per training sequence of ``docs`` (doc_id, text).

    Columns: doc_id, start (ids of the document before this piece), length,
    ids (little-endian unsigned 32-bit integers), doc_tokens (with the end
    id), sequence_id (unique) and offset (0: a sequence is one piece).  Every
    row of the input is packed, repeated ones too; a null or empty text is
    just the end id.  ``max_length`` must be a power of two.
    ``tokenizer_path`` must exist on every executor.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 4000):
                part = batch.slice(first, 4000)
                out = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1))):
                    packed, start, total = ids.astype("<u4").tobytes() + end_id.to_bytes(4, "little"), 0, len(ids) + 1
                    for length in piece_lengths(total, max_length):
                        out.append((doc_id, start, length, packed[4 * start:4 * (start + length)], total))
                        start += length
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], part.schema.field(0).type), *(pa.array(c, pa.int64()) for c in columns[1:3]),
                     pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {doc_type}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet with one folder per length, to draw batches from."""
    sequences.write.partitionBy("length").parquet(path)
