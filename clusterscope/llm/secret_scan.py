"""Secret scan: known shapes of credentials, and strings that pass for random.

Known shapes are matched by pattern.  Other long strings that mix letters and
digits go through a battery of randomness tests suited to their encoding:
uniform use of the alphabet (chi-squared), runs about the middle of the
alphabet, and serial correlation.  Benjamini-Hochberg control within each
class of encoding and length decides, over the whole corpus, which strings are
not random; the others are reported.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import materialize

# Kinds of known shapes, in the order in which spans at one place are listed, with their least length.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
ASSIGN_LEAST = 12
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}")
# Alphabets from narrow to wide; a string is taken to use the first that covers it.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}
BINS = 400  # of minus log10 of a p-value, 0.05 wide
FALSE_DISCOVERIES = 0.05


def encoding_of(string: str) -> str | None:
    """The narrowest encoding whose alphabet holds every character, if any."""
    letters = set(string)
    return next((name for name, places in PLACES.items() if letters <= places.keys()), None)


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str, encoding: str) -> float:
    """p-value of the string as uniform random characters of an encoding: small if it isn't random.

    The least p-value of three tests, times three.
    """
    places = PLACES[encoding]
    values, n, size = [places[c] for c in string], len(string), len(places)
    # Chi-squared with the variance that it has for counts this small.
    chi = sum(k * k for k in Counter(values).values()) * size / n - n
    spread = math.sqrt(2 * (size - 1) * (n - 1) / n)
    uniform = 0.5 * math.erfc((chi - (size - 1)) / spread / math.sqrt(2))
    high = [v >= size / 2 for v in values]
    ups = sum(high)
    if 0 < ups < n:
        expected = 2 * ups * (n - ups) / n + 1
        variance = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
        runs = two_sided((1 + sum(a != b for a, b in zip(high, high[1:])) - expected) / math.sqrt(variance))
    else:
        runs = 2.0 ** (1 - n)
    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = two_sided((sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, runs, serial))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every string with a known shape."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST] if "=" in text or ":" in text else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def scan_texts(docs: DataFrame) -> DataFrame:
    """Known spans and tested strings of every text: one row per document.

    ``known`` holds {start, kind, end}; ``tested`` holds {start, end, class,
    bin}, where a class is an encoding and a power-of-two length, and a bin is
    the rank of the p-value.  Strings inside a known span are not tested.
    """
    span = "array<struct<start: int, kind: int, end: int>>"
    tested = "array<struct<start: int, end: int, class: string, bin: int>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, candidates = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                spans = known_spans(text)
                found = []
                for m in CANDIDATE.finditer(text):
                    encoding = encoding_of(m[0])
                    if encoding and not any(a < m.end() and m.start() < b for a, _, b in spans):
                        p = max(randomness(m[0], encoding), 1e-20)
                        found.append({"start": m.start(), "end": m.end(), "class": f"{encoding}/{len(m[0]).bit_length()}",
                                      "bin": min(BINS - 1, int(-math.log10(p) * 20))})
                known.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
                candidates.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, SPAN_TYPE), pa.array(candidates, TESTED_TYPE)], ["doc_id", "known", "tested"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_type}, known {span}, tested {tested}")


SPAN_TYPE = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))
TESTED_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("class", pa.string()), ("bin", pa.int32())]))


def rejected_bins(scanned: DataFrame, rate: float) -> dict[str, int]:
    """For each class, the least bin whose strings are declared not random (Benjamini-Hochberg).

    Works on a histogram over all strings of the corpus: at most classes x bins rows.
    """
    histogram: dict[str, dict[int, int]] = {}
    for r in (scanned.select(F.explode("tested").alias("t")).groupBy("t.class", "t.bin").count().collect()):
        histogram.setdefault(r["class"], {})[r["bin"]] = r["count"]
    bounds = {}
    for name, counts in histogram.items():
        total, above = sum(counts.values()), 0
        for b in sorted(counts, reverse=True):
            above += counts[b]
            if 10 ** (-b / 20) <= rate * above / total:
                bounds[name] = b
    return bounds


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` holds {start, kind, end} in characters (end exclusive), sorted by
    start and then kind: assign, access, hex or random.  A null or empty text
    has none.  ``rate`` bounds the share of truly random strings among those
    that are dismissed as not random.
    """
    scanned = materialize(scan_texts(docs), "secret-spans")
    bounds = rejected_bins(scanned, rate)
    # A class without an entry has no dismissed strings.
    table = F.from_json(F.lit(json.dumps(bounds)), "map<string, int>")
    random = F.transform(
        F.filter("tested", lambda t: t["bin"] < F.coalesce(table[t["class"]], F.lit(BINS))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))
    spans = F.array_sort(F.concat("known", random))
    names = F.array(*(F.lit(k) for k in KINDS))
    return scanned.select("doc_id", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"), s["end"].alias("end"))).alias("spans"))
