"""The corpus operators on small rows: brute-force versions, exact round trips, held-out accuracy, odd input.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clusterscope.llm import (components, decontaminate, fingerprints, language, line_dedup, near_dedup, packing, secret_scan,
                              sharding, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, start long, kept string"
VOCABULARY = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "ivy", "juniper", "larch", "maple", "oak",
              "pine", "rowan", "spruce", "teak", "willow", "yew", "acorn", "bark", "cone", "leaf", "root", "twig"]
ODD = [(None, "a text without an id", None, None, None), (900, None, None, 1, "x"), (901, "", "en", 1, "x"), (902, " \n\t", "en", 1, "x"),
       (903, "short", "en", 1, "x"), (903, "short", "en", 1, "x"), (903, "another text with that id", "en", 1, "x"), (904, "é" * 30000, "fr", 1, "x"),
       (905, "a" * 5000, "en", 1, "x")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of all lengths, exact and near copies, shared passages, odd rows, and columns with clashing names."""
    rows = [(i, prose(i, 5 + 17 * i), "en", 0, "x") for i in range(24)]
    rows += [(100 + i, prose(20, 345), "en", 0, "x") for i in range(5)]
    rows += [(200 + i, prose(21, 360).replace("oak", "ash", i + 1), "en", 0, "x") for i in range(5)]
    passage = "\n".join(prose(1000 + i, 30) for i in range(3))
    rows += [(300 + i, f"{prose(2000 + i, 40)}\n{passage}\n{prose(3000 + i, 40)}", "en", 0, "x") for i in range(4)]
    return spark.createDataFrame(rows + ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_show_edits_and_equal_texts(docs, empty):
    rows = fingerprints.compare_with_edits(docs, fingerprints.replace_tail).collect()
    assert len(rows) == docs.count()
    texts = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()))
    expected = Counter()
    for i, (doc_id, text) in enumerate(texts):
        edited = fingerprints.replace_tail(text, texts[(i + 1) % len(texts)][1])
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.fingerprint(text)] += 1
    assert Counter((r.doc_id if r.doc_id is not None else -1, r.n_chars, r.edited_sha256, r.fingerprint) for r in rows) == expected
    long = [r for r in rows if r.n_chars > 800 and r.doc_id is not None and r.doc_id < 100]
    assert np.mean([r.near_edited for r in long]) > 0.5 > 0.2 > np.mean([r.near_next for r in long])
    assert fingerprints.compare_with_edits(empty, fingerprints.replace_tail).count() == 0
    assert fingerprints.fingerprint_documents(docs).filter("fingerprint is null").count() == 0


def removed_by_brute_force(texts: list[str]) -> list[bytes]:
    seen, kept = set(), []
    for text in texts:
        data = text.encode()
        gone = [False] * len(data)
        for s in range(len(data) - suffix_dedup.LENGTH + 1):
            window = data[s:s + suffix_dedup.LENGTH]
            if window in seen:
                gone[s:s + suffix_dedup.LENGTH] = [True] * suffix_dedup.LENGTH
            seen.add(window)
        kept.append(bytes(b for b, g in zip(data, gone) if not g))
    return kept


def test_repeated_strings_match_brute_force(docs, empty):
    unique = docs.filter("doc_id is not null and doc_id != 903")
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(unique).collect()}
    rows = sorted((r.doc_id, r.text or "") for r in unique.collect())
    assert got == dict(zip((i for i, _ in rows), removed_by_brute_force([t for _, t in rows])))
    assert suffix_dedup.remove_repeats(docs).count() == docs.count()
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_secret_spans(spark, docs, empty):
    digest = hashlib.sha256(b"made up").hexdigest()
    text = f'x api_key = "{"Ab1" * 5}" AKIA{"Q7" * 8} {digest} password: short q8Zr+Tk2/Vb9xLm4Wc7Yd1Hs6'
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    kinds = Counter(s.kind for s in found)
    assert kinds["assign"] == kinds["access"] == kinds["hex"] == 1
    assert "q8Zr+Tk2/Vb9xLm4Wc7Yd1Hs6" in [text[s.start:s.end] for s in found if s.kind == "random"]
    assert secret_scan.find_secrets(docs).count() == docs.count()
    assert secret_scan.find_secrets(empty).count() == 0


def test_randomness_tests_tell_random_from_patterned():
    draw = random.Random(3)
    letters = secret_scan.ENCODINGS["base64"]
    values = [secret_scan.randomness("".join(draw.choices(letters, k=40)), "base64") for _ in range(300)]
    assert np.mean([v < 0.01 for v in values]) < 0.05
    assert secret_scan.randomness("ab" * 20, "base64") < 1e-4


def bag(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_duplicates_match_brute_force(docs, empty):
    result = near_dedup.near_duplicates(docs, ["doc_id", "text", "kept"]).collect()
    assert len(result) == docs.count()
    rows = [(r.text or "", r.class_id) for r in result if r.doc_id is not None and r.doc_id < 900]
    for i, (a, class_a) in enumerate(rows):
        for b, class_b in rows[i + 1:]:
            x, y = bag(a), bag(b)
            if sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                assert class_a == class_b
    assert len({r.class_id for r in result if r.doc_id is not None and r.doc_id < 20}) == 20
    single = [r for r in result if r.doc_id != 903]  # an id that two texts have may name two classes
    assert sum(r.kept for r in single) == len({r.class_id for r in single})
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_keep_columns_with_clashing_names(spark):
    names = ["key", "row", "bands", "bag", "band", "size", "class", "first", "component"]
    texts = spark.createDataFrame([(i, prose(i // 2, 60), *range(i, i + len(names))) for i in range(6)], ["doc_id", "text", *names])
    rows = near_dedup.near_duplicates(texts, texts.columns).collect()
    assert sorted(tuple(r[n] for n in names) for r in rows) == [tuple(range(i, i + len(names))) for i in range(6)]
    assert {r.doc_id: (r.class_id, r.kept) for r in rows} == {i: (i - i % 2, i % 2 == 0) for i in range(6)}


def test_edited_copies_link_through_any_row_of_a_bucket(spark):
    original = prose(50, 400).split()
    rows = []
    for i in range(120):  # copies of a text that is not there itself, most pairs just around the limit
        draw, words = random.Random(i), list(original)
        for at in draw.sample(range(400), draw.randint(4, 10)):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(texts).collect()}
    bags = [bag(text) for _, text in rows]
    bands = [set(hashes.tolist()) for hashes, _ in near_dedup.text_bags(pa.array([text for _, text in rows]))]
    links = [(a, b) for b in range(120) for a in range(b) if bands[a] & bands[b]
             and sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values())]
    assert len(links) > 100 and all(classes[a] == classes[b] for a, b in links)


def test_signatures_estimate_weighted_similarity():
    keys = np.random.default_rng(1).integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = np.full(300, 4), np.array([4] * 150 + [1] * 150)
    same = near_dedup.bag_signature(keys, a, 2000) == near_dedup.bag_signature(keys, b, 2000)
    assert abs(same.mean() - b.sum() / a.sum()) < 0.05


def test_components_of_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(20, 30), (25, 30)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(13), 0), 20: 20, 25: 20, 30: 20}


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs.filter("doc_id != 903"), path, max_length=256).collect()
    tokenizer = packing.WordTokenizer(path)
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.length & (p.length - 1) == 0 and p.length <= 256 and p.offset == 0
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for r in docs.filter("doc_id != 903").collect():
        assert ids[r.doc_id] == [*tokenizer.ids(r.text or "").tolist(), packing.END_ID]
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack_documents(empty, path).count() == 0


def test_tokens_of_odd_words():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a\x01b it's. I'm, x\x1cy  É. 12. ''", "", " a ", "Straße, ΑΣ. ΑΣ, é. "]
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.ids(text).tolist()


def test_marks_after_letters_that_normalisation_takes_apart():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    words = [f"a{c}{mark}" for c in letters for mark in packing.MARKS]
    expected = [e.ids for e in tokenizer.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.lookup(words)] == expected


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rows = [(i, prose(i, 60) + (" vile" if i % 5 == 0 else ""), i % 5 == 0) for i in range(900)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    weights = toxicity.fit_toxicity(texts, texts.filter("doc_id < 700").withColumn("toxic", F.col("toxic").cast("int")))
    scored = toxicity.score_toxicity(texts.filter("doc_id >= 700"), weights).collect()
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in scored]) > 0.95
    assert toxicity.score_toxicity(docs, weights).filter("toxicity between 0 and 1").count() == docs.count()
    assert toxicity.fit_toxicity(empty, empty.withColumn("toxic", F.lit(1))) == {}


def test_languages_on_held_out_texts(spark, docs, empty):
    nordic = [w.replace("a", "å").replace("o", "ø") + "en" for w in VOCABULARY]
    rows = [(i, " ".join(random.Random(i).choices(nordic if i % 3 else VOCABULARY, k=30)), "no" if i % 3 else "en") for i in range(240)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(texts.filter("doc_id < 160"))
    got = language.predict_language(texts.filter("doc_id >= 160"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.predict_language(docs, model).filter("doc_id in (900, 901, 902)").collect()}
    assert set(odd.values()) == {"und"}
    none = language.fit_language_model(empty)
    assert language.predict_language(docs, none).filter("lang_pred = 'und' and lang_score = 0").count() == docs.count()


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shard_documents(docs.withColumn("size", F.octet_length(F.coalesce("text", F.lit("")))), 4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 4).count() == 0
    even = sharding.place(np.random.default_rng(5).uniform(1, 2, (2000, 3)), 16)
    assert np.ptp(np.bincount(even)) < 12


def test_equal_texts_share_a_shard_if_they_fit(spark):
    copies = [260, 250, 120, 40, 9, 3, 2, 2]  # a shard's equal part is 285 rows
    texts = [prose(i, 30) for i, n in enumerate(copies) for _ in range(n)] + [prose(100 + i, 20 + i % 25) for i in range(700)]
    texts += [prose(7000, 30)] * 900  # too many for one shard
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, 8, cells_per_shard=64).collect()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r.shard] += len(r.text) + 1
        places.setdefault(r.text, set()).add(r.shard)
    assert {text for text, where in places.items() if len(where) > 1} == {prose(7000, 30)}
    assert len(rows) == len(texts) and len(sizes) == 8
    assert max(sizes.values()) < 1.03 * min(sizes.values())


def test_passages_of_earlier_documents_go(docs, empty):
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).filter("doc_id between 100 and 400").collect()}
    before = {r.doc_id: r.text for r in docs.filter("doc_id between 100 and 400").collect()}
    assert got[300] == before[300]
    for i in (301, 302, 303):
        first, *_, last = before[i].split("\n")
        assert got[i] == f"{first}\n{last}"
    assert [got[i] for i in range(100, 105)] == [before[100], "", "", "", ""] or got[100] == ""
    assert line_dedup.dedup_lines(docs).count() == docs.count()
    assert line_dedup.dedup_lines(empty).count() == 0


def test_passages_inside_lines_go_even_if_their_lines_began_elsewhere(spark):
    def sentence(n):
        return " ".join(f"Word{n}x{i}" for i in range(14)) + ". "

    passage = "".join(sentence(n) for n in range(4))
    rows = [(1, sentence(0) + "alone"), (2, sentence(1) + sentence(2)), (3, "Own begin of three.\n" + passage + "own end"),
            (4, sentence(90) + passage + sentence(91)), (5, sentence(92) + sentence(3))]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedup_lines(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("blocks", F.lit(1))).collect()}
    assert got[4] == (sentence(90) + sentence(91), 4)
    assert all(got[i] == (text, 0) for i, text in rows if i != 4)


def test_repeated_and_reordered_passages_go(spark):
    first, second = (" ".join(f"Word{n}x{i}" for i in range(45)) + "\n" for n in (1, 2))
    rows = [(1, f"{first}{second}{first}own begin\n"), (2, f"{first}one\n{first}two\n{first}"), (3, f"{second}three\n{first}")]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "one\ntwo\n", 3: "three\n"}


def test_held_blocks_match_brute_force():
    draw = np.random.default_rng(7)
    hashes = draw.integers(1 << 62, size=6)
    for _ in range(300):
        sizes = draw.integers(0, 9, 6)
        earlier, later = draw.integers(0, 6, draw.integers(0, 25)), draw.integers(0, 6, draw.integers(0, 25))
        gone = set()
        for a in range(len(later)):
            for b in range(a + 1, len(later) + 1):
                if sizes[later[a:b]].sum() >= 10 and any((earlier[i:i + b - a] == later[a:b]).all() for i in range(len(earlier) - (b - a) + 1)):
                    gone.update(range(a, b))
        assert {i for a, b in line_dedup.held_blocks(hashes[earlier], hashes[later], sizes[later], 10) for i in range(a, b)} == gone


def test_patience_blocks():
    assert line_dedup.patience_blocks([1, 2, 3, 4, 5], [9, 2, 3, 4, 8]) == [(1, 4)]
    assert line_dedup.patience_blocks([1, 1, 2, 1], [1, 1, 2, 1]) == [(0, 4)]
    assert line_dedup.patience_blocks([], [1]) == []


def test_benchmark_items_are_found_with_other_values(spark, docs, empty):
    item = "A train leaves the station at 40 km per hour and meets Anna after 3 hours how far does the train of Anna go before the evening comes"
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([
        (1001, f"{prose(1, 50)} {item} {prose(2, 50)}"),
        (1002, f"{prose(3, 50)} {item.replace('40', '75').replace('Anna', 'Omar')} {prose(4, 50)}"),
        (1003, f"{prose(5, 50)} {item.replace('Anna', 'Omar', 1)} {prose(6, 50)}"),
    ], "doc_id long, text string"))
    found = {r.doc_id for r in decontaminate.contaminated(texts, items).collect()}
    assert {1001, 1002} <= found and 1003 not in found and all(i > 1000 for i in found)
    assert decontaminate.remove_contaminated(texts, items).count() == texts.count() - len(found)
    assert decontaminate.contaminated(docs, empty.withColumnRenamed("start", "item_id")).count() == 0


def leaks(spark, item: str, *texts: str) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontaminate.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_benchmark_items_are_found_in_capitals(spark):
    item = "A train leaves the station at 40 km per hour and meets Anna after 3 hours how far does the train of Anna go before the evening comes"
    assert leaks(spark, item, f"{prose(1, 40)} {item.upper()} {prose(2, 40)}", item.title(), item.replace("Anna", "Omar", 1).upper()) == {0, 1}


def test_values_are_compared_within_one_alignment(spark):
    item = "The bus travels 60 km in 2 hours and then the bus travels 80 km in 3 hours before it stops for the night"
    other = item.replace("60", "70").replace("80", "95")
    broken = "Mix 5 cups of flour with 7 cups of milk and add 5 spoons of sugar to the bowl"
    assert leaks(spark, item, item, f"{item}. {prose(3, 30)} {other}") == {0, 1}
    assert leaks(spark, broken, broken, broken.replace("5", "6", 1)) == {0}


def test_share_counts_the_words_of_the_item(spark):
    item = " ".join(f"word{chr(97 + i)}" for i in range(26)) + " " + prose(7, 12)
    phrase = " ".join(item.split()[:6])
    assert leaks(spark, item, " ".join(f"{prose(i, 9)} {phrase}" for i in range(40)), f"x {item}") == {1}
    for n in (3, 6, 7):
        short = " ".join(item.split()[:n])
        assert leaks(spark, short, *(f"{prose(9, k)} {short} {prose(10, 9)}" for k in (4, 5, 6)), prose(11, 50)) == {0, 1, 2}
