"""Language-model scores against counts by brute force and held-out texts; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clusterscope.llm import lm_score

SCHEMA = "doc_id long, text string, training boolean, score string"
PAIRS = {"red": "apples", "green": "pears", "blue": "plums", "old": "houses", "new": "cars"}


def phrase(rng: random.Random) -> str:
    adjective = rng.choice(list(PAIRS))
    return f"{adjective} {PAIRS[adjective]}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = [(i, " ".join(phrase(rng) for _ in range(rng.randint(1, 60))), i % 5 != 0, "x") for i in range(200)]
    odd = [None, "", " \t\n", "Red  APPLES\r\nÉté", "unheard zzqx", "a" * 50_000, "ends ", " begins", "red"]
    rows += [(1000 + i, text, i % 2 == 0, "x") for i, text in enumerate(odd)]
    return rows + [(1003, "red", None, "x"), (None, "red", True, "x"), (7, rows[7][1], True, "x")]


@pytest.fixture(scope="module")
def scored(spark, texts):
    return lm_score.score_texts(spark.createDataFrame(texts, SCHEMA).repartition(3)).collect()


def words(text: str | None) -> list:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def test_counts_and_base_scores_equal_brute_force(texts, scored):
    counts = Counter(w for _, text, training, _ in texts if training for w in words(text))
    n, v = sum(counts.values()), len(counts)
    expected = Counter((i, bool(training), len(words(text)), sum(counts[w] > 0 for w in words(text)), n,
                        round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(text)), 6)) for i, text, training, _ in texts)
    assert Counter((r.doc_id, r.training, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == expected


def test_held_out_texts_are_likelier_than_by_single_words_or_in_another_order(spark, texts, scored):
    held = [r for r in scored if not r.training and r.doc_id < 1000 and r.n_tokens > 20]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    rng = random.Random(6)
    mixed_up = [(2000 + i, " ".join(rng.sample(text.split(), len(text.split()))), False, "x") for i, text, training, _ in texts[:200] if not training]
    again = lm_score.score_texts(spark.createDataFrame(texts + mixed_up, SCHEMA)).collect()
    by_id = {r.doc_id: r.score for r in again if not r.training}
    assert np.mean([by_id[i] > by_id[i + 2000] for i in range(0, 200, 5) if len(texts[i][1].split()) > 10]) == 1


def test_the_way_texts_are_dealt_out_does_not_change_scores(spark, texts, scored, monkeypatch):
    monkeypatch.setattr(lm_score, "RANGE_BYTES", 5000)
    again = lm_score.score_texts(spark.createDataFrame(texts, SCHEMA).repartition(7)).collect()
    assert np.allclose(sorted(r.score for r in again), sorted(r.score for r in scored))


def test_probabilities_of_the_next_word_add_up_to_one():
    rng = np.random.default_rng(1)
    inputs, gate = rng.normal(size=(4, 300)), rng.integers(0, 5, 300)
    ways = rng.dirichlet(np.ones(6), size=(2, 300))
    # Weights learn from every word before, so texts are compared that differ in their last word only.
    total = np.zeros(300)
    for i in range(6):
        for n in range(1, 301):
            likely, other = (np.append(way[:n - 1, 0], way[n - 1, i]) for way in ways)
            total[n - 1] += lm_score.mixed(inputs[:, :n], gate[:n], likely, other, np.array([n]))[-1]
    assert np.allclose(total, 1)


def test_weights_learn_from_every_bit_and_from_their_own_text_only():
    rng = np.random.default_rng(2)
    inputs, gate, likely, other = rng.normal(size=(4, 90)), rng.integers(0, 3, 90), rng.random(90), rng.random(90)
    ends, expected = np.array([40, 41, 90]), []
    for a, b in zip([0, 40, 41], ends):
        weights = np.full((lm_score.GATES, 4), 0.25)
        for i in range(a, b):
            chance = 1 / (1 + math.exp(-weights[gate[i]] @ inputs[:, i]))
            expected.append(chance * likely[i] + (1 - chance) * other[i])
            weights[gate[i]] += lm_score.RATE * (chance * likely[i] / expected[-1] - chance) * inputs[:, i]
    assert np.allclose(lm_score.mixed(inputs, gate, likely, other, ends), expected, rtol=1e-12)


def test_probabilities_of_different_texts_add_up_to_no_more_than_one(spark, texts):
    known = [*PAIRS, *PAIRS.values()]
    others = ["", *known, *(f"{a} {b}" for a in known for b in known), *"abcdefgh"]
    rows = lm_score.score_texts(spark.createDataFrame(texts + [(5000 + i, t, False, "x") for i, t in enumerate(others)], SCHEMA)).collect()
    # One text in sixty of those made up above is this short.
    assert 0.01 < sum(10**r.score for r in rows if r.doc_id is not None and r.doc_id >= 5000) <= 1


def test_very_long_unknown_words_cost_as_much_as_their_letters(scored):
    assert next(r.score for r in scored if r.doc_id == 1005) < -20_000


def test_no_texts_and_no_training_texts(spark):
    assert lm_score.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    row = lm_score.score_texts(spark.createDataFrame([(1, "some words", False, "x")], SCHEMA)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and -1000 < row.score < 0
