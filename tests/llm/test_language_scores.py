"""Scores of texts against plain counting. All texts are made up for the tests."""

import collections
import math
import os
import random
import re

import pytest
from pyspark import SparkFiles

from rollbook.llm import language_scores as scores


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _texts():
    rng = random.Random(2)
    follows = {w: rng.choices(range(60), k=3) for w in range(60)}
    texts = []
    for _ in range(300):
        word, words = 0, []
        for _ in range(rng.randint(1, 60)):
            word = rng.choice(follows[word])
            words.append(rng.choice(["W", "w"]) + str(word))
        texts.append(" ".join(words))
    return [*texts, None, "", "\n ", "never seen", "É é", texts[0], texts[0]]


@pytest.mark.parametrize("limit", [scores.LIMIT_BYTES, 0])
def test_scores_equal_plain_counts_but_for_the_filters_errors(spark, limit):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, word int, pair string").repartition(3)
    found = {r["doc_id"]: r for r in scores.scored_texts(rows, rows.where("doc_id % 3 != 0"), limit=limit).collect()}
    known = [_tokens(t) for i, t in enumerate(texts) if i % 3]
    words, pairs = collections.Counter(w for t in known for w in t), collections.Counter(p for t in known for p in zip([None, *t], t, strict=False))
    total, wrong = sum(words.values()), 0
    assert set(found) == set(range(len(texts)))
    for i, text in enumerate(texts):
        tokens, row = _tokens(text), found[i]
        base = [(words[t] + 1) / (total + len(words) + 1) for t in tokens]
        levels = [math.floor(math.log2(n)) if (n := pairs[p]) else -1 for p in zip([None, *tokens], tokens, strict=False)]
        counts = [1.4 * 2 ** n if n > 0 else n + 1 for n in levels]
        want = sum(math.log10(0.4 * min(1, c / words[h]) + 0.6 * b if words[h] else b) for h, c, b in zip([None, *tokens], counts, base, strict=False))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(words[t] > 0 for t in tokens), total)
        assert row["base_score"] == pytest.approx(sum(map(math.log10, base)))
        assert row["score"] >= want - 1e-9
        wrong += row["score"] > want + 1e-9
    # One answer in 100 is too high, so with 30 pairs a text at most a quarter of all texts should differ.
    assert wrong <= (0 if limit == 0 else 0.25 * len(texts))
    held_out = [found[i] for i in range(0, 300, 3)]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


@pytest.mark.parametrize("limit", [scores.LIMIT_BYTES, 0])
def test_empty_tables(spark, limit):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in scores.scored_texts(rows, rows.limit(0), limit=limit).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert scores.scored_texts(rows.limit(0), rows, limit=limit).count() == 0


def test_the_model_reaches_the_workers_as_files(spark):
    folder = SparkFiles.getRootDirectory()
    earlier = set(os.listdir(folder))
    rows = spark.createDataFrame([(1, "a b a"), (2, "b c")], "doc_id long, text string")
    assert scores.scored_texts(rows, rows).count() == 2
    sizes = sorted(os.path.getsize(f"{folder}/{name}") for name in set(os.listdir(folder)) - earlier)
    # Three words and the end of texts, 8 bytes each, and as many counts; the filter of seven pairs is smaller.
    assert len(sizes) == 3 and sizes[1:] == [32, 32]
