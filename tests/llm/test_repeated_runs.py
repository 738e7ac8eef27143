"""Repeated runs against a search of every period. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.repeated_runs import repeated_runs, word_runs


def _every_period(words, shortest, times):
    """Longest stretches of every period; a stretch belongs to its smallest one."""
    found = {}
    for period in range(1, len(words) // times + 1):
        equal = [False, *(a == b for a, b in zip(words, words[period:], strict=False)), False]
        edges = [i for i in range(1, len(equal)) if equal[i] != equal[i - 1]]
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a + period >= max(shortest, times * period):
                found.setdefault((a - 1, b - a + period), period)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest,times", [(24, 3), (3, 3), (1, 3), (30, 4)])
def test_runs_equal_a_search_of_every_period(shortest, times):
    rng = random.Random(shortest)
    for _ in range(400):
        words = []
        while len(words) < 150:
            part = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 20, 40]))
            words += (part * rng.randint(1, 12))[:rng.randint(1, 150)]
        assert word_runs(np.array(words), shortest, times) == _every_period(words, shortest, times)


def test_texts_lose_all_but_the_first_period(spark):
    loop = "so it goes "
    texts = ["start\t" + loop * 20 + "end", None, "", "  ", "one two", "é " * 30, loop * 7, "x " * 200_000, "start\t" + loop * 20 + "end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "1 as runs", "'a' as collapsed", "2 as id")
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in repeated_runs(rows).collect()}
    assert found == {0: ([(1, 60, 3)], "start so it goes end"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "one two"), 5: ([(0, 30, 1)], "é"),
                     6: ([], (loop * 7).strip()), 7: ([(0, 200_000, 1)], "x"), 8: ([(1, 60, 3)], "start so it goes end")}
    assert repeated_runs(rows.limit(0)).count() == 0


def test_report_names_the_run_with_most_repetitions(spark):
    text = "a b c " * 10 + "x y " + "d e " * 15 + "z " + "f g " * 15
    rows = {r["doc_id"]: r for r in jobs.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert (rows[1]["n_runs"], rows[1]["start"], rows[1]["length"], rows[1]["period"], rows[1]["exponent_milli"]) == (3, 32, 30, 2, 15000)
    assert rows[2]["n_runs"] == 0 and rows[2]["start"] is None and rows[2]["exponent_milli"] is None
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
