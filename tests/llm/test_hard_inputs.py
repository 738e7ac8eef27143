"""Inputs that once stopped or slowed an operator. All texts, secrets and tool calls are made up for the tests."""

import json
import random
import re
import time

import pytest

from rollbook.llm import credentials, languages, tool_calls


def test_long_texts_are_scanned_in_seconds():
    text = "some words and 12345 numbers then more words 678 " * 100_000 + " https://example.com"
    start = time.perf_counter()
    assert credentials.weak_spans(text, credentials.strong_spans(text))
    assert time.perf_counter() - start < 20


def test_single_patterns_equal_a_plain_search():
    rng = random.Random(8)
    parts = ["password", "Token", "api_key", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGHIJ0123456789", "0123456789abcdef", "hunter2", "\n", "é", "x-y.z"]
    patterns = ((r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6), (r"(AKIA[A-Z0-9]+)", 0, 20), (r"([0-9a-f]+)", 0, 24))
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        found = [(kind, *m.span()) for kind, (p, flags, least) in enumerate(patterns) for m in re.finditer(p, text, flags) if len(m[1]) >= least]
        assert credentials.strong_spans(text) == sorted(found, key=lambda s: (s[1], s[0]))


def test_a_rare_language_keeps_its_model(spark):
    rng = random.Random(1)
    kinds = {"aa": ("lamo neri sulo tano veri", 3000), "bb": ("krxt gwyth pfunk szcz brm", 3)}
    rows = [(" ".join(rng.choices(words.split(), k=20)), lang) for lang, (words, n) in kinds.items() for _ in range(n)]
    models = languages.language_models(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(1, "gwyth brm krxt"), (2, "veri lamo"), (3, "gwyth brm krxt")], "doc_id long, text string").selectExpr("*", "'x' as lang_pred")
    assert [tuple(r)[1:2] for r in languages.identified_languages(asked, models).orderBy("doc_id").collect()] == [("bb",), ("aa",), ("bb",)]


def test_no_message_ends_the_job(spark):
    schema = {"type": "object", "properties": {"n": {"type": ["string", "null"]}, "m": {"type": "integer", "description": "how many"}}}
    asked = ['{"n": null}', '{"n": 3}', "[" * 5000 + "]" * 5000, '{"m": NaN}', '{"m": 1e999}', '{"m": 1e3}', '{"n": "[[{"}', None, '{"n": "\\ud800"}']
    call = "array<struct<id:string,name:string,arguments:string>>"
    rows = [(1, i, "assistant", "", [(f"c{i}", "f", a)], None) for i, a in enumerate(asked)] + [(1, 100 + i, "tool", "ok", None, f"c{i}") for i in range(len(asked))]
    frame = spark.createDataFrame([*rows, (None, None, "user", "x", None, None)], f"conv_id long, turn long, role string, text string, calls {call}, call_id string")
    found = {r["turn"]: r["problems"] for r in tool_calls.linked_messages(frame.selectExpr("*", "1 as json"), {"f": schema}).collect()}
    bad = "arguments are no JSON"
    assert [found[i] for i in range(len(asked))] == [[], ["c1: $.n is not string or null"], [f"c2: {bad}"], [f"c3: {bad}"], [f"c4: {bad}"], [], [], [], [f"c8: {bad}"]]
    assert tool_calls.linked_messages(frame.limit(0), {}).count() == 0


@pytest.mark.parametrize("schema", [{"pattern": "a+"}, {"properties": {"x": {"type": "date"}}}, {"items": {"oneOf": []}}, {"additionalProperties": {}}])
def test_unknown_keywords_are_refused_at_the_start(schema):
    with pytest.raises(ValueError):
        tool_calls.check_schema(json.loads(json.dumps(schema)))
