"""Order of long chains of tool calls. All conversations are made up for the tests."""

import json

from rollbook.llm import tool_calls


def test_a_late_message_pushes_a_long_chain_and_only_cycles_are_circular(spark):
    n = 120
    # Each call uses the result before it; the first call stands behind all the others.
    calls = [(1, 1000 if i == 0 else 2 * i, "assistant", "", [(f"c{i}", "f", json.dumps({"x": {"$result": f"c{i - 1}"}} if i else {}))], None) for i in range(n)]
    results = [(1, 2 * i + 1, "tool", "", None, f"c{i}") for i in range(n)]
    circle = [(2, 1, "assistant", "", [("a", "f", '{"x": {"$result": "b"}}')], None), (2, 2, "tool", "", None, "a"),
              (2, 3, "assistant", "", [("b", "f", '{"x": {"$result": "a"}}')], None), (2, 4, "tool", "", None, "b")]
    call = "array<struct<id:string,name:string,arguments:string>>"
    frame = spark.createDataFrame(calls + results + circle, f"conv_id long, turn long, role string, text string, calls {call}, call_id string")
    found = tool_calls.linked_messages(frame, {"f": {"type": "object"}}).collect()
    order = [r["turn"] for r in sorted((r for r in found if r["conv_id"] == 1), key=lambda r: (r["place"], r["step"]))]
    assert order == [turn for c, r in zip(calls, results, strict=True) for turn in (c[1], r[1])]
    assert {(r["conv_id"], r["turn"]) for r in found if r["problems"] == ["circular references"]} == {(2, i) for i in range(1, 5)}
    assert all(not r["problems"] for r in found if r["conv_id"] == 1)
