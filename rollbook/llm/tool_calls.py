"""Chat records with tool calls: linked, ordered, checked and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.settings import materialize

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}
# What a parameter schema may hold; texts about it are not checked.
KEYWORDS = {"type", "enum", "minimum", "maximum", "properties", "required", "additionalProperties", "items"}
NOTES = {"title", "description", "default", "examples"}
# Levels of nested lists and objects that arguments may have.
DEEPEST = 100


def check_schema(schema: dict, at: str = "$") -> None:
    """Raise ValueError for a keyword or type that `violations` doesn't know, rather than let all values pass."""
    unknown = sorted(set(schema) - KEYWORDS - NOTES)
    kinds = schema.get("type", [])
    unknown += [k for k in (kinds if isinstance(kinds, list) else [kinds]) if k not in _TYPES and k not in ("number", "integer")]
    if unknown or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{at} uses what is not supported: {', '.join(unknown) or 'a schema for additional properties'}")
    for name, part in schema.get("properties", {}).items():
        check_schema(part, f"{at}.{name}")
    if "items" in schema:
        check_schema(schema["items"], f"{at}[]")


def parsed(text: str | None):
    """Arguments from JSON text. Raises ValueError for what is no JSON (NaN and infinities included) or nested too deeply."""
    def unknown(name: str):
        raise ValueError(name)

    depth = deepest = 0
    for mark in re.findall(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', text or "", re.DOTALL):
        depth += (mark in ("[", "{")) - (mark in ("]", "}"))
        deepest = max(deepest, depth)
    if deepest > DEEPEST:
        raise ValueError("nested too deeply")
    value = json.loads(text or "{}", parse_constant=unknown)
    # Infinite numbers and halves of characters can be read, but not written.
    canonical(value).encode()
    return value


def canonical(value) -> str:
    """JSON with sorted keys and no blanks, equal for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _fits(value, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == value // 1)
    return isinstance(value, _TYPES[kind])


def violations(value, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema of types, enums, limits, properties and items."""
    kinds = schema.get("type")
    if kinds is not None and not any(_fits(value, kind) for kind in (kinds if isinstance(kinds, list) else [kinds])):
        return [f"{at} is not {' or '.join(kinds) if isinstance(kinds, list) else kinds}"]
    found = []
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        found.append(f"{at} is none of the listed values")
    if _fits(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{at} is out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += violations(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{name} is unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += violations(item, schema["items"], f"{at}[{i}]")
    return found


def _results_used(value) -> set[str]:
    """Ids of the calls whose results the arguments refer to as {"$result": id}."""
    if isinstance(value, dict):
        own = {value["$result"]} if isinstance(value.get("$result"), str) else set()
        return own.union(*(_results_used(v) for v in value.values()))
    return set().union(*(_results_used(v) for v in value)) if isinstance(value, list) else set()


def _record(role, text, calls, call_id, tools: dict[str, dict]) -> tuple[str, list[str], list[str]]:
    """A message as canonical JSON, what is wrong with its calls, and the results that they use."""
    record, wrong, used = {"role": role, "content": text}, [], set()
    for call in calls if calls is not None else ():
        arguments = call["arguments"]
        try:
            arguments = parsed(arguments)
        except ValueError:
            wrong.append(f"{call['id']}: arguments are no JSON")
        else:
            used |= _results_used(arguments)
            if call["name"] not in tools:
                wrong.append(f"{call['id']}: unknown tool")
            else:
                wrong += [f"{call['id']}: {v}" for v in violations(arguments, tools[call["name"]])]
        record.setdefault("tool_calls", []).append({"id": call["id"], "name": call["name"], "arguments": arguments})
    if call_id is not None:
        record["tool_call_id"] = call_id
    return canonical(record), wrong, sorted(used)


def linked_messages(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Link calls with results, put both in a working order and serialise every message.

    `messages` has `conv_id`, `turn`, `role`, `text`, `calls` (array of id, name, arguments as
    JSON text) and `call_id` (the call that a result answers). `tools` holds each tool's
    parameter schema. Returns one row per message: `conv_id`, `turn`, `place` and `step` (sort
    a conversation by both: results come after their calls, calls after the results they use,
    and messages otherwise keep their turns), `json`, and `problems`. Results without a call,
    calls without a result, bad arguments and circular references are problems; the messages
    stay, those in or behind a circular reference at their turns. Null texts and repeated messages stay as they are. Messages without conversation or
    turn can't be linked and have place null. Arguments that can't be read stay as text. A schema
    that uses more than types, enums, limits, properties and items raises ValueError.
    """
    for schema in tools.values():
        check_schema(schema)
    keys = {c: messages.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["role"], batch["text"], batch["calls"], batch["call_id"], strict=True)
            made = [_record(*row, tools) for row in rows]
            ids = [[c["id"] for c in calls] if calls is not None else [] for calls in batch["calls"]]
            out = batch[["conv_id", "turn", "call_id"]].copy()
            out["json"], out["wrong"], out["used"] = ([m[i] for m in made] for i in range(3))
            out["ids"] = ids
            yield out

    written = materialize(messages.select("conv_id", "turn", "role", "text", "calls", "call_id").mapInPandas(
        run, f"conv_id {keys['conv_id']}, turn {keys['turn']}, call_id string, json string, wrong array<string>, used array<string>, ids array<string>"))
    calls = written.select("conv_id", F.explode("ids").alias("id"), F.col("turn").alias("called")).groupBy("conv_id", "id").agg(F.min("called").alias("called"))
    results = written.where("call_id is not null").groupBy("conv_id", F.col("call_id").alias("id")).agg(F.min("turn").alias("answered"))
    pairs = materialize(calls.join(results, ["conv_id", "id"], "full"))
    uses = written.select("conv_id", "turn", F.explode("used").alias("id")).distinct()
    # Each edge says that the message at `after` has to follow the one at `first`.
    edges = (pairs.where("called is not null and answered is not null").select("conv_id", F.col("called").alias("first"), F.col("answered").alias("after"))
             .union(uses.join(pairs, ["conv_id", "id"]).where("answered is not null").select("conv_id", F.col("answered").alias("first"), F.col("turn").alias("after")))
             .distinct())
    places, circular = _ordered(materialize(edges))

    missing = (pairs.where("answered is null").select("conv_id", F.col("called").alias("turn"), F.concat("id", F.lit(": no result")).alias("what"))
               .union(pairs.where("called is null").select("conv_id", F.col("answered").alias("turn"), F.concat("id", F.lit(": no call")).alias("what")))
               .union(circular.select("conv_id", "turn", F.lit("circular references").alias("what")))
               .groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list("what")).alias("missing")))
    return (written.join(places, ["conv_id", "turn"], "left").join(missing, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", F.when(F.col("conv_id").isNotNull(), F.coalesce("place", "turn")).alias("place"),
                    F.coalesce("step", F.lit(0)).alias("step"), "json",
                    F.concat("wrong", F.coalesce("missing", F.expr("array()").cast("array<string>"))).alias("problems")))


def _ordered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Place and step of the messages that follow others, and those in or behind a circular reference.

    A message is settled once all that it follows are. Each task settles what it can within a
    range of messages, so the number of rounds grows with the ranges that a chain crosses and
    not with its links.
    """
    edges = edges.where("first is not null and after is not null")
    later = edges.select("conv_id", F.col("after").alias("first")).distinct().withColumn("follows", F.lit(True))
    waiting = materialize(edges.join(later, ["conv_id", "first"], "left").select(
        "conv_id", "first", "after", F.col("follows").isNull().alias("known"), F.col("first").alias("place"), F.lit(0).alias("step")))
    kinds = {c: edges.schema[c].dataType.simpleString() for c in ("conv_id", "after")}
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['after']}, place {kinds['after']}, step int"
    places = edges.sparkSession.createDataFrame([], schema)
    while not waiting.isEmpty():
        settled = materialize(waiting.repartitionByRange("conv_id", "after").mapInPandas(_settled, schema))
        if settled.isEmpty():
            break
        places = places.union(settled)
        ends = settled.select("conv_id", F.col("turn").alias("first"), F.col("place").alias("new_place"), F.col("step").alias("new_step"))
        waiting = materialize(
            waiting.join(settled.select("conv_id", F.col("turn").alias("after")), ["conv_id", "after"], "left_anti")
            .join(ends, ["conv_id", "first"], "left")
            .select("conv_id", "first", "after", (F.col("known") | F.col("new_step").isNotNull()).alias("known"),
                    F.coalesce("new_place", "place").alias("place"), F.coalesce("new_step", "step").alias("step")))
    return places, waiting.select("conv_id", F.col("after").alias("turn")).distinct()


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Position of every message whose predecessors are known or can be settled here."""
    position, missing, followers = {}, {}, {}
    for batch in batches:
        for conv, first, after, known, place, step in zip(*(batch[c].tolist() for c in ("conv_id", "first", "after", "known", "place", "step")), strict=True):
            node = conv, after
            least = (place, step + 1) if known else (after, 0)
            position[node] = max(position.get(node, (after, 0)), least)
            missing[node] = missing.get(node, 0) + (not known)
            if not known:
                followers.setdefault((conv, first), []).append(node)
    ready = [node for node, n in missing.items() if not n]
    for node in ready:
        place, step = position[node]
        for follower in followers.get(node, ()):
            position[follower] = max(position[follower], (place, step + 1))
            missing[follower] -= 1
            if not missing[follower]:
                ready.append(follower)
    for start in range(0, len(ready), 10_000):
        yield pd.DataFrame([(*node, *position[node]) for node in ready[start:start + 10_000]], columns=["conv_id", "turn", "place", "step"])
