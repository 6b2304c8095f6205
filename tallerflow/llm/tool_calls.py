"""Tool calls of conversations, linked with their results and written as canonical JSON.

Calls and results meet by identifier in a hash join.  A call may use results of other calls by naming them
(``{"$result": "<call id>"}`` anywhere in its arguments); calls are ordered so that each comes after those it
uses.  Arguments are checked against the tool's JSON schema.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallerflow.session import materialize

#: Calls and uses of one conversation that one task orders.
CONVERSATION_IDS = 1_000_000

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "integer": (int, float), "number": (int, float), "null": type(None)}


def _storable(text: str) -> str:
    """Half surrogate pairs, which JSON may hold but no table, as their escapes."""
    return text.encode(errors="backslashreplace").decode()


def canonical_json(value: Any) -> str:
    """One spelling for equal values: sorted keys, no spaces, characters unescaped.  NaN and infinity are a ValueError."""
    return _storable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _is_of_type(value: Any, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind])


def references(value: Any) -> list[str]:
    """Identifiers of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return [value["$result"]]
        value = list(value.values())
    return [r for part in value for r in references(part)] if isinstance(value, list) else []


def schema_error(value: Any, schema: dict, at: str = "$") -> str | None:
    """The first departure from a JSON schema (type, enum, properties, required, additionalProperties, items)."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of_type(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if error := schema_error(value[name], known.get(name, {}), f"{at}.{name}"):
                return error
    if isinstance(value, list):
        for i, item in enumerate(value):
            if error := schema_error(item, schema.get("items", {}), f"{at}[{i}]"):
                return error
    return None


def _levels(calls: dict[str, list[str]]) -> dict[str, int]:
    """The level of each call of one conversation, placed when the last call that it uses is."""
    waits = {call: calls.keys() & set(uses) for call, uses in calls.items()}
    users = defaultdict(list)
    for call, used in waits.items():
        for other in used:
            users[other].append(call)
    open_uses = {call: len(used) for call, used in waits.items()}
    level = {call: 0 for call, n in open_uses.items() if n == 0}
    ready = deque(level)
    while ready:
        call = ready.popleft()
        for user in users[call]:
            open_uses[user] -= 1
            if open_uses[user] == 0:  # calls leave the queue in order of level
                level[user] = level[call] + 1
                ready.append(user)
    return level


def _conversation_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Levels for rows sorted by conversation, one conversation in memory at a time."""
    rows = (row for batch in batches for row in zip(batch["conv_id"], batch["call_id"], batch["uses"]))
    found = []
    for conv_id, calls in groupby(rows, key=itemgetter(0)):
        found += [(conv_id, *placed) for placed in _levels({call: uses for _, call, uses in calls}).items()]
        if len(found) >= 10_000:
            yield pd.DataFrame(found, columns=["conv_id", "call_id", "level"])
            found = []
    if found:
        yield pd.DataFrame(found, columns=["conv_id", "call_id", "level"])


def _call_order(calls: DataFrame, conversation_ids: int = CONVERSATION_IDS) -> DataFrame:
    """``conv_id``, ``call_id``, ``level``: 0 for calls that use no other call, else one more than the highest used.

    A conversation's identifiers are ordered by one task; those with more than ``conversation_ids`` are spread and
    ordered level by level, with the same result.  Calls in a circle, and those after them, get no row.
    """
    calls = materialize(calls.select("conv_id", "call_id", "uses"), "call_ids")
    large = calls.groupBy("conv_id").agg(F.sum(1 + F.size("uses")).alias("ids")).where(F.col("ids") > conversation_ids)
    ordered = calls.join(large, "conv_id", "left_anti").repartition("conv_id").sortWithinPartitions("conv_id") \
        .mapInPandas(_conversation_levels, "conv_id long, call_id string, level int")
    spread = materialize(calls.join(large, "conv_id", "left_semi"), "call_ids")
    return ordered if spread.isEmpty() else ordered.unionByName(_order_by_level(spread))


def _order_by_level(calls: DataFrame) -> DataFrame:
    """The same by passes over all calls: each places the calls whose used calls are all placed."""
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct("uses")).alias("used")) \
        .join(calls.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_semi")
    waiting = materialize(uses.groupBy("conv_id", "call_id").agg(F.collect_set("used").alias("used")), "call_uses")
    placed = materialize(calls.select("conv_id", "call_id").join(waiting, ["conv_id", "call_id"], "left_anti")
                         .withColumn("level", F.lit(0)), "call_levels")
    level = 0
    while not waiting.isEmpty():
        level += 1
        left = waiting.select("conv_id", "call_id", F.explode("used").alias("used")) \
            .join(placed.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti") \
            .groupBy("conv_id", "call_id").agg(F.collect_set("used").alias("used"))
        left = materialize(left, "call_uses")
        ready = waiting.join(left, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(level).alias("level"))
        if ready.isEmpty():
            break
        placed = placed.unionByName(materialize(ready, "call_levels"))
        waiting = left
    return placed


def _missing_uses(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` of calls that use a call which isn't there, with ``missing`` set."""
    return calls.select("conv_id", "call_id", F.explode("uses").alias("used")) \
        .join(calls.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti") \
        .select("conv_id", "call_id", F.lit(True).alias("missing")).distinct()


def _with_problem(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``problem``: null for the first row of each identifier, else why the row can't be linked."""
    rows = rows.withColumn("conv_id", F.col("conv_id").cast("long")).withColumn("call_id", F.col("call_id").cast("string"))
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    place = F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order))
    return rows.where(known).withColumn("problem", F.when(place > 1, "repeated id")) \
        .unionByName(rows.where(~known).withColumn("problem", F.lit("no id")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link ``calls`` (``conv_id``, ``call_id``, ``name``, ``arguments``: JSON) and ``results`` (``conv_id``, ``call_id``, ``content``).

    Returns a row for each call: ``conv_id``, ``call_id``, ``level`` (order by it, then by ``call_id``; null for
    calls that use each other in a circle), ``error`` (null for a valid call with a result) and ``record`` (canonical
    JSON of the call and its result).  A result without a call gives a row with the error ``no call``, and a call
    that uses an absent one has the error ``uses a missing call``.  Of several
    calls or results with one identifier the smallest by content is linked; each other one has a row of its own with
    the error ``repeated id``, and so have rows without a ``conv_id`` or ``call_id``, with the error ``no id``.
    Arguments that are no JSON (NaN and infinity aren't) or nested too deeply are kept as text, with an error.
    Other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("call_id", pa.string()), ("name", pa.string()), ("arguments", pa.string()),
                        ("problem", pa.string()), ("uses", pa.list_(pa.string())), ("error", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                try:
                    value = json.loads(row["arguments"] or "")
                    error = schema_error(value, schemas[row["name"]]) if row["name"] in schemas else "unknown tool"
                    row |= {"arguments": canonical_json(value), "uses": [_storable(r) for r in references(value)], "error": error and _storable(error)}
                except (ValueError, RecursionError) as reason:
                    error = "arguments are not JSON" if isinstance(reason, ValueError) else "arguments are nested too deeply"
                    row |= {"arguments": canonical_json(row["arguments"]), "uses": [], "error": error}
            yield pa.RecordBatch.from_pylist(rows, schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                call_id, name, result = (canonical_json(row[c]) for c in ("call_id", "name", "content"))
                call = f'{{"arguments":{row["arguments"]},"id":{call_id},"name":{name}}}' if row["arguments"] else "null"
                rows.append(row | {"record": f'{{"call":{call},"result":{result}}}'})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("call_id", pa.string()), ("level", pa.int32()),
                                                              ("error", pa.string()), ("record", pa.string())]))

    keys = ["conv_id", "call_id"]
    all_calls = materialize(_with_problem(calls.select(*keys, "name", "arguments"), F.col("name"), F.col("arguments")).mapInArrow(
        parse, "conv_id long, call_id string, name string, arguments string, problem string, uses array<string>, error string"), "calls")
    all_results = _with_problem(results.select(*keys, "content"), F.col("content").asc_nulls_last())
    parsed = all_calls.where("problem is null").drop("problem")
    one_result = all_results.where("problem is null").select(*keys, "content", F.lit(True).alias("answered"))
    apart = all_calls.where("problem is not null").unionByName(all_results.where("problem is not null"), allowMissingColumns=True) \
        .withColumn("error", F.col("problem")).withColumn("level", F.lit(None).cast("int"))
    linked = parsed.join(_call_order(parsed), keys, "left").join(_missing_uses(parsed), keys, "left").join(one_result.hint("shuffle_hash"), keys, "full") \
        .withColumn("error", F.when(F.col("arguments").isNull(), "no call")
                    .otherwise(F.coalesce("error", F.when(F.col("missing"), "uses a missing call"), F.when(F.col("level").isNull(), "used in a circle"),
                                          F.when(F.col("answered").isNull(), "no result"))))
    columns = [*keys, "name", "arguments", "level", "error", "content"]
    return linked.select(*columns).unionByName(apart.select(*columns)) \
        .mapInArrow(write, "conv_id long, call_id string, level int, error string, record string")
