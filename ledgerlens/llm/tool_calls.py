"""Link tool calls of chats to their results and write each as one canonical JSON line.

Calls and results meet by a hash join on conversation and call identifier; where
a chat uses an identifier again, a result belongs to the latest call before it
that has none yet.  A call may
use earlier results by naming them in its arguments, as
``"$result:<identifier>"``; calls are ordered so that each follows those it
uses.  Arguments are checked against the schema of the tool they are for.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.common import map_batches
from ledgerlens.session import materialize

KEYS = ["conv_id", "call_id", "nth"]
USED = r'"\$result:([^"\\]+)"'
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
          "null": type(None)}


def schema_errors(value: object, schema: dict, where: str = "") -> list[str]:
    """What a value breaks of a JSON schema's type, enum, required, properties, items and bounds.

    A reference to a result stands for a value of any type.
    """
    if isinstance(value, str) and value.startswith("$result:"):
        return []
    kinds, name = schema.get("type", []), where or "arguments"
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number"))
                         for k in kinds):
        return [f"{name}: not {' or '.join(kinds)}"]
    found = [f"{name}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{key}: missing" for key in schema.get("required", []) if key not in value]
        for key in sorted(value):
            if key in known:
                found += schema_errors(value[key], known[key], f"{where}.{key}".lstrip("."))
            elif schema.get("additionalProperties") is False:
                found.append(f"{key}: unknown")
    elif isinstance(value, list):
        for k, item in enumerate(value):
            found += schema_errors(item, schema.get("items", {}), f"{where}[{k}]")
    elif isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{name}: out of range")
    return found


def _written_out(text: str) -> str:
    """Half of a character pair, as cut-off texts end with, written as its escape."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def parse(text: str) -> object:
    """The value of a JSON text; a ValueError if it isn't one, or is nested too deeply to be read."""
    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(text, parse_constant=refuse)
    except RecursionError:
        raise ValueError("nested too deeply") from None


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare white space: equal values give equal text.

    A ValueError for numbers that JSON can't hold and values nested too deeply.
    """
    try:
        return _written_out(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))
    except RecursionError:
        raise ValueError("nested too deeply") from None


def number_calls(calls: DataFrame, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``nth``: a call's place among those of its identifier, and for a result that of its call.

    Calls open and results close, like brackets.  Between two results without a
    call, those at one depth alternate, so a result's call is the row before it.
    Results without a call have numbers below zero.
    """
    same = ["conv_id", "call_id"]
    calls, results = (rows.filter("conv_id is not null and call_id is not null") for rows in (calls, results))
    by_turn = Window.partitionBy(*same).orderBy("turn", "name", "arguments")
    calls = calls.select(*same, F.row_number().over(by_turn).alias("nth"), "turn", "name", "arguments")
    rows = calls.select(*same, "turn", "nth", F.lit(None).cast("string").alias("content"), F.lit(1).alias("step")).unionByName(
        results.select(*same, "turn", F.lit(None).cast("int").alias("nth"), "content", F.lit(-1).alias("step")))
    order = [F.col("turn"), F.col("step").desc(), F.col("nth"), F.col("content")]
    so_far = Window.partitionBy(*same).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("open", F.sum("step").over(so_far)).withColumn("row", F.row_number().over(
        Window.partitionBy(*same).orderBy(*order)))
    rows = rows.withColumn("low", F.least(F.lit(0), F.min("open").over(so_far)))
    depth = F.col("open") - F.col("low") + F.when(F.col("step") < 0, 1).otherwise(0)
    rows = rows.withColumn("depth", depth).withColumn("call", F.lag("nth").over(
        Window.partitionBy(*same, "low", "depth").orderBy("row")))
    return calls, rows.filter("step < 0").select(*same, F.coalesce("call", -F.col("row")).alias("nth"), "turn", "content")


def used_calls(calls: DataFrame) -> DataFrame:
    """For each call the calls whose results it uses, as ``uses`` and ``uses_nth``.

    Of a repeated identifier, that is the last call on an earlier turn, or else
    the first of all.  Results of calls that don't exist are left out.
    """
    used = calls.select("conv_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(USED), F.lit(1)))).alias("uses"),
                        "turn", F.struct("call_id", "nth").alias("user"), F.lit(None).cast("int").alias("made"))
    made = calls.select("conv_id", F.col("call_id").alias("uses"), "turn", F.lit(None).cast(used.schema["user"].dataType).alias("user"),
                        F.col("nth").alias("made"))
    same = Window.partitionBy("conv_id", "uses")
    earlier = same.orderBy("turn", F.col("made").isNotNull(), "made").rowsBetween(Window.unboundedPreceding, 0)
    found = F.coalesce(F.max("made").over(earlier), F.min("made").over(same))
    return (used.unionByName(made).withColumn("uses_nth", found).filter("user is not null and uses_nth is not null")
            .select("conv_id", "user.*", "uses", "uses_nth"))


def order_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``nth`` and ``level``: 0 for calls that use no result, else one more than any they use.

    Calls on a circle, and those that use one, have no level.  Results of calls
    that don't exist are no hindrance.  Each round settles one level, over the
    references still open.
    """
    keys, uses = KEYS, ["conv_id", "uses", "uses_nth"]
    open_refs = materialize(used_calls(calls), "references")
    levels = calls.select(*keys).join(open_refs, keys, "left_anti").withColumn("level", F.lit(0))
    waiting, level = materialize(open_refs.select(*keys).distinct(), "waiting"), 0
    while waiting.take(1):
        level += 1
        open_refs = materialize(open_refs.join(waiting.toDF(*uses), uses, "left_semi"), "references")
        still = materialize(open_refs.select(*keys).distinct(), "waiting")
        settled = waiting.join(still, keys, "left_anti")
        if not settled.take(1):
            return levels.unionByName(still.withColumn("level", F.lit(None).cast("int")))
        levels, waiting = levels.unionByName(settled.withColumn("level", F.lit(level))), still
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call or unclaimed result, ordered by ``conv_id``, ``level``, ``turn``, ``call_id``.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON
    text).  ``results``: ``conv_id``, ``call_id``, ``turn``, ``content``.  A result
    goes to the latest call of its identifier on its own or an earlier turn that has
    none yet; rows without an identifier can't be linked and are left out.  ``status`` is the first that applies of
    ``no call``, ``circular``, ``unknown tool``, ``bad json``, ``bad arguments``,
    ``no result`` and ``linked``; ``errors`` has the details, ``record`` the
    canonical JSON.
    """
    calls, answers = number_calls(calls, results)
    keys, calls = KEYS, materialize(calls, "tool-calls")
    answers = answers.withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    joined = calls.withColumn("called", F.lit(True)).join(answers, keys, "full").join(order_calls(calls), keys, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                errors, arguments, schema = [], row["arguments"], schemas.get(row["name"])
                try:
                    value = parse(row["arguments"] or "{}")
                    canonical(value)
                    arguments = value
                    errors = [_written_out(e) for e in schema_errors(value, schema)] if schema else []
                    status = "bad arguments" if errors else "linked" if row["answered"] else "no result"
                except ValueError as error:
                    status, errors = "bad json", [str(error)]
                if not row["called"]:
                    status, errors = "no call", []
                elif row["level"] is None:
                    status = "circular"
                elif schema is None:
                    status = "unknown tool"
                record = {"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}
                out.append({**{c: row[c] for c in ("conv_id", "call_id", "level")}, "status": status, "errors": errors,
                            "turn": row["turn"] if row["called"] else row["result_turn"], "record": canonical(record)})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("conv_id", pa.int64()), ("level", pa.int32()), ("turn", pa.int64()), ("call_id", pa.string()),
                ("status", pa.string()), ("errors", pa.list_(pa.string())), ("record", pa.string())]))

    return map_batches(joined.select(F.col("conv_id").cast("long"), "call_id", F.col("turn").cast("long"), "name", "arguments",
                                     "content", F.col("result_turn").cast("long"), "called", "answered", "level"), write,
                       "conv_id long, level int, turn long, call_id string, status string, errors array<string>, record string")
