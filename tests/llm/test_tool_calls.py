"""Tool calls, made up for this test, in every state they can be in."""
import json
import random

import pytest

from ledgerlens.llm.tool_calls import link_tool_calls, schema_errors

SCHEMA = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}}


def test_calls_are_linked_and_ordered(spark):
    calls = spark.createDataFrame([
        (1, "a", 1, "find", '{"q": "x", "n": 2}'), (1, "a", 9, "find", '{"q": "later"}'),
        (1, "b", 2, "find", '{"q": "$result:a"}'), (1, "c", 3, "find", '{"q": "$result:b"}'),
        (1, "d", 4, "find", '{"q": "$result:e"}'), (1, "e", 5, "find", '{"q": "$result:d"}'),
        (1, "f", 6, "find", '{"n": 9}'), (1, "g", 7, "find", "{"), (1, "h", 8, "other", None), (1, None, 8, "find", "{}"),
    ], "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, k, 10, "r") for k in "acdefghz"] + [(2, "a", 1, None)],
                                    "conv_id long, call_id string, turn long, content string")
    rows = link_tool_calls(calls, results, {"find": SCHEMA}).collect()
    assert [(r.call_id, r.status, r.level) for r in rows if r.turn == 9] == [("a", "linked", 0)]
    found = {(r.conv_id, r.call_id): r for r in rows if r.turn != 9}
    assert len(found) == len(rows) - 1
    assert {k[1]: (r.status, r.level) for k, r in found.items() if k[0] == 1} == {
        "a": ("no result", 0), "b": ("no result", 1), "c": ("linked", 2), "d": ("circular", None), "e": ("circular", None),
        "f": ("bad arguments", 0), "g": ("bad json", 0), "h": ("unknown tool", 0), "z": ("no call", None)}
    assert found[2, "a"].status == "no call"
    assert found[1, "a"].record == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":null}'
    assert json.loads(found[1, "g"].record)["arguments"] == "{"
    assert link_tool_calls(calls.filter("false"), results.filter("false"), {}).count() == 0


def test_repeated_identifiers_keep_every_call_and_result(spark):
    # A chat made up for this test that numbers its calls anew.
    calls = spark.createDataFrame([(1, "a", 1, "find", '{"q": "x"}'), (1, "b", 3, "find", '{"q": "$result:a"}'),
                                   (1, "a", 5, "find", '{"q": "$result:b"}'), (1, "b", 7, "find", '{"q": "$result:a"}')],
                                  "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "a", 2, "r2"), (1, "b", 4, "r4"), (1, "a", 6, "r6"), (1, "a", 8, "r8")],
                                    "conv_id long, call_id string, turn long, content string")
    found = {(r.turn, r.call_id, r.status, r.level, json.loads(r.record)["result"])
             for r in link_tool_calls(calls, results, {"find": SCHEMA}).collect()}
    assert found == {(1, "a", "linked", 0, "r2"), (3, "b", "linked", 1, "r4"), (5, "a", "linked", 2, "r6"),
                     (7, "b", "no result", 3, None), (8, "a", "no call", None, "r8")}


def test_results_go_to_the_latest_open_call(spark):
    # Made-up chats in which calls of one identifier are answered in any order, or not at all.
    rng, calls, results, want = random.Random(6), [], [], set()
    for chat in range(80):
        open_calls = []
        for turn in range(rng.randrange(1, 14)):
            if rng.random() < 0.5:
                calls.append((chat, "a", turn, "find", '{"q": "x"}'))
                open_calls.append(turn)
            else:
                results.append((chat, "a", turn, str(turn)))
                want.add((chat, open_calls.pop(), str(turn)) if open_calls else (chat, turn, str(turn)))
        want |= {(chat, turn, None) for turn in open_calls}
    found = link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
                            spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), {"find": SCHEMA})
    assert {(r.conv_id, r.turn, json.loads(r.record)["result"]) for r in found.collect()} == want


def test_unusual_arguments(spark):
    # Made-up arguments: half an emoji, deep nesting, numbers that JSON lacks.
    texts = [r'{"q": "\ud83d"}', '{"q": ' + "[" * 100_000 + "]" * 100_000 + "}", '{"n": NaN}', '{"n": 1e999}', '{"q": null}']
    calls = spark.createDataFrame([(1, str(k), k, "find", t) for k, t in enumerate(texts)],
                                  "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    schema = {"type": "object", "properties": {"q": {"type": ["string", "null"]}}}
    rows = sorted(link_tool_calls(calls, results, {"find": schema}).collect(), key=lambda r: r.turn)
    assert [r.status for r in rows] == ["no result", "bad json", "bad json", "bad json", "no result"]
    assert [json.loads(r.record, parse_constant=pytest.fail)["arguments"] for r in rows] == [
        {"q": "\ud83d"}, *texts[1:4], {"q": None}]


def test_schema_errors():
    assert schema_errors({"q": 1, "n": 7}, SCHEMA) == ["n: out of range", "q: not string"]
    assert schema_errors([], SCHEMA) == ["arguments: not object"]
    assert schema_errors({"q": "$result:a"}, SCHEMA) == []
