import json

import pytest

from tabreg.llm.tool_calls import argument_problems, canonical_json, link_tool_calls

SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "integer"}, "b": {"type": "number"}, "how": {"enum": ["up", "down"]}},
                   "required": ["a"]}}

# The calls and results are made up for this test.
CALLS = [
    (1, 5, "z", "add", '{"b": {"$result": "y"}, "a": {"$result": "x"}}'), (1, 3, "y", "add", '{"a": {"$result": "x"}}'),
    (1, 9, "x", "add", '{"how": "up", "a": 1}'), (1, 9, "x", "add", '{"how": "up", "a": 1}'),
    (2, 1, "x", "add", '{"a": true, "c": 1}'), (2, 2, "p", "add", '{"a": {"$result": "q"}}'), (2, 3, "q", "add", '{"a": {"$result": "p"}}'),
    (2, 4, "r", "add", '{"a": {"$result": "gone"}}'), (3, 1, "n", "other", None), (3, 2, "m", "add", "{broken"),
    (None, 1, "x", "add", "{}"), (3, 3, None, "add", "{}"), (4, None, "é", "add", '{"a": 2}'),
]
RESULTS = [(1, 10, "x", "one"), (1, 11, "x", "later"), (1, 12, "z", None), (2, 9, "x", "r"), (9, 1, "x", "nobody"), (4, 2, "é", "ü")]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame(RESULTS, "conv_id long, turn long, call_id string, content string")
    rows = link_tool_calls(calls, results, SCHEMAS).collect()
    assert [(r["conv_id"], r["call_id"], r["depth"], r["status"]) for r in rows] == [
        (1, "x", 0, "ok"), (1, "y", 1, "no_result"), (1, "z", 2, "ok"), (2, "x", 0, "invalid"), (2, "r", 0, "invalid"),
        (2, "p", None, "circular"), (2, "q", None, "circular"), (3, "n", 0, "invalid"), (3, "m", 0, "invalid"), (4, "é", 0, "ok")]
    assert rows[0]["record"] == '{"arguments":{"a":1,"how":"up"},"id":"x","name":"add","result":"one"}'
    assert json.loads(rows[2]["record"])["result"] is None
    assert rows[3]["problems"] == ["arguments.a: not of type integer", "arguments.c: unknown"]
    assert rows[4]["problems"] == ["reference to unknown call gone"]
    assert rows[9]["record"].endswith('"result":"ü"}')
    assert link_tool_calls(calls.limit(0), results, SCHEMAS).count() == 0


def test_long_chains_are_ordered(spark):
    # The calls are made up for this test.
    rows = [(1, 2000 - i, f"c{i}", "add", '{"a": {"$result": "c%d"}}' % (i - 1) if i else '{"a": 1}') for i in range(2000)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = calls.selectExpr("conv_id", "turn", "call_id", "'done' content")
    assert [(r["call_id"], r["depth"]) for r in link_tool_calls(calls, results, SCHEMAS).collect()] == [(f"c{i}", i) for i in range(2000)]


def test_schema_problems_and_canonical_form():
    assert argument_problems({"a": 1, "b": 1.5, "how": "up"}, SCHEMAS["add"]) == []
    assert argument_problems({"how": "side"}, SCHEMAS["add"]) == ["arguments.a: missing", "arguments.how: not an allowed value"]
    assert canonical_json({"b": [1, 2.5], "a": {"é": None}}) == '{"a":{"é":null},"b":[1,2.5]}'


def test_arguments_that_are_no_lasting_json_are_a_problem_of_their_call(spark):
    # Made-up calls, each with arguments that JSON readers or writers stumble over.
    odd = {"half": '{"a":"\\ud800"}', "deep": "[" * 200_000 + "]" * 200_000, "nan": '{"a":NaN}', "large": '{"a":1e999}', "text": "{", "fine": '{"a":"\\ud83d\\ude00"}'}
    calls = spark.createDataFrame([(1, i, name, "t", text, "x") for i, (name, text) in enumerate(odd.items())],
                                  "conv_id long, turn int, call_id string, tool string, arguments string, record string")
    results = spark.createDataFrame([], "conv_id long, turn int, call_id string, content string, depth int")
    got = {r["call_id"]: r for r in link_tool_calls(calls, results, {"t": {"type": "object"}}).collect()}
    assert {name: r["status"] for name, r in got.items()} == {name: "no_result" if name == "fine" else "invalid" for name in odd}
    for name, r in got.items():
        record = json.loads(r["record"], parse_constant=pytest.fail)
        assert record["arguments"] == ({"a": "\U0001F600"} if name == "fine" else odd[name])
        assert len(r["problems"]) == (name != "fine")
