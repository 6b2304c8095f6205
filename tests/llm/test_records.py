"""Archives, vectors, graphs and tool calls over small made-up tables."""

from __future__ import annotations

import json

import numpy as np

from tallerflow.llm import components, similar_vectors, tool_calls, warc
from tallerflow.llm.binary_files import read_files


def test_archives_round_trip(spark):
    # Made-up pages with equal payloads, nulls and text that looks like a record.
    pages = [(5, "http://a/ é", "<p>x</p>"), (3, None, "<p>x</p>"), (9, "u", None), (8, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 500),
             (None, "u", "<p>x</p>"), (None, "u", "alone")]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, frame string")
    path = warc.write_archives(table, frame_bytes=1000, archive_bytes=1500)
    rows = warc.read_archives(spark, path).collect()
    got = sorted((r.page_id or -1, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert got == sorted([(5, "revisit", 3, 8), (3, "response", None, 8), (9, "revisit", 8, 0), (8, "response", None, 0),
                          (7, "response", None, 6000), (-1, "revisit", 3, 8), (-1, "response", None, 5)], key=lambda r: (r[0], r[1]))
    archives = {r.path: bytes(r.content) for r in read_files(spark, path).collect()}
    for row in rows:
        head, payload = warc.read_record(archives[row.archive], row.frame, row.offset)
        assert head["WARC-Payload-Digest"] == f"sha1:{row.payload_digest}"
        assert payload == (bytes(row.payload) if row.payload is not None else b"")
    assert warc.read_archives(spark, warc.write_archives(table.limit(0))).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 32))
    vectors = [centres[i % 20] + rng.standard_normal(32) * 0.1 * (i % 4) for i in range(200)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)] + [(500 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, weight string")
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(table).collect()}
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in range(200)])
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.98 * linked.sum()
    assert all((found[500 + i].n_links, found[500 + i].component_id, found[500 + i].kept) == (0, 500 + i, True) for i in range(len(odd)))
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100)] + [(300, 200), (300, 201), (5, 5), (None, 7), (900, 900)]
    out = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == dict.fromkeys(range(101), 0) | dict.fromkeys((200, 201, 300), 200)


def test_repeated_and_missing_ids_are_reported(spark):
    # Made-up calls and results.
    calls = [(1, "a", "f", "2"), (1, "a", "f", "1"), (1, "a", "f", "1"), (None, "a", "f", "3"), (1, None, "f", "{")]
    results = [(1, "a", "s"), (1, "a", None), (1, "a", "r"), (None, None, "t")]
    out = tool_calls.link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string"),
                                     spark.createDataFrame(results, "conv_id long, call_id string, content string"), {"f": {}})
    found = []
    for row in out.collect():
        record = json.loads(row.record)
        found.append((row.error, record["call"] and record["call"]["arguments"], record["result"]))
    assert sorted(found, key=str) == sorted([
        (None, 1, "r"), ("repeated id", 1, None), ("repeated id", 2, None), ("repeated id", None, "s"), ("repeated id", None, None),
        ("no id", 3, None), ("no id", "{", None), ("no id", None, "t")], key=str)


def test_tool_calls(spark):
    # Made-up calls; c uses b, which uses a, and x and y use each other.
    schemas = {"f": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}}

    def uses(call: str) -> str:
        return json.dumps({"z": "é", "n": {"$result": call}})

    calls = [(1, "a", "f", '{"n": 1}'), (1, "b", "f", uses("a")), (1, "c", "f", uses("b")), (1, "x", "f", uses("y")), (1, "y", "f", uses("x")),
             (2, "a", "f", '{"n": "1"}'), (2, "b", "g", "{}"), (2, "c", "f", "{"), (2, "d", "f", None), (2, "e", "f", uses("gone")),
             (None, "a", "f", "{}")]
    results = [(1, "a", "r"), (1, "a", "s"), (1, "b", None), (3, "q", "lost")]
    out = tool_calls.link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string"),
                                     spark.createDataFrame(results, "conv_id long, call_id string, content string"), schemas)
    rows = {(r.conv_id, r.call_id): r for r in out.where("error is null or error <> 'repeated id'").collect()}
    assert [rows[1, c].level for c in "abcxy"] == [0, 1, 2, None, None]
    assert [rows[1, c].error for c in "abcxy"] == [None, None, "no result", "used in a circle", "used in a circle"]
    assert [rows[2, c].error for c in "abcde"] == ["$.n: not of type integer", "unknown tool", "arguments are not JSON", "arguments are not JSON",
                                                  "uses a missing call"]
    assert rows[3, "q"].error == "no call"
    assert rows[1, "a"].record == '{"call":{"arguments":{"n":1},"id":"a","name":"f"},"result":"r"}'
    assert '"z":"é"' in rows[1, "b"].record


def test_odd_arguments_are_reported(spark):
    """Made-up arguments that are hard to parse, check or store."""
    schemas = {"f": {"properties": {"n": {"type": "integer"}, "t": {"type": ["string", "null"]}}}}
    deep = '{"n":' * 100_000 + "1" + "}" * 100_000
    cases = {'{"t": "\\ud800"}': None, '{"\\udc00": {"$result": "\\ud800"}}': "uses a missing call", deep: "arguments are nested too deeply",
             '{"n": NaN}': "arguments are not JSON", '{"n": 1e999}': "arguments are not JSON", '{"n": 1.0}': None, '{"n": 1.5}': "$.n: not of type integer",
             '{"n": true}': "$.n: not of type integer", '{"t": null}': None, '{"t": 1}': "$.t: not of type string or null"}
    calls = [(1, str(i), "f", arguments) for i, arguments in enumerate(cases)]
    out = tool_calls.link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string"),
                                     spark.createDataFrame([(1, c[1], "r") for c in calls], "conv_id long, call_id string, content string"), schemas)
    rows = {int(r.call_id): r for r in out.collect()}
    assert [rows[i].error for i in range(len(cases))] == list(cases.values())
    assert json.loads(rows[0].record)["call"]["arguments"] == {"t": "\ud800"}
    assert json.loads(rows[2].record)["call"]["arguments"] == deep


def test_long_chains_are_ordered_alike(spark):
    # Made-up uses: a chain of 500 calls, and a graph with a circle and calls after it.
    rows = [(1, f"c{i}", [f"c{i - 1}"] if i else []) for i in range(500)]
    rows += [(2, "a", []), (2, "b", ["a", "a", "gone"]), (2, "c", ["b", "a"]), (2, "x", ["y"]), (2, "y", ["x"]), (2, "z", ["y", "a"]), (2, "s", ["s"])]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, uses array<string>")
    found = {(r.conv_id, r.call_id): r.level for r in tool_calls._call_order(calls).collect()}
    small = {(2, "a"): 0, (2, "b"): 1, (2, "c"): 2}
    assert found == {(1, f"c{i}"): i for i in range(500)} | small
    spread = tool_calls._call_order(calls.where("conv_id = 2"), conversation_ids=1)
    assert {(r.conv_id, r.call_id): r.level for r in spread.collect()} == small
