"""Tests for search, pagination, strict JSON parsing, and change log processing against a sequential replay."""

import json
import random

import pytest
from pyspark.sql.types import ArrayType

from quayside.functions.strict_json import parse_json, build_string_schema
from quayside.operators import changes, paging
from quayside.operators.search import search
from quayside.plans import passengers, passengers_sql
from quayside.runtime import materialize
from quayside.schema import Field, TableSpec
from quayside.sources.store import Store
from tests.odd_tables import generate_text_from_parts
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_rows,
    run_sql,
    parse_strict_json,
    write_tables,
)

COUNTERS_SPEC = TableSpec(
    Field("id", "Id", "bigint"),
    (Field("size", "Size", "int", required=True, minimum=0),),
)


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        ("a_B", {"a_b", "AXb"}),
        ("é", {"émile"}),
        ("\\", {"a\\"}),
        (" x", {", x"}),
        ("", None),
        (None, None),
    ],
)
def test_search_with_single_term(spark, term, expected):
    names = ["a_b", "AXb", "Émile", "émile", "a\\", ", x", None]
    matches_df = search(
        spark.createDataFrame([(name,) for name in names], "name string"), "name", term
    )
    assert {row.name for row in matches_df.collect()} == (expected or set(names))


def test_search_matches_sql_like_for_random_terms(spark, tmp_path):
    rng = random.Random(2)
    tokens = ["a", "A", "b", "ab", "é", "𠮟", "%", "_", ".", "\\", "(", "$", "\n"]
    passenger_rows = [
        {"passenger_id": key, "name": generate_text_from_parts(rng, tokens, 25)}
        for key in range(150)
    ]
    requests = [
        {"seq": seq, "op": "list", "term": generate_text_from_parts(rng, tokens, 6)}
        for seq in range(600)
    ]
    data_dir = write_tables(
        tmp_path, {"passengers": passenger_rows, "api_requests": requests}
    )
    assert_same_rows(
        passengers.search_page_counts(spark, data_dir),
        run_sql(passengers_sql.SEARCH_COUNTS, data_dir),
    )


def test_search_with_many_wildcards_does_not_hang(spark):
    names_df = spark.createDataFrame([("a" * 100,), ("a" * 99 + "b",)], "name string")
    assert search(names_df, "name", "a%" * 30 + "b").count() == 1


@pytest.mark.parametrize(
    ("size", "page", "clamp", "served", "places"),
    [
        (27, -3, False, 1, 20),
        (27, 2, False, 2, 7),
        (27, 3, False, 3, 0),
        (27, 3, True, 2, 7),
        (20_005, 1001, False, 1001, 5),
    ],
)
def test_paginate_returns_expected_page(spark, size, page, clamp, served, places):
    rows = paging.paginate(
        spark.range(0, 3 * size, 3), "id", page, clamp=clamp
    ).collect()
    assert sorted(rows) == [
        (3 * (20 * (served - 1) + n), served, n + 1, size, -(-size // 20))
        for n in range(places)
    ]


def test_paginate_rejects_page_size_below_one(spark):
    assert paging.count_pages(spark.range(0)).collect() == [(0, 0)]
    with pytest.raises(ValueError, match="per_page"):
        paging.paginate(spark.range(3), "id", per_page=0)


def test_parse_json_rejects_malformed_input_and_preserves_number_literals(spark):
    # Most of these inputs are intentionally malformed.
    cases = {
        '{"a": 1.50, "b" :\n0.0001}': ("1.50", "0.0001"),
        '{"a":1e2,"b":-0}': ("1e2", "-0"),
        ' {"a":12345678.25,"b":123456789012345678901234567890}\n': (
            "12345678.25",
            "123456789012345678901234567890",
        ),
        '{"a":true,"b":{"c":[1.5]}}': ("true", '{"c":[1.5]}'),
        '{"a":1,"a":null,"b":2,"b":3,"B":4}': (None, "3"),
        r'{"a":"\"b\":1.50","b":":1.50"}': ('"b":1.50', ":1.50"),
        r'{"a":{"b":1.5},"\u0062":0.0001}': ('{"b":1.5}', "0.0001"),
        **dict.fromkeys(
            [
                '{"a":1}],"x":[1',
                '{"a":1}],"values":[{},{"a":2}',
                '{"a":1},{}]}',
                '{1.5:"a"}',
                '{"a":"',
            ]
        ),
        **dict.fromkeys(
            [
                '{"a":1} x',
                '{"a":1}}',
                '{"a":1}]}',
                '{"a":1},{"a":2}',
                '[{"a":1}]',
                "null",
                "",
                '""',
                "7",
            ]
        ),
        **dict.fromkeys(
            [
                '{"a":01.5}',
                '{"a":1.}',
                '{"a":1.5.5}',
                '{"a":NaN}',
                "{'a':1}",
                '{"a":1,}',
                '{"a":"\t"}',
            ]
        ),
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.select(
                "text", parse_json("text", build_string_schema("ab"))
            ).collect()
        )
        == cases
    )
    arrays_df = texts_df.where(
        parse_json("text", ArrayType(build_string_schema("ab"))).isNotNull()
    )
    assert arrays_df.collect() == [('[{"a":1}]',)]


def test_parse_json_matches_strict_parser_on_fuzzed_input(spark):
    # Mutate valid JSON with random insertions and deletions, so most inputs are intentionally malformed.
    rng = random.Random(7)
    values = [
        "1.50",
        "-0",
        "2E+3",
        "-0.0e-1",
        "12",
        "true",
        "null",
        '"x\\"1.5"',
        '"\\\\"',
        '{"a":[0.10,{}]}',
        "[]",
    ]
    fragments = [*'{}[],:"\\ .-+e01\n', '],"x":[', '],"values":[', "NaN", "/**/", "\0"]
    texts = set()
    for _ in range(6000):
        text = (
            "{"
            + ",".join(
                f'"{rng.choice("abc")}":{rng.choice(values)}'
                for _ in range(rng.randrange(4))
            )
            + "}"
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fragments) * rng.randrange(2)
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, parsed in texts_df.select(
        "text", parse_json("text", build_string_schema("ab"))
    ).collect():
        expected = parse_strict_json(text, parse_float=str, parse_int=str)
        assert (parsed is not None) == isinstance(expected, dict), text
        for name, value in zip("ab", parsed or ()):
            needs_parsing = isinstance(expected.get(name), (bool, list, dict))
            value = (
                parse_strict_json(value, parse_float=str, parse_int=str)
                if needs_parsing
                else value
            )
            assert value == expected.get(name), text


@pytest.mark.parametrize("seed", [1, 2])
def test_apply_changes_matches_sequential_replay(spark, seed):
    rng = random.Random(seed)
    ops = ["insert", "update", "delete", "get"]
    bodies = [{}, {"Size": -1}, *[{"Size": size} for size in range(8)]]
    request_log = [
        (
            seq,
            rng.choice(ops),
            rng.choice([None, 0, rng.randrange(60), rng.randrange(60)]),
            rng.choice(bodies),
        )
        for seq in range(500)
    ]
    state = {key: (100, None) for key in range(0, 70, 2)}
    outcomes = {}
    reads = {}
    initial_df = spark.createDataFrame(
        [(key, 100) for key in state], "id bigint, size int"
    )
    for seq, op, key, body in request_log:
        is_valid = body.get("Size", -1) >= 0
        if op == "get":
            reads[seq] = (
                ("found", key, *state[key])
                if key in state
                else ("not_found", key, None, None)
            )
        elif op == "delete":
            outcomes[seq] = "deleted" if state.pop(key, None) else "not_found"
        elif op == "update" and body and key not in state:
            outcomes[seq] = "not_found"
        elif not is_valid or key is None or (op == "insert" and key in state):
            outcomes[seq] = "rejected"
        else:
            outcomes[seq], state[key] = {"insert": "created", "update": "updated"}[
                op
            ], (body["Size"], seq)

    requests_df = spark.createDataFrame(
        [(*row[:3], json.dumps(row[3])) for row in request_log],
        "seq bigint, op string, id bigint, body string",
    )
    changes_df = materialize(
        changes.parse_changes(requests_df.where("op != 'get'"), COUNTERS_SPEC)
    )
    result = changes.apply_changes(initial_df, changes_df, COUNTERS_SPEC)
    assert sorted(result.table.collect()) == sorted(
        (key, *row) for key, row in state.items()
    )
    assert dict(result.outcomes.select("seq", "outcome").collect()) == outcomes
    assert result.outcomes.where(
        "(outcome = 'rejected') != (reason IS NOT NULL)"
    ).isEmpty()
    reads_df = changes.read_as_of(
        initial_df, changes_df, requests_df.where("op = 'get'"), COUNTERS_SPEC
    )
    assert sorted(reads_df.collect()) == [(seq, *row) for seq, row in reads.items()]


def test_repeated_insert_creates_no_duplicates(spark, odd_dir, store):
    for _ in range(2):
        outcomes_df = passengers.insert_passengers(spark, odd_dir, store.path)
    created_rows = collect_rows(
        outcomes_df.where("outcome = 'created'").drop("seq", "outcome")
    )
    assert_same_rows(
        store.read("rows"), read_rows(odd_dir, "passengers") + created_rows
    )


def test_in_place_changes_match_chained_insert_update_delete(spark, odd_dir, store):
    insert_store, update_store, delete_store = (Store(spark) for _ in range(3))
    passengers.insert_passengers(spark, odd_dir, insert_store.path)
    passengers.update_passengers(
        spark, odd_dir, update_store.path, table_dir=insert_store.path
    )
    passengers.delete_passengers(
        spark, odd_dir, delete_store.path, table_dir=update_store.path
    )
    expected = [
        collect_rows(s.read("outcomes").select("seq", "outcome"))
        for s in (insert_store, update_store, delete_store)
    ]
    assert {row["outcome"] for row in expected[1]} == {
        "updated",
        "not_found",
        "rejected",
    }
    for _ in range(2):
        outcomes_df = passengers.change_stored_table(spark, odd_dir, store.path)
        assert_same_rows(outcomes_df.select("seq", "outcome"), sum(expected, []))
    assert_same_rows(store.read("rows"), delete_store.read("rows"))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(passengers.search_page_counts(spark, sample_dir))
    assert "ReadSchema: struct<passenger_id:bigint,name:string>" in plan
    assert "EqualTo(op,list)" in plan
