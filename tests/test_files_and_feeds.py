"""Tests for file I/O and feeds fetched through ``file:`` URLs. All test data is synthetic."""

import json
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.functions.strings import to_json_string
from quayside.operators.history_files import load_histories, to_history_files
from quayside.operators.points import popup_label
from quayside.plans import chats, chats_sql, feeds, generation, questions
from quayside.sources.feeds import HttpTransport, fetch_paged_feed
from quayside.sources.files import Folder, read_files
from quayside.sources.store import Store
from quayside.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parse_json_objects,
    read_rows,
    run_sql,
    parse_strict_json,
)

NO_DELAY_HTTP = HttpTransport(pause_seconds=0)


def write_files(tmp_path, files):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )
    return str(folder)


def make_feed_keys_df(spark, *keys):
    return spark.createDataFrame([(key,) for key in keys], "feed_key string")


def test_history_files_round_trip(spark, tmp_path, store):
    history = [{"role": "user", "text": "早安 𠮟\n"}, {"role": None, "text": ""}]
    folder = write_files(
        tmp_path,
        {
            "a b.json": history,
            "b.json": [],
            "c.json": b"[{",
            "d.json": b"",
            "e.json": b"\xff",
        },
    )
    commit = load_histories(folder, store)
    assert sorted(commit.read("quarantine").drop("file_id").collect()) == [
        ("c.json", "not_array_of_objects"),
        ("d.json", "empty"),
        ("e.json", "not_utf8"),
    ]
    saved = {
        path.name: path.read_text() for path in Path(commit.folder("files")).iterdir()
    }
    assert saved == {
        "a b.json": json.dumps(history, ensure_ascii=False, separators=(",", ":")),
        "b.json": "[]",
    }
    assert_same_rows(
        load_histories(commit.folder("files"), Store(spark)).read("turns"),
        commit.read("turns"),
    )


def test_missing_history_folder_loads_no_turns(tmp_path, store):
    assert load_histories(str(tmp_path / "nowhere"), store).read("turns").isEmpty()


def test_edge_case_turns_round_trip_through_history_files(spark, odd_dir, store):
    turns_df = read_table(spark, odd_dir, "chat_turns")
    loaded_df = load_histories(to_history_files(turns_df, "conv_id"), store).read(
        "turns"
    )
    # History files store turn order but not turn numbers, so reloaded turns are renumbered without gaps.
    turn_expr = "row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1 AS turn"
    assert_same_rows(
        loaded_df.drop("file_name"),
        turns_df.selectExpr("conv_id AS file_id", turn_expr, "role", "text"),
    )


def test_jobs_accept_folder_input(spark, tmp_path, empty_dir):
    files = {
        "a.txt": b"one\r\n",
        "b.txt": b"",
        "c.TXT": b"no",
        "d.jpg": bytes(90),
        "e.json": [{"A": "x"}, {"Q": "ab"}],
    }
    folder = write_files(tmp_path, files)
    summary_requests_df = generation.build_summary_requests(
        spark, empty_dir, folder=folder, instruction="Sum up."
    )
    assert sorted(summary_requests_df.collect()) == [
        (1, "a.txt", 5, "ready", ["one\r\n", "Sum up."]),
        (2, "b.txt", 0, "empty", None),
    ]
    image_requests_df = generation.build_image_requests(spark, empty_dir, folder=folder)
    assert [row.image_base64 for row in image_requests_df.collect()] == ["A" * 120]
    assert questions.build_qa_index(spark, empty_dir, folder=folder).drop(
        "embedding"
    ).collect() == [(1, 1, 1, "ab")]


def test_read_files_returns_one_row_per_matching_file(
    spark, tmp_path, empty_dir, store
):
    names = [
        ".b.jpg",
        "_a.jpg",
        "day=1/a.jpg",
        "day=2/_deep.jpg",
        "day=2/a.jpg",
        "empty.jpg",
        "x y/é+%41.jpg",
    ]
    files = {name: b"" if name == "empty.jpg" else name.encode() for name in names}
    folder = write_files(
        tmp_path, files | {"_other.txt": b"no", "_temporary/a.jpg": b"no"}
    )
    expected = [(file_id, *file) for file_id, file in enumerate(files.items(), 1)]
    assert sorted(read_files(spark, folder, "*.jpg").collect()) == expected
    generation.build_image_requests(spark, empty_dir, store.path, folder)
    assert store.read("empty_files").collect() == [(6, "empty.jpg")]


def test_folder_writes_only_under_resolved_uri(spark, tmp_path):
    folder = Folder.at(spark, str(tmp_path / "a b"))
    assert folder.uri == f"file://{tmp_path}/a%20b"
    folder.write("c/d.txt", b"new")
    assert [path.read_bytes() for path in (tmp_path / "a b" / "c").iterdir()] == [
        b"new"
    ]
    with pytest.raises(ValueError):
        folder.write("../e.txt", b"")


def test_live_keyed_feed_stores_records_and_failures(spark, tmp_path, empty_dir, store):
    folder = write_files(
        tmp_path,
        {"old town": [{"id": 1}, {"id": 2, "name": "B"}], "port": {"error": "quota"}},
    )
    cities = ["old town", "old town", "port", "gone"]
    url = f"file://{folder}/{{key}}"
    feeds.fetch_live_feed(
        spark,
        empty_dir,
        store.path,
        url,
        cities=cities,
        attempts=2,
        transport=NO_DELAY_HTTP,
    )
    assert sorted(
        store.read("cafes").select("feed_key", "pos", "id", "name").collect()
    ) == [
        ("old town", 0, "1", None),
        ("old town", 1, "2", "B"),
    ]
    assert sorted(
        store.read("failed_attempts")
        .select("url", "attempt", "http_status", "problem")
        .collect()
    ) == [
        *(
            (f"file://{folder}/gone", attempt, None, "no_response")
            for attempt in (1, 2)
        ),
        *(
            (f"file://{folder}/port", attempt, 200, "unreadable_body")
            for attempt in (1, 2)
        ),
    ]
    assert sorted(store.read("failed_requests").collect()) == [
        ("cafes", "gone", 0, 2),
        ("cafes", "port", 0, 2),
    ]


def test_live_paged_feed_reports_missing_pages_and_counts(spark, tmp_path):
    def make_page(offset, limit):
        stops = [
            {"stop_id": stop_id} for stop_id in range(offset, min(offset + limit, 5001))
        ]
        return f"stops-{offset}-{limit}", {"result": {"count": 5001, "results": stops}}

    folder = write_files(
        tmp_path, dict([make_page(0, 1), make_page(1000, 1000), make_page(4000, 1000)])
    )
    url_template = f"file://{folder}/{{key}}-{{offset}}-{{limit}}"
    feed = fetch_paged_feed(
        make_feed_keys_df(spark, "stops", "gone"),
        url_template,
        feeds.STOP_FIELDS,
        attempts=1,
    )
    assert feed.requests().count() == 2 + 6
    assert sorted(row.stop_id for row in feed.records().collect()) == [
        *range(1000, 2000),
        *range(4000, 5000),
    ]
    assert sorted(feed.missing_pages().collect()) == [
        ("stops", 1, 1),
        ("stops", 3, 4),
        ("stops", 6, 6),
    ]
    assert feed.keys_without_count().collect() == [("gone",)]


def test_fetch_replays_recorded_responses_in_order(spark, sample_dir):
    responses = sorted(
        read_rows(sample_dir, "feed_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    expected = []

    def parse_body(feed, body):
        if feed == "cafes":
            return parse_json_objects(body), 0
        result = (
            parse_strict_json(body) if isinstance(parse_strict_json(body), dict) else {}
        ).get("result") or {}
        return result.get("results"), result.get("count")

    def replay_request(feed, key, page_no, *page_params):
        get_request_key = itemgetter("feed", "feed_key", "page_offset", "page_limit")
        matching_responses = [
            row
            for row in responses
            if get_request_key(row) == (feed, key, *page_params)
        ]
        for attempt, row in enumerate(matching_responses[:3], 1):
            records, count = parse_body(feed, row["body"])
            if row["http_status"] == 200 and records is not None:
                ids = [
                    record.get("id" if feed == "cafes" else "stop_id")
                    for record in records
                ]
                ids = (
                    None
                    if page_params == (0, 1)
                    else [raw_id if raw_id is None else str(raw_id) for raw_id in ids]
                )
                expected.append((feed, key, page_no, attempt, row["response_id"], ids))
                return int(count)
        expected.append((feed, key, page_no, 3, None, None))
        return 0

    for feed, key in {(row["feed"], row["feed_key"]) for row in responses}:
        for offset in range(
            0,
            replay_request(
                feed, key, 0, *((None, None) if feed == "cafes" else (0, 1))
            ),
            1000,
        ):
            replay_request(feed, key, offset // 1000 + 1, offset, 1000)
    assert sorted(feeds.fetch_live_feed(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_save_chat_histories_overwrites_existing_files(spark, data_dir, tmp_path):
    events = read_rows(data_dir, "chat_events")
    histories = {
        row["conv_id"]: []
        for row in events
        if (row["kind"], row["seq"]) == ("clear", 0)
    }
    for row in run_sql(f"{chats_sql.CURRENT_HISTORIES} ORDER BY turn", data_dir):
        histories.setdefault(row["conv_id"], []).append(
            {"role": row["role"], "text": row["text"]}
        )
    folder = write_files(
        tmp_path, {f"{key}.json": b"outdated" * 1000 for key in histories}
    )
    expected = [
        (
            key,
            f"{key}.json",
            len(turns),
            json.dumps(turns, ensure_ascii=False, indent=2),
        )
        for key, turns in histories.items()
    ]
    assert sorted(
        chats.save_chat_histories(spark, data_dir, folder).collect()
    ) == sorted(expected)


def test_to_json_string_escapes_only_required_characters(spark):
    text = "".join(map(chr, range(160))) + "\u2028𠮟\\u001F"
    assert spark.range(1).select(to_json_string(F.lit(text))).first()[0] == json.dumps(
        text, ensure_ascii=False
    )


def test_map_points_are_overwritten_only_for_successfully_fetched_cities(
    spark, empty_dir, store
):
    def refresh_points(**responses_by_city):
        rows = [
            (
                response_id,
                city,
                status,
                json.dumps(
                    [{"name": name, "latitude": 1, "longitude": 2} for name in names]
                ),
            )
            for response_id, (city, (status, names)) in enumerate(
                responses_by_city.items()
            )
        ]
        responses_df = spark.createDataFrame(
            rows, "response_id bigint, feed_key string, http_status int, body string"
        )
        points_df = feeds.cafe_map_points(
            spark,
            empty_dir,
            store.path,
            responses_df.selectExpr("*", "now() AS fetched_at"),
        )
        return sorted(row.name for row in points_df.collect())

    assert refresh_points(hill=(200, "ab"), port=(200, "c"), vale=(200, "d")) == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert refresh_points(hill=(200, "e"), port=(200, ""), vale=(503, "f")) == [
        "d",
        "e",
    ]


def test_html_labels_are_escaped(spark):
    cafes_df = spark.createDataFrame(
        [("<b>&", "x"), (None, "")], "name string, url string"
    )
    assert cafes_df.select(popup_label(html=True)).collect() == [
        ("&lt;b&gt;&amp;<br>x",),
        ("",),
    ]
