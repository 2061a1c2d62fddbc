"""Tests for store commits, upserts and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from quayside.operators.joins import in_key_range
from quayside.runtime import materialize, scratch, shared_folder
from quayside.sources.store import Store, Upsert


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_failed_write_leaves_previous_tables_readable(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("rows")
    store.replace(rows=spark.range(3), side=spark.range(1))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            rows=spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            side=spark.range(5),
        )
    assert (store.read("rows").count(), store.read("side").count()) == (3, 1)

    snapshot_df = store.read("rows")
    store.replace(rows=spark.range(0))
    assert (snapshot_df.count(), store.read("rows").count(), store.find("side")) == (
        3,
        0,
        None,
    )


def test_compaction_preserves_upserts_and_appends(spark, store):
    store.replace(
        rows=make_key_value_df(spark, (1, "old"), (1, "older"), (2, "old"), (3, "old"))
    )
    for batch_id, (rows, keys) in enumerate(
        [([(1, "new"), (4, "new")], [1, 2, 4]), ([(2, "back")], [2, 4])]
    ):
        with store.commit(append=True, batch_id=batch_id) as commit:
            replaced_keys_df = spark.createDataFrame(
                [(key,) for key in keys], "key int"
            )
            commit.write_all(
                rows=Upsert(make_key_value_df(spark, *rows), replaced_keys_df)
            )
            commit.write("log", make_key_value_df(spark, (batch_id, None)), "json")

    def read_contents():
        reopened_store = Store(spark, store.path)
        return [
            sorted(reopened_store.read(name).collect()) for name in ("rows", "log")
        ], reopened_store.latest().notes

    expected = [[(1, "new"), (2, "back"), (3, "old")], [(0, None), (1, None)]], {
        "batch_id": 1
    }
    assert read_contents() == expected
    store.compact()
    assert read_contents() == expected
    assert all(store.latest().path in file for file in store.read("rows").inputFiles())


def test_json_output_has_explicit_nulls_and_preserves_unicode(spark, store):
    with store.commit() as commit:
        commit.write(
            "rows",
            spark.sql("SELECT double('NaN') AS a, string(NULL) AS b, 'é𠮟' AS c"),
            "json",
        )
    file_contents = [
        path.read_text() for path in Path(commit.folder("rows")).glob("*.json")
    ]
    assert "".join(file_contents) == '{"a":null,"b":null,"c":"é𠮟"}\n'


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_deletes_temp_files_and_preserves_retained_results(spark):
    with scratch(spark) as retain:
        temp_df = materialize(spark.range(5))
        retained_df = retain(temp_df.where("id > 2"))
    assert retained_df.count() == 2
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )


def test_key_range_filter_covers_batch_keys_and_skips_gaps(spark):
    keys = [-(2**63), -5, 3, 10**6, 10**6 + 9, 2**63 - 1, None]
    batch_df = spark.createDataFrame([(key,) for key in keys], "id long")
    assert batch_df.where(in_key_range(batch_df, "id", ranges=2)).count() == 6
    assert spark.range(-9, 2 * 10**6).where(in_key_range(batch_df, "id")).count() == 12


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(shared_folder(make_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn"))
