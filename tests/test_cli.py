"""Tests for the command-line interface."""

from quayside.cli import main
from tests.support import read_rows


def test_writes_result_table_for_job_without_outputs(odd_dir, store, capsys):
    main(
        [
            "paginate_passengers",
            "--data",
            odd_dir,
            "--out",
            store.path,
            "--set",
            "per_page=1",
        ]
    )
    assert store.read("result").first().page_count == len(
        read_rows(odd_dir, "passengers")
    )
    assert "page_no" in capsys.readouterr().out


def test_job_commits_its_output_tables(odd_dir, store):
    main(
        ["speech_manifest", "--data", odd_dir, "--out", store.path, "--set", "lang=ja"]
    )
    assert store.read("manifest").first().lang == "ja"
