"""Tests for CSV reading and loading against a pure-Python reference parser and row-level validation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quayside.operators.loading import (
    ConstraintError,
    load_csv,
    load_csv_per_file,
    load_rows,
)
from quayside.plans import features, manifests
from quayside.plans.passenger_table import PASSENGERS
from quayside.runtime import session_settings
from quayside.sources import csv_files
from quayside.sources.csv_files import read_large_csv, read_records
from quayside.sources.store import Store
from tests.odd_tables import BOM, FIELDS
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables

CSV_FIELD_NAMES = ["PassengerId", *FIELDS]
COLUMN_BY_CSV_FIELD = dict(zip(CSV_FIELD_NAMES, PASSENGERS.columns))
FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
INTEGER_BITS = {
    "PassengerId": 63,
    "Survived": 31,
    "Pclass": 31,
    "SibSp": 31,
    "Parch": 31,
}
ALLOWED_VALUES = {
    "Survived": (0, 1),
    "Pclass": (1, 2, 3),
    "Sex": ("male", "female"),
    "Embarked": ("C", "Q", "S"),
}
HEADER = ",".join(CSV_FIELD_NAMES)


def parse_csv(text):
    """Parse CSV text into one list of fields per record, using None for a record with an unterminated quote."""
    text, records, pos = text.removeprefix(BOM), [], 0

    def at_line_end():
        return pos >= len(text) or text.startswith(("\n", "\r\n"), pos)

    while pos < len(text):
        fields = []
        while not at_line_end() or (fields and text[pos - 1] == ","):
            value, in_quotes = "", text.startswith('"', pos)
            pos += in_quotes
            while in_quotes:
                if pos >= len(text):
                    return [*records, None]
                in_quotes = text[pos] != '"' or text.startswith('""', pos)
                value += text[pos] * in_quotes
                pos += 1 + text.startswith('""', pos)
            while not at_line_end() and text[pos] != ",":
                value, pos = value + text[pos], pos + 1
            fields.append(value)
            if at_line_end():
                break
            pos += 1
        records += [fields] if fields else []
        pos += 1
    return records


def read_parsed_files(data_dir, *kinds):
    """Yield (file_id, header, records) for files of the given kinds, ordered by file ID.

    Each record is a dict of raw values keyed by header name, or None if malformed.
    """
    for file in sorted(
        read_rows(data_dir, "csv_files"), key=lambda row: row["file_id"]
    ):
        if file["kind"] in kinds:
            header, *rows = parse_csv(file["csv_text"]) or [[]]
            yield file["file_id"], header, [
                map_fields_to_header(header, fields) for fields in rows
            ]


def map_fields_to_header(header, fields):
    if fields is None or len(fields) > len(header):
        return None
    values = [
        None if text in ("", "NA", "N/A", "NaN", "null", "NULL") else text
        for text in fields
    ] + [None] * len(header)
    return {name: values[header.index(name)] for name in header}


def parse_field_value(name, text):
    if text is None or name not in (*INTEGER_BITS, "Age", "Fare"):
        return text
    if name not in INTEGER_BITS:
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    match = re.fullmatch(r"(-?[0-9]+)(\.0+)?", text)
    return (
        int(match[1])
        if match
        and -(2 ** INTEGER_BITS[name]) <= int(match[1]) < 2 ** INTEGER_BITS[name]
        else None
    )


def fault(name, text):
    value = parse_field_value(name, text)
    if text is None:
        return (
            None if name in ("PassengerId", "Age", "Cabin", "Embarked") else "missing"
        )
    if value is None:
        return "not_number"
    if name in ("Name", "Ticket", "Cabin"):
        return "too_long" if len(text) > (100 if name == "Name" else 30) else None
    if name in ALLOWED_VALUES:
        return None if value in ALLOWED_VALUES[name] else "not_allowed"
    return (
        "not_allowed"
        if name != "PassengerId" and (value < 0 or (name == "Age" and value > 120))
        else None
    )


def judge(record):
    """Validate a record and return its typed values and rule violations."""
    if record is None:
        return None, [{"field": "*", "raw_value": None, "reason": "malformed"}]
    raw_values = {
        name: record.get(name, "0" if name in ("SibSp", "Parch", "Fare") else None)
        for name in CSV_FIELD_NAMES
    }
    checks = [
        {"field": name, "raw_value": text, "reason": fault(name, text)}
        for name, text in raw_values.items()
    ]
    values = {
        COLUMN_BY_CSV_FIELD[name]: parse_field_value(name, text)
        for name, text in raw_values.items()
    }
    return values, [check for check in checks if check["reason"]]


def iter_numbered_records(data_dir, *kinds):
    for file_id, _, records in read_parsed_files(data_dir, *kinds):
        for record_no, record in enumerate(records, start=1):
            yield {"file_id": file_id, "record_no": record_no}, record


def read_scorable_uploads(data_dir):
    return [
        location
        | {name.lower(): parse_field_value(name, record[name]) for name in FEATURES}
        for location, record in iter_numbered_records(data_dir, "upload")
        if record
        and all(
            name in record and fault(name, record[name]) != "not_number"
            for name in FEATURES
        )
    ]


def test_raw_records(spark, data_dir):
    expected = [
        location
        | {"malformed": record is None}
        | {
            COLUMN_BY_CSV_FIELD[name]: (record or {}).get(name)
            for name in CSV_FIELD_NAMES
        }
        for location, record in iter_numbered_records(data_dir, "manifest", "upload")
    ]
    assert_same_rows(manifests.read_csv_records(spark, data_dir), expected)


def test_fuzzed_csv_matches_reference_parser(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "N",
        "A",
        " ",
        "𠮟",
        "\\",
        "\0",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(4000)]
    files = [
        {"file_id": n, "kind": "upload", "csv_text": f"Name,Sex,Cabin\n{body}"}
        for n, body in enumerate(bodies)
    ]
    test_raw_records(spark, write_tables(tmp_path, {"csv_files": files}))


def test_shuffling_only_large_files_preserves_records(spark, odd_dir, monkeypatch):
    expected = collect_rows(manifests.read_csv_records(spark, odd_dir))
    monkeypatch.setattr(csv_files, "leaves_cores_idle", lambda _: False)
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 5000)
    assert_same_rows(manifests.read_csv_records(spark, odd_dir), expected)


def test_rule_violations(spark, data_dir):
    expected = [
        location | violation
        for location, record in iter_numbered_records(data_dir, "manifest")
        for violation in judge(record)[1]
    ]
    assert_same_rows(manifests.csv_rule_violations(spark, data_dir), expected)


def test_duplicate_keys(spark, data_dir):
    locations_by_key = defaultdict(list)
    for location, record in iter_numbered_records(data_dir, "manifest"):
        locations_by_key[
            parse_field_value("PassengerId", (record or {}).get("PassengerId"))
        ].append(location)
    expected = [
        {
            "passenger_id": key,
            "occurrences": len(locations),
            "file_count": len({loc["file_id"] for loc in locations}),
        }
        | {f"first_{name}": value for name, value in locations[0].items()}
        for key, locations in locations_by_key.items()
        if key is not None and len(locations) > 1
    ]
    assert_same_rows(manifests.csv_duplicate_keys(spark, data_dir), expected)


def test_upload_columns(spark, data_dir):
    expected = []
    for file_id, header, records in read_parsed_files(data_dir, "upload"):
        missing = ", ".join(name for name in FEATURES if name not in header)
        expected.append(
            {
                "file_id": file_id,
                "accepted": not missing,
                "missing_columns": missing,
                "records": len(records),
            }
        )
    assert_same_rows(manifests.check_upload_columns(spark, data_dir), expected)


def test_every_record_is_loaded_or_quarantined(spark, data_dir, store):
    rows_by_key = {}
    rows_without_key = []
    quarantined = []
    for location, record in iter_numbered_records(data_dir, "manifest"):
        row, violations = judge(record)
        if violations or row["passenger_id"] in rows_by_key:
            quarantined.append(location)
        elif row["passenger_id"] is None:
            rows_without_key.append(row)
        else:
            rows_by_key[row["passenger_id"]] = row
    expected = [
        *rows_by_key.values(),
        *[
            row | {"passenger_id": key}
            for key, row in enumerate(rows_without_key, max(rows_by_key) + 1)
        ],
    ]
    assert_same_rows(
        manifests.load_passenger_table(spark, data_dir, store.path), expected
    )
    assert_same_rows(
        store.read("quarantine").where("reason IS NOT NULL").drop("reason"), quarantined
    )


def test_each_file_loads_atomically(spark, data_dir):
    expected = []
    for file_id, header, records in read_parsed_files(data_dir, "manifest"):
        valid_rows = [row for row, violations in map(judge, records) if not violations]
        keys = [
            row["passenger_id"] for row in valid_rows if row["passenger_id"] is not None
        ]
        counts = {
            "invalid_records": len(records) - len(valid_rows),
            "duplicate_records": len(keys) - len(set(keys)),
        }
        is_loaded = bool(header) and not any(counts.values())
        load_result = {
            "status": "loaded" if is_loaded else "failed",
            "rows_written": len(records) * is_loaded,
        }
        expected.append(
            {"file_id": file_id, "records": len(records)} | counts | load_result
        )
    assert_same_rows(manifests.load_manifests_all_or_nothing(spark, data_dir), expected)


def test_mode_imputation_of_uploads(spark, data_dir):
    columns = ["sex", "embarked", "pclass", "sibsp", "parch"]
    passengers = read_rows(data_dir, "passengers")
    counts = {
        name: Counter(row[name] for row in passengers if row[name] is not None)
        for name in columns
    }
    modes = {
        name: max(sorted(value_counts), key=value_counts.get)
        for name, value_counts in counts.items()
    }
    expected = [
        {"file_id": row["file_id"], "record_no": row["record_no"]}
        | {name: modes[name] if row[name] is None else row[name] for name in columns}
        | {"filled_count": sum(row[name] is None for name in columns)}
        for row in read_scorable_uploads(data_dir)
    ]
    assert_same_rows(features.impute_mode(spark, data_dir), expected)


def test_csv_quoting_edge_cases(spark):
    long_field = 'x""\n' * 50_000
    text = f'Ticket,Name\r\n"x ""y"" z",a"b\r\n"a,\r\nb"c,\rd\n"""NA""","NA"\n"{long_field}"\n1,2,\n"open,\n1,2'
    records_df = read_records(
        spark.createDataFrame([(1, text)], "file_id bigint, csv_text string"),
        PASSENGERS.fields,
    )
    assert [
        (row.malformed, row.ticket, row.name)
        for row in records_df.orderBy("record_no").collect()
    ] == [
        (False, 'x "y" z', 'a"b'),
        (False, "a,\r\nbc", "\rd"),
        (False, '"NA"', None),
        (False, 'x"\n' * 50_000, None),
        (True, None, None),
        (True, None, None),
    ]


def test_folder_loads_in_file_name_order(spark, tmp_path, store):
    folder = tmp_path / "csv files"
    folder.mkdir()
    (folder / "b 100%+é.csv").write_text(
        f"{HEADER}\n5,0,3,Second,male,,0,0,T,1,,\n,0,3,Unkeyed,male,,0,0,T,1,,\n"
    )
    (folder / "a.csv").write_text(f"{HEADER}\n5,1,1,First,female,,0,0,T,1,,\n")
    (folder / "c.csv").write_text("")
    (folder / "d.txt").write_text(f"{HEADER}\n9,1,1,Ignored,female,,0,0,T,1,,\n")
    loaded_df = load_csv(str(folder), PASSENGERS, store).read("rows")
    assert dict(loaded_df.select("passenger_id", "name").collect()) == {
        5: "First",
        6: "Unkeyed",
    }

    commit = load_csv_per_file(str(folder), PASSENGERS, Store(spark))
    assert dict(commit.read("files").select("file_id", "status").collect()) == {
        1: "loaded",
        2: "loaded",
        3: "failed",
    }
    assert sorted(commit.read("rows").select("file_id", "passenger_id").collect()) == [
        (1, 5),
        (2, 5),
        (2, 6),
    ]


def test_partitioned_read_of_large_files_matches_whole_file_read(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(9)
    tokens = ['"', '""', ",", ',"', "\n", "\r\n", "\n\n", "a", "é", "1"]
    texts = [
        f"{rng.choice(['', BOM, chr(10)])}Name,Ticket\n{''.join(rng.choices(tokens, k=900))}x"
        for _ in range(12)
    ]
    for index, text in enumerate([*texts, "Name,Ticket,Cabin", "\n" * 20, "Name\nA"]):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    (tmp_path / "z.csv").write_bytes(b"Name\nfine\ndamaged on purpose: \xff\n")

    def collect_records():
        return collect_rows(
            read_records(
                csv_files.as_csv_texts(spark, str(tmp_path)), PASSENGERS.fields
            )
        )

    whole_file_rows = collect_records()
    assert [row["malformed"] for row in whole_file_rows if row["file_id"] == 16] == [
        True,
        True,
    ]
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(csv_files, "PART_RECORDS", 7)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_same_rows(collect_records(), whole_file_rows)


def test_constraint_violation_leaves_existing_table_unchanged(spark, tmp_path, store):
    path = tmp_path / "large.csv"
    path.write_text(
        'Name,Sex,PassengerId,Survived,Pclass,Ticket,Age\n"Doe, ""J""",male,1,0,3,T,NA\nB,female,2,1,1,T,120\n'
    )
    valid_df = load_rows(
        read_large_csv(spark, str(path), PASSENGERS.fields), PASSENGERS, store
    ).read("rows")
    assert sorted(valid_df.select("passenger_id", "name", "age", "fare").collect()) == [
        (1, 'Doe, "J"', None, 0),
        (2, "B", 120, 0),
    ]

    for column, value in [
        ("age", "120.01"),
        ("fare", "double('NaN')"),
        ("sibsp", "0.5"),
        ("passenger_id", "1"),
    ]:
        with pytest.raises(ConstraintError):
            load_rows(
                valid_df.selectExpr(f"* EXCEPT ({column})", f"{value} AS {column}"),
                PASSENGERS,
                store,
            )
    assert_same_rows(store.read("rows"), collect_rows(valid_df))
