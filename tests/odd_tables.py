"""Small input tables of edge-case rows, each skewed so that one key holds about a third of the rows.

All data is synthetic, including the passengers, chat turns, feeds and deliberately malformed text.
"""

import json
import random
from datetime import datetime, timedelta, timezone

NAN, INF = float("nan"), float("inf")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
FIELDS = [
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
]
NAME_PARTS = [
    "Abab",
    "aB",
    "Émile",
    "émile",
    ", Mr. ",
    ", Mrs. Annabella Long",
    "50%",
    "a_b",
    "\\",
    '"Jo"',
]
NAME_PARTS += ["𠮟", " ", "\n"]


def build(seed=7):
    rng = random.Random(seed)
    generators = [
        passengers,
        csv_files,
        api_requests,
        scored_cases,
        qa_entries,
        qa_queries,
        embeddings,
        documents,
    ]
    generators += [
        chat_turns,
        chat_events,
        feed_responses,
        books,
        highlight_rules,
        stored_files,
        cv_cases,
    ]
    return {generator.__name__: generator(rng) for generator in generators}


def generate_timestamp(rng):
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(days=rng.randrange(30))


def shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    repeated = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(repeated, len(repeated))


def generate_text_from_parts(rng, parts, max_parts):
    return "".join(rng.choices(parts, k=rng.randrange(max_parts + 1)))


def person(rng):
    sex = rng.choice(["male", "female"])
    pclass = rng.choice([1, 2, 3, 3])
    return {
        "Survived": int(
            rng.random() < (0.9 if sex == "female" else 0.45) - 0.1 * pclass
        ),
        "Pclass": pclass,
        "Name": "N" + generate_text_from_parts(rng, NAME_PARTS, 4),
        "Sex": sex,
        "Age": rng.choice(
            [None, 0.0, 120.0, 30.0, rng.randrange(160) / 2, rng.randrange(160) / 2]
        ),
        "SibSp": rng.randrange(3),
        "Parch": rng.randrange(2),
        "Ticket": rng.choice(["T 1", "𠮟" * 30]),
        "Fare": rng.choice(
            [7.25, rng.randrange(50000) / 100, rng.randrange(5000) / 100]
        ),
        "Cabin": rng.choice([None, "C1"]),
        "Embarked": rng.choice([None, "C", "Q", "S"]),
    }


def spoiled_person(rng):
    edge_values = [
        "",
        None,
        "NA",
        "1.0",
        "1.5",
        "-1",
        " 1",
        "1 ",
        "1\n",
        "1e1",
        "+1",
        ".5",
        "1.",
        "NaN",
        "１",
        "007",
    ]
    edge_values += [
        "120.01",
        "2147483648",
        "Male",
        "c",
        "x" * 31,
        "𠮟" * 100,
        "y" * 101,
        True,
        2.5,
    ]
    return person(rng) | {
        name: rng.choice(edge_values)
        for name in rng.sample(FIELDS, rng.choice([0, 0, 0, 1, 1, 3]))
    }


def passengers(rng):
    keys = [-(2**62), -5, 0, 2**53 + 1, 2**53 + 2, *range(1, 400, 2)]
    rows = [
        {"passenger_id": key}
        | {name.lower(): value for name, value in person(rng).items()}
        for key in keys
    ]
    rows[0]["name"] = ""
    return rng.sample(rows, len(rows))


def csv_text(rng, num_records, inject_errors):
    header = rng.sample(["PassengerId", *FIELDS], 12)[: rng.choice([12, 12, 12, 11])]
    header += rng.choice([[], [], ["Note"], ["Age"]])

    def format_cell(value):
        text = "" if value is None else str(value)
        needs_quotes = (
            text.startswith('"')
            or any(char in text for char in ",\r\n")
            or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(map(format_cell, header))]
    for record_no in range(num_records):
        key = rng.choice(
            [7, "7.0", None, None, "x", *rng.sample(range(-3, 300), 5)]
            if inject_errors
            else [None, record_no]
        )
        values = (spoiled_person if inject_errors else person)(rng) | {
            "PassengerId": key,
            "Note": "a\r\n\nb",
        }
        cells = [format_cell(values[name]) for name in header]
        lines.append(
            ",".join(
                rng.choice([cells] * 12 + [cells[:-2], cells + [""], []])
                if inject_errors
                else cells
            )
        )
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", BOM, newline])
        + newline.join(lines)
        + rng.choice(["", newline, newline + '1,"never closed\n2,3' * inject_errors])
    )


def csv_files(rng):
    header = ",".join(FIELDS)
    edge_cases = [
        "",
        BOM,
        "\n\r\n",
        header,
        header.lower() + "\n1,2",
        f'{header}\n""\n \n1,1,"a"b"c,male,,0,0,t"t,1,,\n"x""',
    ]
    texts = edge_cases + [
        csv_text(rng, size, inject_errors)
        for size, inject_errors in [(150, True), *[(25, True)] * 10, *[(6, False)] * 6]
    ]
    files = [
        (kind, text) for text in texts + texts[-1:] for kind in ("manifest", "upload")
    ]
    ids = rng.sample(range(-20, 500), len(files))
    return [
        {
            "file_id": i,
            "kind": kind,
            "uploaded_at": generate_timestamp(rng),
            "csv_text": text,
        }
        for i, (kind, text) in zip(ids, files)
    ]


def api_requests(rng):
    terms = [
        None,
        "",
        "%",
        "_",
        "__%_",
        "a_B",
        "É",
        "é",
        "\\",
        "\\%",
        "ab%AB",
        "b%%a",
        "𠮟_",
        " ",
        "\n",
    ]
    terms += [
        "N_\n",
        "zz",
        "0%a",
        ", MRS. ANNABELLA LONG",
        "s. annabella l_ng%É",
        "ABABabab",
        "'",
        ".",
    ]

    def generate_request(seq):
        values = spoiled_person(rng)
        full_body = json.dumps(values)
        partial_body = json.dumps(
            {name: values[name] for name in rng.sample(FIELDS, 10)}
        )
        return {
            "seq": seq,
            "sent_at": generate_timestamp(rng),
            "op": rng.choice(
                ["list", "get", "insert", "update", "update", "delete", "predict"]
            ),
            "passenger_id": rng.choice(
                [
                    1,
                    1,
                    1,
                    2,
                    None,
                    rng.randrange(20),
                    rng.randrange(20),
                    rng.randrange(90),
                    2**53 + 1,
                ]
            ),
            "term": rng.choice(terms),
            "page_no": rng.choice([None, -1, 0, 1, 1, 2, 3, 40, 2**31 - 1]),
            "per_page": rng.choice([None, -1, 0, 1, 5, 5, 20, 2**31 - 1]),
            "body": rng.choice(
                [full_body] * 20
                + [
                    partial_body,
                    partial_body,
                    None,
                    "",
                    full_body[:-1],
                    f"[{full_body}]",
                    f"{full_body} x",
                    "null",
                    "{}",
                ]
            ),
        }

    return shuffle_with_duplicates(
        rng, [generate_request(seq) for seq in rng.sample(range(-100, 5000), 900)]
    )


def scored_cases(rng):
    scorers = [
        rng.random,
        lambda: rng.randrange(5) / 4,
        lambda: 0.5,
        lambda: 0.3 + rng.random() * 1e-9,
        lambda: None,
    ]
    scorers.append(lambda: rng.choice([-2.0, 0.0, 1.0, 7.0, INF, -INF]))
    rows = [
        {
            "run_id": run_id,
            "candidate": candidate,
            "case_id": case_id,
            "actual": rng.choice(labels),
            "probability": rng.choice([scorer()] * 20 + [None, NAN]),
        }
        for run_id, (size, labels) in enumerate(
            [
                (300, [0, 1]),
                (30, [0, 0, 1, None, 2]),
                (9, [1]),
                (9, [0]),
                (1, [1]),
                (2, [0, 1]),
            ]
        )
        for candidate, scorer in enumerate(scorers)
        for case_id in range(size)
    ]
    return shuffle_with_duplicates(rng, rows)


def cv_cases(rng):
    """Generate cross-validation cases with missing folds or holdouts, an out-of-range fold and tied parameter sets."""
    cases = [
        row | {"run_id": row["run_id"] * 2, "fold": row["case_id"] % 6}
        for row in scored_cases(rng)
    ]
    return [row | {"combo_no": combo_no} for row in cases for combo_no in (3, 1)]


def vector(rng):
    base = [rng.gauss(0, 1) for _ in range(64)]
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        base[:10],
        base + [NAN],
        [None, *base[1:]],
        [*base[1:], NAN],
        [INF, *base[1:]],
    ]
    return rng.choice(
        [
            base,
            base,
            [value * 50 for value in base],
            [1.5] * 64,
            [1.5] * 64,
            rng.choice(edge_cases),
        ]
    )


def qa_entries(rng):
    return [
        {
            "doc_id": key,
            "added_at": generate_timestamp(rng),
            "question": rng.choice([None, "", f"question {key}"]),
            "answer": rng.choice([None, f"answer {key}"]),
            "see_also_id": rng.choice(
                [None, 1, 1, key, rng.randrange(300), rng.randrange(300)]
            ),
            "embedding": vector(rng),
        }
        for key in rng.sample(range(-10, 260), 270)
    ]


def qa_queries(rng):
    texts = [
        None,
        "",
        "x",
        *[generate_text_from_parts(rng, NAME_PARTS, 3) for _ in range(9)],
    ]
    rows = [
        {
            "query_id": key,
            "asked_at": generate_timestamp(rng),
            "text": rng.choice(texts),
            "embedding": vector(rng),
        }
        for key in range(70)
    ]
    return shuffle_with_duplicates(
        rng, [rows[0] | {"embedding": [0.0] * 64}, *rows[1:]]
    )


def embeddings(rng):
    return [
        {"vec_id": key, "embedding": [0.0] * 64 if key == 1 else vector(rng)}
        for key in range(120)
    ]


def documents(rng):
    texts = [
        None,
        "",
        "𠮟",
        "𠮟🍵",
        *[generate_text_from_parts(rng, NAME_PARTS, 300) for _ in range(30)],
        None,
    ]
    return [{"doc_id": key, "text": text} for key, text in enumerate(texts)]


def chat_turns(rng):
    roles = ["user", "model", "user", "model", "system", "Model", "assistant", None]
    texts = [None, "", " hi ", '"𠮟"\n']
    turns = {1: range(40), 2: [0, 1, 5], 3: [0], 4: [3], 30: range(4), 31: [0]}
    rows = [
        {
            "conv_id": conv_id,
            "turn": turn,
            "role": rng.choice(roles),
            "text": rng.choice(texts),
        }
        for conv_id in turns
        for turn in turns[conv_id]
    ]
    return rng.sample(rows, len(rows))


def chat_events(rng):
    prompts = [
        "ask",
        " ask\n",
        f"{IDEOGRAPHIC_SPACE}問 題\N{NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "ask",
        "ask",
    ]
    prompts += [" \t", "", None]
    rows = []
    for request_id in rng.sample(range(-50, 900), 260):
        request_keys = {
            "conv_id": rng.choice([1, rng.randrange(2, 25), rng.randrange(2, 25)]),
            "request_id": request_id,
        }
        num_chunks = rng.choice([0, 1, 2, 3, 5, 8]) if rows else 2500
        events = [
            (
                0,
                rng.choice(["prompt"] * 12 + ["clear", "chunk"]),
                rng.choice(prompts),
                rng.random() < 0.05,
            )
        ]
        for seq in range(1, num_chunks + rng.choice([1, 1, 1, 3])):
            events.append(
                (
                    seq,
                    "chunk",
                    rng.choice([None, "", f"{seq} ", "𠮟"]),
                    seq >= num_chunks and rng.random() < 0.9,
                )
            )
        if rng.random() < 0.2 and rows:
            events.remove(rng.choice(events))
        rows += [
            request_keys
            | dict(
                zip(["seq", "kind", "text", "done"], event),
                sent_at=generate_timestamp(rng),
            )
            for event in events
        ]
    return shuffle_with_duplicates(rng, rows)


def feed_responses(rng):
    coordinates = [
        "25.03",
        24.5,
        "90",
        "-90.01",
        "121.5",
        "180",
        "0",
        "",
        None,
        "NaN",
        "1,5",
        " 1",
        "1e1",
    ]

    def generate_record(fields):
        values = {
            name: rng.choice([None, "", "<b>&", '𠮟":1.50', 7, True])
            for name in rng.sample(fields, len(fields) - 1)
        }
        return values | {
            "latitude": rng.choice(coordinates),
            "longitude": rng.choice(coordinates),
            "stop_id": rng.choice([1, "2", 3.0, 3.5, "x"]),
        }

    def generate_response(response_id):
        feed = rng.choice(["cafes", "routes", "routes"])
        records = [
            generate_record(["id", "city", "name", "url", "district", "route", "other"])
            for _ in range(rng.randrange(6))
        ]
        records = rng.choice(
            [records] * 15
            + [[*records, None], [*records, 1], [[]], {"error": "quota"}, None, ""]
        )
        count = rng.choice(
            [0, 1, 1000, 1001, 2500, 2500, 4000, "2000", 10**15, -1, 1.5, None]
        )
        body = json.dumps(
            records
            if feed == "cafes"
            else {"result": {"count": count, "results": records}}
        )
        limit, offset = rng.choice(
            [
                (1, 0),
                (1, 0),
                (500, 0),
                (1000, 500),
                (1000, -1000),
                *[(1000, 1000 * n) for n in range(4)],
            ]
        )
        return {
            "response_id": response_id,
            "feed": feed,
            "feed_key": rng.choice(
                [
                    "busy",
                    f"key {rng.randrange(12)}",
                    f"key {rng.randrange(12)}",
                    f"rare {rng.randrange(60)}",
                ]
            ),
            "fetched_at": generate_timestamp(rng),
            "http_status": rng.choice([200] * 8 + [None, 503]),
            "body": rng.choice(
                [body] * 15 + [None, "", body[:-1], body + "]", body + body, "<html>"]
            ),
        } | ({"page_offset": offset, "page_limit": limit} if feed == "routes" else {})

    return [
        generate_response(response_id) for response_id in rng.sample(range(1000), 700)
    ]


def books(rng):
    parts = [
        "aA",
        "a",
        "İi",
        "ΑΣ ",
        "σ",
        "É",
        "e\N{COMBINING ACUTE ACCENT}",
        "🍵",
        "<b>",
        "&",
        "12",
        "3.5",
    ]
    parts += [
        "#",
        "(x)",
        " *~/+%2F",
        ",",
        ".",
        "，",
        "。",
        IDEOGRAPHIC_SPACE,
        "\r\n",
        ",refrain,",
        BOM,
    ]
    texts = [
        None,
        "",
        ",.",
        "aAaaa",
        "a" * 700 + "," + "A" * 300,
        *[
            generate_text_from_parts(rng, parts, max_parts)
            for max_parts in [40] * 40 + [2000]
        ],
    ]
    return [
        {"book_id": key, "saved_at": generate_timestamp(rng), "text": text}
        for key, text in enumerate(texts + texts[-2:-1])
    ]


def highlight_rules(rng):
    literals = ["aa", "aa", "i", "σ", "é", "🍵🍵", "<B>", "(x)", ".", "", None, "A,"]
    patterns = [
        "#*",
        "[0-9]+",
        r"\([^()]+\)",
        "[^,]{2,6}",
        "|a",
        "a|aA",
        "[🍵É]+",
        "(",
        "a)(b",
        "",
        None,
    ]
    ranges = [
        (0, 10),
        (0, 5),
        (3, 8),
        (3, 8),
        (-4, 2),
        (7, 7),
        (9, 2),
        (20, None),
        (30, 10**6),
    ]
    rules = [{"kind": "literal", "term": term} for term in literals]
    rules += [
        {"kind": "regex", "term": term, "all_matches": all_matches}
        for term in patterns
        for all_matches in (True, rng.choice([False, None]))
    ]
    rules += [
        {"kind": "range", "range_start": start, "range_stop": stop}
        for start, stop in ranges
    ]
    classes = [None, [], ["red"], ["a", None, "", "b"], [""]]
    return [
        rule | {"rule_id": key, "class_names": rng.choice(classes)}
        for rule, key in zip(rules, rng.sample(range(-9, 99), len(rules)))
    ]


def stored_files(rng):
    def generate_content(folder):
        fields = {"qa": ["Q", "A", "BG", "x"], "history": ["role", "text", "x"]}.get(
            folder
        )
        text = generate_text_from_parts(rng, [*NAME_PARTS, BOM, "\r\n"], 40)
        if fields:
            values = [
                None,
                "",
                12,
                *[generate_text_from_parts(rng, NAME_PARTS, 3) for _ in range(6)],
            ]
            records = [
                {
                    name: rng.choice(values)
                    for name in rng.sample(fields, len(fields) - 1)
                }
                for _ in range(rng.choice([0, 3, 3, 40]))
            ]
            text = json.dumps(
                rng.choice(
                    [records] * 8 + [{"Q": "lone"}, [*records, None], [*records, "x"]]
                ),
                ensure_ascii=rng.random() < 0.5,
            )
        return rng.choice(
            [text.encode()] * 9 + [b"", text.encode()[:-1], text.encode() + b"\xff"]
        )

    extensions = {"qa": ".json", "history": ".json", "docs": ".txt", "images": ".jpg"}
    folders = list(extensions) * 30
    return [
        {
            "file_id": key,
            "folder": folder,
            "file_name": f"file {key}"
            + rng.choice(
                [extensions[folder]] * 6
                + [extensions[folder].upper(), extensions[folder] + ".bak"]
            ),
            "modified_at": generate_timestamp(rng),
            "content": generate_content(folder),
        }
        for key, folder in zip(rng.sample(range(900), len(folders)), folders)
    ]
