"""A small data lake of edge-case rows. All data is synthetic, including the tokens and malformed text."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa

from playlake.learning.algorithms import ALGORITHMS
from tests.support.lake import Lake

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
BOOL = pa.bool_()
TIME = pa.timestamp("us")
JOB_FIELDS = {
    "job_id": LONG,
    "step": INT,
    "from_step": INT,
    "next_steps": pa.list_(INT),
    "title": TEXT,
    "save": BOOL,
    "files": TEXT,
    "dataset_name": TEXT,
    "max_shrink": DOUBLE,
    "algorithm": TEXT,
    "column_name": TEXT,
}
POSITION_TYPE = pa.struct({"top_px": DOUBLE, "left_px": DOUBLE})
NODE_FIELDS = {
    "node_id": LONG,
    "place": POSITION_TYPE,
    "caption": TEXT,
    "field_name": TEXT,
    "node_type": TEXT,
}
COLUMNS = {
    "playbooks": {
        "submission_id": LONG,
        "received_at": TIME,
        "database_id": TEXT,
        "analysis_id": TEXT,
        "analysis_datetime": TEXT,
        "jobs": pa.list_(pa.struct(JOB_FIELDS)),
        "nodes": pa.list_(pa.struct(NODE_FIELDS)),
        "connections": pa.list_(pa.struct({"from_id": LONG, "to_id": LONG})),
        "metadata": pa.map_(TEXT, TEXT),
        "automodel": BOOL,
    },
    "playbook_posts": {"post_id": LONG, "received_at": TIME, "body": TEXT},
    "algorithms": {"algorithm": TEXT, "title": TEXT},
    "uploads": {"upload_id": LONG, "file_path": TEXT, "uploaded_at": TIME},
    "raw_lines": {"upload_id": LONG, "line_no": LONG, "line_text": TEXT},
    "analysis_records": {
        "record_id": LONG,
        "inserted_at": TIME,
        "database_id": TEXT,
        "analysis_id": TEXT,
        "kind": TEXT,
        **dict.fromkeys(
            ["directory_kind", "dir_path", "for_job_step", "job_json"], TEXT
        ),
        "metadata": pa.map_(TEXT, TEXT),
    },
    "store_objects": {"object_path": TEXT, "size_bytes": LONG, "modified_at": TIME},
    "ship_reports": {
        "report_id": LONG,
        "ship_id": LONG,
        "reported_at": TIME,
        "ship_type": TEXT,
        "laden": BOOL,
        **dict.fromkeys(["speed_kn", "draft_m", "wind_ms", "wave_m"], DOUBLE),
        "hull_days": INT,
        "fuel_t": DOUBLE,
        "alarms": INT,
        "remark": TEXT,
    },
    "lab_samples": {
        "sample_id": LONG,
        "site": TEXT,
        **dict.fromkeys(
            ["ph", "salinity", "oxygen", "turbidity", "temp_c", "nitrate"], DOUBLE
        ),
        "stable": BOOL,
        "quality": TEXT,
    },
    "visit_forms": {
        "form_id": LONG,
        **dict.fromkeys(["age", "weight_kg", "visit_date", "smoker", "details"], TEXT),
    },
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
    "study_files": {"file_path": TEXT, "modified_at": TIME, "content": TEXT},
}
COLUMNS |= {
    "playbook_revisions": COLUMNS["playbooks"],
    "study_posts": COLUMNS["playbook_posts"],
}
SCHEMAS = {name: pa.schema(columns) for name, columns in COLUMNS.items()}

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"a": 1}]',
    "{",
    '{"a": 1',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1,}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1}, 5]',
    '{"a": 1} // note',
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 01}',
    '{"a": +1}',
    '{"a": 1.}',
    '{"a": "x\ty"}',
    '{"a": "\\x"}',
]

FILES = {
    "lab/analysis-a1/raw/people.txt": [
        "ann 30 100",
        "ann 30 100",
        "Ann +31 -5",
        " 40 7",
        "bob x 1234567890",
        "",
        "a b",
        "a b c d",
        "  ",
        "cy ٤٢ 9",
        "di 007 0",
        "ed 5 6\t",
    ],
    "lab/analysis-a1/raw/MORE.Txt": ["flo 50 900", "gus 20 200"],
    "lab/analysis-a1/raw/sub/deeper.txt": ["hal 1 1"],
    "lab/analysis-a1/raw/none.txt": [],
    "lab/analysis-a1/raw/notes.md": ["a 1 2"],
    "lab/analysis-a2/raw-11/only.bak": ["a 1 2"],
    "lab/analysis-a2/raw/hidden.txt": ["ida 2 2"],
    "lab/analysis-a3/raw-12/own.txt": ["jo 3 3"],
    "LAB/analysis-a3/raw/upper.txt": ["kim 4 4"],
    "loose.txt": ["lee 5 5"],
    "txt": ["no 6 6"],
    "u/f/a.csv": [
        ' Name ,AGE,"to""wn",town,score,joined,active',
        'ann,30,"a,b", x ,1.5,2024-02-29,TRUE',
        ",,,,,,",
        "",
        '"",+7,"""",y,2,2024-01-01,false',
        'a"b,1,2,3,4,5,6',
        '"a"b,1,2,3,4,5,6',
        '"open,1,2,3,4,5,6',
        "short,1",
        ' "a",1,2,3,4,5,6',
        '"' + 'long, ""text"" ' * 4000 + '", 8 ,c,d,.5e3,2020-12-31,true',
    ],
    "u/f/b.TSV": [
        "amount\tname\tbig\tday\tblank",
        '5\t"bo\t1234567890123456789\t2023-02-29\t ',
        "6\tx",
    ],
    "u/f/single.csv": ["name", "", "name", " ", '""'],
    "u/f/header only.csv": ["unused"],
    "u/f/no lines.csv": [],
    "u/f/blank header.csv": ["", "a"],
    "u/f/quotes.csv": ['"name,age', "a,1"],
    "u/f/empty name.csv": ["name, ,name", "a,1,2"],
    "u/g/twice.tsv": ["Name\t name", "a\tb"],
    "u/f/c.jsonl": [
        *INVALID_JSON_OBJECTS,
        "{}",
        ' {"name": " \\u00e9\\n "} ',
        '{"NAME": "a", "name": "b", "Name": "c", "Z": 1, "z": 2, "É": 0}',
        '{"name": "a", "Name": "b", "name": "c"}',
        '{"name": 5, "age": "30", "amount": " 7 ", "town": 12}',
        '{"age": 30.0, "amount": 1e2, "score": 3}',
        '{"age": 2147483647, "amount": 2147483648, "score": 1e999}',
        '{"age": -0, "score": "1.5", "active": "true"}',
        '{"age": true, "active": false, "town": null}',
        '{"name": {"x": 1, "x": 2}, "amount": [5], "score": 0.1}',
        '{"town": 123456789012345678901234567890}',
        '{"name": "", "town": 1.5, "a.b": 1, "": 2, "score": -1.25E-3}',
    ],
}


def _make_timestamp(hours: float) -> datetime:
    return datetime(2024, 3, 31) + timedelta(hours=hours)


def job(step, from_step, next_steps, title, **fields) -> dict:
    links = {"step": step, "from_step": from_step, "next_steps": next_steps}
    return {"job_id": step and 10 + step, **links, "title": title, **fields}


def _make_random_job(rng: random.Random) -> dict | None:
    steps = [None, 0, 1, 1, 2, 2, 3, 4, 5, -1]
    titles = [
        "data-load",
        "cleaning",
        "classification",
        "regression",
        "clustering",
        "visualize",
        "Cleaning",
        None,
    ]
    random_job = job(
        rng.choice(steps),
        rng.choice([0, 0, *steps]),
        rng.choice([None, *(rng.choices(steps, k=size) for size in range(4))]),
        rng.choice(titles),
        job_id=rng.choice([None, 11, 12, 13, 14]),
        dataset_name=rng.choice([None, "Ships "]),
        max_shrink=rng.choice([None, 0.0, 1.0, 0.5, -0.1, 1.5, nan]),
        algorithm=rng.choice(
            [None, "", "linear regression", "linear regression ", "k-means clustering"]
        ),
        column_name=rng.choice([None, "", "  ", "Amount", " AGE"]),
    )
    return random_job if rng.random() < 0.93 else None


def _make_playbooks(rng: random.Random) -> list[dict]:
    chain = [
        job(step, step - 1, [step + 1], "cleaning" if step > 1 else "data-load")
        for step in range(130, 0, -1)
    ]
    cycle = [
        job(step, step % 40 + 1, [(step - 2) % 40 + 1], "cleaning")
        for step in range(1, 41)
    ]
    diamond = [
        job(1, 0, [3, 2, 2], "data-load"),
        job(2, 1, [4], "cleaning"),
        job(3, 1, [4], "cleaning"),
    ]
    two_loads = [job(1, 0, [0], "data-load"), job(2, 0, [0], "data-load")]
    submissions = [
        ("Lab", "A1", chain),
        ("lab", "a1", two_loads),
        ("LAB", "a2", two_loads),
        ("lab", "A3", two_loads),
        ("lab", "ring", cycle),
        ("lab", "chain", chain),
        ("007", "1e3", [*diamond, job(4, 2, [1], "visualize")]),
        (None, "x", two_loads),
        ("", " ", two_loads),
        ("lab", "none", None),
        ("lab", "empty", []),
        ("lab", "null", [None]),
    ]
    for i in range(150):
        submissions.append(
            (
                "Fuzz",
                f"F{i // 2}",
                [_make_random_job(rng) for _ in range(rng.randrange(1, 8))],
            )
        )
    ids = [None, 11, 12, 13]
    position = {"top_px": 1.5, "left_px": None}
    times = [
        "2024-02-29 23:59:59:007",
        "2023-02-29 10:00:00:000",
        "2024-01-01 24:00:00:000",
        "2024-01-01 10:00:00.000",
    ]
    times += [
        "2024-1-01 10:00:00:000",
        "2024-01-01 10:00:00:00",
        "2024-01-01 10:00:60:000",
    ]
    times += ["2024-01-01 10:00:00:000\n", None]
    return [
        {
            "submission_id": i,
            "received_at": _make_timestamp(i // 4),
            "jobs": jobs,
            "database_id": database_id,
            "analysis_id": analysis_id,
            "analysis_datetime": rng.choice(times),
            "nodes": rng.choice(
                [
                    None,
                    [
                        None,
                        *(
                            {"node_id": rng.choice(ids), "place": p}
                            for p in (None, position)
                        ),
                    ],
                ]
            ),
            "connections": rng.choice(
                [
                    None,
                    [
                        None,
                        *(
                            {"from_id": rng.choice(ids), "to_id": dst}
                            for dst in ids * 2
                        ),
                    ],
                ]
            ),
            "metadata": rng.choice([None, [("k", "v")]]),
            "automodel": rng.choice([None, True]),
        }
        for i, (database_id, analysis_id, jobs) in enumerate(submissions)
    ]


def _make_posts() -> list[dict]:
    valid_body = {
        "token": "sample-token",
        "database-id": "Lab ",
        "analysis-id": 7,
        "jobs": [None, {"step": 1, "next": [0]}],
    }
    overrides = [
        {},
        {"token": "Sample-token"},
        {"token": ["sample-token"]},
        {"token": None},
        {"database-id": ""},
        {"analysis-id": 7.0},
        {"analysis-id": True},
        {"analysis-id": -(10**25)},
        {"jobs": {}},
        {"jobs": "[]"},
        {"jobs": []},
        {"jobs": [1, "x", {"step": "two", "next": 3}]},
        {"nodes": 5, "metadata": {"a": {"b": 1}}},
        *(
            {"analysis-datetime": time}
            for time in ("2024-02-29 01:02:03:004", "2024-02-30 01:02:03:004", 5)
        ),
    ]
    bodies = [
        None,
        "{}",
        *INVALID_JSON_OBJECTS,
        *(json.dumps(valid_body | override, indent=1) for override in overrides),
    ]
    text = json.dumps(valid_body)
    bodies += [
        text,
        text + " x",
        text[:18],
        text[:-1] + ', "token": "other"}',
        '{"token": "other", ' + text[1:],
    ]
    bodies += [
        text.replace(": 7,", f": {number},")
        for number in ("1234567890123456789.0", "9" * 40, "7e0", "07")
    ]
    bodies += [
        text.replace('"token"', '"Token"'),
        text.replace("sample-token", "sample\\u002dtoken"),
    ]
    return [
        {"post_id": i, "received_at": _make_timestamp(i % 5 * 12), "body": body}
        for i, body in enumerate(bodies)
    ]


def _make_uploads() -> tuple[list[dict], list[dict]]:
    files = [(path, 5, lines) for path, lines in FILES.items()]
    files += [
        ("lab/analysis-a1/raw/people.txt", 4, ["old 1 1"] * 20),
        ("lab/analysis-a1/raw/none.txt", 1, ["old 2 2"]),
    ]
    files += [
        ("tie/again.txt", 2, ["first 1 1", "first 2 2"]),
        ("tie/again.txt", 2, ["second 1 1"]),
    ]
    files += [
        ("u/f/a.csv", 0, ["gone", "1"]),
        ("tie/other.txt", 2, ["first 1 1"]),
        ("tie/other.txt", 2, ["bad"]),
    ]
    uploads = [
        {"upload_id": i, "file_path": path, "uploaded_at": _make_timestamp(hours)}
        for i, (path, hours, _) in enumerate(files)
    ]
    lines = [
        {"upload_id": upload_id, "line_no": line_no, "line_text": text}
        for upload_id, (_, _, texts) in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    return uploads, [*lines, {"upload_id": 999, "line_no": 1, "line_text": "stray 1 1"}]


def _records(rng: random.Random) -> list[dict]:
    prefixes = ["loaded", "cleaned", "classified", "regressed", "clustered"]
    paths = [
        f"fuzz/analysis-f{i}/{prefix}-{step}"
        for i in range(0, 75, 3)
        for prefix in prefixes
        for step in (1, 2, 3)
    ]
    paths += [
        f"lab/analysis-{name}/cleaned-{step}"
        for name in ("chain", "ring")
        for step in range(2, 131)
    ]
    unmatched_paths = [
        "",
        "a",
        "a/b",
        "a/b/",
        "a//raw-1",
        "a/b/Loaded-1",
        "a/b/loaded",
        "a/b/c/d",
        "a/b/cleaned-2",
    ]
    paths += 4 * [None, None, *unmatched_paths]
    jobs = [
        None,
        '{"title": "x", "title": "cleaning", "max-shrink": 1, "column": "AGE"}',
        *INVALID_JSON_OBJECTS[::6],
    ]
    jobs += [
        '{"title": 5, "algorithm": "Any", "max-shrink": "0.5", "column": null}',
        '{"max-shrink": 2.5e-1}',
    ]
    jobs += [
        '{"step": 1, "from": 0}',
        '{"step": 2, "from": 1, "title": "cleaning"}',
        '{"step": "3", "from": 2}',
    ]
    return [
        {
            "record_id": i,
            "inserted_at": _make_timestamp(rng.choice([1, 1, 24, 48, 48])),
            "dir_path": path,
            "database_id": rng.choice(["007", "7", "lab", ""]),
            "analysis_id": rng.choice(["a/b", "1e3", "A", "a"]),
            "kind": rng.choice([None, None, "metadata", "Metadata"]),
            "directory_kind": rng.choice([None, "raw-data", "loaded-data"]),
            "job_json": rng.choice(jobs),
            "metadata": rng.choice([None, [], [("Key", "1"), ("key", None)]]),
        }
        for i, path in enumerate(paths)
    ]


def _make_store_objects() -> list[dict]:
    names = [
        "",
        "_SUCCESS",
        "part-0.parquet",
        ".part-0.crc",
        "_temporary/0/part-1",
        "sub/_SUCCESS",
        "note s.txt",
    ]
    paths = [f"a/b/cleaned-2/{name}" for name in names] + [
        f"a/b/loaded/{name}" for name in (names[0], *names[3:6])
    ]
    paths += [
        "a",
        "a/b/c",
        "a/c/cleaned-1/x",
        "A/b/cleaned-1/x",
        "///",
        "a//raw-1/x",
        "a/b/-/x",
    ]
    return [
        {"object_path": path, "size_bytes": 3**i, "modified_at": _make_timestamp(0)}
        for i, path in enumerate(paths)
    ]


def _corrupt_row(rng: random.Random, row: dict, key_column: str, rate: float) -> dict:
    def corrupt(value):
        if isinstance(value, str):
            return rng.choice(
                [None, "", "  ", f" {value}  ", value.upper(), f"{value}\t"]
            )
        return rng.choice([None, nan, inf, -inf]) if isinstance(value, float) else None

    return {
        name: corrupt(value) if name != key_column and rng.random() < rate else value
        for name, value in row.items()
    }


def _make_ship_reports(rng: random.Random) -> list[dict]:
    rows = []
    remarks = ["n/a", 'line\nbreak, "quoted"', "é", "e\u0301", "\U0001f6a2", "\uffee"]
    for i in range(-10, 230):
        speed = rng.randrange(50, 200) / 10
        draft = rng.randrange(30, 150) / 10
        row = {
            "report_id": i - i % 17 // 16,
            "ship_id": min(rng.randrange(30), 20),
            "reported_at": _make_timestamp(rng.randrange(-2100, 900))
            + timedelta(microseconds=i % 3),
            "ship_type": rng.choice(["tug", "ferry", "Ärger"]),
            "laden": rng.random() < 0.5,
            "speed_kn": speed,
            "draft_m": draft,
            "wind_ms": 4.0,
            "wave_m": rng.choice([0.0, 1.5, 2.0]),
            "hull_days": rng.randrange(700),
            "fuel_t": speed**2 * draft / 50 + rng.random(),
            "alarms": rng.choice([0, 0, 0, 1, 3, -1]),
            "remark": rng.choice([*remarks, f"free {i}"]),
        }
        rows.append(_corrupt_row(rng, row, "report_id", 0.06))
    base_row = {**row, "reported_at": _make_timestamp(24), "ship_type": "new"}
    rows += [
        base_row | {"ship_id": 100, "hull_days": None},
        base_row | {"ship_id": 101, "fuel_t": nan},
    ]
    rows += [base_row | {"ship_id": 102}] * 3
    rows += [
        base_row | {"ship_id": 102, "wave_m": w, "speed_kn": 1.0}
        for w in (None, None, 9.0)
    ]
    adjacent_times = (
        _make_timestamp(24),
        _make_timestamp(24) + timedelta(microseconds=1),
    )
    rows += [
        base_row | {"ship_id": 103, "wave_m": 0.0, "reported_at": time}
        for time in adjacent_times
    ]
    return rows + rng.sample(rows[:200], 8)


def _make_lab_samples(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(160):
        measures = {
            name: rng.gauss(5 + i % 4, 1)
            for name in ("ph", "salinity", "oxygen", "turbidity")
        }
        row = {
            "sample_id": 3 * i,
            "site": rng.choice(["north", "south", "Öst"]),
            **measures,
            "temp_c": 12.5,
        }
        row |= {
            "nitrate": rng.choice([None, None, measures["turbidity"] + rng.random()]),
            "stable": measures["ph"] > 6,
        }
        rows.append(
            _corrupt_row(
                rng,
                row | {"quality": ["low", "fair", "high", "low"][i % 4]},
                "sample_id",
                0.04,
            )
        )
    return rows + rows[:7]


def _make_visit_forms(rng: random.Random) -> list[dict]:
    edge_cases = {
        "age": [
            " 30 ",
            "+30",
            "030",
            "-1",
            "0",
            "120",
            "121",
            "30.0",
            "1234567890",
            "٣٠",
            "30\n",
            "",
            None,
        ],
        "weight_kg": [
            *"70 70. .5 7e1 1 500.0 500.01 70,5 1e999 NaN . 70d 0x1p3".split(),
            None,
        ],
        "visit_date": [
            "2024-02-29",
            " 1500-01-01",
            *"2023-02-29 2024-2-9 2024 2024-02-29T00 0000-01-01".split(),
            " ",
        ],
        "smoker": ["true", " FALSE", "yes", "1", "t", None],
        "details": [
            None,
            "{}",
            *INVALID_JSON_OBJECTS,
            '{"pulse": 60, "pulse": 61, "Pulse": 1, "symptoms": []}',
            '{"pulse": "60", "pressure": {"high": 120.0, "low": 1, "low": 80}, "symptoms": ["B", "a", "a"]}',
            '{"pulse": 2147483648, "pressure": [120, 80], "symptoms": ["a", null]}',
            '{"pulse": -5, "pressure": "{\\"high\\": 1}", "symptoms": ["a", 1]}',
            '{"pulse": 6e1, "pressure": {"high": 130}, "symptoms": "[\\"a\\"]"}',
        ],
    }
    valid_form = {
        "age": "30",
        "weight_kg": "70",
        "visit_date": "2024-02-29",
        "smoker": "True",
        "details": "{}",
    }
    return [
        {"form_id": rng.randrange(3), **valid_form, name: value}
        for name, values in edge_cases.items()
        for value in values
    ]


def _make_embeddings(rng: random.Random) -> list[dict]:
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(10)]
    invalid = [
        None,
        [],
        valid[0][:63],
        [*valid[0], 1.0],
        *([*valid[0][:63], last] for last in (None, nan, inf)),
    ]
    vectors = enumerate(valid + 30 * valid[:1] + invalid)
    return [
        {"vec_id": vec_id, "embedding": vector, "label": vec_id % 3 or None}
        for vec_id, vector in vectors
    ]


def write_empty_lake(folder: Path) -> Lake:
    lake = Lake(folder)
    for name, schema in SCHEMAS.items():
        lake.write(name, [], schema)
    return lake


def write_edge_case_lake(folder: Path) -> Lake:
    rng = random.Random(7)
    lake = write_empty_lake(folder)
    uploads, lines = _make_uploads()
    tables = {
        "playbooks": _make_playbooks(rng),
        "playbook_posts": _make_posts(),
        "uploads": uploads,
        "raw_lines": lines,
        "algorithms": [
            {"algorithm": name, "title": algorithm.title}
            for name, algorithm in ALGORITHMS.items()
        ],
        "analysis_records": _records(rng),
        "store_objects": _make_store_objects(),
        "ship_reports": _make_ship_reports(rng),
        "lab_samples": _make_lab_samples(rng),
        "visit_forms": _make_visit_forms(rng),
        "embeddings": _make_embeddings(rng),
    }
    for name, rows in tables.items():
        lake.write(name, rows, SCHEMAS[name])
    return lake
