"""Hand-written test datasets. All texts, files and values are synthetic, and many are intentionally malformed."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clinisort.labels import LABEL_NAMES
from clinisort.schemas import SCHEMAS
from clinisort.sources.lexicon import DEFAULT_LEXICON

LARGE_INT = 2**40
NAN = float("nan")
HEADER = b"medical_abstract,condition_label\n"

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "decimal(6,4)": pa.decimal128(6, 4),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(hours: float) -> datetime:
    """Return a timestamp ``hours`` after 2026-01-31 22:00 UTC, a base time just before a month boundary."""
    return datetime(2026, 1, 31, 22, tzinfo=UTC) + timedelta(hours=hours)


def table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(column, _TYPES[data_type]) for column, data_type in SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data_folder(path: Path, **tables: list[tuple]) -> str:
    """Write the given tables, the default lexicon and a four-term linear model as Parquet, and return the path."""
    path.mkdir(parents=True, exist_ok=True)
    entries = [("stop_word", None, word) for word in DEFAULT_LEXICON.stop_words]
    entries += [
        ("null_marker", None, marker) for marker in DEFAULT_LEXICON.null_markers
    ]
    names, labels, phrases = zip(*entries, *DEFAULT_LEXICON.phrases)
    lexicon = {
        "entry_id": range(len(names)),
        "list_name": names,
        "class_label": labels,
        "phrase": phrases,
    }
    pq.write_table(pa.table(lexicon), path / "lexicon.parquet")
    terms = {
        "word": ["gland", "bowel", "cough", "scan"],
        "word_index": pa.array([2, 19_999, 7, 3], pa.int32()),
        "weight_thyroid": [2.0, 0.0, -0.5, 0.25],
        "weight_colon": [0.0, 2.0, 0.0, 0.25],
        "weight_lung": [-1.0, 0.0, 2.0, 0.25],
    }
    pq.write_table(pa.table(terms), path / "model_terms.parquet")
    for name, rows in tables.items():
        pq.write_table(table(name, rows), path / f"{name}.parquet")
    return str(path)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def build_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


TEXTS = [
    "The GLAND, the gland's scan.",
    "bowel cough",
    "",
    "the of and",
    'Cough: "3.5cm",\r\nback\\slash\rcough\x00',
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} \N{KELVIN SIGN}elvin \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}zmir",
    "\N{TEST TUBE}" * 90 + " bowel",
    "gland " * 700 + "cough " * 499 + "unseen",
    "bowel " * 500,
    "zeta alpha zeta alpha null nan",
    "The GLAND, the gland's scan.",
]
PADDED_TEXT = "\N{NO-BREAK SPACE}\t cough \N{ZERO WIDTH SPACE}\N{IDEOGRAPHIC SPACE}\n"
VALID_LABELS = [
    "0",
    "1.7",
    " 2 ",
    "+1",
    "01",
    "1e0",
    "-0.9",
    ".5",
    "2.",
    "20E-1",
    "2.999",
]
INVALID_LABELS = ["3", "-1", "abc", "1d", "Infinity", "1\n", "1e400", "0x1", "1 2", "3"]

_SOURCE_ROWS = [
    *[("a.csv", text or " ", label) for text, label in zip(TEXTS, VALID_LABELS)],
    *[("bad.csv", "gland", label) for label in ["0", *INVALID_LABELS]],
    ("a.csv", " NA ", "1"),
    ("a.csv", "NA", "99"),
    ("a.csv", None, "1"),
    ("a.csv", "gland", "null"),
    ("no labels.csv", "gland", None),
    ("no labels.csv", "", ""),
    ("_a:b+c %20*.csv", PADDED_TEXT, "2"),
    ("sub/\N{GREEK SMALL LETTER BETA}", "\N{ZERO WIDTH NO-BREAK SPACE}bowel", "1"),
    ("", "scan", "0"),
    ("clinical_text.csv", "cough", "0"),
]

CSV_FILES = {
    "plain.csv": HEADER + b"gland,0\ncough,2.0",
    "windows.csv": b'\xef\xbb\xbf\r\n"medical_abstract","condition_label"\r\n\r\n"a\r\n\r\nb",1\r\n\r\n',
    "swapped.csv": b'x,"a,\n""b""",condition_label,medical_abstract,medical_abstract\n1,2,+1, first ,second\n1,2,0\n',
    "quotes.csv": HEADER
    + b'5" wide,1\n"say ""hi""",2\n"closed" early,0\n back\\,1\n#no comment,1\nlone\rreturn,0\n',
    "missing.csv": HEADER + b'NA,1\n"null",7\n"",1\n""\n \n,\ntext\n NA ,1\n',
    "header only.csv": HEADER,
    "_hidden/a:b.csv": HEADER
    + "caf\N{LATIN SMALL LETTER E WITH ACUTE}\N{NO-BREAK SPACE},1\n".encode(),
    "bad label.csv": HEADER + b"gland,0\ngland,3\n",
    "empty.csv": b"",
    "blank.csv": b"\xef\xbb\xbf\n\r\n",
    "latin.csv": HEADER + b"caf\xe9,1\n",
    "latin header.csv": b"caf\xe9," + HEADER,
    "open.csv": HEADER + b'gland,0\n"never closed,1\ncough,2\n',
    "open header.csv": b'"' + HEADER,
    "overlong.csv": HEADER + b"gland,0\ngland,0,\n",
    "misnamed.csv": b"Medical_Abstract, condition_label\ngland,0\n",
    "misnamed and overlong.csv": b"text,label\na,b,c\n",
    "upper.CSV": HEADER + b"gland,0\n",
}

DOWNLOADS = {
    "present/clinical_text.csv": b"here",
    "present/broken.zip": b"PK cut off",
    "ordered/a.zip": build_zip({"clinical_text.csv": b"first"}),
    "ordered/b.zip": build_zip({"clinical_text.csv": b"second", "other.csv": b"x"}),
    "replaced/x.csv": b"loose",
    "replaced/a.zip": build_zip({"x.csv": b"packed", "deep/y.csv": b"y"}),
    "escaping/a.zip": build_zip({"../up.csv": b"up"}),
    "lone/only.csv": b"",
    "lone/deep/clinical_text.csv": b"too deep",
    "two/a.csv": b"a",
    "two/b.zip": build_zip({"b.csv": b"b"}),
    "cut/good.csv": b"good",
    "cut/cut.zip": build_zip({"clinical_text.csv": b"text"})[:-9],
    "flipped/a.zip": build_zip(
        {"clinical_text.csv": b"fine", "notes.txt": b"checksum"}
    ).replace(b"checksum", b"changed!"),
    "nested/deep/a.csv": b"a",
    "nested/A.ZIP": b"not opened",
    "stray.txt": b"in no folder",
}

_SNAPSHOT_HEADER = b"id,raw_record_id,clean_text\n"
_OTHER_OBJECTS = [
    ("data/raw/csv/plain.csv", b"stale", 0),
    ("data/raw/withdrawn.txt", b"", 0),
    ("data/raw_notes/x.csv", b"notes", 0),
    (
        "data/processed/a-b-c/processed.csv",
        _SNAPSHOT_HEADER + b"1,1,one\n2,2,two\n3,2,repeat\n4,03,\n",
        1,
    ),
    (
        "data/processed/007/processed.csv",
        _SNAPSHOT_HEADER + b'1,2,changed\n2,03,""\n3,3,new\n4,,no id\n',
        2,
    ),
    ("data/processed/tied/processed.csv", b"clean_text,raw_record_id\nchanged,2\n", 2),
    (
        "data/processed/broken/processed.csv",
        _SNAPSHOT_HEADER + b'1,2,changed\n2,3,"open',
        3,
    ),
    ("data/processed/deep/er/x.csv", _SNAPSHOT_HEADER + b"1,1,one\n", 4),
    ("data/processed/7/processed.csv", b"", 5),
    ("models/v1/model.bin", b"published", 0),
    ("models/v1/words.bin", b"", 0),
    ("models/v2/model.bin.gz", b"\x00\xff", 0),
    ("local/models/v1/model.bin", b"stale", 0),
    ("local/models/v3/model.bin", b"unpublished", 0),
]

_PAYLOADS = [
    '{"rows_inserted": 12, "rows_processed": 12.0, "rows_predicted": 1e3, "accuracy": 0.12345}',
    '{"rows_inserted": "12", "rows_processed": 12.5, "rows_predicted": true, "accuracy": "0.5"}',
    '{"rows_inserted": 9223372036854775808, "rows_processed": -3, "rows_predicted": [1], "accuracy": 100}',
    '{"rows_inserted": 9223372036854775807, "rows_processed": null, "rows_predicted": 0, "accuracy": 1}',
    '{"nested": {"rows_inserted": 5}, "ROWS_PROCESSED": 5, "accuracy": 8.5e-1}',
    '{"rows_inserted": 12, "rows_processed": 12, "rows_pre',
    '{"rows_inserted": 12} and more',
    '{"rows_inserted": 5, "rows_processed": 5, "rows_predicted": 5}}',
    '{"rows_inserted": 5, "rows_processed": 5, "rows_predicted": 5} junk }',
    '{"rows_inserted": 5, "rows_processed": 5, "rows_predicted": 5}{"rows_inserted": 6}',
    '{"rows_inserted": 5, "rows_processed": 5, "rows_predicted": 5}, "more"] {}',
    "[12]",
    "{}",
    "",
    None,
]
_TASKS = ["load_raw_data", "preprocess_text", "run_predictions"]
_RUN_IDS = ["a:b+c", "007", "7", "it's ${x}", "", "\N{TEST TUBE}" * 40]
# (processed_id, raw_id) pairs covering a raw record with two processed records, one with none, and an unknown raw ID.
_PROCESSED_RAW_ID_PAIRS = [
    (1, 2),
    (2, 4),
    (3, 4),
    (5, 6),
    (6, 8),
    (8, 10),
    (9, 12),
    (10, 14),
    (11, 16),
    (LARGE_INT, LARGE_INT),
    (13, 999),
    (-4, -2),
]
_RECORD_IDS = [processed_id for processed_id, _ in _PROCESSED_RAW_ID_PAIRS] + [404]


def _build_prediction_rows() -> list[tuple]:
    rng = random.Random(1)
    probabilities = [
        None,
        *map(
            Decimal, ["0", "0.1", "0.3333", "0.5", "0.9", "0.9999", "1", "1.5", "-0.25"]
        ),
    ]
    rows = []
    for i in range(240):
        label = rng.choice([0, 1, 2, 0, 1, 2, 5])
        label_name = LABEL_NAMES[label] if label < 3 else "lung cancer"
        keys = (LARGE_INT + 3 * i, rng.choice(_RECORD_IDS), rng.choice(_RUN_IDS))
        rows.append(
            (
                *keys,
                label,
                label_name,
                *rng.choices(probabilities, k=3),
                rng.choice([True, False, None]),
                timestamp_at(i % 4),
            )
        )
    return [
        *rows,
        (
            1,
            404,
            "only orphans",
            0,
            LABEL_NAMES[0],
            None,
            None,
            None,
            None,
            timestamp_at(0),
        ),
    ]


def _build_output_rows() -> list[tuple]:
    rng = random.Random(2)
    valid_probs = [
        (0.03125, 0.15625, 0.8125),
        (0.4, 0.4, 0.2),
        (0.0, 1.0, 0.0),
        (0.1, 0.45, 0.45),
        (0.2, 0.1, 0.3),
    ]
    invalid_probs = [
        (NAN, 0.5, 0.5),
        (0.5, None, 0.5),
        (1.5, 0.0, 0.0),
        (-0.1, 0.6, 0.5),
    ]
    run_ids = ["007", "it's ${x}", "", "new"]
    rows = [
        (
            n,
            rng.choice(run_ids),
            rng.choice(_RECORD_IDS),
            *rng.choice(2 * valid_probs + invalid_probs),
        )
        for n in range(80)
    ]
    return [*rows, *rows[::9], (LARGE_INT, "a:b+c", 1, None, None, None)]


def _build_report_rows() -> list[tuple]:
    run_ids = [*_RUN_IDS[:3], *(f"new {i}" for i in range(3, len(_PAYLOADS)))]
    latest = [
        (run_id, "job", True, task, 1, payload, timestamp_at(5))
        for run_id, payload in zip(run_ids, _PAYLOADS)
        for task in _TASKS
    ]
    outdated = [
        (run_id, "old", False, task, 9, _PAYLOADS[0], timestamp_at(4))
        for run_id in run_ids
        for task in _TASKS
    ]
    ties = [
        (
            "ties",
            "second try",
            False,
            _TASKS[0],
            2,
            '{"rows_inserted": 2}',
            timestamp_at(1),
        ),
        (
            "ties",
            "last report",
            False,
            _TASKS[0],
            2,
            '{"rows_inserted": 3}',
            timestamp_at(1),
        ),
        (
            "ties",
            "first try",
            True,
            _TASKS[0],
            1,
            '{"rows_inserted": 1}',
            timestamp_at(1),
        ),
        (
            "download only",
            "job",
            False,
            "download_dataset",
            1,
            _PAYLOADS[0],
            timestamp_at(2),
        ),
    ]
    rows = [
        (report_id, *report)
        for report_id, report in enumerate([*latest, *outdated, *ties])
    ]
    return rows + rows[::7]


EDGE_CASE_TABLES = {
    "source_rows": [
        (n**7 - 5, *row, timestamp_at(len(row[0]) + 1e-6))
        for n, row in enumerate(_SOURCE_ROWS)
    ],
    "stored_objects": [
        *[
            (f"landing/csv/{key}", content, timestamp_at(0))
            for key, content in CSV_FILES.items()
        ],
        *[
            (f"landing/{key}", content, timestamp_at(0))
            for key, content in DOWNLOADS.items()
        ],
        *[
            (key, content, timestamp_at(hours))
            for key, content, hours in _OTHER_OBJECTS
        ],
    ],
    "raw_records": [
        *[
            (
                2 * n - 2,
                "x.csv" if n % 4 else "clinical_text.csv",
                text,
                n % 3,
                LABEL_NAMES[n % 3],
                timestamp_at(0),
            )
            for n, text in enumerate(TEXTS)
        ],
        (
            LARGE_INT,
            "Clinical_Text.csv",
            "stray label scan",
            7,
            "lung cancer",
            timestamp_at(1),
        ),
        (LARGE_INT + 1, "no tokens.csv", "42", -1, "Lung Cancer ", timestamp_at(1)),
    ],
    "processed_records": [
        (processed_id, raw_id, None, None, timestamp_at(processed_id % 5 + 1e-6))
        for processed_id, raw_id in _PROCESSED_RAW_ID_PAIRS
    ],
    "predictions": _build_prediction_rows(),
    "model_outputs": _build_output_rows(),
    "run_history": [
        (
            "a:b+c",
            "job[local]",
            "success",
            5,
            5,
            5,
            Decimal("0.9988"),
            timestamp_at(0),
            timestamp_at(1.999999),
        ),
        (
            "a-b-c",
            "job[local]",
            "success",
            5,
            5,
            4,
            Decimal("0.5"),
            timestamp_at(1),
            timestamp_at(2),
        ),
        (
            "007",
            "job[cloud]",
            "success",
            None,
            5,
            41,
            Decimal("1"),
            timestamp_at(2),
            None,
        ),
        (
            "7",
            "job[cloud]",
            "failed",
            5,
            None,
            None,
            None,
            timestamp_at(2),
            timestamp_at(1),
        ),
        (
            "it's ${x}",
            "job[cloud]",
            "success",
            LARGE_INT,
            LARGE_INT,
            LARGE_INT,
            None,
            timestamp_at(2),
            None,
        ),
        (
            "only orphans",
            "job[cloud]",
            "Success",
            1,
            1,
            1,
            Decimal("0"),
            timestamp_at(3),
            timestamp_at(3),
        ),
        *[
            (
                f"tied {n}",
                "job",
                "success",
                0,
                0,
                0,
                Decimal("99.9999"),
                timestamp_at(3),
                timestamp_at(2),
            )
            for n in range(4)
        ],
        *[
            (
                f"open {n}",
                "job",
                "running",
                None,
                None,
                None,
                None,
                timestamp_at(0),
                None,
            )
            for n in range(3)
        ],
    ],
    "task_reports": _build_report_rows(),
    "text_requests": [
        (LARGE_INT * (n % 2) + n, text, None if n == 1 else timestamp_at(n / 4))
        for n, text in 2
        * list(
            enumerate(
                [
                    *TEXTS,
                    PADDED_TEXT,
                    None,
                    "NA",
                    " \r\n\N{EM SPACE}",
                    "\N{ZERO WIDTH SPACE}",
                ]
            )
        )
    ],
    "documents": list(enumerate([*TEXTS, PADDED_TEXT, None])),
}
