"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "text_key",
    "count",
    "key",
    "word",
    "line",
    "head",
    "found",
    "rank",
    "draw",
    "with.dot",
)

_SYLLABLES = {
    "aa": "ka ki ko ma mi mo ra ri sa shi ta to".split(),
    "bb": "berg ein keit lich sch ung ver zü ßen ach".split(),
    "cc": "да ко ли на по ра ст то ский ов".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, word_count, lang))


def build_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \t\n\n ",
        "\n".join(generate_text(rng, 400) for _ in range(50)),
        duplicate_text,
        "12 34 !?",
        "x😀\0y",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[4],
        (first_id + 4, generate_text(rng, 9)),
        (None, generate_text(rng, 12)),
        (None, None),
    ]


def create_documents_df(spark, rows: list[tuple], num_partitions: int = 3):
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    records = [
        {
            **dict(zip(DOCUMENT_SCHEMA.names, row)),
            "n_chars": row[1] and len(row[1]) or 0,
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(df, *result_columns: str):
    """Add extra columns whose names collide with intermediate columns and the given result columns."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *result_columns)),
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_records(df) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()
