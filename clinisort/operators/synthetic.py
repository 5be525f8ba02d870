"""Generate synthetic labelled abstracts from sentence templates, for a first run without real data."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.literals import quoted
from clinisort.labels import LABELS
from clinisort.operators.sampling import SEED, with_random_part
from clinisort.operators.sizing import get_task_slots
from clinisort.schemas import LABEL_COLUMN, TEXT_COLUMN
from clinisort.sources.lexicon import Lexicon

RECORDS_PER_CLASS = 2_500
MIN_SENTENCES = 3
# Candidate sentences for an abstract. Each placeholder refers to a lexicon list, whose phrases may
# contain nested placeholders.
SENTENCE_TEMPLATES = (
    "{demographics} {symptoms}.",
    "{imaging}.",
    "{pathology}, {staging}.",
    "{treatment}.",
    "{followup}.",
)

_ROWS_PER_TASK = 500_000
_PLACEHOLDER_OR_TEXT = quoted(r"\{[^{}]*\}|\{|[^{]+")


def generate_synthetic_abstracts(
    spark: SparkSession,
    lexicon: Lexicon,
    records_per_class: int = RECORDS_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Generate ``records_per_class`` abstracts per class in ``position`` order, with classes randomly interleaved.

    Labels are assigned before text is generated, so no text is shuffled. Every random choice is a hash of
    the seed, the position and a salt, so the output is deterministic on any cluster.
    """
    total_rows = records_per_class * len(LABELS)
    num_partitions = max(get_task_slots(spark), total_rows // _ROWS_PER_TASK)
    positions = spark.range(1, total_rows + 1, 1, num_partitions).selectExpr(
        "id AS position", "0 AS dataset"
    )
    class_boundaries = [f"{records_per_class * label}L" for label in LABELS[1:]]
    labelled = with_random_part(
        positions, "position", "dataset", class_boundaries, seed
    )
    phrase_lists = _phrase_lists_sql(lexicon)

    def seeded_hash_sql(salt: str, index_sql: str = "0") -> str:
        return f"xxhash64({seed}L, position, {quoted(salt)}, {index_sql})"

    def fill_placeholders(salt: str) -> Column:
        phrases = f"try_element_at({phrase_lists}[part], piece)"
        random_phrase = f"{phrases}[CAST(pmod({seeded_hash_sql(salt, 'place')}, size({phrases})) AS int)]"
        segments = f"regexp_extract_all({TEXT_COLUMN}, {_PLACEHOLDER_OR_TEXT}, 0)"
        return F.expr(
            f"concat_ws('', transform({segments}, (piece, place) -> coalesce({random_phrase}, piece)))"
        )

    ranked_sentences = ", ".join(
        f"struct({seeded_hash_sql(text)} AS rank, {quoted(text)} AS text)"
        for text in SENTENCE_TEMPLATES
    )
    extra_count = f"CAST(pmod({seeded_hash_sql('length')}, {len(SENTENCE_TEMPLATES) - MIN_SENTENCES + 1}) AS int)"
    template_sql = f"concat_ws(' ', slice(sort_array(array({ranked_sentences})).text, 1, {MIN_SENTENCES} + {extra_count}))"
    return (
        labelled.withColumn(TEXT_COLUMN, F.expr(template_sql))
        .withColumn(TEXT_COLUMN, fill_placeholders("template"))
        .withColumn(TEXT_COLUMN, fill_placeholders("value"))
        .selectExpr("position", TEXT_COLUMN, f"part AS {LABEL_COLUMN}")
    )


def _phrase_lists_sql(lexicon: Lexicon) -> str:
    """Return SQL for a constant array with one map per label, from ``{name}`` placeholder to phrase list."""
    lists_by_label = [lexicon.lists_for(label) for label in LABELS]
    for label, phrase_lists in enumerate(lists_by_label):
        try:
            "".join(SENTENCE_TEMPLATES).format_map(phrase_lists)
        except KeyError as name:
            raise ValueError(
                f"The lexicon has no list {name} for label {label}"
            ) from None
    placeholder_maps = [
        {f"{{{name}}}": phrases for name, phrases in phrase_lists.items()}
        for phrase_lists in lists_by_label
    ]
    return f"from_json({quoted(json.dumps(placeholder_maps))}, 'array<map<string,array<string>>>')"
