"""Build a deduplicated, weighted and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.llm import bpe
from clinisort.llm.documents import pack_rows
from clinisort.llm.jaccard_join import drop_near_duplicates
from clinisort.llm.language import UNDETERMINED, fit_languages, identify_languages
from clinisort.llm.line_dedup import dedup_lines
from clinisort.llm.mixing import explode_copies
from clinisort.llm.queries import (
    production_mix,
    load_production_tokenizer,
    read_corpus_table,
)
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.5
# Maximum ratio of a text's bits per byte to the typical value for its predicted language.
MAX_BITS_RATIO = 2.0


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, and drop documents that score below ``MIN_LANGUAGE_SCORE``.

    Also drops texts that are null, contain no letters or match none of the trained languages, such as other
    scripts and gibberish. If no row has a ``lang`` label to train on, all documents are dropped.
    """
    scored_df = identify_languages(
        _wrap_document(docs_df, "text"), fit_languages(docs_df), MAX_BITS_RATIO
    )
    accepted_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unwrap_document(accepted_df, lang=F.col("lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` and drop documents that become blank as a result.

    Texts that were already null or blank are kept. Duplicate rows are treated identically.
    """
    deduplicated_df = dedup_lines(_wrap_document(docs_df, "doc_id", "text"))
    filtered_df = deduplicated_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _unwrap_document(filtered_df, n_chars=F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates and duplicate rows, keeping the smallest id in each group. Blank texts never match."""
    return drop_near_duplicates(docs_df)


def mix_to_target_weights(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each document 0, 1 or 2 times. Null counts as a source."""
    return _unwrap_document(
        explode_copies(
            production_mix(_wrap_document(docs_df, "doc_id", "source", "text"))
        )
    )


def tokenize(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``packed_ids``, ``n_tokens`` and ``decoded``. Null text is treated as empty."""
    encoded_df = bpe.encode_and_decode(docs_df, load_production_tokenizer(spark))
    return encoded_df.withColumn("n_tokens", F.expr("length(packed_ids) DIV 4"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_target_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    with passing_scratch(spark) as persist_result:
        for name, stage in intermediate_stages:
            docs_df = materialize_as_parquet(stage(spark, docs_df, sf_dir), name)
        return persist_result(last_stage(spark, docs_df, sf_dir), last_name)


def _wrap_document(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the row in ``document`` to avoid name collisions, without duplicating the text."""
    return pack_rows(docs_df, *columns).select(
        F.col("row").withField("text", F.lit("")).alias("document"), *columns
    )


def _unwrap_document(df: DataFrame, **overrides: Column) -> DataFrame:
    document = F.col("document").withField("text", F.col("text"))
    for name, value in overrides.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")
