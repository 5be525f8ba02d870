"""Corpus cleaning and profiling: word frequencies, text lengths and sample records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.numbers import half_even_ratio
from clinisort.functions.text import clean_text, preview, tokenize
from clinisort.operators.cleaning import with_clean_text
from clinisort.operators.quantiles import percentiles_per_group
from clinisort.operators.sizing import broadcast_if_small, ensure_parallelism
from clinisort.operators.words import (
    CLASS_COUNT_COLUMNS,
    estimate_distinct_words,
    estimate_frequent_words,
    compute_word_statistics,
)
from clinisort.sources.lexicon import read_lexicon
from clinisort.sources.tables import read_table

LENGTH_PERCENTILES = (5, 25, 50, 75, 95, 99)


def read_tokenized_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records and add a ``tokens`` column."""
    raw_df = ensure_parallelism(read_table(spark, folder, "raw_records"), "id")
    return raw_df.withColumn(
        "tokens", tokenize("original_text", read_lexicon(spark, folder).stop_words)
    )


def clean_texts(
    spark: SparkSession,
    folder: str,
    table: str = "documents",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply the shared text cleaning to a text column of any table."""
    texts_df = ensure_parallelism(
        read_table(spark, folder, table).select(key, text), key
    )
    return with_clean_text(texts_df, text, read_lexicon(spark, folder).stop_words)


def preprocess_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute preprocessing metrics: row count, total tokens and mean tokens per row."""
    return (
        read_tokenized_records(spark, folder)
        .selectExpr(
            "count(1) AS rows_processed",
            "coalesce(sum(size(tokens)), 0) AS total_tokens",
        )
        .withColumn(
            "avg_token_count", half_even_ratio("total_tokens", "rows_processed", 12, 2)
        )
    )


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total count, per-class counts and document frequency of each word in the cleaned corpus."""
    return compute_word_statistics(read_tokenized_records(spark, folder)).select(
        "word", "occurrences", "records", *CLASS_COUNT_COLUMNS
    )


def first_record_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per class, raw and cleaned, to spot-check a dataset. Only those rows are cleaned."""
    raw_df = read_table(spark, folder, "raw_records")
    first_ids_df = raw_df.groupBy("label_raw").agg(F.expr("min(id) AS id")).select("id")
    clean_text_expr = clean_text(
        "original_text", read_lexicon(spark, folder).stop_words
    )
    return raw_df.join(broadcast_if_small(first_ids_df), "id", "left_semi").select(
        "label_raw",
        "id",
        "label_name",
        "original_text",
        preview(clean_text_expr).alias("clean_preview"),
    )


def approx_unique_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct word counts per class and overall, to size the vocabulary cheaply."""
    return estimate_distinct_words(read_tokenized_records(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent words and their counts, to preview the vocabulary without a full word count."""
    return estimate_frequent_words(read_tokenized_records(spark, folder))


def approx_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate token count percentiles per class, to monitor the data and truncation at the model's token limit."""
    token_counts_df = read_tokenized_records(spark, folder).selectExpr(
        "label_raw", "size(tokens) AS token_count"
    )
    return percentiles_per_group(
        token_counts_df, "label_raw", "token_count", LENGTH_PERCENTILES, "records"
    )
