"""Feature preparation: vocabularies, token ID sequences, dataset splits and shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.sequences import (
    SEQUENCE_LENGTH,
    VOCABULARY_SIZE,
    one_hot,
    pad_sequence,
)
from clinisort.models.examples import cleaned_records
from clinisort.models.files import load_vocabulary, save_vocabulary
from clinisort.models.vocabulary import Vocabulary
from clinisort.operators.lineage import select_record_keys, with_raw_columns
from clinisort.operators.sampling import SEED, with_random_position, with_split
from clinisort.operators.words import assign_word_indexes, compute_word_statistics
from clinisort.plans.corpus import read_tokenized_records
from clinisort.sources.lexicon import read_lexicon
from clinisort.sources.scratch import eager_checkpoint, new_scratch_folder
from clinisort.sources.tables import read_table


def fit_vocabulary(
    spark: SparkSession, folder: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a size-limited vocabulary on all raw records, save it, and read it back as a DataFrame."""
    vocabulary = Vocabulary.fit(read_tokenized_records(spark, folder), size)
    return spark.read.parquet(
        save_vocabulary(spark, vocabulary, new_scratch_folder(spark, "model"))
    )


def encode_sequences(
    spark: SparkSession, folder: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each processed record's true label and fixed-length token ID sequence, using the stored vocabulary."""
    cleaned_df = read_tokenized_records(spark, folder).selectExpr(
        "id", "label_raw", "concat_ws(' ', tokens) AS clean_text"
    )
    encoded_df = load_vocabulary(spark, folder).encode(cleaned_df, length)
    keys_df = select_record_keys(read_table(spark, folder, "processed_records"))
    # Pad after the join, since padding makes up most of a sequence.
    return (
        with_raw_columns(keys_df, encoded_df, "label_raw", "token_ids")
        .withColumn("token_ids", pad_sequence("token_ids", length))
        .selectExpr("processed_record_id", "label_raw AS true_label", "token_ids")
    )


def build_training_set(
    spark: SparkSession, folder: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Fit and save a new vocabulary, then encode all labeled records as padded sequences and one-hot labels."""
    cleaned_df = cleaned_records(
        read_table(spark, folder, "raw_records"), read_lexicon(spark, folder).stop_words
    )
    vocabulary = Vocabulary.fit(cleaned_df)
    save_vocabulary(spark, vocabulary, new_scratch_folder(spark, "model"))
    return vocabulary.encode(cleaned_df, length).select(
        "id",
        pad_sequence("token_ids", length).alias("token_ids"),
        one_hot("label_raw").alias("label_one_hot"),
    )


def stratified_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Split the records 70/15/15 into train, validation and test sets, stratified by class."""
    return with_split(
        read_table(spark, folder, "raw_records").select("id", "label_raw"), seed=seed
    )


def seeded_shuffle(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Number the records in a reproducible random order to interleave the classes."""
    shuffled_df = with_random_position(
        read_table(spark, folder, "raw_records"), "id", seed
    )
    return shuffled_df.select("id", "position", "original_text", "label_raw")


def _load_vocabulary_df(spark: SparkSession, folder: str) -> DataFrame:
    return spark.createDataFrame(
        load_vocabulary(spark, folder).table.select(["word", "word_index"])
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-vocabulary tokens, truncated records and empty records per source file for the stored model."""
    words_df = read_tokenized_records(spark, folder).selectExpr(
        "source_file", "posexplode_outer(tokens) AS (place, word)"
    )
    oov_count_expr = "count(word) - count(word_index)"
    return (
        words_df.join(F.broadcast(_load_vocabulary_df(spark, folder)), "word", "left")
        .groupBy("source_file")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS records"),
            F.expr("count(word) AS tokens"),
            F.expr(f"{oov_count_expr} AS unknown_tokens"),
            F.expr(f"try_divide({oov_count_expr}, count(word)) AS unknown_share"),
            F.expr(f"count_if(place = {SEQUENCE_LENGTH}) AS truncated_records"),
            F.expr("count_if(word IS NULL) AS empty_records"),
        )
    )


def vocabulary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a refitted vocabulary with the stored one, marking each word as added, dropped or kept."""
    word_stats_df = eager_checkpoint(
        compute_word_statistics(read_tokenized_records(spark, folder)).select(
            "word", "occurrences", "first_id", "first_place"
        )
    )
    old_vocab_df = _load_vocabulary_df(spark, folder).withColumnRenamed(
        "word_index", "old_index"
    )
    new_vocab_df = assign_word_indexes(word_stats_df).withColumnRenamed(
        "word_index", "new_index"
    )
    old_counts_df = word_stats_df.join(
        F.broadcast(old_vocab_df), "word", "left_semi"
    ).select("word", "occurrences")
    change_type_expr = "CASE WHEN count(old_index) = 0 THEN 'added' WHEN count(new_index) = 0 THEN 'dropped' ELSE 'kept' END"
    return (
        old_vocab_df.unionByName(new_vocab_df, allowMissingColumns=True)
        .unionByName(old_counts_df, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.expr("max(old_index) AS old_index"),
            F.expr("max(new_index) AS new_index"),
            F.expr(f"{change_type_expr} AS change"),
            F.expr("coalesce(max(occurrences), 0) AS occurrences"),
        )
    )
