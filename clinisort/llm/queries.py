"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinisort.llm import bpe, warc
from clinisort.llm.documents import is_held_out
from clinisort.llm.jaccard_join import link_documents
from clinisort.llm.language import fit_languages, identify_languages
from clinisort.llm.line_dedup import dedup_lines
from clinisort.llm.mixing import mix_sources, cyclic_weights
from clinisort.llm.pii import replace_pii
from clinisort.llm.pivot_search import build_pivot_table, quantize, top_k
from clinisort.llm.toxicity import fit_toxicity, score_toxicity
from clinisort.operators.sizing import ensure_parallelism
from clinisort.sources.scratch import new_scratch_folder
from clinisort.sources.tables import export_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
# Spark config entry for the surrogate key. Spark redacts it from logs because the name contains "secret".
SURROGATE_KEY_SETTING = "spark.clinisort.surrogates.secret"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning it if it is small and has fewer files than there are cores."""
    return ensure_parallelism(
        spark.read.parquet(export_path(spark, folder, name)),
        slots=spark.sparkContext.defaultParallelism,
    )


def load_production_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> Tokenizer:
    """Load the word-level BPE tokenizer from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.load_tokenizer(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def production_mix(documents: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of all words, and at most two copies per document."""
    return mix_sources(documents, cyclic_weights(3, 1, 2), budget=1.5, max_copies=2)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, ranked by inner product after quantisation."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    pivot_table = build_pivot_table(
        embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    )
    return top_k(pivot_table, pivot_table.rows.filter("vec_id % 50 = 0"), k=5)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(
        documents, load_production_tokenizer(spark)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        fit_languages(documents.filter(~is_held_out())),
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a grammar fitted without the labels of the 25% holdout set."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        documents, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    mixed = production_mix(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
        "inclusion",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report each document's removed line numbers."""
    return dedup_lines(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report their positions."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_pii(documents, key.encode() if key else None).withColumn(
        "n_entities", F.size("entities")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return link_documents(read_corpus_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each record and return its metadata."""
    folder = new_scratch_folder(spark, "web-archive")
    index = warc.write_archives(
        read_corpus_table(spark, sf_dir, "pages"), folder, datetime.now(UTC)
    )
    records = warc.read_records(index, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
