"""Plans for scoring stored records, deliveries and text requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.cells import is_known_label
from clinisort.functions.probabilities import cross_entropy
from clinisort.functions.text import split_clean_text, tokenize
from clinisort.jobs.scoring import score_pending, score_run, store_outputs
from clinisort.labels import CONFIDENCE_COLUMNS, PROBABILITY_COLUMNS
from clinisort.models.classifier import Classifier, compare_models
from clinisort.models.examples import labelled_texts
from clinisort.models.files import load_model, load_network, load_vocabulary
from clinisort.models.naive_bayes import SCORE_COLUMNS, NaiveBayes
from clinisort.models.recurrent import SCORING_BATCH_SIZE
from clinisort.operators.predictions import classify
from clinisort.operators.sizing import ensure_parallelism
from clinisort.plans import DRY_RUN_ID, DRY_RUN_TIME
from clinisort.plans.corpus import read_tokenized_records
from clinisort.schemas import TEXT_COLUMN
from clinisort.sources.lexicon import read_lexicon
from clinisort.sources.tables import read_table, create_working_copy

_SCORING_TABLES = ("raw_records", "processed_records", "predictions")


def read_tokenized_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``row_id`` and ``tokens`` for each source row with non-null text, regardless of its label."""
    texts = read_table(spark, folder, "source_rows").filter(
        f"{TEXT_COLUMN} IS NOT NULL"
    )
    stop_words = read_lexicon(spark, folder).stop_words
    return ensure_parallelism(texts, "row_id").select(
        "row_id", tokenize(TEXT_COLUMN, stop_words).alias("tokens")
    )


def score_records(
    spark: SparkSession,
    folder: str,
    run_id: str = DRY_RUN_ID,
    remote: str | None = None,
) -> DataFrame:
    """Score all processed records and return the stored predictions.

    Uses the model in ``folder``, falling back to the one in ``remote``.
    """
    warehouse = create_working_copy(spark, folder, *_SCORING_TABLES)
    model = load_model(spark, folder, remote)
    result = score_run(
        warehouse, model, read_lexicon(spark, folder).stop_words, run_id, DRY_RUN_TIME
    )
    return result.rows.drop("id", "predicted_at")


def resume_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score only the processed records missing from the latest run and return the new predictions."""
    warehouse = create_working_copy(spark, folder, *_SCORING_TABLES)
    result = score_pending(
        warehouse,
        load_model(spark, folder),
        read_lexicon(spark, folder).stop_words,
        DRY_RUN_TIME,
    )
    return result.rows.select(
        "processed_record_id",
        "run_id",
        "predicted_label",
        *CONFIDENCE_COLUMNS,
        "is_correct",
    )


def replace_run_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the predictions of each run in ``model_outputs`` with its outputs and return the updated table."""
    warehouse = create_working_copy(spark, folder, *_SCORING_TABLES)
    store_outputs(warehouse, read_table(spark, folder, "model_outputs"), DRY_RUN_TIME)
    return warehouse.read("predictions").drop("predicted_at")


def classify_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted class, confidence and per-class percentages for each text request."""
    return answer_requests(spark, folder, load_model(spark, folder))


def answer_requests(spark: SparkSession, folder: str, model: Classifier) -> DataFrame:
    """Classify the non-blank requests in ``folder`` with the given model, returning one row per request."""
    requests = ensure_parallelism(
        read_table(spark, folder, "text_requests").select("request_id", "user_text")
    )
    predictions = classify(
        requests, "user_text", model, read_lexicon(spark, folder).stop_words
    )
    # Deduplicate after scoring, because predictions are much cheaper to shuffle than texts.
    return predictions.dropDuplicates(["request_id"])


def score_with_network(
    spark: SparkSession, folder: str, batch_size: int = SCORING_BATCH_SIZE
) -> DataFrame:
    """Predict class probabilities for each raw record with the stored bidirectional LSTM."""
    cleaned = read_tokenized_records(spark, folder).selectExpr(
        "id", "concat_ws(' ', tokens) AS clean_text"
    )
    return (
        load_network(spark, folder, batch_size)
        .score(cleaned)
        .select("id", "predicted_label", *PROBABILITY_COLUMNS)
    )


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the per-class accuracy and cross-entropy of the stored linear model and network."""
    texts = labelled_texts(
        read_table(spark, folder, "raw_records"), read_lexicon(spark, folder).stop_words
    )
    models = {
        "linear": load_model(spark, folder),
        "network": load_network(spark, folder),
    }
    return compare_models(
        models, load_vocabulary(spark, folder).encode(texts), "label_raw"
    )


def compare_sequence_lengths(
    spark: SparkSession, folder: str, lengths: Sequence[int] = (50, 100, 500, 1000)
) -> DataFrame:
    """Evaluate the stored network on all labelled records at different sequence lengths.

    For each length, reports the truncated record count, accuracy, cross-entropy, and agreement with the predictions
    at the network's configured length. The texts are read, cleaned and encoded once for all lengths.
    """
    network = load_network(spark, folder)
    baseline_length = network.architecture.sequence_length
    scored = labelled_texts(
        read_table(spark, folder, "raw_records"), read_lexicon(spark, folder).stop_words
    )
    scored = network.score(
        scored.withColumn("n_tokens", F.size(split_clean_text("clean_text"))),
        [baseline_length, *lengths],
    )
    for length in sorted({baseline_length, *lengths}):
        result_columns = {
            f"label_{length}": F.col("predicted_label"),
            f"loss_{length}": cross_entropy("label_raw"),
        }
        scored = (
            scored.select("*", f"length_{length}.*")
            .withColumns(result_columns)
            .drop("predicted_label", *PROBABILITY_COLUMNS)
        )
    metric_exprs = [
        f"""struct({length} AS sequence_length, count(1) AS records, count_if(n_tokens > {length}) AS truncated_records,
                   avg(double(label_{length} = label_raw)) AS accuracy,
                   avg(double(label_{length} = label_{baseline_length})) AS agreement, avg(loss_{length}) AS loss)"""
        for length in lengths
    ]
    return scored.selectExpr(f"array({', '.join(metric_exprs)}) AS figures").select(
        F.inline("figures")
    )


def naive_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit naive Bayes on the full vocabulary of the labelled raw records and score the delivered texts."""
    model = NaiveBayes.fit(
        read_tokenized_records(spark, folder).filter(is_known_label("label_raw"))
    )
    scored = model.score(read_tokenized_deliveries(spark, folder), "row_id")
    return scored.select("row_id", "predicted_label", "confidence", *SCORE_COLUMNS)
