"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.jobs.daily import LANDING, MODELS, manual_run_id, run_daily
from clinisort.jobs.generation import write_dataset
from clinisort.jobs.loading import append_new_files
from clinisort.jobs.maintenance import delete_records
from clinisort.jobs.preprocessing import process_pending
from clinisort.jobs.quick_start import quick_start
from clinisort.jobs.scoring import score_pending
from clinisort.jobs.training import records_from_csv, train_model
from clinisort.models.classifier import Classifier
from clinisort.models.epochs import Schedule
from clinisort.models.files import fetch_model, load_model, publish_model
from clinisort.models.linear import Linear
from clinisort.models.recurrent import Recurrent
from clinisort.operators.predictions import classify
from clinisort.operators.sampling import SEED
from clinisort.operators.synthetic import RECORDS_PER_CLASS
from clinisort.operators.validation import FAULTS
from clinisort.plans import (
    audits,
    corpus,
    dashboard,
    features,
    ingestion,
    monitoring,
    storage,
)
from clinisort.session import build_session
from clinisort.sources.csv_records import MISSING_COLUMNS
from clinisort.sources.deliveries import read_validated_csv, list_delivered_files
from clinisort.sources.lexicon import read_lexicon
from clinisort.sources.warehouse import Warehouse
from clinisort.streaming.deliveries import start_scored_ingest

# Maps each model type to its architecture and initial learning rate.
ARCHITECTURES = {"linear": (Linear(), 0.01), "lstm": (Recurrent(), 0.001)}

# Read-only plans that depend only on the daily job's data in the base directory.
REPORTS = (
    dashboard.overview_kpis,
    dashboard.label_distribution,
    dashboard.recent_runs,
    dashboard.scored_run_ids,
    dashboard.run_predictions_view,
    dashboard.run_accuracy_summary,
    dashboard.accuracy_trend,
    dashboard.confusion_counts,
    dashboard.confusion_matrix,
    monitoring.class_metrics,
    monitoring.confidence_calibration,
    monitoring.confident_errors,
    monitoring.latest_predictions,
    monitoring.prediction_drift,
    monitoring.unstable_records,
    monitoring.approx_confidence_quantiles,
    audits.run_reconciliation,
    audits.run_health,
    corpus.preprocess_metrics,
    corpus.word_counts,
    corpus.first_record_per_class,
    corpus.approx_unique_words,
    corpus.approx_frequent_words,
    corpus.approx_token_quantiles,
    features.vocabulary_coverage,
    features.vocabulary_changes,
    ingestion.check_csv_headers,
    ingestion.validate_csv_files,
    ingestion.refusal_reasons,
    storage.list_objects,
    storage.check_run_snapshots,
    storage.snapshot_changes,
)


def _load_classifier(spark: SparkSession, args: Namespace) -> Classifier:
    return load_model(spark, f"{args.base}/{MODELS}", args.remote).with_sequence_length(
        args.sequence_length
    )


def _setup(spark: SparkSession, args: Namespace) -> dict:
    """Create the tables that are absent."""
    return {"created": Warehouse(spark, args.base).create_tables()}


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a synthetic dataset to the landing folder."""
    lexicon = read_lexicon(spark, args.base)
    write_dataset(spark, lexicon, f"{args.base}/{LANDING}", args.per_class, args.seed)


def _train(spark: SparkSession, args: Namespace) -> dict:
    """Train a model on CSV deliveries and save it in the models folder."""
    lexicon = read_lexicon(spark, args.base)
    model_dir = f"{args.base}/{MODELS}"
    architecture, learning_rate = ARCHITECTURES[args.model]
    if args.widths:
        if not isinstance(architecture, Recurrent):
            raise ValueError("--widths needs --model lstm")
        architecture = Recurrent(*args.widths)
    architecture = replace(
        architecture,
        sequence_length=args.sequence_length or architecture.sequence_length,
    )
    path = args.csv or f"{args.base}/{LANDING}"
    records_df = records_from_csv(spark, path, lexicon, args.numbered, args.fail_on)
    schedule = Schedule(
        args.epochs, args.batch_size, args.syncs_per_epoch, learning_rate=learning_rate
    )
    result = train_model(
        records_df, lexicon.stop_words, model_dir, architecture, schedule
    )
    published = publish_model(spark, model_dir, args.remote) if args.remote else {}
    return {
        "epochs": len(result.history),
        "test": result.test._asdict(),
        "published": published,
    }


def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish the saved model and its vocabulary to a store."""
    return {"uploaded": publish_model(spark, f"{args.base}/{MODELS}", args.store)}


def _fetch(spark: SparkSession, args: Namespace) -> dict:
    """Fetch the published model if there is none here, or in any case with --force."""
    return {
        "downloaded": fetch_model(
            spark, args.store, f"{args.base}/{MODELS}", args.force
        )
    }


def _daily(spark: SparkSession, args: Namespace) -> dict:
    """Run the daily job: load, clean, export, score and log."""
    now = datetime.now(UTC)
    return run_daily(
        spark,
        args.run_id or manual_run_id(now),
        now,
        args.base,
        remote=args.remote,
        lexicon=read_lexicon(spark, args.base),
        numbered=args.numbered,
        fail_on=args.fail_on,
        sequence_length=args.sequence_length,
    )


def _quick_start(spark: SparkSession, args: Namespace) -> dict:
    """Start from nothing: generate a dataset, train on it and run the daily job."""
    now = datetime.now(UTC)
    lexicon = read_lexicon(spark, args.base)
    return quick_start(
        spark, manual_run_id(now), now, args.base, lexicon, args.per_class
    )


def _append(spark: SparkSession, args: Namespace) -> dict:
    """Add the deliveries that the raw table doesn't hold yet, keeping all earlier records."""
    files_df = list_delivered_files(spark, args.csv or f"{args.base}/{LANDING}")
    validated_df = read_validated_csv(
        files_df, read_lexicon(spark, args.base), args.numbered
    )
    return append_new_files(Warehouse(spark, args.base), validated_df).figures


def _catch_up(spark: SparkSession, args: Namespace) -> dict:
    """Clean the raw records that are not processed yet, and score those that the latest run lacks."""
    warehouse = Warehouse(spark, args.base)
    now = datetime.now(UTC)
    stop_words = read_lexicon(spark, args.base).stop_words
    model = _load_classifier(spark, args)
    return (
        process_pending(warehouse, stop_words, now).figures
        | score_pending(warehouse, model, stop_words, now).figures
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load, clean and score the deliveries that are new in the landing folder."""
    warehouse = Warehouse(spark, args.base)
    lexicon = read_lexicon(spark, args.base)
    model = _load_classifier(spark, args)
    landing_dir = f"{args.base}/{LANDING}"
    start_scored_ingest(
        warehouse, landing_dir, model, lexicon, args.numbered, every=args.every
    ).awaitTermination()


def _withdraw(spark: SparkSession, args: Namespace) -> dict:
    """Delete a source file's records with their processed records and predictions."""
    return {
        "rows_kept": delete_records(
            Warehouse(spark, args.base), F.col("source_file") == args.source_file
        )
    }


def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Rewrite tables as one folder each, and list the folders that are no longer used."""
    warehouse = Warehouse(spark, args.base)
    for table in args.tables:
        warehouse.compact(table)
    return {"superseded": warehouse.superseded_folders()}


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify texts given on the command line."""
    texts_df = spark.createDataFrame(
        pa.table({"number": range(1, len(args.texts) + 1), "text": args.texts})
    )
    model = _load_classifier(spark, args)
    return classify(texts_df, "text", model, read_lexicon(spark, args.base).stop_words)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a report."""
    return next(report for report in REPORTS if report.__name__ == args.name)(
        spark, args.base
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a SELECT over the four tables."""
    parameters = dict(parameter.split("=", 1) for parameter in args.param)
    return dashboard.run_select(spark, args.base, args.statement, parameters)


_ARGUMENTS = {
    "--run-id": dict(help="repeat an id to restart that run (default: a new one)"),
    "--remote": dict(help="the store for backups, snapshots and published models"),
    "--numbered": dict(
        action="store_true", help="deliveries have row_id and arrived_at columns"
    ),
    "--fail-on": dict(
        nargs="*",
        choices=FAULTS,
        default=[MISSING_COLUMNS],
        help="faults that fail the whole job",
    ),
    "--per-class": dict(
        type=int, default=RECORDS_PER_CLASS, help="abstracts per class"
    ),
    "--seed": dict(type=int, default=SEED),
    "--csv": dict(help="a CSV file or a folder of them (default: the landing folder)"),
    "--model": dict(choices=ARCHITECTURES, default="linear"),
    "--epochs": dict(
        type=int, default=Schedule.epochs, help="the most epochs to train"
    ),
    "--batch-size": dict(type=int, default=Schedule.batch_size),
    "--syncs-per-epoch": dict(
        type=int,
        default=Schedule.syncs_per_epoch,
        help="how often tasks average their models",
    ),
    "--widths": dict(
        type=int,
        nargs=4,
        metavar=("EMBEDDING", "FIRST", "SECOND", "DENSE"),
        help="of the LSTM's layers",
    ),
    "--sequence-length": dict(
        type=int,
        help="tokens read from a text's end (default: the saved model's, else 500)",
    ),
    "--force": dict(action="store_true", help="replace the local model"),
    "--every": dict(
        help='keep running at this interval, such as "1 minute" (default: stop when done)'
    ),
    "--param": dict(
        action="append", default=[], metavar="NAME=VALUE", help="a value for :NAME"
    ),
    "--rows": dict(type=int, default=50, help="the most rows to show"),
    "--output": dict(
        help="write the whole result to this new Parquet folder instead of showing it"
    ),
    "store": dict(),
    "source_file": dict(),
    "tables": dict(nargs="*"),
    "texts": dict(nargs="+"),
    "name": dict(
        choices=[report.__name__ for report in REPORTS],
        metavar="name",
        help="one of: %(choices)s",
    ),
    "statement": dict(),
}
_LOADING_OPTIONS = ["--numbered", "--fail-on"]
_SCORING_OPTIONS = ["--remote", "--sequence-length"]
_TRAINING_OPTIONS = [
    "--model",
    "--widths",
    "--epochs",
    "--batch-size",
    "--syncs-per-epoch",
]
_COMMANDS: dict[str, tuple[Callable, list[str]]] = {
    "setup": (_setup, []),
    "generate": (_generate, ["--per-class", "--seed"]),
    "train": (
        _train,
        ["--csv", *_TRAINING_OPTIONS, *_LOADING_OPTIONS, *_SCORING_OPTIONS],
    ),
    "publish": (_publish, ["store"]),
    "fetch": (_fetch, ["store", "--force"]),
    "daily": (_daily, ["--run-id", *_LOADING_OPTIONS, *_SCORING_OPTIONS]),
    "quick-start": (_quick_start, ["--per-class"]),
    "append": (_append, ["--csv", "--numbered"]),
    "catch-up": (_catch_up, _SCORING_OPTIONS),
    "watch": (_watch, ["--every", "--numbered", *_SCORING_OPTIONS]),
    "withdraw": (_withdraw, ["source_file"]),
    "compact": (_compact, ["tables"]),
    "classify": (_classify, ["texts", *_SCORING_OPTIONS, "--rows", "--output"]),
    "report": (_report, ["name", "--rows", "--output"]),
    "sql": (_sql, ["statement", "--param", "--rows", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, printing metrics as JSON and DataFrames as tables."""
    parser = argparse.ArgumentParser(
        prog="clinisort", description="Load, classify and monitor clinical abstracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "base", help="the folder with the tables, landing/ and models/"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clinisort").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, dict):
        print(json.dumps(result, indent=2))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=80)
