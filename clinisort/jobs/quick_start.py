"""Bootstrap an empty base directory by running the pipeline on synthetic data."""

from datetime import datetime

from pyspark.sql import SparkSession

from clinisort.jobs.daily import LANDING, MODELS, run_daily
from clinisort.jobs.generation import write_dataset
from clinisort.jobs.training import records_from_csv, train_model
from clinisort.operators.synthetic import RECORDS_PER_CLASS
from clinisort.sources.lexicon import Lexicon


def quick_start(
    spark: SparkSession,
    run_id: str,
    run_time: datetime,
    base_dir: str,
    lexicon: Lexicon,
    records_per_class: int = RECORDS_PER_CLASS,
) -> dict[str, dict]:
    """Generate a dataset, train on its CSV files and run the daily job on them with the saved model."""
    landing_dir = f"{base_dir}/{LANDING}"
    write_dataset(spark, lexicon, landing_dir, records_per_class)
    train_model(
        records_from_csv(spark, landing_dir, lexicon),
        lexicon.stop_words,
        f"{base_dir}/{MODELS}",
    )
    return run_daily(spark, run_id, run_time, base_dir, lexicon=lexicon)
