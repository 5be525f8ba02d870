"""Write a synthetic dataset in the format expected by the loading and training jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.labels import LABEL_NAMES
from clinisort.operators.sampling import SEED
from clinisort.operators.synthetic import (
    RECORDS_PER_CLASS,
    generate_synthetic_abstracts,
)
from clinisort.schemas import LABEL_COLUMN, TEXT_COLUMN
from clinisort.sources.deliveries import DATASET_FILE
from clinisort.sources.files import qualify_path
from clinisort.sources.lexicon import Lexicon

log = logging.getLogger(__name__)


def write_dataset(
    spark: SparkSession,
    lexicon: Lexicon,
    landing_dir: str,
    records_per_class: int = RECORDS_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Write synthetic abstracts as the delivery ``landing/clinical_text.csv`` and return them.

    A dataset that is already there is never overwritten; that is an error.
    """
    abstracts_df = generate_synthetic_abstracts(spark, lexicon, records_per_class, seed)
    abstracts_df.select(TEXT_COLUMN, LABEL_COLUMN).write.csv(
        f"{qualify_path(spark, landing_dir)}/{DATASET_FILE}",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    class_stats = (
        abstracts_df.groupBy(LABEL_COLUMN)
        .agg(F.min("position"), F.count("position"))
        .collect()
    )
    counts_by_first_position = {
        first_position: count for _, first_position, count in class_stats
    }
    for position, text, label in abstracts_df.filter(
        F.col("position").isin(list(counts_by_first_position))
    ).collect():
        log.info(
            "%s: %d records, beginning with: %s",
            LABEL_NAMES[label],
            counts_by_first_position[position],
            text,
        )
    return abstracts_df
