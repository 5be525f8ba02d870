"""Read delivered records from CSV files or a pre-parsed table into the schema that validation expects.

Columns: ``source_file``, ``object_key``, ``part``, ``row_id``, the text and label columns, ``arrived_at``, ``fault``
and ``detail``. Records are ordered by ``part``, then ``row_id``. A file without records is represented by a
row whose ``row_id`` is null.
"""

from pyspark.sql import DataFrame, SparkSession

from clinisort.functions.literals import quoted
from clinisort.operators.validation import validate_records
from clinisort.schemas import LABEL_COLUMN, TEXT_COLUMN
from clinisort.sources.csv_records import UNREADABLE, read_csv_records
from clinisort.sources.lexicon import DEFAULT_LEXICON, Lexicon, read_lexicon
from clinisort.sources.objects import filter_by_key, list_path_objects
from clinisort.sources.scratch import materialize_as_parquet
from clinisort.sources.tables import read_table

DATASET_FILE = "clinical_text.csv"

_NAMED_PARTS = quoted(r"(?s)^(.*\.csv)/part-[^/]*\z")
_PARTITIONED_PARTS = quoted(r"(?:^|/)source_file=([^/]*)/part-[^/]*\z")
# Partition folder names are percent-encoded, but plus signs are literal and must not be decoded as spaces.
_DELIVERY_NAME = f"""
    CASE WHEN object_key RLIKE {_PARTITIONED_PARTS}
         THEN try_url_decode(replace(regexp_extract(object_key, {_PARTITIONED_PARTS}, 1), '+', '%2B'))
         WHEN object_key RLIKE {_NAMED_PARTS} THEN regexp_extract(object_key, {_NAMED_PARTS}, 1)
    END"""


def list_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """List the CSV objects at ``path``. Raise if there are none, since a full refresh would empty the tables."""
    files_df = filter_by_key(list_path_objects(spark, path), suffix=".csv")
    if files_df.isEmpty():
        raise FileNotFoundError(f"There is no CSV file at {path}")
    return files_df


def read_csv_deliveries(objects_df: DataFrame, numbered: bool = False) -> DataFrame:
    """Read records from the objects whose key ends in ``.csv``.

    A delivery is a single file, or the ``part-*`` files in a ``NAME.csv`` or ``source_file=NAME`` folder, as
    Spark writes for large outputs. With ``numbered``, every file must also have the columns ``row_id``, which
    the sender keeps unique across all its deliveries, and ``arrived_at``. Otherwise records are ordered by
    object key and position in the file, and ``arrived_at`` is the file's modification time.
    """
    columns = [TEXT_COLUMN, LABEL_COLUMN]
    if numbered:
        columns += ["row_id", "arrived_at"]
        invalid_row_id_sql = (
            "record_no IS NOT NULL AND try_cast(row_id AS bigint) IS NULL"
        )
        provenance_exprs = [
            "'' AS part",
            "try_cast(row_id AS bigint) AS row_id",
            "coalesce(try_cast(arrived_at AS timestamp), modified_at) AS arrived_at",
            f"IF({invalid_row_id_sql}, '{UNREADABLE}', fault) AS fault",
            f"IF({invalid_row_id_sql}, 'a row_id is no integer', detail) AS detail",
        ]
    else:
        provenance_exprs = [
            "object_key AS part",
            "record_no AS row_id",
            "modified_at AS arrived_at",
            "fault",
            "detail",
        ]
    return read_csv_records(
        filter_by_key(objects_df, suffix=".csv"), columns
    ).selectExpr(
        f"coalesce({_DELIVERY_NAME}, object_key) AS source_file",
        "object_key",
        TEXT_COLUMN,
        LABEL_COLUMN,
        *provenance_exprs,
    )


def split_deliveries_by_file(deliveries_df: DataFrame) -> DataFrame:
    """Treat each file of unnumbered deliveries as a separate delivery, including ``part-*`` files."""
    return deliveries_df.withColumn("source_file", deliveries_df["part"])


def read_validated_csv(
    objects_df: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON, numbered: bool = False
) -> DataFrame:
    """Parse, validate and materialize CSV deliveries once, so the load uses exactly the data that was validated."""
    return materialize_as_parquet(
        validate_records(
            read_csv_deliveries(objects_df, numbered), lexicon.null_markers
        ),
        "deliveries",
    )


def read_validated_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the pre-parsed deliveries in a data folder's ``source_rows`` table."""
    deliveries_df = read_table(spark, folder, "source_rows").selectExpr(
        "*",
        "source_file AS object_key",
        "'' AS part",
        "string(NULL) AS fault",
        "string(NULL) AS detail",
    )
    return validate_records(deliveries_df, read_lexicon(spark, folder).null_markers)
