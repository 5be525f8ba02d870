"""Exactly-once delivery of micro-batches to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinisort.schemas import get_schema_ddl
from clinisort.sources.files import qualify_path
from clinisort.sources.scratch import eager_checkpoint, passing_scratch
from clinisort.sources.warehouse import Warehouse


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(qualify_path(spark, path))


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Warehouse, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, in a transaction that also records the batch as committed.

    Spark may replay the last batch after a restart. That batch was either committed with its marker, and is
    skipped, or had no effect. The checkpoint is stored in the warehouse because it is tied to those tables.
    Each batch cleans up its own scratch data and compacts the small folders of the tables it changed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_marker = [
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with passing_scratch(warehouse.spark), warehouse.transaction() as txn:
            # Materialize exactly once, even for a skipped batch: stateful queries save their state during execution.
            batch_df = eager_checkpoint(batch_df)
            if txn.mark(name) != batch_marker:
                previous_folders = txn.folders()
                write_batch(txn, batch_df)
                for table, folders in txn.folders().items():
                    if folders != previous_folders.get(table):
                        txn.merge_small_folders(table)
                txn.set_mark(name, batch_marker)

    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
