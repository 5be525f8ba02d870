"""Read tables by name from a data folder: either a warehouse or a folder of ``NAME.parquet`` exports."""

from pyspark.sql import DataFrame, SparkSession

from clinisort.schemas import get_schema_ddl
from clinisort.sources.files import exists, qualify_path
from clinisort.sources.scratch import new_scratch_folder
from clinisort.sources.warehouse import Warehouse


def export_path(spark: SparkSession, folder: str, table_name: str) -> str:
    """Return the URI of a table's Parquet export in a data folder."""
    return f"{qualify_path(spark, folder)}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from an export are null."""
    return read_tables(spark, folder, table_name)[0]


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read several tables. Warehouse tables are read in a single transaction, so their IDs are consistent."""
    with Warehouse(spark, folder).transaction() as txn:
        paths = {
            table_name: export_path(spark, txn.root, table_name)
            for table_name in table_names
        }
        return [
            (
                spark.read.schema(get_schema_ddl(table_name)).parquet(path)
                if exists(path)
                else txn.read(table_name)
            )
            for table_name, path in paths.items()
        ]


def create_working_copy(
    spark: SparkSession, folder: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the folder's tables, so a job can run without modifying the originals."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    for table_name in table_names:
        path = export_path(spark, folder, table_name)
        if exists(path):
            warehouse.adopt(table_name, path)
        else:
            warehouse.replace(table_name, read_table(spark, folder, table_name))
    return warehouse
