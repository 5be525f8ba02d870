"""Warehouse tables stored as immutable Parquet folders, with a manifest that lists the current ones.

A job writes new folders and then atomically replaces the manifest, ``state.json``. Readers therefore see all of
a job's changes or none, across tables, and a job can safely read the table it is about to overwrite.
"""

from __future__ import annotations

import copy
import json
import math
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.literals import sql_in_condition
from clinisort.schemas import CORE_TABLES, DEPENDENT_TABLES, SCHEMAS, get_schema_ddl
from clinisort.sources.files import (
    list_entries,
    exists,
    qualify_path,
    read_bytes,
    write_bytes,
)

# Number of similarly sized folders that triggers a merge. Applies to folders below COMPACTION_THRESHOLD_ROWS.
MERGED_FOLDERS = 8
COMPACTION_THRESHOLD_ROWS = 10_000_000
# Maximum number of dropped runs to filter out at read time. Above this, the folder is rewritten.
MAX_DROPPED_RUNS = 1_000

_commit_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Another job changed the same table while this one was running."""


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from storage, and the metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


class Warehouse:
    """The tables under one root folder. Supports a single writer application and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._state_file = f"{self.root}/state.json"
        self._draft: dict | None = None

    def _state(self) -> dict:
        if self._draft is not None:
            return self._draft
        if exists(self._state_file):
            return json.loads(read_bytes(self._state_file))
        return {"tables": {}, "marks": {}}

    def _table(self, name: str) -> dict:
        try:
            return self._state()["tables"][name]
        except KeyError:
            raise FileNotFoundError(
                f"There is no table {name} in {self.root}"
            ) from None

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a view that reads its own writes and commits them atomically if the block exits without error.

        A nested transaction started on this view joins the outer one.
        """
        if self._draft is not None:
            yield self
            return
        before = self._state()
        txn = copy.copy(self)
        txn._draft = copy.deepcopy(before)
        yield txn
        self._publish(before, txn._draft)

    def _publish(self, before: dict, after: dict) -> None:
        if after == before:
            return
        with _commit_lock:
            current = self._state()
            for section, values in after.items():
                for name, value in values.items():
                    if value == before[section].get(name):
                        continue
                    if current[section].get(name) != before[section].get(name):
                        raise ConcurrentModificationError(
                            f"{name} in {self.root} was changed by another job"
                        )
                    current[section][name] = value
            write_bytes(self._state_file, json.dumps(current, indent=1).encode())

    def tables(self) -> list[str]:
        """Return the names of the existing tables."""
        return list(self._state()["tables"])

    def create_tables(self, names: Collection[str] = CORE_TABLES) -> list[str]:
        """Create an empty table for each name that does not exist yet, and return the names created."""
        with self.transaction() as txn:
            created = [name for name in names if name not in txn.tables()]
            for name in created:
                txn._reset(name)
        return created

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a new table. The data is never copied or modified."""
        with self.transaction() as txn:
            if name in txn.tables():
                raise ValueError(f"{self.root} already has a table {name}")
            folder = {
                "path": qualify_path(self.spark, path),
                "run_id": None,
                "dropped_runs": [],
            }
            txn._draft["tables"][name] = {"folders": [folder], "last_id": None}

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table with its declared schema. Later changes don't affect the result."""
        return self._read(name, self._table(name)["folders"])

    def _read(self, name: str, folders: list[dict]) -> DataFrame:
        paths = defaultdict(list)
        for folder in folders:
            paths[tuple(folder["dropped_runs"])].append(folder["path"])
        if not paths:
            columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in SCHEMAS[name].items()
            )
            return self.spark.sql(f"SELECT {columns} WHERE false")
        return reduce(
            DataFrame.union,
            [self._scan(name, group, runs) for runs, group in paths.items()],
        )

    def _scan(
        self, name: str, paths: list[str], dropped_runs: Collection[str] = ()
    ) -> DataFrame:
        # Managed folders use paths relative to the root so the warehouse can be moved; external ones use full URIs.
        uris = [path if ":" in path else f"{self.root}/{path}" for path in paths]
        df = self.spark.read.schema(get_schema_ddl(name)).parquet(*uris)
        return (
            df.filter(f"NOT {sql_in_condition('run_id', dropped_runs)}")
            if dropped_runs
            else df
        )

    def last_id(self, name: str) -> int:
        """Return the highest id assigned since the table was last rebuilt, or 0 if there is none."""
        stored_id = self._table(name)["last_id"]
        return (
            self.read(name).selectExpr("coalesce(max(id), 0)").first()[0]
            if stored_id is None
            else stored_id
        )

    def append(
        self, name: str, rows: DataFrame, run_id: str | None = None, **figures: Column
    ) -> WriteResult:
        """Append rows and compute the aggregate metrics in ``figures`` in the same pass.

        Pass ``run_id`` if all rows belong to that run, so ``drop_runs`` can exclude the whole folder.
        """
        path = f"{name}/{uuid.uuid4().hex}"
        columns = SCHEMAS[name]
        figures |= {
            "_count": F.expr("count(1)"),
            "_last": F.expr("max(id)" if "id" in columns else "0"),
        }
        observation = Observation()
        with self.transaction() as txn:
            table = txn._table(name)
            (
                rows.selectExpr(
                    *(
                        f"CAST({column} AS {dtype}) AS {column}"
                        for column, dtype in columns.items()
                    )
                )
                .observe(
                    observation,
                    *(
                        metric.alias(metric_name)
                        for metric_name, metric in figures.items()
                    ),
                )
                .write.parquet(f"{self.root}/{path}")
            )
            metrics = observation.get
            count = metrics.pop("_count")
            last_id = metrics.pop("_last")
            if count:
                table["folders"].append(
                    {"path": path, "run_id": run_id, "dropped_runs": [], "rows": count}
                )
                if table["last_id"] is not None:
                    table["last_id"] = max(table["last_id"], last_id)
        return WriteResult(self._scan(name, [path]), count, metrics)

    def replace(self, name: str, rows: DataFrame) -> WriteResult:
        """Overwrite the table with ``rows``. Dependent tables are unchanged and ids are not reused."""
        with self.transaction() as txn:
            txn._reset(
                name,
                (
                    txn.last_id(name)
                    if name in txn.tables() and "id" in SCHEMAS[name]
                    else 0
                ),
            )
            return txn.append(name, rows)

    def truncate(self, name: str) -> None:
        """Truncate the table and reset its id sequence. Cascades to dependent tables, which reference those ids."""
        with self.transaction() as txn:
            for table in (name, *DEPENDENT_TABLES.get(name, ())):
                txn._reset(table)

    def _reset(self, name: str, last_id: int = 0) -> None:
        self._draft["tables"][name] = {"folders": [], "last_id": last_id}

    def drop_runs(self, run_ids: Collection[str]) -> None:
        """Soft-delete a small number of runs from ``predictions`` without rewriting the others."""
        with self.transaction() as txn:
            table = txn._table("predictions")
            table["last_id"] = txn.last_id("predictions")
            table["folders"] = [
                folder for folder in table["folders"] if folder["run_id"] not in run_ids
            ]
            for folder in table["folders"]:
                if folder["run_id"] is None:
                    folder["dropped_runs"] = sorted({*folder["dropped_runs"], *run_ids})

    def drop_from_history(self, run_ids: Collection[str]) -> None:
        """Soft-delete a few runs from ``run_history``. Only folders containing them are marked; none is rewritten."""
        with self.transaction() as txn:
            folders = txn._table("run_history")["folders"]
            scans = [
                txn._read("run_history", [entry]).select("run_id", F.lit(i))
                for i, entry in enumerate(folders)
            ]
            if scans:
                matches_df = (
                    reduce(DataFrame.union, scans)
                    .filter(sql_in_condition("run_id", run_ids))
                    .distinct()
                )
                for run_id, i in matches_df.collect():
                    folders[i]["dropped_runs"].append(run_id)

    def merge_small_folders(self, name: str) -> None:
        """Run size-tiered compaction to limit a table's folder count and dropped-run lists as appends accumulate.

        Only similarly sized folders are merged, so each row is rewritten a logarithmic number of times.
        """
        with self.transaction() as txn:
            table = txn._table(name)
            folders_by_tier = defaultdict(list)
            for folder in table["folders"]:
                n_rows = folder.get("rows", COMPACTION_THRESHOLD_ROWS)
                tier = (
                    int(math.log(n_rows, MERGED_FOLDERS))
                    if n_rows < COMPACTION_THRESHOLD_ROWS
                    else folder["path"]
                )
                folders_by_tier[folder["run_id"], tier].append(folder)
            for (run_id, _), folders in folders_by_tier.items():
                n_dropped_runs = sum(len(folder["dropped_runs"]) for folder in folders)
                if len(folders) >= MERGED_FOLDERS or n_dropped_runs > MAX_DROPPED_RUNS:
                    table["folders"] = [
                        folder for folder in table["folders"] if folder not in folders
                    ]
                    txn.append(name, txn._read(name, folders).hint("rebalance"), run_id)

    def folders(self) -> dict[str, list[str]]:
        """Return the current folder paths of each table."""
        tables = self._state()["tables"]
        return {
            name: [folder["path"] for folder in table["folders"]]
            for name, table in tables.items()
        }

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many small appends into a single folder."""
        with self.transaction() as txn:
            txn.replace(name, txn.read(name))

    def superseded_folders(self) -> list[str]:
        """List folders that no table references. They are not deleted here, as readers may still need them."""
        tables = self.folders()
        active_paths = {path for paths in tables.values() for path in paths}
        all_paths = {
            f"{name}/{entry}"
            for name in tables
            for entry, _ in list_entries(f"{self.root}/{name}")
        }
        return [f"{self.root}/{path}" for path in sorted(all_paths - active_paths)]

    def mark(self, name: str) -> Any:
        """Return the progress marker stored under ``name``, or None."""
        return self._state()["marks"].get(name)

    def set_mark(self, name: str, value: Any) -> None:
        """Store a progress marker. Inside a transaction, it is committed atomically with the rows it describes."""
        with self.transaction() as txn:
            txn._draft["marks"][name] = value
