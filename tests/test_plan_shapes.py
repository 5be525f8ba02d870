"""Tests for physical plan properties that only affect behavior at scale."""

import re
import uuid
from contextlib import suppress

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from clinisort.cli import REPORTS
from clinisort.jobs.loading import append_records
from clinisort.jobs.scoring import _score_records
from clinisort.models.classifier import Classifier
from clinisort.models.files import load_model, load_vocabulary
from clinisort.models.recurrent import Recurrent
from clinisort.operators import sizing
from clinisort.operators.lineage import with_ground_truth
from clinisort.operators.numbering import with_serial_id
from clinisort.operators.predictions import with_previous_prediction
from clinisort.operators.validation import validate_records
from clinisort.plans import corpus, dashboard, features, monitoring
from clinisort.sources.scratch import get_checkpoint_folder
from tests.comparison import collect_sorted_rows
from tests.sessions import configured


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling small-input repartitioning and automatic broadcast joins."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 0)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("report", REPORTS)
def test_reports_have_no_cross_joins_or_python_udfs(spark, awkward, plan_of, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow",
        plan_of(report(spark, awkward)),
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (corpus.clean_texts, 0),
        (corpus.word_counts, 1),
        (features.seeded_shuffle, 1),
        (features.vocabulary_coverage, 1),
        (monitoring.unstable_records, 1),
    ],
)
def test_number_of_shuffles(spark, awkward, plan_of, query, expected):
    assert count_shuffles(plan_of(query(spark, awkward))) == expected


def count_shuffled_rows(spark, run) -> int:
    """Count the rows shuffled by all jobs that ``run`` triggers, including jobs started while building a query."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    attempts = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Long sessions evict skipped stages first. Those shuffle nothing, but every completed stage must still be available.
        with suppress(Py4JJavaError):
            attempts.append(status_store.lastStageAttempt(stage_id))
    completed_count = sum(attempt.status().name() == "COMPLETE" for attempt in attempts)
    assert completed_count >= sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


@pytest.mark.parametrize(
    "query", [features.stratified_split, features.build_training_set]
)
def test_splitting_and_encoding_shuffle_only_aggregated_counts(
    spark, tmp_path, plan_of, query
):
    records_df = spark.range(600_000, numPartitions=1).selectExpr(
        "id", "0 AS label_raw", "'gland' AS original_text"
    )
    records_df.write.parquet(str(tmp_path / "raw_records.parquet"))

    def run() -> None:
        result_df = query(spark, str(tmp_path))
        assert count_shuffles(plan_of(result_df)) == 0 and not result_df.isEmpty()

    assert 0 < count_shuffled_rows(spark, run) < 600_000 / 4


def test_scoring_records_with_id_gaps_does_not_shuffle_text(
    spark, awkward, tmp_path, capsys
):
    processed_df = spark.range(0, 90, 3).selectExpr(
        "id", "id AS raw_record_id", "string(id) AS clean_text"
    )
    processed_df.write.parquet(f"{tmp_path}/p")
    raw_df = spark.range(90).selectExpr("id", "0 AS label_raw")
    _score_records(
        spark.read.parquet(f"{tmp_path}/p"),
        raw_df,
        load_model(spark, awkward),
        [],
        after=0,
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "clean_text" in columns
    ]


@pytest.mark.parametrize("rows", [6_000, 60_000])
def test_network_scoring_bounds_rows_per_task(spark, awkward, rows):
    class PartitionIdNetwork(Recurrent):
        def predict_lengths(self, weights, sequences, lengths):
            return np.full(
                (len(lengths), len(sequences), 3), TaskContext.get().partitionId()
            )

    network = PartitionIdNetwork(16, 16, 8, 8)
    model = Classifier(
        network,
        load_vocabulary(spark, awkward),
        network.initial_weights(9, np.random.default_rng(5)),
    )
    processed_df = spark.range(rows, numPartitions=1).selectExpr(
        "id", "id AS raw_record_id", "'gland' AS clean_text"
    )
    scored_df = _score_records(
        processed_df,
        spark.range(rows).selectExpr("id", "0 AS label_raw"),
        model,
        [],
        after=0,
    )
    rows_per_task = [n for _, n in scored_df.groupBy("p_lung").count().collect()]
    assert sum(rows_per_task) == rows and max(rows_per_task) <= 5_000


def test_prediction_comparison_bounds_rows_per_task(spark):
    predictions_df = spark.range(1_200_000).selectExpr(
        "id",
        "id DIV 8 AS processed_record_id",
        "string(id % 8) AS run_id",
        "timestamp(id) AS predicted_at",
        "id AS n",
    )
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2"}
    ):
        lagged_df = with_previous_prediction(predictions_df, ["n"]).selectExpr(
            "spark_partition_id() AS task", "n - previous_n AS gap"
        )
        rows_per_task = [n for _, n in lagged_df.groupBy("task").sum("gap").collect()]
    assert sum(rows_per_task) == 1_050_000 and max(rows_per_task) < 250_000


def test_ground_truth_join_splits_skewed_partition(spark, plan_of, many_partitions):
    predictions_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 5 = 0, id % 1000, 7) AS processed_record_id"
    )
    records_df = spark.range(1000).selectExpr(
        "id", "id AS raw_record_id", "0 AS label_raw", "'' AS label_name"
    )
    size_settings = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    with configured(
        spark, {f"spark.sql.adaptive.{setting}": "20k" for setting in size_settings}
    ):
        labeled_df = with_ground_truth(
            predictions_df, records_df, records_df.drop("raw_record_id")
        )
        assert labeled_df.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true) [processed_record_id" in plan_of(labeled_df)


def test_numbering_and_scoring_contiguous_keys_does_not_shuffle(
    spark, awkward, plan_of
):
    records_df = spark.range(5, 50).selectExpr("id AS key", "'gland' AS clean_text")
    plan = plan_of(load_model(spark, awkward).score(with_serial_id(records_df, "key")))
    assert count_shuffles(plan) == 0 and plan.count("ArrowEvalPython") == 1


def test_numbering_keys_with_gaps_does_not_shuffle(spark, plan_of):
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(-1100, -900),
            *range(-5, 3000, 7),
            62,
            63,
            64,
            1023,
            1024,
            2**40,
        }
    )
    rows = [(part, key) for part in ("a", "z", "é") for key in keys]
    descending_df = spark.createDataFrame(rows[::-1], "part string, key long")
    numbered_df = with_serial_id(descending_df, "key", major=["part"], after=9)
    assert count_shuffles(plan_of(numbered_df)) == 0
    assert collect_sorted_rows(numbered_df, "id", "part", "key") == [
        (row_id, *row) for row_id, row in enumerate(rows, 10)
    ]


def test_duplicate_keys_get_distinct_serial_ids(spark):
    numbered_df = with_serial_id(
        spark.createDataFrame([(3,), (3,), (70,), (5000,)], "key long"), "key"
    )
    assert collect_sorted_rows(numbered_df, "id", "key") == [
        (1, 3),
        (2, 3),
        (3, 70),
        (4, 5000),
    ]


def test_load_shuffles_only_aggregated_counts(spark, warehouse):
    source_df = spark.range(0, 90_000, 3, 4).selectExpr(
        *(
            f"concat(id % 2, '.csv') AS {name}"
            for name in ("source_file", "object_key", "part")
        ),
        *(f"string(NULL) AS {name}" for name in ("fault", "detail")),
        "id AS row_id",
        "IF(id % 10 = 0, NULL, 'gland') AS medical_abstract",
        "'0' AS condition_label",
        "timestamp(0) AS arrived_at",
    )
    assert (
        0
        < count_shuffled_rows(
            spark,
            lambda: append_records(warehouse, validate_records(source_df, ["NA"])),
        )
        < 1_000
    )
    assert collect_sorted_rows(warehouse.read("raw_records"), "id") == [
        (row_id,) for row_id in range(1, 27_001)
    ]


def test_confident_errors_applies_partial_top_k_before_shuffle(
    spark, awkward, plan_of, nothing_is_small
):
    assert re.search(
        "WindowGroupLimit .*Partial",
        plan_of(monitoring.confident_errors(spark, awkward)),
    )


def test_run_filter_is_pushed_down_and_text_column_is_pruned(spark, awkward, plan_of):
    plan = plan_of(dashboard.confusion_matrix(spark, awkward))
    assert "EqualTo(run_id," in plan and "original_text" not in plan


@pytest.mark.parametrize(
    "query", [corpus.clean_texts, corpus.word_counts, features.encode_sequences]
)
def test_text_is_tokenized_once(spark, awkward, plan_of, query):
    assert plan_of(query(spark, awkward)).count("split(lower(") == 1


def test_lookup_join_distributes_skewed_key_across_tasks(
    spark, nothing_is_small, many_partitions
):
    skewed_df = spark.range(40_000).selectExpr("id", "IF(id < 36000, 0, id) AS file")
    joined_df = sizing.lookup_join(
        skewed_df, skewed_df.select("file").distinct(), "file", "inner", "id"
    )
    rows_per_task = [
        n
        for _, n in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) < 6_000


def test_cluster_requires_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)


def test_local_checkpoint_folder_warns_on_cluster(spark, monkeypatch):
    get_checkpoint_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.warns(UserWarning, match="every machine mounts it"):
        get_checkpoint_folder(spark)
