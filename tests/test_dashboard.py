"""Tests for dashboard parameters and user-supplied SELECT statements."""

import pytest
from pyspark.errors import ParseException

from clinisort.plans.dashboard import run_predictions_view, run_select
from tests.comparison import collect_sorted_rows
from tests.datasets import EDGE_CASE_TABLES


def test_predictions_view_filters_by_run_and_class_and_sorts_by_id(spark, awkward):
    rows = run_predictions_view(spark, awkward, "it's ${x}", ["Colon Cancer"]).collect()
    expected = [
        prediction_id
        for prediction_id, record_id, run_id, _, class_name, *_ in EDGE_CASE_TABLES[
            "predictions"
        ]
        if (run_id, class_name) == ("it's ${x}", "Colon Cancer")
        and record_id not in (13, 404)
    ]
    assert expected and [row.prediction_id for row in rows] == sorted(expected)
    assert run_predictions_view(spark, awkward, class_names=[]).isEmpty()


@pytest.mark.parametrize(
    "value, expected", [("it's ${x}", 1), ("x' OR '1' = '1", 0), ("007", 1)]
)
def test_parameters_are_bound_as_literals(spark, awkward, value, expected):
    count_df = run_select(
        spark,
        awkward,
        "SELECT count(*) FROM run_history WHERE run_id = :run;",
        {"run": value},
    )
    assert collect_sorted_rows(count_df) == [(expected,)]


def test_run_select_accepts_arbitrary_query_and_leaves_no_temp_views(spark, awkward):
    statement = "WITH ids AS (SELECT id FROM raw_records) SELECT id, '{a}' FROM ids ORDER BY id DESC -- newest first"
    expected = [(row[0], "{a}") for row in reversed(EDGE_CASE_TABLES["raw_records"])]
    assert [
        tuple(row) for row in run_select(spark, awkward, statement).collect()
    ] == expected
    assert not spark.catalog.tableExists("raw_records")


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE raw_records", "INSERT INTO run_history SELECT 1", "SET a = 1"],
)
def test_rejects_non_select_statements(spark, awkward, statement):
    with pytest.raises(ParseException):
        run_select(spark, awkward, statement)


@pytest.mark.parametrize(
    "ending", ["", ";", "; -- it's a note", " /* ; */ ; /* end */\n-- really;"]
)
def test_allows_comments_after_trailing_semicolon(spark, awkward, ending):
    assert collect_sorted_rows(
        run_select(spark, awkward, f"SELECT 'it\\'s; -- text'{ending}")
    ) == [("it's; -- text",)]
