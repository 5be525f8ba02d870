"""Compare every plan that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

import pytest

from clinisort.plans import (
    audits,
    audits_sql,
    corpus,
    corpus_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    storage,
    storage_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_PLAN = {
    ingestion.ingest_metrics: ingestion_sql.INGEST_METRICS,
    ingestion.invalid_labels: ingestion_sql.INVALID_LABELS,
    ingestion.append_raw_records: ingestion_sql.APPEND_RAW_RECORDS,
    storage.list_objects: storage_sql.LIST_OBJECTS,
    storage.backup_raw_files: storage_sql.BACKUP_RAW_FILES,
    storage.verify_backups: storage_sql.VERIFY_BACKUPS,
    storage.fetch_model_files: storage_sql.FETCH_MODEL_FILES,
    storage.export_processed_snapshot: storage_sql.EXPORT_PROCESSED_SNAPSHOT,
    storage.check_run_snapshots: storage_sql.CHECK_RUN_SNAPSHOTS,
    upkeep.create_tables: upkeep_sql.CREATE_TABLES,
    upkeep.preprocess_records: upkeep_sql.PREPROCESS_RECORDS,
    upkeep.resume_preprocessing: upkeep_sql.RESUME_PREPROCESSING,
    upkeep.refresh_cascade: upkeep_sql.REFRESH_CASCADE,
    upkeep.cascade_delete: upkeep_sql.CASCADE_DELETE,
    upkeep.backfill_correctness: upkeep_sql.BACKFILL_CORRECTNESS,
    upkeep.update_run_history: upkeep_sql.UPDATE_RUN_HISTORY,
    corpus.clean_texts: corpus_sql.CLEAN_TEXTS,
    corpus.preprocess_metrics: corpus_sql.PREPROCESS_METRICS,
    corpus.word_counts: corpus_sql.WORD_COUNTS,
    corpus.first_record_per_class: corpus_sql.FIRST_RECORD_PER_CLASS,
    features.fit_vocabulary: features_sql.FIT_VOCABULARY,
    features.encode_sequences: features_sql.ENCODE_SEQUENCES,
    features.build_training_set: features_sql.BUILD_TRAINING_SET,
    features.vocabulary_coverage: features_sql.VOCABULARY_COVERAGE,
    features.vocabulary_changes: features_sql.VOCABULARY_CHANGES,
    scoring.score_records: scoring_sql.SCORE_RECORDS,
    scoring.resume_scoring: scoring_sql.RESUME_SCORING,
    scoring.replace_run_predictions: scoring_sql.REPLACE_RUN_PREDICTIONS,
    scoring.classify_texts: scoring_sql.CLASSIFY_TEXTS,
    scoring.naive_bayes_scores: scoring_sql.NAIVE_BAYES_SCORES,
    dashboard.overview_kpis: dashboard_sql.OVERVIEW_KPIS,
    dashboard.label_distribution: dashboard_sql.LABEL_DISTRIBUTION,
    dashboard.recent_runs: dashboard_sql.RECENT_RUNS,
    dashboard.scored_run_ids: dashboard_sql.SCORED_RUN_IDS,
    dashboard.run_predictions_view: dashboard_sql.RUN_PREDICTIONS_VIEW,
    dashboard.run_accuracy_summary: dashboard_sql.RUN_ACCURACY_SUMMARY,
    dashboard.accuracy_trend: dashboard_sql.ACCURACY_TREND,
    dashboard.confusion_counts: dashboard_sql.CONFUSION_COUNTS,
    dashboard.confusion_matrix: dashboard_sql.CONFUSION_MATRIX,
    dashboard.class_probability_ranking: dashboard_sql.CLASS_PROBABILITY_RANKING,
    dashboard.adhoc_report: dashboard_sql.ACCURACY_BY_FILE,
    monitoring.class_metrics: monitoring_sql.CLASS_METRICS,
    monitoring.confidence_calibration: monitoring_sql.CONFIDENCE_CALIBRATION,
    monitoring.confident_errors: monitoring_sql.CONFIDENT_ERRORS,
    monitoring.latest_predictions: monitoring_sql.LATEST_PREDICTIONS,
    monitoring.prediction_drift: monitoring_sql.PREDICTION_DRIFT,
    monitoring.unstable_records: monitoring_sql.UNSTABLE_RECORDS,
    monitoring.evaluate_outputs: monitoring_sql.EVALUATE_OUTPUTS,
    monitoring.compare_rescored_runs: monitoring_sql.COMPARE_RESCORED_RUNS,
    audits.orphan_records: audits_sql.ORPHAN_RECORDS,
    audits.repeated_prediction_keys: audits_sql.REPEATED_PREDICTION_KEYS,
    audits.run_reconciliation: audits_sql.RUN_RECONCILIATION,
    audits.run_health: audits_sql.RUN_HEALTH,
}

# Plans that choose between a broadcast and a fallback strategy based on input size.
SIZE_DEPENDENT_PLANS = [
    ingestion.append_raw_records,
    upkeep.resume_preprocessing,
    upkeep.cascade_delete,
    upkeep.backfill_correctness,
    corpus.first_record_per_class,
    scoring.resume_scoring,
    scoring.replace_run_predictions,
    monitoring.confident_errors,
    monitoring.compare_rescored_runs,
    monitoring.prediction_drift,
    monitoring.unstable_records,
]


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, plan, folder):
    assert_matches_sql(plan(spark, folder), folder, SQL_BY_PLAN[plan])


@pytest.mark.parametrize("plan", SIZE_DEPENDENT_PLANS)
def test_plan_matches_reference_sql_with_large_input_strategy(
    spark, plan, awkward, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("clinisort.jobs.maintenance.MAX_DROPPED_RUNS", 0)
    assert_matches_sql(plan(spark, awkward), awkward, SQL_BY_PLAN[plan])
