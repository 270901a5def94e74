"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from feedgauge.plans import (
    ab_studies_sql,
    alerts_sql,
    campaigns_sql,
    experiments_sql,
    forecasts_sql,
    ingest_sql,
    metrics_sql,
    reports_sql,
    retention_sql,
)
from feedgauge.streaming import results_sql
from tests.support import assert_same_rows, submit_selected_jobs, run_sql

REFERENCE_QUERIES = {
    "retention_by_source": retention_sql.RETENTION_BY_SOURCE,
    "retention_cohort_week": retention_sql.RETENTION_COHORT_WEEK,
    "retention_matrix": retention_sql.RETENTION_MATRIX,
    "retention_curve_dense": retention_sql.RETENTION_CURVE_DENSE,
    "retention_by_segment": retention_sql.RETENTION_BY_SEGMENT,
    "campaign_cohort_retention": retention_sql.CAMPAIGN_COHORT_RETENTION,
    "experiment_retention": retention_sql.EXPERIMENT_RETENTION,
    "cohort_table_upsert": retention_sql.COHORT_TABLE,
    "weekly_audience": retention_sql.WEEKLY_AUDIENCE,
    "weekly_audience_by_product": retention_sql.WEEKLY_AUDIENCE_BY_PRODUCT,
    "user_week_calendar": retention_sql.USER_WEEK_CALENDAR,
    "lapsed_users": retention_sql.LAPSED_USERS,
    "experiment_user_metrics": experiments_sql.EXPERIMENT_USER_METRICS,
    "experiment_units_preview": experiments_sql.EXPERIMENT_UNITS_PREVIEW,
    "experiment_arm_summary": experiments_sql.EXPERIMENT_ARM_SUMMARY,
    "experiment_balance_check": experiments_sql.EXPERIMENT_BALANCE,
    "experiment_t_tests": experiments_sql.EXPERIMENT_T_TESTS,
    "experiment_variance_test": experiments_sql.EXPERIMENT_VARIANCE_TEST,
    "experiment_rank_test": experiments_sql.EXPERIMENT_RANK_TEST,
    "experiment_scorecard": experiments_sql.EXPERIMENT_SCORECARD,
    "ctr_histogram": experiments_sql.CTR_HISTOGRAM,
    "smoothed_user_ctr": experiments_sql.SMOOTHED_USER_CTR,
    "linearized_user_likes": experiments_sql.LINEARIZED_USER_LIKES,
    "bucket_ctr_metrics": experiments_sql.BUCKET_CTR_METRICS,
    "bucket_tests": experiments_sql.BUCKET_TESTS,
    "metric_sensitivity": experiments_sql.METRIC_SENSITIVITY,
    "experiment_segment_effects": experiments_sql.EXPERIMENT_SEGMENT_EFFECTS,
    "experiment_daily_progress": experiments_sql.EXPERIMENT_DAILY_PROGRESS,
    "ab_ctr_analysis": ab_studies_sql.AB_CTR_ANALYSIS,
    "ab_linearized_analysis": ab_studies_sql.AB_LINEARIZED_ANALYSIS,
    "daily_report_load": reports_sql.REPORT_AFTER_NIGHTLY_LOAD,
    "daily_report_backfill": reports_sql.DAILY_REPORT,
    "daily_report_late_restatement": reports_sql.RESTATED_REPORT_ROWS,
    "stored_report_repair": reports_sql.REPAIRED_REPORT,
    "user_activity_daily": reports_sql.USER_ACTIVITY_DAILY,
    "user_messages_daily": reports_sql.USER_MESSAGES_DAILY,
    "daily_digest": metrics_sql.DAILY_DIGEST,
    "segment_digests": metrics_sql.SEGMENT_DIGESTS,
    "kpi_chart_series": metrics_sql.KPI_CHART_SERIES,
    "daily_engagement": metrics_sql.DAILY_ENGAGEMENT,
    "intraday_metrics": metrics_sql.INTRADAY_METRICS,
    "anomaly_alert_run": alerts_sql.LATEST_ALERT_CHECKS,
    "anomaly_bands": alerts_sql.ANOMALY_BANDS,
    "alert_replay": alerts_sql.ALERT_REPLAY,
    "segment_alerts": alerts_sql.SEGMENT_ALERTS,
    "alert_threshold_sweep": alerts_sql.ALERT_THRESHOLD_SWEEP,
    "campaign_mean_baseline_impact": campaigns_sql.CAMPAIGN_MEAN_BASELINE_IMPACT,
    "hourly_activity": forecasts_sql.HOURLY_ACTIVITY,
    "hourly_correlation": forecasts_sql.HOURLY_CORRELATION,
    "damped_trend_smoothing": forecasts_sql.DAMPED_TREND_SMOOTHING,
    "forecast_baseline_scores": forecasts_sql.FORECAST_BASELINE_SCORES,
    "backtest_folds": forecasts_sql.BACKTEST_FOLDS,
    "backtest_baseline_scores": forecasts_sql.BACKTEST_BASELINE_SCORES,
    "event_logs_load": ingest_sql.LOG_LOAD_ACCOUNT,
    "feed_exports_ingest": ingest_sql.EXPORTED_FEED_ROWS,
    "export_type_inference": ingest_sql.EXPORT_COLUMN_TYPES,
    "warehouse_query_read": ingest_sql.USER_TOTALS,
    "stream_feed_intraday": results_sql.FEED_INTRADAY,
    "stream_intraday_closed": results_sql.CLOSED_INTRADAY,
    "stream_alerts": results_sql.CLOSED_BUCKET_ALERTS,
    "stream_alert_charts": results_sql.CLOSED_BUCKET_ALERT_CHARTS,
    "stream_daily_report": reports_sql.DAILY_REPORT,
    "stream_experiment_monitor": results_sql.EXPERIMENT_MONITOR,
    "stream_cohort_retention": results_sql.FIRST_WEEK_RETENTION,
    "stream_message_exports": results_sql.MESSAGE_EXPORT_ACCOUNT,
}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    yield from submit_selected_jobs(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark_far_from_utc, awkward):
    yield from submit_selected_jobs(request, spark_far_from_utc, awkward)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_sample_data(on_sample, sample, name):
    assert_same_rows(on_sample[name].result(), run_sql(sample, REFERENCE_QUERIES[name]))


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_edge_cases_in_non_utc_session(on_awkward, awkward, name):
    assert_same_rows(
        on_awkward[name].result(), run_sql(awkward, REFERENCE_QUERIES[name])
    )
