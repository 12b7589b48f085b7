"""Every query with reference SQL returns the same rows as DuckDB running that SQL,
on the regular tables and on the odd copy with NULLs, NaN and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views
from txnscore.plans import cleaning, labels, monitoring, pickups, scoring, training, transfer_reports
from txnscore.streaming import jobs as streaming

CASES = [
    (transfer_reports.fraud_class_counts, transfer_reports.FRAUD_CLASS_COUNTS_SQL),
    (transfer_reports.fraud_class_share, transfer_reports.FRAUD_CLASS_SHARE_SQL),
    (transfer_reports.transfer_hour_histogram, transfer_reports.TRANSFER_HOUR_HISTOGRAM_SQL),
    (transfer_reports.flagged_accuracy, transfer_reports.FLAGGED_ACCURACY_SQL),
    (transfer_reports.flagged_vs_fraud_confusion, transfer_reports.FLAGGED_VS_FRAUD_CONFUSION_SQL),
    (transfer_reports.fraud_rate_by_type, transfer_reports.FRAUD_RATE_BY_TYPE_SQL),
    (transfer_reports.daily_transfer_volume, transfer_reports.DAILY_TRANSFER_VOLUME_SQL),
    (transfer_reports.missing_value_profile, transfer_reports.MISSING_VALUE_PROFILE_SQL),
    (transfer_reports.unknown_type_report, transfer_reports.UNKNOWN_TYPE_REPORT_SQL),
    (transfer_reports.top_fraud_destinations, transfer_reports.TOP_FRAUD_DESTINATIONS_SQL),
    (transfer_reports.account_activity_summary, transfer_reports.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (cleaning.require_transfer_columns, cleaning.REQUIRE_TRANSFER_COLUMNS_SQL),
    (cleaning.drop_incomplete_transfers, cleaning.DROP_INCOMPLETE_TRANSFERS_SQL),
    (cleaning.select_model_features, cleaning.SELECT_MODEL_FEATURES_SQL),
    (cleaning.drop_label_for_scoring, cleaning.DROP_LABEL_FOR_SCORING_SQL),
    (cleaning.encode_transfer_type, cleaning.ENCODE_TRANSFER_TYPE_SQL),
    (cleaning.decode_fraud_label, cleaning.DECODE_FRAUD_LABEL_SQL),
    (cleaning.deduplicate_transfers, cleaning.DEDUPLICATE_TRANSFERS_SQL),
    (cleaning.fetch_transfer_preview, cleaning.FETCH_TRANSFER_PREVIEW_SQL),
    (cleaning.quarantine_bad_transfers, cleaning.QUARANTINE_BAD_TRANSFERS_SQL),
    (cleaning.feed_replay_profile, cleaning.FEED_REPLAY_PROFILE_SQL),
    (training.split_shapes, training.SPLIT_SHAPES_SQL),
    (labels.latest_fraud_labels, labels.LATEST_FRAUD_LABELS_SQL),
    (labels.label_reversal_rate, labels.LABEL_REVERSAL_RATE_SQL),
    (labels.attach_fraud_labels, labels.ATTACH_FRAUD_LABELS_SQL),
    (labels.fraud_report_agreement, labels.FRAUD_REPORT_AGREEMENT_SQL),
    (pickups.lowercase_pickup_columns, pickups.LOWERCASE_PICKUP_COLUMNS_SQL),
    (pickups.parse_pickup_times, pickups.PARSE_PICKUP_TIMES_SQL),
    (pickups.pickup_hour_of_day, pickups.PICKUP_HOUR_OF_DAY_SQL),
    (pickups.pickups_at_hour, pickups.PICKUPS_AT_HOUR_SQL),
    (pickups.hourly_pickup_activity, pickups.HOURLY_PICKUP_ACTIVITY_SQL),
    (pickups.pickup_grid_at_hour, pickups.PICKUP_GRID_AT_HOUR_SQL),
    (pickups.pickup_date_hour_matrix, pickups.PICKUP_DATE_HOUR_MATRIX_SQL),
    (pickups.pickups_by_base_and_hour, pickups.PICKUPS_BY_BASE_AND_HOUR_SQL),
    (monitoring.fraud_account_rings, monitoring.FRAUD_ACCOUNT_RINGS_SQL),
    (monitoring.feature_drift, monitoring.FEATURE_DRIFT_SQL),
    (scoring.export_results_csv, cleaning.DECODE_FRAUD_LABEL_SQL),
    (streaming.stream_step_volume, streaming.STREAM_STEP_VOLUME_SQL),
    (streaming.stream_hourly_pickups, pickups.HOURLY_PICKUP_ACTIVITY_SQL),
    (streaming.stream_latest_fraud_labels, labels.LATEST_FRAUD_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(job(spark, source), duck_views(source).sql(sql))
