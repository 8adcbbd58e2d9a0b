"""Every job that has a DuckDB statement of its result is compared with it.

The odd tables hold nulls, repeated rows and repeated keys; sf0.01 is the
regular small scale.
"""

import os

import pytest

from riskframe.plans import applicants as A
from riskframe.plans import cohorts as C
from riskframe.plans import history as H
from riskframe.plans import profiling as P
from riskframe.plans import repayment as R
from riskframe.plans import selection as S
from riskframe.plans import serving as V
from riskframe.plans import statistics as T
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (A.flag_encoding, A.FLAG_ENCODING_SQL),
    (A.application_derived_ratios, A.APPLICATION_DERIVED_RATIOS_SQL),
    (A.absolute_day_columns, A.ABSOLUTE_DAY_COLUMNS_SQL),
    (A.dense_client_numbering, A.DENSE_CLIENT_NUMBERING_SQL),
    (A.batch_scoring, A.BATCH_SCORING_SQL),
    (A.credit_decision, A.CREDIT_DECISION_SQL),
    (A.refusal_reason_codes, A.REFUSAL_REASON_CODES_SQL),
    (A.score_by_id, A.SCORE_BY_ID_SQL),
    (A.one_hot_encoding, A.ONE_HOT_ENCODING_SQL),
    (A.ordinal_encoding, A.ORDINAL_ENCODING_SQL),
    (A.standard_scaling, A.STANDARD_SCALING_SQL),
    (A.median_imputation, A.MEDIAN_IMPUTATION_SQL),
    (A.mode_imputation, A.MODE_IMPUTATION_SQL),
    (A.train_validation_split, A.TRAIN_VALIDATION_SPLIT_SQL),
    (H.bureau_credit_summary, H.BUREAU_CREDIT_SUMMARY_SQL),
    (H.history_numeric_means, H.HISTORY_NUMERIC_MEANS_SQL),
    (H.history_category_shares, H.HISTORY_CATEGORY_SHARES_SQL),
    (H.history_row_counts, H.HISTORY_ROW_COUNTS_SQL),
    (H.key_relationship_check, H.KEY_RELATIONSHIP_CHECK_SQL),
    (H.orphan_history_rows, H.ORPHAN_HISTORY_ROWS_SQL),
    (H.applicant_feature_table, H.APPLICANT_FEATURE_TABLE_SQL),
    (R.bureau_balance_rollup, R.BUREAU_BALANCE_ROLLUP_SQL),
    (R.delinquency_roll_rates, R.DELINQUENCY_ROLL_RATES_SQL),
    (R.instalment_repayment_behaviour, R.INSTALMENT_REPAYMENT_BEHAVIOUR_SQL),
    (P.column_type_inventory, P.COLUMN_TYPE_INVENTORY_SQL),
    (P.data_profiling_report, P.DATA_PROFILING_REPORT_SQL),
    (P.table_profile, P.TABLE_PROFILE_SQL),
    (P.missing_value_report, P.MISSING_VALUE_REPORT_SQL),
    (P.null_shape_summary, P.NULL_SHAPE_SUMMARY_SQL),
    (P.duplicate_row_detection, P.DUPLICATE_ROW_DETECTION_SQL),
    (P.column_profile, P.COLUMN_PROFILE_SQL),
    (P.high_cardinality_columns, P.HIGH_CARDINALITY_COLUMNS_SQL),
    (P.sparse_column_drop, P.SPARSE_COLUMN_DROP_SQL),
    (P.category_vocabulary_drift, P.CATEGORY_VOCABULARY_DRIFT_SQL),
    (P.value_frequencies, P.VALUE_FREQUENCIES_SQL),
    (P.central_values, P.CENTRAL_VALUES_SQL),
    (P.most_frequent_levels, P.MOST_FREQUENT_LEVELS_SQL),
    (P.raw_table_ingest, P.RAW_TABLE_INGEST_SQL),
    (T.contingency_table, T.CONTINGENCY_TABLE_SQL),
    (T.cramers_v_matrix, T.CRAMERS_V_MATRIX_SQL),
    (T.pearson_correlation_matrix, T.PEARSON_CORRELATION_MATRIX_SQL),
    (T.equal_width_histogram, T.EQUAL_WIDTH_HISTOGRAM_SQL),
    (T.box_plot_stats, T.BOX_PLOT_STATS_SQL),
    (T.kernel_density_by_label, T.KERNEL_DENSITY_BY_LABEL_SQL),
    (T.pairwise_binned_density, T.PAIRWISE_BINNED_DENSITY_SQL),
    (T.confusion_matrix, T.CONFUSION_MATRIX_SQL),
    (T.classification_metrics, T.CLASSIFICATION_METRICS_SQL),
    (T.business_score, T.BUSINESS_SCORE_SQL),
    (T.class_weight_table, T.CLASS_WEIGHT_TABLE_SQL),
    (C.peer_cohort_selection, C.PEER_COHORT_SELECTION_SQL),
    (C.cohort_summary, C.COHORT_SUMMARY_SQL),
    (C.cohort_profile_report, C.COHORT_PROFILE_REPORT_SQL),
    (C.amount_gap_vs_peers, C.AMOUNT_GAP_VS_PEERS_SQL),
    (C.peer_comparison, C.PEER_COMPARISON_SQL),
    (C.decision_report, C.DECISION_REPORT_SQL),
    (C.attribution_long_format, C.ATTRIBUTION_LONG_FORMAT_SQL),
    (S.quantile_binning, S.QUANTILE_BINNING_SQL),
    (S.monotonic_woe_binning, S.MONOTONIC_WOE_BINNING_SQL),
    (S.information_value_ranking, S.INFORMATION_VALUE_RANKING_SQL),
    (S.iv_feature_selection, S.IV_FEATURE_SELECTION_SQL),
    (S.categorical_woe_binning, S.CATEGORICAL_WOE_BINNING_SQL),
    (S.mutual_information_scores, S.MUTUAL_INFORMATION_SCORES_SQL),
    (V.request_log_validation, V.REQUEST_LOG_VALIDATION_SQL),
    (V.score_request_stream, V.SCORE_REQUEST_STREAM_SQL),
    (V.request_decision_stream, V.REQUEST_DECISION_STREAM_SQL),
    (V.score_monitoring, V.SCORE_MONITORING_SQL),
    (V.serving_table_export, V.SERVING_TABLE_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_tables(spark, job, sql):
    folder = os.path.join(data_root(), "odd")
    assert_same(job(spark, folder), duckdb_frame(folder, sql), rel=1e-6)


SMALL_SCALE = [A.flag_encoding, H.bureau_credit_summary, H.history_category_shares,
               C.decision_report, T.cramers_v_matrix, S.categorical_woe_binning]


@pytest.mark.parametrize("job", SMALL_SCALE, ids=[j.__name__ for j in SMALL_SCALE])
def test_matches_duckdb_at_sf001(spark, job):
    sql = dict((j, s) for j, s in CASES)[job]
    folder = os.path.join(data_root(), "sf0.01")
    assert_same(job(spark, folder), duckdb_frame(folder, sql), rel=1e-6)
