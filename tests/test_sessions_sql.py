"""The session jobs agree with plain SQL statements of the same results."""

import pytest

from chamberflow.plans import reference_sql as R
from chamberflow.plans import sessions as S
from tests.compare import assert_same_rows, duckdb_frame, spark_frame

CASES = [
    (S.load_readings_job, R.LOAD_READINGS_SQL),
    (S.status_transitions_job, R.STATUS_TRANSITIONS_SQL),
    (S.period_starts_job, R.PERIOD_STARTS_SQL),
    (S.period_ends_job, R.PERIOD_ENDS_SQL),
    (S.active_runs_job, R.ACTIVE_RUNS_SQL),
    (S.periods_contiguous_job, R.PERIODS_CONTIGUOUS_SQL),
    (S.periods_all_pairs_job, R.PERIODS_ALL_PAIRS_SQL),
    (S.session_numbers_job, R.SESSION_NUMBERS_SQL),
    (S.padded_periods_job, R.PADDED_PERIODS_SQL),
    (S.session_rows_job, R.SESSION_ROWS_SQL),
    (S.session_rows_wide_padding_job, R.SESSION_ROWS_WIDE_PADDING_SQL),
    (S.session_summary_job, R.SESSION_SUMMARY_SQL),
    (S.session_summary_all_pairs_job, R.SESSION_SUMMARY_ALL_PAIRS_SQL),
    (S.chamber_history_job, R.CHAMBER_HISTORY_SQL),
    (S.session_extract_lookup_job, R.SESSION_EXTRACT_LOOKUP_SQL),
    (S.chamber_totals_job, R.CHAMBER_TOTALS_SQL),
    (S.run_totals_job, R.RUN_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    actual = spark_frame(job(spark, tables))
    expected = duckdb_frame(tables, sql)
    assert_same_rows(actual, expected)
