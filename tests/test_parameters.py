"""Test non-default job parameters with a January study whose adjacent months span two years."""

import inspect
import re
from datetime import date

import pytest

from packlens import Study, plans, streaming
from packlens.functions.periods import shift_month
from packlens.plans.statements import load_job_sql
from tests.made_up import generate_synthetic_tables
from tests.support import assert_same_rows, connect_duckdb, write_tables

PARAMETERS = {
    "study": Study(month=1, year=2015, min_aon=300),
    "month": "2015-01",
    "min_aon": 300,
    "anchor": date(2015, 1, 1),
    "pre": date(2015, 1, 6),
    "post": date(2015, 2, 6),
    "first_close": date(2015, 2, 1),
    "top": 7,
    "min_support": 0.02,
    "min_confidence": 0.2,
    "offers": 2,
    "max_length": 3,
    "validity_days": 10,
    "max_gap_days": 3,
    "days_after": 40,
}
# The same parameters as text replacements in the reference SQL. Months are shifted separately.
SQL_REPLACEMENTS = {
    "month(event_date) = 11": "strftime(event_date, '%Y-%m') = '2015-01'",
    "aon >= 120": "aon >= 300",
    "<= 200": "<= 7",
    "100 * ": "50 * ",
    "4 * whole.freq": "5 * whole.freq",
    "offer_rank <= 3": "offer_rank <= 2",
    "len(items) < 4": "len(items) < 3",
    "<= 29": "<= 9",
    "gap > 7": "gap > 3",
    "BETWEEN 0 AND 2": "BETWEEN 0 AND 40",
}


@pytest.fixture(scope="module")
def winter_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("winter"),
        generate_synthetic_tables(first_month="2014-12"),
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.combo_migration,
        plans.combo_report,
        plans.late_data_restatement,
        plans.pack_sequence_patterns,
        plans.pattern_monthly_trend,
        plans.profile_change_by_combo,
        plans.rule_based_offers,
        plans.usage_around_first_pack,
        plans.voice_by_latest_pack,
        plans.weekly_kpi_export,
        streaming.stream_activity_spells,
        streaming.stream_cohort_weekly_data,
        streaming.stream_pack_data_use,
    ],
)
def test_job_respects_custom_parameters(spark, winter_dir, job):
    query = re.sub(
        r"2014-1\d", lambda match: shift_month(match[0], 2), load_job_sql(job)
    )
    for default, replacement in SQL_REPLACEMENTS.items():
        query = query.replace(default, replacement)
    param_names = inspect.signature(job).parameters.keys() & PARAMETERS.keys()
    rows = job(
        spark, winter_dir, **{name: PARAMETERS[name] for name in param_names}
    ).collect()
    assert rows
    assert_same_rows(rows, connect_duckdb(winter_dir).sql(query).fetchall())
