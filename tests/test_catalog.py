"""Tests for the job catalog: parsing settings and running jobs by name."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from bankstrata.plans.catalog import JOBS, get_job_defaults, parse_settings, run_job
from tests.compare import assert_rows_equal, table_rows


@pytest.mark.parametrize(
    ("name", "assignment", "value"),
    [
        ("dormant_accounts", "as_of=2025-07-01T02:00+02:00", datetime(2025, 7, 1)),
        ("kyc_age_by_branch", "valid_from=2024-01-01", date(2024, 1, 1)),
        (
            "accounts_upsert",
            "cutoffs=2024-01-01,2025-01-01",
            (datetime(2024, 1, 1), datetime(2025, 1, 1)),
        ),
        ("accounts_upsert", "cutoffs=", ()),
        ("clipped_mean_income", "deviations=2.5", 2.5),
    ],
)
def test_setting_is_parsed_as_type_of_its_default(name, assignment, value):
    assert parse_settings(name, [assignment]) == {assignment.partition("=")[0]: value}


def test_all_job_defaults_round_trip_through_strings():
    for name in JOBS:
        defaults = get_job_defaults(name)
        values_by_key = {
            key: value if isinstance(value, tuple) else [value]
            for key, value in defaults.items()
        }
        assignments = [
            f"{key}={','.join(map(str, values))}"
            for key, values in values_by_key.items()
        ]
        assert parse_settings(name, assignments) == defaults


def test_rejects_unknown_setting():
    with pytest.raises(ValueError, match="it has idle_since, as_of"):
        parse_settings("dormant_accounts", ["asof=2025-07-01"])


@pytest.mark.parametrize("name", ["transactions_reject_list", "kpi_report_from_csv"])
def test_run_job_is_idempotent(spark, small_archive, tmp_path, name):
    first_result = run_job(spark, name, small_archive, str(tmp_path)).toArrow()
    assert_rows_equal(
        run_job(spark, name, small_archive, str(tmp_path)), table_rows(first_result)
    )


def test_docs_list_every_job():
    text = (Path(__file__).parent.parent / "docs/jobs.md").read_text()
    assert sorted(re.findall(r"(?m)^\| `(\w+)`", text)) == sorted(JOBS)
