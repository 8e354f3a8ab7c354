"""Every batch job against its DuckDB statement over the same tables."""

import pytest

from kennel import entrypoints as E
from kennel.plans.reference_sql import reference_sql, reference_sql_names
from oracle import diff_summary, duck_rows, same_rows

ORDERED = {"entries_by_month", "monthly_active_pets", "cumulative_monthly_entries", "sort_ascending"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, small_dir, name):
    expected = duck_rows(small_dir, reference_sql(name))
    got = [tuple(r) for r in getattr(E, name)(spark, small_dir).collect()]
    ok, msg = same_rows(got, expected, ordered=name in ORDERED)
    assert ok, f"{name}: {msg} {diff_summary(got, expected)}"


def test_every_reference_statement_has_a_job():
    for name in reference_sql_names():
        assert callable(getattr(E, name))
