"""Each single step of the cleaning chain on the golden rows, with results written by hand."""

import datetime as dt

import pytest

from builders import GOLDEN_ACTIVITIES, GOLDEN_HEALTH, golden_inputs, pet_inputs
from kennel.plans import steps as S
from kennel.plans.audits import duration_numeric

D = dt.date
DATES = [r[1] for r in GOLDEN_ACTIVITIES]
MONTHS = [1, 1, 2, 2, 10, 10, 3, 3]
EXPECTED = {
    "project_columns": [("2023-01", 10, "Walking"), ("2023-01", 10, "Walking"), ("2023-02", 10, "Resting"), ("2023-02", 10, "Health"),
                        (None, 11, None), ("2023-02", 12, "Playing"), ("2023-02", 12, "Playing"), ("2023-10", 13, "Health"),
                        ("2023-10", 13, "walk"), (None, 13, "Health")],
    "rename_columns": GOLDEN_HEALTH,
    "derive_columns": [(*row, f"{m:02}", 2023, f"2023-{m:02}") for row, m in zip(GOLDEN_ACTIVITIES, MONTHS)],
    "filter_is_null": [],
    "predicate_equals": [("Walk", True), ("Walk", True), ("Rest", False), ("Play", False), (None, None), ("walk", False),
                         ("Walking", False), ("Resting", False)],
    "case_when": [("Walk", "Walking"), ("Walk", "Walking"), ("Rest", "Resting"), ("Play", "Playing"), (None, "Health"), ("walk", "walk"),
                  ("Walking", "Walking"), ("Resting", "Resting")],
    "count_rows": [("pet_activities", 8), ("pet_health", 2), ("users", 5)],
    "distinct_rows": [(10, "Dog"), (11, "Cat"), (12, "Dog"), (13, "Fish")],
    "group_count_step": [("Dog", 6), ("Cat", 1), ("Fish", 3)],
    "date_month": list(zip(DATES, MONTHS)),
    "date_year": [(d, 2023) for d in DATES],
    "string_lpad": [(d, f"{m:02}") for d, m in zip(DATES, MONTHS)],
    "string_concat": [(d, f"2023-{m:02}") for d, m in zip(DATES, MONTHS)],
    "cast_string": [("Walking", "18-25", "Dog"), ("Walking", "18-25", "Dog"), ("Resting", "18-25", "Dog"), ("Health", "18-25", "Dog"),
                    (None, "18-25", "Cat"), ("Playing", "66+", "Dog"), ("Playing", "26-35", "Dog"), ("Health", None, "Fish"),
                    ("walk", None, "Fish"), ("Health", None, "Fish")],
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_step(spark, name):
    assert rows(getattr(S, name)(golden_inputs(spark))) == sorted(map(tuple, EXPECTED[name]), key=str)


def test_dates_that_are_missing(spark):
    inputs = pet_inputs(spark, [], [(1, None, "Walk", "5"), (2, D(987, 3, 1), None, None)], [(1, None, "x", None)])
    assert rows(S.filter_is_null(inputs)) == [(1, None, "Walk", "5")]
    assert rows(S.string_concat(inputs)) == sorted([(None, None), (D(987, 3, 1), "987-03")], key=str)
    assert S.rename_columns(inputs).columns == ["pet_id", "date", "issue", "resolution"]


def test_numeric_durations(spark):
    texts = ["30", " 1.5 ", "-5", "-", "", "abc", "45 min", "1e2", "NaN", None, "30"]
    inputs = pet_inputs(spark, [], [(1, D(2023, 1, 1), "Walk", t) for t in texts], [(1, D(2023, 1, 1), None, None)])
    assert rows(duration_numeric(inputs)) == sorted([
        ("30", 30.0, 2), (" 1.5 ", 1.5, 1), ("-5", -5.0, 1), (None, None, 2), ("", None, 1), ("abc", None, 1), ("45 min", None, 1),
        ("1e2", 100.0, 1), ("NaN", None, 1), ("0", 0.0, 1)], key=str)


def test_output_is_spread_evenly(spark):
    got = S.repartition_output(spark.range(0, 1000, 1, 1), 2).collect()
    assert sorted(r.rows for r in got) == [500, 500]
