"""Hand-made rows covering each cleaning, join and counting rule."""

from collections import Counter

from builders import GOLDEN_CONSOLIDATED, golden_inputs
from kennel.plans import report as R
from kennel.plans.consolidate import consolidate


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_dict(df, key="count"):
    return {r[0]: r[key] for r in df.collect()}


def test_consolidate_golden(spark):
    got = rows(consolidate(golden_inputs(spark)))
    assert Counter(got) == Counter(GOLDEN_CONSOLIDATED)


def test_summary_figures(spark):
    figures = {r.metric: r.value for r in R.summary_kpis(golden_inputs(spark)).collect()}
    assert figures == {"number_of_owners": 4, "number_of_pets": 4}


def test_registry_charts(spark):
    inputs = golden_inputs(spark)
    assert as_dict(R.pets_by_type(inputs)) == {"Dog": 2, "Cat": 1, "Fish": 1}
    assert as_dict(R.owners_by_age_group(inputs)) == {"18-25": 1, "26-35": 1, "66+": 1, None: 1}
    shares = {r.pet_type: r.share for r in R.pet_type_share(inputs).collect()}
    assert shares == {"Dog": 0.5, "Cat": 0.25, "Fish": 0.25}


def test_entries_by_month_is_ordered_with_null_first(spark):
    got = rows(R.entries_by_month(golden_inputs(spark)))
    assert got == [(None, 2), ("2023-01", 2), ("2023-02", 4), ("2023-10", 2)]


def test_entries_by_activity(spark):
    got = as_dict(R.entries_by_activity(golden_inputs(spark)))
    assert got == {"Health": 3, "Walking": 2, "Playing": 2, "Resting": 1, "walk": 1, None: 1}


def test_chart_series_matches_parts(spark):
    inputs = golden_inputs(spark)
    series = Counter(rows(R.chart_series(inputs)))
    parts = Counter()
    for name, df in [("pets_by_type", R.pets_by_type(inputs)),
                     ("owners_by_age_group", R.owners_by_age_group(inputs)),
                     ("entries_by_month", R.entries_by_month(inputs)),
                     ("entries_by_activity", R.entries_by_activity(inputs))]:
        parts.update((name, c, n) for c, n in rows(df))
    assert series == parts


def test_table_based_figures_equal_input_based(spark):
    inputs = golden_inputs(spark)
    table = consolidate(inputs)
    assert Counter(rows(R.summary_of_table(table))) == Counter(rows(R.summary_kpis(inputs)))
    assert Counter(rows(R.chart_series_of_table(table))) == Counter(rows(R.chart_series(inputs)))
