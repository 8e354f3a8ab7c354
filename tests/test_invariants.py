"""Properties that hold for any input, checked on generated registries and logs."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import pet_inputs
from kennel.plans import report as R
from kennel.plans.consolidate import clean_log, consolidate, stack_logs

pets = st.one_of(st.none(), st.integers(1, 6))
labels = st.sampled_from([None, "Walk", "Walking", "Play", "Rest", "walk", "", " Rest", "Health"])
durations = st.sampled_from([None, "-", "5", " 7", "abc", "0"])
dates = st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2023, 3, 31)))
texts = st.sampled_from([None, "", "Injury", "Resolved"])

registry = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), pets,
                              st.sampled_from([None, "18-25", "66+"]),
                              st.sampled_from([None, "Dog", "Cat"])), max_size=8)
activities = st.lists(st.tuples(pets, dates, labels, durations), max_size=12)
health = st.lists(st.tuples(pets, dates, texts, texts), max_size=6)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(registry, activities, health)
def test_row_count_and_chart_sums(spark, reg, acts, visits):
    inputs = pet_inputs(spark, reg, acts, visits)
    table = consolidate(inputs).collect()
    matches = Counter(p for p, *_ in acts if p is not None)
    matches.update(p for p, *_ in visits if p is not None)
    expected = sum(max(1, matches[pet]) if pet is not None else 1 for _, pet, _, _ in reg)
    assert len(table) == expected
    assert sum(r["count"] for r in R.entries_by_month(inputs).collect()) == expected
    assert sum(r["count"] for r in R.entries_by_activity(inputs).collect()) == expected
    if reg:
        assert abs(sum(r.share for r in R.pet_type_share(inputs).collect()) - 1.0) < 1e-9


@SETTINGS
@given(activities, health)
def test_cleaning_is_idempotent(spark, acts, visits):
    inputs = pet_inputs(spark, [], acts, visits)
    once = clean_log(stack_logs(inputs.activities, inputs.health))
    twice = clean_log(once)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


@SETTINGS
@given(registry, activities, health)
def test_partitioning_does_not_change_results(spark, reg, acts, visits):
    inputs = pet_inputs(spark, reg, acts, visits)
    spread = type(inputs)(inputs.activities.repartition(5), inputs.health.repartition(3),
                          inputs.registry.repartition(4))
    assert Counter(tuple(r) for r in consolidate(inputs).collect()) == \
        Counter(tuple(r) for r in consolidate(spread).collect())
