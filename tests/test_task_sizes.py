"""Usage jobs deal their rows to as many tasks as the log needs, and count every pet and owner once."""

import pytest

from builders import GOLDEN_ACTIVITIES, GOLDEN_HEALTH, golden_inputs, pet_inputs
from kennel.operators import skew
from kennel.plans import forecast, usage
from kennel.streaming.jobs import read_event_dedup


@pytest.mark.parametrize("job", [
    lambda inputs: usage.activity_streaks(inputs.activities),
    usage.owner_activity_heatmap,
    usage.daily_entry_counts,
    usage.monthly_active_pets,
])
def test_width_follows_the_log(spark, monkeypatch, job):
    inputs = golden_inputs(spark)
    monkeypatch.setattr(skew, "TASK_ROWS", 1)
    rows = {len(GOLDEN_ACTIVITIES), len(GOLDEN_ACTIVITIES) + len(GOLDEN_HEALTH)}
    plan = job(inputs)._jdf.queryExecution().toString()
    assert any(f", {n}), REPARTITION_BY_NUM" in plan for n in rows)


def test_usage_is_found_in_so_many_tasks(spark):
    days = spark.sql("SELECT 1L pet_id, DATE'2024-01-01' date, DATE'2024-01-02' drop_date, 2L entries")
    plan = forecast.usage(days, forecast.AS_OF, 17)._jdf.queryExecution().toString()
    assert ", 17), REPARTITION_BY_NUM" in plan


def test_pets_with_several_owners_count_once_a_month(spark):
    # Pet 12 has two owners, one of them listed twice; pet 10 has a known owner and an unknown one.
    registry = [(2, 12, None, "Dog"), (3, 12, None, "Dog"), (3, 12, None, "Dog"), (1, 10, None, "Dog"), (None, 10, None, "Dog"),
                (None, 13, None, "Fish"), (5, None, None, "Cat")]
    got = usage.monthly_active_pets(pet_inputs(spark, registry, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)).collect()
    assert list(map(tuple, got)) == [("2023-01", 4, 1, 2), ("2023-02", 7, 2, 4), ("2023-10", 2, 1, 1)]


def test_distinct_entries_are_merged_in_tasks_of_their_own(spark, scratch):
    plan = read_event_dedup(spark, f"{scratch}/nothing")._jdf.queryExecution().toString()
    assert ", 4), REPARTITION_BY_NUM" in plan
