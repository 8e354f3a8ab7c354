"""Input gates stop a job before it writes anything."""

import datetime as dt
import os

import pytest

from builders import GOLDEN_ACTIVITIES, GOLDEN_HEALTH, GOLDEN_REGISTRY, pet_inputs
from kennel.plans import audits as A
from kennel.plans import report as R


def test_gate_counts_are_zero_when_clean(spark):
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)
    got = [tuple(r) for r in A.gate_violation_counts(inputs).collect()]
    assert got == [("pet_activities", "date", 0), ("pet_health", "pet_id", 0), ("users", "pet_id", 0)]


def test_header_only_logs_give_one_padding_row_per_registry_row(spark):
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, [], [])
    got = {r.metric: r.value for r in R.summary_kpis(inputs).collect()}
    assert got == {"number_of_owners": 4, "number_of_pets": 4}
    assert [tuple(r) for r in R.entries_by_month(inputs).collect()] == [(None, 5)]


def test_empty_registry_gives_no_rows_and_zero_figures(spark):
    inputs = pet_inputs(spark, [], GOLDEN_ACTIVITIES, GOLDEN_HEALTH)
    got = {r.metric: r.value for r in R.summary_kpis(inputs).collect()}
    assert got == {"number_of_owners": 0, "number_of_pets": 0}
    assert R.entries_by_month(inputs).count() == 0


def test_scale_settings_fill_waves():
    from kennel.session import scale_settings
    s = scale_settings(100 * 2 ** 40, 8000)
    width = int(s["spark.sql.shuffle.partitions"])
    assert width % 8000 == 0 and width * 256 * 2 ** 20 >= 100 * 2 ** 40
    assert scale_settings(10, 8)["spark.sql.shuffle.partitions"] == "8"
