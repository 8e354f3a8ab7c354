"""CSV exports, the report bundle and the one-day report."""

import datetime as dt
import glob
import os
from collections import Counter

from builders import GOLDEN_ACTIVITIES, GOLDEN_HEALTH, GOLDEN_REGISTRY, pet_inputs
from kennel.plans import jobs as J
from kennel.plans.consolidate import consolidate


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lossless_round_trip_keeps_every_value(spark, scratch):
    # Made-up free text with the characters CSV writers mangle.
    health = GOLDEN_HEALTH + [
        (10, dt.date(2023, 3, 1), '  says "ouch", limps ', "ok; \\N"),
        (10, dt.date(2023, 3, 2), "", "naïve ☃ 🐾"),
        (10, dt.date(2023, 3, 3), "\\N", " "),
    ]
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, health)
    back = J.lossless_csv_export(inputs, os.path.join(scratch, "csv"))
    assert rows(back) == rows(consolidate(inputs))


def test_plain_export_two_files_with_headers_and_rerun(spark, scratch):
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)
    path = os.path.join(scratch, "csv")
    first = rows(J.consolidated_csv_export(inputs, path))
    second = rows(J.consolidated_csv_export(inputs, path))
    assert first == second
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(parts) == 2
    for p in parts:
        with open(p, encoding="utf-8") as f:
            assert f.readline().startswith("pet_id,date,activity_type")
    # Empty strings read back as NULL with default CSV rules.
    assert all(v != "" for r in first for v in r)


def test_bundle_figures_trace_to_detail(spark, scratch):
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)
    out = os.path.join(scratch, "bundle")
    figures = {(r.sheet, r.series, r.category): r.value
               for r in J.report_bundle(inputs, out).collect()}
    detail = spark.read.parquet(os.path.join(out, "detail"))
    assert detail.count() == 10
    assert figures[("summary", "number_of_pets", None)] == 4
    months = sum(v for (s, name, _), v in figures.items() if name == "entries_by_month")
    assert months == detail.count()
    for sub in ("summary", "series", "detail"):
        assert os.path.isdir(os.path.join(out, sub))


def test_day_report_rerun_replaces_only_its_day(spark, scratch):
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)
    base = os.path.join(scratch, "days")
    day1, day2 = dt.date(2023, 1, 5), dt.date(2023, 2, 10)
    first = rows(J.nightly_day_report(inputs, day1, base))
    J.nightly_day_report(inputs, day2, base)
    again = rows(J.nightly_day_report(inputs, day1, base))
    assert first == again
    stored = spark.read.parquet(base)
    assert {r.run_date for r in stored.select("run_date").distinct().collect()} == {day1, day2}
    day1_rows = {(r.series, r.category): r.value for r in stored.where(f"run_date = '{day1}'").collect()}
    assert day1_rows[("entries_total", None)] == 2
    assert day1_rows[("entries_by_activity", "Walking")] == 2
    assert day1_rows[("number_of_pets", None)] == 4
    empty = {(r.series, r.category): r.value
             for r in J.nightly_day_report(inputs, dt.date(2020, 1, 1), base).collect()}
    assert empty[("entries_total", None)] == 0
    assert not any(s == "entries_by_activity" for s, _ in empty)


def test_line_breaks_and_every_marker_survive_exports(spark, scratch):
    # Made-up free text with line breaks and with the texts that could mark NULL.
    health = GOLDEN_HEALTH + [(10, dt.date(2023, 3, 1), "limps\nagain", "\\N"),
                              (10, dt.date(2023, 3, 2), "\\N\\N", "\\N\\N\\N")]
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, health)
    plain = J.consolidated_csv_export(inputs, os.path.join(scratch, "plain"))
    assert "limps\nagain" in {r.issue for r in plain.collect()}
    back = J.lossless_csv_export(inputs, os.path.join(scratch, "lossless"))
    assert rows(back) == rows(consolidate(inputs))
