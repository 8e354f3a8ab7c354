"""Results kept current night by night, and reports published as versions."""

import datetime as dt
import random

import pytest

from builders import pet_inputs
from kennel.plans import nightly as N
from kennel.plans.consolidate import consolidate
from kennel.plans.forecast import inactivity_forecast
from kennel.plans.report import monthly_entries_by_activity
from kennel.sources.tables import PetInputs
from kennel.sources.versions import publish, versions

D = dt.date
NIGHTS = [D(2023, 1, 30) + dt.timedelta(k) for k in range(6)]
REGISTRY = [(1, 10, "66+", "Dog"), (2, 10, "66+", "Dog"), (3, 11, None, "Cat"), (None, 12, None, None), (4, 13, None, "Cat"), (5, None, None, "Dog")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def inputs(spark):
    rng = random.Random(2)
    entry = lambda *texts: (rng.choice((None, 10, 10, 11, 12, 99)), rng.choice((None, *NIGHTS)), *texts, rng.choice(NIGHTS))
    activities = [entry(rng.choice(("Walk", "Rest", None, "x")), rng.choice(("5", "-", None))) for _ in range(80)]
    return pet_inputs(spark, REGISTRY, activities, [entry("Limp", None) for _ in range(20)], with_drop_date=True)


def until(inputs, night):
    return PetInputs(*(df.where(f"drop_date <= '{night}'") for df in (inputs.activities, inputs.health)), inputs.registry)


def test_stored_table_equals_a_fresh_one_after_every_night(spark, inputs, scratch):
    for night in NIGHTS:
        N.refresh_consolidated(inputs, scratch, night)
        table = rows(N.read_consolidated(spark, scratch))
        assert table == rows(consolidate(until(inputs, night)))
        assert N.read_refreshes(spark, scratch).where(f"drop_date = '{night}'").first().table_rows == len(table)
    N.refresh_consolidated(inputs, scratch)
    assert len(versions(spark, scratch)) == len(NIGHTS)
    N.refresh_consolidated(inputs, f"{scratch}/at-once")
    assert rows(N.read_refreshes(spark, f"{scratch}/at-once")) == rows(N.read_refreshes(spark, scratch))


def test_figures_add_up_over_nights(spark, inputs, scratch):
    for night in (NIGHTS[1], NIGHTS[4], None):
        N.refresh_figures(inputs, scratch, night)
    got = {(r.series, r.category): (r.entries, r.active_pets, r.active_owners) for r in N.read_figures(spark, scratch).collect()}
    monthly = monthly_entries_by_activity(inputs).collect()
    total = lambda **only: sum(r["count"] for r in monthly if all(r[k] == v for k, v in only.items()))
    assert got["all", None] == (total(), 3, 4)
    assert {c: v[0] for (s, c), v in got.items() if s == "month"} == {m: total(year_month=m) for m in ("2023-01", "2023-02", None)}
    assert {c: v[0] for (s, c), v in got.items() if s == "activity"} == {
        a: total(activity_type=a) for a in ("Walking", "Resting", "Health", "x")}
    assert got["year", "2023"][0] == total() - total(year_month=None)


def test_empty_logs(spark, inputs, scratch):
    nothing = until(inputs, D(2000, 1, 1))
    N.refresh_figures(nothing, f"{scratch}/f")
    assert ("all", None, 0, 0, 0) in rows(N.read_figures(spark, f"{scratch}/f"))
    for some in (nothing, inputs):
        N.refresh_consolidated(some, f"{scratch}/c")
        assert rows(N.read_consolidated(spark, f"{scratch}/c")) == rows(consolidate(some))


def test_stopped_run_leaves_the_current_report_whole(spark, inputs, scratch, monkeypatch):
    assert N.publish_report_version(until(inputs, NIGHTS[2]), scratch) == 1
    before = rows(N.read_report_versions(spark, scratch))
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped after the detail rows")
        patch.setattr(N, "publish_report", stop)
        with pytest.raises(RuntimeError, match="stopped after"):
            N.publish_report_version(inputs, scratch)
    assert rows(N.read_report_versions(spark, scratch)) == before
    assert N.publish_report_version(inputs, scratch) == 2
    after = N.read_report_versions(spark, scratch)
    assert rows(after.where("NOT is_current").drop("is_current")) == sorted(((v, *r) for v, _, *r in before), key=str)
    assert after.where("is_current AND series = 'entries_by_month'").groupBy().sum("value").first()[0] == consolidate(inputs).count()


def test_versions_count_up(spark, scratch):
    for night in NIGHTS[:2]:
        publish(spark, scratch, lambda folder: spark.range(1).write.parquet(f"{folder}/x"), night)
    assert [(v.version, v.through) for v in versions(spark, scratch)] == [(1, NIGHTS[0]), (2, NIGHTS[1])]
    assert versions(spark, f"{scratch}/none") == []


def test_forecast_learns_from_the_past_alone(spark):
    as_of, rng = D(2024, 1, 1), random.Random(7)
    registry, log = [], []
    for pet in range(300):
        # Every third pet stopped long ago; the others are active every week.
        registry.append((1, pet, None, "Dog"))
        for week in range(60):
            day = as_of + dt.timedelta(90 - 7 * week + rng.randrange(3))
            if pet % 3 or week > 40:
                log.append((pet, day, "Walk", "5", day))
    inputs = pet_inputs(spark, registry, log, [], with_drop_date=True)
    got = {r.pet_id: r for r in inactivity_forecast(inputs, as_of).collect()}
    assert len(got) == 300 and all(r.fell_silent == (pet % 3 == 0) for pet, r in got.items())
    assert min(r.risk for r in got.values() if r.fell_silent) > max(r.risk for r in got.values() if not r.fell_silent)
    late = PetInputs(inputs.activities.where(f"drop_date <= '{as_of}'"), inputs.health, inputs.registry)
    known = {r.pet_id: r for r in inactivity_forecast(late, as_of).collect()}
    assert all(abs(known[pet].risk - r.risk) < 1e-9 for pet, r in got.items())
    assert {r.risk for r in inactivity_forecast(late, D(2022, 12, 20)).collect()} <= {0.5}
