"""The client's CSV files, read in place, as a stream and into a report. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from builders import GOLDEN_REGISTRY
from kennel.plans.jobs import csv_drop_report_job, ingest_validated
from kennel.schemas import REGISTRY_SCHEMA
from kennel.streaming.jobs import read_csv_ingested, read_rejected, run_csv_ingest

D = dt.date
HEALTH = 'pet_id,visit_date,issue,resolution'
ACTIVITY = '"pet_id","date","activity_type","duration_minutes"'


def put(root, path, *lines, end="\n"):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


@pytest.fixture
def drops(scratch):
    put(scratch, "in/pet_activities/1.csv", ACTIVITY, '10,2023-01-05,"Walk","30"', '10,2023-01-05,"Walk","30"', '99,2023-01-06,"Play","5"')
    put(scratch, "in/pet_activities/2.csv", ACTIVITY, '10,,"Walk","30"', '12,2023-01-06,"Play","5"')
    put(scratch, "in/pet_health/1.csv", HEALTH, '12,,"Dental, ""deep""",')
    put(scratch, "in/users/1.csv", "owner_id,pet_id,owner_age_group,pet_type", '7,10,"66+","Dog"')
    return f"{scratch}/in"


WALK = ("pet_activities/1.csv", "activity", 10, D(2023, 1, 5), "Walking", "30", "", "")
INGESTED = sorted([WALK, WALK, ("pet_activities/1.csv", "activity", 99, D(2023, 1, 6), "Playing", "5", "", ""),
                   ("pet_health/1.csv", "health", 12, None, "Health", "0", 'Dental, "deep"', "")], key=str)


def test_stream_takes_every_file_once_over_restarts(spark, scratch, drops):
    run = lambda: run_csv_ingest(spark, drops, f"{scratch}/ckpt", f"{scratch}/out", max_files=1)
    rows = lambda: sorted(map(tuple, read_csv_ingested(spark, f"{scratch}/out").collect()), key=str)
    run()
    assert rows() == INGESTED
    assert [tuple(r) for r in read_rejected(spark, f"{scratch}/out").collect()] == [("pet_activities/2.csv", "pet_activities", 1)]
    put(drops, "pet_activities/3.csv", ACTIVITY, '11,2023-01-07,-,-')
    run()
    run()
    assert rows() == sorted([*INGESTED, ("pet_activities/3.csv", "activity", 11, D(2023, 1, 7), "-", None, "", "")], key=str)


def test_stopped_stream_resumes_without_gaps_or_repeats(spark, scratch, drops, monkeypatch):
    from kennel.streaming import jobs
    write, calls = jobs.write_batch, []

    def failing(df, out, batch_id):
        write(df, out, batch_id)
        calls.append(out)
        if len(calls) == 3:
            raise RuntimeError("stopped between a batch's two outputs")

    monkeypatch.setattr(jobs, "write_batch", failing)
    with pytest.raises(Exception, match="stopped between"):
        run_csv_ingest(spark, drops, f"{scratch}/ckpt", f"{scratch}/out", max_files=1)
    run_csv_ingest(spark, drops, f"{scratch}/ckpt", f"{scratch}/out", max_files=1)
    assert sorted(map(tuple, read_csv_ingested(spark, f"{scratch}/out").collect()), key=str) == INGESTED


def test_report_of_csv_files(spark, scratch, drops):
    registry = spark.createDataFrame(GOLDEN_REGISTRY, REGISTRY_SCHEMA)
    got = {tuple(r)[1:] for r in csv_drop_report_job(registry, f"file://{drops}", f"{scratch}/report").collect()}
    # Pet 10 is listed twice, pet 12 twice, and pets 11 and 13 have no entries.
    assert {r for r in got if r[0].startswith(("number", "entries"))} == {
        ("number_of_owners", None, 5), ("number_of_pets", None, 4), ("entries_by_month", "2023-01", 4), ("entries_by_month", None, 4),
        ("entries_by_activity", "Walking", 4), ("entries_by_activity", "Health", 2), ("entries_by_activity", None, 2)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/report/rejected").collect()] == [("pet_activities/2.csv", "pet_activities", 1)]
    assert spark.read.option("header", True).csv(f"{scratch}/report/export").count() == 8


def most_tasks(spark, group):
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


def test_csv_inputs_are_parsed_once_for_gates_and_join(spark, scratch, drops):
    os.remove(f"{drops}/pet_activities/2.csv")
    names = {"pet_activities": "pet_activities", "pet_health": "pet_health", "users": "users"}
    table = ingest_validated(spark, f"file://{drops}", names)
    assert sorted((r.pet_id, r.activity_type, r.pet_type) for r in table.collect()) == [(10, "Walking", "Dog"), (10, "Walking", "Dog")]
    assert not any(name.endswith(".csv") for name in table.inputFiles())
