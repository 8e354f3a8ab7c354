"""Incremental jobs: a run, more files landing, a second run, equals the batch."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from builders import feed_lines
from kennel.plans import consolidate as C
from kennel.plans import drops as D
from kennel.sources.tables import PetInputs
from kennel.streaming import jobs as S
from kennel.streaming.landing import ACTIVITY_STREAM_SCHEMA, HEALTH_STREAM_SCHEMA, drop_file_stream, run_available

LINES = pa.schema([("drop_file", pa.string()), ("line_no", pa.int32()), ("feed", pa.string()),
                   ("line", pa.string()), ("received_at", pa.timestamp("us", tz="UTC"))])

ACT_HEADER = "pet_id,date,activity_type,duration_minutes"
HEALTH_HEADER = "pet_id,visit_date,issue,resolution"
FILES = {
    "incoming/2023-01-02/pet_activities_1.csv": ("pet_activities", [
        ACT_HEADER, "1,2023-01-01,Walk,5", '2,2023-01-01,"Rest","-"', ",2023-01-01,,3"]),
    "incoming/2023-01-02/pet_health_1.csv": ("pet_health", [
        HEALTH_HEADER, '1,2023-01-01,"Injury, minor",', "x,2023-01-01,Dental,Resolved"]),
    "incoming/2023-01-03/pet_activities_2.csv": ("pet_activities", [
        ACT_HEADER, "1,2023-01-02,Play,7", "3,2023-1-2,walk,abc\r"]),
    "incoming/2023-01-03/pet_activities_3.csv": ("pet_activities", [
        ACT_HEADER, "4,01/02/2023,Walk,5"]),
    "incoming/2023-01-04/users_1.csv": ("users", ["owner_id,pet_id,owner_age_group,pet_type",
                                                  "1,5,18-25,Dog"]),
    "incoming/2023-01-04/pet_health_2.csv": ("pet_health", [HEALTH_HEADER]),
}


def land(landing, names):
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names):
        feed, lines = FILES[name]
        when = dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i)
        table = pa.table({"drop_file": [name] * len(lines),
                          "line_no": list(range(1, len(lines) + 1)),
                          "feed": [feed] * len(lines), "line": lines,
                          "received_at": [when] * len(lines)}, schema=LINES)
        path = os.path.join(landing, name.replace("/", "__") + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (when.timestamp(), when.timestamp()))


def test_drop_ingest_resumes_without_repeats(spark, scratch):
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("landing", "ckpt", "out"))
    names = list(FILES)
    land(landing, names[:3])
    S.run_drop_ingest(spark, landing, ckpt, out, max_files=2)
    land(landing, names[3:])
    S.run_drop_ingest(spark, landing, ckpt, out, max_files=2)
    S.run_drop_ingest(spark, landing, ckpt, out, max_files=2)
    got = Counter(tuple(r) for r in S.read_ingested(spark, out).collect())
    lines = feed_lines(spark, FILES)
    assert sum(got.values()) == 5
    assert ("incoming/2023-01-03/pet_activities_2.csv", 3, "activity", 3, dt.date(2023, 1, 2),
            "walk", "abc", "", "") in got
    rejected = {r.drop_file for r in S.read_rejected(spark, out).collect()}
    gates = {r.drop_file for r in D.drop_gate_results(lines).collect() if not r.passed}
    assert rejected == {g for g in gates if "users" not in g}
    monitor_ckpt, monitor_out = os.path.join(scratch, "mckpt"), os.path.join(scratch, "mout")
    S.run_gate_monitor(spark, landing, monitor_ckpt, monitor_out, max_files=2)
    S.run_gate_monitor(spark, landing, monitor_ckpt, monitor_out, max_files=2)
    assert S.read_gate_monitor(spark, monitor_out).count() == len(FILES)


def _write_log(spark, rows, schema, folder, night):
    df = spark.createDataFrame([r for r in rows if r[-1] == night], schema)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"drop_date={night}"))


def test_log_streams_equal_batch(spark, scratch):
    d = dt.date
    acts = [(1, d(2023, 1, 1), "Walk", "5", d(2023, 1, 2)),
            (1, d(2023, 1, 1), "Walk", "5", d(2023, 1, 2)),
            (2, d(2022, 12, 1), None, "-", d(2023, 1, 2)),
            (1, d(2023, 1, 1), "Walk", "5", d(2023, 1, 12)),
            (None, None, "Rest", "3", d(2023, 1, 12))]
    health = [(1, d(2023, 1, 10), "Checkup", None, d(2023, 1, 12)),
              (3, None, None, "", d(2023, 1, 2))]
    act_dir, health_dir = os.path.join(scratch, "a"), os.path.join(scratch, "h")
    nights = [d(2023, 1, 2), d(2023, 1, 12)]
    out = {k: os.path.join(scratch, k) for k in ("m", "dd", "cut", "late")}
    for night in nights:
        _write_log(spark, acts, ACTIVITY_STREAM_SCHEMA, act_dir, night)
        _write_log(spark, health, HEALTH_STREAM_SCHEMA, health_dir, night)
        S.run_entries_by_month(spark, act_dir, health_dir, out["m"] + "_ckpt", out["m"])
        S.run_event_dedup(spark, act_dir, health_dir, out["dd"] + "_ckpt", out["dd"])
        S.run_daily_cutoff(spark, act_dir, health_dir, out["cut"] + "_ckpt", out["cut"])
        S.run_late_days(spark, act_dir, health_dir, out["late"] + "_ckpt", out["late"])
    inputs = PetInputs(spark.createDataFrame(acts, ACTIVITY_STREAM_SCHEMA),
                       spark.createDataFrame(health, HEALTH_STREAM_SCHEMA), None)
    log = C.unified_log(inputs, keep_source=True, keep_drop_date=True).toPandas()
    monthly = Counter()
    for r in log.itertuples():
        monthly[(r.date.strftime("%Y-%m") if r.date else None, r.activity_type)] += 1
    got = {(r.year_month, r.activity_type): r["count"]
           for r in S.read_entries_by_month(spark, out["m"]).collect()}
    assert got == dict(monthly)
    dedup = {tuple(r)[:7]: tuple(r)[7:] for r in S.read_event_dedup(spark, out["dd"]).collect()}
    assert dedup[("activity", 1, d(2023, 1, 1), "Walk", "5", None, None)] == (d(2023, 1, 2), 3)
    assert len(dedup) == 5
    cut = {(r.date, r.source): (r.on_time, r.too_late)
           for r in S.read_daily_cutoff(spark, out["cut"]).collect()}
    assert cut[(d(2023, 1, 1), "activity")] == (2, 1)
    assert cut[(d(2022, 12, 1), "activity")] == (0, 1)
    assert cut[(d(2023, 1, 10), "health")] == (1, 0)
    closed = {(r.date, r.source): r.on_time for r in S.read_closed_days(spark, out["cut"]).collect()}
    # The second night (2023-01-12) closes days before 2023-01-05; 2023-01-10 stays open.
    assert closed == {(d(2023, 1, 1), "activity"): 2}
    late = {(r.drop_date, r.date): r.rows for r in S.read_late_days(spark, out["late"]).collect()}
    assert late == {(d(2023, 1, 2), d(2022, 12, 1)): 1, (d(2023, 1, 12), d(2023, 1, 1)): 1,
                    (d(2023, 1, 12), d(2023, 1, 10)): 1}


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    spark.range(400).selectExpr("'f' drop_file", "int(id) line_no", "'x' feed", "'y' line", "now() received_at").repartition(
        400).write.parquet(f"{scratch}/landing")
    found = []
    stream = drop_file_stream(spark, f"{scratch}/landing", 400).writeStream.foreachBatch(
        lambda batch, _: found.append((batch.count(), batch.rdd.getNumPartitions())))
    run_available(stream, f"{scratch}/progress", "small_files")
    # Four cores read them, with some room for how files are dealt.
    assert [rows for rows, _ in found] == [400] and found[0][1] <= 5
    assert spark.conf.get("spark.sql.files.openCostInBytes") in ("4194304", "4194304b", "4MB")
