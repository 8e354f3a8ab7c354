"""Reading drop-file lines under the declared schemas."""

import datetime as dt

from builders import feed_lines
from kennel.operators import combine
from kennel.plans import drops as D
from kennel.plans import jobs as J
from kennel.schemas import REGISTRY_SCHEMA

HEADER = '"pet_id","date","activity_type","duration_minutes"'


def test_activity_line_rules(spark):
    lines = [HEADER,
             '1,2023-01-02,"",""',
             'zz,2023-01-02,Walk,5',
             '3,2023-01-02',
             '4,2023-01-02,Walk,5,extra',
             '5,2023-1-2,Walk,5',
             '6,01/02/2023,Walk,5',
             '7,2023-13-45,Walk,5',
             '',
             '\r',
             '8,2023-01-03," Walk ","4""5"\r',
             '9,2023-01-03,"a,b",-1']
    got = {r.line_no: tuple(r)[2:] for r in
           D.activity_drop_rows(feed_lines(spark, {"incoming/2023-01-03/a.csv":
                                                   ("pet_activities", lines)})).collect()}
    d = dt.date(2023, 1, 2)
    assert got == {
        2: (1, d, None, None),
        3: (None, d, "Walk", "5"),
        4: (3, d, None, None),
        5: (4, d, "Walk", "5"),
        6: (5, d, "Walk", "5"),
        7: (6, None, "Walk", "5"),
        8: (7, None, "Walk", "5"),
        11: (8, dt.date(2023, 1, 3), " Walk ", '4"5'),
        12: (9, dt.date(2023, 1, 3), "a,b", "-1"),
    }


def test_gate_results_and_malformed_reasons(spark):
    files = {
        "incoming/2023-01-03/pet_activities_1.csv": ("pet_activities", [
            HEADER, "1,2023-01-02,Walk,5", "2,,Walk,5", "x,2023-01-02,Walk,5", "3,2023-01-02,Walk"]),
        "incoming/2023-01-03/users_1.csv": ("users", [
            "owner_id,pet_id,owner_age_group,pet_type", "1,12.0,18-25,Dog", "2,77 ,18-25,Dog"]),
        "incoming/2023-01-03/pet_health_1.csv": ("pet_health", ["pet_id,visit_date,issue,resolution"]),
    }
    lines = feed_lines(spark, files)
    gates = {r.drop_file.split("/")[-1]: (r.gate_column, r.data_rows, r.violations, r.passed)
             for r in D.drop_gate_results(lines).collect()}
    assert gates == {"pet_activities_1.csv": ("date", 4, 1, False),
                     "users_1.csv": ("pet_id", 2, 2, False),
                     "pet_health_1.csv": ("pet_id", 0, 0, True)}
    reasons = {(r.drop_file.split("/")[-1], r.line_no): r.reason
               for r in D.malformed_lines(lines).collect()}
    assert reasons == {("pet_activities_1.csv", 4): "bad_id",
                       ("pet_activities_1.csv", 5): "field_count",
                       ("users_1.csv", 2): "bad_id", ("users_1.csv", 3): "bad_id"}
    audit = {r.drop_file.split("/")[-1]: (r.data_lines, r.malformed_lines, r.first_bad_line)
             for r in D.malformed_line_audit(lines).collect()}
    assert audit["pet_activities_1.csv"] == (4, 2, 4)
    assert audit["pet_health_1.csv"] == (0, 0, None)


def test_header_check_and_inventory(spark):
    files = {
        "incoming/2023-01-03/a.csv": ("pet_activities", ["﻿" + HEADER + "\r", "1,2023-01-02,Walk,5"]),
        "incoming/2023-01-03/b.csv": ("pet_activities",
                                      ['"pet_id","date","duration_minutes","activity_type"']),
    }
    lines = feed_lines(spark, files)
    bad = [(r.drop_file, r.found) for r in D.header_check(lines).collect()]
    assert bad == [("incoming/2023-01-03/b.csv", "pet_id,date,duration_minutes,activity_type")]
    inv = D.drop_file_inventory(lines).collect()
    assert [(r.drop_night, r.files, r.data_lines, r.header_only_files) for r in inv] == [
        (dt.date(2023, 1, 3), 2, 1, 1)]


def test_quarantine_keeps_bad_lines_apart(spark, scratch):
    files = {"incoming/2023-01-03/a.csv": ("pet_activities", [
        HEADER, "1,2023-01-02,Walk,5", "bad,2023-01-02,Walk,5", ",,,"])}
    lines = feed_lines(spark, files)
    q = D.quarantine_drop_lines(lines, f"{scratch}/ok", f"{scratch}/bad")
    assert [(r.line_no, r.reason, r.line) for r in q.collect()] == [
        (3, "bad_id", "bad,2023-01-02,Walk,5")]
    accepted = spark.read.parquet(f"{scratch}/ok").select("line_no").collect()
    assert sorted(r.line_no for r in accepted) == [2, 4]


def test_report_joins_stored_lines_in_a_fixed_order(spark, scratch, monkeypatch):
    """Rows dealt by their place must not come from a shuffle, whose order changes when a task is repeated."""
    plans = []

    def join(big, small, key, **_):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in (big, small))
        return big.join(small, key)

    monkeypatch.setattr(combine, "salted_join", join)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = feed_lines(spark, {
            "incoming/2023-01-03/a.csv": ("pet_activities", [HEADER, "1,2023-01-02,Walk,5", "1,2023-01-02,Walk,5"]),
            "incoming/2023-01-03/b.csv": ("pet_activities", [HEADER, "1,,Walk,5"])})
        registry = spark.createDataFrame([(1, 1, "18-25", "Dog")], REGISTRY_SCHEMA)
        assert J.drop_files_report_job(lines, registry, scratch).count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Names of failed files may be broadcast; that leaves the lines in place.
    assert len(plans) == 2 and not any("Exchange" in plan.replace("BroadcastExchange", "") for plan in plans)
