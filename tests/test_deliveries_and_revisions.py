"""Registry versions, delivery checks and revised figures, with results written by hand.

All files, owners and pets are made up for the tests.
"""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from builders import feed_lines, pet_inputs
from kennel.plans.corrections import correct_reordered_files, corrected_log
from kennel.plans.deliveries import (delivery_completeness_check, entries_as_registered,
                                     figure_source_trace, registry_history)
from kennel.plans.drops import log_entries, passed_data_lines
from kennel.plans.habits import holdout_accuracy
from kennel.plans.revisions import daily_report_revisions, deduplicated_report
from kennel.plans.visits import activity_around_visits
from kennel.schemas import ACTIVITY_SCHEMA, REGISTRY_SCHEMA
from kennel.sources.drops import ACTIVITY_FEED, HEALTH_FEED

D = dt.date
USERS = "owner_id,pet_id,owner_age_group,pet_type"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_registry_versions(spark):
    files = {"b.csv": ("users", [USERS, "1,10,18-25,Dog", "1,10,18-25,Dog", "1,10,18-25,Cat", ",11,,Fish"]),
             "a.csv": ("users", [USERS, "1,10,18-25,Cat", "1,10,18-25,Dog", ",11,,Fish", "2,10,66+,Dog"]),
             "c.csv": ("users", [USERS, "1,10,66+,Dog", "9,,66+,Dog"]),
             "d.csv": ("users", [USERS, "1,10,18-25,Dog", ",11,66+,Fish", "1,10,,Dog"])}
    night = {name: dt.datetime(2023, 1, day) for name, day in (("b.csv", 1), ("a.csv", 2), ("c.csv", 3), ("d.csv", 4))}
    lines = feed_lines(spark, files).withColumn("received_at", F.create_map(
        *(F.lit(x) for pair in night.items() for x in pair))[F.col("drop_file")])
    one, two, four = night["b.csv"], night["a.csv"], night["d.csv"]
    # c.csv fails its gate, and values that are sent again change nothing.
    assert rows(registry_history(lines)) == sorted([
        (1, 10, 1, "18-25", "Dog", one, one), (1, 10, 2, "18-25", "Cat", one, two), (1, 10, 3, "18-25", "Dog", two, four),
        (1, 10, 4, None, "Dog", four, None), (2, 10, 1, "66+", "Dog", two, None),
        (None, 11, 1, None, "Fish", one, four), (None, 11, 2, "66+", "Fish", four, None)], key=str)


def test_deliveries_against_the_senders_list(spark):
    texts = {name: ["h", "é\r", name] for name in ("whole", "short", "long", "changed", "unlisted", "unchecked")}
    lines = feed_lines(spark, {name: ("users", text) for name, text in texts.items()}).repartition(3)
    sent = {name: "".join(line + "\n" for line in text).encode() for name, text in texts.items()}
    md5 = lambda data: hashlib.md5(data).hexdigest()
    listed = [("whole", len(sent["whole"]), md5(sent["whole"]).upper()), ("short", len(sent["short"]) + 1, md5(b"")),
              ("long", len(sent["long"]) - 1, None), ("changed", len(sent["changed"]), md5(b"other")),
              ("unchecked", None, None), ("lost", 5, md5(b"lost"))]
    manifest = spark.createDataFrame(listed, "drop_file string, sent_bytes long, sent_md5 string")
    want = {"whole": "complete", "short": "partial", "long": "surplus", "changed": "altered", "unchecked": "complete",
            "lost": "missing", "unlisted": "unlisted"}
    got = delivery_completeness_check(lines, manifest).collect()
    assert {r.drop_file: r.status for r in got} == want and len(got) == len(want)
    assert {r.drop_file: r.received_bytes for r in got} == {name: len(sent[name]) if name in sent else None for name in want}


REGISTRY = [(1, 10, "66+", "Dog"), (2, 10, "66+", "Dog"), (3, 11, None, "Cat")]
ONE, TWO, THREE = D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)
ACTIVITIES = [(10, ONE, "Walk", "5", TWO), (10, ONE, "Walk", "5", THREE), (10, ONE, "Walking", "5", TWO), (11, ONE, None, "5", THREE),
              (11, None, "Rest", "5", THREE), (99, ONE, "Walk", "5", TWO), (None, ONE, "Walk", "5", TWO)]
VISITS = [(11, TWO, None, "", TWO), (11, TWO, None, "", THREE), (11, TWO, "", "", TWO)]


def test_totals_grow_with_late_rows(spark):
    inputs = pet_inputs(spark, REGISTRY, ACTIVITIES, VISITS, with_drop_date=True)
    assert rows(daily_report_revisions(inputs)) == [
        (ONE, TWO, 1, 4, 4), (ONE, THREE, 2, 3, 7), (TWO, TWO, 1, 2, 2), (TWO, THREE, 2, 1, 3)]


def test_repeats_count_once(spark):
    inputs = pet_inputs(spark, REGISTRY, ACTIVITIES, VISITS, with_drop_date=True)
    assert rows(deduplicated_report(inputs)) == sorted([
        ("entries_by_month", "2023-01", 10, 5), ("entries_by_month", None, 1, 1), ("entries_by_activity", "Walking", 6, 2),
        ("entries_by_activity", "Health", 4, 3), ("entries_by_activity", "Resting", 1, 1)], key=str)


def test_activities_around_visits_equal_pairing_them(spark):
    rng = random.Random(3)
    day = lambda: rng.choice([None, *(D(2023, 1, 1) + dt.timedelta(k) for k in range(60))])
    activities = [(rng.choice((None, 1, 2, 3)), day(), rng.choice(("Walk", "Health", None, "Play")), rng.choice(("5", "-", "1.5", "x")), None)
                  for _ in range(300)]
    visits = [(rng.choice((None, 1, 2, 4)), day(), rng.choice((None, "", "Limp", "limp")), None, None) for _ in range(40)]
    want = {}
    for pet, when, issue in {(p, d, i or "") for p, d, i, *_ in visits if p and d}:
        found = want.setdefault(issue, [0, 0, 0, 0.0, 0.0])
        found[0] += 1
        for p, d, label, minutes, _ in activities:
            if p == pet and d and label in ("Walk", "Play") and 1 <= abs((d - when).days) <= 14:
                found[1 + (d > when)] += 1
                found[3 + (d > when)] += float(minutes) if minutes in ("5", "1.5") else 0
    inputs = pet_inputs(spark, [], activities, visits, with_drop_date=True)
    got = activity_around_visits(inputs.activities, inputs.health)
    assert got.columns == ["issue", "visits", "entries_before", "entries_after", "minutes_before", "minutes_after"]
    assert {r.issue: list(r)[1:] for r in got.collect()} == want


def test_habits_tell_types_of_unseen_pets(spark):
    rng = random.Random(5)
    habits = {"dog": ("Walking", 60), "Fish ": ("Swimming", 15), "BIRD": ("Playing", 5)}
    kinds = {pet: rng.choice(["dog", "dog", *habits]) for pet in range(1, 400)}
    registry = [(1, pet, None, kind) for pet, kind in kinds.items()] + [(1, 5, None, "Cat"), (1, 500, None, ""), (1, None, None, "dog")]
    activities = [(pet, ONE, habits[kind][0] if rng.random() < 0.8 else "Resting", str(habits[kind][1] + rng.randrange(5)))
                  for pet, kind in kinds.items() for _ in range(6)]
    activities, registry = spark.createDataFrame(activities, ACTIVITY_SCHEMA), spark.createDataFrame(registry, REGISTRY_SCHEMA)
    got = holdout_accuracy(activities, registry).first()
    held = [pet for pet in kinds if pet % 5 == 0 and pet != 5]
    assert (got.training_pets, got.held_out_pets) == (len(kinds) - len(held) - 1, len(held))
    assert got.majority_accuracy == sum(kinds[pet] == "dog" for pet in held) / len(held)
    assert got.accuracy > 0.95
    assert tuple(holdout_accuracy(activities.where("pet_id % 5 = 0"), registry).first())[2:] == (None, None)
    assert tuple(holdout_accuracy(activities.where("pet_id % 5 > 0"), registry).first())[2:] == (None, None)


HEALTH = "pet_id,visit_date,issue,resolution"
ACTIVITY = "pet_id,date,activity_type,duration_minutes"


def landed(spark, files):
    """Lines of {name: (day in January, feed, lines)}."""
    lines = feed_lines(spark, {name: (feed, text) for name, (_, feed, text) in files.items()})
    days = F.create_map(*(F.lit(x) for name, (day, *_) in files.items() for x in (name, dt.datetime(2023, 1, day))))
    return lines.withColumn("received_at", days[F.col("drop_file")])


def test_entries_get_the_registry_of_their_night(spark):
    lines = landed(spark, {
        "u1": (2, "users", [USERS, "1,10,66+,Dog", "2,10,,"]), "u2": (4, "users", [USERS, "1,10,66+,Cat", "3,11,66+,Fish"]),
        "a1": (1, "pet_activities", [ACTIVITY, "10,2023-01-01,Walk,5"]), "a2": (2, "pet_activities", [ACTIVITY, "10,2023-01-01,Walk,5"]),
        "h3": (3, "pet_health", [HEALTH, "11,2023-01-01,,"]), "a5": (5, "pet_activities", [ACTIVITY, "10,2023-01-01,,5", ",2023-01-01,x,5"])})
    two, four = dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 4)
    assert rows(entries_as_registered(lines)) == sorted([
        ("a1", 2, "activity", 10, ONE, "Walking", None, None, None, None), ("a2", 2, "activity", 10, ONE, "Walking", 2, None, None, two),
        ("h3", 2, "health", 11, ONE, "Health", None, None, None, None), ("a5", 2, "activity", 10, ONE, "Health", 1, "66+", "Cat", four),
        ("a5", 3, "activity", None, ONE, "x", None, None, None, None)], key=str)


def test_figures_are_traced_to_their_files(spark):
    lines = landed(spark, {
        "u": (1, "users", [USERS, "2,10,66+,Dog"]), "h": (1, "pet_health", [HEALTH, "10,,,"]),
        "a": (1, "pet_activities", [ACTIVITY, "10,2023-01-01,Walk,5", "10,2023-01-01,Walk,5", "99,2023-01-01,Walk,5"]),
        "bad": (1, "pet_activities", [ACTIVITY, "10,2023-01-01,Walk,5", "10,,Walk,5"])})
    registry = spark.createDataFrame([(1, 10, None, None), (1, 11, None, None), (1, None, None, None)], REGISTRY_SCHEMA)
    assert rows(figure_source_trace(lines, registry)) == sorted([
        ("entries_by_month", "2023-01", "a", 2, 4), ("entries_by_month", None, "h", 1, 2), ("entries_by_month", None, None, 0, 2),
        ("entries_by_activity", "Walking", "a", 2, 4), ("entries_by_activity", "Health", "h", 1, 2),
        ("entries_by_activity", None, None, 0, 2)], key=str)


def test_reordered_files_are_read_by_their_headers(spark, scratch):
    lines = landed(spark, {
        "right": (1, "pet_activities", [ACTIVITY, "10,2023-01-01,Walk,5"]),
        "swapped": (1, "pet_activities", ['"pet_id","date","duration_minutes","activity_type"\r', '10,2023-01-01,"5","Walk"\r', "10,2023-01-01,7"]),
        "moved": (1, "pet_health", ["visit_date,pet_id,issue,resolution", "2023-01-01,10,a,b"]),
        "broken": (1, "pet_activities", ["date,pet_id,activity_type,duration_minutes", "oops,2023-01-01,Walk,5"]),
        "other": (1, "pet_activities", ["pet,date,activity_type,duration_minutes", "10,2023-01-01,Play,5"])})
    stored = log_entries(passed_data_lines(lines, ACTIVITY_FEED, HEALTH_FEED)).select(
        "drop_file", "line_no", "source", "pet_id", "date", "activity_type", "duration_minutes", "issue", "resolution")
    # Read by its header, the broken file has no date and fails its gate.
    assert {r.drop_file for r in stored.collect()} == {"right", "swapped", "other", "broken"}
    want = sorted([
        ("right", 2, "activity", 10, ONE, "Walking", "5", "", "", False), ("other", 2, "activity", 10, ONE, "Playing", "5", "", "", False),
        ("swapped", 2, "activity", 10, ONE, "Walking", "5", "", "", True), ("swapped", 3, "activity", 10, ONE, "Health", "0", "", "", True),
        ("moved", 2, "health", 10, ONE, "Health", "0", "a", "b", True)], key=str)
    for _ in range(2):
        correct_reordered_files(lines, scratch)
        assert rows(corrected_log(spark, stored, scratch)) == want
