"""Longest activity streaks and gaps between health visits."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from kennel.plans.usage import activity_streaks, health_visit_gaps
from kennel.schemas import ACTIVITY_SCHEMA, HEALTH_SCHEMA

D = dt.date


def brute_streaks(rows):
    days = defaultdict(set)
    for pet, day, _label, _minutes in rows:
        if pet is not None and day is not None:
            days[pet].add(day)
    out = {}
    for pet, ds in days.items():
        best = None
        for start in sorted(ds):
            if start - dt.timedelta(days=1) in ds:
                continue
            length = 1
            while start + dt.timedelta(days=length) in ds:
                length += 1
            if best is None or length > best[0]:
                best = (length, start)
        out[pet] = (len(ds), best[0], best[1])
    return out


def test_streaks_hand_made(spark):
    rows = [
        # Pet 1: a 2-day run, then a 3-day run across a month end, repeats kept once.
        (1, D(2023, 1, 1), "Walk", "10"),
        (1, D(2023, 1, 2), None, None),
        (1, D(2023, 1, 30), "Play", "5"),
        (1, D(2023, 1, 31), "Play", "5"),
        (1, D(2023, 1, 31), "Rest", "-"),
        (1, D(2023, 2, 1), "Walk", "abc"),
        # Pet 2: two 2-day runs tie; the earlier one wins.
        (2, D(2024, 3, 10), "Walk", "1"),
        (2, D(2024, 3, 11), "Walk", "1"),
        (2, D(2024, 2, 28), "Walk", "1"),
        (2, D(2024, 2, 29), "Walk", "1"),
        # Pet 3: a single day.
        (3, D(2022, 6, 1), "Walk", "1"),
        # Dropped: no pet, no date.
        (None, D(2023, 1, 3), "Walk", "1"),
        (3, None, "Walk", "1"),
    ]
    got = {r.pet_id: (r.active_days, r.longest_streak, r.streak_start)
           for r in activity_streaks(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()}
    assert got == {1: (5, 3, D(2023, 1, 30)), 2: (4, 2, D(2024, 2, 28)), 3: (1, 1, D(2022, 6, 1))}


days_st = st.dates(min_value=D(2023, 1, 1), max_value=D(2023, 2, 15))
rows_st = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), days_st),
                             st.just("Walk"), st.just("1")), max_size=60)


@settings(max_examples=20, deadline=None)
@given(rows_st)
def test_streaks_match_brute_force(spark, rows):
    got = {r.pet_id: (r.active_days, r.longest_streak, r.streak_start)
           for r in activity_streaks(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()}
    assert got == brute_streaks(rows)


def test_visit_gaps_hand_made(spark):
    rows = [
        (7, D(2023, 3, 1), "Checkup", "Done"),
        (7, D(2023, 3, 1), "Checkup", "Done"),
        (7, D(2023, 3, 15), None, None),
        (7, D(2023, 4, 2), "Injury", ""),
        (8, D(2023, 3, 5), "Checkup", None),
        (7, None, "Checkup", "Done"),
        (None, D(2023, 1, 1), "Checkup", "Done"),
        (None, D(2023, 1, 4), "Checkup", "Done"),
    ]
    got = Counter(tuple(r) for r in health_visit_gaps(spark.createDataFrame(rows, HEALTH_SCHEMA)).collect())
    assert got == Counter([
        (7, D(2023, 3, 1), 2, None, None),
        (7, D(2023, 3, 15), 1, D(2023, 3, 1), 14),
        (7, D(2023, 4, 2), 1, D(2023, 3, 15), 18),
        (8, D(2023, 3, 5), 1, None, None),
        # Visits without a pet form one group.
        (None, D(2023, 1, 1), 1, None, None),
        (None, D(2023, 1, 4), 1, D(2023, 1, 1), 3),
    ])
