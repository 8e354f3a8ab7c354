"""Follow-up intervals per issue and the owner age x month x weekday matrix."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import GOLDEN_CONSOLIDATED, golden_inputs
from kennel.plans.usage import health_followup_intervals, owner_activity_heatmap
from kennel.schemas import HEALTH_SCHEMA

D = dt.date


def brute_followups(rows):
    visits = defaultdict(Counter)
    for pet, day, issue, _resolution in rows:
        if pet is not None and day is not None:
            visits[(pet, issue)][day] += 1
    out = Counter()
    for (pet, issue), per_day in visits.items():
        days = sorted(per_day)
        for i, day in enumerate(days):
            nxt = days[i + 1] if i + 1 < len(days) else None
            out[(pet, issue, day, per_day[day], nxt, (nxt - day).days if nxt else None)] += 1
    return out


def followups(spark, rows):
    df = health_followup_intervals(spark.createDataFrame(rows, HEALTH_SCHEMA))
    return Counter(tuple(r) for r in df.collect())


def test_followups_hand_made(spark):
    rows = [
        # Pet 7: two checkups on one day, a later checkup; an injury in between
        # does not break the checkup chain.
        (7, D(2023, 3, 1), "Checkup", "Done"),
        (7, D(2023, 3, 1), "Checkup", None),
        (7, D(2023, 3, 10), "Injury", ""),
        (7, D(2023, 4, 30), "Checkup", "Done"),
        # Visits with no issue follow each other as their own group.
        (7, D(2023, 5, 1), None, None),
        (7, D(2023, 5, 3), None, None),
        # Dropped: no pet, no date.
        (None, D(2023, 1, 1), "Checkup", "Done"),
        (8, None, "Checkup", "Done"),
    ]
    assert followups(spark, rows) == Counter([
        (7, "Checkup", D(2023, 3, 1), 2, D(2023, 4, 30), 60),
        (7, "Checkup", D(2023, 4, 30), 1, None, None),
        (7, "Injury", D(2023, 3, 10), 1, None, None),
        (7, None, D(2023, 5, 1), 1, D(2023, 5, 3), 2),
        (7, None, D(2023, 5, 3), 1, None, None),
    ])


days_st = st.dates(min_value=D(2023, 1, 1), max_value=D(2023, 3, 31))
rows_st = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), days_st),
                             st.sampled_from(["Checkup", "Dental", None]), st.just("Done")),
                   max_size=60)


@settings(max_examples=20, deadline=None)
@given(rows_st)
def test_followups_match_brute_force(spark, rows):
    assert followups(spark, rows) == brute_followups(rows)


def test_heatmap_matches_consolidated_rows(spark):
    cells = defaultdict(list)
    for pet, day, label, *_rest, age, _type, ym in GOLDEN_CONSOLIDATED:
        if label is not None and day is not None:
            cells[(age, ym, day.isoweekday())].append(pet)
    expected = Counter((*k, len(v), len(set(v))) for k, v in cells.items())
    got = Counter(tuple(r) for r in owner_activity_heatmap(golden_inputs(spark)).collect())
    assert got == expected
