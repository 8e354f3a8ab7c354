"""Estimates against exact answers computed by brute force."""

import pandas as pd

from kennel import entrypoints as E
from kennel.plans import estimates as X
from kennel.plans import report as R
from kennel.plans import usage as U
from kennel.sources.tables import read_inputs


def test_summary_estimates_within_five_percent(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    exact = {r.metric: r.value for r in R.summary_kpis(inputs).collect()}
    for r in X.approx_summary_kpis(inputs).collect():
        assert abs(r.estimate - exact[r.metric]) <= 0.05 * exact[r.metric]


def test_monthly_active_estimates(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    exact = {r.year_month: r.active_pets for r in U.monthly_active_pets(inputs).collect()}
    est = {r.year_month: r.estimate for r in X.approx_monthly_active_pets(inputs).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, small_dir):
    rows = E.approx_duration_quantiles(spark, small_dir).collect()
    log = E.unified_event_log(spark, small_dir).where("source = 'activity'").toPandas()
    log["minutes"] = pd.to_numeric(log["duration_minutes"].str.strip(), errors="coerce")
    for r in rows:
        values = log.loc[log.activity_type == r.activity_type, "minutes"].dropna().sort_values()
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = (values < v).sum() + 1, (values <= v).sum()
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_hot_pets_against_exact_shares(spark, small_dir):
    acts = read_inputs(spark, small_dir).activities.toPandas()
    shares = acts.pet_id.dropna().value_counts(normalize=True)
    got = {r.pet_id: r.est_share for r in E.hot_pet_detection(spark, small_dir).collect()}
    for pet, share in shares.items():
        if share >= 0.01:
            assert pet in got
        if share < 0.009:
            assert pet not in got
    for pet, est in got.items():
        assert abs(est - shares[pet]) <= 0.001
