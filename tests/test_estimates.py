"""Estimates against exact answers, outliers and late-month reloads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import feed
from compare import duck
from feedstar import jobs, jobs_sql
from feedstar.operators.outliers import series_outliers
from feedstar.operators.star import split_star_facts

T = dt.datetime(2027, 1, 1)


def tables_of(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_series_estimate_within_five_percent(spark, data_dir):
    d = tables_of(data_dir)
    got = {r["period"]: r["series_estimate"] for r in jobs.approx_distinct_series_per_month(spark, d).collect()}
    exact = dict(duck(d).execute(
        f"WITH {jobs_sql.CLEAN_CTES} SELECT ref_date, count(DISTINCT (geo, dguid, seasonal_adjustment, naics)) FROM clean GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantile_estimates_are_group_values_near_the_rank(spark, data_dir):
    d = tables_of(data_dir)
    est = {(r["id_naics"], r["year"]): r for r in jobs.approx_value_quantiles(spark, d).collect()}
    values = {}
    for code, year, v in duck(d).execute(
        f"WITH {jobs_sql.CLEAN_CTES}, {jobs_sql.DIMENSION_CTES} SELECT id_naics, year(date_sales), value FROM resolved"
    ).fetchall():
        values.setdefault((code, year), []).append(v)
    assert set(est) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        r = est[key]
        assert r["n"] == n
        for q, p in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[q]]
            assert ranks, (key, q)
            assert min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1), (key, q)


def test_outlier_flags_a_spike(spark):
    rows = [(f"2020-{m:02d}", "North", "X35", "Unadjusted", "Food [311]", str(100 + m % 3)) for m in range(1, 13)]
    rows[6] = ("2020-07", "North", "X35", "Unadjusted", "Food [311]", "5000")
    out = series_outliers(split_star_facts(feed(spark, rows))).where(F.col("is_outlier")).collect()
    assert [r["date_sales"] for r in out] == [dt.date(2020, 7, 1)]
