"""Price estimates, budgets, spellings, department growth, and reports over a stored star."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimwright import jobs
from dimwright.functions.columns import _fold
from dimwright.plans import catalogue, staging, workforce
from dimwright.plans.star import complete_rows, fact_rows
from dimwright.sources.tables import read_staging
from tests.helpers import assert_same, duck
from tests.phones import feed, phone


def test_department_growth(spark, sf001):
    assert_same(jobs.department_growth(spark, sf001), duck(sf001, workforce.DEPARTMENT_GROWTH_SQL))


def test_names_take_their_commonest_spelling(spark):
    names = ["Lumé", "lume", " LUMÉ ", "Lumé ", "Acme", "ACME", None]
    rows = feed(spark, [phone(brand_name=n, model=str(i), os="Android " if i < 5 else None) for i, n in enumerate(names)])
    out = staging.conform_names(rows)
    got = {r.model: (r.brand_name, r.os) for r in out.collect()}
    assert [got[str(i)][0] for i in range(7)] == ["Lumé"] * 4 + ["ACME"] * 2 + [None]
    assert [got[str(i)][1] for i in range(7)] == ["Android"] * 5 + [None] * 2
    assert staging.conform_names(out).exceptAll(out).count() == 0


def test_conformed_listings_feed_other_jobs(spark, data_root):
    data = f"{data_root}/odd"
    out = jobs.conform_catalogue(spark, data)
    raw = read_staging(spark, data)
    assert out.columns == raw.columns and out.count() == raw.count()
    for c in staging.CONFORMED_COLUMNS:
        values = [r[0] for r in out.select(c).distinct().collect() if r[0] is not None]
        assert len({_fold(v) for v in values}) == len(values)
    kept = [c for c in raw.columns if c not in staging.CONFORMED_COLUMNS]
    assert out.select(kept).exceptAll(raw.select(kept)).count() == 0


@pytest.mark.parametrize("report", [catalogue.top_rated_phones, catalogue.fastest_charging, catalogue.composite_ranking])
def test_top_reports_take_rows_with_repeats(spark, report):
    phones = [phone(model=f"M{i % 7}", avg_rating=[None, 8.0, 8.5][i % 3], price=[None, 5, 9][i % 2], fast_charging=i % 4 * 10) for i in range(30)]
    for rows in (phones * 3, phones[:2] * 4, []):
        listed = feed(spark, rows)
        for k in (1, 3, 50):
            expected = report(fact_rows(listed), k).collect()
            assert report(complete_rows(listed), k, repeats=True).collect() == expected


def test_reports_over_the_stored_star(spark, data_root, scratch):
    data = f"{scratch}/feed"
    path = f"{data}/smartphones.parquet"
    read_staging(spark, f"{data_root}/sf0.001").write.parquet(path)
    stored = jobs.reports_over_stored_star(spark, data).toPandas()
    for name in ("brand_summary", "top_rated_phones", "composite_ranking", "popular_resolution", "battery_by_os"):
        expected = getattr(jobs, name)(spark, data).toPandas().rename(columns=str.lower)
        assert_same(stored[stored.report == name].rename(columns=str.lower)[list(expected.columns)], expected)
    assert stored.report.nunique() == 14
    # Made-up late delivery: reports keep to the committed build until the next one.
    feed(spark, [phone(brand_name="Latecomer")]).write.mode("append").parquet(path)
    assert jobs.reports_over_stored_star(spark, data).where(F.col("brand_name") == "Latecomer").count() == 0
    jobs.build_warehouse(spark, data)
    assert jobs.reports_over_stored_star(spark, data).where(F.col("brand_name") == "Latecomer").count() > 0
