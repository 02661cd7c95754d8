"""Catalogue reports on small feeds built to hit their edge cases."""

from __future__ import annotations

import math

from dimwright.plans import catalogue
from dimwright.plans.star import fact_rows
from tests.phones import feed, phone


def rows_of(spark, rows):
    return fact_rows(feed(spark, rows))


def test_speed_bins_edges(spark):
    rows = [phone(model=f"m{s}", processor_speed=s) for s in (1.99, 2.0, 2.49, 2.5, 3.1)]
    got = {(r[1], r[2]) for r in catalogue.brand_speed_bins(rows_of(spark, rows)).collect()}
    assert got == {("< 2.0 GHz", 1), ("2.0-2.5 GHz", 2), ("> 2.5 GHz", 2)}


def test_correlation_needs_more_than_twenty_rows_and_variance(spark):
    rows = [phone(brand_name="B20", model=f"m{i}", price=1000 + i, processor_speed=1.0 + i / 10) for i in range(20)]
    rows += [phone(brand_name="B21", model=f"m{i}", price=1000 + 7 * i, processor_speed=1.0 + i / 10) for i in range(21)]
    rows += [phone(brand_name="Flat", model=f"m{i}", price=1000 + i, processor_speed=2.5) for i in range(25)]
    got = {r[0]: r[1] for r in catalogue.speed_price_correlation(rows_of(spark, rows)).collect()}
    assert set(got) == {"B21", "Flat"}
    assert math.isclose(got["B21"], 1.0, rel_tol=1e-12)
    assert got["Flat"] is None


def test_zero_price_is_skipped_by_performance_ratio(spark):
    rows = [phone(model="a", price=0), phone(model="b", price=10000)]
    got = catalogue.performance_per_price(rows_of(spark, rows)).collect()
    expected = (1.5 * 7.5 + 5 * 2.2 + 2 * 8 + 5000 / 100) / 10000
    assert math.isclose(got[0][1], expected, rel_tol=1e-12)


def test_constant_feature_makes_every_score_null(spark):
    rows = [phone(model=f"m{i}", ram_capacity=4 + i, refresh_rate=90) for i in range(4)]
    got = catalogue.normalized_features(rows_of(spark, rows)).collect()
    assert all(r["norm_refresh"] is None and r["composite_score"] is None and r["value_score"] is None for r in got)


def test_lowest_phone_scores_zero_with_null_value_score(spark):
    low = phone(model="low", avg_rating=6.0, processor_speed=1.5, ram_capacity=2, battery_capacity=3000,
                primary_camera_rear=8, refresh_rate=60)
    rows = [low, phone(model="high", avg_rating=9.0, processor_speed=3.0, ram_capacity=12, battery_capacity=6000,
                       primary_camera_rear=200, refresh_rate=144)]
    got = {r["model_name"]: r for r in catalogue.normalized_features(rows_of(spark, rows)).collect()}
    assert got["low"]["composite_score"] == 0.0 and got["low"]["value_score"] is None
    assert got["high"]["composite_score"] == 6.0
    top = catalogue.composite_ranking(rows_of(spark, rows)).collect()
    assert [r["model_name"] for r in top] == ["high", "low"]


def test_null_rating_is_kept_but_skipped_by_means_and_last_in_top_k(spark):
    rows = [phone(model="n", avg_rating=None, price=99999), phone(model="r", avg_rating=8.0, price=1)]
    fr = rows_of(spark, rows)
    assert fr.count() == 2
    assert catalogue.top_rated_phones(fr).collect()[-1]["model_name"] == "n"
    got = catalogue.rating_by_brand_5g(fr).collect()
    assert got[0]["average_rating"] == 8.0


def test_popular_resolution_can_be_null(spark):
    rows = [phone(model=f"m{i}", screen_size=5.0 + i, resolution_height=None) for i in range(3)]
    rows.append(phone(model="x"))
    displays = catalogue.display_members(feed(spark, rows))
    got = catalogue.popular_resolution(displays).collect()
    assert (got[0]["resolution"], got[0]["feature_count"]) == (None, 3)


def test_popular_refresh_rate_counts_members_not_phones(spark):
    rows = [phone(model=f"m{i}", refresh_rate=60) for i in range(5)]
    rows += [phone(model=f"n{i}", refresh_rate=90, screen_size=5.0 + i) for i in range(2)]
    got = catalogue.popular_refresh_rate(catalogue.display_members(feed(spark, rows))).collect()
    assert (got[0]["refresh_rate"], got[0]["feature_count"]) == (90, 2)


def test_fastest_charging_needs_the_flag(spark):
    rows = [phone(model="slow", fast_charging_available=0, fast_charging=200), phone(model="fast", fast_charging=120)]
    got = catalogue.fastest_charging(rows_of(spark, rows)).collect()
    assert [r["model_name"] for r in got] == ["fast"]
