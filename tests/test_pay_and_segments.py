"""Pay overtaken by later joiners, and market segments."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import numpy as np

from dimwright import jobs
from dimwright.plans import pay, segments
from dimwright.plans.catalogue import SCORED_FEATURES
from dimwright.plans.star import fact_rows
from tests.helpers import assert_same, duck
from tests.phones import feed, phone


def test_pay_inversions(spark, sf001):
    assert_same(jobs.pay_inversions(spark, sf001), duck(sf001, pay.PAY_INVERSIONS_SQL))


def test_pay_inversions_of_one_large_department_with_ties_and_gaps(spark):
    draw = random.Random(3)
    day = lambda: datetime.date(2020, 1, 1) + datetime.timedelta(days=draw.randrange(40))
    staff = [(i, None, draw.choice([1, 1, 1, 2]), Decimal(draw.randrange(30)), day()) for i in range(900)]
    odd = [(1000, "a", None, Decimal(5), day()), (1001, "b", 9, Decimal(5), day()), (1002, "c", 1, None, day()), (1003, "d", 1, Decimal(99), None), (1004, "e", 3, Decimal(5), day())]
    emp = spark.createDataFrame(staff + odd, "id long, name string, department_id long, salary decimal(10,2), joining_date date")
    dept = spark.createDataFrame([(1, "x", "y"), (2, "x", "y"), (3, None, None), (None, "z", None)], "id long, name string, location string")
    got = {r.id: (r.colleagues, r.newer_paid_more) for r in pay.pay_inversions(emp, dept).collect()}
    want = {1004: (0, 0)}
    for i, _, department, salary, date in staff:
        others = [s for s in staff if s[2] == department]
        want[i] = (len(others) - 1, sum(s[3] > salary and s[4] > date for s in others))
    assert got == want
    assert pay.pay_inversions(emp.where("false"), dept).count() == 0


def _spread(points: np.ndarray, segment: np.ndarray) -> float:
    return sum(((points[segment == s] - points[segment == s].mean(axis=0)) ** 2).sum() for s in np.unique(segment))


def test_market_segments_are_close(spark, data_root):
    out = jobs.market_segments(spark, f"{data_root}/sf0.001").toPandas()
    features = list(SCORED_FEATURES.values())
    points, draw = out[features].to_numpy(), np.random.default_rng(0)
    assert set(out.segment) == {1, 2, 3, 4}
    assert out.groupby(features).segment.nunique().max() == 1
    least = np.inf
    for _ in range(40):
        centres = points[draw.choice(len(points), 4, replace=False)]
        for _ in range(40):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == s].mean(axis=0) if (nearest == s).any() else centres[s] for s in range(4)])
        least = min(least, _spread(points, nearest))
    assert _spread(points, out.segment.to_numpy()) <= 1.02 * least


def test_market_segments_of_few_phones(spark):
    better = {"avg_rating": 8.9, "processor_speed": 3.3, "ram_capacity": 64, "battery_capacity": 9000}
    low, high = phone(model="low"), phone(model="high", primary_camera_rear=300, refresh_rate=165, **better)
    out = segments.market_segments(fact_rows(feed(spark, [low, phone(model="low", price=7), high])))
    assert out.count() == 3
    found = {r.model_name: r.segment for r in out.collect()}
    assert len(set(found.values())) == 2 and set(found.values()) <= {1, 2, 3, 4}
    assert segments.market_segments(fact_rows(feed(spark, [low]))).count() == 0
