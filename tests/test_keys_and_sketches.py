"""Dense ids, global ranks, sketches and text folding against brute force."""

from __future__ import annotations

import collections
import math
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from dimwright import jobs
from dimwright.operators import aggregates
from dimwright.operators.aggregates import group_rows
from dimwright.operators.keys import rank_by, with_dense_ids
from dimwright.plans import catalogue, staging
from dimwright.plans.star import fact_rows
from dimwright.sources.tables import read_staging
from tests.helpers import plan_text
from tests.phones import feed, phone


def test_dense_ids_per_group_survive_repartitioning(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), "id").repartition(11)
    got = with_dense_ids(df, "k", by=["g"]).groupBy("g").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi"), F.countDistinct("k").alias("d"), F.count("*").alias("n")
    )
    for r in got.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_rank_matches_brute_force_with_a_hot_value(spark):
    rnd = random.Random(7)
    values = [None] * 30 + [500] * 3000 + [rnd.randint(0, 900) for _ in range(6000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    got = {r["id"]: r["r"] for r in rank_by(df, "v", "r", buckets=5).collect()}
    present = sorted((v for v in values if v is not None), reverse=True)
    higher = {}
    for i, v in enumerate(present):
        higher.setdefault(v, i)
    for i, v in enumerate(values):
        want = len(present) + 1 if v is None else higher[v] + 1
        assert got[i] == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_distinct_model_estimates_within_five_percent(spark, data_root, folder):
    st = read_staging(spark, f"{data_root}/{folder}")
    est = {r[0]: (r[1], r[2]) for r in catalogue.approx_models_per_brand(st).collect()}
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in st.select("brand_name", "model").collect():
        if r[0] is not None:
            rows[r[0]] += 1
            if r[1] is not None:
                exact[r[0]].add(r[1])
    assert set(est) == set(rows)
    for brand, (e, n) in est.items():
        assert n == rows[brand]
        assert abs(e - len(exact[brand])) <= 0.05 * len(exact[brand])


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    fr = fact_rows(read_staging(spark, sf001))
    got = {r[0]: r for r in catalogue.approx_price_quantiles(fr).collect()}
    prices = collections.defaultdict(list)
    for r in fr.select("brand_name", "price").where(F.col("price").isNotNull()).collect():
        prices[r[0]].append(r[1])
    assert set(got) == set(prices)
    for brand, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[brand]["prices"] == n
        for q, col in ((0.5, "price_p50"), (0.9, "price_p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, p in enumerate(ps) if p == got[brand][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s.strip()) if not unicodedata.combining(c)).lower()


def test_spelling_variants_match_brute_force(spark, sf001):
    st = read_staging(spark, sf001)
    got = {r[0]: (r[1], r[2]) for r in staging.brand_spelling_variants(st).collect()}
    spellings = collections.defaultdict(set)
    counts = collections.Counter()
    for (b,) in st.select("brand_name").collect():
        if b is not None:
            spellings[fold(b)].add(b)
            counts[fold(b)] += 1
    want = {k: (len(v), counts[k]) for k, v in spellings.items() if len(v) >= 2}
    assert got == want


def test_spelling_fold_keeps_letters_without_decomposition(spark):
    rows = [phone(brand_name=b) for b in ("Lumé", "lume ", "LUME", "Ørnvik", "ørnvik", "Ornvik")]
    got = {r[0]: r[1] for r in staging.brand_spelling_variants(feed(spark, rows)).collect()}
    assert got == {"lume": 3, "ørnvik": 2}


def test_rank_within_groups_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        g = None if i % 17 == 0 else ("hot" if i % 3 == 0 else f"g{i % 40}")
        v = None if i % 23 == 0 else (100 if i % 5 == 0 else rnd.randint(0, 300))
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r["id"]: r["r"] for r in rank_by(df, "v", "r", buckets=6, by=["g"]).collect()}
    groups = collections.defaultdict(list)
    for i, g, v in rows:
        groups[g].append(v)
    for i, g, v in rows:
        present = [x for x in groups[g] if x is not None]
        want = len(present) + 1 if v is None else 1 + sum(1 for x in present if x > v)
        assert got[i] == want


def test_groups_are_whole_whether_large_or_small(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, null, id % 4000) as k", "id as v")
    got = group_rows(rows, ["k"], F.count(F.lit(1)).alias("n"), F.min("v").alias("v"))
    want = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("v"))
    assert collections.Counter(got.collect()) == collections.Counter(want.collect())
    assert group_rows(rows.where("v < 0"), ["k"]).count() == 0


@pytest.mark.parametrize("job", [
    "lowest_price_listings",
    "staging_duplicates",
    "one_listing_per_model",
    "approx_price_quantiles",
    "normalized_features",
    "battery_by_os",
    "brand_speed_bins",
    "brand_summary",
    "performance_per_price",
    "price_by_brand_os",
    "speed_price_correlation",
])
def test_rows_are_shuffled_before_tasks_group_them(spark, scratch, job):
    feed(spark, [phone(price=100), phone(price=200)]).write.parquet(f"{scratch}/smartphones.parquet")
    assert "REPARTITION_BY_COL" in plan_text(getattr(jobs, job)(spark, scratch))


@pytest.mark.parametrize("job", [
    "normalized_features",
    "battery_by_os",
    "brand_speed_bins",
    "brand_summary",
    "performance_per_price",
    "price_by_brand_os",
    "speed_price_correlation",
])
def test_more_rows_are_grouped_in_more_tasks(spark, scratch, monkeypatch, job):
    feed(spark, [phone(price=price) for price in range(20)]).write.parquet(f"{scratch}/smartphones.parquet")
    monkeypatch.setattr(aggregates, "PARTITION_ROWS", 1)
    assert "20), REPARTITION_BY_NUM" in plan_text(getattr(jobs, job)(spark, scratch))


@pytest.mark.parametrize("job", [
    "battery_by_os",
    "brand_speed_bins",
    "brand_summary",
    "performance_per_price",
    "price_by_brand_os",
    "speed_price_correlation",
])
def test_tasks_group_few_rows_however_many_partitions_a_session_has(spark, scratch, monkeypatch, job):
    feed(spark, [phone(price=price) for price in range(20)]).write.parquet(f"{scratch}/smartphones.parquet")
    monkeypatch.setattr(aggregates, "PARTITION_ROWS", 1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert "20), REPARTITION_BY_NUM" in plan_text(getattr(jobs, job)(spark, scratch))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.mark.parametrize("job", [
    "brand_summary",
    "brand_speed_bins",
    "performance_per_price",
    "price_by_brand_os",
    "speed_price_correlation",
])
def test_tasks_deal_many_rows_without_holding_them(spark, scratch, monkeypatch, job):
    feed(spark, [phone(price=price) for price in range(300)]).write.parquet(f"{scratch}/smartphones.parquet")
    monkeypatch.setattr(aggregates, "PARTITION_ROWS", 1)
    assert "200), REPARTITION_BY_NUM" in plan_text(getattr(jobs, job)(spark, scratch))
