"""Star-schema build: edge cases, key properties and the rejoin property."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dimwright import jobs
from dimwright.operators import aggregates
from dimwright.plans import catalogue, star, warehouse
from dimwright.plans.star import DIMENSIONS, StagingRejected, fact_rows
from dimwright.plans.warehouse import open_warehouse, publish_star, warehouse_rows
from dimwright.sources.store import TableStore
from dimwright.sources.tables import read_staging
from tests.helpers import assert_same, plan_text
from tests.phones import feed, phone


def build(spark, scratch, rows, **kw):
    store = TableStore(spark, f"{scratch}/mart")
    return publish_star(feed(spark, rows), store, **kw), store


def test_identical_phones_give_one_fact_row(spark, scratch):
    result, _ = build(spark, scratch, [phone(), phone()])
    assert result.counts["fact_smartphones"] == 1


def test_price_variants_are_separate_facts_of_one_model(spark, scratch):
    result, _ = build(spark, scratch, [phone(price=100), phone(price=200)])
    assert result.counts["fact_smartphones"] == 2
    assert result.counts["dim_model"] == 1


def test_model_under_two_brands_is_two_members(spark, scratch):
    result, _ = build(spark, scratch, [phone(brand_name="Acme"), phone(brand_name="Zeta")])
    assert result.counts["dim_model"] == 2
    assert result.counts["fact_smartphones"] == 2
    models = result.tables["dim_model"].join(result.tables["dim_brand"], "brand_id").collect()
    assert sorted((r["model_name"], r["brand_name"]) for r in models) == [("A1", "Acme"), ("A1", "Zeta")]


def test_null_attribute_keeps_member_but_no_fact_unless_null_safe(spark, scratch):
    rows = [phone(), phone(model="A2", fast_charging=None)]
    result, _ = build(spark, scratch, rows)
    assert result.counts["dim_battery"] == 2
    assert result.counts["fact_smartphones"] == 1
    safe, _ = build(spark, scratch, rows, fact_table="fact_null_safe", null_safe=True)
    assert safe.counts["fact_null_safe"] == 2
    assert safe.tables["fact_null_safe"].where(F.col("battery_id").isNull()).count() == 0


@pytest.mark.parametrize("bad", [{"brand_name": None}, {"os": None}, {"model": "x" * 101}])
def test_bad_feed_fails_before_writing(spark, scratch, bad):
    store = TableStore(spark, f"{scratch}/mart")
    with pytest.raises(StagingRejected):
        publish_star(feed(spark, [phone(), phone(**bad)]), store)
    with pytest.raises(Exception):
        open_warehouse(store)


def test_case_variants_are_separate_members(spark, scratch):
    result, _ = build(spark, scratch, [phone(brand_name="Acme"), phone(brand_name="acme"), phone(brand_name="Acme ")])
    assert result.counts["dim_brand"] == 3


def test_memory_columns_are_not_swapped(spark, scratch):
    result, _ = build(spark, scratch, [phone(internal_memory=128, extended_memory_available=1, ram_capacity=8)])
    row = result.tables["dim_memory"].collect()[0]
    assert (row["ram_capacity"], row["extended_memory_available"], row["internal_memory"]) == (8, 1, 128)


def test_doubling_the_feed_changes_nothing(spark, scratch, sf001):
    staging = read_staging(spark, sf001)
    once = publish_star(staging, TableStore(spark, f"{scratch}/once")).counts
    twice = publish_star(staging.unionByName(staging), TableStore(spark, f"{scratch}/twice")).counts
    assert once == twice
    assert_same(catalogue.brand_summary(fact_rows(staging.unionByName(staging))),
                catalogue.brand_summary(fact_rows(staging)).toPandas())


def test_reader_sees_newest_complete_build(spark, scratch):
    store = TableStore(spark, f"{scratch}/mart")
    publish_star(feed(spark, [phone()]), store)
    first = open_warehouse(store)["fact_smartphones"].count()
    publish_star(feed(spark, [phone(), phone(price=1), phone(price=2)]), store)
    assert (first, open_warehouse(store)["fact_smartphones"].count()) == (1, 3)
    with pytest.raises(StagingRejected):
        publish_star(feed(spark, [phone(os=None)]), store)
    assert open_warehouse(store)["fact_smartphones"].count() == 3


def test_pruned_star_join_gives_the_same_report(spark, scratch, sf001):
    staging = read_staging(spark, sf001)
    store = TableStore(spark, f"{scratch}/mart")
    publish_star(staging, store)
    pruned = warehouse_rows(store, columns=["brand_name", "price"])
    assert pruned.columns == ["brand_name", "price"]
    assert_same(catalogue.brand_summary(pruned), catalogue.brand_summary(fact_rows(staging)).toPandas(), ordered=False)


def test_null_safe_fact_keeps_every_distinct_row(spark, scratch, sf001):
    from dimwright.plans.star import STAGING_COLUMNS, join_star

    staging = read_staging(spark, sf001)
    result = publish_star(staging, TableStore(spark, f"{scratch}/mart"), fact_table="fact_smartphones", null_safe=True)
    assert result.counts["fact_smartphones"] == staging.distinct().count()
    fact = result.tables["fact_smartphones"]
    for dim in DIMENSIONS:
        assert fact.where(F.col(dim.key).isNull()).count() == 0
    assert STAGING_COLUMNS[0] == "brand_name"
    assert join_star(result.tables).count() == result.counts["fact_smartphones"]


@pytest.mark.parametrize("job", [
    "build_warehouse",
    "fact_smartphones",
    "fact_smartphones_null_safe",
    "star_integrity_check",
])
def test_members_are_grouped_by_their_own_columns(spark, scratch, monkeypatch, job):
    feed(spark, [phone(), phone(model="B2", os="other")]).write.parquet(f"{scratch}/smartphones.parquet")
    plans, number = [], star.with_dense_ids
    monkeypatch.setattr(star, "with_dense_ids", lambda df, *a, **k: plans.append(plan_text(df)) or number(df, *a, **k))
    getattr(jobs, job)(spark, scratch)
    assert len(plans) == 1 and "Expand" not in plans[0]


@pytest.mark.parametrize("job", ["fact_smartphones", "fact_smartphones_null_safe", "star_integrity_check", "star_rows"])
def test_facts_are_shuffled_for_a_large_dimension_after_all_other_lookups(spark, scratch, monkeypatch, job):
    feed(spark, [phone(), phone(model="B2")]).write.parquet(f"{scratch}/smartphones.parquet")
    plans, build_fact = [], warehouse.build_fact

    def noted(*args, **kwargs):
        fact = build_fact(*args, **kwargs)
        plans.append(plan_text(fact))
        return fact

    monkeypatch.setattr(warehouse, "build_fact", noted)
    settings = {"spark.dimwright.broadcastRowLimit": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        getattr(jobs, job)(spark, scratch)
    finally:
        for name in settings:
            spark.conf.unset(name)
    joins = re.findall("(SortMerge|BroadcastHash)Join", plans[0].split("\n\n")[0])
    assert joins[0] == "SortMerge" and joins.count("SortMerge") == 1


@pytest.mark.parametrize("job", ["fact_smartphones_null_safe", "star_integrity_check"])
def test_more_facts_are_looked_up_in_more_tasks(spark, scratch, monkeypatch, job):
    rows = [phone(model=f"m{price}", price=price) for price in range(20)] + [phone(model=None)]
    feed(spark, rows).write.parquet(f"{scratch}/smartphones.parquet")
    plans, build_fact = [], warehouse.build_fact

    def noted(*args, **kwargs):
        fact = build_fact(*args, **kwargs)
        plans.append(plan_text(fact, "simple"))
        return fact

    monkeypatch.setattr(warehouse, "build_fact", noted)
    monkeypatch.setattr(aggregates, "PARTITION_ROWS", 1)
    settings = {"spark.dimwright.broadcastRowLimit": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        result = getattr(jobs, job)(spark, scratch)
        assert result.count() == (21 if job == "fact_smartphones_null_safe" else 0)
    finally:
        for name in settings:
            spark.conf.unset(name)
    dealt = re.findall(r"hashpartitioning\((.*), (\d+)\), (\w+)", plans[0])
    assert [(n, why) for keys, n, why in dealt if "_dw_part" not in keys] == [("21", "REPARTITION_BY_NUM")] * 2
