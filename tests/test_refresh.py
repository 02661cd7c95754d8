"""Adding deliveries to a stored warehouse."""

from __future__ import annotations

import pytest

from dimwright.operators import joins
from dimwright.plans import warehouse
from dimwright.plans.star import DIMENSION_TABLES, StagingRejected
from dimwright.plans.warehouse import WAREHOUSE_TABLES, build_warehouse, open_warehouse, refresh_warehouse, warehouse_rows
from dimwright.sources.store import TableStore
from tests.helpers import assert_same, plan_text
from tests.phones import feed, phone


def contents(store) -> dict[str, set]:
    return {t: {tuple(r) for r in df.collect()} for t, df in open_warehouse(store).items()}


def test_refresh_keeps_ids_and_equals_a_full_build(spark, scratch):
    old = [phone(), phone(model="A2"), phone(model="A2", ram_capacity=None), phone(brand_name="Bolt", price=None)]
    new = [phone(), phone(), phone(brand_name="Core"), phone(model="A2", ram_capacity=None), phone(price=None), phone(num_cores=None)]
    store, whole = TableStore(spark, f"{scratch}/grown"), TableStore(spark, f"{scratch}/whole")
    build_warehouse(feed(spark, old), store)
    before = contents(store)
    report = {r.table_name: (r.kept, r.added) for r in refresh_warehouse(feed(spark, new), store).collect()}
    after = contents(store)
    build_warehouse(feed(spark, old + new), whole)
    assert set(report) == set(WAREHOUSE_TABLES)
    for table, rows in after.items():
        assert before[table] <= rows
        assert report[table] == (len(before[table]), len(rows) - len(before[table]))
        assert len({r[0] for r in rows}) == len(rows) == open_warehouse(whole)[table].count()
    assert report["fact_smartphones"] == (3, 2)
    assert_same(warehouse_rows(store), warehouse_rows(whole).toPandas())
    again = refresh_warehouse(feed(spark, new), store).collect()
    assert {r.added for r in again} == {0}
    assert contents(store) == after


def test_refused_delivery_leaves_the_warehouse_as_it_was(spark, scratch):
    store = TableStore(spark, f"{scratch}/mart")
    build_warehouse(feed(spark, [phone()]), store)
    before = contents(store)
    with pytest.raises(StagingRejected):
        refresh_warehouse(feed(spark, [phone(model="A9"), phone(os=None)]), store)
    assert contents(store) == before
    assert len(before) == len(DIMENSION_TABLES) + 1


def test_few_but_long_rows_are_not_broadcast(spark, monkeypatch):
    side = spark.createDataFrame([(1, "x" * 2000), (2, None)], "k long, name string")
    hinted = lambda: "strategy=broadcast" in plan_text(joins.broadcast_if_small(side, rows=2), "extended")
    assert hinted()
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 1000)
    assert not hinted()


def test_a_refresh_looks_up_the_largest_dimension_last_too(spark, scratch, monkeypatch):
    store, sizes, build_fact = TableStore(spark, f"{scratch}/mart"), [], warehouse.build_fact
    monkeypatch.setattr(warehouse, "build_fact", lambda *a, **k: sizes.append(k.get("sizes")) or build_fact(*a, **k))
    build_warehouse(feed(spark, [phone()]), store)
    refresh_warehouse(feed(spark, [phone(), phone(model="A2")]), store)
    assert sizes[-1] == {t: 2 if t == "dim_model" else 1 for t in DIMENSION_TABLES}
