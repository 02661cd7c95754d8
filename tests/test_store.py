"""The table store: staged tables stay invisible until their build is committed."""

from __future__ import annotations

import pytest

from dimwright.sources.store import TableStore, new_build_id


def test_uncommitted_build_is_never_read(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(LookupError):
        store.read("t")
    first = store.publish({"t": spark.range(3), "u": spark.range(1)})
    assert first == {"t": 3, "u": 1}
    # A build that writes its tables but stops before committing.
    stopped = new_build_id()
    store.stage(stopped, "t", spark.range(10))
    assert store.read("t").count() == 3
    second = new_build_id()
    store.stage(second, "t", spark.range(5))
    store.commit(second, {"t": 5})
    assert store.read("t").count() == 5
    # "u" is only in the first build, so it is still read from there.
    assert store.read("u").count() == 1
    with pytest.raises(LookupError):
        store.read_set(["t", "v"])


def test_build_ids_sort_in_time_order():
    ids = [new_build_id() for _ in range(50)]
    assert len(set(ids)) == 50
    assert [i[:22] for i in ids] == sorted(i[:22] for i in ids)
