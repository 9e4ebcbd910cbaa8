"""The stored index against one built afresh, after puts, deletions, repeats and a stop between its two writes."""

import random

import pytest

from keelson.operators import cells as C
from keelson.sources.indexed_cells import IndexedCells
from tests.conftest import rows_of

SCHEMA = "rowkey string, family string, qualifier string, ts long, value string"


def put(spark, *rows):
    return spark.createDataFrame([(r, "info", q, t, v) for r, q, t, v in rows], SCHEMA)


def in_step(table, spark):
    found = rows_of(table.entries(spark))
    assert found == rows_of(C.build_index(table.current(spark), "info", "city"))
    return found


def test_batches_keep_the_index_right(spark, tmp_path):
    table = IndexedCells(str(tmp_path), "info", "city", snapshot_every=2)
    table.put(put(spark, ("a", "city", 5, "Rome"), ("b", "city", 5, ""), ("c", "name", 5, "Rome"), ("d", "city", 1, "Oslo")), 1)
    assert in_step(table, spark) == [("", "b"), ("Oslo", "d"), ("Rome", "a")]
    # An older version changes nothing, one at the same time replaces, a newer one moves the row.
    second = put(spark, ("a", "city", 3, "Bonn"), ("b", "city", 5, "Kyiv"), ("d", "city", 2, "Rome"), ("d", "city", 2, "Rome"))
    table.put(second, 2)
    assert in_step(table, spark) == [("Kyiv", "b"), ("Rome", "a"), ("Rome", "d")]
    gone = put(spark, ("a", "city", 0, None), ("b", "city", 0, None), ("c", "city", 0, None))
    table.delete_newest(gone, 3)
    assert in_step(table, spark) == [("Bonn", "a"), ("Rome", "d")]
    table.delete_newest(gone, 3)
    table.put(second, 2)
    assert in_step(table, spark) == [("Bonn", "a"), ("Rome", "d")]
    table.put(put(spark, ("b", "city", 4, "Lima")), 4)  # older than the deleted version, and current all the same
    assert in_step(table, spark) == [("Bonn", "a"), ("Lima", "b"), ("Rome", "d")]
    found = table.lookup(spark.createDataFrame([("Rome",), ("Paris",)], "value string"))
    assert rows_of(found) == [("d", "info", "city", "Rome", 2)]


@pytest.mark.parametrize("kind", ["put", "delete_newest"])
def test_a_stop_between_the_two_writes(spark, tmp_path, monkeypatch, kind):
    table = IndexedCells(str(tmp_path), "info", "city")
    table.put(put(spark, ("a", "city", 1, "Rome"), ("a", "city", 2, "Oslo")), 1)
    with monkeypatch.context() as m:
        m.setattr(table, "_index_batch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            getattr(table, kind)(put(spark, ("a", "city", 3, "Bonn")), 2)
    assert rows_of(table.entries(spark)) == [("Oslo", "a")]
    table.catch_up(spark)
    assert in_step(table, spark) == [("Bonn" if kind == "put" else "Rome", "a")]


def test_random_batches(spark, tmp_path):
    rnd = random.Random(4)
    table = IndexedCells(str(tmp_path), "info", "city")
    for batch in range(1, 6):
        rows = {(rnd.choice("abcdefgh"), rnd.choice(["city", "name"]), rnd.randrange(6)): rnd.choice("xyz") for _ in range(8)}
        change = put(spark, *[(*cell, v) for cell, v in rows.items()])
        (table.delete_newest if batch in (3, 4) else table.put)(change, batch)
        in_step(table, spark)
