"""Large cart logs: commands are dealt to tasks no more often than needed, and most lines are worked out in bulk."""

import re

import pyarrow as pa
import pytest

from retail_spark.operators import carts
from retail_spark.streaming.carts import in_file_order


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def dealt_by(df, column: str) -> int:
    return len(re.findall(rf"Exchange hashpartitioning\({column}#\d+L?, \d+\)", df._jdf.queryExecution().executedPlan().toString()))


def test_file_order_leaves_commands_where_they_are(spark, large_tables):
    files = "CASE WHEN id < 3 THEN 'b' ELSE 'a' END AS file_path"
    events = spark.range(6).selectExpr("id", files, "IF(id < 3, 1L, 2L) AS file_time", "id % 3 AS row_index")
    placed = in_file_order(events)
    assert dealt_by(placed, "file_path") == 0
    assert {r.id: r.place for r in placed.collect()} == {i: i for i in range(6)}


def test_clear_epochs_add_the_last_clear_through_blocks(spark, large_tables):
    events = spark.createDataFrame([(1, 1, "add"), (1, 2, "clear"), (1, 3, "add"), (2, 4, "add")], "user_id long, seq long, action string")
    tagged = carts.clear_epochs(events)
    assert dealt_by(tagged, "user_id") == 2  # clears and block totals, not the commands
    assert {(r.seq, r.epoch, r.last_epoch) for r in tagged.collect()} == {(1, -1, 2), (3, 2, 2), (4, -1, -1)}


def test_lone_commands_are_worked_out_in_bulk(monkeypatch):
    one_by_one = []
    apply = carts.CartFold.apply
    monkeypatch.setattr(carts.CartFold, "apply", lambda self, *command: one_by_one.append(command) or apply(self, *command))
    quantities, stocks = [None, 0, 3, -1, 9, 2], [5, 5, 5, 5, 5, None]
    names = ("user_id", "product_id", "epoch", "block", "final", "seq", "action", "quantity", "stock", "added_seq")
    types = (*[pa.int64()] * 4, pa.bool_(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64())
    rows = [(i, 7, -1, 0, i % 2 == 0, i, "remove" if i % 10 == 9 else "add", quantities[i % 6], stocks[i % 6], None) for i in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    schema = carts._arrow_schema(carts.FOLDED)
    found = [tuple(r.values()) for b in carts._fold_blocks(schema)(iter([batch])) for r in b.to_pylist()]
    assert len(one_by_one) == 2
    expected = []
    for user_id, product_id, _, _, final, seq, action, quantity, stock, _ in rows:
        fold = carts.CartFold()
        if verdict := apply(fold, action, product_id, quantity, stock, None, None, seq):
            expected.append(("verdict", user_id, product_id, seq, *verdict, None))
        if final:
            expected += [("line", user_id, product_id, None, None, None, line[0], line[3]) for line in fold.lines.values()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
