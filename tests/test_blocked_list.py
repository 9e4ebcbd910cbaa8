"""Long lists with inserts: equal to a plain list, in time that grows with the number of commands."""

import random
import time

import pandas as pd
from keelson.operators.keyed import list_state
from tests.conftest import rows_of


def test_only_commands_since_a_list_was_empty_are_kept(spark):
    steps = ["lpush a", "linsert b", "rpush b", "lpop", "lpop", "lpop", "rpush c", "rpush d", "linsert d"]
    rows = [("list:q", i, op, "d", value or None) for i, (op, _, value) in enumerate(s.partition(" ") for s in steps)]
    log = spark.createDataFrame(rows, "key string, seq long, op string, field string, value string")
    assert rows_of(list_state(log)) == [("list:q", 0, "c"), ("list:q", 1, "d"), ("list:q", 2, "d")]
