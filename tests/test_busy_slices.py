"""A vehicle id that holds half of all pings: cut by load, with the results of a plain lag."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from velotrace.operators.series import busy_slices, with_previous

KEYS, ORDER = ["dd", "sign"], ["time", "energyLevel"]


@pytest.fixture(scope="module")
def pings(spark):
    """Made-up pings: sign X sends half of them, most within a few minutes."""
    rng = random.Random(7)
    rows = [("d1", "X", rng.choice([7_300, rng.randint(7_200, 7_500), rng.randint(0, 30_000)]), rng.randint(1, 99)) for _ in range(2_000)]
    rows += [(rng.choice(["d1", "d2"]), rng.choice(["A", "B", "C"]), rng.randint(0, 30_000), rng.randint(1, 99)) for _ in range(2_000)]
    return spark.createDataFrame(rows, "dd string, sign string, time int, energyLevel int").repartition(5)


@pytest.mark.parametrize("slice_rows", [1, 50, 300, 10_000])
def test_equals_plain_lag_and_bounds_each_window(pings, slice_rows):
    busy = busy_slices(pings, KEYS, slice_rows=slice_rows)
    got = with_previous(pings, KEYS, ORDER, busy=busy, keep_slice=True).cache()
    plain = pings.withColumn("prev", F.lag(F.struct(*ORDER)).over(Window.partitionBy(*KEYS).orderBy(*ORDER)))
    columns = [*KEYS, *ORDER, "prev"]
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, plain.select(columns).collect()))
    one_second = pings.groupBy(*KEYS, "time").count().agg(F.max("count")).first()[0]
    assert got.groupBy(*KEYS, "_slice").count().agg(F.max("count")).first()[0] <= slice_rows + one_second


def test_quiet_data_have_no_busy_slices(pings):
    assert busy_slices(pings, KEYS).isEmpty()
    assert busy_slices(pings.limit(0), KEYS, slice_rows=1).isEmpty()
