"""Erasing one vehicle leaves the tables that a history without it would have given."""

import tempfile

import pytest
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.plans import erasure, refresh
from velotrace.sources import tables

NAMES = [*schemas.TABLE_ORDER, "ping_quarantine", "trips_quarantine"]
SIGN = "XX0000000"


def contents(spark, root):
    wh = refresh.Warehouse(spark, root)
    return {n: sorted(map(repr, wh.read(n).collect())) for n in NAMES}


@pytest.mark.parametrize("normalised", [False, True])
def test_equals_a_history_without_the_vehicle(spark, sf0001, normalised):
    pings, wx = tables.read_delivered_pings(spark, sf0001), tables.read_weather_days(spark, sf0001)
    pings = pings.where("dd in ('2024-05-10', '2024-05-12', '2024-05-13', '2024-05-14')")
    # The shared id is absent on the 12th.  It is made rejected only on the 13th and joined by ids that look like it.
    is_it = F.col("sign") == SIGN
    pings = pings.withColumn("city", F.when(is_it & (F.col("dd") == "2024-05-13"), None).otherwise(F.col("city")))
    like = pings.where(is_it & (F.col("dd") == "2024-05-10"))
    for other in ("xx0000000", "XX0000000 ", None):
        pings = pings.unionByName(like.limit(40).withColumn("sign", F.lit(other).cast("string")).withColumn("src_file", F.concat("src_file", F.lit(str(other)))))
    pings = pings.cache()
    days = sorted(r["dd"] for r in pings.select("dd").distinct().collect())
    root, without = tempfile.mkdtemp(prefix="erase-"), tempfile.mkdtemp(prefix="without-")
    refresh.backfill(spark, pings, wx, root, days[0], days[-1], normalize_energy=normalised)
    refresh.backfill(spark, pings.where(~is_it | F.col("sign").isNull()), wx, without, days[0], days[-1], normalize_energy=normalised)
    wh = refresh.Warehouse(spark, root)
    files = {(n, d): tables.day_files(spark, wh.path(n), d) for n in refresh.PER_DAY_ORDER for d in ("2024-05-12", "2024-05-13")}

    rows = erasure.erase_vehicle(spark, root, normalize_energy=normalised).collect()
    assert {r["dd"] for r in rows} == {"2024-05-10", "2024-05-14"}
    assert all(names == tables.day_files(spark, wh.path(n), d) for (n, d), names in files.items())
    assert contents(spark, root) == contents(spark, without)
    assert wh.read_complete("base_aggregate").count() == wh.read("base_aggregate").count()
    assert erasure.erase_vehicle(spark, root, normalize_energy=normalised).isEmpty()
    assert erasure.erase_vehicle(spark, root, "nobody").isEmpty()
