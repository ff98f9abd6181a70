"""Time columns do not depend on the session time zone, also across daylight-saving changes."""

import pytest

from velotrace.functions import epoch_to_ntz, epoch_to_text, hour_of_day
from velotrace.plans import trip_jobs

# Instants around the 2024 spring and autumn clock changes in Europe and North America.
INSTANTS = [1711846800, 1711850400, 1711854000, 1710054000, 1730595600, 1714978857, 0]


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York", "Australia/Lord_Howe"])
def test_zone_free(spark, zone, sf0001):
    df = spark.createDataFrame([(v,) for v in INSTANTS], "time int")
    cols = [epoch_to_ntz("time"), epoch_to_text("time"), hour_of_day("time")]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = df.select(*cols).collect()
    trips_utc = trip_jobs.trip_extraction(spark, sf0001).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(*cols).collect() == want
        again = trip_jobs.trip_extraction(spark, sf0001).collect()
        assert sorted(map(repr, again)) == sorted(map(repr, trips_utc))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_known_text(spark):
    df = spark.createDataFrame([(1714978857,)], "time int")
    assert df.select(epoch_to_text("time")).first()[0] == "2024-05-06 07:00:57"
