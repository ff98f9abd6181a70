"""Records of comma-separated files that are read in splits.  All texts are made up for the tests."""

import random
import tempfile

import pytest

from velotrace.sources import records

COLUMNS = "a string, b string, c string"
SPLITS = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


@pytest.fixture
def folder(spark):
    """A new folder whose files are read in splits of 200 bytes."""
    before = {key: spark.conf.get(key) for key in SPLITS}
    for key in SPLITS:
        spark.conf.set(key, "200b")
    yield tempfile.mkdtemp(prefix="velotrace test-")
    for key, value in before.items():
        spark.conf.set(key, value)


def put(folder, name, *lines):
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(["a,b,c", *lines]) + "\n")


def whole(spark, folder):
    """The rows of files that are each read by one task."""
    return spark.read.schema(COLUMNS).options(header="true", multiLine="true", **records.OPTIONS).csv(folder)


def ordered(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_large_file_is_read_by_many_tasks(spark, folder):
    put(folder, "plain", *(f'{i},"x, ""{i}""",é' for i in range(200)))
    got = records.read_csv(spark, folder, COLUMNS)
    assert got.rdd.getNumPartitions() > 10
    assert ordered(got) == ordered(whole(spark, folder))


def test_values_with_line_breaks_are_joined_across_splits(spark, folder):
    rnd = random.Random(5)
    values = ["", "x", '""', '"one\ntwo"', '"a, ""b""\n\n,c"', '"' + "long\n" * 90 + '"', 'in"ch', '"ended" early', " ", '"\n"']
    for name in range(4):
        put(folder, name, *(",".join(rnd.choices(values, [9, 9, 3, 2, 2, 0.3, 1, 1, 1, 1], k=3)) for _ in range(150)), "", "  ")
    put(folder, "unclosed", "x,y,z", 'x,"y', "z")
    put(folder, "unbroken", *(f"{i},y,z" for i in range(100)))
    got = records.read_csv(spark, folder, COLUMNS)
    assert ordered(got) == ordered(whole(spark, folder))
