"""The rebalancing plan against a search over all pairs.  Cells are made up for the test."""

import random

import pandas as pd
from pyspark.sql import functions as F

from velotrace.operators import reports
from velotrace.operators.rebalancing import moves
from velotrace.plans import report_jobs, trip_jobs


def plain(cells):
    net, found = dict(cells), []
    while True:
        pairs = [
            ((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2, a, b) for a in net for b in net if net[a] > 0 and net[b] < 0
        ]
        if not pairs:
            return found
        _, a, b = min(pairs)
        n = min(net[a], -net[b])
        net[a] -= n
        net[b] += n
        found.append((*a, *b, n))


def test_same_moves_as_a_search_over_all_pairs():
    rng = random.Random(5)
    for _ in range(200):
        cells = {(rng.randint(-3, 3), rng.randint(-3, 3)): rng.randint(-3, 3) for _ in range(rng.randint(0, 14))}
        frame = pd.DataFrame([(*at, n) for at, n in cells.items()], columns=["cell_lat", "cell_lng", "net"])
        assert moves(frame) == plain(cells)


def test_plan_levels_every_cell(spark, sf0001):
    plan = report_jobs.rebalancing_plan(spark, sf0001).cache()
    assert plan.count() and plan.where("vehicles <= 0").isEmpty()
    sides = [
        plan.select(
            "city", "country", "dd", F.col(f"{side}_cell_lat").alias("a"), F.col(f"{side}_cell_lng").alias("b"),
            (F.col("vehicles") * sign).alias("n"),
        )
        for side, sign in (("from", 1), ("to", -1))
    ]
    planned = sides[0].unionByName(sides[1]).groupBy("city", "country", "dd", "a", "b").agg(F.sum("n").alias("n"))
    trips = trip_jobs.all_trips(spark, sf0001)
    sound = trips.where("not (start_lat = 0 and start_lng = 0) and not (end_lat = 0 and end_lng = 0)")
    net = reports.cell_net_flow(sound).where("net <> 0").select("city", "country", "dd", "cell_lat", "cell_lng", "net")
    assert planned.exceptAll(net).isEmpty() and net.exceptAll(planned).isEmpty()
