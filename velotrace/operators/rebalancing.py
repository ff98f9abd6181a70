"""Which vehicles to drive back each day, from cells that rides filled to cells that rides emptied."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from velotrace.operators.reports import cell_net_flow, not_null_island, rides_of
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

PLACE = ["city", "country", "dd"]
MOVE = ["from_cell_lat", "from_cell_lng", "to_cell_lat", "to_cell_lng", "vehicles"]


def moves(cells: pd.DataFrame) -> list[tuple[int, ...]]:
    """Serve the closest pair of a giving and a taking cell, again and again until none is left.

    ``cells`` have ``cell_lat``, ``cell_lng`` and ``net``, the vehicles to give (or, below 0, to
    take).  Ties go to the smallest cells.  Each giving cell waits in a heap with its closest taking
    cell; since taking cells only drop out, a pair that went stale is replaced by one farther away.
    """
    cells = cells.sort_values(["cell_lat", "cell_lng"])
    at, net = cells[["cell_lat", "cell_lng"]].to_numpy(np.int64), cells["net"].to_numpy(np.int64)
    givers, left = at[net > 0], net[net > 0]
    takers, lacking = at[net < 0], -net[net < 0]

    def closest(giver: int) -> tuple[int, int, int]:
        open_ = np.flatnonzero(lacking)
        far = ((takers[open_] - givers[giver]) ** 2).sum(axis=1)
        best = int(far.argmin())
        return int(far[best]), giver, int(open_[best])

    found = []
    heap = [closest(giver) for giver in range(len(givers))] if len(takers) else []
    heapq.heapify(heap)
    while heap and lacking.any():
        _, giver, taker = heapq.heappop(heap)
        moved = min(left[giver], lacking[taker])
        if moved:
            found.append((*givers[giver].tolist(), *takers[taker].tolist(), int(moved)))
            left[giver] -= moved
            lacking[taker] -= moved
        if left[giver] and lacking.any():
            heapq.heappush(heap, closest(giver))
    return found


def rebalancing_plan(trips: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """The vehicles to move between cells so that each city starts the next day as it started this one.

    Rides are summed up per cell first.  One task then plans one city's day from its cells, whose
    number the city's area bounds however many rides it has.
    """
    rides = not_null_island(not_null_island(rides_of(trips), "start_lat", "start_lng"), "end_lat", "end_lng")
    cells = cell_net_flow(rides, cell_deg)

    def plan(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame(moves(cells), columns=MOVE, dtype="int64")
        for i, name in enumerate(PLACE):
            rows.insert(i, name, key[i])
        return rows

    schema = ", ".join([*(f"{c} string" for c in PLACE), *(f"{c} bigint" for c in MOVE)])
    return cells.where("net <> 0").groupBy(*PLACE).applyInPandas(plan, schema)
