"""Where rides start and end: busiest cells, hot zones and charging spots.

Points are counted per grid cell with ``groupBy`` (partial counts per task).  Iterative work
(zone linking, k-means) keeps its state as DataFrames and cuts the lineage with reliable
checkpoints in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.functions import grid_cell
from velotrace.operators.reports import rides_of
from velotrace.operators.topk import top_k


def endpoints(trips: DataFrame, cell_deg: float = 0.001, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per ride endpoint: city, country, kind ('start' or 'end'), grid cell and the columns ``also``."""
    r = rides_of(trips)
    pts = r.select(
        "city",
        "country",
        *also,
        F.inline(
            F.array(
                F.struct(
                    F.lit("start").alias("kind"),
                    F.col("start_lat").alias("lat"),
                    F.col("start_lng").alias("lng"),
                ),
                F.struct(
                    F.lit("end").alias("kind"),
                    F.col("end_lat").alias("lat"),
                    F.col("end_lng").alias("lng"),
                ),
            )
        ),
    )
    return pts.select(
        "city",
        "country",
        *also,
        "kind",
        grid_cell("lat", cell_deg).alias("cell_lat"),
        grid_cell("lng", cell_deg).alias("cell_lng"),
    )


def cell_counts(trips: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    return (
        endpoints(trips, cell_deg)
        .groupBy("city", "country", "kind", "cell_lat", "cell_lng")
        .agg(F.count("*").alias("rides"))
    )


def frequent_endpoints(trips: DataFrame, cell_deg: float = 0.001, k: int = 10) -> DataFrame:
    """The ``k`` busiest cells per city, country and endpoint kind (ties to smaller cells)."""
    c = cell_counts(trips, cell_deg)
    ranked = top_k(
        c,
        ["city", "country", "kind"],
        [F.col("rides").desc(), F.col("cell_lat").asc(), F.col("cell_lng").asc()],
        k,
        bucket_of=["cell_lat", "cell_lng"],
    )
    return ranked.select(
        "city", "country", "kind", F.col("rank").cast("int"), "cell_lat", "cell_lng", "rides"
    )


def heavy_endpoint_cells(
    trips: DataFrame, cell_deg: float = 0.001, share: float = 0.01
) -> DataFrame:
    """Cells holding at least ``share`` of their city's and kind's endpoints.

    Counts are exact: a grid-cell aggregation needs memory only for the distinct cells of a
    task, which geography bounds, and Spark spills it when it does not fit.  The share filter
    then compares each cell with its group's total (one row per group, joined back).
    """
    c = cell_counts(trips, cell_deg)
    totals = c.groupBy("city", "country", "kind").agg(F.sum("rides").alias("_total"))
    return (
        c.join(totals, ["city", "country", "kind"])
        .where(F.col("rides") >= F.col("_total") * share)
        .select(
            "city", "country", "kind", "cell_lat", "cell_lng",
            F.col("rides").alias("rides_approx"),
        )
    )


def endpoint_zones(
    trips: DataFrame,
    cell_deg: float = 0.001,
    min_points: int = 20,
) -> DataFrame:
    """Busy endpoint cells grouped into connected zones (8-neighbourhood) per city.

    Min-label propagation: every busy cell starts labelled with itself; each round a cell takes
    the smallest label among itself and its busy neighbours, then jumps to the label currently
    held by the cell its label names.  A round is a join of at most nine offered labels per
    cell (never all pairs), labels only decrease, and the loop stops when none changes.  The
    label table is checkpointed every round so the plan does not grow with the rounds.
    """
    keys = ["city", "country", "cell_lat", "cell_lng"]
    busy = (
        endpoints(trips, cell_deg)
        .groupBy(*keys)
        .agg(F.count("*").alias("points"))
        .where(F.col("points") >= min_points)
        .checkpoint()
    )
    cells = busy.select(*keys)
    labels = cells.withColumn(
        "label", F.struct(F.col("cell_lat").alias("a"), F.col("cell_lng").alias("b"))
    )
    offsets = F.array(
        *[
            F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj"))
            for i in (-1, 0, 1)
            for j in (-1, 0, 1)
        ]
    )
    while True:
        offered = labels.select(
            "city", "country", "cell_lat", "cell_lng", "label", F.explode(offsets).alias("o")
        ).select(
            "city",
            "country",
            (F.col("cell_lat") + F.col("o.di")).alias("cell_lat"),
            (F.col("cell_lng") + F.col("o.dj")).alias("cell_lng"),
            "label",
        )
        best = offered.join(cells, keys, "inner").groupBy(*keys).agg(F.min("label").alias("label"))
        via = best.select(
            "city",
            "country",
            F.col("cell_lat").alias("_src_lat"),
            F.col("cell_lng").alias("_src_lng"),
            F.col("label.a").alias("cell_lat"),
            F.col("label.b").alias("cell_lng"),
            F.col("label").alias("_first"),
        ).join(best.withColumnRenamed("label", "_second"), keys, "left")
        new = via.select(
            "city",
            "country",
            F.col("_src_lat").alias("cell_lat"),
            F.col("_src_lng").alias("cell_lng"),
            F.least("_first", F.coalesce("_second", "_first")).alias("label"),
        ).checkpoint()
        changed = (
            new.alias("n")
            .join(labels.alias("o"), keys)
            .where(F.col("n.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    return busy.join(labels, keys).select(
        "city",
        "country",
        "cell_lat",
        "cell_lng",
        "points",
        F.col("label.a").alias("zone_lat"),
        F.col("label.b").alias("zone_lng"),
    )


def charge_points(trips: DataFrame) -> DataFrame:
    """Where charged vehicles reappear: end positions of charge trips, not at (0, 0)."""
    c = trips.where(F.col("type") == "charge").where(
        ~((F.col("end_lat") == 0) & (F.col("end_lng") == 0))
    )
    return c.select(
        "city",
        "country",
        "end_time",
        "sign",
        F.col("end_lat").cast("double").alias("x"),
        F.col("end_lng").cast("double").alias("y"),
    )


def charge_spot_clusters(trips: DataFrame, k: int = 5, iterations: int = 20) -> DataFrame:
    """k-means of charge points per city with a fixed start.

    Start centres are the points of the k smallest (end_time, sign) of each city.  Each
    iteration assigns every point to the nearest centre (squared degrees, ties to the lower
    index) and moves each centre to the mean of its points; a centre without points stays.

    The centres are a small table (k rows per city) joined to the points, so each point is
    compared with k centres only.  Per-cluster sums are combined map-side; the centre table is
    checkpointed every iteration to keep the plan flat.
    """
    pts = charge_points(trips).checkpoint()
    start = top_k(
        pts,
        ["city", "country"],
        [F.col("end_time").asc(), F.col("sign").asc(), F.col("x").asc(), F.col("y").asc()],
        k,
        bucket_of=["end_time", "sign"],
        rank_col="_r",
    )
    centres = start.select(
        "city", "country", (F.col("_r") - 1).cast("int").alias("cluster"), "x", "y"
    )

    def assign(cent: DataFrame) -> DataFrame:
        packed = cent.groupBy("city", "country").agg(
            F.collect_list(F.struct("cluster", F.col("x").alias("cx"), F.col("y").alias("cy"))).alias("_c")
        )
        j = pts.join(F.broadcast(packed), ["city", "country"], "inner")  # one row per city
        dist = F.transform(
            "_c",
            lambda c: F.struct(
                (F.pow(F.col("x") - c["cx"], 2) + F.pow(F.col("y") - c["cy"], 2)).alias("d"),
                c["cluster"].alias("cluster"),
            ),
        )
        return j.withColumn("cluster", F.array_min(dist)["cluster"]).drop("_c")

    for _ in range(iterations):
        moved = assign(centres).groupBy("city", "country", "cluster").agg(
            F.avg("x").alias("_mx"), F.avg("y").alias("_my")
        )
        centres = (
            centres.join(moved, ["city", "country", "cluster"], "left")
            .select(
                "city",
                "country",
                "cluster",
                F.coalesce("_mx", "x").alias("x"),
                F.coalesce("_my", "y").alias("y"),
            )
            .checkpoint()
        )
    counts = assign(centres).groupBy("city", "country", "cluster").agg(
        F.count("*").alias("charges")
    )
    return centres.join(counts, ["city", "country", "cluster"], "left").select(
        "city",
        "country",
        "cluster",
        F.col("x").alias("center_lat"),
        F.col("y").alias("center_lng"),
        F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
    )
