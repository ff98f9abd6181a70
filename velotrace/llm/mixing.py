"""Mix the sources of a corpus to target weights under a token budget.

The weights form a tree (domain, language, source).  A budget flows from the root to the leaves in
proportion to the weights.  What a leaf cannot supply goes to its siblings first and to the
relatives of its parent only when all siblings are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrace.session import stored

LEAF = "struct<domain:string,lang:string,source:string>"
BUCKETS = 4096  # of a leaf's documents in the order of an epoch


def share_out(budget: float, wanted: list[tuple[float, float]]) -> list[float]:
    """Split ``budget`` by weight over (weight, capacity), with shortages shared by the others."""
    got = [0.0] * len(wanted)
    open_ = [i for i, (w, c) in enumerate(wanted) if w > 0 and c > 0]
    while open_ and budget > 1e-6:
        total = sum(wanted[i][0] for i in open_)
        full = [i for i in open_ if budget * wanted[i][0] / total >= wanted[i][1] - got[i]]
        if not full:
            for i in open_:
                got[i] += budget * wanted[i][0] / total
            break
        for i in full:
            budget -= wanted[i][1] - got[i]
            got[i] = wanted[i][1]
        open_ = [i for i in open_ if i not in full]
    return got


def leaf_budgets(budget: float, capacity: dict[tuple, float], weights: dict[tuple, float]) -> dict[tuple, float]:
    """Tokens for each leaf path.  ``weights`` has a weight by path, 1 where none is given."""
    below: dict[tuple, float] = {}
    children: dict[tuple, set] = {}
    for leaf, tokens in capacity.items():
        for k in range(len(leaf) + 1):
            below[leaf[:k]] = below.get(leaf[:k], 0.0) + tokens
            if k:
                children.setdefault(leaf[: k - 1], set()).add(leaf[:k])
    out: dict[tuple, float] = {}
    waiting = [((), min(budget, below.get((), 0.0)))]
    while waiting:
        path, amount = waiting.pop()
        if path in capacity:
            out[path] = amount
            continue
        own = sorted(children.get(path, ()), key=repr)
        waiting += zip(own, share_out(amount, [(weights.get(p, 1.0), below[p]) for p in own]))
    return out


def mix(
    spark: SparkSession,
    docs: DataFrame,
    domain: Column,
    weights: dict[tuple, float] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated or thinned out to the target weights, with ``epoch`` and ``tokens`` added.

    ``domain`` gives a document's domain; lang and source are its columns, and a null is a value of
    its own.  Tokens are words between white space.  The budget is ``budget_share`` of all tokens.
    A leaf supplies each of its documents at most ``max_epochs`` times.  Every epoch has an order of
    its own, seeded by ``seed``: full epochs take every document, and the last one takes documents
    from the front while they fit its remaining tokens.  A leaf without words is taken once.
    Null texts count as empty; repeated rows stay together.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("epoch", "tokens")])
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\r\f\v"))
    tokens = F.when(text == "", 0).otherwise(F.size(F.split(text, r"[ \t\n\r\f\x0b]+"))).cast("long")
    path = F.struct(domain.alias("domain"), F.col("lang"), F.col("source"))
    sized = stored(
        spark,
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), path.alias("leaf"), tokens.alias("tokens")),
        "token-counts",
    )
    supply = {tuple(r[0]): r[1] for r in sized.groupBy("leaf").agg(F.sum("tokens")).collect()}
    budgets = leaf_budgets(
        budget_share * sum(supply.values()), {k: float(v * max_epochs) for k, v in supply.items()}, weights or {}
    )
    plan = []
    for leaf, have in supply.items():
        full = min(max_epochs, int(budgets[leaf] // have)) if have else 1
        plan.append((leaf, full, int(budgets[leaf] - full * have) if have else 0))
    table = spark.createDataFrame(plan, f"own_leaf {LEAF}, full int, rest long")
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full", "doc_id", "text_key"), 1)
    last = sized.join(F.broadcast(table), F.col("leaf").eqNullSafe(F.col("own_leaf"))).where("rest > 0")
    last = last.select("leaf", "tokens", "rest", order.alias("place"))
    # The sum of the buckets before one, then the place inside the bucket where the tokens run out.
    size = (1 << 63) // BUCKETS
    last = last.withColumn("bucket", F.floor(F.col("place") / size))
    sums = last.groupBy("leaf", "bucket").agg(F.sum("tokens").alias("held"), F.any_value("rest").alias("rest"))
    until = F.sum("held").over(Window.partitionBy("leaf").orderBy("bucket"))
    edge = (
        sums.withColumn("until", until).where("until > rest")
        .groupBy("leaf").agg(F.min(F.struct("bucket", (F.col("until") - F.col("held")).alias("before"))).alias("edge"))
        .select(F.col("leaf").alias("edge_leaf"), "edge.*")
    )
    edge = stored(spark, edge, "edge-buckets")
    inside = last.join(
        F.broadcast(edge.withColumnRenamed("bucket", "edge_bucket")),
        F.col("leaf").eqNullSafe(F.col("edge_leaf")) & (F.col("bucket") == F.col("edge_bucket")),
    )
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    cut = inside.withColumn("until", so_far).where("until > rest").groupBy("leaf").agg(F.min("place").alias("cut"))
    cuts = {tuple(r["leaf"]): r["cut"] for r in cut.collect()}
    rows = [(leaf, full, rest, cuts.get(leaf, (1 << 63) - 1)) for leaf, full, rest in plan]
    plan = F.broadcast(spark.createDataFrame(rows, f"_leaf {LEAF}, _full int, _rest long, _cut long"))

    chosen = docs.withColumn("_path", path).join(plan, F.col("_path").eqNullSafe(F.col("_leaf")))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_full"), "doc_id", F.xxhash64("text")), 1)
    epochs = F.when((F.col("_rest") > 0) & (place < F.col("_cut")), F.col("_full") + 1).otherwise(F.col("_full"))
    chosen = chosen.withColumn("_epochs", epochs).where("_epochs > 0")
    return chosen.select(
        *docs.columns, tokens.alias("tokens"), F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch")
    )
