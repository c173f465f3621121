"""Graph analytics over the transfer network: customer rings (connected components),
where money from confirmed fraud went (a bounded forward trace), and card
centrality (weighted PageRank).

All three are iterative DataFrame programs: each round is a join of the edge list
with the current values and a grouped aggregate, and the values are checkpointed
into the session's checkpoint folder so the lineage does not grow with the rounds.
Edges are pre-aggregated to one row per pair, so a hot card's many transfers become
one weighted edge per counterpart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.session import written
from bankflow.sources.tables import current_transactions


def _successful_transfers(transactions: DataFrame) -> DataFrame:
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "to_card_id", "amount", "status", "transaction_type",
        "created_at", "recorded_at"))
    return cur.where((F.col("status") == "success") & (F.col("transaction_type") == "transfer"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, for an undirected graph.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``. Each round every
    node takes the smallest label among itself and its neighbours, then jumps to its
    label's label (pointer jumping), which shortens long chains geometrically. Rounds
    continue until no label changes.
    """
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                                F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())
    both = written(both, "graph-edges")
    labels = written(nodes.select("id").distinct().withColumn("label", F.col("id")), "graph-labels")
    while True:
        offers = (both.join(labels.withColumnRenamed("id", "src"), "src")
                  .select(F.col("dst").alias("id"), "label"))
        own = labels.withColumn("_old", F.col("label"))
        spread = (own.unionByName(offers, allowMissingColumns=True).groupBy("id")
                  .agg(F.min("label").alias("label"), F.min("_old").alias("_old")))
        parent = spread.select(F.col("id").alias("label"), F.col("label").alias("_up"))
        jumped = (spread.join(parent, "label", "left")
                  .select("id", F.least(F.col("label"), F.coalesce("_up", "label")).alias("label"), "_old"))
        jumped = written(jumped, "graph-labels")
        labels = jumped.drop("_old")
        if jumped.where(F.col("label") != F.col("_old")).isEmpty():
            return labels


def transfer_network_components(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Customers linked by successful transfers, grouped into connected networks."""
    owners = cards.where(F.col("user_id").isNotNull()).select("id", "user_id")
    pairs = (_successful_transfers(transactions).select("from_card_id", "to_card_id")
             .distinct()
             .join(owners.select(F.col("id").alias("from_card_id"), F.col("user_id").alias("src")),
                   "from_card_id")
             .join(owners.select(F.col("id").alias("to_card_id"), F.col("user_id").alias("dst")),
                   "to_card_id")
             .select("src", "dst").distinct())
    nodes = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
    labels = connected_components(nodes, pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("user_id"),
                                              F.col("label").alias("component_id"),
                                              "component_size")


def funds_trace_from_flagged(transactions: DataFrame, fraud_detection: DataFrame,
                             max_hops: int = 3) -> DataFrame:
    """Cards reachable from each confirmed-fraud transfer through up to ``max_hops``
    moves, each move no earlier than the one before; ``hop`` is the fewest moves.

    The frontier keeps, per (source, card), only the earliest arrival at that hop
    count - the arrival that allows the most onward moves - so it never grows with
    the number of paths.
    """
    moves = (_successful_transfers(transactions).where(F.col("to_card_id").isNotNull())
             .select("id", "from_card_id", "to_card_id", "created_at"))
    moves = written(moves, "transfers")
    confirmed = (fraud_detection.where(F.col("status") == "confirmed")
                 .select(F.col("transaction_id").alias("id")).distinct())
    frontier = (moves.join(confirmed, "id", "left_semi")
                .select(F.col("id").alias("source_transaction_id"),
                        F.col("to_card_id").alias("card_id"), F.col("created_at").alias("at")))
    reached = frontier.select("source_transaction_id", "card_id", F.lit(1).alias("hop"))
    for hop in range(2, max_hops + 1):
        frontier = written(frontier, "traced-cards")
        step = (frontier.join(moves.withColumnRenamed("from_card_id", "card_id"), "card_id")
                .where(F.col("created_at") >= F.col("at"))
                .groupBy("source_transaction_id", F.col("to_card_id").alias("card_id"))
                .agg(F.min("created_at").alias("at")))
        frontier = step
        reached = reached.unionByName(step.select("source_transaction_id", "card_id",
                                                  F.lit(hop).alias("hop")))
    return (reached.groupBy("source_transaction_id", "card_id")
            .agg(F.min("hop").cast("int").alias("hop")))


FUNDS_TRACE_FROM_FLAGGED_SQL = """
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC)
                              AS rn FROM card_transactions) WHERE rn = 1),
moves AS (SELECT id, from_card_id, to_card_id, created_at FROM cur
          WHERE status = 'success' AND transaction_type = 'transfer' AND to_card_id IS NOT NULL),
f1 AS (SELECT m.id AS src, m.to_card_id AS card, m.created_at AS at FROM moves m
       WHERE m.id IN (SELECT transaction_id FROM fraud_detection WHERE status = 'confirmed')),
f2 AS (SELECT f.src, m.to_card_id AS card, min(m.created_at) AS at FROM f1 f
       JOIN moves m ON m.from_card_id = f.card AND m.created_at >= f.at GROUP BY 1, 2),
f3 AS (SELECT f.src, m.to_card_id AS card, min(m.created_at) AS at FROM f2 f
       JOIN moves m ON m.from_card_id = f.card AND m.created_at >= f.at GROUP BY 1, 2)
SELECT src AS source_transaction_id, card AS card_id, CAST(min(h) AS INTEGER) AS hop FROM (
  SELECT src, card, 1 AS h FROM f1 UNION ALL SELECT src, card, 2 FROM f2
  UNION ALL SELECT src, card, 3 FROM f3) GROUP BY 1, 2
"""


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             rounds_per_job: int = 6, max_rounds: int = 600) -> DataFrame:
    """PageRank of the nodes of a directed graph, links weighted by ``w`` (src, dst, w).

    Mass from nodes without out-links is spread evenly, which only scales all ranks by
    one factor. So it is left out of the rounds, where each node gets
    ``(1 - damping) / N`` plus the damped inflow, and the result is divided by its sum. A
    round is one join and one aggregation; several rounds run in one job, until the sum
    of changes over a job is below ``tolerance``.

    The links stay cached by source, so that a round only shuffles what flows to each node.
    After each job, the ranks are scaled to the total that the rounds would end at. Otherwise
    that total would come closer by no more than ``damping`` a round, far slower than the rest.
    """
    spark = edges.sparkSession
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = written(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("_share")), "rank-links")
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    base = (1 - damping) / n
    # A node without in-links keeps the base, so it needs no row.
    ranks = written(links.select(F.col("dst").alias("id"), F.lit(1 / n).alias("rank")).distinct(), "ranks")
    reached = ranks.count()
    links_by_source = (links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src")
                       .sortWithinPartitions("src").persist())
    senders = links_by_source.groupBy(F.col("src").alias("id")).agg(F.lit(True).alias("_sends"))
    for _ in range(0, max_rounds, rounds_per_job):
        new = ranks
        for _ in range(rounds_per_job):
            inflow = F.sum(F.col("_share") * F.coalesce("rank", F.lit(base)))
            new = (links_by_source.join(new.withColumnRenamed("id", "src"), "src", "left").groupBy(F.col("dst").alias("id"))
                   .agg((F.lit(base) + damping * inflow).alias("rank")))
        new = written(new.join(ranks.withColumnRenamed("rank", "_old"), "id").join(senders, "id", "left"), "ranks")
        moved, total, sent = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum("rank"),
                                     F.coalesce(F.sum(F.when(F.col("_sends"), F.col("rank"))), F.lit(0.0))).first()
        scale = base * (reached + damping * (n - reached)) / (total - damping * sent)
        ranks = new.select("id", (F.col("rank") * scale).alias("rank"))
        if moved < tolerance:
            break
    links_by_source.unpersist()
    ranks = nodes.join(ranks, "id", "left").withColumn("rank", F.coalesce("rank", F.lit(base)))
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / total).alias("rank"))


def card_risk_rank(transactions: DataFrame) -> DataFrame:
    """PageRank of cards in the transfer network, links weighted by transfer count."""
    edges = (_successful_transfers(transactions)
             .where(F.col("to_card_id").isNotNull() & (F.col("from_card_id") != F.col("to_card_id")))
             .groupBy(F.col("from_card_id").alias("src"), F.col("to_card_id").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return pagerank(edges).select(F.col("id").alias("card_id"), "rank")
