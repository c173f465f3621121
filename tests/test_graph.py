import numpy as np
from pyspark.sql import functions as F

from bankflow.operators import graph
from bankflow.plans import queries
from bankflow.session import written
from bankflow.sources.tables import BankTables, current_transactions
from oracle import assert_same, duck


def _transfers(t):
    return (current_transactions(t.card_transactions)
            .where("status = 'success' and transaction_type = 'transfer'"))


def test_components_match_union_find(spark, sf_mid):
    t = BankTables(spark, sf_mid)
    got = {r.user_id: (r.component_id, r.component_size)
           for r in queries.transfer_network_components(spark, sf_mid).collect()}
    owners = {r.id: r.user_id for r in t.cards.collect() if r.user_id is not None}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in _transfers(t).select("from_card_id", "to_card_id").collect():
        a, b = owners.get(r.from_card_id), owners.get(r.to_card_id)
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_funds_trace_matches_sql(spark, sf_mid):
    assert_same(queries.funds_trace_from_flagged(spark, sf_mid), duck(sf_mid),
                graph.FUNDS_TRACE_FROM_FLAGGED_SQL, ["source_transaction_id", "card_id", "hop"])


def test_pagerank_matches_power_iteration(spark, sf_small):
    t = BankTables(spark, sf_small)
    got = {r.card_id: r.rank for r in queries.card_risk_rank(spark, sf_small).collect()}
    edges = (_transfers(t).where("to_card_id is not null and from_card_id <> to_card_id")
             .groupBy("from_card_id", "to_card_id").count().collect())
    nodes = sorted({e.from_card_id for e in edges} | {e.to_card_id for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e.to_card_id], idx[e.from_card_id]] += e["count"]
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    rng = np.random.default_rng(5)
    links = {(int(a), int(b)) for a, b in rng.integers(0, 200, (1200, 2)) if a != b and a >= 5}
    stored = []
    monkeypatch.setattr(graph, "written", lambda df, name: stored.append(name) or written(df, name))
    ranks = graph.pagerank(spark.createDataFrame([(a, b, 1.0) for a, b in sorted(links)], "src long, dst long, w double"))
    assert abs(ranks.agg(F.sum("rank")).first()[0] - 1) < 1e-9
    assert 6 * (stored.count("ranks") - 1) <= 48
