import datetime as dt

import pytest

from bankflow.operators import history, tuning
from bankflow.plans import queries
from bankflow.sources.tables import SCHEMAS
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("run,sql", [(queries.card_state_history, history.CARD_STATE_HISTORY_SQL),
                                     (queries.monthly_card_statements, history.MONTHLY_CARD_STATEMENTS_SQL)])
def test_history_matches_sql(spark, request, which, run, sql):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), duck(base), sql)


def test_rules_replayed_at_thresholds(spark):
    start = dt.datetime(2024, 1, 1)
    amounts = [(0, 10), (1, 10), (2, 400), (3, None), (60, 10), (120, 160_000_000)]  # minutes after start
    rows = [(k, 7, None, a, "success", "deposit", False, start + dt.timedelta(minutes=m), start) for k, (m, a) in enumerate(amounts)]
    alerts = [(2, 1, "x", "confirmed", start), (2, 1, "y", "dismissed", start), (3, 1, "x", "dismissed", start),
              (4, 1, "x", "confirmed", start), (None, 1, "x", "confirmed", start)]
    got = tuning.tune_fraud_rules(spark.createDataFrame(rows, SCHEMAS["card_transactions"]),
                                  spark.createDataFrame(alerts, SCHEMAS["fraud_detection"]), block_rows=11)
    got = {(r.rule, r.threshold): tuple(r)[2:] for r in got.collect()}
    assert len(got) == 9
    assert got["large_amount", 150_000_000] == (1, 0, 0, 2, None) and got["large_amount", 300_000_000] == (0, 0, 0, 2, None)
    assert got["velocity", 3] == (2, 1, 1, 1, 0.5) and got["velocity", 4] == (1, 0, 1, 2, 0.0) and got["velocity", 5] == (0, 0, 0, 2, None)
    assert got["anomaly", 10] == (2, 1, 0, 1, 1.0) and got["anomaly", 50] == (1, 0, 0, 2, None)
