import datetime as dt

import pytest

from bankflow.operators import history, round_trips
from bankflow.plans import queries
from bankflow.sources.tables import SCHEMAS
from oracle import assert_same, duck

CASES = [(queries.restate_daily_reports, history.RESTATE_DAILY_REPORTS_SQL),
         (queries.round_trip_transfers, round_trips.ROUND_TRIP_TRANSFERS_SQL)]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    base = request.getfixturevalue(which)
    con = duck(base)
    assert_same(run(spark, base), con, sql, [c[0] for c in con.execute(sql).description])


def test_round_trips_end_with_the_window(spark):
    start = dt.datetime(2024, 1, 6, 23)
    cards = spark.createDataFrame([(10 * u, u, "", 0, False, start, "debit", None) for u in (1, 2, 3)]
                                  + [(11, 1, "", 0, False, start, "debit", None)], SCHEMAS["cards"])
    sent = [(1, 10, 20, 0), (2, 20, 30, 0), (3, 30, 11, 7 * 86400), (4, 30, 10, 7 * 86400 + 1), (5, 10, 11, 5)]
    rows = [(i, a, b, 100 - i, "success", "transfer", False, start + dt.timedelta(seconds=s), start) for i, a, b, s in sent]
    got = round_trips.round_trip_transfers(spark.createDataFrame(rows, SCHEMAS["card_transactions"]), cards).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3, 1, 97)]
