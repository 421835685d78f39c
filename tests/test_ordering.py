"""Global positions without a single-partition window, against a plain
sort."""

from __future__ import annotations

import random

from txnwatch.operators.ordering import with_position


def test_positions_match_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.choice([1.0, 2.5, 2.5, 7.0, rnd.random() * 100])), rnd.choice(["a", "b", "c"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v double, k string").repartition(7)
    got = with_position(df, [("v", False), ("id", True)], buckets=16).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_pos = {r.position: (r.id, r.v, r.k) for r in got}
    assert sorted(by_pos) == list(range(1, len(rows) + 1))
    assert [by_pos[i + 1] for i in range(len(rows))] == expected


def test_positions_on_timestamps_and_empty(spark):
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    rows = [(i, base + dt.timedelta(seconds=(i * 7919) % 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = {r.id: r.position for r in with_position(df, [("ts", True), ("id", True)], buckets=5).collect()}
    expected = {r[0]: n + 1 for n, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
    assert with_position(df.limit(0), [("ts", True)]).count() == 0


def test_running_totals_before_brute_force(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from txnwatch.operators.ordering import running_totals_before

    rnd = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    # One key holds most rows; timestamps repeat on purpose.
    rows = [(i, "hot" if rnd.random() < 0.6 else rnd.choice("abcd"), base + dt.timedelta(minutes=rnd.randint(0, 500)), float(rnd.randint(1, 9)))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz, v double").withColumn("one", F.lit(1).cast("long"))
    carried = spark.createDataFrame([("hot", 10, 100.0)], "k string, n long, s double")
    got = running_totals_before(df, "k", "ts", {"n": "one", "s": "v"}, carried=carried, buckets=6).collect()
    start = {"hot": (10, 100.0)}
    for r in got:
        earlier = [x for x in rows if x[1] == r.k and x[2] < r.ts]
        n0, s0 = start.get(r.k, (0, 0.0))
        assert r.n == n0 + len(earlier) and r.s == s0 + sum(x[3] for x in earlier)
