"""Level shifts, daily summaries and attribute sets against plain loops, on rows
made up here."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
from collections import Counter
from itertools import combinations

from tests.test_patterns import START, transfer, write_feed

from txnwatch.operators import sketches
from txnwatch.plans import trends


def plain_shifts(days, baseline=10, slack=0.5, limit=5.0):
    """days: (day, total) in order."""
    found, begin = [], 0
    while begin + baseline < len(days):
        base = [math.log(x) for _, x in days[begin : begin + baseline]]
        if len({x for _, x in days[begin : begin + baseline]}) == 1:
            begin += 1
            continue
        m, s, total, change = statistics.mean(base), statistics.stdev(base), 0.0, None
        for t in range(begin + baseline, len(days)):
            total = max(0.0, total + (math.log(days[t][1]) - m) / s - slack)
            change = None if total <= 0 else t if change is None else change
            if total > limit:
                found.append((days[t][0], days[change][0], math.exp(m), math.exp(statistics.mean(math.log(x) for _, x in days[change : t + 1]))))
                begin = t + 1
                break
        else:
            break
    return found


def test_level_shifts_equal_a_plain_loop(spark, tmp_path):
    r, rows, want = random.Random(3), [], []
    for c in range(25):
        level = 100
        days = []
        for day in range(r.choice([5, 11, 60, 200])):
            level *= r.choice([1] * 30 + [6, 0.3])
            total = 0
            for _ in range(r.randrange(1, 4)):
                amount = -5.0 if r.random() < 0.05 else 50.0 if c == 7 and day < 30 else round(level * r.uniform(0.5, 2), 2)
                rows.append(transfer(len(rows), f"C{c}", amount, day, r.choice(["inbound", "transfer"])))
                total += amount
                if c == 7 and day < 30:
                    break
            if total > 0:
                days.append(((START + dt.timedelta(days=day)).date(), total))
        want += [(f"C{c}", *x) for x in plain_shifts(days)]
    got = sorted(map(tuple, trends.customer_change_points(spark, write_feed(spark, tmp_path, rows)).collect()))
    assert [x[:3] for x in got] == [x[:3] for x in sorted(want)] and len(want) > 20
    assert all(math.isclose(a, b, rel_tol=1e-9) for x, y in zip(got, sorted(want)) for a, b in zip(x[3:], y[3:]))


def test_steady_customers_raise_no_alarm(spark, tmp_path):
    rows = [transfer(i * 40 + day, f"C{i}", 100 + day % 3, day) for i in range(3) for day in range(40)]
    assert trends.customer_change_points(spark, write_feed(spark, tmp_path, rows)).collect() == []


def test_months_from_daily_summaries(spark, tmp_path):
    r = random.Random(5)
    rows = [transfer(i, r.choice([f"C{r.randrange(900)}", "NA", None]), round(r.lognormvariate(5, 2), 2), r.randrange(90)) for i in range(8000)]
    rows += rows[:50] + [transfer(1, "A", "junk", 3), transfer(2, "A", 5, 3)[:3] + ("no date",) + transfer(2, "A", 5, 3)[4:]]
    folder, store = write_feed(spark, tmp_path / "all", rows), str(tmp_path / "store")
    for row in trends.daily_amount_sketches(spark, folder, store).collect():
        own = [(x[1], float(x[2])) for x in rows[:8050] if x[3][:7] == row.value_month.strftime("%Y-%m")]
        assert row.txn_count == len(own)
        assert abs(row.customers / len({c for c, _ in own} - {None, "NA"}) - 1) < 0.05
        for p, q in ((0.5, row.median_amount), (0.95, row.p95_amount), (0.99, row.p99_amount)):
            assert sum(x < q for _, x in own) <= (p + 0.01) * len(own) and sum(x <= q for _, x in own) >= (p - 0.01) * len(own)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(store) for f in fs if f.startswith("part-")}
    before, total = files(), sketches.stored_days(spark, store).count()
    later = write_feed(spark, tmp_path / "later", [transfer(9000, "A", 7, 200), transfer(9001, "B", 9, 5)])
    months = {m.value_month.month: m.txn_count for m in trends.daily_amount_sketches(spark, later, store).collect()}
    # A new date and one that was stored: only their files are new.
    assert len(set(files()) - set(before)) == 2 and len(set(before.items()) - set(files().items())) == 1
    assert sketches.stored_days(spark, store).count() == total + 1
    assert months[9] == 1 and sum(months.values()) == 8052


def test_attribute_sets_equal_brute_force(spark, tmp_path):
    r = random.Random(9)
    rows = []
    for i in range(1500):
        high = r.random() < 0.04
        t = transfer(i, r.choice(["A", "B ", "na", None]), 90000 if high else 100 + i % 7, r.randrange(60), r.choice(["inbound", " Transfer", "N/A"]))
        rows.append(t[:6] + ("Norway " if high and r.random() < 0.7 else r.choice(["norway", "Peru", "null"]),) + t[7:])
    label = lambda x: None if x is None or x.strip().lower() in ("", "na", "n/a", "null") else x.strip()
    counts, alerts = Counter(), Counter()
    for x in rows:
        own = [label(x[1]), (label(x[6]) or "").lower() or None, (label(x[7]) or "").lower() or None, dt.date.fromisoformat(x[3][:8] + "01")]
        for size in range(1, 5):
            for chosen in combinations([k for k in range(4) if own[k] is not None], size):
                key = tuple(own[k] if k in chosen else None for k in range(4))
                counts[key] += 1
                alerts[key] += x[2] == "90000"
    total = sum(x[2] == "90000" for x in rows)
    want = {(*k, n, counts[k], round(n / total / (counts[k] / len(rows)), 9)) for k, n in alerts.items() if n >= 0.02 * total and n}
    got = {(*tuple(x)[:6], round(x.lift, 9)) for x in trends.alert_attribute_sets(spark, write_feed(spark, tmp_path, rows)).collect()}
    assert got == want and len(want) > 20
    assert trends.alert_attribute_sets(spark, write_feed(spark, tmp_path / "none", [transfer(1, "A", 5, 0)])).count() == 0
