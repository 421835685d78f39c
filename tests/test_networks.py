"""Money between accounts and similar names against plain loops, on payments and
names made up here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from txnwatch.operators.names import nearest_names
from txnwatch.sources.feeds import TABLE_SCHEMAS

START = dt.datetime(2025, 3, 1)


def made_up(seed, n=260, accounts=14, days=25):
    """Payments of which one account takes part in a third; some follow others,
    some have equal times, unknown parties or unusable amounts."""
    r = random.Random(seed)
    pick = lambda: 0 if r.random() < 0.3 else r.randrange(accounts)
    rows = []
    for i in range(n):
        payer, payee, cents, at = pick(), pick(), r.randrange(100, 4000), r.randrange(days * 24) * 3600
        if rows and r.random() < 0.6:
            _, _, _, payer, _, cents, at = rows[r.randrange(len(rows))]
            cents, at = max(1, cents * r.randrange(88, 102) // 100), at + r.randrange(60) * 3600
        holder = lambda a: f"C{a // 2}" if a % 5 else None
        rows.append((i, payer, holder(payer), payee, holder(payee), cents, at))
    return [(i, f"A{a}", c, f" A{b} ", d, cents, START + dt.timedelta(seconds=at)) for i, a, c, b, d, cents, at in rows]


def table(spark, rows):
    odd = [(9001, None, "C1", "A1", "C0", 500, START), (9002, "A1", "C0", "NA", None, 500, START), (9003, "A1", "C0", "A2", "C1", 0, START), (9004, "A1", "C0", "A2", "C1", None, START)]
    return spark.createDataFrame([*rows, *odd, *rows[:20]], TABLE_SCHEMAS["account_payments"]).repartition(5)


def plain_round_trips(rows, hours=120, most=5):
    found = {}
    clean = [(i, a, c, b.strip(), d, m, t) for i, a, c, b, d, m, t in rows]
    for i, _, c, b, d, m, t in clean:
        if c is None or c == d:
            continue
        chains = [(b, m, t)]
        for hops in range(2, most + 1):
            after = [(p, n) for n in chains for p in clean if p[1] == n[0] and n[2] < p[6] <= t + dt.timedelta(hours=hours) and n[1] * 90 <= p[5] * 100 <= n[1] * 100]
            for p, _ in after:
                if p[4] == c:
                    found[i] = min(found.get(i, (dt.datetime.max,)), (p[6], hops, -p[5]))
            chains = list({(p[3], p[5], p[6]) for p, _ in after if p[4] != c})
    return found


def plain_passed(rows, hours=48):
    received, passed, purses = {}, {}, {}
    for _, a, _, b, _, cents, t in sorted(rows, key=lambda r: (r[6], r[0])):
        b = b.strip()
        if a == b:
            continue
        purse, left = purses.setdefault(a, []), cents
        while left and purse:
            used = min(left, purse[0][0])
            passed[a] = passed.get(a, 0) + used * (t - purse[0][1] <= dt.timedelta(hours=hours))
            left -= used
            purse[0][0] -= used
            if not purse[0][0]:
                purse.pop(0)
        purses.setdefault(b, []).append([cents, t])
        received[b] = received.get(b, 0) + cents
    return {a: (n, passed.get(a, 0)) for a, n in received.items()}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choice(["ka", "lo", "vé", "ris", "x", "dun"]) for _ in range(r.randrange(1, 5)))
    names = {f"{word()} {word()}"[: r.choice([3, 5, 30])] for _ in range(150)} | {"a" * 60, "zü"}

    def edited(name):
        for _ in range(r.randrange(6)):
            at = r.randrange(len(name) + 1)
            name = r.choice([name[:at] + "q" + name[at:], name[:at] + name[at + 1 :], name[:at] + "w" + name[at + 1 :]])
        return name

    others = {edited(x) for x in sorted(names)} | {"a" * 50, "a" * 44 + "b" * 6, "a" * 47 + "c"} | set(sorted(names)[:5])
    names, others = names - {""}, others - {""}
    want = {}
    for a in names:
        near = sorted((d, b) for b in others if (d := edit_distance(a, b)) * 5 <= max(len(a), len(b)))
        if near:
            want[a] = (near[0][1], near[0][0], sum(d == near[0][0] for d, _ in near))
    one = lambda rows: spark.createDataFrame([(x,) for x in sorted(rows)], "name string")
    assert {x.name: tuple(x)[1:] for x in nearest_names(one(names), one(others)).collect()} == want and len(want) > 50
