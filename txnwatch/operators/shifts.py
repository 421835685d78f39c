"""Lasting changes of level in many short series at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_shifts(series: list[np.ndarray], baseline: int, slack: float, limit: float) -> pd.DataFrame:
    """Alarms of upward shifts (series, alarm and change as indices, usual and
    new mean).  All series advance together, one value each at a time.

    After `baseline` values, which give the usual mean and deviation, a sum
    collects how far values exceed the mean by more than `slack` deviations.
    An alarm is raised when it exceeds `limit`; then the series starts anew.  A
    baseline without any deviation moves on by one value."""
    order = np.argsort([-len(x) for x in series], kind="stable")
    lengths = np.array([len(series[k]) for k in order])
    values = np.zeros((len(series), lengths.max(initial=0)))
    for row, k in enumerate(order):
        values[row, : lengths[row]] = series[k]
    begin = np.zeros(len(series), int)  # of the baseline
    mean, deviation, total = np.zeros((3, len(series)))
    change = np.full(len(series), -1)
    found = []
    for t in range(values.shape[1]):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        age = t - begin[:live]
        ready = np.flatnonzero(age == baseline - 1)
        if len(ready):
            base = values[ready, t - baseline + 1 : t + 1]
            mean[ready], deviation[ready] = base.mean(axis=1), base.std(axis=1, ddof=1)
            flat = np.ptp(base, axis=1) <= 1e-12 * np.maximum(1, np.abs(base).max(axis=1))
            begin[ready[flat]] += 1
        later = np.flatnonzero(age >= baseline)
        if not len(later):
            continue
        total[later] = np.maximum(0, total[later] + (values[later, t] - mean[later]) / deviation[later] - slack)
        change[later] = np.where(total[later] > 0, np.where(change[later] < 0, t, change[later]), -1)
        for row in later[total[later] > limit].tolist():
            found.append((order[row], t, change[row], mean[row], values[row, change[row] : t + 1].mean()))
            begin[row], total[row], change[row] = t + 1, 0, -1
    return pd.DataFrame(found, columns=["series", "alarm", "change", "usual", "new"])


def level_shifts(days: DataFrame, key: str, day: str, value: str, baseline: int = 10, slack: float = 0.5, limit: float = 5.0) -> DataFrame:
    """key, alarm, change (days), usual and new (means) of every lasting rise.

    days: one row per key and day.  A key's series is as long as the calendar,
    whatever its number of transactions."""
    if baseline < 2:
        raise ValueError("a baseline needs at least two days")
    series = days.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(F.struct(F.col(day).alias("day"), F.col(value).alias("value")))).alias("s"))
    series = series.where(F.size("s") > baseline).select("key", F.col("s.day").alias("days"), F.col("s.value").alias("values"))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = find_shifts(list(batch["values"]), baseline, slack, limit)
            if found.empty:
                continue
            at = found["series"].to_numpy(int)
            pick = lambda column: [batch["days"].iloc[k][t] for k, t in zip(at, found[column])]
            yield pd.DataFrame({"key": batch["key"].to_numpy()[at], "alarm": pick("alarm"), "change": pick("change"), "usual": found["usual"], "new": found["new"]})

    kinds = {f.name: f.dataType.simpleString() for f in days.schema}
    return series.mapInPandas(of, f"key {kinds[key]}, alarm {kinds[day]}, change {kinds[day]}, usual double, new double")
