"""Sinks: the append-only audit folder, per-case text files and the
case-status table."""

from __future__ import annotations

import datetime as dt
import os
from txnwatch.sources.sinks import append_audit_records, read_audit_log, read_text_export, write_text_export


def test_audit_appends_keep_earlier_records(spark, tmp_path):
    folder = str(tmp_path / "audit")
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    rec = spark.createDataFrame([(ts, "6", 78.45, "Standard Threshold Breach", "x...")],
                                "timestamp timestamp_ntz, transaction_id string, risk_level double, typology string, summary string")
    append_audit_records(rec, folder)
    append_audit_records(rec, folder)
    rows = read_audit_log(spark, folder).collect()
    assert len(rows) == 2 and all(r.timestamp == ts and r.transaction_id == "6" for r in rows)


def test_text_export_round_trip_and_paths(spark, tmp_path):
    out = str(tmp_path / "export")
    # Made-up ids that try to leave the folder, and text with line breaks.
    cases = [("a/b", "line one\nline two\n"), ("..", "dots"), ("../../etc", "x"), ("ünï", "naïve café — ok"), ("42", "")]
    write_text_export(spark.createDataFrame(cases, "transaction_id string, text string"), out)
    back = {r.transaction_id: r.text for r in read_text_export(spark, out).collect()}
    assert back == dict(cases)
    root = os.path.realpath(out)
    for d, _, files in os.walk(out):
        for f in files:
            assert os.path.realpath(os.path.join(d, f)).startswith(root + os.sep)


DECISIONS = "decision_id long, transaction_id string, reviewer string, approved boolean, edited_text string, decided_at timestamp_ntz"


def _decisions(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [
        (1, "A", "r1", True, None, t),
        (2, "A", "r2", False, None, t + dt.timedelta(hours=1)),
        (3, "B", "r1", None, None, t),
        (4, "C", "r3", True, "edit", t),  # no draft for C
        (5, "B", "r2", True, None, t),  # same time as 3, larger id wins
        (5, "B", "r2", True, None, t),  # exact repeat
    ]
    return spark.createDataFrame(rows, DECISIONS)


def _status(table):
    return sorted(tuple(r) for r in table.current().collect())
