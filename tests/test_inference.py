"""Drafting through pluggable backends: failures stay rows, never stop the
job, and are reported by kind."""

from __future__ import annotations

import sys

from txnwatch.operators.inference import CommandBackend, TemplateAuditor, TemplateWriter, draft_and_check, generate


class FlakyBackend:
    """Fails on chosen prompts: 'boom' raises, everything else echoes."""

    name = "flaky"

    def create(self):
        def call(prompt):
            if "boom" in prompt:
                raise ConnectionError("model host unreachable")
            return f"  echo: {prompt}  "

        return call


def test_failures_become_rows(spark):
    df = spark.createDataFrame([("p1",), ("boom",), ("p3",)], "prompt string")
    rows = {r.prompt: r for r in generate(df, "prompt", FlakyBackend()).collect()}
    assert rows["p1"].status == "ok" and rows["p1"].text == "echo: p1" and rows["p1"].error is None
    assert rows["boom"].status == "failed" and rows["boom"].text.startswith("LLM Connection Failed: ")
    assert rows["boom"].backend == "flaky"


def test_command_backend_exit_code_and_timeout(spark):
    py = sys.executable
    fail = CommandBackend([py, "-c", "import sys; sys.stderr.write('bad model'); sys.exit(3)"], name="fail")
    slow = CommandBackend([py, "-c", "import time; time.sleep(5)"], timeout=0.5, name="slow")
    ok = CommandBackend([py, "-c", "import sys; print(sys.stdin.read().upper())"], name="upper")
    df = spark.createDataFrame([("hello",)], "prompt string")
    r = generate(df, "prompt", fail).first()
    assert r.status == "failed" and r.text == "Error: bad model"
    r = generate(df, "prompt", slow).first()
    assert r.status == "failed" and r.text.startswith("LLM Connection Failed: ") and r.error == "timeout"
    assert generate(df, "prompt", ok).first().text == "HELLO"


def test_template_round_trip(spark):
    prompt = "\n".join(["Transaction ID: 42", "Amount: 9500.00", "Risk Score: 78.45", "Typology: T", "Reason: R"])
    facts = '{"transaction_id": "42", "amount": 9500.0}'
    df = spark.createDataFrame([(prompt, facts), (prompt, '{"transaction_id": "43", "amount": 9500.0}')], "p string, f string")
    rows = draft_and_check(df, "p", "f", TemplateWriter(), TemplateAuditor()).collect()
    assert rows[0].status == "ok" and "Transaction 42" in rows[0].narrative
    assert rows[0].audit_note.startswith("VERIFIED:")
    assert rows[1].audit_note.startswith("DISCREPANCY:")


def test_failed_draft_gets_no_second_pass(spark):
    df = spark.createDataFrame([("boom", "{}")], "p string, f string")
    r = draft_and_check(df, "p", "f", FlakyBackend(), TemplateAuditor()).first()
    assert r.status == "failed" and r.audit_note is None
