"""Evidence packages, drafting and audit prompts, audit records and case
reports -- the text built around each alert.

Numbers enter text with fixed formats: amounts and risk scores with exactly
two decimals (never exponent form), the rounded z as its shortest decimal.
The clock is read once per run (`as_of`), so every record of a run carries
the same time and recomputing a plan never changes a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.functions.text import decimal_text, fixed2, summary_text

EVIDENCE_REASON_PREFIX = "Transaction amount significantly exceeds the average (Z-score: "


def as_of_literal(as_of: dt.datetime | str | None = None) -> Column:
    """The run's single timestamp: `as_of` (a datetime or ISO text) or now."""
    if as_of is None:
        as_of = dt.datetime.now()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.replace(tzinfo=None)
    return F.lit(as_of).cast("timestamp_ntz")


def rounded_z(z: Column) -> Column:
    """z rounded to 2 decimals, halves to even; 0 when absent."""
    return F.bround(F.coalesce(z, F.lit(0.0)), 2)


def evidence_reason(z: Column) -> Column:
    return F.concat(F.lit(EVIDENCE_REASON_PREFIX), decimal_text(rounded_z(z)), F.lit(")."))


def evidence_columns(transaction_id: Column, as_of=None, amount: str = "amount") -> list[Column]:
    """The seven evidence fields from a scored row (`amount`, deviation_score,
    risk_score, typology in scope)."""
    return [
        F.coalesce(transaction_id.cast("string"), F.lit("N/A")).alias("transaction_id"),
        F.col(amount).cast("double").alias("amount"),
        rounded_z(F.col("deviation_score")).alias("deviation_score"),
        F.col("risk_score").alias("risk_score"),
        F.col("typology").alias("typology"),
        as_of_literal(as_of).alias("generated_at"),
        evidence_reason(F.col("deviation_score")).alias("reason"),
    ]


def writer_prompt(
    transaction_id: Column, amount: Column, risk_score: Column, typology: Column, reason: Column
) -> Column:
    """The drafting request for one evidence package.  The five fact lines are
    fixed; the surrounding wording is this package's own."""
    return F.concat_ws(
        "\n",
        F.lit("You are a compliance officer at a bank. Draft the narrative of a suspicious-activity report"),
        F.lit("for the transaction below. Use only the facts given; do not add names, dates or figures."),
        F.lit(""),
        F.concat(F.lit("Transaction ID: "), F.coalesce(transaction_id.cast("string"), F.lit("N/A"))),
        F.concat(F.lit("Amount: "), fixed2(amount, missing="N/A")),
        F.concat(F.lit("Risk Score: "), fixed2(risk_score, missing="N/A")),
        F.concat(F.lit("Typology: "), F.coalesce(typology, F.lit("N/A"))),
        F.concat(F.lit("Reason: "), F.coalesce(reason, F.lit("N/A"))),
        F.lit(""),
        F.lit("Write the narrative in a formal, factual register."),
    )


AUDITOR_TEMPLATE = "\n".join(
    [
        "You review suspicious-activity report drafts for accuracy.",
        "Compare the draft with the recorded facts.",
        "FACTS: {facts}",
        "DRAFT:",
        "{narrative}",
        "Check the transaction id, the amount and any fact not supported by the record.",
        "Answer in at most two sentences. Start with 'VERIFIED:' if the draft is accurate",
        "or 'DISCREPANCY:' if it is not.",
    ]
)


def auditor_prompt(facts_json: Column, narrative: Column) -> Column:
    """The second-pass check request: the facts as one JSON line beside the
    narrative, asking for a short verdict with a fixed prefix."""
    head, tail = AUDITOR_TEMPLATE.split("{facts}")
    middle, end = tail.split("{narrative}")
    return F.concat(
        F.lit(head), F.coalesce(facts_json, F.lit("{}")), F.lit(middle), F.coalesce(narrative, F.lit("")), F.lit(end)
    )


def audit_record_columns(
    transaction_id: Column, risk_level: Column, typology: Column, narrative: Column, as_of=None
) -> list[Column]:
    """The five fields of an audit record, with the defaults for absent
    values: 'Unknown' id, risk 0, typology 'N/A'."""
    return [
        as_of_literal(as_of).alias("timestamp"),
        F.coalesce(transaction_id.cast("string"), F.lit("Unknown")).alias("transaction_id"),
        F.coalesce(risk_level.cast("double"), F.lit(0.0)).alias("risk_level"),
        F.coalesce(typology, F.lit("N/A")).alias("typology"),
        summary_text(narrative).alias("summary"),
    ]


def risk_text(risk: Column) -> Column:
    """Risk as a two-decimal percentage, e.g. '78.45%'."""
    return F.concat(fixed2(risk, missing="0.00"), F.lit("%"))


def case_report_text(
    transaction_id: Column, subject: Column, risk_txt: Column, typology: Column, audit_note: Column, narrative: Column
) -> Column:
    """One readable summary of a case."""
    rule = F.lit("=" * 60)
    return F.concat_ws(
        "\n",
        rule,
        F.concat(F.lit("Case: "), transaction_id, F.lit(" | Subject: "), F.coalesce(subject, F.lit("N/A"))),
        F.concat(F.lit("Risk: "), risk_txt, F.lit(" | Typology: "), F.coalesce(typology, F.lit("N/A"))),
        F.concat(F.lit("Audit note: "), F.coalesce(audit_note, F.lit("(none)"))),
        F.lit("-" * 60),
        F.coalesce(narrative, F.lit("")),
        rule,
    )
