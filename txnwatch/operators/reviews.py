"""Drafts, decisions and their reduction to the state in force.

"Latest" reductions are aggregates of max(struct(order keys, payload)):
rows combine on the map side, and no window gathers a transaction's history
in one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.text import is_failure_message


def latest_drafts(drafts: DataFrame) -> DataFrame:
    """Per transaction id (exact text): drafts, first/last drafted, backends,
    and the latest draft (drafted_at, then larger draft_id)."""
    return drafts.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("drafts"),
        F.min("drafted_at").alias("first_drafted"),
        F.max("drafted_at").alias("last_drafted"),
        F.count_distinct("backend").alias("backends"),
        F.max(F.struct("drafted_at", "draft_id", "backend", "narrative", "audit_note")).alias("latest"),
    )


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Review decisions with exact repeats once (equal decision_id means an
    identical row)."""
    return decisions.dropDuplicates(["decision_id"])


def decisions_in_force(decisions: DataFrame) -> DataFrame:
    """Per transaction id: the decision with the greatest decided_at (ties to
    the larger decision_id) and the number of distinct decisions."""
    per_decision = decisions.groupBy("transaction_id", "decision_id").agg(
        F.max(F.struct("decided_at", "decision_id", "reviewer", "approved", "edited_text")).alias("d")
    )
    per_id = per_decision.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("decisions"), F.max("d").alias("d")
    )
    return per_id.select(
        "transaction_id",
        F.col("d.decision_id").alias("decision_id"),
        F.col("d.reviewer").alias("reviewer"),
        F.col("d.approved").alias("approved"),
        F.col("d.edited_text").alias("edited_text"),
        F.col("d.decided_at").alias("decided_at"),
        F.col("decisions").cast("long").alias("decisions"),
    )


def has_edit(edited_text: Column) -> Column:
    return edited_text.isNotNull() & (edited_text != "")


def approved_cases(drafts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Ids whose decision in force approves and that have a draft, with the
    final text: the reviewer's edit when given, else the latest draft."""
    latest = latest_drafts(drafts).select(
        "transaction_id",
        F.col("latest.draft_id").alias("draft_id"),
        F.col("latest.narrative").alias("narrative"),
    )
    force = decisions_in_force(decisions).where(F.col("approved") == F.lit(True))
    joined = latest.join(force.select("transaction_id", "reviewer", "edited_text"), "transaction_id")
    edited = has_edit(F.col("edited_text"))
    return joined.select(
        "transaction_id",
        "draft_id",
        "reviewer",
        F.when(edited, F.col("edited_text")).otherwise(F.col("narrative")).alias("final_text"),
        edited.alias("edited"),
    )


def reviewed_cases(cases: DataFrame, decisions: DataFrame) -> DataFrame:
    """Cases (transaction_id, narrative and more) with the decision in force:
    decision is approved, rejected, undecided or, without any, pending.
    final_text is the reviewer's edit of an approved case, else the narrative."""
    force = decisions_in_force(decisions).select("transaction_id", "reviewer", "approved", "edited_text", F.lit(True).alias("_decided"))
    approved = F.coalesce("approved", F.lit(False))
    decision = (
        F.when(F.col("_decided").isNull(), "pending").when(approved, "approved").when(F.col("approved").isNull(), "undecided").otherwise("rejected")
    )
    edited = approved & has_edit(F.col("edited_text"))
    return cases.join(force, "transaction_id", "left").select(
        *cases.columns, decision.alias("decision"), "reviewer", edited.alias("edited"),
        F.when(edited, F.col("edited_text")).otherwise(F.col("narrative")).alias("final_text"),
    )


def failed(narrative: Column) -> Column:
    return F.coalesce(is_failure_message(narrative), F.lit(False))
