"""Text generation over a prompt column, with pluggable backends.

A backend is a picklable object with a `name` and a `create()` method that
returns a `prompt -> text` callable.  Spark ships the backend to every task
and creates the callable once per partition (a model client, a process
launcher), so the partition count sets the number of concurrent calls.

Failures never stop a job and are never retried: a process that exits with
a non-zero code gives 'Error: <its error output>', any other exception or the
time limit gives 'LLM Connection Failed: <exception text>', and the row is
kept with status 'failed'.  Every row records the backend's name, so template
text is never taken for model output.
"""

from __future__ import annotations

import json
import re
import subprocess
import sys
import threading
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from txnwatch.config import CONNECTION_FAILED_PREFIX, PROCESS_ERROR_PREFIX
from txnwatch.operators.evidence import AUDITOR_TEMPLATE

# Backends and the batch functions below travel to Python workers by value,
# so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIMEOUT_SECONDS = 300


class TextBackend(Protocol):
    """What drafting needs from a backend: a name recorded on every row, and
    a factory, run once per partition on the executor, for the call itself."""

    name: str

    def create(self) -> Callable[[str], str]: ...


class ProcessFailed(Exception):
    """A generation process exited with a non-zero code."""

    def __init__(self, returncode: int, stderr: str):
        super().__init__(f"exit code {returncode}")
        self.returncode = returncode
        self.stderr = stderr


class CommandBackend:
    """Runs an external command per prompt: the prompt on stdin, the answer
    on stdout (for example a locally installed model runner)."""

    def __init__(self, args: list[str], timeout: float = DEFAULT_TIMEOUT_SECONDS, name: str | None = None):
        self.args = list(args)
        self.timeout = timeout
        self.name = name or "cmd:" + " ".join(self.args)

    def create(self) -> Callable[[str], str]:
        args, timeout = self.args, self.timeout

        def call(prompt: str) -> str:
            result = subprocess.run(
                args, input=prompt, capture_output=True, text=True, timeout=timeout, encoding="utf-8"
            )
            if result.returncode != 0:
                raise ProcessFailed(result.returncode, result.stderr)
            return result.stdout

        return call


_FIELD = re.compile(r"^(Transaction ID|Amount|Risk Score|Typology|Reason): (.*)$", re.MULTILINE)


class TemplateWriter:
    """Deterministic offline drafting: fills a fixed narrative from the fact
    lines of the drafting request.  For tests and dry runs, not a model."""

    name = "template"

    def create(self) -> Callable[[str], str]:
        def call(prompt: str) -> str:
            facts = dict(_FIELD.findall(prompt))
            tid = facts.get("Transaction ID", "N/A")
            return "\n\n".join(
                [
                    "Suspicious activity report (draft)",
                    f"Transaction {tid} for the amount of {facts.get('Amount', 'N/A')} was flagged by "
                    "automated monitoring.",
                    f"Typology: {facts.get('Typology', 'N/A')}. Assigned risk score: {facts.get('Risk Score', 'N/A')}.",
                    f"Basis: {facts.get('Reason', 'N/A')}",
                    "The case is referred for review by a compliance officer.",
                ]
            )

        return call


class TemplateAuditor:
    """Deterministic offline second pass: verifies that the draft quotes the
    transaction id and the two-decimal amount of the facts line."""

    name = "template"

    def create(self) -> Callable[[str], str]:
        def call(prompt: str) -> str:
            facts_line = next((ln for ln in prompt.splitlines() if ln.startswith("FACTS: ")), "FACTS: {}")
            try:
                facts = json.loads(facts_line[len("FACTS: ") :]) or {}
            except ValueError:
                facts = {}
            draft = prompt.split("DRAFT:", 1)[-1]
            tid = str(facts.get("transaction_id", ""))
            amount = facts.get("amount")
            amount_txt = f"{amount:.2f}" if isinstance(amount, (int, float)) else None
            id_ok = bool(tid) and re.search(rf"(?<![0-9A-Za-z]){re.escape(tid)}(?![0-9A-Za-z])", draft) is not None
            amount_ok = amount_txt is not None and amount_txt in draft.replace(",", "")
            if id_ok and amount_ok:
                return f"VERIFIED: The draft quotes transaction {tid} and its amount {amount_txt}."
            return f"DISCREPANCY: The draft does not quote transaction {tid or 'N/A'} with amount {amount_txt or 'N/A'}."

        return call


class FindingsWriter:
    """Deterministic offline drafting of a customer's report: repeats the
    request's lines of the form `name: value`.  For tests and dry runs."""

    name = "template"

    def create(self) -> Callable[[str], str]:
        def call(prompt: str) -> str:
            (_, customer), *findings = re.findall(r"^([A-Z][a-z ]+): (.*)$", prompt, re.MULTILINE)
            return "\n".join(
                [
                    "Suspicious activity report (draft)",
                    f"Automated monitoring found the following about customer {customer}.",
                    *[f"{name}: {value}." for name, value in findings],
                    "The case is referred for review by a compliance officer.",
                ]
            )

        return call


class FindingsAuditor:
    """Deterministic offline second pass over a customer's report: verifies
    that the draft names the customer and has every figure of the facts line."""

    name = "template"

    def create(self) -> Callable[[str], str]:
        def call(prompt: str) -> str:
            record, _, draft = prompt.partition("FACTS: ")[2].partition("\nDRAFT:")
            facts = json.loads(record)
            wanted = [f"{v:.2f}" if isinstance(v, float) else str(v) for v in facts.values() if v is not None]
            missing = [w for w in wanted if re.search(rf"(?<!\w){re.escape(w)}(?!\w)", draft) is None]
            if missing:
                return f"DISCREPANCY: The draft lacks {', '.join(missing)}."
            return f"VERIFIED: The draft has all findings about customer {facts['customer_id']}."

        return call


def _call_safely(fn: Callable[[str], str], prompt: str) -> tuple[str, str, str | None]:
    """(status, text, error) for one prompt; never raises."""
    try:
        return "ok", (fn(prompt) or "").strip(), None
    except ProcessFailed as e:
        return "failed", f"{PROCESS_ERROR_PREFIX} {e.stderr}", str(e)
    except subprocess.TimeoutExpired as e:
        return "failed", f"{CONNECTION_FAILED_PREFIX} {e}", "timeout"
    except Exception as e:  # any backend fault becomes a failed row
        return "failed", f"{CONNECTION_FAILED_PREFIX} {e}", type(e).__name__


def _call_in_time(fn: Callable[[str], str], prompt: str, limit: float) -> tuple[str, str, str | None]:
    """As _call_safely, but a call that takes longer than `limit` seconds fails.
    A thread can't be ended, so a call that hangs is left behind."""
    result: list[tuple[str, str, str | None]] = []
    call = threading.Thread(target=lambda: result.append(_call_safely(fn, prompt)), daemon=True)
    call.start()
    call.join(limit)
    return result[0] if result else ("failed", f"{CONNECTION_FAILED_PREFIX} timed out after {limit:g} seconds", "timeout")


def _limit(backend: TextBackend) -> float:
    return getattr(backend, "timeout", None) or DEFAULT_TIMEOUT_SECONDS


def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """The rows over `partitions` tasks, by default one for each core."""
    return df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)


def generate(
    df: DataFrame,
    prompt_col: str,
    backend: TextBackend,
    prefix: str = "",
    partitions: int | None = None,
) -> DataFrame:
    """Add `<prefix>backend`, `<prefix>status`, `<prefix>text` and
    `<prefix>error` for the prompt in `prompt_col` of every row.

    Only the prompt and the carried columns cross into Python, in Arrow
    batches; narrow `df` before calling.
    """
    extra = [
        StructField(prefix + "backend", StringType(), True),
        StructField(prefix + "status", StringType(), True),
        StructField(prefix + "text", StringType(), True),
        StructField(prefix + "error", StringType(), True),
    ]
    schema = StructType(list(df.schema.fields) + extra)
    name, limit = backend.name, _limit(backend)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = backend.create()
        for pdf in batches:
            results = [
                _call_in_time(fn, p, limit) if p is not None else ("failed", f"{CONNECTION_FAILED_PREFIX} no prompt", "no prompt")
                for p in pdf[prompt_col]
            ]
            pdf = pdf.copy()
            pdf[prefix + "backend"] = name
            pdf[prefix + "status"] = [r[0] for r in results]
            pdf[prefix + "text"] = [r[1] for r in results]
            pdf[prefix + "error"] = [r[2] for r in results]
            yield pdf

    return _spread(df, partitions).mapInPandas(run, schema)


def draft_and_check(
    df: DataFrame,
    writer_prompt_col: str,
    facts_json_col: str,
    writer: TextBackend,
    auditor: TextBackend,
    partitions: int | None = None,
) -> DataFrame:
    """Draft a narrative per row, then run the second-pass check on the
    drafts that succeeded, in one Python pass per batch.

    Adds backend, status, narrative, error and audit_note.  A failed draft
    keeps its failure message as narrative and gets no audit note.
    """
    template = AUDITOR_TEMPLATE
    extra = [
        StructField("backend", StringType(), True),
        StructField("status", StringType(), True),
        StructField("narrative", StringType(), True),
        StructField("error", StringType(), True),
        StructField("audit_note", StringType(), True),
    ]
    schema = StructType(list(df.schema.fields) + extra)
    name, limit, check_limit = writer.name, _limit(writer), _limit(auditor)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write, check = writer.create(), auditor.create()
        for pdf in batches:
            out = []
            for prompt, facts in zip(pdf[writer_prompt_col], pdf[facts_json_col]):
                status, text, error = _call_in_time(write, prompt, limit)
                note = None
                if status == "ok":
                    _, note, _ = _call_in_time(check, template.format(facts=facts or "{}", narrative=text), check_limit)
                out.append((status, text, error, note))
            pdf = pdf.copy()
            pdf["backend"] = name
            pdf["status"] = [r[0] for r in out]
            pdf["narrative"] = [r[1] for r in out]
            pdf["error"] = [r[2] for r in out]
            pdf["audit_note"] = [r[3] for r in out]
            yield pdf

    return _spread(df, partitions).mapInPandas(run, schema)
