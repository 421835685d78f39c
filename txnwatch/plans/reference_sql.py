"""Reference statements, in DuckDB SQL, of what the deterministic jobs
return.  They restate each rule independently of the Spark plans and serve as
test oracles: views named after the tables (`transfers`, `report_drafts`, ...)
must exist in the DuckDB connection that runs them."""

from __future__ import annotations

# Amount cleaning: remove ',' and '$', then the whole text (outer white space
# allowed) must be a decimal number; non-finite results are dropped.
_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _clean(col: str) -> str:
    parsed = f"TRY_CAST(regexp_extract(regexp_replace({col}, '[,$]', '', 'g'), '{_NUMBER}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({parsed}) THEN {parsed} END)"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR CAST({col} AS VARCHAR) IN ('', 'NA', 'N/A', 'NULL'))"


def _value_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END)"
    )


def _norm(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


_TYPOLOGY = (
    "CASE WHEN deviation_score > 5 THEN 'High-Value Anomaly / Potential Wealth Transfer' "
    "WHEN deviation_score > 3 THEN 'Significant Outlier / Possible Structuring' "
    "ELSE 'Standard Threshold Breach' END"
)


def _scored(kept_select: str, key: str | None, threshold: float = 2.0) -> str:
    """CTEs kept, pop, z, scored over a kept-rows SELECT with an `amount`
    column; `key` is the history key column (None: no history)."""
    if key:
        base = (
            f"base AS (SELECT {key} AS b_key, count(*) AS txn_count, avg(amount) AS mean_amount, max(amount) AS max_amount "
            f"FROM kept WHERE NOT {_missing(key)} GROUP BY 1),"
        )
        join = f"LEFT JOIN base ON zf.{key} = base.b_key"
        cm = "base.mean_amount"
    else:
        base = ""
        join = ""
        cm = "CAST(NULL AS DOUBLE)"
    return f"""kept AS ({kept_select}),
pop AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM kept),
z AS (SELECT kept.*, CASE WHEN pop.sd IS NULL THEN NULL WHEN pop.sd = 0 THEN 0.0 ELSE (amount - pop.m) / pop.sd END AS deviation_score,
             pop.m AS pop_mean FROM kept CROSS JOIN pop),
zf AS (SELECT *, coalesce(deviation_score > {threshold}, false) AS is_suspicious FROM z),
{base}
s1 AS (SELECT zf.*, {cm} AS customer_mean,
        least(abs(coalesce(deviation_score, 0)) * 10, 40) AS base_points,
        CAST(CASE WHEN {cm} > 0 AND amount / {cm} > 3 THEN 30 WHEN {cm} > 0 AND amount / {cm} > 1.5 THEN 15 ELSE 0 END AS INTEGER) AS history_points,
        CAST(CASE WHEN pop_mean > 0 AND amount > pop_mean * 5 THEN 20 ELSE 0 END AS INTEGER) AS peer_points
      FROM zf {join}),
scored AS (SELECT *, CASE WHEN raw_score < 75 THEN 78.45 ELSE least(raw_score, 99.92) END AS risk_score,
                  {_TYPOLOGY} AS typology
           FROM (SELECT *, base_points + history_points + peer_points + 10 AS raw_score FROM s1))"""


_KEPT_TRANSFERS = f"SELECT * REPLACE ({_clean('amount')} AS amount) FROM transfers WHERE {_clean('amount')} IS NOT NULL"
TRANSFERS_SCORED = _scored(_KEPT_TRANSFERS, "customer_id")

EVENTS_MONITORING_SQL = f"""WITH {_scored("SELECT event_id AS transaction_id, user_id AS customer_id, value AS amount FROM events WHERE isfinite(value)", "customer_id")}
SELECT transaction_id, customer_id, amount, deviation_score, raw_score, risk_score, typology FROM scored WHERE is_suspicious"""

PARSE_AMOUNTS_SQL = f"""SELECT transaction_id, amount AS raw_amount, {_clean('amount')} AS amount, {_clean('amount')} IS NOT NULL AS keep FROM transfers"""

ZSCORE_FLAGS_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT transaction_id, received_at, amount, deviation_score, is_suspicious FROM zf"""

DETECT_SUSPICIOUS_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT transaction_id, customer_id, amount, date, sender_account, receiver_account, country, transaction_type, received_at, deviation_score
FROM zf WHERE is_suspicious"""

RISK_SCORING_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT transaction_id, customer_id, amount, deviation_score, base_points, history_points, peer_points, raw_score, risk_score, typology
FROM scored WHERE is_suspicious"""

TYPOLOGY_ASSIGNMENT_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT transaction_id, received_at, deviation_score, typology FROM scored WHERE is_suspicious"""

SPIKE_CONTEXT_SQL = f"""WITH {TRANSFERS_SCORED},
p AS (SELECT transaction_id, received_at, customer_id,
             CASE WHEN customer_mean > 0 THEN amount / customer_mean * 100 ELSE 100.0 END AS spike_pct FROM scored WHERE is_suspicious)
SELECT transaction_id, received_at, customer_id, spike_pct,
       'Historical Context: Amount is ' || printf('%.1f', round_even(spike_pct, 1)) || '% of user average.' AS context FROM p"""

CUSTOMER_BASELINES_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT b_key AS customer_id, txn_count, mean_amount, max_amount FROM base"""

SUBJECT_HISTORY_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT transaction_id, customer_id, amount, received_at, is_suspicious FROM zf
WHERE customer_id IN (SELECT customer_id FROM zf WHERE is_suspicious AND NOT {_missing('customer_id')})"""

THRESHOLD_SWEEP_SQL = f"""WITH {TRANSFERS_SCORED},
t AS (SELECT 1.0 + 0.5 * i AS threshold FROM range(9) r(i))
SELECT t.threshold,
       (SELECT count(*) FROM zf WHERE deviation_score > t.threshold) AS alerts,
       (SELECT count(DISTINCT customer_id) FROM zf WHERE deviation_score > t.threshold AND NOT {_missing('customer_id')}) AS customers
FROM t"""

FLAGGED_IDS_SQL = f"""WITH {TRANSFERS_SCORED},
f AS (SELECT transaction_id, min(received_at) AS first_received FROM zf WHERE is_suspicious GROUP BY 1)
SELECT transaction_id, first_received, row_number() OVER (ORDER BY first_received, transaction_id) AS position FROM f"""

CASE_LOOKUP_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, amount, received_at, deviation_score
FROM zf WHERE is_suspicious ORDER BY transaction_id, received_at"""

RISK_DISTRIBUTION_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT row_number() OVER (ORDER BY received_at, transaction_id) AS position, transaction_id, amount, is_suspicious,
       abs(amount) AS size, customer_id, country, transaction_type FROM zf"""

TOP_RISK_ALERTS_SQL = f"""WITH {TRANSFERS_SCORED},
d AS (SELECT DISTINCT ON (transaction_id, received_at) * FROM scored WHERE is_suspicious)
SELECT CAST(row_number() OVER (ORDER BY raw_score DESC, deviation_score DESC, transaction_id, received_at) AS INTEGER) AS rank,
       transaction_id, received_at, customer_id, amount, raw_score, risk_score, typology
FROM d ORDER BY rank LIMIT 100"""

SCORE_COMPONENT_MIX_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT count(*) AS alerts,
  count(*) FILTER (WHERE typology = 'Standard Threshold Breach') AS standard,
  count(*) FILTER (WHERE typology = 'Significant Outlier / Possible Structuring') AS significant,
  count(*) FILTER (WHERE typology = 'High-Value Anomaly / Potential Wealth Transfer') AS high_value,
  count(*) FILTER (WHERE history_points = 0) AS history_0,
  count(*) FILTER (WHERE history_points = 15) AS history_15,
  count(*) FILTER (WHERE history_points = 30) AS history_30,
  count(*) FILTER (WHERE peer_points = 20) AS peer_20,
  count(*) FILTER (WHERE raw_score < 75) AS floored,
  count(*) FILTER (WHERE raw_score >= 75 AND raw_score < 78.45) AS under_floor_value,
  count(*) FILTER (WHERE raw_score > 99.92) AS capped
FROM scored WHERE is_suspicious"""

TYPOLOGY_MIX_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT typology, {_norm('transaction_type')} AS transaction_type, count(*) AS alerts,
       count(DISTINCT CASE WHEN NOT {_missing('customer_id')} THEN customer_id END) AS customers,
       sum(amount) AS total_amount, avg(raw_score) AS mean_raw_score
FROM scored WHERE is_suspicious GROUP BY 1, 2"""

ALERTS_BY_COUNTRY_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT {_norm('country')} AS country, count(*) AS txn_count, count(*) FILTER (WHERE is_suspicious) AS alerts,
       coalesce(sum(amount) FILTER (WHERE is_suspicious), 0) AS alerted_amount,
       count(*) FILTER (WHERE is_suspicious) / count(*) AS alert_rate
FROM zf GROUP BY 1"""

DAILY_ALERT_VOLUME_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT {_value_date('date')} AS value_date, count(*) AS txn_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_suspicious) AS alerts, coalesce(sum(amount) FILTER (WHERE is_suspicious), 0) AS alerted_amount
FROM zf GROUP BY 1"""

ACCOUNT_ALERT_COUNTS_SQL = f"""WITH {TRANSFERS_SCORED},
a AS (SELECT DISTINCT ON (transaction_id, received_at) * FROM zf WHERE is_suspicious)
SELECT receiver_account, count(*) AS alerts, sum(amount) AS alerted_amount, count(DISTINCT sender_account) AS senders,
       count(DISTINCT CASE WHEN NOT {_missing('customer_id')} THEN customer_id END) AS customers
FROM a WHERE receiver_account IS NOT NULL GROUP BY 1"""

CUSTOMER_RISK_PROFILE_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT customer_id, count(*) AS txn_count, avg(amount) AS mean_amount, count(*) FILTER (WHERE is_suspicious) AS alerts,
       max(deviation_score) AS max_deviation, max(raw_score) FILTER (WHERE is_suspicious) AS max_raw_score,
       CASE max(CASE typology WHEN 'High-Value Anomaly / Potential Wealth Transfer' THEN 3
                              WHEN 'Significant Outlier / Possible Structuring' THEN 2 ELSE 1 END) FILTER (WHERE is_suspicious)
            WHEN 3 THEN 'High-Value Anomaly / Potential Wealth Transfer' WHEN 2 THEN 'Significant Outlier / Possible Structuring'
            WHEN 1 THEN 'Standard Threshold Breach' END AS worst_typology
FROM scored WHERE NOT {_missing('customer_id')} GROUP BY 1"""

REPEAT_ALERT_CUSTOMERS_SQL = f"""WITH {TRANSFERS_SCORED},
a AS (SELECT DISTINCT ON (transaction_id, received_at) * FROM zf WHERE is_suspicious AND NOT {_missing('customer_id')}),
c AS (SELECT customer_id, count(*) AS alerts, sum(amount) AS alerted_amount, min(received_at) AS first_alert, max(received_at) AS last_alert
      FROM a GROUP BY 1 HAVING count(*) >= 2)
SELECT *, row_number() OVER (ORDER BY alerted_amount DESC, customer_id) AS rank FROM c"""

HOT_CUSTOMER_SHARE_SQL = f"""WITH {TRANSFERS_SCORED},
tot AS (SELECT count(*) AS n, sum(amount) AS s FROM zf),
c AS (SELECT customer_id, count(*) AS txn_count, sum(amount) AS amt, count(*) FILTER (WHERE is_suspicious) AS alerts
      FROM zf WHERE NOT {_missing('customer_id')} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, customer_id) AS INTEGER) AS rank, customer_id, txn_count,
       txn_count / tot.n AS row_share, amt / tot.s AS amount_share, alerts
FROM c CROSS JOIN tot ORDER BY rank LIMIT 10"""

MONTHLY_ALERTS_SQL = f"""WITH {TRANSFERS_SCORED},
d AS (SELECT *, date_trunc('month', {_value_date('date')}) AS month FROM zf),
m AS (SELECT month, avg(amount) AS mm, stddev_samp(amount) AS msd FROM d WHERE month IS NOT NULL GROUP BY 1),
j AS (SELECT d.*, CASE WHEN msd IS NULL THEN NULL WHEN msd = 0 THEN 0.0 ELSE (amount - mm) / msd END AS mz FROM d JOIN m USING (month))
SELECT CAST(month AS DATE) AS month, transaction_id, received_at, amount, mz AS deviation_score, is_suspicious AS whole_table_flag
FROM j WHERE mz > 2"""

ALERT_DELTA_AFTER_LOAD_SQL = f"""WITH {TRANSFERS_SCORED},
bp AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM kept WHERE received_at <= TIMESTAMP '2025-10-01 00:00:00'),
r AS (SELECT DISTINCT ON (transaction_id, received_at) zf.transaction_id, zf.received_at, zf.is_suspicious AS after_flag,
             zf.deviation_score AS after_z,
             CASE WHEN zf.received_at <= TIMESTAMP '2025-10-01 00:00:00' THEN
                  CASE WHEN bp.sd IS NULL THEN NULL WHEN bp.sd = 0 THEN 0.0 ELSE (zf.amount - bp.m) / bp.sd END END AS before_z
      FROM zf CROSS JOIN bp)
SELECT transaction_id, received_at, coalesce(before_z > 2, false) AS before_flag, after_flag,
       CASE WHEN after_flag THEN 'added' ELSE 'removed' END AS change, before_z, after_z
FROM r WHERE coalesce(before_z > 2, false) <> after_flag"""

ALERT_BUDGET_THRESHOLD_SQL = f"""WITH {TRANSFERS_SCORED},
g AS (SELECT (100 + i) / 100.0 AS t FROM range(401) r(i)),
c AS (SELECT g.t, (SELECT count(*) FROM zf WHERE deviation_score > g.t) AS alerts FROM g)
SELECT CAST(1000 AS BIGINT) AS budget, min(t) FILTER (WHERE alerts <= 1000) AS threshold,
       arg_min(alerts, t) FILTER (WHERE alerts <= 1000) AS alerts FROM c"""

WIRE_PAYMENT_ALERTS_SQL = f"""WITH {_scored(f"SELECT * REPLACE ({_clean('amount')} AS amount) FROM wire_payments WHERE {_clean('amount')} IS NOT NULL", "customer_name")}
SELECT transaction_id, customer_name, currency, amount, deviation_score, raw_score, risk_score, typology FROM scored WHERE is_suspicious"""

REMITTANCE_ALERTS_SQL = f"""WITH {_scored(f"SELECT id, client, {_clean('value')} AS amount FROM remittances WHERE {_clean('value')} IS NOT NULL", None)}
SELECT id, client, amount, deviation_score, raw_score, risk_score, typology, 'N/A' AS evidence_id FROM scored WHERE is_suspicious"""

_CANONICAL = f"""SELECT 'transfers' AS source, CAST(transaction_id AS VARCHAR) AS row_id, customer_id AS subject, {_clean('amount')} AS amount,
       CAST(NULL AS VARCHAR) AS currency, {_value_date('date')} AS value_date, country AS place FROM transfers
UNION ALL SELECT 'wire_payments', transaction_id, customer_name, {_clean('amount')}, upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')),
       {_value_date('date')}, location FROM wire_payments
UNION ALL SELECT 'remittances', id, client, {_clean('value')}, upper(regexp_replace(ccy, '^\\s+|\\s+$', '', 'g')),
       {_value_date('txn_date')}, origin FROM remittances"""

CANONICAL_TRANSACTIONS_SQL = f"SELECT * FROM ({_CANONICAL}) WHERE amount IS NOT NULL"

POOLED_FEED_ALERTS_SQL = f"""WITH {_scored(f"SELECT *, CASE WHEN source IN ('transfers', 'wire_payments') AND NOT {_missing('subject')} THEN source || '|' || subject END AS hkey FROM ({_CANONICAL}) WHERE amount IS NOT NULL", "hkey")}
SELECT source, row_id, subject, amount, deviation_score, raw_score, risk_score, typology FROM scored WHERE is_suspicious"""

POPULATION_STATS_SQL = """SELECT source AS table_name, count(*) AS row_count, avg(amount) AS mean, stddev_samp(amount) AS std,
       min(amount) AS min_amount, max(amount) AS max_amount FROM (""" + CANONICAL_TRANSACTIONS_SQL + """) GROUP BY 1"""

CURRENCY_SEGMENT_STATS_SQL = f"""WITH w AS (SELECT 'wire_payments' AS table_name, upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency,
                   {_clean('amount')} AS amount FROM wire_payments),
r AS (SELECT 'remittances', upper(regexp_replace(ccy, '^\\s+|\\s+$', '', 'g')), {_clean('value')} FROM remittances),
u AS (SELECT * FROM w UNION ALL SELECT * FROM r),
k AS (SELECT * FROM u WHERE amount IS NOT NULL),
p AS (SELECT table_name, avg(amount) AS m, stddev_samp(amount) AS sd FROM k GROUP BY 1),
z AS (SELECT k.*, CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (amount - m) / sd END AS z FROM k JOIN p USING (table_name))
SELECT table_name, currency, count(*) AS row_count, avg(amount) AS mean, stddev_samp(amount) AS std, max(amount) AS max_amount,
       count(*) FILTER (WHERE z > 2) AS pooled_flags FROM z GROUP BY 1, 2"""

AMOUNT_QUARANTINE_SQL = f"""WITH u AS (
  SELECT 'transfers' AS source, CAST(transaction_id AS VARCHAR) AS row_id, amount AS raw_amount FROM transfers
  UNION ALL SELECT 'wire_payments', transaction_id, amount FROM wire_payments
  UNION ALL SELECT 'remittances', id, value FROM remittances)
SELECT source, row_id, raw_amount,
  CASE WHEN raw_amount IS NULL OR regexp_replace(raw_amount, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing'
       WHEN regexp_matches(regexp_replace(regexp_replace(raw_amount, '[,$]', '', 'g'), '^\\s+|\\s+$', '', 'g'), '^[+-]?((?i)nan|inf|infinity)$') THEN 'non_finite'
       WHEN TRY_CAST(regexp_extract(regexp_replace(raw_amount, '[,$]', '', 'g'), '{_NUMBER}', 1) AS DOUBLE) IS NOT NULL THEN 'non_finite'
       ELSE 'not_a_number' END AS reason
FROM u WHERE {_clean('raw_amount')} IS NULL"""

REPEATED_DELIVERIES_SQL = """SELECT transaction_id, count(*) AS copies,
  count(DISTINCT (customer_id, amount, date, sender_account, receiver_account, country, transaction_type, received_at)) AS versions,
  CASE WHEN count(DISTINCT (customer_id, amount, date, sender_account, receiver_account, country, transaction_type, received_at)) = 1
       THEN 'exact' ELSE 'conflict' END AS kind,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM transfers GROUP BY 1 HAVING count(*) > 1"""

DEDUPE_TRANSFERS_SQL = """SELECT DISTINCT ON (transaction_id) * FROM transfers ORDER BY transaction_id, received_at DESC"""

LATE_ARRIVALS_SQL = f"""SELECT DISTINCT transaction_id, received_at, {_value_date('date')} AS value_date,
       CAST(date_diff('day', {_value_date('date')}, CAST(received_at AS DATE)) AS INTEGER) AS lateness_days
FROM transfers WHERE date_diff('day', {_value_date('date')}, CAST(received_at AS DATE)) > 3"""

CATEGORY_PROFILE_SQL = f"""WITH l AS (SELECT 'country' AS column_name, country AS raw FROM transfers
                 UNION ALL SELECT 'transaction_type', transaction_type FROM transfers)
SELECT column_name, {_norm('raw')} AS value, count(*) AS row_count, count(DISTINCT raw) AS variants
FROM l WHERE raw IS NOT NULL GROUP BY 1, 2"""

LATEST_DECISIONS_SQL = """WITH d AS (SELECT DISTINCT * FROM review_decisions),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, decision_id DESC) AS rn,
             count(*) OVER (PARTITION BY transaction_id) AS decisions FROM d)
SELECT transaction_id, decision_id, reviewer, approved, edited_text, decided_at, decisions FROM r WHERE rn = 1"""

_LATEST_DRAFTS = """SELECT DISTINCT ON (transaction_id) transaction_id, draft_id, narrative, audit_note FROM report_drafts
                    ORDER BY transaction_id, drafted_at DESC, draft_id DESC"""

APPLY_REVIEWS_SQL = f"""WITH ld AS ({LATEST_DECISIONS_SQL}), dr AS ({_LATEST_DRAFTS})
SELECT dr.transaction_id, dr.draft_id, ld.reviewer,
       CASE WHEN ld.edited_text IS NOT NULL AND ld.edited_text <> '' THEN ld.edited_text ELSE dr.narrative END AS final_text,
       (ld.edited_text IS NOT NULL AND ld.edited_text <> '') AS edited
FROM dr JOIN ld USING (transaction_id) WHERE ld.approved"""

UNREVIEWED_CASES_SQL = f"""WITH ld AS ({LATEST_DECISIONS_SQL}),
d AS (SELECT transaction_id, count(*) AS drafts, max(drafted_at) AS last_drafted FROM report_drafts GROUP BY 1)
SELECT d.transaction_id, CASE WHEN ld.transaction_id IS NULL THEN 'no_decision' ELSE 'undecided' END AS state, drafts, last_drafted
FROM d LEFT JOIN ld USING (transaction_id) WHERE ld.transaction_id IS NULL OR ld.approved IS NULL"""

REVIEWER_ACTIVITY_SQL = """WITH d AS (SELECT DISTINCT * FROM review_decisions)
SELECT reviewer, count(*) AS decisions, count(*) FILTER (WHERE approved) AS approved, count(*) FILTER (WHERE NOT approved) AS rejected,
       count(*) FILTER (WHERE approved IS NULL) AS undecided,
       count(*) FILTER (WHERE approved AND edited_text IS NOT NULL AND edited_text <> '') AS edited,
       count(DISTINCT transaction_id) AS transactions, min(decided_at) AS first_decided, max(decided_at) AS last_decided
FROM d GROUP BY 1"""

DECISION_CONFLICTS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM review_decisions), ld AS ({LATEST_DECISIONS_SQL})
SELECT d.transaction_id, count(*) FILTER (WHERE d.approved) AS approvals, count(*) FILTER (WHERE NOT d.approved) AS rejections,
       count(DISTINCT d.reviewer) AS reviewers, any_value(ld.approved) AS approved_in_force
FROM d JOIN ld USING (transaction_id)
GROUP BY 1 HAVING count(*) FILTER (WHERE d.approved) > 0 AND count(*) FILTER (WHERE NOT d.approved) > 0"""

_FAILED = "(starts_with({c}, 'Error:') OR starts_with({c}, 'LLM Connection Failed:'))"

DRAFT_FAILURES_SQL = """SELECT backend, count(*) AS drafts, count(*) FILTER (WHERE starts_with(narrative, 'Error:')) AS process_errors,
       count(*) FILTER (WHERE starts_with(narrative, 'LLM Connection Failed:')) AS connection_failures,
       (count(*) FILTER (WHERE starts_with(narrative, 'Error:')) + count(*) FILTER (WHERE starts_with(narrative, 'LLM Connection Failed:')))
         / count(*) AS failure_rate
FROM report_drafts GROUP BY 1"""

NARRATIVE_AUDIT_SQL = f"""SELECT draft_id, transaction_id, backend,
  CASE WHEN {_FAILED.format(c='narrative')} THEN 'FAILED_DRAFT'
       WHEN starts_with(regexp_replace(audit_note, '^\\s+', ''), 'VERIFIED:') THEN 'VERIFIED'
       WHEN starts_with(regexp_replace(audit_note, '^\\s+', ''), 'DISCREPANCY:') THEN 'DISCREPANCY'
       ELSE 'UNKNOWN' END AS verdict
FROM report_drafts"""

DRAFT_HISTORY_SQL = f"""SELECT transaction_id, count(*) AS drafts, min(drafted_at) AS first_drafted, max(drafted_at) AS last_drafted,
       arg_max(draft_id, (drafted_at, draft_id)) AS latest_draft_id,
       arg_max({_FAILED.format(c='narrative')}, (drafted_at, draft_id)) AS latest_failed,
       count(DISTINCT backend) AS backends
FROM report_drafts GROUP BY 1"""

AUDIT_LOG_HISTORY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM audit_log),
last AS (SELECT DISTINCT ON (transaction_id) transaction_id, risk_level, typology FROM d ORDER BY transaction_id, timestamp DESC),
n AS (SELECT transaction_id, count(*) AS records FROM audit_log GROUP BY 1)
SELECT transaction_id, any_value(n.records) AS records, count(*) AS distinct_records, min(timestamp) AS first_logged,
       max(timestamp) AS last_logged, any_value(last.risk_level) AS last_risk_level, any_value(last.typology) AS last_typology,
       count(*) FILTER (WHERE {_FAILED.format(c='d.summary')}) AS failed_summaries
FROM d JOIN last USING (transaction_id) JOIN n USING (transaction_id) GROUP BY 1"""

AUDIT_LOG_COMPACTION_SQL = "SELECT DISTINCT * FROM audit_log"

AUDIT_LOG_RECONCILE_SQL = f"""WITH ld AS ({LATEST_DECISIONS_SQL}),
l AS (SELECT transaction_id, max(timestamp) AS last_logged FROM audit_log GROUP BY 1),
j AS (SELECT coalesce(ld.transaction_id, l.transaction_id) AS transaction_id, coalesce(ld.approved, false) AS approved,
             l.transaction_id IS NOT NULL AS logged, l.last_logged, ld.decided_at AS last_decided
      FROM ld FULL OUTER JOIN l ON ld.transaction_id = l.transaction_id)
SELECT * FROM j WHERE approved <> logged"""

AUDIT_MONTHLY_SUMMARY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM audit_log)
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, coalesce(typology, 'N/A') AS typology, count(*) AS records,
       count(DISTINCT transaction_id) AS cases, avg(risk_level) AS mean_risk, count(*) FILTER (WHERE risk_level = 78.45) AS floored,
       count(*) FILTER (WHERE {_FAILED.format(c='summary')}) AS failures
FROM d GROUP BY 1, 2"""

APPROVAL_BY_TYPOLOGY_SQL = f"""WITH {TRANSFERS_SCORED}, ld AS ({LATEST_DECISIONS_SQL}),
f AS (SELECT DISTINCT ON (transaction_id) CAST(transaction_id AS VARCHAR) AS tid, typology FROM scored
      ORDER BY transaction_id, received_at DESC),
j AS (SELECT ld.*, coalesce(f.typology, 'N/A') AS typ FROM ld LEFT JOIN f ON ld.transaction_id = f.tid)
SELECT typ AS typology, count(*) AS reviewed, count(*) FILTER (WHERE approved) AS approved,
       count(*) FILTER (WHERE NOT approved) AS rejected, count(*) FILTER (WHERE approved IS NULL) AS undecided,
       count(*) FILTER (WHERE approved AND edited_text IS NOT NULL AND edited_text <> '') AS edited,
       count(*) FILTER (WHERE approved) / count(*) AS approval_rate
FROM j GROUP BY 1"""

CASE_STATUS_UPSERT_SQL = f"""WITH ld AS ({LATEST_DECISIONS_SQL}), d AS (SELECT DISTINCT transaction_id FROM report_drafts)
SELECT coalesce(d.transaction_id, ld.transaction_id) AS transaction_id,
       CASE WHEN ld.transaction_id IS NULL THEN 'pending' WHEN ld.approved THEN 'approved'
            WHEN NOT ld.approved THEN 'rejected' ELSE 'undecided' END AS status,
       ld.reviewer AS decided_by, ld.decided_at, d.transaction_id IS NOT NULL AS has_draft
FROM d FULL OUTER JOIN ld ON d.transaction_id = ld.transaction_id"""

KEY_QUALITY_REPORT_SQL = f"""WITH k AS (SELECT 'transfers' AS table_name, customer_id AS k FROM transfers
                 UNION ALL SELECT 'wire_payments', customer_name FROM wire_payments),
v AS (SELECT table_name, k, {_norm('k')} AS n FROM k WHERE NOT {_missing('k')}),
c AS (SELECT table_name, n, count(DISTINCT k) AS vals FROM v GROUP BY 1, 2)
SELECT table_name, count(*) AS row_count, count(*) FILTER (WHERE k IS NULL) AS null_keys,
       count(*) FILTER (WHERE k IN ('', 'NA', 'N/A', 'NULL')) AS token_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND k <> regexp_replace(k, '^\\s+|\\s+$', '', 'g')) AS padded_keys,
       (SELECT sum(vals) FROM c WHERE c.table_name = k.table_name) AS distinct_keys,
       (SELECT count(*) FROM c WHERE c.table_name = k.table_name AND vals >= 2) AS case_clashes
FROM k GROUP BY 1"""

VALIDATE_TRANSFERS_SQL = f"""WITH r AS (SELECT transaction_id, received_at, list_filter([
   CASE WHEN {_clean('amount')} IS NULL THEN 'invalid_amount' END,
   CASE WHEN {_missing('customer_id')} THEN 'missing_customer' END,
   CASE WHEN {_value_date('date')} IS NULL THEN 'bad_date' END,
   CASE WHEN coalesce({_norm('transaction_type')} NOT IN ('inbound', 'outbound', 'transfer', 'cash_deposit', 'cash_withdrawal'), true) THEN 'unknown_type' END,
   CASE WHEN date_diff('day', {_value_date('date')}, CAST(received_at AS DATE)) > 3 THEN 'late' END], lambda x: x IS NOT NULL) AS rules
 FROM transfers)
SELECT * FROM r WHERE len(rules) > 0"""

INGEST_TRANSFERS_SQL = f"""SELECT transaction_id, CASE WHEN {_missing('customer_id')} THEN NULL ELSE customer_id END AS customer_id,
       {_clean('amount')} AS amount, {_value_date('date')} AS value_date, sender_account, receiver_account, country,
       transaction_type, received_at
FROM transfers WHERE {_clean('amount')} IS NOT NULL"""

INGEST_WIRE_PAYMENTS_SQL = f"""SELECT transaction_id, CASE WHEN {_missing('customer_name')} THEN NULL ELSE customer_name END AS customer_name,
       {_clean('amount')} AS amount, {_value_date('date')} AS value_date, currency, location
FROM wire_payments WHERE {_clean('amount')} IS NOT NULL"""

INGEST_REMITTANCES_SQL = f"""SELECT id, client, {_clean('value')} AS amount, {_value_date('txn_date')} AS value_date, ccy, origin
FROM remittances WHERE {_clean('value')} IS NOT NULL"""

APPROX_DAILY_CUSTOMERS_EXACT_SQL = f"""WITH {TRANSFERS_SCORED}
SELECT {_value_date('date')} AS value_date, count(DISTINCT CASE WHEN NOT {_missing('customer_id')} THEN customer_id END) AS customers
FROM kept WHERE {_value_date('date')} IS NOT NULL GROUP BY 1"""

ALERT_CASE_COVERAGE_SQL = f"""WITH {TRANSFERS_SCORED}, ld AS ({LATEST_DECISIONS_SQL}),
a AS (SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, min(received_at) AS first_flagged,
             max(raw_score) AS raw_score, arg_max(risk_score, raw_score) AS risk_score,
             arg_max(typology, (raw_score, risk_score, typology)) AS typology
      FROM scored WHERE is_suspicious GROUP BY 1),
d AS (SELECT transaction_id, count(*) AS drafts,
             arg_max({_FAILED.format(c='narrative')}, (drafted_at, draft_id)) AS latest_failed FROM report_drafts GROUP BY 1),
l AS (SELECT DISTINCT transaction_id FROM audit_log)
SELECT a.transaction_id, first_flagged, raw_score, risk_score, typology, coalesce(d.drafts, 0) AS drafts, d.latest_failed,
       CASE WHEN ld.transaction_id IS NULL THEN 'none' WHEN ld.approved THEN 'approved'
            WHEN NOT ld.approved THEN 'rejected' ELSE 'undecided' END AS decision,
       l.transaction_id IS NOT NULL AS logged
FROM a LEFT JOIN d USING (transaction_id) LEFT JOIN ld USING (transaction_id) LEFT JOIN l USING (transaction_id)"""

FEED_ALERT_SUMMARY_SQL = f"""WITH t AS (
  WITH {_scored(_KEPT_TRANSFERS, "customer_id")}
  SELECT 'transfers' AS table_name, (SELECT count(*) FROM kept) AS kept_rows, * FROM scored WHERE is_suspicious),
w AS (
  WITH {_scored(f"SELECT * REPLACE ({_clean('amount')} AS amount) FROM wire_payments WHERE {_clean('amount')} IS NOT NULL", "customer_name")}
  SELECT 'wire_payments' AS table_name, (SELECT count(*) FROM kept) AS kept_rows, * FROM scored WHERE is_suspicious),
r AS (
  WITH {_scored(f"SELECT id, client, {_clean('value')} AS amount FROM remittances WHERE {_clean('value')} IS NOT NULL", None)}
  SELECT 'remittances' AS table_name, (SELECT count(*) FROM kept) AS kept_rows, * FROM scored WHERE is_suspicious),
u AS (SELECT table_name, kept_rows, typology, raw_score FROM t UNION ALL SELECT table_name, kept_rows, typology, raw_score FROM w
      UNION ALL SELECT table_name, kept_rows, typology, raw_score FROM r),
f AS (SELECT * FROM (VALUES ('transfers'), ('wire_payments'), ('remittances')) v(table_name))
SELECT f.table_name,
       CASE f.table_name
         WHEN 'transfers' THEN (SELECT count(*) FROM transfers WHERE {_clean('amount')} IS NOT NULL)
         WHEN 'wire_payments' THEN (SELECT count(*) FROM wire_payments WHERE {_clean('amount')} IS NOT NULL)
         ELSE (SELECT count(*) FROM remittances WHERE {_clean('value')} IS NOT NULL) END AS kept_rows,
       count(u.table_name) AS alerts,
       count(*) FILTER (WHERE typology = 'Standard Threshold Breach') AS standard,
       count(*) FILTER (WHERE typology = 'Significant Outlier / Possible Structuring') AS significant,
       count(*) FILTER (WHERE typology = 'High-Value Anomaly / Potential Wealth Transfer') AS high_value,
       count(*) FILTER (WHERE raw_score < 75) AS floored, count(*) FILTER (WHERE raw_score > 99.92) AS capped
FROM f LEFT JOIN u USING (table_name) GROUP BY f.table_name"""

_SCORED_ANY_ROW = f"""{TRANSFERS_SCORED},
latest AS (SELECT DISTINCT ON (transaction_id) CAST(transaction_id AS VARCHAR) AS tid, customer_id,
                  {_clean('amount')} AS amount, {_value_date('date')} AS value_date
           FROM transfers ORDER BY transaction_id, received_at DESC),
facts AS (SELECT latest.*, CASE WHEN pop.sd IS NULL THEN NULL WHEN pop.sd = 0 THEN 0.0 ELSE (amount - pop.m) / pop.sd END AS z,
                 pop.m AS pm, base.mean_amount AS cm
          FROM latest CROSS JOIN pop LEFT JOIN base ON latest.customer_id = base.b_key),
facts2 AS (SELECT *, least(abs(coalesce(z, 0)) * 10, 40)
                     + CASE WHEN cm > 0 AND amount / cm > 3 THEN 30 WHEN cm > 0 AND amount / cm > 1.5 THEN 15 ELSE 0 END
                     + CASE WHEN pm > 0 AND amount > pm * 5 THEN 20 ELSE 0 END + 10 AS raw FROM facts),
facts3 AS (SELECT *, CASE WHEN raw < 75 THEN 78.45 ELSE least(raw, 99.92) END AS risk FROM facts2)"""

FACT_CHECK_DRAFTS_SQL = f"""WITH {_SCORED_ANY_ROW},
d AS (SELECT draft_id, transaction_id, narrative FROM report_drafts WHERE NOT {_FAILED.format(c='narrative')}),
j AS (SELECT d.*, f.tid IS NOT NULL AS has_facts, f.amount, f.z, f.risk, f.value_date,
             list_filter(list_transform(regexp_extract_all(narrative, '[0-9](?:[0-9,.]*[0-9])?'),
                                        lambda x: TRY_CAST(replace(x, ',', '') AS DOUBLE)), lambda x: x IS NOT NULL) AS nums
      FROM d LEFT JOIN facts3 f ON d.transaction_id = f.tid),
k AS (SELECT *, list_filter([TRY_CAST(transaction_id AS DOUBLE), round_even(amount, 2), round_even(z, 2), round_even(risk, 2),
                             CAST(year(value_date) AS DOUBLE), CAST(month(value_date) AS DOUBLE), CAST(day(value_date) AS DOUBLE)],
                            lambda x: x IS NOT NULL) AS allowed,
             coalesce(regexp_matches(narrative, '(^|[^\\p{{L}}\\p{{N}}])' || regexp_escape(transaction_id) || '([^\\p{{L}}\\p{{N}}]|$)'), false) AS id_ok
      FROM j),
m AS (SELECT *, coalesce(list_contains(nums, round_even(amount, 2)), false) AS amount_ok,
             list_sort(list_distinct(list_filter(nums, lambda x: NOT list_contains(allowed, x)))) AS unsupported FROM k)
SELECT draft_id, transaction_id, id_ok, amount_ok, unsupported,
       CASE WHEN NOT has_facts THEN 'no_transaction' WHEN id_ok AND amount_ok AND len(unsupported) = 0 THEN 'verified'
            ELSE 'discrepancy' END AS verdict
FROM m"""

# Every statement above, by the name of the job it restates.
THRESHOLD_BACKTEST_SQL = f"""WITH {TRANSFERS_SCORED}, ld AS ({LATEST_DECISIONS_SQL}),
t AS (SELECT 1.0 + 0.5 * i AS threshold FROM range(9) r(i)),
known AS (SELECT DISTINCT CAST(transaction_id AS VARCHAR) AS tid FROM zf),
r AS (SELECT DISTINCT threshold, CAST(transaction_id AS VARCHAR) AS tid FROM zf JOIN t ON deviation_score > threshold),
d AS (SELECT threshold, ld.approved, EXISTS (SELECT 1 FROM r WHERE r.threshold = t.threshold AND r.tid = ld.transaction_id) AS hit
      FROM t CROSS JOIN ld WHERE ld.approved IS NOT NULL AND ld.transaction_id IN (SELECT tid FROM known)),
c AS (SELECT threshold, count(*) FILTER (WHERE approved AND hit) AS approved_raised, count(*) FILTER (WHERE approved AND NOT hit) AS approved_missed,
             count(*) FILTER (WHERE NOT approved AND hit) AS rejected_raised, count(*) FILTER (WHERE NOT approved AND NOT hit) AS rejected_spared
      FROM d GROUP BY 1)
SELECT CAST(t.threshold AS DOUBLE) AS threshold, (SELECT count(*) FROM r WHERE r.threshold = t.threshold) AS raised,
       coalesce(approved_raised, 0) AS approved_raised, coalesce(approved_missed, 0) AS approved_missed,
       coalesce(rejected_raised, 0) AS rejected_raised, coalesce(rejected_spared, 0) AS rejected_spared,
       CASE WHEN approved_raised + rejected_raised > 0 THEN approved_raised / (approved_raised + rejected_raised) END AS precision
FROM t LEFT JOIN c ON c.threshold = t.threshold"""

LOGGED_CASE_RECHECK_SQL = f"""WITH {TRANSFERS_SCORED},
l AS (SELECT DISTINCT ON (transaction_id) * FROM audit_log ORDER BY transaction_id, timestamp DESC),
f AS (SELECT DISTINCT ON (transaction_id) CAST(transaction_id AS VARCHAR) AS tid, risk_score, typology, is_suspicious
      FROM scored ORDER BY transaction_id, received_at DESC)
SELECT l.transaction_id, l.timestamp AS logged_at, l.risk_level AS logged_risk, l.typology AS logged_typology,
       f.risk_score AS current_risk, f.typology AS current_typology,
       CASE WHEN f.tid IS NULL THEN 'unknown' WHEN NOT f.is_suspicious THEN 'no_alert'
            WHEN l.typology IS DISTINCT FROM f.typology THEN 'typology_changed'
            WHEN l.risk_level IS NULL OR abs(f.risk_score - l.risk_level) >= 0.01 THEN 'risk_changed' ELSE 'same' END AS state
FROM l LEFT JOIN f ON l.transaction_id = f.tid"""

REFERENCE_SQL = {
    "events_monitoring": EVENTS_MONITORING_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "zscore_flags": ZSCORE_FLAGS_SQL,
    "detect_suspicious": DETECT_SUSPICIOUS_SQL,
    "risk_scoring": RISK_SCORING_SQL,
    "typology_assignment": TYPOLOGY_ASSIGNMENT_SQL,
    "spike_context": SPIKE_CONTEXT_SQL,
    "customer_baselines": CUSTOMER_BASELINES_SQL,
    "subject_history": SUBJECT_HISTORY_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "flagged_ids": FLAGGED_IDS_SQL,
    "case_lookup": CASE_LOOKUP_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "top_risk_alerts": TOP_RISK_ALERTS_SQL,
    "score_component_mix": SCORE_COMPONENT_MIX_SQL,
    "typology_mix": TYPOLOGY_MIX_SQL,
    "alerts_by_country": ALERTS_BY_COUNTRY_SQL,
    "daily_alert_volume": DAILY_ALERT_VOLUME_SQL,
    "account_alert_counts": ACCOUNT_ALERT_COUNTS_SQL,
    "customer_risk_profile": CUSTOMER_RISK_PROFILE_SQL,
    "repeat_alert_customers": REPEAT_ALERT_CUSTOMERS_SQL,
    "hot_customer_share": HOT_CUSTOMER_SHARE_SQL,
    "monthly_alerts": MONTHLY_ALERTS_SQL,
    "alert_delta_after_load": ALERT_DELTA_AFTER_LOAD_SQL,
    "alert_budget_threshold": ALERT_BUDGET_THRESHOLD_SQL,
    "wire_payment_alerts": WIRE_PAYMENT_ALERTS_SQL,
    "remittance_alerts": REMITTANCE_ALERTS_SQL,
    "canonical_transactions": CANONICAL_TRANSACTIONS_SQL,
    "pooled_feed_alerts": POOLED_FEED_ALERTS_SQL,
    "population_stats": POPULATION_STATS_SQL,
    "currency_segment_stats": CURRENCY_SEGMENT_STATS_SQL,
    "amount_quarantine": AMOUNT_QUARANTINE_SQL,
    "repeated_deliveries": REPEATED_DELIVERIES_SQL,
    "dedupe_transfers": DEDUPE_TRANSFERS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "category_profile": CATEGORY_PROFILE_SQL,
    "latest_decisions": LATEST_DECISIONS_SQL,
    "apply_reviews": APPLY_REVIEWS_SQL,
    "unreviewed_cases": UNREVIEWED_CASES_SQL,
    "reviewer_activity": REVIEWER_ACTIVITY_SQL,
    "decision_conflicts": DECISION_CONFLICTS_SQL,
    "draft_failures": DRAFT_FAILURES_SQL,
    "narrative_audit": NARRATIVE_AUDIT_SQL,
    "draft_history": DRAFT_HISTORY_SQL,
    "audit_log_history": AUDIT_LOG_HISTORY_SQL,
    "audit_log_compaction": AUDIT_LOG_COMPACTION_SQL,
    "audit_log_reconcile": AUDIT_LOG_RECONCILE_SQL,
    "audit_monthly_summary": AUDIT_MONTHLY_SUMMARY_SQL,
    "approval_by_typology": APPROVAL_BY_TYPOLOGY_SQL,
    "case_status_upsert": CASE_STATUS_UPSERT_SQL,
    "key_quality_report": KEY_QUALITY_REPORT_SQL,
    "validate_transfers": VALIDATE_TRANSFERS_SQL,
    "ingest_transfers": INGEST_TRANSFERS_SQL,
    "ingest_wire_payments": INGEST_WIRE_PAYMENTS_SQL,
    "ingest_remittances": INGEST_REMITTANCES_SQL,
    "alert_case_coverage": ALERT_CASE_COVERAGE_SQL,
    "feed_alert_summary": FEED_ALERT_SUMMARY_SQL,
    "fact_check_drafts": FACT_CHECK_DRAFTS_SQL,
    "threshold_backtest": THRESHOLD_BACKTEST_SQL,
    "logged_case_recheck": LOGGED_CASE_RECHECK_SQL,
}
