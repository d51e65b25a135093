"""The operators' results stated again as DuckDB SQL over the raw tables.

The tests run these statements in DuckDB over the same Parquet tables and
compare them with the Spark plans.  They are written the plain way (window
functions, direct joins) on purpose, so that a mistake in the scale-minded
Spark plans shows up as a difference.  Each constant is one query over
views named after the tables (card_transactions, drop_files, ...).
"""

from __future__ import annotations

from cardlens.functions.text import DATE_SHAPE, INT_PREFIX, NULL_TOKENS, REAL_PREFIX
from cardlens.sources.feeds import FEEDS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {_TOKENS})"


def _nn(c: str) -> str:
    return f"(CASE WHEN {_missing(c)} THEN NULL ELSE {c} END)"


def _lreal(c: str) -> str:
    p = f"regexp_extract({c}, '{REAL_PREFIX}', 1)"
    return f"(CASE WHEN {_missing(c)} THEN NULL WHEN {p} = '' THEN 0.0 ELSE TRY_CAST({p} AS DOUBLE) END)"


def _lint(c: str) -> str:
    p = f"regexp_extract({c}, '{INT_PREFIX}', 1)"
    return f"(CASE WHEN {_missing(c)} THEN NULL WHEN {p} = '' THEN 0 ELSE TRY_CAST({p} AS BIGINT) END)"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '{DATE_SHAPE[1:-1]}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def _cents(c: str) -> str:
    """Whole cents of a double, rounded half-up on its shortest decimal text."""
    return f"CAST(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT)"


def _ratio(n: str, d: str, places: int) -> str:
    s = 10 ** places
    n = f"CAST(({n}) AS HUGEINT)"
    d = f"NULLIF(CAST(({d}) AS HUGEINT), 0)"
    return f"(CAST(sign({n}) * ((abs({n}) * {2 * s} + {d}) // (2 * {d})) AS DOUBLE) / {s})"


_TYPED = {"text": _nn, "int": _lint, "real": _lreal, "date": _date}


def _clean_cte(feed: str) -> str:
    spec = FEEDS[feed]
    order = ["delivered_at DESC", "batch_id DESC"]
    order += [f"{c} DESC NULLS LAST" for c in spec.tie_breakers]
    order += [f"{spec.key} DESC NULLS LAST"]
    cols = [f"{_TYPED[spec.clean_types.get(c, 'text')](c)} AS {c}" for c in spec.clean_columns]
    return f"""clean_{feed} AS (
  SELECT {', '.join(cols)}, CAST(drop_date AS DATE) AS _run_date, delivered_at AS _ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY drop_date, {_nn(spec.key)} ORDER BY {', '.join(order)}) AS _rn
        FROM card_{feed}) WHERE _rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CLEAN = {f: _clean_cte(f) for f in FEEDS}

CAST_LENIENT = f"""SELECT transaction_id, batch_id, amount AS amount_raw, {_lreal('amount')} AS amount
FROM card_transactions"""

STAMP_LINEAGE = """SELECT transaction_id, account_id, transaction_date, amount, merchant_name,
  CAST(drop_date AS DATE) AS _run_date, file_name AS _source_file, delivered_at AS _ingested_at, batch_id AS _batch_id
FROM card_transactions"""

DEDUP_LATEST = f"""SELECT transaction_id, account_id, transaction_date, amount, merchant_name, drop_date, file_name, batch_id, delivered_at
FROM (SELECT *, row_number() OVER (PARTITION BY drop_date, {_nn('transaction_id')} ORDER BY delivered_at DESC, batch_id DESC,
  {', '.join(f'{c} DESC NULLS LAST' for c in FEEDS['transactions'].tie_breakers)}, transaction_id DESC NULLS LAST) AS _rn
  FROM card_transactions) WHERE _rn = 1"""

CLEAN_APPLICATIONS = _with(CLEAN["applications"]) + "SELECT * FROM clean_applications"
CLEAN_ACCOUNTS = _with(CLEAN["accounts"]) + "SELECT * FROM clean_accounts"
CLEAN_TRANSACTIONS = _with(CLEAN["transactions"]) + "SELECT * FROM clean_transactions"
CLEAN_PAYMENTS = _with(CLEAN["payments"]) + "SELECT * FROM clean_payments"
CLEAN_DELINQUENCY = _with(CLEAN["delinquency"]) + "SELECT * FROM clean_delinquency"

_MONEY = """{name}_sum AS (
  SELECT a._run_date, a.application_id,
    count(r.{id}) AS n, sum({cents}) AS c, count({cents}) AS m
  FROM clean_accounts a LEFT JOIN clean_{table} r ON a.account_id = r.account_id
  GROUP BY a._run_date, a.application_id)"""


def _money_cte(name: str, table: str, id_col: str) -> str:
    return _MONEY.format(name=name, table=table, id=id_col, cents=_cents("r.amount"))


def _money_cols(name: str, prefix: str) -> str:
    return (
        f"CAST(coalesce({name}.n, 0) AS BIGINT) AS {prefix}_count_30d, "
        f"CAST(coalesce({name}.c, 0) AS DOUBLE) / 100 AS {prefix}_amount_30d, "
        f"CASE WHEN {name}.m > 0 THEN CAST({name}.c AS DOUBLE) / ({name}.m * 100) ELSE 0.0 END AS avg_{prefix}_amount"
    )


_DELINQ = """delinq AS (
  SELECT a._run_date, a.application_id, a.account_id,
    CAST(coalesce(d.days_past_due, 0) AS BIGINT) AS days_past_due, CAST(coalesce(d.default_flag, 0) AS BIGINT) AS default_flag
  FROM clean_accounts a LEFT JOIN clean_delinquency d ON a.account_id = d.account_id)"""

_ALL_CLEAN = [CLEAN[f] for f in FEEDS]

_FACT_BODY = f"""fact AS (
  SELECT p.application_id, p.scorecard_version, p.decision, p.bureau_score, p.product, p.channel, p.segment,
    a.account_id, a.activation_date,
    CAST(CASE WHEN a.account_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS activated_flag,
    {_money_cols('t', 'txn')},
    {_money_cols('y', 'pmt')},
    CAST(coalesce(d.days_past_due, 0) AS BIGINT) AS days_past_due,
    CAST(coalesce(d.default_flag, 0) AS BIGINT) AS default_flag,
    CASE WHEN coalesce(t.c, 0) > 0 AND coalesce(y.c, 0) > 0 THEN {_ratio('y.c', 't.c', 3)} ELSE 0.0 END AS payment_ratio,
    CAST(CASE WHEN a.account_id IS NOT NULL AND p.decision = 'approved' THEN 1 ELSE 0 END AS BIGINT) AS activation_success,
    p._run_date
  FROM clean_applications p
  LEFT JOIN clean_accounts a ON p._run_date = a._run_date AND p.application_id = a.application_id
  LEFT JOIN txn_sum t ON p._run_date = t._run_date AND p.application_id = t.application_id
  LEFT JOIN pmt_sum y ON p._run_date = y._run_date AND p.application_id = y.application_id
  LEFT JOIN delinq d ON p._run_date = d._run_date AND p.application_id = d.application_id)"""

_FACT_CTES = [
    *_ALL_CLEAN,
    _money_cte("txn", "transactions", "transaction_id"),
    _money_cte("pmt", "payments", "payment_id"),
    _DELINQ,
    _FACT_BODY,
]

JOIN_ACCOUNTS = _with(CLEAN["applications"], CLEAN["accounts"]) + """SELECT p._run_date, p.application_id, a.account_id, a.activation_date
FROM clean_applications p LEFT JOIN clean_accounts a ON p._run_date = a._run_date AND p.application_id = a.application_id"""

TRANSACTION_SUMMARY = _with(CLEAN["accounts"], CLEAN["transactions"], _money_cte("txn", "transactions", "transaction_id")) + (
    f"SELECT t._run_date, t.application_id, {_money_cols('t', 'txn')} FROM txn_sum t"
)

PAYMENT_SUMMARY = _with(CLEAN["accounts"], CLEAN["payments"], _money_cte("pmt", "payments", "payment_id")) + (
    f"SELECT y._run_date, y.application_id, {_money_cols('y', 'pmt')} FROM pmt_sum y"
)

DELINQUENCY_SUMMARY = _with(CLEAN["accounts"], CLEAN["delinquency"], _DELINQ) + "SELECT * FROM delinq"

APPLICATION_PERFORMANCE = _with(*_FACT_CTES) + "SELECT * FROM fact"

FILL_DEFAULTS = _with(*_FACT_CTES) + """SELECT _run_date, application_id, account_id, txn_count_30d, txn_amount_30d, avg_txn_amount,
  pmt_count_30d, pmt_amount_30d, avg_pmt_amount, days_past_due, default_flag FROM fact"""

ACTIVATION_FLAGS = _with(CLEAN["applications"], CLEAN["accounts"]) + """SELECT p._run_date, p.application_id, p.decision, a.account_id,
  CAST(CASE WHEN a.account_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS activated_flag,
  CAST(CASE WHEN a.account_id IS NOT NULL AND p.decision = 'approved' THEN 1 ELSE 0 END AS BIGINT) AS activation_success
FROM clean_applications p LEFT JOIN clean_accounts a ON p._run_date = a._run_date AND p.application_id = a.application_id"""

PAYMENT_RATIO = _with(
    CLEAN["accounts"], CLEAN["transactions"], CLEAN["payments"],
    _money_cte("txn", "transactions", "transaction_id"), _money_cte("pmt", "payments", "payment_id"),
) + f"""SELECT t._run_date, t.application_id, CAST(coalesce(t.c, 0) AS DOUBLE) / 100 AS txn_amount_30d,
  CAST(coalesce(y.c, 0) AS DOUBLE) / 100 AS pmt_amount_30d,
  CASE WHEN coalesce(t.c, 0) > 0 AND coalesce(y.c, 0) > 0 THEN {_ratio('y.c', 't.c', 3)} ELSE 0.0 END AS payment_ratio
FROM txn_sum t LEFT JOIN pmt_sum y ON t._run_date = y._run_date AND t.application_id IS NOT DISTINCT FROM y.application_id"""

_SPEND = f"sum(CASE WHEN activated_flag = 1 THEN {_cents('txn_amount_30d')} END)"
_PAY = f"sum(CASE WHEN activated_flag = 1 THEN {_cents('pmt_amount_30d')} END)"
_ACTIVE = "count(*) FILTER (WHERE activated_flag = 1)"
_APPROVED = "count(*) FILTER (WHERE decision = 'approved')"

KPI_SELECT = f"""CAST(count(*) AS BIGINT) AS total_applications,
  {_ratio(f'{_APPROVED} * 100', 'count(*)', 2)} AS approval_rate_pct,
  {_ratio("sum(CASE WHEN decision = 'approved' THEN activated_flag END) * 100", _APPROVED, 2)} AS activation_rate_pct,
  {_ratio('sum(bureau_score)', 'count(bureau_score)', 1)} AS avg_credit_score,
  {_ratio('sum(default_flag) * 100', 'count(*)', 2)} AS default_rate_pct,
  {_ratio(_SPEND, f'{_ACTIVE} * 100', 2)} AS avg_spend_amount_30d,
  {_ratio(_PAY, f'{_ACTIVE} * 100', 2)} AS avg_payment_amount_30d"""

_DIMS = "scorecard_version, product, channel, segment"

SCORECARD_COMPARISON = _with(*_FACT_CTES) + f"""SELECT _run_date AS run_date, {_DIMS}, {KPI_SELECT}
FROM fact GROUP BY _run_date, {_DIMS}"""

CONFIGURED_METRICS = SCORECARD_COMPARISON

SCORECARD_PERIOD_SUMMARY = _with(*_FACT_CTES) + f"""SELECT scorecard_version, min(_run_date) AS first_run_date, max(_run_date) AS last_run_date, {KPI_SELECT}
FROM fact GROUP BY scorecard_version"""

SCORECARD_SLICES = _with(*_FACT_CTES) + f"""SELECT _run_date AS run_date, {_DIMS}, {KPI_SELECT},
  CAST(grouping(scorecard_version, product, channel, segment) AS BIGINT) AS grouping_level
FROM fact GROUP BY GROUPING SETS ({', '.join(
    '(_run_date' + ''.join(', ' + d for i, d in enumerate(['scorecard_version', 'product', 'channel', 'segment']) if not lvl & (8 >> i)) + ')'
    for lvl in range(16))})"""

SCORECARD_METRICS = _with(*_FACT_CTES) + f"""SELECT v.scorecard_version, d._run_date AS run_date,
  CAST(coalesce(k.total_applications, 0) AS BIGINT) AS total_applications,
  k.approval_rate_pct AS approval_rate, coalesce(k.activation_rate_pct, 0.0) AS activation_rate,
  k.avg_credit_score, k.default_rate_pct AS default_rate,
  coalesce(k.avg_spend_amount_30d, 0.0) AS avg_spend_amount, coalesce(k.avg_payment_amount_30d, 0.0) AS avg_payment_amount
FROM (SELECT DISTINCT _run_date FROM fact) d
CROSS JOIN (VALUES ('existing'), ('pilot')) v(scorecard_version)
LEFT JOIN (SELECT _run_date, scorecard_version, {KPI_SELECT} FROM fact GROUP BY _run_date, scorecard_version) k
  ON k._run_date = d._run_date AND k.scorecard_version = v.scorecard_version"""

_KPIS = ["total_applications", "approval_rate_pct", "activation_rate_pct", "avg_credit_score",
         "default_rate_pct", "avg_spend_amount_30d", "avg_payment_amount_30d"]

SCORECARD_SIDE_BY_SIDE = _with(*_FACT_CTES, f"""report AS (SELECT _run_date AS run_date, {_DIMS}, {KPI_SELECT}
FROM fact GROUP BY _run_date, {_DIMS})""", "long AS (" + " UNION ALL ".join(
    f"SELECT run_date, product, channel, segment, scorecard_version, '{k}' AS kpi, CAST({k} AS DOUBLE) AS value FROM report WHERE scorecard_version IN ('existing', 'pilot')"
    for k in _KPIS) + ")") + """SELECT run_date, product, channel, segment, kpi,
  max(value) FILTER (WHERE scorecard_version = 'existing') AS existing,
  max(value) FILTER (WHERE scorecard_version = 'pilot') AS pilot,
  CAST(CAST(max(value) FILTER (WHERE scorecard_version = 'pilot') AS DECIMAL(38,4))
     - CAST(max(value) FILTER (WHERE scorecard_version = 'existing') AS DECIMAL(38,4)) AS DOUBLE) AS difference
FROM long GROUP BY run_date, product, channel, segment, kpi"""

AVG_TRANSACTION_FREQUENCY = _with(*_FACT_CTES) + f"""SELECT run_date, {_DIMS}, {_ratio('sum(cnt)', 'count(*)', 1)} AS avg_transaction_frequency
FROM (SELECT f._run_date AS run_date, f.scorecard_version, f.product, f.channel, f.segment, f.account_id,
        date_trunc('month', t.transaction_date) AS mon, count(*) AS cnt
      FROM fact f JOIN clean_transactions t ON f.account_id = t.account_id
      WHERE t.transaction_date IS NOT NULL
      GROUP BY ALL)
GROUP BY run_date, {_DIMS}"""

PAYMENT_CONSISTENCY_RATE = _with(*_FACT_CTES) + f"""SELECT f._run_date AS run_date, f.scorecard_version, f.product, f.channel, f.segment,
  {_ratio("count(*) FILTER (WHERE y.payment_status = 'on_time') * 100", 'count(*)', 2)} AS payment_consistency_rate
FROM fact f JOIN clean_payments y ON f.account_id = y.account_id
GROUP BY ALL"""

DELINQUENCY_SEVERITY_SCORE = _with(*_FACT_CTES) + f"""SELECT f._run_date AS run_date, f.scorecard_version, f.product, f.channel, f.segment,
  {_ratio('sum(d.days_past_due)', 'count(d.days_past_due)', 1)} AS delinquency_severity_score
FROM fact f JOIN clean_delinquency d ON f.account_id = d.account_id
GROUP BY ALL"""

FACT_ROW_INFLATION = _with(*_FACT_CTES) + """SELECT _run_date, application_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT account_id) AS BIGINT) AS n_accounts
FROM fact GROUP BY _run_date, application_id HAVING count(*) > 1"""

# The 30-day variant: only rows dated within 30 days up to the run date count.
_WINDOW_MONEY = """{name}_sum AS (
  SELECT a._run_date, a.application_id,
    count(r.{id}) AS n, sum({cents}) AS c, count({cents}) AS m
  FROM clean_accounts a LEFT JOIN clean_{table} r ON a.account_id = r.account_id
    AND r.{date} BETWEEN a._run_date - INTERVAL 30 DAY AND a._run_date
  GROUP BY a._run_date, a.application_id)"""

APPLICATION_PERFORMANCE_WINDOW_30D = _with(
    *_ALL_CLEAN,
    _WINDOW_MONEY.format(name="txn", table="transactions", id="transaction_id", date="transaction_date", cents=_cents("r.amount")),
    _WINDOW_MONEY.format(name="pmt", table="payments", id="payment_id", date="payment_date", cents=_cents("r.amount")),
    _DELINQ,
    _FACT_BODY,
) + "SELECT * FROM fact"

# History as of each run date: latest delivery per key among run dates up to d.
_AS_OF = """days AS (SELECT DISTINCT _run_date AS as_of FROM clean_applications),
txn_asof AS (SELECT * EXCLUDE (_rn) FROM (SELECT d.as_of, t.*, row_number() OVER (PARTITION BY d.as_of, t.transaction_id ORDER BY t._run_date DESC) AS _rn
  FROM days d JOIN clean_transactions t ON t._run_date <= d.as_of) WHERE _rn = 1),
pmt_asof AS (SELECT * EXCLUDE (_rn) FROM (SELECT d.as_of, t.*, row_number() OVER (PARTITION BY d.as_of, t.payment_id ORDER BY t._run_date DESC) AS _rn
  FROM days d JOIN clean_payments t ON t._run_date <= d.as_of) WHERE _rn = 1),
dlq_asof AS (SELECT * EXCLUDE (_rn) FROM (SELECT d.as_of, t.*, row_number() OVER (PARTITION BY d.as_of, t.account_id ORDER BY t._run_date DESC) AS _rn
  FROM days d JOIN clean_delinquency t ON t._run_date <= d.as_of AND t.account_id IS NOT NULL) WHERE _rn = 1),
txn_sum AS (SELECT a._run_date, a.application_id, count(r.transaction_id) AS n, sum({tc}) AS c, count({tc}) AS m
  FROM clean_accounts a LEFT JOIN txn_asof r ON a.account_id = r.account_id AND r.as_of = a._run_date
  GROUP BY a._run_date, a.application_id),
pmt_sum AS (SELECT a._run_date, a.application_id, count(r.payment_id) AS n, sum({pc}) AS c, count({pc}) AS m
  FROM clean_accounts a LEFT JOIN pmt_asof r ON a.account_id = r.account_id AND r.as_of = a._run_date
  GROUP BY a._run_date, a.application_id),
delinq AS (SELECT a._run_date, a.application_id, a.account_id,
    CAST(coalesce(d.days_past_due, 0) AS BIGINT) AS days_past_due, CAST(coalesce(d.default_flag, 0) AS BIGINT) AS default_flag
  FROM clean_accounts a LEFT JOIN dlq_asof d ON a.account_id = d.account_id AND d.as_of = a._run_date)"""

APPLICATION_PERFORMANCE_AS_OF = _with(
    *_ALL_CLEAN, _AS_OF.format(tc=_cents("r.amount"), pc=_cents("r.amount")), _FACT_BODY
) + "SELECT * FROM fact"

# One row per application: earliest-activated account, its own figures, worst delinquency.
_ONE_ROW = f"""first_acct AS (SELECT _run_date, application_id, account_id, activation_date FROM (
  SELECT *, row_number() OVER (PARTITION BY _run_date, application_id ORDER BY activation_date ASC NULLS LAST, account_id ASC) AS _rn
  FROM clean_accounts WHERE application_id IS NOT NULL) WHERE _rn = 1),
txn_sum AS (SELECT a._run_date, a.application_id, count(r.transaction_id) AS n, sum({_cents('r.amount')}) AS c, count({_cents('r.amount')}) AS m
  FROM first_acct a LEFT JOIN clean_transactions r ON a.account_id = r.account_id GROUP BY a._run_date, a.application_id),
pmt_sum AS (SELECT a._run_date, a.application_id, count(r.payment_id) AS n, sum({_cents('r.amount')}) AS c, count({_cents('r.amount')}) AS m
  FROM first_acct a LEFT JOIN clean_payments r ON a.account_id = r.account_id GROUP BY a._run_date, a.application_id),
delinq AS (SELECT a._run_date, a.application_id, max(d.days_past_due) AS days_past_due, max(d.default_flag) AS default_flag
  FROM first_acct a LEFT JOIN clean_delinquency d ON a.account_id = d.account_id GROUP BY a._run_date, a.application_id)"""

APPLICATION_PERFORMANCE_ONE_ROW = _with(
    *_ALL_CLEAN, _ONE_ROW, _FACT_BODY.replace("LEFT JOIN clean_accounts a", "LEFT JOIN first_acct a")
) + "SELECT * FROM fact"

RUN_LEDGER = """WITH s AS (
  SELECT batch_id, run_date, event_at AS started_at FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY event_at DESC) AS _rn FROM run_events WHERE event = 'start')
  WHERE _rn = 1),
e AS (
  SELECT s.batch_id, r.event_at AS ended_at, r.status, r.message,
    row_number() OVER (PARTITION BY s.batch_id ORDER BY r.event_at DESC) AS _rn
  FROM s JOIN run_events r ON r.batch_id = s.batch_id AND r.event = 'end' AND r.event_at >= s.started_at)
SELECT s.batch_id, s.run_date, s.started_at, e.ended_at, coalesce(e.status, 'started') AS status, e.message
FROM s LEFT JOIN e ON e.batch_id = s.batch_id AND e._rn = 1"""

_FACT_OF = f"({APPLICATION_PERFORMANCE}) f"

SCORE_BAND_COMPARISON = f"""SELECT run_date, scorecard_version, score_band, total_applications, approval_rate_pct, activation_rate_pct, default_rate_pct
FROM (SELECT _run_date AS run_date, scorecard_version, CAST(floor(bureau_score / 50.0) * 50 AS BIGINT) AS score_band, {KPI_SELECT}
FROM {_FACT_OF} GROUP BY ALL)"""

APPROVAL_THRESHOLD_CHECK = _with(CLEAN["applications"]) + f"""SELECT a._run_date AS run_date, a.scorecard_version, r.approval_threshold,
count(*) AS n_approved, count(*) FILTER (WHERE a.bureau_score < r.approval_threshold) AS n_below,
{_ratio('count(*) FILTER (WHERE a.bureau_score < r.approval_threshold) * 100', 'count(*)', 2)} AS below_threshold_pct
FROM clean_applications a JOIN ref_scorecards r USING (scorecard_version) WHERE a.decision = 'approved' GROUP BY ALL"""

_TARGETS = """(SELECT 'scorecard_version' AS dimension, scorecard_version AS code, 'approval_rate' AS measure, target_approval_rate AS target FROM ref_scorecards
UNION ALL SELECT 'scorecard_version', scorecard_version, 'default_rate', expected_default_rate FROM ref_scorecards
UNION ALL SELECT 'segment', segment_code, 'approval_rate', target_approval_rate FROM ref_segments) t"""

TARGET_ATTAINMENT = f"""SELECT run_date, dimension, code, measure, n_applications, actual_pct, target_pct,
CAST(CAST(actual_pct AS DECIMAL(18, 2)) - CAST(target_pct AS DECIMAL(18, 2)) AS DOUBLE) AS gap_pct
FROM (SELECT run_date, dimension, code, measure, total_applications AS n_applications,
CASE measure WHEN 'approval_rate' THEN approval_rate_pct ELSE default_rate_pct END AS actual_pct,
CAST(round(CAST(target AS DECIMAL(18, 9)) * 100, 2) AS DOUBLE) AS target_pct
FROM (SELECT f._run_date AS run_date, dimension, code, measure, target, {KPI_SELECT}
FROM {_FACT_OF} JOIN {_TARGETS} ON t.code = CASE t.dimension WHEN 'segment' THEN f.segment ELSE f.scorecard_version END GROUP BY ALL))"""

DELINQUENCY_ROLL_RATES = _with(CLEAN["delinquency"]) + f"""SELECT from_days, to_days, count(*) AS n_transitions,
{_ratio('count(*) * 100', 'sum(count(*)) OVER (PARTITION BY from_days)', 2)} AS share_pct
FROM (SELECT days_past_due AS from_days, lead(days_past_due) OVER w AS to_days, lead(_run_date) OVER w AS later
FROM clean_delinquency WHERE account_id IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY _run_date))
WHERE later IS NOT NULL GROUP BY from_days, to_days"""

SCORE_DISCRIMINATION = f"""WITH scored AS (SELECT scorecard_version AS v, bureau_score AS s, default_flag = 1 AS bad
FROM ({APPLICATION_PERFORMANCE_ONE_ROW}) WHERE account_id IS NOT NULL AND bureau_score IS NOT NULL),
sizes AS (SELECT v, count(*) FILTER (WHERE NOT bad) AS n_good, count(*) FILTER (WHERE bad) AS n_bad FROM scored GROUP BY v),
pairs AS (SELECT g.v, avg(CASE WHEN g.s > b.s THEN 1.0 WHEN g.s = b.s THEN 0.5 ELSE 0.0 END) AS auc
FROM scored g JOIN scored b ON g.v IS NOT DISTINCT FROM b.v AND NOT g.bad AND b.bad GROUP BY g.v),
gaps AS (SELECT v, max(gap) AS ks FROM (SELECT c.v, c.s, abs(avg(CASE WHEN x.bad THEN CAST(x.s <= c.s AS INT) END)
- avg(CASE WHEN NOT x.bad THEN CAST(x.s <= c.s AS INT) END)) AS gap
FROM (SELECT DISTINCT v, s FROM scored) c JOIN scored x ON c.v IS NOT DISTINCT FROM x.v GROUP BY c.v, c.s) GROUP BY v)
SELECT z.v AS scorecard_version, n_good, n_bad, CAST(auc AS DOUBLE) AS auc, CAST(2 * auc - 1 AS DOUBLE) AS gini, ks
FROM sizes z LEFT JOIN pairs p ON z.v IS NOT DISTINCT FROM p.v LEFT JOIN gaps k ON z.v IS NOT DISTINCT FROM k.v"""

LOAD_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT batch_id, drop_date, '{feed}' AS feed, count(*) AS n_delivered, count(*) FILTER (WHERE place = 1) AS n_kept,
count(*) FILTER (WHERE place > 1 AND batch_id = winner) AS n_repeated, count(*) FILTER (WHERE batch_id <> winner) AS n_replaced
FROM (SELECT batch_id, drop_date, row_number() OVER w AS place, first_value(batch_id) OVER w AS winner FROM {spec.table}
WINDOW w AS (PARTITION BY drop_date, {_nn(spec.key)} ORDER BY delivered_at DESC, batch_id DESC)) GROUP BY batch_id, drop_date"""
    for feed, spec in FEEDS.items()
)
