"""Ledger, payment and interval jobs: totals, orphans, the payment build, validation, replay, loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.frames import shape
from opsflow.functions.time import ntz
from opsflow.operators import intervals as I
from opsflow.operators import ledger as L
from opsflow.sources import store
from opsflow.sources.files import write_documents
from opsflow.sources.tables import read_table

REVENUE_COLUMNS = "day date, vou_trx_wibo_voucher_id bigint, postings bigint, revenue decimal(38,2)"
REVENUE_DAYS = "revenue/"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def ledger_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger amounts per transaction day, balance type and debit or credit flag."""
    return shape(
        L.daily_totals(_t(spark, base_dir, "ledger")),
        "day date, saldo_type string, kd_db_kr string, rows bigint, amount_sum decimal(38,2), null_amounts bigint",
    )


def payments_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily payment counts and amounts per channel and normalised status."""
    return shape(
        L.payments_daily(_t(spark, base_dir, "payments")),
        "day date, channel string, status string, payments bigint, amount_sum decimal(38,2)",
    )


def ledger_payment_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows naming a payment that does not exist."""
    return shape(
        L.payment_orphans(_t(spark, base_dir, "ledger"), _t(spark, base_dir, "payments")),
        "id bigint, wsc_trx_payment_id bigint, trn_date timestamp_ntz, cpr_trx_subscriber_id bigint",
    )


BUILD_COLUMNS = (
    "cpr_trx_subscriber_id bigint, trn_no string, trn_date timestamp_ntz, wsc_trx_payment_id bigint, "
    "payment_date timestamp_ntz, id bigint"
)


def ledger_payment_build(
    spark: SparkSession, base_dir: str, lo: str = "2024-03-01 00:00:00", hi: str = "2024-03-10 00:00:00"
) -> DataFrame:
    """Ledger rows with ``lo <= trn_date <= hi`` (both included), each with its payment's date and id."""
    ledger = _t(spark, base_dir, "ledger").where(F.col("trn_date").between(ntz(lo), ntz(hi)))
    built = L.with_payment(
        ledger, _t(spark, base_dir, "payments"), ["cpr_trx_subscriber_id", "trn_no", "trn_date", "wsc_trx_payment_id"]
    )
    return shape(built, BUILD_COLUMNS)


def rebuild_ledger_payment_table(spark: SparkSession, base_dir: str, table_root: str, **bounds) -> str:
    """Create or replace the built table in one step (a new version published atomically)."""
    return store.replace_table(spark, table_root, ledger_payment_build(spark, base_dir, **bounds))


def ledger_quality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of ledger rows: null amount, bad debit/credit flag, repeated transaction number."""
    return shape(L.quality_violations(_t(spark, base_dir, "ledger")), "id bigint, rule string")


def split_quality(spark: SparkSession, base_dir: str, quarantine_path: str, clean_path: str) -> None:
    """Write rows that break a rule (with their rules) to the quarantine table and the others to the clean one."""
    ledger = _t(spark, base_dir, "ledger")
    broken = L.quality_violations(ledger).groupBy("id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    ledger.join(broken, "id", "inner").write.mode("overwrite").parquet(quarantine_path)
    ledger.join(broken, "id", "left_anti").write.mode("overwrite").parquet(clean_path)


def subscriber_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subscriber combining ledger postings, successful payments and portal access."""
    return shape(
        L.subscriber_summary(_t(spark, base_dir, "ledger"), _t(spark, base_dir, "payments"),
                             _t(spark, base_dir, "access_log")),
        "subscriber_id bigint, ledger_rows bigint, ledger_amount decimal(38,2), payments_ok bigint, "
        "paid_amount decimal(38,2), access_rows bigint",
    )


REPLAY_COLUMNS = "run_start timestamp_ntz, id bigint, date_modified timestamp_ntz, amount decimal(18,2)"


def ledger_shadow_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ten-minute replay run at once: each modified ledger row with the run that copies it, seven days on."""
    return shape(I.replay_all(_t(spark, base_dir, "ledger"), "date_modified"), REPLAY_COLUMNS)


def replay_run(ledger: DataFrame, shadow_path: str, run_start: str, width_minutes: int = 10,
               lag_days: int = 7) -> None:
    """One scheduled run: copy rows modified in ``[run_start - lag, run_start + width - lag)`` with all columns.

    Rows go to the run's own partition of the shadow table with dynamic overwrite, so rerunning an interval
    replaces its rows instead of copying them twice.
    """
    start = ntz(run_start)
    rows = ledger.where(
        (F.col("date_modified") >= start - F.make_dt_interval(F.lit(lag_days)))
        & (F.col("date_modified") < start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(width_minutes))
           - F.make_dt_interval(F.lit(lag_days)))
    ).withColumn("run_start", start)
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_start").parquet(shadow_path)
    )


def voucher_revenue_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voucher revenue per transaction day and voucher, the table the hourly refresh keeps current."""
    return shape(
        L.voucher_revenue(_t(spark, base_dir, "ledger")),
        REVENUE_COLUMNS,
    )


def refresh_voucher_revenue(ledger: DataFrame, table_root: str, as_of: str, delta_days: int = -5) -> None:
    """Replace the days ``[as_of + delta_days, as_of]`` of the revenue table in one step, leaving other days in place.

    A day of the window that has no voucher postings any more has no rows afterwards.
    """
    last = dt.date.fromisoformat(as_of)
    days = [(last - dt.timedelta(days=n)).isoformat() for n in range(-delta_days + 1)]
    fresh = L.voucher_revenue(ledger, as_of=as_of, delta_days=delta_days).withColumn("stored_day", F.col("day"))
    full = [r[0].isoformat() for r in fresh.select("stored_day").distinct().collect()]
    store.commit(ledger.sparkSession, table_root, {}, partitioned=[(REVENUE_DAYS, fresh, "stored_day", full)],
                 dropped=[f"{REVENUE_DAYS}stored_day={day}" for day in days if day not in full])


def voucher_revenue_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The revenue table as last refreshed."""
    days = store.read_parts(spark, table_root, REVENUE_DAYS)
    return spark.createDataFrame([], REVENUE_COLUMNS) if days is None else shape(days, REVENUE_COLUMNS)


def ledger_balance_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet postings after which the balance is not what it should be."""
    return shape(L.balance_breaks(_t(spark, base_dir, "wallet_ledger")),
                 "id bigint, subscriber_id bigint, posted_at timestamp_ntz, previous_id bigint, expected_balance decimal(38,2), "
                 "end_balance decimal(18,2), gap decimal(38,2)")


BALANCE_CONTINUITY_SQL = """
WITH p AS (SELECT *, lag(id) OVER w AS previous_id, lag(end_balance) OVER w AS previous_balance FROM wallet_ledger
           WINDOW w AS (PARTITION BY subscriber_id ORDER BY posted_at, id)),
e AS (SELECT *, CAST(previous_balance + CASE upper(trim(kd_db_kr)) WHEN 'K' THEN abs(amount) WHEN 'D' THEN -abs(amount) END
                     AS DECIMAL(38, 2)) AS expected_balance FROM p)
SELECT id, subscriber_id, posted_at, previous_id, expected_balance, end_balance,
       CAST(end_balance - expected_balance AS DECIMAL(38, 2)) AS gap
FROM e WHERE end_balance <> expected_balance
"""


def payment_gateway_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the wallet ledger and the payment gateway say about each reference, and where they differ."""
    found = L.gateway_reconciliation(_t(spark, base_dir, "wallet_ledger"), _t(spark, base_dir, "payments"))
    return shape(found, "gateway_ref string, postings bigint, payments bigint, posted_amount decimal(38,2), paid_amount decimal(38,2), "
                        "amount_diff decimal(38,2), days_diff int, status string")


GATEWAY_RECONCILE_SQL = """
WITH w AS (SELECT upper(trim(gateway_ref)) AS ref, count(*) AS n, min(posted_at) AS t,
                  coalesce(sum(CASE upper(trim(kd_db_kr)) WHEN 'K' THEN abs(amount) WHEN 'D' THEN -abs(amount) END), 0) AS total
           FROM wallet_ledger WHERE trim(gateway_ref) <> '' GROUP BY 1),
p AS (SELECT upper(trim(gateway_ref)) AS ref, count(*) AS n, min(date_created) AS t, coalesce(sum(amount), 0) AS total
      FROM payments WHERE trim(gateway_ref) <> '' AND upper(trim(status)) = 'SUCCESS' GROUP BY 1),
j AS (SELECT coalesce(w.ref, p.ref) AS gateway_ref, coalesce(w.n, 0) AS postings, coalesce(p.n, 0) AS payments,
             CAST(coalesce(w.total, 0) AS DECIMAL(38, 2)) AS posted_amount, CAST(coalesce(p.total, 0) AS DECIMAL(38, 2)) AS paid_amount,
             CAST(CAST(w.t AS DATE) - CAST(p.t AS DATE) AS INTEGER) AS days_diff FROM w FULL JOIN p ON p.ref = w.ref)
SELECT gateway_ref, postings, payments, posted_amount, paid_amount, posted_amount - paid_amount AS amount_diff, days_diff,
       CASE WHEN postings = 0 THEN 'not_posted' WHEN payments = 0 THEN 'not_paid'
            WHEN posted_amount = paid_amount THEN 'matched' ELSE 'amount_differs' END AS status
FROM j
"""


def initial_document_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger as JSON documents keyed by id, tagged with the id range of 1,000 that loads each one."""
    ledger = _t(spark, base_dir, "ledger")
    docs = I.as_documents(ledger, "id")
    return shape(I.id_ranges(docs, "doc_id"), "doc_id bigint, range_start bigint, doc string")


def load_documents(spark: SparkSession, base_dir: str, collection_path: str, ranges: list[int] | None = None) -> None:
    """Write the collection as JSON lines keyed by ``_id``, one folder per id range; a rerun of a range
    replaces that range only."""
    ledger = I.id_ranges(_t(spark, base_dir, "ledger"), "id")
    if ranges is not None:
        ledger = ledger.where(F.col("range_start").isin(ranges))
    write_documents(ledger, collection_path, key="id", partition_by=["range_start"])


WIDENED_COLUMNS = (
    "id bigint, database_name string, table_name string, is_exists_id boolean, max_id bigint, "
    "column_identifier string, values timestamp_ntz, list_of_column string, last_sync_at timestamp_ntz"
)


def id_column_widening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cursor table with its key widened to a non-null 64-bit integer, all else unchanged."""
    return shape(I.widen_key(_t(spark, base_dir, "sync_cursors"), "id"), WIDENED_COLUMNS)


def widen_table(spark: SparkSession, df: DataFrame, table_root: str, key: str = "id") -> str:
    """Check for null keys first, then replace the table with the widened copy in one step."""
    nulls = df.where(F.col(key).isNull()).count()
    if nulls:
        raise ValueError(f"{nulls} rows have a null {key}; the table is left unchanged")
    return store.replace_table(spark, table_root, I.widen_key(df, key))


LEDGER_DAILY_TOTALS_SQL = """
SELECT CAST(trn_date AS DATE) AS day, upper(trim(saldo_type)) AS saldo_type, upper(trim(kd_db_kr)) AS kd_db_kr,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM ledger GROUP BY 1, 2, 3
"""

PAYMENTS_DAILY_SQL = """
SELECT CAST(date_created AS DATE) AS day, channel, upper(trim(status)) AS status, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum
FROM payments GROUP BY 1, 2, 3
"""

PAYMENT_ORPHANS_SQL = """
SELECT id, wsc_trx_payment_id, trn_date, cpr_trx_subscriber_id FROM ledger l
WHERE wsc_trx_payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.id = l.wsc_trx_payment_id)
"""

PAYMENT_BUILD_SQL = """
SELECT l.cpr_trx_subscriber_id, l.trn_no, l.trn_date, l.wsc_trx_payment_id, p.payment_date, p.id
FROM ledger l LEFT JOIN payments p ON p.id = l.wsc_trx_payment_id
WHERE l.trn_date BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-10 00:00:00'
"""

QUALITY_CHECK_SQL = """
SELECT id, 'null_amount' AS rule FROM ledger WHERE amount IS NULL
UNION ALL
SELECT id, 'bad_flag' FROM ledger WHERE NOT coalesce(upper(trim(kd_db_kr)) IN ('D', 'K'), false)
UNION ALL
SELECT id, 'repeated_trn_no' FROM ledger
WHERE trn_no IN (SELECT trn_no FROM ledger GROUP BY trn_no HAVING count(*) > 1)
"""

SUBSCRIBER_SUMMARY_SQL = """
WITH ids AS (
  SELECT cpr_trx_subscriber_id AS s FROM ledger UNION SELECT subscriber_id FROM payments
  UNION SELECT cpr_trx_subscriber_id FROM access_log
),
l AS (SELECT cpr_trx_subscriber_id AS s, count(*) AS n, sum(amount) AS a FROM ledger GROUP BY 1),
p AS (SELECT subscriber_id AS s, count(*) AS n, sum(amount) AS a FROM payments
      WHERE upper(trim(status)) = 'SUCCESS' GROUP BY 1),
a AS (SELECT cpr_trx_subscriber_id AS s, count(*) AS n FROM access_log GROUP BY 1)
SELECT ids.s AS subscriber_id, coalesce(l.n, 0) AS ledger_rows, CAST(l.a AS DECIMAL(38,2)) AS ledger_amount,
       coalesce(p.n, 0) AS payments_ok, CAST(p.a AS DECIMAL(38,2)) AS paid_amount, coalesce(a.n, 0) AS access_rows
FROM ids LEFT JOIN l ON l.s = ids.s LEFT JOIN p ON p.s = ids.s LEFT JOIN a ON a.s = ids.s
WHERE ids.s IS NOT NULL
"""

SHADOW_REPLAY_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, date_modified) + INTERVAL 7 DAY AS run_start, id, date_modified, amount
FROM ledger WHERE date_modified IS NOT NULL
"""

VOUCHER_REVENUE_SQL = """
SELECT CAST(trn_date AS DATE) AS day, vou_trx_wibo_voucher_id, count(*) AS postings,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM ledger WHERE vou_trx_wibo_voucher_id IS NOT NULL GROUP BY 1, 2
"""

ID_COLUMN_WIDENING_SQL = """
SELECT CAST(id AS BIGINT) AS id, database_name, table_name, is_exists_id, max_id, column_identifier, "values",
       list_of_column, last_sync_at
FROM sync_cursors
"""

MIRROR_STREAM_SQL = """
SELECT id, amount, date_modified FROM ledger
"""


def wallet_liability_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the company owes its subscribers at the end of each day: the sum of all wallet balances."""
    return shape(L.daily_liability(_t(spark, base_dir, "wallet_ledger")),
                 "day date, subscribers bigint, total_balance decimal(38,2), overdrawn bigint")


WALLET_LIABILITY_SQL = """
WITH p AS (SELECT *, CAST(posted_at AS DATE) AS posted_on FROM wallet_ledger WHERE end_balance IS NOT NULL),
e AS (SELECT subscriber_id, posted_on, last(end_balance ORDER BY posted_at, id) AS balance FROM p GROUP BY ALL),
d AS (SELECT DISTINCT posted_on AS day FROM p),
b AS (SELECT day, subscriber_id, arg_max(balance, posted_on) AS balance FROM d JOIN e ON posted_on <= day GROUP BY ALL)
SELECT day, count(*) AS subscribers, CAST(sum(balance) AS DECIMAL(38, 2)) AS total_balance, count(*) FILTER (balance < 0) AS overdrawn
FROM b GROUP BY day
"""
