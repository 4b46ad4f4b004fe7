"""Ledger and payment analytics: daily totals, orphans, validation, subscriber view, voucher revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def normalised(column: str):
    """Trimmed, upper-cased text, so case and surrounding blanks don't matter."""
    return F.upper(F.trim(F.col(column)))


def daily_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(
        F.to_date("trn_date").alias("day"), normalised("saldo_type").alias("saldo_type"),
        normalised("kd_db_kr").alias("kd_db_kr"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast(MONEY_SUM).alias("amount_sum"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def payments_daily(payments: DataFrame) -> DataFrame:
    return payments.groupBy(
        F.to_date("date_created").alias("day"), "channel", normalised("status").alias("status")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("amount_sum"))


def payment_orphans(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Ledger rows naming a payment id that no payment carries; null ids are not orphans."""
    named = ledger.where(F.col("wsc_trx_payment_id").isNotNull())
    return named.join(
        payments.select(F.col("id").alias("wsc_trx_payment_id")), "wsc_trx_payment_id", "left_anti"
    )


def with_payment(ledger: DataFrame, payments: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join each ledger row to its payment's date and id.

    Rows with a null payment id (a fifth of the ledger) bypass the join: in a shuffled join they would all
    hash to one partition, and they can never match anyway.
    """
    pay = payments.select(F.col("id").alias("_pid"), "payment_date", "id")
    keep = list(dict.fromkeys([*columns, "wsc_trx_payment_id"]))
    named = ledger.where(F.col("wsc_trx_payment_id").isNotNull()).select(*keep)
    unnamed = ledger.where(F.col("wsc_trx_payment_id").isNull()).select(*keep)
    joined = named.join(pay, named["wsc_trx_payment_id"] == pay["_pid"], "left").select(
        *columns, "payment_date", "id"
    )
    return joined.unionByName(
        unnamed.select(
            *columns, F.lit(None).cast("timestamp_ntz").alias("payment_date"), F.lit(None).cast("long").alias("id")
        )
    )


RULES = ("null_amount", "bad_flag", "repeated_trn_no")


def quality_violations(ledger: DataFrame) -> DataFrame:
    """One row per (id, rule) broken.

    The repeated-posting rule counts rows per ``trn_no`` with a map-side-combined aggregation and joins the
    repeated numbers back; a hot number costs one partial count per partition.
    """
    flag = normalised("kd_db_kr")
    simple = ledger.select(
        "id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("amount").isNull(), F.lit("null_amount")),
                    F.when(~F.coalesce(flag.isin("D", "K"), F.lit(False)), F.lit("bad_flag")),
                )
            )
        ).alias("rule"),
    )
    repeated_numbers = ledger.groupBy("trn_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeated = ledger.join(repeated_numbers.select("trn_no"), "trn_no", "left_semi").select(
        "id", F.lit("repeated_trn_no").alias("rule")
    )
    return simple.unionByName(repeated)


def subscriber_summary(ledger: DataFrame, payments: DataFrame, access: DataFrame) -> DataFrame:
    """One row per subscriber across the three sources.

    Each source is pre-aggregated by subscriber (map-side combine absorbs the hot subscriber), the three
    partial results are unioned and merged by one more aggregation: no outer joins.
    """
    zero = F.lit(0).cast("long")
    money_null = F.lit(None).cast(MONEY_SUM)
    led = ledger.where(F.col("cpr_trx_subscriber_id").isNotNull()).groupBy(
        F.col("cpr_trx_subscriber_id").alias("subscriber_id")
    ).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("amount").cast(MONEY_SUM).alias("ledger_amount"),
    ).select("subscriber_id", "ledger_rows", "ledger_amount", zero.alias("payments_ok"),
             money_null.alias("paid_amount"), zero.alias("access_rows"))
    pay_all = payments.where(F.col("subscriber_id").isNotNull()).groupBy("subscriber_id").agg(
        F.count_if(normalised("status") == F.lit("SUCCESS")).alias("payments_ok"),
        F.sum(F.when(normalised("status") == F.lit("SUCCESS"), F.col("amount"))).cast(MONEY_SUM).alias("paid_amount"),
    ).select("subscriber_id", zero.alias("ledger_rows"), money_null.alias("ledger_amount"), "payments_ok",
             "paid_amount", zero.alias("access_rows"))
    acc = access.where(F.col("cpr_trx_subscriber_id").isNotNull()).groupBy(
        F.col("cpr_trx_subscriber_id").alias("subscriber_id")
    ).agg(F.count(F.lit(1)).alias("access_rows")).select(
        "subscriber_id", zero.alias("ledger_rows"), money_null.alias("ledger_amount"), zero.alias("payments_ok"),
        money_null.alias("paid_amount"), "access_rows",
    )
    return led.unionByName(pay_all).unionByName(acc).groupBy("subscriber_id").agg(
        F.sum("ledger_rows").alias("ledger_rows"), F.sum("ledger_amount").cast(MONEY_SUM).alias("ledger_amount"),
        F.sum("payments_ok").alias("payments_ok"), F.sum("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
        F.sum("access_rows").alias("access_rows"),
    )


def voucher_revenue(ledger: DataFrame, as_of=None, delta_days: int = -5) -> DataFrame:
    """Voucher revenue per transaction day and voucher: postings and their summed amount.

    With ``as_of`` (a date), only the refresh window ``[as_of + delta_days, as_of]`` is computed, which is what an
    hourly refresh rewrites; without it every day is computed.
    """
    rows = ledger.where(F.col("vou_trx_wibo_voucher_id").isNotNull()).withColumn("day", F.to_date("trn_date"))
    if as_of is not None:
        hi = F.lit(as_of).cast("date")
        rows = rows.where(F.col("day").between(F.date_add(hi, delta_days), hi))
    return rows.groupBy("day", "vou_trx_wibo_voucher_id").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast(MONEY_SUM).alias("revenue")
    )


def balance_breaks(postings: DataFrame) -> DataFrame:
    """Wallet postings whose end balance doesn't follow from the subscriber's previous one and the posted amount.

    Postings follow each other by time, then id. Credits (K) add their absolute amount, debits (D) take it off; what can't be
    checked isn't reported. Each day of a subscriber is ordered on its own, and the last posting of the day before is carried
    over, so no task orders all postings of one subscriber.
    """
    rows = postings.select("id", "subscriber_id", "posted_at", "kd_db_kr", "amount", "end_balance", F.to_date("posted_at").alias("_day"))
    kept = F.struct("id", "end_balance")
    day = Window.partitionBy("subscriber_id", "_day").orderBy("posted_at", "id")
    last = rows.groupBy("subscriber_id", "_day").agg(F.max_by(kept, F.struct("posted_at", "id")).alias("_last"))
    carried = last.select("subscriber_id", "_day", F.lag("_last").over(Window.partitionBy("subscriber_id").orderBy("_day")).alias("_carried"))
    linked = rows.withColumn("_before", F.lag(kept).over(day)).join(carried, ["subscriber_id", "_day"])
    before = F.coalesce("_before", "_carried")
    flag = F.upper(F.trim("kd_db_kr"))
    change = F.when(flag == "K", F.abs("amount")).when(flag == "D", -F.abs("amount"))
    checked = linked.withColumn("previous_id", before["id"]).withColumn("expected_balance", before["end_balance"] + change)
    return checked.where(F.col("end_balance") != F.col("expected_balance")).withColumn("gap", F.expr("end_balance - expected_balance"))


def gateway_reconciliation(postings: DataFrame, payments: DataFrame) -> DataFrame:
    """Wallet postings against successful payments, one row for each gateway reference that either side knows.

    References and flags are compared without surrounding blanks and without case; rows without reference take no part. Both sides
    are added up in one aggregation.
    """
    clean = lambda c: F.upper(F.trim(c))
    flag, size = clean("kd_db_kr"), F.abs("amount")
    posted = postings.select(
        clean("gateway_ref").alias("gateway_ref"), F.lit(1).alias("posting"), F.lit(0).alias("payment"),
        F.when(flag == "K", size).when(flag == "D", -size).alias("posted"), F.lit(None).cast("decimal(18,2)").alias("paid"),
        F.to_date("posted_at").alias("posted_on"), F.lit(None).cast("date").alias("paid_on"))
    paid = payments.where(clean("status") == "SUCCESS").select(
        clean("gateway_ref").alias("gateway_ref"), F.lit(0).alias("posting"), F.lit(1).alias("payment"),
        F.lit(None).cast("decimal(18,2)").alias("posted"), F.col("amount").alias("paid"), F.lit(None).cast("date").alias("posted_on"),
        F.to_date("date_created").alias("paid_on"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    sums = posted.unionByName(paid).where("gateway_ref != ''").groupBy("gateway_ref").agg(
        F.sum("posting").alias("postings"), F.sum("payment").alias("payments"), total("posted").alias("posted_amount"),
        total("paid").alias("paid_amount"), F.date_diff(F.min("posted_on"), F.min("paid_on")).alias("days_diff"))
    status = F.when(F.col("postings") == 0, "not_posted").when(F.col("payments") == 0, "not_paid").when(
        F.col("posted_amount") == F.col("paid_amount"), "matched").otherwise("amount_differs")
    return sums.withColumn("amount_diff", F.col("posted_amount") - F.col("paid_amount")).withColumn("status", status)


def daily_liability(postings: DataFrame) -> DataFrame:
    """Sum of all subscribers' balances at the end of each day that has postings, with those who have a balance or owe one.

    A balance holds until the subscriber's next posting. So only days on which a subscriber posts are kept, each as the change
    from the balance before; the totals are running sums over one row for each day.
    """
    day_end = postings.where(F.col("end_balance").isNotNull()).groupBy("subscriber_id", F.to_date("posted_at").alias("day")).agg(
        F.max_by("end_balance", F.struct("posted_at", "id")).cast(MONEY_SUM).alias("now"))
    before = F.lag("now").over(Window.partitionBy("subscriber_id").orderBy("day"))
    change = day_end.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("subscribers"),
        F.sum(F.col("now") - F.coalesce("before", F.lit(0))).cast(MONEY_SUM).alias("total_balance"),
        F.sum((F.col("now") < 0).cast("int") - F.coalesce(F.col("before") < 0, F.lit(False)).cast("int")).alias("overdrawn"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return change.select("day", *[F.sum(c).over(so_far).alias(c) for c in ("subscribers", "total_balance", "overdrawn")])
