"""Controls on carrier invoices: what to accept for payment, and what late ones change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import MONEY, money_sum

#: Lines that agree in all of these are one charge, wherever they were delivered; nulls are equal.
CHARGE = ("invoice_no", "invoice_date", "tracking_key", "carrier", "weight_kg", "cost")


def invoice_payment_control(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Per invoice file: all lines and their cost, and how they divide into repeated, unmatched and
    accepted ones.

    One line of every charge is its original, in the feed with the shortest name and then the smallest;
    the others are repeated, so a copied file never displaces its original.  Originals without a parcel,
    and lines without a tracking number, are unmatched.  ``matched`` holds the lines with a tracking number
    and their parcel.  Lines are counted per charge and feed before charges are compared, so a charge that
    is repeated any number of times is a few rows.
    """
    parts = matched.groupBy("feed", *CHARGE).agg(
        F.count(F.lit(1)).alias("n"), F.max("parcel_id").alias("parcel_id"))
    charge = Window.partitionBy(*CHARGE).orderBy(F.char_length("feed"), "feed")
    original = F.when(F.row_number().over(charge) == 1, 1).otherwise(0)
    parts = parts.withColumn("original", original).select(
        "feed", "cost", "n", (F.col("n") - F.col("original")).alias("repeated"),
        F.when(F.col("parcel_id").isNull(), F.col("original")).otherwise(0).alias("unmatched"),
        F.when(F.col("parcel_id").isNotNull(), F.col("original")).otherwise(0).alias("accepted"))
    untracked = lines.where(F.col("tracking_key") == "").groupBy("feed", "cost").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.unionByName(untracked.select(
        "feed", "cost", "n", F.lit(0).alias("repeated"), F.col("n").alias("unmatched"), F.lit(0).alias("accepted")))

    def total(count: str, name: str) -> list:
        return [F.sum(count).cast("bigint").alias(f"{name}lines"),
                money_sum(F.col("cost") * F.col(count)).alias(f"{name}cost")]

    return parts.groupBy("feed").agg(*total("n", ""), *total("repeated", "repeated_"),
                                     *total("unmatched", "unmatched_"), *total("accepted", "accepted_"))


def monthly_close_restatement(pnl: DataFrame, parcels: DataFrame, matched: DataFrame) -> DataFrame:
    """Gross profit per order month as known at month end and as known now.

    At the close a parcel costs what the invoice lines dated up to the last day of its order's month add
    up to, or the backend's estimate when there are none; now it costs what all its lines say.  Undated
    lines are late.  ``late_parcels`` counts parcels with a late line.  Undated orders are left out.
    """
    dated = pnl.where(F.col("order_date").isNotNull())
    sent = parcels.join(dated.select("order_id", "yyyymm", F.last_day("order_date").alias("close")), "order_id")
    lines = matched.where(F.col("parcel_id").isNotNull()).groupBy("parcel_id", "invoice_date").agg(
        F.sum("cost").alias("cost"))
    known = F.coalesce(F.col("invoice_date") <= F.col("close"), F.lit(False))
    per_parcel = sent.select("parcel_id", "yyyymm", "close", "retained_cost", "estimated_cost").join(
        lines, "parcel_id", "left").groupBy("parcel_id", "yyyymm", "retained_cost", "estimated_cost").agg(
        F.sum(F.when(known, F.col("cost"))).alias("at_close"),
        F.max(F.when(F.col("cost").isNotNull() & ~known, 1).otherwise(0)).alias("late"))
    later = F.coalesce("at_close", "estimated_cost", F.lit(0)) - F.coalesce("retained_cost", F.lit(0))
    restated = per_parcel.groupBy("yyyymm").agg(
        F.sum(later).alias("restatement"), F.sum("late").alias("late_parcels"))
    months = dated.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("orders"), F.sum("gross_profit").alias("now"))
    change = F.coalesce("restatement", F.lit(0))
    return months.join(restated, "yyyymm", "left").select(
        "yyyymm", "orders", (F.col("now") - change).cast(MONEY).alias("profit_at_close"),
        F.col("now").cast(MONEY).alias("profit_now"), change.cast(MONEY).alias("restatement"),
        F.coalesce("late_parcels", F.lit(0)).cast("bigint").alias("late_parcels"))


def _reference_sql() -> dict[str, str]:
    from profitlens.functions.sqltext import msum
    from profitlens.operators.facts import pnl_sql
    charge = ", ".join(CHARGE)
    parts = ",\n       ".join(
        f"count(*) FILTER (WHERE part = '{p}') AS {p}_lines, "
        f"CAST(coalesce(sum(cost) FILTER (WHERE part = '{p}'), 0) AS DECIMAL(18,4)) AS {p}_cost"
        for p in ("repeated", "unmatched", "accepted"))
    return {
        "invoice_payment_control": pnl_sql(f"""
, placed AS (
  SELECT feed, cost, CASE WHEN row_number() OVER (PARTITION BY {charge} ORDER BY length(feed), feed) > 1
                          THEN 'repeated' WHEN parcel_id IS NULL THEN 'unmatched' ELSE 'accepted' END AS part
  FROM matched
  UNION ALL SELECT feed, cost, 'unmatched' FROM lines_c WHERE tracking_key = '')
SELECT feed, count(*) AS lines, {msum('cost')} AS cost,
       {parts}
FROM placed GROUP BY feed"""),
        "monthly_close_restatement": pnl_sql(f"""
, sent AS (
  SELECT r.parcel_id, p.yyyymm, last_day(p.order_date) AS close, coalesce(r.retained_cost, 0) AS now,
         coalesce(r.estimated_cost, 0) AS estimate
  FROM retained r JOIN pnl p ON p.order_id = r.order_id WHERE p.order_date IS NOT NULL),
  closed AS (
  SELECT s.parcel_id, s.yyyymm, s.now,
         CASE WHEN count(*) FILTER (WHERE m.invoice_date <= s.close) > 0
              THEN sum(m.cost) FILTER (WHERE m.invoice_date <= s.close) ELSE any_value(s.estimate) END AS then_,
         count(m.parcel_id) > count(*) FILTER (WHERE m.invoice_date <= s.close) AS late
  FROM sent s LEFT JOIN matched m ON m.parcel_id = s.parcel_id GROUP BY s.parcel_id, s.yyyymm, s.now),
  c AS (SELECT yyyymm, sum(then_ - now) AS d, count(*) FILTER (WHERE late) AS late FROM closed GROUP BY yyyymm),
  m AS (SELECT yyyymm, count(*) AS orders, sum(gross_profit) AS now FROM pnl WHERE order_date IS NOT NULL
        GROUP BY yyyymm)
SELECT CAST(m.yyyymm AS INTEGER) AS yyyymm, m.orders, CAST(m.now - coalesce(c.d, 0) AS DECIMAL(18,4)) AS profit_at_close,
       CAST(m.now AS DECIMAL(18,4)) AS profit_now, CAST(coalesce(c.d, 0) AS DECIMAL(18,4)) AS restatement,
       coalesce(c.late, 0) AS late_parcels
FROM m LEFT JOIN c ON c.yyyymm = m.yyyymm"""),
    }


REFERENCE_SQL = _reference_sql()
