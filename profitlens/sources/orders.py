"""Conformed order table: dates, months, country, source, cancellation and net amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.sqltext import trimmed
from profitlens.functions.columns import (
    blank_to,
    money,
    parse_iso_date_prefix,
    strip_ws,
    yyyymm,
)

UNKNOWN_COUNTRY = "??"
UNKNOWN_SOURCE = "INCONNU"
CANCELLED = "CANCELLED"

CONFORMED_ORDER_COLUMNS = (
    "order_id", "order_date", "yyyymm", "country", "source", "state", "cancelled",
    "sales", "net_sales", "net_shipping",
)


def is_cancelled(state) -> "F.Column":
    """True when the state, trimmed and upper-cased, is CANCELLED; null state is live."""
    return F.coalesce(F.upper(strip_ws(state)) == CANCELLED, F.lit(False))


def conform_orders(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per backend order with the conformed fields the model uses.

    * ``order_date`` from the first ten characters of ``origin_created``; null when
      absent or not a real date, so bad cells never fail the job.
    * ``country`` trimmed and upper-cased, ``??`` when empty; ``source`` trimmed with
      case kept, ``INCONNU`` when empty.
    * ``sales`` is the EUR amount when non-zero; ``net_sales`` and ``net_shipping`` are
      0 for cancelled orders and missing amounts.

    ``keep`` names raw columns to carry along (order-level costs, backend profit).
    """
    cancelled = is_cancelled(F.col("state"))
    sales = F.when(F.col("order_amount_eur") != 0, money("order_amount_eur"))
    order_date = parse_iso_date_prefix("origin_created")
    out = orders.select(
        F.col("id").alias("order_id"),
        order_date.alias("order_date"),
        F.upper(blank_to("destination_country", UNKNOWN_COUNTRY)).alias("country"),
        blank_to("source", UNKNOWN_SOURCE).alias("source"),
        F.col("state"),
        cancelled.alias("cancelled"),
        sales.alias("sales"),
        F.when(cancelled | sales.isNull(), F.lit(0)).otherwise(sales).cast("decimal(18,4)")
        .alias("net_sales"),
        F.when(cancelled | F.col("shipping_fee_eur").isNull(), F.lit(0))
        .otherwise(F.col("shipping_fee_eur")).cast("decimal(18,4)").alias("net_shipping"),
        *[F.col(c) for c in keep],
    )
    return out.withColumn("yyyymm", yyyymm("order_date")).select(
        *CONFORMED_ORDER_COLUMNS, *keep
    )


# Reference query: the conformed order table, with every raw column carried along.
CONFORMED_ORDERS_SQL = f"""
SELECT co.* EXCLUDE (source),
       co.id AS order_id,
       CAST(try_strptime(substr(co.origin_created, 1, 10), '%Y-%m-%d') AS DATE) AS order_date,
       year(CAST(try_strptime(substr(co.origin_created, 1, 10), '%Y-%m-%d') AS DATE)) * 100
         + month(CAST(try_strptime(substr(co.origin_created, 1, 10), '%Y-%m-%d') AS DATE))
         AS yyyymm,
       CASE WHEN coalesce({trimmed('co.destination_country')}, '') = '' THEN '??'
            ELSE upper({trimmed('co.destination_country')}) END AS country,
       CASE WHEN coalesce({trimmed('co.source')}, '') = '' THEN 'INCONNU'
            ELSE {trimmed('co.source')} END AS source,
       coalesce(upper({trimmed('co.state')}) = 'CANCELLED', false) AS cancelled,
       CASE WHEN co.order_amount_eur <> 0 THEN co.order_amount_eur END AS sales,
       CAST(CASE WHEN coalesce(upper({trimmed('co.state')}) = 'CANCELLED', false)
                   OR co.order_amount_eur IS NULL OR co.order_amount_eur = 0 THEN 0
                 ELSE co.order_amount_eur END AS DECIMAL(18,4)) AS net_sales,
       CAST(CASE WHEN coalesce(upper({trimmed('co.state')}) = 'CANCELLED', false)
                   OR co.shipping_fee_eur IS NULL THEN 0
                 ELSE co.shipping_fee_eur END AS DECIMAL(18,4)) AS net_shipping
FROM customer_orders co
"""

# Reference query of load_order_exports.
LOAD_ORDER_EXPORTS_SQL = f"""
SELECT order_id, order_date, yyyymm, country, source, state, cancelled,
       CAST(sales AS DECIMAL(18,4)) AS sales, net_sales, net_shipping
FROM ({CONFORMED_ORDERS_SQL}) o
"""
