"""Physical units enriched with their title line, order channel, status and book language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.rules import language_of_isbn

LIVE = "live"
CANCELLED_BEFORE = "cancelled_before_shipping"
CANCELLED_AFTER = "cancelled_after_shipping"

ENRICHED_ITEM_COLUMNS = (
    "item_id", "order_id", "item_group_id", "package_id", "isbn", "quantity",
    "list_price_eur", "customer_price_per_item_eur", "group_type", "source", "status",
    "language",
)


def unit_status(internal_state, package_id) -> "F.Column":
    """'live' unless the state is exactly CANCELLED; cancelled units split on having a parcel."""
    cancelled = F.coalesce(internal_state == F.lit("CANCELLED"), F.lit(False))
    return (
        F.when(~cancelled, F.lit(LIVE))
        .when(package_id.isNull(), F.lit(CANCELLED_BEFORE))
        .otherwise(F.lit(CANCELLED_AFTER))
    )


def enrich_items(
    items: DataFrame,
    groups: DataFrame,
    orders: DataFrame,
    keep: tuple[str, ...] = (),
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Add group fields, order source, status and language to every unit.

    ``orders`` is the conformed order table (``order_id``, ``source`` and any
    ``order_columns`` to carry onto the units, null without an order).  Both joins
    are many-to-one on unique keys, so the unit count never changes.  A title
    popularity or one bulk order owning many units only skews the unit side of
    the join.  Orders are joined by hash, so that the units of a bulk order pass
    through their task and are never sorted in it.
    """
    g = groups.select(
        F.col("id").alias("item_group_id"),
        "isbn", "quantity", "list_price_eur", "customer_price_per_item_eur", "group_type",
    )
    o = orders.select("order_id", "source", *order_columns)
    u = items.select(
        F.col("id").alias("item_id"), "order_id", "item_group_id", "package_id",
        "internal_state", *[c for c in keep if c not in ("internal_state",)],
    )
    joined = u.join(g, "item_group_id", "left").join(o.hint("shuffle_hash"), "order_id", "left")
    return joined.select(
        *ENRICHED_ITEM_COLUMNS[:10],
        unit_status(F.col("internal_state"), F.col("package_id")).alias("status"),
        language_of_isbn("isbn").alias("language"),
        *[c for c in keep if c not in ("internal_state",)],
        *order_columns,
    )


# Reference query: every unit with group fields, conformed order source, status and language
# (CTE over ``orders_c``, the conformed orders).
ENRICHED_ITEMS_SQL = """
SELECT i.id AS item_id, i.order_id, i.item_group_id, i.package_id, g.isbn, g.quantity,
       g.list_price_eur, g.customer_price_per_item_eur, g.group_type, o.source,
       CASE WHEN coalesce(i.internal_state = 'CANCELLED', false) = false THEN 'live'
            WHEN i.package_id IS NULL THEN 'cancelled_before_shipping'
            ELSE 'cancelled_after_shipping' END AS status,
       CASE WHEN k.isbn_key LIKE '9782%' OR k.isbn_key LIKE '97910%' THEN 'FR'
            WHEN k.isbn_key LIKE '9780%' OR k.isbn_key LIKE '9781%' THEN 'EN'
            WHEN k.isbn_key LIKE '9783%' THEN 'DE'
            WHEN k.isbn_key LIKE '97884%' THEN 'ES'
            WHEN k.isbn_key LIKE '97888%' THEN 'IT'
            ELSE 'OTHER' END AS language,
       k.isbn_key, i.product_cost_eur
FROM order_items i
LEFT JOIN order_item_groups g ON g.id = i.item_group_id
LEFT JOIN orders_c o ON o.order_id = i.order_id,
LATERAL (SELECT replace(trim(coalesce(g.isbn, ''),
                             ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
                             || chr(160) || chr(8239)), '-', '') AS isbn_key) k
"""

# Reference query of enrich_order_items.
ENRICH_ORDER_ITEMS_SQL = (
    "SELECT item_id, order_id, item_group_id, package_id, isbn, quantity, list_price_eur, "
    "customer_price_per_item_eur, group_type, source, status, language FROM items_e")
