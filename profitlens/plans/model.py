"""The profitability model: conformed facts derived once from the raw tables.

Every property is a lazy DataFrame; nothing runs until a query's plan is
executed.  Queries that need the same fact share one logical subtree, and
Spark reuses identical exchanges within a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators.dimensions import with_channel
from profitlens.operators.facts import order_pnl
from profitlens.operators.matching import (
    TOLERANCE_DAYS,
    date_parcels,
    match_invoice_lines,
    retained_parcel_cost,
)
from profitlens.sources.invoices import ingest_invoices
from profitlens.sources.items import enrich_items, unit_status
from profitlens.sources.orders import conform_orders
from profitlens.sources.parcels import conform_parcels
from profitlens.session import cut_lineage
from profitlens.sources.tables import RawTables

ORDER_COST_COLUMNS = (
    "product_cost_eur", "inbound_transportation_cost_eur", "marketplace_fees_eur",
    "gross_profit_eur",
)
ORDER_BACKEND_COLUMNS = (
    "order_amount_eur", "order_amount_local", "shipping_fee_eur", "currency", "currency_rate",
    "origin_order_id", "total_shipping_cost_to_delivery_country_eur", "duties_and_taxes_eur",
    "returns_and_refunds_eur", "total_shipping_supplies_eur", "total_generic_costs_eur",
    "contribution_profit_eur", "gross_margin", "contribution_margin",
)
PARCEL_COST_COLUMNS = ("shipping_cost_eur", "shipping_supply_cost_eur", "duties_taxes_eur")
ITEM_COST_COLUMNS = (
    "internal_state", "product_cost_eur", "returns_and_refunds_cost_eur", "freight_in_cost_eur",
    "shipping_cost_to_delivery_country_eur", "shipping_supplies_cost_eur", "generic_costs_eur",
)


class ProfitModel:
    """Conformed facts of one set of raw tables."""

    def __init__(self, raw: RawTables, tolerance_days: int = TOLERANCE_DAYS):
        self.raw = raw
        self.tolerance_days = tolerance_days

    @classmethod
    def read(cls, spark: SparkSession, root: str, **kw) -> "ProfitModel":
        return cls(RawTables.read(spark, root), **kw)

    @cached_property
    def orders(self) -> DataFrame:
        """Conformed orders with the order-level cost terms."""
        return conform_orders(self.raw.customer_orders, keep=ORDER_COST_COLUMNS)

    @cached_property
    def orders_full(self) -> DataFrame:
        """Conformed orders with every backend amount, for audits."""
        return conform_orders(self.raw.customer_orders,
                              keep=ORDER_COST_COLUMNS + ORDER_BACKEND_COLUMNS)

    @cached_property
    def parcels(self) -> DataFrame:
        """Conformed parcels with their backend costs."""
        return conform_parcels(self.raw.parcels, keep=PARCEL_COST_COLUMNS)

    @cached_property
    def invoices(self) -> DataFrame:
        """Typed invoice lines (lines without a cost dropped)."""
        return ingest_invoices(self.raw.carrier_invoices)

    @cached_property
    def dated_parcels(self) -> DataFrame:
        return date_parcels(self.parcels, self.orders)

    @cached_property
    def matched(self) -> DataFrame:
        """Invoice lines with a non-empty key and their accepted parcel."""
        return match_invoice_lines(self.invoices, self.dated_parcels, self.tolerance_days,
                                   keep=("layout", "country", "weight_kg"))

    @cached_property
    def retained(self) -> DataFrame:
        """One row per parcel with invoiced, estimated and retained cost and carrier fields."""
        return retained_parcel_cost(
            self.parcels, self.matched,
            keep=("tracking_key", "weight_kg", "carrier", "service_level", "active",
                  *PARCEL_COST_COLUMNS),
        )

    @cached_property
    def items(self) -> DataFrame:
        """Units with group fields, source, status and language."""
        return enrich_items(self.raw.order_items, self.raw.order_item_groups, self.orders,
                            keep=ITEM_COST_COLUMNS)

    @cached_property
    def unit_statuses(self) -> DataFrame:
        """Order and status of every unit, read without joins, so that counts per order combine
        before any shuffle."""
        return self.raw.order_items.select(
            "order_id", unit_status(F.col("internal_state"), F.col("package_id")).alias("status"))

    @cached_property
    def pnl(self) -> DataFrame:
        """Per-order P&L with channel and peer."""
        return with_channel(order_pnl(self.orders, self.raw.order_items, self.retained,
                                      extra=("yyyymm", "sales", "gross_profit_eur")))

    @cached_property
    def pnl_checkpointed(self) -> DataFrame:
        """The per-order P&L written once to the shared checkpoint folder.

        For jobs that read the P&L several times (peer medians, then the losing
        orders compared with them): each pass reads the checkpoint instead of
        re-running the invoice matching and the joins behind it.
        """
        return cut_lineage(self.pnl)


    def pinned(self) -> "ProfitModel":
        """The same model over facts that are written once, so that everything read from it shows one
        state of the inputs, however long that takes and whatever arrives meanwhile."""
        model = ProfitModel(self.raw, self.tolerance_days)
        for fact in ("orders", "retained", "items", "pnl"):  # each is made from the written ones before it
            setattr(model, fact, cut_lineage(getattr(model, fact)))
        model.unit_statuses = model.items.select("order_id", "status")
        model.pnl_checkpointed = model.pnl
        return model


def slice_facts(
    model: ProfitModel,
    date_from: str | None = None,
    date_to: str | None = None,
    channels: tuple[str, ...] | None = None,
    countries: tuple[str, ...] | None = None,
    carriers: tuple[str, ...] | None = None,
    languages: tuple[str, ...] | None = None,
) -> dict[str, DataFrame]:
    """The four facts as a report filter leaves them, each filter reaching only the
    facts on the many side of its relationship.

    * Date range (by order date, inclusive), channel and country select orders;
      units, parcels and invoice lines follow their order, so unmatched invoice
      lines and parcels without an order drop out once any of these is set.
    * A carrier selects parcels and, through their parcel, invoice lines; orders
      and units are unchanged, so sales never move with a carrier filter.
    * A book language selects units only; orders, their sales and profit are
      unchanged (sales by language need an allocation).

    Child facts are narrowed with ``left_semi`` joins on the parent key, which
    never add rows and ship only the key column of the parent side.
    """
    conditions = []
    if date_from is not None:
        conditions.append(F.col("order_date") >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        conditions.append(F.col("order_date") <= F.to_date(F.lit(date_to)))
    if channels is not None:
        conditions.append(F.col("channel").isin(*channels))
    if countries is not None:
        conditions.append(F.col("country").isin(*countries))
    orders = model.pnl
    for c in conditions:
        orders = orders.where(c)
    items, parcels, lines = model.items, model.retained, model.matched
    if conditions:
        keys = orders.select("order_id")
        items = items.join(keys, "order_id", "left_semi")
        parcels = parcels.join(keys, "order_id", "left_semi")
        lines = lines.join(keys, "order_id", "left_semi")
    if carriers is not None:
        parcels = parcels.where(F.col("carrier").isin(*carriers))
        lines = lines.join(parcels.select("parcel_id"), "parcel_id", "left_semi")
    if languages is not None:
        items = items.where(F.col("language").isin(*languages))
    return {"orders": orders, "items": items, "parcels": parcels, "invoice_lines": lines}
