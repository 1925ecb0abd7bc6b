"""The raw input tables of the model and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RAW_TABLES = (
    "customer_orders",
    "order_item_groups",
    "order_items",
    "parcels",
    "carrier_invoices",
    "country_ref",
)

_M = DecimalType(18, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# One fixed schema per raw table: columns are bound by name and typed once, so a
# read never infers types and every job sees the same columns.
SCHEMAS: dict[str, StructType] = {
    "customer_orders": _schema(
        ("id", LongType()), ("origin_order_id", StringType()), ("state", StringType()),
        ("source", StringType()), ("destination_country", StringType()),
        ("currency", StringType()), ("origin_created", StringType()),
        ("currency_rate", DoubleType()), ("order_amount_local", _M), ("order_amount_eur", _M),
        ("shipping_fee_local", _M), ("shipping_fee_eur", _M), ("marketplace_fees_eur", _M),
        ("product_cost_eur", _M), ("inbound_transportation_cost_eur", _M),
        ("total_shipping_cost_to_delivery_country_eur", _M), ("duties_and_taxes_eur", _M),
        ("returns_and_refunds_eur", _M), ("total_shipping_supplies_eur", _M),
        ("total_generic_costs_eur", _M), ("gross_profit_eur", _M),
        ("contribution_profit_eur", _M), ("gross_margin", DoubleType()),
        ("contribution_margin", DoubleType())),
    "order_item_groups": _schema(
        ("id", LongType()), ("order_id", LongType()), ("quantity", LongType()),
        ("isbn", StringType()), ("group_type", StringType()), ("list_price_eur", _M),
        ("customer_price_per_item_eur", _M)),
    "order_items": _schema(
        ("id", LongType()), ("item_group_id", LongType()), ("order_id", LongType()),
        ("package_id", LongType()), ("internal_state", StringType()),
        ("product_cost_eur", _M), ("returns_and_refunds_cost_eur", _M),
        ("freight_in_cost_eur", _M), ("shipping_cost_to_delivery_country_eur", _M),
        ("shipping_supplies_cost_eur", _M), ("generic_costs_eur", _M)),
    "parcels": _schema(
        ("id", LongType()), ("order_id", LongType()), ("tracking_id", StringType()),
        ("weight", LongType()), ("shipping_cost_eur", _M), ("shipping_supply_cost_eur", _M),
        ("duties_taxes_eur", _M)),
    "carrier_invoices": _schema(
        ("feed", StringType()), ("layout", StringType()), ("invoice_no", StringType()),
        ("invoice_date", StringType()), ("tracking", StringType()),
        ("destination", StringType()), ("service", StringType()), ("weight_kg", StringType()),
        ("cost", StringType())),
    "country_ref": _schema(
        ("code", StringType()), ("name", StringType()), ("zone", StringType()),
        ("continent", StringType())),
}


class RawTables:
    """Backend exports and carrier invoice lines, as delivered.

    Build it from DataFrames (``RawTables(customer_orders=df, …)``) or with
    :meth:`read`, which opens each Parquet table lazily on first use with its
    fixed schema.  Nothing is scanned until an operator's plan runs, so column
    pruning and filters reach the scan.
    """

    def __init__(self, **frames: DataFrame):
        unknown = set(frames) - set(RAW_TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)
        self._loader = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawTables":
        """Tables at ``<root>/<table>.parquet``, each read when first needed."""
        root = root.rstrip("/")
        t = cls()
        t._loader = lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{root}/{name}.parquet")
        return t

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]
