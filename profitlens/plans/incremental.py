"""Keep a stored profit model up to date by the parts that a delivery touches.

The store holds the raw inputs and the two facts built from them, the retained cost of every parcel
and the profit of every order, each as layers: a first version and one more per delivery with the rows
that it brought, changed or computed again.  A delivery is compared with what is stored, so rows that
are already there cost nothing more and delivering a part again changes nothing.  From the rows that did
change follow the tracking numbers whose matching may differ, from those the parcels, and from these the
orders; the model's own operators then run on that slice of the inputs alone.

All layers of a delivery are published by one commit record, so readers see the model before or after it
and never between, and an update that was stopped can simply be run again.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitlens.functions.columns import parse_iso_date_prefix, tracking_key
from profitlens.operators.facts import ORDER_PNL_COLUMNS
from profitlens.operators.matching import RETAINED_COLUMNS
from profitlens.plans.model import PARCEL_COST_COLUMNS, ProfitModel
from profitlens.plans.refresh import COMMIT_SCHEMA, commit_run, new_run_id, write_version
from profitlens.session import cut_lineage
from profitlens.sources.tables import SCHEMAS, RawTables

#: Inputs of the order profit and the key of each.  Invoice lines have none: equal lines are one row
#: with their number.
INPUT_KEYS = {"customer_orders": "id", "order_items": "id", "parcels": "id", "carrier_invoices": "line"}
FACT_KEYS = {"parcel_costs": "parcel_id", "order_profits": "order_id"}
#: Up to so many keys are broadcast.
FEW_KEYS = 1_000_000


def _counted_lines(lines: DataFrame) -> DataFrame:
    """Equal invoice lines as one row with ``line``, a digest of all their cells, and ``copies``."""
    cells = SCHEMAS["carrier_invoices"].fieldNames()
    line = F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}), 256)
    return lines.groupBy(*cells).agg(F.count("*").alias("copies")).withColumn("line", line)


def _union(*frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _few(keys: DataFrame) -> DataFrame:
    """Written keys, sent to every task when they are few, so that the rows they are looked up in stay in place."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


class ProfitStore:
    """A profit model in a folder of its own, changed by :meth:`update` only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _layers(self, table: str) -> list[DataFrame]:
        """All committed layers of a table, the oldest first."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
            rows = commits.where(F.col("table") == table).orderBy("run_id").collect()
        except Exception as error:  # no delivery has been committed yet
            if "PATH_NOT_FOUND" not in str(error):
                raise
            rows = []
        return [self.spark.read.schema(StructType.fromJson(json.loads(r["schema"]))).parquet(
            f"{self.root}/{table}/v={r['run_id']}") for r in rows]

    def _read(self, table: str, schema: StructType) -> DataFrame:
        """The newest row of every key."""
        key = (INPUT_KEYS | FACT_KEYS)[table]
        layers = self._layers(table)
        if not layers:
            return self.spark.createDataFrame([], schema)
        return reduce(lambda old, new: old.join(new.select(key), key, "left_anti").select(
            *new.columns).unionByName(new), layers)

    def order_profits(self) -> DataFrame:
        """The profit of every order, as :func:`profitlens.operators.facts.order_pnl` gives it."""
        return self._read("order_profits", StructType())

    def parcel_costs(self) -> DataFrame:
        """The retained cost of every parcel."""
        return self._read("parcel_costs", StructType()).select(*RETAINED_COLUMNS)

    def _written(self, rows: DataFrame, table: str, run_id: str) -> DataFrame:
        """A new layer, written and read back; readers see it once the delivery is committed."""
        schema = write_version(rows, self.root, table, run_id)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/v={run_id}")

    def _changed(self, table: str, delivered: DataFrame, stored: DataFrame) -> DataFrame:
        """The delivered rows that are new or differ from the stored ones, with the stored cells in ``_was``.

        A line counts as often as in the fuller of the deliveries that hold it.
        """
        key = INPUT_KEYS[table]
        delivered = cut_lineage(delivered)
        lines = table == "carrier_invoices"
        cells = F.struct("copies") if lines else F.struct(*[c for c in delivered.columns if c != key])
        known = stored.join(_few(delivered.select(key)), key, "left_semi").select(key, cells.alias("_was"))
        differs = F.col("copies") > F.col("_was.copies") if lines else ~cells.eqNullSafe(F.col("_was"))
        return cut_lineage(delivered.join(known, key, "left").where(F.col("_was").isNull() | differs))

    def update(self, delivery: RawTables) -> DataFrame:
        """Apply a delivery and return the orders whose gross profit is new or changed.

        ``delivery`` holds ``customer_orders``, ``order_items``, ``parcels`` and ``carrier_invoices``;
        rows replace stored ones with their id, and lines are added.  The result has ``order_id``,
        ``change`` (``new`` or ``updated``), ``gross_profit_before`` and ``gross_profit``.  The first
        delivery builds the whole model.
        """
        run_id = new_run_id()
        first = not self._layers("customer_orders")
        new, stored, changed = {}, {}, {}
        for table in INPUT_KEYS:
            rows = getattr(delivery, table)
            if table == "carrier_invoices":
                rows = _counted_lines(rows)
            if not first:
                stored[table] = self._read(table, rows.schema)
                changed[table] = self._changed(table, rows, stored[table])
                rows = changed[table].drop("_was")
            new[table] = self._written(rows, table, run_id)
        model, orders = (self._whole(new), None) if first else self._touched(new, stored, changed)

        # The parcels' costs are read back for the orders, so that invoices are matched once.
        costs = self._written(model.retained.select(*RETAINED_COLUMNS, *PARCEL_COST_COLUMNS), "parcel_costs", run_id)
        model.retained = costs
        profits = model.pnl.select(*ORDER_PNL_COLUMNS).where("order_id is not null")
        if orders is not None:
            profits = profits.join(orders, "order_id", "left_semi")
        profits = self._written(profits, "order_profits", run_id)
        result = self._all_new(profits) if first else self._differences(profits)
        written = new | {"parcel_costs": costs, "order_profits": profits}
        commit_run(self.spark, self.root, run_id, {table: rows.schema for table, rows in written.items()})
        return result

    @staticmethod
    def _whole(inputs: dict[str, DataFrame]) -> ProfitModel:
        """The model over these inputs."""
        lines = inputs["carrier_invoices"].withColumn(
            "_n", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        return ProfitModel(RawTables(**inputs | {"carrier_invoices": lines}))

    def _touched(self, new: dict[str, DataFrame], stored: dict[str, DataFrame],
                 changed: dict[str, DataFrame]) -> tuple[ProfitModel, DataFrame]:
        """The model over all that the new rows may change, and the orders whose profit it gives in full."""
        merged = {table: stored[table].join(_few(rows.select(INPUT_KEYS[table])), INPUT_KEYS[table], "left_anti").select(
            *rows.columns).unionByName(rows) for table, rows in new.items()}
        old_parcels, old_items = (changed[table].where("_was is not null").select("_was.*")
                                  for table in ("parcels", "order_items"))

        # Tracking numbers whose lines may go to other parcels: those of changed lines and parcels, and
        # of parcels whose order has another date now.
        day = parse_iso_date_prefix
        redated = changed["customer_orders"].where(
            F.col("_was").isNull() | ~day("origin_created").eqNullSafe(day("_was.origin_created")))
        redated = _few(cut_lineage(redated.select(F.col("id").alias("order_id"))))
        parcels = merged["parcels"].withColumn("_key", tracking_key("tracking_id"))
        keys = _few(cut_lineage(_union(
            new["carrier_invoices"].select(tracking_key("tracking").alias("_key")),
            *[rows.select(tracking_key("tracking_id").alias("_key")) for rows in (new["parcels"], old_parcels)],
            parcels.join(redated, "order_id", "left_semi").select("_key"),
        ).where("_key <> ''").distinct()))
        orders = _few(cut_lineage(_union(
            new["customer_orders"].select(F.col("id").alias("order_id")),
            *[rows.select("order_id") for rows in (new["order_items"], old_items, new["parcels"], old_parcels)],
            parcels.join(keys, "_key", "left_semi").select("order_id"),
        ).where("order_id is not null").distinct()))

        # What these orders' profits and these keys' parcels depend on, all of it.
        sent = cut_lineage(parcels.join(orders, "order_id", "left_semi").select(*parcels.columns))
        keys = _few(cut_lineage(_union(keys, sent.select("_key")).where("_key <> ''").distinct()))
        own = _union(parcels.join(keys, "_key", "left_semi").select(*parcels.columns), sent.where("_key = ''"),
                     new["parcels"].withColumn("_key", tracking_key("tracking_id")).where(
                         "_key = '' and order_id is null and id is not null"))
        own = cut_lineage(own.drop("_key"))
        dated = _few(cut_lineage(_union(orders, own.select("order_id")).distinct().withColumnRenamed("order_id", "id")))
        lines = merged["carrier_invoices"].withColumn("_key", tracking_key("tracking")).join(keys, "_key", "left_semi")
        # Orders and lines are read more than once from here on, so their part is taken out of the store.
        return self._whole({
            "customer_orders": cut_lineage(merged["customer_orders"].join(dated, "id", "left_semi")),
            "order_items": merged["order_items"].join(orders, "order_id", "left_semi"),
            "parcels": own, "carrier_invoices": cut_lineage(lines)}), orders

    @staticmethod
    def _all_new(profits: DataFrame) -> DataFrame:
        """The changes of a first delivery."""
        return profits.select("order_id", F.lit("new").alias("change"), F.lit(None).cast(
            profits.schema["gross_profit"].dataType).alias("gross_profit_before"), "gross_profit")

    def _differences(self, profits: DataFrame) -> DataFrame:
        stored = self._read("order_profits", profits.schema).join(
            _few(profits.select("order_id")), "order_id", "left_semi").select(
            "order_id", F.col("gross_profit").alias("gross_profit_before"), F.lit(True).alias("_known"))
        compared = profits.select("order_id", "gross_profit").join(stored.hint("merge"), "order_id", "left")
        return cut_lineage(compared.where(
            F.col("_known").isNull() | (F.col("gross_profit") != F.col("gross_profit_before"))).select(
            "order_id", F.when(F.col("_known"), "updated").otherwise("new").alias("change"),
            "gross_profit_before", "gross_profit"))
