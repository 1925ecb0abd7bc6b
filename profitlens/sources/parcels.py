"""Conformed parcels: tracking key, weight in kg and the carrier read from the tracking number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import tracking_key
from profitlens.functions.sqltext import tracking_key_sql
from profitlens.functions.rules import carrier_active, carrier_from_tracking, service_level


def conform_parcels(parcels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per parcel with ``tracking_key``, ``weight_kg``, ``carrier``,
    ``service_level`` and ``active``.

    Case and padding of the tracking number never change the key or the carrier.
    ``keep`` names raw columns (costs) to carry along.
    """
    keyed = parcels.select(
        F.col("id").alias("parcel_id"),
        F.col("order_id"),
        tracking_key("tracking_id").alias("tracking_key"),
        (F.col("weight") / F.lit(1000.0)).alias("weight_kg"),
        *[F.col(c) for c in keep],
    )
    with_carrier = keyed.withColumn("carrier", carrier_from_tracking("tracking_key"))
    return with_carrier.select(
        "parcel_id", "order_id", "tracking_key", "weight_kg", "carrier",
        service_level("carrier").alias("service_level"),
        carrier_active("carrier").alias("active"),
        *keep,
    )

# Reference query: conformed parcels with their raw cost columns.
CONFORMED_PARCELS_SQL = f"""
SELECT p.id AS parcel_id, p.order_id, k.tracking_key, p.weight / 1000.0 AS weight_kg,
       CASE WHEN k.tracking_key = '' THEN 'INCONNU'
            WHEN k.tracking_key LIKE '1Z%' THEN 'UPS'
            WHEN length(k.tracking_key) = 13 AND k.tracking_key LIKE '6A%' THEN 'La Poste'
            WHEN k.tracking_key LIKE 'Q013%' THEN 'Postes Canada'
            WHEN length(k.tracking_key) = 13 AND substr(k.tracking_key, 1, 2) IN ('XW', 'XA', 'XS', 'XR')
              THEN 'Chronopost'
            WHEN regexp_full_match(k.tracking_key, '[0-9]{{18}}') THEN 'FedEx'
            WHEN regexp_full_match(k.tracking_key, '[0-9]{{12}}') THEN 'DHL'
            WHEN k.tracking_key LIKE 'Z8%' OR k.tracking_key LIKE '1C%' THEN 'Colis Privé'
            WHEN regexp_full_match(k.tracking_key, '[0-9]{{8,9}}') THEN 'Colis Privé'
            ELSE 'INCONNU' END AS carrier,
       p.shipping_cost_eur, p.shipping_supply_cost_eur, p.duties_taxes_eur
FROM parcels p, LATERAL (SELECT {tracking_key_sql('p.tracking_id')} AS tracking_key) k
"""

# Reference query of conform_parcels.
CONFORM_PARCELS_SQL = f"""
SELECT parcel_id, order_id, tracking_key, weight_kg, carrier,
       CASE WHEN carrier IN ('La Poste', 'Colis Privé', 'Postes Canada') THEN 'Standard'
            WHEN carrier IN ('Chronopost', 'DHL', 'FedEx', 'UPS') THEN 'Express'
            ELSE '-' END AS service_level,
       carrier <> 'INCONNU' AS active
FROM ({CONFORMED_PARCELS_SQL}) c
"""
