"""Report filters reach only the facts on the many side of their relationship."""

import pytest

from frames import data_root
from profitlens.plans.model import ProfitModel, slice_facts


@pytest.fixture(scope="module")
def model(spark):
    return ProfitModel.read(spark, f"{data_root()}/sf0.01")


def _ids(df, col):
    return {r[0] for r in df.select(col).collect()}


def test_order_filters_follow_to_children(model):
    s = slice_facts(model, date_from="2025-07-01", date_to="2026-06-30", channels=("B2C",),
                    countries=("FR", "DE"))
    orders = s["orders"].collect()
    assert orders and all(r["channel"] == "B2C" and r["country"] in ("FR", "DE")
                          and str(r["order_date"]) >= "2025-07-01" for r in orders)
    keep = {r["order_id"] for r in orders}
    all_items = model.items.select("item_id", "order_id").collect()
    assert _ids(s["items"], "item_id") == {r[0] for r in all_items if r[1] in keep}
    all_parcels = model.retained.select("parcel_id", "order_id").collect()
    assert _ids(s["parcels"], "parcel_id") == {r[0] for r in all_parcels if r[1] in keep}
    assert _ids(s["invoice_lines"], "order_id") <= keep


def test_carrier_and_language_leave_orders_alone(model):
    s = slice_facts(model, carriers=("La Poste",), languages=("EN",))
    assert s["orders"].count() == model.pnl.count()
    assert _ids(s["parcels"], "carrier") == {"La Poste"}
    assert _ids(s["items"], "language") == {"EN"}
    lp = {r[0] for r in model.retained.where("carrier = 'La Poste'").select("parcel_id").collect()}
    assert _ids(s["invoice_lines"], "parcel_id") <= lp
    assert s["invoice_lines"].count() == model.matched.where(
        model.matched.parcel_id.isin(list(lp))).count()
