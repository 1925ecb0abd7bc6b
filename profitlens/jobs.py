"""Runnable jobs: each reads the raw tables under ``root`` and returns one DataFrame.

``root`` is a folder holding one Parquet file (or folder) per raw table:
customer_orders, order_item_groups, order_items, parcels, carrier_invoices and
country_ref.  Every job reads its inputs in full and returns a lazy DataFrame
(a few jobs run small aggregate passes first, noted on the function).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators import (
    allocation,
    bridges,
    controls,
    dimensions,
    facts,
    fx,
    losses,
    matching,
    metrics,
    periods,
    quality,
    ranking,
)
from profitlens.functions.columns import blank_to
from profitlens.functions.rules import channel_of
from profitlens.plans import reports
from profitlens.plans.model import ProfitModel
from profitlens.sources import invoices as inv
from profitlens.sources.items import ENRICHED_ITEM_COLUMNS
from profitlens.sources.orders import CONFORMED_ORDER_COLUMNS, UNKNOWN_SOURCE

AS_OF = "2026-06-30"
CALENDAR_START, CALENDAR_END = "2023-01-01", "2026-06-30"
FILTER_CARRIER = "La Poste"


def _model(spark: SparkSession, root: str) -> ProfitModel:
    return ProfitModel.read(spark, root)


# ---------------------------------------------------------------- sources and facts


def load_order_exports(spark: SparkSession, root: str) -> DataFrame:
    """Conformed orders: date, month, country, source, cancellation, net amounts; also written as a table."""
    m = _model(spark, root)
    return _published(spark, root, "orders", {"orders": m.orders.select(*CONFORMED_ORDER_COLUMNS)})["orders"]


def conform_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with tracking key, weight in kg, carrier, service level and active flag."""
    m = _model(spark, root)
    return m.parcels.select("parcel_id", "order_id", "tracking_key", "weight_kg", "carrier",
                            "service_level", "active")


def ingest_carrier_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoice lines of all three layouts; lines without a cost dropped."""
    return _model(spark, root).invoices.select(*inv.INVOICE_COLUMNS)


def profile_invoice_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice feed: lines, layouts, date span and parse shares."""
    return inv.profile_invoice_feeds(_model(spark, root).raw.carrier_invoices)


def match_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice line with its candidate count and accepted parcel."""
    return _model(spark, root).matched.select(*matching.MATCHED_COLUMNS)


def retained_parcel_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: matched lines, invoiced, estimated and retained cost, provenance."""
    return _model(spark, root).retained.select(*matching.RETAINED_COLUMNS)


def enrich_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Every unit with group fields, order source, status and book language."""
    return _model(spark, root).items.select(*ENRICHED_ITEM_COLUMNS)


def order_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Item and parcel cost sums and counts per order, missing as zero."""
    raw = _model(spark, root).raw
    return facts.order_cost_rollup(raw.customer_orders, raw.order_items, raw.parcels)


def order_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Ten-term gross profit per order."""
    return _model(spark, root).pnl.select(*facts.ORDER_PNL_COLUMNS)


def monthly_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean exchange rate per currency and order month."""
    return fx.monthly_fx_rates(_model(spark, root).orders_full)


def reconstruct_order_sales(spark: SparkSession, root: str) -> DataFrame:
    """Native EUR sales or local amount at the monthly mean rate (fallback on)."""
    o = _model(spark, root).orders_full
    return fx.reconstruct_sales(o, fx.monthly_fx_rates(o), fallback=True).select(
        "order_id", "sales_native", "sales_reconstructed", "basis")


def build_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension of every observed source."""
    return dimensions.build_channels(_model(spark, root).orders)


def build_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension of every observed destination code."""
    m = _model(spark, root)
    return dimensions.build_countries(m.orders, m.raw.country_ref)


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Day calendar over the order span the reports cover."""
    return dimensions.build_calendar(spark, CALENDAR_START, CALENDAR_END)


# ---------------------------------------------------------------- metrics


def profit_by_country_channel(spark: SparkSession, root: str) -> DataFrame:
    """P&L by channel and country with subtotals and a grand total."""
    return metrics.profit_by_country_channel(_model(spark, root).pnl)


def unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Per channel basket, product margin, outbound and duties per unit and rate."""
    return metrics.unit_economics(_model(spark, root).pnl)


def cancellation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel cancelled units before and after shipping and partial cancellations."""
    m = _model(spark, root)
    return metrics.cancellation_summary(m.unit_statuses, m.orders)


def invoiced_cost_by_invoice_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines and cost by invoice month and carrier."""
    return metrics.invoiced_cost_by_invoice_month(_model(spark, root).matched)


def invoiced_cost_by_order_channel(spark: SparkSession, root: str) -> DataFrame:
    """Matched invoice lines and their cost per channel of the matched parcel's order."""
    m = _model(spark, root)
    return metrics.invoiced_cost_by_order(m.matched, m.pnl)


def carrier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier parcels, weight, backend and retained cost and their variance."""
    return metrics.carrier_summary(_model(spark, root).retained)


def language_revenue_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Order revenue spread over book languages by share of units."""
    m = _model(spark, root)
    titles = allocation.title_units(m.raw.order_items, m.raw.order_item_groups)
    return allocation.allocate(titles, m.pnl, "language", ("revenue",)).select(
        "language", "units", F.col("revenue").alias("allocated_revenue"))


def isbn_profit_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Every order's revenue and gross profit spread over its book titles."""
    m = _model(spark, root)
    titles = allocation.title_units(m.raw.order_items, m.raw.order_item_groups)
    return allocation.allocate(titles, m.pnl, "isbn", ("revenue", "gross_profit"))


def allocate_parcel_costs(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel's transport costs spread over the units that it carried."""
    m = _model(spark, root)
    return allocation.allocate_parcel_costs(m.raw.order_items, m.retained)


def adjust_partial_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Sales and gross profit of orders cancelled in part, without the cancelled units' sales."""
    m = _model(spark, root)
    return allocation.adjust_partial_cancellations(m.unit_statuses, m.pnl)


def validate_sales_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Per source and currency, how well converted local sales meet known EUR sales."""
    o = _model(spark, root).orders_full
    return fx.validate_reconstruction(o, fx.monthly_fx_rates(o))


def invoice_payment_control(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier invoice file what it bills twice, what has no parcel and what can be paid."""
    m = _model(spark, root)
    return controls.invoice_payment_control(m.invoices, m.matched)


def monthly_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit per month as known at month end and now."""
    m = _model(spark, root)
    return controls.monthly_close_restatement(m.pnl, m.retained, m.matched)


def reconstructed_profit_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Profit per channel with missing EUR sales taken from local currency, against a year earlier."""
    m = _model(spark, root)
    r = fx.reconstruct_sales(m.orders_full, fx.monthly_fx_rates(m.orders_full), fallback=True)
    return fx.reconstructed_year_over_year(r, m.pnl, AS_OF)


def match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier provenance counts and match rates, with a total row (counts orders first)."""
    m = _model(spark, root)
    return metrics.match_coverage(m.retained, m.orders)


def isbn_item_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per ISBN unit revenue, goods cost, margin and control units."""
    return metrics.isbn_item_pnl(_model(spark, root).items)


def margin_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per channel provisional and full margin against the backend's profit."""
    return metrics.margin_variants(_model(spark, root).pnl)


def fx_impact_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel native against currency-reconstructed sales and profit.

    The per-channel table is also written as CSV and as JSON under the job's
    folder in the shared checkpoint folder, one new run folder per call.
    """
    from profitlens.plans.refresh import new_run_id
    from profitlens.session import cut_lineage
    from profitlens.sources.files import export
    o = _model(spark, root).orders_full
    r = fx.reconstruct_sales(o, fx.monthly_fx_rates(o), fallback=True)
    result = cut_lineage(fx.fx_impact(r.withColumn("channel", channel_of("source"))))
    run = f"{_work_root(spark, 'fx_impact', root)}/{new_run_id()}"
    export(result, f"{run}/csv", "csv", single_file=True)
    export(result, f"{run}/json", "json", single_file=True)
    return result


def fx_impact_live_orders(spark: SparkSession, root: str) -> DataFrame:
    """FX impact per channel over orders that are not cancelled, before transport and supplies."""
    o = _model(spark, root).orders_full
    r = fx.reconstruct_sales(o, fx.monthly_fx_rates(o), fallback=True)
    return fx.fx_impact(r.where(~F.col("cancelled")).withColumn("channel", channel_of("source")),
                        cost_columns=fx.LIVE_ORDER_COSTS)


def carrier_filtered_profit(spark: SparkSession, root: str) -> DataFrame:
    """Per channel profit with only one carrier's parcel costs deducted."""
    m = _model(spark, root)
    return metrics.carrier_filtered_profit(m.pnl, m.retained, FILTER_CARRIER)


# ---------------------------------------------------------------- periods


def channel_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve months per channel against a year earlier."""
    return periods.channel_year_over_year(_model(spark, root).pnl, AS_OF)


def month_over_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales per calendar month with the previous month and growth."""
    return periods.month_over_month_sales(_model(spark, root).orders)


def monthly_trend_with_prior_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit per month and channel with the same month a year earlier."""
    return periods.monthly_trend(_model(spark, root).pnl, "month")


def weekly_trend_with_prior_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit per Monday-based week (year × 100 + week) and channel, with the
    same week number a year earlier."""
    return periods.monthly_trend(_model(spark, root).pnl, "week")


def transport_weekly_cards(spark: SparkSession, root: str) -> DataFrame:
    """Parcels, outbound cost and cost rates per week with the same week a year earlier."""
    return periods.transport_weeks(_model(spark, root).pnl)


def margin_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Running gross profit within each year per channel, day by day."""
    return periods.year_to_date(_model(spark, root).pnl)


# ---------------------------------------------------------------- rankings and bridges


def top_countries_with_rest(spark: SparkSession, root: str) -> DataFrame:
    """B2C P&L of the top 15 countries, a rest row and a total."""
    pnl = _model(spark, root).pnl.where(F.col("channel") == "B2C")
    return ranking.top_with_rest(pnl, AS_OF)


def top_orders_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per channel the orders with dense revenue rank up to ten."""
    return ranking.top_orders_by_revenue(_model(spark, root).pnl)


def top_isbns_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten ISBNs with the highest item revenue."""
    return ranking.top_isbns_by_revenue(metrics.isbn_item_pnl(_model(spark, root).items))


def top_losing_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per channel the losing orders with dense loss rank up to ten."""
    return ranking.top_losing_orders(_model(spark, root).pnl)


def country_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """B2C revenue bridge through the top 15 countries and the rest."""
    pnl = _model(spark, root).pnl.where(F.col("channel") == "B2C")
    return bridges.dimension_bridge(pnl, AS_OF, "revenue")


def pnl_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Prior-year to current gross profit through each P&L line."""
    return bridges.pnl_bridge(_model(spark, root).pnl, AS_OF)


# ---------------------------------------------------------------- losses


def loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and in total: losing orders, total, mean and share of losses."""
    return losses.loss_summary(_model(spark, root).pnl)


def peer_cost_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per peer the exact median cost ratios (runs small bracketing passes first)."""
    return losses.peer_cost_medians(_model(spark, root).pnl)


def approx_peer_cost_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per peer the cost-ratio medians from a quantile sketch."""
    return losses.approx_peer_cost_medians(_model(spark, root).pnl)


def tipping_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per losing order the cost whose return to the peer median makes it profitable."""
    pnl = _model(spark, root).pnl_checkpointed
    return losses.tipping_cost(pnl, losses.peer_cost_medians(pnl)).select(
        "order_id", "peer", "gross_profit", "cause", "gain")


def dominant_cost(spark: SparkSession, root: str) -> DataFrame:
    """Largest cost of each losing order, summarised per cost."""
    return losses.dominant_cost(_model(spark, root).pnl)


def margin_by_basket_band(spark: SparkSession, root: str) -> DataFrame:
    """Profit and margin per band of gross order sales (fixed edges)."""
    return losses.margin_by_band(_model(spark, root).pnl)


def quantile_basket_bands(spark: SparkSession, root: str) -> DataFrame:
    """Basket bands from rounded percentiles of gross sales (computes the edges first)."""
    return losses.quantile_bands(_model(spark, root).pnl_checkpointed)


def approx_basket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch percentiles of positive gross sales that seed the basket bands."""
    return losses.approx_basket_quantiles(_model(spark, root).pnl)


# ---------------------------------------------------------------- quality


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of referential and completeness defects."""
    m = _model(spark, root)
    return quality.integrity_report(m.orders, m.parcels, m.raw.carrier_invoices)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness profile of every identifying key."""
    m = _model(spark, root)
    return quality.key_profile(quality.key_subjects(
        m.raw.customer_orders, m.raw.order_item_groups, m.raw.order_items, m.parcels, m.invoices))


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated invoice tracking keys split into identical and divergent."""
    return quality.duplicate_conflicts(_model(spark, root).invoices)


def duplicate_invoice_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Invoice feeds delivered twice with identical content."""
    return quality.duplicate_invoice_feeds(_model(spark, root).raw.carrier_invoices)


def feed_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracking keys shared by every pair of invoice feeds."""
    return quality.feed_key_overlap(_model(spark, root).invoices)


def invoice_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of invoice lines and keys that find a parcel key."""
    m = _model(spark, root)
    return quality.invoice_join_coverage(m.invoices, m.parcels)


def match_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Reused parcel tracking numbers and whether each parcel matches itself."""
    m = _model(spark, root)
    return quality.match_ambiguity(m.dated_parcels, m.invoices)


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Unit, group and order grain checks."""
    m = _model(spark, root)
    return quality.grain_check(m.raw.order_items, m.raw.order_item_groups, m.orders, m.items)


def fill_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null, zero, negative and positive shares of every order amount per channel."""
    raw = _model(spark, root).raw.customer_orders
    cols = quality.numeric_columns(raw)
    with_source = raw.withColumn("_source", blank_to("source", UNKNOWN_SOURCE))
    return quality.fill_profile(with_source.withColumn("channel", channel_of("_source")), cols)


def zero_sales_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Rate of orders without EUR sales per dimension value, largest groups."""
    return quality.zero_sales_missingness(_model(spark, root).raw.customer_orders)


def country_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a country per source, with their country hints."""
    return quality.country_recovery(_model(spark, root).orders_full)


def reconcile_order_costs(spark: SparkSession, root: str) -> DataFrame:
    """Order-level cost copies against the sums of their child lines (exact medians)."""
    raw = _model(spark, root).raw
    return quality.reconcile(quality.reconcile_pairs(raw.customer_orders, raw.order_items,
                                                     raw.parcels))


def formula_variants(spark: SparkSession, root: str) -> DataFrame:
    """P&L formula variants scored against the backend's profits."""
    m = _model(spark, root)
    return quality.formula_variants(m.orders_full, m.pnl)


def backend_profit_residuals(spark: SparkSession, root: str) -> DataFrame:
    """P&L formulas on sales derived from the backend's margin, scored against the backend's profits."""
    return quality.backend_profit_residuals(_model(spark, root).raw.customer_orders)


def cost_source_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier where parcel costs come from when invoice lines always take the nearest parcel."""
    m = _model(spark, root)
    return quality.cost_source_by_carrier(m.parcels, m.invoices, m.dated_parcels)


def key_profile_null_text(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated pair of invoice number and tracking key, a missing number told from an empty one."""
    return quality.repeated_invoice_keys(_model(spark, root).invoices)


def implied_sales(spark: SparkSession, root: str) -> DataFrame:
    """Four estimates of order sales and their agreement."""
    raw = _model(spark, root).raw
    return quality.implied_sales(raw.customer_orders, raw.order_item_groups)


def implied_sales_by_group_type(spark: SparkSession, root: str) -> DataFrame:
    """Price × quantity and list price × quantity totalled per item group type."""
    return quality.implied_sales_by_group_type(_model(spark, root).raw.order_item_groups)


def cancellation_transport_impact(spark: SparkSession, root: str) -> DataFrame:
    """Parcels and cost of cancelled orders and match rates with and without them."""
    m = _model(spark, root)
    return quality.cancellation_transport_impact(m.retained, m.orders)


def cost_basis_impact(spark: SparkSession, root: str) -> DataFrame:
    """Profit and losses under retained against estimated outbound cost."""
    return quality.cost_basis_impact(_model(spark, root).pnl)


def loss_tie_out(spark: SparkSession, root: str) -> DataFrame:
    """Tie-out of order margins, losses by cause and losing-order counts."""
    pnl = _model(spark, root).pnl_checkpointed
    tip = losses.tipping_cost(pnl, losses.peer_cost_medians(pnl))
    return quality.loss_tie_out(pnl, tip, losses.loss_summary(pnl))


def cancellation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Mixed parcels and cancelled orders charged both goods and refunds."""
    m = _model(spark, root)
    return quality.cancellation_audit(m.items, m.orders_full)


# ---------------------------------------------------------------- report pages


def channel_overview_report(spark: SparkSession, root: str) -> DataFrame:
    """General page: writes the channel table, KPI cards and monthly trend, and returns the first."""
    page = reports.channel_overview(_model(spark, root), AS_OF)
    return _published(spark, root, "channel_overview", page)["channels"]


def segment_pnl_report(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace page: P&L per marketplace source with a total row."""
    return reports.segment_pnl(_model(spark, root), AS_OF, "Marketplaces", "source")


def b2b_country_pnl(spark: SparkSession, root: str) -> DataFrame:
    """B2B page: P&L per destination country with a total row."""
    return reports.segment_pnl(_model(spark, root), AS_OF, "B2B", "country")


def leaderboards_report(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard pages: top orders, ISBNs and losing orders for three channels."""
    return reports.leaderboards(_model(spark, root), AS_OF)["board"]


def bridge_report(spark: SparkSession, root: str) -> DataFrame:
    """Bridge pages: B2C country bridges and the P&L bridge."""
    return reports.bridge_pages(_model(spark, root), AS_OF)["bridges"]


def transport_report(spark: SparkSession, root: str) -> DataFrame:
    """Transport page: parcels and costs per carrier and in total with prior year."""
    return reports.transport_page(_model(spark, root), AS_OF)["carriers"]


def loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Loss page: writes losses by tipping cost and channel, loss totals and margin by basket band over the
    trailing year, and returns the first."""
    return _published(spark, root, "losses", reports.loss_page(_model(spark, root), AS_OF))["causes"]


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages of the dashboard from one state of the inputs, and return the KPI cards."""
    return _published(spark, root, "dashboard", reports.dashboard(_model(spark, root), AS_OF))["kpi_cards"]


def filtered_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The trailing year per month for one channel, country, carrier and book language."""
    return reports.filtered_months(_model(spark, root), AS_OF, "B2C", "FR", FILTER_CARRIER, "FR")


# ---------------------------------------------------------------- runs with side outputs


def _work_root(spark: SparkSession, name: str, root: str) -> str:
    """A stable folder for this job and input under the shared checkpoint folder."""
    import hashlib
    from profitlens.session import checkpoint_root
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{name}/{digest}"


def _published(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables written and published together under the job's folder in the shared checkpoint folder."""
    from profitlens.plans.refresh import publish_tables
    return publish_tables(spark, tables, _work_root(spark, name, root))


def refresh_profit_model(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole model into versioned tables; returns the refreshed order P&L."""
    from profitlens.plans import refresh
    out = _work_root(spark, "profit_model", root)
    refresh.refresh_model(spark, _model(spark, root).raw, out, calendar=(CALENDAR_START, CALENDAR_END))
    return refresh.refreshed_orders(spark, out)


def invoice_cost_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the invoice lines into the parcel cost table; returns it once caught up.

    A run that was stopped goes on where it was.  When an input file is new or was replaced, the table
    is built anew; to add files as they arrive, start
    :func:`profitlens.streaming.invoice_stream.start_invoice_cost_stream` on their folder.
    """
    from profitlens.streaming import invoice_stream as st
    m = _model(spark, root)
    state = sum(_files_digest(t) for t in (m.raw.carrier_invoices, m.raw.parcels, m.raw.customer_orders))
    work = f"{_work_root(spark, 'invoice_cost_stream', root)}/{state:x}"
    source = st.read_invoice_lines_stream(spark, f"{root.rstrip('/')}/carrier_invoices*.parquet")
    q = st.start_invoice_cost_stream(source, m.dated_parcels, f"{work}/costs", f"{work}/checkpoint")
    q.awaitTermination()
    return st.current_parcel_costs(spark, f"{work}/costs")


def _files_digest(table: DataFrame) -> int:
    """A number that changes when a file of the table is added, removed or replaced."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    digest = files.distinct().agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    return (digest or 0) % (1 << 64)


def loss_analysis_replay(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end loss replay summarised by tipping cost.

    The result is written as JSON under the job's folder in the shared checkpoint
    folder and compared with the first saved result of the same input; the
    comparison is written beside it (see :func:`profitlens.plans.replay.run_and_compare`).
    """
    return run_loss_replay(spark, root)[0]


def run_loss_replay(spark: SparkSession, root: str) -> tuple[DataFrame, bool]:
    """The loss replay's result and whether every check against the saved result passed."""
    from profitlens.plans.refresh import new_run_id
    from profitlens.plans.replay import loss_replay, run_and_compare
    from profitlens.session import cut_lineage
    result = cut_lineage(loss_replay(_model(spark, root)))
    ok = run_and_compare(result, _work_root(spark, "loss_replay", root), new_run_id())
    return result, ok


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit record over all raw inputs, also written as JSON under the job's folder
    in the shared checkpoint folder (one new run folder per call)."""
    from profitlens.plans.audits import warehouse_audit as audit
    from profitlens.plans.audits import write_audit
    from profitlens.plans.refresh import new_run_id
    from profitlens.session import cut_lineage
    record = cut_lineage(audit(_model(spark, root)))
    write_audit(record, f"{_work_root(spark, 'warehouse_audit', root)}/{new_run_id()}")
    return record


def transport_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cost provenance under the model's matching against an unlimited-distance replay."""
    from profitlens.plans.audits import transport_source_audit as audit
    return audit(_model(spark, root))


def pre_dashboard_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checklist before publishing dashboards."""
    from profitlens.plans.audits import pre_dashboard_checks as checks
    return checks(_model(spark, root))
