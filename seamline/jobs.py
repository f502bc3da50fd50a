"""Published jobs: one function per output relation, taking (spark, source_dir).

``source_dir`` is the folder of landed raw tables (one Parquet table per raw
export, plus the four lookups). Each job returns its relation with exactly the
published columns and types; the shared intermediate relations are built once
per Spark application and source folder by :mod:`seamline.plans.workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.operators.shape import shape
from seamline.plans import staging
from seamline.plans.workspace import workspace
from seamline.sources.workbooks import tidy_settlement


def _ws(spark: SparkSession, source_dir: str):
    return workspace(spark, source_dir)


# ---------------------------------------------------------------- staging

def orders_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order headers: the newest landed version of each order."""
    return shape(_ws(spark, source_dir).orders_latest(),
                 "order_id string, partner_order_id string, ordered_date date, status_updated_at timestamp, "
                 "order_status string, payment_type string, buyer_type string, currency string, "
                 "is_test_order boolean, delivery_region_id int, delivery_region_name string, "
                 "loaded_at timestamp, source_file string")


def order_lines_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of the newest order version with the price list pivoted into columns."""
    return shape(_ws(spark, source_dir).order_lines_staged(),
                 "order_id string, line_index int, sku string, market_sku string, product_name string, "
                 "units_ordered int, warehouse_id int, warehouse_name string, bid_fee decimal(18,2), "
                 "price_buyer_per_item decimal(18,2), price_buyer_total decimal(18,2), "
                 "price_marketplace_total decimal(18,2), cashback_total decimal(18,2)")


def order_line_events_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refusal and return events, unnested two levels deep."""
    return shape(_ws(spark, source_dir).order_line_events_staged(),
                 "order_id string, line_index int, event_index int, event_type string, units int, "
                 "event_date date, stock_type string")


def order_fees_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketplace fees, one row per commission entry with its signed amount."""
    return shape(_ws(spark, source_dir).order_fees_staged(),
                 "order_id string, fee_index int, fee_type string, amount decimal(18,2)")


def order_payments_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer payments and refunds keyed by payment id, with the payout reference."""
    return shape(_ws(spark, source_dir).order_payments_staged(),
                 "order_id string, payment_id string, payment_type string, payment_source string, "
                 "amount decimal(18,2), payment_date date, payout_id string, payout_date date")


def business_orders_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second order feed, typed and deduplicated; buyer notes never leave staging."""
    return shape(_ws(spark, source_dir).business_orders_staged(),
                 "order_id string, program_type string, order_status_coarse string, order_substatus string, "
                 "is_cancel_requested boolean, ordered_at timestamp, order_updated_at timestamp, "
                 "payment_type string, payment_method string, is_test_order boolean, delivery_type string, "
                 "delivery_from_date date, delivery_to_date date, real_delivery_date date")


def offers_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue snapshots, one row per SKU per snapshot date."""
    return shape(_ws(spark, source_dir).offers_staged(),
                 "snapshot_date date, sku string, offer_name string, vendor_code string, category string, "
                 "group_id string, card_status string, is_archived boolean, barcode string, price decimal(18,2), "
                 "length_cm decimal(10,2), width_cm decimal(10,2), height_cm decimal(10,2), "
                 "weight_kg decimal(10,3), market_sku string, market_category_name string")


def settlement_lines_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five settlement appendices as one relation."""
    return shape(_ws(spark, source_dir).settlement_lines_staged(),
                 "report_month date, event_type string, order_id string, sku string, warehouse_sku string, "
                 "order_date date, event_units int, event_date date, price_after_discount decimal(18,2), "
                 "total_after_discount decimal(18,2), total_discount decimal(18,2), redeemed_amount decimal(18,2)")


def stock_levels_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily stock report as one row per positive bucket."""
    return shape(_ws(spark, source_dir).stock_levels_staged(),
                 "snapshot_date date, sku string, reported_sku string, warehouse_name string, stock_type string, "
                 "units int")


def turnover_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover report typed, with the no-sales and not-billed markers as NULLs."""
    return shape(_ws(spark, source_dir).turnover_staged(),
                 "report_date date, sku string, cluster_name string, turnover_days decimal(12,6), "
                 "has_sales boolean, storage_amount decimal(18,2), avg_daily_units_sold decimal(12,6), "
                 "units_on_stock int, volume_l decimal(10,3)")


def report_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat order report typed, one row per order, SKU and offer status."""
    return staging.report_order_items(spark.read.parquet(f"{source_dir}/united_orders_orders.parquet"))


def settlement_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement rows from the cells of the monthly workbooks, every titled column kept."""
    cells = spark.read.parquet(f"{source_dir}/settlement_sheets.parquet").withColumnRenamed("file_path", "source_file")
    return tidy_settlement(cells, "2025-10-01T06:00:00.000000Z")


def warehouses_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketplace warehouses, last-seen row per id."""
    return shape(_ws(spark, source_dir).warehouses_staged(),
                 "warehouse_id int, warehouse_name string, city string, street string, latitude double, "
                 "longitude double, last_seen_date date, is_current boolean")


def unit_costs_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-cost versions of the newest cost file, strictly typed."""
    return shape(_ws(spark, source_dir).unit_costs_staged(),
                 "sku string, valid_from date, valid_to date, unit_cost decimal(18,4), "
                 "cost_materials decimal(18,4), cost_manufacturing decimal(18,4), cost_print decimal(18,4), "
                 "cost_label decimal(18,4), cost_packaging decimal(18,4), cost_shipping decimal(18,4), "
                 "cost_other decimal(18,4), cost_basis string, is_estimate boolean, has_cost_breakdown boolean")


# ---------------------------------------------------------------- order economics

def cancellation_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each cancelled order failed, by nine ordered rules."""
    return shape(_ws(spark, source_dir).cancellation_reasons(),
                 "order_id string, order_substatus string, days_at_pickup int, reason_rule string, "
                 "cancellation_reason string, is_reason_inferred boolean")


def line_event_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected and returned units per line with their defect parts and dates."""
    return shape(_ws(spark, source_dir).line_event_rollup(),
                 "order_id string, line_index int, units_rejected bigint, units_returned bigint, "
                 "units_rejected_defect bigint, units_returned_defect bigint, rejected_date date, "
                 "returned_date date, returned_stock_type string")


FEE_SPEC = ("fee_commission decimal(18,2), fee_delivery decimal(18,2), fee_boost decimal(18,2), "
            "fee_payment_transfer decimal(18,2), fee_agency decimal(18,2), fee_crossregional decimal(18,2), "
            "fee_return_processing decimal(18,2), fee_loyalty decimal(18,2), fee_total decimal(18,2)")


def order_fee_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the eight named fee types plus a total over all types."""
    return shape(_ws(spark, source_dir).order_fee_pivot(), "order_id string, " + FEE_SPEC)


def fee_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fees split over lines pro rata, conserving every cent."""
    return shape(_ws(spark, source_dir).fee_allocation(), "order_id string, line_index int, " + FEE_SPEC)


def line_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line: order context, finality, delivered units and the line status."""
    return shape(_ws(spark, source_dir).line_outcomes(),
                 "order_id string, line_index int, sku string, order_status string, is_test_order boolean, "
                 "is_final boolean, units_ordered int, units_rejected bigint, units_returned bigint, "
                 "units_delivered bigint, line_status string")


def loss_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each line's order was partly kept, and the loss reason of refused units."""
    return shape(_ws(spark, source_dir).loss_attribution(),
                 "order_id string, line_index int, units_rejected bigint, is_order_partly_kept boolean, "
                 "loss_reason string, loss_reason_is_inferred boolean")


def line_cost_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line dated by its Moscow delivery date with the cost version valid then."""
    return shape(_ws(spark, source_dir).line_cost_as_of(),
                 "order_id string, line_index int, sku string, delivered_date date, cost_valid_from date, "
                 "unit_cost decimal(18,4), cost_basis string, is_cost_estimate boolean")


def line_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line: price, revenue on receipt, cost of goods and contribution margin."""
    return shape(_ws(spark, source_dir).line_margin(),
                 "order_id string, line_index int, price_total decimal(18,2), revenue decimal(18,2), "
                 "fee_total decimal(18,2), cogs decimal(18,2), cogs_estimated decimal(18,2), "
                 "contribution_margin decimal(18,2)")


def order_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the order-line fact, stored as a table."""
    from seamline.plans.economics import ORDER_LINE_FACT_COLUMNS
    return shape(_ws(spark, source_dir).order_line_fact(), ORDER_LINE_FACT_COLUMNS)


SUM_SPEC = "revenue decimal(28,2), fee_total decimal(28,2), fee_boost decimal(28,2), cogs decimal(28,2), " \
           "contribution_margin decimal(28,2)"


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales fact by delivered date and SKU."""
    return shape(_ws(spark, source_dir).daily_sales(),
                 "delivered_date date, sku string, orders bigint, lines bigint, units_ordered bigint, "
                 "units_delivered bigint, units_returned bigint, " + SUM_SPEC)


def demand_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered units per order date and SKU split by where they ended up."""
    return shape(_ws(spark, source_dir).demand_buckets(),
                 "ordered_date date, sku string, units_ordered bigint, units_kept bigint, "
                 "units_unredeemed bigint, units_returned bigint, units_in_flight bigint, "
                 "units_cancelled bigint, orders bigint")


def kept_instead_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """What buyers kept from the same order instead of the refused line."""
    return shape(_ws(spark, source_dir).kept_instead_labels(),
                 "order_id string, line_index int, sku string, kept_instead string")


def loss_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refused and returned units as loss rows dated by their own events."""
    return shape(_ws(spark, source_dir).loss_rows(),
                 "event_date date, sku string, outcome string, loss_reason string, kept_instead string, "
                 "orders bigint, units_lost bigint, units_lost_defect bigint, fee_total decimal(28,2), "
                 "fee_boost decimal(28,2), contribution_margin decimal(28,2)")


def sales_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and losses in one table whose summed margin is the margin after failed sales."""
    return shape(_ws(spark, source_dir).sales_ledger(),
                 "event_date date, sku string, outcome string, loss_reason string, kept_instead string, "
                 "units_delivered bigint, units_lost bigint, units_lost_defect bigint, orders bigint, "
                 + SUM_SPEC + ", product_type_code string, model_code string, size string, colour_code string, "
                 "days_since_launch int")


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales page ratios per product type and month."""
    return shape(_ws(spark, source_dir).sales_kpis(),
                 "product_type_code string, month date, margin_pct double, fee_share double, avg_price double, "
                 "unredeemed_rate double, inferred_share double, promotion_share double, "
                 "estimated_cost_share double")


def sku_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products make money after fees and failed sales, best first."""
    return shape(_ws(spark, source_dir).sku_margin_ranking(),
                 "sku string, lines bigint, units_delivered bigint, revenue decimal(28,2), fee_total decimal(28,2), "
                 "cogs decimal(28,2), contribution_margin decimal(28,2), margin_rank int")


def order_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    """What failed deliveries cost in marketplace fees, by payment type, region, warehouse, loss reason and fee type."""
    return shape(_ws(spark, source_dir).order_economics(),
                 "payment_type string, delivery_region_name string, warehouse_name string, loss_reason string, "
                 "fee_type string, orders bigint, fee_amount decimal(28,2)")


def margin_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's sales, fees and margin after failed sales changed from load to load."""
    return shape(_ws(spark, source_dir).margin_restatement(),
                 "known_on date, month date, units_delivered bigint, units_lost bigint, revenue decimal(28,2), "
                 "fee_total decimal(28,2), cogs decimal(28,2), contribution_margin decimal(28,2), "
                 "margin_change decimal(28,2)")


def missing_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims list: refused or returned goods that neither came back nor were compensated."""
    return shape(_ws(spark, source_dir).missing_returns(),
                 "order_id string, sku string, units_failed bigint, units_back bigint, units_lost bigint, "
                 "units_missing bigint, last_event_date date, days_waiting int")


def payouts_due(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer money per order that no payout has settled yet."""
    return shape(_ws(spark, source_dir).payouts_due(),
                 "order_id string, order_status string, payment_type string, net_paid decimal(28,2), "
                 "amount_settled decimal(28,2), amount_due decimal(28,2), waiting_since date")


def signed_subsidies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, coupon, cashback and delivery subsidies with deductions negative."""
    return shape(_ws(spark, source_dir).signed_subsidies(),
                 "order_id string, subsidy_coupons decimal(28,2), subsidy_cashback decimal(28,2), "
                 "subsidy_delivery decimal(28,2)")


# ---------------------------------------------------------------- dimensions

def catalogue_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's row from the last catalogue snapshot that contained it."""
    return shape(_ws(spark, source_dir).catalogue_last_seen(),
                 "sku string, last_snapshot_date date, is_in_catalogue boolean, offer_name string, "
                 "category string, is_archived boolean, price decimal(18,2)")


def catalogue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each SKU's name, category, card status, archive flag or price changed, and when it left or came back."""
    return shape(_ws(spark, source_dir).catalogue_history(),
                 "sku string, valid_from date, valid_to date, is_deleted boolean, offer_name string, category string, "
                 "card_status string, is_archived boolean, price decimal(18,2)")


def sku_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU codes parsed into type, size, colour, model and colourway."""
    return shape(_ws(spark, source_dir).sku_parse(),
                 "sku string, product_type_code string, product_type string, size string, size_order int, "
                 "colour_code string, model_code string, model_colour_code string")


def product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with a fixed schema."""
    from seamline.plans.dimensions import PRODUCT_DIM_COLUMNS
    return shape(_ws(spark, source_dir).product_dim(), PRODUCT_DIM_COLUMNS)


def warehouse_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse dimension with cluster, role and stock-report span."""
    return shape(_ws(spark, source_dir).warehouse_dim(),
                 "warehouse_id int, warehouse_name string, cluster_name string, warehouse_role string, "
                 "is_returns_warehouse boolean, is_current boolean, first_stock_date date, last_stock_date date")


# ---------------------------------------------------------------- inventory

UNITS_SPEC = ("units_fit bigint, units_available bigint, units_freeze bigint, units_quarantine bigint, "
              "units_defect bigint, units_expired bigint, units_utilization bigint")


def stock_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day stock per date, SKU and warehouse name with seven bucket columns."""
    return shape(_ws(spark, source_dir).stock_pivot(),
                 "snapshot_date date, sku string, warehouse_name string, warehouse_id int, reported_sku string, "
                 + UNITS_SPEC + ", is_out_of_stock boolean")


def inventory_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense daily inventory fact over report days."""
    return shape(_ws(spark, source_dir).inventory_daily(),
                 "snapshot_date date, sku string, warehouse_id int, is_reported boolean, " + UNITS_SPEC +
                 ", last_stocked_date date, next_stocked_date date")


def stock_life_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last and next stocked dates over each pair's reported days."""
    return shape(_ws(spark, source_dir).stock_life_marks(),
                 "snapshot_date date, sku string, warehouse_id int, units_fit bigint, last_stocked_date date, "
                 "next_stocked_date date")


def network_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellable and unsellable network stock per report day and SKU."""
    return shape(_ws(spark, source_dir).network_stock(),
                 "snapshot_date date, sku string, units_available bigint, units_fit bigint, units_freeze bigint, "
                 "units_unsellable bigint, units_fit_at_returns bigint")


def sku_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense calendar of SKU days: morning stock beside the day's demand."""
    return shape(_ws(spark, source_dir).sku_days(),
                 "date_day date, sku string, is_report_missing boolean, units_available_sod bigint, "
                 "units_fit_sod bigint, units_freeze_sod bigint, units_unsellable_sod bigint, is_in_stock boolean, "
                 "is_demand_known boolean, units_ordered bigint, units_kept bigint, units_unredeemed bigint, "
                 "units_returned bigint, units_in_flight bigint, units_cancelled bigint, orders bigint, "
                 "first_stocked_date date, is_stockout_day boolean, is_latest_day boolean")


def monthly_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover fact per month, SKU and cluster."""
    return shape(_ws(spark, source_dir).monthly_turnover(),
                 "month date, report_date date, sku string, cluster_name string, turnover_days decimal(12,6), "
                 "has_sales boolean, units_on_stock int, avg_daily_units_sold decimal(12,6), "
                 "storage_amount decimal(18,2), is_storage_billed boolean")


def turnover_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketplace's stock, sales and storage cost per cluster and SKU, beside the seller's own stock."""
    return shape(_ws(spark, source_dir).turnover_by_cluster(),
                 "report_date date, cluster_name string, sku string, product_type_code string, model_code string, "
                 "size string, units_on_stock bigint, avg_daily_units_sold decimal(28,6), storage_amount decimal(28,2), "
                 "own_units bigint")


def size_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and colourway: sizes listed, in stock and in the catalogue today."""
    return shape(_ws(spark, source_dir).size_runs(),
                 "date_day date, model_colour_code string, sizes_listed bigint, sizes_in_stock bigint, "
                 "sizes_today bigint, is_full_run boolean, is_sized boolean")


def availability_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and SKU: stock state, additive counters and expected lost units."""
    return shape(_ws(spark, source_dir).availability_history(),
                 "date_day date, sku string, stock_state string, is_demand_known boolean, units_ordered bigint, "
                 "report_day_n int, in_stock_day_n int, stockout_day_n int, evidence_day_n int, "
                 "evidence_units_ordered bigint, full_run_evidence_day_n int, full_run_units_ordered bigint, "
                 "mcc_full_run_units_ordered bigint, velocity_recent double, expected_lost_units double")


# ---------------------------------------------------------------- demand estimation

def evidence_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-stock SKU days with known demand and their age weights."""
    return shape(_ws(spark, source_dir).evidence_days(),
                 "sku string, date_day date, product_type_code string, month_start date, units_ordered bigint, "
                 "units_kept bigint, units_resolved bigint, w_now double, w_ly double, is_r180 boolean, "
                 "is_season boolean")


def type_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shrunk monthly demand rate per type and its decayed value now."""
    return shape(_ws(spark, source_dir).type_curve(),
                 "product_type_code string, month_start date, curve_rate double, type_curve_now double, "
                 "type_curve_now_coverage double")


def sku_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and weighted evidence sums per SKU."""
    return shape(_ws(spark, source_dir).sku_evidence(),
                 "sku string, first_stocked_date date, last_in_stock_date date, stockout_days_90 bigint, "
                 "life_in_stock_days bigint, life_units_ordered bigint, life_units_kept bigint, "
                 "r180_in_stock_days bigint, r180_units_ordered bigint, season_in_stock_days bigint, "
                 "season_units_ordered bigint, t_eff double, n_eff double, kept_eff double, resolved_eff double, "
                 "t_eff_ly double, n_eff_ly double, e_eff double, velocity_lifetime double, "
                 "velocity_recent_180 double, velocity_season_ly double")


def pooled_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand rates and each type's rates shrunk to the brand."""
    return shape(_ws(spark, source_dir).pooled_rates(),
                 "product_type_code string, brand_velocity double, brand_velocity_ly double, "
                 "brand_kept_share double, type_velocity double, type_kept_share double")


def size_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size demand index against size M within colourways."""
    return shape(_ws(spark, source_dir).size_index(),
                 "sku string, product_type_code string, size string, size_ratio_to_m double, size_index double")


def shrunk_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gamma-Poisson posterior of each SKU's recent daily demand."""
    return shape(_ws(spark, source_dir).shrunk_velocity(),
                 "sku string, type_velocity double, size_index double, velocity_prior double, "
                 "velocity_recent double, post_shape double, post_rate double, velocity_recent_own_share double, "
                 "velocity_recent_basis string")


def velocity_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """95 % posterior interval of each SKU's recent velocity."""
    return shape(_ws(spark, source_dir).velocity_interval(),
                 "sku string, velocity_recent double, velocity_recent_lo double, velocity_recent_hi double")


def season_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type, last year's arrival-window demand against expectation."""
    return shape(_ws(spark, source_dir).season_index(),
                 "product_type_code string, type_season_index_raw double, type_season_index double, "
                 "season_index_basis string")


def arrival_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Velocity brought to now, seasoned for the arrival window."""
    return shape(_ws(spark, source_dir).arrival_velocity(),
                 "sku string, velocity_strength double, type_curve_now double, velocity_now double, "
                 "type_season_index double, velocity_restock double, velocity_restock_own_share double, "
                 "velocity_restock_basis string")


def kept_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of resolved units that buyers keep, shrunk to type and brand."""
    return shape(_ws(spark, source_dir).kept_share(), "sku string, kept_prior double, kept_share double")


def restock_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restock page: today's stock, cover, lost units, batch size and candidate flag per SKU."""
    return shape(_ws(spark, source_dir).restock_plan(),
                 "sku string, lifecycle_status string, units_available_sod bigint, is_in_stock boolean, "
                 "is_stockout_now boolean, stockout_run_days int, velocity_recent double, "
                 "velocity_recent_lo double, velocity_restock double, kept_share double, cover_days double, "
                 "lost_units_90 double, units_ordered_horizon double, units_kept_horizon double, "
                 "is_restock_candidate boolean")


def production_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to put back into production, in which sizes and at what cost."""
    return shape(_ws(spark, source_dir).production_order(),
                 "sku string, model_colour_code string, size string, units_on_hand bigint, units_coming_back bigint, "
                 "batch_units bigint, unit_cost decimal(18,4), batch_cost decimal(28,2), size_share double")


def stock_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock page ratios per product type and month."""
    return shape(_ws(spark, source_dir).stock_kpis(),
                 "product_type_code string, month date, velocity_per_evidence_day double, "
                 "full_run_size_share double, lost_units double")


# ---------------------------------------------------------------- data-quality checks

def _check(name: str, spec: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        from seamline.plans import checks
        return shape(getattr(checks, name)(_ws(spark, source_dir)), spec)
    job.__name__ = name
    job.__doc__ = f"Data-quality check: rows that violate '{name}'."
    return job


null_check = _check("null_check", "relation string, column_name string, null_rows bigint")
unique_check = _check("unique_check", "relation string, column_name string, value string, rows bigint")
grain_check = _check("grain_check", "relation string, key_text string, rows bigint")
vocabulary_check = _check("vocabulary_check", "relation string, column_name string, value string, rows bigint")
range_check = _check("range_check", "relation string, column_name string, violating_rows bigint, min_value double, "
                                    "max_value double")
reference_check = _check("reference_check", "child string, column_name string, value string, rows bigint")
row_rule_check = _check("row_rule_check", "rule string, row_key string")
rowcount_match_check = _check("rowcount_match_check", "left_relation string, right_relation string, "
                                                      "left_rows bigint, right_rows bigint")
fill_rate_check = _check("fill_rate_check", "relation string, column_name string, fill_rate double, at_least double")
recency_check = _check("recency_check", "relation string, newest_date date, as_of date, days_old int")
order_feeds_agree = _check("order_feeds_agree", "order_id string, issue string")
substatuses_known = _check("substatuses_known", "order_substatus string, orders bigint, reason_rules string")
recent_catalogue_deletions = _check("recent_catalogue_deletions", "sku string, last_snapshot_date date")
catalogue_not_shrunk = _check("catalogue_not_shrunk", "snapshot_date date, skus bigint, prior_max bigint")
one_cost_per_line = _check("one_cost_per_line", "order_id string, line_index int, sku string, delivered_date date, "
                                                "versions bigint")
allocation_conserved = _check("allocation_conserved", "order_id string, fee_column string, "
                                                      "allocated decimal(28,2), expected decimal(28,2)")
loss_reason_coverage = _check("loss_reason_coverage", "order_id string, line_index int, loss_reason string, "
                                                      "status_updated_date date")
no_shipments_from_returns = _check("no_shipments_from_returns", "warehouse_id int, warehouse_name string, "
                                                                "lines bigint, orders bigint")
type_matches_category = _check("type_matches_category", "product_type_code string, category string, skus bigint")
revenue_matches_settlement = _check("revenue_matches_settlement", "month date, settled_total decimal(28,2), "
                                    "fact_total decimal(28,2), missing_orders bigint, gap_pct double")
no_units_excluded = _check("no_units_excluded", "snapshot_date date, sku string, warehouse_name string, "
                                                "units_fit bigint, units_available bigint")
inventory_is_dense = _check("inventory_is_dense", "snapshot_date date, fact_rows bigint, alive_pairs bigint")
inventory_conserved = _check("inventory_conserved", "snapshot_date date, bucket string, source_units bigint, "
                                                    "fact_units bigint")
fees_counted_once = _check("fees_counted_once", "sku string, ledger_fee_total decimal(28,2), "
                           "fact_fee_total decimal(28,2), ledger_fee_boost decimal(28,2), fact_fee_boost decimal(28,2)")
kept_instead_covered = _check("kept_instead_covered", "event_date date, sku string, ledger_units bigint, "
                                                      "fact_units bigint")
losses_match_lines = _check("losses_match_lines", "event_date date, sku string, ledger_lost bigint, fact_lost bigint, "
                                                  "ledger_defect bigint, fact_defect bigint")
ledger_matches_sales = _check("ledger_matches_sales", "delivered_date date, sku string, issue string")
daily_sums_to_lines = _check("daily_sums_to_lines", "delivered_date date, sku string, issue string")
sku_codes_parse = _check("sku_codes_parse", "sku string, product_type_code string")
warehouses_resolve = _check("warehouses_resolve", "warehouse_name string, first_date date, last_date date, "
                                                  "rows bigint")
cost_versions_continuous = _check("cost_versions_continuous", "sku string, valid_from date, valid_to date, "
                                                              "next_valid_from date, issue string")
warehouse_labels_resolve = _check("warehouse_labels_resolve", "sku string, warehouse_sku string")


# ---------------------------------------------------------------- analyses

def _sides(ws):
    from seamline.plans import analyses
    settled = analyses.settlement_side(ws.settlement_lines_staged())
    ordered = analyses.order_side(ws.line_outcomes(), ws.order_lines_staged(), ws.signed_subsidies())
    return settled, ordered, ws.orders_latest()


def status_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and orders per combination of order status and line outcome."""
    from seamline.plans import analyses
    return shape(analyses.status_combinations(_ws(spark, source_dir).line_outcomes()),
                 "order_status string, is_final boolean, has_rejected boolean, has_returned boolean, "
                 "all_back boolean, line_status string, lines bigint, orders bigint")


def revenue_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four order-feed revenue formulas against the settlement report, per month."""
    from seamline.plans import analyses
    cands = ", ".join(f"c{i}_total decimal(28,2)" for i in range(1, 5))
    gaps = ", ".join(f"gap_pct_c{i} decimal(10,2)" for i in range(1, 5))
    return shape(analyses.revenue_candidates(*_sides(_ws(spark, source_dir))),
                 "month string, orders bigint, missing_in_settlement bigint, missing_in_orders bigint, "
                 f"settlement_total decimal(28,2), {cands}, {gaps}")


def worst_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty orders with the largest revenue gap against the settlement."""
    from seamline.plans import analyses
    return shape(analyses.worst_order_gaps(*_sides(_ws(spark, source_dir))),
                 "order_id string, report_month string, order_status string, "
                 "settlement_before_discount decimal(28,2), c4 decimal(28,2), gap decimal(28,2), gap_rank int")


def receipt_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of status-update lag after the settlement delivery date."""
    from seamline.plans import analyses
    return shape(analyses.receipt_lag(*_sides(_ws(spark, source_dir))),
                 "order_status string, lag_days int, orders bigint")


def report_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing stock report dates with rows-per-day statistics."""
    from seamline.plans import analyses
    return shape(analyses.report_gaps(_ws(spark, source_dir).stock_levels_staged()),
                 "gap_start date, gap_end date, gap_days int, min_rows_per_day bigint, "
                 "median_rows_per_day double, max_rows_per_day bigint, zero_row_share double")


def snapshot_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which report date shows an order's reservation, by day offset around the order."""
    from seamline.plans import analyses
    ws = _ws(spark, source_dir)
    return analyses.snapshot_offset(ws.stock_pivot(), ws.line_outcomes())


def stock_covers_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of order lines ordered beyond the same or previous day's available stock."""
    from seamline.plans import analyses
    ws = _ws(spark, source_dir)
    return shape(analyses.stock_covers_orders(ws.stock_pivot(), ws.line_outcomes()),
                 "lag int, lines bigint, lines_unknown bigint, lines_beyond bigint, share_beyond double, "
                 "lines_beyond_inflow bigint, lines_beyond_launch bigint")


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of the newest load per raw table with warn and error thresholds."""
    from seamline.plans import analyses
    from seamline.plans.workspace import RAW_TABLES
    ws = _ws(spark, source_dir)
    tables = {t: ws.raw(t) for t in RAW_TABLES}
    return shape(analyses.source_freshness(tables, ws.params.as_of_time,
                                           {t: ws.params.freshness(t) for t in RAW_TABLES}),
                 "table_name string, last_loaded_at timestamp, age_hours bigint, status string")


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the landed raw tables against the declared raw column lists."""
    from seamline.plans import analyses
    from seamline.sources.declared import DECLARED_RAW_COLUMNS, landed_columns
    return shape(analyses.schema_drift(spark, landed_columns(spark, source_dir), DECLARED_RAW_COLUMNS),
                 "table_name string, column_name string, finding string")


# ---------------------------------------------------------------- build

def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data-quality check: violations, severity, and whether publishing may go ahead."""
    from seamline.plans.build import quality_gate as gate
    return shape(gate(_ws(spark, source_dir)),
                 "check_name string, severity string, violations bigint, passed boolean, gate_open boolean")


def nightly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table in dependency order, run the checks and gate the reports."""
    from seamline.plans.build import nightly_build as build
    return build(_ws(spark, source_dir))


def velocity_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimator scored at five past cut-offs against the next 28 days of in-stock demand."""
    from seamline.plans.backtest import default_cutoffs, velocity_backtest as backtest
    ws = _ws(spark, source_dir)
    days = ws.sku_days()
    # The newest snapshot date: one value that fixes the cut-off dates.
    latest = days.agg(F.max("latest_snapshot_date")).first()[0]
    return shape(backtest(days, ws.product_dim(), default_cutoffs(latest), 28, ws.params),
                 "cutoff date, method string, skus bigint, in_stock_days bigint, units bigint, "
                 "predicted_units double, poisson_deviance double, mae double")


def velocity_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-lives and prior weights of the estimator scored on the backtest's cut-offs, the best pair marked."""
    from seamline.plans.backtest import default_cutoffs
    from seamline.plans.tuning import velocity_tuning as tuning
    ws = _ws(spark, source_dir)
    days = ws.sku_days()
    latest = days.agg(F.max("latest_snapshot_date")).first()[0]
    return shape(tuning(days, ws.product_dim(), default_cutoffs(latest), params=ws.params),
                 "half_life_days int, prior_units int, scored_rows bigint, deviance double, mae double, is_best boolean")


def calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day dimension from the first order date to two months past the as-of date."""
    return shape(_ws(spark, source_dir).calendar(),
                 "date_day date, iso_day_of_week int, day_name string, iso_week int, iso_year int, "
                 "week_start date, month_start date, month int, month_name string, quarter int, year int, "
                 "is_weekend boolean, is_month_end boolean")


calendar_contiguous = _check("calendar_contiguous", "row_count bigint, distinct_days bigint, span_days int")
