"""Job registry. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from starmart.plans.approximate.samples import sampled_dashboard_extract
from starmart.plans.approximate.scores import approx_rfm_scores
from starmart.plans.approximate.sketches import (
    approx_best_sellers,
    approx_distinct_customers,
    approx_order_value_quantiles,
)
from starmart.plans.customers.identity import (
    customer_identity_clusters,
    person_personas,
)
from starmart.plans.customers.personas import (
    backfill_persona_snapshots,
    persona_migration,
    persona_summary,
    persona_tier_mix,
)
from starmart.plans.customers.retention import (
    cohort_retention,
    entry_category_value,
    repurchase_intervals,
    rolling_active_customers,
)
from starmart.plans.customers.value import (
    country_leaderboard,
    customer_profit_pareto,
    demographic_cube,
    grand_total_share,
)
from starmart.plans.customers.wide_table import (
    country_profit_share,
    customer_360,
    customer_age_band,
    customer_base_metrics,
    customer_persona,
    customer_rfm_scores,
)
from starmart.plans.incremental.history import (
    customer_country_history,
    profit_at_order_time_cost,
)
from starmart.plans.incremental.live import live_wide_tables
from starmart.plans.incremental.merges import (
    upsert_dim_customers,
    upsert_dim_products,
    upsert_fact_sales,
)
from starmart.plans.incremental.refresh import (
    refresh_country_logistics,
    refresh_customer_360,
    refresh_month_trends,
    refresh_product_360,
)
from starmart.plans.ingest.loads import (
    csv_ingest,
    dq_csv_rejects,
    ingest_customers_csv,
    ingest_products_csv,
    ingest_sales_csv,
)
from starmart.plans.logistics.backlog import open_order_backlog
from starmart.plans.logistics.service_level import (
    country_sla_breach,
    late_shipping_customer_health,
    ship_days_percentiles,
    sla_anomalies,
)
from starmart.plans.logistics.wide_table import country_logistics, order_fulfilment
from starmart.plans.models.category_forecast import category_profit_forecast
from starmart.plans.models.customer_outlook import (
    customer_profit_forecast,
    repurchase_propensity,
)
from starmart.plans.models.late_orders import late_order_risk
from starmart.plans.models.recommendations import product_recommendations
from starmart.plans.models.segments import rfm_clusters
from starmart.plans.products.baskets import (
    basket_pairs,
    copurchase_rank,
    frequent_baskets,
)
from starmart.plans.products.economics import (
    category_performance,
    global_ntile,
    margin_roi_correlation,
    price_elasticity,
    profit_bridge,
)
from starmart.plans.products.inventory import (
    sku_rationalization_impact,
    top_tier_safety_stock,
    top_tier_stockouts,
    unsold_products,
)
from starmart.plans.products.marketing import marketing_reallocation
from starmart.plans.products.pricing import discount_leakage, loss_leader_payoff
from starmart.plans.products.tiers import (
    long_tail_candidates,
    pareto_tier_migration,
    pareto_tier_summary,
    rising_stars,
    top_tier_watchlist,
)
from starmart.plans.products.wide_table import (
    product_360,
    product_base_metrics,
    product_efficiency,
    product_pareto_tier,
    product_running_profit,
)
from starmart.plans.products.working_capital import inventory_working_capital
from starmart.plans.publishing.dashboards import dashboard_hub_extracts
from starmart.plans.publishing.wide_tables import (
    csv_to_wide_tables,
    publish_wide_tables,
)
from starmart.plans.quality.profiles import (
    dq_duplicate_keys,
    dq_null_profile,
    dq_order_conflicts,
)
from starmart.plans.quality.reconciliation import reconcile_wide_tables
from starmart.plans.quality.rules import (
    dq_amount_mismatch,
    dq_nonpositive_quantity,
    dq_orphan_sales,
    dq_ship_before_order,
    star_customers,
    star_fact,
    star_products,
    validate_star,
)
from starmart.plans.sales.drilldown import sales_detail, sales_rollup
from starmart.plans.sales.orders import global_running_sum, order_value_quintiles
from starmart.plans.sales.trends import (
    month_trends,
    month_trends_calendar,
    monthly_lag,
    monthly_profit,
    product_month_trends,
)
from starmart.streaming.feeds import stream_hourly_sales, stream_sla_alerts
from starmart.streaming.ingest import stream_csv_ingest
from starmart.streaming.stock import stream_reorder_alerts
from starmart.streaming.wide_tables import (
    stream_country_logistics,
    stream_customer_kpis,
    stream_monthly_profit,
    stream_product_tiers,
)

JOBS_BY_AREA = {
    "Publishing": (
        publish_wide_tables,
        csv_to_wide_tables,
        dashboard_hub_extracts,
    ),
    "Customers": (
        customer_360,
        customer_base_metrics,
        customer_age_band,
        customer_rfm_scores,
        customer_persona,
        country_profit_share,
        customer_identity_clusters,
        person_personas,
        persona_summary,
        persona_migration,
        persona_tier_mix,
        backfill_persona_snapshots,
        cohort_retention,
        repurchase_intervals,
        rolling_active_customers,
        entry_category_value,
        country_leaderboard,
        customer_profit_pareto,
        grand_total_share,
        demographic_cube,
    ),
    "Products": (
        product_360,
        product_base_metrics,
        product_efficiency,
        product_running_profit,
        product_pareto_tier,
        basket_pairs,
        copurchase_rank,
        frequent_baskets,
        category_performance,
        margin_roi_correlation,
        profit_bridge,
        price_elasticity,
        discount_leakage,
        loss_leader_payoff,
        global_ntile,
        unsold_products,
        sku_rationalization_impact,
        top_tier_safety_stock,
        top_tier_stockouts,
        inventory_working_capital,
        marketing_reallocation,
        pareto_tier_summary,
        long_tail_candidates,
        top_tier_watchlist,
        rising_stars,
        pareto_tier_migration,
    ),
    "Sales": (
        month_trends,
        month_trends_calendar,
        monthly_profit,
        monthly_lag,
        product_month_trends,
        sales_detail,
        sales_rollup,
        order_value_quintiles,
        global_running_sum,
    ),
    "Logistics": (
        country_logistics,
        order_fulfilment,
        open_order_backlog,
        country_sla_breach,
        sla_anomalies,
        ship_days_percentiles,
        late_shipping_customer_health,
    ),
    "Data quality": (
        dq_duplicate_keys,
        dq_null_profile,
        dq_order_conflicts,
        reconcile_wide_tables,
        validate_star,
        dq_orphan_sales,
        dq_ship_before_order,
        dq_nonpositive_quantity,
        dq_amount_mismatch,
        star_fact,
        star_customers,
        star_products,
    ),
    "CSV loads": (
        ingest_sales_csv,
        ingest_customers_csv,
        ingest_products_csv,
        dq_csv_rejects,
        csv_ingest,
    ),
    "Change feeds": (
        customer_country_history,
        profit_at_order_time_cost,
        upsert_fact_sales,
        upsert_dim_customers,
        upsert_dim_products,
        refresh_customer_360,
        refresh_product_360,
        refresh_month_trends,
        refresh_country_logistics,
        live_wide_tables,
    ),
    "Streaming": (
        stream_monthly_profit,
        stream_product_tiers,
        stream_country_logistics,
        stream_customer_kpis,
        stream_hourly_sales,
        stream_sla_alerts,
        stream_reorder_alerts,
        stream_csv_ingest,
    ),
    "Approximate": (
        sampled_dashboard_extract,
        approx_rfm_scores,
        approx_distinct_customers,
        approx_order_value_quantiles,
        approx_best_sellers,
    ),
    "Models": (
        category_profit_forecast,
        repurchase_propensity,
        customer_profit_forecast,
        late_order_risk,
        product_recommendations,
        rfm_clusters,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
