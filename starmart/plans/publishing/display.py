"""Human-readable display names for columns. Stored tables keep names that need no quoting."""

from pyspark.sql import DataFrame

# Display names expected by the dashboards that cannot be derived from the column name.
CAPTIONS = {
    "total_items": "Total Items Bought",
    "recency_months": "Recency (Months)",
    "lifespan_months": "Lifespan (Months)",
    "r_score": "R_Score",
    "f_score": "F_Score",
    "m_score": "M_Score",
    "country_total_profit": "Country Grand Total Profit",
    "maintenance": "Requires Maintenance",
    "total_units": "Total Units Sold",
    "avg_selling_price": "Average Selling Price",
    "avg_unit_cost": "Average Unit Cost",
    "prev_month_profit": "Previous Month Profit",
    "prev_year_profit": "Same Month Last Year Profit",
    "late_orders": "Total Late Orders",
}

# Exceptions to the default capitalization of each word.
CASING_OVERRIDES = {
    "pct": "%",
    "rfm": "RFM",
    "roi": "ROI",
    "sku": "SKU",
    "mom": "MoM",
    "yoy": "YoY",
    "of": "of",
    "per": "per",
    "to": "to",
}


def display_name(column: str) -> str:
    return CAPTIONS.get(column) or " ".join(
        CASING_OVERRIDES.get(word, word.capitalize()) for word in column.split("_")
    )


def with_display_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(display_name, df.columns))
