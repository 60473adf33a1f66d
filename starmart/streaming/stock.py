"""Streaming reorder alerts for Top Tier products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, max_by, struct, try_divide

from starmart.functions.columns import first_match
from starmart.plans.products.inventory import SERVICE_FACTOR, top_tier_safety_stock
from starmart.settings import REPORT_DATE
from starmart.sources.schemas import PRODUCTS, SALES, STOCK
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store, Upsert, Write
from starmart.sources.tables import stream_table, tables_fingerprint
from starmart.streaming.runner import FILES_PER_BATCH, run_stream

ALERTS_TABLE = "live_reorder_alerts"
READINGS = f"{ALERTS_TABLE}_readings"
REORDER_POINTS = f"{ALERTS_TABLE}_points"


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest complete reading per product, breaking ties by the lowest stock level.

    The result is unaffected by row order or duplicates.
    """
    sort_key = struct("stock_date", -col("units_on_hand").cast("long"))
    latest = max_by(struct("stock_date", "units_on_hand"), sort_key).alias("current")
    return (
        readings.dropna()
        .groupBy("product_key")
        .agg(latest)
        .select("product_key", "current.*")
    )


def build_reorder_alerts(
    latest_readings: DataFrame, reorder_points: DataFrame
) -> DataFrame:
    """Return the products whose latest stock reading is at or below their reorder point."""
    units = col("units_on_hand")
    status = first_match(
        [(units <= 0, "out"), (units < col("safety_stock"), "below_buffer")], "reorder"
    )
    days_of_cover = try_divide(greatest(units, lit(0)), "mean_daily_units").alias(
        "days_of_cover"
    )
    low_stock = latest_readings.join(reorder_points, "product_key").filter(
        units <= col("reorder_point")
    )
    return low_stock.select(
        *latest_readings.columns,
        "safety_stock",
        "reorder_point",
        status.alias("status"),
        days_of_cover,
    )


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = REPORT_DATE.year - 1,
    lead_days: int = 7,
    service_factor: float = SERVICE_FACTOR,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain reorder alerts for Top Tier products from a stream of stock readings.

    Reorder points come from `top_tier_safety_stock`. If its inputs or the settings have changed
    since the last run, the reorder points and all alerts are recomputed.
    """
    store = Store(spark, out_dir)
    settings = {"year": year, "lead_days": lead_days, "service_factor": service_factor}
    fingerprint = f"{tables_fingerprint(spark, data_dir, SALES, PRODUCTS)} {settings}"
    store.ensure(
        REORDER_POINTS,
        fingerprint,
        lambda: top_tier_safety_stock(spark, data_dir, **settings),
    )
    reorder_points = store.read(REORDER_POINTS)
    if store.marks.setdefault(REORDER_POINTS, fingerprint) != fingerprint:
        store.commit(
            [
                Replace(
                    ALERTS_TABLE,
                    build_reorder_alerts(store.read(READINGS), reorder_points),
                )
            ],
            {REORDER_POINTS: fingerprint},
        )

    def build_writes(updates: DataFrame) -> list[Write]:
        updates = materialize(updates, spark)
        key = ["product_key"]
        return [
            Upsert(READINGS, updates, key),
            Upsert(
                ALERTS_TABLE,
                build_reorder_alerts(updates, reorder_points),
                key,
                cleared=updates,
            ),
        ]

    readings = get_latest_readings(
        stream_table(spark, data_dir, STOCK, files_per_batch)
    )
    run_stream(
        readings,
        store,
        ALERTS_TABLE,
        build_writes,
        output_mode="update",
        poll_seconds=poll_seconds,
    )
    return store.read(ALERTS_TABLE)
