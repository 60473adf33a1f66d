"""Market basket analysis. A basket is the set of known products that share an order number."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, size, sort_array

from starmart.functions.numbers import ratio
from starmart.operators.cooccurrence import Cooccurrence
from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import skew_safe_join, materialize_unless_small
from starmart.operators.pagerank import cooccurrence_pagerank
from starmart.plans.lines import join_lines, filter_numbered_lines
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_tables


def get_basket_items(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order number and product key of every sales line that belongs to a basket."""
    lines = join_lines(
        filter_numbered_lines(sales), products.select("product_key"), "product_key"
    )
    return lines.select("order_number", "product_key")


def find_product_pairs(
    sales: DataFrame, products: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with confidence and lift."""
    baskets = Cooccurrence(get_basket_items(sales, products))
    basket_count = baskets.group_count()
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    return pairs.withColumns(
        {
            "confidence_ab": ratio("pair_orders", "orders_a"),
            "confidence_ba": ratio("pair_orders", "orders_b"),
            "lift": ratio("pair_orders", "orders_a") * ratio(basket_count, "orders_b"),
        }
    )


def rank_by_copurchase(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by the number of shared baskets."""
    baskets = Cooccurrence(get_basket_items(sales, products))
    ranked = baskets.partner_counts().join(
        cooccurrence_pagerank(baskets.members), "item"
    )
    return ranked.toDF("product_key", "neighbours", "total_weight", "score")


def mine_subcategory_sets(
    sales: DataFrame,
    products: DataFrame,
    min_support: float = 0.001,
    min_orders: int = 5,
) -> DataFrame:
    """Mine frequent subcategory itemsets of any size that meet both `min_support` and `min_orders`."""
    subcategories = products.select("product_key", "subcategory").dropna()
    lines = join_lines(filter_numbered_lines(sales), subcategories, "product_key")
    basket_items = materialize(lines.select("order_number", "subcategory").distinct())
    order_count = basket_items.select("order_number").distinct().count()
    min_count = max(ceil(Fraction(str(min_support)) * order_count), min_orders)

    # Infrequent subcategories cannot appear in a frequent itemset. Pruning them caps each basket at
    # (average subcategories per order) / min_support items, however large the order is.
    frequent = (
        basket_items.groupBy("subcategory")
        .count()
        .filter(col("count") >= min_count)
        .select("subcategory")
    )
    orders = skew_safe_join(
        basket_items, materialize_unless_small(frequent), "subcategory"
    ).groupBy("order_number")
    baskets = materialize(
        orders.agg(collect_list("subcategory").alias("items")).select("items")
    )
    # FPGrowth rounds fractional support up to a count; subtracting 0.5 makes that exactly `min_count`.
    support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    model = FPGrowth(
        minSupport=support, numPartitions=get_shuffle_partitions(sales.sparkSession)
    ).fit(baskets)
    return model.freqItemsets.select(
        sort_array("items").alias("subcategories"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        ratio("freq", lit(order_count)).alias("support"),
    )


def basket_pairs(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find products that are bought together, to inform cross-selling and delisting decisions."""
    return find_product_pairs(
        *read_tables(spark, data_dir, SALES, PRODUCTS), min_orders
    )


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's co-purchase centrality, to avoid delisting highly connected products."""
    return rank_by_copurchase(*read_tables(spark, data_dir, SALES, PRODUCTS))


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.001,
    min_orders: int = 5
) -> DataFrame:
    """Find sets of subcategories that are often ordered together, as candidates for bundles."""
    return mine_subcategory_sets(
        *read_tables(spark, data_dir, SALES, PRODUCTS), min_support, min_orders
    )
