"""Product recommendations using cluster-based collaborative filtering.

Customers and products are clustered by label propagation over the purchase graph. Each iteration is
linear in the number of purchases, however long a customer's history is. Each cluster ranks products
by its own buyer counts, smoothed with global popularity, and customers are recommended the top-ranked
products they have not bought. This avoids a cross join between customers and the catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    sequence,
    struct,
    xxhash64,
)

from starmart.functions.numbers import coalesce_zero, ratio
from starmart.operators.dealt import Dealt, PartitionedEdges
from starmart.operators.frames import row_count, union_all
from starmart.operators.joins import skew_safe_join, materialize_unless_small
from starmart.operators.ordered import lead_value, row_number, with_ordered_windows
from starmart.plans.lines import filter_dated_lines
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_star

NAME = "product_recommendations"
PURCHASE_KEY = ["customer_key", "product_key"]
# Smoothing term added to a product's buyer count when weighting its vote, to damp one-off co-occurrences.
PRIOR_BUYERS = 10
# Pseudo-count of purchases added to each cluster, distributed in proportion to global popularity.
PRIOR_PURCHASES = 1000


def get_first_purchases(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first purchase date per customer and product, excluding keys missing from either dimension."""
    lines = Dealt.by(
        filter_dated_lines(sales).select(*PURCHASE_KEY, "order_date"),
        "customer_key",
        sales,
        customers,
    )
    first_purchases = lines.map(
        lambda part: part.groupBy(*PURCHASE_KEY).agg(
            F.min("order_date").alias("bought_on")
        )
    )
    matched = first_purchases.join(customers.select("customer_key")).rows
    return skew_safe_join(
        matched, products.select("product_key"), "product_key", probe=sales
    )


def rank_by_popularity(history: DataFrame) -> DataFrame:
    """Count `buyers` per product and add a `popularity` rank, breaking ties by product key."""
    buyers = history.groupBy("product_key").agg(F.count("*").alias("buyers"))
    return with_ordered_windows(
        buyers, [desc("buyers"), "product_key"], popularity=row_number()
    )


def cluster_customers(
    history: PartitionedEdges, popularity: DataFrame, passes: int
) -> DataFrame:
    """Return each customer's cluster (`taste`) and `purchases` count. `popularity` should be materialized.

    Each product starts in its own cluster. Customers are assigned by a weighted vote of their products. Each
    product then moves to the cluster with the most buyers above expectation, and that excess weights its vote.
    """
    total_purchases = max(row_count(history.stored), 1)
    buyers = col("buyers")

    def pick_top_vote(weight: Column) -> Column:
        return F.max(struct(weight.alias("weight"), xxhash64("taste"), "taste"))

    def to_fixed_point(weight: Column) -> Column:
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        return floor(1e6 * weight).alias("weight")

    def aggregate_votes(votes: DataFrame) -> DataFrame:
        grouped = votes.groupBy("customer_key", "taste")
        totals = grouped.agg(
            F.sum("weight").alias("weight"), F.count("*").alias("purchases")
        ).groupBy("customer_key")
        best_cluster = pick_top_vote(col("weight"))["taste"]
        return totals.agg(
            best_cluster.alias("taste"), F.sum("purchases").alias("purchases")
        )

    def assign_customers(votes: DataFrame) -> DataFrame:
        return materialize(history.with_items(votes).map(aggregate_votes).rows)

    def compute_product_votes(assignments: DataFrame) -> DataFrame:
        counts = _count_cluster_buyers(history, assignments).join(popularity).rows
        counts = skew_safe_join(
            counts, _sum_cluster_purchases(assignments), "taste", probe=assignments
        )
        excess = col("group_buyers") - buyers * (col("purchases") / total_purchases)
        votes = counts.groupBy("product_key").agg(
            pick_top_vote(to_fixed_point(excess / (buyers + PRIOR_BUYERS))).alias(
                "vote"
            )
        )
        return materialize(votes.select("product_key", "vote.taste", "vote.weight"))

    initial_cluster = col("product_key").alias("taste")
    assignments = assign_customers(
        popularity.select(
            "product_key", initial_cluster, to_fixed_point(1 / log(buyers + 2))
        )
    )
    for _ in range(passes):
        assignments = assign_customers(compute_product_votes(assignments))
    return assignments


def rank_within_clusters(
    history: PartitionedEdges, assignments: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Rank enough products in each cluster to give any member `count` recommendations.

    Candidates are all products the cluster bought, plus the `count` most popular ones it did not.
    """
    purchased = materialize(
        _count_cluster_buyers(history, assignments).join(popularity).rows
    )
    sizes = _sum_cluster_purchases(assignments)
    unused_ranks = _find_first_unused_ranks(
        sizes.select("taste"),
        skew_safe_join(purchased, sizes, "taste"),
        "popularity",
        count,
    )
    unpurchased = skew_safe_join(materialize(unused_ranks), popularity, "popularity")
    score = coalesce_zero("group_buyers") + col("buyers") * (
        PRIOR_PURCHASES / max(row_count(history.stored), 1)
    )
    scored = union_all([purchased, unpurchased], pad=True).select(
        "taste", "product_key", "popularity", score.alias("score")
    )
    return with_ordered_windows(
        scored, [desc("score"), "popularity"], ["taste"], rank=row_number()
    ).drop("popularity")


def recommend(
    history: PartitionedEdges, assignments: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased products by `position`. All inputs should be materialized."""
    max_purchases = materialize_unless_small(
        assignments.groupBy("taste").agg(F.max("purchases").alias("purchases"))
    )
    candidates = skew_safe_join(ranking, max_purchases, "taste").filter(
        _is_candidate_rank("rank", count)
    )
    candidates = materialize(candidates.select("taste", "product_key", "rank"))
    purchased = materialize(history.by_owner.join(assignments).rows)
    used_ranks = skew_safe_join(purchased, candidates, ["taste", "product_key"])
    unused_ranks = materialize(
        _find_first_unused_ranks(
            assignments.select("customer_key", "taste"), used_ranks, "rank", count
        )
    )
    return skew_safe_join(unused_ranks, candidates, ["taste", "rank"]).select(
        "customer_key", "position", "product_key"
    )


def _sum_cluster_purchases(assignments: DataFrame) -> DataFrame:
    return materialize_unless_small(
        assignments.groupBy("taste").agg(F.sum("purchases").alias("purchases"))
    )


def _count_cluster_buyers(history: PartitionedEdges, assignments: DataFrame) -> Dealt:
    purchases = history.by_owner.join(assignments.drop("purchases")).rows.select(
        "taste", "product_key"
    )
    by_product = Dealt.by(purchases, "product_key", history.stored)
    return by_product.map(
        lambda part: part.groupBy("taste", "product_key").agg(
            F.count("*").alias("group_buyers")
        )
    )


def _is_candidate_rank(rank_col: str, count: int) -> Column:
    """Check whether the rank is in the top `purchases + count`, which holds at least `count` unpurchased products."""
    return col(rank_col) <= col("purchases") + count


def _find_first_unused_ranks(
    keys: DataFrame, used_ranks: DataFrame, rank_col: str, count: int
) -> DataFrame:
    """Return the first `count` unused values of `rank_col` for each row of `keys`, numbered by `position`.

    Values are generated from the gaps in `used_ranks`, which must also include each key's `purchases` count.
    """
    used_ranks = materialize(
        used_ranks.filter(_is_candidate_rank(rank_col, count)).select(
            *keys.columns, rank_col
        )
    )
    gap_starts = used_ranks.unionByName(keys.withColumn(rank_col, lit(0)))
    gaps = with_ordered_windows(
        gap_starts,
        [rank_col],
        keys.columns,
        gap=row_number(),
        next_taken=lead_value(rank_col),
    )
    used_count = col("gap") - 1
    first = col(rank_col) + 1
    last = least(col("next_taken") - 1, used_count + count)
    unused_ranks = gaps.filter(first <= last).withColumn(
        rank_col, explode(sequence(first, last))
    )
    return unused_ranks.select(
        *keys.columns,
        rank_col,
        (col(rank_col) - used_count).cast("int").alias("position"),
    )


def measure_hit_rates(
    history: PartitionedEdges,
    holdout: DataFrame,
    recommendations: DataFrame,
    popularity: DataFrame,
    count: int,
) -> DataFrame:
    """Compute the holdout hit rate of the recommendations and of a popularity baseline.

    The baseline scores a hit if fewer than `count` of a customer's unpurchased products outrank
    their most popular holdout purchase.
    """
    recommended = collect_list("product_key").alias("offered")
    product_lists = history.by_owner.alike(recommendations).map(
        lambda part: part.groupBy("customer_key").agg(recommended)
    )
    new_purchases = history.by_owner.alike(
        skew_safe_join(holdout, popularity, "product_key", "left")
    ).join(product_lists, "left")
    hit = (count_if(array_contains("offered", col("product_key"))) > 0).alias("hit")
    buyers = new_purchases.map(
        lambda part: part.groupBy("customer_key").agg(
            F.min("popularity").alias("best_new"), hit
        )
    )
    purchased = history.with_items(popularity.select("product_key", "popularity")).join(
        buyers
    )
    higher_ranked_count = count_if(col("popularity") < col("best_new")).alias("ahead")
    customers = purchased.map(
        lambda part: part.groupBy("customer_key", "best_new", "hit").agg(
            higher_ranked_count
        )
    ).rows
    return customers.agg(
        F.count("*").alias("cases"),
        ratio(count_if("hit"), F.count("*")).alias("hit_rate"),
        ratio(count_if(col("best_new") - col("ahead") <= count), F.count("*")).alias(
            "popular_hit_rate"
        ),
    )


@scratch_scope()
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2024, 12, 31),
    count: int = 10,
    passes: int = 8,
) -> DataFrame:
    """Recommend products each customer has not bought, based on purchases by similar customers."""
    purchases = materialize(get_first_purchases(*read_star(spark, data_dir)))
    training = purchases.filter(col("bought_on") <= cutoff)
    holdout = purchases.filter(col("bought_on") > cutoff)
    popularity = materialize(rank_by_popularity(training))
    store = Store(spark, out_dir)
    with PartitionedEdges(training, *PURCHASE_KEY) as history:
        assignments = cluster_customers(history, popularity, passes)
        ranking = materialize(
            rank_within_clusters(history, assignments, popularity, count)
        )
        recommendations = materialize(recommend(history, assignments, ranking, count))
        metrics = measure_hit_rates(
            history, holdout, recommendations, popularity, count
        )
        tables = {
            NAME: recommendations,
            f"{NAME}_groups": assignments,
            f"{NAME}_model": ranking,
            f"{NAME}_quality": metrics,
        }
        store.commit(Replace(table, df) for table, df in tables.items())
    return store.read(NAME)
