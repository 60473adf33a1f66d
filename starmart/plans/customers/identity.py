"""Identity resolution for duplicate customer profiles, whose split order history understates their scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    trim,
    when,
)

from starmart.operators.components import connected_components
from starmart.operators.groups import with_group_totals
from starmart.operators.joins import skew_safe_join
from starmart.plans.customers.wide_table import score_customers, aggregate_by_customer
from starmart.plans.lines import join_lines
from starmart.sources.schemas import CUSTOMERS
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_star, read_table


def extract_identifiers(customers: DataFrame) -> DataFrame:
    """Return up to three identifier rows per profile: CRM ID, CRM number, and name plus birthdate.

    Names are trimmed and lowercased. Identifiers with a null or empty component are dropped.
    """
    first_name, last_name = (lower(trim(name)) for name in ("first_name", "last_name"))
    birthdate = col("birthdate")
    crm_id = col("customer_id")
    crm_number = col("customer_number")
    # Length-prefix the first name so the key is unambiguous even if a name contains the delimiter.
    name_key = concat_ws(
        ":", lit("name"), birthdate, length(first_name), first_name, last_name
    )
    match_keys = array(
        when(crm_id.isNotNull(), concat(lit("id:"), crm_id)),
        when(crm_number != "", concat(lit("number:"), crm_number)),
        when(birthdate.isNotNull() & (first_name != "") & (last_name != ""), name_key),
    )
    return customers.select(
        "customer_key", explode(match_keys).alias("identifier")
    ).filter(col("identifier").isNotNull())


def cluster_profiles(customers: DataFrame) -> DataFrame:
    """Cluster profiles transitively linked by shared identifiers, keyed by the smallest customer key.

    Profiles that share an identifier are linked only to the one with the smallest key, so the edge
    count stays linear rather than quadratic even when millions of profiles share a placeholder value.
    """
    identifiers = extract_identifiers(customers)
    shared_ids = (
        identifiers.groupBy("identifier")
        .agg(F.min("customer_key").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = skew_safe_join(identifiers, materialize(shared_ids), "identifier").select(
        "customer_key", "first_holder"
    )
    members = connected_components(edges).toDF("customer_key", "cluster_key")
    members = with_group_totals(members, ["cluster_key"], cluster_size=count("*"))
    return customers.join(members, "customer_key", "left").select(
        "customer_key",
        coalesce("cluster_key", "customer_key").alias("cluster_key"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def score_people(
    sales: DataFrame, clusters: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each person's metrics, RFM code and persona from the materialized output of `cluster_profiles`."""
    is_canonical = col("customer_key") == col("cluster_key")
    aliases = materialize(
        clusters.filter(~is_canonical).select("customer_key", "cluster_key")
    )
    lines = join_lines(sales, aliases, "customer_key", "left")
    lines = lines.withColumn("customer_key", coalesce("cluster_key", "customer_key"))
    totals = aggregate_by_customer(lines, products).join(
        clusters.filter(is_canonical), "customer_key"
    )
    columns = (
        "cluster_key",
        "cluster_size",
        "last_order_date",
        "total_orders",
        "total_profit",
    )
    return score_customers(totals.select("customer_key", *columns)).select(
        *columns, "rfm_code", "customer_persona"
    )


def person_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated customers, so that a repeat customer who re-registered is not classified as new."""
    sales, customers, products = read_star(spark, data_dir)
    return score_people(sales, materialize(cluster_profiles(customers)), products)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate profiles that belong to the same person."""
    return cluster_profiles(read_table(spark, data_dir, CUSTOMERS))
