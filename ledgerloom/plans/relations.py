"""Relations between accepted customers: groups linked by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import graph
from ledgerloom.plans.layers import flow_for

CONTACT_COLUMNS = ["email", "phone_number"]


def contact_clusters(customers: DataFrame) -> DataFrame:
    """Customers linked, directly or through others, by an equal non-NULL e-mail or phone.

    One row per customer in a group of two or more: ``cluster_id`` (smallest customer id of the
    group) and ``cluster_size``.
    """
    edges = None
    for c in CONTACT_COLUMNS:
        part = (customers.filter(F.col(c).isNotNull())
                .select("customer_id", F.struct(F.lit(c).alias("kind"), F.col(c).alias("text")).alias("contact")))
        edges = part if edges is None else edges.unionByName(part)
    comp = graph.components(edges, "customer_id", "contact")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
                .filter(F.col("cluster_size") >= 2)
                .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size"))


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accepted customers sharing an e-mail or phone number, directly or transitively."""
    return contact_clusters(flow_for(spark, data_dir).customers_scd1)
