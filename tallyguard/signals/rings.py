"""Group customers who are connected through shared email addresses or login devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.components import connected_components
from tallyguard.operators.joins import lookup_join
from tallyguard.runtime.scratch import materialize
from tallyguard.signals.logins import is_success


def group_linked_customers(customers: DataFrame, logins: DataFrame) -> DataFrame:
    """Label each customer with the minimum customer ID and size of their connected component.

    An unlinked customer forms a group of size 1.
    """
    nodes = materialize(
        customers.dropna(subset="customer_id").select("customer_id", "email")
    )
    components = materialize(connected_components(_build_edges(nodes, logins)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return lookup_join(nodes, memberships, ["customer_id"]).select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_edges(nodes: DataFrame, logins: DataFrame) -> DataFrame:
    """Build a star graph per shared email or device, using n - 1 edges instead of all pairs."""
    emails = nodes.filter(F.col("email").contains("@")).select(
        "customer_id", F.concat(F.lit("email "), "email").alias("trait")
    )
    devices = (
        logins.filter(is_success() & (F.col("device_id") != ""))
        .select("customer_id", F.concat(F.lit("device "), "device_id").alias("trait"))
        .distinct()
    )
    traits = materialize(
        emails.unionByName(lookup_join(devices, nodes, ["customer_id"], "left_semi"))
    )
    shared_traits = (
        traits.groupBy("trait")
        .agg(F.min("customer_id").alias("a"), F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
    )
    endpoints = traits.withColumnRenamed("customer_id", "b")
    return lookup_join(
        endpoints, shared_traits, ["trait"], "inner", where=F.col("a") != F.col("b")
    ).select("a", "b")
