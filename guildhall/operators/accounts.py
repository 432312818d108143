"""Entity resolution: group accounts by buyer using connected components over shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.operators.components import connected_components
from guildhall.sources.scratch import Scratch


def link_accounts(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-null `customer_id` to the smallest id (`buyer_id`) and size of its group of linked accounts.

    Accounts are linked if they share an email (trimmed and case-insensitive), or both a name and a birthday.
    """
    accounts = accounts.filter(F.col("customer_id").isNotNull())
    components = connected_components(_build_account_edges(accounts, scratch), scratch)
    buyers = components.groupBy("component").agg(
        F.min("node").alias("buyer_id"), F.count("*").alias("size")
    )
    linked_accounts = components.join(
        scratch.keep(buyers), "component"
    ).withColumnRenamed("node", "customer_id")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("buyer_id", "customer_id").alias("buyer_id"),
            F.coalesce("size", F.lit(1)).alias("account_count"),
        )
    )


def _build_account_edges(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each account to the smallest id with the same match key, so n matching accounts give n - 1 edges."""
    email_key = F.struct(
        F.lower(F.trim("customer_email")).alias("text"), F.lit("").alias("born")
    )
    name_key = F.struct(
        F.trim("customer_name").alias("text"),
        F.col("customer_birthday").cast("string").alias("born"),
    )
    match_keys = scratch.keep(
        accounts.select(
            F.col("customer_id").alias("node"), F.inline(F.array(email_key, name_key))
        )
        .filter((F.col("text") != "") & F.col("born").isNotNull())
        .distinct()
    )
    key_groups = match_keys.groupBy("text", "born").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("sharers")
    )
    return (
        match_keys.join(
            scratch.keep(key_groups.filter(F.col("sharers") > 1)), ["text", "born"]
        )
        .filter(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
        .distinct()
    )
