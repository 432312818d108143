"""Sketch-based approximate aggregations and model predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators import predictions, sketches
from guildhall.plans.reporting import rebuild_buyer_sketches
from guildhall.queries.workspace import reader, create_working_copy
from guildhall.sources.scratch import Scratch
from guildhall.tables import BUYER_SKETCHES, D_PRODUCTS, F_ORDERS

TRAINING_END = datetime(2023, 7, 1)


def approx_completion_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 completion time per month and category using sketches."""
    read_table = reader(spark, data_dir)
    return sketches.estimate_completion_percentiles(
        read_table(F_ORDERS), read_table(D_PRODUCTS)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly buyer sketches per craftsman, then estimate distinct buyers per month, per year and overall."""
    with create_working_copy(spark, data_dir).transaction() as tx:
        rebuild_buyer_sketches(tx)
    return sketches.estimate_distinct_buyers(tx.read(BUYER_SKETCHES))


def approx_bestselling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.2% of all orders using a frequent-items sketch."""
    read_table = reader(spark, data_dir)
    return sketches.find_bestsellers(read_table(F_ORDERS), read_table(D_PRODUCTS))


def predict_completion_days(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict days to completion for each order created since `split`, training on earlier orders."""
    read_table = reader(spark, data_dir)
    return predictions.predict_completion_days(
        read_table(F_ORDERS), read_table(D_PRODUCTS), split.date(), Scratch(spark)
    )


def predict_product_type(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict a type from text features for each product that has no type or was loaded since `split`."""
    return predictions.predict_product_type(
        reader(spark, data_dir)(D_PRODUCTS), split, Scratch(spark)
    )
