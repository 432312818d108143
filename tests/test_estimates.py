"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from guildhall.operators import predictions, sketches
from guildhall.queries import estimates
from guildhall.queries.reports_sql import COMPLETION_DAYS, PERIOD
from guildhall.queries.workspace import reader
from guildhall.tables import D_PRODUCTS, F_ORDERS
from tests.support import NOW, make_order, make_product, run_sql, values, write_tables


@pytest.fixture
def medium_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write orders for one craftsman and category, in groups large enough to force sketch compression."""
    rng = random.Random(2)
    orders = [
        make_order(
            order_id,
            rng.choice(["2022-12-01", "2023-01-01", "2023-02-01"]),
            "done",
            f"{rng.randrange(2022, 2040)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}",
            customer_id=rng.randrange(50_000),
        )
        for order_id in range(90_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        f_orders=orders,
        d_products=[make_product(1)],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "crowded_dir"])
def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT ({PERIOD}, product_type), list(days ORDER BY days)
        FROM (SELECT *, {COMPLETION_DAYS} AS days FROM f_orders) JOIN d_products USING (product_id)
        WHERE days IS NOT NULL GROUP BY ALL
    """
    groups = dict(run_sql(exact_sql, data_dir).fetchall())
    for (
        period,
        category,
        count,
        *percentiles,
    ) in estimates.approx_completion_percentiles(spark, data_dir).collect():
        days = groups.pop((period, category))
        assert count == len(days) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in days
            assert bisect_left(days, estimate) <= (quantile + 0.01) * count
            assert bisect_right(days, estimate) >= (quantile - 0.01) * count
    assert not groups


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "crowded_dir"])
def test_approx_distinct_customers_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT (craftsman_id, period), (count(*), count(DISTINCT customer_id))
        FROM (SELECT *, unnest([{PERIOD}, strftime(order_created_date, '%Y'), 'all']) AS period FROM f_orders)
        WHERE craftsman_id IS NOT NULL AND customer_id IS NOT NULL AND order_created_date IS NOT NULL
        GROUP BY craftsman_id, period
    """
    groups = dict(run_sql(exact_sql, data_dir).fetchall())
    for (
        craftsman_id,
        period,
        order_count,
        estimate,
    ) in estimates.approx_distinct_customers(spark, data_dir).collect():
        exact_order_count, exact_customer_count = groups.pop((craftsman_id, period))
        assert order_count == exact_order_count
        assert abs(estimate - exact_customer_count) <= 0.05 * exact_customer_count
    assert not groups


def test_completion_predictions_beat_median_baseline_on_held_out_orders(
    spark, medium_dir
):
    training_filter = f"{COMPLETION_DAYS} >= 0 AND order_completion_date < '2023-07-01'"
    [(median,)] = run_sql(
        f"SELECT median({COMPLETION_DAYS}) FROM f_orders WHERE {training_filter}",
        medium_dir,
    ).fetchall()
    held_out = (
        estimates.predict_completion_days(spark, medium_dir)
        .filter("actual_days IS NOT NULL")
        .collect()
    )
    total_abs_error = sum(abs(row.predicted_days - row.actual_days) for row in held_out)
    assert len(held_out) > 1000
    assert total_abs_error <= 0.7 * sum(
        abs(median - row.actual_days) for row in held_out
    )


def test_every_held_out_order_gets_a_finite_prediction(spark, odd_dir):
    held_out_sql = f"""
        SELECT order_id, CASE WHEN {COMPLETION_DAYS} >= 0 THEN {COMPLETION_DAYS} END FROM f_orders
        WHERE order_created_date >= '2023-07-01' ORDER BY order_id
    """
    predictions_df = estimates.predict_completion_days(spark, odd_dir)
    assert (
        values(predictions_df, "order_id", "actual_days")
        == run_sql(held_out_sql, odd_dir).fetchall()
    )
    assert all(
        0 <= days < math.inf for (days,) in values(predictions_df, "predicted_days")
    )


def test_completion_predictions_have_no_target_leakage(spark, sample_dir, scratch):
    read = reader(spark, sample_dir)
    split_date = estimates.TRAINING_END.date()
    is_before_split = F.col("order_created_date") < split_date
    masked_df = read(F_ORDERS).withColumns(
        {
            column: F.when(is_before_split, F.col(column))
            for column in ("order_status", "order_completion_date", "load_dttm")
        }
    )
    unmasked_predictions, masked_predictions = (
        dict(
            values(
                predictions.predict_completion_days(
                    orders_df, read(D_PRODUCTS), split_date, scratch
                ).drop("actual_days")
            )
        )
        for orders_df in (read(F_ORDERS), masked_df)
    )
    assert masked_predictions == pytest.approx(unmasked_predictions)


def test_product_type_accuracy_meets_threshold_on_held_out_products(spark, medium_dir):
    held_out = (
        estimates.predict_product_type(spark, medium_dir)
        .filter("given_type IS NOT NULL")
        .collect()
    )
    assert len(held_out) > 100
    assert sum(row.predicted_type == row.given_type for row in held_out) >= 0.8 * len(
        held_out
    )


def test_non_training_products_get_a_known_type_from_their_full_text(spark, tmp_path):
    before_split = {"load_dttm": datetime(2023, 6, 30)}
    products = [
        make_product(
            1,
            kind=" Toys",
            product_name="kite",
            product_description="flies",
            **before_split,
        ),
        make_product(
            2,
            kind="вышивка",
            product_name="скатерть",
            product_description="лён",
            **before_split,
        ),
        make_product(3, kind=" ", product_name="Скатерть", **before_split),
        make_product(4, kind="Toys ", product_description="unseen " * 2_000 + "ЛЁН"),
        make_product(5, kind="unheard of", product_name="kite"),
        make_product(6, None, None),
    ]
    *rows_with_text, row_without_text = values(
        estimates.predict_product_type(
            spark, write_tables(tmp_path, d_products=products)
        )
    )
    assert rows_with_text == [
        (3, "вышивка", None),
        (4, "вышивка", "toys"),
        (5, "toys", "unheard of"),
    ]
    assert row_without_text in [(6, "toys", None), (6, "вышивка", None)]


@pytest.mark.parametrize(
    ("split", "expected"), [(estimates.TRAINING_END, None), (NOW, "toys")]
)
def test_predict_product_type_with_zero_or_one_training_example(
    spark, tmp_path, split, expected
):
    data_dir = write_tables(
        tmp_path,
        d_products=[make_product(1, kind=" Toys"), make_product(2, None, None)],
    )
    assert values(estimates.predict_product_type(spark, data_dir, split))[-1] == (
        2,
        expected,
        None,
    )


def test_predict_completion_days_with_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, f_orders=[make_order(1, "2023-08-01")])
    assert values(estimates.predict_completion_days(spark, data_dir)) == [
        (1, 0.0, None)
    ]


def test_product_type_model_keeps_feature_count_with_hundreds_of_classes(
    spark, scratch
):
    training_df = spark.range(0, 520, numPartitions=1).selectExpr(
        "id AS product_id",
        "'type' || id AS given_type",
        "array('a' || id, 'b' || id) AS terms",
    )
    model = predictions.ProductTypeModel.fit(training_df, scratch)
    assert model.num_features == predictions.NUM_TYPE_FEATURES
    assert model.weights.count() <= 2 * 520
    assert (
        model.predict(training_df).filter("predicted_type = given_type").count() == 520
    )


def test_finds_bestsellers_at_threshold_with_uniform_or_skewed_distribution(spark):
    product_id_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id < 4082 THEN -2 WHEN id % 51 = 1 THEN -3 ELSE id END"
    orders_df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    products_df = spark.sql(
        "SELECT -1L AS product_id, 'kite' AS product_name, 'toys' AS product_type"
    )
    bestsellers_df = sketches.find_bestsellers(orders_df, products_df, one_in=50)
    assert values(bestsellers_df) == [
        (-2, None, None, 4_000),
        (-1, "kite", "toys", 4_000),
    ]
