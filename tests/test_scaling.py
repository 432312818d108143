"""Query plan tests with auto-broadcast disabled and a skewed key holding a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from guildhall.operators import (
    accounts,
    conform,
    landing,
    marketplace,
    measures,
    order_audits,
    prices,
    report_audits,
    reports,
    sketches,
    staleness,
)
from guildhall.operators.components import connected_components
from guildhall.operators.predictions import CompletionModel
from guildhall.operators.statistics import compute_median_and_mean
from guildhall.plans import reporting
from guildhall.queries import audits, sites
from guildhall.queries import measures as measure_queries
from guildhall.queries.catalogue import all_queries
from guildhall.sources.scratch import Scratch
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import (
    CRAFTSMAN,
    CUSTOMER,
    D_CRAFTSMEN,
    D_CUSTOMERS,
    D_PRODUCTS,
    ENTITIES,
    F_ORDERS,
    ORDER,
    PRODUCT,
    SITE2_ORDERS,
)
from tests.support import (
    TODAY,
    make_craftsman,
    make_customer,
    make_product,
    settings,
    write_tables,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    # AQE splits skewed partitions by map task, so small stages must not be coalesced into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    """Return skewed orders and their dimensions. One craftsman, product and customer each have a third of orders."""
    ids = range(3_000)
    data_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        d_craftsmen=[make_craftsman(craftsman_id) for craftsman_id in ids],
        d_customers=[
            make_customer(customer_id, born="1990-01-01") for customer_id in ids
        ],
        d_products=[make_product(product_id) for product_id in ids],
    )
    orders = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id AS order_id",
        *(
            f"if(pmod(xxhash64(id, '{key}'), 3) = 0, 0, pmod(xxhash64('{key}', id), 3000)) AS {key}"
            for key in ("product_id", "craftsman_id", "customer_id")
        ),
        "DATE '2023-03-01' + int(pmod(xxhash64(id), 28)) AS order_created_date",
        "DATE '2023-04-01' + int(pmod(xxhash64(-id), 200)) AS order_completion_date",
        "'done' AS order_status",
    )
    return orders, *map(
        Warehouse(spark, data_dir).read, (D_CRAFTSMEN, D_CUSTOMERS, D_PRODUCTS)
    )


def build_skewed_joins(orders, craftsmen, customers, products):
    """Return (result, skewed join keys) for each operator that joins unaggregated orders."""
    months = craftsmen.selectExpr(
        "craftsman_id", "coalesce(craftsman_birthday, DATE '2023-03-01') AS month"
    )
    stale_orders = measures.filter_dated_orders(
        staleness.filter_orders_by_months(orders, months)
    )
    # Orders are counted per craftsman and month before the customer age join, so it is only skewed
    # if the hot customer's orders span many months.
    multi_year_orders = orders.withColumn(
        "order_created_date", F.expr("DATE '2014-01-01' + int(order_id % 3650)")
    )
    scratch = Scratch(orders.sparkSession)
    mostly_open_orders = orders.withColumn(
        "order_status", F.expr("if(order_id % 50 = 0, 'done', 'created')")
    )
    effects = (
        df.select(df.columns[0], F.lit(1.0).alias("effect"))
        for df in (products, craftsmen)
    )
    site1 = {
        entity.site1_table.name: df
        for entity, df in zip(ENTITIES, (craftsmen, customers, products, orders))
    }
    records = orders.selectExpr(
        "'complete_src2_orders_2' || product_id || '.csv' AS file_name",
        "order_id AS record_no",
        "string(order_id) AS record_text",
    )
    return [
        (
            reports.craftsman_report(orders, craftsmen, customers, products, TODAY),
            {"customer_id", "product_id"},
        ),
        (
            reports.build_legacy_report(orders, craftsmen, customers, products, TODAY),
            {"customer_id", "product_id"},
        ),
        (reports.build_customer_report(orders, customers, products), {"product_id"}),
        (measures.monthly_money(orders, products), {"product_id"}),
        (
            measures.monthly_customer_age(multi_year_orders, customers, TODAY),
            {"customer_id"},
        ),
        (measures.monthly_top_categories(orders, products), {"product_id"}),
        (marketplace.category_sales_totals(orders, products), {"product_id"}),
        (marketplace.top_craftsmen(orders, craftsmen, products), {"product_id"}),
        (
            marketplace.build_monthly_sales_series(orders, craftsmen, products),
            {"product_id"},
        ),
        (marketplace.open_order_backlog(orders, products), {"product_id"}),
        (marketplace.customer_cohorts(orders, products), {"product_id"}),
        (sketches.estimate_completion_percentiles(orders, products), {"product_id"}),
        (report_audits.reconcile_report(orders, craftsmen, products), {"product_id"}),
        (
            staleness.get_stale_months(
                orders, {CUSTOMER: customers, PRODUCT: products}
            ),
            {"customer_id", "product_id"},
        ),
        (
            prices.sales_at_order_price(
                orders, scratch.keep(prices.build_price_histories(products, products))
            ),
            {"product_id"},
        ),
        (
            order_audits.find_stalled_orders(
                mostly_open_orders, products, TODAY, 99, scratch
            ),
            {"product_id"},
        ),
        (
            CompletionModel(0.0, *effects).predict(orders),
            {"product_id", "craftsman_id"},
        ),
        (
            conform.denormalize_site1(lambda table: site1[table.name]),
            {"craftsman_id", "customer_id", "product_id"},
        ),
        (
            landing.check_records(
                records,
                scratch.keep(landing.extract_file_headers(records)),
                SITE2_ORDERS,
            ),
            {"file_name"},
        ),
        (
            compute_median_and_mean(
                stale_orders, measures.CRAFTSMAN_MONTH_KEY, F.col("order_id")
            ),
            {"craftsman_id"},
        ),
    ]


def test_order_joins_split_skewed_partitions(spark, hot):
    with settings(spark, LARGE_SCALE_CONF):
        joins = build_skewed_joins(*hot)
        skew_join_keys = [
            set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_final_plan(df)))
            for df, _ in joins
        ]
    assert skew_join_keys == [keys for _, keys in joins]


def test_account_linking_uses_skew_joins_for_hot_email_and_hub_node(spark):
    plans = []

    class PlanRecordingScratch(Scratch):
        def keep(self, df):
            plans.append(get_final_plan(df))
            return super().keep(df)

    # A third of the accounts share one email, and the others form chains of four.
    skewed_accounts = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS customer_id",
        "string(if(id % 6 > 3, -1, id DIV 2)) AS customer_email",
        "string(id DIV 6) AS customer_name",
        "if(id % 6 IN (1, 2), DATE '1990-01-01', NULL) AS customer_birthday",
    )
    with settings(spark, LARGE_SCALE_CONF):
        plans.append(
            get_final_plan(
                accounts.link_accounts(skewed_accounts, PlanRecordingScratch(spark))
            )
        )
        # Give the hub the highest ID: at this scale, leaves that all merge into it compress too well to show as skew.
        star_edges = skewed_accounts.selectExpr(
            "customer_id AS node", f"{2**63 - 1} AS neighbour"
        )
        connected_components(star_edges, PlanRecordingScratch(spark))
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)#", "".join(plans))) >= {
        "text",
        "neighbour",
        "component",
    }


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(measure_queries.top_craftsmen(spark, sample_dir)),
    )


def test_scans_prune_columns_and_push_down_month_filters(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        monthly_money_plan = get_final_plan(
            measure_queries.monthly_money(spark, sample_dir)
        )
        filtered_plan = get_final_plan(
            Warehouse(spark, sample_dir).read(F_ORDERS, ["2023-03", "2023-04"])
        )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", monthly_money_plan)) == {
        "product_id:bigint,craftsman_id:bigint,order_created_date:date",
        "product_id:bigint,product_price:decimal(12,2)",
    }
    assert (
        "GreaterThanOrEqual(order_created_date,2023-03-01), LessThan(order_created_date,2023-05-01)"
        in filtered_plan
    )


def test_analytical_queries_avoid_cross_joins_and_python_udfs(spark, sample_dir):
    for name, query in all_queries().items():
        if query.__module__ in (audits.__name__, measure_queries.__name__):
            plan = (
                query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
            )
            assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan), name


def test_refresh_scans_fact_table_at_most_once_and_semi_joins_dimensions(
    spark, sample_dir, copy_with_report
):
    snapshot = copy_with_report(sample_dir).snapshot()
    changes = {
        entity: Scratch(spark).keep(
            snapshot.read(entity.table).limit(2).withColumn("previous", F.struct("*"))
        )
        for entity in ENTITIES
    }

    def count_fact_scans(*entities):
        stale_months = reporting.find_stale_months(
            snapshot, {entity: changes[entity] for entity in entities}
        )
        return get_final_plan(stale_months).count("f_orders.parquet")

    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        assert (count_fact_scans(*ENTITIES), count_fact_scans(ORDER, CRAFTSMAN)) == (
            1,
            0,
        )
        plan = get_final_plan(
            reporting.build_report_for_small_batch(snapshot, changes[ORDER], TODAY)
        )
    semi_join_keys = re.findall(r"BroadcastHashJoin \[(\w+)#.*LeftSemi", plan)
    assert set(semi_join_keys) == {"craftsman_id", "customer_id", "product_id"}


def test_status_history_scans_order_log_once(spark, sample_dir):
    assert (
        get_final_plan(sites.order_status_history(spark, sample_dir)).count("FileScan")
        == 1
    )
