"""Data model: definitions of all warehouse tables and the four entities loaded into them."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark SQL types, and storage layout.

    `partition_by` is the partition column: string columns are partitioned by value, dates and
    timestamps by month. The `key` columns, if any, form the primary key (non-null and unique).
    `site` identifies the originating site and is only set for source tables.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    site: int | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def corrections(self) -> Table:
        """Change log of the rows deleted (`removed`) or upserted since a keyed table's files were last rewritten."""
        return Table(
            f"{self.name}_corrections",
            self.types | {"correction_no": "bigint", "removed": "boolean"},
        )

    def with_file_name(self) -> Table:
        """Return a copy of this source table with a `file_name` column for each row's input file."""
        return replace(self, types=self.types | {"file_name": "string"})


# Entity columns: the id first, then the attributes in the order used to compare record versions.
CRAFTSMAN_COLUMNS = {
    "craftsman_id": "bigint",
    "craftsman_name": "string",
    "craftsman_address": "string",
    "craftsman_birthday": "date",
    "craftsman_email": "string",
}
CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_address": "string",
    "customer_birthday": "date",
    "customer_email": "string",
}
PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "decimal(12,2)",
}
ORDER_COLUMNS = {
    "order_id": "bigint",
    "product_id": "bigint",
    "craftsman_id": "bigint",
    "customer_id": "bigint",
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
_LOAD_DTTM_COLUMN = {"load_dttm": "timestamp_ntz"}
_CHANGED_AT_COLUMN = {"changed_at": "timestamp_ntz"}
_RECEIVED_AT_COLUMN = {"received_at": "timestamp_ntz"}

# Raw source tables from each site. Any value may be null, and rows and ids may be duplicated.
SITE1_WIDE = Table(
    "src1_wide",
    ORDER_COLUMNS | PRODUCT_COLUMNS | CRAFTSMAN_COLUMNS | CUSTOMER_COLUMNS,
    site=1,
)
SITE2_ORDERS = Table("src2_orders", ORDER_COLUMNS | CUSTOMER_COLUMNS, site=2)
SITE2_PRODUCTS = Table("src2_products", PRODUCT_COLUMNS | CRAFTSMAN_COLUMNS, site=2)
SITE3_CRAFTSMEN = Table("src3_craftsmen", CRAFTSMAN_COLUMNS, site=3)
SITE3_CUSTOMERS = Table("src3_customers", CUSTOMER_COLUMNS, site=3)
SITE3_ORDER_LOG = Table(
    "src3_orders", ORDER_COLUMNS | _CHANGED_AT_COLUMN | _RECEIVED_AT_COLUMN, site=3
)
SOURCES = (
    SITE1_WIDE,
    SITE2_ORDERS,
    SITE2_PRODUCTS,
    SITE3_CRAFTSMEN,
    SITE3_CUSTOMERS,
    SITE3_ORDER_LOG,
)

# The star schema and its load register.
D_CRAFTSMEN = Table(
    "d_craftsmen", CRAFTSMAN_COLUMNS | _LOAD_DTTM_COLUMN, key=("craftsman_id",)
)
D_CUSTOMERS = Table(
    "d_customers", CUSTOMER_COLUMNS | _LOAD_DTTM_COLUMN, key=("customer_id",)
)
D_PRODUCTS = Table(
    "d_products", PRODUCT_COLUMNS | _LOAD_DTTM_COLUMN, key=("product_id",)
)
F_ORDERS = Table(
    "f_orders",
    ORDER_COLUMNS | _LOAD_DTTM_COLUMN,
    key=("order_id",),
    partition_by="order_created_date",
)
LOAD_REGISTER = Table(
    "load_register", {"id": "bigint"} | _LOAD_DTTM_COLUMN, key=("id",)
)

# Product records extracted by earlier loads, whether or not they were stored. Rows and ids may be duplicated.
PRODUCT_EXTRACTS = Table("product_extracts", PRODUCT_COLUMNS | _LOAD_DTTM_COLUMN)

CRAFTSMAN_REPORT = Table(
    "craftsman_report",
    CRAFTSMAN_COLUMNS
    | {
        "craftsman_money": "double",
        "platform_money": "double",
        "count_order": "bigint",
        "avg_price_order": "double",
        "avg_age_customer": "double",
        "median_time_order_completed": "double",
        "top_product_category": "string",
        "count_order_created": "bigint",
        "count_order_in_progress": "bigint",
        "count_order_delivery": "bigint",
        "count_order_done": "bigint",
        "count_order_not_done": "bigint",
        "report_period": "string",
    },
    key=("craftsman_id", "report_period"),
    partition_by="report_period",
)
# The keys of the report rows that the latest refresh recomputed or removed.
LAST_REFRESH = Table(
    "last_refresh",
    {"craftsman_id": "bigint", "report_period": "string", "month": "date"},
)
CUSTOMER_REPORT = Table(
    "customer_report",
    CUSTOMER_COLUMNS
    | {
        "customer_money": "double",
        "platform_money": "double",
        "count_order": "bigint",
        "count_order_done": "bigint",
        "avg_price_order": "double",
        "median_time_order_completed": "double",
        "top_product_category": "string",
        "top_craftsman_id": "bigint",
        "report_period": "string",
    },
    key=("customer_id", "report_period"),
    partition_by="report_period",
)
BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "craftsman_id": "bigint",
        "month": "date",
        "count_order": "bigint",
        "buyers": "binary",
    },
    key=("craftsman_id", "month"),
    partition_by="month",
)

# Tables populated by a load, in reverse dependency order.
WAREHOUSE_TABLES = (
    CRAFTSMAN_REPORT,
    F_ORDERS,
    D_CRAFTSMEN,
    D_CUSTOMERS,
    D_PRODUCTS,
    LOAD_REGISTER,
)

# Quarantined rows. Rows with a null id are quarantined per entity, see `EntitySpec.null_keys`.
REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "file_name": "string",
        "record_no": "bigint",
        "table_name": "string",
        "reason": "string",
        "column_name": "string",
        "record_text": "string",
    },
    partition_by="table_name",
)
UNDATED_ORDERS = Table("undated_orders", F_ORDERS.types)
LANDING_AUDIT = Table(
    "landing_audit",
    {
        "table_name": "string",
        "file_count": "bigint",
        "records_read": "bigint",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
    },
    key=("table_name",),
)

# Tables that the streaming jobs maintain from site 3's order log.
ORDER_STATES = Table(
    "order_states",
    ORDER_COLUMNS | _CHANGED_AT_COLUMN,
    key=("order_id",),
    partition_by="order_created_date",
)
# The fact table's stream has its own state: changes processed by another stream may not be in the fact table yet.
APPLIED_ORDER_STATES = replace(ORDER_STATES, name="applied_order_states")
STATUS_CHANGES = Table(
    "status_changes",
    {"order_id": "bigint", "order_status": "string"}
    | _CHANGED_AT_COLUMN
    | _RECEIVED_AT_COLUMN,
    partition_by="changed_at",
)
DAILY_STATUS_COUNTS = Table(
    "daily_status_counts",
    {
        "change_date": "date",
        "order_status": "string",
        "change_count": "bigint",
        "late_count": "bigint",
    },
    key=("change_date", "order_status"),
)


@dataclass(frozen=True, eq=False)
class EntitySpec:
    """A business entity, stored in the warehouse as one row per id.

    `sources` lists all of its source tables, which feed upserts. `primary_source` is the one among
    them that feeds the insert-only load.
    """

    name: str
    table: Table
    primary_source: Table
    sources: tuple[Table, ...]

    @property
    def types(self) -> dict[str, str]:
        return {
            column: data_type
            for column, data_type in self.table.types.items()
            if column not in _LOAD_DTTM_COLUMN
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def sites(self) -> list[int]:
        return sorted({source.site for source in self.sources})

    @property
    def null_keys(self) -> Table:
        """Quarantine table for source rows with a null id."""
        attributes = {column: self.types[column] for column in self.attributes}
        types = {"source_table": "string"} | attributes | {"row_count": "bigint"}
        return Table(f"{self.name}_null_keys", types)

    @property
    def history(self) -> Table:
        """History table of all upserted rows, each with the `previous` version it replaced, if any."""
        previous_fields = ", ".join(
            f"{column}: {data_type}" for column, data_type in self.table.types.items()
        )
        return Table(
            f"{self.name}_history",
            self.table.types | {"previous": f"struct<{previous_fields}>"},
        )

    @property
    def pending(self) -> Table:
        """Table of rows written since the last report refresh, with the same schema as `history`."""
        return Table(f"{self.name}_pending", self.history.types)

    @property
    def site1_table(self) -> Table:
        """Table holding this entity's columns from site 1's denormalised table."""
        return Table(f"site1_{self.name}", self.types)


CRAFTSMAN = EntitySpec(
    "craftsman",
    D_CRAFTSMEN,
    SITE3_CRAFTSMEN,
    (SITE1_WIDE, SITE2_PRODUCTS, SITE3_CRAFTSMEN),
)
CUSTOMER = EntitySpec(
    "customer",
    D_CUSTOMERS,
    SITE3_CUSTOMERS,
    (SITE1_WIDE, SITE2_ORDERS, SITE3_CUSTOMERS),
)
PRODUCT = EntitySpec(
    "product", D_PRODUCTS, SITE2_PRODUCTS, (SITE1_WIDE, SITE2_PRODUCTS)
)
ORDER = EntitySpec(
    "order", F_ORDERS, SITE2_ORDERS, (SITE1_WIDE, SITE2_ORDERS, SITE3_ORDER_LOG)
)
DIMENSIONS = (CRAFTSMAN, CUSTOMER, PRODUCT)
ENTITIES = (*DIMENSIONS, ORDER)

# Reading a missing base table is an error. Derived tables are created by the jobs and start empty.
BASE_TABLES = (*SOURCES, *(entity.table for entity in ENTITIES), PRODUCT_EXTRACTS)
DERIVED_TABLES = (
    LOAD_REGISTER,
    CRAFTSMAN_REPORT,
    LAST_REFRESH,
    CUSTOMER_REPORT,
    BUYER_SKETCHES,
    REJECTED_RECORDS,
    UNDATED_ORDERS,
    LANDING_AUDIT,
    ORDER_STATES,
    APPLIED_ORDER_STATES,
    STATUS_CHANGES,
    DAILY_STATUS_COUNTS,
    *(entity.null_keys for entity in ENTITIES),
    *(entity.history for entity in ENTITIES),
    *(entity.pending for entity in ENTITIES),
    *(entity.site1_table for entity in ENTITIES),
)
ALL_TABLES = (*BASE_TABLES, *DERIVED_TABLES)
