"""Warehouse table catalog and table access.

A warehouse (and any input snapshot) is a folder holding one Parquet dataset
per table at ``<root>/<name>.parquet``. Partitioned tables use Hive-style
``column=value`` folders. Reads always pass the declared schema so that a
``yyyyMMdd`` partition value stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from posflow.feeds import DECIMAL, FEEDS

S = T.StringType()
L = T.LongType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SALES_STAGING = _struct(*[(f.name, f.spark_type) for f in FEEDS["transaction"].fields], ("delivery_date", S))

SALES_FACT = _struct(
    ("purchase_timestamp", T.TimestampNTZType()),
    ("purchase_date", T.DateType()),
    ("purchase_time", S),
    ("office", S),
    ("member", S),
    ("jan_code", S),
    ("amount", DECIMAL),
    ("quantity", DECIMAL),
    ("profit", DECIMAL),
    ("posnumber", S),
    ("sheetnumber", S),
    ("dummy", S),
)

SUMMARY = _struct(("purchase_date", T.DateType()), ("amount_daily", DECIMAL), ("count_number", L))

REFRESH_LOG = _struct(("update_timestamp", T.TimestampNTZType()))

PRODUCT_MASTER = FEEDS["jan"].typed_schema

MEMBER_MASTER = _struct(
    ("member_code", S),
    ("sex", S),
    ("birthyear", L),
    ("zip", S),
    ("belong", S),
    ("admission_date", T.DateType()),
    ("dummy", S),
)

ID_LINKS = FEEDS["old_new_id"].typed_schema

WIDE_SALES_COLUMNS = (
    "purchase_timestamp purchase_date purchase_time amount quantity profit posnumber sheetnumber "
    "member_code sex birthyear zip belong admission_date "
    "jan_code jan_name check_flag "
    "item_code item_code_name item_code1 item_code1_name item_code2 item_code2_name item_code3 item_code3_name "
    "office_code office_name region_code region_name zone_code zone_name size location store_type sub_type "
    "pharmacy alcohol "
    "maker_code maker_name brand_code brand_name "
    "soo_code soo_code_name soo_code1 soo_code1_name soo_code2 soo_code2_name soo_code3 soo_code3_name"
).split()

# One row per scheduled refresh: what it decided, how it ended, and what was published after it.
RUN_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("error_result", T.StructType([T.StructField("reason", T.StringType())])),
        T.StructField("action", T.StringType()),
        T.StructField("degraded_by", T.StringType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("marker_rows", T.LongType()),
    ]
)

# Warehouse tables by name: schema and partition column (None when unpartitioned).
CATALOG: dict[str, tuple[T.StructType, str | None]] = {
    "transaction_source": (SALES_STAGING, "delivery_date"),
    "transaction": (SALES_FACT, "purchase_date"),
    "transaction_summary": (SUMMARY, None),
    "update": (REFRESH_LOG, None),
    "run_history": (RUN_HISTORY, None),
    "jan": (PRODUCT_MASTER, None),
    "member": (MEMBER_MASTER, None),
    "old_new_id": (ID_LINKS, None),
    "jan_source": (FEEDS["jan"].typed_schema, None),
    "member_source": (FEEDS["member"].typed_schema, None),
    "old_new_id_source": (FEEDS["old_new_id"].typed_schema, None),
    "item": (FEEDS["item"].typed_schema, None),
    "SOO_item": (FEEDS["SOO_item"].typed_schema, None),
    "office": (FEEDS["office"].typed_schema, None),
    "maker": (FEEDS["maker"].typed_schema, None),
    "brand": (FEEDS["brand"].typed_schema, None),
    # Input snapshot names of the same tables.
    "pos_lines": (SALES_STAGING, "delivery_date"),
    "product_master": (PRODUCT_MASTER, None),
    "member_master": (MEMBER_MASTER, None),
}

# The published tables a daily backup copies, in order.
PUBLISHED_TABLES = (
    "brand",
    "item",
    "jan",
    "maker",
    "member",
    "office",
    "old_new_id",
    "SOO_item",
    "transaction",
    "transaction_summary",
    "update",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def partition_column(name: str) -> str | None:
    entry = CATALOG.get(name)
    return entry[1] if entry else None


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table from a warehouse or snapshot folder.

    Catalogued tables are read with their declared schema (columns in
    declared order); others with the schema stored in their files.
    """
    path = table_path(root, name)
    if schema is None and name in CATALOG:
        schema = CATALOG[name][0]
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
