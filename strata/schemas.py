"""Fixed schemas of the input tables and of the nine layered tables.

Every table is read and written with an explicit schema: nothing is inferred,
and writes are aligned by column name before they land.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw inputs
RAW_ORDERS = struct(
    ("row_id", L), ("snapshot_id", L), ("order_id", S), ("customer_name", S),
    ("customer_email", S), ("category", S), ("amount", D), ("payment_method", S),
    ("status", S), ("order_timestamp", TS), ("ingested_at", TS),
)
ORDER_DELETES = struct(("row_id", L), ("snapshot_id", L))
TABLE_SNAPSHOTS = struct(
    ("snapshot_id", L), ("table_name", S), ("parent_id", L), ("sequence_number", L),
    ("committed_at", TS), ("operation", S),
)
SHEET_ROWS = struct(
    ("file_name", S), ("sheet_row", L), ("order_id", S), ("customer_name", S),
    ("category", S), ("amount", D), ("order_date", S), ("city", S), ("ingested_at", TS),
)
RAW_USERS = struct(
    ("id", L), ("name", S), ("username", S), ("email", S), ("city", S),
    ("company_name", S), ("ingested_at", S),
)
USER_PAYLOADS = struct(
    ("payload_id", L), ("fetched_at", TS), ("source_url", S), ("status_code", I), ("body", S),
)
ACCESS_RULES = struct(
    ("rule_id", L), ("level", S), ("rule_order", I), ("user_pattern", S),
    ("catalog_pattern", S), ("schema_pattern", S), ("table_pattern", S),
    ("privileges", T.ArrayType(S, True)), ("allow", S), ("owner", B),
)
ACCESS_REQUESTS = struct(
    ("request_id", L), ("requested_at", TS), ("user_name", S), ("catalog_name", S),
    ("schema_name", S), ("table_name", S), ("privilege", S),
)
EXCEL_ORDER_LOG = struct(("row_id", L), ("snapshot_id", L), *[(f.name, f.dataType) for f in SHEET_ROWS.fields])
ACCESS_ARRIVALS = struct(("request_id", L), ("arrived_at", TS))

INPUTS: dict[str, T.StructType] = {
    "raw_orders": RAW_ORDERS,
    "order_deletes": ORDER_DELETES,
    "table_snapshots": TABLE_SNAPSHOTS,
    "sheet_rows": SHEET_ROWS,
    "raw_users": RAW_USERS,
    "user_payloads": USER_PAYLOADS,
    "access_rules": ACCESS_RULES,
    "access_requests": ACCESS_REQUESTS,
    "excel_order_log": EXCEL_ORDER_LOG,
    "access_arrivals": ACCESS_ARRIVALS,
}

# ------------------------------------------------------------ layered tables
ORDER_BATCH = struct(
    ("order_id", S), ("customer_name", S), ("customer_email", S), ("category", S),
    ("amount", D), ("payment_method", S), ("status", S), ("order_timestamp", TS),
)
BRONZE_ORDERS = struct(*[(f.name, f.dataType) for f in ORDER_BATCH.fields], ("ingested_at", TS))
BRONZE_EXCEL_ORDERS = struct(
    ("file_name", S), ("sheet_row", L), ("order_id", S), ("customer_name", S),
    ("category", S), ("amount", D), ("order_date", S), ("city", S), ("ingested_at", TS),
)
BRONZE_RAW_USERS = struct(
    ("id", L), ("name", S), ("username", S), ("email", S), ("city", S),
    ("company_name", S), ("ingested_at", S),
)
SILVER_ORDERS = struct(
    ("order_id", S), ("customer_name", S), ("category", S), ("amount", D),
    ("payment_method", S), ("status", S), ("is_delivered", B), ("order_timestamp", TS),
    ("transformed_at", TS),
)
SILVER_EXCEL_ORDERS = struct(
    ("order_id", S), ("customer_name", S), ("category", S), ("amount", D),
    ("order_date", DATE), ("city", S), ("processed_at", TS),
)
SILVER_USERS = struct(
    ("user_id", I), ("full_name", S), ("email_address", S), ("city", S),
    ("company_name", S), ("transformed_at", TS),
)
SILVER_USERS_DETAILED = struct(
    ("user_id", I), ("full_name", S), ("username", S), ("email_address", S), ("city", S),
    ("company_name", S), ("ingested_at", NTZ), ("transformed_at", TS),
)
GOLD_SALES_KPIS = struct(
    ("category", S), ("total_orders", L), ("successful_orders", L), ("total_revenue", D),
    ("avg_order_value", D), ("last_calculated_at", TS),
)
GOLD_EXCEL_KPIS = struct(
    ("category", S), ("total_orders", L), ("total_sales", D), ("avg_order_value", D),
    ("top_city", S), ("calculated_at", TS),
)
GOLD_USERS_SUMMARY = struct(
    ("city", S), ("total_users", L), ("unique_companies", L), ("calculated_at", TS),
)
GOLD_USERS_SUMMARY_DETAILED = struct(
    ("city", S), ("total_users", L), ("unique_companies", L), ("first_ingested_at", NTZ),
    ("last_ingested_at", NTZ), ("calculated_at", TS),
)

# The nine layered tables and their schemas.
TABLES: dict[str, T.StructType] = {
    "bronze.orders": BRONZE_ORDERS,
    "bronze.excel_orders": BRONZE_EXCEL_ORDERS,
    "bronze.raw_users": BRONZE_RAW_USERS,
    "silver.orders_cleaned": SILVER_ORDERS,
    "silver.excel_orders_cleaned": SILVER_EXCEL_ORDERS,
    "silver.stg_users": SILVER_USERS,
    "gold.sales_financial_kpis": GOLD_SALES_KPIS,
    "gold.excel_sales_kpis": GOLD_EXCEL_KPIS,
    "gold.dim_users_summary": GOLD_USERS_SUMMARY,
}
