"""Schemas of the raw input tables."""

# A message's position in its topic. Rows with the same position are duplicates.
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

# The same columns ordered as a key. Spark sorts fastest with a high-cardinality first column.
MESSAGE_KEY = ("kafka_offset", "kafka_partition")

MESSAGE_SCHEMA = (
    "kafka_key string, raw_payload string, kafka_partition int, kafka_offset bigint, "
    "kafka_timestamp timestamp, ingested_at timestamp"
)

# Bronze tables that store multiple topics, distinguished by the topic column.
SHARED_TOPIC_TABLES = ("master_bronze", "feed_bronze")

SOURCE_SCHEMAS = {
    "fx_polls": "poll_id bigint, polled_at timestamp, response string",
    "budget_sheet": (
        "sheet_id string, polled_at timestamp, row_no int, budget_id string, fiscal_year string, "
        "budget_month string, cost_center string, department string, account_code string, "
        "account_name string, product_group string, budget_amount string, currency string, "
        "approved_by string, status string, updated_date string"
    ),
    "invoice_csv_lines": "file_name string, line_no int, line_text string, delivered_at timestamp",
    "model_manifest": (
        "node_id string, node_name string, resource_type string, depends_on array<string>, "
        "model_sql string"
    ),
    "chart_of_accounts": (
        "account_id string, account_name string, account_type string, account_group string, "
        "normal_balance string, allows_cost_center boolean, requires_partner boolean, "
        "is_reconciliation boolean, currency string, is_active boolean, created_at timestamp"
    ),
    "plants": (
        "plant_id string, plant_name string, bukrs string, city string, province string, "
        "region string, plant_type string, capacity_tons_day int, is_active boolean, "
        "created_at timestamp"
    ),
}


def input_schema(table_name: str) -> str:
    """Return an input table's DDL schema, so that reads can skip schema inference."""
    if table_name in SHARED_TOPIC_TABLES:
        return f"{MESSAGE_SCHEMA}, topic string"
    return (
        MESSAGE_SCHEMA if table_name.endswith("_bronze") else SOURCE_SCHEMAS[table_name]
    )
