"""Kafka topic definitions with their bronze tables and record schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
MONEY = "decimal(18,2)"
RATE = "decimal(18,4)"
DAY = "date"  # serialized as days since 1970-01-01
INSTANT = "timestamp"  # serialized as epoch microseconds


@dataclass(frozen=True, eq=False)
class Topic:
    """A Kafka topic of JSON records.

    Attributes:
        name: The Kafka topic name.
        table: The bronze table that the topic is ingested into.
        key: The field that identifies a record.
        fields: The record's fields and their Spark types.
        shared_table: A bronze table with a ``topic`` column that may hold the messages instead.
        is_change_stream: Whether records are CDC events with an operation and a source
            timestamp, rather than flat feed messages.
    """

    name: str
    table: str
    key: str
    fields: Mapping[str, str]
    shared_table: str | None = None
    is_change_stream: bool = True


HEADERS = Topic(
    name="erp.transactions",
    table="transactions_bronze",
    key="txn_id",
    fields={
        "txn_id": TEXT,
        "doc_number": TEXT,
        "doc_type": TEXT,
        "company_code": TEXT,
        "fiscal_year": "int",
        "fiscal_period": "int",
        "posting_date": DAY,
        "document_date": DAY,
        "entry_date": INSTANT,
        "reference": TEXT,
        "header_text": TEXT,
        "currency": TEXT,
        "exchange_rate": "decimal(10,5)",
        "total_debit": MONEY,
        "total_credit": MONEY,
        "status": TEXT,
        "created_by": TEXT,
        "source_system": TEXT,
        "reversal_doc": TEXT,
        "_updated_at": INSTANT,
    },
)

LINES = Topic(
    name="erp.general_ledger",
    table="general_ledger_bronze",
    key="gl_id",
    fields={
        "gl_id": "bigint",
        "txn_id": TEXT,
        "line_item": "int",
        "account_id": TEXT,
        "debit_credit": TEXT,
        "amount": MONEY,
        "amount_vnd": MONEY,
        "cost_center": TEXT,
        "plant": TEXT,
        "customer_id": TEXT,
        "vendor_id": TEXT,
        "tax_code": TEXT,
        "assignment": TEXT,
        "item_text": TEXT,
        "profit_center": TEXT,
        "created_at": INSTANT,
        "_updated_at": INSTANT,
    },
)

_INVOICE_FIELDS = {
    "invoice_no": TEXT,
    "invoice_date": DAY,
    "due_date": DAY,
    "amount": MONEY,
    "currency": TEXT,
    "amount_vnd": MONEY,
    "paid_amount": MONEY,
    "overdue_days": "int",
    "status": TEXT,
}

RECEIVABLES = Topic(
    name="erp.accounts_receivable",
    table="ar_bronze",
    key="ar_id",
    fields={
        "ar_id": "bigint",
        "txn_id": TEXT,
        "customer_id": TEXT,
        **_INVOICE_FIELDS,
        "payment_method": TEXT,
        "sales_channel": TEXT,
        "plant": TEXT,
        "cleared_date": DAY,
        "created_at": INSTANT,
        "updated_at": INSTANT,
    },
)

PAYABLES = Topic(
    name="erp.accounts_payable",
    table="ap_bronze",
    key="ap_id",
    fields={
        "ap_id": "bigint",
        "txn_id": TEXT,
        "vendor_id": TEXT,
        **_INVOICE_FIELDS,
        "purchase_order": TEXT,
        "vendor_type": TEXT,
        "plant": TEXT,
        "cleared_date": DAY,
        "created_at": INSTANT,
        "updated_at": INSTANT,
    },
)

CUSTOMERS = Topic(
    name="erp.customers",
    table="customers_bronze",
    shared_table="master_bronze",
    key="customer_id",
    fields={
        "customer_id": TEXT,
        "customer_name": TEXT,
        "customer_type": TEXT,
        "tax_code": TEXT,
        "phone": TEXT,
        "email": TEXT,
        "address": TEXT,
        "city": TEXT,
        "province": TEXT,
        "country": TEXT,
        "sales_region": TEXT,
        "sales_channel": TEXT,
        "credit_limit": MONEY,
        "payment_terms": TEXT,
        "currency": TEXT,
        "is_active": "boolean",
        "created_at": INSTANT,
    },
)

VENDORS = Topic(
    name="erp.vendors",
    table="vendors_bronze",
    shared_table="master_bronze",
    key="vendor_id",
    fields={
        "vendor_id": TEXT,
        "vendor_name": TEXT,
        "vendor_type": TEXT,
        "tax_code": TEXT,
        "phone": TEXT,
        "email": TEXT,
        "address": TEXT,
        "city": TEXT,
        "country": TEXT,
        "bank_name": TEXT,
        "bank_account": TEXT,
        "payment_terms": TEXT,
        "currency": TEXT,
        "is_active": "boolean",
        "created_at": INSTANT,
    },
)

COST_CENTERS = Topic(
    name="erp.cost_centers",
    table="cost_centers_bronze",
    shared_table="master_bronze",
    key="cost_center_id",
    fields={
        "cost_center_id": TEXT,
        "cost_center_name": TEXT,
        "plant_id": TEXT,
        "bukrs": TEXT,
        "cc_type": TEXT,
        "responsible": TEXT,
        "is_active": "boolean",
        "created_at": INSTANT,
    },
)

FX_RATES = Topic(
    name="erp.fx_rates",
    table="fx_rates_bronze",
    shared_table="feed_bronze",
    is_change_stream=False,
    key="quote_currency",
    fields={
        "currency_pair": TEXT,
        "base_currency": TEXT,
        "quote_currency": TEXT,
        "vnd_per_unit": RATE,
        "rate_date": TEXT,
        "rate_time": TEXT,
        "timestamp": TEXT,
        "bank_buying_rate": RATE,
        "bank_selling_rate": RATE,
        "sbv_reference": RATE,
        "deviation_pct": RATE,
        "source": TEXT,
        "fiscal_year": "int",
        "fiscal_period": "int",
    },
)

BUDGET_PLAN = Topic(
    name="erp.budget_plan",
    table="budget_plan_bronze",
    shared_table="feed_bronze",
    is_change_stream=False,
    key="budget_id",
    fields={
        "budget_id": TEXT,
        "fiscal_year": "int",
        "month": "int",
        "cost_center": TEXT,
        "department": TEXT,
        "account_code": TEXT,
        "account_name": TEXT,
        "product_group": TEXT,
        "budget_amount": MONEY,
        "currency": TEXT,
        "approved_by": TEXT,
        "status": TEXT,
        "updated_date": TEXT,
        "version": "int",
        "source": TEXT,
    },
)

TOPICS = (
    HEADERS,
    LINES,
    RECEIVABLES,
    PAYABLES,
    CUSTOMERS,
    VENDORS,
    COST_CENTERS,
    FX_RATES,
    BUDGET_PLAN,
)

# Subsidiary invoice lines. This topic is ingested into bronze but never decoded.
SUBSIDIARY_INVOICES_TOPIC = "erp.subsidiary_invoices"
