"""Ledger views shared by several controls and reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallylake.functions.accounting import is_posted
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label
from tallylake.operators.joins import lookup
from tallylake.silver import tables
from tallylake.silver.read import live_rows
from tallylake.silver.tables import SilverTable
from tallylake.sources import topics
from tallylake.sources.topics import Topic


@dataclass(frozen=True)
class Subledger:
    """An AR or AP subledger: its invoice table, partner topic and payment posting settings."""

    name: str
    invoices: SilverTable
    partners: Topic
    control_account: str
    payment_side: str
    payment_doc_type: str

    def with_common_names(self, df: DataFrame) -> DataFrame:
        """Rename the invoice key to ``item_id`` and the partner key to ``partner_id``."""
        renames = {self.invoices.key: "item_id", self.partners.key: "partner_id"}
        return df.withColumnsRenamed(renames)


AR = Subledger("AR", tables.RECEIVABLES, topics.CUSTOMERS, "131", "C", "DZ")
AP = Subledger("AP", tables.PAYABLES, topics.VENDORS, "331", "D", "KZ")
SUBLEDGERS = (AR, AP)


def union_subledgers(read: Callable[[Subledger], DataFrame]) -> DataFrame:
    """Union both subledgers with common key names, labeling each row in a ``ledger`` column."""
    dfs = {sub.name: sub.with_common_names(read(sub)) for sub in SUBLEDGERS}
    return union_with_label("ledger", dfs)


def by_control_account(value_fn: Callable[[Subledger], Column | str]) -> Column:
    """Return the subledger-specific value for a line on a control account, or null otherwise."""
    account = col("account_id")
    return coalesce(
        *(when(account == sub.control_account, value_fn(sub)) for sub in SUBLEDGERS)
    )


def read_current_items(lake: Lakehouse, *fields: str) -> DataFrame:
    """Read the partner key and given fields of the current source invoices, without validation."""
    return union_subledgers(
        lambda sub: lake.current(sub.invoices.topic, sub.partners.key, *fields)
    )


def read_silver_items(lake: Lakehouse, *columns: str) -> DataFrame:
    """Read the given columns of the live silver receivables and payables."""
    return union_subledgers(
        lambda sub: live_rows(lake, sub.invoices, sub.invoices.key, *columns)
    )


def read_posted_lines(
    lake: Lakehouse, line_fields: Sequence[str], header_fields: Sequence[str]
) -> DataFrame:
    """Read the current source debit and credit lines with posted headers, without validation.

    Unlike silver, this includes lines without a cost center, so its documents balance.
    """
    lines = lake.current(
        topics.LINES, "txn_id", "account_id", "debit_credit", *line_fields
    )
    headers = lake.current(topics.HEADERS, "status", *header_fields).filter(is_posted())
    entries = lines.filter("debit_credit IN ('D', 'C')")
    return lookup(entries, headers.drop("status"), "txn_id", "inner")
