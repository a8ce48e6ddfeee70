"""Unified lookup across all master data types."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.topics import COST_CENTERS, CUSTOMERS, VENDORS, Topic


class MasterDataSource(NamedTuple):
    """A master data topic or input table and its field mapping."""

    source: Topic | str
    id_field: str
    name_field: str
    type_field: str
    further_fields: tuple[str, ...] = ()


_TERMS_FIELDS = ("payment_terms", "currency")

MASTER_DATA_SOURCES = {
    "CUSTOMER": MasterDataSource(
        CUSTOMERS, "customer_id", "customer_name", "customer_type", _TERMS_FIELDS
    ),
    "VENDOR": MasterDataSource(
        VENDORS, "vendor_id", "vendor_name", "vendor_type", _TERMS_FIELDS
    ),
    "COST_CENTER": MasterDataSource(
        COST_CENTERS, "cost_center_id", "cost_center_name", "cc_type"
    ),
    "ACCOUNT": MasterDataSource(
        "chart_of_accounts", "account_id", "account_name", "account_type", ("currency",)
    ),
    "PLANT": MasterDataSource("plants", "plant_id", "plant_name", "plant_type"),
}


def _get_active_records(lake: Lakehouse, spec: MasterDataSource) -> DataFrame:
    if isinstance(spec.source, Topic):
        fields = (spec.name_field, spec.type_field, *spec.further_fields, "is_active")
        df = lake.current(spec.source, *fields)
    else:
        df = lake.input(spec.source)
    return df.filter("is_active").selectExpr(
        f"{spec.id_field} AS master_id",
        f"{spec.name_field} AS master_name",
        f"{spec.type_field} AS master_type",
        *spec.further_fields,
    )


def active_master_data(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active customers, vendors, cost centers, accounts and plants."""
    lake = Lakehouse(spark, input_dir, settings)
    records = {
        name: _get_active_records(lake, spec)
        for name, spec in MASTER_DATA_SOURCES.items()
    }
    return union_with_label("kind", records)
