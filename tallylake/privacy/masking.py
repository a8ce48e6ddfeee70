"""PII-masked copies of tables for non-production environments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.functions.privacy import mask_email, mask_phone, mask_tax_code, pseudonym
from tallylake.lakehouse import Lakehouse
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import live_rows
from tallylake.silver.tables import CUSTOMERS

# Spark redacts config values from its logs when the key contains "secret".
SALT_OPTION = "spark.tallylake.masking.secretSalt"


def mask_pii(df: DataFrame, environment: str, salt: str) -> DataFrame:
    """Mask whichever of the four PII columns are present, except in production."""
    if environment == "production":
        return df
    masks = {
        "customer_id": partial(pseudonym, salt=salt),
        "email": mask_email,
        "phone": mask_phone,
        "tax_code": mask_tax_code,
    }
    pii_cols = [name for name in df.columns if name.lower() in masks]
    return df.withColumns({name: masks[name.lower()](col(name)) for name in pii_cols})


def mask_customer_pii(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    environment: str = "development",
) -> DataFrame:
    """Return the customer master with PII masked and IDs pseudonymized but still joinable.

    The salt comes from the settings, falling back to ``spark.tallylake.masking.secretSalt``.
    """
    lake = Lakehouse(spark, input_dir, settings)
    salt = lake.settings.masking_salt or spark.conf.get(SALT_OPTION, None)
    if not salt and environment != "production":
        raise ValueError(
            f"Set {SALT_OPTION}: without a secret salt, hashed ids can be guessed"
        )
    base_cols = ("customer_id", "customer_name", "customer_type", "province")
    customers = live_rows(lake, CUSTOMERS, *base_cols, "email", "phone", "tax_code")
    return mask_pii(customers, environment, salt)
