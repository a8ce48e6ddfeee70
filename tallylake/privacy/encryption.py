"""Encrypt sensitive columns for storage and decrypt them with the same key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallylake.functions.privacy import decrypt, encrypt
from tallylake.lakehouse import Lakehouse
from tallylake.plans.exclusive import overwrite_with_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import live_rows
from tallylake.silver.tables import VENDORS


def encrypt_column(df: DataFrame, column: str, key: bytes) -> DataFrame:
    """Replace a string column with its ciphertext."""
    return df.withColumn(column, encrypt(col(column), key))


def decrypt_column(
    df: DataFrame, column: str, key: bytes, output_col: str | None = None
) -> DataFrame:
    """Decrypt a ciphertext column. Values that cannot be decrypted become null.

    Args:
        output_col: The column for the plaintext. Defaults to overwriting the ciphertext column.
    """
    return df.withColumn(output_col or column, decrypt(col(column), key))


def encrypt_bank_accounts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, *, key: bytes
) -> DataFrame:
    """Encrypt and store the bank accounts of non-deleted vendors, and return the stored rows.

    Args:
        key: An AES key of 16, 24 or 32 bytes. It is never stored.
    """
    lake = Lakehouse(spark, input_dir, settings)
    accounts = live_rows(lake, VENDORS, "vendor_id", "bank_account")
    encrypted = encrypt_column(accounts, "bank_account", key).toDF(
        "vendor_id", "cipher_text"
    )
    stored = overwrite_with_lock(lake, "derived", "vendor_bank_accounts", encrypted)
    return stored.withColumn("is_encrypted", isnotnull("cipher_text"))
