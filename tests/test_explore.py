"""Tests for querying, previewing, exporting, masking and encrypting stored tables."""

import pytest

from tallylake import Settings
from tallylake.explore.browse import silver_csv_export
from tallylake.explore.sql import QueryError, adhoc_sql
from tallylake.privacy.encryption import decrypt_column, encrypt_bank_accounts
from tallylake.privacy.masking import SALT_OPTION, mask_customer_pii, mask_pii
from tests.comparison import values


def test_sql_returns_same_rows_from_store_and_bronze(refreshed):
    expected = [("2025-03", 301, 140, 300, None)]
    assert values(refreshed.run(adhoc_sql)) == expected
    assert values(refreshed.run_once(adhoc_sql)) == expected


def test_sql_supports_ctes_comments_and_trailing_semicolon(refreshed):
    statement = """
        WITH owing AS (SELECT customer_id FROM Gold_AR_Aging) -- any case will do
        SELECT email FROM silver_customers JOIN owing USING (customer_id);
    """
    assert values(refreshed.run(adhoc_sql, statement=statement)) == [
        ("shop@example.com",)
    ]


@pytest.mark.parametrize(
    ("statement", "hint"),
    [
        ("SELECT * FROM invoices", "The tables are: .*silver_receivables"),
        ("SELECT emial FROM silver_customers", "Did you mean.*email"),
        ("SELECT FROM WHERE (", "Syntax error"),
        ("DROP VIEW silver_customers", "Syntax error"),
        ("INSERT OVERWRITE gold_ar_aging SELECT 1", "Syntax error"),
        ("SELECT Reflect('java.lang.Math', 'abs', -3)", "word Reflect"),
        ("SELECT `try_reflect`('java.lang.Math', 'abs', -3)", "word try_reflect"),
        (
            "SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', -3)",
            "word IDENTIFIER",
        ),
        ("SELECT TRANSFORM (id) USING /* */ 'true' FROM range(1)", "word USING"),
        ("SELECT '${spark.master}'", "may not contain"),
        ("SELECT * FROM parquet.`/some/path`", "The tables are"),
    ],
)
def test_invalid_and_unsafe_statements_raise_readable_error(refreshed, statement, hint):
    with pytest.raises(QueryError, match=hint) as exc_info:
        refreshed.run(adhoc_sql, statement=statement)
    assert "\n" not in str(exc_info.value)


@pytest.mark.parametrize("table", ["quarantine_general_ledger"])
def test_csv_export_is_lossless(refreshed, table):
    expected_df = refreshed.run(adhoc_sql, statement=f"SELECT * FROM {table}")
    assert values(refreshed.run(silver_csv_export, table=table)) == values(expected_df)


def test_masking_keeps_tables_joinable_and_is_skipped_in_production(
    refreshed, set_option
):
    unsalted = refreshed.settings(masking_salt=None)
    for settings in (unsalted, Settings()):
        with pytest.raises(ValueError, match=SALT_OPTION):
            refreshed.run(mask_customer_pii, settings)
    unmasked_df = refreshed.run(mask_customer_pii, unsalted, environment="production")
    assert values(unmasked_df, "customer_id", "email") == [("K1", "shop@example.com")]

    # Dummy salt for testing only.
    set_option(SALT_OPTION, "pepper")
    invoices_df = refreshed.run(adhoc_sql, statement="TABLE silver_receivables").filter(
        "ar_id = 1"
    )
    masked_invoices_df = mask_pii(invoices_df, "test", "pepper")
    joined_df = refreshed.run(mask_customer_pii, unsalted).join(
        masked_invoices_df, "customer_id"
    )
    assert values(joined_df, "ar_id", "email") == [(1, "s****@example.com")]


def test_bank_accounts_are_stored_without_plaintext_or_encryption_key(refreshed):
    # Dummy key for testing only.
    key = b"0123456789abcdef"
    encrypted_df = refreshed.run(encrypt_bank_accounts, key=key)

    assert values(decrypt_column(encrypted_df, "cipher_text", key)) == [
        ("V1", "0000 1111", True)
    ]
    files = refreshed.store_dir.glob("derived/vendor_bank_accounts/*")
    stored_bytes = b"".join(file.read_bytes() for file in files)
    assert b"V1" in stored_bytes
    assert key not in stored_bytes and b"0000 1111" not in stored_bytes
