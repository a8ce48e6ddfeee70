"""Tests for the privacy functions. All addresses, numbers, salts and keys are synthetic."""

import hashlib
from functools import partial

import pytest
from pyspark.sql.functions import col

from tallylake.functions import privacy
from tests.comparison import get_physical_plan

KEY, OTHER_KEY = bytes(range(32)), bytes(32)

EMAIL_MASKING_CASES = {
    "ann@example.com": "a****@example.com",
    "a@example.com": "a**@example.com",
    "a@b@example.com": "a****@example.com",
    "\U0001f95b\n@example.com": "\U0001f95b****@example.com",
    "@example.com": "@example.com",
    "nobody": "nobody",
}
PHONE_MASKING_CASES = {
    "000-12345678": "000-*****678",
    "123": "123",
    "+00 1234": "+00 *234",
    "١٢٣٤": "١٢٣٤",
}
TAX_CODE_MASKING_CASES = {
    "0000123456": "0000******",
    "0000": "0000",
    "12": "12",
    "abc\U0001f95bđ": "abc\U0001f95b*",
}


@pytest.mark.parametrize(
    ("mask", "masked"),
    [
        (privacy.mask_email, EMAIL_MASKING_CASES),
        (privacy.mask_phone, PHONE_MASKING_CASES),
        (privacy.mask_tax_code, TAX_CODE_MASKING_CASES),
    ],
)
def test_masks_pii(apply, mask, masked):
    assert apply(mask, [*masked, "", None]) == [*masked.values(), "", None]


def test_pseudonym_is_salted_sha256(apply):
    expected = hashlib.sha256("Kđ-pepper".encode()).hexdigest()
    assert apply(partial(privacy.pseudonym, salt="pepper"), ["Kđ", None]) == [
        expected,
        None,
    ]


def test_encryption_round_trip(apply):
    plaintexts = ["0000 1111", "0000 1111", " đ\U0001f95b\n", "x" * 10_000]
    ciphertexts = apply(partial(privacy.encrypt, key=KEY), [*plaintexts, "", None])

    assert ciphertexts[0] != ciphertexts[1]
    assert ciphertexts[-2:] == [None, None]
    assert apply(partial(privacy.decrypt, key=KEY), ciphertexts) == [
        *plaintexts,
        None,
        None,
    ]
    assert apply(partial(privacy.decrypt, key=OTHER_KEY), ciphertexts) == [None] * 6


def test_decrypt_returns_null_for_corrupted_ciphertext(apply):
    (ciphertext,) = apply(partial(privacy.encrypt, key=KEY), ["0000 1111"])
    corrupted = [
        ciphertext[4:],
        ciphertext[:8],
        ciphertext.swapcase(),
        "not base64!",
        "",
    ]
    assert apply(partial(privacy.decrypt, key=KEY), corrupted) == [None] * len(
        corrupted
    )


def test_keys_and_salts_do_not_leak_into_physical_plan(spark):
    text_col = col("id").cast("string")
    df = spark.range(1).select(
        privacy.encrypt(text_col, KEY), privacy.pseudonym(text_col, "pepper")
    )
    df.toArrow()

    assert KEY.hex() not in get_physical_plan(df).lower()
    assert "pepper" not in get_physical_plan(df)


def test_encrypt_rejects_invalid_key_length(apply):
    with pytest.raises(ValueError, match="16, 24 or 32"):
        apply(partial(privacy.encrypt, key=b"short"), ["x"])
