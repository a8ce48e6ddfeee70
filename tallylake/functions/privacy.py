"""PII masking and authenticated encryption for string columns."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    concat,
    length,
    lit,
    regexp_replace,
    rpad,
    sha2,
    substring,
    translate,
    try_aes_decrypt,
    try_to_binary,
    when,
)

from tallylake.operators.frames import create_local_df

_KEY_SIZES = (16, 24, 32)

# Each ciphertext includes a 12-byte initialization vector (IV) and a 16-byte authentication tag.
_CIPHER_OVERHEAD = 28


def pseudonym(identifier: Column, salt: str) -> Column:
    """Hash an ID with salted SHA-256. The hash is deterministic, so masked tables stay joinable."""
    return sha2(
        concat(identifier.cast("string"), _secret_column(f"-{salt}", "string")), 256
    )


def mask_email(email: Column) -> Column:
    """Mask an email address, keeping the first character and everything from the last ``@`` on."""
    masked = regexp_replace(email, r"(?s)^(.).+(?=@[^@]*+\z)", "$1****")
    return regexp_replace(masked, r"(?s)^(.)(?=@[^@]*+\z)", "$1**")


def mask_phone(phone: Column) -> Column:
    """Mask all but the last three digits in each sequence of consecutive digits."""
    return regexp_replace(phone, "[0-9](?=[0-9]{3})", "*")


def mask_tax_code(code: Column) -> Column:
    """Mask all but the first four characters."""
    return rpad(substring(code, 1, 4), length(code), "*")


def encrypt(text: Column, key: bytes) -> Column:
    """Encrypt to Base64 using AES-GCM with a new random IV. Null or empty text returns null."""
    encrypted = aes_encrypt(
        when(text != "", text).cast("binary"), _aes_key(key), lit("GCM")
    )
    return translate(base64(encrypted), "\r\n", "")


def decrypt(cipher_text: Column, key: bytes) -> Column:
    """Return the plaintext, or null if the key is wrong or the ciphertext is corrupted."""
    encrypted = try_to_binary(cipher_text, lit("base64"))
    payload = when(length(encrypted) > _CIPHER_OVERHEAD, encrypted)
    return try_aes_decrypt(payload, _aes_key(key), lit("GCM")).cast("string")


def _aes_key(key: bytes) -> Column:
    if len(key) not in _KEY_SIZES:
        raise ValueError(f"An AES key has 16, 24 or 32 bytes, not {len(key)}")
    return _secret_column(key, "binary")


def _secret_column(value: str | bytes, data_type: str) -> Column:
    """Wrap a secret in a scalar subquery, as a literal would leak into plans and the event log."""
    return create_local_df(
        SparkSession.active(), [[value]], f"secret {data_type}"
    ).scalar()
