"""Normalize, mask and pseudonymize emails and names."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat, expr, lower, sha2, trim, unhex, when

# Emails that staff enter when a guest provides none; they must not link unrelated customers.
PLACEHOLDER_EMAILS = ("none@none.com", "noemail@apexvenue.invalid")

_SHA256_BLOCK_BYTES = 64


def normalize_email(column: str) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(column))


def usable_email_or_null(
    column: str, placeholders: Sequence[str] = PLACEHOLDER_EMAILS
) -> Column:
    """Return the normalized email, or null if it is empty or a placeholder. Syntax is not validated."""
    normalized = normalize_email(column)
    return when(~normalized.isin("", *placeholders), normalized)


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` in lowercase, or return null if either is null or empty."""
    return expr("lower(concat(nullif(first_name, ''), ' ', nullif(last_name, '')))")


def mask_name(column: str) -> Column:
    """Mask a name as its initial followed by asterisks, or return null if it is null or empty."""
    return expr(f"concat(left(nullif({column}, ''), 1), '***')")


def hmac_sha256(spark: SparkSession, column: str | Column, secret: str) -> Column:
    """Compute the hex-encoded HMAC-SHA256 (RFC 2104) of a string column.

    The padded keys are passed as scalar subqueries instead of literals to keep them out of printed query plans and
    event logs.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def build_padded_key(mask: int) -> Column:
        padded_key = bytes(
            byte ^ mask for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0")
        )
        return spark.createDataFrame(pa.table({"pad": [padded_key]})).scalar()

    message = col(column) if isinstance(column, str) else column
    inner_hash = unhex(
        sha2(concat(build_padded_key(0x36), message.cast("binary")), 256)
    )
    return sha2(concat(build_padded_key(0x5C), inner_hash), 256)
