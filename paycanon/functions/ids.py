"""Deterministic identifiers: the same input gives the same id on every run and executor."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    conv,
    lpad,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

# Base-32 alphabets: the one ``conv`` outputs, and Crockford's, which ULIDs use.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_CROCKFORD_DIGITS = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"

# ``conv`` is limited to 64 bits, so split the 128 bits into 8 + 60 + 60: (hex start, hex length, output width).
_ULID_SEGMENTS = ((1, 2, 2), (3, 15, 12), (18, 15, 12))

_SHA256_BLOCK_BYTES = 64


def short_hash(text: Column | str) -> Column:
    """Return the first 16 hex digits of the text's SHA-256."""
    return substring(sha2(text, 256), 1, 16)


def ulid(hex_digest: Column | str) -> Column:
    """Encode the first 128 bits of a hex digest as 26 Crockford base-32 digits."""
    segments = [
        lpad(conv(substring(hex_digest, start, length), 16, 32), width, "0")
        for start, length, width in _ULID_SEGMENTS
    ]
    return translate(concat(*segments), _CONV_DIGITS, _CROCKFORD_DIGITS)


def hmac_sha256(spark: SparkSession, key: bytes, text: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of the text."""
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad = _masked_literal(spark, bytes(byte ^ 0x36 for byte in padded_key))
    outer_pad = _masked_literal(spark, bytes(byte ^ 0x5C for byte in padded_key))
    inner_hash = unhex(sha2(concat(inner_pad, text.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)


def _masked_literal(spark: SparkSession, value: bytes) -> Column:
    """Wrap a constant in a scalar subquery so it is not printed in query plans and event logs."""
    return spark.sql("VALUES (:value)", {"value": value}).scalar()


def row_digest(schema: StructType) -> Column:
    """Return the hex SHA-256 of the schema's columns. Digests match only if rows are null-safe equal."""
    values = (
        unix_micros(f.name).alias(f.name) if f.dataType == TimestampType() else f.name
        for f in schema
    )
    return sha2(to_json(struct(*values)), 256)
