"""Row digests and seeded randomness that don't depend on partitioning or time zone."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from segue.functions.dates import epoch_micros
from segue.functions.names import column_named

FIELD_SEPARATOR = "|"
NULL_PLACEHOLDER = "~"
DIGEST_HEX_DIGITS = 15


def row_digest(fields: Sequence[StructField]) -> Column:
    """Return the first 60 bits of the serialized row's SHA-256, as a decimal that is safe to sum."""
    string_values = [
        F.coalesce(_cast_to_string(field), F.lit(NULL_PLACEHOLDER)) for field in fields
    ]
    sha256 = F.sha2(F.concat_ws(FIELD_SEPARATOR, *string_values), 256)
    return F.conv(F.substring(sha256, 1, DIGEST_HEX_DIGITS), 16, 10).cast(
        "decimal(28,0)"
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def hmac_sha256(key: str, text: Column) -> Column:
    """Return the hex HMAC (RFC 2104) of UTF-8 text. The key is recoverable from the query plan."""
    key_bytes = key.encode()
    padded_key = (
        key_bytes if len(key_bytes) <= 64 else hashlib.sha256(key_bytes).digest()
    ).ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256
    )


def _cast_to_string(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        value = epoch_micros(value)
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")
