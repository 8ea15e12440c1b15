"""Compact binary encoding of string IDs, for shuffles that only compare them for equality.

IDs are often hexadecimal hashes, which the fast shuffle compression codec cannot compress.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    unhex,
    when,
)

_DIGITS, _TEXT = b"\x00", b"\x01"


def pack_id(column_name: str) -> Column:
    """Encode any string column as binary, preserving equality but not sort order.

    Distinct strings never collide. Lowercase hex strings take one byte per pair of digits, and
    null stays null.
    """
    text = col(column_name)
    hex_bytes = unhex(column_name)
    packed_hex = concat(lit(_DIGITS), hex_bytes)
    packed_text = concat(lit(_TEXT), text.cast("binary"))
    return when(_to_lower_hex(hex_bytes) == text, packed_hex).otherwise(packed_text)


def unpack_id(column_name: str) -> Column:
    """Decode a column encoded by `pack_id` back to the original string."""
    type_tag = substring(column_name, 1, 1)
    payload = substr(column_name, lit(2))
    return when(type_tag == lit(_DIGITS), _to_lower_hex(payload)).otherwise(
        payload.cast("string")
    )


def _to_lower_hex(value: Column) -> Column:
    return lower(F.hex(value))
