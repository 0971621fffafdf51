"""Base64 payloads as the service sends them: standard alphabet, no line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def to_base64(content: Column) -> Column:
    """Standard base64 text of bytes, without the line breaks Spark inserts."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")


def is_base64(payload: Column) -> Column:
    """Strict check: standard alphabet, padded to a multiple of four characters."""
    return payload.rlike(_BASE64)


def from_base64(payload: Column) -> Column:
    """Decoded bytes of a strictly valid payload, else null."""
    return F.when(is_base64(payload), F.unbase64(payload))
