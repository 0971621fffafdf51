"""Text helpers: safe UTF-8 decoding and literal patterns for regex functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_or_null(content: Column) -> Column:
    """Decode bytes as UTF-8, or null when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(content), F.decode(content, "UTF-8"))


def quote_regex(text: Column) -> Column:
    r"""A regex that matches ``text`` literally (``\Q...\E`` with ``\E`` escaped)."""
    return F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def quote_replacement(text: Column) -> Column:
    """Escape ``\\`` and ``$`` so ``text`` is inserted literally by regexp_replace."""
    return F.regexp_replace(text, r"([\\$])", r"\\$1")
