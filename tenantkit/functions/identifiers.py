"""Recognise platform identifiers (UUIDs) in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_identifier(text: Column) -> Column:
    """True when ``text`` is a UUID in any of the accepted spellings.

    Every ``urn:`` and then every ``uuid:`` is removed, then braces at both
    ends, then every hyphen; what is left must be exactly 32 hex digits in
    any case. Null stays null.
    """
    s = F.replace(text, F.lit("urn:"), F.lit(""))
    s = F.replace(s, F.lit("uuid:"), F.lit(""))
    s = F.regexp_replace(s, r"^[{}]+|[{}]+\z", "")
    s = F.replace(s, F.lit("-"), F.lit(""))
    return s.rlike(r"^[0-9a-fA-F]{32}\z")
