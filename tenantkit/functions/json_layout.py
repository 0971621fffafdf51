"""JSON text in one uniform layout, made from the tokens of the text.

Values are never turned into objects, so the order of members, repeated names
and long numbers stay as they are. Accepts the relaxations of definition files:
a byte-order mark, comments, single quotes and bare names. The text must be
known to be readable; only its layout is changed here.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tenantkit.functions.shipping import ship_by_value

ship_by_value(__name__)

_TOKEN = re.compile(r"""[\s﻿]+|//[^\r\n]*|/\*.*?\*/|([{}\[\],:])|"((?:[^"\\]|\\.)*)"|'((?:[^'\\]|\\.)*)'|((?:[^\s{}\[\],:"'/]|/(?![/*]))+)""", re.DOTALL)
_ESCAPE = re.compile(r"\\(?:u([0-9a-fA-F]{4})|(.))", re.DOTALL)
_ESCAPED = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
_HALF_PAIR = re.compile("[\ud800-\udfff]")
_VALUE = re.compile(r"-?[0-9].*|true|false|null", re.DOTALL)


def _string(content: str) -> str:
    """A string or name in double quotes; only what JSON demands is escaped, and halves of surrogate pairs."""
    if "\\" in content:
        content = _ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else _ESCAPED.get(m[2], m[2]), content)
        content = content.encode("utf-16", "surrogatepass").decode("utf-16", "surrogatepass") if _paired(content) else content
    return _HALF_PAIR.sub(lambda m: f"\\u{ord(m[0]):04x}", json.dumps(content, ensure_ascii=False))


def _paired(text: str) -> bool:
    return re.search("[\ud800-\udbff][\udc00-\udfff]", text) is not None


def layout_json(text: str, indent: int | None = None) -> str:
    """``text`` on a single line without blanks, or with every member and element on a line of its own."""
    out: list[str] = []
    depth, opened = 0, False  # opened: the last token opened an object or array
    kinds: list[str] = []
    name_next = False
    for token in _TOKEN.finditer(text):
        mark, double, single, bare = token.groups()
        if mark is None and double is None and single is None and bare is None:
            continue
        if mark in ("}", "]"):
            depth -= 1
            kinds.pop()
            if indent is not None and not opened:
                out.append("\n" + " " * (indent * depth))
            out.append(mark)
            opened = name_next = False
            continue
        if opened and indent is not None:
            out.append("\n" + " " * (indent * depth))
        opened = False
        if mark in ("{", "["):
            out.append(mark)
            kinds.append(mark)
            depth, opened, name_next = depth + 1, True, mark == "{"
        elif mark == ",":
            out.append("," if indent is None else ",\n" + " " * (indent * depth))
            name_next = kinds[-1] == "{"
        elif mark == ":":
            out.append(":" if indent is None else ": ")
            name_next = False
        elif bare is not None and not name_next and _VALUE.fullmatch(bare):
            out.append(bare)
        else:
            out.append(_string(next(x for x in (double, single, bare) if x is not None)))
    return "".join(out)


def json_layout(text: Column, indent: int | None = None) -> Column:
    """``layout_json`` of a column; null stays null."""

    def lay_out(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else layout_json(t, indent))

    return pandas_udf(lay_out, "string")(text)
