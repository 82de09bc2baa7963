"""Plain-Python statements of the search rules, for checking the Spark plans on small data."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation
from urllib.parse import unquote_plus

PHP_WS = " \t\n\r\0\x0b"
NUMERIC = re.compile(r"^[ \t\n\r\x0b\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\f]*$")


def params(qs: str | None) -> dict:
    out = {}
    for piece in (qs or "").split("&"):
        if not piece:
            continue
        k, _, v = piece.partition("=")
        out[unquote_plus(k)] = unquote_plus(v)
    return out


def php_trim(s):
    return None if s is None else s.strip(PHP_WS)


def int_or_null(s):
    if s is None or not NUMERIC.match(s):
        return None
    try:
        return int(Decimal(s.strip(" \t\n\r\x0b\f")))
    except InvalidOperation:
        return None


def leading_int(s):
    m = re.match(r"^[ \t\n\r\x0b\f]*([+-]?[0-9]+)", s or "")
    return int(m.group(1)) if m else 0


def like_contains(value, phrase) -> bool:
    if value is None:
        return False
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in phrase.lower())
    return re.fullmatch(".*" + rx + ".*", value.lower(), re.DOTALL) is not None


def newest_key(u):
    return (u["created_at"] is None, -(u["created_at"].timestamp() if u["created_at"] else 0), -u["id"])


def updated_key(u):
    return (u["updated_at"] is None, -(u["updated_at"].timestamp() if u["updated_at"] else 0), -u["id"])
