"""Secrets in texts: known token shapes, and literals assigned to sensitive names.

Three base shapes are always reported: ``assign`` (a keyword, a separator
and a value of 8 or more characters), ``access`` (access-key ids) and
``hex`` (runs of 32 or more hexadecimal digits).

On top, source code and configuration lines are read as assignments.  Each
gives a target name and a right-hand side: quoted literals and names joined
by ``+``, or an unquoted value as configuration files have them.  Names that
stand for literals are resolved, so ``k = "..."`` followed by
``db_password = k`` reports the literal of ``k``.
A literal counts as a secret (kind ``literal``) when the sensitivity of its
target name and its own randomness together reach a threshold.  Literals
that lie within the value of a base shape are not reported again; longer ones
are, so that no part of them stays when values are blanked.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import read_table

#: Base shapes in the order that settles ties; the group holds the secret itself.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"(AKIA[A-Z0-9]{12,})")
HEX = re.compile(r"([0-9a-f]{32,})")
KINDS = ("assign", "access", "hex", "literal")
#: Words that every ``assign`` match holds.
KEYWORDS = ("passw", "secret", "token", "api")

#: Sensitivity of the words that target names are made of.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "key": 0.5, "signing": 0.4, "access": 0.4,
}
#: Placeholders that are no secrets.
PLACEHOLDER = re.compile(r"(?i)^(?:changeme|example|placeholder|none|null|true|false|your[_-].*|x+|\*+|<.*>|\$\{.*\})$")

_NAME = r"""["']?([A-Za-z_][A-Za-z0-9_.\-]{0,80})["']?[ \t]*(?::=|=>|=(?!=)|:(?!:))"""
_TARGET = re.compile(rf"(?:^|(?<=[\s;,{{(])){_NAME}[ \t]*", re.M)
_OPERAND = r"""(?:"[^"\n]*"|'[^'\n]*'|[A-Za-z_][A-Za-z0-9_.]*)"""
_SUM = re.compile(rf"{_OPERAND}(?:[ \t]*\+[ \t]*{_OPERAND})*")
_PART = re.compile(r""""([^"\n]*)"|'([^'\n]*)'|([A-Za-z_][A-Za-z0-9_.]*)""")
#: An unquoted value ends at white space or where the next assignment of a compact list begins.
_BARE = re.compile(rf"""(?!["'])(?:(?![;,{{(]{_NAME})\S)+""")
#: A function call or an element of a table: code that yields a value, not a value.
_CALL = re.compile(r"""[A-Za-z_][A-Za-z0-9_.]*(?:\([^()\n]*(?:\(|\)(?=[\s.,;()\[\]}]|$))|\[[^\[\]\n]*(?:\[|\](?=[\s.,;()\[\]}]|$)))""")
_BRACKETS = {")": "(", "]": "[", "}": "{"}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_THRESHOLD = 1.2
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,value_end:bigint>>"


def name_sensitivity(name: str) -> float:
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return max(sum(NAME_WEIGHTS.get(p, 0.0) for p in parts), NAME_WEIGHTS.get("".join(parts), 0.0))


def literal_randomness(value: str) -> float:
    """0 for prose, words and placeholders; up to 1 for long mixed strings."""
    if len(value) < 8 or " " in value or PLACEHOLDER.match(value):
        return 0.0
    entropy = -sum(c / len(value) * math.log2(c / len(value)) for c in Counter(value).values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * min(1.0, 0.25 + 0.25 * classes)


def _bare_end(text: str, start: int, end: int) -> int:
    """The end of an unquoted value without separators, quotes and brackets that close something around it."""
    unopened = {c: text.count(c, start, end) - text.count(o, start, end) for c, o in _BRACKETS.items()}
    while end > start and ((c := text[end - 1]) in ",;\"'`" or unopened.get(c, 0) > 0):
        if c in unopened:
            unopened[c] -= 1
        end -= 1
    return end


def assigned_literals(text: str) -> list[tuple[float, int, int]]:
    """(sensitivity, start, end) of each literal: that of the most sensitive name it reaches, directly or through others.

    An unquoted value is a literal unless it is made of names that stand for
    literals, or is a call.
    """
    if "=" not in text and ":" not in text:
        return []
    # One entry for each assignment: sensitivity, own literals, and the earlier assignments it reads.
    weights: list[float] = []
    own: list[list[tuple[int, int]]] = []
    read: list[set[int]] = []
    latest: dict[str, int] = {}
    at = 0
    while m := _TARGET.search(text, at):
        start = at = m.end()
        total = _SUM.match(text, start)
        parts = list(_PART.finditer(text, start, total.end())) if total else []
        spans = [p.span(1 if p[1] is not None else 2) for p in parts if p[3] is None]
        known = {latest[p[3]] for p in parts if p[3] in latest}
        bare = _BARE.match(text, start)
        end = _bare_end(text, start, bare.end()) if bare else start
        if spans or known and total.end() >= end:
            at = total.end()
        else:
            known = set()
            if end > start and not _CALL.match(text, start):
                spans = [(start, end)]
        if spans or known:
            latest[m[1]] = len(weights)
            weights.append(name_sensitivity(m[1]))
            own.append(spans)
            read.append(known)
    for i in range(len(weights) - 1, -1, -1):
        for j in read[i]:
            weights[j] = max(weights[j], weights[i])
    return [(w, s, e) for w, spans in zip(weights, own) for s, e in spans]


def find_secrets(text: str | None) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, value start, value end) in code points, by start and then in the order of ``KINDS``."""
    text = text or ""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [("assign", *m.span(), *m.span(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), *m.span(1)) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), *m.span(1)) for m in HEX.finditer(text)]
    values = sorted((s, e) for _, _, _, s, e in found)
    furthest = list(accumulate((e for _, e in values), max, initial=0))  # the last end among the first i values
    covered = lambda s, e: furthest[bisect(values, (s, len(text)))] >= e
    literals = {(s, e) for weight, s, e in assigned_literals(text) if weight and not covered(s, e)
                and (randomness := literal_randomness(text[s:e])) > 0 and weight + randomness >= _THRESHOLD}
    found += [("literal", s, e, s, e) for s, e in literals]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column) -> Column:
    """The findings of ``find_secrets`` as an array of structs."""
    @pandas_udf(_SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end", "value_start", "value_end")
        return pd.Series([[dict(zip(keys, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return spans(text)


def blank_secrets(text: str | None) -> str | None:
    """The text with every secret value replaced by ``[REDACTED]``; null stays null."""
    if text is None:
        return None
    out, at = [], 0
    for s, e in sorted((s, e) for _, _, _, s, e in find_secrets(text)):
        if s >= at:
            out += [text[at:s], "[REDACTED]"]
        at = max(at, e)
    return "".join([*out, text[at:]]) if out else text


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row; a null or empty text has no spans."""
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with the secrets in its texts blanked; where a text changes, its stored length follows."""
    @pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([blank_secrets(t) for t in texts], dtype=object)

    out = docs.withColumn("_redacted_text", redacted(F.col(text_col)))
    if length_col is not None:
        new = F.length("_redacted_text").cast(docs.schema[length_col].dataType)
        out = out.withColumn(length_col, F.when(F.col("_redacted_text") != F.col(text_col), new).otherwise(F.col(length_col)))
    return out.withColumn(text_col, F.col("_redacted_text")).drop("_redacted_text")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by base shape, a digest of the base spans, and all spans."""
    found = scan(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
