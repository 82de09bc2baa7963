"""Decoding the request logs: url-encoded fields and JSON bodies.

The logs carry raw query strings and bodies.  These helpers turn them into
typed columns without leaving the JVM: url-encoded text is split on ``&``,
keys and values are decoded (``+`` and ``%XX`` as UTF-8) and a repeated key
keeps its last value; JSON bodies are parsed once into a VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _decode(c: Column) -> Column:
    # Undecodable percent sequences are kept as text with '+' read as a space.
    return F.coalesce(F.try_url_decode(c), F.regexp_replace(c, r"\+", " "))


def form_pairs(encoded: Column) -> Column:
    """array<struct<k,v>> of the decoded pairs of url-encoded text, in order."""
    pieces = F.filter(F.split(F.coalesce(encoded, F.lit("")), "&"), lambda p: p != "")

    def pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        key = F.when(eq > 0, F.substring(p, F.lit(1), eq - 1)).otherwise(p)
        val = F.when(eq > 0, F.substring(p, eq + 1, F.length(p))).otherwise(F.lit(""))
        return F.struct(_decode(key).alias("k"), _decode(val).alias("v"))

    return F.transform(pieces, pair)


def pair_value(pairs: Column, name: str) -> Column:
    """Value of the last pair named ``name``; NULL when the key is absent."""
    hits = F.filter(pairs, lambda e: e["k"] == F.lit(name))
    return F.try_element_at(hits, F.lit(-1))["v"]


def pair_map(pairs: Column, keys: list[str]) -> Column:
    """map<string,string> of the listed keys present in ``pairs``; a repeated key keeps its last value."""
    wanted = F.filter(pairs, lambda e: e["k"].isin(keys))
    empty = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    return F.aggregate(
        wanted, empty,
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, v: k != e["k"]), F.create_map(e["k"], e["v"])))


def param(encoded: Column, name: str) -> Column:
    """Decoded value of the last ``name=`` pair of url-encoded text; NULL when absent.

    One regular expression per parameter (compiled once, run in generated
    code): the greedy prefix makes the match land on the key's last
    occurrence; a key without ``=`` has the empty value.
    """
    import re
    pattern = r"^(?:.*&)?" + re.escape(name) + r"(=[^&]*)?(?:&.*)?$"
    present = F.coalesce(encoded.rlike("(?s)" + pattern), F.lit(False))
    raw = F.regexp_replace(F.regexp_extract(encoded, "(?s)" + pattern, 1), "^=", "")
    return F.when(present, _decode(raw))


def with_query_params(df: DataFrame, names: list[str], source: str = "query_string") -> DataFrame:
    """Add one column ``p_<name>`` per url-encoded parameter of ``source`` (NULL when absent)."""
    return df.select("*", *[param(F.col(source), n).alias(f"p_{n}") for n in names])


# ---------------------------------------------------------------- JSON bodies

def parse_body(body: Column) -> Column:
    """VARIANT of a JSON body; NULL when it does not parse."""
    return F.try_parse_json(body)


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_json_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def json_text(v: Column, path: str) -> Column:
    """Text of a JSON member (strings as-is, numbers in their decimal form); NULL when absent or null."""
    return F.try_variant_get(v, path, "string")


def json_member(v: Column, path: str) -> Column:
    """VARIANT of a member; SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_present(v: Column, path: str) -> Column:
    """True when the member exists and is not JSON null."""
    m = json_member(v, path)
    return m.isNotNull() & ~F.is_variant_null(m)


def json_nonempty_object(v: Column) -> Column:
    """True for a JSON object with at least one member."""
    return is_json_object(v) & (F.schema_of_variant(v) != F.lit("OBJECT<>"))


def json_nonempty_container(v: Column) -> Column:
    """True for a JSON object with members or a list with elements."""
    s = F.schema_of_variant(v)
    n_items = F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0))
    return F.coalesce((s.startswith("OBJECT") & (s != "OBJECT<>")) | (s.startswith("ARRAY") & (n_items > 0)),
                      F.lit(False))


def content_is_json(content_type: Column) -> Column:
    return F.coalesce(F.lower(content_type).contains("application/json"), F.lit(False))


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id; replayed deliveries are identical copies."""
    return df.dropDuplicates(["request_id"])


def write_requests_for(df: DataFrame, metodo: str, endpoint: str) -> DataFrame:
    return distinct_requests(df.where((F.col("metodo") == metodo) & (F.col("endpoint") == endpoint)))
