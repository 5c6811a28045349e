"""Scalar column expressions over text, SKUs, URLs and prices.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, the set Python's str.strip removes:
# Java's Unicode \s plus the four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Anything but ASCII digits and the dot; what price cleaning deletes.
_NOT_PRICE_CHAR = r"[^0-9.]"
# The query string of a URL: after the first '?', up to any '#'.
_QUERY = r"^[^?#]*\?([^#]*)"
# A '%' that does not start a two-digit hex escape; it is kept as a literal.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tab, newline, no-break space...)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def normalize_sku(c: Column | str) -> Column:
    """Delete every hyphen and space; case and other characters are kept."""
    return F.translate(col_(c), "- ", "")


def build_url(base: str, part: Column | str) -> Column:
    """Plain concatenation of a base and a relative part, without resolution."""
    return F.concat(F.lit(base), col_(part))


def fill_url_template(template: Column | str, value: Column | str) -> Column:
    """Replace every '{}' of a URL template with ``value``, without escaping."""
    return F.replace(col_(template), F.lit("{}"), col_(value))


def parse_price(c: Column | str) -> Column:
    """Delete all but ASCII digits and dots, then read a double; NULL if that fails."""
    cleaned = F.regexp_replace(col_(c), _NOT_PRICE_CHAR, "")
    return cleaned.try_cast("double")


def _decode_percent(c: Column, plus_is_space: bool) -> Column:
    guarded = F.regexp_replace(c, _STRAY_PERCENT, "%25")
    if not plus_is_space:
        guarded = F.replace(guarded, F.lit("+"), F.lit("%2B"))
    return F.url_decode(guarded)


def query_param(url: Column | str, name: str) -> Column:
    """First non-empty value of query parameter ``name``, still encoded; NULL if none."""
    query = F.regexp_extract(col_(url), _QUERY, 1)
    pattern = r"(?:^|&)" + name + r"=([^&]+)"
    value = F.regexp_extract(query, pattern, 1)
    return F.when(value != "", value)


def product_number_from_url(url: Column | str) -> Column:
    """The ``pn`` query value decoded twice ('+' is a space the first time only); '' if absent.

    A '%' that does not start an escape stays a literal '%'.
    """
    raw = query_param(url, "pn")
    once = _decode_percent(raw, plus_is_space=True)
    twice = _decode_percent(once, plus_is_space=False)
    return F.coalesce(twice, F.lit(""))


def disambiguate_name(description: Column | str, sku: Column | str, is_duplicate: Column) -> Column:
    """``description - sku`` for a duplicate (NULL if either part is NULL), else the description."""
    d = col_(description)
    suffixed = F.concat(d, F.lit(" - "), col_(sku))
    return F.when(is_duplicate, suffixed).otherwise(d)


def url_host(url: Column | str) -> Column:
    """Text between '://' and the next '/', as written."""
    return F.regexp_extract(col_(url), r"://([^/]*)", 1)


def repair_latin1_mojibake(c: Column | str) -> Column:
    """Undo UTF-8 text that was read as Latin-1.

    Returns a struct (repaired, changed).  A value is repaired only when every
    character is at most U+00FF, at least one is above U+007F, and the bytes
    those characters stand for are valid UTF-8.
    """
    s = col_(c)
    latin1_only = s.rlike(r"^[\x00-\xff]*\z")
    has_high = s.rlike(r"[\x80-\xff]")
    raw = F.encode(s, "ISO-8859-1")
    as_utf8 = raw.cast("string")
    candidate = latin1_only & has_high
    ok = F.when(candidate, F.is_valid_utf8(F.when(candidate, as_utf8)))
    changed = F.coalesce(ok, F.lit(False))
    repaired = F.when(changed, F.decode(F.when(changed, raw), "UTF-8")).otherwise(s)
    return F.struct(repaired.alias("repaired"), changed.alias("changed"))
