"""Name and URL expressions.

URL rules are textual on purpose: a profile link is recognised by the
``/in/`` path marker, the query string is cut at the first ``?`` and a
site-relative path gets the base URL in front.  Case, fragments and trailing
slashes are kept, so they make different URLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inboxsweep.schemas import DEFAULT_BASE_URL, UNICODE_WHITESPACE

# A Java regex character class holding the same white space as UNICODE_WHITESPACE.
_WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE) + "]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space from both ends (Spark's ``trim`` strips only spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return trim_unicode(F.regexp_replace(_col(c), _WS_CLASS + "+", " "))


def utf16_length(c: Column | str) -> Column:
    """Length of a string in UTF-16 code units (an astral character counts twice)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null when either part is null.  No trimming."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalize_profile_url(href: Column | str, base_url: str = DEFAULT_BASE_URL) -> Column:
    """A profile URL, or null.

    Valid when the text contains ``/in/`` and starts with ``/`` or ``http``.
    The part from the first ``?`` is cut; a ``/`` path gets ``base_url`` in front.
    """
    h = _col(href)
    cut = F.substring_index(h, "?", 1)
    valid = h.contains("/in/") & (h.startswith("/") | h.startswith("http"))
    absolute = F.when(cut.startswith("/"), F.concat(F.lit(base_url), cut)).otherwise(cut)
    return F.when(valid, absolute)


def card_url(href: Column | str, base_url: str = DEFAULT_BASE_URL) -> Column:
    """The raw URL of a result card: cut at ``?``, a ``/`` path made absolute, nothing checked."""
    cut = F.substring_index(_col(href), "?", 1)
    return F.when(cut.startswith("/"), F.concat(F.lit(base_url), cut)).otherwise(cut)


def card_name(text: Column | str) -> Column:
    """Link text cut before its first bullet and trimmed."""
    return trim_unicode(F.substring_index(_col(text), "•", 1))


def clean_profile_name(text: Column | str) -> Column:
    """First line, trimmed, then cut before a bullet and trimmed; null or empty gives ''."""
    first_line = trim_unicode(F.substring_index(_col(text), "\n", 1))
    return F.coalesce(trim_unicode(F.substring_index(first_line, "•", 1)), F.lit(""))


def card_location(third_paragraph: Column | str) -> Column:
    """Location line of a card: white space collapsed, 'Unknown' when missing or empty."""
    return F.coalesce(F.nullif(collapse_whitespace(third_paragraph), F.lit("")), F.lit("Unknown"))
