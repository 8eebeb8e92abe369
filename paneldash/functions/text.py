"""Column expressions on text: missing markers, Unicode trimming, labels, search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, written as one regex class that Java
# regular expressions and RE2 read the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_REGEX_SPECIALS = set("\\^$.|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Escape ``text`` so a regular expression matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in text)


def _edge_is_space(c: Column) -> Column:
    spaces = list(WHITESPACE_CHARS)
    return F.substring(c, 1, 1).isin(spaces) | F.substring(c, -1, 1).isin(spaces)


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Most values have none, so the character-set trim only runs when the
    first or last character is white space.
    """
    return F.when(_edge_is_space(c), F.btrim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def is_blank(c: Column) -> Column:
    """True for empty text or text made only of white space."""
    spaces = list(WHITESPACE_CHARS)
    return (c == "") | (F.substring(c, 1, 1).isin(spaces)
                        & (F.btrim(c, F.lit(WHITESPACE_CHARS)) == ""))


def missing_to_null(c: Column, markers: Sequence[str] = ("NA",)) -> Column:
    """NULL for null, blank, or exactly one of ``markers``; otherwise unchanged."""
    missing = c.isNull() | is_blank(c)
    if markers:
        missing = missing | c.isin(list(markers))
    return F.when(missing, F.lit(None).cast("string")).otherwise(c)


def clean_label(c: Column, suffixes: Sequence[str]) -> Column:
    """Delete every occurrence of each suffix together with one white-space
    character directly before it, then trim. Matching is case-sensitive."""
    out = c
    for suffix in suffixes:
        out = F.regexp_replace(out, f"{WHITESPACE_CLASS}?{regex_literal(suffix)}", "")
    return unicode_trim(out)


def compose_text(*parts: Column | str) -> Column:
    """Concatenate parts, writing a null part as ``NA`` instead of skipping it."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("NA"))
            for p in parts]
    return F.concat(*cols)


def search_words(text: Column) -> Column:
    """Array of lower-cased words of a search text, split on white space.

    Null or blank text gives an empty array, meaning "match everything".
    """
    trimmed = unicode_trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(F.lower(trimmed), f"{WHITESPACE_CLASS}+"))


def search_haystack(*cols: Column) -> Column:
    """Lower-cased searchable text of a row: its fields joined by a space.

    A search word holds no white space, so it occurs in this text exactly when
    it occurs inside one of the fields; null fields are skipped.
    """
    return F.lower(F.concat_ws(" ", *[c.cast("string") for c in cols]))


def matches_all_words(words: Column, haystack: Column) -> Column:
    """True when every word of the array occurs as a substring of the haystack."""
    return F.forall(words, lambda w: F.contains(haystack, w))
