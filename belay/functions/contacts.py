"""Normalization of emails, phones and names for matching and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python-style strip: spaces, tabs, newlines and other white space at the ends.
_EDGE_SPACE = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space, tabs and newlines included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def email_key(c: Column) -> Column:
    """Lower-cased, stripped email; empty text stays empty."""
    return F.lower(strip(c))


def email_norm(c: Column) -> Column:
    """Email for matching: lower-cased, stripped, needs '@' then a '.'."""
    e = email_key(c)
    return F.when(e.rlike(r"@.*\."), e)


def phone_digits(c: Column) -> Column:
    """Every non-digit removed, nothing else changed."""
    return F.regexp_replace(c, r"[^0-9]", "")


def phone_norm(c: Column) -> Column:
    """Strict US phone: '+1' and ten digits, or '+' and 11 digits from 1.

    A trailing '.0' left by float conversion is dropped first; any other
    length gives null.
    """
    d = phone_digits(F.regexp_replace(c, r"\.0$", ""))
    return (F.when(F.length(d) == 10, F.concat(F.lit("+1"), d))
            .when((F.length(d) == 11) & d.startswith("1"), F.concat(F.lit("+"), d)))


def phone_match(c: Column) -> Column:
    """Last ten digits of the strict phone, for matching across formats."""
    p = phone_norm(c)
    return F.when(p.isNotNull(), F.substring(p, -10, 10))


def last_ten_digits(c: Column) -> Column:
    d = phone_digits(c)
    return F.when(F.length(d) > 0, F.substring(d, -10, 10))


def name_norm(first: Column, last: Column) -> Column:
    """Lower-case a-z words separated by single spaces; null when empty."""
    joined = F.concat_ws(" ", first, last)
    cleaned = F.trim(F.regexp_replace(
        F.regexp_replace(F.lower(joined), r"[^a-z]", " "), r" +", " "))
    return F.when(F.length(cleaned) > 0, cleaned)


def is_missing_contact(c: Column) -> Column:
    """Null, or after stripping empty, 'nan' or 'none' in any case."""
    s = F.lower(strip(c))
    return c.isNull() | s.isin("", "nan", "none")
