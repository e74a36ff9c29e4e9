"""Keyword tests over free text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Case-insensitive literal substring test against any keyword."""
    low = F.lower(text)
    out = None
    for k in keywords:
        cond = F.coalesce(low.contains(k.lower()), F.lit(False))
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def first_match(text: Column, rules: Sequence[tuple[str, str]], default: str | None) -> Column:
    """The label of the first (keyword, label) rule whose keyword occurs."""
    low = F.coalesce(F.lower(text), F.lit(""))
    expr = None
    for keyword, label in rules:
        cond = low.contains(keyword.lower())
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def whole_word(text: Column, words: Iterable[str]) -> Column:
    """True when any word occurs bounded by the ends or a non-letter."""
    alternatives = "|".join(words)
    return F.coalesce(text.rlike(rf"(^|[^a-z])({alternatives})($|[^a-z])"), F.lit(False))


def last_match(text: Column, rules: Sequence[tuple[str, str]], default: str | None) -> Column:
    """The label of the last (keyword, label) rule whose keyword occurs."""
    return first_match(text, list(reversed(list(rules))), default)
