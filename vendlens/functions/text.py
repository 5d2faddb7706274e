"""Text predicates and normalisation of dirty dimension values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(c: Column | str, word: str) -> Column:
    """True when the text holds ``word`` in any case; null stays null."""
    return F.lower(_c(c)).contains(word.lower())


def is_yes(c: Column | str) -> Column:
    """'yes' after trimming, in any case; other text is false and null stays null."""
    return F.lower(F.trim(_c(c))) == F.lit("yes")


def normalize_zip(c: Column | str) -> Column:
    """Five-digit ZIP: digits before any hyphen, left-padded to five; anything else is null."""
    head = F.split(F.trim(_c(c)), "-", 2).getItem(0)
    return F.when(head.rlike("^[0-9]{1,5}$"), F.lpad(head, 5, "0"))


def normalize_state(c: Column | str) -> Column:
    return F.upper(F.trim(_c(c)))


def normalize_account_type(c: Column | str) -> Column:
    """Lower-cased, trimmed account type; every wording that mentions a bundle becomes 'bundle'."""
    t = F.lower(F.trim(_c(c)))
    return F.when(t.contains("bundle"), F.lit("bundle")).otherwise(t)
