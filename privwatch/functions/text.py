"""Text predicates and normalisation used to classify statements."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any_ci(text: Column, phrases: tuple[str, ...] | list[str]) -> Column:
    """True when ``text`` contains one of ``phrases`` as a plain substring, in any case.

    The text is lower-cased once and each phrase becomes a ``Contains``
    predicate, which Catalyst evaluates without a regular expression.
    """
    low = F.lower(text)
    return reduce(or_, [low.contains(p.lower()) for p in phrases])


def ilike_any(text: Column, patterns: tuple[str, ...] | list[str]) -> Column:
    """True when ``text`` matches one of the whole-text ``ILIKE`` patterns."""
    return reduce(or_, [text.ilike(p) for p in patterns])


def fingerprint(text: Column) -> Column:
    """Normalised shape of a statement text.

    Lower-cased; each single-quoted literal becomes ``?``; each run of ASCII
    digits not touching a letter, digit, underscore or ``$`` becomes ``?``;
    runs of blanks (space, tab, newline, carriage return) become one space;
    outer spaces are removed.  Comments are kept as text.
    """
    s = F.lower(text)
    s = F.regexp_replace(s, r"'[^']*'", "?")
    s = F.regexp_replace(s, r"(?<![\p{L}\p{Nd}_$])[0-9]+(?![\p{L}\p{Nd}_$])", "?")
    s = F.regexp_replace(s, r"[ \t\n\r]+", " ")
    return F.regexp_replace(s, r"^ +| +$", "")
