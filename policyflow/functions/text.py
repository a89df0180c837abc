"""Column functions for the text found in policy feeds.

Every function takes and returns ``Column`` objects built from Spark's own
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of text: space, tab, newline, vertical tab, form feed, return.
_EDGE_SPACE = " \t\n\x0b\x0c\r"
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?$"
_DIGITS = r"\A[0-9]+\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs included); null stays null."""
    return F.trim(col_(c), F.lit(_EDGE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Keep ASCII letters and digits only, then lower-case.

    Accented letters, punctuation and spaces are deleted; null stays null and
    text with no letter or digit becomes the empty string.
    """
    # One named class is tested several times as fast as a negated list of ranges.
    return F.lower(F.regexp_replace(col_(c), r"\P{Alnum}+", ""))


def clean_policy_number(c: Column | str) -> Column:
    """Policy number as a clean digit string, or null.

    All white space is removed, then every leading apostrophe (spreadsheet
    text marker); the result must be a non-empty run of ASCII digits.
    Leading zeros are kept.
    """
    squeezed = F.regexp_replace(F.regexp_replace(col_(c), r"\s", ""), "^'+", "")
    return F.when(squeezed.rlike(_DIGITS), squeezed)


def parse_amount(c: Column | str) -> Column:
    """Money text to double: an optional minus, digits and optional ``.digits``.

    Thousands separators, ``n/a``, ``NaN``, ``12d`` and empty text give null.
    Numeric input is cast to text first so the same rule applies.
    """
    text = strip_text(col_(c).cast("string"))
    return F.when(text.rlike(_AMOUNT), text.try_cast("double"))


def amount_is_valid(c: Column | str) -> Column:
    """True when the amount parses and is strictly positive; never null."""
    value = parse_amount(c)
    return F.coalesce(value > 0, F.lit(False))


def composite_key(*parts: Column | str) -> Column:
    """Parts joined with ``_``, null parts as empty text."""
    return F.concat_ws("_", *[F.coalesce(col_(p).cast("string"), F.lit("")) for p in parts])


def chassis_part(key: Column | str) -> Column:
    """Chassis half of a ``chassis_engine`` key (text before the first ``_``)."""
    return F.substring_index(col_(key), "_", 1)


def engine_part(key: Column | str) -> Column:
    """Engine half of a ``chassis_engine`` key (text after the first ``_``)."""
    k = col_(key)
    pos = F.instr(k, "_")
    return F.when(pos > 0, k.substr(pos + 1, F.length(k))).otherwise(F.lit(""))
