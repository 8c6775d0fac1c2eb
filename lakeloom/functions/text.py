"""Text predicates for dirty numeric text and decimal-digit prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^([+-]?)0*([0-9]+)\z"


def _parts(col: Column):
    trimmed = F.trim(col)
    ok = trimmed.rlike(r"^[+-]?[0-9]+\z")
    sign = F.regexp_extract(trimmed, _WHOLE, 1)
    digits = F.regexp_extract(trimmed, _WHOLE, 2)
    return ok, sign, digits


def whole_number_compare(col, value: int, op: str) -> Column:
    """Compare text read as a whole number with ``value``, without casting or overflow.

    The text, trimmed of blanks, must be an optional sign and decimal digits; anything else
    (NULL, empty, ``PO-19573``) is FALSE and never raises. Digits are compared as text of
    equal length, so numbers of any length are exact. ``op`` is ``">"`` or ``"="``.
    """
    c = F.col(col) if isinstance(col, str) else col
    ok, sign, digits = _parts(c)
    if value < 0:
        raise ValueError("only non-negative thresholds are supported")
    target = str(value)
    # "0", "-0" and "+0" are zero; drop the leading zeros but keep a single zero digit.
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    positive = (sign != "-") | (digits == "0")
    length = F.length(digits)
    if op == "=":
        cond = positive & (digits == F.lit(target))
    elif op == ">":
        longer = length > len(target)
        same_len_bigger = (length == len(target)) & (digits > F.lit(target))
        cond = positive & (longer | same_len_bigger)
    else:
        raise ValueError(f"unsupported operator {op}")
    return F.coalesce(ok & cond, F.lit(False))


def decimal_prefix(col, prefix: str) -> Column:
    """TRUE when the number written in plain decimal digits starts with ``prefix``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string").startswith(prefix), F.lit(False))
