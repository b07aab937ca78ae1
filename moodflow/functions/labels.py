"""Label expressions: raw label strings to classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

POSITIVE_LABEL = 4.0
NEGATIVE_LABEL = 0.0


def strip_ws(c: Column) -> Column:
    """``c`` without leading and trailing white space (not only spaces)."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def label_number(raw: Column) -> Column:
    """The raw label read as a number after trimming, or NULL if it is not one."""
    t = strip_ws(raw)
    return F.when(t.rlike(r"\A" + DECIMAL_NUMBER + r"\z"), t.cast("double"))


def label_class(raw: Column) -> Column:
    """Class of a raw sentiment label: 1.0 for 4, 0.0 for 0, NULL for anything else.

    ``' 4'`` and ``'4.0'`` both give 1.0; neutral ``2``, NULL and junk give NULL.
    """
    x = label_number(raw)
    return (
        F.when(x == F.lit(POSITIVE_LABEL), F.lit(1.0))
        .when(x == F.lit(NEGATIVE_LABEL), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
