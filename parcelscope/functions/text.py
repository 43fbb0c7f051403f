"""Missing-value markers, the number grammar and the bad-input policy.

Trackers send every field as text.  A missing value is the two-character
text ``\\N``; some exports also write two double quotes ``""`` for an
absent provider.  These helpers keep that logic in one place so every
operator treats dirty text the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The missing-value marker: a backslash followed by a capital N.
MISSING = "\\N"
# Two double-quote characters, written by some exports for an absent value.
QUOTED_EMPTY = '""'

# Text that spells a number: optional surrounding white space, optional
# sign, digits with an optional decimal point and exponent, or NaN or
# Infinity.
NUMBER_PATTERN = r"^\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"

ON_ERROR_CHOICES = ("fail", "drop")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_marker(c) -> Column:
    """True when the text is exactly ``\\N`` or exactly two double quotes."""
    return _col(c).isin(MISSING, QUOTED_EMPTY)


def contains_missing(c) -> Column:
    """True when the text contains ``\\N`` anywhere (``"\\N"`` included)."""
    return _col(c).contains(MISSING)


def is_number(c) -> Column:
    """True when the text follows the number grammar of :data:`NUMBER_PATTERN`."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c) -> Column:
    """The double the text spells, or null when it is not a number."""
    c = _col(c)
    return F.when(is_number(c), c.try_cast("double"))


def enforce(df: DataFrame, ok: Column, on_error: str, what: str,
            detail: Column | None = None) -> DataFrame:
    """Apply the bad-input policy to rows where ``ok`` is not true.

    ``on_error="fail"`` (the default everywhere) stops the job with an error
    naming the first bad row seen; ``"drop"`` leaves such rows out.  The
    check is a filter, so it runs inside the scan's code-generated stage.
    """
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, got {on_error!r}")
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "drop":
        return df.filter(ok)
    message = F.lit(f"invalid {what}")
    if detail is not None:
        message = F.concat(message, F.lit(": "), F.coalesce(detail.cast("string"), F.lit("null")))
    return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
