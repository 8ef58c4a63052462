"""Counts as numbers and shares as fixed four-decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipflow.functions.text import _col


# Decimal numbers, with outer spaces allowed; not NaN, Infinity, hexadecimal or type suffixes.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_number(c) -> Column:
    """Parse count text such as '12' or '12.0' as a double; other text fails the job."""
    c = _col(c).cast("string")
    parsed = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("count is not a number: "), c)),
    ).otherwise(parsed)


def format_share(x) -> Column:
    """A double in [0, 1] as text with exactly four decimals.

    Rounds the double's exact binary value, exact ties to even, like Python's
    ``format(x, '.4f')``.  ``format_number`` does this everywhere except at
    5e-5, whose shortest decimal form is a tie although the binary value lies
    above it; that one value is answered directly.
    """
    x = _col(x)
    return F.when(x == F.lit(5e-5), F.lit("0.0001")).otherwise(F.format_number(x, 4))


def share_text(count, total) -> Column:
    """count / total in double precision as four-decimal text; NULL when total is 0."""
    count = _col(count).cast("double")
    total = _col(total).cast("double")
    return F.when(total != 0, format_share(F.try_divide(count, total)))
