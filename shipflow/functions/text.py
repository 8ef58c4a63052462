"""Text helpers: NULL handling, carriage returns and literal splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c) -> Column:
    """The value, or '' where it is NULL: log fields treat both alike."""
    return F.coalesce(_col(c), F.lit(""))


def strip_one_cr(c) -> Column:
    """Drop one trailing carriage return, as left by Windows line ends."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


# Characters with a meaning in Java regular expressions.
_REGEX_SPECIAL = set(".$|()[{^?*+\\")


def split_fields(c, sep: str = "\t") -> Column:
    """Split on every occurrence of a literal separator, keeping empty fields.

    An empty string gives one empty field; trailing empty fields are kept.  A
    single plain character is passed as is, which lets the JVM split without
    a regular expression; anything else is quoted.
    """
    if len(sep) == 1 and sep not in _REGEX_SPECIAL:
        pattern = sep
    else:
        pattern = "\\Q" + sep + "\\E"
    return F.split(_col(c), pattern, -1)
