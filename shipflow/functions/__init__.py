"""Column expressions shared by the operators; all run inside the JVM."""

from shipflow.functions.text import blank_if_null, split_fields, strip_one_cr
from shipflow.functions.shares import format_share, share_text, to_number
from shipflow.functions.timestamps import (
    TIMESTAMP_PATTERN,
    text_date,
    wallclock_seconds,
)

__all__ = [
    "blank_if_null", "split_fields", "strip_one_cr",
    "format_share", "share_text", "to_number",
    "TIMESTAMP_PATTERN", "text_date", "wallclock_seconds",
]
