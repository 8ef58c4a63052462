"""Structured Streaming jobs over landing log lines.

Streams read log lines (file_name, line_no, line, landed_at) as files land,
and every micro-batch is committed to stores from ``plans.increments`` under
its batch id, so a replayed batch after a stop or crash is skipped: no line is
lost or counted twice.
"""
