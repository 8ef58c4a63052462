"""Reports on landed log files: line classes per file and landing lag.

Lines are classified as in ``sources.log_text``: 'blank', 'header', 'width'
(not 24 fields) or valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.timestamps import text_date
from shipflow.sources.log_text import BLANK, HEADER, VALID, WIDTH, classify_lines
from shipflow.schema import LOG_FIELDS


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Per file: rows, each line class, lines ending in a carriage return, first landing."""
    c = classify_lines(lines)
    cls = F.col("line_class")

    def n(name, cond):
        return F.sum(cond.cast("long")).alias(name)

    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        n("valid_rows", cls == VALID), n("blank_rows", cls == BLANK),
        n("header_rows", cls == HEADER), n("width_rows", cls == WIDTH),
        n("crlf_rows", F.col("crlf")),
        F.min("landed_at").alias("first_landed_at"),
    )


def landing_lag_profile(lines: DataFrame) -> DataFrame:
    """(lag_days, lines): valid lines per whole days from ship date to UTC landing date.

    The landing day is taken from epoch seconds, so it is the UTC date whatever
    the session time zone.  Lines whose ship time does not parse share the
    NULL row.
    """
    c = classify_lines(lines).filter(F.col("line_class") == VALID)
    ship_day = F.unix_date(text_date(F.get(F.col("fields"), LOG_FIELDS.index("ship_timestamp"))))
    landed_day = F.floor(F.unix_seconds(F.col("landed_at")) / 86400)
    lag = (landed_day - ship_day).cast("int")
    return c.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("lines"))


_CLEAN = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_HEADER = "[" + ", ".join(f"'{n}'" for n in LOG_FIELDS) + "]"
_CLASSIFIED = f"""
SELECT *, CASE WHEN clean = '' THEN 'blank'
               WHEN len(fields) = 24 AND fields = {_HEADER} THEN 'header'
               WHEN len(fields) <> 24 THEN 'width' ELSE 'valid' END AS line_class
FROM (SELECT *, string_split(clean, chr(9)) AS fields
      FROM (SELECT *, {_CLEAN} AS clean FROM log_lines))
"""
# Reference SQL: valid lines as 24-field rows.
LAND_LOG_LINES_SQL = f"""
SELECT file_name, line_no, {", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(LOG_FIELDS))}
FROM ({_CLASSIFIED}) WHERE line_class = 'valid'
"""
# Reference SQL: invalid lines with reason.
QUARANTINE_LOG_LINES_SQL = f"""
SELECT file_name, line_no, line, len(fields)::INTEGER AS n_fields, line_class AS reason
FROM ({_CLASSIFIED}) WHERE line_class <> 'valid'
"""
# Reference SQL: line classes per landed file.
LANDING_FILE_REPORT_SQL = f"""
SELECT file_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE line_class = 'valid')::BIGINT AS valid_rows,
       count(*) FILTER (WHERE line_class = 'blank')::BIGINT AS blank_rows,
       count(*) FILTER (WHERE line_class = 'header')::BIGINT AS header_rows,
       count(*) FILTER (WHERE line_class = 'width')::BIGINT AS width_rows,
       count(*) FILTER (WHERE ends_with(line, chr(13)))::BIGINT AS crlf_rows,
       min(landed_at) AS first_landed_at
FROM ({_CLASSIFIED}) GROUP BY 1
"""
# Reference SQL: valid lines per whole days from ship date to UTC landing date.
LANDING_LAG_PROFILE_SQL = f"""
WITH v AS (SELECT fields[12] AS ship, landed_at FROM ({_CLASSIFIED}) WHERE line_class = 'valid'),
t AS (SELECT CASE WHEN regexp_full_match(ship, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(ship, '%Y-%m-%d %H:%M:%S') END AS s, landed_at FROM v)
SELECT (floor(epoch(landed_at) / 86400) - datediff('day', DATE '1970-01-01', CAST(s AS DATE)))::INTEGER AS lag_days,
       count(*)::BIGINT AS lines
FROM t GROUP BY 1
"""
