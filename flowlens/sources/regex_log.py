"""Web-server access logs of quoted, space-separated fields, split into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a field is delimited: by double quotes, with \" for a quote inside it, or by spaces alone.
# Possessive runs never go back, so a field may be of any length; a repeated group of
# alternatives would need stack space for every character.
QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
BARE = r"([^\s\"]+)"

ACCESS_LOG_FIELDS = {
    "remote_addr": QUOTED, "remote_user": QUOTED, "time_local": QUOTED, "request": QUOTED, "status": QUOTED, "body_bytes_sent": QUOTED,
    "request_body": BARE, "http_referer": QUOTED, "http_user_agent": QUOTED, "http_x_forwarded_for": QUOTED, "host": QUOTED,
}


def line_pattern(fields: Sequence[str]) -> str:
    """The pattern of a whole line whose fields are delimited as given."""
    return rf"\A{' '.join(fields)}\z"


def parse_regex_log(lines: DataFrame, fields: dict[str, str] = ACCESS_LOG_FIELDS, value: str = "value") -> DataFrame:
    """One column per field, without its quotes; all NULL for lines that don't consist of just these fields.

    ``fields`` gives each column's pattern, with one capture group.
    """
    pattern = line_pattern(list(fields.values()))
    hit = F.col(value).rlike(pattern)
    return lines.select(*[F.when(hit, F.regexp_extract(value, pattern, i)).alias(c) for i, c in enumerate(fields, 1)])
