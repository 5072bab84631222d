"""Progress and data quality metrics, logged as JSON lines to the ``affinity`` logger."""

import json
import logging
import sys

from pyspark.sql import DataFrame, Row

LOG = logging.getLogger("affinity")
LOG.setLevel(logging.INFO)

MAX_REPORT_ROWS = 1_000


def report(event: str, **metrics: object) -> None:
    """Log an event and its metrics, falling back to stderr if logging isn't configured."""
    line = json.dumps({"event": event, **metrics}, default=str)
    if LOG.hasHandlers():
        LOG.info(line)
    elif LOG.isEnabledFor(logging.INFO):
        print(line, file=sys.stderr)


def report_rows(event: str, summary_df: DataFrame, **labels: object) -> list[Row]:
    """Collect a small summary DataFrame, log each row and return the rows."""
    rows = summary_df.take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(f"{event} has too many rows for a report; write it to a table")
    for row in rows:
        report(event, **labels, **row.asDict())
    return rows
