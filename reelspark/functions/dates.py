"""Parsing catalogue release dates such as 01-Jan-1995 or 4-Feb-1971."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: a one- or two-digit day, an English month abbreviation with
# this capitalisation, and a four-digit year.
RELEASE_DATE_PATTERN = r"^[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"


def parse_release_date(text: Column | str) -> Column:
    """The calendar date of `text`, or null when it is not exactly a valid
    ``d-MMM-yyyy`` date. Impossible days (31-Feb) and any other text give null
    instead of an error, so a bad value never stops a batch or a stream."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(
        col.rlike(RELEASE_DATE_PATTERN), F.try_to_date(col, "d-MMM-yyyy")
    ).cast("date")
