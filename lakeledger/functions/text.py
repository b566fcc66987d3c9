"""Scalar clean-up used by the silver jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are safe under ANSI mode: a value that cannot be parsed
becomes null instead of failing the job, and the row is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "dd-MM-yyyy HH:mm:ss"

# Each pattern letter group of a datetime format and the ASCII digits it must hold.
_FIELD_WIDTHS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_pattern(fmt: str) -> str:
    """A Java regex that accepts exactly the shape of ``fmt`` in ASCII digits.

    Spark's datetime parser tolerates some deviations (for example a longer
    year). The guard makes the accepted text exact: fixed-width ASCII digits,
    the literal separators, nothing before or after.
    """
    out = []
    i = 0
    while i < len(fmt):
        for token, width in _FIELD_WIDTHS.items():
            if fmt.startswith(token, i):
                out.append(f"[0-9]{{{width}}}")
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return r"\A" + "".join(out) + r"\z"


def normalize_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces, then lower-case.

    Spark's ``trim`` removes only the space character, so tabs, newlines and
    no-break spaces stay, and ``lower`` follows Unicode case rules.
    """
    return F.lower(F.trim(_col(c).cast("string")))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """The date written exactly as ``fmt``, or null for any other text or an impossible date.

    The calendar has no year 0000, so that is an impossible date too.
    """
    c = _col(c)
    year = F.substring(c, fmt.index("yyyy") + 1, 4)
    return F.when(c.rlike(strict_pattern(fmt)) & (year != "0000"), F.try_to_date(c, fmt))


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """The wall-clock timestamp written exactly as ``fmt``, or null.

    The fields are cut out by position and assembled with
    ``try_make_timestamp_ntz``: the text carries no zone, so no session time
    zone (or daylight-saving gap) can shift it. An impossible date or time gives
    null, second 60 and year 0000 included.
    """
    c = _col(c)

    def field(token: str) -> Column:
        start = fmt.index(token)
        return F.substring(c, start + 1, len(token)).cast("int")

    possible = (field("ss") < 60) & (field("yyyy") > 0)
    return F.when(
        F.when(c.rlike(strict_pattern(fmt)), possible),
        F.try_make_timestamp_ntz(
            field("yyyy"), field("MM"), field("dd"), field("HH"), field("mm"), field("ss")
        ),
    )


def event_partitions(ts: Column | str) -> tuple[Column, Column]:
    """Calendar year and month of ``ts`` as unpadded strings ("2024", "7"); null for null."""
    ts = _col(ts)
    return F.year(ts).cast("string"), F.month(ts).cast("string")
