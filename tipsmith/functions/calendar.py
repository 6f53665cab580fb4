"""Date and time expressions. All are independent of the session time zone on ``timestamp_ntz``.

Days of the week follow Spark's numbering, from 1 for Sunday to 7 for Saturday.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    extract,
    hour,
    lit,
    minute,
    to_date,
    unix_date,
)

from tipsmith.functions.sql_text import quoted, build_lookup_expr
from tipsmith.layout import CALENDAR_PARTS

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
FRIDAY_AND_SATURDAY = (6, 7)
SATURDAY_AND_SUNDAY = (7, 1)

_EXTRACTORS = {"day_of_month": "dayofmonth", "day_of_week": "dayofweek"}


def datetime_parts(name: str, prefix: str) -> dict[str, Column]:
    """Extract a timestamp's seven integer parts, year to second, keyed by ``<prefix>_<part>``."""
    return {
        f"{prefix}_{part}": expr(f"{_EXTRACTORS.get(part, part)}({quoted(name)})")
        for part in CALENDAR_PARTS
    }


def weekend_flag(
    name: str, days: Collection[int] = FRIDAY_AND_SATURDAY, unknown: float | None = 0.0
) -> Column:
    """Return 1.0 if the day of the week is in ``days``, 0.0 if not, and ``unknown`` if null."""
    return coalesce(col(name).isin(*days).cast("double"), lit(unknown))


def day_name(name: str, first: str = "Monday") -> Column:
    """Map a day number from 1 to 7 to its name, or to null if it is out of range.

    The day reports label day 1 as Monday although it is Sunday, so their labels are one day late.
    Pass ``first="Sunday"`` for the correct names.
    """
    offset = DAY_NAMES.index(first)
    return expr(
        build_lookup_expr(
            name, {day + 1: DAY_NAMES[(offset + day) % 7] for day in range(7)}
        )
    )


def truncate_to_hour(name: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    parts = ", ".join(
        f"{part}({quoted(name)})" for part in ("year", "month", "day", "hour")
    )
    return expr(f"make_timestamp_ntz({parts}, 0, 0)")


def truncate_to_month(name: str) -> Column:
    """Return the first day of a timestamp's month."""
    return expr(f"trunc(date({quoted(name)}), 'month')")


def format_month(name: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return expr(f"substring(string(date({quoted(name)})), 1, 7)")


def wall_clock_micros(name: str) -> Column:
    """Convert wall-clock time to epoch microseconds, assuming 24-hour days in any time zone."""
    minutes = (unix_date(to_date(name)).cast("long") * 24 + hour(name)) * 60 + minute(
        name
    )
    return minutes * 60_000_000 + (extract(lit("SECOND"), name) * 1_000_000).cast(
        "long"
    )


def model_tag(month: str) -> str:
    """Return the ``yy-MM`` storage tag for a model trained up to the given ``yyyy-MM`` month."""
    return month[-5:]
