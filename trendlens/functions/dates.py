"""Date handling for post archives.

Archive dates come as text in several shapes. The analysis reads them the way a lenient
`yyyy-MM-dd HH:mm:ss` parser does: the leading wall-clock time is taken as UTC and anything
after it (an offset such as `+05:30`, fractions) is ignored. Collector dumps store epoch
milliseconds instead, which are accepted too. All of it is built from JVM expressions, so it
stays inside whole-stage code generation and never depends on the session's time zone or
parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading `Y-M-D H:M:S`: digit runs joined by '-', one space, ':'; unpadded fields allowed.
WALL_CLOCK_PATTERN = r"^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)"
DIGITS_PATTERN = r"^\d+$"

# Epoch milliseconds outside years 0001..9999 cannot be a post time.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_date(c: str | Column) -> Column:
    """Timestamp of a raw archive date text, or NULL when it is not a date.

    Wall-clock text is read as UTC with trailing text ignored; impossible calendar values
    give NULL. Text made only of digits is epoch milliseconds. Everything else is NULL.
    """
    text = _col(c)
    parts = [F.regexp_extract(text, WALL_CLOCK_PATTERN, i).try_cast("int") for i in range(1, 7)]
    # Strict calendar: a second of 60 would otherwise roll over into the next minute.
    wall_clock = F.when(parts[5] < 60, F.try_make_timestamp(*parts, F.lit("UTC")))
    millis = text.try_cast("bigint")
    from_millis = F.when(
        text.rlike(DIGITS_PATTERN) & millis.between(_MIN_MILLIS, _MAX_MILLIS),
        F.timestamp_millis(millis),
    )
    return F.when(text.rlike(WALL_CLOCK_PATTERN), wall_clock).otherwise(from_millis)


def millis_to_timestamp(c: str | Column) -> Column:
    """Timestamp of an epoch-milliseconds number."""
    return F.timestamp_millis(_col(c))


def _two_digits(v: Column) -> Column:
    return F.lpad(v.cast("string"), 2, "0")


def millis_to_text(c: str | Column) -> Column:
    """Epoch milliseconds as `yyyy-MM-dd HH:mm:ss` UTC wall-clock text (fraction dropped).

    Built from the UTC day number and the second of the day, so it does not depend on the
    session time zone, and `parse_post_date` gives back the same second.
    """
    ms = _col(c)
    day = F.floor(ms / 86400000)
    second = F.floor((ms - day * 86400000) / 1000).cast("int")
    return F.when(ms.isNotNull(), F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "),
        _two_digits(F.floor(second / 3600)), F.lit(":"),
        _two_digits(F.floor(second / 60) % 60), F.lit(":"),
        _two_digits(second % 60),
    ))


def whole_seconds(c: str | Column) -> Column:
    """Seconds since the epoch with the fraction dropped."""
    return F.unix_seconds(_col(c))
