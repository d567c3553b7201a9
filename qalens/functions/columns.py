"""Column expressions shared by every report.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls into Python per row.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags are stored as one pipe-delimited string. ``split`` takes a regex, so the
# pipe must be escaped; a bare "|" would split between every character.
PIPE = "[|]"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time


def utc_instant(value: str | date | datetime) -> Column:
    """A timestamp literal for a UTC wall-clock value.

    Comparing a raw timestamp column with such a literal keeps the predicate
    pushable to the Parquet scan, whatever the session time zone is.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def utc_clock(c: Column | str) -> Column:
    """Shift an instant so that its session-local fields read as UTC fields.

    ``year``, ``month``, ``dayofweek`` and friends read a timestamp in the
    session time zone; wrapping the column first makes them UTC-based.
    """
    return F.to_utc_timestamp(col(c), F.current_timezone())


def calendar_year(c: Column | str) -> Column:
    return F.year(utc_clock(c)).cast("long")


def utc_date(c: Column | str) -> Column:
    return F.to_date(utc_clock(c))


def month_start(c: Column | str) -> Column:
    return F.trunc(utc_date(c), "month")


def day_of_week(c: Column | str) -> Column:
    """1 is Sunday and 7 is Saturday, in UTC."""
    return F.dayofweek(utc_clock(c)).cast("long")


def date_key(c: Column | str) -> Column:
    """yyyyMMdd of the UTC calendar day, as a number."""
    d = utc_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole minutes from start to end, truncated toward zero."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (micros / F.lit(MICROS_PER_MINUTE)).cast("long")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (micros / F.lit(3_600_000_000)).cast("long")


def whole_days_floor(start: Column | str, end: Column | str) -> Column:
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def in_range(c: Column | str, start, end_exclusive) -> Column:
    """Half-open range of instants; both bounds reach the scan."""
    return (col(c) >= utc_instant(start)) & (col(c) < utc_instant(end_exclusive))


def in_year(c: Column | str, year: int) -> Column:
    return in_range(c, date(year, 1, 1), date(year + 1, 1, 1))


def in_years(c: Column | str, first: int, last: int) -> Column:
    return in_range(c, date(first, 1, 1), date(last + 1, 1, 1))


def between_instants(c: Column | str, start, end) -> Column:
    """Closed range of instants; an end given as a day stops at its midnight."""
    return (col(c) >= utc_instant(start)) & (col(c) <= utc_instant(end))


# ---------------------------------------------------------------- tags


def split_tags(c: Column | str = "tags") -> Column:
    """Pieces of a tag string, as stored: no trimming, empty pieces kept."""
    return F.split(col(c), PIPE, -1)


def tag_count(c: Column | str = "tags") -> Column:
    return F.size(split_tags(c)).cast("long")


def tag_set(c: Column | str = "tags") -> Column:
    """Distinct non-empty pieces of a tag string."""
    return F.array_distinct(F.array_remove(split_tags(c), ""))


# ---------------------------------------------------------------- flags and arithmetic


def accepted_flag(c: Column | str = "accepted_answer_id") -> Column:
    return col(c).isNotNull().cast("long")


def _exact(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def rounded_ratio(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``round(num * scale / den, places)`` with exact half-up rounding.

    Integers are divided as decimals, so a ratio such as 57/800 rounds to
    0.0713 rather than wherever its binary double happens to fall. A zero or
    null divisor gives null.
    """
    n = _exact(num) * F.lit(scale) if scale != 1 else _exact(num)
    return F.round(F.try_divide(n, _exact(den)), places).cast("double")


def rounded_mean(c: Column | str, places: int) -> Column:
    """Aggregate: mean of the non-null values, rounded half up."""
    return rounded_ratio(F.sum(col(c)), F.count(col(c)), places)


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding of a double through its shortest decimal form."""
    return F.round(c.cast("decimal(38,18)"), places).cast("double")


def percent_change(cur: Column, prev: Column, places: int = 2) -> Column:
    """Relative change in percent; null on a missing or zero previous value."""
    c = cur.cast("decimal(24,8)")
    p = prev.cast("decimal(24,8)")
    return F.round(F.try_divide((c - p) * F.lit(100), p), places).cast("double")


def share_pct(n: Column, total: Column, places: int = 2) -> Column:
    return rounded_ratio(n, total, places, scale=100)


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


# ---------------------------------------------------------------- buckets


def length_bucket(body: Column | str = "body") -> Column:
    n = F.length(col(body))
    return (
        F.when(n < 500, "1. Short (< 500 chars)")
        .when(n <= 1500, "2. Medium (500-1.5k chars)")
        .otherwise("3. Long (> 1.5k chars)")
    )


def score_bucket(score: Column | str = "score") -> Column:
    s = col(score)
    return F.when(s < 0, "Negative Score").when(s == 0, "Zero Score").otherwise("Positive Score")


def curation_bucket(edited: Column | str) -> Column:
    return F.when(col(edited), "Curated (Edited > 0)").otherwise("Original (Never Edited)")


def day_type_bucket(ts: Column | str = "creation_date") -> Column:
    return F.when(day_of_week(ts).isin(1, 7), "Weekend").otherwise("Weekday")


def comment_bucket(n: Column | str = "comment_count") -> Column:
    c = col(n)
    return (
        F.when(c == 0, "0. Silent (Direct Answer)")
        .when(c == 1, "1. Friction (Needs Clarification)")
        .otherwise("2. High Engagement (>1 Comments)")
    )


def latency_bucket(minutes: Column | str) -> Column:
    m = col(minutes)
    return (
        F.when(m < 15, "1. Immediate (< 15 min)")
        .when(m.between(15, 60), "2. Golden Hour (1 hour)")
        .when(m.between(61, 1440), "3. Same Day (24 hours)")
        .otherwise("4. Late (> 1 day)")
    )
