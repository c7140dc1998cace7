"""Column expressions that turn vendor quote text into typed values.

Every parser returns a pair ``(value, ok)`` of Columns.  ``ok`` is false only
for non-null text that does not parse; null text is never an error.  All of
them are native Spark expressions, so they stay inside whole-stage codegen.

Spark's own casts are more lenient than the export format (``'1.5D'``,
``'nan'`` and ``'Infinity'`` all cast to doubles), so text is first checked
against an explicit number pattern and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, white space allowed around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Feed dates: a day, or a day and a time with an optional fraction.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_WS_EDGES = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_null(text) -> Column:
    """The decimal number in ``text`` as a double, or null when it is not one."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def _outcome(text: Column, value: Column) -> tuple[Column, Column]:
    ok = text.isNull() | value.isNotNull()
    return value, ok


def day_to_timestamp(day: Column) -> Column:
    """A DATE as the timestamp of its UTC midnight, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def utc_day(ts) -> Column:
    """The UTC date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def parse_mdy_date(text) -> tuple[Column, Column]:
    """Vendor ``month/day/year`` text (padding optional) to a UTC-midnight timestamp."""
    t = _col(text)
    day = F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    return _outcome(t, day_to_timestamp(day))


def parse_price(text) -> tuple[Column, Column]:
    """Price text with thousands commas (``6,233.42``) to a double."""
    t = _col(text)
    return _outcome(t, number_or_null(F.regexp_replace(t, ",", "")))


def parse_change_percent(text) -> tuple[Column, Column]:
    """Day-change text (``-0.15%``) to percentage points; commas are not allowed."""
    t = _col(text)
    return _outcome(t, number_or_null(F.regexp_replace(t, "%", "")))


def normalised_volume(text) -> Column:
    """Volume text with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(text), _WS_EDGES, ""))


def volume_value(text, normalised, plain: bool) -> Column:
    """Volume from its text and normalised text: ``M`` scales by 1e6, ``K`` by 1e3, null is 0.

    Unsuffixed text is 0 under the cleaning rule and read as a number under
    the plain (scoring) rule.  Pass the normalised text as a column computed
    once, so the parts below do not each repeat its work.
    """
    t, u = _col(text), _col(normalised)
    mega = number_or_null(F.regexp_replace(u, "M", "")) * F.lit(1_000_000.0)
    kilo = number_or_null(F.regexp_replace(u, "K", "")) * F.lit(1_000.0)
    return (
        F.when(t.isNull(), F.lit(0.0))
        .when(u.contains("M"), mega)
        .when(u.contains("K"), kilo)
        .otherwise(number_or_null(u) if plain else F.lit(0.0))
    )


def parse_volume_suffixed(text) -> tuple[Column, Column]:
    """Volume under the cleaning rule: ``M`` and ``K`` scale, anything else is 0, null is 0."""
    value = volume_value(text, normalised_volume(text), plain=False)
    return value, value.isNotNull()


def parse_volume_plain(text) -> tuple[Column, Column]:
    """Volume under the scoring rule: ``M`` and ``K`` scale, plain numbers parse, null is 0."""
    value = volume_value(text, normalised_volume(text), plain=True)
    return value, value.isNotNull()


def parse_feed_time(text) -> Column:
    """Feed ``Date`` text, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss[.ffffff]``, read as UTC."""
    t = _col(text)
    short = F.octet_length(t) < 19  # too short for a day and a time
    day = F.when(short & t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    stamp = F.when(
        t.rlike(ISO_TIME_PATTERN),
        F.concat(t, F.lit("Z")).try_cast("timestamp"),  # several times faster than by a format
    )
    return F.coalesce(day_to_timestamp(day), stamp)


def nan_to_null(c) -> Column:
    """NaN as null, so that counts, means and comparisons skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
