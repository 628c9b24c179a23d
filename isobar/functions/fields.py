"""Column helpers for message keys, observation times and instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal location id: ASCII digits only, nothing around them.
_DIGITS = r"\A[0-9]+\z"
# Observation time as the API writes it: local yyyy-MM-ddTHH:mm, exactly 16 characters.
_OBS_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def location_id_from_key(key: Column) -> Column:
    """The message key as a bigint location id when it is ASCII digits that fit; else null."""
    text = key.cast("string")
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def key_status(key: Column) -> Column:
    """null_key, ok (a decimal id that fits a bigint) or malformed."""
    return (F.when(key.isNull(), "null_key")
            .when(location_id_from_key(key).isNotNull(), "ok")
            .otherwise("malformed"))


def obs_time_from_raw(raw_time: Column) -> Column:
    """raw_time as a local timestamp_ntz when it is exactly yyyy-MM-ddTHH:mm with valid values."""
    return F.when(raw_time.rlike(_OBS_TIME), raw_time.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Fractional epoch seconds of a timestamp (instant), independent of the session zone."""
    return F.unix_micros(ts) / F.lit(1e6)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_epoch(seconds: Column) -> Column:
    """The UTC calendar date of fractional epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def ntz_seconds(ts_ntz: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 of a local (timestamp_ntz) value."""
    days = F.unix_date(ts_ntz.cast("date")).cast("bigint")
    return days * 86_400 + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.second(ts_ntz)


def ntz_from_seconds(seconds: Column) -> Column:
    """Inverse of ``ntz_seconds``."""
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    rest = F.pmod(seconds, F.lit(86_400)).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.floor(rest / 3600).cast("int"),
                                F.floor(rest % 3600 / 60).cast("int"), rest % 60)


def ntz_epoch_seconds_in_zone(ts_ntz: Column, zone: Column) -> Column:
    """Epoch seconds of the instant a local time denotes in an IANA zone."""
    utc_local = F.convert_timezone(zone, F.lit("UTC"), ts_ntz)
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), utc_local) / F.lit(1e6)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Fractional epoch seconds to a timestamp instant (microsecond precision)."""
    return F.timestamp_micros(F.round(seconds * F.lit(1e6)).cast("bigint"))


def hour_of(ts_ntz: Column) -> Column:
    """A local time truncated to its hour, staying timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts_ntz), F.month(ts_ntz), F.day(ts_ntz), F.hour(ts_ntz), F.lit(0), F.lit(0))


def is_finite_number(x: Column) -> Column:
    """Not null and not NaN."""
    return x.isNotNull() & ~F.isnan(x)
