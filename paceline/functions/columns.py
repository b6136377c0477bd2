"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that it
stays inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Parser options that leave out what is not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_EPOCH = dt.date(1970, 1, 1)


def col(c: Column | str) -> Column:
    """A column given by name or already as a Column."""
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str, ntz: bool = False) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    ``to_date`` would use the session zone, so the day is derived from the
    microseconds since the epoch instead.  A ``TIMESTAMP_NTZ`` column (``ntz``)
    holds UTC wall-clock time, whose date needs no zone at all.
    """
    c = col(ts)
    if ntz:
        return F.to_date(c)
    micros = F.unix_micros(c)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def is_ntz(df, name: str) -> bool:
    """Whether ``df[name]`` is ``TIMESTAMP_NTZ`` (UTC wall-clock) rather than an instant."""
    return isinstance(df.schema[name].dataType, T.TimestampNTZType)


def instant_micros(ts: Column | str, ntz: bool = False) -> Column:
    """Microseconds since 1970-01-01T00:00:00 UTC; ``TIMESTAMP_NTZ`` is read as UTC wall-clock time."""
    c = col(ts)
    if ntz:
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        return F.timestamp_diff("MICROSECOND", epoch, c)
    return F.unix_micros(c)


def utc_day_start(day: dt.date, ntz: bool = False) -> Column:
    """Literal instant at 00:00:00 UTC of ``day``; folds to a constant for pushdown."""
    if ntz:
        return F.lit(f"{day.isoformat()} 00:00:00").cast(T.TimestampNTZType())
    micros = (day - _EPOCH).days * MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def today_utc() -> dt.date:
    """Today's UTC date, fixed once per job so the spine and the scan bounds agree."""
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: dt.date | str | None, default: dt.date | str | None) -> dt.date:
    """A date parameter: ``value``, else ``default``, else today's UTC date; ISO text accepted."""
    v = default if value is None else value
    if v is None:
        return today_utc()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def round_whole(x: Column | str) -> Column:
    """Round to a whole number, halves away from zero, staying a double.

    The value is first taken to nine decimal places: a mean of readings such as 134.2
    and 134.8 is exactly 134.5, but binary floating-point sums in some orders give
    134.4999...; without the first step that half would round down.
    """
    return F.round(F.round(col(x), 9), 0)


def distance_km(metres: Column | str) -> Column:
    """Metres to kilometres."""
    return col(metres) / F.lit(1000.0)


def pace_min_per_km(seconds: Column | str, km: Column | str) -> Column:
    """Minutes per kilometre; NULL when the distance is zero or either side is NULL."""
    s, k = col(seconds), col(km)
    return F.when(k != 0, (s / F.lit(60.0)) / k)


def speed_kmh(km: Column | str, seconds: Column | str) -> Column:
    """Kilometres per hour; NULL when the moving time is zero or either side is NULL."""
    k, s = col(km), col(seconds)
    return F.when(s != 0, k / (s / F.lit(3600.0)))


def pace_timestamp(minutes: Column | str) -> Column:
    """Decimal minutes as an instant counted from 1970-01-01T00:00:00 UTC, to the microsecond."""
    return F.timestamp_micros(F.round(col(minutes) * F.lit(float(MICROS_PER_MINUTE))).cast("long"))


def pace_label(minutes: Column | str) -> Column:
    """Pace as ``MM:SS``: whole seconds truncated, minutes wrapping at one hour.

    The value is rounded to the microsecond first so that, for example, 4.1
    minutes reads ``04:06`` rather than ``04:05``.
    """
    micros = F.round(col(minutes) * F.lit(float(MICROS_PER_MINUTE))).cast("long")
    secs = F.floor(micros / F.lit(1_000_000))
    mm = F.pmod(F.floor(secs / F.lit(60)), F.lit(60))
    ss = F.pmod(secs, F.lit(60))
    return F.concat(F.lpad(mm.cast("string"), 2, "0"), F.lit(":"), F.lpad(ss.cast("string"), 2, "0"))


def athlete_id(athlete_json: Column | str = "athlete") -> Column:
    """Integer ``id`` inside the athlete JSON text; NULL when absent or not an integer."""
    return F.from_json(col(athlete_json), "struct<id:bigint>")["id"]


def one_document(text: Column | str) -> Column:
    """True if nothing follows the first JSON document in ``text``, which parsers would pass over.

    As the first of two array elements, a text gives exactly two only if it holds one document.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), col(text), F.lit(",0]"))) == 2, F.lit(False))


def strict_json(text: Column | str, kind: str) -> Column:
    """``text`` parsed as ``kind``, or NULL unless it is exactly one JSON document of that kind.

    The plain parser also takes single quotes, ``NaN`` and text after the document.
    """
    return F.when(one_document(text), F.from_json(col(text), kind, STRICT_JSON))


_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?" + r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def iso_utc(text: Column | str) -> Column:
    """Parse ISO-8601 text as an instant; text without a zone is read as UTC.

    Returns NULL for anything that is not ISO-8601 date or date-time text.
    """
    t = F.trim(col(text))
    zoned = t.rlike(_ZONE)
    with_zone = F.when(zoned, t).otherwise(F.concat(t, F.lit("Z")))
    date_only = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    value = F.when(date_only, F.concat(t, F.lit("T00:00:00Z"))).otherwise(with_zone)
    return F.when(t.rlike(_ISO), value.try_cast(T.TimestampType()))


def epoch_seconds_ts(seconds: Column | str) -> Column:
    """Epoch seconds as an instant."""
    return F.timestamp_seconds(col(seconds))
