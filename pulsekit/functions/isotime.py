"""ISO-8601 timestamp text.

Accepted form: YYYY-MM-DD, optionally followed by `T` or one space and HH,
HH:MM or HH:MM:SS with an optional fraction of 1 to 6 digits, then
optionally `Z` or a +HH:MM / -HH:MM offset. No offset means UTC and a date
alone means midnight UTC. Calendar and clock fields must exist (no 30
February, no hour 24).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, hour, minute, second, fraction, offset sign, offset hours, offset minutes
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?)?"
    r"(Z|([+-])(\d{2}):(\d{2}))?\z"
)
# Full texts with an offset below 18 hours: Spark's own cast reads them alike, whatever the session time zone.
FULL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"


def _parts(text: Column) -> Column:
    """The captured fields of ISO text as an array, from one regex evaluation.

    Index: 0 year, 1 month, 2 day, 3 hour, 4 minute, 5 second, 6 fraction,
    7 offset sign, 8 offset hours, 9 offset minutes (empty when absent).
    """
    return F.split(F.regexp_replace(text, ISO_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$9|$10|$11"), r"\|")


def _int(parts: Column, idx: int, default: int = 0) -> Column:
    g = parts[idx]
    return F.when(g == "", F.lit(default)).otherwise(g.try_cast("int"))


def is_iso_text(text: Column) -> Column:
    """True when text has the ISO form and names a real instant; null input gives false."""
    return F.coalesce(parse_iso(text).isNotNull(), F.lit(False))


def parse_iso(text: Column) -> Column:
    """The UTC instant of ISO text, or null when text is not ISO.

    Most texts are left to Spark's cast. The fields of the others are taken apart once per text: written out as
    a plain expression, every use of a field would repeat the regex.
    """
    return F.when(text.rlike(FULL_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(ISO_PATTERN), F.transform(F.array(_parts(text)), _instant)[0])


def _instant(parts: Column) -> Column:
    """The UTC instant named by the captured fields, or null when there is none."""
    seconds = F.concat(
        F.when(parts[5] == "", F.lit("00")).otherwise(parts[5]),
        F.lit("."),
        F.rpad(parts[6], 6, "0"),
    ).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(
        parts[0].try_cast("int"), parts[1].try_cast("int"), parts[2].try_cast("int"),
        _int(parts, 3), _int(parts, 4), seconds, F.lit("UTC"),
    )
    off_h = _int(parts, 8)
    off_m = _int(parts, 9)
    sign = F.when(parts[7] == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_us = sign * (off_h.cast("long") * 3600 + off_m.cast("long") * 60) * F.lit(1_000_000)
    return F.when((off_h <= 23) & (off_m <= 59) & (seconds < 60), F.timestamp_micros(F.unix_micros(local) - offset_us))


def iso_utc_text(ts: Column) -> Column:
    """ISO text of an instant in UTC at microsecond precision, e.g. 2026-02-20T01:30:28.059800+00:00.

    Built from epoch arithmetic so the session time zone does not matter.
    """
    us = F.unix_micros(ts)
    day_us = 86_400_000_000
    days = F.floor(us / F.lit(day_us)).cast("long")
    tod = us - days * F.lit(day_us)
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        (tod / 3_600_000_000).cast("int"),
        ((tod % 3_600_000_000) / 60_000_000).cast("int"),
        ((tod % 60_000_000) / 1_000_000).cast("int"),
        (tod % 1_000_000).cast("int"),
    ))
