"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkstream.functions.text import col_of

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def utc_local_text(micros: str | Column) -> Column:
    """Epoch microseconds as UTC ``YYYY-MM-DDTHH:MM:SS[.ffffff]``.

    The fraction appears only when it is non-zero.
    """
    m = col_of(micros)
    ntz = F.timestamp_add("MICROSECOND", m, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    base = F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(m, F.lit(1_000_000))
    return F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


ISO_ZONED = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: str | Column) -> Column:
    """Parse an ISO 8601 instant with ``Z`` or an offset; anything else gives null.

    Seconds and their fraction may be absent; a fraction counts to the microsecond.
    """
    t = col_of(text)
    minute, second, fraction, zone = (F.regexp_extract(t, ISO_ZONED, i) for i in (1, 2, 3, 4))
    full = F.concat(minute, F.when(second == "", ":00").otherwise(second),
                    F.rpad(F.when(fraction == "", ".").otherwise(fraction), 7, "0"), zone)
    sound = t.rlike(ISO_ZONED) & ((second != "") | (fraction == ""))
    return F.when(sound, F.try_to_timestamp(full, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def parse_instant(text: str | Column) -> Column:
    """Parse a publish time: ISO 8601 with ``Z`` or an offset, ISO without a zone
    (read as UTC), or RFC 1123 with ``GMT``. Anything else gives null."""
    t = col_of(text)
    local = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))
    rfc_utc = F.try_to_timestamp(
        F.concat(F.regexp_replace(F.regexp_replace(t, "^[A-Za-z]{3}, ", ""), " GMT$", ""), F.lit(" +0000")),
        F.lit("d MMM yyyy HH:mm:ss Z"))
    is_rfc = t.rlike("^[A-Za-z]{3}, \\d{1,2} [A-Za-z]{3} \\d{4} \\d{2}:\\d{2}:\\d{2} GMT\\z")
    is_iso_local = t.rlike("^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?\\z")
    return F.when(is_rfc, rfc_utc).otherwise(parse_iso_instant(F.when(is_iso_local, local).otherwise(t)))
