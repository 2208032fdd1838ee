"""Small text, time and hash transforms used across the jobs, all native."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds between 1601-01-01 (browser epoch) and 1970-01-01 (Unix epoch).
BROWSER_EPOCH_OFFSET_US = 11_644_473_600_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: Column, pattern: str) -> Column:
    """A timestamp formatted as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def browser_time_text(micros: Column | str) -> Column:
    """Browser time (µs since 1601, UTC) as ISO-8601 text; '' for 0 or null.

    Format: YYYY-MM-DDTHH:MM:SS, then '.' and six digits only when the
    microsecond part is non-zero, then '+00:00'.
    """
    m = _c(micros)
    unix = m - F.lit(BROWSER_EPOCH_OFFSET_US)
    ts = F.timestamp_micros(unix)
    frac = F.pmod(unix, F.lit(1_000_000))
    body = utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss")
    text = F.concat(body, F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
                    .otherwise(F.lit("")), F.lit("+00:00"))
    return F.when(m.isNull() | (m == 0), F.lit("")).otherwise(text)


def csv_field(c: Column | str) -> Column:
    """A CSV field: quoted only when it holds a comma, a double quote or a line break; quotes doubled."""
    v = F.coalesce(_c(c), F.lit(""))
    needs = F.regexp_like(v, F.lit('[,"\\r\\n]'))
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def csv_record(*cols: Column | str) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def sha256_prefix_id(text: Column | str, hex_digits: int = 15) -> Column:
    """Integer value of the first hex digits of SHA-256 of the UTF-8 text, plus 1."""
    h = F.substring(F.sha2(_c(text), 256), 1, hex_digits)
    return F.conv(h, 16, 10).cast("bigint") + F.lit(1)


def sha256_byte(text: Column | str, index: int) -> Column:
    """Byte `index` (0-based) of the SHA-256 digest of the text, as an int 0..255."""
    h = F.sha2(_c(text), 256)
    return F.conv(F.substring(h, 2 * index + 1, 2), 16, 10).cast("int")


def track_color(global_id: Column | str) -> tuple[Column, Column, Column]:
    """Stable drawing colour (blue, green, red) from the SHA-256 of a track id: 80 + byte mod 176."""
    return tuple(F.lit(80) + F.pmod(sha256_byte(global_id, i), F.lit(176)) for i in range(3))


def uuid_from_hash(*parts: Column | str) -> Column:
    """A UUID-shaped text derived from SHA-256 of the parts joined by NUL: same parts, same id."""
    h = F.sha2(F.concat_ws("\u0000", *[_c(p) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def round_half_even(x: Column, places: int = 0) -> Column:
    return F.bround(x, places)


def float32_round(x: Column, places: int) -> Column:
    """Round a float32 value, widened to double, half to even on its exact binary value."""
    return F.bround(x.cast("float").cast("double"), places)
