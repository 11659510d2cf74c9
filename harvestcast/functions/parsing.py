"""Column expressions for reading landed price text.

Vendors deliver prices as CSV text.  Every job in the library agrees on one
definition of a readable line, so that cleaning, quarantining and reporting
can never disagree about which lines count:

* a date is readable when its text is a real calendar date written exactly
  ``yyyy-MM-dd`` with no surrounding spaces;
* a value is readable when its text, trimmed of spaces, is an optional minus
  sign, digits, and optionally a point followed by digits.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
"""Shape of a readable date text: four, two and two ASCII digits."""

VALUE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
"""Shape of a readable price text after trimming spaces."""

SPLIT_SEED = "1234"
"""Seed text of the reproducible train/test split."""

TEST_BUCKET_FROM = 8000
"""Rows whose split bucket is at or above this value (of 10000) are test rows."""

LOAD_OFFSET_HOURS = 3
"""The load stamp is the loader's clock minus this many hours."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """The date of a readable date text, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_date_text(c: str | Column) -> Column:
    """True when the text is a readable date; never null."""
    return parse_date_text(c).isNotNull()


def trim_spaces(c: str | Column) -> Column:
    """Trim ASCII spaces only (not tabs or other white space)."""
    return F.trim(_col(c), F.lit(" "))


def is_valid_value_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number; never null."""
    return F.coalesce(trim_spaces(c).rlike(VALUE_PATTERN), F.lit(False))


def parse_value_text(c: str | Column) -> Column:
    """The number of a readable value text, else null (never NaN or infinite)."""
    t = trim_spaces(c)
    return F.when(t.rlike(VALUE_PATTERN), t.try_cast("double"))


def coerce_numeric(c: str | Column) -> Column:
    """Lenient number parse: anything unreadable, NaN included, becomes null."""
    v = _col(c).try_cast("double")
    return F.when(~F.isnan(v), v)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed number of hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def load_stamp(run_time: Column | None = None, offset_hours: int = LOAD_OFFSET_HOURS) -> Column:
    """Load stamp: ``run_time`` (default: now) minus ``offset_hours`` hours."""
    now = F.current_timestamp() if run_time is None else run_time
    return now - F.make_dt_interval(hours=F.lit(offset_hours))


def split_bucket(key: str | Column, date: str | Column, seed: str = SPLIT_SEED) -> Column:
    """Reproducible bucket 0..9999 of a (series key, date) pair.

    The first eight hex digits of ``md5(seed|key|yyyy-MM-dd)`` read as a base-16
    integer, modulo 10000.  It depends on nothing but the key and the date, so
    the split never changes with partitioning, reruns or cluster size.
    """
    text = F.concat_ws(
        "|", F.lit(seed), _col(key).cast("string"), F.date_format(_col(date), "yyyy-MM-dd")
    )
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(10000))


def split_label(key: str | Column, date: str | Column, seed: str = SPLIT_SEED) -> Column:
    """'test' when the split bucket is at least 8000, else 'train'."""
    return F.when(split_bucket(key, date, seed) >= TEST_BUCKET_FROM, F.lit("test")).otherwise(
        F.lit("train")
    )


def clean_label(c: str | Column) -> Column:
    """Catalogue labels such as commodity names: trimmed of spaces, lower case."""
    return F.lower(trim_spaces(c))


def header_names_ok(header: str | Column) -> Column:
    """True when a CSV header names exactly the two fields date and value.

    A leading byte-order mark is ignored, and names compare trimmed of spaces
    and ignoring case.
    """
    h = F.regexp_replace(_col(header), "^\\x{FEFF}", "")
    parts = F.split(h, ",", -1)
    return F.coalesce(
        (F.size(parts) == 2)
        & (F.lower(trim_spaces(F.get(parts, 0))) == "date")
        & (F.lower(trim_spaces(F.get(parts, 1))) == "value"),
        F.lit(False),
    )


TIME_KEY_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "yyyy-M-d", "yyyy-MM-dd HH:mm:ss")
"""Formats tried, in order, when a time key is parsed without a fixed pattern."""


def parse_time_key(c: str | Column, formats: tuple[str, ...] = TIME_KEY_FORMATS,
                   strict: bool = False) -> Column:
    """Parse a date text trying several formats; the first that reads wins.

    Spaces around the text are ignored.  Unreadable text gives null, or,
    with ``strict``, fails the query naming the text.
    """
    t = trim_spaces(c)
    parsed = F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in formats])
    if strict:
        parsed = F.when(
            t.isNull() | parsed.isNotNull(), parsed
        ).otherwise(F.raise_error(F.concat(F.lit("unreadable time key: "), t)).cast("timestamp"))
    return parsed.cast("date")


def parse_date_strict(c: str | Column) -> Column:
    """Like :func:`parse_date_text` but fails the query on unreadable non-null text."""
    c = _col(c)
    d = parse_date_text(c)
    return F.when(c.isNull() | d.isNotNull(), d).otherwise(
        F.raise_error(F.concat(F.lit("unreadable date: "), c)).cast("date")
    )


def parse_value_strict(c: str | Column) -> Column:
    """Like :func:`parse_value_text` but fails the query on unreadable non-null text."""
    c = _col(c)
    v = parse_value_text(c)
    return F.when(c.isNull() | v.isNotNull(), v).otherwise(
        F.raise_error(F.concat(F.lit("unreadable number: "), c)).cast("double")
    )
