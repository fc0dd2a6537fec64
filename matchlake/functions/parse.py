"""Parsing of landed text into typed values, as native column expressions.

The API sends counts, percents, ids and instants as text. Every parse here is
a regular-expression test followed by a ``try_cast``, so bad text becomes
null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text of a played match; serving keeps every status starting with it.
FINISHED = "Match Finished"

WHOLE_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PERCENT_RE = r"^[0-9]+(\.[0-9]+)?%$"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters trimmed from text: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trimmed(c) -> Column:
    """Text without leading or trailing white space (not only blanks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def whole_number(c, type_name: str = "int") -> Column:
    """Trimmed text read as a whole number; anything else is null."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_RE), t.try_cast(type_name))


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a signed decimal number, exponent allowed."""
    return trimmed(c).rlike(DECIMAL_RE)


def decimal_number(c) -> Column:
    """Trimmed text read as a double when it is a decimal number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def percent_number(c) -> Column:
    """'64%' -> 64.0: digits with an optional decimal part and a final '%'."""
    t = trimmed(c)
    return F.when(t.rlike(PERCENT_RE), F.regexp_extract(t, r"^([0-9.]+)%$", 1).try_cast("double"))


def iso_instant(c) -> Column:
    """The UTC instant of ISO text with an offset, such as 2020-09-13T00:30:00+01:00."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_FORMAT))


def starts_with_finished(status) -> Column:
    """Case-sensitive prefix test used by serving; null status is false."""
    return F.coalesce(F.startswith(_col(status), F.lit(FINISHED)), F.lit(False))


def fixture_id_from_key(file_key) -> Column:
    """Digits between '-statistics-' and '.json' at the end of an object key."""
    digits = F.regexp_extract(_col(file_key), r"-statistics-([0-9]+)\.json$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def request_window(as_of, days_back: int = 7, days_ahead: int = 6) -> tuple[Column, Column]:
    """The weekly request's first and last day as 'yyyy-MM-dd' text around a run day."""
    d = F.to_date(_col(as_of))
    return (F.date_format(F.date_sub(d, days_back), "yyyy-MM-dd"),
            F.date_format(F.date_add(d, days_ahead), "yyyy-MM-dd"))


def object_key(prefix: str, token_of, name) -> Column:
    """'<prefix><6-hex token>-<name>': the token is an MD5 prefix, so reruns give the same key."""
    token = F.substring(F.md5(_col(token_of).cast("string")), 1, 6)
    return F.concat(F.lit(prefix), token, F.lit("-"), _col(name).cast("string"))
