"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes of the two feeds; the city is the file name without them.
CASE_SUFFIX = "_dengue.csv"
CLIMATE_SUFFIX = "_clima.csv"

# Characters the header cleaning removes (besides turning spaces into "_").
HEADER_DROP_CHARS = "#,@&"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_from_path(path: Column | str, suffix: str) -> Column:
    """Last path segment with ``suffix`` removed from its end.

    City slugs contain ``_``, so only the suffix is stripped; nothing is split
    on underscores.
    """
    segment = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(segment, re.escape(suffix) + "$", "")


def strict_iso_date(text: Column | str) -> Column:
    """Date of text that, once trimmed of spaces, is exactly a real yyyy-MM-dd.

    ``03/01/2016``, ``2016-01-03T00:00:00``, blank text and impossible dates
    such as ``2021-02-30`` give NULL.
    """
    trimmed = F.trim(_col(text))
    return F.when(
        trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(trimmed, "yyyy-MM-dd"),
    )


def month_start(date: Column | str) -> Column:
    """First day of the date's month: the key weeks and months share."""
    return F.trunc(_col(date), "month")


def is_missing_text(text: Column | str) -> Column:
    """True for a measure spelled ``null`` (any case) or empty after trimming."""
    trimmed = F.trim(_col(text))
    return trimmed.isNull() | (F.lower(trimmed) == "null") | (trimmed == "")


DECIMAL_TEXT = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_comma(text: Column | str) -> Column:
    """Number written with a decimal comma, or NULL when missing or not a number.

    ``273,6`` -> 273.6, ``,8`` -> 0.8, ``74`` -> 74.0, ``0`` -> 0.0; a value that
    already uses a point (``1000.0``) is read as written. Words that a cast takes for
    numbers, such as ``NaN``, ``Infinity`` or ``12d``, are not numbers here.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_TEXT), F.translate(trimmed, ",", ".").try_cast("double"))


def split_fields(line: Column, separator: str) -> Column:
    """Fields of a CSV line. In double quotes, separators count as text and two quotes as one."""
    sep = re.escape(separator)
    # With a separator in front, each field's match starts at one and none is empty.
    quoted = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(f'{sep}("[^"]*+(?:""[^"]*+)*+"|[^{sep}]*+)'), F.lit(1))
    bare = F.transform(
        quoted, lambda f: F.when(f.rlike(r'(?s)^".*"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )
    return F.when(F.contains(line, F.lit('"')), bare).otherwise(F.split(line, sep, -1))


def clean_header_name(raw: Column | str) -> Column:
    """Header field as a column name: drop ``#,@&``, spaces to ``_``, lower-case.

    Parentheses, ``°`` and ``%`` stay; nothing is trimmed, so two spaces give
    ``__``.
    """
    dropped = F.regexp_replace(_col(raw), "[" + re.escape(HEADER_DROP_CHARS) + "]", "")
    return F.lower(F.translate(dropped, " ", "_"))


def clean_header_text(raw: str) -> str:
    """``clean_header_name`` for a Python string, used to rename DataFrame columns."""
    return re.sub("[" + re.escape(HEADER_DROP_CHARS) + "]", "", raw).replace(" ", "_").lower()


def incidence_percent(cases: Column | str, population: Column | str) -> Column:
    """Cases as a percentage of population; NULL when population is 0 or NULL."""
    pop = _col(population)
    return F.when(pop != 0, _col(cases) * F.lit(100.0) / pop)


def decimal_comma_text(value: Column | str, scale: int = 6) -> Column:
    """Number as text with ``scale`` decimals after a comma, rounded half up.

    No thousands separators and no exponent: 273.6 -> ``273,600000``. NULL stays
    NULL. A value that cannot be written so (over 10**31, or not finite) fails the job.
    """
    as_decimal = _col(value).try_cast(f"decimal(38,{scale})")
    lost = _col(value).isNotNull() & as_decimal.isNull()
    text = F.translate(as_decimal.cast("string"), ".", ",")
    return F.when(lost, F.raise_error(F.concat(F.lit("no decimal text for "), _col(value).cast("string")))).otherwise(text)


def unix_day_micros(date: Column | str) -> Column:
    """Microseconds since the epoch of a date's UTC midnight (zone independent)."""
    return F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY)
