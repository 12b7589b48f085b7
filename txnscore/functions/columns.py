"""Column expressions. Each returns a ``Column`` built from Spark's own functions,
so it stays inside generated code and needs no Python worker."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.schema import LABEL_WORDS, PICKUP_TIME_FORMAT, TYPE_CODES

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c: ColumnOrName, table: Mapping) -> Column:
    """CASE WHEN c = k1 THEN v1 ... END; anything else, NULL included, gives NULL."""
    c = _col(c)
    expr = None
    for key, value in table.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def type_code(c: ColumnOrName, codes: Mapping[str, int] = TYPE_CODES) -> Column:
    """Fixed integer code of a transfer type, by exact text; NULL for unknown text."""
    return _lookup(c, codes).cast("int")


def label_word(c: ColumnOrName, words: Mapping[int, str] = LABEL_WORDS) -> Column:
    """'Fraud' for 1, 'Fair' for 0, NULL for anything else."""
    return _lookup(c, words).cast("string")


def is_missing(c: ColumnOrName, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating-point columns. Infinity is a value, not missing."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: Iterable[str]) -> Column:
    """True when any of ``columns`` is NULL or NaN on the row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = [is_missing(F.col(f"`{c}`"), types[c]) for c in columns]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def nan_safe(c: ColumnOrName) -> Column:
    """The value, or NULL where it is NaN: aggregates then skip NaN like NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def hour_of_step(step: ColumnOrName) -> Column:
    """Hour of day of an hourly step counter that starts at 1: (step - 1) mod 24."""
    return F.pmod(_col(step) - 1, F.lit(24)).cast("int")


def day_of_step(step: ColumnOrName) -> Column:
    """Day of an hourly step counter that starts at 1: steps 1 to 24 are day 1."""
    return (F.floor((_col(step) - 1) / 24) + 1).cast("bigint")


# Pattern letters understood by ``local_time``: the field each one fills and
# the digits it accepts. Longer letters come first so that MM wins over M.
_PATTERN_LETTERS = (
    ("yyyy", "year", r"(\d{4})"),
    ("MM", "month", r"(\d{2})"),
    ("M", "month", r"(\d{1,2})"),
    ("dd", "day", r"(\d{2})"),
    ("d", "day", r"(\d{1,2})"),
    ("HH", "hour", r"(\d{2})"),
    ("H", "hour", r"(\d{1,2})"),
    ("mm", "minute", r"(\d{2})"),
    ("ss", "second", r"(\d{2})"),
)


def _time_regex(pattern: str) -> tuple[str, list[str]]:
    """A Java regex for ``pattern`` (surrounding white space allowed) and the
    field filled by each group, in order. Quoted text ('T') is literal."""
    parts, fields, i = [], [], 0
    while i < len(pattern):
        if pattern[i] == "'":
            end = pattern.index("'", i + 1)
            parts.append(re.escape(pattern[i + 1 : end]))
            i = end + 1
            continue
        for letters, field, digits in _PATTERN_LETTERS:
            if pattern.startswith(letters, i):
                parts.append(digits)
                fields.append(field)
                i += len(letters)
                break
        else:
            if pattern[i].isalpha():
                raise ValueError(f"unsupported pattern letter {pattern[i]!r} in {pattern!r}")
            parts.append(re.escape(pattern[i]))
            i += 1
    missing = {"year", "month", "day"} - set(fields)
    if missing or len(fields) != len(set(fields)):
        raise ValueError(f"pattern {pattern!r} needs year, month and day exactly once")
    return r"^\s*" + "".join(parts) + r"\s*$", fields


def local_time(c: ColumnOrName, pattern: str = PICKUP_TIME_FORMAT) -> Column:
    """Parse text written in ``pattern`` into a TIMESTAMP_NTZ, exactly as written.

    The default pattern, M/d/yyyy H:mm:ss, takes one- or two-digit month, day
    and hour and two-digit minutes and seconds. Surrounding white space is
    allowed. No time zone is involved, so the session zone cannot shift the
    value. Text in any other form, and impossible dates or times (September
    31, hour 25, minute or second 60 and above) give NULL.
    """
    regex, fields = _time_regex(pattern)
    text = _col(c)
    value = {
        field: F.regexp_extract(text, regex, i + 1).try_cast("int") for i, field in enumerate(fields)
    }
    zero = F.lit(0)
    hour, minute, second = (value.get(f, zero) for f in ("hour", "minute", "second"))
    valid = text.rlike(regex) & (second < 60) & (minute < 60)
    made = F.try_make_timestamp_ntz(value["year"], value["month"], value["day"], hour, minute, second)
    return F.when(valid, made)
