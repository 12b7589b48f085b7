"""CSV files: header row, columns typed by name, text that survives a round trip.

Writing and reading agree on every option that changes values: doubled quotes
inside quoted fields, no trimming of surrounding spaces, an empty field for
NULL and ``""`` for the empty string, ``NaN`` for NaN, and timestamps with all
six fraction digits. Files are read as text first and then cast by header name,
because a declared schema would bind by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bare tokens that mean "no value" in columns that are not text.
NULL_TOKENS = ("NA", "null")
# Read-side marker for an unquoted empty field. It never occurs in text, so a
# quoted empty field ("") stays an empty string while an empty field is NULL.
_NO_FIELD = "\u0000"

_TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Render time columns as full-precision text; other columns are written as they are."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, _TIME_TEXT)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, uri: str, mode: str = "overwrite", compression: str | None = None) -> str:
    """Write ``df`` as a folder of UTF-8 CSV files with a header and no row-number column.

    ``mode='overwrite'`` replaces an existing folder at ``uri``; ``compression``
    (such as ``gzip``) compresses each file.
    """
    writer = (
        _as_text(df)
        .write.mode(mode)
        .options(**_COMMON)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(uri)
    return uri


def _is_text(dtype: T.DataType | str) -> bool:
    if isinstance(dtype, str):
        return dtype.strip().lower() == "string"
    return isinstance(dtype, T.StringType)


def _cast(df: DataFrame, types: Mapping[str, T.DataType | str], null_tokens: Iterable[str]) -> DataFrame:
    tokens = ["", *null_tokens]
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        dtype = types.get(name)
        if dtype is not None and not _is_text(dtype):
            c = F.when(~c.isin(*tokens), c).cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def _types_of(types: Mapping[str, T.DataType | str] | T.StructType | None) -> dict:
    if types is None:
        return {}
    if isinstance(types, T.StructType):
        return {f.name: f.dataType for f in types.fields}
    return dict(types)


def read_csv(
    spark: SparkSession,
    uri: str,
    types: Mapping[str, T.DataType | str] | T.StructType | None = None,
    mode: str = "FAILFAST",
    null_tokens: Iterable[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header by URI, casting the columns named in ``types``.

    Columns are matched by header name, never by position; columns not in
    ``types`` stay text. Empty fields become NULL, while a quoted empty field
    stays an empty string; in columns that are not text, empty text and the
    ``null_tokens`` become NULL too. ``mode='FAILFAST'`` makes a row with too few or
    too many fields an error. ``multiline`` allows line breaks inside quoted
    text; turn it off for large single files without them, so Spark can split
    a file across tasks.
    """
    raw = (
        spark.read.options(**_COMMON)
        .option("nullValue", _NO_FIELD)
        .option("emptyValue", "")
        .option("mode", mode)
        .option("multiLine", "true" if multiline else "false")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .csv(uri)
    )
    return _cast(raw, _types_of(types), null_tokens)


_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(?:inity)?))$"


def column_types(text: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """The type of each text column: ``position, column_name, column_type, n_missing``.

    One pass over all rows, with one small row per task. A column is ``bigint`` if all its
    values are whole numbers within 64 bits, ``double`` if all are numbers or if it has no
    values, else ``string``. NULLs are missing; so are the ``null_tokens``, except in text.
    """
    measures, columns = [], []
    for at, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        token = value.isin(*null_tokens)
        whole = value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()
        measures += [
            F.count_if(value.isNull()).alias(f"empty{at}"),
            F.count_if(token).alias(f"token{at}"),
            F.count_if(~token).alias(f"value{at}"),
            F.count_if(~token & ~whole).alias(f"other{at}"),
            F.count_if(~token & ~value.rlike(_NUMBER)).alias(f"text{at}"),
        ]
        kind = (
            F.when(F.col(f"text{at}") > 0, "string")
            .when((F.col(f"other{at}") > 0) | (F.col(f"value{at}") == 0), "double")
            .otherwise("bigint")
        )
        tokens = F.when(F.col(f"text{at}") > 0, 0).otherwise(F.col(f"token{at}"))
        columns.append(
            F.struct(
                F.lit(at + 1).alias("position"),
                F.lit(name).alias("column_name"),
                kind.alias("column_type"),
                (F.col(f"empty{at}") + tokens).alias("n_missing"),
            )
        )
    return text.agg(*measures).select(F.inline(F.array(*columns)))


def infer_csv_types(spark: SparkSession, source: str, multiline: bool = True) -> DataFrame:
    """The column types of the CSV at the URI ``source``, from all its rows; see :func:`column_types`."""
    return column_types(read_csv(spark, source, multiline=multiline))


def read_csv_typed(spark: SparkSession, uri: str, multiline: bool = True) -> DataFrame:
    """Read a CSV whose types nobody declared: one pass finds them, later ones use them."""
    # One row per column of the file.
    types = {r["column_name"]: r["column_type"] for r in infer_csv_types(spark, uri, multiline).collect()}
    return read_csv(spark, uri, types=types, multiline=multiline)


def read_csv_capped(
    spark: SparkSession,
    uri: str,
    nrows: int = 10_000,
    types: Mapping[str, T.DataType | str] | T.StructType | None = None,
) -> DataFrame:
    """The first ``nrows`` data rows of one CSV file (plain or gzip), in file order.

    A compressed file is read by one task, which keeps file order, and the
    limit stops reading once ``nrows`` rows are out. The result is at most
    ``nrows`` rows, so it stays in that one partition, in file order.
    """
    return read_csv(spark, uri, types=types).limit(nrows)
