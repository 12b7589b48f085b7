"""Validation and cleaning of input tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import any_missing, type_code
from txnscore.schema import FEATURES, LABEL, TYPE, TYPE_CODES


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs. ``missing`` lists every one of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged if it has every name, compared exactly (case matters).

    Order, types and extra columns are not checked. Only the schema is read, so
    this runs before any data is touched, on batch and streaming frames alike.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order and values.

    Raises ``ValueError`` naming the columns when two names become equal.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    for name in df.columns:
        groups[name.lower()].append(name)
    clashes = [names for names in groups.values() if len(names) > 1]
    if clashes:
        raise ValueError(
            "column names collide after lower-casing: "
            + "; ".join(", ".join(names) for names in clashes)
        )
    return df.toDF(*[c.lower() for c in df.columns])


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any column (or ``subset``), or NaN in a floating-point one.

    Infinity is kept, text is never judged, and repeated rows all stay.
    """
    columns = list(subset) if subset is not None else df.columns
    return df.where(~any_missing(df, columns))


def tag_problems(
    df: DataFrame,
    features: Iterable[str] = FEATURES,
    type_col: str = TYPE,
    label: str = LABEL,
    codes: Mapping[str, int] = TYPE_CODES,
    out: str = "problem",
) -> DataFrame:
    """Add the first failing check of each row, or NULL when the row is fit to use.

    Checks, in order: ``missing_feature`` (a feature is NULL or NaN),
    ``unknown_type`` (type is NULL or not one of the coded values, by exact
    text) and ``missing_label`` (the label is NULL or not 0 or 1).
    """
    require_columns(df, [*features, type_col, label])
    bad_label = F.coalesce(~F.col(label).isin(0, 1), F.lit(True))
    problem = (
        F.when(any_missing(df, features), "missing_feature")
        .when(type_code(type_col, codes).isNull(), "unknown_type")
        .when(bad_label, "missing_label")
    )
    return df.withColumn(out, problem)
