"""Projections that pick model inputs and remove labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.operators.validate import require_columns
from txnscore.schema import FEATURES, KEY, LABEL


def select_features(
    df: DataFrame,
    features: Iterable[str] = FEATURES,
    label: str | None = LABEL,
    keep: Iterable[str] = (KEY,),
) -> DataFrame:
    """Project ``keep``, then the features in their fixed order, then the label."""
    names = [*keep, *features, *([label] if label else [])]
    require_columns(df, names)
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Remove the label column by exact name; a table without it passes unchanged."""
    if label not in df.columns:
        return df
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != label])
