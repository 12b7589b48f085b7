"""Column expressions shared by the operators and jobs."""

from txnscore.functions.columns import (
    any_missing,
    hour_of_step,
    day_of_step,
    is_missing,
    label_word,
    local_time,
    nan_safe,
    type_code,
)

__all__ = [
    "any_missing",
    "day_of_step",
    "hour_of_step",
    "is_missing",
    "label_word",
    "local_time",
    "nan_safe",
    "type_code",
]
