"""Column expressions used by the reports and checks."""

from dimwright.functions.columns import (
    all_present,
    bin_values,
    concat_label,
    decimal_mean,
    exact_mean,
    fold_text,
    null_count,
    safe_ratio,
)

__all__ = [
    "all_present",
    "bin_values",
    "concat_label",
    "decimal_mean",
    "exact_mean",
    "fold_text",
    "null_count",
    "safe_ratio",
]
