"""Column expressions shared by the operators: bands, null-safe change tests, array guards."""

from strata.functions.columns import (
    any_true_flag,
    append_arrays,
    approx_distinct,
    classify_bands,
    differs,
)

__all__ = [
    "any_true_flag",
    "append_arrays",
    "approx_distinct",
    "classify_bands",
    "differs",
]
