"""Column expressions shared across jobs."""

from txnrisk.functions.columns import (
    balance_deltas,
    clean_money,
    dest_balance_error,
    fixed_score,
    is_missing,
    normalised_tag,
    orig_balance_error,
    uniform,
)

__all__ = [
    "balance_deltas",
    "clean_money",
    "dest_balance_error",
    "fixed_score",
    "is_missing",
    "normalised_tag",
    "orig_balance_error",
    "uniform",
]
