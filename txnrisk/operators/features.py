"""Feature derivation: leaky-column removal and balance-consistency features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import balance_deltas, dest_balance_error, orig_balance_error

BALANCE_FEATURES = ["balance_change_orig", "balance_change_dest", "orig_balance_error", "dest_balance_error"]


def drop_leaky_columns(df: DataFrame, mode: str = "train", columns=tuple(C.LEAKY_COLUMNS)) -> DataFrame:
    """Drop the upstream flag and account names, and the hour step in training mode.

    Absent names are ignored and names match exactly. In outlier mode the step
    is kept and moved right after the id, as the outlier detectors use it.
    """
    if mode not in ("train", "outlier"):
        raise ValueError(f"unknown mode {mode!r}; expected 'train' or 'outlier'")
    to_drop = list(columns) + ([C.STEP] if mode == "train" else [])
    present = set(df.columns)
    kept = [c for c in df.columns if c not in to_drop or c not in present]
    kept = [c for c in kept if c not in to_drop]
    if mode == "outlier" and C.STEP in kept and C.ID in kept:
        kept.remove(C.STEP)
        kept.insert(kept.index(C.ID) + 1, C.STEP)
    return df.select(*[F.col(f"`{c}`") for c in kept])


def add_balance_features(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Append the balance deltas and the sender and recipient balance-error flags."""
    cols = dict(balance_deltas())
    cols["orig_balance_error"] = orig_balance_error(tolerance=tolerance)
    cols["dest_balance_error"] = dest_balance_error(tolerance=tolerance)
    return df.withColumns(cols)


def type_risk_summary(df: DataFrame) -> DataFrame:
    """Rows, fraud and balance-error counts per raw type value (null type is one group)."""
    flagged = df.select(
        C.TYPE,
        C.LABEL,
        orig_balance_error().alias("o"),
        dest_balance_error().alias("d"),
    )
    return flagged.groupBy(C.TYPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(C.LABEL) == 1).alias("fraud"),
        F.sum("o").cast("long").alias("sender_errors"),
        F.sum("d").cast("long").alias("recipient_errors"),
    )
