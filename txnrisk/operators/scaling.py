"""Scalers and imputers fitted on training rows and applied as literal arithmetic.

Fitting collects a few numbers per column; applying is a projection with
those numbers inlined, so it needs no shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import clean_money
from txnrisk.operators import ranking


def _cleaned(df: DataFrame, cols) -> DataFrame:
    return df.select(*[clean_money(F.col(c)).alias(c) for c in cols])


def fit_standard(train: DataFrame, cols) -> dict:
    """``{col: (mean, population std or 1 when 0)}`` over non-missing values."""
    clean = _cleaned(train, cols)
    row = clean.agg(*[F.avg(c).alias(f"a{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        s = row[f"s{i}"]
        out[c] = (row[f"a{i}"], 1.0 if s is None or s == 0 else s)
    return out


def fit_minmax(train: DataFrame, cols) -> dict:
    """``{col: (min, max - min or 1 when equal)}`` over non-missing values."""
    clean = _cleaned(train, cols)
    row = clean.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        out[c] = (lo, 1.0 if lo is None or hi == lo else hi - lo)
    return out


def long_values(df: DataFrame, cols, name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(feature, value)`` rows with NaN as null."""
    structs = [F.struct(F.lit(c).alias(name), clean_money(F.col(c)).cast("double").alias(value)) for c in cols]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def fit_robust(train: DataFrame, cols, approx: bool = False, accuracy: int = 10_000) -> dict:
    """``{col: (median, IQR or 1 when 0)}``.

    Exact quantiles interpolate linearly at position p*(n-1). With ``approx``
    Spark's quantile sketch is used; its rank error is at most n/accuracy.
    """
    if approx:
        clean = _cleaned(train, cols)
        row = clean.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
                          for i, c in enumerate(cols)]).first()
        qs = {c: row[f"q{i}"] for i, c in enumerate(cols)}
    else:
        qs = ranking.exact_quantiles(long_values(train, cols), "feature", "value", [0.25, 0.5, 0.75])
    out = {}
    for c in cols:
        q = qs.get(c)
        if not q:
            out[c] = (None, 1.0)
            continue
        iqr = q[2] - q[0]
        out[c] = (q[1], 1.0 if iqr == 0 else iqr)
    return out


FITTERS = {"standard": fit_standard, "robust": fit_robust, "minmax": fit_minmax}


def fit_scaler(train: DataFrame, cols, method: str) -> dict:
    if method not in FITTERS:
        raise ValueError(f"unknown scaling method {method!r}; expected one of {sorted(FITTERS)}")
    return FITTERS[method](train, cols)


def scaled_column(c: str, centre, scale):
    x = clean_money(F.col(c))
    if centre is None:
        return F.lit(None).cast("double")
    return (x - F.lit(float(centre))) / F.lit(float(scale))


def apply_scaler(df: DataFrame, stats: dict, keep=()) -> DataFrame:
    """``keep`` columns, then each fitted column as (x - centre) / scale; null stays null."""
    return df.select(*keep, *[scaled_column(c, *stats[c]).alias(c) for c in stats])


def fit_means(train: DataFrame, cols) -> dict:
    """Mean of non-missing training values per column (None when there are none)."""
    clean = _cleaned(train, cols)
    row = clean.agg(*[F.avg(c).alias(f"a{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"a{i}"] for i, c in enumerate(cols)}


def impute_means(df: DataFrame, means: dict, keep=()) -> DataFrame:
    """Replace null and NaN by the fitted mean; a column without a mean stays as it is."""
    cols = [F.coalesce(clean_money(F.col(c)), F.lit(m).cast("double")).alias(c) if m is not None
            else clean_money(F.col(c)).alias(c) for c, m in means.items()]
    return df.select(*keep, *cols)


def fit_mode(train: DataFrame, col: str):
    """The most frequent non-null value; ties go to the smallest value."""
    counts = train.where(F.col(col).isNotNull()).groupBy(col).count()
    row = counts.orderBy(F.desc("count"), F.asc(col)).first()
    return None if row is None else row[0]
