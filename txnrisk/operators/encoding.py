"""Categorical encoders with vocabularies fitted on training rows.

A vocabulary is the sorted set of distinct values of one column. It is collected
once and becomes one constant of the plan, so that encoding is a plain
projection whatever the number of categories. One-hot rows hold an entry for each
category, so a vocabulary is never larger than a single encoded row.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_vocabulary(train: DataFrame, col: str) -> list[str]:
    """Distinct non-null values in code-point order."""
    return sorted(r[0] for r in train.where(F.col(col).isNotNull()).select(col).distinct().collect())


def _constant(values: list[str]) -> Column:
    """A list of strings as one constant."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def feature_names(col: str, vocab: list[str]) -> list[str]:
    return [f"{col}_{v}" for v in vocab]


def onehot_array(col: str, vocab: list[str]) -> Column:
    """0/1 doubles, one per vocabulary entry; unseen and null values give all zeros."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    place = F.array_position(_constant(vocab), F.col(col)).cast("int")
    return F.when(place > 0, F.concat(zeros(place - 1), F.array(F.lit(1.0)), zeros(len(vocab) - place))).otherwise(zeros(len(vocab)))


def names_array(col: str, vocab: list[str]) -> Column:
    return _constant(feature_names(col, vocab))


def index_column(col: str, vocab: list[str], unseen: str = "error") -> Column:
    """0-based vocabulary index. ``unseen``: 'error' fails the job naming the value, 'minus_one' gives -1.

    Null input gives null with 'error' and -1 with 'minus_one'.
    """
    found = F.nullif(F.array_position(_constant(vocab), F.col(col)), F.lit(0)).cast("int") - 1
    if unseen == "error":
        failure = F.raise_error(F.concat(F.lit(f"unseen value in column {col}: "), F.col(col))).cast("int")
        return F.when(F.col(col).isNull(), F.lit(None).cast("int")).when(found.isNull(), failure).otherwise(found)
    if unseen == "minus_one":
        return F.coalesce(found, F.lit(-1)).cast("int")
    raise ValueError(f"unknown policy for unseen values {unseen!r}")
