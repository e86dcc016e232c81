"""The training preprocessor: balance features, scaling and one-hot type encoding.

``TxnPreprocessor.fit`` reads training rows only and returns a
``FittedPreprocessor`` holding a few numbers per feature. Applying it is one
projection with those numbers inlined; it never shuffles. The fitted state
saves to and loads from a small Parquet table, so a later job can reload it
and produce identical features.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import balance_deltas, clean_money, dest_balance_error, orig_balance_error
from txnrisk.operators import encoding, scaling
from txnrisk.session import REUSE

NUMERIC_FEATURES = [
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "balance_change_orig", "balance_change_dest", "orig_balance_error", "dest_balance_error",
]

# What the models need of a labelled transaction.
MODEL_COLUMNS = [C.ID, C.TYPE, *C.MONEY_COLUMNS, C.LABEL]

ENCODINGS = ("onehot", "label", "ordinal")


def derived_features(df: DataFrame, keep=(C.ID,), tolerance: float = 0.0) -> DataFrame:
    """``keep`` columns, the nine numeric features (NaN as null) and the raw type."""
    d = balance_deltas()
    cols = [clean_money(F.col(c)).alias(c) for c in C.MONEY_COLUMNS]
    cols += [d["balance_change_orig"].alias("balance_change_orig"), d["balance_change_dest"].alias("balance_change_dest"),
             orig_balance_error(tolerance=tolerance).cast("double").alias("orig_balance_error"),
             dest_balance_error(tolerance=tolerance).cast("double").alias("dest_balance_error")]
    return df.select(*keep, *cols, F.col(C.TYPE))


@dataclass
class FittedPreprocessor:
    """Fitted statistics: per numeric feature (centre, scale, training mean of the scaled value)."""

    scaling_method: str
    encoding_method: str
    numeric: dict = field(default_factory=dict)
    vocabulary: list = field(default_factory=list)
    fill: dict = field(default_factory=dict)
    tolerance: float = 0.0

    @property
    def onehot_names(self) -> list[str]:
        return encoding.feature_names(C.TYPE, self.vocabulary)

    @property
    def feature_names(self) -> list[str]:
        """Model feature order: the nine numeric features, then the one-hot type columns."""
        return NUMERIC_FEATURES + (self.onehot_names if self.encoding_method == "onehot" else [C.TYPE])

    def statistics(self) -> list[tuple]:
        """``(position, feature, method, centre, scale)`` per feature."""
        rows = [(i + 1, f, self.scaling_method, self.numeric[f][0], self.numeric[f][1])
                for i, f in enumerate(NUMERIC_FEATURES)]
        if self.encoding_method == "onehot":
            rows += [(len(rows) + j + 1, n, "onehot", 0.0, 1.0) for j, n in enumerate(self.onehot_names)]
        return rows

    def transform(self, df: DataFrame, keep=(C.ID,), label: str | None = C.LABEL, fill_missing: bool = False) -> DataFrame:
        """Scaled numeric features, ``type_onehot`` (or the type index) and the label, last.

        With ``fill_missing`` a null feature takes the training mean of that
        scaled feature, as the models need complete rows.
        """
        base = derived_features(df, keep=list(keep) + ([label] if label and label in df.columns else []),
                                tolerance=self.tolerance)
        cols = []
        for f in NUMERIC_FEATURES:
            x = scaling.scaled_column(f, *self.numeric[f])
            if fill_missing and self.fill.get(f) is not None:
                x = F.coalesce(x, F.lit(float(self.fill[f])))
            cols.append(x.alias(f))
        if self.encoding_method == "onehot":
            cols.append(encoding.onehot_array(C.TYPE, self.vocabulary).alias("type_onehot"))
        elif self.encoding_method == "label":
            cols.append(encoding.index_column(C.TYPE, self.vocabulary, "error").alias(C.TYPE))
        else:
            cols.append(encoding.index_column(C.TYPE, self.vocabulary, "minus_one").alias(C.TYPE))
        tail = [F.col(label)] if label and label in df.columns else []
        return base.select(*keep, *cols, *tail)

    def feature_array(self, df: DataFrame, keep=(C.ID,), label: str | None = C.LABEL, fill_missing: bool = True) -> DataFrame:
        """``keep``, ``features`` (array of doubles in ``feature_names`` order) and the label, if ``df`` has one."""
        t = self.transform(df, keep=keep, label=label, fill_missing=fill_missing)
        parts = [F.array(*[F.col(f) for f in NUMERIC_FEATURES])]
        if self.encoding_method == "onehot":
            parts.append(F.col("type_onehot"))
        else:
            parts.append(F.array(F.col(C.TYPE).cast("double")))
        tail = [F.col(label)] if label and label in t.columns else []
        return t.select(*keep, F.concat(*parts).alias("features"), *tail)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a one-partition Parquet table (a few dozen rows)."""
        meta = json.dumps({"scaling_method": self.scaling_method, "encoding_method": self.encoding_method,
                           "vocabulary": self.vocabulary, "tolerance": self.tolerance})
        rows = [(p, f, m, c, s, self.fill.get(f), meta) for p, f, m, c, s in self.statistics()]
        spark.createDataFrame(
            rows, "position INT, feature STRING, method STRING, centre DOUBLE, scale DOUBLE, fill DOUBLE, meta STRING"
        ).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedPreprocessor":
        rows = spark.read.parquet(path).orderBy("position").collect()
        if not rows:
            raise ValueError(f"no preprocessor statistics at {path}")
        meta = json.loads(rows[0]["meta"])
        numeric = {r["feature"]: (r["centre"], r["scale"]) for r in rows if r["feature"] in NUMERIC_FEATURES}
        fill = {r["feature"]: r["fill"] for r in rows if r["feature"] in NUMERIC_FEATURES}
        return cls(meta["scaling_method"], meta["encoding_method"], numeric, meta["vocabulary"], fill,
                   meta.get("tolerance", 0.0))


class TxnPreprocessor:
    """Derive balance features, scale the numeric features and encode the type, fitted on training rows."""

    def __init__(self, scaling_method: str = "robust", encoding_method: str = "onehot", tolerance: float = 0.0,
                 approx_quantiles: bool = False):
        if scaling_method not in scaling.FITTERS:
            raise ValueError(f"unknown scaling method {scaling_method!r}; expected one of {sorted(scaling.FITTERS)}")
        if encoding_method not in ENCODINGS:
            raise ValueError(f"unknown encoding method {encoding_method!r}; expected one of {list(ENCODINGS)}")
        self.scaling_method = scaling_method
        self.encoding_method = encoding_method
        self.tolerance = tolerance
        self.approx_quantiles = approx_quantiles

    def transform(self, df: DataFrame, **kwargs) -> DataFrame:
        raise RuntimeError("the preprocessor must be fitted before it is applied")

    def fit(self, train: DataFrame) -> FittedPreprocessor:
        feats = derived_features(train, keep=(), tolerance=self.tolerance).persist(REUSE)
        try:
            if self.scaling_method == "robust":
                stats = scaling.fit_robust(feats, NUMERIC_FEATURES, approx=self.approx_quantiles)
            else:
                stats = scaling.fit_scaler(feats, NUMERIC_FEATURES, self.scaling_method)
            vocab = encoding.fit_vocabulary(feats, C.TYPE)
            means = scaling.fit_means(feats, NUMERIC_FEATURES)
        finally:
            feats.unpersist()
        fill = {}
        for f in NUMERIC_FEATURES:
            c, s = stats[f]
            fill[f] = None if means[f] is None or c is None else (means[f] - c) / s
        return FittedPreprocessor(self.scaling_method, self.encoding_method, stats, vocab, fill, self.tolerance)
