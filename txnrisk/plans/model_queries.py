"""Queries that rebalance, train and apply the fraud classifiers on the supplied split."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import models, resample, rows
from txnrisk.operators.preprocess import MODEL_COLUMNS, FittedPreprocessor, TxnPreprocessor
from txnrisk.sources import tables
from txnrisk.session import reuse

log = logging.getLogger(__name__)


@dataclass
class ModelInputs:
    """Preprocessed feature rows of the supplied split and the preprocessor fitted on its training rows."""

    fitted: FittedPreprocessor
    train: DataFrame
    test: DataFrame
    test_all_labels: DataFrame


def model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    txns, tags = tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir)
    split = rows.with_supplied_split(txns.select(*MODEL_COLUMNS), tags).where(F.col(C.SPLIT).isin("train", "test")).transform(reuse)
    train_rows = rows.labelled(split.where(F.col(C.SPLIT) == "train"))
    fitted = TxnPreprocessor().fit(train_rows)
    train = fitted.feature_array(train_rows).transform(reuse)
    test_any = fitted.feature_array(split.where(F.col(C.SPLIT) == "test"))
    return ModelInputs(fitted, train, rows.labelled(test_any), test_any)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of class-weighted L2 logistic regression on the scaled training rows."""
    inp = model_inputs(spark, data_dir)
    model = models.fit_logistic(inp.train)
    return spark.createDataFrame(models.logistic_coefficients(model, inp.fitted.feature_names),
                                 "feature STRING, coefficient DOUBLE")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability and 0/1 prediction of the logistic regression for every test transaction."""
    inp = model_inputs(spark, data_dir)
    model = models.fit_logistic(inp.train)
    p = model.probability()
    return inp.test_all_labels.select(C.ID, p.alias("fraud_probability"),
                                      (p >= F.lit(0.5)).cast("int").alias("prediction"))


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten features with the largest absolute logistic-regression coefficient."""
    coefs = logistic_regression(spark, data_dir).where(F.col("feature") != "intercept")
    ranked = sorted(((r["feature"], abs(r["coefficient"])) for r in coefs.collect()), key=lambda t: (-t[1], t[0]))[:n]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)],
                                 "rank INT, feature STRING, importance DOUBLE")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training rows plus synthetic fraud rows until both classes are equal."""
    return resample.smote(model_inputs(spark, data_dir).train)


def adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training rows plus adaptively placed synthetic fraud rows."""
    return resample.adasyn(model_inputs(spark, data_dir).train)


def smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE output without the rows of opposite-class mutual-nearest pairs."""
    return resample.smote_tomek(model_inputs(spark, data_dir).train)


def random_forest(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Fraud probability of a 100-tree, depth-10 forest trained on SMOTE output, for every test row."""
    inp = model_inputs(spark, data_dir)
    balanced = resample.smote(inp.train).transform(reuse)
    model = models.fit_forest(balanced, n_trees, max_depth)
    return models.fraud_probability(model, inp.test)


def params_text(params: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in params.items())


MODEL_PARAMS = {
    "random_forest": C.RANDOM_FOREST,
    "logistic_regression": C.LOGISTIC_REGRESSION,
    "isolation_forest": C.ISOLATION_FOREST,
}


def train_models(spark: SparkSession, data_dir: str, names=("random_forest", "logistic_regression",
                                                           "isolation_forest", "gradient_boosting")) -> DataFrame:
    """Fit every configured model on its proper input; unknown names are skipped with a warning."""
    from txnrisk.plans import jobs

    inp = model_inputs(spark, data_dir)
    fitted = jobs.fit_models(inp.train, names)
    out = [(name, int(m["input_rows"]), params_text(MODEL_PARAMS[name])) for name, m in fitted.items()]
    return spark.createDataFrame(out, "model STRING, input_rows BIGINT, params STRING")
