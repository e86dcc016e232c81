"""Explanation queries: Shapley values, LIME surrogates and permutation importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import explain, models, resample, treeshap
from txnrisk.operators.preprocess import NUMERIC_FEATURES
from txnrisk.plans.metric_queries import scored_split_rows
from txnrisk.plans.model_queries import model_inputs
from txnrisk.plans.sampling_queries import background_sample, explain_sample
from txnrisk.session import reuse


def _explained(spark, data_dir, inp, max_samples: int = C.EXPLAIN_ROWS) -> DataFrame:
    ids = explain_sample(spark, data_dir, max_samples)
    return inp.test_all_labels.join(ids, C.ID).select(C.ID, "features")


def tree_shap(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Path-dependent Shapley values of the SMOTE-trained forest for the sampled test transactions."""
    inp = model_inputs(spark, data_dir)
    balanced = resample.smote(inp.train).transform(reuse)
    forest = models.fit_forest(balanced, n_trees, max_depth)
    return treeshap.explain(_explained(spark, data_dir, inp), forest.nodes, inp.fitted.feature_names)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute Shapley value of the forest over the sampled test rows."""
    return explain.importance(tree_shap(spark, data_dir))


def _logistic(inp):
    return models.fit_logistic(inp.train).scorer()


def kernel_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel SHAP values of the logistic regression against the seeded training background."""
    inp = model_inputs(spark, data_dir)
    scorer = _logistic(inp)
    background = inp.train.join(background_sample(spark, data_dir), C.ID).select(C.ID, "features")
    return explain.kernel_shap(_explained(spark, data_dir, inp), background, scorer, inp.fitted.feature_names)


def lime_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bins of the nine numeric training features with frequency, mean, spread and bounds."""
    inp = model_inputs(spark, data_dir)
    train_rows = inp.fitted.transform(inp.train.select(C.ID).join(_raw_train(spark, data_dir), C.ID))
    return explain.quartile_bins(train_rows, NUMERIC_FEATURES)


def _raw_train(spark, data_dir) -> DataFrame:
    from txnrisk.operators import rows
    from txnrisk.sources import tables

    return rows.training_rows(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir))


def _surrogates(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """Local surrogates of the logistic regression around the test transactions ``ids``."""
    inp = model_inputs(spark, data_dir)
    train_scaled = inp.fitted.transform(_raw_train(spark, data_dir))
    bins = explain.quartile_bins(train_scaled, NUMERIC_FEATURES).toPandas()
    onehots = inp.fitted.onehot_names
    categorical = {}
    if onehots:
        freq = train_scaled.agg(*[F.avg(F.col("type_onehot")[i]).alias(f"p{i}") for i in range(len(onehots))]).first()
        for i, name in enumerate(onehots):
            p1 = float(freq[f"p{i}"] or 0.0)
            categorical[name] = ([0.0, 1.0], [1.0 - p1, p1])
    target = inp.test_all_labels.join(ids, C.ID).select(C.ID, "features")
    return explain.lime_explain(target, bins, categorical, _logistic(inp), inp.fitted.feature_names)


def lime_explain(spark: SparkSession, data_dir: str, txn_id: int | None = None) -> DataFrame:
    """Ten strongest weights of a local ridge surrogate of the logistic regression around one test transaction."""
    return _surrogates(spark, data_dir, explain_sample(spark, data_dir, 1, txn_id=txn_id))


def lime_explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same surrogates around every sampled test transaction, to compare them with Shapley values."""
    return _surrogates(spark, data_dir, explain_sample(spark, data_dir))


PERMUTED_FEATURES = ["amount", "orig_balance_error", "dest_balance_error", "step"]


def _rule_prediction(cols: dict):
    a = cols["amount"]
    a = F.when(a.isNull() | F.isnan(a) | (a < 0), F.lit(0.0)).otherwise(a)
    units = F.least(F.floor(a / F.lit(2000.0)), F.lit(300)).cast("double")
    score = (F.lit(300.0) * cols["orig_balance_error"].cast("double")
             + F.lit(400.0) * cols["dest_balance_error"].cast("double") + units) / F.lit(1000.0)
    return (score >= F.lit(0.5)).cast("int")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in test accuracy of the rule score when each input is permuted, over 5 seeded repeats."""
    test = scored_split_rows(spark, data_dir)
    return explain.permutation_importance(test, PERMUTED_FEATURES, _rule_prediction)
