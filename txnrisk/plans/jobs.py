"""End-to-end jobs: training, batch scoring and explanation, outlier scoring and ingestion.

Every job reads its inputs lazily, persists only the feature tables it
reuses, writes its outputs with overwrite semantics (re-running after a
failure leaves one copy) and returns a DataFrame describing the result.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import explain, forest, iforest, metrics, models, quality, ranking, resample, rows, sampling, treeshap
from txnrisk.operators.preprocess import MODEL_COLUMNS, FittedPreprocessor, TxnPreprocessor
from txnrisk.sources import files
from txnrisk.session import reuse

log = logging.getLogger(__name__)

KNOWN_MODELS = ("random_forest", "logistic_regression", "isolation_forest")


# ----------------------------------------------------------------------------------------------
# Fitting


def fit_models(train: DataFrame, names=KNOWN_MODELS, seed: int = C.SEED, rf_trees: int | None = None,
               rf_depth: int | None = None) -> dict:
    """Fit each configured model on its input; unknown names are skipped with a warning.

    The forest and the logistic regression learn from the SMOTE output, the
    Isolation Forest from the training rows before rebalancing.
    """
    out = {}
    wanted = []
    for name in names:
        if name not in KNOWN_MODELS:
            log.warning("unknown model %r is skipped", name)
            continue
        wanted.append(name)
    balanced = None
    if {"random_forest", "logistic_regression"} & set(wanted):
        balanced = resample.smote(train, seed=seed).transform(reuse)
        n_bal = balanced.count()
    for name in wanted:
        if name == "random_forest":
            m = models.fit_forest(balanced, rf_trees or C.RANDOM_FOREST["n_estimators"],
                                  rf_depth or C.RANDOM_FOREST["max_depth"], seed)
            out[name] = {"model": m, "input_rows": n_bal}
        elif name == "logistic_regression":
            m = models.fit_logistic(balanced, C.LOGISTIC_REGRESSION["C"], C.LOGISTIC_REGRESSION["max_iter"])
            out[name] = {"model": m, "input_rows": n_bal}
        else:
            n_trees = C.ISOLATION_FOREST["n_estimators"]
            nodes, psi = iforest.fit(train, n_trees, C.IFOREST_SAMPLE, seed)
            nodes = nodes.transform(reuse)
            scored = iforest.score(train, nodes, psi)
            s = scored.select(F.lit(0).alias("g"), (F.col("if_score") + 0.5).alias("s")).transform(reuse)
            cut = ranking.exact_quantiles(s, "g", "s", [1.0 - C.ISOLATION_FOREST["contamination"]])[0][0]
            out[name] = {"model": (nodes, psi, cut), "input_rows": train.count()}
    return out


def score_model(name: str, model, feats: DataFrame, keep=(C.ID,)) -> DataFrame:
    """``keep``, ``fraud_probability`` and ``prediction`` (probability >= 0.5) of one fitted model.

    The Isolation Forest's 0/1 outlier flag serves as its probability.
    """
    if name in ("random_forest", "logistic_regression"):
        return models.fraud_probability(model, feats, keep=keep)
    nodes, psi, cut = model
    scored = iforest.score(feats, nodes, psi, id_col=keep[0], keep=keep[1:])
    flag = F.when(F.col("if_score") + F.lit(0.5) > F.lit(cut), 1.0).otherwise(0.0)
    return scored.select(*keep, flag.alias("fraud_probability"), flag.cast("int").alias("prediction"))


def model_scorer(name: str, model):
    """A scorer for the explainers: adds ``fraud_probability`` from ``features``."""
    if name == "logistic_regression":
        return model.scorer()

    def score(df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c != "features"]
        if name == "random_forest":
            return models.fraud_probability(model, df, keep=keep + ["features"]).drop("prediction")
        out = score_model(name, model, df, keep=keep + ["features"])
        return out.drop("prediction")

    return score


# ----------------------------------------------------------------------------------------------
# Model store


def save_store(spark: SparkSession, store_dir: str, fitted: FittedPreprocessor, fitted_models: dict) -> None:
    """Save preprocessor statistics, each model and the feature list; a marker written last completes it."""
    # Until the last line, an earlier store at this place counts as unfinished.
    _mark_store(spark, store_dir, [], 0)
    fitted.save(spark, f"{store_dir}/preprocessor")
    for name, m in fitted_models.items():
        target = f"{store_dir}/models/{name}"
        if name == "isolation_forest":
            nodes, psi, cut = m["model"]
            nodes.coalesce(1).write.mode("overwrite").parquet(f"{target}/nodes")
            spark.createDataFrame([(int(psi), float(cut))], "psi INT, cut DOUBLE").coalesce(1) \
                .write.mode("overwrite").parquet(f"{target}/meta")
        else:
            m["model"].save(spark, target)
    names = fitted.feature_names
    spark.createDataFrame([(i + 1, f, len(names)) for i, f in enumerate(names)],
                          "position INT, feature STRING, n_features INT").coalesce(1) \
        .write.mode("overwrite").parquet(f"{store_dir}/features")
    _mark_store(spark, store_dir, list(fitted_models), STORE_FORMAT)


def _mark_store(spark: SparkSession, store_dir: str, names: list[str], layout: int) -> None:
    spark.createDataFrame([(",".join(names), layout)], "models STRING, format INT").coalesce(1) \
        .write.mode("overwrite").parquet(f"{store_dir}/complete")


# Layout version of the model store; a store written with another layout counts as absent.
STORE_FORMAT = 3


def store_complete(spark: SparkSession, store_dir: str) -> bool:
    try:
        rows = spark.read.parquet(f"{store_dir}/complete").collect()
    except Exception:  # a missing marker means an absent or unfinished store
        return False
    return len(rows) == 1 and "format" in rows[0].asDict() and rows[0]["format"] == STORE_FORMAT


def load_model(spark: SparkSession, store_dir: str, name: str):
    """Load one saved model; fails clearly when the store or the model is missing."""
    if not store_complete(spark, store_dir):
        raise FileNotFoundError(f"no complete model store at {store_dir}; run the training job first")
    saved = spark.read.parquet(f"{store_dir}/complete").first()["models"].split(",")
    if name not in saved:
        raise FileNotFoundError(f"model {name!r} is not in the store at {store_dir} (saved: {saved})")
    target = f"{store_dir}/models/{name}"
    if name == "random_forest":
        return forest.ForestModel.load(spark, target)
    if name == "logistic_regression":
        return models.LinearModel.load(spark, target)
    meta = spark.read.parquet(f"{target}/meta").first()
    return spark.read.parquet(f"{target}/nodes"), int(meta["psi"]), float(meta["cut"])


def load_preprocessor(spark: SparkSession, store_dir: str) -> FittedPreprocessor:
    if not store_complete(spark, store_dir):
        raise FileNotFoundError(f"no complete model store at {store_dir}; run the training job first")
    return FittedPreprocessor.load(spark, f"{store_dir}/preprocessor")


def feature_list(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/features")


# ----------------------------------------------------------------------------------------------
# Training job


def train_job(spark: SparkSession, transfers: DataFrame, store_dir: str, run_log_dir: str | None = None,
              explain_rows: int = C.EXPLAIN_ROWS, seed: int = C.SEED, names=C.MODEL_ORDER) -> DataFrame:
    """Split, preprocess, rebalance, train, evaluate, pick and explain the best model, save everything.

    Returns one row per model with its hold-out metrics and ``is_best``.
    """
    quality.required_columns(transfers)
    labelled = rows.labelled(rows.distinct_transactions(transfers.select(*MODEL_COLUMNS))).transform(reuse)
    split = sampling.stratified_split(labelled, seed=seed).transform(reuse)
    train_rows = split.where(F.col(C.SPLIT) == "train")
    fitted = TxnPreprocessor().fit(train_rows)
    train = fitted.feature_array(train_rows).transform(reuse)
    test = fitted.feature_array(split.where(F.col(C.SPLIT) == "test")).transform(reuse)
    fitted_models = fit_models(train, names, seed)
    scores = None
    for name, m in fitted_models.items():
        s = score_model(name, m["model"], test, keep=(C.ID, C.LABEL)).select(
            F.lit(name).alias("model"), F.col(C.LABEL).alias("label"), F.col("fraud_probability").alias("score"))
        scores = s if scores is None else scores.unionByName(s)
    evaluated = metrics.evaluate(scores).transform(reuse)
    metrics.quality_gate(evaluated, C.MIN_ROC_AUC, C.MIN_PR_AUC)
    best, _ = metrics.best_model(evaluated, list(fitted_models))
    save_store(spark, store_dir, fitted, fitted_models)
    if run_log_dir:
        append_run(spark, run_log_dir, fitted_models, evaluated)
    if best in fitted_models:
        sample = sampling.sample_rows(test, explain_rows, seed, "explain")
        attributions = explain_model(spark, best, fitted_models[best]["model"], sample, train, fitted, seed)
        explain.importance(attributions).coalesce(1).write.mode("overwrite").parquet(f"{store_dir}/shap_importance")
    return evaluated.withColumn("is_best", F.col("model") == F.lit(best))


# Models explained by their trees: the fraud probability of the random forest, and
# the path length of the Isolation Forest, from which its flag follows.
TREE_MODELS = ("random_forest", "isolation_forest")


def tree_nodes(name: str, model) -> pd.DataFrame:
    """Node table of a fitted forest for Tree SHAP."""
    return model.nodes if name == "random_forest" else iforest.path_length_nodes(model[0])


def explain_model(spark, name: str, model, rows_: DataFrame, background_pool: DataFrame,
                  fitted: FittedPreprocessor, seed: int = C.SEED) -> DataFrame:
    """Shapley values of one model: Tree SHAP for the forests, Kernel SHAP against a background otherwise."""
    if name in TREE_MODELS:
        return treeshap.explain(rows_, tree_nodes(name, model), fitted.feature_names)
    background = sampling.sample_rows(background_pool, C.BACKGROUND_ROWS, seed, "background")
    return explain.kernel_shap(rows_, background, model_scorer(name, model), fitted.feature_names)


def append_run(spark, run_log_dir: str, fitted_models: dict, evaluated: DataFrame, run_id: str | None = None) -> str:
    """Append parameters and hold-out metrics of every fitted model under one new run id."""
    from txnrisk.plans.model_queries import MODEL_PARAMS

    entries = []
    for name in fitted_models:
        entries += [(name, "param", k, v) for k, v in MODEL_PARAMS[name].items()]
    for r in evaluated.collect():
        if r["model"] in fitted_models:
            entries += [(r["model"], "metric", k, repr(float(r[k])) if r[k] is not None else "")
                        for k in ("roc_auc", "pr_auc", "f1_score", "precision", "recall")]
    return files.append_run_log(spark, entries, run_log_dir, run_id)


# ----------------------------------------------------------------------------------------------
# Batch scoring and explanation


def batch_predict(spark: SparkSession, incoming: DataFrame, store_dir: str, model: str = "random_forest",
                  out_dir: str | None = None) -> DataFrame:
    """Score new transactions with the saved preprocessor and model; write and return the predictions."""
    fitted = load_preprocessor(spark, store_dir)
    m = load_model(spark, store_dir, model)
    feats = fitted.feature_array(rows.distinct_transactions(incoming), label=None)
    out = score_model(model, m, feats).select(C.ID, F.lit(model).alias("model"), "fraud_probability", "prediction")
    if out_dir:
        out.write.mode("overwrite").parquet(out_dir)
        return spark.read.parquet(out_dir)
    return out


def batch_explain(spark: SparkSession, incoming: DataFrame, store_dir: str, model: str = "random_forest",
                  attributions_dir: str | None = None, background: DataFrame | None = None, top: int = 10) -> DataFrame:
    """Top features of a saved model on the given rows, by mean absolute Shapley value."""
    fitted = load_preprocessor(spark, store_dir)
    m = load_model(spark, store_dir, model)
    feats = fitted.feature_array(rows.distinct_transactions(incoming), label=None)
    if model in TREE_MODELS:
        attributions = treeshap.explain(feats, tree_nodes(model, m), fitted.feature_names)
    else:
        if background is None:
            raise ValueError("a background sample is needed to explain a non-tree model")
        attributions = explain.kernel_shap(feats, background, model_scorer(model, m), fitted.feature_names)
    if attributions_dir:
        attributions.write.mode("overwrite").parquet(attributions_dir)
        attributions = spark.read.parquet(attributions_dir)
    return explain.importance(attributions, top)


