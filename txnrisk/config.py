"""Default settings of the risk-scoring jobs.

These are the values a data team runs with; every job takes them as keyword
arguments so that a run can override any of them.
"""

from __future__ import annotations

SEED = 42
TEST_SIZE = 0.3

# Column names of the transaction export.
ID = "txn_id"
LABEL = "isFraud"
SPLIT = "split"
TYPE = "type"
AMOUNT = "amount"
STEP = "step"
ORIG_OLD = "oldbalanceOrg"
ORIG_NEW = "newbalanceOrig"
DEST_OLD = "oldbalanceDest"
DEST_NEW = "newbalanceDest"
FLAG = "isFlaggedFraud"

# The five money columns, in export order.
MONEY_COLUMNS = [AMOUNT, ORIG_OLD, ORIG_NEW, DEST_OLD, DEST_NEW]

# Columns that must be present before any job runs, in the configured order.
REQUIRED_COLUMNS = ["type", "amount", "isFraud", "nameOrig", "nameDest"]

# Columns removed before training: the upstream rule flag and account names
# leak the label or identify accounts; the hour step is dropped for training.
LEAKY_COLUMNS = ["isFlaggedFraud", "nameOrig", "nameDest"]

# Transaction types whose sender balance must fall by the amount.
ORIG_CHECKED_TYPES = ["CASH-OUT", "TRANSFER"]
# Transaction types whose recipient balance must rise by the amount.
DEST_CHECKED_TYPES = ["CASH-IN", "TRANSFER"]

# Declared data checks.
AMOUNT_MIN = 0.0
CLASS_VALUES = [0, 1]
MISSING_THRESHOLD = 0.1

# Hold-out quality gates; the fallbacks apply when a gate is unset.
MIN_ROC_AUC = 0.90
MIN_PR_AUC = 0.3
FALLBACK_MIN_ROC_AUC = 0.7
FALLBACK_MIN_PR_AUC = 0.3

# Model settings.
RANDOM_FOREST = {"n_estimators": 100, "max_depth": 10, "class_weight": "balanced", "random_state": 42}
LOGISTIC_REGRESSION = {"penalty": "l2", "C": 1.0, "max_iter": 1000, "class_weight": "balanced"}
ISOLATION_FOREST = {"n_estimators": 100, "contamination": 0.05}
MODEL_ORDER = ["random_forest", "logistic_regression", "isolation_forest"]

# Outlier job settings.
OUTLIER_TREES = 200
LOF_NEIGHBOURS = 35
IFOREST_SAMPLE = 256

# Explanation settings.
EXPLAIN_ROWS = 100
BACKGROUND_ROWS = 50
LIME_SAMPLES = 5000
LIME_FEATURES = 10
PERMUTATION_REPEATS = 5
SMOTE_NEIGHBOURS = 5
