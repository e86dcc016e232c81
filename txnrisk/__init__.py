"""Transaction risk scoring on Apache Spark.

The package turns a mobile-money transaction log into validated, feature-rich
tables, trains and evaluates fraud classifiers and anomaly detectors, and
explains their scores, with every step expressed as Spark DataFrame work.

Sub-packages:

* ``sources``   - reading and writing tables (Parquet, CSV, model stores, logs)
* ``functions`` - column expressions shared by many jobs (balance checks, keyed
  randomness, split-tag normalisation)
* ``operators`` - DataFrame-to-DataFrame building blocks (quality checks, splits,
  scalers, encoders, resamplers, models, metrics, explanations)
* ``plans``     - end-to-end jobs and the named queries built from operators
* ``streaming`` - Structured Streaming jobs over arriving transactions
"""

__all__ = ["config"]
