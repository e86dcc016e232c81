"""End-to-end jobs and the named queries built from the operators.

Each query function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.
"""
