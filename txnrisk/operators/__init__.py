"""DataFrame operators: each takes and returns DataFrames, or fits small statistics."""
