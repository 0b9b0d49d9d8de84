"""Jobs and reports; each query is a function of (spark, source) returning a DataFrame."""
