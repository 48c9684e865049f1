"""DataFrame operators: preparation, splits, profiling, metrics, history, training, scoring."""
