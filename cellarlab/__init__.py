"""cellarlab: a Spark-native binary-classification lifecycle for lab measurement tables.

The package turns raw lab exports and measurement tables into labelled, split
training data, profiles it, trains and tunes tree ensembles with Spark MLlib
and DataFrame jobs, computes exact ROC AUC at any scale, keeps an append-only
model registry as ordinary tables, and scores tables in batch or as a stream.

Every function takes and returns Spark DataFrames; nothing whole passes
through the driver.
"""

from cellarlab.schema import FEATURES, MEASUREMENTS

__all__ = ["FEATURES", "MEASUREMENTS"]
