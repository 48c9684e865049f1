"""Column names and fixed schemas shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 lab measurements, in the order the lab exports and the models use them.
MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]

# Model inputs: every measurement plus the red-wine flag.
FEATURES = MEASUREMENTS + ["is_red"]

# Taster score column and the derived binary label.
SCORE = "quality"
LABEL = "label"

# Scores at or above this value count as high quality.
HIGH_QUALITY_THRESHOLD = 7

# Default seed for splits and models.
SEED = 123

SPLITS = ("train", "validation", "test")

# Typed rows parsed from one lab export line.
PARSED_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("wine_type", T.StringType(), False),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in MEASUREMENTS]
    + [T.StructField("quality", T.IntegerType(), True)]
)

# Append-only registry history: for each (model, version, key) the highest seq wins.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

# One row per logged fit, trial, sweep or comparison.
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("parent_run_id", T.StringType(), True),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("run_name", T.StringType(), False),
        T.StructField("start_time", T.TimestampNTZType(), False),
        T.StructField("params", T.MapType(T.StringType(), T.StringType()), False),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType()), False),
        T.StructField("eval_split", T.StringType(), True),
        T.StructField("model_path", T.StringType(), True),
        T.StructField("signature", T.StringType(), True),
    ]
)
