"""Compare, format and store predictions from the two serving models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    greatest,
    length,
    lit,
    rpad,
    when,
)

from imageframe.functions.labels import CAT, DOG, class_name
from imageframe.functions.paths import base_name
from imageframe.operators.metrics import filter_valid_outputs
from imageframe.operators.ranking import top_n_per_group
from imageframe.storage.keyed import KeyedTable

SAMPLE_SIZE = 10
# Report line format: the file name padded to 25 characters, then each model's predicted class.
NAME_WIDTH = 25
LINE_FORMAT = "%s  CNN=%s,  ResNet50=%s"


def pair_predictions(outputs: DataFrame) -> DataFrame:
    """Return one row per run and item scored by both models, using the CNN's ``path``.

    A single aggregation by item both pivots and deduplicates the rows, which avoids a join and
    keeps one state entry per item for streaming input.
    """

    def max_for_model(model: str, column: str) -> Column:
        return F.max(when(col("model") == model, col(column)))

    return (
        filter_valid_outputs(outputs.filter(col("model").isin("cnn", "resnet50")))
        .groupBy("run_id", "item_no")
        .agg(
            max_for_model("cnn", "path").alias("path"),
            max_for_model("cnn", "pred").alias("cnn_pred"),
            max_for_model("resnet50", "pred").alias("resnet50_pred"),
        )
        .dropna(subset=["cnn_pred", "resnet50_pred"])
    )


def prediction_line() -> Column:
    """Format ``path``, ``cnn_pred`` and ``resnet50_pred`` as an aligned, untruncated line."""
    name = base_name()
    padded = rpad(name, greatest(length(name), lit(NAME_WIDTH)), " ")
    return format_string(
        LINE_FORMAT, padded, class_name("cnn_pred"), class_name("resnet50_pred")
    )


def first_pairs_per_run(pairs: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``limit`` prediction pairs with the lowest item numbers in each run."""
    return top_n_per_group(pairs, ["run_id"], ["item_no"], limit).drop("place")


def model_agreement(pairs: DataFrame) -> DataFrame:
    """Compute the two models' contingency table and agreement rate for each run."""
    class_pairs = {
        "both_cat": (CAT, CAT),
        "both_dog": (DOG, DOG),
        "only_cnn_dog": (DOG, CAT),
        "only_resnet50_dog": (CAT, DOG),
    }
    cnn = col("cnn_pred")
    resnet50 = col("resnet50_pred")
    return pairs.groupBy("run_id").agg(
        count("*").alias("n_pairs"),
        *(
            count_if((cnn == a) & (resnet50 == b)).alias(name)
            for name, (a, b) in class_pairs.items()
        ),
        (count_if(cnn == resnet50) / count("*")).alias("agreement"),
    )


def latest_predictions_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table holding the latest prediction for each model and image.

    Upsert the result of ``filter_valid_outputs`` into it.
    """
    return KeyedTable(
        spark,
        root,
        "model string, path string, run_id bigint, item_no bigint, scored_at timestamp, pred int",
        key=["model", "path"],
        newest_by=["scored_at", "run_id", "item_no"],
    )
