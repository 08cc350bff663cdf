"""Evaluation metrics for recorded model outputs.

Rows are projected to a label and a margin, deduplicated with a shuffle on the full key, and then
partially aggregated. This avoids skew when one run or model accounts for most of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    unix_micros,
    when,
    xxhash64,
)

from imageframe.functions import logits
from imageframe.functions.labels import CAT, DOG, is_known_label
from imageframe.operators.ranking import top_n_per_group

OUTPUT_KEY = ("run_id", "item_no", "model")

_MICROS_PER_DAY = 86_400_000_000


def filter_valid_outputs(outputs_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``logits`` are two finite numbers, and add ``margin`` and ``pred``."""
    valid_df = outputs_df.filter(logits.is_finite_vector("logits", 2))
    margin = logits.dog_margin()
    return valid_df.withColumns(
        {"margin": margin, "pred": logits.predicted_class(margin)}
    )


def get_labelled_outputs(outputs_df: DataFrame) -> DataFrame:
    """Return the deduplicated valid outputs with a known ``label``. Supports streaming."""
    labelled_df = filter_valid_outputs(outputs_df).filter(is_known_label())
    return labelled_df.select(*OUTPUT_KEY, "label", "margin", "pred").distinct()


def confusion_counts(labelled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy and dog precision per group."""
    cells = {
        "true_dog": (DOG, DOG),
        "false_dog": (DOG, CAT),
        "true_cat": (CAT, CAT),
        "false_cat": (CAT, DOG),
    }
    return labelled_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *(
            count_if((col("pred") == pred) & (col("label") == label)).alias(name)
            for name, (pred, label) in cells.items()
        ),
        logits.accuracy().alias("accuracy"),
        logits.dog_precision().alias("dog_precision"),
    )


def compute_quality_metrics(
    labelled_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``dog_precision`` and ``mean_loss`` per group.

    Requires only the ``margin`` and ``label`` of each row.
    """
    pred = logits.predicted_class()
    return labelled_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        logits.accuracy(pred).alias("accuracy"),
        logits.dog_precision(pred).alias("dog_precision"),
        avg(logits.cross_entropy()).alias("mean_loss"),
    )


def precision_by_threshold(
    labelled_df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float] = range(-4, 5),
) -> DataFrame:
    """Compute metrics per group and ``threshold``, predicting dog only above that margin.

    Rows are pre-aggregated by the number of thresholds they exceed, so only the counts are exploded
    per threshold rather than the input rows.
    """
    thresholds = sorted(set(thresholds))
    n_passed = sum((col("margin") > threshold).cast("int") for threshold in thresholds)
    counts_df = labelled_df.groupBy(
        *group_cols, "label", n_passed.alias("n_passed")
    ).count()
    per_threshold_df = counts_df.select(
        "*", posexplode(lit(thresholds)).alias("rank", "threshold")
    )
    predicted_dog = col("rank") < col("n_passed")
    is_dog = col("label") == DOG

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    true_positives = count_where(predicted_dog & is_dog)
    return per_threshold_df.groupBy(*group_cols, "threshold").agg(
        count_where(predicted_dog).alias("n_predicted"),
        logits.share(true_positives, count_where(predicted_dog)).alias("dog_precision"),
        logits.share(true_positives, count_where(is_dog)).alias("dog_recall"),
        logits.share(count_where(predicted_dog == is_dog), F.sum("count")).alias(
            "accuracy"
        ),
    )


def loss_quantiles(
    labelled_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate the ``loss`` per group and ``percentile``, with a rank error of at most 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    losses = percentile_approx(logits.cross_entropy(), fractions, accuracy=10_000)
    quantiles_df = labelled_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), losses.alias("losses")
    )
    loss_by_percentile = map_from_arrays(lit(list(percentiles)), "losses")
    exploded_df = quantiles_df.select(
        *group_cols, "n_rows", explode(loss_by_percentile).alias("percentile", "loss")
    )
    return exploded_df.select(*group_cols, "percentile", "n_rows", "loss")


def estimate_distinct_images(outputs_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct paths scored per model and ``period`` (UTC day or ``all``).

    A single scan builds a HyperLogLog sketch per day, with a standard error below 1%. The overall
    estimate merges the daily sketches.
    """
    day = date_from_unix_date(
        floor(unix_micros("scored_at") / _MICROS_PER_DAY).cast("int")
    )
    daily_sketches_df = (
        outputs_df.filter(isnotnull("scored_at"))
        .groupBy("model", day.alias("day"))
        .agg(hll_sketch_agg(xxhash64("path"), 14).alias("sketch"))
    )
    period = explode(array(col("day").cast("string"), lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    periods_df = daily_sketches_df.withColumn("period", period)
    return periods_df.groupBy("model", "period").agg(estimate.alias("n_images"))


def most_confident_errors(outputs_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return each model's misclassifications with the largest ``margin`` between the two logits."""
    misclassified_df = filter_valid_outputs(outputs_df).filter(
        is_known_label() & (col("pred") != col("label"))
    )
    columns = ["run_id", "item_no", "path", "label", "pred"]
    errors_df = misclassified_df.select(
        "model", *columns, F.abs("margin").alias("margin")
    ).distinct()
    top_errors_df = top_n_per_group(
        errors_df, ["model"], [desc("margin"), "run_id", "item_no"], limit
    )
    return top_errors_df.select("model", "place", *columns, "margin")
