"""Throughput and scaling metrics for past scoring runs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    lit,
    try_divide,
    when,
)


def _per_second(count_col: str) -> Column:
    seconds = col("elapsed_sec")
    is_valid = isnotnull(count_col) & (seconds >= 0) & ~isnan(seconds)
    return when(is_valid, coalesce(try_divide(count_col, seconds), lit(math.inf)))


def run_throughput(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Compute each run's throughput in files loaded and images scored per second.

    The rates differ when files fail to decode, which inflates the file rate. A rate is null if the
    elapsed time is unknown and infinite if it is 0.
    """
    items = outputs.select("run_id", "item_no").distinct()
    scored_counts = items.groupBy("run_id").agg(count("*").alias("n_scored"))
    return (
        runs.join(scored_counts, "run_id", "left")
        .fillna({"n_scored": 0})
        .select(
            "run_id",
            "n_files",
            "n_scored",
            _per_second("n_files").alias("files_per_sec"),
            _per_second("n_scored").alias("scored_per_sec"),
        )
    )


def worker_scaling(runs: DataFrame) -> DataFrame:
    """Compute pooled throughput, speedup over one worker and parallel efficiency.

    Runs are grouped by partition count, batch size and worker count.
    """
    config_cols = ["n_partitions", "batch_size"]
    workers = col("n_workers")
    seconds = col("elapsed_sec")
    rate = col("files_per_sec")
    is_valid = (
        (workers > 0) & (col("n_files") > 0) & (seconds > 0) & (seconds < math.inf)
    )
    throughput_df = (
        runs.filter(is_valid)
        .groupBy(*config_cols, "n_workers")
        .agg(
            count("*").alias("n_runs"),
            (F.sum(col("n_files").cast("double")) / F.sum(seconds)).alias(
                "files_per_sec"
            ),
        )
    )
    baseline_rate = F.max(when(workers == 1, rate)).over(
        Window.partitionBy(*config_cols)
    )
    speedup_df = throughput_df.withColumn("speedup", try_divide(rate, baseline_rate))
    return speedup_df.withColumn("efficiency", col("speedup") / workers)
