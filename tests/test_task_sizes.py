"""Tests that task sizes for expensive image processing stay bounded as the dataset grows."""

import numpy as np

from imageframe.operators.partitioning import limit_partition_rows
from imageframe.training.sums import sum_over_partitions


def test_skips_repartition_when_within_row_limit(spark):
    for df in (spark.range(0), spark.range(0, 100, numPartitions=2)):
        assert limit_partition_rows(df, 50) is df
