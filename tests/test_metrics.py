import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymill.operators.common.ordered import (
    RangePartitionedScan,
    compute_exact_medians,
)
from tests.support import collect_sorted_rows


def create_scores_df(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


def test_scan_carries_running_totals_and_next_values_across_partitions(
    spark, many_partitions
):
    scan = RangePartitionedScan(spark.range(200), "id")
    assert scan.add_running_totals(total=F.col("id")) == {"total": sum(range(200))}
    scan.add_next_value("next", F.when(F.col("id").isin(3, 10, 150), -F.col("id")))
    expected = [
        (
            n,
            n * (n + 1) // 2,
            next((-marker_id for marker_id in (3, 10, 150) if marker_id >= n), None),
        )
        for n in range(200)
    ]
    assert collect_sorted_rows(scan.rows) == expected


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.choice([0.0, -7.0, rng.gauss(100, 1), 1e9]) for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = compute_exact_medians(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]
