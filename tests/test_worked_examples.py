"""Tests for reports and monitors against hand-computed results on a small synthetic dataset."""

import math

import pytest
from pyspark.sql.functions import lit

from imageframe.functions.labels import label_by_name_or_folder
from imageframe.functions.paths import has_suffix
from imageframe.queries import reports, streams
from tests.builders import append_to_table, march_timestamp
from tests.checks import assert_rows_equal

MODEL_OUTPUTS = [
    (1, 1, "cnn", "a.jpg", [0.0, 2.0], 1, march_timestamp(1, 10)),
    (1, 1, "resnet50", "a.jpg", [1.0, 0.0], None, march_timestamp(1, 59)),
    (1, 2, "cnn", "b.jpg", [0.0, 1.0], 0, march_timestamp(1, 60)),
    (1, 2, "resnet50", "b.jpg", [0.0, 3.0], None, None),
    (1, 3, "cnn", "c.jpg", [5.0, 5.0], 1, march_timestamp(1, 20)),
    (2, 1, "cnn", "a.jpg", [1.0, math.inf, math.nan], 0, march_timestamp(1)),
    (9, 1, "cnn", "a.jpg", [1.0, None], 0, march_timestamp(1)),
]
# (worker count, file count, duration in seconds) for runs 1 to 5.
RUNS = [(1, 10, 2.0), (1, 20, 4.0), (2, 16, 2.0), (2, 5, 0.0), (3, 7, None)]
ACCURACIES = {1: [0.5, 0.75, math.nan, 0.75, 0.25], 2: [0.0, None]}
CNN_LOSS = (math.log(1 + math.exp(-2)) + math.log(1 + math.e) + math.log(2)) / 3

EXPECTED = {
    reports.argmax_class: [
        (1, 1, "cnn", 1, "dog"),
        (1, 1, "resnet50", 0, "cat"),
        (1, 2, "cnn", 1, "dog"),
        (1, 2, "resnet50", 1, "dog"),
        (1, 3, "cnn", 0, "cat"),
        (2, 1, "cnn", 2, None),
        (9, 1, "cnn", None, None),
    ],
    reports.precision_by_threshold: [
        *(("cnn", threshold, 3, 2 / 3, 1.0, 2 / 3) for threshold in range(-4, 0)),
        ("cnn", 0, 2, 0.5, 0.5, 1 / 3),
        ("cnn", 1, 1, 1.0, 0.5, 2 / 3),
        *(("cnn", threshold, 0, 0.0, 0.0, 1 / 3) for threshold in range(2, 5)),
    ],
    reports.run_throughput: [
        (1, 10, 3, 5.0, 1.5),
        (2, 20, 1, 5.0, 0.25),
        (3, 16, 0, 8.0, 0.0),
        (4, 5, 0, math.inf, math.inf),
        (5, 7, 0, None, None),
    ],
    reports.worker_scaling: [(8, 4, 1, 2, 5.0, 1.0, 1.0), (8, 4, 2, 1, 8.0, 1.6, 0.8)],
    reports.best_epoch: [
        (1, 1, True, False),
        (1, 2, True, True),
        *((1, epoch, False, False) for epoch in (3, 4, 5)),
        *((2, epoch, False, False) for epoch in (1, 2)),
    ],
    streams.stream_best_epoch: [(1, 5, 2, 0.75), (2, 2, None, None)],
    streams.stream_hourly_class_counts: [
        (march_timestamp(1), "cnn", 1, 1),
        (march_timestamp(1), "resnet50", 1, 0),
        (march_timestamp(1, 60), "cnn", 0, 1),
    ],
    streams.stream_running_metrics: [(1, "cnn", 3, 1 / 3, 0.5, CNN_LOSS)],
    streams.stream_model_disagreements: [(1, 1, "a.jpg", 1, 0)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    runs = [
        (n, march_timestamp(1), workers, 8, 4, *rest)
        for n, (workers, *rest) in enumerate(RUNS, start=1)
    ]
    history = [
        (
            run_id,
            epoch,
            "cnn",
            0.001,
            1.0,
            accuracy,
            0.5,
            1.0,
            march_timestamp(9, -epoch),
        )
        for run_id, accuracies in ACCURACIES.items()
        for epoch, accuracy in enumerate(accuracies, start=1)
    ]
    append_to_table(data_dir, "scoring_runs", runs)
    append_to_table(data_dir, "model_outputs", MODEL_OUTPUTS * 2)
    append_to_table(data_dir, "epoch_history", history * 2)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])


def test_non_ascii_path_matching_is_case_insensitive(spark):
    path = lit("Éléphant/1.ÄPG")
    exprs = label_by_name_or_folder(path, ["zèbre", "éléphant"]), has_suffix(
        "äpg", path
    )
    assert spark.range(1).select(*exprs).first() == (1, True)
