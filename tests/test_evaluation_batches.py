"""Tests that checkpoint reports batch images, so each dense layer is read once per batch."""

import pytest

from imageframe.operators.scoring import score_images
from imageframe.plans import evaluate
from tests.builders import make_files_df, make_pet_png


@pytest.mark.parametrize(
    "report, count",
    [(evaluate.evaluate_checkpoints, "n_rows"), (evaluate.preset_mismatch, "n_images")],
)
def test_reports_score_images_in_batches_of_32(
    spark, tiny_cnn, report, count, monkeypatch
):
    batch_counts = []

    def score_and_count_batches(*args):
        scored_df = score_images(*args)
        batch_counts.append(scored_df.filter("opens_batch").count())
        return scored_df

    monkeypatch.setattr(evaluate, "score_images", score_and_count_batches)
    files_df = make_files_df(
        spark, {f"pets/dog.{n}.jpg": make_pet_png(n, 1) for n in range(40)}
    ).coalesce(1)
    (row,) = report(evaluate.get_labelled_files(files_df), [tiny_cnn]).collect()
    assert row[count] == 40 and batch_counts == [2]
