"""Tests for checkpoint layouts, validation, saving and loading."""

import numpy as np
import pytest

from imageframe.models import checkpoints
from imageframe.models.checkpoints import (
    Checkpoint,
    InvalidCheckpointError,
    load_checkpoint,
)
from imageframe.models.layouts import ModelSpec
from imageframe.models.validation import CheckpointTables
from imageframe.queries.checkpoints import save_load_weights, validate_checkpoints
from imageframe.storage import tables
from tests import brute_force as brute
from tests import builders
from tests.checks import assert_rows_equal


def test_layouts_match_known_parameter_counts():
    assert ModelSpec("a", "cnn", 224, 16, "eval").n_values() == 12_850_530
    shapes = ModelSpec("b", "resnet50", 224, 64, "eval", n_classes=1000).tensor_shapes()
    trainable_shapes = [
        shape for name, shape in shapes.items() if name.endswith(("weight", "bias"))
    ]
    assert (len(shapes), sum(map(np.prod, trainable_shapes))) == (320, 25_557_032)


def test_validation_counts_each_error_type(spark, odd_dir):
    error_counts = {
        "no_rows": (8, 0, 0, 0),
        "huge_and_empty": (8, 0, 0, 0),
        "lost_tensor": (1, 0, 0, 0),
        "renamed": (1, 1, 0, 0),
        "one_row_transposed": (0, 0, 1, 0),
        "unknown_layout": (0, 1, 0, 0),
        "unknown_and_empty": (0, 0, 0, 0),
        **dict.fromkeys(["lost_chunk", "gap", "null_value", "surplus"], (0, 0, 0, 1)),
    }
    expected = [(model, *counts, False) for model, counts in error_counts.items()]
    expected += [
        (model, 0, 0, 0, 0, True)
        for model in ("cnn", "resnet50", "cnn_v2", "odd.name`")
    ]
    assert_rows_equal(validate_checkpoints(spark, odd_dir), expected)


def test_loading_is_consistent_with_validation(spark, data_dir, caplog):
    validity_by_model = {
        row.model: row.sound for row in validate_checkpoints(spark, data_dir).collect()
    }
    loaded_models = [
        checkpoint.spec.model
        for checkpoint in checkpoints.load_valid_checkpoints(spark, data_dir)
    ]
    assert loaded_models == sorted(filter(validity_by_model.get, validity_by_model))
    for model in set(validity_by_model) - set(loaded_models):
        assert repr(model) in caplog.text
        with pytest.raises(InvalidCheckpointError, match=model):
            load_checkpoint(spark, data_dir, model)
    with pytest.raises(InvalidCheckpointError, match="no checkpoint 'absent'"):
        load_checkpoint(spark, data_dir, "absent")
    with pytest.raises(InvalidCheckpointError):
        CheckpointTables.open(spark, data_dir).sound(strict=True)


def test_save_load_weights(spark, data_dir):
    expected = [
        (
            row.model,
            name,
            "x".join(map(str, x.shape)),
            x.size,
            brute.sha256(x.astype("<f4")),
        )
        for row in validate_checkpoints(spark, data_dir).filter("sound").collect()
        for name, x in brute.weights_of(data_dir, row.model).items()
    ]
    assert_rows_equal(save_load_weights(spark, data_dir), expected)


@pytest.mark.parametrize("layout", [("cnn", 64, 2), ("resnet50", 32, 1)])
def test_checkpoint_round_trip_is_bit_exact(spark, tmp_path, layout):
    saved = builders.checkpoint(ModelSpec("m", *layout, "serve_cnn", n_classes=3))
    next(iter(saved.tensors.values())).flat[:4] = [np.nan, -0.0, np.inf, 1e-45]
    saved.save(spark, str(tmp_path))
    loaded = load_checkpoint(spark, str(tmp_path), "m")
    assert loaded.spec == saved.spec
    assert all(
        loaded.tensors[name].tobytes() == x.tobytes()
        for name, x in saved.tensors.items()
    )
    assert CheckpointTables.open(spark, str(tmp_path)).validate().first().sound


def test_interrupted_save_preserves_previous_checkpoint(
    spark, tmp_path, tiny_cnn, monkeypatch
):
    def fail_on_weights_write(folder, *args):
        if "model_weights" in folder:
            raise InterruptedError
        tables.write_small_table(folder, *args)

    tiny_cnn.save(spark, str(tmp_path))
    monkeypatch.setattr(checkpoints, "write_small_table", fail_on_weights_write)
    with pytest.raises(InterruptedError):
        tiny_cnn.with_preset("eval").save(spark, str(tmp_path))
    assert load_checkpoint(spark, str(tmp_path), "cnn").spec.preset == "serve_cnn"


def test_constructing_invalid_checkpoint_raises(tiny_cnn):
    with pytest.raises(InvalidCheckpointError, match="classifier.3.bias"):
        Checkpoint(
            tiny_cnn.spec, {**tiny_cnn.tensors, "classifier.3.bias": np.zeros(3)}
        )
    with pytest.raises(ValueError, match="Unknown preset"):
        tiny_cnn.with_preset("blurry")
    with pytest.raises(InvalidCheckpointError, match="features.0.weight"):
        Checkpoint(tiny_cnn.spec._replace(in_channels=1), tiny_cnn.tensors)


def test_validation_error_takes_precedence_over_size_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(checkpoints, "MAX_CHECKPOINT_BYTES", 100)
    with pytest.raises(InvalidCheckpointError):
        load_checkpoint(spark, odd_dir, "lost_chunk")
    with pytest.raises(ValueError, match="too large"):
        load_checkpoint(spark, odd_dir, "cnn_v2")
