"""Preprocessing, scoring and training stages for a ``pyspark.ml.Pipeline``.

The stages read the ``path`` and ``content`` columns produced by the folder sources. A fitted
``PipelineModel`` saves all its stages, including settings and weights, to a single self-contained
location that ``PipelineModel.load`` can restore.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from imageframe.functions.images import preprocess
from imageframe.functions.logits import argmax_class, dog_probability
from imageframe.functions.presets import INPUT_SIZE, TRAINING_PRESET
from imageframe.models.checkpoints import Checkpoint, load_checkpoint
from imageframe.models.layouts import ModelSpec
from imageframe.models.networks import Network
from imageframe.operators.decoding import decode_images
from imageframe.operators.scoring import score_images
from imageframe.plans.cnn_training import CNN_SETTINGS, CNN_SPEC, train_cnn
from imageframe.plans.finetune import finetune_resnet
from imageframe.plans.head_training import DEFAULT_L2
from imageframe.runtime import new_scratch_folder
from imageframe.training.heads import HEAD_SETTINGS, LinearHead
from imageframe.training.newton import fit_logistic_per_group
from imageframe.training.parallel import TrainingSettings


class SingleClassError(ValueError):
    """The training data has no cats or no dogs, so no optimal linear head exists."""


class _CheckpointWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        checkpoint = self.instance.checkpoint
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"model": checkpoint.spec.model}
        )
        checkpoint.save(self.sparkSession, f"{path}/checkpoint")


class _CheckpointReader(DefaultParamsReader):
    def load(self, path: str) -> _CheckpointStage:
        metadata = self.loadMetadata(path, self.sparkSession)
        checkpoint = load_checkpoint(
            self.sparkSession, f"{path}/checkpoint", metadata["model"]
        )
        return self.cls(checkpoint)._resetUid(metadata["uid"])


class _CheckpointStage(Model, MLReadable, MLWritable):
    """Base class for stages fully defined by a checkpoint, including its preset and input size."""

    def __init__(self, checkpoint: Checkpoint) -> None:
        super().__init__()
        self.checkpoint = checkpoint

    def write(self) -> _CheckpointWriter:
        return _CheckpointWriter(self)

    @classmethod
    def read(cls) -> _CheckpointReader:
        return _CheckpointReader(cls)


class Decoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces ``content`` with ``image`` and drops files that cannot be decoded."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return decode_images(dataset, "drop").drop("content")


class Backbone(_CheckpointStage):
    """Replaces ``image`` with ``features``, the input to the checkpoint's final layer."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = Network.from_checkpoint(
            dataset.sparkSession, self.checkpoint, features_only=True
        )
        passthrough_cols = dataset.drop("image").columns
        features = col("outputs.model").alias("features")
        return score_images(dataset, {"model": network}).select(
            *passthrough_cols, features
        )


class LinearHeadModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``dog_probability`` and ``prediction`` columns computed from ``features``."""

    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "the weights, then the bias",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        head = LinearHead.from_matrix(
            np.outer([0, 1], self.getOrDefault("coefficients"))
        )
        scored = dataset.withColumn("dog_probability", dog_probability(head.margin()))
        return scored.withColumn(
            "prediction", (col("dog_probability") > 0.5).cast("double")
        )


class RidgeLogisticTrainer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the optimal L2-regularised :class:`LinearHeadModel` to ``features`` and ``label``."""

    n_features = Param(
        Params._dummy(), "n_features", "length of a vector", TypeConverters.toInt
    )
    l2 = Param(
        Params._dummy(), "l2", "penalty on the squared weights", TypeConverters.toFloat
    )

    def __init__(self, n_features: int = 2048, l2: float = DEFAULT_L2) -> None:
        super().__init__()
        self._set(n_features=n_features, l2=l2)

    def _fit(self, dataset: DataFrame) -> LinearHeadModel:
        settings = self.getOrDefault("n_features"), self.getOrDefault("l2")
        fitted = fit_logistic_per_group(
            dataset.select("features", "label"), *settings
        ).first()
        if fitted is None:
            raise SingleClassError("A last layer needs rows of both classes")
        return LinearHeadModel()._set(coefficients=[*fitted.weights, fitted.bias])


class Preprocessor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds each file's network input as ``tensor``, which is null if decoding fails."""

    preset = Param(
        Params._dummy(), "preset", "name of the preset", TypeConverters.toString
    )
    size = Param(
        Params._dummy(), "size", "side of the square input", TypeConverters.toInt
    )

    def __init__(self, preset: str = TRAINING_PRESET, size: int = INPUT_SIZE) -> None:
        super().__init__()
        self._set(preset=preset, size=size)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preprocessed = preprocess(
            "image", self.getOrDefault("preset"), self.getOrDefault("size")
        )
        return decode_images(dataset).select(
            *dataset.columns, preprocessed["tensor"].alias("tensor")
        )


class ImageClassifier(_CheckpointStage):
    """Scores images with a checkpoint, adding ``logits`` and the ``prediction`` for evaluators."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = Network.from_checkpoint(dataset.sparkSession, self.checkpoint)
        scored = score_images(decode_images(dataset), {"model": network})
        with_logits = scored.select(
            *dataset.columns, col("outputs.model").alias("logits")
        )
        return with_logits.withColumn("prediction", argmax_class().cast("double"))


class _EpochEstimator(Estimator):
    """Exposes the training settings as params so they can be tuned with ``ParamGridBuilder``."""

    learning_rate = Param(
        Params._dummy(), "learning_rate", "Adam's rate", TypeConverters.toFloat
    )
    epochs = Param(
        Params._dummy(), "epochs", "passes over the data", TypeConverters.toInt
    )
    batch_size = Param(
        Params._dummy(), "batch_size", "rows per update", TypeConverters.toInt
    )
    val_share = Param(
        Params._dummy(), "val_share", "share held out", TypeConverters.toFloat
    )
    seed = Param(
        Params._dummy(), "seed", "seed of all random choices", TypeConverters.toInt
    )
    shards = Param(
        Params._dummy(), "shards", "tasks per epoch, or None for one per core"
    )
    local_steps = Param(
        Params._dummy(), "local_steps", "updates between averagings, or None"
    )

    def __init__(self, settings: TrainingSettings) -> None:
        super().__init__()
        self._set(**vars(settings))

    def _settings(self) -> TrainingSettings:
        return TrainingSettings(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )


class CnnTrainer(_EpochEstimator):
    """Trains the small CNN from scratch and returns the model from the best epoch."""

    def __init__(
        self, settings: TrainingSettings = CNN_SETTINGS, spec: ModelSpec = CNN_SPEC
    ) -> None:
        super().__init__(settings)
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> ImageClassifier:
        spark = dataset.sparkSession
        output = new_scratch_folder(spark, "training")
        run = train_cnn(spark, dataset, output, self._settings(), spec=self.spec)
        return ImageClassifier(
            load_checkpoint(spark, run.model_folder, self.spec.model)
        )


class ResNetFineTuner(_EpochEstimator):
    """Trains a new linear head on a frozen ResNet-50 and returns the model from the best epoch."""

    def __init__(
        self, backbone: Checkpoint, settings: TrainingSettings = HEAD_SETTINGS
    ) -> None:
        super().__init__(settings)
        self.backbone = backbone

    def _fit(self, dataset: DataFrame) -> ImageClassifier:
        spark = dataset.sparkSession
        output = new_scratch_folder(spark, "training")
        run = finetune_resnet(spark, dataset, self.backbone, output, self._settings())
        return ImageClassifier(
            load_checkpoint(spark, run.model_folder, self.backbone.spec.model)
        )
