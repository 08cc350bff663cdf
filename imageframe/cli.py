"""The jobs as commands: ``python -m imageframe <command> --help``.

The session is whatever ``spark-submit`` or Spark's own configuration provides.
"""

from __future__ import annotations

import argparse
import io
import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import SparkSession

from imageframe.functions.paths import JPEG_SUFFIXES
from imageframe.functions.presets import INPUT_SIZE, PRESETS
from imageframe.models.checkpoints import Checkpoint, load_checkpoint
from imageframe.models.layouts import ARCHITECTURES, ModelSpec
from imageframe.operators.partitioning import cached
from imageframe.operators.scoring import DEFAULT_BATCH_SIZE
from imageframe.plans.classify import benchmark_scoring, classify_archives
from imageframe.plans.cnn_training import CNN_SETTINGS, train_cnn
from imageframe.plans.finetune import finetune_resnet
from imageframe.plans.label import label_to_csv
from imageframe.sinks.tar import MAX_SHARD_MEMBERS, pack_tar_shards
from imageframe.sources.folders import scan_image_tree
from imageframe.storage import files
from imageframe.storage.versions import VersionedFolder
from imageframe.training.heads import HEAD_SETTINGS
from imageframe.training.parallel import TrainingSettings
from imageframe.training.runs import TrainingRun

Options = argparse.Namespace


def _load_serving_checkpoints(
    spark: SparkSession, options: Options
) -> tuple[Checkpoint, Checkpoint]:
    cnn = load_checkpoint(spark, options.cnn, "cnn")
    return cnn, load_checkpoint(spark, options.resnet50, "resnet50")


def _settings(options: Options) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(options, name) for name in vars(CNN_SETTINGS)}
    )


def _print_training_summary(run: TrainingRun, options: Options) -> None:
    run.history().show(options.epochs)
    print(f"Best weights: {VersionedFolder(run.spark, run.model_folder).latest()}")


def _classify(spark: SparkSession, options: Options) -> None:
    """Store tar archives and classify their pictures with both models."""
    places = options.source, options.store, options.output
    sizes = options.partitions, options.batch_size
    report = classify_archives(
        spark, *places, *_load_serving_checkpoints(spark, options), *sizes
    )
    figures = {
        **report.metrics._asdict(),
        "unreadable_archives": report.n_unreadable_archives,
    }
    print(
        *(f"{name}: {value:.10g}" for name, value in figures.items()),
        *report.sample,
        sep="\n",
    )


def _benchmark(spark: SparkSession, options: Options) -> None:
    """Time the scoring of tar archives under several settings."""
    checkpoints = _load_serving_checkpoints(spark, options)
    runs = benchmark_scoring(spark, options.source, *checkpoints, options.setting)
    runs.show(len(options.setting))


def _label(spark: SparkSession, options: Options) -> None:
    """Label the pictures of a folder or a tar archive into CSV."""
    checkpoint = load_checkpoint(spark, options.checkpoint, options.model)
    places = options.source, options.output
    outcomes = label_to_csv(spark, checkpoint, *places, strict=options.strict)
    n_set_aside = outcomes.undecodable.count() + outcomes.unreadable_archives().count()
    folder = VersionedFolder(spark, options.output).latest()
    print(
        f"Labelled {outcomes.scored.count()} pictures into {folder}/csv; set aside {n_set_aside}"
    )


def _train_cnn(spark: SparkSession, options: Options) -> None:
    """Train the small CNN on a flat folder of cat* and dog* pictures."""
    start = load_checkpoint(spark, options.resume, "cnn") if options.resume else None
    choices = {
        "resume_from": start,
        "augment": options.augment,
        "strict": options.strict,
    }
    run = train_cnn(
        spark, options.source, options.output, _settings(options), **choices
    )
    _print_training_summary(run, options)


def _finetune(spark: SparkSession, options: Options) -> None:
    """Fit a new last layer on ResNet-50 from a tree of labelled pictures."""
    backbone = load_checkpoint(spark, options.backbone, "resnet50")
    choices = {
        "suffixes": options.suffixes,
        "augment": options.augment,
        "strict": options.strict,
    }
    job = options.source, backbone, options.output, _settings(options)
    _print_training_summary(finetune_resnet(spark, *job, **choices), options)


def _pack(spark: SparkSession, options: Options) -> None:
    """Pack a tree of pictures into tar shards."""
    with cached(scan_image_tree(spark, options.source, options.suffixes)) as pictures:
        n_shards = pack_tar_shards(
            pictures, options.output, options.max_members
        ).manifest.count()
    print(
        f"Wrote {n_shards} shards to {VersionedFolder(spark, options.output).latest()}"
    )


def _import_weights(spark: SparkSession, options: Options) -> None:
    """Turn an npz file of named tensors into a checkpoint named after its architecture."""
    layout = (
        options.architecture,
        options.input_size,
        options.base_width,
        options.preset,
    )
    spec = ModelSpec(options.architecture, *layout, options.classes)
    arrays = np.load(io.BytesIO(files.read_bytes(files.qualify(spark, options.source))))
    Checkpoint.from_arrays(spec, arrays).save(spark, options.output)


def _add_model_options(command: argparse.ArgumentParser) -> None:
    for model in ("cnn", "resnet50"):
        command.add_argument(
            f"--{model}", required=True, help=f"folder of checkpoint '{model}'"
        )


def _add_training_options(
    command: argparse.ArgumentParser, defaults: TrainingSettings
) -> None:
    for name, value in vars(defaults).items():
        kind = float if isinstance(value, float) else int
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag, type=kind, default=value, help=f"default: {value or 'auto'}"
        )
    command.add_argument("--no-augment", dest="augment", action="store_false")
    command.add_argument(
        "--strict", action="store_true", help="stop at an unusable file"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands; each sets ``run`` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="imageframe")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, source: str, writes: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("source", help=source)
        if writes:
            command.add_argument("output", help="folder for the results")
        return command

    command = add(_classify, "archive file, folder or pattern")
    _add_model_options(command)
    command.add_argument(
        "--store", required=True, help="cluster folder that keeps the archives"
    )
    command.add_argument(
        "--partitions", type=int, help="default: 8 or more; 0: as read"
    )
    command.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)

    command = add(_benchmark, "archive file, folder or pattern", writes=False)
    _add_model_options(command)
    pair = {"nargs": 2, "type": int, "metavar": ("PARTITIONS", "BATCH_SIZE")}
    command.add_argument("--setting", action="append", required=True, **pair)

    command = add(_label, "folder of pictures, or a .tar, .tgz or .tar.gz file")
    command.add_argument("--checkpoint", required=True, help="folder of the checkpoint")
    command.add_argument("--model", default="resnet50", help="name of the checkpoint")
    command.add_argument(
        "--strict", action="store_true", help="stop at an unusable file"
    )

    command = add(_train_cnn, "folder of pictures")
    _add_training_options(command, CNN_SETTINGS)
    command.add_argument(
        "--resume", help="folder of the checkpoint 'cnn' to start from"
    )

    command = add(_finetune, "root of the picture tree")
    _add_training_options(command, HEAD_SETTINGS)
    command.add_argument(
        "--backbone", required=True, help="folder of checkpoint 'resnet50'"
    )
    command.add_argument("--suffixes", default=JPEG_SUFFIXES)

    command = add(_pack, "root of the picture tree")
    command.add_argument("--suffixes", default=JPEG_SUFFIXES)
    command.add_argument("--max-members", type=int, default=MAX_SHARD_MEMBERS)

    command = add(_import_weights, "npz file")
    command.add_argument("--architecture", required=True, choices=ARCHITECTURES)
    command.add_argument(
        "--base-width", required=True, type=int, help="first layer's channels"
    )
    command.add_argument("--preset", required=True, choices=list(PRESETS))
    command.add_argument("--input-size", type=int, default=INPUT_SIZE)
    command.add_argument("--classes", type=int, default=2)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("imageframe.training").setLevel(logging.INFO)
    options.run(SparkSession.builder.getOrCreate(), options)
