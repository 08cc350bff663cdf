"""A small test dataset in which most rows are edge cases.

All data is synthetic, including the deliberately corrupted files and archives.
"""

import math
import random
import tarfile

import numpy as np

from imageframe.models.layouts import ModelSpec
from imageframe.models.onnx_export import build_inference_model
from tests import builders
from tests.builders import (
    march_timestamp,
    make_noise_image,
    make_pet_png,
    encode_png,
    make_tar,
)

NAN, INF = math.nan, math.inf
EDGE_CASE_FILENAMES = [
    " lead.jpg",
    "#hash.jpg",
    '"quo,te".jpg',
    "back\\slash.jpg",
    "line\nbreak.jpg",
    "50% [a] (1).jpg",
    "_DSC1.jpg",
    "._hidden.jpg",
    "пёс😀.jpg",
    "～.jpg",
    "x" * 210 + ".jpg",
    ".jpg",
    "a.jpg.png",
    "a.jpg.bak",
    "a.jpg\n",
    "b.JPG",
    "c.Jpeg",
    "no_suffix",
    "10.jpg",
    "9.jpg",
]
CORRUPT_FILES = {
    "empty.jpg": b"",
    "notes.jpg": b"not a picture",
    "cut_png.jpg": make_pet_png(0, 0)[:-30],
    "cut_jpeg.jpg": builders.encode_block_jpeg(make_noise_image(0, 4, 4))[:-20],
}


def image_files():
    paths = [f"main/train/{('cat', 'dog')[n % 2]}.{n}.jpg" for n in range(24)]
    paths += [f"main/images/{name}" for name in EDGE_CASE_FILENAMES]
    paths += [
        "main/train/Cat.1.jpg",
        "main/train/cattle_dog.jpeg",
        "main/train/deeper/cat.1.jpg",
        "main/train-2/dog.1.jpg",
        "main/images/deeper/1.jpg",
        "Münster/images/1.jpg",
        "Münster/sorted/Cats/1.jpg",
        "Münster/sorted/Dogs/2.JPG",
        "../images/3.jpg",
        "x.jpg/dogs-and-cats/dog.1.jpg",
        "x.jpg/cats/extra/7.jpg",
        "x.jpg/plain",
        "cat.top.jpg",
    ]
    contents = {
        path: make_pet_png(n, int("dog" in path.lower()))
        for n, path in enumerate(paths)
    }
    contents["main/train/cat.dot.jpg"] = encode_png(make_noise_image(1, 1, 1))
    contents["main/train/dog.thin.jpg"] = encode_png(
        make_noise_image(2, 2, 17, channels=1)
    )
    contents["main/images/real.jpg"] = builders.encode_block_jpeg(
        make_noise_image(3, 3, 5)
    )
    for folder in ("main/train", "main/images"):
        contents |= {
            f"{folder}/{name}": content for name, content in CORRUPT_FILES.items()
        }
        contents[f"{folder}/lost.jpg"] = None
    return [builders.make_file_row(*item) for item in contents.items()]


def image_archives():
    def make_members(*seeds):
        return [
            (f"images/{('cat', 'dog')[n % 2]}.{n}.jpg", make_pet_png(n, n % 2))
            for n in seeds
        ]

    mixed_members = [
        ("images", tarfile.DIRTYPE, ""),
        ("./twice.jpg", make_pet_png(1, 0)),
        ("soft.jpg", tarfile.SYMTYPE, "twice.jpg"),
        ("hard.jpg", tarfile.LNKTYPE, "./twice.jpg"),
        *CORRUPT_FILES.items(),
        ("./twice.jpg", make_pet_png(2, 1)),
        ("inner.tar", make_tar(make_members(3))),
        *((name, make_pet_png(n, n % 2)) for n, name in enumerate(EDGE_CASE_FILENAMES)),
    ]
    deliveries = [
        ("in/mixed.tar", march_timestamp(2), make_tar(mixed_members)),
        (
            "in/gnu.tgz",
            march_timestamp(20),
            make_tar(mixed_members, "xz", tarfile.GNU_FORMAT),
        ),
        ("in/daily.tar", march_timestamp(3), None),
        ("in/daily.tar", march_timestamp(16), make_tar(make_members(4, 5, 6))),
        ("in/daily.tar", march_timestamp(4), make_tar(make_members(7, 8, 9, 10), "gz")),
        ("in/daily.tar", march_timestamp(4), make_tar(make_members(11))),
        ("in/daily.tar", march_timestamp(17), make_tar(make_members(12, 13))[:700]),
        (
            "in/bad_first.tar.gz",
            march_timestamp(5),
            make_tar(make_members(14, 15), "gz")[:-300],
        ),
        ("in/bad_first.tar.gz", march_timestamp(18), make_tar(make_members(16), "bz2")),
        ("in/emptied.tar", march_timestamp(6), make_tar(make_members(17))),
        ("in/emptied.tar", march_timestamp(15), make_tar([])),
        ("in/UPPER.TAR", march_timestamp(7), make_tar(make_members(18))),
        ("in/zero.tar", march_timestamp(8), b""),
        ("in/page.tar", march_timestamp(19), b"<html>" * 200),
        ("in/never.tar", march_timestamp(9), None),
        ("../out.tar", march_timestamp(15), make_tar(make_members(19))),
        (
            "in//mixed.tar",
            march_timestamp(10),
            make_tar([("BZh9.jpg", make_pet_png(20, 0))]),
        ),
        ("in/mixed.tar/below.tar", march_timestamp(21), make_tar(make_members(21))),
        (
            "s3://b/" + "é" * 200 + ".tar",
            march_timestamp(22),
            make_tar(make_members(22)),
        ),
    ]
    return [(delivery_id, *delivery) for delivery_id, delivery in enumerate(deliveries)]


def pixel_frames():
    def make_frame(height, width, channels, data):
        return dict(
            zip(builders.FRAME_TYPE.names, (None, height, width, channels, 0, data))
        )

    shapes = [(1, 1, 1), (1, 9, 3), (7, 1, 4), (3, 40, 3)]
    shapes += [(224, 224, 3), (256, 300, 1), (450, 31, 4)]
    shapes += [(10 + n, 22 - n, (1, 3, 4)[n % 3]) for n in range(12)]
    frames = [
        make_frame(*shape, make_noise_image(n, *shape).tobytes())
        for n, shape in enumerate(shapes)
    ]
    frames += [
        None,
        make_frame(-1, -1, -1, b""),
        make_frame(-1, -1, 1, b"x"),
        make_frame(0, 5, 3, b""),
    ]
    frames += [
        make_frame(2, 2, 3, None),
        make_frame(2, 2, 3, bytes(11)),
        make_frame(2, 2, 2, bytes(8)),
    ]
    frames += [make_frame(None, 2, 1, bytes(2)), make_frame(65_536, 65_536, 4, b"")]
    return list(enumerate(frames))


def make_checkpoints():
    """Build valid checkpoints (real input size, reduced width) and one per kind of validation error."""
    valid_specs = [
        ModelSpec("cnn", "cnn", 224, 1, "serve_cnn"),
        ModelSpec("resnet50", "resnet50", 224, 2, "serve_resnet"),
        ModelSpec("cnn_v2", "cnn", 10, 3, "eval"),
        ModelSpec("odd.name`", "resnet50", 33, 1, "serve_cnn"),
    ]
    specs = [spec[:5] for spec in valid_specs]
    weights = []
    for seed, spec in enumerate(valid_specs, start=3):
        weights += builders.make_weight_rows(
            spec.model, builders.checkpoint(spec, seed).tensors
        )

    small_spec = ModelSpec("small", "cnn", 4, 1, "eval")
    corruptions = {
        "no_rows": lambda rows: [],
        "lost_tensor": lambda rows: rows[:-1],
        "renamed": lambda rows: [
            *rows[:-1],
            (rows[-1][0], "Classifier.3.bias", *rows[-1][2:]),
        ],
        "one_row_transposed": lambda rows: [
            (*row[:2], row[2][::-1], *row[3:]) if i == 4 else row
            for i, row in enumerate(rows)
        ],
        "lost_chunk": lambda rows: rows[:5] + rows[6:],
        "gap": lambda rows: [*rows[:-1], (*rows[-1][:3], 1, rows[-1][4])],
        "null_value": lambda rows: [*rows[:-1], (*rows[-1][:4], [NAN, None])],
        "surplus": lambda rows: [*rows, (*rows[-1][:3], 1, [1.0])],
    }
    for name, corrupt in corruptions.items():
        specs.append((name, *small_spec[1:5]))
        weights += corrupt(
            builders.make_weight_rows(
                name, builders.checkpoint(small_spec).tensors, 100
            )
        )
    specs += [
        ("unknown_layout", "vgg", 8, 1, "eval"),
        ("unknown_and_empty", "vgg", 8, 1, "eval"),
    ]
    specs.append(("huge_and_empty", "cnn", 2048, 16, "eval"))
    weights += [(name, "w", [1], 0, [1.0]) for name in ("unknown_layout", "no_spec")]
    return specs, weights


def make_ten_class_checkpoint():
    return builders.checkpoint(
        ModelSpec("ten", "cnn", 12, 2, "eval", n_classes=10), seed=2
    )


def make_exported_model_files():
    """Build the tables for a ten-class ONNX model: two valid entries and one per kind of error."""
    content = build_inference_model(
        make_ten_class_checkpoint().spec, make_ten_class_checkpoint().tensors
    )
    all_chunks = list(
        enumerate(
            content[offset : offset + 4000] for offset in range(0, len(content), 4000)
        )
    )
    chunks = {
        "named": all_chunks,
        "nameless": all_chunks,
        "cut": all_chunks[:-1],
        "gap": all_chunks[:1] + all_chunks[2:],
    }
    chunks |= {"no_rows": [], "other_size": all_chunks}
    metadata = {name: (12, "eval", None) for name in chunks}
    metadata |= {
        "named": (12, "serve_resnet", list("abcdefghij")),
        "other_size": (16, "eval", None),
    }
    return {
        "exported_models": [(name, *row) for name, row in metadata.items()],
        "exported_chunks": [
            (name, *chunk) for name in chunks for chunk in chunks[name]
        ],
    }


def model_outputs():
    rng = random.Random(1)
    edge_case_logits = [
        None,
        [],
        [1.0],
        [1.0, 3.0, 3.0],
        [0.0, 1.0, 2.0],
        [None, 1.0],
        [INF, NAN],
    ]
    edge_case_logits += [
        [NAN, NAN],
        [1.0, INF],
        [-INF, 0.0],
        [-0.0, 0.0],
        [2.0, 2.0],
        [1000.0, 0.0],
    ]
    edge_case_logits += [[-3e38, 3e38], [1.0, 3.0], [4.0, 0.0]]
    timestamps = [
        None,
        march_timestamp(2),
        march_timestamp(27, 30),
        *(march_timestamp(15, minute) for minute in (-1, 0, 59, 60)),
    ]
    rows = []
    for run_id, n_items in {1: 500, 2: 30, 3: 4, 99: 12}.items():
        for item_no in rng.sample(range(2000), n_items):
            path = rng.choice(["", "a/", "a/b/"]) + rng.choice(
                [*EDGE_CASE_FILENAMES, "trail ", ""]
            )
            for model in rng.choice(
                [("cnn", "resnet50")] * 6 + [("cnn",), ("resnet50", "other")]
            ):
                typical_logits = [rng.gauss(0, 3), rng.gauss(0, 3)]
                logits = (
                    rng.choice(edge_case_logits)
                    if rng.random() < 0.3
                    else typical_logits
                )
                label = rng.choice([0, 0, 0, 1, 1, 1, None, -1, 2])
                rows.append(
                    (
                        run_id,
                        item_no,
                        model,
                        path,
                        logits,
                        label,
                        rng.choice(timestamps),
                    )
                )
    rows += [
        (4, n, "cnn", "never_dog.jpg", [1.0, 0.0], n % 2, march_timestamp(3))
        for n in range(3)
    ]
    return rows + rng.sample(rows, 200)


def scoring_runs():
    metrics = [(1, 40, 2.0), (2, 40, 0.0), (1, None, 0.0), (3, 90, 1.5), (None, 5, 1.0)]
    metrics += [
        (1, 0, 0.0),
        (2, 7, NAN),
        (2, 7, -1.0),
        (2, 7, INF),
        (2, 7, None),
        (1, 10, 3.0),
    ]
    metrics += [(2, 30, 2.5), (0, 30, 2.5), (2, 7, -0.0)]
    return [
        (
            run_id,
            march_timestamp(1),
            workers,
            8 if run_id != 12 else 0,
            8,
            n_files,
            seconds,
        )
        for run_id, (workers, n_files, seconds) in enumerate(metrics, start=1)
    ]


def epoch_history():
    runs = {
        1: {1: 0.0, 2: 0.6, 3: 0.6, 4: 0.8, 5: 0.7},
        2: {1: NAN, 2: None, 4: 0.5, 7: 0.8, 8: 0.8},
        3: {1: 0.0, 2: -0.0, 3: -0.5},
        4: {1: None},
        5: {1: 0.5, 1023: 0.7, 1024: 0.6, 1025: 0.7, 5000: 0.9, 5001: 0.8, 9000: 0.9},
    }
    rows = [
        (
            run,
            epoch,
            "cnn",
            1e-3 if run < 5 else 1e-4,
            NAN,
            accuracy,
            None,
            1.0,
            march_timestamp(9, -epoch),
        )
        for run, accuracies in runs.items()
        for epoch, accuracy in accuracies.items()
    ]
    return rows + rows[::3]


def feature_vectors():
    rng = np.random.default_rng(2)
    rows = []
    for dataset, n_rows in {"main": 400, "Main": 40, "pair": 2, "only_dogs": 5}.items():
        for n in range(n_rows):
            label = 1 if dataset == "only_dogs" else n % 2
            features = rng.random(64) + 0.4 * (np.arange(64) % 2 == label)
            rows.append(
                (dataset, features.tolist(), 1 - label if n % 37 == 36 else label)
            )
    valid_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        valid_vector[1:],
        [*valid_vector, 1.0],
        *([value, *valid_vector[1:]] for value in (None, NAN, INF)),
    ]
    rows += [("main", features, 1) for features in invalid_vectors]
    rows += [
        ("main", valid_vector, None),
        ("main", valid_vector, -1),
        ("main", [0.0] * 64, 0),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def write_all_tables(folder):
    """Write each table as two files, with the rows in random order."""
    specs, weights = make_checkpoints()
    factories = [image_files, image_archives, pixel_frames, model_outputs]
    factories += [scoring_runs, epoch_history, feature_vectors]
    tables = {
        factory.__name__: factory() for factory in factories
    } | make_exported_model_files()
    for name, rows in {
        **tables,
        "model_specs": specs,
        "model_weights": weights,
    }.items():
        random.Random(0).shuffle(rows)
        builders.append_to_table(folder, name, rows[::2])
        builders.append_to_table(folder, name, rows[1::2])
