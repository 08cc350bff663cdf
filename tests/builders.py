"""Builders for synthetic test images, archives, checkpoints and tables."""

import io
import struct
import tarfile
import uuid
import zlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from imageframe.models.checkpoints import Checkpoint

TEXT = pa.string()
BYTES = pa.binary()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
FLOATS = pa.list_(pa.float32())
FRAME_TYPE = pa.struct(
    dict(origin=TEXT, height=INT, width=INT, n_channels=INT, mode=INT, data=BYTES)
)
TABLE_COLUMNS = {
    "image_files": dict(
        path=TEXT, dataset=TEXT, modified_at=TIME, size_bytes=LONG, content=BYTES
    ),
    "image_archives": dict(
        delivery_id=LONG, uri=TEXT, delivered_at=TIME, content=BYTES
    ),
    "pixel_frames": dict(frame_id=LONG, image=FRAME_TYPE),
    "model_specs": dict(
        model=TEXT, architecture=TEXT, input_size=INT, base_width=INT, preset=TEXT
    ),
    "model_weights": dict(
        model=TEXT, tensor=TEXT, shape=pa.list_(INT), chunk=INT, data=FLOATS
    ),
    "scoring_runs": dict(
        run_id=LONG,
        started_at=TIME,
        n_workers=INT,
        n_partitions=INT,
        batch_size=INT,
        n_files=LONG,
        elapsed_sec=DOUBLE,
    ),
    "model_outputs": dict(
        run_id=LONG,
        item_no=LONG,
        model=TEXT,
        path=TEXT,
        logits=FLOATS,
        label=INT,
        scored_at=TIME,
    ),
    "epoch_history": dict(
        training_id=LONG,
        epoch=INT,
        architecture=TEXT,
        learning_rate=DOUBLE,
        train_loss=DOUBLE,
        val_accuracy=DOUBLE,
        val_precision=DOUBLE,
        elapsed_sec=DOUBLE,
        logged_at=TIME,
    ),
    "feature_vectors": dict(sample_id=LONG, dataset=TEXT, features=FLOATS, label=INT),
    "exported_models": dict(
        model=TEXT, input_size=INT, preset=TEXT, class_names=pa.list_(TEXT)
    ),
    "exported_chunks": dict(model=TEXT, chunk=INT, data=BYTES),
}


def march_timestamp(day, minutes=0):
    return datetime(2025, 3, day, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_table(table_name, rows):
    columns = TABLE_COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_table(table_name, rows))


def append_to_table(data_dir, table_name, rows):
    """Append a Parquet file to a table, simulating an upstream writer."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def make_file_row(path, content):
    return (
        path,
        path.partition("/")[0],
        march_timestamp(1),
        len(content or b""),
        content,
    )


def make_files_df(spark, content_by_path):
    return make_df(
        spark, "image_files", [make_file_row(*item) for item in content_by_path.items()]
    )


def write_files(base_dir, content_by_path):
    for relative_path, content in content_by_path.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(base_dir)


def make_noise_image(seed, height=9, width=13, channels=3):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def make_pet_png(seed, label):
    """Create a PNG tinted by class: red for cats and blue for dogs."""
    image = make_noise_image(seed, 10 + seed % 5, 12 + seed % 3) // 2
    image[..., 2 * label] += 120
    return encode_png(image)


def png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def encode_png(samples, palette=None, extra=b""):
    """Encode grey, grey with alpha, RGB or RGBA samples of 8 or 16 bits, or palette indexes."""
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(
        ">IIBBBBB", width, height, 8 * samples.itemsize, colour_type, 0, 0, 0
    )
    scanlines = b"".join(
        b"\0" + row.astype(f">u{samples.itemsize}").tobytes() for row in samples
    )
    palette_chunk = b"" if palette is None else png_chunk(b"PLTE", palette.tobytes())
    body = palette_chunk + extra + png_chunk(b"IDAT", zlib.compress(scanlines))
    return (
        b"\x89PNG\r\n\x1a\n"
        + png_chunk(b"IHDR", header)
        + body
        + png_chunk(b"IEND", b"")
    )


def jpeg_segment(marker, body):
    return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + body


def encode_block_jpeg(levels, extra=b""):
    """Encode a baseline JPEG with one uniform 8 x 8 block per entry of ``levels``.

    ``levels`` has shape (rows, columns, components). Uniform blocks need no DCT, so every decoder
    must reproduce these component values exactly.
    """
    n_rows, n_cols, n_components = levels.shape
    blocks = levels.reshape(-1, n_components).astype(int) - 128
    bits = ""
    for dc_diff in np.diff(blocks, axis=0, prepend=0).ravel().tolist():
        size = abs(dc_diff).bit_length()
        amplitude = dc_diff if dc_diff > 0 else dc_diff + (1 << size) - 1
        bits += f"{size:04b}" + (f"{amplitude:0{size}b}" if size else "") + "0"
    bits += "1" * (-len(bits) % 8)
    scan = int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0")
    component_ids = range(1, n_components + 1)
    size = struct.pack(">BHHB", 8, 8 * n_rows, 8 * n_cols, n_components)
    segments = [
        jpeg_segment(0xDB, bytes([0] + [8] * 64)),
        jpeg_segment(0xC0, size + b"".join(bytes([n, 0x11, 0]) for n in component_ids)),
        jpeg_segment(0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])),
        jpeg_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
        jpeg_segment(
            0xDA,
            bytes(
                [n_components, *(b for n in component_ids for b in (n, 0)), 0, 63, 0]
            ),
        ),
    ]
    return b"\xff\xd8" + extra + b"".join(segments) + scan + b"\xff\xd9"


def make_tar(members, compression="", tar_format=tarfile.PAX_FORMAT):
    """Build a tar from ``(name, content)`` files and ``(name, type, target)`` special entries."""
    buffer = io.BytesIO()
    with tarfile.open(
        fileobj=buffer, mode=f"w:{compression}", format=tar_format
    ) as archive:
        for name, *fields in members:
            entry = tarfile.TarInfo(name)
            if len(fields) == 2:
                entry.type, entry.linkname = fields
                archive.addfile(entry)
            else:
                entry.size = len(fields[0])
                archive.addfile(entry, io.BytesIO(fields[0]))
    return buffer.getvalue()


def checkpoint(spec, seed=0):
    """Create a checkpoint with random weights scaled to keep activations in a reasonable range."""
    rng, tensors = np.random.default_rng(seed), {}
    for name, shape in spec.tensor_shapes().items():
        if len(shape) > 1:
            tensors[name] = rng.normal(0, (1.5 / np.prod(shape[1:])) ** 0.5, shape)
        elif name.endswith(("weight", "running_var")):
            tensors[name] = rng.uniform(0.6, 1.0, shape)
        else:
            tensors[name] = rng.normal(0.02, 0.05, shape)
    return Checkpoint.from_arrays(spec, tensors)


def make_weight_rows(model, tensors, chunk_size=65_536):
    return [
        (
            model,
            name,
            list(values.shape),
            chunk_id,
            values.ravel()[offset : offset + chunk_size],
        )
        for name, values in tensors.items()
        for chunk_id, offset in enumerate(range(0, values.size, chunk_size))
    ]
