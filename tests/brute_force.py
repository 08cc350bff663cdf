"""Naive reference implementations that compute the jobs' expected results without Spark."""

import fnmatch
import hashlib
import io
import lzma
import tarfile
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests import plain_codecs

MEAN = np.array([0.485, 0.456, 0.406])[:, None, None]
STD = np.array([0.229, 0.224, 0.225])[:, None, None]

decode = cache(plain_codecs.decode)


@cache
def rows_of(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.tobytes()
    ).hexdigest()


def base_name(path):
    return path.rpartition("/")[2]


def is_jpeg_named(path):
    return fnmatch.fnmatchcase(base_name(path), "*.jp*g")


def has_jpeg_suffix(path):
    return base_name(path)[1:].lower().endswith((".jpg", ".jpeg"))


def infer_label_from_path(path):
    *_, parent, name = ["", *path.lower().split("/")]
    matches = [
        name.startswith(class_name) or class_name in parent
        for class_name in ("cat", "dog")
    ]
    return matches.index(True) if any(matches) else None


def pictures(data_dir):
    """Return the content of every decodable image file, keyed by path."""
    files = rows_of(data_dir, "image_files")
    return {
        row["path"]: row["content"]
        for row in files
        if decode(row["content"]) is not None
    }


def load_flat_training_set(data_dir):
    return {
        path: (content, int(not base_name(path).startswith("cat")))
        for path, content in pictures(data_dir).items()
        if path.split("/")[1:-1] == ["train"] and is_jpeg_named(path)
    }


def load_nested_training_set(data_dir):
    return {
        path: (content, infer_label_from_path(path))
        for path, content in pictures(data_dir).items()
        if has_jpeg_suffix(path) and infer_label_from_path(path) is not None
    }


def load_frames(data_dir, keep_channels=False):
    """Return valid frames' pixels by ID, as RGB or, with ``keep_channels``, grey, RGB or RGBA."""
    channel_orders = {1: [0], 4: [2, 1, 0, 3]} if keep_channels else {1: [0, 0, 0]}
    valid_frames = {}
    for row in rows_of(data_dir, "pixel_frames"):
        image = row["image"] or {}
        shape = [image.get(side) or 0 for side in ("height", "width", "n_channels")]
        if (
            min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(image["data"] or b"") == np.prod(shape)
        ):
            pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
            valid_frames[row["frame_id"]] = pixels[
                ..., channel_orders.get(shape[2], [2, 1, 0])
            ]
    return valid_frames


def members(content):
    """Return ``(name, content)`` for each regular file in an archive, or None if unreadable."""
    try:
        with tarfile.open(fileobj=io.BytesIO(content or b"")) as archive:
            return [
                (member.name, archive.extractfile(member).read())
                for member in archive
                if member.isreg()
            ]
    except (tarfile.TarError, EOFError, OSError, lzma.LZMAError):
        return None


def load_sorted_deliveries(data_dir):
    deliveries = rows_of(data_dir, "image_archives")
    return sorted(deliveries, key=lambda row: (row["delivered_at"], row["delivery_id"]))


def load_deduplicated_deliveries(data_dir):
    deliveries = [
        row for row in load_sorted_deliveries(data_dir) if row["content"] is not None
    ]
    return list({row["uri"]: row for row in reversed(deliveries)}.values())


def extract_archive_members(deliveries):
    """Return ``(delivery, index, name, content)`` for each archive member."""
    return [
        (delivery, index, *member)
        for delivery in deliveries
        for index, member in enumerate(members(delivery["content"]) or [])
    ]


def _round_half_up(values):
    return np.floor(values + 0.5 + 1e-9)


def _triangle_filter_weights(in_size, out_size):
    centres = (np.arange(out_size)[:, None] + 0.5) * in_size / out_size
    weights = np.maximum(
        0, 1 - abs(np.arange(in_size) + 0.5 - centres) / max(1, in_size / out_size)
    )
    return weights / weights.sum(axis=1, keepdims=True)


def resize_antialias(picture, height=224, width=224):
    planes = _round_half_up(
        picture.transpose(2, 0, 1) @ _triangle_filter_weights(picture.shape[1], width).T
    )
    return np.uint8(
        _round_half_up(_triangle_filter_weights(picture.shape[0], height) @ planes)
    ).transpose(1, 2, 0)


def resize_bilinear(picture, height=224, width=224):
    values = picture.astype(float)
    for out_size in (height, width):
        coords = np.clip(
            (np.arange(out_size) + 0.5) * len(values) / out_size - 0.5,
            0,
            len(values) - 1,
        )
        frac = (coords % 1)[:, None, None]
        interpolated = (1 - frac) * values[coords.astype(int)] + frac * values[
            np.ceil(coords).astype(int)
        ]
        values = interpolated.swapaxes(0, 1)
    return np.uint8(_round_half_up(values))


def resize_shorter_side(picture):
    sides = picture.shape[:2]
    return resize_antialias(picture, *(256 * side // min(sides) for side in sides))


def _shift_hue(values, hue_shift):
    max_rgb = values.max(axis=2)
    min_rgb = values.min(axis=2)
    red, green, blue = np.moveaxis(values, 2, 0) / np.maximum(max_rgb - min_rgb, 1e-12)
    hue = np.choose(
        values.argmax(axis=2), [green - blue, 2 + blue - red, 4 + red - green]
    )
    sector, frac = np.divmod(hue + 6 * hue_shift, 1)
    rising = min_rgb + (max_rgb - min_rgb) * frac
    falling = max_rgb - (max_rgb - min_rgb) * frac
    sector_values = [max_rgb, falling, min_rgb, min_rgb, rising, max_rgb]
    return np.dstack(
        [
            np.choose((sector.astype(int) - offset) % 6, sector_values)
            for offset in (0, 2, 4)
        ]
    )


def jitter(picture, row):
    """Apply the colour jitter recorded in a result row, at full precision."""
    values = picture.astype(float)
    for step in row.step_order:
        grey = (values @ [0.299, 0.587, 0.114])[..., None]
        blends = {"b": (row.brightness, 0), "c": (row.contrast, grey.mean())}
        if step == "h":
            values = _shift_hue(values, row.hue)
        else:
            factor, base = blends.get(step, (row.saturation, grey))
            values = np.clip(factor * values + (1 - factor) * base, 0, 255)
    return values


def resize_for_preset(picture, preset, size=224):
    return (resize_antialias if preset == "eval" else resize_bilinear)(
        picture, size, size
    )


def preprocess(picture, preset, size=224):
    tensor = resize_for_preset(picture, preset, size).transpose(2, 0, 1) / 255
    return (tensor - MEAN) / STD if preset == "serve_resnet" else tensor


def weighted_sum(values):
    return float(abs(values).ravel() @ np.arange(1, values.size + 1))


@cache
def weights_of(data_dir, model):
    chunks = pq.read_table(
        Path(data_dir, "model_weights.parquet"), filters=[("model", "=", model)]
    )
    chunks = chunks.to_pandas().sort_values("chunk").groupby("tensor")
    return {
        name: np.concatenate(rows["data"].tolist())
        .astype(float)
        .reshape(rows["shape"].iloc[0])
        for name, rows in chunks
    }


def _sliding_window_views(tensor, side, stride, pad_value=0.0):
    """Return a strided view of the padded tensor for each offset in a square kernel."""
    pad = side // 2
    padded = np.pad(tensor, ((0, 0), (pad, pad), (pad, pad)), constant_values=pad_value)
    size = tensor.shape[1]
    return {
        (y, x): padded[:, y : y + size : stride, x : x + size : stride]
        for y, x in np.ndindex(side, side)
    }


def convolve(tensor, kernel, stride=1):
    views = _sliding_window_views(tensor, kernel.shape[2], stride)
    return np.tensordot(kernel.reshape(len(kernel), -1), _interleave_views(views), 1)


def _interleave_views(views):
    stacked = np.stack(list(views.values()), axis=1)
    return stacked.reshape(-1, *stacked.shape[2:])


def _pool_windows(tensor):
    even_size = tensor.shape[1] // 2 * 2
    return [tensor[:, y:even_size:2, x:even_size:2] for y, x in np.ndindex(2, 2)]


def _cnn_forward(weights, tensor):
    blocks = []
    for layer in ("features.0", "features.3"):
        conv_out = convolve(tensor, weights[f"{layer}.weight"])
        activations = np.maximum(conv_out + weights[f"{layer}.bias"][:, None, None], 0)
        blocks.append((layer, tensor, activations))
        tensor = np.max(_pool_windows(activations), axis=0)
    hidden = (
        weights["classifier.1.weight"] @ tensor.ravel() + weights["classifier.1.bias"]
    )
    hidden = np.maximum(hidden, 0)
    logits = weights["classifier.3.weight"] @ hidden + weights["classifier.3.bias"]
    return blocks, tensor, hidden, logits


def _resnet_feature_maps(weights, batch, stats_fn):
    """Return the last block's output; ``stats_fn`` supplies each batch norm's mean and variance."""

    def apply_conv_bn(x, conv_name, bn_name, stride=1):
        conv_out = np.array(
            [convolve(tensor, weights[f"{conv_name}.weight"], stride) for tensor in x]
        )
        values = (
            *stats_fn(bn_name, conv_out),
            weights[f"{bn_name}.weight"],
            weights[f"{bn_name}.bias"],
        )
        mean, variance, scale, shift = (
            per_channel[:, None, None] for per_channel in values
        )
        return (conv_out - mean) / np.sqrt(variance + 1e-5) * scale + shift

    x = np.maximum(apply_conv_bn(batch, "conv1", "bn1", 2), 0)
    x = [
        np.max(list(_sliding_window_views(tensor, 3, 2, -np.inf).values()), axis=0)
        for tensor in x
    ]
    for stage, n_blocks in enumerate((3, 4, 6, 3), start=1):
        for block in range(n_blocks):
            prefix, stride = f"layer{stage}.{block}.", (
                2 if stage > 1 and block == 0 else 1
            )
            y = np.maximum(apply_conv_bn(x, prefix + "conv1", prefix + "bn1"), 0)
            y = np.maximum(
                apply_conv_bn(y, prefix + "conv2", prefix + "bn2", stride), 0
            )
            if block == 0:
                x = apply_conv_bn(
                    x, prefix + "downsample.0", prefix + "downsample.1", stride
                )
            x = np.maximum(apply_conv_bn(y, prefix + "conv3", prefix + "bn3") + x, 0)
    return x


def resnet_features(weights, tensor):
    def get_running_stats(bn_name, _):
        return weights[f"{bn_name}.running_mean"], weights[f"{bn_name}.running_var"]

    return _resnet_feature_maps(weights, [tensor], get_running_stats)[0].mean(
        axis=(1, 2)
    )


def batch_statistics(weights, batch):
    """Return each batch norm layer's means and sample variances, computed in training mode."""
    stats_by_layer, axes = {}, (0, 2, 3)

    def record_batch_stats(bn_name, x):
        stats_by_layer[bn_name] = x.mean(axes), x.var(axes, ddof=1)
        return x.mean(axes), x.var(axes)

    _resnet_feature_maps(weights, batch, record_batch_stats)
    return stats_by_layer


def forward(weights, tensor):
    if "fc.weight" in weights:
        return (
            weights["fc.weight"] @ resnet_features(weights, tensor) + weights["fc.bias"]
        )
    return _cnn_forward(weights, tensor)[-1]


@cache
def logits(data_dir, model, preset, content, size=224):
    return forward(
        weights_of(data_dir, model), preprocess(decode(content), preset, size)
    )


def loss(row_logits, label):
    return float(np.logaddexp(*row_logits) - row_logits[label])


def compute_metrics(predictions):
    """Compute accuracy, dog precision and mean loss from ``(logits, label)`` pairs."""
    predictions = list(predictions)
    predicted_dog_labels = [
        label for scores, label in predictions if scores[1] > scores[0]
    ]
    accuracy = np.mean(
        [int(scores[1] > scores[0]) == label for scores, label in predictions]
    )
    return (
        accuracy,
        np.mean(predicted_dog_labels or [0.0]),
        np.mean([loss(*pair) for pair in predictions]),
    )


def cnn_gradient(weights, examples):
    """Return the mean loss and gradient, backpropagating one ``(tensor, label)`` pair at a time."""
    gradient = {name: np.zeros_like(values) for name, values in weights.items()}
    losses, hidden_grads, flattened = [], [], []
    for tensor, label in examples:
        blocks, pooled, hidden, scores = _cnn_forward(weights, tensor)
        losses.append(loss(scores, label))
        grad_logits = np.exp(scores - np.logaddexp(*scores)) - np.eye(2)[label]
        grad_hidden = grad_logits @ weights["classifier.3.weight"] * (hidden > 0)
        gradient["classifier.3.weight"] += np.outer(grad_logits, hidden)
        gradient["classifier.3.bias"] += grad_logits
        gradient["classifier.1.bias"] += grad_hidden
        hidden_grads.append(grad_hidden)
        flattened.append(pooled.ravel())
        grad_pooled = (grad_hidden @ weights["classifier.1.weight"]).reshape(
            pooled.shape
        )
        for layer, inputs, activations in reversed(blocks):
            grad_conv = np.zeros_like(activations)
            max_indices = np.argmax(_pool_windows(activations), axis=0)
            for index, window in enumerate(_pool_windows(grad_conv)):
                window[...] = grad_pooled * (max_indices == index)
            grad_conv *= activations > 0
            kernel = weights[f"{layer}.weight"]
            patches = _interleave_views(_sliding_window_views(inputs, 3, 1))
            grad_kernel = np.tensordot(grad_conv, patches, ([1, 2], [1, 2]))
            gradient[f"{layer}.weight"] += grad_kernel.reshape(kernel.shape)
            gradient[f"{layer}.bias"] += grad_conv.sum(axis=(1, 2))
            if layer == "features.3":
                grad_pooled = convolve(
                    grad_conv, kernel.swapaxes(0, 1)[..., ::-1, ::-1]
                )
    gradient["classifier.1.weight"] = np.transpose(hidden_grads) @ flattened
    return np.mean(losses), {
        name: values / len(losses) for name, values in gradient.items()
    }


def compute_adam_trajectory(weights, loss_and_grad_fn, learning_rate, n_steps):
    """Yield the loss and weights before the first Adam update and after each update."""
    m = v = dict.fromkeys(weights, 0)
    for step in range(1, n_steps + 2):
        mean_loss, gradient = loss_and_grad_fn(weights)
        yield mean_loss, weights
        m = {name: 0.9 * m[name] + 0.1 * gradient[name] for name in weights}
        v = {name: 0.999 * v[name] + 0.001 * gradient[name] ** 2 for name in weights}
        denom = {name: np.sqrt(v[name] / (1 - 0.999**step)) + 1e-8 for name in weights}
        step_size = learning_rate / (1 - 0.9**step)
        weights = {
            name: weights[name] - step_size * m[name] / denom[name] for name in weights
        }


def load_valid_vectors(data_dir):
    rows = rows_of(data_dir, "feature_vectors")
    complete_rows = [row for row in rows if len(row["features"] or ()) == 64]
    return [
        row
        for row in complete_rows
        if np.isfinite(np.array(row["features"], float)).all()
    ]


def build_design_matrix(rows):
    """Return the design matrix (with an intercept column) and labels for rows labelled 0 or 1."""
    rows = [row for row in rows if row["label"] in (0, 1)]
    matrix = np.array([[*row["features"], 1.0] for row in rows])
    return matrix, np.array([row["label"] for row in rows])


def fit_l2_logistic(matrix, labels, l2=0.005):
    """Fit an L2-regularised logistic regression and return its objective and coefficients.

    Uses gradient descent preconditioned with a fixed upper bound on the Hessian.
    """
    ridge = np.append(np.full(matrix.shape[1] - 1, 2 * l2), 0)
    preconditioner = np.linalg.inv(
        matrix.T @ matrix / (4 * len(matrix)) + np.diag(ridge)
    )
    coefficients = np.zeros(matrix.shape[1])
    while True:
        errors = 1 / (1 + np.exp(-matrix @ coefficients)) - labels
        gradient = errors @ matrix / len(matrix) + ridge * coefficients
        if abs(gradient).max() < 1e-11:
            mean_loss = np.logaddexp(
                0, (1 - 2 * labels) * (matrix @ coefficients)
            ).mean()
            return mean_loss + l2 * coefficients[:-1] @ coefficients[:-1], coefficients
        coefficients -= preconditioner @ gradient
