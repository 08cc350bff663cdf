"""Decode image files and validate raw frames to produce an ``image`` column."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from imageframe.functions.codec import decode_image, failure_reason, register_decoder
from imageframe.functions.images import valid_frame

OnError = Literal["null", "drop", "fail"]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into every filter on it, but not through a generator.
    Filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def decode_images(files_df: DataFrame, on_error: OnError = "null") -> DataFrame:
    """Decode each row's ``content`` into an RGB ``image`` column.

    Depending on ``on_error``, a file that is not a complete JPEG or PNG gets a null image, is
    dropped, or fails the job with its ``path`` in the error message.
    """
    if on_error not in ("null", "drop", "fail"):
        raise ValueError(f"on_error must be 'null', 'drop' or 'fail', not {on_error!r}")
    register_decoder(files_df.sparkSession)
    image = decode_image("content", "path" if "path" in files_df.columns else None)
    if on_error == "fail":
        message = format_string(
            "Cannot decode %s: %s", "path", failure_reason("content")
        )
        image = coalesce(image, raise_error(message))
    decoded_df = with_column_evaluated_once(files_df, "image", image)
    return decoded_df.filter(isnotnull("image")) if on_error == "drop" else decoded_df


def decode_failure_reason() -> Column:
    """Return the failure reason, or null for a decoded row. Use after :func:`decode_images`."""
    return when(isnull("image"), failure_reason("content"))


def check_decodable(files_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add a ``reason`` to each file that cannot be decoded, or fail the job if ``strict``."""
    decoded_df = decode_images(files_df, "fail" if strict else "null")
    return decoded_df.withColumn("reason", decode_failure_reason()).drop("image")


def drop_undecodable(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into decodable rows (unchanged) and rejected rows with a ``reason``."""
    checked_df = check_decodable(files_df)
    return checked_df.filter(isnull("reason")).drop("reason"), checked_df.filter(
        isnotnull("reason")
    )


def filter_valid_frames(frames_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``image`` is a complete greyscale, BGR or BGRA frame.

    All image functions read these frames as RGB, so no separate conversion pass is needed.
    Rows from Spark's built-in ``image`` data source are also accepted.
    """
    field_names = frames_df.schema["image"].dataType.names
    frame = valid_frame(
        "image", "nChannels" if "nChannels" in field_names else "n_channels"
    )
    return frames_df.withColumn("image", frame).filter(isnotnull("image"))
