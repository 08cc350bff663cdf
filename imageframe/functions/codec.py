"""JPEG and PNG decoding as a JVM UDF, so executors need no Python imaging library."""

from __future__ import annotations

import threading
import weakref
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_udf,
    coalesce,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring,
    when,
)

from imageframe.functions.arrays import IMAGE_SCHEMA
from imageframe.runtime import publish_zip

DECODE_FUNCTION = "decode_image"

_JAVA_CLASS = "imageframe.DecodeImage"
# Magic bytes that identify a file's format regardless of its extension.
IMAGE_SIGNATURES = {"jpeg": b"\xff\xd8", "png": b"\x89PNG"}
COMPRESSION_SIGNATURES = {"gzip": b"\x1f\x8b", "bzip2": b"BZh", "xz": b"\xfd7zXZ\x00"}

_compiled_decoders: weakref.WeakKeyDictionary[SparkContext, tuple] = (
    weakref.WeakKeyDictionary()
)
_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()
_registration_lock = threading.Lock()


def _compile_decoder(spark: SparkSession) -> tuple[JavaObject, str]:
    """Build the decoder and its JAR with Spark's bundled Janino compiler, so no JDK is needed."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook((resources.files(__package__) / "DecodeImage.java").read_text())
    class_files = {
        name.replace(".", "/") + ".class": bytes(bytecode)
        for name, bytecode in compiler.getBytecodes().items()
    }
    decoder = compiler.getClassLoader().loadClass(_JAVA_CLASS).newInstance()
    return decoder, publish_zip(spark, "imageframe-decoder.jar", class_files)


def register_decoder(spark: SparkSession) -> None:
    """Make ``decode_image(content)`` callable in this session."""
    with _registration_lock:
        if spark in _registered_sessions:
            return
        if spark.sparkContext not in _compiled_decoders:
            _compiled_decoders[spark.sparkContext] = _compile_decoder(spark)
        decoder, jar_path = _compiled_decoders[spark.sparkContext]
        spark.sql(f'ADD JAR "{jar_path}"')
        # registerJavaFunction requires generic signatures, which Janino does not emit.
        jvm_session = spark._jsparkSession
        jvm_session.udf().register(
            DECODE_FUNCTION, decoder, jvm_session.parseDataType(IMAGE_SCHEMA.json())
        )
        _registered_sessions.add(spark)


def decode_image(content: Column | str, name: Column | str | None = None) -> Column:
    """Decode ``content`` to an RGB image, or return null if it is not a complete JPEG or PNG.

    Grayscale and palette images are expanded to RGB, and alpha is dropped without blending. An
    image of about 700 million pixels or more exceeds Spark's size limit for a single value and
    fails the job with an error that includes its ``name``.
    """
    register_decoder(SparkSession.active())
    return call_udf(DECODE_FUNCTION, content if name is None else struct(content, name))


def _match_signature(content: Column | str, signatures: dict[str, bytes]) -> Column:
    return coalesce(
        *(
            when(substring(content, 1, len(signature)) == lit(signature), name)
            for name, signature in signatures.items()
        )
    )


def image_format(content: Column | str) -> Column:
    """Detect ``jpeg`` or ``png`` from the magic bytes, returning null if neither matches."""
    return _match_signature(content, IMAGE_SIGNATURES)


def compression_format(content: Column | str) -> Column:
    """Detect ``gzip``, ``bzip2``, ``xz`` or ``none`` from the magic bytes, propagating nulls."""
    detected_format = _match_signature(content, COMPRESSION_SIGNATURES)
    return when(isnotnull(content), coalesce(detected_format, lit("none")))


def failure_reason(content: Column | str) -> Column:
    """Classify a decode failure as ``missing``, ``empty``, ``damaged`` or ``not_image``."""
    return (
        when(isnull(content), "missing")
        .when(length(content) == 0, "empty")
        .when(image_format(content).isNotNull(), "damaged")
        .otherwise("not_image")
    )
