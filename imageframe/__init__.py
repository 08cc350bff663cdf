"""Image classification on Spark: ingest, decode, preprocess, score, train and report."""

__version__ = "0.1.0"
