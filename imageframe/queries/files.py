"""Queries for listing, labelling, indexing and splitting standalone image files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, length

from imageframe.functions import labels, paths
from imageframe.operators import sampling
from imageframe.sources import folders
from imageframe.sources.tables import read_table

NAMED_FILES_CTE = """
    named AS (
        SELECT *, string_split(path, '/') AS parts, parts[-1] AS base_name,
               coalesce(array_to_string(parts[:-2], '/'), '') AS folder,
               CASE WHEN contains(base_name[2:], '.')
                    THEN lower(string_split(base_name, '.')[-1]) END AS suffix
        FROM image_files)
"""
_TREE_LABELS_CTE = f"""
    {NAMED_FILES_CTE},
    tree AS (
        SELECT *, lower(coalesce(parts[-2], '')) AS parent,
               CASE WHEN lower(base_name) LIKE 'cat%' OR parent LIKE '%cat%' THEN 0
                    WHEN lower(base_name) LIKE 'dog%' OR parent LIKE '%dog%' THEN 1 END AS label
        FROM named WHERE suffix IN ('jpg', 'jpeg'))
"""


def _read_tree_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files").filter(paths.has_suffix())


def _n_bytes() -> Column:
    return length("content").cast("long").alias("n_bytes")


def scan_image_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files selected by flat folder scans (case-sensitive glob ``*.jp*g``)."""
    files_df = folders.scan_image_folder(
        spark, read_table(spark, data_dir, "image_files")
    )
    folder = paths.parent_folder().alias("folder")
    base_name = paths.base_name().alias("base_name")
    return files_df.select("path", folder, base_name, _n_bytes())


SCAN_IMAGE_FOLDERS_SQL = f"""
    WITH {NAMED_FILES_CTE}
    SELECT path, folder, base_name, octet_length(content) AS n_bytes
    FROM named WHERE base_name LIKE '%.jp%g'
"""


def scan_image_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files selected by recursive scans (case-insensitive suffix ``jpg`` or ``jpeg``)."""
    files_df = folders.scan_image_tree(
        spark, read_table(spark, data_dir, "image_files")
    )
    suffix = paths.suffix().alias("suffix")
    depth = paths.depth().alias("depth")
    return files_df.select("path", "dataset", suffix, depth, _n_bytes())


SCAN_IMAGE_TREE_SQL = f"""
    WITH {NAMED_FILES_CTE}
    SELECT path, dataset, suffix, (len(parts) - 1)::INT AS depth, octet_length(content) AS n_bytes
    FROM named WHERE suffix IN ('jpg', 'jpeg')
"""


def index_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image a global zero-based index, ordered by path."""
    return sampling.index_by_path(_read_tree_files(spark, data_dir).select("path"))


INDEX_BY_PATH_SQL = f"""
    WITH {_TREE_LABELS_CTE}
    SELECT path, row_number() OVER (ORDER BY parts) - 1 AS file_index FROM tree
"""


def label_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign CNN training labels: cat if the filename starts with ``cat``, otherwise dog."""
    files_df = read_table(spark, data_dir, "image_files").filter(paths.has_jpeg_name())
    base_name = paths.base_name().alias("base_name")
    label = labels.label_by_prefix().alias("label")
    return files_df.select("path", base_name, label).withColumn(
        "class_name", labels.class_name("label")
    )


LABEL_BY_PREFIX_SQL = f"""
    WITH {NAMED_FILES_CTE}
    SELECT path, base_name, (base_name NOT LIKE 'cat%')::INT AS label,
           ['cat', 'dog'][label + 1] AS class_name
    FROM named WHERE base_name LIKE '%.jp%g'
"""


def label_by_name_or_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fine-tuning labels by filename or parent folder, or null if no class matches."""
    label = labels.label_by_name_or_folder().alias("label")
    labelled_df = _read_tree_files(spark, data_dir).select("path", label)
    return labelled_df.withColumn("class_name", labels.class_name("label"))


LABEL_BY_NAME_OR_FOLDER_SQL = f"""
    WITH {_TREE_LABELS_CTE}
    SELECT path, label, ['cat', 'dog'][label + 1] AS class_name FROM tree
"""


def label_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance and conflicts between the two labelling rules for each dataset."""
    labelled_df = _read_tree_files(spark, data_dir).select(
        "dataset",
        labels.label_by_name_or_folder().alias("label"),
        (labels.label_by_prefix() == labels.DOG).alias("dog_by_prefix"),
    )
    is_cat = col("label") == labels.CAT
    return labelled_df.groupBy("dataset").agg(
        count("*").alias("n_files"),
        count_if(is_cat).alias("n_cat"),
        count_if(col("label") == labels.DOG).alias("n_dog"),
        count_if(isnull("label")).alias("n_unlabelled"),
        count_if(is_cat & col("dog_by_prefix")).alias("cat_as_dog"),
        count_if("dog_by_prefix").alias("prefix_dogs"),
    )


LABEL_RULE_CONFLICTS_SQL = f"""
    WITH {_TREE_LABELS_CTE}
    SELECT dataset, count(*) AS n_files,
           count(*) FILTER (label = 0) AS n_cat,
           count(*) FILTER (label = 1) AS n_dog,
           count(*) FILTER (label IS NULL) AS n_unlabelled,
           count(*) FILTER (label = 0 AND base_name NOT LIKE 'cat%') AS cat_as_dog,
           count(*) FILTER (base_name NOT LIKE 'cat%') AS prefix_dogs
    FROM tree GROUP BY dataset
"""


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split that holds out exactly 10% of images for validation."""
    return sampling.train_val_split(_read_tree_files(spark, data_dir).select("path"))


def epoch_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image order and minibatch assignments (size 32) per split for five epochs."""
    batches_df = sampling.epoch_minibatches(train_val_split(spark, data_dir))
    return batches_df.select("path", "epoch", "split", "seq_no", "batch_no")
