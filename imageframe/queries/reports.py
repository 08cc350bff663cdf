"""Reporting queries over historical scoring and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from imageframe.functions import logits
from imageframe.functions.labels import class_name
from imageframe.operators import history, metrics, predictions, throughput
from imageframe.queries.inputs import FIRST_LOAD_END
from imageframe.runtime import new_scratch_folder
from imageframe.sinks import csv
from imageframe.sources.tables import read_table

_PER_RUN_AND_MODEL = ["run_id", "model"]

VALID_OUTPUTS_CTE = """
    usable AS (
        SELECT DISTINCT *, logits[1]::DOUBLE AS cat, logits[2]::DOUBLE AS dog,
               (dog > cat)::INT AS pred
        FROM model_outputs
        WHERE len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]))
"""
LABELLED_OUTPUTS_CTE = f"""
    {VALID_OUTPUTS_CTE},
    labelled AS (
        SELECT *, greatest(cat, dog) AS top,
               (top - [cat, dog][label + 1]) + ln(exp(cat - top) + exp(dog - top)) AS loss
        FROM usable WHERE label IN (0, 1))
"""
PAIRED_OUTPUTS_CTE = f"""
    {VALID_OUTPUTS_CTE},
    pairs AS (
        SELECT run_id, item_no, c.path, c.pred AS cnn_pred, r.pred AS resnet50_pred
        FROM usable c JOIN usable r USING (run_id, item_no)
        WHERE c.model = 'cnn' AND r.model = 'resnet50')
"""
BEST_EPOCHS_CTE = """
    epochs AS (SELECT DISTINCT * FROM epoch_history),
    candidates AS (SELECT * FROM epochs WHERE val_accuracy > 0 AND NOT isnan(val_accuracy)),
    kept AS (
        SELECT * FROM candidates
        QUALIFY row_number() OVER (PARTITION BY training_id ORDER BY val_accuracy DESC, epoch) = 1)
"""


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def _read_labelled_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_labelled_outputs(_read_outputs(spark, data_dir))


def _read_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.pair_predictions(_read_outputs(spark, data_dir))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class for each model output, supporting logits of any length."""
    pred = logits.argmax_class().alias("pred")
    predictions_df = (
        _read_outputs(spark, data_dir).select(*metrics.OUTPUT_KEY, pred).distinct()
    )
    return predictions_df.withColumn("class_name", class_name("pred"))


ARGMAX_CLASS_SQL = """
    SELECT DISTINCT run_id, item_no, model,
           CASE WHEN len(logits) > 0 AND list_count(logits) = len(logits)
                THEN list_position(logits, list_max(logits)) - 1 END::INT AS pred,
           ['cat', 'dog'][pred + 1] AS class_name
    FROM model_outputs
"""


def format_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an aligned report line for each image scored by both models."""
    line = predictions.prediction_line().alias("line")
    return _read_prediction_pairs(spark, data_dir).select("run_id", "item_no", line)


FORMAT_PREDICTIONS_SQL = f"""
    WITH {PAIRED_OUTPUTS_CTE}, named AS (SELECT *, string_split(path, '/')[-1] AS name FROM pairs)
    SELECT run_id, item_no,
           name || repeat(' ', 25 - length(name)) || '  CNN=' || ['cat', 'dog'][cnn_pred + 1]
                || ',  ResNet50=' || ['cat', 'dog'][resnet50_pred + 1] AS line
    FROM named
"""


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten prediction pairs for each run."""
    return predictions.first_pairs_per_run(_read_prediction_pairs(spark, data_dir))


SAMPLE_PREDICTIONS_SQL = f"""
    WITH {PAIRED_OUTPUTS_CTE}
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY item_no) <= 10
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between the two models for each run."""
    return predictions.model_agreement(_read_prediction_pairs(spark, data_dir))


MODEL_AGREEMENT_SQL = f"""
    WITH {PAIRED_OUTPUTS_CTE}
    SELECT run_id, count(*) AS n_pairs,
           count(*) FILTER (cnn_pred + resnet50_pred = 0) AS both_cat,
           count(*) FILTER (cnn_pred + resnet50_pred = 2) AS both_dog,
           count(*) FILTER (cnn_pred > resnet50_pred) AS only_cnn_dog,
           count(*) FILTER (cnn_pred < resnet50_pred) AS only_resnet50_dog,
           (both_cat + both_dog) / n_pairs AS agreement
    FROM pairs GROUP BY run_id
"""


def accuracy_and_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy and dog-class precision per run and model."""
    return metrics.confusion_counts(
        _read_labelled_outputs(spark, data_dir), _PER_RUN_AND_MODEL
    )


ACCURACY_AND_PRECISION_SQL = f"""
    WITH {LABELLED_OUTPUTS_CTE}
    SELECT run_id, model, count(*) AS n_rows,
           count(*) FILTER (pred = 1 AND label = 1) AS true_dog,
           count(*) FILTER (pred = 1 AND label = 0) AS false_dog,
           count(*) FILTER (pred = 0 AND label = 0) AS true_cat,
           count(*) FILTER (pred = 0 AND label = 1) AS false_cat,
           (true_dog + true_cat) / n_rows AS accuracy,
           true_dog / greatest(true_dog + false_dog, 1) AS dog_precision
    FROM labelled GROUP BY run_id, model
"""


def mean_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cross-entropy loss per run and model, numerically stable for large logits."""
    metrics_df = metrics.compute_quality_metrics(
        _read_labelled_outputs(spark, data_dir), _PER_RUN_AND_MODEL
    )
    return metrics_df.select(*_PER_RUN_AND_MODEL, "n_rows", "mean_loss")


MEAN_CROSS_ENTROPY_SQL = f"""
    WITH {LABELLED_OUTPUTS_CTE}
    SELECT run_id, model, count(*) AS n_rows, avg(loss) AS mean_loss
    FROM labelled GROUP BY run_id, model
"""


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and accuracy per model at each dog-class logit margin threshold."""
    return metrics.precision_by_threshold(
        _read_labelled_outputs(spark, data_dir), ["model"]
    )


PRECISION_BY_THRESHOLD_SQL = f"""
    WITH {LABELLED_OUTPUTS_CTE},
    tried AS (SELECT *, unnest(range(-4, 5))::INT AS threshold FROM labelled),
    decided AS (SELECT *, dog - cat > threshold AS said_dog FROM tried)
    SELECT model, threshold, count(*) FILTER (said_dog) AS n_predicted,
           count(*) FILTER (said_dog AND label = 1) / greatest(n_predicted, 1) AS dog_precision,
           count(*) FILTER (said_dog AND label = 1) / greatest(count(*) FILTER (label = 1), 1)
               AS dog_recall,
           count(*) FILTER (said_dog::INT = label) / count(*) AS accuracy
    FROM decided GROUP BY model, threshold
"""


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 most confident misclassifications, often a sign of label errors."""
    return metrics.most_confident_errors(_read_outputs(spark, data_dir))


MOST_CONFIDENT_ERRORS_SQL = f"""
    WITH {LABELLED_OUTPUTS_CTE}
    SELECT model,
           row_number() OVER (
               PARTITION BY model ORDER BY abs(dog - cat) DESC, run_id, item_no)::INT AS place,
           run_id, item_no, path, label, pred, abs(dog - cat) AS margin
    FROM labelled WHERE pred <> label QUALIFY place <= 100
"""


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of per-image loss for each model."""
    return metrics.loss_quantiles(_read_labelled_outputs(spark, data_dir), ["model"])


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct images scored by each model, per day and overall."""
    return metrics.estimate_distinct_images(_read_outputs(spark, data_dir))


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ResNet-50's recorded predictions as CSV, and read the records back."""
    valid_df = metrics.filter_valid_outputs(_read_outputs(spark, data_dir)).filter(
        col("model") == "resnet50"
    )
    predictions_df = valid_df.select(
        "run_id", "item_no", col("path").alias("filename"), "pred"
    ).distinct()
    output_dir = new_scratch_folder(spark, "export")
    csv.write_predictions_csv(predictions_df, output_dir)
    return csv.read_predictions_csv(spark, output_dir)


WRITE_PREDICTIONS_CSV_SQL = f"""
    WITH {VALID_OUTPUTS_CTE} SELECT path AS filename, pred FROM usable WHERE model = 'resnet50'
"""


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two incremental loads into a table of the latest prediction per model and image."""
    valid_df = metrics.filter_valid_outputs(_read_outputs(spark, data_dir))
    is_first_load = coalesce(col("scored_at") < FIRST_LOAD_END, lit(False))
    table = predictions.latest_predictions_table(
        spark, new_scratch_folder(spark, "latest")
    )
    table.merge(valid_df.filter(is_first_load))
    table.merge(valid_df.filter(~is_first_load))
    return table.read()


UPSERT_LATEST_PREDICTIONS_SQL = f"""
    WITH {VALID_OUTPUTS_CTE}
    SELECT model, path, run_id, item_no, scored_at AT TIME ZONE 'UTC' AS scored_at, pred
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY model, path
        ORDER BY usable.scored_at DESC NULLS LAST, run_id DESC, item_no DESC) = 1
"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs where each training run saved a checkpoint, and the best one it retained."""
    return history.flag_best_epochs(read_table(spark, data_dir, "epoch_history"))


BEST_EPOCH_SQL = f"""
    WITH {BEST_EPOCHS_CTE}
    SELECT training_id, epoch,
           c.epoch IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM candidates earlier
               WHERE earlier.training_id = e.training_id AND earlier.epoch < e.epoch
                     AND earlier.val_accuracy >= e.val_accuracy) AS improved,
           k.epoch IS NOT NULL AS kept
    FROM epochs e
    LEFT JOIN candidates c USING (training_id, epoch)
    LEFT JOIN kept k USING (training_id, epoch)
"""


def compare_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare architectures and learning rates by validation accuracy at each run's best epoch."""
    return history.compare_settings(read_table(spark, data_dir, "epoch_history"))


COMPARE_TRAINING_SETTINGS_SQL = f"""
    WITH {BEST_EPOCHS_CTE}
    SELECT architecture, learning_rate, count(*) AS n_runs, avg(val_accuracy) AS mean_accuracy,
           max(val_accuracy) AS top_accuracy, avg(epoch) AS mean_epoch,
           first(training_id ORDER BY val_accuracy DESC, training_id) AS top_training_id
    FROM kept GROUP BY architecture, learning_rate
"""


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring run's throughput in files loaded and images scored per second."""
    runs_df = read_table(spark, data_dir, "scoring_runs")
    return throughput.run_throughput(runs_df, _read_outputs(spark, data_dir))


RUN_THROUGHPUT_SQL = """
    WITH counted AS (
        SELECT run_id, n_files,
               CASE WHEN elapsed_sec >= 0 AND NOT isnan(elapsed_sec) THEN elapsed_sec END AS sec,
               (SELECT count(DISTINCT item_no) FROM model_outputs o WHERE o.run_id = r.run_id)
                   AS n_scored
        FROM scoring_runs r)
    SELECT run_id, n_files, n_scored,
           if(sec = 0 AND n_files IS NOT NULL, 'inf'::DOUBLE, n_files / nullif(sec, 0))
               AS files_per_sec,
           if(sec = 0, 'inf'::DOUBLE, n_scored / sec) AS scored_per_sec
    FROM counted
"""


def worker_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and efficiency by worker count for each partition count and batch size."""
    return throughput.worker_scaling(read_table(spark, data_dir, "scoring_runs"))


WORKER_SCALING_SQL = """
    WITH rates AS (
        SELECT n_partitions, batch_size, n_workers, count(*) AS n_runs,
               sum(n_files) / sum(elapsed_sec) AS files_per_sec
        FROM scoring_runs
        WHERE n_workers > 0 AND n_files > 0 AND elapsed_sec > 0 AND isfinite(elapsed_sec)
        GROUP BY ALL)
    SELECT r.*, r.files_per_sec / one.files_per_sec AS speedup, speedup / r.n_workers AS efficiency
    FROM rates r
    LEFT JOIN (SELECT * FROM rates WHERE n_workers = 1) one USING (n_partitions, batch_size)
"""
