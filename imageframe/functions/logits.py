"""Column functions that compute predictions, probabilities, losses and metrics from logits.

For binary classification, all of these derive from the *margin*: dog logit minus cat logit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exists,
    exp,
    get,
    greatest,
    isnull,
    lit,
    log1p,
    size,
    try_divide,
    when,
)

from imageframe.functions.labels import DOG


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite_vector(values: Column | str, length: int) -> Column:
    """Return whether a float array consists of exactly ``length`` finite values; never null."""
    # array_contains returns null instead of false if the array has a null, so this catches both.
    has_no_missing = ~array_contains(values, lit(math.nan).cast("float"))
    is_bounded = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return coalesce((size(values) == length) & has_no_missing & is_bounded, lit(False))


def argmax_class(logits: Column | str = "logits") -> Column:
    """Return the zero-based index of the largest logit, breaking ties by lowest index.

    NaN is treated as the largest value. Returns null if the array is null, empty or has a null.
    """
    is_valid = (size(logits) > 0) & ~exists(logits, isnull)
    return when(is_valid, array_position(logits, array_max(logits)) - 1).cast("int")


def dog_margin(logits: Column | str = "logits") -> Column:
    """Return the second (dog) logit minus the first (cat), in double precision."""
    return get(logits, 1).cast("double") - get(logits, 0).cast("double")


def predicted_class(margin: Column | str = "margin") -> Column:
    """Return 1 (dog) for a positive margin, otherwise 0 (cat)."""
    return (_to_column(margin) > 0).cast("int")


def dog_probability(margin: Column | str = "margin") -> Column:
    """Return the softmax probability of the dog class."""
    return 1 / (1 + exp(-_to_column(margin)))


def cross_entropy(
    margin: Column | str = "margin", label: Column | str = "label"
) -> Column:
    """Compute per-row softmax cross-entropy, numerically stable for any finite logits."""
    margin = _to_column(margin)
    wrong_class_margin = when(_to_column(label) == DOG, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def accuracy(pred: Column | str = "pred", label: Column | str = "label") -> Column:
    """Aggregate function: return the fraction of rows whose prediction matches the label."""
    return share(count_if(_to_column(pred) == _to_column(label)), count("*"))


def dog_precision(pred: Column | str = "pred", label: Column | str = "label") -> Column:
    """Aggregate function: return precision for the dog class, or 0 if no dogs are predicted."""
    is_predicted_dog = _to_column(pred) == DOG
    return share(
        count_if(is_predicted_dog & (_to_column(label) == DOG)),
        count_if(is_predicted_dog),
    )
