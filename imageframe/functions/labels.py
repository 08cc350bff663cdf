"""Class labels inferred from file and directory names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, get, lit, raise_error, when

from imageframe.functions.paths import base_name, parent_folder, lower_for_comparison

# Labels are indices into this tuple.
CLASS_NAMES = ("cat", "dog")
CAT, DOG = 0, 1


def class_name(label: Column | str, classes: Sequence[str] = CLASS_NAMES) -> Column:
    """Return the class name for a label, or null if the label is out of range."""
    return get(lit(list(classes)), label)


def is_known_label(label: str = "label") -> Column:
    """Return whether the label is one of the two known classes."""
    return col(label).isin(CAT, DOG)


def label_by_prefix(
    path: Column | str = "path", classes: Sequence[str] = CLASS_NAMES
) -> Column:
    """Return the label of the first class that prefixes the base name, defaulting to the last.

    Matching is case-sensitive, so ``Cat.1.jpg`` and ``57.jpg`` are both labeled as dogs.
    """
    filename = base_name(path)
    cases = (
        when(filename.startswith(prefix), label)
        for label, prefix in enumerate(classes[:-1])
    )
    return coalesce(*cases, lit(len(classes) - 1))


def label_by_name_or_folder(
    path: Column | str = "path",
    classes: Sequence[str] = CLASS_NAMES,
    *,
    strict: bool = False,
) -> Column:
    """Infer the label from a prefix of the base name or a substring of the parent directory name.

    Matching is case-insensitive and uses the first matching class, so ``dogs-and-cats/dog.1.jpg``
    is labeled as a cat. Unmatched files get null, or raise an error with their path if ``strict``.
    """
    filename, parent = (
        lower_for_comparison(base_name(p), "".join(classes))
        for p in (path, parent_folder(path))
    )
    cases = [
        when(filename.startswith(label_name) | parent.contains(label_name), label)
        for label, label_name in enumerate(map(str.lower, classes))
    ]
    if strict:
        cases.append(
            raise_error(concat(lit("No class in the name or folder of "), path))
        )
    return coalesce(*cases)
