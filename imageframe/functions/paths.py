"""Column functions for parsing ``/``-separated paths and filtering files by name."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    endswith,
    greatest,
    left,
    length,
    lit,
    locate,
    lower,
    regexp_replace,
    replace,
    right,
    rlike,
    sha2,
    substring,
    substring_index,
    translate,
    when,
)

JPEG_SUFFIXES = "jpg|jpeg"
# File extensions the labeling job uses to distinguish archives from directories.
ARCHIVE_ENDINGS = (".tar", ".tgz", ".tar.gz")


def base_name(path: Column | str = "path") -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str = "path") -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(base_name(path)) - 1)


def depth(path: Column | str = "path") -> Column:
    """Return the directory depth, measured as the number of slashes in the path."""
    return length(path) - length(replace(path, lit("/")))


def lower_for_comparison(text: Column, target: str) -> Column:
    """Lowercase ``text`` for a case-insensitive comparison with ``target``.

    If ``target`` is ASCII, only A-Z are converted. This avoids the seconds that ``lower`` spends
    building its Unicode tables on every executor.
    """
    if target.isascii():
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return lower(text)


def suffix(path: Column | str = "path", suffixes: str = JPEG_SUFFIXES) -> Column:
    """Return the file extension without its dot, lowercased for comparison with ``suffixes``.

    Returns null if the base name has no dot or only a leading dot.
    """
    filename = base_name(path)
    return when(
        locate(".", filename, 2) > 0,
        lower_for_comparison(substring_index(filename, ".", -1), suffixes),
    )


def has_suffix(suffixes: str = JPEG_SUFFIXES, path: Column | str = "path") -> Column:
    """Return whether the file extension is in a ``|``-separated list, ignoring case."""
    return suffix(path, suffixes).isin(suffixes.lower().split("|"))


def _expand_braces(pattern: str) -> Iterator[str]:
    match = re.search(r"(?<!\\)\{([^{}]*)\}", pattern)
    if match is None:
        yield pattern
        return
    for alternative in match[1].split(","):
        yield from _expand_braces(
            pattern[: match.start()] + alternative + pattern[match.end() :]
        )


def _glob_to_regex(pattern: str) -> str:
    def translate_token(match: re.Match) -> str:
        if match[2]:
            return f"[{'^' * len(match[1])}{match[2]}]"
        return {"*": "[^/]*", "?": "[^/]"}.get(match[0], re.escape(match[0][-1]))

    return re.sub(r"(?s)\[([!^]?)([^]]+)\]|\\?.", translate_token, pattern)


def matches_pattern(
    pattern: str, path: Column | str = "path", *, so_far: bool = False
) -> Column:
    """Return whether a path or any of its ancestors matches a Hadoop-style glob (``*?[]{}``).

    With ``so_far``, also accept partial matches where a descendant of the path could match.
    """

    def prepend_segment(acc: str, segment: str) -> str:
        return f"{segment}(/{acc})?" if so_far or acc == ".*" else f"{segment}/{acc}"

    reversed_globs = (
        reversed(glob.strip("/").split("/")) for glob in _expand_braces(pattern)
    )
    regexes = (
        reduce(prepend_segment, map(_glob_to_regex, segments), ".*")
        for segments in reversed_globs
    )
    return rlike(path, lit(rf"(?s)\A({'|'.join(regexes)})\z"))


def has_jpeg_name(path: Column | str = "path") -> Column:
    """Return whether the base name matches ``*.jp*g``; ``a.jpg.png`` does, ``a.JPG`` does not."""
    return base_name(path).like("%.jp%g")


def has_archive_name(path: Column | str) -> Column:
    """Return whether the path has a tar or gzipped tar extension."""
    return greatest(*(endswith(path, lit(extension)) for extension in ARCHIVE_ENDINGS))


def in_dataset_folder(name: str) -> Column:
    """Return whether ``path`` is directly in ``<dataset>/<name>/`` for any top-level dataset."""
    return parent_folder() == concat(substring_index("path", "/", 1), lit(f"/{name}"))


def safe_file_name(text: Column | str) -> Column:
    """Convert text to a short, unique file name that is valid on any file system.

    Safe lowercase names are returned unchanged. Others are sanitized and prefixed with a hash of
    the original text.
    """
    sanitized = right(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit(80))
    hashed_name = concat_ws("~", substring(sha2(text, 256), 1, 32), sanitized)
    is_safe = rlike(text, lit(r"\A[a-z0-9][a-z0-9_-]{0,99}\z"))
    return when(is_safe, concat(text)).otherwise(hashed_name)
