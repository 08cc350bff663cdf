"""Detect credentials in text and distinguish widely copied examples from likely leaks.

An example key from documentation appears under many owners, whereas a leaked key appears only
under the owner who uses it. Candidates are hashed at extraction, so no plaintext secret is shuffled
or stored. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from imageframe.llm.frames import (
    ascii_lower,
    pack_docs,
    materialize,
    select_texts,
    unpack_with_text,
)
from imageframe.llm.skew import with_group_totals


class Detector(NamedTuple):
    """A regex rule that detects one kind of secret.

    The secret is capture group ``group`` of each leftmost, non-overlapping match of ``regex``, and
    must end where the match ends. Secrets shorter than ``min_length`` or not matching ``shape``
    are dropped. High-confidence (``certain``) detectors always report their secrets; the others
    report only those classified as live.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    shape: str = ""
    certain: bool = True


# Assignments to credential-like names, cloud access key ids, long hex strings, passwords in URLs,
# and random-looking strings such as vendor tokens.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "login", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6, certain=False
    ),
    Detector(
        "opaque",
        r"[A-Za-z0-9+_-]{24,}",
        shape=r"^(?=.*[A-Z])(?=.*[a-z])(?=.*\d)",
        certain=False,
    ),
)
MASK = "<SECRET>"

# Common placeholder values. Matched against lowercased text because a case-insensitive
# backreference makes Java 17 read past the end of a string that contains emoji.
_PLACEHOLDER_PATTERN = (
    r"example|sample|dummy|placeholder|change.?me|your|12345678|(.)\1{7}"
)
_MIN_DISTINCT_CHARACTERS = 5


def _extract_matches(text: Column, priority: int, detector: Detector) -> Column:
    """Extract all matches, each with its end offset relative to the end of the previous match."""

    def build_match_struct(match: Column, ordinal: Column) -> Column:
        secret = match["secret"]
        n_distinct = size(array_distinct(split(secret, "")))
        is_placeholder = ascii_lower(secret).rlike(_PLACEHOLDER_PATTERN)
        is_plausible = (n_distinct >= _MIN_DISTINCT_CHARACTERS) & ~is_placeholder
        is_valid = (length(secret) >= detector.min_length) & secret.rlike(
            detector.shape
        )
        return struct(
            lit(detector.kind).alias("kind"),
            lit(priority).alias("priority"),
            lit(detector.certain).alias("certain"),
            ordinal.alias("ordinal"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(secret).alias("length"),
            length(match["whole"]).alias("match_length"),
            is_valid.alias("qualifies"),
            is_plausible.alias("looks_real"),
            sha2(secret, 256).alias("secret_sha256"),
        )

    regex = lit(detector.regex)
    matches = arrays_zip(
        split(text, regex).alias("gap"),
        regexp_extract_all(text, regex, 0).alias("whole"),
        regexp_extract_all(text, regex, detector.group).alias("secret"),
    )
    return when(
        text.rlike(detector.regex), transform(matches, build_match_struct)
    ).otherwise(array())


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    match_array = concat(
        *(_extract_matches(col("text"), *entry) for entry in enumerate(detectors))
    )
    matches = texts.select("doc_id", "repository", "owner", inline(match_array))
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "priority").orderBy("ordinal")
    )
    spans = matches.withColumn("end", end).filter("qualifies")
    spans = spans.withColumn("start", col("end") - col("length"))
    spans = spans.withColumn("match_start", col("end") - col("match_length"))
    return spans.drop("ordinal", "advance", "length", "match_length", "qualifies")


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return one row per secret found in ``text``, with corpus-wide repository and owner counts.

    ``start`` and ``end`` (exclusive) are zero-based code point offsets, and ``priority`` is the
    detector's index in ``detectors``. ``n_repositories`` and ``n_owners`` count the distinct values
    of ``repository_col`` and ``owner_col`` per ``secret_sha256``, with null counted as a value.
    ``match_start`` is the offset of the full match, which includes, for example, the variable name
    in an assignment. The ``verdict`` is the first of these that applies:

    - ``example`` if the secret appears under at least ``min_example_owners`` owners, or in at
      least ``min_example_repositories`` repositories across multiple owners;
    - ``placeholder`` if it matches a placeholder pattern or has too few distinct characters;
    - ``live`` otherwise.

    Null or empty text produces no rows. Null and duplicate ids follow the package's input handling
    rules.
    """
    origin_cols = xxhash64(repository_col).alias("repository"), xxhash64(
        owner_col
    ).alias("owner")
    candidates = materialize(
        _find_candidates(select_texts(docs, *origin_cols), detectors),
        "secret-candidates",
    )
    with_counts = with_group_totals(
        candidates,
        ["secret_sha256"],
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
        spread_by="doc_id",
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    in_many_repositories = (n_owners > 1) & (n_repositories >= min_example_repositories)
    verdict = (
        when((n_owners >= min_example_owners) | in_many_repositories, "example")
        .when(col("looks_real"), "live")
        .otherwise("placeholder")
    )
    classified = with_counts.withColumn("verdict", verdict)
    findings = classified.filter(col("certain") | (col("verdict") == "live"))
    span_cols = ["doc_id", "start", "end", "kind", "priority", "certain"]
    return findings.select(
        *span_cols, "secret_sha256", n_repositories, n_owners, "verdict", "match_start"
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span of ``text`` with ``mask``. ``spans`` must be sorted and non-overlapping."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    unmasked = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(unmasked, mask)


def redact(docs: DataFrame, secrets: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace ``secrets`` in ``docs`` with ``mask``, merging overlapping or adjacent spans.

    Other documents and columns are unchanged, except that ``n_chars``, if present, is recomputed
    for redacted text. Null and duplicate ids follow the package's input handling rules.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = secrets.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_group_id = flagged.withColumn("stretch", count_if("opens").over(window))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged_spans = with_group_id.groupBy("doc_id", "stretch").agg(span.alias("span"))
    spans = merged_spans.groupBy("doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    docs_with_spans = pack_docs(docs).join(spans, "doc_id", "left")
    return unpack_with_text(
        docs_with_spans, _mask_spans(col("doc.text"), col("spans"), mask)
    )
