"""Allow or block web pages using URL rules, falling back to host reputation if no rule matches.

Reputation consists of two personalised PageRanks over the host graph. *Trust* propagates from
trusted hosts along their outgoing links (Gyöngyi et al. 2004), and *distrust* propagates backwards
from blocked hosts to the hosts that link to them (Krishnan and Raj 2006). Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from imageframe.llm import skew
from imageframe.llm.frames import ascii_lower, deduplicate_by_key, materialize

# Hostname keywords that indicate gambling, pornography, drug sales or spam.
BLOCKED_WORDS = tuple(
    "adult bets betting casino pills poker porn spam viagra xxx".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Shorter articles are often identical by chance.
_MIN_ARTICLE_BYTES = 200
_CHECKPOINT_INTERVAL = 5


class Rule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for trust and distrust propagation.

    Each seed starts with a rank of 1. In each of ``n_steps`` iterations, a host propagates a
    ``damping`` fraction of its rank. A host is blocked if its distrust exceeds its trust and is at
    least ``least_distrust``.
    """

    damping: float = 0.85
    n_steps: int = 20
    least_distrust: float = 0.1


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest match as a struct of ``rule`` and ``verdict``, or null if there is none.

    Ties go to the rule listed first.
    """
    candidates = [lit(None).cast("struct<rule string, verdict string>")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = concat(lit("."), host).endswith(
            ascii_lower(lit(f".{rule.host}"))
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        candidates.append(when(host_matches & path.startswith(rule.path), rule_struct))
    return coalesce(*candidates)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``host``, ``path``, ``linked`` hosts and a nullable ``article`` hash."""
    html = col("html")
    links = regexp_extract_all(html, lit(_LINKED_HOST_PATTERN), 1)
    body = substring_index(substring_index(html, "</article>", 1), "<article", -1)
    has_article = html.contains("</article>") & (
        octet_length(body) >= _MIN_ARTICLE_BYTES
    )
    return deduplicate_by_key(pages.select("page_id", "url", "html"), "page_id").select(
        "page_id",
        ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        array_distinct(transform(links, ascii_lower)).alias("linked"),
        when(has_article, xxhash64(body)).alias("article"),
    )


def build_host_edges(parsed_pages: DataFrame) -> DataFrame:
    """Build host edges (``source``, ``target``, ``weight``) from :func:`parse_pages` output.

    Each page adds an edge to every host it links to. If its article is an exact duplicate, it also
    adds an edge to the host of the original, defined as the page with the smallest id. ``weight``
    counts the occurrences of each edge.
    """
    parsed_pages = parsed_pages.filter(col("host") != "")
    articles = parsed_pages.filter(col("article").isNotNull())
    original_host = min_by("host", "page_id").alias("target")
    article_edges = skew.with_group_totals(
        articles, ["article"], original_host, spread_by="page_id"
    )
    edges = article_edges.select("host", "target").union(
        parsed_pages.select("host", explode("linked"))
    )
    edges = edges.filter(col("host") != col("target"))
    return edges.groupBy(col("host").alias("source"), "target").agg(
        count("*").alias("weight")
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, settings: PropagationSettings
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    ``seeds`` has the columns ``host`` and ``is_trust``, which is false for blocked hosts. Both
    ranks are updated in the same joins. Sums are partially aggregated before each shuffle, and the
    edges of high-degree hosts are salted to reduce skew.
    """

    def orient_edges(is_trust: bool, src_col: str, dst_col: str) -> DataFrame:
        endpoints = col(src_col).alias("host"), col(dst_col).alias("next")
        return edges.select(lit(is_trust).alias("is_trust"), *endpoints, "weight")

    def sum_ranks(base: DataFrame, contribs: DataFrame) -> DataFrame:
        grouped = base.unionByName(contribs, allowMissingColumns=True).groupBy(*keys)
        return grouped.agg(
            F.sum(rank).alias("rank"), bit_or(skew.SALT_MASK).alias(skew.SALT_MASK)
        )

    keys = ["is_trust", "host"]
    rank = col("rank")
    is_trust = col("is_trust")
    links = orient_edges(True, "source", "target").union(
        orient_edges(False, "target", "source")
    )
    links = skew.with_group_totals(
        links, keys, F.sum("weight").alias("total"), spread_by="next"
    )
    share = (settings.damping * col("weight") / col("total")).alias("share")
    links = materialize(
        skew.add_salt(links.select(*keys, "next", share), "next"), "host-steps"
    )
    # Each host row stores the salt mask of its edges. Its rank is null until a seed reaches it.
    salt_masks = links.groupBy(*keys).agg(skew.salt_mask())
    ranks = seed_ranks = materialize(
        sum_ranks(salt_masks, seeds.select(*keys, lit(1.0).alias("rank"))), "hosts"
    )
    for step in range(1, settings.n_steps + 1):
        joined = skew.join_salted(links, ranks.filter(rank.isNotNull()), keys)
        contrib_cols = col("next").alias("host"), (rank * col("share")).alias("rank")
        ranks = sum_ranks(seed_ranks, joined.select("is_trust", *contrib_cols))
        if step % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks, "host-ranks")
    reachable = ranks.filter(rank.isNotNull())
    return reachable.groupBy("host").agg(
        F.sum(when(is_trust, rank).otherwise(0.0)).alias("trust"),
        F.sum(when(~is_trust, rank).otherwise(0.0)).alias("distrust"),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    settings: PropagationSettings | None = None,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host`` (ASCII-lowercased), ``path``, the longest matching ``rule`` or
    null, the ``verdict``, and the host's ``trust`` and ``distrust`` rounded to nine decimals.

    Blocked seeds are hosts whose root path is blocked by the rules or whose name contains one of
    the ``blocked_words``. Trusted seeds are the remaining hosts whose root path is allowed by the
    rules. Hosts unreachable from any seed are allowed. A URL that is null or has no ``://`` yields
    an empty host and path, and null HTML yields no links. Null and duplicate ids follow the
    package's input-handling conventions.
    """
    settings = settings or PropagationSettings()
    parsed_pages = materialize(parse_pages(pages), "page-facts")
    host = col("host")
    words = lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = arrays_overlap(split(host, "[^a-z]+"), words)
    is_allowed = _match_longest_rule(rules, host, lit("/"))["verdict"] == "allow"
    edges = materialize(build_host_edges(parsed_pages), "host-edges")
    hosts = parsed_pages.select("host").union(edges.select("target")).distinct()
    seeds = hosts.withColumn("is_trust", ~has_blocked_word & is_allowed).dropna()

    trust, distrust = (
        F.round(coalesce(name, lit(0.0)), 9) for name in ("trust", "distrust")
    )
    is_distrusted = (distrust > trust) & (distrust >= settings.least_distrust)
    matched_rule = _match_longest_rule(rules, host, col("path"))
    verdict = coalesce(
        matched_rule["verdict"], when(is_distrusted, "block").otherwise("allow")
    )
    reputations = propagate_trust(edges, seeds, settings)
    return skew.join_lookup(
        parsed_pages, reputations, ["host"], spread_by="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
