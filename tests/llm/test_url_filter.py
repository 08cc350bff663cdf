"""Test URL filtering rules and host reputation. All hosts and pages in this file are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from imageframe.llm import queries
from imageframe.llm.url_filter import (
    PropagationSettings,
    Rule,
    filter_urls,
    propagate_trust,
)
from imageframe.storage.tables import create_local_df
from tests.builders import LONG, TEXT
from tests.checks import assert_rows_equal
from tests.llm import corpus

EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://com/": ("com", "/", "com/", "allow"),
    "HTTP://É.Example.COM/en/a\nb?x=/#y": (
        "É.example.com",
        "/en/a\nb",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.net/fr/#http://b.com/": ("a.net", "/fr/", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://a.net?/es/": ("a.net", "", None, "allow"),
    "http://big-casino.net/": ("big-casino.net", "/", None, "block"),
    "http://big-casino.com/": ("big-casino.com", "/", "com/", "allow"),
}


def make_pages_table(pages):
    rows = [
        dict(page_id=page_id, url=url, html=html)
        for page_id, (url, html) in enumerate(pages)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(dict(page_id=LONG, url=TEXT, html=TEXT))
    )


@pytest.mark.parametrize("n_rows", [0, None])
def test_longest_matching_rule_takes_precedence(spark, tmp_path, n_rows):
    html_bodies = [None, "", "<a " * 50_000] * len(EXPECTED_BY_URL)
    data_dir = corpus.write_tables(
        tmp_path,
        pages=corpus.add_dirty_data(
            make_pages_table(zip(EXPECTED_BY_URL, html_bodies))
        )[:n_rows],
    )
    expected = [
        (page_id, *verdict) for page_id, verdict in enumerate(EXPECTED_BY_URL.values())
    ]
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir).drop("trust", "distrust"),
        expected[:n_rows],
    )


def test_every_sample_page_has_a_verdict(spark, sample_dir):
    urls = corpus.read_column_by_id(sample_dir, "pages", "url")
    expected = [
        (n, *re.search("://([^/?#]*)([^?#]*)", url).groups()) for n, url in urls.items()
    ]
    verdicts_df = queries.url_verdicts(spark, sample_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    assert_rows_equal(verdicts_df.select("page_id", "host", "path"), expected)


def test_distrust_propagates_along_backlinks_and_trust_outweighs_it(spark):
    article = f"<article>{corpus.generate_text(0, 80)}</article>"
    pages = {
        "bad.test": (f"<a href='http://victim.test/'> {article}", "block"),
        "victim.test": ("<a href='/home'> <img src='http://bad.test/'>", "allow"),
        "farm.test": ('<A class=x HREF = "HTTPS://Bad.test/a">', "block"),
        "feeder.test": ("<a href=//farm.test>", "block"),
        "mirror.test": (article, "block"),
        "fan.test": ("<a href='http://uncrawled-poker.test'>", "block"),
        "good.test": ("<a href='http://news.test?'>", "allow"),
        "news.test": ("<a href='http://bad.test#'>", "allow"),
    }
    table = make_pages_table(
        (f"http://{host}/", html) for host, (html, _) in pages.items()
    )
    rules = [Rule("block", "bad.test"), Rule("allow", "good.test")]
    verdicts_df = filter_urls(
        spark.createDataFrame(table), rules, settings=PropagationSettings(n_steps=3)
    )
    assert_rows_equal(
        verdicts_df.select("host", "verdict"),
        [(host, verdict) for host, (_, verdict) in pages.items()],
    )


def test_trust_ranks_match_power_iteration(spark):
    rng = random.Random(0)
    weights = np.zeros((30, 30))
    for _ in range(90):
        weights[rng.randrange(30), rng.choice([0, rng.randrange(30)])] += 1

    def compute_ranks(matrix, seed_hosts):
        rank = seed_vector = np.isin(range(30), seed_hosts).astype(float)
        for _ in range(6):
            rank = seed_vector + 0.85 * rank @ (
                matrix / matrix.sum(axis=1, keepdims=True).clip(1)
            )
        return rank

    edges = [(src, dst, weights[src, dst]) for src, dst in np.argwhere(weights)]
    seeds_df = create_local_df(
        spark, [(1, True), (2, True), (0, False)], "host long, is_trust boolean"
    )
    result_df = propagate_trust(
        create_local_df(spark, edges, "source long, target long, weight double"),
        seeds_df,
        PropagationSettings(n_steps=6),
    )
    expected = zip(
        range(30), compute_ranks(weights, [1, 2]), compute_ranks(weights.T, [0])
    )
    assert_rows_equal(result_df, [row for row in expected if any(row[1:])])
