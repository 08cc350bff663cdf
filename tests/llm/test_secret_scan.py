"""Test secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from imageframe.llm import queries
from imageframe.llm.secret_scan import find_secrets, redact
from tests.checks import assert_rows_equal
from tests.llm import corpus

HEX_SECRET = "0f1e2d3c4b5a69788796a5b4"
OPAQUE = "tok_Zq7Lm2Xv9Rt4Kp8Wn3Hs6"
COPIED = "tok_Ab3De6Gh9Jk2Mn5Pq8St1"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def assert_high_confidence_secrets(spark, data_dir):
    rows = {
        row.doc_id: row
        for row in queries.secrets_per_document(spark, data_dir).collect()
    }
    assert rows.keys() == corpus.read_texts(data_dir).keys()
    for doc_id, text in corpus.read_texts(data_dir).items():
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        labels = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        counts = [sum(span[2] == kind for span in spans) for kind, *_ in SECRET_RULES]
        assert rows[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        )
        assert set(labels) <= set(rows[doc_id].spans.split(","))


def test_secrets_per_document(spark, corpus_dir):
    assert_high_confidence_secrets(spark, corpus_dir)


def test_spans_use_code_point_offsets_for_adjacent_and_overlapping_matches(
    spark, tmp_path
):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
    ]
    fragments += [
        "token=",
        "token=",
        HEX_SECRET,
        HEX_SECRET[1:],
        "AKIA",
        "AKIA" + "Q7" * 8,
    ]
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices(fragments, k=3000 if n == 0 else 25)) for n in range(300)
    }
    table = corpus.add_dirty_data(corpus.make_documents_table(texts))
    assert_high_confidence_secrets(
        spark, corpus.write_tables(tmp_path, documents=table)
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    table = corpus.make_documents_table(
        {1: f'😀 token = "{HEX_SECRET}"', 2: "db://me:Tr0ub4dor@host"}
    )
    result_df = queries.secrets_per_document(
        spark, corpus.write_tables(tmp_path, documents=table)
    )
    assert_rows_equal(
        result_df.select("doc_id", "spans"),
        [(1, "assign:2:35,hex:11:35"), (2, "login:8:17")],
    )


def test_detects_password_ending_in_repeated_emoji(spark):
    texts = {1: "db://me:Tr0ub4dor😀😀@host", 2: "db://me:Tr0ubaAaAaAaA@host"}
    result_df = find_secrets(spark.createDataFrame(corpus.make_documents_table(texts)))
    assert_rows_equal(
        result_df.select("doc_id", "start", "end", "verdict"), [(1, 8, 19, "live")]
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    texts = {n: f"{HEX_SECRET} {COPIED}" for n in range(3)} | {
        n: f"see {OPAQUE}" for n in range(3, 40, 3)
    }
    texts |= {
        50: "password = changeme",
        51: "db://me:Tr0ub4dor@host",
        52: "z" * 9 + "Ordinarylongword",
    }
    docs_df = spark.createDataFrame(
        corpus.make_documents_table(texts, lambda n: ["a", "b", None][n % 3])
    )
    result_df = find_secrets(docs_df).select(
        "doc_id", "kind", "start", "n_repositories", "n_owners", "verdict"
    )
    expected = [(n, "hex", 0, 3, 3, "example") for n in range(3)]
    expected += [(n, "opaque", 4, 13, 1, "live") for n in range(3, 40, 3)]
    assert_rows_equal(
        result_df,
        [
            *expected,
            (50, "assign", 11, 1, 1, "placeholder"),
            (51, "login", 8, 1, 1, "live"),
        ],
    )


def test_redact_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        None: None,
        "clean 😀": "clean 😀",
        HEX_SECRET: "<SECRET>",
        f'😀 token = "{HEX_SECRET}" and secret=x{HEX_SECRET}-{HEX_SECRET}!': '😀 token = "<SECRET>" and secret=<SECRET>!',
    }
    docs_df = spark.createDataFrame(corpus.make_documents_table(dict(enumerate(cases))))
    expected_df = spark.createDataFrame(
        corpus.make_documents_table(dict(enumerate(cases.values())))
    )
    assert_rows_equal(redact(docs_df, find_secrets(docs_df)), expected_df)
