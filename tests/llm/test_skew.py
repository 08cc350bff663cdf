"""Test that salted joins match unsalted joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from imageframe.llm.components import connected_components
from imageframe.llm.jaccard import jaccard_join
from imageframe.llm.secret_scan import find_secrets
from imageframe.llm.skew import join_lookup, with_group_totals
from imageframe.llm.url_filter import PropagationSettings, Rule, filter_urls
from tests.checks import assert_rows_equal

N_ROWS = 3000


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_skewed_df(spark, n_rows=N_ROWS):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id DIV 4 + 1 END AS key"
    )
    return spark.range(n_rows).selectExpr(key_expr, "id")


def assert_balanced_partitions(df, n_rows):
    partition_sizes = df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 3


@pytest.mark.parametrize("n_rows", [0, N_ROWS])
def test_group_totals_match_unsalted_join(spark, n_rows):
    df = make_skewed_df(spark, n_rows).union(make_skewed_df(spark, n_rows // 9))
    total = F.sum("id").alias("total")
    expected_df = df.join(df.groupBy("key").agg(total), "key")
    assert_rows_equal(
        with_group_totals(df, ["key"], total, spread_by="id"), expected_df
    )


def test_join_lookup_matches_left_join(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], spread_by="id"),
        df.join(lookup_df, "key", "left"),
    )


def test_find_secrets_balances_partitions_when_all_documents_share_a_secret(spark):
    # This credential is fake.
    columns = "id AS doc_id", "'token = k3yk3yk3y' AS text", "id % 5 AS source"
    assert_balanced_partitions(
        find_secrets(spark.range(N_ROWS).selectExpr(*columns)), N_ROWS
    )


def test_filter_urls_balances_partitions_for_single_host(spark):
    pages_df = spark.range(N_ROWS).selectExpr(
        "id AS page_id", "'http://a.test/' AS url", "'' AS html"
    )
    verdicts_df = filter_urls(
        pages_df, [Rule("allow", "test")], settings=PropagationSettings(n_steps=1)
    )
    assert_balanced_partitions(verdicts_df, N_ROWS)


def test_jaccard_join_balances_partitions_for_exact_duplicates(spark):
    joined_df = jaccard_join(
        spark.range(N_ROWS).selectExpr("id AS doc_id", "'the same' AS text")
    )
    assert_balanced_partitions(
        joined_df.filter(f"component_id = 0 AND n_links = {N_ROWS - 1}"), N_ROWS
    )


@pytest.mark.parametrize("hub", [0, N_ROWS // 2, N_ROWS - 1])
def test_star_graph_forms_one_component_for_any_hub_id(spark, hub):
    edges_df = spark.range(N_ROWS).withColumn("hub", lit(hub).cast("long"))
    assert_rows_equal(
        connected_components(edges_df, "id", "hub"), [(n, 0) for n in range(1, N_ROWS)]
    )
