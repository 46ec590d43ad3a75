"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulescreen.llm import queries
from rulescreen.llm.url_filter import RuleTrie, UrlRule, apply_url_rules
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import collect_sorted_by_id

HOST_STRATEGY = st.text("ab.", min_size=1, max_size=4)
PATH_STRATEGY = st.just("") | st.text("a/", max_size=4).map("/{}".format)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            UrlRule, st.sampled_from(["allow", "block"]), HOST_STRATEGY, PATH_STRATEGY
        ),
        max_size=25,
    ),
    HOST_STRATEGY,
    PATH_STRATEGY,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    trie = RuleTrie()
    for rule in rules:
        trie.add(rule)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert trie.longest_match(host, path) == max(
        matching_rules, key=UrlRule.precedence, default=None
    )


def test_handles_edge_case_urls(spark):
    long_path = "/fr/" + "x/" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "HTTP://A.Example.NET/en/X?q=/de/#y": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.example.com/de/\n://z": (
            "É.example.com",
            "/de/\n://z",
            "example.com/de/",
            "block",
        ),
        "x://org" + long_path: ("org", long_path, "org/fr/", "allow"),
    }
    pages_df = make_df(
        spark, list(enumerate([*cases, *cases])), "page_id bigint, url string"
    ).withColumn("host", F.lit(1))
    rules = [UrlRule.parse(line) for line in queries.URL_RULES]
    assert [
        row[2:]
        for row in collect_sorted_by_id(apply_url_rules(pages_df, rules), "page_id")
    ] == [*cases.values()] * 2
    assert apply_url_rules(pages_df.limit(0), rules).collect() == []


def test_block_takes_precedence_on_ties_and_default_verdict_is_configurable(spark):
    pages_df = make_df(
        spark,
        [(0, "x://a.b/ads1"), (1, "x://a.b"), (2, "x://c")],
        "page_id bigint, url string",
    )
    rules = map(UrlRule.parse, ["block A.b/ads", "allow a.b/ads", "allow b"])
    assert [
        row.verdict
        for row in collect_sorted_by_id(
            apply_url_rules(pages_df, rules, "block"), "page_id"
        )
    ] == ["block", "allow", "block"]


@pytest.mark.parametrize("line", ["deny a.b/", "block /path", "block"])
def test_rejects_malformed_rule(line):
    with pytest.raises(ValueError):
        UrlRule.parse(line)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = pa.table(conn.sql(queries.get_reference_sql("url_verdicts")))
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
