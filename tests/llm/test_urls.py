"""Test URL parsing, site rules, and the Bloom filter applied before the exact blocklist join."""

import pytest
from pyspark.sql.functions import col, format_string, when

from curbwatch.llm.bloom import BlockedBloomFilter
from curbwatch.llm.policy import SITE_RULES
from curbwatch.llm.urls import canonical_url, classify_urls
from tests.llm.made_up import make_dataframe, with_placeholder_columns
from tests.support import assert_same_rows, physical_plan


def make_urls_df(spark, *urls: str | None):
    return make_dataframe(spark, zip(urls), "url string")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "https://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://net/#/en/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (
            "http://É.example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://a.org/fr/listed", "a.org", "/fr/listed", "org/fr/", "allow"),
        ("http://a.org/listed/#b://c", "a.org", "/listed/", None, "block"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
        *(
            (invalid_url, "", "", None, "allow")
            for invalid_url in (None, None, "", "a.net/", "://")
        ),
    ]
    pages_df = make_urls_df(spark, *(case[0] for case in cases))
    pages_df = with_placeholder_columns(
        pages_df, "listed", "host", "count", "width", "_lane"
    )
    blocklist_df = make_urls_df(
        spark, "https://www.a.org/listed", "http://a.org/fr/listed", None, "", "://"
    )
    classified_df = classify_urls(
        pages_df, SITE_RULES, blocklist_df.union(blocklist_df)
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "_lane"),
        [(*case, "_lane") for case in cases],
    )


def test_equivalent_urls_share_a_canonical_url(spark):
    variants_df = make_urls_df(
        spark,
        "http://site.test/a/b?x=1&y=2",
        "HTTPS://me@WWW.Site.Test.:443/a//b/?y=2&utm_source=feed&x=1&#top",
        "http://site.test/a/b/index.html?ref=mail&x=1&y=2",
    )
    assert (
        variants_df.select(canonical_url("url")).collect()
        == [("site.test/a/b?x=1&y=2",)] * 3
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.build(keys_df.filter("id < 10000"), "key")
    match_counts_df = (
        keys_df.filter(bloom.might_contain(col("key")))
        .groupBy(col("id") < 10_000)
        .count()
    )
    counts = dict(match_counts_df.collect())
    assert counts[True] == 10_000 and 0 < counts[False] < 500


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_join_removes_false_positives_even_with_saturated_filter(
    spark, max_filter_bytes
):
    page_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    pages_df = spark.range(6000).select(
        page_id.alias("page"), format_string("http://a.test/%d", page_id)
    )
    pages_df = pages_df.toDF("page", "url")
    classified_df = classify_urls(
        pages_df, [], pages_df.filter("page % 2 = 0"), max_filter_bytes
    )
    assert "ShuffledHashJoin" in physical_plan(classified_df)
    verdict_counts_df = classified_df.groupBy(col("page") % 2, "verdict").count()
    assert_same_rows(verdict_counts_df, [(0, "block", 4000), (1, "allow", 2000)])


def test_empty_tables(spark):
    page_df = make_urls_df(spark, "http://a.test/")
    assert (
        classify_urls(page_df, SITE_RULES, make_urls_df(spark)).first().verdict
        == "allow"
    )
    assert classify_urls(make_urls_df(spark), SITE_RULES, page_df).isEmpty()
