"""Test wildcard rules against a backtracking regex and on URLs too long for backtracking. All URLs are synthetic."""

import re
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_like

from cytoloom.llm.url_rules import classify_urls, wildcard_rules


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_block_rules(spark, wildcards):
    return wildcard_rules(
        spark.createDataFrame(
            [(rule, "block") for rule in wildcards], "rule string, verdict string"
        )
    )


def test_all_short_rules_match_reference_regex(spark):
    urls = enumerate_strings("aB/", 4)
    wildcards = enumerate_strings("ab*^", 5)
    matched_urls = F.filter(lit(urls), lambda url: regexp_like(url, col("pattern")))
    matches_by_rule = dict(
        make_block_rules(spark, wildcards).select("rule", matched_urls).collect()
    )
    for rule in wildcards:
        reference_regex = re.compile(
            rule.replace("*", ".*").replace("^", r"(?:[^a-z0-9]|\A|\Z)"), re.IGNORECASE
        )
        assert matches_by_rule[rule] == list(filter(reference_regex.search, urls)), rule


def test_many_wildcards_avoid_catastrophic_backtracking_on_long_url(spark):
    long_url = "https://example.com/" + "a" * 200_000
    pages_df = spark.createDataFrame(
        [(1, long_url), (2, f"{long_url}z")], "page_id long, url string"
    )
    result_df = classify_urls(pages_df, make_block_rules(spark, ["a*a*a*a*a*z"]))
    assert dict(result_df.select("page_id", "verdict").collect()) == {
        1: "allow",
        2: "block",
    }
