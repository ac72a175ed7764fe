"""Test indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import concat

from cytoloom.llm.queries import SITE_RULES
from cytoloom.llm.url_rules import (
    index_rules,
    classify_urls,
    site_rules,
    wildcard_rules,
)
from tests.llm.corpora import collect_multiset, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://EXAMPLE.Net/en/x",
    "ftp://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net?x=/en/",
    "http://example.net:80/en/",
    "http://É.org/fr/#a?b",
    "a://b.com/?u=http://c.net/",
    "http://a.com/x.net/",
    "http://a\n.net/\n",
    "http://a.net/" + "long/" * 20_000,
]


def pages(spark, urls):
    rows = [(i if i % 5 else None, url) for i, url in enumerate(urls)]
    return rows * 2, with_conflicting_columns(
        spark.createDataFrame(rows * 2, "page_id long, url string")
    )


def make_site_rules(spark, rules):
    return site_rules(
        spark.createDataFrame(list(rules), "host string, path string, verdict string")
    )


def reference_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)
    segments = ["a", "ab", "b-c", "é", "x+", "Q"]

    def generate_host():
        return ".".join(rng.choices(segments, k=rng.randint(1, 3))).lower()

    def generate_path():
        return "".join(
            f"/{segment}"
            for segment in rng.choices([*segments, ""], k=rng.randint(0, 3))
        )

    rules = [
        *SITE_RULES,
        *(
            (generate_host(), generate_path(), rng.choice(["allow", "block"]))
            for _ in range(400)
        ),
    ]
    rows, pages_df = pages(
        spark,
        [
            *EDGE_CASE_URLS,
            *(f"https://{generate_host()}{generate_path()}" for _ in range(2000)),
        ],
    )
    result_df = classify_urls(
        pages_df,
        make_site_rules(spark, [*rules, (None, "/", "block"), ("a", "/", None)]),
    )
    assert collect_multiset(result_df.drop("kind")) == Counter(
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in rows
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_wildcards_match_anywhere_and_site_rules_take_precedence(spark):
    patterns = [("^casino^", "block"), ("/ad*.gif", "block"), ("track", "block")]
    rules_df = wildcard_rules(
        spark.createDataFrame(patterns, "rule string, verdict string")
    )
    expected = {
        "casino.test": "^casino^",
        "a.test/Casino": "^casino^",
        "casinos.test": None,
        "a.test/adverts/1.gif": "/ad*.gif",
        "a.test/ad/1xgif": None,
        "a.test/soundtracks": "track",
        "casino.good.test/": "good.test",
    }
    _, pages_df = pages(spark, [f"http://{address}" for address in expected])
    result_df = classify_urls(
        pages_df, rules_df.union(make_site_rules(spark, [("good.test", None, "allow")]))
    )
    assert dict(result_df.select(concat("host", "path"), "rule").collect()) == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    postings_df = spark.createDataFrame(
        [[token] for token in ["net"] * 9 + ["example"] * 5 + ["en"] * 2],
        "token string",
    )
    rules_df = make_site_rules(
        spark,
        [
            ("example.net", "/en/", "allow"),
            ("example.net", "/en", "allow"),
            ("é", "/", "block"),
        ],
    )
    token_by_rule = dict(
        index_rules(rules_df, postings_df).select("rule", "token").collect()
    )
    assert token_by_rule == {
        "example.net/en/": "en",
        "example.net/en": "example",
        "é/": "",
    }


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        pages(spark, [])[1], make_site_rules(spark, SITE_RULES)
    ).isEmpty()
    assert (
        classify_urls(
            pages(spark, ["http://a.net/"])[1], make_site_rules(spark, []), "block"
        )
        .first()
        .verdict
        == "block"
    )
