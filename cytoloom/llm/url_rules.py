"""URL classification against large sets of pattern rules, in pure Spark SQL.

A rule consists of a regular expression over a URL's host and path, and the complete alphanumeric tokens that any
match must contain. Each rule is indexed by its least frequent token among the URLs. URLs are joined to this inverted
index on token, so regular expressions are evaluated for only a few candidate rules per URL.

A rules table has the columns ``kind``, ``rule``, ``verdict``, ``priority``, ``pattern`` and ``tokens``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from cytoloom.llm.frames import stored

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Sentinel token added to every URL. Rules without tokens use it as their join key and are checked against all URLs.
_MATCH_ALL_TOKEN = ""


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``verdict`` that match a path prefix on a host and its subdomains.

    A null or empty path matches all paths. Longer rules have higher priority.
    """
    host = _ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
    rule = concat(host, path)
    suffix_pattern = when(path == "", r"(?:/|\z)").otherwise("")
    return sites.select(
        lit("site").alias("kind"),
        rule.alias("rule"),
        "verdict",
        length(rule).alias("priority"),
        concat(
            lit(r"\A(?:[^/]*\.)?"),
            regexp_replace(rule, r"\p{Punct}", r"\\$0"),
            suffix_pattern,
        ).alias("pattern"),
        concat(
            _extract_tokens(host), _extract_tokens(path, "[a-z0-9]++(?=[^a-z0-9])")
        ).alias("tokens"),
    )


def wildcard_rules(wildcards: DataFrame) -> DataFrame:
    """Build rules from ``rule`` and ``verdict`` that match anywhere in the host and path, ignoring ASCII case.

    ``*`` matches any text, and ``^`` matches the start, the end or one non-alphanumeric character. Site rules take
    precedence over these rules. Matching is linear in the URL's length, regardless of the number of wildcards.
    """
    escaped = regexp_replace("rule", r"[\p{Punct}&&[^*^]]", r"\\$0")
    # Atomic groups prevent backtracking. This is safe because a segment's earliest match leaves the most input.
    pattern_body = replace(
        replace(escaped, lit("*"), lit(")(?>.*?")),
        lit("^"),
        lit(r"(?:\A|\z|[^a-z0-9])"),
    )
    return wildcards.select(
        lit("wildcard").alias("kind"),
        "rule",
        "verdict",
        lit(0).alias("priority"),
        concat(lit(r"(?is)\A(?>.*?"), pattern_body, lit(")")).alias("pattern"),
        _extract_tokens(col("rule"), "(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])").alias(
            "tokens"
        ),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each page's ``url`` by its highest-priority matching rule.

    Returns ``page_id``, ``host``, ``path``, and the rule's ``kind``, ``rule`` and ``verdict``. On a tie, block takes
    precedence over allow. If no rule matches, the verdict is ``default``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues up
    to ``?`` or ``#``. Both are empty for a URL that is null or has no ``://``, and neither is truncated.

    All rows are classified, including those with null or duplicate IDs. Other columns are ignored, as are rules
    with a null pattern or verdict. Empty input produces empty output.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn("address", concat("host", "path"))
    tokens = array_append(
        array_distinct(_extract_tokens(col("address"))), _MATCH_ALL_TOKEN
    )
    postings = urls.select("address", explode(tokens).alias("token"))

    candidates = postings.join(index_rules(rules, postings), "token")
    matches = candidates.filter(regexp_like("address", col("pattern"))).groupBy(
        "address"
    )
    best_matches = stored(
        matches.agg(F.max(struct("priority", "verdict", "rule", "kind")).alias("best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "address", "left").select(
        "page_id", "host", "path", "best.kind", "best.rule", verdict
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in ``postings``, preferring the longest on a tie.

    The index is materialized, so Spark broadcasts it only if it is small and otherwise splits skewed join partitions.
    """
    frequencies = postings.groupBy("token").agg(count("*").alias("n_urls"))
    rule_cols = ["kind", "rule", "verdict", "priority", "pattern"]
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        *rule_cols, explode_outer("tokens").alias("token")
    )
    with_counts = rule_tokens.join(
        stored(frequencies.join(rule_tokens, "token", "left_semi")), "token", "left"
    )
    rarest_token = expr("min_by(token, (coalesce(n_urls, 0), -length(token), token))")
    return stored(
        with_counts.groupBy(*rule_cols).agg(
            coalesce(rarest_token, lit(_MATCH_ALL_TOKEN)).alias("token")
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(text: Column, pattern: str = "[a-z0-9]+") -> Column:
    return regexp_extract_all(_ascii_lower(text), lit(pattern), 0)
