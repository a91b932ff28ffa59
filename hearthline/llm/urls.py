"""URL filtering with pattern rules, each indexed by its rarest literal token.

URLs are joined to candidate rules on their tokens, and only those rules' regular expressions are
evaluated. Cost scales with the candidates rather than URLs times rules, and no UDFs are needed.

Patterns are matched against a URL's host, path and query:

``||example.org/a``  site rule: this host or a subdomain, then this path (case-sensitive).
``/ads/``            any other pattern matches anywhere, ignoring ASCII case.
``*``                matches any sequence of characters.
``^``                matches any character but an ASCII letter or digit, or the start or end.
``|``                at the end of a pattern, anchors the match to the end.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from hearthline.llm.corpus import store

ALLOW, BLOCK = "allow", "block"
SITE_ANCHOR = "||"

# URLs that rarely contain prose: ads, gambling, adult sites, account pages and binaries.
UNWANTED_PATTERNS = (
    "/ads/",
    "^adserver^",
    "^casino^",
    "^porn^",
    "^xxx^",
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/cart^",
    "/checkout^",
    "?*^sessionid=",
    ".exe|",
    ".apk|",
    ".zip|",
)

# Catch-all token added to every URL. It is the join key for rules with no complete literal token.
_ANY_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, pattern) pairs. Read large rule sets from files."""
    rows = array(*(struct(lit(verdict), lit(pattern)) for verdict, pattern in rules))
    typed_rows = rows.cast("array<struct<verdict: string, pattern: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Evaluate each page (``page_id``, ``url``) against the rules (``verdict``, ``pattern``).

    Returns ``page_id``, ``host``, ``path``, the matched ``pattern`` and the ``verdict``. Site
    rules take precedence, then longer patterns, then block rules, then the pattern that sorts last.
    If no rule matches, the pattern is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Pages without a host are
    blocked unless a rule matches. Rules with no pattern or an unknown verdict are ignored. IDs
    may be null or duplicated: each input row produces one output row. Other columns are ignored,
    and empty input returns no rows.
    """
    parsed_df = _parse_urls(pages_df)
    tokens_df = parsed_df.select(
        "page", explode(_tokenize_url(col("page.address"))).alias("token")
    )
    candidates_df = tokens_df.join(store(index_rules(rules_df, tokens_df)), "token")
    matched_df = candidates_df.where(regexp_like("page.address", "regex"))
    pattern = col("pattern")
    precedence = struct(
        pattern.startswith(SITE_ANCHOR), length(pattern), "verdict", pattern
    )
    best_match_df = matched_df.groupBy("page").agg(F.max(precedence).alias("rule"))
    fallback = when(col("host") == "", BLOCK).otherwise(default)
    return parsed_df.join(best_match_df, "page", "left").select(
        "page.page_id",
        "host",
        "path",
        "rule.pattern",
        coalesce("rule.verdict", fallback).alias("verdict"),
    )


def index_rules(rules_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Key each rule by its rarest required ``token`` in ``tokens_df`` and add its ``regex``."""
    pattern = col("pattern")
    valid_df = rules_df.where(col("verdict").isin(ALLOW, BLOCK) & (pattern != ""))
    rule_tokens_df = store(
        valid_df.select(
            "verdict", pattern, explode_outer(_required_tokens(pattern)).alias("token")
        )
    )
    matched_df = tokens_df.select("token").join(rule_tokens_df, "token", "left_semi")
    counts_df = rule_tokens_df.join(
        matched_df.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    indexed_df = counts_df.groupBy("verdict", "pattern").agg(
        coalesce(rarest_token, lit(_ANY_TOKEN)).alias("token")
    )
    return indexed_df.withColumn("regex", _pattern_to_regex(pattern))


def _parse_urls(pages_df: DataFrame) -> DataFrame:
    """Parse URLs. The ``page`` key includes the ID so that frequent URLs do not cause skew."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    page = struct("page_id", concat(host, path, query).alias("address"))
    return pages_df.select(page.alias("page"), host.alias("host"), path.alias("path"))


def _tokenize_url(address: Column) -> Column:
    normalized = translate(address, ascii_uppercase, ascii_lowercase)
    return array_union(split(normalized, "[^a-z0-9]+"), array(lit(_ANY_TOKEN)))


def _strip_anchors(pattern: Column) -> Column:
    return regexp_replace(pattern, r"\A\|\||\|\z", "")


def _required_tokens(pattern: Column) -> Column:
    """Extract tokens a matching URL must have: those not next to a wildcard or unanchored end."""
    prefix = when(pattern.startswith(SITE_ANCHOR), "").otherwise("*")
    suffix = when(pattern.endswith("|"), "").otherwise("*")
    normalized = translate(
        concat(prefix, _strip_anchors(pattern), suffix),
        ascii_uppercase,
        ascii_lowercase,
    )
    return regexp_extract_all(normalized, lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0)


def _pattern_to_regex(pattern: Column) -> Column:
    body = regexp_replace(_strip_anchors(pattern), r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(body, lit("*"), lit(".*"))
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    prefix = when(pattern.startswith(SITE_ANCHOR), r"(?s)\A(?:[^/?]*\.)?").otherwise(
        "(?si)"
    )
    return concat(prefix, body, when(pattern.endswith("|"), r"\z").otherwise(""))
