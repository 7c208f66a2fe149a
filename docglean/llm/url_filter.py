"""Classify URLs against a large rule set, using an inverted index to evaluate few rules per URL.

A *token* is a run of ASCII letters and digits. A rule can only match an address that contains every
complete token in its pattern, so each rule is indexed by one of them: the token that is least
frequent in the input addresses. Each address's tokens are joined to the index, and regexes are
evaluated only for the resulting candidate rules.

Patterns are matched against the *address* (host followed by path) and use ad blocker syntax::

    ||example.org/es/    || anchors to the start of the host or of one of its labels
    ^casino^             ^ matches a non-alphanumeric character or either end of the address
    /ads/*.gif|          * matches any text, and a trailing | anchors to the end of the address
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.llm.columns import (
    pack_rows,
    hint_shuffle_join,
    text_or_empty,
    unpack_rows,
)
from docglean.operators.joins import materialize_lookup
from docglean.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "rule string, pattern string, verdict string, priority int"
# Keywords that indicate gambling, pharmacy spam, adult content, advertising and link farms.
BLOCKED_WORDS = """
    ads adserver adult bets betting casino gambling pills poker porn spam viagra xxx""".split()

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude runs next to a wildcard or an unanchored end, since they may match only part of a token.
_WHOLE_TOKEN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Catch-all token added to every address. Rules with no complete token are indexed under it.
_ANY_TOKEN = ""
# Applied in order to convert a pattern with all its punctuation escaped into a regex.
_REGEX_REPLACEMENTS = (
    (r"\\\^", r"(?:[^A-Za-z0-9]|\\A|\\z)"),
    (r"\\\*", "(?s:.*)"),
    (r"\A\\\|\\\|", r"\\A(?:[^/]*\\.)?"),
    (r"\\\|\z", r"\\z"),
)


def site_rules(spark: SparkSession, sites: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from pairs such as ``("block", "example.org/es/")``.

    Each fits its host and all subdomains if the path starts with its own. They outrank word rules.
    """
    rules = [(site, f"||{site}", verdict, 1) for verdict, site in sites]
    return spark.createDataFrame(rules, RULE_SCHEMA)


def word_rules(spark: SparkSession, words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """Build rules that block addresses containing any of ``words`` as a token."""
    return spark.createDataFrame(
        [(word, f"^{word}^", BLOCK, 0) for word in words], RULE_SCHEMA
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and a ``verdict``.

    ``rules`` follows ``RULE_SCHEMA`` and can be any size. Matches are ranked by highest priority,
    then longest pattern, then block over allow. If nothing matches, the rule is null and the
    verdict is ``default``. The host follows the first ``://``, has A to Z lowercased and includes
    any port. A URL that is null or has no ``://`` gets an empty host and path. Long URLs are not
    truncated. Duplicate rows and other columns are preserved, and empty input gives empty output.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    df = pack_rows(pages, host=F.translate(host, _UPPER, _LOWER), path=path)
    df = df.withColumn("address", F.concat("host", "path"))
    tokens = F.array_append(_extract_tokens("address", _TOKEN), _ANY_TOKEN)
    address_tokens = df.select("address", F.explode(tokens).alias("token"))
    rank = F.struct("priority", F.length("pattern"), "verdict", "rule")
    best_matches = materialize_to_parquet(
        address_tokens.join(
            materialize_lookup(index_rules(rules, address_tokens)), "token"
        )
        .filter(F.regexp_like("address", F.col("regex")))
        .groupBy("address")
        .agg(F.max(rank).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )
    classified = df.join(hint_shuffle_join(best_matches), "address", "left")
    verdict = F.coalesce("verdict", F.lit(default))
    return unpack_rows(
        classified, host="host", path="path", rule="rule", verdict=verdict
    )


def index_rules(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and the ``token`` to index it by.

    The index token is the pattern's complete token that is least frequent in ``address_tokens``,
    with ties going to the longer token. Rules with a null pattern are dropped.
    """
    columns = ["rule", "pattern", "verdict", "priority"]
    rule_tokens = rules.filter("pattern IS NOT NULL").select(
        *columns,
        F.explode_outer(_extract_tokens("pattern", _WHOLE_TOKEN)).alias("token"),
    )
    distinct_tokens = materialize_lookup(rule_tokens.select("token").distinct())
    counts = (
        address_tokens.join(distinct_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rank = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(materialize_lookup(counts), "token", "left")
        .groupBy(*columns)
        .agg(F.coalesce(F.min(rank)["token"], F.lit(_ANY_TOKEN)).alias("token"))
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def _extract_tokens(column: str, token_regex: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(column, F.lit(token_regex), 0))


def _pattern_to_regex(pattern: Column) -> Column:
    regex = F.regexp_replace(pattern, r"\p{Punct}", r"\\$0")
    for escaped, replacement in _REGEX_REPLACEMENTS:
        regex = F.regexp_replace(regex, escaped, replacement)
    return regex
