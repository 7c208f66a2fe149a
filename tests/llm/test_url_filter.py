import random
import re

from docglean.llm.queries import SITES
from docglean.llm.url_filter import (
    RULE_SCHEMA,
    index_rules,
    classify_urls,
    site_rules,
    word_rules,
)
from tests.llm.support import assert_clashing_columns_survive, with_clashing_columns
from tests.support.compare import assert_same_rows


def matches_pattern(pattern: str, address: str) -> bool:
    start, body, end = re.fullmatch(r"(\|\|)?(.*?)(\|)?", pattern).groups()
    wildcards = {"*": ".*", "^": "([^A-Za-z0-9]|^|$)"}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in body)
    anchored = (r"^([^/]*\.)?" if start else "") + regex + ("$" if end else "")
    return bool(re.search(anchored, address))


def test_indexed_classification_matches_brute_force(scattered):
    rng = random.Random(0)

    def make_string(extra_chars, max_parts):
        return "".join(
            rng.choices(
                ["a", "b", "ab", "c1", *extra_chars], k=rng.randint(2, max_parts)
            )
        )

    def make_pattern():
        return rng.choice(["", "||"]) + make_string("./*^(", 6) + rng.choice("|^/a")

    rules = [
        (f"{n}", make_pattern(), rng.choice(["allow", "block"]), n % 2)
        for n in range(300)
    ]
    addresses = [f"{make_string('..', 4)}/{make_string('/.(', 5)}" for _ in range(400)]

    classified_df = classify_urls(
        scattered.createDataFrame(
            [(f"http://{address}?a",) for address in addresses], "url string"
        ),
        scattered.createDataFrame(
            [*rules, *rules[:9], ("", None, "block", 9)], RULE_SCHEMA
        ),
    )

    def find_best_match(address):
        matches = [
            (n, len(p), verdict, rule)
            for rule, p, verdict, n in rules
            if matches_pattern(p, address)
        ]
        return max(matches, default=(0, 0, "allow", None))[2:]

    expected = [
        (f"http://{address}?a", *find_best_match(address)) for address in addresses
    ]
    assert len({rule for _, _, rule in expected}) > 20
    assert_same_rows(classified_df["url", "verdict", "rule"], expected)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = {
        "||example.org/es/": "es",
        "||example.org/r": "example",
        "/a*/org/": "org",
        "x": "",
    }
    rules_df = spark.createDataFrame(
        [(p, p, "block", 0) for p in patterns], RULE_SCHEMA
    )
    tokens_df = spark.createDataFrame(
        zip(["org"] * 3 + ["example"] * 2 + ["es"]), "token string"
    )
    assert_same_rows(
        index_rules(rules_df, tokens_df)["pattern", "token"], patterns.items()
    )


def test_classifies_hosts_paths_and_edge_case_urls(spark):
    long_path = "/x" * 50_000
    cases = [
        (
            "HTTP://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://my-casino.net", "my-casino.net", "", "casino", "block"),
        ("http://roads.net/", "roads.net", "/", None, "allow"),
        (f"http://a.net{long_path}/ads", "a.net", f"{long_path}/ads", "ads", "block"),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(
        pages_df, site_rules(spark, SITES).union(word_rules(spark))
    )
    assert_same_rows(classified_df["url", "host", "path", "rule", "verdict"], cases)
    assert_clashing_columns_survive(classified_df)
