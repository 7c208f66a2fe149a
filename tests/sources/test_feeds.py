"""Tests for feed parsing. The malformed response bodies are synthetic test data."""

from docglean.sources.feeds import feed_url, parse_feeds
from tests.support.compare import evaluate_column, collect_rows
from tests.support.tables import create_dataframe

VALID_FEED = (
    '[{"tag_name": "v1", "assets": [{"size": 1.5e3}], "body": "a \\"b\\" \\u00e9"}, {}]'
)
MALFORMED_FEEDS = [
    *(VALID_FEED[:length] for length in range(len(VALID_FEED))),
    *(
        VALID_FEED + suffix
        for suffix in ("]", ",", ",[]", " x", '],"seal":0}', '],"more":[')
    ),
    *(
        "null",
        "1",
        '"[]"',
        '{"tag_name": "v1"}',
        "[{},]",
        "[{'tag_name': 'v1'}]",
        '[{"a": NaN}]',
    ),
    *(
        '[{"a": 01}]',
        '[{"body": "line\nbreak"}]',
        '[{"body": "\\x"}]',
        '[{"a": [1,]}]',
        "[/**/]",
        None,
    ),
]


def test_only_complete_well_formed_json_arrays_are_valid(spark):
    bodies = [VALID_FEED, f"\n {VALID_FEED}\r\n", "[]", *MALFORMED_FEEDS]
    rows = [
        {"feed_id": feed_id, "status": 200, "body": body}
        for feed_id, body in enumerate(bodies)
    ]
    for include_changelogs in (True, False):
        parsed_df = parse_feeds(
            create_dataframe(spark, "release_feeds", rows), include_changelogs
        )
        assert collect_rows(
            parsed_df.selectExpr("verdict", "array_size(elements)", "body")
        ) == [
            *(("good", size, None) for size in (2, 2, 0)),
            *(("bad_body", None, body) for body in MALFORMED_FEEDS),
        ]


def test_status_is_validated_before_body(spark):
    rows = [{"status": status, "body": VALID_FEED} for status in (None, 304, 200)]
    parsed_df = parse_feeds(create_dataframe(spark, "release_feeds", rows))
    assert collect_rows(parsed_df.select("verdict", "elements.body")) == [
        ("no_answer", None),
        ("http_error", None),
        ("good", ['a "b" é', None]),
    ]


def test_feed_url_substitutes_names_verbatim(spark):
    url_col = feed_url("https://git.example/{owner}%2F{name}")
    actual = evaluate_column(
        spark, url_col, "repo_owner string, repo_name string", ("{name}", "a %s")
    )
    assert actual == ["https://git.example/{name}%2Fa %s"]
