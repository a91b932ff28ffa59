"""Tests for URL rule matching and for indexing each rule by its rarest token."""

from hearthline.llm import urls
from hearthline.llm.jobs import SITE_RULES
from hearthline.sources.frames import create_local_dataframe
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns
from tests.support import collect_mapping

RULES = [
    *((verdict, f"||{site}") for verdict, site in SITE_RULES),
    *(
        ("block", pattern)
        for pattern in ("^casino^", ".exe|", "/a+b/*/c.d", "track", "/tie/")
    ),
    ("allow", "/tie/"),
    ("allow", "/tie/"),
    ("allow", "/soundtrack"),
    ("block", None),
    ("block", ""),
    (None, "net"),
]

# Synthetic URLs, each with its expected host, path, highest-priority pattern and verdict.
CASES = [
    ("http://ORG/", "org", "/", "||org/", "allow"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://borg/x", "borg", "/x", None, "allow"),
    ("http://a.org:80/x", "a.org:80", "/x", None, "allow"),
    (
        "x://m.Example.org/es/1?q#f",
        "m.example.org",
        "/es/1",
        "||example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "||org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "||org/", "allow"),
    (
        "http://example.org/en/19",
        "example.org",
        "/en/19",
        "||example.org/en/1",
        "block",
    ),
    ("http://É.com/de/\nx", "É.com", "/de/\nx", "||com/de/", "block"),
    ("http://a.net?u=http://b.com/de/", "a.net", "", None, "allow"),
    ("http://a.com/fr/casino", "a.com", "/fr/casino", "||com/fr/", "allow"),
    ("http://CASINO.net/", "casino.net", "/", "^casino^", "block"),
    ("http://a.net/casinos", "a.net", "/casinos", None, "allow"),
    ("http://a.net/x.EXE#top", "a.net", "/x.EXE", ".exe|", "block"),
    ("http://a.net/x.exe.html", "a.net", "/x.exe.html", None, "allow"),
    ("http://a.net/a+b/x/c.de", "a.net", "/a+b/x/c.de", "/a+b/*/c.d", "block"),
    ("http://a.net/aab/x/cxd", "a.net", "/aab/x/cxd", None, "allow"),
    ("http://a.net/xtracker", "a.net", "/xtracker", "track", "block"),
    ("http://a.net/soundtrack", "a.net", "/soundtrack", "/soundtrack", "allow"),
    ("http://a.net/tie/", "a.net", "/tie/", "/tie/", "block"),
    ("http://a.net/" + "x/" * 20_000, "a.net", "/" + "x/" * 20_000, None, "allow"),
    ("a.org/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
]


def _make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, url string")
    )


def test_highest_priority_rule_determines_verdict(spark):
    cases = [
        *enumerate(CASES),
        (0, CASES[0]),
        (0, CASES[4]),
        (None, CASES[4]),
        (None, CASES[1]),
    ]
    pages = _make_pages_df(spark, [(page_id, case[0]) for page_id, case in cases])
    verdicts = urls.filter_urls(pages, urls.create_rule_table(spark, RULES))
    assert to_sorted_tuples(verdicts) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens = create_local_dataframe(
        spark, zip("org org org example en en es es 1".split()), "token string"
    )
    patterns = ["||example.org/en/1", "||org/es/", "track", "ex*/en/"]
    index = urls.index_rules(
        urls.create_rule_table(spark, [("block", p) for p in patterns]), tokens
    )
    assert collect_mapping(index, "pattern", "token") == dict(
        zip(patterns, ["example", "es", "", "en"])
    )


def test_handles_empty_pages_or_rules(spark):
    assert urls.filter_urls(
        _make_pages_df(spark, []), urls.create_rule_table(spark, RULES)
    ).isEmpty()
    verdicts = urls.filter_urls(
        _make_pages_df(spark, [(1, "x://a/")]),
        urls.create_rule_table(spark, []),
        "block",
    )
    assert to_sorted_tuples(verdicts) == [(1, "a", "/", None, "block")]
