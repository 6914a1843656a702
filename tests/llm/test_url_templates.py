"""Tests for URL parsing and rule matching edge cases, and tree-based template learning."""

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.url_templates import TemplateSettings, filter_urls

PAGES_SCHEMA = "page_id long, url string, is_junk boolean"
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?to=http://b.org/fr/", "a.net", "", None, "allow"),
    ("http://É.NET/X#/y", "É.net", "/X", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://dotnet/", "dotnet", "/", None, "allow"),
    (
        "http://m.Example.net/en/1?a",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("x://example.com/de/a\nb", "example.com", "/de/a\nb", "example.com/de/", "block"),
    ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
    (
        "http://a.org/fr/" + "x/" * 50_000,
        "a.org",
        "/fr/" + "x/" * 50_000,
        "org/fr/",
        "allow",
    ),
]


def test_parses_urls_and_applies_rules_without_labels(spark):
    cases = [*enumerate(CASES), (None, CASES[5]), (5, CASES[5])]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(id_, case[0], None) for id_, case in cases])
    )
    verdicts_df = filter_urls(pages_df, queries.URL_RULES, TemplateSettings(levels=2))
    assert collect_sorted_rows(
        verdicts_df.select(verdicts_df.columns[:5])
    ) == sort_rows((id_, *case[1:]) for id_, case in cases)


def test_template_tree_detects_junk_sections_and_merges_similar_paths(spark):
    sections = {
        "a.io/news/{n}": False,
        "a.io/blog/{n}": False,
        "a.io/tag/{word}": True,
        "b.io/tag/{word}": False,
        "b.io/u/{word}/posts": False,
        "b.io/u/{word}/links": True,
        "c.io/f/{n}abcdef012345.pdf": True,
    }
    words = [first + second for first in "ghijkl" for second in "mnopq"]
    url_groups = [
        [f"http://{path.format(n=n, word=word)}" for n, word in enumerate(words)]
        for path in sections
    ]
    unlabelled = [(id_, urls[0], None) for id_, urls in enumerate(url_groups)]
    labelled = [
        (None, url, is_junk)
        for urls, is_junk in zip(url_groups, sections.values())
        for url in urls[1:]
    ]
    verdicts_df = filter_urls(
        make_df(
            spark,
            PAGES_SCHEMA,
            [*unlabelled, *labelled, (7, "http://d.io/a/b/c", True)],
        ),
        {},
    )
    assert collect_sorted_rows(
        verdicts_df.dropna(subset="page_id").select("page_id", "template", "verdict")
    ) == [
        (0, "/*/{n}", "allow"),
        (1, "/*/{n}", "allow"),
        (2, "/tag/*", "block"),
        (3, "/*/*", "allow"),
        (4, "/u/*/*", "allow"),
        (5, "/u/*/links", "block"),
        (6, "/f/{id}.pdf", "block"),
        # A single junk page is not enough evidence to block, regardless of path depth.
        (7, "/*/*/*", "allow"),
    ]


def test_url_verdicts_labels_pages_by_content(spark, tmp_path):
    # These pages are synthetic test data.
    sites = {
        "spam": "<p>Online CASINO</p>",
        "noise": "a### b$$$ " * 50_000,
        "fine": "<p>Alphabets</p>",
        "none": None,
    }
    rows = [
        (n, f"http://{host}.io/{n}", html)
        for host, html in sites.items()
        for n in range(12)
    ]
    make_df(spark, "page_id long, url string, html string", rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    blocked_df = queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df.groupBy("host").count()) == [
        ("noise.io", 12),
        ("spam.io", 12),
    ]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert (
        filter_urls(make_df(spark, PAGES_SCHEMA, []), queries.URL_RULES).collect() == []
    )
    with pytest.raises(ValueError, match="allows or blocks"):
        filter_urls(make_df(spark, PAGES_SCHEMA, []), {"net/": "deny"})
