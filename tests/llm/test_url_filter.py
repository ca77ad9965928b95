"""Tests for URL rules and path templates. All hosts are fictitious."""

from itertools import product

import pytest

from ranktide.llm.queries import URL_RULES, url_verdicts
from ranktide.llm.url_filter import (
    URL_LABEL_SCHEMA,
    TemplateSettings,
    UrlRule,
    judge_urls,
)
from tests.llm.support import make_dataframe, with_conflicting_columns
from tests.support.results import collect_records, values


def collect_url_verdicts(spark, urls, labels=(), rules=(), **settings):
    pages_df = with_conflicting_columns(make_dataframe(spark, enumerate(urls), "pages"))
    verdicts_df = judge_urls(
        pages_df,
        make_dataframe(spark, labels, URL_LABEL_SCHEMA),
        rules,
        TemplateSettings(**settings),
    )
    return collect_records(verdicts_df, "page_id")


def test_longest_rule_matching_host_or_parent_domain_takes_precedence(spark):
    expected = {
        "https://A.Example.com/en/x?q=1": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?next=/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/a": ("net", "/fr/a", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(spark, expected, rules=URL_RULES)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(expected.values())


def test_templates_propagate_labels_to_unseen_urls_on_same_host(spark):
    slugs = [
        f"{adjective}-{noun}"
        for adjective in ("red", "big", "old", "new")
        for noun in ("cat", "dog", "hen")
    ]
    labels = [(f"http://a.test/tag/{slug}", True) for slug in slugs]
    labels += [(f"http://a.test/news/{n}.html", n == 0) for n in range(30)]
    labels += [("http://c.test/x/1", True), ("http://a.test/news/2.html", None)]
    urls = [
        "http://a.test/tag/tame-owl",
        "http://a.test/news/777.html",
        "http://b.test/tag/red-cat",
    ]
    urls += [
        "http://c.test/x/2",
        "http://a.test/tag/pardoned",
        *(f"http://a.test/shop/{n}" for n in range(5)),
    ]

    rows = collect_url_verdicts(
        spark, urls, labels, [UrlRule("allow", "a.test", "/tag/pardon")]
    )
    assert [(row["template"], row["labelled"], row["verdict"]) for row in rows[:6]] == [
        ("/tag/*", 12, "block"),
        ("/news/{n}.html", 30, "allow"),
        ("/*/*", 0, "allow"),
        ("/*/*", 1, "allow"),
        ("/tag/*", 12, "allow"),
        ("/shop/{n}", 0, "allow"),
    ]
    assert rows[0]["purity"] == pytest.approx((12 + 5 * 14 / 43) / (12 + 5))


def test_similar_branches_merge_and_pool_subtree_labels(spark, few_broadcasts):
    languages = ("en", "de", "fr", "es")
    labels = [
        (f"http://a.test/{lang}/docs/{n}", False)
        for lang in languages
        for n in range(20)
    ]
    labels += [
        (f"http://a.test/{lang}/print/{n}", True)
        for lang in languages
        for n in range(3)
    ]
    labels += [(f"http://a.test/ads/{n}", True) for n in range(20)]
    urls = [
        "http://a.test/de/print/99",
        "http://a.test/de/docs/99",
        "http://a.test/ads/99",
    ]

    assert [
        (row["template"], row["verdict"])
        for row in collect_url_verdicts(spark, urls, labels)
    ] == [
        ("/{mostly-good}/print/{n}", "block"),
        ("/{mostly-good}/docs/{n}", "allow"),
        ("/ads/{n}", "block"),
    ]
    assert (
        collect_url_verdicts(spark, urls, labels, min_labels=1000)[0]["verdict"]
        == "allow"
    )


def test_identifiers_and_very_deep_paths_are_generalised(spark):
    urls = [
        "http://a.test/0123456789abcdef0123/v2",
        "http://a.test" + "/x" * 50_000,
        "http://a.test/",
    ]
    rows = collect_url_verdicts(spark, urls, min_support=1, max_depth=2)
    assert [row["template"] for row in rows] == ["/{id}/v{n}", "/x/x/**", "/"]


def test_branches_diverging_at_seventh_segment_get_separate_verdicts(spark):
    article_urls = [
        f"http://a.test/en/news/2024/05/12/{''.join(slug)}"
        for slug in product("ghijklmnop", repeat=2)
    ]
    labels = [
        (f"{url}/{view}", view == "print")
        for url in article_urls
        for view in ("print", "page/2")
    ]
    urls = [
        f"http://a.test/en/news/2025/01/31/unseen/{view}"
        for view in ("print", "page/3")
    ]
    assert [
        (row["template"], row["labelled"], row["verdict"])
        for row in collect_url_verdicts(spark, urls, labels)
    ] == [
        ("/en/news/{n}/{n}/{n}/*/print", 100, "block"),
        ("/en/news/{n}/{n}/{n}/*/page/{n}", 100, "allow"),
    ]


def test_very_long_paths_are_not_truncated(spark, few_broadcasts):
    stem = "/x" * 5_000
    slugs = ["".join(slug) for slug in product("ghij", repeat=2)]
    labels = [
        (f"http://a.test{stem}/{slug}{stem}/{suffix}", suffix == "ads")
        for slug in slugs
        for suffix in ("ads", "news")
    ]
    paths = [
        f"{stem}/new{stem}/ads",
        f"{stem}/new{stem}/news",
        f"{stem}/new{stem}/ads{stem}",
        "/x/x",
        "/",
    ]
    rows = collect_url_verdicts(
        spark, [f"http://a.test{path}" for path in paths], labels
    )
    assert [
        (row["template"].replace(stem, "/stem"), row["verdict"]) for row in rows
    ] == [
        ("/stem/*/stem/ads", "block"),
        ("/stem/*/stem/news", "allow"),
        ("/stem/*/stem/ads" + "/*" * 5_000, "allow"),
        ("/x/x", "allow"),
        ("/", "allow"),
    ]


def test_query_uses_url_labels_table_when_present(spark, tmp_path):
    pages_df = make_dataframe(
        spark,
        enumerate(
            ["http://a.test/ads/99", "http://a.test/news/99", "http://a.net/es/"]
        ),
        "pages",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert values(url_verdicts(spark, str(tmp_path)), "verdict", order=["page_id"]) == [
        "allow",
        "allow",
        "block",
    ]

    labels = [
        (f"http://a.test/{section}/{n}", section == "ads")
        for section in ("ads", "news")
        for n in range(20)
    ]
    make_dataframe(
        spark, [*labels, (None, True), (None, None)], URL_LABEL_SCHEMA
    ).write.parquet(f"{tmp_path}/url_labels.parquet")
    assert values(url_verdicts(spark, str(tmp_path)), "verdict", order=["page_id"]) == [
        "block",
        "allow",
        "block",
    ]


def test_rejects_invalid_rule_action(spark):
    with pytest.raises(ValueError, match="deny"):
        collect_url_verdicts(spark, [], rules=[UrlRule("deny", "test", "/")])
