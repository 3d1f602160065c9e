"""Tests for URL filter rules and block propagation to aliases. All URLs are fictional."""

from __future__ import annotations

import pyarrow as pa

from mailclock.llm import queries, queries_sql
from mailclock.llm.url_filter import classify_urls
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import PAGES_SCHEMA, make_df

RULES_SCHEMA = pa.schema(
    {"action": pa.string(), "host": pa.string(), "path": pa.string()}
)

URL_CASES = {
    "HTTP://WWW.Example.com/en/a?x#y": ("www.example.com/en/", "allow"),
    "http://a.b.example.com/en/": ("example.com/en/", "block"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://badexample.com/en/": ("com/", "allow"),
    "http://example.com?next=/en/": (None, "allow"),
    "http://net/es/": ("net/es/", "block"),
    "http://example.org/?to=http://example.net/fr/": (None, "allow"),
    "http://user@example.net.:8080/fr/": (None, "block"),
    "example.net/fr/": (None, "allow"),
    "http://" + "a." * 20_000 + "net/fr/x": ("net/fr/", "block"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def make_canonical_link_html(target):
    return f'<head><link href="{target}" rel="Canonical"></head>'


def test_rules_match_sql_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    edge_case_pages = corpus.table(
        [(-i, url) for i, url in enumerate(URL_CASES, 1)] * 2 + [()], PAGES_SCHEMA
    )
    pages = pa.concat_tables(
        [corpus.read(small_dir, "pages").cast(PAGES_SCHEMA), edge_case_pages]
    )
    data_dir = corpus.write_tables(tmp_path, pages=pages)
    expected = corpus.run_reference_sql(queries_sql.URL_RULE_MATCHES, data_dir, "pages")
    classified_df = queries.url_verdicts(spark, data_dir)
    assert_tables_equal(classified_df.select(expected.column_names), expected)
    verdicts = {row.page_id: (row.rule, row.verdict) for row in classified_df.collect()}
    assert [verdicts[-i] for i in range(1, len(URL_CASES) + 1)] == list(
        URL_CASES.values()
    )


def test_blocks_propagate_to_aliases_but_stop_at_allowlisted_urls(spark, as_if_large):
    meta_refresh_html = (
        "<META HTTP-EQUIV=Refresh content='0; URL=../b?x=1&amp;y=2#top'>"
    )
    base_href_html = "<base href='http://bad.test/d/'>" + make_canonical_link_html("e")
    blocked_via_redirect = ("block", "bad.test/uncrawled")
    cases = {
        ("http://bad.test/", make_canonical_link_html("//mirror.test/copy")): (
            "block",
            None,
        ),
        ("https://mirror.test/copy", None): ("block", "bad.test/"),
        ("http://one.test/dir/a", meta_refresh_html): blocked_via_redirect,
        (
            "http://one.test/b?x=1&y=2",
            make_canonical_link_html("http://short.test/1"),
        ): blocked_via_redirect,
        ("http://one.test/b?x=2", ""): ("allow", None),
        ("http://two.test/", base_href_html): ("block", "bad.test/d/e"),
        ("http://good.test/", make_canonical_link_html("http://bad.test/")): (
            "allow",
            None,
        ),
        ("http://friend.test/", make_canonical_link_html("http://good.test/")): (
            "allow",
            None,
        ),
        (
            "http://quoted.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
        ): ("allow", None),
        ("http://styled.test/", '<link rel=stylesheet href="http://bad.test/">'): (
            "allow",
            None,
        ),
        ("http://broken.test/", make_canonical_link_html("http://[bad")): (
            "allow",
            None,
        ),
        ("http://tied.test/", None): ("allow", None),
        (None, make_canonical_link_html("http://bad.test/")): ("allow", None),
    }
    rules = [
        ("block", "BAD.test", None),
        ("allow", "good.test", "/"),
        (None, "test"),
        ("block",),
    ]
    rules += [("block", "tied.test", "/"), ("allow", "tied.test", "/")]
    redirects = create_local_df(
        spark,
        url=["http://short.test/1", None],
        target=["http://bad.test/uncrawled"] * 2,
    )
    pages = make_df(spark, [(i, *page) for i, page in enumerate(cases)], PAGES_SCHEMA)
    classified_df = classify_urls(
        pages, make_df(spark, rules, RULES_SCHEMA), redirects
    ).orderBy("page_id")
    assert [row[-2:] for row in classified_df.collect()] == list(cases.values())


def test_handles_empty_pages_or_rules(spark):
    pages = make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    rules = make_df(spark, [("block", "test")], RULES_SCHEMA)
    assert classify_urls(pages, rules.limit(0)).first().verdict == "allow"
    assert classify_urls(pages.limit(0), rules).count() == 0
