"""Tests for URL filtering. All URLs and pages are synthetic."""

import duckdb

from ratewright.llm.queries import url_verdicts
from ratewright.llm.queries_sql import URL_RULINGS
from ratewright.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.llm.samples import CONFLICTING_COLUMNS, sort_rows

RULES = [
    ("bad.test", "/", "block"),
    ("bad.test", "/free/", "allow"),
    ("tie.test", "/", "block"),
    ("TIE.test", "/", "allow"),
    (None, "/", "block"),
]


def run_url_filter(spark, pages, redirects=()):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages_df = df.selectExpr(
        "*",
        *(
            f"1 AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "node", "targets", "verdict"]
        ),
    )
    redirects_df = spark.createDataFrame(redirects, "url string, target string")
    return classify_urls(
        pages_df, spark.createDataFrame(RULES, RULE_SCHEMA), redirects_df
    ).collect()


def make_canonical_link_html(target):
    return f'<html><head><link href="{target}" rel="canonical"></head></html>'


def test_url_verdicts_match_reference_sql(spark, delivered):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{delivered}/pages.parquet").create_view("pages")
        expected = conn.sql(URL_RULINGS).fetchall()
    assert sort_rows(
        url_verdicts(spark, delivered).drop("blocked_alias").collect()
    ) == sort_rows(expected)


def test_rule_matching_handles_edge_case_urls(spark):
    expected = {
        "HTTP://WWW.Bad.Test/Free/?a#b": (
            "www.bad.test",
            "/Free/",
            "bad.test/",
            "block",
        ),
        "https://bad.test/free/x": ("bad.test", "/free/x", "bad.test/free/", "allow"),
        "https://notbad.test/": ("notbad.test", "/", None, "allow"),
        "https://bad.test?x=/": ("bad.test", "", None, "allow"),
        "https://É.test#http://bad.test/": ("É.test", "", None, "allow"),
        "https://tie.test/\n": ("tie.test", "/\n", "tie.test/", "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, [(None, url, None) for url in expected] * 2)
    assert sort_rows(row[1:6] for row in actual) == sort_rows(
        [(url, *rest) for url, rest in expected.items()] * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    pages = [
        (
            1,
            "https://a.test/one",
            "<p>filler</p>" * 50_000
            + make_canonical_link_html("http://bad.test/gone?a=1&amp;b=2#top"),
        ),
        (2, "https://a.test/dir/two", make_canonical_link_html("../one")),
        (
            3,
            "https://b.test/",
            "<META HTTP-EQUIV=Refresh content=\"0; URL='//A.test/dir/two'\">",
        ),
        (4, "https://bad.test/free/four", make_canonical_link_html("https://b.test")),
        (5, "https://c.test/5", ""),
        (
            6,
            "https://c.test/6",
            f"<!-- {make_canonical_link_html('https://bad.test/x')} --><a href='https://bad.test/x'>",
        ),
        (7, "https://c.test/7", make_canonical_link_html("/6")),
        (8, "http://A.TEST/one#part", None),
        (9, None, make_canonical_link_html("https://bad.test/x")),
        (10, "no address", make_canonical_link_html("/x")),
        *(
            (100 + n, f"https://hub.test/{n}", make_canonical_link_html("./0"))
            for n in range(200)
        ),
    ]
    hops = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(6)]
    redirects = [
        ("https://c.test/5", "http://hop.test/0"),
        ("https://b.test/", "http://hop.test/6"),
        (None, None),
    ]
    actual = {
        row.page_id: row
        for row in run_url_filter(
            spark, pages, [*hops, *redirects, ("x://bad.test/z", "x://hub.test/7")]
        )
    }
    assert sorted(id_ for id_, row in actual.items() if row.verdict == "allow") == [
        4,
        6,
        7,
        9,
        10,
    ]
    assert {actual[id_].blocked_alias for id_ in (1, 2, 3, 5, 8)} == {
        "bad.test/gone?a=1&b=2"
    }
    assert (
        actual[299].blocked_alias == "bad.test/z"
        and actual[299].rule is None
        and len(actual) == len(pages)
    )


def test_empty_table(spark):
    assert run_url_filter(spark, []) == []
