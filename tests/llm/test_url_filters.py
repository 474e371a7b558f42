"""URL rules, and how blocks reach a page's aliases."""

from __future__ import annotations

from parcelflow.llm.url_filters import Rule, alias_links, judge

RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "bad.org"),
]
SCHEMA = "page_id long, url string, html string, rule string"


def canonical(url):
    return f'<html><head><link href="{url}" rel=canonical></head><body>text</body></html>'


def verdicts(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = judge(pages, RULES).collect()
    assert len(found) == len(rows)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}


def test_longest_rule_wins_for_hosts_and_subdomains(spark):
    found = verdicts(spark, [
        (1, "http://Shop.Example.COM/en/1?x=/de/", None),
        (2, "https://a.www.example.com/en/#top", None),
        (3, "http://notexample.com/en/", ""),
        (4, "http://example.com/EN/", ""),
        (5, "http://example.com", ""),
        (6, "//bad.org/", None),
        (7, None, None),
        (8, "x://bad.org?u=http://a.com/", None),
        (9, "", None),
    ])
    assert found == {
        1: ("shop.example.com", "/en/1", "example.com/en/", "block"),
        2: ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"),
        4: ("example.com", "/EN/", "com/", "allow"),
        5: ("example.com", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("bad.org", "", None, "allow"),
        9: ("", "", None, "allow"),
    }


def test_blocks_reach_aliases_and_allowed_ones_come_first(spark):
    refresh = "<META content='0; URL=https://c.net/x?a=1&amp;b=2' http-equiv='Refresh'>"
    found = verdicts(spark, [
        (1, "http://a.net/1", canonical("https://b.net/1/")),
        (2, "https://www.b.net/1#part", canonical("http://bad.org/1")),  # a chain of two links
        (3, "http://b.net/2", canonical("/1")),
        (4, "http://d.net/", refresh),
        (5, "http://c.net/x?a=1&b=2", canonical("http://bad.org/2")),
        (6, "http://e.net/", canonical("http://bad.org/2") + canonical("http://good.com/")),
        (7, "http://f.net/", canonical("http://f.net/")),
        (8, "http://bad.org/2", canonical("http://good.com/")),
        (9, "http://g.net/", "<p>canonical http://bad.org/1</p>"),
        (None, "http://a.net/1", None),
    ])
    assert {k: v[-1] for k, v in found.items()} == {
        1: "block", 2: "block", 3: "block",
        4: "allow", 5: "allow", 6: "allow",  # their component holds good.com
        7: "allow", 8: "block", 9: "allow", None: "block",
    }


def test_relative_links(spark):
    links = alias_links(spark.createDataFrame(
        [(1, "http://a.net/b/c?d", canonical(to), "") for to in ("e", "/e", "//x.net/e", "?e", " ")], SCHEMA
    ))
    assert {r.target for r in links.collect()} == {
        "http://a.net/b/e", "http://a.net/e", "http://x.net/e", "http://a.net/b/c?e",
    }


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://bad.org/", None, "x")] * 3, SCHEMA)
    assert [r.verdict for r in judge(pages, RULES).collect()] == ["block"] * 3
    assert judge(pages.where("false"), RULES).count() == 0


def test_no_python_runs_in_tasks(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "", "")], SCHEMA)
    assert "Python" not in judge(pages, RULES)._jdf.queryExecution().toString()
