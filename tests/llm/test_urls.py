"""Tests for URL rules and trust propagation against a Python reference. All pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spintally.llm.queries import URL_RULES
from spintally.llm.urls import PropagationConfig, classify_urls, build_rule_table
from tests.support import values

URL_RULE_CASES = {
    "http://example.org/fr/1": ("example.org", "/fr/1", "org/", "allow"),
    "https://WWW.Example.ORG/es/x?q=/#f": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://a.example.org/en/17#top": (
        "a.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "x://É.com/de/\nhttp://org/": ("É.com", "/de/\nhttp://org/", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://lone.org?/": ("lone.org", "", None, "allow"),
    "http://shop.com:80/de/": ("shop.com:80", "/de/", None, "allow"),
    "http://" + "a." * 20_000 + "org/": ("a." * 20_000 + "org", "/", "org/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict", "trust"], F.lit("clash"))
    )


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_urls(spark):
    pages_df = make_pages_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(URL_RULE_CASES)] * 2
    )
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, URL_RULES), PropagationConfig(steps=1)
    )
    expected = [
        (page_id, *fields)
        for page_id, fields in enumerate(URL_RULE_CASES.values())
        for _ in range(2)
    ]
    assert (
        values(classified_df, "page_id", "host", "path", "rule", "verdict") == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_propagates_trust_forward_and_distrust_backward_along_links(spark):
    links = {
        "good.test": ["cited.test", "good.test"],
        "cited.test": ["good.test", "victim.test", "spam.test"],
        "spam.test": ["victim.test", "farm.test"],
        "farm.test": ["spam.test", "spam.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
        "island.test": [],
    }
    rows = [
        (
            1,
            f"http://{host}/",
            "".join(
                f"<A rel=x HREF='//{target.upper()}/p'><a href='/local'>"
                for target in targets
            ),
        )
        for host, targets in links.items()
    ]
    rules_df = build_rule_table(
        spark,
        [("allow", "good.test/"), ("block", "spam.test/"), ("allow", "spam.test/")],
    )
    classified_df = classify_urls(
        make_pages_df(spark, rows), rules_df, PropagationConfig(damping=0.5, steps=9)
    )

    def solve_pagerank(adjacency, seed_host):
        transitions = adjacency / np.maximum(adjacency.sum(1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(len(links)) - 0.5 * transitions.T,
            [0.5 * (host == seed_host) for host in links],
        )

    adjacency = np.array(
        [
            [target in links[host] and target != host for target in links]
            for host in links
        ]
    )
    by_host = {row.host: row for row in classified_df.collect()}
    assert [by_host[host].trust for host in links] == pytest.approx(
        solve_pagerank(adjacency, "good.test"), abs=1e-3
    )
    assert [by_host[host].distrust for host in links] == pytest.approx(
        solve_pagerank(adjacency.T, "spam.test"), abs=1e-3
    )
    assert {host for host in links if by_host[host].verdict == "block"} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }


def test_sibling_subdomains_share_reputation(spark):
    hosts = {1: "a.spam.test", 2: "b.spam.test", 3: "c.test"}
    pages_df = make_pages_df(
        spark, [(page_id, f"http://{host}/", "") for page_id, host in hosts.items()]
    )
    classified_df = classify_urls(
        pages_df,
        build_rule_table(spark, [("block", "a.spam.test/")]),
        PropagationConfig(steps=2),
    )
    assert values(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "block"),
        (3, "allow"),
    ]


def test_allows_all_urls_without_rules(spark):
    classified_df = classify_urls(
        make_pages_df(spark, [(None, "http://a.test/", "")]),
        build_rule_table(spark, []),
        PropagationConfig(steps=1),
    )
    assert values(classified_df, "page_id", "rule", "verdict") == [
        (None, None, "allow")
    ]
