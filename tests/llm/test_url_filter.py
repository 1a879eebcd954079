"""Test URL rules against brute-force matching, and trust propagation against the exact PageRank solution."""

import random
import re

import numpy as np
import pytest

from slotcast.llm import queries
from slotcast.llm.url_filter import (
    RULES_SCHEMA,
    PropagationConfig,
    filter_urls,
    extract_host_links,
    propagate_trust,
)
from tests.llm.made_up import PAGES_SCHEMA, read_sample_rows
from tests.support import assert_same_rows

SEEDS_SCHEMA = "host string, verdict string"


def reference_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(suffix + prefix), suffix + prefix, verdict)
        for verdict, suffix, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def assert_rules_hold(actual: list, pages: list[tuple]) -> None:
    rule_matches = [(*row[:4], row.rule and row.verdict) for row in actual]
    assert_same_rows(
        rule_matches,
        [(page_id, *reference_rule_match(url)) for page_id, url, *_ in pages],
    )
    assert {row.verdict for row in actual} == {"allow", "block"}


def make_page_with_links(host: str, *targets: str) -> tuple:
    return (
        1,
        f"http://{host}/",
        "".join(f"<a href='https://{target}/x'>link</a>" for target in targets),
    )


def test_sample_pages_use_longest_matching_rule(spark, folders):
    pages = read_sample_rows(folders["sample"], "pages", "page_id", "url")
    assert_rules_hold(queries.url_verdicts(spark, folders["sample"]).collect(), pages)


def test_handles_edge_case_urls_and_rules(table):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "://com/",
        "http://a.com",
        "http://a.com?x=/",
        "http://a.com#/en/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/x",
        "http://example.com/EN/",
        "http://example.com/en",
        "http://notexample.com/en/",
    ]
    urls += [
        "http://m.www.example.com/en/?a#b",
        "http://example.com:80/en/",
        "http://u@example.com/en/",
        "a://Ä.net/es/\n",
    ]
    urls += [
        "x?y=http://a.net/fr/://b.com/",
        "http://" + "a." * 50_000 + "example.com/en/" + "b" * 100_000,
    ]
    pages = [(n, url, None) for n, url in enumerate(urls)] + [
        (None, "http://a.net/es/", "")
    ] * 2
    rules = [
        *queries.URL_RULES * 2,
        (None, "com", "/e"),
        ("block", None, "/"),
        ("maybe", "a.com", ""),
    ]
    assert_rules_hold(
        filter_urls(table(pages, PAGES_SCHEMA), table(rules, RULES_SCHEMA)).collect(),
        pages,
    )


def test_extracts_links_only_from_anchor_tags(table):
    html = """<A class=x HREF = "HTTP://One.test/a"><a href=//two.test><a href="/local"><a href='http://one.test?b'>
        <a href="http://self.test/"><img src="http://image.test/"><!-- <a href="http://comment.test/"> -->
        <script>"<a href='http://script.test/'>"</script><a data-href="http://data.test/"><a href="mailto:a@b.test">"""
    links = extract_host_links(
        table([(1, "http://self.test/", html), (2, None, html)], PAGES_SCHEMA)
    ).collect()
    assert_same_rows(links, [("self.test", "one.test"), ("self.test", "two.test")])


@pytest.mark.parametrize(
    "propagation", [PropagationConfig(damping=0.3), PropagationConfig()]
)
def test_scores_match_exact_pagerank_solution(table, propagation):
    rng, num_hosts = random.Random(1), 80
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(120)
    } | {(0, n) for n in range(num_hosts)}
    edges = [(source, target) for source, target in edges if source != target]
    links_df = table(
        [(f"h{source}", f"h{target}") for source, target in edges],
        "source string, target string",
    )
    seeds_df = table(
        [
            ("h0", "allow"),
            ("h1", "allow"),
            ("h1", "allow"),
            ("h2", "block"),
            ("h3", "block"),
            (None, "block"),
        ],
        SEEDS_SCHEMA,
    )
    actual = {
        row.host: row
        for row in propagate_trust(links_df, seeds_df, propagation).collect()
    }
    damping = propagation.damping
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for score_col, matrix, seed_nodes in [
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2, 3]),
    ]:
        transitions = (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions,
            (1 - damping) * np.isin(np.arange(num_hosts), seed_nodes),
        )
        assert [actual[f"h{n}"][score_col] for n in range(num_hosts)] == pytest.approx(
            expected, abs=1e-4
        )


@pytest.mark.parametrize("settings", [{"damping": 1}, {"tolerance": 0}])
def test_rejects_non_convergent_settings(settings):
    with pytest.raises(ValueError, match="converge"):
        PropagationConfig(**settings)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_is_higher(table):
    pages = [
        make_page_with_links("good.test", "news.test"),
        make_page_with_links("news.test", "bad.test"),
        make_page_with_links("bad.test", "victim.test"),
    ]
    pages += [
        make_page_with_links("farm.test", "bad.test"),
        make_page_with_links("feeder.test", "farm.test"),
        make_page_with_links("victim.test"),
    ]
    pages += [
        make_page_with_links("island.test"),
        make_page_with_links("fan.test", "listed.test"),
        make_page_with_links("tie.test"),
    ]
    rules = [
        ("allow", "good.test", "/"),
        ("block", "bad.test", "/"),
        ("allow", "tie.test", ""),
        ("block", "tie.test", None),
    ]
    actual = filter_urls(
        table(pages, PAGES_SCHEMA),
        table(rules, RULES_SCHEMA),
        table([("Listed.test", "block")], SEEDS_SCHEMA),
    ).collect()
    assert len(actual) == len(pages)
    assert {row.host for row in actual if row.verdict == "allow"} == {
        "good.test",
        "news.test",
        "victim.test",
        "island.test",
    }


def test_empty_tables(table):
    assert filter_urls(table([], PAGES_SCHEMA), table([], RULES_SCHEMA)).collect() == []


def test_cycle_conserves_seed_mass(table):
    links_df = table([("a", "b"), ("b", "a")], "source string, target string")
    actual = {
        row.host: row.trust
        for row in propagate_trust(
            links_df, table([("a", "allow")], SEEDS_SCHEMA)
        ).collect()
    }
    assert actual == pytest.approx({"a": 1 / 1.85, "b": 0.85 / 1.85}, abs=1e-4)
