"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from rolebook.llm import urls
from rolebook.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.support import table, with_conflicting_columns
from tests.support import get_executed_plan, values

PAGE_DDL = "page_id long, url string, html string"


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_host_links_include_only_anchor_links_to_other_hosts(spark):
    html = f"""<A class=x HREF = 'HTTP://One.test?q'> <a href=//two.test> {make_links_html("one.test", "self.test")}
        <a href="/local"> <a data-href="http://no.test"> <link href="http://no.test"> <!-- {make_links_html("no.test")} -->
        <script>"{make_links_html("no.test")}"</script> <!-- {make_links_html("no.test")}"""
    pages_df = table(
        spark,
        PAGE_DDL,
        [
            (1, "http://self.test/", html),
            (2, "http://self.test/", make_links_html("two.test")),
            (3, None, html),
        ],
    )
    assert sorted(urls.host_links(pages_df).collect()) == [
        ("self.test", "one.test", 1),
        ("self.test", "two.test", 2),
    ]


def test_trust_propagation_matches_matrix_iteration(spark):
    rng, num_hosts = random.Random(1), 30
    edges = [
        (
            rng.randrange(num_hosts),
            rng.choice([0, rng.randrange(num_hosts)]),
            rng.randint(1, 4),
        )
        for _ in range(70)
    ]
    link_counts = np.zeros((num_hosts, num_hosts))
    seeds = np.zeros((2, num_hosts))
    for source, target, num_pages in edges:
        link_counts[source, target] += num_pages
    seeds[0, :3], seeds[1, [0, 20]] = 1, 0.5

    links_df = table(
        spark,
        "source int, target int, pages long",
        [*edges, (None, 1, 1), (1, 2, None)],
    )
    scores_df = urls.propagate_trust(
        links_df,
        table(
            spark,
            "host int, trust double, distrust double",
            zip(range(num_hosts), *seeds),
        ),
        steps=7,
    )
    scores = np.zeros((2, num_hosts))
    for host, *host_scores in scores_df.collect():
        scores[:, host] = host_scores
    for seed_scores, adjacency, actual in zip(
        seeds, (link_counts, link_counts.T), scores
    ):
        expected = seed_scores
        for _ in range(7):
            expected = seed_scores + 0.85 * expected @ (
                adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
            )
        assert actual == pytest.approx(expected, abs=1e-8)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark, stored_plans):
    outlinks_by_host = {
        "spam.test": ["victim.test"],
        "scam.test": [],
        "farm.test": ["spam.test"],
        "feeder.test": ["farm.test"],
        "library.test": ["news.test"],
        "news.test": ["scam.test"],
        "victim.test": [],
        "alone.test": [],
    }
    pages_df = table(
        spark,
        PAGE_DDL,
        [
            (1, f"http://{host}/", make_links_html(*targets))
            for host, targets in outlinks_by_host.items()
        ],
    )
    classified_df = urls.classify_pages(
        pages_df,
        [
            UrlRule(BLOCK, "spam.test"),
            UrlRule(BLOCK, "scam.test"),
            UrlRule(ALLOW, "library.test"),
        ],
    )
    assert values(classified_df.where("verdict = 'block'"), "host") == [
        "farm.test",
        "feeder.test",
        "scam.test",
        "spam.test",
    ]
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        "".join([*stored_plans, get_executed_plan(classified_df)]),
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    pages_df = table(spark, PAGE_DDL, [(1, "http://a.test/b/")])
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "test", "/b/")]
    for ordered_rules in (rules, rules[::-1]):
        assert values(
            urls.classify_pages(pages_df, ordered_rules), "rule", "verdict"
        ) == [("test/b/", BLOCK)]


def test_handles_empty_pages_and_rules(spark):
    assert urls.classify_pages(table(spark, PAGE_DDL, []), []).collect() == []
