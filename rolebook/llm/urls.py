"""Filter web pages by URL using explicit rules, falling back to trust and distrust scores from the host link graph."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments and scripts so that links inside them are skipped. These matches leave the capture group empty.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)
_STEPS_PER_TABLE = 5


class UrlRule(NamedTuple):
    """An allow or block rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to a ``/``, ``?`` or ``#``, and lowercase ASCII letters. Empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def host_links(pages: DataFrame) -> DataFrame:
    """Return cross-host edges (source, target), weighted by the number of ``pages`` (url, html) containing the link."""
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINK_PATTERN), 1), _lower_ascii)
    )
    links = pages.select(
        url_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    cross_host_links = links.filter(
        "source != target AND source != '' AND target != ''"
    )
    return cross_host_links.groupBy("source", "target").agg(count("*").alias("pages"))


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the ``seeds`` (host, trust, distrust).

    Both scores are personalized PageRank. Trust propagates forward along ``links``, since good hosts link to good
    hosts. Distrust propagates backward, since a host is responsible for its outbound links but not its inbound ones. In
    each iteration a host distributes ``damping`` times its score, weighted by page count. Scores are relative to a seed
    rather than normalized over the graph, so thresholds are independent of graph size. Duplicate seeds and links are
    summed, and nulls are ignored.
    """
    edges = links.filter("pages > 0").dropna(subset=["source", "target"])
    edges = edges.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)",
        "pages",
    )
    edges = materialize(edges, "host_links")
    totals = edges.groupBy("kind", "host").agg(F.sum("pages").alias("total"))
    transitions = skew_join(edges, totals, ["kind", "host"]).withColumn(
        "share", damping * col("pages") / col("total")
    )
    transitions = materialize(transitions.drop("pages", "total"), "link_shares")

    seed_scores = seeds.selectExpr(
        "host",
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, score)",
    )
    scores = seed_scores = materialize(
        seed_scores.filter("score > 0 AND host IS NOT NULL"), "seed_scores"
    )
    for step in range(1, 0 if transitions.isEmpty() else steps + 1):
        contributions = skew_join(transitions, scores, ["kind", "host"]).selectExpr(
            "next AS host", "kind", "score * share AS score"
        )
        scores = (
            contributions.union(seed_scores)
            .groupBy("host", "kind")
            .agg(F.sum("score").alias("score"))
        )
        if step % _STEPS_PER_TABLE == 0:
            scores = materialize(scores, "host_scores")
    # Round so that floating-point summation order across tasks doesn't flip a threshold comparison.
    totals = (
        f"round(sum(if(kind = '{kind}', score, 0)), 9) AS {kind}"
        for kind in ("trust", "distrust")
    )
    return scores.groupBy("host").agg(*map(expr, totals))


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.5,
    min_ratio: float = 3.0,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for each row of ``pages`` (page_id, url, html).

    The longest matching rule takes precedence, and block rules win ties. A page with no matching rule is blocked if its
    host's distrust is at least ``min_distrust`` and at least ``min_ratio`` times its trust. ``links`` defaults to the
    links extracted from the pages. Each host is seeded with the fractions of its pages that the rules allow and block;
    ``seeds`` supplies additional seeds.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null HTML has no links, and long
    HTML is not truncated. Ids do not affect the result, duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    url = col("url")
    page_rules = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    page_rules = page_rules.withColumn("rule", _longest_matching_rule(rules))
    verdict_fractions = (
        avg(col("rule.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    )
    rule_seeds = (
        page_rules.groupBy("host")
        .agg(*verdict_fractions)
        .toDF("host", "trust", "distrust")
    )
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(seeds.select(*rule_seeds.columns))
    )
    scores = materialize(
        propagate_trust(host_links(pages) if links is None else links, seeds),
        "host_verdicts",
    )

    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    fallback_verdict = when(
        (distrust >= min_distrust) & (distrust >= min_ratio * trust), BLOCK
    ).otherwise(ALLOW)
    return page_rules.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", fallback_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
