"""Detect credentials in text and distinguish live secrets from examples by how widely they occur in the corpus."""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rolebook.llm.columns import (
    make_arrow_udf,
    document_key,
    apply_per_row,
    replace_ranges,
    whole_text,
)
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize


class Detector(NamedTuple):
    """A regex rule for one kind of secret.

    The capture group of ``pattern`` is a candidate if it has at least ``min_chars`` characters. Candidates from base
    detectors are always reported.
    """

    kind: str
    pattern: str
    min_chars: int
    is_base: bool = False


# Publicly documented credential formats, ordered from highest to lowest confidence.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16, True),
    Detector("hex", r"([0-9a-f]{32,})", 32, True),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        32,
    ),
    Detector(
        "prefixed",
        r"\b((?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_.-]*[A-Za-z0-9])",
        20,
    ),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 6),
    Detector("random", r"([A-Za-z0-9+_]{20,}=*)", 20),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_base)

# Keywords that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    r"changeme|dummy|example|placeholder|redacted|sample|your[_-]|x{5}", re.IGNORECASE
)
# False-positive filters: prefixes of non-secret digests, and source code identifiers.
_DIGEST_PREFIX_PATTERN = re.compile(
    r"(?i)\b(?:blob|checksum|commits?|digest|etag|md5|revision|sha-?\d*|tree)\W{1,4}\Z"
)
_IDENTIFIER_PATTERN = re.compile(r"_*[A-Za-z][a-z]*(?:[._]+[A-Za-z]+)+")
_CONTEXT_CHARS = 16
_MIN_BITS_PER_CHAR = 2.0
_CHARACTER_RUN_PATTERN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
_CANDIDATES_SCHEMA = "array<struct<start: int, detector: int, end: int, digest: binary, looks_live: boolean>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the minimum counts of both for a value to be classified as an example.

    Repository names are scoped to their owner. Null counts as a distinct owner or repository.
    """

    owner: str
    repository: str
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig, whole_matches: bool = False
) -> DataFrame:
    """Return doc_id and ``secrets`` for each row of ``docs``, with secrets sorted by start, then ``DETECTORS`` order.

    Each secret has a kind, start and end offsets in code points (end exclusive), the number of ``owners`` and
    ``repositories`` with the same value, and a ``status``. The status is ``example`` if the value is widely copied,
    ``placeholder`` if it does not look real or its context indicates a checksum, commit or code expression, and
    ``live`` otherwise. Base kinds are always reported. Other kinds are reported only for live values that are not
    already covered by a higher-confidence detector.

    By default, a span covers only the value. With ``whole_matches``, spans of base kinds cover the full regex match, so
    an assignment's span starts at the key name.

    Null and empty texts produce an empty list, and long texts are scanned in full. Ids do not affect detection.
    Duplicate rows are preserved but do not inflate counts. Other columns are ignored, and empty input produces empty
    output. Secret values are stored and shuffled only as digests.
    """
    scanned = materialize(
        _scan_candidates(docs, ownership, whole_matches).drop("row"),
        "secret_candidates",
    )
    classified = skew_join(
        scanned.select("document"),
        _classify_candidates(scanned, ownership),
        ["document"],
        "left",
    )
    return classified.select(
        "document.doc_id", coalesce("secrets", array()).alias("secrets")
    )


def mask_live_secrets(
    docs: DataFrame, ownership: OwnershipConfig, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace live secrets (see :func:`find_secrets`) in ``text`` with ``mask``, preserving all rows and columns.

    Only rows with a candidate are shuffled. The rest are read a second time and passed through unchanged.
    """
    scanned = _scan_candidates(docs, ownership)
    flagged = materialize(scanned.filter("size(candidates) > 0"), "suspect_documents")
    classified = skew_join(
        flagged.select("document", "row"),
        _classify_candidates(flagged, ownership),
        ["document"],
        "left",
    )
    live = F.filter("secrets", lambda secret: secret["status"] == "live")
    masked = classified.select(
        col("row")
        .withField("text", replace_ranges(col("row.text"), live, mask))
        .alias("row")
    )
    return (
        scanned.filter("size(candidates) = 0")
        .select("row.*")
        .union(masked.select("row.*"))
    )


def _scan_candidates(
    docs: DataFrame, ownership: OwnershipConfig, whole_matches: bool = False
) -> DataFrame:
    find_candidates = partial(_candidates, whole_matches=whole_matches)
    return docs.select(
        struct("*").alias("row"),
        document_key().alias("document"),
        xxhash64(ownership.owner).alias("owner"),
        xxhash64(ownership.repository).alias("repository"),
        apply_per_row(
            find_candidates, _CANDIDATES_SCHEMA, _prefilter_texts(whole_text())
        ).alias("candidates"),
    )


def _classify_candidates(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Classify candidates and return the ``secrets`` of each ``document`` that has at least one to report."""
    candidates = scanned.select("document", "owner", "repository", inline("candidates"))
    repo_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = repo_counts.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    is_example = expr(
        f"owners >= {ownership.example_owners} AND repositories >= {ownership.example_repositories}"
    )
    status = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    kind = get(lit([detector.kind for detector in DETECTORS]), "detector")
    classified = skew_join(candidates, digest_counts, ["digest"]).withColumns(
        {"status": status, "kind": kind}
    )
    reported = classified.filter(
        col("kind").isin(*BASE_KINDS) | (col("status") == "live")
    )

    secret = struct("kind", "start", "end", "status", "owners", "repositories").alias(
        "secret"
    )
    sorted_secrets = sort_array(collect_set(struct("start", "detector", secret)))
    return reported.groupBy("document").agg(sorted_secrets["secret"].alias("secrets"))


def _prefilter_texts(text: Column) -> Column:
    """Replace texts that match no detector with an empty string, using a single regex pass per Arrow batch."""
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)

    def prefilter_batch(texts: pa.Array) -> pa.Array:
        return pc.if_else(pc.match_substring_regex(texts, combined_pattern), texts, "")

    # Mark as nondeterministic, or Spark inlines the scan into downstream filters and runs two Python workers per task.
    return make_arrow_udf(prefilter_batch, "string").asNondeterministic()(text)


def _candidates(text: str, whole_matches: bool) -> list[tuple]:
    candidates, covered = [], bytearray(len(text))
    for index, (kind, pattern, min_chars, is_base) in enumerate(
        DETECTORS if text else ()
    ):
        for match in re.finditer(pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) < min_chars or kind == "random" and not _looks_random(value):
                continue
            if is_base or not all(covered[start:end]):
                span_start = match.start() if whole_matches and is_base else start
                candidates.append(
                    (
                        span_start,
                        index,
                        end,
                        hashlib.sha256(value.encode()).digest()[:16],
                        _looks_live(match),
                    )
                )
                covered[start:end] = b"\1" * len(value)
    return candidates


def _looks_random(value: str) -> bool:
    """Check whether ``value`` mixes digits and both cases, switching far more often than words and identifiers do."""
    has_all_classes = all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return has_all_classes and len(_CHARACTER_RUN_PATTERN.findall(value)) >= 0.45 * len(
        value
    )


def _looks_live(match: re.Match) -> bool:
    value, (start, end) = match[1], match.span(1)
    before = match.string[max(start - _CONTEXT_CHARS, 0) : start]
    after = match.string[end : end + 1]
    is_code = after in ("(", "[") or (
        before.endswith(" = ") and _IDENTIFIER_PATTERN.fullmatch(value)
    )
    if (
        is_code
        or _DIGEST_PREFIX_PATTERN.search(before)
        or _PLACEHOLDER_PATTERN.search(value)
    ):
        return False
    entropy = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    return entropy >= _MIN_BITS_PER_CHAR * len(value)
