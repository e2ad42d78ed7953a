"""Detect benchmark contamination in a corpus, including items whose numbers, names and units were changed.

Items and documents are converted to templates, whose sliding windows are hashed and joined. Windows that match at the
same offset form an alignment. An alignment counts only if its slots are consistent: where the item repeats a value,
the document must repeat one too.

Three optimizations keep the join small without changing its result. A bounded-size Bloom filter discards windows that
occur in no item during the scan. Item and candidate passage templates are deduplicated before the join. Boilerplate
shared by many items, such as an instruction, is joined to one representative item instead of all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rolebook.llm.columns import (
    document_key,
    apply_per_row,
    apply_vectorized,
    whole_text,
)
from rolebook.llm.templates import SymbolSequence, encode_literal_and_template
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize

_TEMPLATE = "symbols: array<long>, slots: array<int>"
_MAX_FILTER_BITS = 27
_MIN_PLAIN_WORDS = 3
# Sentinel that wraps items that must span whole sentences, and passages that do. It never collides with a token id.
_FRAME = -1
_MULTIPLIER = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a document contains a benchmark item.

    Windows have ``window`` tokens, and a shorter item is a single window. Consistent alignments within one passage must
    cover ``min_match`` tokens of the item, or all of a shorter item, and each must cover three non-slot words.

    Patterns too generic to distinguish from ordinary prose must also span whole sentences or lines. This applies to
    templates that are shorter than ``min_match`` or have only one or two words, and to items under ``min_item`` tokens.
    Items under ``min_item`` tokens, and items whose template has no words, only match verbatim.

    Consistency is 1 if slot values map one-to-one, and decreases with every value that maps to more than one.
    A window that occurs in items more than ``common_uses`` times is treated as boilerplate. This affects performance
    only, not the result.
    """

    window: int = 8
    min_item: int = 5
    min_match: int = 13
    min_consistency: float = 0.8
    common_uses: int = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Flag each row of ``docs`` (doc_id, text) as ``contaminated`` if it contains a ``benchmark`` item (item_id, text).

    The best match is described by ``item_id``, the ``coverage`` of the item, whether the match is ``verbatim`` rather
    than template-only, and the passage's ``start`` and ``end`` in code points. Ties are broken by lowest item id, then
    earliest passage. Null and empty texts never match, on either side, and an empty benchmark flags nothing. Each row
    is checked on its full text, regardless of length or id, and duplicate rows are preserved. Other columns are
    ignored, and empty input gives empty output.
    """
    doc_keys, matches = _find_matches(docs, benchmark, rule)
    return doc_keys.join(matches, "document", "left").select(
        "document.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        "item_id",
        zeroifnull("coverage").alias("coverage"),
        "verbatim",
        "start",
        "end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, with all their columns."""
    _, matches = _find_matches(docs, benchmark, rule)
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed_docs.join(matches, "document", "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame]:
    """Return the ``document`` key of every row, and the best match of each contaminated document."""
    index = materialize(_build_item_windows(benchmark, rule), "item_windows")
    bloom = _Screen.of(index)
    hits = apply_vectorized(
        bloom.passages,
        f"array<struct<start: int, end: int, {_TEMPLATE}>>",
        whole_text(),
    )
    scanned = materialize(
        docs.select(document_key().alias("document"), hits.alias("passages")),
        "suspect_passages",
    )

    passages = scanned.select("document", inline("passages")).withColumn(
        "passage", xxhash64("symbols", "slots")
    )
    windows = _explode_windows(
        passages.select("passage", "symbols", "slots").distinct(),
        bloom.window_lengths(),
    )
    windows = materialize(windows, "passage_windows")
    verified = skew_join(
        passages.drop("symbols", "slots"),
        _find_best_matches(windows, index, rule),
        ["passage"],
    )
    best = verified.groupBy("document").agg(
        F.min(struct("match.*", "start", "end")).alias("best")
    )
    matches = best.selectExpr(
        "document",
        "-best.rank AS coverage",
        "NOT best.has_slots AS verbatim",
        "best.item_id",
        "best.start",
        "best.end",
    )
    return scanned.select("document"), materialize(matches, "benchmark_matches")


def _build_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def to_templates(text: str) -> list[tuple]:
        return [
            sequence.template(0, len(sequence.symbols))
            for sequence in encode_literal_and_template([text])
        ]

    items = (
        benchmark.select(
            "item_id",
            inline(
                apply_per_row(to_templates, f"array<struct<{_TEMPLATE}>>", whole_text())
            ),
        )
        .groupBy("symbols", "slots")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("has_slots", array_max("slots") > 0)
    )
    n_tokens = size("slots")
    n_words = expr("size(filter(slots, slot -> slot = 0))")
    has_slots = col("has_slots")
    items = items.filter((n_words > 0) & (~has_slots | (n_tokens >= rule.min_item)))
    is_generic = has_slots & (
        (n_tokens < rule.min_match) | (n_words < _MIN_PLAIN_WORDS)
    )
    items = items.withColumn("framed", is_generic | (n_tokens < rule.min_item))
    sentinels = {"symbols": f"array({_FRAME}L)", "slots": "array(0)"}
    items = items.withColumns(
        {
            name: expr(f"if(framed, {sentinel} || {name} || {sentinel}, {name})")
            for name, sentinel in sentinels.items()
        }
    )
    items = items.withColumns(
        {"item": xxhash64("symbols", "slots"), "tokens": n_tokens}
    )
    return _explode_windows(
        items, array(expr(f"if(framed, tokens, least(tokens, {rule.window}))"))
    )


def _has_enough_words(plain_words: Column, rule: MatchRule) -> Column:
    """Check for enough non-slot words, since a span of almost only slots would match any table of numbers."""
    return size(plain_words) >= least("tokens", lit(min(rule.window, _MIN_PLAIN_WORDS)))


def _explode_windows(templates: DataFrame, lengths: Column) -> DataFrame:
    """Return one row per window of the given lengths, with its hash ``window``, start index ``at`` and ``slots``."""
    with_length = templates.withColumn("length", explode(lengths.cast("array<int>")))
    hashes = apply_per_row(
        _window_hashes, "array<long>", with_length["symbols"], with_length["length"]
    )
    windows = with_length.select("*", posexplode(hashes).alias("at", "window"))
    return windows.withColumn("slots", expr("slice(slots, at + 1, length)")).drop(
        "symbols", "length"
    )


def _candidates(windows: DataFrame, index: DataFrame, rule: MatchRule) -> DataFrame:
    """Return candidate (passage, item) pairs that share a window. They include the best match of every passage.

    If a passage shares only common windows with a family of items, no member matches better than the family's
    representative (``head``), so common windows are joined to the representative only. A passage that also shares
    other windows with the representative could fail verification on those, so it is paired with the whole family.
    Common windows that contain only slots are skipped, since every match also has a window with a word.
    """
    counted = skew_join(index, index.groupBy("window").count(), ["window"])
    counted = counted.withColumn("common", col("count") > rule.common_uses)
    families = materialize(
        _find_family_representatives(counted.filter("common")), "family_heads"
    )
    lookup = counted.join(families, "item", "left").filter(
        "NOT common OR (item = head AND array_contains(slots, 0))"
    )
    lookup = lookup.select("window", "item", "common")
    hits = skew_join(
        windows.select("passage", "window").distinct(), lookup.distinct(), ["window"]
    )
    rare_hits = (
        hits.filter("NOT common").selectExpr("passage", "item AS head").distinct()
    )
    return (
        hits.select("passage", "item")
        .union(rare_hits.join(families, "head").select("passage", "item"))
        .distinct()
    )


def _find_family_representatives(common_windows: DataFrame) -> DataFrame:
    """Map each item to its family's representative (``head``), the member that would win a tie.

    A family is a group of items with the same common windows at the same relative offsets.
    """
    sort_key = struct("tokens", "has_slots", "item_id", "item").alias("claim")
    items = common_windows.groupBy(sort_key).agg(
        expr("sort_array(collect_list(struct(at, window, slots))) AS wording")
    )
    items = items.selectExpr(
        "claim",
        "xxhash64(transform(wording, w -> xxhash64(w.at - wording[0].at, w.window, w.slots))) AS family",
    )
    representatives = items.groupBy("family").agg(F.min("claim")["item"].alias("head"))
    return skew_join(items, representatives, ["family"]).select("claim.item", "head")


def _find_best_matches(
    windows: DataFrame, index: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the best ``match`` for each ``passage`` that contains an item."""
    pair_cols = ["passage", "item", "item_id", "tokens", "has_slots"]
    passage_windows = windows.withColumnsRenamed(
        {"at": "found_at", "slots": "found_slots"}
    )
    joined = (
        _candidates(windows, index, rule)
        .join(index, "item")
        .join(passage_windows, ["passage", "window"])
    )
    slot_pairs = posexplode(arrays_zip("slots", "found_slots")).alias("step", "filled")
    aligned = joined.select(
        *pair_cols, "at", expr("found_at - at AS offset"), slot_pairs
    )
    alignments = aligned.groupBy(*pair_cols, "offset").agg(
        expr("collect_set(at + step) AS covered"),
        expr("collect_set(at + step) FILTER (WHERE filled.slots = 0) AS plain_words"),
        expr("collect_set(filled) FILTER (WHERE filled.slots > 0) AS filled"),
    )
    alignments = alignments.filter(_has_enough_words(col("plain_words"), rule))
    # The mapping is one-to-one if each side has as many distinct values as there are distinct pairs.
    n_distinct = least(
        *(size(array_distinct(f"filled.{side}")) for side in ("slots", "found_slots"))
    )
    consistent = alignments.filter(n_distinct >= rule.min_consistency * size("filled"))
    coverage = (
        consistent.select(*pair_cols, explode("covered"))
        .distinct()
        .groupBy(*pair_cols)
        .count()
    )
    matched = coverage.filter(col("count") >= least("tokens", lit(rule.min_match)))
    return matched.groupBy("passage").agg(
        expr("min(struct(-count / tokens AS rank, has_slots, item_id)) AS match")
    )


def _window_hashes(symbols: np.ndarray | list[int], length: int) -> np.ndarray:
    return (
        np.correlate(symbols, _hash_multipliers(length))
        if len(symbols) >= length
        else _hash_multipliers(0)
    )


def _hash_multipliers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _MULTIPLIER))


@dataclass(frozen=True)
class _Screen:
    """A Bloom filter of at most 16 MiB over item windows. The two probes are a hash's top two ``width``-bit fields."""

    bits: np.ndarray
    width: int
    lengths: list[int]
    framed_lengths: list[int]

    @classmethod
    def of(cls, index: DataFrame) -> "_Screen":
        length_aggs = (
            expr(f"collect_set(size(slots)) FILTER (WHERE {cond})")
            for cond in ("NOT framed", "framed")
        )
        count, *lengths = index.agg(F.count("*"), *length_aggs).first()
        width = min(count.bit_length() + 10, _MAX_FILTER_BITS)
        probes = (
            shiftright("window", 64 - run * width).bitwiseAND(2**width - 1)
            for run in (1, 2)
        )
        set_bits = index.select(explode(array(*probes)).alias("bit"))
        words = (
            set_bits.groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .toArrow()
        )
        bits = np.zeros(2**width // 64, np.int64)
        bits[words[0].to_numpy()] = words[1].to_numpy()
        return cls(bits, width, *lengths)

    def window_lengths(self) -> Column:
        """Return the window lengths at which a passage's ``symbols`` can match an item."""
        is_framed = col("symbols")[0] == _FRAME
        return when(is_framed, array(size("symbols"))).otherwise(
            lit(self.lengths).cast("array<int>")
        )

    def passages(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's candidate passages: spans of windows that pass the filter, merged across gaps of up to
        one window, and spans of whole sentences that pass it, wrapped in sentinels."""
        results = [[] for _ in texts]
        for seq in encode_literal_and_template(texts):
            spans = []
            for text_idx, start, stop in sorted(self._hits(seq)):
                if (
                    spans
                    and spans[-1][0] == text_idx
                    and start - spans[-1][2] <= stop - start
                ):
                    spans[-1][2] = max(spans[-1][2], stop)
                else:
                    spans.append([text_idx, start, stop])
            for text_idx, start, stop in spans:
                results[text_idx].append(
                    (seq.starts[start], seq.ends[stop - 1], *seq.template(start, stop))
                )
            for start, stop in self._framed_hits(seq):
                symbols, slots = seq.template(start, stop)
                framed = [_FRAME, *symbols, _FRAME], [0, *slots, 0]
                results[seq.owners[start]].append(
                    (seq.starts[start], seq.ends[stop - 1], *framed)
                )
        return results

    def _framed_hits(self, seq: SymbolSequence) -> Iterator[tuple[int, int]]:
        for n_tokens in (length - 2 for length in self.framed_lengths):
            ends_sentence = seq.closes[n_tokens - 1 :]
            starts = np.flatnonzero(seq.opens[: len(ends_sentence)] & ends_sentence)
            starts = starts[seq.owners[starts] == seq.owners[starts + n_tokens - 1]]
            sentences = seq.symbols[starts[:, None] + np.arange(n_tokens)]
            hashes = np.pad(
                sentences, [(0, 0), (1, 1)], constant_values=_FRAME
            ) @ _hash_multipliers(n_tokens + 2)
            starts = starts[self._has(hashes, run=1) & self._has(hashes, run=2)]
            yield from zip(starts.tolist(), (starts + n_tokens).tolist())

    def _hits(self, seq: SymbolSequence) -> Iterator[tuple[int, int, int]]:
        for length in self.lengths:
            hashes = _window_hashes(seq.symbols, length)
            starts = np.flatnonzero(self._has(hashes, run=1))
            starts = starts[self._has(hashes[starts], run=2)]
            starts = starts[seq.owners[starts] == seq.owners[starts + length - 1]]
            yield from zip(
                seq.owners[starts].tolist(), starts.tolist(), (starts + length).tolist()
            )

    def _has(self, hashes: np.ndarray, run: int) -> np.ndarray:
        probes = (hashes >> (64 - run * self.width)) & (2**self.width - 1)
        return ((self.bits[probes >> 6] >> (probes & 63)) & 1).astype(bool)
