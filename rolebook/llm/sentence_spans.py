"""Remove duplicate passages from a corpus by hashing sliding windows of consecutive sentences."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import itemgetter, not_

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    col,
    collect_set,
    inline_outer,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from rolebook.functions.frames import union_all
from rolebook.llm.columns import document_key, apply_per_row, replace_ranges, whole_text
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize

_SENTENCE_END_PATTERN = re.compile(r"""(?:[.!?]["')\]]*\s|[\n。！？])\s*""")
# Chinese and Japanese have no spaces, so each ideograph or kana, with its trailing punctuation, counts as a word.
_IDEOGRAPH_RANGES = (
    r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_IDEOGRAPH_PATTERN = re.compile(f"[{_IDEOGRAPH_RANGES}]")
_WORD_PATTERN = re.compile(rf"[^\s{_IDEOGRAPH_RANGES}]+|[{_IDEOGRAPH_RANGES}][^\w\s]*")
_RANGES_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanRule:
    """Settings for extracting spans from a text. Matching ignores case and normalizes whitespace.

    Every window of ``sentences`` consecutive sentences is a span. To also detect unpunctuated text and passages pasted
    mid-sentence, sentences are split into chunks of at most ``max_sentence_words`` words. Chunk boundaries are
    content-defined (chosen by word hash), so they are the same in every copy. Starting at each chunk, the shortest
    window with at least ``sentences`` chunks and ``words`` words is also a span.

    The chunk boundaries of two copies align after at most ``max_sentence_words`` words, and by default a chunk span has
    at most three times that many. Any duplicate of over 48 words therefore contains a full span, wherever it is pasted.

    A span with fewer than ``words`` words is *brief*. Brief spans often recur in unrelated texts ("Yes. No. Thanks."),
    so if all duplicates in a text are brief, they are kept unless they cover at least ``brief_share`` of its characters.
    """

    sentences: int = 3
    words: int = 20
    max_sentence_words: int = 12
    brief_share: float = 0.5

    def split(self, text: str) -> Iterator[tuple[int, list[str], bool]]:
        """Yield each chunk's start offset, its words, and whether it starts a sentence."""
        max_words = self.max_sentence_words
        tokenize = (
            _WORD_PATTERN.findall if _IDEOGRAPH_PATTERN.search(text) else str.split
        )
        for start, end in pairwise(
            [
                0,
                *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text)),
                len(text),
            ]
        ):
            words = tokenize(sentence := text[start:end].lower())
            if len(words) > max_words:
                boundaries = _content_defined_boundaries(words, max_words)
                chunks = [
                    words[first:stop]
                    for first, stop in pairwise([*boundaries, len(words)])
                ]
                if len(sentence) == end - start and sentence.startswith(
                    " ".join(words)
                ):
                    starts = accumulate(
                        (len(" ".join(chunk)) + 1 for chunk in chunks), initial=start
                    )
                else:
                    starts = itemgetter(*boundaries)(
                        [
                            word.start()
                            for word in _WORD_PATTERN.finditer(text, start, end)
                        ]
                    )
                yield from zip(starts, chunks, map(not_, boundaries))
            elif words:
                yield start, words, True

    def spans(self, text: str) -> list[tuple[int | None, int, int, bool]]:
        """Return each span's 64-bit hash, start, end (including trailing whitespace), and whether it is brief.

        Duplicates within the same text need no corpus lookup, so they are returned as merged ranges with a null hash.
        """
        chunks = list(self.split(text))
        starts = [*(start for start, _, _ in chunks), len(text)]
        normalized_chunks = [" ".join(words).encode() for _, words, _ in chunks]
        first_seen, duplicates = {}, {False: [], True: []}
        for first, stop, is_brief in self._runs(chunks):
            span_hash = (
                xxhash.xxh3_64_intdigest(b" ".join(normalized_chunks[first:stop]))
                - 2**63
            )
            if span_hash in first_seen:
                duplicates[is_brief].append((starts[first], starts[stop]))
            else:
                first_seen[span_hash] = span_hash, starts[first], starts[stop], is_brief
        local_duplicates = (
            (None, *merged, is_brief)
            for is_brief, ranges in duplicates.items()
            for merged in _merge_ranges(ranges)
        )
        return [*first_seen.values(), *local_duplicates]

    def _runs(
        self, chunks: list[tuple[int, list[str], bool]]
    ) -> list[tuple[int, int, bool]]:
        """Return the spans as sorted ranges of chunk indices, each with a flag for whether it is brief.

        Sentence spans that are fully covered by chunk spans are omitted, since those chunk spans match wherever they do.
        """
        word_offsets = [0, *accumulate(len(words) for _, words, _ in chunks)]
        stops = [
            bisect_left(word_offsets, offset + self.words, first + self.sentences)
            for first, offset in enumerate(word_offsets[:-1])
        ]
        sentence_bounds = [
            *(
                index
                for index, (_, _, starts_sentence) in enumerate(chunks)
                if starts_sentence
            ),
            len(chunks),
        ]
        chunk_spans = [
            (first, stop, False)
            for first, stop in enumerate(stops)
            if stop <= len(chunks)
        ]
        sentence_spans = [
            (first, stop, word_offsets[stop] - word_offsets[first] < self.words)
            for first, stop in zip(sentence_bounds, sentence_bounds[self.sentences :])
            if stop not in stops[first:stop]
        ]
        return sorted(chunk_spans + sentence_spans)


def repeated_ranges(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return one row per ``document`` that contains previously seen spans, with the sorted, disjoint ``ranges`` they
    cover and whether all of them are ``brief``."""
    span_array = apply_per_row(
        rule.spans,
        "array<struct<span: long, start: int, end: int, brief: boolean>>",
        whole_text(),
    )
    spans = docs.select(document_key().alias("document"), span_array.alias("spans"))
    spans = materialize(
        spans.select("document.*", inline_outer("spans")), "sentence_spans"
    )
    hashed_spans = spans.filter("span IS NOT NULL")
    doc_key = struct("no_id", "doc_id", "text_hash")

    # Most spans are unique, so count by hash alone first and compare document keys only for the shared ones.
    shared_spans = skew_join(
        hashed_spans,
        hashed_spans.groupBy("span").count().filter("count > 1"),
        ["span"],
        "left_semi",
    )
    shared_spans = materialize(shared_spans, "shared_spans")
    duplicates = skew_join(
        shared_spans,
        shared_spans.groupBy("span").agg(F.min(doc_key).alias("first")),
        ["span"],
    )
    duplicates = union_all(
        [
            duplicates.filter(doc_key > col("first")),
            spans.filter("span IS NULL AND start IS NOT NULL"),
        ]
    )

    ranges_by_doc = duplicates.groupBy(doc_key.alias("document")).agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges"),
        bool_and("brief").alias("brief"),
    )
    return ranges_by_doc.withColumn("ranges", _merge_ranges_column(col("ranges")))


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return doc_id, the deduplicated ``text``, ``removed_chars`` and the ``removed`` ranges for each row of ``docs``.

    A sentence is removed if it is covered by a span that also occurs in a document with a lower id, or earlier in the
    same document. Ranges are end-exclusive code point offsets into the original text. Null texts, empty texts and texts
    shorter than one span are unchanged; a full duplicate of any length becomes empty. Null ids sort last, and ties on
    id are broken by text hash. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select(document_key().alias("document"), "text")
    keyed_docs = keyed_docs.join(
        materialize(repeated_ranges(docs, rule), "repeated_ranges"), "document", "left"
    )
    should_remove = ~col("brief") | (
        _total_range_length(col("ranges")) >= rule.brief_share * length("text")
    )
    removed = when(should_remove, col("ranges")).otherwise(array().cast(_RANGES_SCHEMA))
    return keyed_docs.select(
        "document.doc_id",
        replace_ranges(col("text"), removed, "").alias("text"),
        _total_range_length(removed).alias("removed_chars"),
        removed.alias("removed"),
    )


def _total_range_length(ranges: Column) -> Column:
    return aggregate(ranges, lit(0), lambda acc, x: acc + x["end"] - x["start"])


def _content_defined_boundaries(words: list[str], window_size: int) -> list[int]:
    """Return 0 and the index of the minimum-hash word in each sliding window, excluding the first word."""
    hashes = list(map(xxhash.xxh32_intdigest, map(str.encode, words)))
    boundaries = [0]
    min_hash = 0
    for last in range(window_size, len(hashes)):
        if boundaries[-1] <= last - window_size or hashes[last] < min_hash:
            first = last - window_size + 1
            boundaries.append(
                hashes.index(min_hash := min(hashes[first : last + 1]), first)
            )
    return boundaries


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _merge_ranges_column(ranges: Column) -> Column:
    return apply_per_row(
        lambda starts, ends: _merge_ranges(list(zip(starts, ends))),
        _RANGES_SCHEMA,
        ranges["start"],
        ranges["end"],
    )
