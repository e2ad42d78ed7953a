"""Diff document versions using invertible Bloom lookup tables (IBLTs) of paragraph digests as fingerprints.

A sketch has three rows of cells. Each paragraph is added to one cell per row as a 128-bit entry that packs a count of
one, its digest and a checksum. Subtracting two sketches cancels all paragraphs common to both texts. The remainder is
decoded by peeling: a cell with a single entry reveals that entry, and removing it from its other cells exposes more.
The required sketch size therefore depends on the difference between two versions, not on the document size.
"""

import base64
import re
import struct
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame

from rolebook.llm.columns import apply_per_row, whole_text

_SKETCH_DEPTH = 3
_CELL_BYTES = 16
_MODULUS = 2 ** (8 * _CELL_BYTES)
_DIFF_SCHEMA = (
    "struct<likeness: double, removed: array<string>, added: array<string>, width: int>"
)

# The packed value that a paragraph adds to its cells, followed by one hash per row that selects the cell.
_Entry = tuple[int, int, int, int]


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches with ``width`` cells per row, which decode about 2 * ``width`` changed paragraphs.

    A paragraph is a non-blank line with surrounding whitespace stripped. Long lines are split at the first sentence end
    after every ``paragraph_chars`` characters, so that text without line breaks can still match partially. Each
    occurrence of a repeated paragraph is counted, and paragraph order is ignored. Null text is treated as empty.
    """

    width: int = 8
    paragraph_chars: int = 256

    def paragraphs(self, text: str) -> dict[str, str]:
        """Return the text's paragraphs keyed by hex digest, for looking up the digests reported in a diff."""
        raw_paragraphs = re.findall(
            rf"\S(?:.{{{self.paragraph_chars}}}.*?[.!?](?=\s)|.*)", text
        )
        by_digest, repeat_counts = {}, {}
        for paragraph in map(str.rstrip, raw_paragraphs):
            repeat_counts[paragraph] = occurrence = repeat_counts.get(paragraph, -1) + 1
            by_digest[xxhash.xxh3_64_hexdigest(paragraph.encode(), occurrence)] = (
                paragraph
            )
        return by_digest

    def compare(self, text: str, *versions: str) -> tuple[list[str], list[tuple]]:
        """Return the fingerprints of a text and its versions, and the diff from the text to each version."""
        base_entries, *version_entries = (
            [_make_entry(int(digest, 16)) for digest in self.paragraphs(doc)]
            for doc in (text, *versions)
        )
        sketches = [
            _build_sketch(entries, self.width)
            for entries in (base_entries, *version_entries)
        ]
        diffs = []
        for entries, sketch in zip(version_entries, sketches[1:]):
            width = self.width
            diff = _difference(sketches[0], sketch)
            while diff is None:
                width *= 2
                diff = _difference(
                    _build_sketch(base_entries, width), _build_sketch(entries, width)
                )
            diffs.append(diff)
        return [_encode_sketch(sketch) for sketch in sketches], diffs


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the diff described in :func:`compare_versions` using only two stored fingerprints.

    Returns null if either is null, if their widths differ, or if the diff is too large to decode at that width.
    """

    def compute_diff(old_encoded: str | None, new_encoded: str | None) -> tuple | None:
        is_comparable = (
            old_encoded and new_encoded and len(old_encoded) == len(new_encoded)
        )
        return (
            _difference(_decode_sketch(old_encoded), _decode_sketch(new_encoded))
            if is_comparable
            else None
        )

    return apply_per_row(compute_diff, _DIFF_SCHEMA, old, new)


def compare_versions(
    docs: DataFrame, *versions: str, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Add the ``fingerprint`` of each ``text`` to ``docs``, along with its diff against each column in ``versions``.

    A fingerprint is the Base64-encoded sketch; it is deterministic and has a fixed size. A diff contains the sorted
    digests of the ``removed`` and ``added`` paragraphs, and ``likeness``, the Jaccard similarity of the two texts'
    paragraphs (1 if neither has any). If peeling fails, it is retried with both texts sketched at twice the ``width``,
    so a diff is always produced, regardless of text length.

    Each version ``v`` adds the columns ``v_fingerprint`` and ``v_difference``, overwriting any with the same names.
    Rows are processed independently with no shuffle, so duplicates are preserved and empty input produces empty output.
    """
    result_schema = f"fingerprints array<string>, differences array<{_DIFF_SCHEMA}>"
    comparison = apply_per_row(
        sketcher.compare, result_schema, *map(whole_text, ("text", *versions))
    )
    columns = {"fingerprint": comparison["fingerprints"][0]}
    for index, version in enumerate(versions):
        columns[f"{version}_fingerprint"] = comparison["fingerprints"][index + 1]
        columns[f"{version}_difference"] = comparison["differences"][index]
    return docs.withColumns(columns)


def _make_entry(digest: int) -> _Entry:
    checksum, hash1, hash2, hash3 = struct.unpack(
        ">4I", xxhash.xxh3_128_digest(digest.to_bytes(8))
    )
    return checksum << 96 | digest << 32 | 1, hash1, hash2, hash3


def _cell_indices(entry: _Entry, width: int) -> tuple[int, int, int]:
    return entry[1] % width, width + entry[2] % width, 2 * width + entry[3] % width


def _build_sketch(entries: list[_Entry], width: int) -> list[int]:
    cells = [0] * (_SKETCH_DEPTH * width)
    for entry in entries:
        for index in _cell_indices(entry, width):
            cells[index] += entry[0]
    return cells


def _difference(old: list[int], new: list[int]) -> tuple | None:
    """Subtract two sketches and decode the result by peeling. Return None if cells with multiple entries remain."""
    width = len(old) // _SKETCH_DEPTH
    cells = [(left - right) % _MODULUS for left, right in zip(old, new)]
    digests_by_sign = {1: [], -1: []}
    pending = [
        index
        for index, cell in enumerate(cells)
        if _cell_entry_count(cell) in digests_by_sign
    ]
    # Each valid entry permanently empties a cell, which bounds the loop even if a checksum matches by chance.
    while pending and len(digests_by_sign[1]) + len(digests_by_sign[-1]) < len(cells):
        cell = cells[pending.pop()]
        if (sign := _cell_entry_count(cell)) not in digests_by_sign:
            continue
        packed_value = sign * cell % _MODULUS
        entry = _make_entry(digest := (packed_value >> 32) % 2**64)
        if entry[0] == packed_value:
            digests_by_sign[sign].append(f"{digest:016x}")
            for index in _cell_indices(entry, width):
                cells[index] = (cells[index] - cell) % _MODULUS
                if _cell_entry_count(cells[index]) in digests_by_sign:
                    pending.append(index)
    if any(cells):
        return None
    removed = sorted(digests_by_sign[1])
    added = sorted(digests_by_sign[-1])
    old_count = sum(old[:width]) % 2**32
    return (
        (
            (old_count - len(removed)) / (old_count + len(added))
            if old_count or added
            else 1.0
        ),
        removed,
        added,
        width,
    )


def _cell_entry_count(cell: int) -> int:
    """Return a cell's signed entry count. Only valid for counts of -1 or more."""
    return ((cell + 1) & 0xFFFFFFFF) - 1


def _encode_sketch(cells: list[int]) -> str:
    return base64.b64encode(
        b"".join((cell % _MODULUS).to_bytes(_CELL_BYTES) for cell in cells)
    ).decode()


def _decode_sketch(fingerprint: str) -> list[int]:
    packed = base64.b64decode(fingerprint)
    return [
        int.from_bytes(packed[offset : offset + _CELL_BYTES])
        for offset in range(0, len(packed), _CELL_BYTES)
    ]
