"""Vectorized kernels that run on executors over bounded-size Arrow batches."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rebatch(
    batches: Iterable[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= rows_per_block:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, rows_per_block)
            buffer = table.slice(rows_per_block).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def distinct_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def compressed_ranges(
    batches: Iterable[pa.RecordBatch],
    cuts: pa.Table,
    carried: list[str],
    rows_per_block: int,
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block at the sorted ``cuts``, serializing ``carried`` columns to Parquet by ``range_no``."""
    for block in _rebatch(batches, rows_per_block):
        keys = block.select(cuts.column_names)
        block = block.select(carried).combine_chunks()
        keys = pa.concat_tables([keys, cuts.cast(keys.schema)]).combine_chunks()
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in cuts.column_names]
        ).to_numpy()
        for range_no, indices in enumerate(
            np.split(order, np.flatnonzero(order >= len(block)))
        ):
            if len(indices := np.sort(indices[indices < len(block)])):
                yield pa.record_batch(
                    {
                        "range_no": np.int32([range_no]),
                        "rows": [_serialize_compressed(block.take(indices))],
                    }
                )


def _serialize_compressed(table: pa.Table) -> bytes:
    encodings = {
        column.name: (
            "BYTE_STREAM_SPLIT"
            if pa.types.is_primitive(column.type)
            else "DELTA_LENGTH_BYTE_ARRAY"
        )
        for column in table.schema
    }
    sink = pa.BufferOutputStream()
    codec = {"compression": "zstd", "compression_level": 3}
    pq.write_table(
        table,
        sink,
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        **codec,
    )
    return sink.getvalue().to_pybytes()


def decompressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of :func:`compressed_ranges` back into record batches."""
    for batch in batches:
        for payload in batch["rows"]:
            yield from pq.ParquetFile(payload.as_buffer()).iter_batches(
                10_000, use_threads=False
            )


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def local_roots(
    batches: Iterable[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to its component's min-rank node, within each block of edges (high, low, high_rank, low_rank)."""
    for edges in _rebatch(batches, rows_per_block):
        encoded = pa.concat_arrays(
            [*edges["high"].chunks, *edges["low"].chunks]
        ).dictionary_encode()
        nodes = encoded.dictionary
        endpoints = encoded.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[endpoints] = np.concatenate([edges["high_rank"], edges["low_rank"]])
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        roots = rank_order[
            min_component_labels(*np.split(positions[endpoints], 2), len(nodes))[
                positions
            ]
        ]
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _multi_source_bfs(
    src: np.ndarray, dst: np.ndarray, seeds: np.ndarray, labels: np.ndarray
) -> tuple[
    np.ndarray,
    np.ndarray,
]:
    """Return each vertex's distance to the nearest seed and that seed's label, breaking ties by smallest label."""
    tails, heads = np.r_[src, dst], np.r_[dst, src]
    heads = heads[np.argsort(tails)]
    degrees = np.bincount(tails)
    end_offsets = np.cumsum(degrees)
    distances = np.full(len(degrees), -1, np.int32)
    nearest_labels = np.full(len(degrees), len(labels))
    np.minimum.at(nearest_labels, seeds, labels)
    frontier, depth = np.unique(seeds), 0
    while len(frontier):
        distances[frontier] = depth
        fan_out = degrees[frontier]
        neighbours = heads[
            np.arange(fan_out.sum())
            + np.repeat(end_offsets[frontier] - np.cumsum(fan_out), fan_out)
        ]
        is_unvisited = distances[neighbours] < 0
        np.minimum.at(
            nearest_labels,
            neighbours[is_unvisited],
            np.repeat(nearest_labels[frontier], fan_out)[is_unvisited],
        )
        frontier = np.unique(neighbours[is_unvisited])
        depth = depth + 1
    return distances, nearest_labels


def local_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's hop count to the nearest seed, along with that seed's origin.

    Each input row is a complete connected component, with ``groups`` of nodes and seeds in ``starts`` (node, origin).
    """
    for batch in batches:
        groups = batch["groups"].flatten()
        seeds = batch["starts"].flatten()
        nodes = groups.flatten().unique()
        origins = seeds.field("origin").unique().sort()
        # The graph is bipartite, with each group a vertex linked to its members, so one hop is two edges.
        distances, nearest_labels = _multi_source_bfs(
            pc.index_in(groups.flatten(), nodes).to_numpy(),
            len(nodes) + np.repeat(np.arange(len(groups)), groups.value_lengths()),
            pc.index_in(seeds.field("node"), nodes).to_numpy(),
            pc.index_in(seeds.field("origin"), origins).to_numpy(),
        )
        node_slice = slice(len(nodes))
        yield pa.record_batch(
            {
                "node": nodes,
                "hops": distances[node_slice] // 2,
                "origin": origins.take(nearest_labels[node_slice]),
            }
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def deletion_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's polynomial hash followed by the hash of each single-character deletion, in linear time."""
    # Prepend a zero-valued sentinel to each text to reserve a slot for the full-text hash.
    padded = [f" {text or ''}" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded], np.int64)
    offsets = np.r_[0, np.cumsum(lengths)]
    starts = np.repeat(offsets[:-1], lengths)
    ends = np.repeat(offsets[1:], lengths)
    char_hashes = _splitmix64(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32) + np.uint64(1)
    )
    char_hashes[offsets[:-1]] = 0

    powers = np.cumprod(
        np.full(lengths.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64)
    )
    positions = np.arange(len(char_hashes)) - starts
    prefix_sums, shifted_sums = (
        np.insert(np.cumsum(char_hashes * powers[positions + shift]), 0, 0)
        for shift in (1, 0)
    )
    hashes = (
        prefix_sums[:-1] - prefix_sums[starts] + shifted_sums[ends] - shifted_sums[1:]
    )
    hashes[offsets[:-1]] = np.diff(prefix_sums[offsets])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def _byte_bigrams(groups: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all byte bigrams, each packed into an integer with its text's group id, and the bigram count per text."""
    lengths = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.int32)
    bigrams = np.delete(data[:-1] << 8 | data[1:], np.cumsum(lengths)[:-1] - 1)
    return np.repeat(groups.to_numpy(), lengths - 1) << 16 | bigrams, lengths - 1


def count_byte_pairs(
    batches: Iterable[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    """Count byte bigrams per group. Each input row is a group id and a binary text of at least two bytes."""
    counts = np.zeros(groups << 16, np.int64)
    for batch in batches:
        counts += np.bincount(_byte_bigrams(*batch.columns)[0], minlength=len(counts))
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})


def mean_byte_bigram_scores(
    score_table: np.ndarray, groups: pa.Array, texts: pa.Array
) -> pa.Array:
    """Return each text's mean bigram score, looking up its packed bigram ids in ``score_table``."""
    bigrams, counts = _byte_bigrams(groups, texts)
    return pa.array(
        np.add.reduceat(score_table[bigrams], np.cumsum(counts) - counts) / counts
    )


def trigram_signatures(
    batches: Iterable[pa.RecordBatch], bands: int, hashes_per_band: int
) -> Iterator[pa.RecordBatch]:
    """Compute signatures for each ``form`` of at least three characters: MinHash LSH ``buckets`` (one per band), the
    ``size`` of its trigram set, and a ``parity`` bitmask in which each distinct trigram flips one bit.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=(bands, hashes_per_band), dtype=np.uint32
        )
        | 1
    )
    # Small blocks keep the trigrams in the CPU cache across the hundreds of hashing passes.
    for block in _rebatch(batches, 2000):
        texts = block["form"].combine_chunks()
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        row_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
        is_same_row = row_ids[:-2] == row_ids[2:]
        trigrams = _splitmix64(
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        )[is_same_row]
        row_ids = row_ids[2:][is_same_row]
        trigrams = trigrams[np.lexsort((trigrams, row_ids))]
        is_distinct = np.r_[
            True, (trigrams[1:] != trigrams[:-1]) | (row_ids[1:] != row_ids[:-1])
        ]
        trigrams = trigrams[is_distinct]
        sizes = np.bincount(row_ids[is_distinct])
        starts = np.cumsum(sizes) - sizes
        low_bits = trigrams.astype(np.uint32)

        buckets = np.empty((len(texts), bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            bucket = np.full(len(texts), band, np.uint64)
            for multiplier in band_multipliers:
                bucket = bucket * 0x9E3779B97F4A7C15 + np.minimum.reduceat(
                    low_bits * multiplier, starts
                )
            buckets[:, band] = bucket
        offsets = np.arange(0, buckets.size + 1, bands, dtype=np.int32)
        yield pa.record_batch(
            {
                "form": texts,
                "buckets": pa.ListArray.from_arrays(
                    offsets, buckets.ravel().view(np.int64)
                ),
                "size": sizes.astype(np.int32),
                "parity": np.bitwise_xor.reduceat(1 << (trigrams >> 58), starts).view(
                    np.int64
                ),
            }
        )
