"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards, so each shard has the
corpus's length distribution, and each is packed by :mod:`rolebook.llm.bin_completion`. Sharding costs less than one
extra sequence per shard. The search only uses lengths; the token ids stay on disk until they are needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rolebook.llm.bin_completion import pack_lengths
from rolebook.llm.columns import make_arrow_udf, whole_text
from rolebook.llm.tokens import ID_TYPE, Encoder
from rolebook.workspace import materialize

_PIECE_KEY = ["row_no", "piece"]


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row of ``docs`` (doc_id, text), append ``eos_id`` and split into pieces of ``capacity`` tokens.

    Splits are measured from the end, so only piece 0 can be shorter. Returns doc_id, ``row_no`` (a unique id per input
    row), ``piece``, its ``start`` in the document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text yields only the EOS token, and long texts are never truncated. Special token strings
    are encoded as ordinary text. Rows with null or duplicate ids are processed normally, empty input gives empty
    output, and other columns are ignored.
    """
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    max_bytes = capacity * ID_TYPE.itemsize
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_json}
    )

    def encode_pieces(texts: pa.Array) -> pa.Array:
        if "encoder" not in (state := broadcast_state.value):
            state["encoder"] = Encoder(state["tokenizer"])
        with_eos = (
            b"".join([ids, eos_bytes]) for ids in state["encoder"].encode(texts)
        )
        pieces = (
            [
                ids[max(end - max_bytes, 0) : end]
                for end in range(len(ids), 0, -max_bytes)
            ][::-1]
            for ids in with_eos
        )
        return pa.array(pieces, pa.list_(pa.binary()))

    encoded = docs.select(
        "doc_id",
        make_arrow_udf(encode_pieces, "array<binary>")(whole_text()).alias("pieces"),
    )
    numbered = encoded.withColumns(
        {
            "row_no": monotonically_increasing_id(),
            "shortfall": max_bytes - length(col("pieces")[0]),
        }
    )
    pieces = numbered.select(
        "doc_id", "row_no", "shortfall", posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        *_PIECE_KEY,
        f"greatest(piece * {max_bytes}L - shortfall, 0) DIV {ID_TYPE.itemsize} AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )
    return materialize(pieces, "token_pieces")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 100_000,
    backtrack_steps: int = 20_000,
) -> DataFrame:
    """Assign each row of :func:`tokenize_and_split` a ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Each shard holds about ``shard_pieces`` pieces and never uses more sequences than best-fit packing would. Its search
    may backtrack for ``backtrack_steps`` steps; ``is_optimal`` indicates whether it proved the sequence count minimal.
    Among pieces of equal length, earlier rows go to earlier sequences. Existing columns with these three names are
    replaced.
    """
    n_shards = pieces.count() // shard_pieces + 1

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in ("length", *_PIECE_KEY)])
        counts = np.bincount(shard["length"], minlength=capacity + 1)
        if counts[0] or len(counts) > capacity + 1:
            raise ValueError(f"pieces must have from 1 to {capacity} tokens")
        bins, is_optimal = pack_lengths(counts.tolist(), backtrack_steps)
        lengths = np.concatenate(bins)
        bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        starts = np.cumsum(lengths) - lengths
        offsets = starts - starts[np.searchsorted(bin_ids, bin_ids)]
        by_length = np.argsort(lengths, kind="stable")
        return pa.table(
            {
                **{name: shard[name] for name in _PIECE_KEY},
                "sequence_id": bin_ids[by_length] * n_shards + key[0].as_py(),
                "offset": offsets[by_length],
                "is_optimal": np.full(len(shard), is_optimal),
            }
        )

    sharded = pieces.select(
        *_PIECE_KEY,
        "length",
        pmod(xxhash64(*_PIECE_KEY), n_shards).cast("int").alias("shard"),
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard,
        "row_no long, piece int, sequence_id long, offset long, is_optimal boolean",
    )
    return pieces.drop("sequence_id", "offset", "is_optimal").join(
        assignments, _PIECE_KEY
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per :func:`pack_pieces` sequence, with unpadded ``ids`` and ``pieces`` for the attention mask."""
    piece = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
