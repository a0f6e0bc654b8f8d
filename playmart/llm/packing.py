"""Pack examples into training sequences subject to three capacity limits.

Each sequence has a limit on tokens, segments and tokens that contribute to the loss. This is vector bin
packing, solved here with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that fit
the current sequence, pick the one whose demand has the largest dot product with the remaining capacity.

Examples are hash-partitioned into pools of bounded size, and each pool is packed independently. Pools
are sorted first, so a retried task produces the same sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.batches import iter_chunk_slices
from playmart.llm.tokenizing import ENCODING_BYTES, ID_TYPE, Encoder

POOL_EXAMPLES = 2000
POOL_BYTES = 3 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"limits must be positive: {self}")


class Piece(NamedTuple):
    """A contiguous token span of one example. The last `loss_tokens` tokens contribute to the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    loss_tokens: int
    token_ids: bytes | memoryview

    def row(self) -> tuple:
        """Return the field values, copying the ids because Arrow would never free a memoryview's buffer."""
        return (*self[:-1], bytes(self.token_ids))

    def head_length(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within both limits."""
        return min(
            self.length, max_tokens, self.length - self.loss_tokens + max_loss_tokens
        )

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder, without copying."""
        tail_length = self.length - length
        ids = memoryview(self.token_ids)
        byte_offset = length * ID_TYPE.itemsize
        tail_loss = min(self.loss_tokens, tail_length)
        return (
            self._replace(
                length=length,
                loss_tokens=self.loss_tokens - tail_loss,
                token_ids=ids[:byte_offset],
            ),
            self._replace(
                start=self.start + length,
                length=tail_length,
                loss_tokens=tail_loss,
                token_ids=ids[byte_offset:],
            ),
        )


_PIECE_FIELDS = {
    name: pa.binary() if name == "token_ids" else pa.int64() for name in Piece._fields
}
_PARTITIONED_PIECE_SCHEMA = pa.schema(_PIECE_FIELDS | {"lot": pa.int64()})
_PACKED_PIECE_SCHEMA = pa.schema(
    _PIECE_FIELDS | {"sequence_id": pa.int64(), "offset": pa.int64()}
)


def pack_examples(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    max_gap: int | None = None,
    examples_per_pool: int = POOL_EXAMPLES,
) -> DataFrame:
    """Pack all examples into sequences without dropping tokens, and return one row per piece.

    An example consists of its optional prompt tokens (excluded from the loss), its `text` tokens and
    `eos_id`. It is split only if it exceeds the limits, or to fill a gap of more than `max_gap` tokens at
    the end of a sequence. Rows have the fields of `Piece`, a `sequence_id` (unique but not consecutive)
    and the `offset` within that sequence. `token_ids` holds little-endian uint32 values.

    Null or empty text encodes to just `eos_id`. Duplicate rows and rows with a null id are also packed.
    """
    prompt = col(prompt_column) if prompt_column else lit("")
    examples = docs.select(col("doc_id").cast("bigint"), prompt.alias("prompt"), "text")
    num_rows, total_bytes = examples.agg(
        count("*"), F.sum(octet_length(concat_ws("", "prompt", "text")))
    ).first()
    num_pools = 1 + max(num_rows // examples_per_pool, (total_bytes or 0) // POOL_BYTES)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        columns = pool.sort_by("lot").select(Piece._fields).to_pydict()
        packed_rows = []
        for seq_idx, sequence in enumerate(
            fill_sequences(list(map(Piece, *columns.values())), limits, max_gap)
        ):
            offset = 0
            for piece in sequence:
                packed_rows.append(
                    (*piece.row(), seq_idx * num_pools + key[0].as_py(), offset)
                )
                offset += piece.length
        return pa.table(list(zip(*packed_rows)), schema=_PACKED_PIECE_SCHEMA)

    pieces = _pieces(examples, encoder, eos_id, limits).withColumn(
        "pool", pmod("lot", lit(num_pools))
    )
    return pieces.groupBy("pool").applyInArrow(
        pack_pool, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per `sequence_id`, with its padded `token_ids`, unpadded `length` and `segments`.

    A sequence is padded to the token limit unless its length is already a power of two.
    """
    segment = struct("offset", "length", "loss_tokens", "doc_id").alias("segment")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(segment, "token_ids"))).alias("parts"),
        F.sum("length").alias("length"),
    )
    pad_length = (
        when(bit_count("length") == 1, 0)
        .otherwise(limits.tokens - col("length"))
        .cast("int")
    )
    ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = concat(
        ids, unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    )
    segments = col("parts.segment").alias("segments")
    return sequences.select(
        "sequence_id", padded_ids.alias("token_ids"), "length", segments
    )


def fill_sequences(
    pieces: list[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Greedily pack pieces into sequences. Each piece must fit the limits; ties break by input order."""
    pieces = list(pieces)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = (
        np.array([(piece.length, 1, piece.loss_tokens) for piece in pieces], float)
        .reshape(-1, 3)
        .T.copy()
    )
    # Weight each dimension by the pool's total demand for it, so tighter limits matter more.
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            scores = (weights * remaining) @ demands
            fits = pending & (demands <= remaining[:, None]).all(axis=0)
            if fits.any():
                best_idx = np.where(fits, scores, -1).argmax()
                piece, pending[best_idx] = pieces[best_idx], False
            else:
                best_idx = np.where(pending, scores, -1).argmax()
                length = pieces[best_idx].head_length(
                    int(remaining[0]), int(remaining[2])
                )
                if max_gap is None or length <= max_gap:
                    break
                piece, pieces[best_idx] = pieces[best_idx].cut(length)
                demands[:, best_idx] -= (piece.length, 0, piece.loss_tokens)
            sequence.append(piece)
            remaining -= (piece.length, 1, piece.loss_tokens)
        yield sequence


def _split_to_limits(example: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    while example.length:
        head, example = example.cut(
            example.head_length(limits.tokens, limits.loss_tokens)
        )
        yield head


def _pieces(
    examples: DataFrame, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> DataFrame:
    """Tokenize and split the examples. `lot` is a partitioning hash, salted to spread out duplicate rows."""
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, key_counts = encoder.load(), Counter()
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], ENCODING_BYTES)
        ):
            piece_rows = []
            encoded = (tokenize(rows[name]) for name in ("prompt", "text"))
            for doc_id, key, prompt_ids, text_ids in zip(
                rows["doc_id"].to_pylist(), rows["key"].to_pylist(), *encoded
            ):
                ids = prompt_ids + text_ids + eos_bytes
                length = len(ids) // ID_TYPE.itemsize
                prompt_length = len(prompt_ids) // ID_TYPE.itemsize
                key_counts[key] += 1
                for piece in _split_to_limits(
                    Piece(doc_id, length, 0, length, length - prompt_length, ids),
                    limits,
                ):
                    partition_hash = (
                        xxhash.xxh3_64_intdigest(
                            b"%d %d %d" % (key, key_counts[key], piece.start)
                        )
                        >> 1
                    )
                    piece_rows.append((*piece.row(), partition_hash))
            yield pa.record_batch(
                list(zip(*piece_rows)), schema=_PARTITIONED_PIECE_SCHEMA
            )

    keyed = examples.withColumn("key", xxhash64("doc_id", "prompt", "text"))
    return keyed.mapInArrow(
        encode_batches, from_arrow_schema(_PARTITIONED_PIECE_SCHEMA)
    )
