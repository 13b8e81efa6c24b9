"""Byte-level BPE encoding and decoding, using padded matrices of pre-tokens bucketed by length."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cropledger.llm import ragged
from cropledger.llm.columns import sanitize_text
from cropledger.llm.splitting import pre_tokenize
from cropledger.llm.vocabularies import read_ranks

PADDING = -1
NO_RANK = np.iinfo(np.int32).max

# One merge per iteration is quadratic in row length, so rows wider than this use batched merges.
WIDEST_MATRIX = 4096


def with_token_ids(
    docs_df: DataFrame, ranks_path: str, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching ``tiktoken`` for a rank file without special tokens.

    Null and empty texts produce an empty array, and long texts are not truncated. Rank ties go to
    the leftmost pair. Rows are encoded independently, so duplicates are preserved and empty input
    produces empty output. An existing ``token_ids`` column is replaced; others are unchanged.
    """
    table = RankTable(read_ranks(ranks_path))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in ragged.iter_text_chunks(batches):
            pre_tokens = pre_tokenize(texts)
            encoded = encode_pieces(pre_tokens.distinct, table).take(pre_tokens.codes)
            yield pa.ListArray.from_arrays(
                encoded.offsets.take(pre_tokens.edges), encoded.values
            )

    return docs_df.withColumn("token_ids", encode(sanitize_text(text)))


def with_decoded_bytes(
    df: DataFrame, ranks_path: str, ids: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column. An empty array produces empty bytes.

    The result is null if the array is null or contains a null or out-of-vocabulary ID. Duplicate
    rows are preserved. An existing ``decoded`` column is replaced; others are unchanged.
    """
    ranks = read_ranks(ranks_path)
    vocab_tokens = pa.array(list(ranks), pa.binary())
    vocab_ids = pa.array(list(ranks.values()))

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk in ragged.slice_by_size(lengths, ragged.SLICE_BYTES // 4):
                tokens = vocab_tokens.take(
                    pc.index_in(batch[chunk].flatten(), vocab_ids)
                )
                offsets = ragged.lengths_to_offsets(lengths[chunk])
                n_oov = ragged.row_sums(
                    tokens.is_null().to_numpy(zero_copy_only=False), offsets
                )
                data, byte_offsets = ragged.flatten_bytes(tokens)
                is_valid = pc.and_(batch[chunk].is_valid(), pa.array(n_oov == 0))
                yield pc.if_else(
                    is_valid, ragged.to_binary_array(data, byte_offsets[offsets]), None
                )

    return df.withColumn("decoded", decode(ids))


class RankTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokens = pa.array(list(ranks), pa.binary())
        self.token_ids = np.fromiter(ranks.values(), np.int32)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = len(merges).bit_length() + 2
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._ranks = np.full(2**self._bits, NO_RANK, np.int32)

        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._ranks[slots] == NO_RANK
            self._keys[slots[is_empty]] = keys[is_empty]
            added = is_empty & (self._keys[slots] == keys)
            self._ranks[slots[added]] = merged[added]
            keys = keys[~added]
            merged = merged[~added]
            slots = (slots[~added] + 1) % len(self._keys)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or :data:`NO_RANK` if it cannot merge (e.g. padding)."""
        keys, slots = (values.ravel() for values in self._hashed(left, right))
        ranks = self._ranks[slots]
        pending = np.flatnonzero((ranks != NO_RANK) & (self._keys[slots] != keys))
        while len(pending):
            slots[pending] = probes = (slots[pending] + 1) % len(self._keys)
            ranks[pending] = self._ranks[probes]
            pending = pending[
                (ranks[pending] != NO_RANK) & (self._keys[probes] != keys[pending])
            ]
        return ranks.reshape(np.broadcast_shapes(left.shape, right.shape))

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64)
        return keys, (keys * ragged.GOLDEN >> 64 - self._bits).view(np.int64)


def encode_pieces(pre_tokens: pa.Array, table: RankTable) -> pa.ListArray:
    """Encode each pre-token as token IDs, skipping merges for those already in the vocabulary."""
    data, offsets = ragged.flatten_bytes(pre_tokens)
    lengths = np.diff(offsets)
    vocab_idx = pc.index_in(pre_tokens, table.tokens).fill_null(-1).to_numpy()
    widths = np.where(vocab_idx < 0, 2 ** np.ceil(np.log2(lengths)), 0).astype(np.int64)

    row_ids = [np.flatnonzero(vocab_idx >= 0)]
    ids = [table.token_ids[vocab_idx[vocab_idx >= 0]]]
    for width in np.unique(widths[vocab_idx < 0]):
        rows = np.flatnonzero(widths == width)
        symbols = np.full((len(rows), width + 2), PADDING, np.int32)
        data_mask = np.arange(width) < lengths[rows, None]
        byte_values = data[ragged.concat_ranges(offsets[rows], lengths[rows])]
        symbols[:, 1:-1][data_mask] = table.byte_ids[byte_values]
        merged = (merge_rows if width <= WIDEST_MATRIX else merge_long_rows)(
            symbols, table
        )
        row_ids.append(np.repeat(rows, (merged != PADDING).sum(axis=1)))
        ids.append(merged[merged != PADDING])

    flat_row_ids = np.concatenate(row_ids)
    ordered_ids = np.concatenate(ids)[np.argsort(flat_row_ids, kind="stable")]
    return ragged.to_list_array(
        ordered_ids,
        ragged.lengths_to_offsets(np.bincount(flat_row_ids, minlength=len(pre_tokens))),
    )


def merge_rows(symbols: np.ndarray, table: RankTable) -> np.ndarray:
    """Apply BPE merges to each row until none remain. Rows must be padded at both ends.

    Each iteration merges the leftmost lowest-rank pair in every row. Finished rows are removed and
    the rest shrink by exactly one column, so the working matrix stays rectangular.
    """
    merged = np.full_like(symbols, PADDING)
    rows = np.arange(len(symbols))
    ranks = table.pair_ranks(symbols[:, :-1], symbols[:, 1:])
    while len(rows):
        width = symbols.shape[1]
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), positions]
        is_active = min_ranks != NO_RANK
        merged[rows[~is_active], :width] = symbols[~is_active]

        keep_mask = is_active[:, None] & (np.arange(width) != positions[:, None])
        rows = rows[is_active]
        positions = positions[is_active]
        min_ranks = min_ranks[is_active]
        symbols = symbols[keep_mask].reshape(len(rows), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)

        row_idx = np.arange(len(rows))
        symbols[row_idx, positions] = min_ranks
        ranks[row_idx, positions - 1] = table.pair_ranks(
            symbols[row_idx, positions - 1], min_ranks
        )
        ranks[row_idx, positions] = table.pair_ranks(
            min_ranks, symbols[row_idx, positions + 1]
        )
    return merged


def merge_long_rows(symbols: np.ndarray, table: RankTable) -> np.ndarray:
    """Like :func:`merge_rows`, but batch consecutive merges of equal rank into one iteration."""
    merged = np.full_like(symbols, PADDING)
    for row, result in zip(symbols, merged):
        ranks = table.pair_ranks(row[:-1], row[1:])
        while (min_rank := ranks.min()) != NO_RANK:
            positions = _select_consecutive_merges(
                row, np.flatnonzero(ranks == min_rank), min_rank, table
            )
            row = np.delete(row, positions)
            ranks = np.delete(ranks, positions)
            positions -= np.arange(len(positions))
            row[positions] = min_rank
            ranks[positions - 1] = table.pair_ranks(row[positions - 1], row[positions])
            ranks[positions] = table.pair_ranks(row[positions], row[positions + 1])
        result[: len(row)] = row
    return merged


def _select_consecutive_merges(
    row: np.ndarray, positions: np.ndarray, rank: int, table: RankTable
) -> np.ndarray:
    """Select non-overlapping merges, through the first to create a pair of equal or lower rank."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_start) % 2 == 0]
    merged = np.full(len(positions), rank, np.int32)
    left = np.where(np.diff(positions, prepend=-2) == 2, merged, row[positions - 1])
    new_ranks = np.minimum(
        table.pair_ranks(left, merged), table.pair_ranks(merged, row[positions + 2])
    )
    cutoffs = np.flatnonzero(new_ranks <= rank)
    return positions[: cutoffs[0] + 1] if len(cutoffs) else positions
