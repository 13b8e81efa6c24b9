"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Document chunks are
hashed evenly into groups that are packed independently. Spark sorts each group by length, so a task
can stream through it and only needs to keep its open windows in memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import models

from cropledger.llm import ragged
from cropledger.llm.columns import concat_binary, sanitize_text
from cropledger.llm.splitting import pre_tokenize
from cropledger.llm.token_counts import PIECE_CACHE_SIZE
from cropledger.llm.vocabularies import (
    MergeList,
    read_merge_list,
    bytes_to_token_string,
)

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    group_docs: int = 4096,
) -> DataFrame:
    """Return one row per document chunk, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document has ``doc_tokens`` tokens, including ``eos_id``. Only documents longer than
    ``window`` are split, into full windows plus a remainder. A chunk holds ``length`` ids from
    position ``start``, stored in ``token_ids`` as little-endian uint32. Each group holds the chunks
    of about ``group_docs`` documents; ``docs`` is counted eagerly to get the number of groups.

    Null or empty text encodes to just ``eos_id``. Duplicate rows and rows with a null ``doc_id``
    are packed too, and empty input gives empty output. Length ties are broken by the other columns,
    so the result is independent of partitioning. Only ``doc_id`` and ``text`` are read.
    """
    vocabulary = read_merge_list(tokenizer_path)
    # Use the narrowest dtype that fits the vocabulary to reduce shuffle size.
    max_id = max(eos_id, *vocabulary.ids.values(), *vocabulary.special_ids.values())
    id_dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, capacity_tree = None, None
        for batch in batches:
            placements = []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    capacity_tree = WindowCapacityTree(window, first_id=group << 32)
                placements.append(capacity_tree.place(length))
            data, offsets = ragged.flatten_bytes(batch["token_ids"])
            ids = ragged.to_binary_array(
                data.view(id_dtype).astype("<u4"), offsets // id_dtype.itemsize
            )
            columns = [
                *batch.columns[:4],
                ids,
                *np.array(placements, np.int64).reshape(-1, 2).T,
            ]
            yield pa.record_batch(
                columns, [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    chunks = _tokenize_and_split(docs, vocabulary, eos_id, window, id_dtype)
    n_groups = max(math.ceil(docs.count() / group_docs), 1)
    grouped = chunks.withColumn(
        "group", pmod(xxhash64("doc_id", "start", "token_ids"), n_groups)
    )
    # Assign groups round-robin; hash partitioning would skew some partitions and leave others empty.
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = grouped.repartitionById(n_partitions, col("group").cast("int"))
    longest_first = partitioned.sortWithinPartitions(
        "group", desc("length"), "doc_id", "start", "doc_tokens", "token_ids"
    )
    return longest_first.mapInArrow(
        assign_sequences, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Assemble :func:`pack_documents` output into sequences with ``token_ids`` and chunk ``starts``.

    Each sequence is padded to ``window`` unless its ``n_tokens`` is a power of two, in which case
    it can be batched with other sequences of the same length.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("starts"),
        concat_binary(sorted_chunks["token_ids"]).alias("token_ids"),
    )
    target_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded = rpad(
        "token_ids", (4 * target_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.withColumn("token_ids", padded)


class WindowCapacityTree:
    """Segment tree that indexes windows by remaining capacity, with one leaf per capacity.

    Each node stores the largest capacity of any window in its subtree, or 0 if there is none.
    """

    def __init__(self, window: int, first_id: int = 0):
        self._window = window
        self._next_id = first_id
        self._leaves = 1 << (window - 1).bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._ids_by_capacity = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, or a new one, and return (window id, offset)."""
        if self._tree[1] < length:
            capacity, window_id = self._window, self._next_id
            self._next_id += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            capacity = node - self._leaves
            window_id = self._ids_by_capacity[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self._ids_by_capacity[capacity - length].append(window_id)
            self._update(capacity - length)
        return window_id, self._window - capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._ids_by_capacity[capacity] else 0
        while node := node // 2:
            self._tree[node] = self._tree[2 * node + 1] or self._tree[2 * node]


def _tokenize_and_split(
    docs: DataFrame, vocabulary: MergeList, eos_id: int, window: int, id_dtype: np.dtype
) -> DataFrame:
    id_width = id_dtype.itemsize
    special_ids = {
        token.encode(): token_id for token, token_id in vocabulary.special_ids.items()
    }

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = models.BPE(vocabulary.ids, vocabulary.merges, cache_capacity=0)

        @lru_cache(PIECE_CACHE_SIZE)
        def encode(word: bytes) -> bytes:
            if word in special_ids:
                return special_ids[word].to_bytes(id_width, "little")
            tokens = model.tokenize(bytes_to_token_string(word))
            return b"".join([token.id.to_bytes(id_width, "little") for token in tokens])

        for batch in batches:
            for row_slice in ragged.iter_text_slices(batch["text"]):
                words = pre_tokenize(
                    batch["text"][row_slice], list(vocabulary.special_ids)
                )
                encoded = pa.array(
                    list(map(encode, words.distinct_bytes())), pa.binary()
                )
                data, word_offsets = ragged.flatten_bytes(encoded.take(words.codes))
                doc_offsets = word_offsets[words.edges] // id_width
                ids = np.insert(data.view(id_dtype), doc_offsets[1:], eos_id)
                yield _split_into_windows(
                    batch["doc_id"][row_slice], ids, np.diff(doc_offsets) + 1, window
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text("text"))
    return texts.toDF("doc_id", "text").mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _split_into_windows(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    n_chunks = (doc_tokens + window - 1) // window
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_chunks)
    starts = ragged.concat_ranges(0, n_chunks) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": ragged.to_binary_array(
                token_ids, ragged.lengths_to_offsets(lengths)
            ),
        }
    )
