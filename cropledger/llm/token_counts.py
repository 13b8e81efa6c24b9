"""BPE token counting with a heap and a linked list, without materializing the tokens."""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from cropledger.llm.columns import sanitize_text
from cropledger.llm.ragged import row_sums, iter_text_chunks
from cropledger.llm.splitting import pre_tokenize
from cropledger.llm.vocabularies import read_merge_list, bytes_to_token_string

# Maximum number of pre-tokens whose results are cached per task.
PIECE_CACHE_SIZE = 2**18


def with_token_counts(
    docs_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the token counts of the ``tokenizers`` library.

    BOS and EOS tokens are not added; a special token inside a text counts as one token. Both counts
    are 0 for null or empty text, and long texts are not truncated. Rows are counted independently,
    so duplicates are preserved and empty input yields empty output. Existing ``n_bytes`` and
    ``n_tokens`` columns are overwritten; other columns pass through.
    """
    _, merges, special_ids = read_merge_list(tokenizer_path)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    special_tokens = {token.encode() for token in special_ids}

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(PIECE_CACHE_SIZE)
        def count_piece_tokens(piece: bytes) -> int:
            return (
                1
                if piece in special_tokens
                else len(piece) - count_merges(bytes_to_token_string(piece), ranks)
            )

        for texts in iter_text_chunks(batches):
            pieces = pre_tokenize(texts, list(special_ids))
            counts = np.fromiter(
                map(count_piece_tokens, pieces.distinct_bytes()), np.int64
            )
            yield pa.array(row_sums(counts[pieces.codes], pieces.edges))

    n_bytes = octet_length(sanitize_text(text_col)).cast("bigint")
    return docs_df.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(sanitize_text(text_col))}
    )


def count_merges(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a piece, merging the lowest-ranked pair first (leftmost on ties).

    Symbols are identified by their start position. Pairs invalidated by a merge stay in the heap;
    these stale entries are detected through the linked list and skipped. Runs in ``O(n log n)``.
    """
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left, rank in enumerate(map(ranks.get, zip(piece, piece[1:])))
        if rank is not None
    ]
    heapify(heap)

    def push_candidate(left: int, right: int, end: int) -> None:
        if (rank := ranks.get((piece[left:right], piece[right:end]))) is not None:
            heappush(heap, (rank, left, right, end))

    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        n_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        if left > 0:
            push_candidate(prev_start[left], left, end)
        if end < size:
            push_candidate(left, end, next_start[end])
    return n_merges
