"""Character, word and line counts, and the derived metrics used by text quality rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, lit

from cropledger.llm import ragged
from cropledger.llm.columns import sanitize_text
from cropledger.llm.splitting import WHITESPACE_PATTERN, Characters, Pieces

# Length of the word n-grams used to detect repeated passages.
REPEAT_WINDOW = 5

_CHARACTER_PATTERNS = {
    "n_spaces": WHITESPACE_PATTERN,
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_other_letters": r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]",
    "n_digits": r"\p{N}",
}
_COUNT_FIELDS = (
    *_CHARACTER_PATTERNS,
    "word_chars",
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def compute_text_counts(text_col: str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in _COUNT_FIELDS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(count_slice, ragged.iter_text_chunks(batches))

    return compute_counts(sanitize_text(text_col))


def compute_text_metrics(counts: Column) -> dict[str, Column]:
    """Return text quality metrics keyed by name. Ratios with a zero denominator are 0."""

    def safe_ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / greatest(counts[denominator_field], lit(1))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": safe_ratio(counts["word_chars"], "n_words"),
        "words_per_line": safe_ratio(counts["n_words"], "n_lines"),
        "symbol_share": safe_ratio(counts["n_symbols"], "word_chars"),
        "letter_share": safe_ratio(
            counts["n_capitals"] + counts["n_other_letters"], "word_chars"
        ),
        "capital_share": safe_ratio(counts["n_capitals"], "word_chars"),
        "digit_share": safe_ratio(counts["n_digits"], "word_chars"),
        "distinct_word_share": safe_ratio(counts["n_distinct_words"], "n_words"),
        "repeated_word_share": safe_ratio(counts["n_repeat_words"], "n_words"),
        "repeated_line_share": safe_ratio(counts["n_dup_lines"], "n_lines"),
    }


def count_slice(texts: pa.Array) -> pa.Array:
    """Compute the :func:`compute_text_counts` fields for an Arrow array of non-null texts."""
    characters = Characters(texts)
    classes = characters.classes(list(_CHARACTER_PATTERNS.values()))
    n_classes = len(_CHARACTER_PATTERNS) + 1
    bin_indices = ragged.offsets_to_row_indices(characters.edges) * n_classes + classes
    class_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    counts = dict(zip(_CHARACTER_PATTERNS, class_counts.T[1:]))

    words = characters.runs(classes == 1, gap=True)
    lines = _split_nonblank_lines(texts)
    return ragged.to_struct_array(
        **counts,
        word_chars=np.diff(characters.edges) - counts["n_spaces"],
        n_words=np.diff(words.edges),
        n_distinct_words=_count_distinct(words),
        n_repeat_words=_count_repeated(words),
        n_lines=np.diff(lines.edges),
        n_dup_lines=np.diff(lines.edges) - _count_distinct(lines),
    )


def _split_nonblank_lines(texts: pa.Array) -> Pieces:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
    encoded = lines.values.filter(has_word).dictionary_encode()
    offsets = ragged.lengths_to_offsets(has_word.to_numpy(zero_copy_only=False))[
        lines.offsets.to_numpy()
    ]
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _count_distinct(pieces: Pieces) -> np.ndarray:
    sorted_keys = np.sort(
        ragged.offsets_to_row_indices(pieces.edges) << 32 | pieces.codes
    )
    return ragged.row_sums(np.diff(sorted_keys, prepend=-1) != 0, pieces.edges)


def _count_repeated(words: Pieces) -> np.ndarray:
    is_repeated = np.zeros(len(words.codes), bool)
    if len(words.codes) >= REPEAT_WINDOW:
        ngrams_per_row = np.maximum(np.diff(words.edges) - REPEAT_WINDOW + 1, 0)
        starts = ragged.concat_ranges(words.edges[:-1], ngrams_per_row)
        row_indices = ragged.offsets_to_row_indices(
            ragged.lengths_to_offsets(ngrams_per_row)
        ).astype(np.int32)
        ngrams = np.column_stack(
            [row_indices, sliding_window_view(words.codes, REPEAT_WINDOW)[starts]]
        )
        ngram_keys = ragged.to_binary_array(
            ngrams.ravel(), np.r_[: ngrams.size + 1 : ngrams.shape[1]]
        )
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return ragged.row_sums(is_repeated, words.edges)
