"""Test that line deduplication exactly matches a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cropledger.llm import line_dedup, ragged, tiles
from cropledger.llm.edit_distance import EditDistanceVerifier
from cropledger.llm.line_dedup import EditTolerance, drop_duplicate_lines
from cropledger.llm.line_keys import LineKeys
from cropledger.llm.shared_keys import join_cell_keys, pack_cells, split_into_parts
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.texts import (
    get_values_ordered_by_id,
    create_documents_df,
    make_random_text,
)


def mutate_line(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def reference_line_dedup(texts: list[str], tolerance: EditTolerance) -> list[str]:
    def is_near_duplicate(left: str, right: str) -> bool:
        limit = min(len(left), len(right)) // tolerance.chars_per_edit
        if tolerance.max_edits is not None:
            limit = min(limit, tolerance.max_edits)
        return (
            abs(len(left) - len(right)) <= limit and edit_distance(left, right) <= limit
        )

    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize("most_edits", [0, 1, 3, 31])
def test_banded_edit_distance_matches_brute_force(most_edits):
    rng = random.Random(most_edits)
    originals = ["".join(rng.choices("ab🙂", k=rng.randint(0, 45))) for _ in range(600)]
    mutated = [
        mutate_line(rng, line, rng.randint(0, 3 + 2 * most_edits)) for line in originals
    ]
    limits = np.array([rng.randint(0, most_edits) for _ in originals])
    actual = EditDistanceVerifier(pa.array(originals + mutated)).are_within(
        np.arange(600), np.arange(600, 1200), limits
    )
    assert (
        actual.tolist()
        == (np.array(list(map(edit_distance, originals, mutated))) <= limits).tolist()
    )


@pytest.mark.parametrize("tolerance", [EditTolerance(), EditTolerance(4, 5)], ids=str)
def test_similarity_join_matches_brute_force(spark, monkeypatch, tolerance):
    monkeypatch.setattr(tiles, "BLOCK_BYTES", 300)
    rng = random.Random(1)
    # Use boundary lengths where the edit limit or the segment width changes.
    originals = [
        "".join(rng.choices("abcé", k=n)) for n in (2, 10, 19, 21, 40, 59, 61, 72)
    ]
    lines = [
        mutate_line(rng, line, rng.randint(0, 5))
        for line in originals
        for _ in range(26)
    ]
    lines += ["", " \t"] * 4
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]

    deduplicated_df = drop_duplicate_lines(create_documents_df(spark, texts), tolerance)
    assert get_values_ordered_by_id(deduplicated_df, "text") == reference_line_dedup(
        texts, tolerance
    )
    assert sum(get_values_ordered_by_id(deduplicated_df, "n_near_repeats")) > 40


def test_edit_distance_is_exact_beyond_band_width():
    rng = random.Random(3)
    originals = [
        "".join(rng.choices("abc🙂", k=rng.randint(0, 220))) for _ in range(60)
    ]
    mutated = [mutate_line(rng, line, rng.randint(40, 150)) for line in originals]
    distances = np.array(list(map(edit_distance, originals, mutated)))
    verifier = EditDistanceVerifier(pa.array(originals + mutated))
    pairs = np.arange(120).reshape(2, -1)
    assert (distances > 32).sum() > 20
    assert verifier.are_within(*pairs, distances).all()
    assert not verifier.are_within(*pairs, distances - 1).any()


@pytest.mark.parametrize(
    "tolerance",
    [
        EditTolerance(),
        EditTolerance(3),
        EditTolerance(None, 2),
        EditTolerance(None, 50),
    ],
    ids=str,
)
def test_lines_share_key_when_only_one_segment_is_unedited(tolerance):
    rng, pairs = random.Random(4), []
    for length in range(tolerance.chars_per_edit, 900):
        line = edited = "".join(rng.choices("abcdefghé🙂", k=length))
        n_edits = int(tolerance.edits(np.array(length)))
        edit_ops = rng.choices([("#", 0), ("#", 1), ("", 1)], k=2)
        for segment in sorted(rng.sample(range(n_edits + 1), n_edits), reverse=True):
            pos = (2 * segment + 1) * length // (2 * n_edits + 2)
            inserted, n_removed = edit_ops[2 * segment > n_edits]
            edited = edited[:pos] + inserted + edited[pos + n_removed :]
        if n_edits <= tolerance.edits(np.array(len(edited))):
            pairs.append(sorted([line, edited], key=len))

    def get_member_buckets(key_fn, lines) -> set[tuple]:
        batch = pa.record_batch({"member": range(len(lines)), "line": lines})
        key_columns = pa.Table.from_batches(key_fn(batch)).to_pydict()
        return set(zip(key_columns["member"], key_columns["bucket"]))

    keys, (shorter, longer) = LineKeys(tolerance), zip(*pairs)
    shared = get_member_buckets(keys.of_segments, shorter) & get_member_buckets(
        keys.of_windows, longer
    )
    assert {member for member, _ in shared} == set(range(len(pairs)))


def test_removes_long_lines_with_one_or_two_replaced_words(spark):
    words = make_random_text(random.Random(5), 90).split()
    one_replaced = [*words[:20], "0123456", *words[21:]]
    two_replaced = [*words[:5], "789789", *words[6:70], "987987", *words[71:]]
    texts = [" ".join(variant) for variant in (words, one_replaced, two_replaced)]
    assert get_values_ordered_by_id(
        drop_duplicate_lines(create_documents_df(spark, texts)), "text"
    ) == [texts[0], "", ""]


def test_edit_limit_scales_with_line_length_without_cap(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PART_CHARS", 1_000)
    rng, texts, expected = random.Random(6), [], []
    for length in (80, 639, 640, 2_000, 20_000):
        line = make_random_text(rng, length)[:length]
        # Synthetic edits: one variant exactly at the edit limit and another one edit over it.
        at_limit = list(line)
        over_limit = ["%", *line[1:]]
        at_limit[19::20], over_limit[19::20] = "#" * (length // 20), "%" * (
            length // 20
        )
        texts += [line, "".join(at_limit), "".join(over_limit)]
        expected += [line, "", "".join(over_limit)]
    assert (
        get_values_ordered_by_id(
            drop_duplicate_lines(create_documents_df(spark, texts)), "text"
        )
        == expected
    )


def test_handles_nulls_ties_long_lines_and_column_name_collisions(spark):
    long_line = make_random_text(random.Random(2), 30_000)
    edited = long_line[:9_000] + "#" + long_line[9_000:9_500] + long_line[9_501:]
    rows = [
        (None, "shared\nnameless", "a", "x"),
        (7, "shared\n\nshared\n\nown", "b", "x"),
        (7, "shared\n\nshared\n\nown", "c", "x"),
        (8, None, "d", None),
        (9, "", None, "x"),
        (10, long_line, "e", "x"),
        (11, edited, "f", "x"),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, row string, n_lines string", rows
    )
    assert_same_rows(
        drop_duplicate_lines(docs_df),
        [
            (None, "nameless", "a", 2, 1, 0),
            (7, "shared\n\n\nown", "b", 3, 1, 0),
            (7, "shared\n\n\nown", "c", 3, 1, 0),
            (8, "", "d", 0, 0, 0),
            (9, "", None, 0, 0, 0),
            (10, long_line, "e", 1, 0, 0),
            (11, "", "f", 1, 0, 1),
        ],
    )


def test_keeps_shared_line_once_across_different_texts_with_same_id(spark):
    docs_df = make_df(
        spark, "doc_id int, text string", [(1, "both\none"), (1, "both\ntwo")]
    )
    deduplicated_df = drop_duplicate_lines(docs_df, EditTolerance(max_edits=0))
    assert sorted(
        "\n".join(get_values_ordered_by_id(deduplicated_df, "text")).split()
    ) == ["both", "one", "two"]


def test_near_misses_do_not_cause_quadratic_shuffle(spark, shuffled_rows):
    # Synthetic lines: a shared prefix followed by random permutations of the same characters.
    rng = random.Random(11)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123"
    prefix = make_random_text(rng, 30)[:30]

    def count_shuffled_rows(n_lines: int) -> int:
        lines = [prefix + "".join(rng.sample(alphabet, 30)) for _ in range(n_lines)]
        # This line shares only the prefix keys with its original, which is not a bucket leader.
        near_duplicate = list(lines[n_lines // 2])
        near_duplicate[36::9] = "###"

        def run_dedup() -> None:
            deduplicated_df = drop_duplicate_lines(
                create_documents_df(spark, [*lines, "".join(near_duplicate)])
            )
            assert get_values_ordered_by_id(deduplicated_df, "text") == [*lines, ""]

        return shuffled_rows(run_dedup)

    assert count_shuffled_rows(1_000) < 6 * count_shuffled_rows(250)


def test_lists_overlap_matches_set_intersection():
    lists = [[], [7], [1, 2**40], [3, 5, 2**40], [1, 7], [4]]
    left_indices, right_indices = np.divmod(np.arange(36), 6)
    actual = ragged.lists_overlap(
        pa.array([[9, 4], *lists])[1:], left_indices, right_indices
    )
    assert actual.tolist() == [
        bool({*left} & {*right}) for left in lists for right in lists
    ]


def pack_lines(lines: list[str], first_member: int = 0) -> pa.RecordBatch:
    batch = pa.record_batch(
        {"member": first_member + np.arange(len(lines)), "line": lines}
    )
    return pack_cells(
        pa.concat_batches(list(LineKeys(EditTolerance()).of_lines(batch))), 8
    )


def shared_buckets(*batches: pa.RecordBatch) -> dict[int, set[int]]:
    cells = pa.Table.from_batches(batches)
    buckets = {}
    for cell in cells["cell"].unique():
        for row in join_cell_keys(
            cells.filter(pc.field("cell") == cell), EditTolerance()
        ).to_pylist():
            buckets.setdefault(row["member"], set()).add(row["bucket"])
    return buckets


def test_unrelated_lines_pack_into_one_row_per_cell_and_share_no_buckets():
    rng = random.Random(7)
    cells = pack_lines(["".join(rng.choices("abcdefgh", k=400)) for _ in range(500)])
    assert len(cells) == 8 and not shared_buckets(cells)


def test_join_matches_on_single_unedited_segment():
    rng, lines = random.Random(8), []
    for length in range(20, 900):
        line = edited = "".join(rng.choices("abcdefghé🙂", k=length))
        n_edits = length // 20
        n_removed = rng.randint(0, 1)
        for segment in sorted(rng.sample(range(n_edits + 1), n_edits), reverse=True):
            pos = (2 * segment + 1) * length // (2 * n_edits + 2)
            edited = edited[:pos] + "#" + edited[pos + n_removed :]
        lines += [line, edited]
    buckets = shared_buckets(pack_lines(lines))
    assert all(
        buckets[member] & buckets[member + 1] for member in range(0, len(lines), 2)
    )


def test_hot_key_lines_match_single_line_from_another_batch():
    line = make_random_text(random.Random(9), 40)
    hot_key_batch = pack_lines([f"{line} {number}" for number in range(100, 200)])
    buckets = shared_buckets(
        hot_key_batch, pack_lines([f"{line} 999"], first_member=100)
    )
    assert all(buckets[member] & buckets[100] for member in range(100))


def test_split_bounds_part_size_and_preserves_keys_with_skewed_line_lengths():
    rng = random.Random(10)
    lines = ["".join(rng.choices("abcdefgh", k=length)) for length in range(20, 110)]
    batch = pa.record_batch({"member": range(len(lines)), "line": lines})
    parts = list(
        split_into_parts({26: 10, 30: 10, 37: 1_000, 45: 10}, EditTolerance(), 100)
    )

    def get_buckets(keys: LineKeys) -> list[int]:
        return [
            bucket
            for key_batch in keys.of_lines(batch)
            for bucket in key_batch["bucket"].to_pylist()
        ]

    assert max(n_chars for _, n_chars in parts) <= 100
    part_buckets = [bucket for keys, _ in parts for bucket in get_buckets(keys)]
    assert sorted(part_buckets) == sorted(get_buckets(LineKeys(EditTolerance())))


def test_keys_shared_by_two_lines_collapse_into_one_bucket():
    line = make_random_text(random.Random(12), 200)
    buckets = shared_buckets(pack_lines([line, line + "#"]))
    assert buckets[0] == buckets[1] and len(buckets[0]) == 1


def test_packed_keys_take_less_than_five_bytes_per_character():
    rng = random.Random(13)
    lines = [
        "".join(rng.choices("abcdefgh", k=rng.randint(200, 500))) for _ in range(500)
    ]
    assert pack_lines(lines).nbytes < 5 * sum(map(len, lines))


def test_segment_does_not_match_beyond_allowed_shift():
    rng = random.Random(14)
    prefix, left_suffix, right_suffix = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (20, 380, 375)
    )
    assert shared_buckets(
        pack_lines([prefix + left_suffix, prefix + "#####" + right_suffix])
    )
    assert not shared_buckets(
        pack_lines([prefix + left_suffix, "#####" + prefix + right_suffix])
    )


def test_lines_share_bucket_when_edits_shift_unedited_segments():
    rng, lines = random.Random(15), []
    for length in range(20, 900):
        # Synthetic edits: deletions on one side of the line and insertions on the other.
        line = edited = "".join(rng.choices("abcdefghé🙂", k=length))
        n_edits = length // 20
        n_deletions = rng.randint(0, n_edits // 2)
        edit_ops = [("", 1)] * n_deletions + [("#", 0)] * (n_edits - n_deletions)
        segments = sorted(rng.sample(range(n_edits + 1), n_edits), reverse=True)
        for segment, (inserted, n_removed) in zip(
            segments, edit_ops[:: rng.choice([1, -1])]
        ):
            pos = (2 * segment + 1) * length // (2 * n_edits + 2)
            edited = edited[:pos] + inserted + edited[pos + n_removed :]
        lines += [line, edited]
    buckets = shared_buckets(pack_lines(lines))
    assert all(
        buckets[member] & buckets[member + 1] for member in range(0, len(lines), 2)
    )


def test_joins_batches_packed_with_different_field_widths():
    rng = random.Random(16)
    short_line, long_line = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (100, 70_000)
    )
    batch = pa.record_batch(
        {
            "member": [1, 2, 2**50],
            "line": [long_line, "#" + long_line, short_line + "#"],
        }
    )
    wide_batch = pack_cells(
        pa.concat_batches(list(LineKeys(EditTolerance()).of_lines(batch))), 8
    )
    buckets = shared_buckets(pack_lines([short_line], first_member=2**33), wide_batch)
    assert buckets[1] == buckets[2] != buckets[2**33] == buckets[2**50]


def test_removes_later_line_regardless_of_bucket_leader(spark):
    rng = random.Random(17)
    lines = ["".join(rng.choices("abcdefgh", k=80)) for _ in range(20)]
    pairs = [(line, line + "#")[:: (-1) ** i] for i, line in enumerate(lines)]
    earlier, later = map("\n".join, zip(*pairs))
    assert get_values_ordered_by_id(
        drop_duplicate_lines(create_documents_df(spark, [earlier, later])), "text"
    ) == [earlier, ""]


def test_only_ascii_whitespace_counts_as_blank(spark):
    texts = ["\v\f\r \t\n\xa0\n\N{EM SPACE}\n\x1c"] * 2
    assert get_values_ordered_by_id(
        drop_duplicate_lines(create_documents_df(spark, texts)), "text"
    ) == [texts[0], "\v\f\r \t"]
