"""Test that suggestions for mistyped batch numbers match a brute-force search per greenhouse."""

from collections import Counter

from cropledger.repairs.queries import orphan_batch_suggestions
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows, create_staging_database


def test_suggests_nearest_batch_by_edit_distance(spark, mixed_dir):
    database = create_staging_database(mixed_dir)
    batches = set(database.sql("SELECT gh_name, batch_id FROM batch_master").fetchall())
    inbound_counts = Counter(
        database.sql("SELECT gh_name, batch_number FROM daily_inbound").fetchall()
    )
    known_ids = {batch for _, batch in batches}

    expected = []
    for (greenhouse, batch_number), row_count in inbound_counts.items():
        if greenhouse is None or batch_number is None or batch_number in known_ids:
            continue
        candidates = [
            batch
            for gh_name, batch in batches
            if gh_name == greenhouse and batch is not None
        ]
        distances = {batch: edit_distance(batch_number, batch) for batch in candidates}
        min_distance = min(
            (distance for distance in distances.values() if distance <= 2), default=None
        )
        nearest = [
            batch for batch, distance in distances.items() if distance == min_distance
        ]
        expected.append(
            (
                greenhouse,
                batch_number,
                row_count,
                min(nearest, default=None),
                min_distance,
                len(nearest),
            )
        )

    assert {row[4] for row in expected} == {None, 1, 2}
    assert_same_rows(orphan_batch_suggestions(spark, mixed_dir), expected)
