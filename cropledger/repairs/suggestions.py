"""Suggest corrections for mistyped batch numbers using fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cropledger.functions.rules import all_not_null
from cropledger.operators.duplicates import deduplicate_by_min
from cropledger.operators.merge import anti_join
from cropledger.operators.similarity import find_fuzzy_matches
from cropledger.sources.scratch import materialize


def suggest_batches(inbound_df: DataFrame, raw_batches_df: DataFrame) -> DataFrame:
    """For each unknown batch number, suggest the closest batch in its greenhouse within two edits.

    ``tied_candidates`` counts the batches at the minimum edit distance; 1 means an unambiguous match.
    """
    keys = ["gh_name", "batch_number"]
    inbound_counts_df = (
        inbound_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    batches_df = raw_batches_df.withColumnRenamed("batch_id", "batch_number")
    unmatched_df = materialize(
        anti_join(inbound_counts_df, batches_df, ["batch_number"])
    )

    candidates_df = batches_df.filter(all_not_null(keys)).select(*keys).distinct()
    matches_df = find_fuzzy_matches(
        unmatched_df.select(*keys).toDF("group", "text"),
        candidates_df.toDF("group", "entry"),
    ).toDF(*keys, "candidate", "edit_distance")
    per_distance_df = matches_df.groupBy(*keys, "edit_distance").agg(
        F.min("candidate").alias("suggested_batch_id"),
        count("*").alias("tied_candidates"),
    )
    best_matches_df = deduplicate_by_min(per_distance_df, keys, by=["edit_distance"])

    suggestions_df = unmatched_df.join(best_matches_df, keys, "left").fillna(
        {"tied_candidates": 0}
    )
    return suggestions_df.select(
        *unmatched_df.columns, "suggested_batch_id", "edit_distance", "tied_candidates"
    )
