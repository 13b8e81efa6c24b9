"""The meaning of SQL ``MERGE`` for tables that have no row-level updates.

Stored rows meet the incoming rows in left and anti joins. Unlike a full outer join, those can be
split on a hot key, and a small delivery can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from cropledger.functions.rules import any_of
from cropledger.operators.cleaning import union_by_name
from cropledger.operators.joins import lookup_join


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    if_changed: Sequence[str] = (),
    prefer: Sequence[str] = (),
) -> DataFrame:
    """The stored rows after matches took the ``update`` columns and other rows were inserted.

    A key that holds a null matches nothing. With ``if_changed``, a match is updated only if one of
    those columns differs with both values non-null. Of several incoming rows for one stored row,
    the greatest by ``prefer`` wins; without ``prefer`` that is an error, as it is in SQL.
    """
    best = F.max(struct(*dict.fromkeys([*prefer, *update, *if_changed])))
    offers = incoming.groupBy(*keys).agg(
        best.alias("_new"), count("*").alias("_offers")
    )

    applies = isnotnull("_offers")
    if if_changed:
        applies &= any_of(col(name) != col(f"_new.{name}") for name in if_changed)
    if not prefer:
        complaint = concat(lit("Several incoming rows match "), to_json(struct(*keys)))
        applies = when(col("_offers") > 1, raise_error(complaint)).otherwise(applies)

    matched = lookup_join(stored, offers, keys).withColumn("_applies", applies)
    updated = matched.withColumns(
        {
            name: when(col("_applies"), col(f"_new.{name}")).otherwise(col(name))
            for name in update
        }
    )
    inserted = anti_join(incoming, stored, keys)
    return union_by_name(part.select(*stored.columns) for part in (updated, inserted))


def replace_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The stored rows after each incoming key's rows replaced all stored rows of that key."""
    return union_by_name(
        [anti_join(stored, incoming, keys), incoming.select(*stored.columns)]
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in ``others``."""
    return lookup_join(rows, others.select(*keys).distinct(), keys, "semi")


def anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """The rows whose key does not occur in ``others``."""
    return lookup_join(rows, others.select(*keys).distinct(), keys, "anti", nulls_match)
