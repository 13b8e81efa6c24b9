"""Entity resolution for greenhouses and farmers with multiple codes or IDs in the source sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from cropledger.functions.text import fold
from cropledger.operators.graphs import connected_components, resolve_chains
from cropledger.operators.joins import join_group_summary, lookup_join
from cropledger.sources.scratch import materialize


def resolve_code_lineage(
    construction_df: DataFrame, inbound_df: DataFrame
) -> DataFrame:
    """Map each former greenhouse code to its current code, and count the weighings using the former.

    A code renamed to several others follows the smallest. A code whose rename chain leads into a
    cycle has no current code.
    """
    renames_df = construction_df.filter(col("gh_code_lama") != col("gh_code"))
    edges_df = renames_df.groupBy(col("gh_code_lama").alias("source")).agg(
        F.min("gh_code").alias("target"), lit(1).alias("factor")
    )
    weighing_counts_df = inbound_df.groupBy(col("gh_name").alias("source")).count()
    return lookup_join(resolve_chains(edges_df), weighing_counts_df, ["source"]).select(
        col("source").alias("old_code"),
        col("end").alias("current_code"),
        col("hops").cast("int"),
        isnull("end").alias("in_cycle"),
        coalesce("count", lit(0)).alias("inbound_rows"),
    )


def resolve_farmer_identities(enrolments_df: DataFrame) -> DataFrame:
    """Cluster farmer IDs that are connected by shared names, treating each cluster as one person.

    Name matching ignores case and whitespace. ``person_id`` is the smallest ID in the cluster.
    """
    valid_df = enrolments_df.filter(isnotnull("id_farmer"))
    names_df = valid_df.select("id_farmer", fold("farmer_name").alias("name")).filter(
        "name != ''"
    )
    # Linking each ID to the smallest ID with the same name gives the same components as linking all pairs.
    min_ids_df = names_df.groupBy("name").agg(
        F.min("id_farmer").alias("first_id"), count("*").alias("rows")
    )
    edges_df = join_group_summary(names_df, min_ids_df, ["name"], "rows").select(
        "id_farmer", "first_id"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "id_farmer"
    )

    ids_df = (
        valid_df.groupBy("id_farmer").count().join(components_df, "id_farmer", "left")
    )
    ids_df = materialize(ids_df.withColumn("person_id", coalesce("root", "id_farmer")))
    person_counts_df = ids_df.groupBy("person_id").agg(
        count("*").alias("person_ids"), F.sum("count").alias("person_rows")
    )
    return join_group_summary(
        ids_df.select("id_farmer", "person_id"),
        person_counts_df,
        ["person_id"],
        "person_ids",
    )
