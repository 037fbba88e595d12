"""Description reports across all holders: keyword matches and clusters of spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    monotonically_increasing_id,
    struct,
    when,
)

from ledgerloom.functions.keywords import KEYWORD_SETS, union_keywords
from ledgerloom.functions.text import wording
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import enable_skew_join
from ledgerloom.operators.near_texts import find_single_edit_edges
from ledgerloom.storage.scratch import materialize

# Minimum length for fuzzy matching. In shorter strings, one edit too often changes the meaning.
MIN_LINKED_LENGTH = 12


def find_keyword_matches(movements: DataFrame) -> DataFrame:
    """Return the descriptions matched by each keyword set, with movement and holder counts."""
    matched_sets = [
        when(keyword_set.found_in(), name) for name, keyword_set in KEYWORD_SETS.items()
    ]
    return (
        movements.filter(union_keywords(*KEYWORD_SETS.values()).found_in())
        .groupBy("description")
        .agg(
            count("*").alias("movements"), count_distinct("holder_id").alias("holders")
        )
        .select(explode(array_compact(array(*matched_sets))).alias("keyword_set"), "*")
    )


def cluster_descriptions(movements: DataFrame) -> DataFrame:
    """Cluster normalized descriptions connected by an edit distance of 1.

    Each cluster is named after its most frequent description.
    """
    # Materialize before use so that the generated IDs stay stable.
    texts = materialize(
        movements.groupBy("description")
        .count()
        .groupBy(wording("description").alias("text"))
        .agg(F.sum("count").alias("movements"))
        .filter(col("text") != "")
        .withColumn("id", monotonically_increasing_id())
    )
    edges = find_single_edit_edges(texts.filter(length("text") >= MIN_LINKED_LENGTH))
    members = materialize(
        texts.join(
            connected_components(edges).toDF("id", "component"), "id", "left"
        ).select(
            coalesce("component", "id").alias("family"),
            col("text").alias("clean_description"),
            "movements",
        )
    )
    most_frequent = F.min(struct(-col("movements"), "clean_description"))[
        "clean_description"
    ]
    clusters = members.groupBy("family").agg(
        most_frequent.alias("family_name"), count("*").alias("family_size")
    )
    return members.join(enable_skew_join(clusters), "family").drop("family")
