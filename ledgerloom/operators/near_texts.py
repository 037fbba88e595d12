"""Link texts at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    md5,
    overlay,
    sequence,
    substr,
    unhex,
    when,
)

_SEGMENT_LENGTH = 64
_NO_GAP = -1


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` linking the ``id`` of distinct ``text`` values at edit distance 1.

    Each text is indexed by itself and by every variant with one code point deleted (symmetric
    delete). Texts that share a variant differ by a substitution if the deletion position is the
    same, and by an insertion if one has no deletion. Each text is linked to just one representative
    per group, which gives the same connected components as linking all pairs. A variant has at most
    one text per position and code point, so it cannot become a hot key, however many texts share a
    prefix.

    Variants are generated per segment, with the surrounding prefix and suffix hashed, so a memo of
    thousands of characters is not copied once per character.
    """
    text = col("text")
    start = col("start")
    deletion_pos = col("gap")
    is_original = deletion_pos == _NO_GAP

    def hash_context(width: int) -> Column:
        prefix = left(text, start)
        suffix = substr(text, start + width + 1)
        return concat(md5(prefix), md5(suffix))

    segments = texts.select(
        "id",
        "text",
        explode(sequence(lit(0), length(text), lit(_SEGMENT_LENGTH))).alias("start"),
    ).select(
        "id",
        substr(text, start + 1, lit(_SEGMENT_LENGTH + 1)).alias("segment"),
        hash_context(_SEGMENT_LENGTH).alias("around_whole"),
        hash_context(_SEGMENT_LENGTH + 1).alias("around_gap"),
    )
    variant = when(
        is_original, concat("around_whole", left("segment", lit(_SEGMENT_LENGTH)))
    ).otherwise(concat("around_gap", overlay("segment", lit(""), deletion_pos + 1, 1)))
    # Repartition to spread segments across all tasks before each explodes into dozens of variants.
    variants = (
        segments.repartition(
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
        )
        .withColumn("gap", explode(sequence(lit(_NO_GAP), length("segment") - 1)))
        .select("id", "gap", unhex(md5(variant)).alias("form"))
    )
    variant_window = Window.partitionBy("form").orderBy("gap")
    original_id = F.min(when(is_original, col("id"))).over(variant_window)
    substitution_id = F.min("id").over(variant_window.rangeBetween(0, 0))
    edges = variants.select(
        col("id").alias("a"), coalesce(original_id, substitution_id).alias("b")
    )
    return edges.filter(col("a") != col("b"))
