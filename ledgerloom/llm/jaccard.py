"""Near-duplicate detection using the Jaccard similarity of word shingles.

Pairwise overlaps are the entries of A times its transpose, where A is the document-by-shingle
incidence matrix. The product is exact, barring 64-bit hash collisions, and is computed only for
candidate pairs that could link, i.e. meet the similarity threshold:

1. Deduplicate identical texts into one row.
2. Sort each column block, drop single-entry columns, and merge columns with identical row sets into
   one weighted column. Hot columns that are too large for a block are salted across all blocks.
3. Apply prefix filtering: given its size, a row must share one of its rarest columns with any
   match. It is assigned to the block of each such column's pivot, which similar columns share. Most
   rows have no such column and are pruned, and rows that share a long passage but too little to
   link are not paired with each other.
4. Collapse linked rows that differ only in shingles unique to them. A template filled in a billion
   times therefore costs no more than exact duplicates would.
5. Split blocks into tiles, multiply each tile, and discard pairs below the minimum overlap for
   their sizes. A tile emits link counts and a spanning forest, never individual pairs.
6. If only clusters are needed, process a few random tiles of each large block first. Rows they
   connect are not compared again, so the cost of a near-duplicate cluster is linear in its size.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import release_memory
from ledgerloom.llm.columns import or_empty, text_digest
from ledgerloom.llm.incidence import shared_entries, size_and_probes
from ledgerloom.llm.tile_product import link_tile
from ledgerloom.llm.tiling import all_tiles, trial_tiles
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import union_all, unique_column_name
from ledgerloom.operators.prefilter import possibly_among, split_by_keys
from ledgerloom.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for linking texts.

    The other fields limit per-task memory and do not affect the result.
    """

    words: int = 5
    percent: int = 75
    block_entries: int = 2**20
    strip_rows: int = 1024

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")


def similarity_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle
    size forms a single shingle, and long texts are never truncated. Null or blank texts have no
    shingles and no links. ``component_id`` is the smallest id in the document's cluster (connected
    component), and ``n_links`` is the number of other rows directly linked to it; the threshold is
    inclusive. Rows with null or duplicate ids are processed normally, but ``component_id`` is null
    only if the cluster has no other id. Other columns are ignored. Empty input gives empty output.

    Counting visits every link. With ``count_links=False`` the clusters are the same, ``n_links`` is
    omitted, and large near-duplicate clusters are much cheaper to process.
    """
    doc_digests, texts = _classify(docs, config, count_links)
    has_words = col("n_shingles") > 0
    clusters = doc_digests.join(texts, "digest").select(
        "doc_id",
        "n_shingles",
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, col("n_links")).otherwise(0).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` cluster, with all columns.

    Duplicate rows are reduced to one. Rows without words are singleton clusters and are all kept.
    Almost no text is shuffled, apart from the representative of each cluster with duplicates.
    """
    digest_col = unique_column_name(docs, "digest")
    id_col = unique_column_name(docs, "keeper")
    is_linked = (col("n_shingles") > 0) & (col("n_links") > 0)
    _, texts = _classify(docs, config, count_links=False)
    texts = texts.select("digest", "component_id", "leads", is_linked)
    texts = materialize(texts.toDF(digest_col, id_col, "leads", "linked"))
    linked_digests = texts.filter("linked").select(digest_col)
    keyed_docs = docs.withColumns(
        {digest_col: text_digest("text"), id_col: col("doc_id").cast("long")}
    )
    candidates, unique_docs = split_by_keys(keyed_docs, linked_digests, [digest_col])

    false_positives = possibly_among(
        texts.filter("NOT linked"), linked_digests, [digest_col]
    )
    unlinked_docs = possibly_among(candidates, false_positives, [digest_col]).join(
        linked_digests, digest_col, "left_anti"
    )
    representatives = texts.filter("linked AND leads").select(digest_col, id_col)
    dedup_key = struct(*representatives.columns).alias(digest_col)
    representative_docs = (
        possibly_among(candidates, representatives, representatives.columns)
        .withColumn(digest_col, dedup_key)
        .dropDuplicates([digest_col])
        .join(representatives.select(dedup_key), digest_col, "left_semi")
    )
    return union_all(
        df.drop(digest_col, id_col)
        for df in (unique_docs, unlinked_docs, representative_docs)
    )


def _classify(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest`` and each digest's cluster assignment."""
    docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), or_empty("text").alias("text")
    )
    docs = docs.withColumn("digest", text_digest("text"))
    docs_with_stats = docs.withColumn(
        "set", size_and_probes(config.words, config.block_entries)
    )
    doc_stats = materialize(docs_with_stats.select("doc_id", "digest", "set.*"))
    texts = materialize(_assign_row_ids(doc_stats))

    n_entries = texts.agg(F.sum("n_shingles")).first()[0] or 0
    n_blocks = 1 + n_entries // config.block_entries
    probes = doc_stats.select("digest", explode("probes").alias("shingle")).distinct()
    entries = shared_entries(_matrix_rows(docs, texts), probes, config.words, n_blocks)
    rows = materialize(_linkable_rows(entries, texts, config.percent))
    duplicates = materialize(_find_duplicate_rows(rows))
    rows = materialize(
        rows.join(duplicates.drop("copies"), "row", "left")
        .filter(coalesce("root", "row") == col("row"))
        .withColumn("copies", coalesce("all_copies", "copies"))
        .drop("root", "all_copies")
    )
    links = _find_links(rows, config, count_links)
    return doc_stats.select("doc_id", "digest"), _label_components(
        texts, links.union(_expand_duplicate_links(duplicates, links))
    )


def _assign_row_ids(doc_stats: DataFrame) -> DataFrame:
    """Give each distinct text a ``row`` id: its smallest doc id, or a hash if null or ambiguous."""
    texts = doc_stats.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    ambiguous_ids = (
        texts.groupBy("first_id").agg(count("*").alias("users")).filter("users > 1")
    )
    unique_id = when(col("users").isNull(), col("first_id"))
    return (
        texts.join(ambiguous_ids, "first_id", "left")
        .withColumn("row", coalesce(unique_id, xxhash64("digest")))
        .drop("users")
    )


def _matrix_rows(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``row`` id. Texts without duplicates skip the shuffle."""
    remapped_texts = texts.filter(
        (col("copies") > 1) | ~col("row").eqNullSafe(col("first_id"))
    )
    candidates, unique_docs = split_by_keys(docs, remapped_texts, ["digest"])
    deduplicated = (
        candidates.drop("doc_id").dropDuplicates(["digest"]).join(texts, "digest")
    )
    return unique_docs.select(col("doc_id").alias("row"), "text").union(
        deduplicated.select("row", "text")
    )


def _linkable_rows(entries: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return the sparse vectors and prefix pivots of the rows that pass prefix filtering.

    A match must overlap a row by at least ``percent`` of the row's size, so at least that much
    weight remains from their rarest shared column onward. The prefix is all columns for which this
    holds. A match of equal or larger size needs more overlap; that shorter prefix gives ``homes``.
    """
    suffix_window = Window.partitionBy("row").orderBy(desc("frequency"), desc("column"))
    in_prefix = 100 * col("remaining") >= percent * col("n_shingles")
    in_short_prefix = (100 + percent) * col("remaining") >= 2 * percent * col(
        "n_shingles"
    )

    def collect_pivots(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("pivot"))))

    return (
        entries.repartition("row")
        .groupBy("row", "column", "frequency", "pivot")
        .agg(F.sum("weight").alias("weight"))
        .join(texts.select("row", "n_shingles", "copies"), "row")
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .groupBy("row", "n_shingles", "copies")
        .agg(
            collect_list(struct("column", "weight")).alias("vector"),
            collect_pivots(in_prefix).alias("pivots"),
            collect_pivots(in_short_prefix).alias("homes"),
        )
        .filter(size("pivots") > 0)
        .withColumns({"columns": col("vector.column"), "weights": col("vector.weight")})
        .drop("vector")
    )


def _find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Group linked rows with the same size and shared columns, and map each to its group's ``root``."""
    signature = struct("n_shingles", xxhash64(sort_array("columns")), col("pivots")[0])
    rows = rows.filter(size("homes") > 0).select(
        "row", "copies", signature.alias("pattern")
    )
    groups = rows.groupBy("pattern").agg(
        F.min("row").alias("root"),
        F.sum("copies").alias("all_copies"),
        count("*").alias("size"),
    )
    return rows.join(materialize(groups.filter("size > 1")), "pattern").drop(
        "pattern", "size"
    )


def _expand_duplicate_links(duplicates: DataFrame, links: DataFrame) -> DataFrame:
    """Count each duplicate row's links within its group, plus those inherited from its root."""
    root_links = links.groupBy(col("row").alias("root")).agg(
        F.sum("links").alias("found")
    )
    inherited_links = coalesce(when(col("row") != col("root"), col("found")), lit(0))
    link_count = col("all_copies") - col("copies") + inherited_links
    return duplicates.join(materialize(root_links), "root", "left").select(
        "row", "root", link_count.alias("links")
    )


def _find_links(
    rows: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return, per tile, each linked ``row`` with a connected ``root`` and its count of ``links``.

    With ``count_links=False`` the roots still connect entire clusters, but the counts are only
    guaranteed to be positive.
    """
    row_cost = greatest(
        lit(1 / config.strip_rows), 4 * size("columns") / config.block_entries
    ).cast("decimal(20,9)")

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile_links = link_tile(tile, config.percent)
        release_memory()
        return tile_links

    def compute_links(tiles: DataFrame) -> DataFrame:
        # Repartition by tile, or input already partitioned by block would run each block in one task.
        tile_keys = ("block", "first_strip", "second_strip")
        tiles = tiles.repartition(*tile_keys).groupBy(*tile_keys)
        return materialize(
            tiles.applyInArrow(multiply_tile, "row long, root long, links long")
        )

    if (
        count_links
        or (sampled_links := compute_links(trial_tiles(rows, row_cost))).isEmpty()
    ):
        return compute_links(
            all_tiles(rows.withColumn("component", lit(None).cast("long")), row_cost)
        )
    rows = materialize(rows.join(_components(sampled_links), "row", "left"))
    return sampled_links.union(compute_links(all_tiles(rows, row_cost)))


def _components(links: DataFrame) -> DataFrame:
    edges = links.filter(col("row") != col("root")).select("row", "root").toDF("a", "b")
    return connected_components(edges.distinct()).withColumnRenamed("node", "row")


def _label_components(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Label texts with ``component_id``, ``n_links`` and the cluster representative flag ``leads``."""
    nodes = materialize(
        _components(links)
        .join(links.groupBy("row").agg(F.sum("links").alias("links")), "row")
        .join(texts.select("row", "first_id"), "row")
    )
    sort_key = struct(col("first_id").isNull(), "first_id", "row")
    representatives = materialize(
        nodes.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    labels = nodes.join(representatives, "component").select("row", "links", "leader")
    return texts.join(labels, "row", "left").select(
        "digest",
        "n_shingles",
        coalesce("leader.first_id", "first_id").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        (coalesce("leader.row", "row") == col("row")).alias("leads"),
    )
