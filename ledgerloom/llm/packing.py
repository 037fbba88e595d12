"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import iter_slices
from ledgerloom.llm.bin_evolution import Island
from ledgerloom.llm.columns import sanitize_utf8
from ledgerloom.llm.tokenizer import ID_BYTES, SharedTokenizer, pack_ids
from ledgerloom.operators.frames import unique_column_name
from ledgerloom.storage.scratch import materialize

CAPACITY = 2048

_PACKING_SCHEMA = "shard long, island int, rank int, cost array<long>, bins array<int>, lengths array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Evolutionary search settings. ``shard_pieces`` bounds the memory used per island."""

    shard_pieces: int = 10_000
    islands: int = 4
    population: int = 6
    epochs: int = 3
    generations: int = 30
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian uint32). The first piece holds the remainder and later pieces are full. Null or
    empty text yields only the end token, and invalid UTF-8 is encoded as U+FFFD. Rows with null or
    duplicate ids are processed normally. Other columns are ignored.
    """
    end_token = pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for row_offset, texts in iter_slices(batch["text"]):
                pieces = []
                for row_idx, text in enumerate(texts.to_pylist(), row_offset):
                    ids = encode(text) + end_token
                    for piece_idx, end in enumerate(
                        reversed(range(len(ids), 0, -piece_bytes))
                    ):
                        start = max(end - piece_bytes, 0)
                        pieces.append(
                            (row_idx, piece_idx, start // ID_BYTES, ids[start:end])
                        )
                row_indices, piece_indices, starts, token_ids = zip(*pieces)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(list(row_indices)),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "start": pa.array(starts, pa.int64()),
                        "ids": pa.array(token_ids, pa.binary()),
                    }
                )

    pieces = docs.select(col("doc_id").cast("long"), sanitize_utf8("text")).toDF(
        "doc_id", "text"
    )
    pieces = pieces.mapInArrow(
        split_batches, "doc_id long, piece int, start long, ids binary"
    )
    length = (octet_length("ids") / ID_BYTES).cast("long").alias("length")
    return pieces.select("doc_id", "piece", "start", length, "ids")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Each full piece gets its own sequence. The rest are distributed evenly across shards, and each
    shard is packed by an island-model search: islands evolve in separate tasks, and after each
    epoch their best packing migrates to the next island in a ring. The search uses only lengths.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows and equal lengths are separate pieces, and empty input produces empty output.
    Rows whose length is null or outside 1 to ``capacity`` get a null sequence and offset.
    """
    id_col = unique_column_name(pieces, "item")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        id_col, monotonically_increasing_id()
    )
    pieces = materialize(pieces)
    is_short = col("length").between(1, capacity - 1).eqNullSafe(True)
    is_full = col("length") == capacity
    short_pieces = pieces.filter(is_short)
    items = short_pieces.select(
        col(id_col).alias("item"), col("length").cast("int").alias("length")
    )
    placements = _place(items, capacity, config).withColumnRenamed("item", id_col)
    standalone_pieces = pieces.filter(~is_short).withColumns(
        {
            "sequence_id": when(is_full, col(id_col)),
            "offset": when(is_full, 0).cast("long"),
        }
    )
    return standalone_pieces.unionByName(short_pieces.join(placements, id_col)).drop(
        id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _place(items: DataFrame, capacity: int, config: EvolutionConfig) -> DataFrame:
    n_shards = max(1, -(-items.count() // config.shard_pieces))
    shards = materialize(
        items.groupBy(pmod(xxhash64("item"), n_shards).alias("shard"))
        .agg(sort_array(collect_list(struct("length", "item"))).alias("members"))
        .select("shard", col("members.length").alias("lengths"), col("members.item"))
    )
    islands = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    packings = shards.select("shard", islands, "lengths")
    # Islands are small but compute-heavy, so AQE must not coalesce their partitions by size.
    max_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(n_shards * config.islands, max_partitions)
    for epoch in range(config.epochs):
        packings = packings.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = packings.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _PACKING_SCHEMA
        )
    best_packings = (
        packings.filter(col("rank") == 0)
        .groupBy("shard")
        .agg(min_by("bins", struct("cost", "island")).alias("bins"))
    )
    placements = shards.join(best_packings, "shard").select(
        "shard",
        inline(arrays_zip("item", "lengths", "bins")).alias("item", "length", "bin"),
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy("item")
    return placements.select(
        "item",
        first("item").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves an island and copies its best packing to the next island.

    The function is deterministic, so task retries produce the same result.
    """

    def evolve_island(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch == 0:
            packings = island.founders(config.population)
        else:
            packings = [
                bins.values.to_numpy() for bins in table.sort_by("rank")["bins"]
            ]
        survivors = island.evolve(packings, config.population, config.generations)
        packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "rank": pa.array(
                    [*range(len(survivors)), config.population], pa.int32()
                ),
                "cost": [island.cost(packing) for packing in packings],
                "bins": pa.array(packings, pa.list_(pa.int32())),
                "lengths": pa.array(
                    [lengths] + [None] * len(survivors), pa.list_(pa.int32())
                ),
            }
        )

    return evolve_island
