"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve their input columns, regardless of name. Empty input produces empty
output, ids may be null or duplicated, and texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.packing import tokenize_and_split, pack_pieces
from ledgerloom.llm.quality_rules import filter_accepted
from ledgerloom.llm.queries import (
    read_benchmark,
    read_table,
    configure_arrow_batch_size,
)
from ledgerloom.llm.sanitization import sanitize
from ledgerloom.llm.stages import files_digest, load_or_compute
from ledgerloom.llm.tokenizer import load_tokenizer
from ledgerloom.storage.scratch import create_temp_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return filter_accepted(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. All blank texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark test item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and terms that disclose them, preserving all rows and nulls."""
    configure_arrow_batch_size(spark)
    redacted_df = sanitize(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Null text yields only EOS."""
    configure_arrow_batch_size(spark)
    packed_df = pack_pieces(tokenize_and_split(docs, load_tokenizer(spark)))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Checkpoints are deleted when the application exits unless ``work_dir`` is set. In that case, a
    rerun on the same input files resumes at the first incomplete stage; different files start a
    new run.
    """
    docs = read_table(spark, sf_dir, "documents")
    if work_dir:
        run_dir = f"{work_dir}/run-{files_digest(docs, read_table(spark, sf_dir, 'benchmark'))}"
    else:
        run_dir = create_temp_dir(spark)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
