"""Count tokens using a cache keyed by content digest and tokenizer digest."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, octet_length

from ledgerloom.llm.columns import sanitize_utf8, or_empty, text_digest
from ledgerloom.llm.tokenizer import ID_BYTES, SharedTokenizer
from ledgerloom.operators.prefilter import possibly_among, split_by_keys
from ledgerloom.session import create_local_dataframe
from ledgerloom.storage import files
from ledgerloom.storage.scratch import materialize

_CACHE_SCHEMA = "tokenizer_digest string, digest binary, n_tokens long"


class TokenCountCache:
    """Persistent token counts. Each append writes a new directory, visible once committed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def entries(self) -> DataFrame:
        """Return all committed entries. Concurrent jobs may have written duplicates."""
        paths = [
            f"{self.folder}/{name}" for name in files.children(self.spark, self.folder)
        ]
        paths = [path for path in paths if files.is_committed(self.spark, path)]
        if not paths:
            return create_local_dataframe(self.spark, [], _CACHE_SCHEMA)
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(*paths)

    def counts(self, tokenizer: SharedTokenizer, keys: DataFrame) -> DataFrame:
        """Return this tokenizer version's count for each cached ``digest`` that may be in ``keys``.

        Most other entries are filtered out before the shuffle, so small jobs stay cheap even when
        the cache is large.
        """
        cached = self.entries().filter(col("tokenizer_digest") == tokenizer.digest)
        cached = possibly_among(cached, keys, ["digest"])
        return cached.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, tokenizer: SharedTokenizer, counts: DataFrame) -> DataFrame:
        """Write new counts and read them back. An interrupted write commits nothing."""
        path = f"{self.folder}/counts-{uuid4().hex}"
        counts.withColumn("tokenizer_digest", lit(tokenizer.digest)).write.parquet(path)
        files.mark_committed(self.spark, path)
        return self.spark.read.schema(counts.schema).parquet(path)


def count_tokens(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    cache: TokenCountCache,
    normalize: Callable[[Column], Column] = or_empty,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's normalized ``text``.

    Only cache misses are tokenized, once per distinct text, and their counts are then cached. The
    default normalization only replaces null with an empty string, since any other change could
    alter a count.

    Returns one row per input row, including null ids and duplicates. Empty text has no tokens, long
    texts are not truncated, and invalid UTF-8 is encoded as U+FFFD. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select("doc_id", or_empty(normalize(col("text"))).alias("text"))
    texts = texts.withColumn("digest", text_digest("text"))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    keys = materialize(texts.select("doc_id", n_bytes, "digest"))
    cache_status = materialize(
        keys.groupBy("digest")
        .agg(count("*").alias("copies"))
        .join(cache.counts(tokenizer, keys), "digest", "left")
        .withColumn("missing", col("n_tokens").isNull())
    )
    counts = cache_status.filter("NOT missing").select("digest", "n_tokens")
    if not cache_status.filter("missing").isEmpty():
        misses = _distinct_cache_misses(texts.select("digest", "text"), cache_status)
        new_counts = misses.select("digest", _token_count(tokenizer).alias("n_tokens"))
        counts = counts.union(cache.append(tokenizer, new_counts))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _distinct_cache_misses(texts: DataFrame, cache_status: DataFrame) -> DataFrame:
    """Return deduplicated cache misses, avoiding a shuffle for texts that are already unique."""
    cached_or_duplicated = cache_status.filter(~col("missing") | (col("copies") > 1))
    candidates, unique_misses = split_by_keys(texts, cached_or_duplicated, ["digest"])
    missing_keys = possibly_among(
        cache_status.filter("missing"), cached_or_duplicated, ["digest"]
    )
    deduplicated = possibly_among(candidates, missing_keys, ["digest"]).dropDuplicates(
        ["digest"]
    )
    return unique_misses.unionByName(
        deduplicated.join(missing_keys, "digest", "left_semi")
    )


def _token_count(tokenizer: SharedTokenizer) -> Column:
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for texts in batches:
            encode = encode or tokenizer.encoder()
            yield pa.array(
                [len(encode(text.as_py())) // ID_BYTES for text in texts], pa.int64()
            )

    return arrow_udf(count_batch_tokens, "long")(sanitize_utf8("text"))
