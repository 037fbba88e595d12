"""Job entry points for a corpus directory of ``documents``, ``pages`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from ledgerloom.llm import quality_rules, url_filter
from ledgerloom.llm.decontamination import as_completion_items, find_leaks
from ledgerloom.llm.jaccard import similarity_classes
from ledgerloom.llm.lm_scoring import score_documents
from ledgerloom.llm.packing import tokenize_and_split, pack_pieces
from ledgerloom.llm.token_counts import TokenCountCache, count_tokens
from ledgerloom.llm.tokenizer import load_tokenizer
from ledgerloom.storage.scratch import materialize, create_temp_dir

FOLDS = 10
TOKEN_LIMIT = 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Allowed and blocked host and path prefixes. These take precedence over pattern rules.
SITE_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task holds several 64 MB buffers.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table after configuring the session's Arrow batch size for text."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items as questions and answers."""
    return as_completion_items(read_table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return score_documents(read_table(spark, data_dir, "documents"), training=fold != 0)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, load_tokenizer(spark, tokenizer_file))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens. Pass ``cache_dir`` to reuse earlier counts."""
    cache = TokenCountCache(spark, cache_dir or create_temp_dir(spark))
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, load_tokenizer(spark, tokenizer_file), cache)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(
    spark: SparkSession, data_dir: str, filter_list: str | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching site ``rule``, or else by a ``pattern``.

    Patterns from the ``filter_list`` file or directory are added to the built-in ones.
    """
    site_rules = url_filter.site_rules(spark, SITE_RULES)
    rules = site_rules.union(
        url_filter.pattern_rules(spark, url_filter.LOW_VALUE_PATTERNS)
    )
    if filter_list:
        rules = rules.union(url_filter.read_filter_list(spark, filter_list))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = col("rule").isin(*SITE_RULES)
    return url_filter.apply_url_rules(pages, rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that quote a benchmark item, with the item and the match evidence."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and failure bits, to store and evaluate under any policy."""
    return quality_rules.build_ledger(read_table(spark, data_dir, "documents"))


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Return each document's metrics, failure bits and verdict under a ``policy`` version.

    If ``ledger_dir`` points to a stored ``quality_ledger``, no text is read.
    """
    selected_policy = quality_rules.get_policy(policy)
    ledger = _stored_ledger(spark, data_dir, ledger_dir)
    base_failed = quality_rules.BASE.violations(col("failure_bits")) != 0
    return quality_rules.apply_policy(ledger, selected_policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def quality_rule_ablations(
    spark: SparkSession,
    data_dir: str,
    policy: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Report what each quality rule rejects and the effect of toggling it in the policy."""
    selected_policy = quality_rules.get_policy(policy)
    return quality_rules.compute_ablations(
        _stored_ledger(spark, data_dir, ledger_dir), selected_policy
    )


def _stored_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str | None
) -> DataFrame:
    if ledger_dir:
        return spark.read.parquet(ledger_dir)
    return materialize(quality_ledger(spark, data_dir))
