import pytest
from pyspark.errors import AnalysisException

from ledgerloom.llm.cli import main
from ledgerloom.llm.token_counts import TokenCountCache
from tests.llm.corpus import documents, to_sorted_tuples


@pytest.fixture
def corpus_dir(spark, tmp_path):
    documents(spark, [(1, "one"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_job_applies_options_and_writes_output(spark, corpus_dir):
    output_dir = f"{corpus_dir}/counts"
    cache_dir = f"{corpus_dir}/cache"
    main(["token_counts", corpus_dir, output_dir, "--cache-dir", cache_dir])
    assert to_sorted_tuples(spark.read.parquet(output_dir), "doc_id", "n_tokens") == [
        (1, 1),
        (2, 0),
    ]
    assert TokenCountCache(spark, cache_dir).entries().count() == 2


def test_does_not_overwrite_existing_output_dir(spark, corpus_dir):
    existing_dir = f"{corpus_dir}/documents.parquet"
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["quality_verdicts", corpus_dir, existing_dir])
    assert to_sorted_tuples(spark.read.parquet(existing_dir), "doc_id", "text") == [
        (1, "one"),
        (2, None),
    ]


def test_rejects_option_of_another_job():
    with pytest.raises(SystemExit):
        main(["url_verdicts", "corpus", "out", "--cache-dir", "cache"])
