"""Export extracted records as JSON Lines to preview a load without modifying bronze."""

from collections.abc import Mapping
from datetime import datetime
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from ledgerloom.banks import BANKS, CSV_BANKS, Bank, bank_by_code
from ledgerloom.inputs import read_statement_files, read_workbooks
from ledgerloom.operators.frames import union_all
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.statements import (
    parse_statement_lines,
    extract_statement_records,
)
from ledgerloom.sources.workbooks import convert, extract_workbook_records
from ledgerloom.storage.files import exists

# Maps each field expected in a usable statement to its bank-specific source columns.
EXPECTED_FIELDS = {
    "fecha": ("fecha",),
    "description": ("concepto", "descripcion"),
    "amount": ("debito", "credito"),
    "saldo": ("saldo",),
}


def extract_records(
    spark: SparkSession, data_dir: str, run_time: datetime, bank_code: str | None = None
) -> dict[Bank, DataFrame]:
    """Extract records for one or all banks, including the balance and blank lines a load drops."""

    def extract_bank_records(bank: Bank) -> DataFrame:
        if bank in CSV_BANKS:
            lines_df = parse_statement_lines(
                read_statement_files(spark, data_dir), bank
            )
            return extract_statement_records(lines_df, bank, run_time)
        return extract_workbook_records(
            convert(read_workbooks(spark, data_dir)), run_time
        )

    return {
        bank: extract_bank_records(bank)
        for bank in (BANKS if bank_code is None else [bank_by_code(bank_code)])
    }


def export(
    records_by_bank: Mapping[Bank, DataFrame], out_dir: str, run_time: datetime
) -> dict[Bank, DataFrame]:
    """Write each bank's records to ``<out_dir>/<stream>-<run time>`` and read them back.

    If the path already exists, a numeric suffix is added to preserve earlier exports.
    """
    spark = next(iter(records_by_bank.values())).sparkSession

    def write_and_read(bank: Bank) -> DataFrame:
        base_path = f"{out_dir}/{bank.table}-{run_time:%Y%m%dT%H%M%S}"
        candidate_paths = chain(
            [base_path], (f"{base_path}-{suffix}" for suffix in count(2))
        )
        path = next(
            candidate for candidate in candidate_paths if not exists(spark, candidate)
        )
        records_by_bank[bank].write.json(path, ignoreNullFields=False)
        return spark.read.json(
            path, schema=records_by_bank[bank].schema, mode="FAILFAST"
        )

    return dict(
        zip(records_by_bank, run_in_parallel(spark, write_and_read, records_by_bank))
    )


def count_populated_fields(records_by_bank: Mapping[Bank, DataFrame]) -> DataFrame:
    """Count files, records and non-null values of each expected field per holder and stream."""
    records_df = union_all(records_by_bank.values())
    missing_columns = set(chain(*EXPECTED_FIELDS.values())) - set(records_df.columns)
    return (
        records_df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))
        .groupBy("holder_id", col("_sdc_stream").alias("stream_name"))
        .agg(
            count_distinct("file_id").alias("files"),
            F.count("*").alias("records"),
            *[
                F.count(coalesce(*columns)).alias(f"with_{field}")
                for field, columns in EXPECTED_FIELDS.items()
            ],
        )
    )


def find_missing_fields(counts_df: DataFrame) -> list[str]:
    """Return ``stream.field`` for each field a bank should supply that is null in every record."""
    sum_exprs = [F.sum(f"with_{field}").alias(field) for field in EXPECTED_FIELDS]
    counts_by_stream = {
        row.stream_name: row
        for row in counts_df.groupBy("stream_name").agg(*sum_exprs).collect()
    }
    return [
        f"{bank.table}.{field}"
        for bank in BANKS
        if bank.table in counts_by_stream
        for field, columns in EXPECTED_FIELDS.items()
        if set(columns) & set(bank.columns) and not counts_by_stream[bank.table][field]
    ]
