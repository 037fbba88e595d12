"""Command-line interface.

Exit codes: 0 success, 1 data quality failure, 2 missing monthly aggregate, 3 any error.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import inputs
from ledgerloom.banks import BANK_CODES, BANKS, ITAU, bank_by_code
from ledgerloom.functions.dates import utc_now
from ledgerloom.models import tables
from ledgerloom.models.bronze import loaded_before
from ledgerloom.plans import (
    build,
    convert,
    end_to_end,
    export,
    incremental,
    load,
    validate,
)
from ledgerloom.plans.queries import full_period_audit
from ledgerloom.quality import checks, reconcile
from ledgerloom.quality.queries import reconcile_layers
from ledgerloom.query_index import all_queries
from ledgerloom.reports.imbalance import INVESTIGATE
from ledgerloom.session import get_session
from ledgerloom.sources.streams import stream_raw, stream_statement_files
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming import ingest, investments, loads, movements

logger = logging.getLogger(__name__)

SUCCESS = 0
DATA_FAILED = 1
ERROR = int(reconcile.Outcome.ERROR)

_MAX_DISPLAY_ROWS = 50

# For pass/fail queries: a SQL expression that maps each result row to an exit code.
_QUERY_EXIT_CODES = {
    "dq_results": f"if(passed, {SUCCESS}, {DATA_FAILED})",
    "build_warehouse": f"if(checks_failed = 0, {SUCCESS}, {DATA_FAILED})",
    "validate_warehouse": f"decode(verdict, 'ERROR', {ERROR}, 'SHIFT', {DATA_FAILED}, {SUCCESS})",
}

_STREAMS = {
    "ingest": ingest.ingest_files,
    "movements": movements.publish_first_seen,
    "transfers": movements.publish_transfers,
    "cashflow": movements.maintain_cashflow,
    "investments": investments.track_placements,
    "load-quality": loads.watch_quality,
    "sessions": loads.track_sessions,
}

_OPTIONS = {
    "input": {"help": "folder of input tables or landed files, or a warehouse"},
    "warehouse": {"help": "root folder of the warehouse"},
    "out": {"help": "folder to write to"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "see the command 'list'",
    },
    "stream": {"choices": _STREAMS},
    "since": {
        "type": datetime.fromisoformat,
        "help": "merge what was loaded from this time on",
    },
    "--bank": {"choices": BANK_CODES},
    "--csv-only": {
        "choices": BANK_CODES,
        "help": "load just this bank, from CSV files",
    },
    "--month": {"help": "YYYY-MM"},
    "--holder": {"type": int, "help": "keep only this holder's rows"},
    "--out": {
        "help": "write the whole result there as Parquet instead of showing its start"
    },
    "--warehouse": {"help": "the warehouse to inspect or to store tables in"},
    "--no-test": {
        "action": "store_true",
        "help": "build without running the declared checks",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC; repeat it to resume a run",
    },
    "--select": {"nargs": "+", "choices": build.SELECTORS, "default": build.LAYERS},
    "--store-failures": {"action": "store_true", "help": "keep the offending values"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {"type": int},
}


def _convert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert new and changed workbooks."""
    workbooks_df = inputs.read_workbooks(spark, args.input)
    log_df = inputs.read_conversion_log(spark, args.input)
    result = convert.convert_pending(
        Warehouse(spark, args.warehouse), workbooks_df, args.run_time, log_df
    )
    print(f"{result.converted} converted, {result.skipped} up to date")
    return DATA_FAILED if result.failed else SUCCESS


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the extracted records as JSON Lines and check for missing fields."""
    records = export.extract_records(spark, args.input, args.run_time, args.bank)
    missing_fields = export.find_missing_fields(
        export.count_populated_fields(export.export(records, args.out, args.run_time))
    )
    print(f"missing fields: {', '.join(missing_fields) or 'none'}")
    return DATA_FAILED if missing_fields else SUCCESS


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite the bronze tables with the landed statements."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.csv_only:
        files_df = inputs.read_statement_files(spark, args.input)
        load.load_csv(warehouse, files_df, bank_by_code(args.csv_only), args.run_time)
    else:
        load.load_all(warehouse, *inputs.read_landed(spark, args.input), args.run_time)
    return SUCCESS


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild and test silver and gold from raw or bronze tables."""
    inputs.require_raw_tables(spark, args.input)
    raw_df = inputs.read_raw(spark, args.input)
    results = build.build(
        Warehouse(spark, args.warehouse), raw_df, args.select, not args.no_test
    )
    build.build_report(spark, results).show(truncate=False)
    return (
        SUCCESS
        if all(result.status == build.BUILT for result in results)
        else DATA_FAILED
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load, build and validate, resuming the run if it was interrupted."""
    landed_dfs = inputs.read_landed(spark, args.input)
    stages = end_to_end.run_all(
        Warehouse(spark, args.warehouse), *landed_dfs, args.run_time
    )
    print(f"stages run: {', '.join(stages) or 'none'}")
    return SUCCESS


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all declared data quality checks on the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    results = checks.check_warehouse(warehouse)
    checks.results_to_dataframe(spark, results).show(len(results), truncate=False)
    if args.store_failures:
        checks.store_failing_values(warehouse, warehouse.read)
    checks.require_passed(results)
    return SUCCESS


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare each stored model with a recomputation from source and exit with the outcome."""
    raw_df = inputs.read_raw(spark, args.input)
    results = validate.validate(Warehouse(spark, args.warehouse), raw_df)
    validate.validation_report(spark, results).show(truncate=False)
    return int(validate.get_overall_outcome(results))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the bronze, silver and gold layers and exit with the outcome."""
    report_df = materialize(
        reconcile_layers(spark, args.input, args.bank, args.month, args.warehouse)
    )
    _write_or_show(report_df, args.out)
    outcome = reconcile.overall_outcome(report_df)
    print(outcome.name)
    return int(outcome)


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the six audit reports and show the months that need investigating."""
    output_dir = f"{args.out}/{args.run_time:%Y%m%dT%H%M%S}"
    conclusions_df = full_period_audit(
        spark, args.input, args.bank or ITAU.code, output_dir, args.warehouse
    )
    _write_or_show(
        conclusions_df.filter(conclusions_df["conclusion"] == INVESTIGATE), None
    )
    return SUCCESS


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally merge new loads into silver, one batch per load month."""
    incoming_df = inputs.read_canonical(spark, args.input).filter(
        ~loaded_before(args.since)
    )
    warehouse = Warehouse(spark, args.warehouse)
    batches = incremental.merge_by_load_month(warehouse, incoming_df).merged
    warehouse.compact_if_due(tables.SILVER)
    print(f"batches merged: {', '.join(batches) or 'none'}")
    return SUCCESS


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact each table's batches into a single snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in tables.all_tables():
        warehouse.compact(table)
        for path in warehouse.superseded(table):
            print(f"no longer read: {path}")
    return SUCCESS


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming query until all available data is processed, or indefinitely."""
    if args.stream == "ingest":
        stream_df = stream_statement_files(spark, args.input, args.files_per_batch)
    else:
        banks = [ITAU] if args.stream == "investments" else BANKS
        stream_df = stream_raw(spark, args.input, banks, args.files_per_batch)
    _STREAMS[args.stream](Warehouse(spark, args.warehouse), stream_df, args.every)
    return SUCCESS


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one query or report by name."""
    cli_options = {
        "bank": args.bank,
        "month": args.month,
        "warehouse_dir": args.warehouse,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    query = all_queries()[args.query]
    accepted_params = inspect.signature(query).parameters.keys()
    if unsupported := options.keys() - accepted_params:
        logger.error("%s takes no %s", args.query, " or ".join(sorted(unsupported)))
        return ERROR
    if "run_time" in accepted_params:
        options["run_time"] = args.run_time
    result_df = query(spark, args.input, **options)
    if args.holder is not None:
        result_df = result_df.filter(result_df["holder_id"] == args.holder)
    _write_or_show(result_df, args.out)
    if args.query not in _QUERY_EXIT_CODES:
        return SUCCESS
    return (
        result_df.selectExpr(f"max({_QUERY_EXIT_CODES[args.query]})").first()[0]
        or SUCCESS
    )


_COMMANDS = {
    "convert": (_convert, "input", "warehouse", "--run-time"),
    "export": (_export, "input", "out", "--bank", "--run-time"),
    "load": (_load, "input", "warehouse", "--csv-only", "--run-time"),
    "build": (_build, "input", "warehouse", "--select", "--no-test"),
    "run": (_run, "input", "warehouse", "--run-time"),
    "test": (_test, "warehouse", "--store-failures"),
    "validate": (_validate, "input", "warehouse"),
    "reconcile": (_reconcile, "input", "--warehouse", "--bank", "--month", "--out"),
    "audit": (_audit, "input", "out", "--warehouse", "--bank"),
    "merge": (_merge, "input", "warehouse", "since"),
    "compact": (_compact, "warehouse"),
    "stream": (_stream, "stream", "input", "warehouse", "--every", "--files-per-batch"),
    "query": (
        _query,
        "query",
        "input",
        "--bank",
        "--month",
        "--holder",
        "--warehouse",
        "--out",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return ERROR if exc.code else SUCCESS
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return SUCCESS
    try:
        return args.action(get_session(), args)
    except checks.QualityError as error:
        logger.error("%s", error)
        return DATA_FAILED
    except Exception:
        logger.exception("%s failed", args.command)
        return ERROR


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every query and say what it does.")
    for name, (action, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=action, run_time=utc_now())
    return parser


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.orderBy(df.columns).show(_MAX_DISPLAY_ROWS, truncate=60)
