"""Run one job over a corpus folder and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.session import get_session

JOBS = (
    queries.quality_ledger,
    queries.quality_verdicts,
    queries.quality_rule_ablations,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.token_counts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails if ``out_dir`` already exists."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    out_dir = options.pop("out_dir")
    job(get_session(), **options).write.parquet(out_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ledgerloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the corpus folder")
        subparser.add_argument("out_dir", help="a new folder for the result")
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.default is None:
                subparser.add_argument(f"--{name.replace('_', '-')}")
    return parser
