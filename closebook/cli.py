"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from closebook.context import ReportingContext
from closebook.jobs import discover_jobs
from closebook.session import build_session
from closebook.streaming.upsert import Polling

# argparse settings for options that are not a single string.
OPTION_SPECS = {
    "process_id": {"type": int},
    "roots": {"nargs": "+"},
    "schemas": {"nargs": "+"},
    "tables": {"nargs": "+"},
    "settle_seconds": {"type": float},
    "share": {"type": float},
    "strict": {"action": "store_true"},
}
POLLING_OPTIONS = ("every", "files_per_batch", "rows_per_partition")
CONTEXT_OVERRIDES = {"quarter": int, "active_forecast": str, "working_forecast": str}


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_close_month(month: str) -> ReportingContext:
    return ReportingContext.for_month(*map(int, month.split("-")))


def _add_option(subparser: argparse.ArgumentParser, name: str, default: object) -> None:
    if name == "context":
        subparser.add_argument(
            "--close",
            dest=name,
            type=_parse_close_month,
            default=default,
            metavar="YYYY-MM",
        )
        for field, field_type in CONTEXT_OVERRIDES.items():
            subparser.add_argument(
                _to_flag(field), type=field_type, help="if not the close's usual one"
            )
    elif name == "polling":
        subparser.add_argument(
            "--every", help='keep running and poll this often, e.g. "5 minutes"'
        )
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--rows-per-partition", type=int, default=default.rows_per_partition
        )
    elif default is inspect.Parameter.empty:
        subparser.add_argument(
            _to_flag(name), required=True, **OPTION_SPECS.get(name, {})
        )
    else:
        subparser.add_argument(
            _to_flag(name), default=default, **OPTION_SPECS.get(name, {})
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="closebook", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the delivered tables")
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param.name, param.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data_dir", "save")
    )
    if "context" in options:
        context_args = {field: options.pop(field) for field in CONTEXT_OVERRIDES}
        overrides = {
            field: value for field, value in context_args.items() if value is not None
        }
        options["context"] = replace(options["context"], **overrides)
    if "every" in options:
        options["polling"] = Polling(*map(options.pop, POLLING_OPTIONS))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    result_df = discover_jobs()[job_name](build_session(), data_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
