"""Command-line interface: ``python -m docglean <job> <data_dir> [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from docglean.jobs import all_jobs
from docglean.session import build_session
from docglean.sources.store import StoredTable


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per non-keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="docglean")
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in all_jobs().items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.kind != parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    default=parameter.default,
                    **_argument_options(parameter.default),
                )
        command.add_argument(
            "--save", metavar="TABLE", help="also store the result at this path"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    result = job(spark, **options)
    if save_path:
        table = StoredTable(spark, save_path, result.schema)
        table.replace(result)
        result = table.read()
    result.show(num_rows, truncate=60)


def _argument_options(default: object) -> dict:
    """Infer ``add_argument`` keyword arguments from the type of the default value."""
    if default is None:
        return {}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+", "help": f"default: {' '.join(default)}"}
    return {"type": type(default), "help": "default: %(default)s"}
