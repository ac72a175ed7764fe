"""Load, check and analyse clinical-trial cell counts on Spark."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cytoloom.catalog import get_jobs, get_job_summary
from cytoloom.cohort import CRITERIA, STUDY_COHORT, Cohort
from cytoloom.plans.inventory import table_row_counts_job
from cytoloom.plans.loading import LoadError
from cytoloom.plans.reports import load_and_analyze, summarize_results
from cytoloom.plans.uploads import load_files_together, rejected_files
from cytoloom.session import build_session
from cytoloom.sources.exports import Exports
from cytoloom.sources.sheets import Sheets
from cytoloom.sources.store import Store

WILDCARD = "*"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Faulty or missing input ends with a message and exit status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _list:
        return _list()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cytoloom").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (FileNotFoundError, LoadError, argparse.ArgumentError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list() -> None:
    for name, job in get_jobs().items():
        print(f"{name:30}{get_job_summary(job)}")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    load_files_together(store, Sheets(spark, options.sheets), options.strict)
    table_row_counts_job(spark, store.path).show()
    _show_rejected(rejected_files(store.read("files")), options.show)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    results = load_and_analyze(
        spark,
        Sheets(spark, options.sheets),
        options.output,
        _build_cohort(options),
        options.strict,
    )
    summarize_results(results).show(options.show, truncate=False)
    _show_rejected(results["rejected_files"], options.show)


def _show_rejected(files: DataFrame, n_rows: int) -> None:
    if not files.isEmpty():
        print("These sheets were not loaded:")
        files.show(n_rows, truncate=False)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_jobs()[options.name]
    cohort = _build_cohort(options)
    given = {
        name: getattr(options, name)
        for name in ("output", "populations", "strict")
        if getattr(options, name)
    }
    if cohort != STUDY_COHORT:
        given["cohort"] = cohort
    if unused := given.keys() - inspect.signature(job).parameters:
        raise argparse.ArgumentError(
            None, f"{options.name} takes no {' or '.join(sorted(unused))}."
        )
    result = job(spark, options.data, **given)
    if options.export:
        result = Exports(spark, options.export).publish(**{options.name: result})[
            options.name
        ]
    result.show(options.show, truncate=40)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.store).compact(*options.tables)


def _build_cohort(options: argparse.Namespace) -> Cohort:
    values = {
        field.name: getattr(options, field.name) for field in dataclasses.fields(Cohort)
    }
    return Cohort(
        **{name: None if value == WILDCARD else value for name, value in values.items()}
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    common.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty input instead of setting it aside",
    )
    cohort = argparse.ArgumentParser(add_help=False)
    for name in CRITERIA:
        flag = f"--{name.replace('_', '-')}"
        cohort.add_argument(
            flag,
            default=getattr(STUDY_COHORT, name),
            help=f"'{WILDCARD}' for any (default: %(default)s)",
        )
    cohort.add_argument(
        "--baseline-time", type=int, default=STUDY_COHORT.baseline_time, metavar="DAY"
    )

    parser = argparse.ArgumentParser(prog="cytoloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=description, description=description, parents=parents
        )
        added.set_defaults(command=action)
        return added

    run = command(
        _run, "load CSV sheets and write all standard result files", common, cohort
    )
    run.add_argument("sheets", help="a .csv file, or a folder of them")
    run.add_argument("output", help="the folder for the store and the results")

    load = command(_load, "load CSV sheets into a store", common)
    load.add_argument("sheets", help="a .csv file, or a folder of them")
    load.add_argument("store")

    job = command(_job, "run one job and print its result", common, cohort)
    job.add_argument(
        "name", choices=get_jobs(), metavar="name", help="see the list command"
    )
    job.add_argument(
        "data", help="a store, or a folder with one <table>.parquet per table"
    )
    job.add_argument(
        "--output",
        metavar="DIR",
        help="where a job that writes tables or files keeps them",
    )
    job.add_argument(
        "--export", metavar="DIR", help="also write the whole result as CSV"
    )
    job.add_argument(
        "--populations",
        nargs="+",
        metavar="NAME",
        help="the populations for frequency_view",
    )

    compact = command(_compact, "merge the appends and upserts of a store's tables")
    compact.add_argument("store")
    compact.add_argument("tables", nargs="*", help="default: all")

    command(_list, "list the jobs")
    return parser
