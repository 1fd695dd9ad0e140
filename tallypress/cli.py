"""The command line: publish or land the input folder, look after what is stored, or run a ready-made query."""

import argparse
import csv
import logging
import sys
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import SparkSession

from tallypress.operators.removal import rules_from_lists
from tallypress.plans.drop_folder import run_drop_folder
from tallypress.plans.retraction import retract
from tallypress.queries.catalogue import catalogue
from tallypress.session import get_cluster_session, get_local_session
from tallypress.settings import Settings
from tallypress.streaming.intake import Intake


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return (
        get_local_session(arguments.local) if arguments.local else get_cluster_session()
    )


def _run_release(arguments: argparse.Namespace) -> int:
    settings = Settings.read(arguments.settings)
    spark = _create_session(arguments)
    lookups = settings.lookups(spark)
    run = settings.run(arguments.run_date)
    if arguments.landed:
        release = Intake(spark, settings.root, settings.fractional).publish(
            lookups, run, arguments.landed
        )
    else:
        release = run_drop_folder(
            spark,
            lookups,
            run,
            by_date=settings.by_date,
            fractional=settings.fractional,
        )
    if release is None:
        return 1
    print(release.files.root)
    return 0


def _run_intake(arguments: argparse.Namespace) -> int:
    settings = Settings.read(arguments.settings)
    spark = _create_session(arguments)
    if not settings.live:
        print(
            "Intake empties the input folder, so the settings must say live = true",
            file=sys.stderr,
        )
        return 1
    Intake(spark, settings.root, settings.fractional).run(
        settings.lookups(spark), arguments.run_date
    )
    return 0


def _print_csv(columns: Sequence[str], rows: Iterable[Sequence]) -> None:
    csv.writer(sys.stdout, lineterminator="\n").writerows(chain([columns], rows))


def _run_retract(arguments: argparse.Namespace) -> int:
    settings = Settings.read(arguments.settings)
    spark = _create_session(arguments)
    results_df = retract(
        spark,
        settings.run(date.today()).output_folder,
        rules_from_lists(spark, **settings.withdraw),
    )
    _print_csv(results_df.columns, results_df.toLocalIterator())
    return 0


def _run_compact(arguments: argparse.Namespace) -> int:
    settings = Settings.read(arguments.settings)
    spark = _create_session(arguments)
    if settings.live:
        reports = Intake(spark, settings.root, settings.fractional).compact()
    else:
        reports = {
            "check_history": settings.run(date.today()).check_history(spark).compact()
        }
    table_stats = (
        (name, before.files, after.files, before.rows, after.rows)
        for name, (before, after) in reports.items()
    )
    _print_csv(
        ["table", "files_before", "files_after", "rows_before", "rows_after"],
        table_stats,
    )
    return 0


def _run_findings(arguments: argparse.Namespace) -> int:
    history = (
        Settings.read(arguments.settings)
        .run(date.today())
        .check_history(_create_session(arguments))
    )
    columns = ["run_date", "check_name", "ach_date", "code"]
    findings_df = (
        history.findings_of(arguments.run_date).select(columns).orderBy(columns)
    )
    _print_csv(columns, findings_df.toLocalIterator())
    return int(findings_df.isEmpty())


def _run_query(arguments: argparse.Namespace) -> int:
    result_df = catalogue()[arguments.name](
        _create_session(arguments), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)
    return 0


def _run_list(_: argparse.Namespace) -> int:
    sys.stdout.write(
        "".join(
            f"{name:32}{query.__doc__.splitlines()[0]}\n"
            for name, query in catalogue().items()
        )
    )
    return 0


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallypress", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    for name, handler, default_date, help_text in (
        (
            "release",
            _run_release,
            date.today(),
            "publish the CSV files that wait in the input folder",
        ),
        (
            "intake",
            _run_intake,
            date.today(),
            "land, check and archive the waiting files without publishing",
        ),
        (
            "findings",
            _run_findings,
            None,
            "print as CSV the codes that a past run's checks found",
        ),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("settings", help="a TOML file like release.example.toml")
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=default_date,
            help=f"default: {default_date or 'the latest'}",
        )
        subparser.set_defaults(command=handler)
    subparsers.choices["release"].add_argument(
        "--landed",
        type=_parse_month,
        nargs="+",
        metavar="YYYY-MM",
        help="publish these months from what intake has landed",
    )

    for name, handler, help_text in (
        (
            "retract",
            _run_retract,
            "take the withdrawn slices out of all the files already published",
        ),
        (
            "compact",
            _run_compact,
            "fold the many small loads of the landing tables and the check history",
        ),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("settings", help="a TOML file like release.example.toml")
        subparser.set_defaults(command=handler)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=catalogue(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_run_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if there is nothing to publish or show."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallypress").setLevel(logging.INFO)
    return arguments.command(arguments)
