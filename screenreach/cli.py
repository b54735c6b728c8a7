"""The command line: route an invitation list, keep tables current, or run a single job."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from screenreach.errors import InputError, OutreachError
from screenreach.incremental import RecordStore
from screenreach.plans import (
    attendance,
    calling,
    effort,
    evaluation,
    intake,
    list_checks,
    lists,
    modelling,
    preparation,
    quality,
    training,
    triage,
    what_if,
)
from screenreach.plans.outreach import import_inputs, input_faults, run_outreach
from screenreach.session import build_session
from screenreach.settings import read_settings
from screenreach.sources.layouts import KINDS
from screenreach.sources.tables import read_table, store_table
from screenreach.streaming.launch import STREAMS, start_stream

JOB_MODULES = (
    intake,
    preparation,
    training,
    triage,
    lists,
    modelling,
    evaluation,
    what_if,
    list_checks,
    quality,
    attendance,
    calling,
    effort,
)

# Every command supplies these parameters; a job's remaining parameters become CLI options.
COMMON_PARAMETERS = ("spark", "data_dir", "output", "rules", "settings")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a directory of raw tables, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_input_paths(options: argparse.Namespace) -> dict[str, str]:
    return {kind: getattr(options, kind) for kind in KINDS}


def _route(spark: SparkSession, options: argparse.Namespace) -> None:
    routed = run_outreach(
        spark,
        **_get_input_paths(options),
        output=options.output,
        rules=options.rules,
        settings=options.settings,
    )
    routed.groupBy("route", "reason").count().orderBy("route", "reason").show(
        truncate=False
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    faults = store_table(
        input_faults(spark, **_get_input_paths(options)), options.output, "faults"
    )
    if count := faults.count():
        faults.orderBy("file_path", "record_no").show(truncate=100)
        raise InputError(
            f"The inputs have {count} faults, listed in {options.output}/faults."
        )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    import_inputs(spark, options.output, **_get_input_paths(options))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    RecordStore(spark, options.store, options.rules).merge_folder(
        options.data_dir, options.number
    )


def _triage_store(spark: SparkSession, options: argparse.Namespace) -> None:
    invitees = read_table(spark, options.data_dir, "invitees")
    triaged = RecordStore(spark, options.store, options.rules).triage(invitees)
    store_table(triaged, f"{options.output}/results", "triage_store").show(truncate=40)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    directories = options.inbox, options.data_dir, options.output
    query = start_stream(
        spark,
        options.name,
        *directories,
        every=options.every,
        model_dir=options.model_dir,
        rules=options.rules,
        settings=options.settings,
    )
    query.awaitTermination()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_params = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in job_params
    }
    result = options.job(spark, **job_kwargs)
    store_table(result, f"{options.output}/results", options.job.__name__).show(
        truncate=40
    )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job parameter as a CLI option, inferring its type from the default value."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    match default:
        case None:
            type_kwargs = {}
        case tuple():
            type_kwargs = {"type": type(default[0]), "nargs": "+"}
        case datetime.date():
            type_kwargs = {"type": datetime.date.fromisoformat}
        case _:
            type_kwargs = {"type": type(default)}
    command.add_argument(
        flag, default=default, help="default: %(default)s", **type_kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="screenreach", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.add_argument(
            "--config", help="TOML file with [rules] and [model] settings"
        )
        command.set_defaults(run=handler)
        return command

    for command in (
        add_command(
            "route", _route, "Turn four CSV inputs into the six outreach lists."
        ),
        add_command(
            "check", _check, "List every fault in the files of four CSV inputs."
        ),
        add_command(
            "import", _import, "Store four CSV inputs as the raw tables that jobs read."
        ),
    ):
        for kind in KINDS:
            command.add_argument(kind, help=f"CSV file, folder or glob of {kind}")
        command.add_argument("output", help="folder to write to")

    command = add_command(
        "merge", _merge, "Merge one delivery into the stored history."
    )
    command.add_argument(
        "data_dir", help="folder with the delivery's raw Parquet tables"
    )
    command.add_argument(
        "number", type=int, help="number of the delivery; each is applied once"
    )
    command.add_argument("store", help="folder of the stored history")

    command = add_command(
        "triage_store", _triage_store, "Triage a list from the stored history."
    )
    command.add_argument(
        "data_dir", help="folder with the raw Parquet table of invitees"
    )
    command.add_argument("store", help="folder of the stored history")
    command.add_argument(
        "output", help="folder to write to; the result is results/triage_store"
    )

    command = add_command(
        "stream", _stream, "Process the files that arrive in a folder."
    )
    command.add_argument("name", choices=STREAMS, help="streaming job to run")
    command.add_argument("inbox", help="folder that raw Parquet files arrive in")
    command.add_argument(
        "data_dir", help="folder of the complete raw tables that the job looks up"
    )
    command.add_argument("output", help="folder for results and saved progress")
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command.add_argument(
        "--model-dir", help="saved model for route_invitees to score with"
    )

    for name, job in discover_jobs().items():
        command = add_command(name, _run_job, inspect.getdoc(job))
        command.add_argument("data_dir", help="folder of raw Parquet tables")
        command.add_argument(
            "output", help=f"folder to write to; the result is results/{name}"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in COMMON_PARAMETERS:
                _add_option(command, parameter)
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("screenreach").setLevel(logging.INFO)
    try:
        options.rules, options.settings = read_settings(options.config)
        options.run(build_session(), options)
    except OutreachError as error:
        print(f"screenreach: {error}", file=sys.stderr)
        return 1
    return 0
