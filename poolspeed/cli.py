"""The command line: list the standard runs, start one, or project a tape with a given model."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from poolspeed.jobs.projections import store_cashflows, store_projection
from poolspeed.models import Model, RefiSCurve, const_cpr, psa
from poolspeed.plans.catalog import get_standard_runs
from poolspeed.session import build_session
from poolspeed.sources.output import Output
from poolspeed.sources.stored import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        runs = get_standard_runs().items()
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(run).splitlines()[0]}" for name, run in runs
            )
        )
        return
    try:
        result_df = options.action(build_session(options.master), options)
    except (KeyError, ValueError) as exc:
        parser.error(exc.args[0])
    result_df.show(options.show)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run = get_standard_runs()[options.name]
    if "output" in inspect.signature(run).parameters:
        return run(spark, options.data, options.output)
    result_df = run(spark, options.data)
    return (
        Output(spark, options.output).store(options.name, result_df)
        if options.output
        else result_df
    )


def _project(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    scenarios_df = _read_input(spark, options.scenarios) if options.scenarios else None
    job_args = (
        _model(options),
        _read_input(spark, options.tape),
        options.horizon,
        options.output,
        scenarios_df,
    )
    if options.form == "cashflows":
        return store_cashflows(*job_args)
    return store_projection(*job_args, as_paths=options.form == "paths")


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet or a versioned table from another job, such as a rolled-forward tape."""
    table = StoredTable(spark, path)
    return table.read() if table.version else spark.read.parquet(path, mergeSchema=True)


def _model(options: argparse.Namespace) -> Model:
    if options.scurve is not None:
        return RefiSCurve(*options.scurve, model_version=options.model_version)
    if options.cpr is not None:
        return const_cpr(options.cpr, options.model_version)
    return psa(options.psa, options.model_version)


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master, if spark-submit did not set one"
    )
    spark_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="poolspeed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the standard runs")

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="start a standard run"
    )
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument("name", choices=list(get_standard_runs()), metavar="NAME")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--output", help="the folder for the stored tables")

    project_parser = subparsers.add_parser(
        "project", parents=[spark_parser], help="project a tape"
    )
    project_parser.set_defaults(action=_project)
    project_parser.add_argument(
        "--tape", required=True, help="a table with pool_id and age"
    )
    project_parser.add_argument(
        "--scenarios", help="a table with scenario_id and mortgage_rate arrays"
    )
    project_parser.add_argument(
        "--output", required=True, help="the folder for the stored tables"
    )
    project_parser.add_argument(
        "--horizon", type=int, default=360, help="months to project"
    )
    project_parser.add_argument(
        "--form", choices=["speeds", "paths", "cashflows"], default="speeds"
    )
    project_parser.add_argument(
        "--model-version", type=int, default=0, help="the audit stamp"
    )
    model_group = project_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--psa", type=float, metavar="SPEED", help="1.0 is 100 PSA"
    )
    model_group.add_argument("--cpr", type=float, help="a flat annual CPR")
    scurve_metavars = ("FLOOR", "CEILING", "MIDPOINT", "STEEPNESS", "SEASONING")
    model_group.add_argument("--scurve", type=float, nargs=5, metavar=scurve_metavars)
    return parser
