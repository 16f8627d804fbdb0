"""The command line: what a scheduler or an analyst calls. Exit status 0 means success."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from listinglake.gold.reports import REPORTS, refresh_gold
from listinglake.ingest.discovery import PAGE_LIMIT
from listinglake.ingest.silver import promote_bronze, rebuild_date
from listinglake.jobs import find_jobs
from listinglake.ml.scoring import score_records, train_models
from listinglake.plans.loads import LOADERS, read_fetched_pages, run_load
from listinglake.plans.stages import STAGES, StagedRun
from listinglake.session import build_session
from listinglake.sources.tables import read_tables
from listinglake.sources.warehouse import Warehouse
from listinglake.streaming.loads import RECORD_SOURCES, catch_up, start_load

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; return 0, or 1 if it failed."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except Exception:
        log.exception("The command failed.")
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Make one incremental run from fetched pages to gold."""
    warehouse = _open_warehouse(args)
    pages = read_fetched_pages(warehouse.spark, args.data)
    print(
        json.dumps(
            run_load(warehouse, *pages, args.mode, args.page_limit, args.create_tables)
        )
    )


def _stage(args: argparse.Namespace) -> None:
    """Run a single stage of the load."""
    run = StagedRun(_open_warehouse(args), args.data, args.page_limit)
    print(json.dumps(run.run(first=args.stage, last=args.stage)))


def _init(args: argparse.Namespace) -> None:
    """Create the tables that are missing, and list all."""
    warehouse = _open_warehouse(args)
    warehouse.create_tables()
    print(json.dumps(warehouse.tables()))


def _refresh(args: argparse.Namespace) -> None:
    """Recompute gold reports."""
    print(json.dumps(refresh_gold(_open_warehouse(args), args.report or REPORTS)))


def _recheck(args: argparse.Namespace) -> None:
    """Compare all of bronze with silver, and add whatever silver lacks."""
    print(json.dumps(promote_bronze(_open_warehouse(args), recheck=True)))


def _rebuild(args: argparse.Namespace) -> None:
    """Derive one scrape date of silver anew from bronze, keeping what bronze no longer has."""
    print(json.dumps(rebuild_date(_open_warehouse(args), args.date, args.accept_loss)))


def _stream(args: argparse.Namespace) -> None:
    """Load records or pages as they land, every 15 minutes or once."""
    if args.catch_up:
        catch_up(_open_warehouse(args), args.source, args.landing)
    else:
        start_load(_open_warehouse(args), args.source, args.landing).awaitTermination()


def _train(args: argparse.Namespace) -> None:
    """Store new versions of the price, anomaly and recommendation models."""
    names = ("silver_parts", "silver_prices", "silver_similar")
    if not train_models(*read_tables(build_session(), args.data, *names), args.models):
        raise ValueError(f"{args.data} has no priced listing to learn from.")


def _score(args: argparse.Namespace) -> None:
    """Score the records waiting in bronze with the newest stored models."""
    tables = read_tables(build_session(), args.data, "bronze_listings", "silver_parts")
    _write_or_show(score_records(*tables, args.models), args.output)


def _sql(args: argparse.Namespace) -> None:
    """Run a statement on the warehouse tables."""
    _write_or_show(
        _open_warehouse(args).sql(args.statement, args.parameters), args.output
    )


def _job(args: argparse.Namespace) -> None:
    """Run a job on a folder of input tables or on a warehouse."""
    options = {"location": args.location} if args.location else {}
    _write_or_show(
        find_jobs()[args.name](build_session(), args.data, **options), args.output
    )


def _jobs(_args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in find_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listinglake", description=__doc__)
    commands = parser.add_subparsers(required=True)
    shared = {
        "--warehouse": {"required": True, "help": "the folder of the warehouse"},
        "--data": {
            "required": True,
            "help": "a folder of input tables, or a warehouse",
        },
        "--models": {"required": True, "help": "the folder of the stored models"},
        "--page-limit": {
            "type": int,
            "default": PAGE_LIMIT,
            "help": "search pages per crawl",
        },
        "--output": {
            "help": "a new folder for the whole result; else its first rows are shown"
        },
    }

    def add(command, *options: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **shared[option])
        return subparser

    add(_init, "--warehouse")
    load = add(_load, "--warehouse", "--data", "--page-limit")
    load.add_argument("--mode", choices=LOADERS, default="elt")
    load.add_argument("--create-tables", action="store_true")
    add(_stage, "--warehouse", "--data", "--page-limit").add_argument(
        "stage", choices=STAGES
    )
    add(_refresh, "--warehouse").add_argument(
        "--report", choices=REPORTS, action="append"
    )
    add(_recheck, "--warehouse")
    rebuild = add(_rebuild, "--warehouse")
    rebuild.add_argument("date", type=date.fromisoformat)
    rebuild.add_argument(
        "--accept-loss", action="store_true", help="give up unreadable rows"
    )
    stream = add(_stream, "--warehouse")
    stream.add_argument("source", choices=RECORD_SOURCES)
    stream.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--catch-up", action="store_true", help="load what has landed, then end"
    )
    add(_train, "--data", "--models")
    add(_score, "--data", "--models", "--output")
    sql = add(_sql, "--warehouse", "--output")
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters", type=json.loads, help="values for :names, as a JSON object"
    )
    job = add(_job, "--data", "--output")
    job.add_argument("name", choices=find_jobs(), metavar="name")
    job.add_argument(
        "--location", help="where a job that stores tables or models keeps them"
    )
    add(_jobs)
    return parser
