"""Command-line interface: ``python -m crosswind month 2023 12 JFK --data DATA --out OUT``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.functions import lit

from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.functions.weather import CURRENT_RULE, LEGACY_RULE, WeatherRule
from crosswind.jobs.backfill import backfill
from crosswind.jobs.monthly import (
    MonthOptions,
    run_month_from_archives,
    run_month_from_logs,
)
from crosswind.operators.resolve import airport_candidates, classify_requests
from crosswind.plans import all_queries
from crosswind.session import build_session
from crosswind.sources.storage import write_table


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "--data", required=True, help="folder with the input tables or raw files"
    )
    path_parser.add_argument("--out", required=True, help="folder for the results")
    format_parser = argparse.ArgumentParser(add_help=False, parents=[path_parser])
    format_parser.add_argument(
        "--multi-line",
        action="append",
        default=[],
        metavar="TABLE",
        help="its CSV fields span lines",
    )
    format_parser.add_argument(
        "--latitude-first",
        action="store_true",
        help="the airports' coordinates are in that order",
    )
    parser = argparse.ArgumentParser(
        prog="crosswind", description="How weather delays flights."
    )
    subparsers = parser.add_subparsers(required=True)

    month_parser = subparsers.add_parser(
        "month", parents=[format_parser], help="enrich one month of flight archives"
    )
    month_parser.add_argument("year", type=int)
    month_parser.add_argument("month", type=int, choices=range(1, 13))
    month_parser.add_argument(
        "airport",
        nargs="?",
        default="ATL",
        help="a code or a town; it names the output",
    )
    month_parser.add_argument(
        "--pick",
        type=int,
        default=1,
        help="which of a town's candidates to take, from 1",
    )
    month_parser.add_argument(
        "--from-logs",
        action="store_true",
        help="take flight_logs and write to OUT/enriched",
    )
    month_parser.add_argument(
        "--only-airport",
        action="store_true",
        help="keep only the flights from or to the airport",
    )
    month_parser.add_argument(
        "--utc",
        action="store_true",
        help="match weather at the true UTC hour of departure",
    )
    month_parser.add_argument(
        "--legacy",
        action="store_true",
        help="rebuild an earlier output: unconverted wind, no aircraft",
    )
    month_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if a station file has no readings in the month",
    )
    month_parser.add_argument(
        "--refresh",
        action="store_true",
        help="rebuild the stored station map and aircraft lookup",
    )
    month_parser.add_argument(
        "--add-prefix",
        action="store_true",
        help="put an N before the national tails that lack it",
    )
    month_parser.set_defaults(run=_run_month)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[format_parser],
        help="enrich all unfinished months of the flight logs",
    )
    backfill_parser.set_defaults(run=_run_backfill)

    query_parser = subparsers.add_parser(
        "query",
        parents=[path_parser],
        help="run a query and store it as OUT/NAME/result",
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _build_catalog(arguments: argparse.Namespace, rule: WeatherRule) -> Catalog:
    format_options = {
        "multi_line": arguments.multi_line,
        "longitude_first": not arguments.latitude_first,
    }
    return Catalog(build_session(), arguments.data, rule, **format_options)


def _resolve_airport_label(
    catalog: Catalog, airport_text: str, candidate_rank: int
) -> str:
    request = catalog.spark.range(1).select(lit(airport_text).alias("airport_text"))
    if code := classify_requests(request).first().code:
        return code
    candidates = airport_candidates(request, catalog.airports).orderBy("rank").collect()
    for candidate in candidates:
        print(
            f"--pick {candidate.rank}: {candidate.iata_code}  {candidate.airport_name}, {candidate.municipality}"
        )
    if not 1 <= candidate_rank <= len(candidates):
        raise InputError(f"There is no candidate {candidate_rank} for {airport_text!r}")
    return candidates[candidate_rank - 1].iata_code


def _run_month(arguments: argparse.Namespace) -> None:
    catalog = _build_catalog(
        arguments, LEGACY_RULE if arguments.legacy else CURRENT_RULE
    )
    label = _resolve_airport_label(catalog, arguments.airport, arguments.pick)
    options = MonthOptions(
        airports=(label,) if arguments.only_airport else (),
        align_utc=arguments.utc,
        with_aircraft=not arguments.legacy,
        strict=arguments.strict,
        refresh_lookups=arguments.refresh,
        add_prefix=arguments.add_prefix,
    )
    if arguments.from_logs:
        run = run_month_from_logs(
            catalog, arguments.year, arguments.month, arguments.out, options
        )
    else:
        run = run_month_from_archives(
            catalog, arguments.year, arguments.month, label, arguments.out, options
        )
    print(f"{run.report}\nStored in {run.path}")


def _run_backfill(arguments: argparse.Namespace) -> None:
    written_months = backfill(_build_catalog(arguments, CURRENT_RULE), arguments.out)
    print(f"Stored {len(written_months)} months")


def _run_query(arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    out_dir = f"{arguments.out}/{arguments.name}"
    query_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(query).parameters else {}
    )
    result = query(build_session(), arguments.data, **query_kwargs)
    write_table(result, f"{out_dir}/result").show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except InputError as error:
        raise SystemExit(str(error)) from error


if __name__ == "__main__":
    main()
