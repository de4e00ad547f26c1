"""Command-line interface: ``python -m menumood COMMAND``."""

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from menumood.config import Config
from menumood.jobs import (
    analysis,
    confirmation,
    dashboard,
    enrichment,
    incremental,
    kpis,
    monitoring,
    planning,
    publishing,
)
from menumood.operators.forecast import DEFAULT_HORIZON
from menumood.operators.kpi_summary import DEFAULT_WINDOWS, validate_windows
from menumood.operators.selections import Selection
from menumood.plans.catalog import get_named_queries
from menumood.session import build_session, case_sensitive_session
from menumood.sources import raw_csv
from menumood.sources.enriched import materialize_if_csv, read_enriched
from menumood.sources.tables import (
    create_single_selection,
    read_selections,
    write_table,
)
from menumood.sources.versions import VersionStore
from menumood.streaming.file_audit import start_file_audit

Arguments = argparse.Namespace


def run(spark: SparkSession, args: Arguments) -> None:
    """Build the enriched table from the sales and post files, then generate the report."""
    enrichment.run_full_pipeline(spark, args.config)


def enrich(spark: SparkSession, args: Arguments) -> None:
    """Build the enriched table from the sales and post files."""
    enrichment.run_enrichment(spark, args.config)


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Report on trend, correlation, restaurant types and the unit forecast."""
    config = args.config
    output = f"{config.reports}/analysis"
    for job in (analysis.run_analysis, analysis.run_figures):
        job(spark, config.enriched, output, config.enriched_format)


def scorecards(spark: SparkSession, args: Arguments) -> None:
    """Write one scorecard per restaurant."""
    analysis.run_restaurant_analysis(
        _read_enriched_table(spark, args), f"{args.config.reports}/scorecards"
    )


def build_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard panels and highlights for every saved selection."""
    config = args.config
    selections = read_selections(spark, config.selections)
    output = f"{config.reports}/dashboard"
    for job in (dashboard.run_dashboard, dashboard.run_highlights):
        job(
            spark,
            config.enriched,
            selections,
            output,
            config.enriched_format,
            args.horizon,
        )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the rows matching the given filters, or those matching each saved selection."""
    config = args.config
    if args.saved and _selection_from_args(args) != Selection():
        raise SystemExit("--saved takes no choices")
    if args.saved:
        selections = read_selections(spark, config.selections)
    else:
        selections = create_single_selection(
            spark, **dataclasses.asdict(_selection_from_args(args))
        )
    output = f"{config.reports}/export"
    dashboard.run_export(
        spark, config.enriched, selections, output, config.enriched_format
    )


def trailing(spark: SparkSession, args: Arguments) -> None:
    """Write the KPI summary table and use it to compute the KPIs for each trailing window."""
    validate_windows(args.windows)
    kpi_dir = f"{args.config.reports}/kpis"
    kpis.write_summary(
        materialize_if_csv(
            _read_enriched_table(spark, args), args.config.enriched_format
        ),
        kpi_dir,
    )
    kpis.run_trailing_kpis(spark, kpi_dir, args.windows)


def summarise(spark: SparkSession, args: Arguments) -> None:
    """Like "trailing", but add the configured input files to the summary as a numbered batch."""
    validate_windows(args.windows)
    kpi_dir = f"{args.config.reports}/kpis"
    kpis.run_kpi_batch(spark, args.config, args.run, kpi_dir)
    kpis.run_trailing_kpis(spark, kpi_dir, args.windows)


def show_kpis(spark: SparkSession, args: Arguments) -> None:
    """Show the KPIs for the given filters, using the stored summary table."""
    kpis.query_kpis(
        spark, f"{args.config.reports}/kpis", _selection_from_args(args)
    ).show()


def confirm(spark: SparkSession, args: Arguments) -> None:
    """Run hypothesis tests per menu item and restaurant, with multiple-testing correction."""
    enriched = materialize_if_csv(
        _read_enriched_table(spark, args), args.config.enriched_format
    )
    confirmation.run_confirmation(enriched, f"{args.config.reports}/findings")


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Write revenue forecasts reconciled across the restaurant, type and total levels."""
    output = f"{args.config.reports}/reconciled_forecast"
    planning.run_reconciled_forecast(
        _read_enriched_table(spark, args), output, args.horizon
    )


def fit_models(spark: SparkSession, args: Arguments) -> None:
    """Fit and save a revenue model for each restaurant."""
    monitoring_dir = f"{args.config.reports}/monitoring"
    monitoring.fit_and_save_models(
        _read_enriched_table(spark, args), args.before, monitoring_dir
    )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Detect daily revenue anomalies using the saved models."""
    monitoring.detect_revenue_anomalies(
        _read_enriched_table(spark, args), f"{args.config.reports}/monitoring"
    )


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Apply the configured input files to the incremental tables as a numbered batch."""
    incremental.run_incremental_batch(spark, args.config, args.run, args.output)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the configured input files to a versioned table as a numbered batch."""
    publishing.run_publication(spark, args.config, args.run, args.output)


def versions(spark: SparkSession, args: Arguments) -> None:
    """List a table's published versions and the abandoned attempts that can be deleted."""
    store = VersionStore(spark, args.folder)
    for state, state_versions in (
        ("published", store.published()),
        ("abandoned", store.abandoned()),
    ):
        for version in state_versions:
            print(state, *version)


def check_headers(spark: SparkSession, args: Arguments) -> None:
    """Show the input files that are missing a required column."""
    for source, required in raw_csv.REQUIRED_COLUMNS.items():
        headers = raw_csv.read_headers(spark, getattr(args.config, source))
        print(f"Missing columns in {source} files:")
        raw_csv.find_missing_columns(headers, required).show(args.rows, truncate=False)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest and audit each sales file once, as it lands."""
    start_file_audit(
        spark, args.config.sales, args.output, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a directory of Parquet tables."""
    query_fn = get_named_queries()[args.name]
    selection = _selection_from_args(args)
    if "selection" in inspect.signature(query_fn).parameters:
        result = query_fn(spark, args.data_dir, selection)
    elif selection == Selection():
        result = query_fn(spark, args.data_dir)
    else:
        raise SystemExit(f"{args.name} takes no choices")
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.rows, truncate=60)


def _read_enriched_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_enriched(spark, args.config.enriched, args.config.enriched_format)


def _add_filter_arguments(parser: argparse.ArgumentParser) -> None:
    filter_group = parser.add_argument_group(
        "choices", "A choice that is not given means all."
    )
    for date_option in ("--start-date", "--end-date"):
        filter_group.add_argument(
            date_option, type=datetime.date.fromisoformat, help="needs the other bound"
        )
    filter_group.add_argument("--restaurant-id", type=int)
    filter_group.add_argument("--restaurant-type")
    filter_group.add_argument("--meal-type")
    filter_group.add_argument("--has-promotion", type=int, choices=(0, 1))


def _selection_from_args(args: Arguments) -> Selection:
    return Selection(
        *(getattr(args, field.name) for field in dataclasses.fields(Selection))
    )


def _load_config(file: str) -> Config:
    try:
        return Config.load(file)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="menumood")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_config:
            subparser.add_argument(
                "config", type=_load_config, help="TOML file with the paths"
            )
        return subparser

    add_command("run", run)
    add_command("enrich", enrich)
    add_command("analyse", analyse)
    add_command("scorecards", scorecards)
    add_command("confirm", confirm)

    for subparser in (
        add_command("dashboard", build_dashboard),
        add_command("reconcile", reconcile),
    ):
        subparser.add_argument(
            "--horizon", type=int, default=DEFAULT_HORIZON, help="days ahead"
        )

    summarise_parser = add_command("summarise", summarise)
    summarise_parser.add_argument(
        "--run", type=int, required=True, help="number of this delivery"
    )
    for subparser in (add_command("trailing", trailing), summarise_parser):
        subparser.add_argument(
            "--windows", type=int, nargs="+", default=DEFAULT_WINDOWS, help="days"
        )
    _add_filter_arguments(add_command("kpis", show_kpis))

    subparser = add_command("export", export)
    subparser.add_argument(
        "--saved", action="store_true", help="export the saved selections"
    )
    _add_filter_arguments(subparser)

    subparser = add_command("fit-models", fit_models)
    subparser.add_argument(
        "--before",
        type=datetime.date.fromisoformat,
        required=True,
        help="first day not to fit",
    )
    add_command("monitor", monitor)

    for subparser in (add_command("deliver", deliver), add_command("publish", publish)):
        subparser.add_argument(
            "--run", type=int, required=True, help="number of this delivery"
        )
        subparser.add_argument("--output", required=True, help="folder of the tables")
    add_command("versions", versions, needs_config=False).add_argument(
        "folder", help="a published table"
    )

    subparser = add_command("check-headers", check_headers)
    subparser.add_argument("--rows", type=int, default=100, help="rows to show")

    subparser = add_command("watch", watch)
    subparser.add_argument(
        "--output", required=True, help="folder of the records and the audit"
    )
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )

    subparser = add_command("query", query, needs_config=False)
    subparser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="%(choices)s"
    )
    subparser.add_argument(
        "data_dir", help="folder with menu_sales.parquet and the other tables"
    )
    subparser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    subparser.add_argument("--rows", type=int, default=20, help="rows to show")
    _add_filter_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failed job exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("menumood").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    case_sensitive = "config" in args and args.config.keeps_undeclared
    args.action(case_sensitive_session(spark) if case_sensitive else spark, args)
