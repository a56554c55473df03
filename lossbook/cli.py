"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lossbook.catalog import all_queries
from lossbook.incremental import claims, customers, quarantine
from lossbook.incremental.customer_mart import (
    customer_mart_table,
    refresh_customer_mart,
    store_customer_mart,
)
from lossbook.incremental.fact_months import MonthlyFact
from lossbook.jobs import portfolio_export
from lossbook.jobs.claim_marts import run_claim_marts
from lossbook.jobs.month_end import close_months
from lossbook.jobs.source_profiling import profile_sources
from lossbook.jobs.star_schema import member_usage, publish_star
from lossbook.marts import portfolios
from lossbook.plans.customers import conform_customers
from lossbook.quality.gate import QualityGateError
from lossbook.rules import RulesError, load_rules
from lossbook.runtime.scratch import materialize
from lossbook.runtime.session import build_session
from lossbook.sources.tables import MissingColumnsError, Tables
from lossbook.streaming.claim_feed import DecisionLatencyStream, LatestClaimsStream
from lossbook.streaming.claims import EpisodeStream, FactStream, MonthlyMartStream
from lossbook.streaming.customers import ConformedCustomersStream
from lossbook.streaming.job import DEFAULT_FILES_PER_BATCH
from lossbook.streaming.monitors import PortfolioMetricsStream, QualityMonitorStream

log = logging.getLogger("lossbook")

STREAMS = {
    "fact": FactStream,
    "monthly-summary": MonthlyMartStream,
    "episodes": EpisodeStream,
    "customers": ConformedCustomersStream,
    "latest-claims": LatestClaimsStream,
    "decision-latency": DecisionLatencyStream,
    "portfolio-figures": PortfolioMetricsStream,
    "quality-monitor": QualityMonitorStream,
}

_OPTIONS = {
    "claims": "Parquet file or folder of claims",
    "customers": "Parquet file or folder of raw customer records",
    "products": "Parquet file or folder of product versions",
    "data": "folder that holds the source tables as <table>.parquet",
    "source": "folder in which new Parquet files arrive",
    "marts": "output root of the marts command",
    "export": "output folder of the export command",
    "table": "folder of the stored table",
    "merged": "folder of the table that merge-customers keeps",
    "output": "folder to write to",
    "rules": "JSON file of business rules, instead of the built-in ones",
    "every": "keep running, at an interval such as '5 minutes'",
    "master": "Spark master URL, unless spark-submit sets it",
}


class UsageError(ValueError):
    """Raised when the options are invalid for the selected query or stream."""


# Errors caused by invalid input or options. These are logged without a traceback.
_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    QualityGateError,
    MissingColumnsError,
    RulesError,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if the input, rules or options are invalid."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        args.run(build_session(f"lossbook {args.command}", args.master), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Report source data quality, validate the claim fact table and publish the ten marts."""
    sources = args.claims, args.customers, args.products
    print(
        json.dumps(run_claim_marts(spark, *sources, args.output, args.rules), indent=2)
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the source data: schemas, sizes, date range, amounts, keys and orphan records."""
    profile = profile_sources(spark, args.claims, args.customers, args.products)
    print(json.dumps(profile.first().asDict(), indent=2, default=str))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the two published portfolio marts as CSV files."""
    marts = portfolio_export.read_published_portfolios(spark, args.marts)
    portfolio_export.export_portfolios(spark, marts, args.output)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the summary metrics, rollups and preview rows of a CSV export as JSON."""
    marts = portfolio_export.read_dashboard_marts(spark, args.export)
    panels = {
        "headline": portfolios.summarise_portfolios(marts).orderBy("portfolio"),
        "by_country": portfolios.by_country(marts).orderBy("portfolio", "position"),
        "by_category": portfolios.by_category(marts).orderBy("portfolio", "position"),
        "preview": portfolios.preview(marts).orderBy("portfolio", "position"),
    }
    rows = {
        name: [row.asDict() for row in panel.collect()]
        for name, panel in panels.items()
    }
    print(json.dumps(rows, indent=2))


def _merge_claims(spark: SparkSession, args: Namespace) -> None:
    """Merge the claim feed into the claims table."""
    tables = Tables(spark, args.data)
    target = claims.claims_table(spark, args.table)
    if args.init:
        claims.store_claims(target, tables.claims)
    else:
        claims.merge_claim_feed(target, tables.claim_updates)


def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge the customer feed into the conformed customers table."""
    tables = Tables(spark, args.data)
    target = customers.customers_table(spark, args.table)
    if args.init:
        customers.store_customers(target, tables.customers)
    else:
        customers.merge_customer_feed(target, tables.customer_updates)


def _refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the monthly fact partitions affected by new claim feed messages."""
    tables = Tables(spark, args.data)
    fact = MonthlyFact(spark, args.table)
    dimensions = conform_customers(tables.customers), tables.products
    if args.init:
        fact.store(tables.claims, *dimensions)
        return
    months = fact.apply_claims(tables.claim_updates, *dimensions)
    log.info("rewrote the months %s", sorted(months, key=str))


def _refresh_fact_customers(spark: SparkSession, args: Namespace) -> None:
    """Give the stored fact the attributes of the customers that merge-customers has changed."""
    changed = customers.changed_customers(customers.customers_table(spark, args.merged))
    months = MonthlyFact(spark, args.table).apply_customers(materialize(changed))
    log.info("rewrote the months %s", sorted(months, key=str))


def _close(spark: SparkSession, args: Namespace) -> None:
    """Write the claims ledger and the reconciled roll-forward for each month in the claim feed."""
    tables = Tables(spark, args.data)
    close_months(
        tables.claims, tables.claim_updates, args.output, load_rules(args.rules)
    )


def _star(spark: SparkSession, args: Namespace) -> None:
    """Validate the claims and publish them as a star schema."""
    tables = Tables(spark, args.data)
    publish_star(tables.claims, tables.customers, tables.products, args.output)
    member_counts = member_usage(spark, args.output).groupBy("dimension").count()
    log.info("members: %s", dict(member_counts.collect()))


def _refresh_customer_mart(spark: SparkSession, args: Namespace) -> None:
    """Update the rows of the stored customer mart that new messages of the claim feed touch."""
    tables = Tables(spark, args.data)
    target = customer_mart_table(spark, args.table)
    dimensions = materialize(conform_customers(tables.customers)), tables.products
    if args.init:
        store_customer_mart(target, tables.claims, *dimensions)
        return
    report = refresh_customer_mart(
        target, tables.claims, tables.claim_updates, *dimensions
    )
    log.info("changed rows: %s", dict(report.groupBy("change").count().collect()))


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write accepted and rejected claim feed messages separately."""
    feed = Tables(spark, args.data).claim_updates
    quarantine.quarantine_feed(feed, args.output, load_rules(args.rules))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table as new files arrive, resuming from the last checkpoint."""
    stream_cls = STREAMS[args.name]
    params = inspect.signature(stream_cls).parameters
    dimensions = [table for table in ("customers", "products") if table in params]
    if dimensions and not args.data:
        raise UsageError(f"{args.name} needs --data for its {' and '.join(dimensions)}")
    kwargs = Tables(spark, args.data).named(*dimensions) | _build_target_kwargs(
        stream_cls, args
    )
    query = stream_cls(spark, args.output, **kwargs).start(
        args.source, args.every, args.files_per_batch
    )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and write the result as Parquet or show its first rows."""
    query = all_queries()[args.name]
    result: DataFrame = query(spark, args.data, **_build_target_kwargs(query, args))
    if args.output:
        result.write.parquet(
            args.output, mode="overwrite" if args.overwrite else "error"
        )
    else:
        result.show(truncate=40)


def _build_target_kwargs(
    target: Callable[..., object], args: Namespace
) -> dict[str, object]:
    """Build kwargs from --rules and --year, if set. Raise if ``target`` does not accept them."""
    options = {
        "rules": args.rules and load_rules(args.rules),
        "year": getattr(args, "year", None),
    }
    kwargs = {name: value for name, value in options.items() if value}
    for name in kwargs.keys() - inspect.signature(target).parameters.keys():
        raise UsageError(f"{args.name} does not take --{name}")
    return kwargs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lossbook", description="Claims reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[..., None],
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in (*required, *optional, "master"):
            command.add_argument(
                f"--{option}", required=option in required, help=_OPTIONS[option]
            )
        return command

    add_command(
        "marts", _marts, ["claims", "customers", "products", "output"], ["rules"]
    )
    add_command("profile", _profile, ["claims", "customers", "products"])
    add_command("export", _export, ["marts", "output"])
    add_command("dashboard", _dashboard, ["export"])
    add_command("quarantine", _quarantine, ["data", "output"], ["rules"])
    add_command("close", _close, ["data", "output"], ["rules"])
    add_command("star", _star, ["data", "output"])
    add_command("refresh-fact-customers", _refresh_fact_customers, ["merged", "table"])
    for command in (
        add_command("merge-claims", _merge_claims, ["data", "table"]),
        add_command("merge-customers", _merge_customers, ["data", "table"]),
        add_command("refresh-fact", _refresh_fact, ["data", "table"]),
        add_command("refresh-customer-mart", _refresh_customer_mart, ["data", "table"]),
    ):
        command.add_argument(
            "--init", action="store_true", help="build the table from the extract"
        )

    stream = add_command(
        "stream", _stream, ["source", "output"], ["data", "rules", "every"]
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)

    query = add_command("query", _query, ["data"], ["output", "rules"])
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--year", type=int, help="the first year that a model predicts")
    query.add_argument(
        "--overwrite", action="store_true", help="replace an existing output folder"
    )

    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser
