"""The command line. Each command is a function here, whose docstring is its help text."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.catalog import all_queries
from meterhouse.dashboard.page import Widgets
from meterhouse.dashboard.panels import (
    GRAINS,
    PANELS,
    TIP_POPULATIONS,
    TOP_ZONE_COUNTS,
    ZONE_METRICS,
)
from meterhouse.operators.staging import (
    stage_payment_types,
    stage_rate_codes,
    stage_zones,
)
from meterhouse.plans import loading, maintenance, snapshots, versions
from meterhouse.plans.build import INTERMEDIATE_TRIPS, Inputs, build_warehouse
from meterhouse.plans.incremental import Updater
from meterhouse.quality.findings import ERROR
from meterhouse.quality.report import VERDICT
from meterhouse.session import start_session
from meterhouse.settings import DEFAULT_RULES, Period, Rules, SuspectBounds
from meterhouse.sources import lookups, schemas
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.landing import scan_union_by_name
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.warehouse import DRAFT, PUBLISHED, Warehouse
from meterhouse.streaming import monitors, upkeep
from meterhouse.streaming.inbox import MAX_BATCH_BYTES, read_inbox

MARTS = {tables.short_name(name): name for name in tables.DASHBOARD_MARTS}
INTERMEDIATE_TABLES = {tables.short_name(name): name for name in INTERMEDIATE_TRIPS}
LOOKUP_SCHEMAS = {
    "zones": schemas.ZONES,
    "payment_types": schemas.PAYMENT_TYPES,
    "rate_codes": schemas.RATE_CODES,
}
GRADED_REPORTS = ("source_quality_report", "warehouse_quality_report")
MONITORS = {
    "zone_pickups": monitors.zone_pickups,
    "zero_tip_alerts": monitors.zero_tip_alerts,
    "outage_sessions": monitors.outage_sessions,
}
STREAMING_JOBS = {
    "ingest_trips": upkeep.ingest_trips,
    "trip_fact": upkeep.trip_fact,
    "zone_revenue": upkeep.zone_revenue,
    "hourly_volume": upkeep.hourly_volume,
    "match_resends": upkeep.match_resends,
    **MONITORS,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    if options.run is None:
        print(
            "".join(
                f"{name:28} {_docstring_summary(function)}\n"
                for name, function in all_queries().items()
            ),
            end="",
        )
        return 0
    return options.run(start_session(options.local_cores), options) or 0


def query(spark: SparkSession, options: Namespace) -> int:
    """Run a ready-made query on a folder of input tables. The exit status is 1 if it is a report that finds errors."""
    run = all_queries()[options.name]
    is_report = options.name in GRADED_REPORTS
    location = options.warehouse or (
        create_scratch_folder(spark, "report") if is_report else None
    )
    _write_or_show(
        run(
            spark,
            options.input,
            **_validate_settings(
                run, location=location, **_get_widget_settings(options)
            ),
        ),
        options,
    )
    return int(is_report and Warehouse(spark, location).notes[VERDICT] == ERROR)


def build(spark: SparkSession, options: Namespace) -> int:
    """Build, check and publish the whole warehouse. The exit status is 1 if a check blocks publishing."""
    if options.input:
        inputs = Inputs.of(Dataset(spark, options.input))
    else:
        inputs = Inputs(
            _read_landing_records(spark, options),
            **{name: _read_lookup(spark, options, name) for name in LOOKUP_SCHEMAS},
        )
    keep = [INTERMEDIATE_TABLES[name] for name in options.keep]
    switches = {
        name: getattr(options, name) for name in ("resume", "by_day", "accept_errors")
    }
    made = build_warehouse(
        inputs, options.warehouse, _rules(options), keep=keep, **switches
    )
    made.summary().show(truncate=False)
    print(
        "published"
        if made.published
        else "not published; the draft's quality_findings say why"
    )
    return 0 if made.published else 1


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the four dashboard marts as Parquet snapshots."""
    snapshots.export_marts(Warehouse(spark, options.warehouse), options.snapshots).show(
        truncate=False
    )


def mart(spark: SparkSession, options: Namespace) -> None:
    """Read a mart in dashboard order, from the warehouse if there is one and else from the snapshots."""
    reader = snapshots.MartReader.open(spark, options.warehouse, options.snapshots)
    _write_or_show(reader.read_mart(MARTS[options.name]), options)


def panel(spark: SparkSession, options: Namespace) -> None:
    """Show a dashboard panel from the stored marts or their snapshots, without reading a trip."""
    reader = snapshots.MartReader.open(spark, options.warehouse, options.snapshots)
    _write_or_show(
        reader.panel(
            options.name,
            **_validate_settings(
                PANELS[options.name][1], **_get_widget_settings(options)
            ),
        ),
        options,
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Give every cell of every panel, from the stored marts or their snapshots."""
    reader = snapshots.MartReader.open(spark, options.warehouse, options.snapshots)
    _write_or_show(
        reader.page(
            Widgets(**_validate_settings(Widgets, **_get_widget_settings(options)))
        ),
        options,
    )


def compare(spark: SparkSession, options: Namespace) -> None:
    """List the cells of the four marts that differ between two published versions."""
    old, new = (
        Warehouse(spark, options.warehouse, version=version)
        for version in (options.old, options.new)
    )
    _write_or_show(
        versions.compare_marts(old, new).orderBy(
            "mart_name", "row_label", "column_name"
        ),
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL on a warehouse, whose table marts.trip_fact is the view marts_trip_fact, and so on."""
    Warehouse(
        spark, options.warehouse, DRAFT if options.draft else PUBLISHED, options.version
    ).offer_views()
    _write_or_show(spark.sql(options.statement), options)


def gate(spark: SparkSession, options: Namespace) -> None:
    """Validate landed files, publish those without errors and hold back the others."""
    warehouse = Warehouse(spark, options.warehouse)
    loading.publish_valid_files(
        warehouse,
        _read_landing_records(spark, options),
        _read_zones(spark, options),
        _rules(options).period,
    )
    warehouse.commit()
    _write_or_show(
        loading.file_validation_report(warehouse).orderBy("source_filename"), options
    )


def update(spark: SparkSession, options: Namespace) -> int:
    """Merge new landed files into the trip fact and refresh the marts. The exit status is 1 if any is held back."""
    updater = _build_updater(spark, options)
    _print_rewritten_partitions(
        updater.take_new_files(
            _read_landing_records(spark, options, updater.loaded_filenames()),
            options.accept_errors,
        )
    )
    if (
        options.accept_errors
        or Warehouse(spark, options.warehouse).read(tables.HELD_FILES).isEmpty()
    ):
        return 0
    print("files with errors were held back; landing_held_files lists them")
    return 1


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take one file out of the trip fact, so that the records it had replaced come back."""
    _print_rewritten_partitions(
        _build_updater(spark, options).withdraw_file(options.filename)
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Replace the trips in --period with those of the landed files."""
    _require_option(options, "period")
    updater = _build_updater(spark, options)
    # An old period must not become the reporting period of a warehouse that this run starts.
    updater = replace(
        updater, rules=replace(updater.rules, period=DEFAULT_RULES.period)
    )
    load = updater.backfill_new_files if options.add else updater.backfill_period
    _print_rewritten_partitions(
        load(_read_landing_records(spark, options), Period(*options.period))
    )


def extend(spark: SparkSession, options: Namespace) -> None:
    """Move the end of the reporting period, and admit the loaded records that the old end kept out."""
    _print_rewritten_partitions(
        Updater.of(spark, options.warehouse).extend_period(options.end)
    )


def relabel(spark: SparkSession, options: Namespace) -> None:
    """Carry a new edition of the zone file through the zone dimension, the trip fact and the marts."""
    parsed = lookups.parse_zone_lines(lookups.scan_numbered_lines(spark, options.zones))
    _print_rewritten_partitions(
        Updater.of(spark, options.warehouse).relabel_zones(
            lookups.get_accepted_zones(parsed)
        )
    )
    print("lines that were left out:")
    _write_or_show(lookups.refused_zone_lines(parsed).orderBy("line_no"), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on an inbox: until it has caught up or, with --every, for good."""
    job = STREAMING_JOBS[options.job]
    rules = _rules(options)
    if options.job in MONITORS:
        spark = monitors.create_monitor_session(spark)
    arrivals = partial(
        read_inbox,
        spark,
        pattern=options.pattern,
        max_batch_bytes=options.max_batch_mb << 20,
    )
    available = {
        "resends": lambda: arrivals(_require_option(options, "resend_inbox")),
        "zones": lambda: _read_zones(spark, options),
        "rules": lambda: rules,
        "period": lambda: rules.period,
    }
    wanted = {
        name: make()
        for name, make in available.items()
        if name in inspect.signature(job).parameters
    }
    writer = job(arrivals(options.inbox), location=options.warehouse, **wanted)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files that many appends have left in a table."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.compact(warehouse, options.table)
    warehouse.commit()


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders that only old versions need. Nothing is deleted."""
    for folder in maintenance.find_superseded_folders(
        Warehouse(spark, options.warehouse), options.keep_versions
    ):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "meterhouse", description="A warehouse and analytics for metered taxi trips."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit points",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def command(run: Callable, *groups: Callable[[ArgumentParser], None]) -> Callable:
        own = commands.add_parser(
            run.__name__,
            help=_docstring_summary(run),
            description=_docstring_summary(run),
        )
        own.set_defaults(run=run)
        for add_options in groups:
            add_options(own)
        return own.add_argument

    add = command(query, _widget_options, _output_options)
    add("name", choices=all_queries(), metavar="name", help="see the list command")
    add("--input", required=True, help="folder of input tables")
    add(
        "--warehouse",
        help="keep the tables or the model that the query stores in this folder",
    )

    add = command(
        build, _warehouse_option, _landing_options, _lookup_options, _rule_options
    )
    add(
        "--input",
        help="folder of input tables, instead of --landing and the three CSV files",
    )
    add(
        "--resume",
        action="store_true",
        help="keep the finished stages of a stopped build",
    )
    add(
        "--by-day",
        action="store_true",
        help="lay the trips out by day, so that the first update need not",
    )
    add(
        "--accept-errors",
        action="store_true",
        help="publish even if an error check fails",
    )
    add(
        "--keep",
        nargs="*",
        choices=INTERMEDIATE_TABLES,
        default=list(INTERMEDIATE_TABLES),
        help="copies of the trips to store (default: all)",
    )

    add = command(export, _warehouse_option)
    add("--snapshots", required=True, help="folder of the snapshots")

    add = command(mart, _warehouse_option, _output_options)
    add("name", choices=MARTS)
    add("--snapshots", help="folder of the snapshots")

    add = command(panel, _warehouse_option, _widget_options, _output_options)
    add("name", choices=PANELS)
    add("--snapshots", help="folder of the snapshots")

    add = command(dashboard, _warehouse_option, _widget_options, _output_options)
    add("--snapshots", help="folder of the snapshots")

    add = command(compare, _warehouse_option, _output_options)
    add("old", type=int, help="number of the earlier version")
    add(
        "new",
        type=int,
        nargs="?",
        help="number of the later version (default: the latest)",
    )

    add = command(sql, _warehouse_option, _output_options)
    add("statement")
    add(
        "--draft",
        action="store_true",
        help="read the latest build, even if it was not published",
    )
    add("--version", type=int, help="read an earlier commit")

    command(
        gate,
        _warehouse_option,
        _landing_options,
        _lookup_options,
        _rule_options,
        _output_options,
    )

    add = command(
        update, _warehouse_option, _landing_options, _lookup_options, _rule_options
    )
    add(
        "--accept-errors",
        action="store_true",
        help="also take files that fail an error check",
    )

    command(withdraw, _warehouse_option, _lookup_options, _rule_options)(
        "filename", help="as in source_filename"
    )
    command(extend, _warehouse_option)(
        "end", type=date.fromisoformat, help="the day after the new last day"
    )
    command(relabel, _warehouse_option, _output_options)(
        "zones", help="CSV file with the new edition"
    )

    add = command(
        backfill, _warehouse_option, _landing_options, _lookup_options, _rule_options
    )
    add(
        "--add",
        action="store_true",
        help="keep the period's stored trips, and skip the files already loaded",
    )

    add = command(stream, _warehouse_option, _lookup_options, _rule_options)
    add("job", choices=STREAMING_JOBS)
    add("--inbox", required=True, help="folder that trip files arrive in")
    add("--resend-inbox", help="folder that resent files arrive in, for match_resends")
    add("--every", help="pause between batches, such as '15 minutes'")
    add(
        "--pattern",
        default="*.parquet",
        help="which files in an inbox to read (default: %(default)s)",
    )
    add(
        "--max-batch-mb",
        type=int,
        default=MAX_BATCH_BYTES >> 20,
        help="most to read at once (default: %(default)s)",
    )

    command(compact, _warehouse_option)("table", help="such as intermediate.cleansed")
    command(superseded, _warehouse_option)("--keep-versions", type=int, default=2)
    return parser


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")


def _lookup_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zones", help="CSV file of zone id, borough, name and service zone"
    )
    parser.add_argument("--payment-types", help="CSV file of payment codes and labels")
    parser.add_argument("--rate-codes", help="CSV file of rate codes and labels")


def _landing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", help="folder that vendors drop their trip files into"
    )
    parser.add_argument(
        "--pattern",
        default="*.parquet",
        help="which files in it to read (default: %(default)s)",
    )


def _widget_options(parser: ArgumentParser) -> None:
    parser.add_argument("--grain", choices=GRAINS, help="what to count trip volume by")
    parser.add_argument(
        "--population", choices=TIP_POPULATIONS, help="whose tips the heatmaps show"
    )
    parser.add_argument("--borough", help="rank only the zones of this borough")
    parser.add_argument("--metric", choices=ZONE_METRICS, help="what to rank zones by")
    parser.add_argument(
        "--count",
        type=int,
        choices=TOP_ZONE_COUNTS,
        metavar="5..50",
        help="how many zones to rank",
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="otherwise print this many rows (default: %(default)s)",
    )


def _rule_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST_DAY", "DAY_AFTER")
    )
    group.add_argument(
        "--fare-floor",
        type=float,
        default=DEFAULT_RULES.fare_floor,
        help="drop below %(default)s",
    )
    for bound in fields(SuspectBounds):
        flag = f"--{bound.name.replace('_', '-')}"
        group.add_argument(
            flag, type=float, default=bound.default, help="suspect beyond %(default)s"
        )


def _get_widget_settings(options: Namespace) -> dict[str, object]:
    return {widget.name: getattr(options, widget.name) for widget in fields(Widgets)}


def _validate_settings(function: Callable, **settings: object) -> dict[str, object]:
    """Those ``settings`` that were given. It is an error if ``function`` has no use for one."""
    given = {name: value for name, value in settings.items() if value is not None}
    if unused := given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{function.__name__} takes no {' or '.join(sorted(unused))}")
    return given


def _rules(options: Namespace) -> Rules:
    bounds = SuspectBounds(
        **{bound.name: getattr(options, bound.name) for bound in fields(SuspectBounds)}
    )
    return Rules(
        Period(*options.period) if options.period else DEFAULT_RULES.period,
        bounds,
        options.fare_floor,
    )


def _read_landing_records(
    spark: SparkSession, options: Namespace, skip: Collection[str] = ()
) -> DataFrame:
    records = scan_union_by_name(
        spark, _require_option(options, "landing"), options.pattern, skip
    )
    if not skip and not records.inputFiles():
        raise SystemExit(f"no file in {options.landing} matches {options.pattern}")
    return records


def _read_lookup(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    return lookups.scan_csv_lookup(
        spark, _require_option(options, name), LOOKUP_SCHEMAS[name]
    )


def _read_zones(spark: SparkSession, options: Namespace) -> DataFrame:
    return stage_zones(_read_lookup(spark, options, "zones"))


def _build_updater(spark: SparkSession, options: Namespace) -> Updater:
    payment_types = stage_payment_types(_read_lookup(spark, options, "payment_types"))
    rate_codes = (
        stage_rate_codes(_read_lookup(spark, options, "rate_codes"))
        if options.rate_codes
        else None
    )
    return Updater(
        options.warehouse,
        _read_zones(spark, options),
        payment_types,
        _rules(options),
        rate_codes,
    )


def _require_option(options: Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise SystemExit(f"this needs --{name.replace('_', '-')}")
    return getattr(options, name)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _print_rewritten_partitions(partitions: Sequence[date]) -> None:
    span = f", from {partitions[0]} to {partitions[-1]}" if partitions else ""
    print(f"partitions rewritten: {len(partitions)}{span}")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
