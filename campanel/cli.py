"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from campanel.jobs import backfill, impute, ingest, publish, releases, revisions
from campanel.operators.imputation.chained import MAX_ROUNDS
from campanel.plans.deliveries import chunk_files_from_folder, chunk_files_from_table
from campanel.plans.imputed import impute_new_rows
from campanel.plans.panel import get_panel_years, build_raw_panel
from campanel.queries.catalog import QUERIES
from campanel.session import build_session
from campanel.sources.extracts import Extracts
from campanel.sources.folders import Folder
from campanel.sources.outputs import publish_csv, publish_parquet
from campanel.sources.schemas import SourceError
from campanel.sources.scratch import materialize
from campanel.sources.stored_table import StoredTable
from campanel.streaming import decisions as outcome_streams
from campanel.streaming import load as load_streams
from campanel.streaming.feed import StreamConfig

Arguments = argparse.Namespace

# Streaming job name -> (job function, streaming source extract, *static extracts).
_STREAMS = {
    "load-lines": (load_streams.store_lines_once, "student_load"),
    "load-features": (
        load_streams.track_load_features,
        "student_load",
        "academic_staff",
    ),
    "field-mix": (load_streams.track_field_mix, "student_load"),
    "daily-submissions": (load_streams.track_daily_submissions, "student_load"),
    "decision-counts": (
        outcome_streams.track_decision_counts,
        "regulator_outcomes",
        "provider_register",
    ),
    "adverse-alerts": (
        outcome_streams.raise_adverse_alerts,
        "regulator_outcomes",
        "providers",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("campanel").setLevel(logging.INFO)
    try:
        extracts = Extracts(
            build_session(args.master),
            args.data,
            _locations(args.source),
            _aliases(args.alias),
        )
        args.run(extracts, args)
    except SourceError as error:
        parser.exit(1, f"campanel: {error}\n")


def _run_publish_analysis(extracts: Extracts, args: Arguments) -> None:
    """Publish the surviving providers' analysis table, with the regulator's verdicts, as CSV."""
    publish.publish_analysis_table(
        extracts,
        args.output,
        args.sessional_multiplier,
        args.ssr_multiplier,
        strict_years=args.strict_years,
    )


def _run_publish_tables(extracts: Extracts, args: Arguments) -> None:
    """Publish the raw panel, the analysis table and the decision counts as CSV."""
    publish.publish_three_tables(extracts, args.output)


def _run_impute(extracts: Extracts, args: Arguments) -> None:
    """Fit and store the imputer, resuming if it was stopped, and write the completed panel."""
    panel = materialize(build_raw_panel(extracts, years=args.years))
    impute.impute_to_folder(panel, args.output, max_rounds=args.max_rounds)


def _run_apply_imputer(extracts: Extracts, args: Arguments) -> None:
    """Complete the measures of new panel rows with a stored imputer."""
    imputer = impute.load_imputer(extracts.spark, args.imputer)
    imputed_df = impute_new_rows(build_raw_panel(extracts, years=args.years), imputer)
    publish_parquet(Folder(extracts.spark, args.output), {"completed": imputed_df})


def _run_backfill(extracts: Extracts, args: Arguments) -> None:
    """Build or redo years of the raw panel in a table split by year."""
    backfill.backfill_panel(
        extracts,
        args.output,
        args.years or get_panel_years(extracts),
        args.years_per_pass,
    )


def _run_release(extracts: Extracts, args: Arguments) -> None:
    """Store the raw panel as a named release."""
    releases.write_release(
        releases.apply_corrections(extracts) if args.corrected else extracts,
        args.output,
        args.name,
    )


def _run_compare_releases(extracts: Extracts, args: Arguments) -> None:
    """List every provider-year figure in which two stored releases differ."""
    releases.compare_releases(extracts.spark, args.old, args.new, args.output)


def _run_ingest_extracts(extracts: Extracts, args: Arguments) -> None:
    """Store the published extracts as typed tables that the other commands take as --data, with control totals."""
    totals = ingest.ingest_extracts(extracts, args.output)
    publish_csv(
        Folder(extracts.spark, args.output), {"control_totals": totals.coalesce(1)}
    )


def _run_ingest_load(extracts: Extracts, args: Arguments) -> None:
    """Read delivered load files into a typed table and a quarantine."""
    ingest.ingest_load_files(_read_load_chunks(extracts, args), args.output)


def _run_validate_load(extracts: Extracts, args: Arguments) -> None:
    """Split the load lines into a sound table and a quarantine."""
    ingest.validate_load(*extracts.require("student_load", "providers"), args.output)


def _run_merge_staff(extracts: Extracts, args: Arguments) -> None:
    """Merge staff revisions into the stored staff table, which the first run creates."""
    table = StoredTable(extracts.spark, args.output)
    if not table.exists():
        revisions.init_staff_table(table, extracts["academic_staff"])
    revisions.merge_staff_revisions(table, extracts["staff_revisions"])


def _run_merge_load(extracts: Extracts, args: Arguments) -> None:
    """Merge restated files into the stored load table, which the first run creates."""
    table, quarantine = (
        StoredTable(extracts.spark, f"{args.output}/{name}")
        for name in ("load", "quarantine")
    )
    if not table.exists():
        revisions.init_load_table(table, extracts["student_load"])
    revisions.merge_load_files(table, quarantine, _read_load_chunks(extracts, args))


def _run_refresh_panel(extracts: Extracts, args: Arguments) -> None:
    """Apply staff revisions to the stored raw panel, which the first run creates."""
    table = StoredTable(extracts.spark, args.output)
    if not table.exists():
        revisions.init_panel_table(table, extracts)
    revisions.refresh_panel(table, extracts["staff_revisions"])


def _run_stream(extracts: Extracts, args: Arguments) -> None:
    """Keep a stored table current as Parquet files arrive in an inbox."""
    start_stream, source, *static_sources = _STREAMS[args.job]
    table_path = f"{args.output}/table"
    checkpoint_path = f"{args.output}/checkpoint"
    trigger_args = (args.files_per_batch, args.interval)
    config = StreamConfig(
        extracts.spark,
        args.inbox,
        table_path,
        checkpoint_path,
        *trigger_args,
        aliases=extracts.aliases(source),
    )
    start_stream(config, *extracts.require(*static_sources)).awaitTermination()


def _run_query(extracts: Extracts, args: Arguments) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    result = QUERIES[args.name](extracts.spark, extracts)
    if args.output:
        write = publish_csv if args.format == "csv" else publish_parquet
        write(Folder(extracts.spark, args.output), {args.name: result})
    else:
        result.show(truncate=False)


def _read_load_chunks(extracts: Extracts, args: Arguments) -> DataFrame:
    return (
        chunk_files_from_folder(extracts.spark, args.files)
        if args.files
        else chunk_files_from_table(extracts["load_files"])
    )


def _locations(sources: Sequence[tuple[str, str]]) -> dict:
    locations = {}
    for key, location in sources:
        name, _, cohort = key.partition(".")
        if cohort:
            locations.setdefault(name, {})[cohort] = location
        else:
            locations[name] = location
    return locations


def _aliases(pairs: Sequence[tuple[str, str]]) -> dict:
    aliases = {}
    for key, schema_column in pairs:
        source, _, source_column = key.rpartition(":")
        (aliases.setdefault(source, {}) if source else aliases)[
            source_column
        ] = schema_column
    return aliases


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 1, not {text!r}"
        )
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="campanel", description="Build panels of higher-education statistics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Extracts, Arguments], None],
        output_required: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        key_value_kwargs = {"action": "append", "type": _parse_key_value, "default": []}
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit, or local"
        )
        subparser.add_argument(
            "--data", help="folder that holds the extracts under their names"
        )
        subparser.add_argument(
            "--source",
            **key_value_kwargs,
            metavar="NAME[.COHORT]=LOCATION",
            help="an extract kept elsewhere",
        )
        subparser.add_argument(
            "--alias",
            **key_value_kwargs,
            metavar="[NAME[.COHORT]:]DELIVERED=DECLARED",
            help="another name for a column",
        )
        subparser.add_argument(
            "--output", required=output_required, help="folder to write into"
        )
        return subparser

    subparser = add_command("publish-analysis", _run_publish_analysis)
    subparser.add_argument(
        "--sessional-multiplier",
        type=float,
        default=1.0,
        help="scales the calibrated share",
    )
    subparser.add_argument(
        "--ssr-multiplier", type=float, default=1.0, help="scales the calibrated ratio"
    )
    subparser.add_argument(
        "--strict-years",
        action="store_true",
        help="fail on a decision without a readable year",
    )
    add_command("publish-tables", _run_publish_tables)

    impute_parser = add_command("impute", _run_impute)
    apply_parser = add_command("apply-imputer", _run_apply_imputer)
    backfill_parser = add_command("backfill", _run_backfill)
    for subparser in (impute_parser, apply_parser, backfill_parser):
        subparser.add_argument(
            "--years", type=int, nargs="+", help="only these years of the panel"
        )
    impute_parser.add_argument("--max-rounds", type=int, default=MAX_ROUNDS)
    apply_parser.add_argument(
        "--imputer", required=True, help="output folder of an earlier `impute`"
    )
    backfill_parser.add_argument(
        "--years-per-pass",
        type=_parse_positive_int,
        help="years built from one reading of the extracts",
    )

    subparser = add_command("release", _run_release)
    subparser.add_argument("name", help="subfolder to store the release in")
    subparser.add_argument(
        "--corrected",
        action="store_true",
        help="first apply staff revisions and restated load",
    )
    subparser = add_command("compare-releases", _run_compare_releases)
    subparser.add_argument("old", help="folder of the earlier release")
    subparser.add_argument("new", help="folder of the later release")

    add_command("ingest-extracts", _run_ingest_extracts)
    for subparser in (
        add_command("ingest-load", _run_ingest_load),
        add_command("merge-load", _run_merge_load),
    ):
        subparser.add_argument(
            "--files",
            help="folder of delivered CSV files, in place of the load_files extract",
        )
    add_command("validate-load", _run_validate_load)
    add_command("merge-staff", _run_merge_staff)
    add_command("refresh-panel", _run_refresh_panel)

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=_STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="folder in which the Parquet files arrive"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, default=StreamConfig.files_per_batch
    )
    subparser.add_argument(
        "--interval",
        help="keep running at this pace, e.g. '1 minute'; otherwise catch up and stop",
    )

    subparser = add_command("query", _run_query, output_required=False)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    subparser.add_argument("name", choices=QUERIES, metavar="NAME")
    subparser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser
