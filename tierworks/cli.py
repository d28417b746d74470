"""Configure, update and inspect a warehouse from the command line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tierworks.columns import START_AT, without
from tierworks.config.specs import LAYERS
from tierworks.config.store import list_active_configs, read_configs
from tierworks.errors import TierworksError, describe_error
from tierworks.operators import audit
from tierworks.operators.profile import profile_columns
from tierworks.plans.lineage import compute_lineage_closure
from tierworks.plans.warehouse import Warehouse
from tierworks.runtime import build_session
from tierworks.sources.dropzone import DropZone
from tierworks.sources.schemas import detect_schema_drift
from tierworks.storage import dml
from tierworks.storage.catalog import Catalog
from tierworks.streaming.silver import get_key_columns

logger = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], DataFrame | None]

# SQL predicates by command. A command fails if any of its output rows matches.
_FAILURE_CONDITIONS = {
    "dry-run": "is_active AND NOT is_valid",
    "update": "NOT is_built",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if it failed, or if an active config is invalid or was not built."""
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master, dict(options.conf))
    drop_zone = DropZone(spark, options.drop_zone) if options.drop_zone else None
    try:
        result_df = options.run(
            Warehouse(Catalog(spark, options.warehouse), drop_zone, in_session=True),
            options,
        )
    except (TierworksError, AnalysisException) as error:
        logger.error("%s", describe_error(error))
        return 1
    if result_df is None:
        return 0
    result_df.show(options.rows, truncate=False)
    return int(
        options.command in _FAILURE_CONDITIONS
        and not result_df.filter(_FAILURE_CONDITIONS[options.command]).isEmpty()
    )


def _run_config_command(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    config_store = warehouse.configs
    match options.command:
        case "import-configs":
            config_store.copy_from(
                read_configs(warehouse.catalog.spark, options.folder)
            )
        case "register":
            config_store.register(
                options.layer, **json.loads(options.file.read_text(encoding="utf-8"))
            )
        case "edit":
            config_store.update(options.layer, options.where, dict(options.assignments))
        case "unregister":
            config_store.delete(options.layer, options.where)
        case "retire":
            config_store.retire(options.layer, options.table)
            table = warehouse.catalog[options.table]
            for path in table.unused_paths(table.latest().version):
                logger.warning("No longer used, and safe to remove: %s", path)
    return list_active_configs(config_store.read())


def _build(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame | None:
    match options.command:
        case "dry-run":
            return warehouse.dry_run()
        case "activate-drafts":
            return warehouse.activate_drafts()
        case "update":
            return warehouse.update(full_refresh=options.full_refresh).report()
        case "changes":
            return warehouse.changes(options.table, options.since)
        case "compact":
            dml.compact(warehouse.catalog[options.table], options.cluster_by)
    return None


def _run_inspect_command(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    catalog = warehouse.catalog
    match options.command:
        case "tables":
            return catalog.details(options.pattern).drop("columns")
        case "describe":
            return catalog.describe(options.pattern).orderBy("table_name", "position")
        case "profile":
            return profile_columns(
                catalog.spark, {options.table: catalog[options.table].read()}
            ).orderBy("column_name")
        case "rules":
            return catalog.rule_history().orderBy("committed_at", ascending=False)
        case "lineage":
            return compute_lineage_closure(warehouse.configs.read()).orderBy(
                "upstream", "hops", "downstream"
            )
        case "sql":
            return catalog.sql(options.query)
        case "unused-paths":
            table = catalog[options.table]
            for path in table.unused_paths(
                max(table.latest().version - options.keep_versions, -1)
            ):
                print(path)
    return None


def _run_audit_command(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.command == "drift":
        return detect_schema_drift(
            warehouse.zone.feed_lines(options.source_path)
        ).orderBy("file_path")
    table = warehouse.catalog[options.table]
    match options.command:
        case "rescued":
            return audit.summarize_rescued_fields(table.read()).orderBy(
                "row_count", ascending=False
            )
        case "files":
            return audit.summarize_loaded_files(table.read()).orderBy(
                "loaded_at", "file_time", ascending=False
            )
        case _:
            return audit.count_interval_violations(
                table.read(), without(get_key_columns(table), [START_AT])
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierworks", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder of the tables, stored schemas and stream progress",
    )
    parser.add_argument(
        "--drop-zone",
        help="folder below which relative source paths lie (default: the warehouse)",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=200,
        help="most rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        handler: Command, name: str, help_text: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(
                positional, choices=LAYERS if positional == "layer" else None
            )
        return subparser

    add_command(_run_config_command, "configs", "list what the next update will build")
    add_command(
        _run_config_command,
        "import-configs",
        "replace the config tables by a folder's <layer>_config.parquet",
        "folder",
    )
    register_parser = add_command(
        _run_config_command, "register", "insert a config row", "layer"
    )
    register_parser.add_argument(
        "file", type=Path, help="JSON object of the row's fields"
    )
    edit_parser = add_command(
        _run_config_command,
        "edit",
        "set fields in the config rows that meet a SQL condition",
        "layer",
        "where",
    )
    edit_parser.add_argument(
        "assignments", nargs="+", type=_parse_key_value, metavar="FIELD=SQL"
    )
    add_command(
        _run_config_command,
        "unregister",
        "delete the config rows that meet a SQL condition",
        "layer",
        "where",
    )
    add_command(
        _run_config_command,
        "retire",
        "disable a table's config and drop the table",
        "layer",
        "table",
    )

    add_command(_build, "dry-run", "check every config row without moving data")
    add_command(
        _build,
        "activate-drafts",
        "make every valid draft active, so that the next update builds it",
    )
    update_parser = add_command(
        _build, "update", "load new files, merge new rows and refresh the marts"
    )
    update_parser.add_argument(
        "--full-refresh",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="rebuild with all dependents",
    )
    changes_parser = add_command(
        _build,
        "changes",
        "publish and show the row-level changes of a silver target",
        "table",
    )
    changes_parser.add_argument(
        "--since", type=int, default=0, metavar="VERSION", help="first commit to show"
    )
    compact_parser = add_command(
        _build, "compact", "rewrite a table into evenly sized files", "table"
    )
    compact_parser.add_argument("--cluster-by", nargs="+", default=(), metavar="COLUMN")

    tables_parser = add_command(
        _run_inspect_command, "tables", "list tables with their properties and storage"
    )
    tables_parser.add_argument("pattern", nargs="?", default="*")
    add_command(
        _run_inspect_command,
        "describe",
        "list the columns and row counts of the tables that match",
        "pattern",
    )
    add_command(
        _run_inspect_command,
        "profile",
        "count the rows, nulls and different values of each column",
        "table",
    )
    add_command(
        _run_inspect_command,
        "rules",
        "show passed and failed rows per rule, newest first",
    )
    add_command(
        _run_inspect_command,
        "lineage",
        "show what is downstream of each folder and table",
    )
    add_command(
        _run_inspect_command,
        "sql",
        "run a query; a table name with dots goes in backticks",
        "query",
    )
    unused_paths_parser = add_command(
        _run_inspect_command,
        "unused-paths",
        "list the data that only older versions of a table use",
        "table",
    )
    unused_paths_parser.add_argument(
        "--keep-versions",
        type=int,
        default=10,
        help="versions to spare (default: %(default)s)",
    )

    add_command(
        _run_audit_command,
        "drift",
        "compare the header of each CSV file of a feed with that of the first",
        "source_path",
    )
    add_command(
        _run_audit_command,
        "rescued",
        "count the unplanned fields that a bronze table has collected",
        "table",
    )
    add_command(
        _run_audit_command,
        "files",
        "list the files behind a bronze table, and whether they came late",
        "table",
    )
    add_command(
        _run_audit_command,
        "intervals",
        "count gaps and overlaps in a history table",
        "table",
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key.strip(), value
