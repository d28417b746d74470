"""Config-driven warehouse that builds bronze, silver and gold tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierworks.config.rows import ConfigRow, Configs, load_rows
from tierworks.config.specs import (
    BRONZE,
    GOLD,
    LAYERS,
    STREAMING_TABLE,
    BronzeSpec,
    GoldSpec,
    SilverSpec,
    Spec,
)
from tierworks.config.store import ConfigStore
from tierworks.errors import ConfigError, RuleViolation, TierworksError, describe_error
from tierworks.operators.profile import (
    profile_columns,
    compute_column_totals,
    row_counts,
)
from tierworks.plans.validation import ExternalTables, ConfigValidator, ValidationResult
from tierworks.runtime import MAX_CONCURRENT_TABLES, create_local_df
from tierworks.sources.dropzone import DropZone
from tierworks.sources.external import Source
from tierworks.sources.schemas import SchemaStore
from tierworks.sources.session import SessionTables
from tierworks.storage.catalog import Catalog
from tierworks.storage.table import Table
from tierworks.streaming.bronze import BronzeFlow
from tierworks.streaming.consumers import publish_changes, read_changes
from tierworks.streaming.gold import GoldFlow
from tierworks.streaming.silver import SilverFlow, get_key_columns

logger = logging.getLogger(__name__)

# SQLSTATE classes raised when an expression fails on bad data: data exceptions and raise_error.
_DATA_ERROR_STATES = ("22", "P0")


@dataclass(frozen=True)
class Update:
    """Result of a warehouse update, with each built table pinned to its version at the end of the update.

    Attributes:
        written: Built tables that received a new version. The rest were already up to date and were skipped.
    """

    catalog: Catalog
    verdicts: Sequence[ValidationResult]
    versions: dict[str, int]
    written: Collection[str]

    @property
    def problems(self) -> list[tuple[str | None, str]]:
        """The target table and error message for each active config that was not built."""
        return [
            (result.row.target, result.problem)
            for result in self.verdicts
            if result.problem
        ]

    def require_success(self) -> Update:
        """Raise an error unless every active config was built."""
        if self.problems:
            raise TierworksError(
                "; ".join(f"{target}: {problem}" for target, problem in self.problems)
            )
        return self

    def built(self, layers: Collection[str] = LAYERS) -> list[ValidationResult]:
        """Return the validation results of the successfully built configs in the given layers."""
        return [
            result
            for result in self.verdicts
            if not result.problem and result.row.layer in layers
        ]

    def report(self) -> DataFrame:
        """Return the build status (``is_built``, ``problem``, ``is_written``) of each active config."""
        df = (
            _validation_results_to_df(self.catalog, self.verdicts)
            .drop("is_active")
            .withColumnRenamed("is_valid", "is_built")
        )
        return df.withColumn(
            "is_written", col("is_built") & col("target_table").isin(*self.written)
        )

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each built table, by ``layer`` and ``target_table``."""
        return self._labelled(
            row_counts(self.catalog.spark, self._business_rows(LAYERS))
        )

    def profile(self, layers: Collection[str] = LAYERS) -> DataFrame:
        """Return row, null and distinct counts for each business column of the built tables."""
        return self._labelled(
            profile_columns(self.catalog.spark, self._business_rows(layers))
        )

    def written_profile(self) -> DataFrame:
        """Profile the written tables, adding each column's ``data_type`` and a ``total`` for decimal columns."""
        spark = self.catalog.spark
        tables = {
            name: df
            for name, df in self._business_rows(LAYERS).items()
            if name in self.written
        }
        profile_df = compute_column_totals(spark, tables).join(
            profile_columns(spark, tables), ["table_name", "column_name"]
        )
        return self._labelled(profile_df)

    def _business_rows(self, layers: Collection[str]) -> dict[str, DataFrame]:
        system_cols = {
            result.row.target: result.system_columns for result in self.built(layers)
        }
        return {
            name: self.catalog[name].read(self.versions[name]).drop(*system_cols[name])
            for name in system_cols
        }

    def _labelled(self, stats_df: DataFrame) -> DataFrame:
        layer_rows = [(result.row.layer, result.row.target) for result in self.built()]
        layers_df = create_local_df(
            self.catalog.spark, layer_rows, "layer string, target_table string"
        )
        return layers_df.join(
            stats_df, layers_df["target_table"] == stats_df["table_name"]
        ).drop("table_name")


class Warehouse:
    """Builds and maintains the tables defined by a set of config rows in a single catalog.

    Args:
        catalog: Catalog that stores the tables, schemas and streaming checkpoints.
        zone: Landing zone used to resolve relative bronze source paths. Defaults to the catalog root.
        external: Resolver for source tables that no config builds.
        specs: Table specs defined in code, in addition to the config rows.
        in_session: If true, configs can also read the Spark session's tables and views, and built tables can be
            queried by name in the session after each update.
    """

    def __init__(
        self,
        catalog: Catalog,
        zone: DropZone | None = None,
        external: ExternalTables | None = None,
        specs: Sequence[Spec] = (),
        in_session: bool = False,
    ) -> None:
        self.catalog = catalog
        self._specs = specs
        self.configs = ConfigStore(catalog)
        self.zone = zone or DropZone(catalog.spark, catalog.root)
        self._session = SessionTables(catalog.spark) if in_session else None
        self._finders = [
            finder
            for finder in (external, self._session and self._session.find)
            if finder
        ]
        self._validator = ConfigValidator(
            catalog.spark, SchemaStore(self.zone, catalog.root), self._external
        )

    def dry_run(self, configs: Configs | None = None) -> DataFrame:
        """Validate all config rows, including drafts, and return ``is_valid`` and any ``problem`` for each."""
        return _validation_results_to_df(
            self.catalog, self._judge(configs, active_only=False)
        )

    def activate_drafts(self) -> DataFrame:
        """Activate the valid drafts in the warehouse's config tables and return the ``dry_run`` rows for all drafts.

        The next update backfills the new tables from their sources.
        """
        drafts = [
            result
            for result in self._judge(None, active_only=False)
            if not result.row.is_active
        ]
        self.configs.activate([result.row for result in drafts if not result.problem])
        for result in drafts:
            if result.problem:
                logger.warning(
                    "%s stays a draft: %s",
                    result.row.target or "A config row",
                    result.problem,
                )
        return _validation_results_to_df(self.catalog, drafts).drop("is_active")

    def update(
        self, configs: Configs | None = None, full_refresh: Collection[str] = ()
    ) -> Update:
        """Ingest new files, merge new rows and refresh the affected marts using the currently active configs.

        ``configs`` defaults to the warehouse's own config tables. An invalid config, a FAIL rule violation or an
        expression that fails on the data blocks only that table and its dependents. Any other error is raised,
        and the next update resumes where this one stopped. Targets in ``full_refresh`` and their dependents are
        rebuilt from the current source data.
        """
        spark = self.catalog.spark
        results = self._judge(configs, active_only=True)
        valid_results = [result for result in results if not result.problem]
        before = self._versions(valid_results)
        self._reset(valid_results, full_refresh)

        # Builds are submitted in dependency order, so each waits only on builds that have already started.
        futures: dict[ValidationResult, Future[None]] = {}
        with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
            for result in valid_results:
                upstream_futures = [futures[source] for source in result.sources]
                task = inheritable_thread_target(spark)(self._build_after)
                futures[result] = pool.submit(
                    task, upstream_futures, result, result.spec.target in full_refresh
                )
        for future in futures.values():
            future.result()

        after = self._versions(valid_results)
        update = Update(
            self.catalog,
            results,
            after,
            [name for name in after if after[name] != before[name]],
        )
        if self._session:
            self._session.expose(self.catalog, after)
        for target, problem in update.problems:
            logger.warning("%s was not built: %s", target or "A config row", problem)
        return update

    def changes(self, target: str, starting_version: int = 0) -> DataFrame:
        """Update a silver table's change feed and return its row-level changes from ``starting_version`` onward."""
        table = self.catalog[target]
        change_feed = publish_changes(
            table, get_key_columns(table), self.catalog[f"{target}.changes"]
        )
        return read_changes(change_feed, starting_version)

    def _external(self, name: str) -> Source | None:
        return next(filter(None, (finder(name) for finder in self._finders)), None)

    def _versions(self, results: Sequence[ValidationResult]) -> dict[str, int]:
        names = (result.spec.target for result in results if not result.problem)
        return {name: self.catalog[name].latest().version for name in names}

    def _judge(
        self, configs: Configs | None, active_only: bool
    ) -> list[ValidationResult]:
        rows = load_rows(
            self.configs.read() if configs is None else configs, active_only
        )
        return self._validator.judge([*map(ConfigRow.of, self._specs), *rows])

    def _reset(
        self, valid_results: Sequence[ValidationResult], targets: Collection[str]
    ) -> None:
        """Drop the streaming output of the target tables and their dependents for a full refresh.

        Silver targets and fully overwritten marts stay readable until their rebuild completes.
        Dependents are dropped first so that an interruption cannot leave a table ahead of its source.
        """
        stale: list[ValidationResult] = []
        for result in valid_results:
            # Append-only marts keep their original join results even if their lookup tables are refreshed.
            sources = (
                [result.builder_of(result.spec.inputs[0])]
                if _is_append_only(result)
                else result.sources
            )
            if result.spec.target in targets or any(
                source in stale for source in sources
            ):
                stale.append(result)
        if unknown_targets := set(targets) - {result.spec.target for result in stale}:
            raise ConfigError(
                f"no valid, active config builds {', '.join(sorted(unknown_targets))}"
            )
        for result in reversed(stale):
            spec = result.spec
            if isinstance(spec, BronzeSpec) or _is_append_only(result):
                self.catalog[spec.target].drop()
            if isinstance(spec, SilverSpec):
                self.catalog[spec.staging].drop()

    def _build_after(
        self,
        upstream_futures: Sequence[Future[None]],
        result: ValidationResult,
        force: bool,
    ) -> None:
        for future in upstream_futures:
            future.result()
        if failed_sources := [
            source.spec.target for source in result.sources if source.problem
        ]:
            result.problem = f"its source {', '.join(failed_sources)} was not built"
            return
        try:
            self._build(result, force)
        except (ConfigError, RuleViolation, AnalysisException) as error:
            result.problem = describe_error(error)
        except PySparkException as error:
            if not (error.getSqlState() or "").startswith(_DATA_ERROR_STATES):
                raise
            result.problem = describe_error(error)

    def _build(self, result: ValidationResult, force: bool) -> None:
        catalog, spec = self.catalog, result.spec
        inputs = [
            catalog[name] if result.builder_of(name) else self._external(name)
            for name in spec.inputs
        ]
        match spec:
            case BronzeSpec():
                BronzeFlow(catalog, self.zone, spec).run(result.feed_schema)
            case SilverSpec():
                SilverFlow(catalog, spec).run(inputs[0])
            case GoldSpec() if _is_append_only(result):
                lookup_dfs = [table.read() for table in inputs[1:]]
                GoldFlow(catalog, spec).append(
                    inputs[0], lookup_dfs, result.hidden_lookup_columns
                )
            case GoldSpec():
                # Change detection needs a stored table's version, so marts with other inputs are always rebuilt.
                versions = [
                    table.latest().version
                    for table in inputs
                    if isinstance(table, Table)
                ]
                flow = GoldFlow(
                    catalog, spec, versions if len(versions) == len(inputs) else ()
                )
                if force or not flow.is_current():
                    source_dfs = [table.read() for table in inputs]
                    flow.replace(
                        source_dfs,
                        outlines=source_dfs,
                        hidden=result.hidden_lookup_columns,
                    )


def _is_append_only(result: ValidationResult) -> bool:
    """Return whether a config defines a gold streaming table that is written in append mode.

    Append mode is used when requested, or when it is equivalent to a full rebuild, as for a row-level transformation
    of a single bronze table. Updates, late-arriving join matches, aggregations and window functions all change
    existing rows, so other marts are overwritten regardless of their table type.
    """
    spec = result.spec
    if spec.layer != GOLD or spec.table_type != STREAMING_TABLE:
        return False
    reads_bronze = [source.row.layer for source in result.sources] == [BRONZE]
    return spec.append_only or (reads_bronze and spec.is_row_by_row and not spec.joins)


def _validation_results_to_df(
    catalog: Catalog, results: Sequence[ValidationResult]
) -> DataFrame:
    problems = ((result.row, result.problem) for result in results)
    rows = [
        (row.layer, row.config_id, row.target, row.is_active, not problem, problem)
        for row, problem in problems
    ]
    schema = "layer string, config_id bigint, target_table string, is_active boolean, is_valid boolean, problem string"
    return create_local_df(catalog.spark, rows, schema)
