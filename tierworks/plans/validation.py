"""Validate config rows against their input schemas by having Spark analyse each spec over empty DataFrames."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierworks.columns import (
    FILE_TIME,
    SYSTEM_COLUMNS,
    may_use_window,
    resolve_columns,
    get_visible_rows,
)
from tierworks.config.rows import ConfigRow
from tierworks.config.specs import BRONZE, BronzeSpec, GoldSpec, Rule, SilverSpec, Spec
from tierworks.config.store import CONFIG_TABLES
from tierworks.errors import ConfigError, describe_error, expecting_sql_errors
from tierworks.operators import scd
from tierworks.operators.cleanse import cleanse
from tierworks.operators.joins import has_nested_loop_join
from tierworks.operators.marts import build_mart
from tierworks.operators.windows import has_indivisible_window
from tierworks.runtime import run_concurrently, create_empty_df, plan_contains_operator
from tierworks.sources.external import Source
from tierworks.sources.schemas import SchemaStore
from tierworks.streaming.bronze import build_bronze_schema, build_record_schema

logger = logging.getLogger(__name__)

# Looks up an external table (one loaded outside the warehouse) by name; returns None if not found.
ExternalTables = Callable[[str], Source | None]


@dataclass(eq=False)
class ValidationResult:
    """The result of validating one config row.

    Attributes:
        schema: the schema of the row's target table.
        feed_schema: for a bronze row, the source schema that is or would be stored.
        sources: the results for the valid rows that build its inputs. Other inputs are external tables.
        problem: the validation error message, or None if the row is valid.
    """

    row: ConfigRow
    spec: Spec | None = None
    schema: StructType | None = None
    feed_schema: StructType | None = None
    sources: Sequence[ValidationResult] = ()
    problem: str | None = None

    @property
    def system_columns(self) -> Sequence[str]:
        """The table's system columns, including any custom processing-time column from its silver config."""
        if isinstance(self.spec, SilverSpec):
            return self.spec.system_columns
        is_passthrough = isinstance(self.spec, GoldSpec) and not (
            self.spec.selections or self.spec.aggregations
        )
        return (
            self._system_columns_of(self.spec.inputs[0])
            if is_passthrough
            else SYSTEM_COLUMNS
        )

    @property
    def hidden_lookup_columns(self) -> list[Sequence[str]]:
        """The system columns of each of a mart's lookup tables (all inputs after the first)."""
        return [self._system_columns_of(name) for name in self.spec.inputs[1:]]

    def builder_of(self, name: str) -> ValidationResult | None:
        """Return the result for the config row that builds the named input, or None for an external table."""
        return next(
            (source for source in self.sources if source.spec.target == name), None
        )

    def _system_columns_of(self, name: str) -> Sequence[str]:
        return (
            upstream.system_columns
            if (upstream := self.builder_of(name))
            else SYSTEM_COLUMNS
        )


class ConfigValidator:
    """Validates config rows against each other and their sources, without writing data or starting streams."""

    def __init__(
        self, spark: SparkSession, schema_store: SchemaStore, external: ExternalTables
    ) -> None:
        self._spark = spark
        self._schemas = schema_store
        self._external = external

    def judge(self, rows: Sequence[ConfigRow]) -> list[ValidationResult]:
        """Return a result for every row, with valid rows in dependency order. Any valid row can serve as a source."""
        results = _parse_config_rows(rows)
        bronze_results = [
            verdict for verdict in results if isinstance(verdict.spec, BronzeSpec)
        ]
        run_concurrently(self._spark, self._judge_feed, bronze_results)

        completed = [
            verdict for verdict in results if verdict.problem or verdict.schema
        ]
        pending = [
            verdict for verdict in results if not (verdict.problem or verdict.schema)
        ]
        targets = {row.target for row in rows}
        while True:
            valid_by_target = {
                verdict.row.target: verdict
                for verdict in reversed(completed)
                if not verdict.problem
            }
            missing_inputs = {
                verdict: self._missing_inputs(verdict, valid_by_target, targets)
                for verdict in pending
            }
            ready = [verdict for verdict in pending if not missing_inputs[verdict]]
            if not ready:
                break
            run_concurrently(
                self._spark, partial(self._judge_table, valid_by_target), ready
            )
            completed += ready
            pending = [verdict for verdict in pending if missing_inputs[verdict]]

        for verdict in pending:
            verdict.problem = f"no valid config builds its source {', '.join(missing_inputs[verdict])}"
        return completed + pending

    def _missing_inputs(
        self,
        verdict: ValidationResult,
        valid_by_target: Mapping[str, ValidationResult],
        targets: Collection[str],
    ) -> list[str]:
        """Return the inputs that are still unresolved. Within the warehouse, silver can read only bronze tables.

        An input resolves to an external table only if no config row targets the same name.
        """
        spec, required_inputs = verdict.spec, verdict.spec.inputs
        if isinstance(spec, GoldSpec) and not spec.joins and verdict.row.means_to_join:
            required_inputs = spec.sources[:2]

        def is_available(name: str) -> bool:
            if name in valid_by_target:
                return (
                    isinstance(spec, GoldSpec)
                    or valid_by_target[name].row.layer == BRONZE
                )
            return name not in targets and self._external(name) is not None

        return [name for name in required_inputs if not is_available(name)]

    def _judge_feed(self, verdict: ValidationResult) -> None:
        spec = verdict.spec
        with _capture_validation_error(verdict):
            verdict.feed_schema = self._schemas.find(spec)
            if verdict.feed_schema is None:
                raise ConfigError(
                    f"no schema is stored, and no file in {spec.source_path} names a column"
                )
            resolve_columns(
                (*spec.required, *spec.partition_by),
                build_record_schema(verdict.feed_schema).names,
            )
            verdict.schema = build_bronze_schema(verdict.feed_schema)

    def _judge_table(
        self, valid_by_target: Mapping[str, ValidationResult], verdict: ValidationResult
    ) -> None:
        spec = verdict.spec
        verdict.sources = [
            valid_by_target[name] for name in spec.inputs if name in valid_by_target
        ]
        with _capture_validation_error(verdict):
            schemas = (
                (valid_by_target.get(name) or self._external(name)).schema
                for name in spec.inputs
            )
            input_dfs = [create_empty_df(self._spark, schema) for schema in schemas]
            target_df = (
                _build_empty_silver(input_dfs[0], spec)
                if isinstance(spec, SilverSpec)
                else _build_empty_gold(input_dfs, verdict)
            )
            verdict.schema = target_df.schema


def _parse_config_rows(rows: Sequence[ConfigRow]) -> list[ValidationResult]:
    """Parse config rows into specs, recording parse errors and table name conflicts."""
    results = [ValidationResult(row) for row in rows]
    active_targets = Counter(row.target for row in rows if row.is_active)
    for verdict in results:
        with _capture_validation_error(verdict):
            spec = verdict.row.to_spec()
            if active_targets[spec.target] > verdict.row.is_active:
                raise ConfigError(f"another active row also builds {spec.target}")
            if spec.target in CONFIG_TABLES.values():
                raise ConfigError(f"{spec.target} is the name of a config table")
            verdict.spec = spec

    # Each flow needs its own staging table, so prefix conflicting names with the target name.
    silver_results = [
        verdict for verdict in results if isinstance(verdict.spec, SilverSpec)
    ]
    name_counts = Counter(
        [
            *CONFIG_TABLES.values(),
            *(row.target for row in rows),
            *(result.spec.staging for result in silver_results),
        ]
    )
    for verdict in silver_results:
        if name_counts[verdict.spec.staging] > 1:
            verdict.spec = replace(
                verdict.spec, staging=f"{verdict.spec.target}.{verdict.spec.staging}"
            )
    return results


def _build_empty_silver(bronze_df: DataFrame, spec: SilverSpec) -> DataFrame:
    staged_df = cleanse(bronze_df, spec)
    if may_use_window(spec.transformations.values()) and plan_contains_operator(
        staged_df, "Window"
    ):
        raise ConfigError(
            "a transformation sees one row of a stream at a time, so it cannot use a window function"
        )
    resolve_columns((*spec.keys, FILE_TIME), staged_df.columns)
    _resolve_rules(staged_df, spec.staging_rules)
    target_df = get_visible_rows(scd.build_empty_target(staged_df, spec))
    resolve_columns(spec.partition_by, target_df.columns)
    return target_df


def _build_empty_gold(
    input_dfs: Sequence[DataFrame], verdict: ValidationResult
) -> DataFrame:
    spec = verdict.spec
    base_source = verdict.builder_of(verdict.spec.inputs[0])
    if spec.append_only and base_source and base_source.row.layer != BRONZE:
        raise ConfigError(
            "append_only needs a bronze table as its first source, because others change their rows"
        )
    mart_df = build_mart(spec, input_dfs, hidden=verdict.hidden_lookup_columns)
    _resolve_rules(mart_df, spec.rules)
    if ignored_sources := spec.sources[len(spec.inputs) :]:
        logger.warning(
            "%s ignores %s, for which it has no join",
            spec.target,
            ", ".join(ignored_sources),
        )
    if any(map(has_indivisible_window, spec.selections.values())):
        logger.warning(
            "%s has a window function that takes all rows of a key in one task",
            spec.target,
        )
    if any(join.condition for join in spec.joins) and has_nested_loop_join(mart_df):
        logger.warning(
            "%s joins without an equality, so every pair of rows is compared",
            spec.target,
        )
    return mart_df


def _resolve_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    # Use a new DataFrame: a filter on the original plan could resolve columns dropped by its last projection.
    empty_df = create_empty_df(df.sparkSession, df.schema)
    for rule in rules:
        empty_df.filter(rule.condition)


@contextmanager
def _capture_validation_error(verdict: ValidationResult) -> Iterator[None]:
    try:
        with expecting_sql_errors():
            yield
    except (ConfigError, AnalysisException) as error:
        verdict.problem = describe_error(error)
