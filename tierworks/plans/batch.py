"""Build silver and gold tables directly from full bronze logs, for backfills and ad hoc queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierworks.columns import (
    CURRENT_VERSION_FILTER,
    may_use_window,
    get_visible_rows,
    without,
)
from tierworks.config.specs import SILVER, GoldSpec, Join, SilverSpec
from tierworks.operators import scd
from tierworks.operators.cleanse import cleanse, compute_columns
from tierworks.operators.expectations import enforce_rules
from tierworks.operators.marts import build_mart
from tierworks.runtime import run_concurrently
from tierworks.storage.catalog import Catalog, layer_properties
from tierworks.storage.table import Table
from tierworks.streaming.gold import GoldFlow

TableSpec = SilverSpec | GoldSpec


class BatchModel:
    """Evaluates table specs on demand, without streams or staging tables.

    Each table is a lazy plan over the bronze logs, so Spark reads only the columns a query needs. Once a table is
    published, downstream tables read the stored copy instead.

    Args:
        specs: the table specs that can be referenced as sources.
        bronze: returns the DataFrame for a bronze table name.
        root: the output directory for published tables; defaults to a new one under the session's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        specs: Iterable[TableSpec],
        bronze: Callable[[str], DataFrame],
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self._specs = {spec.target: spec for spec in specs}
        self._bronze = bronze
        self._root = root
        self._published: dict[str, Table] = {}

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog that stores published tables."""
        return (
            Catalog(self.spark, self._root)
            if self._root
            else Catalog.scratch(self.spark)
        )

    def staged(self, spec: SilverSpec) -> DataFrame:
        """Cleanse a silver table's source rows and enforce its staging rules."""
        return enforce_rules(
            cleanse(self._bronze(spec.source), spec), spec.staging_rules
        )

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a table, reading the published copy if there is one."""
        if spec.target in self._published:
            return self._published[spec.target].read()
        if isinstance(spec, SilverSpec):
            return get_visible_rows(scd.apply_changes(self.staged(spec), spec))
        return enforce_rules(
            build_mart(spec, self._sources(spec), self._outlines(spec)), spec.rules
        )

    def publish(self, spec: TableSpec) -> Table:
        """Write a table, fully overwriting any existing table with the same name."""
        if isinstance(spec, GoldSpec):
            table = GoldFlow(self.catalog, spec).replace(
                self._sources(spec), self._outlines(spec)
            )
        else:
            table = self.catalog[spec.target].replace(
                scd.apply_changes(self.staged(spec), spec),
                partition_by=spec.partition_by,
                comment=spec.description,
                properties=layer_properties(SILVER),
            )
        self._published[spec.target] = table
        return table

    def publish_all(self, *specs: TableSpec) -> list[Table]:
        """Publish tables concurrently. They must not depend on each other."""
        catalog = self.catalog
        return run_concurrently(catalog.spark, self.publish, specs)

    def _sources(self, mart: GoldSpec) -> list[DataFrame]:
        return [
            self._source(name, open_only=CURRENT_VERSION_FILTER in mart.filters)
            for name in mart.inputs
        ]

    def _source(self, name: str, open_only: bool) -> DataFrame:
        spec = self._specs.get(name)
        if spec is None:
            return self._bronze(name)
        if open_only and isinstance(spec, SilverSpec) and name not in self._published:
            return get_visible_rows(scd.get_current_versions(self.staged(spec), spec))
        return self.rows(spec)

    def _outlines(self, mart: GoldSpec) -> list[DataFrame]:
        if not (mart.joins or may_use_window(mart.selections.values())):
            return []
        base_table, *lookup_tables = mart.inputs
        return [
            self._outline(base_table),
            *map(self._lookup_outline, lookup_tables, mart.joins),
        ]

    def _lookup_outline(self, name: str, join: Join) -> DataFrame:
        """Return a proxy DataFrame for detecting a lookup table's hot keys.

        An aggregate joined on all its grouping columns is unique per join key, so its proxy is empty.
        """
        spec = self._specs.get(name)
        proxy_df = self._outline(name)
        is_aggregated = isinstance(spec, GoldSpec) and spec.aggregations
        return (
            proxy_df.limit(0)
            if is_aggregated and not without(spec.group_by, join.using)
            else proxy_df
        )

    def _outline(self, name: str) -> DataFrame:
        """Return a proxy DataFrame for detecting a table's hot keys.

        Unpublished silver tables use their staged changes, which avoids computing SCD versions.
        """
        spec = None if name in self._published else self._specs.get(name)
        if isinstance(spec, SilverSpec):
            return self.staged(spec)
        if isinstance(spec, GoldSpec) and not (spec.joins or spec.aggregations):
            proxy_df = self._outline(spec.sources[0])
            passthrough_cols = {
                alias: expr
                for alias, expr in spec.selections.items()
                if expr in proxy_df.columns
            }
            return compute_columns(proxy_df, passthrough_cols)
        return self._source(name, open_only=False)
