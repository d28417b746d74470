"""Use Spark session tables and views as sources, and expose warehouse tables as temporary views."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierworks.columns import quoted
from tierworks.errors import expecting_sql_errors
from tierworks.runtime import UNLIMITED_FILE_AGE
from tierworks.storage.catalog import Catalog, find_in_session
from tierworks.storage.table import Table

logger = logging.getLogger(__name__)

# Session config that maps each library-managed view to its catalog root and plan hash.
_MANAGED_VIEWS_SETTING = "spark.tierworks.views"


class SessionTable:
    """A read-only source backed by a session table or view."""

    def __init__(self, name: str, rows: DataFrame) -> None:
        self.name = name
        self.schema = rows.schema
        self._rows = rows

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._rows

    def stream(self, consumer: Table) -> DataFrame | None:
        """Stream each of the table's files once. Return None for a view, which cannot be read incrementally."""
        try:
            with expecting_sql_errors():
                rows = self._rows.sparkSession.readStream.options(
                    **UNLIMITED_FILE_AGE
                ).table(self.name)
        except AnalysisException:
            return None
        return rows if rows.isStreaming else None


class SessionTables:
    """Distinguishes library-managed views from user-defined tables and views, which are never modified."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def find(self, name: str) -> SessionTable | None:
        """Return the user-defined table or view for a SQL identifier, or None if there is none."""
        df = find_in_session(self._spark, name)
        return None if df is None or self._is_own(name, df) else SessionTable(name, df)

    def expose(self, catalog: Catalog, table_names: Iterable[str]) -> None:
        """Register each table's current snapshot as a temporary view. Query dotted names in one pair of backticks.

        Existing views of the catalog's other tables are also refreshed, or dropped if their table no longer exists.
        """
        managed_views = self._own_views()
        for name in {
            *table_names,
            *(
                name
                for name, (root, _) in managed_views.items()
                if root == catalog.root
            ),
        }:
            existing_df = find_in_session(self._spark, quoted(name))
            managed_views.pop(name, None)
            if existing_df is not None and not self._is_own(name, existing_df):
                logger.warning(
                    "%s is not shown in the session, which has its own table of that name",
                    name,
                )
            elif catalog[name].exists():
                catalog[name].read().createOrReplaceTempView(quoted(name))
                managed_views[name] = (
                    catalog.root,
                    self._spark.table(quoted(name)).semanticHash(),
                )
            else:
                self._spark.sql(f"DROP VIEW IF EXISTS {quoted(name)}")
        self._spark.conf.set(_MANAGED_VIEWS_SETTING, json.dumps(managed_views))

    def _own_views(self) -> dict[str, tuple[str, int]]:
        return json.loads(self._spark.conf.get(_MANAGED_VIEWS_SETTING, "{}"))

    def _is_own(self, name: str, rows: DataFrame) -> bool:
        _, plan_hash = self._own_views().get(name, (None, None))
        return plan_hash == rows.semanticHash()
