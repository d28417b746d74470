"""The warehouse catalog: look up, list and describe tables, and read their data quality rule counts."""

from __future__ import annotations

from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, posexplode, split_part, url_decode

from tierworks.columns import quoted
from tierworks.errors import expecting_sql_errors
from tierworks.operators.profile import row_counts
from tierworks.runtime import create_local_df, new_work_folder
from tierworks.storage.files import FileSystemClient, encode_folder_name
from tierworks.storage.table import Table

_DETAIL_SCHEMA = """table_name string, layer string, comment string, properties map<string,string>,
    partition_by array<string>, columns array<struct<column_name:string,data_type:string>>,
    version bigint, file_count bigint, size_bytes bigint"""

_RULE_COUNTS_SCHEMA = """version bigint, operation string, committed_at timestamp, kept_rows bigint,
    rule_results array<struct<rule_name:string,action:string,passed_rows:bigint,failed_rows:bigint>>"""


def layer_properties(layer: str) -> dict[str, str]:
    """Return the table properties that tag a table with its layer."""
    return {"quality": layer, "layer": layer}


class Catalog:
    """A catalog of the tables under a root folder. All state is stored there, so any session can open it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Catalog:
        """Create an empty catalog in the session's shared folder."""
        return cls(spark, new_work_folder(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        """Return a handle to the table with this exact name, whether or not it exists yet."""
        if name not in self._tables:
            self._tables.setdefault(
                name,
                Table(
                    self.spark, name, f"{self.root}/tables/{encode_folder_name(name)}"
                ),
            )
        return self._tables[name]

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of existing tables that match a glob pattern (``*`` and ``?``)."""
        names = map(
            unquote,
            FileSystemClient(self.spark, self.root).names_in(f"{self.root}/tables"),
        )
        return sorted(
            name for name in names if fnmatchcase(name, pattern) and self[name].exists()
        )

    def details(self, pattern: str = "*") -> DataFrame:
        """Return one row per table with its comment, properties, columns, version and file stats. No data is read."""
        return create_local_df(
            self.spark,
            (_build_detail_row(self[name]) for name in self.names(pattern)),
            _DETAIL_SCHEMA,
        )

    def describe(self, pattern: str = "*") -> DataFrame:
        """Return one row per table and column, with the table's layer, row count, file count and size."""
        row_counts_df = row_counts(
            self.spark, {name: self[name].read() for name in self.names(pattern)}
        )
        return (
            self.details(pattern)
            .join(row_counts_df, "table_name")
            .select("*", posexplode("columns"))
            .withColumn("position", col("pos") + 1)
            .select(
                "table_name",
                "position",
                "col.*",
                "layer",
                "row_count",
                "file_count",
                "size_bytes",
            )
        )

    def rule_history(self) -> DataFrame:
        """Return passed and failed row counts per table, commit and rule. Counts are committed alongside the data."""
        commit_glob = f"{self.root}/tables/*/_commit=*/commit.json"
        has_tables = FileSystemClient(self.spark, self.root).has_match(
            f"{self.root}/tables/*/_commit=0"
        )
        commits_df = self.spark.read.schema(_RULE_COUNTS_SCHEMA).json(
            [commit_glob] if has_tables else []
        )
        # Decode twice: the table name is URL-encoded once as a folder name and again as part of a URI.
        table_name = url_decode(
            url_decode(split_part("_metadata.file_path", lit("/"), lit(-3)))
        )
        return commits_df.select(
            table_name.alias("table_name"),
            "version",
            "operation",
            "committed_at",
            inline("rule_results"),
            "kept_rows",
        )

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against the current table snapshots. Wrap a dotted table name in one pair of backticks.

        Session tables and views can also be queried. They are never modified and take precedence on a name
        collision, including views registered by a warehouse update.
        """
        names = (name for name in self.names() if name.lower() in query.lower())
        views = {
            quoted(name): self[name].read()
            for name in names
            if find_in_session(self.spark, quoted(name)) is None
        }
        try:
            for view, df in views.items():
                df.createTempView(view)
            return self.spark.sql(query)
        finally:
            for view in views:
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")


def find_in_session(spark: SparkSession, identifier: str) -> DataFrame | None:
    """Resolve a SQL identifier to a session table or view, or return None if it is not found."""
    try:
        with expecting_sql_errors():
            return spark.table(identifier)
    except AnalysisException:
        return None


def _build_detail_row(table: Table) -> tuple:
    commit = table.current()
    return (
        table.name,
        commit.properties.get("layer"),
        commit.comment,
        list(commit.properties.items()),
        list(commit.partition_by),
        [(field.name, field.dataType.simpleString()) for field in table.schema],
        commit.version,
        commit.file_count,
        commit.size_bytes,
    )
