"""Table specs for the bronze, silver and gold layers. All expressions are Spark SQL strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from tierworks.columns import (
    FILE_TIME,
    SILVER_PROCESSED_AT,
    SYSTEM_COLUMNS,
    may_use_window,
    quoted,
)
from tierworks.errors import ConfigError

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
DROP, FAIL, WARN = "DROP", "FAIL", "WARN"
MATERIALIZED_VIEW, STREAMING_TABLE = TABLE_TYPES = (
    "MATERIALIZED_VIEW",
    "STREAMING_TABLE",
)
JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")


@dataclass(frozen=True)
class Rule:
    """A row-level data quality rule. A condition that evaluates to null counts as a violation.

    DROP removes the violating rows, FAIL aborts the entire write, and any other action only counts violations.
    """

    name: str
    condition: str
    action: str = DROP

    def __post_init__(self) -> None:
        if not self.condition.strip():
            raise ConfigError(f"rule {self.name} has no condition")
        object.__setattr__(self, "action", self.action.upper())

    @classmethod
    def not_null(cls, name: str, columns: Sequence[str]) -> Rule:
        """Create a rule that drops rows with a null in any of the given columns."""
        return cls(
            name, " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
        )


@dataclass(frozen=True)
class BronzeSpec:
    """Spec for ingesting a landing directory into an append-only bronze table.

    Attributes:
        required: non-nullable columns. Records with a null in any of them are dropped and counted.
        schema_location: directory of the persisted schema; defaults to a location in the warehouse.
        columns: string columns to store. If empty, the schema is inferred from the first file.
        max_files_per_batch: file limit per batch. A larger backlog is processed in multiple batches.
    """

    layer: ClassVar[str] = BRONZE

    target: str
    source_path: str
    file_format: str = "csv"
    required: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    schema_location: str | None = None
    columns: Sequence[str] = ()
    max_files_per_batch: int = 10_000

    @property
    def inputs(self) -> Sequence[str]:
        """The upstream tables."""
        return ()

    @property
    def rules(self) -> Sequence[Rule]:
        """The not-null rule, if any column is required."""
        return (Rule.not_null("valid_id", self.required),) if self.required else ()


@dataclass(frozen=True)
class SilverSpec:
    """Spec for cleansing a bronze change log into a staging table and applying it to an SCD target.

    Attributes:
        keys: business key columns, after renaming. Rows with a null key are dropped and counted.
        scd_type: 1 keeps the latest row per key, 2 keeps every version with its validity interval.
        renames: mapping of old to new column names, applied in order.
        transformations: mapping of column names to expressions, applied in order after the renames.
        drop_columns: columns to drop after the transformations.
        processed_column: name of the processing timestamp column in the staging table. Not used for ordering.
        sequence: expression that orders the changes for a key. Ties are broken by the later file, then by the
            greatest row, comparing the business columns in order. Rows with a null sequence are dropped and counted.
        track_columns: for SCD type 2, create a new version only when one of these columns changes.
        deduplicate_staging: keep only the highest-ranked row per key and file time in the staging table.
        delete_condition: marks a highest-ranked change as a delete, which removes the row for SCD type 1 and closes
            the previous version for type 2. Only a later change restores the record.
        action_column: target column that records the last merge action on each row: inserted, updated or ignored for
            type 1; inserted, closed or shortened for type 2. Null for rows written before it was configured.
    """

    layer: ClassVar[str] = SILVER

    source: str
    target: str
    keys: Sequence[str]
    scd_type: int = 1
    staging: str = ""
    renames: Mapping[str, str] = field(default_factory=dict)
    transformations: Mapping[str, str] = field(default_factory=dict)
    drop_columns: Sequence[str] = ()
    rules: Sequence[Rule] = ()
    processed_column: str = SILVER_PROCESSED_AT
    sequence: str = FILE_TIME
    track_columns: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    deduplicate_staging: bool = False
    delete_condition: str = ""
    action_column: str = ""

    def __post_init__(self) -> None:
        if not self.keys:
            raise ConfigError("cdc_keys names no column")
        if self.scd_type not in (1, 2):
            raise ConfigError(f"scd_type must be 1 or 2, not {self.scd_type}")
        if self.track_columns and self.scd_type != 2:
            raise ConfigError("track_columns needs scd_type 2")
        if self.track_columns and self.action_column:
            raise ConfigError(
                "a history with track_columns is replayed, not merged, so it has no action_column"
            )
        if not self.staging:
            object.__setattr__(self, "staging", f"{self.target}_silver_staging")

    @property
    def inputs(self) -> Sequence[str]:
        """The upstream tables."""
        return (self.source,)

    @property
    def description(self) -> str:
        """A human-readable description of the target table."""
        prefix = "The latest state" if self.scd_type == 1 else "Every version"
        return f"{prefix} of each record of {self.source}, by {', '.join(self.keys)}"

    @property
    def staging_rules(self) -> Sequence[Rule]:
        """The configured rules, plus built-in rules that drop changes with a null key or sequence value."""
        key_rule = Rule.not_null("valid_key", self.keys)
        sequence_rule = Rule("valid_sequence", f"({self.sequence}) IS NOT NULL")
        return (
            (*self.rules, key_rule)
            if self.sequence == FILE_TIME
            else (*self.rules, key_rule, sequence_rule)
        )

    @property
    def system_columns(self) -> Sequence[str]:
        """The columns that hold ingestion metadata rather than business data."""
        return (*SYSTEM_COLUMNS, self.processed_column)


@dataclass(frozen=True)
class Join:
    """Spec for joining a mart's next source to the result of the preceding joins.

    Attributes:
        condition: join predicate, which may reference either side by its alias.
        left_alias: alias of the mart's first source; only the first join of a mart sets it.
        using: alternative to ``condition``: join keys present on both sides. They appear once in the output.
        any_key: alternative to ``condition``: a left column followed by right columns, at least one of which it
            must equal. Equivalent to a condition of the form ``a = b OR a = c``.
    """

    condition: str = ""
    how: str = "inner"
    left_alias: str = "t1"
    right_alias: str = "t2"
    using: Sequence[str] = ()
    any_key: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.how not in JOIN_TYPES:
            raise ConfigError(f"unknown join type {self.how!r}")
        if sum(map(bool, (self.condition, self.using, self.any_key))) != 1:
            raise ConfigError(
                "a join needs exactly one of condition, using and any_key"
            )
        if self.any_key and (len(self.any_key) < 2 or self.how in ("right", "full")):
            raise ConfigError(
                "any_key needs a left and a right column, and cannot keep unmatched right rows"
            )


@dataclass(frozen=True)
class GoldSpec:
    """Spec for a data mart: sources are filtered, joined in order, projected or aggregated, and validated.

    Attributes:
        joins: one per source after the first. Sources without a join are not read.
        filters: predicates applied before joining. All must resolve against the first source; each is also applied
            to any other source whose columns it resolves against.
        selections: mapping of output columns to expressions, evaluated in order. Each can reference earlier results.
        group_by: selected columns to group by; requires ``aggregations``.
        aggregations: mapping of output columns to aggregate expressions.
        append_only: for a streaming table, join each new row of the first source to the current snapshot of the
            other sources, and never update the result.
    """

    layer: ClassVar[str] = GOLD

    target: str
    sources: Sequence[str]
    joins: Sequence[Join] = ()
    filters: Sequence[str] = ()
    selections: Mapping[str, str] = field(default_factory=dict)
    group_by: Sequence[str] = ()
    aggregations: Mapping[str, str] = field(default_factory=dict)
    rules: Sequence[Rule] = ()
    table_type: str = MATERIALIZED_VIEW
    description: str | None = None
    append_only: bool = False

    def __post_init__(self) -> None:
        if not self.sources:
            raise ConfigError("source_tables names no table")
        if len(self.joins) >= len(self.sources):
            raise ConfigError("there are more joins than sources to join")
        if self.table_type not in TABLE_TYPES:
            raise ConfigError(f"unknown table_type {self.table_type!r}")
        if self.group_by and not self.aggregations:
            raise ConfigError("group_by needs aggregations")
        if self.append_only and not (
            self.table_type == STREAMING_TABLE and self.is_row_by_row
        ):
            raise ConfigError(
                f"append_only needs a {STREAMING_TABLE} without totals, windows, right or full joins"
            )

    @property
    def is_row_by_row(self) -> bool:
        """Whether each row of the first source can be processed independently of that source's other rows."""
        has_right_or_full_join = any(
            join.how in ("right", "full") for join in self.joins
        )
        return not (
            has_right_or_full_join
            or self.aggregations
            or may_use_window(self.selections.values())
        )

    @property
    def inputs(self) -> Sequence[str]:
        """The upstream tables."""
        return self.sources[: len(self.joins) + 1]

    @property
    def expressions(self) -> Sequence[str]:
        """All SQL expressions in the spec."""
        conditions = (
            join_or_rule.condition for join_or_rule in (*self.joins, *self.rules)
        )
        return (
            *self.filters,
            *self.selections.values(),
            *self.aggregations.values(),
            *conditions,
        )


Spec = BronzeSpec | SilverSpec | GoldSpec
