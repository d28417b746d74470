"""Silver layer: cleanse new bronze rows into a staging table, then merge the newly staged rows into the target."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierworks.columns import FILE_TIME, START_AT, quoted
from tierworks.config.specs import SILVER, SilverSpec
from tierworks.errors import ConfigError
from tierworks.operators import scd
from tierworks.operators.cleanse import cleanse
from tierworks.operators.expectations import build_keep_condition, tally
from tierworks.operators.joins import filter_by_keys
from tierworks.runtime import create_empty_df, materialize
from tierworks.sources.external import Source
from tierworks.storage import dml
from tierworks.storage.catalog import Catalog, layer_properties
from tierworks.storage.commits import Commit
from tierworks.storage.table import Table
from tierworks.streaming.triggered import BatchHandler, process_available_batches


def get_key_columns(target: Table) -> list[str]:
    """Return the columns that uniquely identify a row in an existing silver target."""
    properties = target.current().properties
    if "keys" not in properties:
        raise ConfigError(f"{target.name} is not a silver target")
    keys = json.loads(properties["keys"])
    return [*keys, START_AT] if properties["scd_type"] == "2" else keys


class SilverFlow:
    """Keeps the staging and target tables of one silver spec up to date.

    The target records the last merged staging version, so it catches up after an interruption between the two writes.
    Changes to renames, transformations and rules apply to new rows only. Changes to the keys, SCD type, sequence,
    tracked columns, delete condition or partitioning rebuild the target from staging, without rereading bronze.
    A rebuild replaces the target atomically in a single commit.
    """

    def __init__(self, catalog: Catalog, spec: SilverSpec) -> None:
        self.spec = spec
        self.staging = catalog[spec.staging]
        self.target = catalog[spec.target]

    def run(self, bronze: Source) -> Table:
        """Stage unprocessed bronze rows and merge them into the target."""
        spec = self.spec
        staging_commit = self.stage(bronze).latest()
        if (
            self.target.exists()
            and self.target.latest().properties != self._target_properties()
        ):
            rebuilt_df = scd.apply_changes(self.staging.read(), spec)
            properties = self._target_properties()
            table_options = {
                "partition_by": spec.partition_by,
                "comment": spec.description,
                "properties": properties,
            }
            return self.target.replace(
                rebuilt_df,
                **table_options,
                operation=dml.WHOLE_MERGE,
                progress=staging_commit.version,
            )
        self._prepare_target(staging_commit.schema)
        merged_version = max(
            self.target.latest().progress, staging_commit.created_in - 1
        )
        if any(
            _has_received_rows(self.staging.commit(version))
            for version in range(staging_commit.version, merged_version, -1)
        ):
            self.merge(
                self.staging.rows_added(merged_version, staging_commit.version),
                progress=staging_commit.version,
            )
        return self.target

    def stage(self, bronze: Source, monitor: BatchHandler | None = None) -> Table:
        """Cleanse, validate and stage new bronze rows. ``monitor`` receives each batch, including dropped rows.

        A new staging table starts from the current source snapshot. A source that cannot be streamed, such as
        a view, is fully reloaded on every run.
        """
        spec = self.spec
        self._prepare_staging(
            cleanse(create_empty_df(self.staging.spark, bronze.schema), spec).schema
        )
        stream_df = bronze.stream(self.staging)
        if stream_df is None:
            commit = self.staging.current()
            cleansed_df = cleanse(bronze.read(), spec)
            return self.staging.replace(
                cleansed_df,
                spec.staging_rules,
                comment=commit.comment,
                properties=commit.properties,
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if spec.deduplicate_staging:
                self._stage_winners(batch_df, batch_id)
            else:
                self.staging.append(batch_df, spec.staging_rules, batch_id)
            if monitor:
                monitor(batch_df, batch_id)

        process_available_batches(
            cleanse(stream_df, spec), self.staging.checkpoint_folder, process_batch
        )
        return self.staging

    def merge(self, staged_df: DataFrame, progress: int | None = None) -> Table:
        """Merge staged rows, including late-arriving ones, into the target. The merge is idempotent.

        If ``track_columns`` is set, the rows must already be in the staging table.
        """
        spec = self.spec
        self._prepare_target(staged_df.schema)
        # With tracked columns, history omits changes that created no version; a late row can make them relevant again.
        merge_fn = (
            partial(self._replay, staged_df)
            if spec.track_columns
            else partial(scd.apply_changes, staged_df, spec)
        )
        start_expr = spec.sequence if spec.scd_type == 2 else None
        dml.merge(
            self.target, staged_df, spec.keys, merge_fn, progress, start=start_expr
        )
        return self.target

    def _replay(self, staged_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Rebuild each key's history from staging, starting at its earliest new row or affected version."""
        spec = self.spec
        keys = [quoted(key) for key in self.spec.keys]
        starts_df = staged_df.selectExpr(*keys, f"{spec.sequence} AS __since").union(
            existing_df.select(*keys, START_AT)
        )
        min_starts_df = materialize(
            starts_df.groupBy(*keys).agg(F.min("__since").alias("__since"))
        )
        changes_df = filter_by_keys(
            self.staging.read(),
            min_starts_df,
            spec.keys,
            "semi",
            f"({spec.sequence}) >= __since",
        )
        return scd.apply_changes(materialize(changes_df), spec)

    def _stage_winners(self, batch_df: DataFrame, batch_id: int) -> None:
        spec = self.spec
        valid_df = batch_df.filter(build_keep_condition(spec.staging_rules))
        dml.merge(
            self.staging,
            valid_df,
            [*spec.keys, FILE_TIME],
            settle=lambda existing_df: scd.deduplicate(valid_df, spec, existing_df),
            progress=batch_id,
            tally=tally(batch_df, spec.staging_rules),
        )

    def _prepare_staging(self, schema: StructType) -> None:
        """Create the staging table if needed. Recreate it if the schema changes before its first batch is written."""
        spec = self.spec
        comment = f"Cleansed changes for {spec.target}"
        properties = {**layer_properties(SILVER), "target": spec.target}
        commit = self.staging.create(
            schema, comment=comment, properties=properties
        ).current()
        if commit.properties != properties:
            raise ConfigError(
                f"the table {spec.staging} exists, but is not the staging table of {spec.target}"
            )
        if not commit.folders and commit.schema.simpleString() != schema.simpleString():
            self.staging.create(
                schema, comment=comment, properties=properties, or_replace=True
            )

    def _prepare_target(self, staged_schema: StructType) -> None:
        """Create an empty target, replacing any existing one whose SCD settings or staging table differ."""
        spec = self.spec
        properties = self._target_properties()
        if self.target.latest().properties != properties:
            template_df = scd.build_empty_target(
                create_empty_df(self.target.spark, staged_schema), spec
            )
            self.target.create(
                template_df.schema,
                spec.partition_by,
                spec.description,
                properties,
                or_replace=True,
            )

    def _target_properties(self) -> dict[str, str]:
        spec = self.spec
        return {
            **layer_properties(SILVER),
            "keys": json.dumps(list(spec.keys)),
            "scd_type": str(spec.scd_type),
            "sequence": spec.sequence,
            "track_columns": ",".join(spec.track_columns),
            "partition_by": ",".join(spec.partition_by),
            "staging": f"{spec.staging}@{self.staging.latest().created_in}",
            **(
                {"delete_condition": spec.delete_condition}
                if spec.delete_condition
                else {}
            ),
        }


def _has_received_rows(commit: Commit) -> bool:
    """Return whether a staging commit had any input rows, including dropped ones. The key rule counts every row."""
    return bool(commit.folders) and any(
        result.passed_rows or result.failed_rows for result in commit.rule_results
    )
