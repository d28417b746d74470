"""Gold layer: marts that are fully refreshed or incrementally appended from a stream."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tierworks.config.specs import GOLD, GoldSpec
from tierworks.errors import ConfigError
from tierworks.operators.marts import build_mart
from tierworks.runtime import create_empty_df
from tierworks.sources.external import Source
from tierworks.storage.catalog import Catalog, layer_properties
from tierworks.storage.table import Table
from tierworks.streaming.triggered import append_stream

# Spark SQL functions that depend on the current date or time.
_CURRENT_TIME_PATTERN = re.compile(
    r"\b(current_date|current_time\w*|curdate|now|localtimestamp|unix_timestamp)\b",
    re.IGNORECASE,
)


class GoldFlow:
    """Keeps one mart up to date. Writes are atomic, and a FAIL rule violation leaves the previous version in place.

    Args:
        source_versions: the versions of the mart's source tables, if known.
    """

    def __init__(
        self, catalog: Catalog, spec: GoldSpec, source_versions: Sequence[int] = ()
    ) -> None:
        self.spec = spec
        self.table = catalog[spec.target]
        self._source_versions = list(source_versions)
        self._properties = {
            **layer_properties(GOLD),
            "definition": hashlib.sha256(json.dumps(asdict(spec)).encode()).hexdigest(),
            "source_versions": json.dumps(self._source_versions),
        }

    def is_current(self) -> bool:
        """Return whether the mart was built from the same spec and source versions and is not time-dependent."""
        uses_current_time = any(
            map(_CURRENT_TIME_PATTERN.search, self.spec.expressions)
        )
        return (
            bool(self._source_versions)
            and not uses_current_time
            and self.table.latest().properties == self._properties
        )

    def replace(
        self,
        sources: Sequence[DataFrame],
        outlines: Sequence[DataFrame] = (),
        hidden: Sequence[Sequence[str]] = (),
    ) -> Table:
        """Fully refresh the mart. See ``build_mart`` for the arguments."""
        mart_df = build_mart(self.spec, sources, outlines, hidden)
        return self.table.replace(
            mart_df,
            self.spec.rules,
            comment=self.spec.description,
            properties=self._properties,
        )

    def append(
        self,
        source: Source,
        lookups: Sequence[DataFrame] = (),
        hidden: Sequence[Sequence[str]] = (),
    ) -> Table:
        """Join unprocessed source rows to the current lookup snapshots and append the result.

        If the spec has changed, the mart is rebuilt from the current source snapshot. An ``append_only`` mart keeps
        its existing rows instead and applies the change to new rows only.
        """
        spec = self.spec
        properties = {**self._properties, "source_versions": "stream"}
        if spec.append_only:
            properties["definition"] = f"appended from {spec.sources[0]}"
        if self.table.latest().properties != properties:
            template_df = build_mart(
                spec,
                [create_empty_df(self.table.spark, source.schema), *lookups],
                hidden=hidden,
            )
            self.table.create(
                template_df.schema,
                comment=spec.description,
                properties=properties,
                or_replace=True,
            )
        if (stream_df := source.stream(self.table)) is None:
            raise ConfigError(f"{spec.sources[0]} cannot be read as a stream")
        source_snapshots = [source.read()] if lookups else []
        append_stream(
            build_mart(spec, [stream_df, *lookups], source_snapshots, hidden),
            self.table,
            spec.rules,
        )
        return self.table
