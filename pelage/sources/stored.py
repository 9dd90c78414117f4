"""Versioned Parquet tables with atomic overwrites and appends that are safe to interrupt.

Every write goes to a new versioned subfolder and is committed only when Spark writes its ``_SUCCESS``
marker there. Nothing is ever deleted, so readers see the previous version until then.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pelage.runtime import create_local_dataframe
from pelage.storage import Location, escape_glob_path

_PART_NAME = re.compile(r"(\d+)-(added|whole)-[0-9a-f]+")
_MIN_PARTS_TO_COMPACT = 8
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Part(NamedTuple):
    version: int
    is_whole: bool
    name: str


class StoredTable:
    """A table made up of its latest full snapshot and the rows appended since.

    ``resolve`` merges those rows on read, for example by keeping the latest row for each key.
    This turns an append into an upsert whose cost is independent of the table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Location.of(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._resolve = resolve

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((part.version for part in self._live_parts()), None)

    def folders(self) -> list[str]:
        """Return the plain Parquet folders that hold the table's rows, for external tools to read."""
        return [str(self._folder / part.name) for part in self._live_parts()]

    def read(self) -> DataFrame:
        parts = list(self._live_parts())
        if not parts:
            if self._schema is None:
                raise FileNotFoundError(f"No finished table at {self._folder}")
            return create_local_dataframe(self._spark, [], self._schema)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(
            *(escape_glob_path(self._folder / part.name) for part in parts)
        )
        return self._resolve(df) if self._resolve and not parts[0].is_whole else df

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. An already committed ``version`` is skipped."""
        self._write_once(rows, "whole", version)

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows``. An already committed ``version`` is skipped, so replays are idempotent."""
        self._write_once(rows, "added", version)
        if self._resolve:
            self._compact_if_due()

    def _write_once(self, rows: DataFrame, part_type: str, version: int | None) -> None:
        latest_version = self.version()
        next_version = 0 if latest_version is None else latest_version + 1
        if version is None or version >= next_version:
            self._write(rows, part_type, next_version if version is None else version)

    def _write(self, rows: DataFrame, part_type: str, version: int) -> None:
        if self._schema:
            rows = rows.select(*self._schema.names)
        part_folder = (
            self._folder / f"{version:08d}-{part_type}-{uuid.uuid4().hex[:12]}"
        )
        rows.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(str(part_folder))

    def _compact_if_due(self) -> None:
        """Compact once appends since the last snapshot make up half of all writes, to bound write amplification."""
        latest_version = self.version()
        n_appends = latest_version - next(
            (part.version for part in self._live_parts(only_whole=True)), -1
        )
        if n_appends >= _MIN_PARTS_TO_COMPACT and 2 * n_appends > latest_version:
            self._write(self.read(), "whole", latest_version)

    def _live_parts(self, only_whole: bool = False) -> Iterator[_Part]:
        """Yield one committed part per version, newest first, ending with the latest full snapshot."""
        matches = (
            _PART_NAME.fullmatch(entry.name) for entry in self._folder.children()
        )
        parts = [
            _Part(int(match[1]), match[2] == "whole", match[0])
            for match in matches
            if match
        ]
        last_yielded_version = None
        for part in sorted(
            (part for part in parts if part.is_whole or not only_whole), reverse=True
        ):
            if (
                part.version != last_yielded_version
                and (self._folder / part.name / "_SUCCESS").exists()
            ):
                yield part
                if part.is_whole:
                    return
                last_yielded_version = part.version


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the data read back from storage."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that a job wrote with :func:`write_table`."""
    return StoredTable(spark, path).read()
