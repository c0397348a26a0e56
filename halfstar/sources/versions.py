"""Versioned outputs with atomic commits.

Each attempt writes to a new folder `v<number>-<suffix>` and commits by creating a marker file in
it. Readers ignore folders without the marker. Nothing is overwritten, renamed or deleted, so a job
can safely fail at any point, even on object stores, and readers of older versions are unaffected.
Assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.scale.frames import run_concurrently, create_small_df
from halfstar.scale.scratch import scratch_scope
from halfstar.sources import files

MANIFEST_FILE = "_manifest.json"
COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionContent:
    """The contents of a version: named tables and JSON-serializable metadata (`facts`)."""

    tables: dict[str, DataFrame]
    facts: dict[str, Any] | None = None


@dataclass(frozen=True)
class Version:
    """A committed output; each of its tables is a plain Parquet folder at `<path>/<name>`."""

    spark: SparkSession
    number: int
    path: str

    @cached_property
    def manifest(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, f"{self.path}/{MANIFEST_FILE}"))

    @property
    def name(self) -> str:
        """The folder name, which uniquely identifies this version."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def facts(self) -> dict[str, Any]:
        return self.manifest["facts"]

    def read(self, table: str) -> DataFrame:
        schema = StructType.fromJson(self.manifest["schemas"][table])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self._finished("v*")

    def get(self, number: int) -> Version | None:
        return next(iter(self._finished(f"v{number:08d}")), None)

    def latest(self) -> Version | None:
        return next(reversed(self.versions()), None)

    def read_all(self, table: str, schema: str, after: int = -1) -> DataFrame:
        """Read `table` from all versions with a number greater than `after`."""
        paths = [
            f"{version.path}/{table}"
            for version in self.versions()
            if version.number > after
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def publish(self, content: VersionContent, lineage: Any = None) -> Version:
        """Write and commit the next version, which readers then see as the latest."""
        latest = self.latest()
        return self._write(latest.number + 1 if latest else 1, content, lineage)

    def reuse_or_publish(
        self, lineage: Any, compute: Callable[[], VersionContent]
    ) -> Version:
        """Run a restartable stage: reuse the latest version if `lineage` matches, else publish one.

        `lineage` is a JSON value that identifies the stage's inputs and parameters. Scratch
        tables created by `compute` are released once its output is written.
        """
        latest = self.latest()
        if latest and latest.manifest["made_from"] == json.loads(json.dumps(lineage)):
            return latest
        with scratch_scope(self.spark):
            return self.publish(compute(), lineage)

    def write_once(self, number: int, compute: Callable[[], VersionContent]) -> Version:
        """Return version `number`, computing and writing it only if it does not exist yet."""
        return self.get(number) or self._write(number, compute(), None)

    def _finished(self, prefix: str) -> list[Version]:
        committed = {}
        for marker in files.glob_paths(
            self.spark, self.path, f"{prefix}-*/{COMMIT_MARKER}"
        ):
            name = marker.split("/")[-2]
            number = int(name[1:].partition("-")[0])
            committed.setdefault(
                number, Version(self.spark, number, f"{self.path}/{name}")
            )
        return [committed[number] for number in sorted(committed)]

    def _write(self, number: int, content: VersionContent, lineage: Any) -> Version:
        path = f"{self.path}/v{number:08d}-{uuid.uuid4().hex[:12]}"
        tables = content.tables.items()
        run_concurrently(
            self.spark,
            [partial(df.write.parquet, f"{path}/{name}") for name, df in tables],
        )
        manifest = {
            "made_from": lineage,
            "facts": content.facts or {},
            "schemas": {name: df.schema.jsonValue() for name, df in tables},
        }
        files.write_text(
            self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        files.write_text(self.spark, f"{path}/{COMMIT_MARKER}", "")
        return Version(self.spark, number, path)
