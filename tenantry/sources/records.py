"""Small versioned records in shared storage that hold jobs' build and deployment metadata."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from tenantry.sources import paths


@dataclass(frozen=True)
class VersionedRecord:
    """A JSON object with support for date values. Each write atomically creates a new version."""

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the latest version, or an empty dict if none exists."""
        latest_version = self._newest()
        if not latest_version:
            return {}
        return json.loads(
            paths.read_bytes(self.spark, self._file(latest_version)),
            object_hook=_decode_date,
        )

    def write(self, content: Mapping[str, object]) -> None:
        """Write ``content`` as the next version."""
        temp_path = f"{self.path}/_draft-{uuid4().hex}"
        paths.write_bytes(
            self.spark,
            temp_path,
            json.dumps(content, default=_encode_date, ensure_ascii=False).encode(),
        )
        paths.move(self.spark, temp_path, self._file(self._newest() + 1))

    def _newest(self) -> int:
        return max(
            map(int, paths.list_partition_values(self.spark, self.path, "edition")),
            default=0,
        )

    def _file(self, version: int) -> str:
        return f"{self.path}/edition={version:08d}"


def _encode_date(day: date) -> dict[str, str]:
    return {"$date": day.isoformat()}


def _decode_date(fields: dict) -> dict | date:
    return date.fromisoformat(fields["$date"]) if "$date" in fields else fields
