"""Folder layout of one deployment: landing, raw, warehouse, quarantine and audit zones."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pageflow.session import scratch_dir


@dataclass(frozen=True)
class Zones:
    """Zone folders below one root on shared storage."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Zones":
        """A new, empty set of zones below the session's checkpoint folder."""
        return cls(scratch_dir(spark, name))

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self.path("landing_zone")

    @property
    def raw(self) -> str:
        return self.path("raw_zone")

    @property
    def warehouse(self) -> str:
        return self.path("warehouse")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def audit(self) -> str:
        return self.path("audit")

    @property
    def checkpoints(self) -> str:
        return self.path("checkpoints")

    def staging(self, name: str) -> str:
        return self.path("staging", name)

    def table(self, name: str) -> str:
        """A catalog table name owned by these zones: the same across restarts of
        a job on them, distinct from the tables of any other zones."""
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        return f"{name}_{tag}"
