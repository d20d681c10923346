"""A log of committed steps, so an interrupted multi-table job can resume.

A step is marked only after its table's write has committed, and each mark is its own small
committed append, so a reader never sees a mark without its table. A mark names the version of the table
that it stands for: once another job writes the table, or begins to, the mark no longer counts. Marks
belong to a run; a fresh, non-resuming run starts a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cantera.storage import TableStore

SCHEMA = "run string, step string, seq long, version string"


class BuildLog:
    def __init__(self, store: TableStore, job: str):
        self.store = store
        self.job = job
        self.path = f"{store.root}/_build_log/{job}"

    def _runs(self):
        spark = self.store.spark
        try:
            return spark.read.schema(SCHEMA).json(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def current_run(self) -> str | None:
        runs = self._runs()
        if runs is None:
            return None
        row = runs.where(F.col("step") == "_start").orderBy(F.col("seq").desc()).select("run").first()
        return row[0] if row else None

    def reset(self) -> str:
        spark = self.store.spark
        runs = self._runs()
        seq = 0 if runs is None else (runs.agg(F.max("seq")).first()[0] or 0) + 1
        run = uuid.uuid4().hex
        spark.createDataFrame([(run, "_start", seq, None)], SCHEMA).coalesce(1) \
            .write.mode("append").json(self.path)
        return run

    def completed(self) -> set[tuple[str, str]]:
        """``(step, version)`` of every mark of the current run."""
        run = self.current_run()
        if run is None:
            self.reset()
            return set()
        runs = self._runs()
        return {(r.step, r.version) for r in runs.where((F.col("run") == run) & (F.col("step") != "_start")).select("step", "version").collect()}

    def mark(self, step: str, version: str | None) -> None:
        spark = self.store.spark
        run = self.current_run() or self.reset()
        spark.createDataFrame([(run, step, 0, version)], SCHEMA).coalesce(1).write.mode("append").json(self.path)
