"""A layered refresh job: ordered stages, each publishing whole tables.

A job lists its stages in order; each stage writes one or more layer tables.
Stages in the same group may run at once (Spark accepts jobs from several
driver threads). Every table is written to a fresh folder, published to the
catalog and recorded in the store's run ledger. Running a job again with the
same ``run_id`` republishes the tables that run already committed and builds
only the rest, so a run stopped at any point resumes without duplicating or
losing rows. An exception in a stage propagates and no later stage starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from layercake.sources.layers import Commit, LayerStore


class RefreshJob:
    name = "refresh"
    # Groups of stage names, in order; stages within a group are independent.
    stage_groups: Sequence[Sequence[str]] = ()

    def __init__(self, store: LayerStore, run_id: str | None = None):
        self.store = store
        self.run_id = run_id or uuid.uuid4().hex
        self.tables: dict[str, list[tuple[str, str]]] = {}

    @property
    def stages(self) -> list[str]:
        return [s for group in self.stage_groups for s in group]

    def build(self, table: str) -> DataFrame:
        raise NotImplementedError

    def _run_table(self, layer: str, table: str, done: dict[str, Commit]) -> Commit:
        name = f"{layer}.{table}"
        if name in done:
            c = done[name]
            schema = self.store.spark.read.parquet(c.location).schema
            self.store.publish(layer, table, c.location, schema)
            return c
        version = f"{self.run_id}-{uuid.uuid4().hex[:8]}"
        # the description labels this table's Spark jobs in event logs (per thread)
        sc = self.store.spark.sparkContext
        sc.setJobDescription(f"{self.name} {self.run_id}: write {name}")
        try:
            commit = self.store.replace(self.build(table), layer, table, version=version)
        finally:
            sc.setJobDescription(None)
        self.store.record(self.name, self.run_id, commit)
        return commit

    def _run_stage(self, stage: str, done: dict[str, Commit]) -> list[Commit]:
        """Build a stage's tables; independent tables of one stage are built at once."""
        tables = self.tables[stage]
        for layer in {layer for layer, _ in tables}:
            self.store.ensure_layer(layer)
        if len(tables) == 1:
            return [self._run_table(*tables[0], done)]
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = [pool.submit(self._run_table, layer, table, done) for layer, table in tables]
            return [f.result() for f in futures]

    def run(self, stages: Iterable[str] | None = None) -> DataFrame:
        """Run the named stages (all by default) in order; return the manifest.

        The manifest has one row per table written: table_name and row_count.
        """
        wanted = [str(s) for s in stages] if stages is not None else self.stages
        unknown = [s for s in wanted if s not in self.stages]
        if unknown:
            raise ValueError(f"unknown stages {unknown}; known: {self.stages}")
        done = self.store.committed(self.name, self.run_id)
        commits: list[Commit] = []
        for group in self.stage_groups:
            todo = [s for s in group if s in wanted]
            if len(todo) > 1:
                with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                    futures = [pool.submit(self._run_stage, s, done) for s in todo]
                    for f in futures:
                        commits.extend(f.result())
            else:
                for s in todo:
                    commits.extend(self._run_stage(s, done))
        return self.store.manifest(commits)
