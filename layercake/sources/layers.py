"""Layer tables: namespaces, whole-table replacement, appends and SQL reads.

Each layer (``bronze_layer``, ``silver_layer``, ``gold_layer``) is a catalog
namespace. A replaced table is written to a fresh versioned folder and only
then pointed to by the catalog, so a reader sees either the old rows or the
new rows, never a half-written table. Every committed write is also recorded
in a small run ledger (one Parquet row per table written); a job restarted
with the same run id reads the ledger and skips what is already committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from layercake.operators.reshape import quote

# The three layers a table may be written to.
LAYERS = ("bronze_layer", "silver_layer", "gold_layer")

LEDGER_SCHEMA = StructType(
    [
        StructField("job", StringType(), False),
        StructField("run_id", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("location", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("committed_at", TimestampNTZType(), False),
    ]
)

MANIFEST_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)]
)


@dataclass(frozen=True)
class Commit:
    table_name: str
    location: str
    row_count: int


class LayerStore:
    """Catalog namespaces and versioned table folders under one root.

    ``root`` defaults to the session's warehouse folder, which on a cluster is
    shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, layers=LAYERS):
        self.spark = spark
        base = root if root is not None else spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")
        self.layers = tuple(layers)

    # -- namespaces ---------------------------------------------------------
    def check_layer(self, layer: str) -> None:
        """Raise ValueError for a layer outside the allow-list."""
        if layer not in self.layers:
            raise ValueError(f"Invalid layer {layer!r}; allowed: {sorted(self.layers)}")

    def ensure_layer(self, layer: str) -> None:
        """Create the layer namespace when it is missing."""
        self.check_layer(layer)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote(layer)} LOCATION '{self.root}/{layer}.db'"
        )

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}.db/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{table}")

    def table(self, layer: str, table: str) -> DataFrame:
        """Scan a whole layer table."""
        return self.spark.table(f"{quote(layer)}.{quote(table)}")

    # -- writes -------------------------------------------------------------
    def _write_version(self, df: DataFrame, layer: str, table: str, version: str) -> tuple[str, int]:
        location = f"{self.table_dir(layer, table)}/v_{version}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").parquet(location)
        return location, int(obs.get["rows"])

    def publish(self, layer: str, table: str, location: str, schema: StructType) -> None:
        """Point catalog table ``layer.table`` at a fully written folder.

        With unchanged names and types the table's location is swapped in one
        catalog operation; a new schema drops and recreates the table entry
        (the data folders are kept either way).
        """
        self.ensure_layer(layer)
        name = f"{quote(layer)}.{quote(table)}"
        if self._kind(layer, table) == "VIEW":
            self.spark.sql(f"DROP VIEW {name}")
        if self.exists(layer, table) and self.table(layer, table).schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(f"{layer}.{table}", path=location, source="parquet", schema=schema)

    def _kind(self, layer: str, table: str) -> str | None:
        """VIEW, EXTERNAL or None; a managed table is refused, as dropping it deletes files that this store did not write."""
        kind = self.spark.catalog.getTable(f"{layer}.{table}").tableType if self.exists(layer, table) else None
        if kind == "MANAGED":
            raise ValueError(f"{layer}.{table} is a managed table; it is not replaced")
        return kind

    def publish_view(self, layer: str, view: str, query: str, label: str) -> None:
        """Make ``layer.view`` show ``query``, in the place of a table or view of that name.

        ``label`` says what the view is; one that has it already is left as it is.
        """
        self.ensure_layer(layer)
        name = f"{quote(layer)}.{quote(view)}"
        kind = self._kind(layer, view)
        if kind == "VIEW" and self.spark.catalog.getTable(f"{layer}.{view}").description == label:
            return
        if kind == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{label}' AS {query}")

    def write_version(self, df: DataFrame, layer: str, table: str, version: str | None = None) -> Commit:
        """Write ``df`` to a new version folder of the table without publishing it."""
        self.check_layer(layer)
        location, rows = self._write_version(df, layer, table, version or uuid.uuid4().hex)
        return Commit(f"{layer}.{table}", location, rows)

    def replace(self, df: DataFrame, layer: str, table: str, version: str | None = None) -> Commit:
        """Replace the table's rows and schema with ``df``."""
        commit = self.write_version(df, layer, table, version)
        self.publish(layer, table, commit.location, df.schema)
        return commit

    def append(self, df: DataFrame, layer: str, table: str, mode: str = "append") -> None:
        """Add rows, creating the table when absent.

        Columns the new rows lack are padded with typed NULLs; a column the
        table lacks is an error. ``mode='fail'`` refuses an existing table
        and leaves it unchanged.
        """
        if mode not in ("append", "fail", "errorifexists"):
            raise ValueError(f"unsupported mode {mode!r}")
        self.check_layer(layer)
        if not self.exists(layer, table):
            self.replace(df, layer, table)
            return
        if mode != "append":
            raise ValueError(f"table {layer}.{table} already exists")
        target = self.table(layer, table).schema
        extra = [c for c in df.columns if c not in target.fieldNames()]
        if extra:
            raise ValueError(f"columns {extra} are not in {layer}.{table}")
        aligned = df.select(
            *[
                (F.col(quote(f.name)).cast(f.dataType) if f.name in df.columns
                 else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in target.fields
            ]
        )
        aligned.write.insertInto(f"{quote(layer)}.{quote(table)}")

    def append_once(self, df: DataFrame, layer: str, table: str, batch: str) -> None:
        """Add the rows of one batch, however often it is repeated.

        Each batch is a partition of the stored table ``<table>_batches`` and appears
        there in one catalog operation, so an append that stopped left nothing and a
        batch that is there already adds nothing. ``table`` is a view of all batches.
        Columns the new rows lack are padded with NULL; one that the table lacks is an error.
        """
        self.check_layer(layer)
        stored = f"{table}_batches"
        if self.exists(layer, stored):
            if self.table(layer, stored).where(F.col("batch") == batch).limit(1).count():
                return
            known = self.table(layer, stored).drop("batch").schema
            if extra := [c for c in df.columns if c not in known.fieldNames()]:
                raise ValueError(f"columns {extra} are not in {layer}.{table}")
            df = df.select(*[(F.col(quote(f.name)) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in known])
        elif self.exists(layer, table):
            raise ValueError(f"{layer}.{table} was not made of batches")
        self.replace_partitions(df.withColumn("batch", F.lit(batch)), layer, stored, ["batch"])
        columns = ", ".join(map(quote, df.columns))
        self.publish_view(layer, table, f"SELECT {columns} FROM {quote(layer)}.{quote(stored)}", f"batches of {stored}")

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str],
                           named: Sequence[str] | None = ()) -> None:
        """Put the rows of ``df`` in the place of the same partitions of a partitioned table.

        Partitions in ``named``, like ``day=2026-03-02``, are removed if ``df`` has
        no rows for them; with None, all that it lacks are. Every run writes a
        folder of its own and then points the partitions at it, so rerunning one
        day changes that day alone, also when it is now empty.
        """
        self.ensure_layer(layer)
        name = f"{quote(layer)}.{quote(table)}"
        run = uuid.uuid4().hex
        location = f"{self.table_dir(layer, table)}/{run}"
        if self.exists(layer, table):
            df = df.select(*[F.col(quote(c)) for c in self.table(layer, table).columns])
        else:
            fields = [f for f in df.schema.fields if f.name not in partition_by]
            fields += [df.schema[c] for c in partition_by]
            cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
            parts = ", ".join(quote(c) for c in partition_by)
            self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) "
                           f"LOCATION '{self.table_dir(layer, table)}/data'")
        df.write.partitionBy(*partition_by).parquet(location)
        folder = F.regexp_extract("_metadata.file_path", f"/{run}/(.*)/", 1)
        # File paths come as URIs, in which the escaped values of partition folders are escaped once more.
        written = {unquote(r[0]) for r in self.spark.read.schema(df.schema).parquet(location).select(folder).distinct().collect()}
        present = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for part in sorted(written & present):
            self.spark.sql(f"ALTER TABLE {name} {_partition(part)} SET LOCATION '{location}/{part}'")
        if new := sorted(written - present):
            added = " ".join(f"{_partition(p)} LOCATION '{location}/{p}'" for p in new)
            self.spark.sql(f"ALTER TABLE {name} ADD {added}")
        if gone := sorted((present if named is None else present & set(named)) - written):
            self.spark.sql(f"ALTER TABLE {name} DROP {', '.join(map(_partition, gone))}")
        self.spark.sql(f"REFRESH TABLE {name}")

    # -- run ledger ---------------------------------------------------------
    def ledger_path(self, job: str) -> str:
        return f"{self.root}/_runs/{job}"

    def record(self, job: str, run_id: str, commit: Commit) -> None:
        """Record one committed table; each record is its own small folder."""
        row = (job, run_id, commit.table_name, commit.location, commit.row_count, datetime.now())
        path = f"{self.ledger_path(job)}/{run_id}/{uuid.uuid4().hex}"
        self.spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)

    def committed(self, job: str, run_id: str) -> dict[str, Commit]:
        """Tables already committed by run ``run_id`` of ``job`` (a handful of rows)."""
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(
                f"{self.ledger_path(job)}/{run_id}/*"
            ).collect()
        except AnalysisException:
            return {}
        latest: dict[str, tuple] = {}
        for r in rows:
            if r.table_name not in latest or r.committed_at > latest[r.table_name][0]:
                latest[r.table_name] = (r.committed_at, Commit(r.table_name, r.location, r.row_count))
        return {k: v[1] for k, v in latest.items()}

    def manifest(self, commits: list[Commit]) -> DataFrame:
        """Rows of (table_name, row_count), one per table written."""
        return self.spark.createDataFrame(
            [(c.table_name, c.row_count) for c in commits], MANIFEST_SCHEMA
        )


def _partition(path: str) -> str:
    """The SQL partition clause of a partition folder like a=1/b=x."""
    pairs = (part.split("=", 1) for part in path.split("/"))
    values = ((k, "null" if v == "__HIVE_DEFAULT_PARTITION__" else "'" + unquote(v).replace("'", "\\'") + "'") for k, v in pairs)
    return f"PARTITION ({', '.join(f'{quote(k)}={v}' for k, v in values)})"


def sql_query_source(spark: SparkSession, query: str) -> DataFrame:
    """Run caller-supplied SQL text over the catalog (layer tables included)."""
    return spark.sql(query)
