"""Warehouse storage on any Hadoop file system, published run by run.

Layout below the warehouse root::

    tables/<table>/run=<run_id>-<token>/   Parquet files that one run wrote
    _runs/run=<run_id>/                    what a run published (Parquet)

A load writes what it changes into fresh folders and only then adds its
manifest (one small file, committed atomically by Spark's output committer).
Readers take the highest published run, so a failed or half-written load is
invisible and the previous warehouse stays readable. A table is a list of
folders. The append-only calendar gains a folder with its new rows; tables
partitioned by day exchange the folders of the days that a run changes.
Assumes a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from transit_dwh.functions.columns import rows_mark, ts_literal
from transit_dwh.schemas import WAREHOUSE_SCHEMAS

MANIFEST = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("run_ts", TimestampType(), False),
        StructField("table_name", StringType(), False),
        StructField("paths", ArrayType(StringType()), False),
        StructField("marks", MapType(StringType(), StringType()), True),
    ]
)


def _key_date(time_sk: str) -> Column:
    """The day of a yyyyMMddHHmmss calendar key."""
    return F.to_date((F.col(time_sk) / 1_000_000).cast("long").cast("string"), "yyyyMMdd")


def _window_date() -> Column:
    return F.to_date("window_start")


# Tables partitioned on write by a day derived from the data.
PARTITIONING = {
    "fact_ride": ("start_date", lambda: _key_date("start_time_sk")),
    "fact_payment": ("paid_date", lambda: _key_date("time_sk")),
    "fact_vehicle_movement": ("window_date", lambda: _key_date("time_sk")),
    "movement_quarantine": ("window_date", _window_date),
    "window_sums": ("window_date", _window_date),
}


# What the rows of a table's day amounted to when they were written.
DAY_MARKS = StructType([
    StructField("table_name", StringType()), StructField("day", DateType()), StructField("mark", StringType()),
])


@dataclass
class Published:
    run_id: int
    run_ts: dt.datetime | None
    paths: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = WAREHOUSE_SCHEMAS | {"day_marks": DAY_MARKS}
        if schemas:
            self.schemas.update(schemas)
        # Folders that this object wrote.
        self.written: list[str] = []

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_runs"

    def _children(self, path: str) -> list[str]:
        """Names of the files and folders in a folder; none if it doesn't exist."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []

    def latest(self) -> Published | None:
        """The last published run (paths per table and carried high-water marks)."""
        runs = [name for name in self._children(self.manifest_path) if name.startswith("run=")]
        for name in sorted(runs, key=lambda n: int(n[4:]), reverse=True):
            path = f"{self.manifest_path}/{name}"
            if any(file.startswith("part-") for file in self._children(path)):
                rows = self.spark.read.schema(MANIFEST).parquet(path).collect()
                pub = Published(run_id=int(name[4:]), run_ts=rows[0]["run_ts"])
                for r in rows:
                    pub.paths[r["table_name"]] = list(r["paths"])
                    if r["marks"]:
                        pub.marks.update(r["marks"])
                return pub
        return None

    def read(self, table: str, pub: Published | None = None) -> DataFrame | None:
        """A published table (None when the warehouse has never published it)."""
        pub = pub if pub is not None else self.latest()
        if pub is None or table not in pub.paths:
            return None
        return self.read_paths(table, pub.paths[table])

    def read_paths(self, table: str, paths: list[str]) -> DataFrame:
        """The rows of a table in the given folders, published or not.

        A partitioned table has its partition column too, so that filters on it
        skip folders.
        """
        schema = self.schemas[table]
        if table in PARTITIONING:
            schema = StructType([*schema.fields, StructField(PARTITIONING[table][0], DateType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", f"{self.root}/tables/{table}").parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def new_path(self, table: str, run_id: int) -> str:
        return f"{self.root}/tables/{table}/run={run_id}-{uuid.uuid4().hex[:8]}"

    def write(self, table: str, df: DataFrame, run_id: int) -> str:
        """Write one table version into a fresh folder and return that folder."""
        path = self.new_path(table, run_id)
        schema = self.schemas.get(table)
        out = df.select(*[f.name for f in schema.fields]) if schema else df
        if table in PARTITIONING:
            col_name, expr = PARTITIONING[table]
            # One writer per value, unless its rows are many: files follow the data size.
            out = out.withColumn(col_name, expr()).hint("rebalance", col_name)
            out.write.mode("errorifexists").partitionBy(col_name).parquet(path)
        else:
            out.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        return path

    def _day_folders(self, table: str, paths: list[str]) -> list[str]:
        """The folder of each day below the given ones."""
        prefix = f"{PARTITIONING[table][0]}="
        found = []
        for path in paths:
            if path.rsplit("/", 1)[1].startswith(prefix):
                found.append(path)
            else:
                found += [f"{path}/{name}" for name in self._children(path) if name.startswith(prefix)]
        return found

    def replace_days(self, table: str, rows: DataFrame, days: list[dt.date], stored: list[str], run_id: int) -> list[str]:
        """Write rows, which are all of the given days, and return the table's folders with those days exchanged.

        The folders of other days stay as they are; a day without rows is left out.
        """
        gone = {f"{PARTITIONING[table][0]}={day.isoformat()}" for day in days}
        kept = [path for path in self._day_folders(table, stored) if path.rsplit("/", 1)[1] not in gone]
        return kept + (self._day_folders(table, [self.write(table, rows, run_id)]) if days else [])

    def read_days(self, table: str, days: list[dt.date], paths: list[str]) -> DataFrame:
        """The rows of some days of a partitioned table."""
        names = {f"{PARTITIONING[table][0]}={day.isoformat()}" for day in days}
        return self.read_paths(table, [path for path in self._day_folders(table, paths) if path.rsplit("/", 1)[1] in names])

    def replace_changed_days(
        self, table: str, rows: DataFrame, prev: Published, run_id: int, ignore: tuple[str, ...] = ("load_dt",)
    ) -> tuple[list[str], DataFrame]:
        """Bring a partitioned table to these rows, writing only days that differ from the published ones.

        Days are told apart by their DAY_MARKS, which are returned for the run to
        store; columns to ignore don't count. A day that stays keeps their old values.
        """
        columns = [f.name for f in self.schemas[table].fields if f.name not in ignore]
        day = PARTITIONING[table][1]()
        marks = rows.groupBy(day.alias("day")).agg(rows_mark(columns).alias("mark")).collect()
        new = {r["day"]: r["mark"] for r in marks}
        stored = self.read_paths("day_marks", prev.paths.get("day_marks", [])).where(F.col("table_name") == table)
        old = {r["day"]: r["mark"] for r in stored.collect()}
        changed = [day_ for day_ in new.keys() | old.keys() if new.get(day_) != old.get(day_)]
        known = self.spark.createDataFrame([(table, *item) for item in new.items()], DAY_MARKS)
        if not old:
            return [self.write(table, rows, run_id)], known
        return self.replace_days(table, rows.where(day.isin(changed)), changed, prev.paths.get(table, []), run_id), known

    def publish(self, run_id: int, run_ts: dt.datetime, paths: dict[str, list[str]], marks: dict[str, str]) -> None:
        """Make a run visible: one manifest file with a row per table."""
        rows = [
            (run_id, name, p, marks if i == 0 else None) for i, (name, p) in enumerate(sorted(paths.items()))
        ]
        df = self.spark.createDataFrame(
            rows, "run_id long, table_name string, paths array<string>, marks map<string,string>"
        )
        df = df.select("run_id", ts_literal(run_ts).alias("run_ts"), "table_name", "paths", "marks")
        path = f"{self.manifest_path}/run={run_id}"
        fresh = not self._children(path)
        df.coalesce(1).write.mode("append").parquet(path)
        if fresh:
            self.written.append(path)

    def superseded(self) -> list[str]:
        """Manifests of runs before the latest, then the folders of tables that only they list."""
        pub = self.latest()
        if pub is None:
            return []
        runs = [name for name in self._children(self.manifest_path) if name.startswith("run=") and int(name[4:]) < pub.run_id]
        used = {path for paths in pub.paths.values() for path in paths}
        found = [f"{self.manifest_path}/{name}" for name in runs]
        for table in self._children(f"{self.root}/tables"):
            for name in self._children(f"{self.root}/tables/{table}"):
                folder = f"{self.root}/tables/{table}/{name}"
                if folder in used:
                    continue
                if any(path.startswith(f"{folder}/") for path in used):  # some of its days are still in use
                    found += [day for day in self._day_folders(table, [folder]) if day not in used]
                else:
                    found.append(folder)
        return found

    def remove_superseded(self) -> list[str]:
        """Delete what :meth:`superseded` lists as far as this object wrote it; what is left for others to delete."""
        hadoop, left = self.spark.sparkContext._jvm.org.apache.hadoop.fs, []
        for path in self.superseded():
            if any(path == own or path.startswith(f"{own}/") for own in self.written):
                folder = hadoop.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            else:
                left.append(path)
        return left

    def init_schema(self, run_ts: dt.datetime, write_empty: bool = True) -> Published:
        """Create the declared tables, empty, unless the warehouse already exists.

        Without ``write_empty`` nothing is written: the result describes an
        empty warehouse (run 0, no folders) for a first load to build on.
        """
        pub = self.latest()
        if pub is not None:
            return pub
        if not write_empty:
            return Published(run_id=0, run_ts=None, paths={name: [] for name in WAREHOUSE_SCHEMAS})
        paths = {}
        for name, schema in WAREHOUSE_SCHEMAS.items():
            empty = self.spark.createDataFrame([], schema)
            paths[name] = [self.write(name, empty, 0)]
        self.publish(0, run_ts, paths, {})
        return self.latest()
