"""The five warehouse tables on plain Parquet, registered in the session catalog.

Tables live under one root folder as external Parquet tables; the three that
carry a report day are partitioned by it, so a day is a folder and every daily
job reads and rewrites only the days it touches:

    stg_hashtag_raw     staging, partitioned by report_date
    dim_date            calendar, unpartitioned
    dim_hashtag         hashtag dimension, unpartitioned, append only
    fact_hashtag_daily  daily facts, partitioned by date_id
    agg_hashtag_rank    daily ranking, partitioned by report_date

Parquet gives no MERGE or DELETE, so writes are appends, dynamic partition
overwrites (replace exactly the days present in the new rows; the tables carry
the `partitionOverwriteMode=dynamic` option, so concurrent sessions or threads
cannot turn an overwrite into a full-table one) and static partition overwrites
(clear a day). Checks run before any write. Writes are one
Spark job each, so a failed job commits nothing; a set of writes is not atomic
across tables, and recovery is re-running the day. One writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmart import schemas
from tagmart.operators.merge import max_id

STAGING = "stg_hashtag_raw"
CALENDAR = "dim_date"
HASHTAGS = "dim_hashtag"
FACTS = "fact_hashtag_daily"
RANKING = "agg_hashtag_rank"

# Surrogate id column of the tables that number their rows.
IDS = {STAGING: "id", HASHTAGS: "hashtag_id", FACTS: "fact_id", RANKING: "rank_id"}

# Table name -> (logical schema, partition column or None).
TABLES = {
    STAGING: (schemas.STAGING, "report_date"),
    CALENDAR: (schemas.CALENDAR, None),
    HASHTAGS: (schemas.DIM_HASHTAG, None),
    FACTS: (schemas.FACTS, "date_id"),
    RANKING: (schemas.RANKING, "report_date"),
}


def storage_schema(name: str) -> T.StructType:
    """Columns in stored order: the partition column last."""
    schema, part = TABLES[name]
    fields = [f for f in schema.fields if f.name != part]
    if part:
        fields.append(schema[part])
    return T.StructType(fields)


# Partitioned tables overwrite dynamically by their own option, so a write never
# depends on (or changes) the session-wide partitionOverwriteMode.
DYNAMIC_OPTION = "OPTIONS (partitionOverwriteMode 'dynamic')"


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


class Warehouse:
    """The warehouse tables under `root`, registered in database `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database or "tagmart_" + hashlib.md5(self.root.encode()).hexdigest()[:12]

    # ------------------------------------------------------------ lifecycle

    def table_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, reset: bool = False) -> "Warehouse":
        """Create missing tables (existing ones are left as they are); `reset` empties all."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_database'")
        for name, (schema, part) in TABLES.items():
            cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in storage_schema(name).fields)
            partitioned = f" {DYNAMIC_OPTION} PARTITIONED BY (`{part}`)" if part else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({cols}) USING parquet"
                f"{partitioned} LOCATION '{self.location(name)}'"
            )
            if part and self._exists(self.location(name)):
                self.spark.sql(f"ALTER TABLE {self.table_name(name)} RECOVER PARTITIONS")
            if reset:
                if part:
                    for day in self.days(name):
                        self.clear_day(name, day)
                else:
                    empty = self.spark.createDataFrame([], storage_schema(name))
                    empty.write.insertInto(self.table_name(name), overwrite=True)
        return self

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def read(self, name: str) -> DataFrame:
        """A table with its columns in logical order."""
        self.spark.catalog.refreshTable(self.table_name(name))
        schema, _ = TABLES[name]
        return self.spark.table(self.table_name(name)).select(*[f.name for f in schema.fields])

    def count(self, name: str) -> int:
        return self.read(name).count()

    # ------------------------------------------------------------------ ids

    def _last_id_file(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_last_ids/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def last_id(self, name: str) -> int:
        """The highest id ever reserved for a table; only a table without a record of it is scanned."""
        files, path = self._last_id_file(name)
        if not files.exists(path):
            return max_id(self.read(name), IDS[name])
        stream = files.open(path)
        try:
            return stream.readLong()
        finally:
            stream.close()

    def reserve_ids(self, name: str, count: int) -> int:
        """Reserve `count` ids of a table and return the id before the first of them.

        They count as used even if the job that asked for them fails, so that no id
        is ever given twice.
        """
        start = self.last_id(name)
        self._set_last_id(name, start + count)
        return start

    def _set_last_id(self, name: str, value: int) -> None:
        files, path = self._last_id_file(name)
        stream = files.create(path, True)
        try:
            stream.writeLong(value)
        finally:
            stream.close()

    # --------------------------------------------------------- other results

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep a job's other result (rejected rows, a mapping) beside the tables, in place of its last one."""
        rows.write.mode("overwrite").parquet(f"{self.root}/_results/{name}")
        return self.saved(name)

    def saved(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_results/{name}")

    # --------------------------------------------------------------- writes

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows in stored column order. Partitioned tables get a rebalance hint on the
        day: adaptive execution then packs small days into few files and splits a
        large day across tasks, instead of one file per task and day."""
        _, part = TABLES[name]
        out = rows.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in storage_schema(name).fields]
        )
        return out.hint("rebalance", part) if part else out

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (any column order); existing rows are never touched."""
        self._stored(name, rows).write.insertInto(self.table_name(name), overwrite=False)
        self.spark.catalog.refreshTable(self.table_name(name))

    def replace_days(self, name: str, rows: DataFrame, days, present_days=None) -> None:
        """Replace exactly the partitions `days` of a partitioned table with `rows`.

        Days present in `rows` are rewritten by a dynamic partition overwrite;
        requested days without rows are cleared. Other days are untouched. Every
        row must belong to one of `days`. Callers that know which days the rows
        cover pass `present_days`; otherwise they are counted from the rows.
        """
        _, part = TABLES[name]
        days = sorted(set(days))
        if not days:
            return
        if present_days is None:
            present_days = [r[0] for r in rows.select(part).distinct().collect()]
        present = set(present_days)
        stored = self._stored(name, rows)
        if present:
            # The table's own partitionOverwriteMode option makes this overwrite
            # dynamic: only the days present in the rows are replaced.
            stored.write.insertInto(self.table_name(name), overwrite=True)
            self.spark.catalog.refreshTable(self.table_name(name))
        held = set(self.days(name))
        for day in days:
            if day not in present and day in held:
                self.clear_day(name, day)
        self.spark.catalog.refreshTable(self.table_name(name))

    def days(self, name: str) -> list:
        """The days a partitioned table holds, from the catalog (no data is read)."""
        _, part = TABLES[name]
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.table_name(name)}").collect():
            value = row[0].split("=", 1)[1]
            if value != "__HIVE_DEFAULT_PARTITION__":
                out.append(_dt.date.fromisoformat(value))
        return sorted(out)

    def clear_day(self, name: str, day) -> None:
        """Remove every row of one day (a static overwrite with no rows)."""
        _, part = TABLES[name]
        fields = [f for f in storage_schema(name).fields if f.name != part]
        view = f"_tagmart_empty_{uuid.uuid4().hex}"
        self.spark.createDataFrame([], T.StructType(fields)).createOrReplaceTempView(view)
        try:
            # A fully static partition spec overwrites exactly that partition.
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.table_name(name)} "
                f"PARTITION (`{part}` = DATE'{day.isoformat()}') SELECT * FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.table_name(name))

    # ---------------------------------------------------------------- import

    def import_snapshot(
        self,
        staging: DataFrame | None = None,
        hashtags: DataFrame | None = None,
        facts: DataFrame | None = None,
        calendar: DataFrame | None = None,
    ) -> "Warehouse":
        """Append existing tables into empty warehouse tables (a one-off migration).

        The highest id of each is noted while it is written.
        """
        for name, rows in ((STAGING, staging), (HASHTAGS, hashtags), (FACTS, facts), (CALENDAR, calendar)):
            if rows is None:
                continue
            if name not in IDS:
                self.append(name, rows)
                continue
            written = Observation()
            self.append(name, rows.observe(written, F.max(IDS[name]).alias("last_id")))
            self._set_last_id(name, int(written.get["last_id"] or 0))
        return self
