"""The warehouse as partitioned Parquet tables under one root folder.

Time tables are partitioned by a date column (observation date, hour date or station
day) so that rollup merges replace only the partitions they touch and retention drops
expired dates. Every read applies the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from meteolake import schemas
from meteolake.functions.times import utc_date
from meteolake.sources.tables import read_snapshot

_PARTITION_SOURCE = {
    "observed_date": "observed_at",
    "hour_date": "hour_start",
}


class Warehouse:
    """Tables of one warehouse root; see ``schemas.WAREHOUSE`` for names and layouts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Partition folders this instance wrote; only these may be removed by it.
        self._written: set[tuple[str, str]] = set()

    # -- layout ---------------------------------------------------------------
    def path(self, name: str) -> str:
        """The table's folder: its first one, or the newest that ``switch_version`` made current."""
        version = self.version(name)
        return f"{self.root}/{name}@{version}" if version else f"{self.root}/{name}"

    def version(self, name: str) -> int:
        jvm, fs = self._fs()
        marks = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_versions/{name}/*")) or []
        return max((int(mark.getPath().getName()) for mark in marks), default=0)

    def switch_version(self, name: str, version: int) -> None:
        """Make the finished folder ``<name>@<version>`` the table. Creating the mark is one step: before
        it all readers see the old files only, after it the new ones only."""
        jvm, fs = self._fs()
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_versions/{name}/{version}"))

    @staticmethod
    def partition_column(name: str) -> str | None:
        return schemas.WAREHOUSE[name][2]

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        jvm, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name)))

    # -- reads ----------------------------------------------------------------
    @staticmethod
    def _storage_schema(name: str) -> StructType:
        schema, _, part = schemas.WAREHOUSE[name]
        if part is None or part in schema.fieldNames():
            return schema
        return StructType(schema.fields + [StructField(part, DateType(), True)])

    def read(self, name: str) -> DataFrame:
        """The table with its declared columns, in declared order."""
        schema = schemas.WAREHOUSE[name][0]
        df = self.spark.read.schema(self._storage_schema(name)).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def read_partitions(self, name: str, values) -> DataFrame:
        """Only the given date partitions of a table (those that exist), read by path so
        that neither listing nor scanning touches the other partitions."""
        part = self.partition_column(name)
        present = set(self.partitions(name))
        paths = [f"{self.path(name)}/{part}={v}" for v in sorted({str(v) for v in values}) if str(v) in present]
        schema = schemas.WAREHOUSE[name][0]
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = (self.spark.read.schema(self._storage_schema(name)).option("basePath", self.path(name))
              .parquet(*paths))
        return df.select(*schema.fieldNames())

    def read_since(self, name: str, column: str, start) -> DataFrame:
        """Rows with ``column >= start``, pruning whole date partitions before the scan."""
        schema, _, part = schemas.WAREHOUSE[name]
        start_col = F.lit(start)
        df = self.spark.read.schema(self._storage_schema(name)).parquet(self.path(name))
        if part is not None and part != column:
            # One day of slack: the partition date of a row is its UTC date.
            df = df.where(F.col(part) >= F.date_sub(utc_date(start_col), 1))
        return df.where(F.col(column) >= start_col).select(*schema.fieldNames())

    # -- writes ---------------------------------------------------------------
    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        part = self.partition_column(name)
        schema = schemas.WAREHOUSE[name][0]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if part is not None and part in _PARTITION_SOURCE:
            df = df.withColumn(part, utc_date(F.col(_PARTITION_SOURCE[part])))
        return df

    def _by_date(self, name: str, df: DataFrame) -> DataFrame:
        """Arrange rows by date and key, so that each date is written by few tasks at any size."""
        order = [self.partition_column(name), *schemas.WAREHOUSE[name][1]]
        return df.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(self, name: str, df: DataFrame) -> None:
        """Replace the whole table. ``df`` must not read the table itself (checkpoint it)."""
        part = self.partition_column(name)
        out = self._with_partition(name, df)
        if part is None:
            out.write.mode("overwrite").parquet(self.path(name))
            return
        (self._by_date(name, out).write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy(part).parquet(self.path(name)))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``; others stay as they are."""
        part = self.partition_column(name)
        if part is None:
            self.write(name, df)
            return
        out = self._with_partition(name, df)
        (self._by_date(name, out).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(part).parquet(self.path(name)))

    def append(self, name: str, df: DataFrame) -> None:
        part = self.partition_column(name)
        out = self._with_partition(name, df)
        if part is None:
            out.write.mode("append").parquet(self.path(name))
        else:
            self._by_date(name, out).write.mode("append").partitionBy(part).parquet(self.path(name))

    def partitions(self, name: str) -> list[str]:
        """Partition values present on storage for a partitioned table."""
        part = self.partition_column(name)
        jvm, fs = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        if part is None or not fs.exists(base):
            return []
        prefix = part + "="
        return sorted(
            status.getPath().getName()[len(prefix):]
            for status in fs.listStatus(base)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)
        )

    def filled(self, name: str, values: list[str]) -> list[str]:
        """Those of the given date partitions that hold data files; one listing, no Spark job."""
        if not values:
            return []
        jvm, fs = self._fs()
        part = self.partition_column(name)
        pattern = f"{self.path(name)}/{part}={{{','.join(values)}}}/[!_.]*"
        files = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []
        return sorted({file.getPath().getParent().getName()[len(part) + 1:] for file in files})

    def drop_partitions(self, name: str, values: list[str]) -> None:
        """Empty whole expired date partitions.

        Folders that this object wrote are removed. In those of earlier runs Spark overwrites
        the files with none; an empty folder remains, which ``filled`` passes over.
        """
        part = self.partition_column(name)
        jvm, fs = self._fs()
        nothing = self.spark.createDataFrame([], "x int, y int")
        for value in values:
            if (name, value) not in self._written and (name, "*") not in self._written:
                # Split by a column, a table without rows is written as no file at all.
                nothing.write.mode("overwrite").partitionBy("y").parquet(f"{self.path(name)}/{part}={value}")
                continue
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{part}={value}"), True)

    def mark_written(self, name: str, value: str = "*") -> None:
        self._written.add((name, value))

    # -- bootstrap ------------------------------------------------------------
    def import_snapshot(self, folder: str, names=None) -> "Warehouse":
        """Persist a folder of table snapshots into this warehouse's layout."""
        for name in names or schemas.WAREHOUSE:
            self.write(name, read_snapshot(self.spark, folder, name))
            self.mark_written(name)
        return self
