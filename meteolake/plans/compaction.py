"""Merge the small files that frequent loads leave in the time tables.

A compaction writes the whole table to a new folder, then makes that folder the table in
one step. Stopped at any point, it leaves the table as it was: an unfinished folder is
never read, and the next compaction takes another one.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.schemas import WAREHOUSE
from meteolake.sources.warehouse import Warehouse

#: A date may have several files only if none is smaller than this.
FULL_FILE_BYTES = 128 * 1024 * 1024

#: Files that a task may write at the same time; with more dates than that it sorts the rest.
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 32


def date_files(wh: Warehouse, name: str, folder: str | None = None) -> dict[str, list[int]]:
    """Sizes of the data files of every date of a time table, without reading them."""
    jvm, fs = wh._fs()
    part = wh.partition_column(name)
    files = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder or wh.path(name)}/{part}=*/[!_.]*")) or []
    sizes = defaultdict(list)
    for file in files:
        sizes[file.getPath().getParent().getName()].append(file.getLen())
    return dict(sizes)


def is_compact(sizes: dict[str, list[int]], full: int = FULL_FILE_BYTES) -> bool:
    return all(len(files) == 1 or min(files) >= full for files in sizes.values())


def _write(rows: DataFrame, name: str, part: str, files: dict[str, int], folder: str) -> None:
    """Write ``rows`` with at most the given number of files for each date; a date has one unless it is listed.

    A task keeps the files of its dates open together and passes rows on as they come. Sorting them
    would hold a whole date in memory, many times the size of its file.
    """
    several = {date: n for date, n in files.items() if n > 1}
    slices = F.lit(1)
    if several:
        counts = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])
        slices = F.coalesce(counts[F.concat(F.lit(f"{part}="), F.col(part).cast("string"))], F.lit(1))
    keys, conf = WAREHOUSE[name][1], rows.sparkSession.conf
    tasks = max(int(conf.get("spark.sql.shuffle.partitions")), sum(files.values()) // 4)
    dealt = rows.withColumn("__slice", F.pmod(F.xxhash64(*keys), slices))
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        dealt.repartition(tasks, part, "__slice").drop("__slice").write.mode("overwrite").partitionBy(part).parquet(folder)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def compact(wh: Warehouse, name: str, full: int = FULL_FILE_BYTES) -> bool:
    """Bring every date of a time table into one file, or several full ones; False if it is so already.

    Dates of at least four full files keep several, so that no task writes an unbounded file.
    Should a date come out so much smaller that one of its files is not full, it is written
    again with half as many, before anybody sees the new folder.
    """
    sizes = date_files(wh, name)
    if is_compact(sizes, full):
        return False
    part = wh.partition_column(name)
    files = {date: max(1, sum(own) // (2 * full)) for date, own in sizes.items()}
    version = wh.version(name) + 1
    while True:
        folder = f"{wh.root}/{name}@{version}"
        _write(wh._with_partition(name, wh.read(name)), name, part, files, folder)
        written = date_files(wh, name, folder)
        if is_compact(written, full):
            break
        files = {date: n if len(written[date]) == 1 or min(written[date]) >= full else max(1, n // 2) for date, n in files.items()}
    wh.switch_version(name, version)
    return True
