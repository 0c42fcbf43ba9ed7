"""Bar files of the ``ticker/year/month/day`` layout on a mounted file system.

The layout has a directory and a file for each bar. Hadoop's local file system
starts a ``chmod`` process for every directory and file that it makes where its
native library is missing, which takes far longer than the writing itself. Here
the tasks that hold the bars write the files themselves, and read them back. Each file is written
under a hidden name first, so a reader or a repeated task never meets half of one.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barkeep.schema import BAR_FILE_COLUMNS, PRICE_PARTITION_COLUMNS, PRICES_SCHEMA

FILES_AT_ONCE = 1000

_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain name of a folder that tasks reach as a mounted one; None for other storage."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


@lru_cache(4096)
def _escaped(value: str | None) -> str:
    return _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"


def directory(values: tuple) -> str:
    """The directory of these partition values, named as Spark names it."""
    return "/".join([f"{c}={_escaped(v)}" for c, v in zip(PRICE_PARTITION_COLUMNS, values)])


def _by_directory(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str], list[pa.RecordBatch]]]:
    """The partition values, lines and rows of each directory; its rows stand next to each other."""
    lines, held, last = [], [], None
    for batch in batches:
        start, texts = 0, batch.column("line").to_pylist()
        for values, run in groupby(zip(*(batch.column(c).to_pylist() for c in PRICE_PARTITION_COLUMNS))):
            if held and values != last:
                yield last, lines, held
                lines, held = [], []
            end = start + sum(1 for _ in run)
            lines += texts[start:end]
            held.append(batch.slice(start, end - start))
            start, last = end, values
    if held:
        yield last, lines, held


def _made(folder: str) -> bool:
    """Make a directory; False if it was there."""
    try:
        os.mkdir(folder)
    except FileNotFoundError:
        os.makedirs(os.path.dirname(folder), exist_ok=True)
        return _made(folder)
    except FileExistsError:
        return False
    return True


def write_files(rows: DataFrame, folder: str, fmt: str) -> DataFrame:
    """Write rows that are sorted by directory, one file for each.

    Returns the rows of directories that hold files of another name: those are
    left as they are, for a writer that replaces whole directories.
    """
    name = f"bars.{fmt}"
    header = ",".join(BAR_FILE_COLUMNS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = f".{uuid.uuid4().hex}"
        for values, lines, bars in _by_directory(batches):
            target = f"{folder}/{directory(values)}"
            # A directory made just now holds nothing that would have to be looked for.
            if not _made(target) and any(f != name and f[0] not in "._" for f in os.listdir(target)):
                yield from pa.Table.from_batches(bars).drop_columns("line").to_batches()
                continue
            hidden = f"{target}/{unfinished}"
            if fmt == "csv":
                with open(hidden, "wb") as file:
                    file.write("\n".join([header, *lines, ""]).encode())
            else:
                pq.write_table(pa.Table.from_batches(bars).select(BAR_FILE_COLUMNS), hidden)
            os.replace(hidden, f"{target}/{name}")

    line = F.to_csv(F.struct(*BAR_FILE_COLUMNS)) if fmt == "csv" else F.lit(None).cast("string")
    return rows.withColumn("line", line).mapInArrow(write, rows.schema)


def _value(name: str) -> str | int | None:
    """The partition value that a directory name holds."""
    column, value = name.split("=", 1)
    if value == "__HIVE_DEFAULT_PARTITION__":
        return None
    return unquote(value) if column == "ticker" else int(value)


def _files(folder: str, values: tuple) -> Iterator[tuple[str, tuple]]:
    """The data files under a directory, with their partition values; ``values`` are those of the directory."""
    with os.scandir(folder) as found:
        for entry in found:
            if entry.name[0] in "._":
                continue
            if entry.is_dir():
                yield from _files(entry.path, (*values, _value(entry.name)))
            else:
                yield entry.path, values


def read_files(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """All bars under ``folder``; the tasks list and read the directories of some tickers each."""
    tickers = [(os.path.join(folder, d),) for d in sorted(os.listdir(folder)) if d.startswith("ticker=")]
    kept = StructType([PRICES_SCHEMA[c] for c in BAR_FILE_COLUMNS])
    partition = StructType([PRICES_SCHEMA[c] for c in PRICE_PARTITION_COLUMNS])
    body = StructType().add("line", "string") if fmt == "csv" else kept
    schema = StructType(body.fields + partition.fields)
    target, body_target = to_arrow_schema(schema), to_arrow_schema(body)

    def bars(file: str) -> list[str] | pa.Table:
        if fmt == "csv":
            with open(file, "rb") if file.endswith(".csv") else pa.input_stream(file) as stream:
                lines = [x for x in re.split("\r\n|\r|\n", stream.read().decode()) if x.strip()]
            return lines[1:]
        stored = pq.ParquetFile(file).read(use_threads=False)
        return pa.table({f.name: stored[f.name].cast(f.type) if f.name in stored.column_names
                         else pa.nulls(stored.num_rows, f.type) for f in body_target}, body_target)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (f for batch in batches for top in batch.column(0).to_pylist()
                 for f in _files(top, (_value(os.path.basename(top)),)))
        while some := list(islice(found, FILES_AT_ONCE)):
            bodies = [bars(file) for file, _ in some]
            # One table for many files: making one for each takes longer than reading them.
            table = (pa.table({"line": list(chain.from_iterable(bodies))}, body_target) if fmt == "csv"
                     else pa.concat_tables(bodies))
            values = zip(*(v for (_, v), body in zip(some, bodies) for _ in range(len(body))))
            for f, column in zip(partition, values):
                table = table.append_column(f.name, pa.array(column, target.field(f.name).type))
            if table.num_rows:
                yield from table.cast(target).combine_chunks().to_batches()

    n = max(1, min(len(tickers), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    rows = spark.createDataFrame(tickers, "folder string").repartition(n).mapInArrow(read, schema)
    if fmt == "csv":
        rows = rows.select(F.from_csv("line", kept.simpleString()[7:-1].replace(":", " ")).alias("bar"),
                           *PRICE_PARTITION_COLUMNS).select("bar.*", *PRICE_PARTITION_COLUMNS)
    return rows
