"""Shaping of question results: text rendering, previews, digests, export.

Results stay typed and complete DataFrames; these helpers produce the views
the answer page shows. None brings rows to the Spark driver: the row count
and the sample are aggregates computed on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.schema import NO_DATA_MESSAGE


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def stringify_result(df: DataFrame) -> DataFrame:
    """Every cell as text under the same name; NULL stays NULL.

    Dates read ``yyyy-MM-dd``; integers are plain digits; a double is text
    that reads back as the same double.
    """
    return df.select(*[_as_text(df, c).alias(c) for c in df.columns])


def preview(df: DataFrame, order_by: list[str], n: int = 50) -> DataFrame:
    """The first ``n`` rows in the stated order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


def result_digest(df: DataFrame, order_by: list[str], sample_size: int = 3) -> DataFrame:
    """One row: column names, uncapped row count, first rows as text, message.

    The sample is a top-k by ``order_by`` (each partition keeps its k least
    rows before the merge), gathered into one sorted array of text cells; the
    row count is a scalar subquery over the whole result.
    """
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    cells = F.array(*[_as_text(df, c) for c in df.columns]).alias("_cells")
    top = df.select(*keys, cells).orderBy(
        *[F.col(f"_o{i}").asc() for i in range(len(order_by))]).limit(sample_size)
    key = F.struct(*[F.col(f"_o{i}") for i in range(len(order_by))])
    gathered = top.agg(F.array_sort(F.collect_list(F.struct(key.alias("k"), F.col("_cells"))))
                       .alias("_s"))
    row_count = df.select(F.count("*")).scalar()
    return gathered.select(
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        row_count.cast("long").alias("row_count"),
        F.transform("_s", lambda x: x["_cells"]).alias("sample"),
        F.when(row_count == 0, F.lit(NO_DATA_MESSAGE)).alias("message"),
    )


def export_result_csv(df: DataFrame, path: str) -> None:
    """Write a result as comma-separated text with a header line in every file.

    NULL cells are empty. The folder's previous contents are replaced.
    """
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
