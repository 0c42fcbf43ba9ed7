"""Row helpers shared by the text operators: Python columns, row identity, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barkeep.session import remove_staged, stage

Annotate = Callable[[pa.RecordBatch], dict[str, list]]
PART_BYTES = 1 << 20


def parts(batch: pa.RecordBatch, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes, so that a task's memory doesn't follow the batch size."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def annotate(df: DataFrame, added: str, make: Callable[[], Annotate],
             drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that a Python function computes for each row.

    ``added`` is a DDL schema. ``make`` runs once in each task and returns a
    function from an Arrow batch to the values of the new columns. A column
    that ``df`` already has under one of those names is replaced; the columns
    in ``drop`` are read by the function but not returned.
    """
    fields = StructType.fromDDL(added)
    df = df.drop(*(set(fields.names) - {"doc_id"}))
    kept = [f for f in df.schema.fields if f.name not in drop]
    schema = StructType(kept + fields.fields)
    target = to_arrow_schema(schema)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = make()
        types = {f.name: f.type for f in target}
        for batch in (part for whole in batches for part in parts(whole)):
            values = func(batch)
            columns = [batch.column(n).cast(types[n]) for n in names]
            columns += [v if isinstance(v := values[f.name], pa.Array) else pa.array(v, types[f.name])
                        for f in fields.fields]
            yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.mapInArrow(run, schema)


def text_digest(text: Column | str = "text") -> Column:
    """A 64-bit digest of a text; with the id it tells rows with repeated ids apart."""
    return F.xxhash64(text)


def least_by_hash(df: DataFrame, hashed: Column, most: int) -> DataFrame:
    """The ``most`` rows with the smallest 64-bit hashes.

    Sorting alone would send that many rows of every partition to the Spark
    driver. Counting the hashes below each power of two first gives a bound
    that only about twice as many rows as wanted stay under.
    """
    size = F.length(F.bin(F.shiftright(hashed, 32) + (1 << 31)))
    total, bound = 0, 33
    for row in df.groupBy(size.alias("size")).count().orderBy("size").collect():
        total += row["count"]
        if total >= most:
            bound = row["size"]
            break
    return df.where(size <= bound).orderBy(hashed).limit(most)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the pairs ``(a, b)``: each node with its smallest reachable node.

    Every round takes the smallest label among a node's neighbours and then
    follows that label's own label, so long chains close in a logarithmic
    number of rounds. Each round is a written table, so no lineage builds up
    and a lost executor costs no earlier round.
    """
    spark = edges.sparkSession
    links, links_path = stage(
        edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    state, path = stage(links.groupBy(F.col("a").alias("node"))
                        .agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (links.join(state, links.b == state.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = state.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        hop = state.select(F.col("node").alias("low"), F.col("label").alias("next"))
        after, after_path = stage(
            lower.join(hop, "low").select(
                "node", F.least("low", "next").alias("label"),
                (F.least("low", "next") != F.col("old")).alias("moved")), "labels")
        remove_staged(spark, path)
        state, path = after.select("node", "label"), after_path
        if not after.where("moved").limit(1).count():
            remove_staged(spark, links_path)
            return state
