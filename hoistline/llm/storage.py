"""Intermediate tables in the shared folder. They cut lineage: a lost executor
costs only the stages after the last table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.session import run_dir

MOST_BUCKETS = 100_000

def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often
    ``use`` mentions it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def in_buckets(df: DataFrame, column: str, buckets: int, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` bucketed by ``column`` and read it back: joins and groups
    on this column then move none of its rows. Spark only takes buckets from its
    catalog, so the table is listed there while its plan is made."""
    spark = df.sparkSession
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    (df.write.format("parquet").bucketBy(buckets, column).option("compression", compression)
     .option("path", run_dir(spark, name)).saveAsTable(table))
    found = spark.table(table)
    found.schema  # resolves the plan, which needs the catalog no longer
    spark.sql(f"DROP TABLE {table}")
    return found


def in_chunks(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """Write the documents into chunks of about ``chunk_bytes`` of text and read
    them back with their number, ``chunk``, by which the table is bucketed. A
    chunk is worked on as a whole; a longer text fills a chunk of its own. Spark
    allows 100,000 buckets, so beyond that several chunks share one."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-int(total) // chunk_bytes))
    buckets = min(chunks, MOST_BUCKETS)
    numbered = documents.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))
    return in_buckets(numbered.repartition(buckets, "chunk"), "chunk", buckets, "chunks")
