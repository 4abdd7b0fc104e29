"""Incremental, restartable ingest of inspection files into one table.

Files landing in a folder are read as a stream with a declared schema. Each
micro-batch is merged into the target table: copies within the batch are
dropped, and so are ids the table already holds (an anti join against the
written table, which acts as the de-duplication state and grows on shared
storage rather than in executor memory). Progress is recorded in the
checkpoint folder; if a batch is replayed after a stop, the merge finds its
rows already written and appends nothing, so restarts neither lose nor double
rows. Late rows (older dates than rows already loaded) are kept: nothing is
dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

INSPECTION_SCHEMA = T.StructType([
    T.StructField("inspection_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("inspection_date", T.TimestampNTZType()),
    T.StructField("inspection_type", T.StringType()),
    T.StructField("inspection_outcome", T.StringType()),
])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _existing(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame | None:
    """The table, read by its declared schema: a first batch that stopped
    before it committed a file leaves a folder without any."""
    path, fs = _hadoop_path(spark, table_dir)
    if not fs.exists(path):
        return None
    return spark.read.schema(schema).parquet(table_dir)


def merge_new_rows(batch: DataFrame, table_dir: str, key: str) -> None:
    """Append the rows of ``batch`` whose ``key`` the table does not hold yet."""
    spark = batch.sparkSession
    fresh = batch.filter(batch[key].isNotNull()).dropDuplicates([key])
    current = _existing(spark, table_dir, batch.schema)
    if current is not None:
        fresh = fresh.join(current.select(key), key, "left_anti")
    fresh.write.mode("append").parquet(table_dir)


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 key: str = "inspection_id", schema: T.StructType = INSPECTION_SCHEMA,
                 files_per_batch: int | None = None, available_now: bool = False,
                 interval: str = "1 second") -> StreamingQuery:
    """Start the stream from ``source_dir`` into the Parquet table at
    ``table_dir``. ``available_now`` processes what has landed and stops;
    otherwise new files are polled every ``interval``."""
    src, fs = _hadoop_path(spark, source_dir)
    fs.mkdirs(src)  # the landing folder may still be empty when the stream starts
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _batch_id: merge_new_rows(batch, table_dir, key))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
