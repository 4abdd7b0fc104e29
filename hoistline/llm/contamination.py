"""Benchmark decontamination by a prefix-filtered set join.

Every benchmark item is cut into windows of ten consecutive words (shorter
items are one window). A window is a set of three-word shingles; a document
that contains the whole window contains its rarest shingle, so one prefix token
per window, the rarest in the corpus, is joined with the documents. Length and
position bounds drop impossible matches, and the words around the shingle are
compared with the window.

Only shingles that hit a bit table of fixed size leave the document scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoistline.llm.storage import saved
from hoistline.llm.texts import ALPHANUMERIC, mix, signed, slices, text_bytes, window_hashes, words

SHINGLE = 3
TABLE_BITS = 1 << 24  # 2 MB, whatever the size of the benchmark


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    return mix(window_hashes(hashes, size) + np.uint64(size))


def _item_windows(window: int):
    """Windows of each item with their shingles: (item_id, window words, size,
    offset of the shingle, shingle)."""
    def cut(batches):
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, hashes, first = words(data, offsets, ALPHANUMERIC)
            letters = ALPHANUMERIC[data].tobytes()
            out: dict[str, list] = {k: [] for k in ("item_id", "words", "size", "offset", "shingle")}
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                a, b = first[i], first[i + 1]
                size = min(window, b - a)
                part = min(SHINGLE, size)
                if not size:
                    continue
                keys = signed(_shingles(hashes[a:b], part)).tolist()
                texts = [letters[s:e].decode("utf-8", "replace") for s, e in zip(starts[a:b], ends[a:b], strict=True)]
                for at in range(b - a - size + 1):
                    joined = " ".join(texts[at:at + size])
                    for offset in range(size - part + 1):
                        for name, value in zip(out, (item, joined, size, offset, keys[at + offset]), strict=True):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array(out["item_id"], batch.column("item_id").type),
                "words": pa.array(out["words"], pa.string()), "size": pa.array(out["size"], pa.int32()),
                "offset": pa.array(out["offset"], pa.int32()), "shingle": pa.array(out["shingle"], pa.int64())})
    return cut


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """A bit for each shingle's slot. Spark merges the bits; at most
    TABLE_BITS / 64 rows reach the driver."""
    slot = F.pmod("shingle", F.lit(TABLE_BITS))
    rows = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(pmod(shingle, {TABLE_BITS}), 64) as int)))").alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _hits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = np.mod(signed(keys), TABLE_BITS).astype(np.uint64)
    return np.flatnonzero((table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))


def _count_shingles(shared, sizes):
    """Occurrences in the documents of shingles that hit the table."""
    def count(batches):
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
            for size in sizes:
                keys = _shingles(hashes, size)
                at = _hits(shared.value, keys)
                text = np.searchsorted(first, at, "right")
                at = at[at + size <= first[np.minimum(text, len(first) - 1)]]
                found, n = np.unique(keys[at], return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": pa.array(signed(found)), "n": pa.array(n)})
    return count


def _document_hits(shared, sizes, window):
    """For each document its number of words and, for each shingle that hits
    the table, the place and the words around it."""
    def find(batches):
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, hashes, first = words(data, offsets, ALPHANUMERIC)
            letters = ALPHANUMERIC[data].tobytes()
            texts, rows = [], []
            for size in sizes:
                at = _hits(shared.value, _shingles(hashes, size))
                text = np.searchsorted(first, at, "right") - 1
                inside = at + size <= first[np.minimum(text + 1, len(first) - 1)]
                keys = signed(_shingles(hashes, size)[at]) if len(at) else at
                texts.append(text[inside])
                rows += [(int(k), int(p), size) for k, p, ok in zip(keys, at, inside, strict=True) if ok]
            text = np.concatenate(texts) if texts else np.zeros(0, np.int64)
            order = np.argsort(text, kind="stable")
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in order:
                (key, at, size), d = rows[i], int(text[i])
                low, high = max(first[d], at - window + size), min(first[d + 1], at + window)
                around = [letters[s:e].decode("utf-8", "replace")
                          for s, e in zip(starts[low:high], ends[low:high], strict=True)]
                found[d].append({"shingle": key, "at": int(at - first[d]), "before": int(at - low),
                                 "around": around})
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_words": pa.array(np.diff(first)),
                "found": pa.array(found, pa.list_(pa.struct([
                    ("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()),
                    ("around", pa.list_(pa.string()))])))})
    return find


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame]:
    """Occurrences of benchmark windows in the documents.

    Returns the documents as (``doc_id``, ``text_key``, ``n_words``), one row
    for each input row, and the occurrences as (``text_key``, ``n_words``,
    ``start``, ``size``, ``item_id``) in words, once for each distinct text.
    NULL and empty texts and items have no words and match nothing."""
    spark = documents.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = saved(benchmark.select("item_id", "text").mapInArrow(
        _item_windows(window),
        f"item_id {item_type}, words string, size int, offset int, shingle bigint"), "benchmark-windows")
    sizes = sorted({min(SHINGLE, r["size"]) for r in windows.select("size").distinct().collect()})
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    table = spark.sparkContext.broadcast(_bit_table(windows))
    counts = keyed.select("text").mapInArrow(_count_shingles(table, sizes), "shingle bigint, n bigint")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    ranked = windows.join(counts, "shingle", "left").fillna(0, ["n"])
    prefix = saved(ranked.groupBy("item_id", "words", "size").agg(
        F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
        .select("item_id", "words", "size", "rarest.shingle", "rarest.offset", "rarest.n"), "benchmark-prefixes")

    table = spark.sparkContext.broadcast(_bit_table(prefix))
    scanned = saved(keyed.mapInArrow(_document_hits(table, sizes, window), (
        "doc_id bigint, text_key bigint, n_words bigint, "
        "found array<struct<shingle: bigint, at: int, before: int, around: array<string>>>")), "document-shingles")
    start = F.col("at") - F.col("offset")
    places = (scanned.select("text_key", "n_words", F.inline("found"))
              .join(prefix, "shingle")
              .where((start >= 0) & (start + F.col("size") <= F.col("n_words"))
                     & (F.col("before") >= F.col("offset")))
              .where(F.array_join(F.slice("around", F.col("before") - F.col("offset") + 1, F.col("size")), " ")
                     == F.col("words"))
              .select("text_key", "n_words", start.alias("start"), "size", "item_id").distinct())
    return scanned.drop("found"), places


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each document its words, the words hit, and the items found."""
    scanned, places = find_contamination(documents, benchmark, window)
    hit = places.select("text_key", "n_words", "item_id", F.explode(
        F.expr("sequence(start, start + size - 1)")).alias("word"))
    found = hit.groupBy("text_key", "n_words").agg(
        F.count_distinct("word").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (scanned.join(found, ["text_key", "n_words"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    _, places = find_contamination(documents, benchmark, window)
    bad = places.select(F.col("text_key").alias("_bad")).distinct()
    return documents.join(bad, F.xxhash64(documents["text"]) == bad["_bad"], "left_anti")
