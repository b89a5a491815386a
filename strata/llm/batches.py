"""Arrow batches of texts, cut to a bounded size and coded by distinct words.

Python operators here work on Arrow batches inside Spark tasks.  Texts of a
batch are split at single spaces and dictionary-coded in one pass, so per-word
work runs once for each distinct piece and the rest is numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.runtime import new_run_dir, ship_package, table_path

SLICE_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, with a null text read as empty."""
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))


def id_type(df: DataFrame) -> str:
    """The type of ``doc_id``, which operators pass through."""
    return df.schema["doc_id"].dataType.simpleString()


def map_texts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: later stages read a committed table that survives a
    lost executor.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``max_bytes``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def coded_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split each text at every space and code the pieces.

    Returns the distinct pieces, the code of every piece in order, and the
    position of each text's first piece.  Every text has at least one piece.
    """
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), starts


def joined(parts: list[np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``parts[c]`` for every ``c`` of ``codes`` in a row, and where each ends."""
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    flat = np.concatenate(parts)
    per_code = sizes[codes]
    ends = np.cumsum(per_code)
    begins = (np.cumsum(sizes) - sizes)[codes] - (ends - per_code)
    return flat[np.repeat(begins, per_code) + np.arange(int(ends[-1]))], ends


def sample_rows(df: DataFrame, most: int, seed: int = 11) -> DataFrame:
    """About ``most`` rows of ``df``, all of them if there are fewer.

    A row's own hash decides, so the same rows are chosen in every run.
    """
    rows = df.count()
    if rows <= most:
        return df
    share = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(share < most / rows)
