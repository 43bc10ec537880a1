"""Token ids stored as wavelet matrices, for access, counting and search without full decoding.

``<path>/shards`` has one Zstandard-compressed Parquet file per shard, whose single row holds the
bit planes and the ids and lengths of its documents. Each shard records its ``offset`` within its
partition (``part``), and ``<path>/parts`` stores each partition's start in the global token stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.pandas.types import from_arrow_schema

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts
from profilecast.llm.corpus import select_id_and_text
from profilecast.llm.wavelet import WaveletMatrix
from profilecast.sources.storage import Folder

# Maps an Arrow column of texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "planes": pa.binary(),
    }
)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @property
    def size(self) -> int:
        return self.matrix.size


@dataclass(frozen=True)
class TokenShards:
    """The sharded token stream stored at ``path``. Token positions are zero-based."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encode: Encoder,
        end_id: int,
        shard_bytes: int = 4 << 20,
    ) -> TokenShards:
        """Write each text's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

        Each shard holds whole documents totalling about ``shard_bytes`` of text. A null or empty
        text produces only ``end_id``. Duplicate rows are kept, ties on ``doc_id`` are ordered by
        text, and null doc ids sort last. Fails if ``path`` already contains shards.
        """
        sort_keys = [asc_nulls_last("doc_id"), "text"]
        shards_df = (
            select_id_and_text(docs)
            .repartitionByRange(sort_keys[0])
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_build_shards, encode, end_id, shard_bytes),
                from_arrow_schema(_SHARD_SCHEMA),
            )
        )
        folder = Folder(docs.sparkSession, path)
        writer = shards_df.write.options(
            maxRecordsPerFile=1, **{"parquet.enable.dictionary": "false"}
        )
        writer.parquet(folder.path("shards"), compression="zstd")

        partition_sizes_df = (
            folder.read("shards", shards_df.schema).groupBy("part").sum("n_tokens")
        )
        partition_size = col("sum(n_tokens)")
        start = F.sum(partition_size).over(Window.orderBy("part")) - partition_size
        partition_sizes_df.select("part", start.alias("start")).write.parquet(
            folder.path("parts")
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_documents(shard: _Shard) -> dict:
            packed_ids = Texts(
                shard.matrix.decode().astype("<u4").view(np.uint8), 4 * shard.bounds
            )
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": packed_ids.to_arrow().cast("binary"),
            }

        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        return _map_shards(self._shards(), decode_documents, schema)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` and ``n_documents`` per ``token``, using only rank queries."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            totals = np.zeros((2, len(unique_tokens)), np.int64)
            for index, token in enumerate(unique_tokens.tolist()):
                counts_per_doc = np.diff(shard.matrix.rank(token, shard.bounds))
                totals[:, index] = counts_per_doc.sum(), np.count_nonzero(
                    counts_per_doc
                )
            return {"token": unique_tokens, "n": totals[0], "docs": totals[1]}

        return (
            _map_shards(
                self._shards(), count_tokens, "token BIGINT, n BIGINT, docs BIGINT"
            )
            .groupBy("token")
            .agg(F.sum("n").alias("n_occurrences"), F.sum("docs").alias("n_documents"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each occurrence's global ``position``, ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = arrays.find_parent_indices(positions, shard.bounds)
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return _map_shards(
            self._shards(),
            find_occurrences,
            "position BIGINT, doc_id BIGINT, offset BIGINT",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` for ``[start, end)``, decoding only that range."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.size)
            )
            return {
                "position": shard.start + positions,
                "token": shard.matrix.access(positions),
            }

        overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return _map_shards(
            self._shards().where(overlaps_range),
            read_range,
            "position BIGINT, token BIGINT",
        )

    def _shards(self) -> DataFrame:
        folder = Folder(self.spark, self.path)
        shards_df = folder.read("shards", from_arrow_schema(_SHARD_SCHEMA))
        joined_df = shards_df.join(
            folder.read("parts", "part INT, start BIGINT"), "part", "left"
        )
        return joined_df.withColumn("start", col("start") + col("offset"))


def _build_shards(
    encode: Encoder, end_id: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in arrays.slice_batches(batches, shard_bytes):
        encoded = encode(batch["text"])
        lengths = encoded.value_lengths().to_numpy()
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
        shard = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": batch["doc_id"].to_pylist(),
            "doc_lengths": (lengths + 1).tolist(),
            "planes": WaveletMatrix.encode(ids),
        }
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
        offset += len(ids)


def _map_shards(
    shards_df: DataFrame, map_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns):
                bounds = arrays.lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(planes.as_py(), int(bounds[-1]))
                yield pa.record_batch(
                    map_fn(_Shard(start.as_py(), doc_ids.values, bounds, matrix))
                )

    return shards_df.select("start", "doc_ids", "doc_lengths", "planes").mapInArrow(
        map_batches, schema
    )
