"""Count keys across a corpus and join the counts back to the documents.

Documents are hash-partitioned into blocks by row, which avoids skew from large sources or
duplicate groups and is deterministic on recomputation. Each block emits each distinct key once and
packs the keys of a bucket into arrays, so the shuffle carries little more than the key bytes. All
steps of a query that process the blocks reuse a single shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline_outer,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilecast.llm.arrays import ROW_BYTES, lists, find_run_offsets
from profilecast.llm.corpus import select_id_and_text

BLOCK_BYTES = 4 << 20

Columns = dict[str, np.ndarray | pa.Array | pa.ChunkedArray]


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents with a ``block`` ID in the range ``[0, count)``.

    Callbacks receive one block as a deterministically sorted Arrow table and return a mapping of
    column names to arrays.
    """

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls, docs_df: DataFrame, block_bytes: int, passthrough_cols: Sequence[str] = ()
    ) -> DocumentBlocks:
        """Compute the corpus size and hash-partition into blocks of up to about ``block_bytes``."""
        df = select_id_and_text(docs_df, passthrough_cols)
        total_bytes = (
            df.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0] or 0
        )
        n_blocks = max(
            total_bytes // block_bytes + 1,
            docs_df.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
        return cls(df.withColumn("block", block_id), n_blocks)

    def repeated_keys(
        self, func: Callable[[pa.Table], Columns], schema: str, **aggregates: Column
    ) -> DataFrame:
        """Return the keys in each block that occur more than once in the corpus.

        ``func`` returns one row per distinct key, with its ``bucket`` and the ``schema`` columns,
        which include ``key`` and its count ``n``. Keys only match within the same bucket. The
        result has ``block``, ``bucket``, and arrays of the ``key``, its ``total`` and the
        ``aggregates`` computed across all blocks.
        """
        key_schema = StructType.fromDDL(schema)
        field_names = key_schema.names
        array_ddl = ", ".join(
            f"{f.name} ARRAY<{f.dataType.simpleString()}>" for f in key_schema
        )
        packed_schema = StructType.fromDDL(f"block INT, bucket INT, {array_ddl}")
        arrow_schema = to_arrow_schema(packed_schema)

        def pack_keys(block: pa.Table) -> pa.Table:
            keys = func(_sort_block(block))
            order = np.argsort(keys["bucket"])
            buckets = keys["bucket"][order]
            offsets = find_run_offsets(buckets)
            id_cols = [
                pa.repeat(block["block"][0], len(offsets) - 1),
                buckets[offsets[:-1]],
            ]
            packed_cols = [lists(keys[name][order], offsets) for name in field_names]
            return pa.table(id_cols + packed_cols, names=arrow_schema.names).cast(
                arrow_schema
            )

        # Explode after the shuffle; partitioning by bucket already co-locates equal keys.
        key_window = Window.partitionBy("key", "bucket")
        aggregates = {"total": F.sum("n"), **aggregates}
        return (
            self.rows.groupBy("block")
            .applyInArrow(pack_keys, packed_schema)
            .repartition("bucket")
            .select("block", "bucket", inline_outer(arrays_zip(*field_names)))
            .withColumns(
                {name: expr.over(key_window) for name, expr in aggregates.items()}
            )
            .where("total > 1")
            .groupBy("block", "bucket")
            .agg(collect_list(struct("key", *aggregates)).alias("keys"))
            .select(
                "block", "bucket", *(f"keys.{name}" for name in ("key", *aggregates))
            )
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], Columns],
        lookup_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``lookup_df`` by block and apply ``func`` to each group."""
        return self._cogroup(func, lookup_df, StructType.fromDDL(schema))

    def annotate(
        self,
        func: Callable[[pa.Table, pa.Table], Columns],
        lookup_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Like ``apply`` with one row per document, passing through ``doc_id`` and ``carried``."""
        id_field, *passthrough_fields = self.rows.drop("text", "block").schema
        passthrough_cols = [field.name for field in (id_field, *passthrough_fields)]
        return self._cogroup(
            lambda block, matches: func(block, matches)
            | {name: block[name] for name in passthrough_cols},
            lookup_df,
            StructType([id_field, *StructType.fromDDL(schema), *passthrough_fields]),
        )

    def _cogroup(
        self, func: Callable, lookup_df: DataFrame, schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def process_block(block: pa.Table, matches: pa.Table) -> pa.Table:
            return (
                pa.table(func(_sort_block(block), matches))
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        cogrouped = self.rows.groupBy("block").cogroup(lookup_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
