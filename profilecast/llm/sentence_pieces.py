"""SentencePiece encoding and decoding, using a lookup table of the corpus's distinct words.

A word is a run of whitespace markers plus the characters up to the next marker. Spark counts the
distinct words and tokenizes each repeated word once. The lookup table is broadcast, so neither
texts nor token ids are shuffled. Its size is capped; words missing from it are tokenized on the
fly in each task, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, length, lit
from sentencepiece import SentencePieceProcessor

from profilecast.llm import arrays, chunk_table
from profilecast.llm.arrays import Texts, Words
from profilecast.llm.corpus import select_id_and_text
from profilecast.sources.storage import materialize

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SLICE_BYTES = 3 << 20
_TABLE_BYTES = 48 << 20
# Longer words rarely repeat, and counting them would shuffle entire texts that have no spaces.
_MAX_WORD_BYTES = 64

# Protobuf fragment appended to a model to disable its normaliser for already normalised text:
# empty character map, no dummy prefix, no removal of extra whitespace.
_NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A serialised SentencePiece model, shipped in the task closure so executors need no file."""

    model: bytes

    @classmethod
    def load(cls, path: str) -> SentencePieceTokenizer:
        """Load a model, raising ``ValueError`` if any piece spans a word boundary."""
        tokenizer = cls(Path(path).read_bytes())
        processor = tokenizer._processor()
        for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
            if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER):
                raise ValueError(f"the piece {piece!r} of {path} spans two words")
        return tokenizer

    def encode(
        self, docs: DataFrame, decode: bool = False, table_bytes: int = _TABLE_BYTES
    ) -> DataFrame:
        """Return ``doc_id`` and the SentencePiece token ``ids`` of each text, without BOS or EOS.

        If ``decode`` is set, add the round-tripped text as ``decoded``. Null or empty texts produce
        no tokens. Rows are encoded independently, so null doc ids and duplicate rows are preserved.
        """
        input_df = select_id_and_text(docs)
        broadcast_table = docs.sparkSession.sparkContext.broadcast(
            self.chunk_table(input_df, table_bytes)
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = self._processor()
            segmenter = self._segmenter()
            for batch in arrays.slice_batches(batches, _SLICE_BYTES):
                words = _split_on_markers(processor, batch["text"])
                ids, _ = chunk_table.encode_chunks(
                    words, broadcast_table.value, segmenter
                )
                decoded = {"decoded": _decode(processor, ids)} if decode else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

        return input_df.mapInArrow(
            encode_batches,
            "doc_id BIGINT, ids ARRAY<INT>" + ", decoded STRING" * decode,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``text`` decoded from ``ids``; null ids give an empty string."""

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = self._processor()
            for batch in batches:
                texts = _decode(processor, batch["ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

        input_df = encoded_df.selectExpr(
            "CAST(doc_id AS BIGINT)", "array_compact(coalesce(ids, array())) AS ids"
        )
        return input_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")

    def chunk_table(self, docs: DataFrame, max_bytes: int) -> pa.Table:
        """Build a token id lookup table for the most frequent words, capped at ``max_bytes``.

        Frequency is the number of slices containing a word. Words found in only one slice are
        excluded, since they are tokenized only once anyway.
        """

        def extract_distinct_words(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = self._processor()
            for batch in arrays.slice_batches(batches, _SLICE_BYTES):
                words = pc.unique(_split_on_markers(processor, batch["text"]).values)
                yield pa.record_batch({"chunk": words.cast("binary")})

        def segment_words(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segmenter = self._segmenter()
            for batch in batches:
                ids = chunk_table.segment_chunks(batch["chunk"], segmenter)["ids"]
                yield batch.append_column("ids", arrays.combine_chunks(ids))

        counts_df = materialize(
            docs.select("text")
            .mapInArrow(extract_distinct_words, "chunk BINARY")
            .filter(length("chunk") <= _MAX_WORD_BYTES)
            .groupBy("chunk")
            .agg(count("*").alias("n_slices"))
            .filter("n_slices > 1"),
            "chunks",
        )
        # Bucket words into a few thousand levels, ranked by log frequency and then by hash.
        level_expr = "floor(8 * log2(n_slices)) * 32 + pmod(hash(chunk), 32)"
        counts_df = counts_df.withColumn("level", expr(level_expr))
        # Each entry stores two offsets, the word's bytes, and at most one 4-byte id per byte.
        level_sizes_df = counts_df.groupBy("level").agg(
            expr("sum(12 + 5 * length(chunk)) AS size")
        )
        level_sizes_df = level_sizes_df.withColumn(
            "size", F.sum("size").over(Window.orderBy(desc("level")))
        )
        min_level = (
            level_sizes_df.filter(col("size") <= max_bytes)
            .agg(F.min("level"))
            .first()[0]
        )
        top_words_df = counts_df.filter(col("level") >= lit(min_level)).select("chunk")
        table = top_words_df.mapInArrow(
            segment_words, "chunk BINARY, ids ARRAY<INT>"
        ).toArrow()
        return table.cast(chunk_table.SCHEMA).combine_chunks()

    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def _segmenter(self) -> chunk_table.Segmenter:
        processor = SentencePieceProcessor(model_proto=self.model + _NO_NORMALISER)
        return lambda chunks: pa.array(
            processor.encode(chunks, num_threads=1), chunk_table.IDS
        )


def _split_on_markers(processor: SentencePieceProcessor, column: pa.Array) -> Words:
    normalised = [processor.normalize(text) for text in arrays.to_strings(column)]
    texts = Texts.of(pa.array(normalised, pa.large_string()))
    first_byte, second_byte, third_byte = _WORD_BOUNDARY_MARKER.encode()
    is_marker = np.zeros(len(texts.data), bool)
    is_marker[:-2] = (texts.data[:-2] == first_byte) & (texts.data[1:-1] == second_byte)
    is_marker[:-2] &= texts.data[2:] == third_byte
    is_marker[3:] &= ~is_marker[:-3]
    return chunk_table.split_into_chunks(texts, is_marker)


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    rows = ids.to_numpy(zero_copy_only=False)
    return pa.array([processor.decode(row.tolist()) for row in rows], pa.string())
