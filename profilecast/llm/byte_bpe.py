"""Byte-level BPE encoding using the ``tokenizers`` library."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from profilecast.llm import arrays, chunk_table
from profilecast.llm.arrays import Texts

# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
# Visible ASCII characters except commas and periods.
_UNSPLITTABLE_TOKEN = re.compile(r"(?:(?![,.])[!-~])+")


class ByteBpeEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    The pre-tokenizer always splits where whitespace follows non-whitespace, and where a comma or
    period follows a letter. Texts are chunked at those boundaries, and each Python worker caches
    up to ``memory_bytes`` of chunks and their token IDs, making encoding several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, memory_bytes: int = 48 << 20):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        if not _supports_chunking(json.loads(tokenizer_json)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Workers reuse their copy of a broadcast value, so a cache stored in it outlives the task.
        self._state = spark.sparkContext.broadcast({"definition": tokenizer_json})
        self._memory_bytes = memory_bytes

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text in an Arrow column, or an empty list for null."""
        state = self._state.value
        if "table" not in state:
            state["segment"] = _segmenter(Tokenizer.from_str(state["definition"]))
            state["table"] = chunk_table.SCHEMA.empty_table()
        texts = Texts.of(column)
        chunks = chunk_table.split_into_chunks(texts, _find_safe_splits(texts.data))
        token_ids, new_entries = chunk_table.encode_chunks(
            chunks, state["table"], state["segment"]
        )
        if state["table"].nbytes + new_entries.nbytes > self._memory_bytes:
            # Evict the newer half of the cache, since frequent chunks tend to be seen first.
            retained_indices = np.arange(len(state["table"]) // 2)
            state["table"] = state["table"].take(retained_indices)
        else:
            state["table"] = pa.concat_tables([state["table"], new_entries])
        return token_ids


def _segmenter(tokenizer: Tokenizer) -> chunk_table.Segmenter:
    """Build a function that encodes multiple chunks in one tokenizer call.

    Every byte belongs to exactly one token, so token lengths determine the chunk boundaries.
    """
    token_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_lengths[token_id] = len(token)

    def segment(chunks: list[str]) -> pa.ListArray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        token_ids = np.array(
            tokenizer.encode_batch_fast([chunks], **options)[0].ids, np.int32
        )
        chunk_offsets = Texts.of(pa.array(chunks)).bounds
        return arrays.lists(
            token_ids,
            np.searchsorted(
                arrays.lengths_to_offsets(token_lengths[token_ids]), chunk_offsets
            ),
        )

    return segment


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the tokenizer splits regardless of context."""
    previous, current = data[:-1], data[1:]
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_multibyte = np.flatnonzero(split_mask[2:] & (data[1:-1] >= 0x80)) + 2
    split_mask[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    split_mask[1:] |= ((current == ord(",")) | (current == ord("."))) & after_letter
    return split_mask


def _supports_chunking(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(config["model"].get(option) for option in _BPE_OPTIONS)
        and config["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            _UNSPLITTABLE_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
