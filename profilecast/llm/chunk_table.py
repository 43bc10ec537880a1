"""Tokenization using a lookup table of distinct chunks.

If no token crosses a chunk boundary, a text's token IDs are the concatenation of its chunks' IDs.
Chunks repeat often, so each is tokenized once and its IDs are reused for every occurrence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts, Words

IDS = pa.list_(pa.int32())
SCHEMA = pa.schema({"chunk": pa.large_binary(), "ids": IDS})

# Returns the token IDs for each chunk in a batch.
Segmenter = Callable[[list[str]], pa.ListArray]

_CHUNKS_PER_BATCH = 500


def split_into_chunks(texts: Texts, split_mask: np.ndarray) -> Words:
    """Split texts into chunks before each byte where ``split_mask`` is true."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return Words(
        Texts(texts.data, offsets).to_arrow(), np.searchsorted(offsets, texts.bounds)
    )


def segment_chunks(distinct_chunks: pa.Array, segment: Segmenter) -> pa.Table:
    """Build a lookup table from chunks to their token IDs."""
    token_ids = [
        segment(arrays.to_strings(distinct_chunks.slice(start, _CHUNKS_PER_BATCH)))
        for start in range(0, len(distinct_chunks), _CHUNKS_PER_BATCH)
    ]
    return pa.table(
        [distinct_chunks, pa.chunked_array(token_ids, IDS).combine_chunks()],
        schema=SCHEMA,
    )


def encode_chunks(
    chunks: Words, cache: pa.Table, segment: Segmenter
) -> tuple[pa.Array, pa.Table]:
    """Return the token IDs for each text, and new entries for chunks missing from ``cache``."""
    dict_array = chunks.values.dictionary_encode()
    # The cache is larger, so use it as the probe side of the hash lookup.
    dict_indices = pc.index_in(cache["chunk"], dict_array.dictionary)
    hit_indices = dict_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
    new_entries = segment_chunks(dict_array.dictionary.take(miss_indices), segment)

    entries = pa.concat_tables([cache.filter(dict_indices.is_valid()), new_entries])
    entry_indices = np.empty(len(entries), np.int32)
    entry_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(len(entries))
    ids_per_chunk = arrays.combine_chunks(entries["ids"]).take(
        entry_indices[dict_array.indices.to_numpy()]
    )
    return (
        arrays.lists(
            ids_per_chunk.values, ids_per_chunk.offsets.to_numpy()[chunks.bounds]
        ),
        new_entries,
    )
