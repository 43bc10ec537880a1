"""Detect license notices with an exact set-containment join of sentences and templates.

A sentence matches a template if it contains at least a given fraction of the template's distinct
words, in any order. Words are sorted by ascending corpus frequency, and candidate pairs are pruned
with the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). The filters introduce no false negatives.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    collect_set,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts, Words
from profilecast.llm.corpus import TERMS, select_id_and_text
from profilecast.sources.storage import materialize

# (label, text) pairs.
Notices = Sequence[tuple[str, str]]

# Phrases that match wherever their words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Distinctive sentences from the standard notices of common licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl-2.0", "under the GNU General Public License, version 2"),
    ("gpl-3.0", "under the GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Broadcast the template prefix index if it contains at most this many token IDs.
_BROADCAST_TOKENS = 1_000_000
_SLICE_BYTES = 2 << 20


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    threshold: float = 0.9,
    phrases: Notices = PHRASES,
) -> DataFrame:
    """Label each document by the ``phrases`` it contains and the ``templates`` its sentences match.

    A sentence ends at an empty line, or at ``.``, ``!`` or ``?`` followed by whitespace. Null or
    empty text has no words and no labels. Returns one row per input row, regardless of its ID:

    - ``doc_id`` and ``n_words``.
    - ``phrase_starts``: zero-based word offsets of phrase matches, in ascending order.
    - ``phrase_labels``: distinct sorted labels of the matched phrases.
    - ``labels``: distinct sorted labels of the matched phrases and templates.
    - ``matches``: the ``first_word``, ``label`` and ``containment`` of every sentence match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0")
    notices = [(label, _words(text)) for label, text in (*phrases, *templates)]
    if not templates or not all(words for _, words in notices):
        raise ValueError(
            "there must be a template, and a word in every template and phrase"
        )
    vocabulary = sorted({word for _, words in notices for word in words})
    word_to_id = {word: i for i, word in enumerate(vocabulary)}
    encoded_notices = [
        (label, [word_to_id[word] for word in words]) for label, words in notices
    ]

    scanned = select_id_and_text(docs).mapInArrow(
        partial(_scan_batches, vocabulary, encoded_notices[: len(phrases)]),
        "doc_id BIGINT, n_words BIGINT, phrases ARRAY<STRUCT<start: BIGINT, label: STRING>>, "
        "sentences ARRAY<STRUCT<first_word: BIGINT, tokens: ARRAY<INT>>>",
    )
    scanned = materialize(
        scanned.withColumn("row", monotonically_increasing_id()), "sentences"
    )
    sentences = scanned.select("row", inline("sentences"))
    match = struct("first_word", "label", "containment")
    matches = (
        containment_join(
            sentences, encoded_notices[len(phrases) :], len(vocabulary), threshold
        )
        .groupBy("row")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    return (
        scanned.join(matches, "row", "left")
        .withColumn("matches", coalesce("matches", array()))
        .selectExpr(
            "doc_id",
            "n_words",
            "phrases.start AS phrase_starts",
            "sort_array(array_distinct(phrases.label)) AS phrase_labels",
            "sort_array(array_union(phrases.label, matches.label)) AS labels",
            "matches",
        )
    )


def containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, list[int]]],
    vocab_size: int,
    threshold: float,
) -> DataFrame:
    """Join blocks to templates that meet ``threshold``, adding ``label`` and ``containment``.

    The ``tokens`` column holds each block's distinct token IDs, all below ``vocab_size``.
    ``blocks`` is scanned twice.
    """
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    tokens_by_frequency = sorted(
        range(vocab_size), key=lambda token: counts.get(token, 0)
    )
    rank = np.argsort(tokens_by_frequency).tolist()

    entries = []
    for label, tokens in templates:
        ranks = sorted({rank[token] for token in tokens})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        entries += [
            (token, pos, label, ranks, min_overlap) for pos, token in enumerate(prefix)
        ]
    column_names = ["token", "template_place", "label", "template", "needed"]
    prefix_index = blocks.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*entries))), names=column_names),
        "token INT, template_place INT, label STRING, template ARRAY<INT>, needed INT",
    )
    if sum(len(entry[3]) for entry in entries) <= _BROADCAST_TOKENS:
        prefix_index = broadcast(prefix_index)

    global_min_overlap = min(entry[4] for entry in entries)
    sorted_ranks = sort_array(transform("tokens", lambda token: get(lit(rank), token)))
    prefix = F.slice("tokens", 1, size("tokens") - global_min_overlap + 1)
    return (
        blocks.filter(size("tokens") >= global_min_overlap)
        .withColumn("tokens", sorted_ranks)
        # Prefix filter: the prefixes of a matching pair must share at least one token.
        .select("*", posexplode(prefix).alias("place", "token"))
        .join(prefix_index, "token")
        # Length and positional filters: enough tokens must remain to reach the minimum overlap.
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - place, size(template) - template_place) >= needed"
        )
        # Verify each pair only at its rarest shared token to avoid duplicate matches.
        .withColumn("shared", array_intersect("tokens", "template"))
        .filter("size(shared) >= needed AND token = array_min(shared)")
        .withColumn("containment", size("shared") / size("template"))
        .select(*blocks.drop("tokens").columns, "label", "containment")
    )


def _words(text: str) -> list[bytes]:
    return re.findall(TERMS.pattern.encode(), text.encode().lower())


def _scan_batches(
    vocabulary: list[bytes],
    phrases: list[tuple[str, list[int]]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each document's word count, phrase matches and per-sentence token sets.

    Out-of-vocabulary words are dropped from the sets because they cannot contribute to a match.
    """
    vocab_array = pa.array(vocabulary, pa.large_binary())
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        texts = Texts.of(batch["text"])
        split_offsets = np.union1d(_find_sentence_ends(texts.data), texts.bounds)
        words = Words.of(Texts(texts.data, split_offsets), TERMS)
        doc_offsets = words.bounds[np.searchsorted(split_offsets, texts.bounds)]
        tokens = pc.index_in(words.values, vocab_array).fill_null(-1).to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(doc_offsets),
                "phrases": _find_phrase_positions(tokens, doc_offsets, phrases),
                "sentences": _build_token_sets(tokens, doc_offsets, words.bounds),
            }
        )


def _find_sentence_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of whitespace after terminal punctuation and of empty-line endings."""
    space_idx = np.flatnonzero(data[1:] <= ord(" ")) + 1
    prev_byte = data[space_idx - 1]
    second_prev_byte = data.take(space_idx - 2, mode="clip")
    prev_ignoring_cr = np.where(prev_byte == ord("\r"), second_prev_byte, prev_byte)
    is_empty_line = (data[space_idx] == ord("\n")) & (prev_ignoring_cr == ord("\n"))
    return space_idx[np.isin(prev_byte, list(b".!?")) | is_empty_line]


def _find_phrase_positions(
    tokens: np.ndarray, doc_offsets: np.ndarray, phrases: list[tuple[str, list[int]]]
) -> pa.ListArray:
    starts, labels = np.empty(0, np.int64), []
    for label, phrase in phrases:
        positions = np.flatnonzero(tokens == phrase[0])
        positions = positions[
            positions + len(phrase)
            <= doc_offsets[arrays.find_parent_indices(positions, doc_offsets) + 1]
        ]
        for offset, token in enumerate(phrase):
            positions = positions[tokens[positions + offset] == token]
        starts = np.concatenate([starts, positions])
        labels = labels + [label] * len(positions)
    order = np.argsort(starts, kind="stable")
    doc_idx = arrays.find_parent_indices(starts[order], doc_offsets)
    matches = arrays.to_struct_array(
        start=starts[order] - doc_offsets[doc_idx],
        label=pa.array(labels, pa.string()).take(order),
    )
    return arrays.lists(
        matches, arrays.parent_indices_to_offsets(doc_idx, len(doc_offsets) - 1)
    )


def _build_token_sets(
    tokens: np.ndarray, doc_offsets: np.ndarray, sentence_offsets: np.ndarray
) -> pa.ListArray:
    sentence_starts = np.repeat(sentence_offsets[:-1], np.diff(sentence_offsets))
    packed_pairs = np.sort((sentence_starts << 32 | tokens)[tokens >= 0])
    packed_pairs = packed_pairs[arrays.find_run_offsets(packed_pairs)[:-1]]
    set_offsets = arrays.find_run_offsets(packed_pairs >> 32)
    sentence_starts = packed_pairs[set_offsets[:-1]] >> 32
    doc_idx = arrays.find_parent_indices(sentence_starts, doc_offsets)
    entries = arrays.to_struct_array(
        first_word=sentence_starts - doc_offsets[doc_idx],
        tokens=arrays.lists(packed_pairs.astype(np.int32), set_offsets),
    )
    return arrays.lists(
        entries, arrays.parent_indices_to_offsets(doc_idx, len(doc_offsets) - 1)
    )
