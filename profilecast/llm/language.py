"""Identify languages using rank-order profiles of character n-grams.

Follows Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). N-grams of one to three
characters are extracted from lowercased words padded with a space at both ends. They are packed
into integers, with 21 bits per code point.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from profilecast.llm import arrays
from profilecast.llm.corpus import select_id_and_text

UNDETERMINED = "und"

_CHAR_BITS = 21
_CHAR_MASK = (1 << _CHAR_BITS) - 1
_SPACE = ord(" ")
_CHARS_PER_CHUNK = 1 << 16
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or -1 if it is not among that
    language's top ``size`` n-grams.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its similarity score."""
        if not len(ranked_ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        ngram_idx = np.searchsorted(self.ngrams, ranked_ngrams).clip(
            max=len(self.ngrams) - 1
        )
        ranks = self.ranks[ngram_idx]
        in_profile = (ranks >= 0) & (self.ngrams[ngram_idx] == ranked_ngrams)[:, None]
        rank_diffs = np.abs(ranks - np.arange(len(ranked_ngrams))[:, None]).clip(
            max=self.size
        )
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(ranked_ngrams) * self.size
        )


def train_language_profiles(
    labelled_docs: DataFrame, profile_size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Build a profile of the ``profile_size`` most frequent n-grams in ``text`` for each ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then by code points. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    counts = (
        labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(
            partial(_count_by_language, _build_letter_mask()),
            "lang STRING, ngram BIGINT, n BIGINT",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "ngram"))
    top_ngrams = counts.withColumn("rank", rank).filter(col("rank") <= profile_size)
    top_ngrams = top_ngrams.limit(profile_size * max_languages + 1).toArrow()
    languages, lang_idx = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    ngrams, ngram_idx = np.unique(top_ngrams["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_idx, lang_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, profile_size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, top_k: int = 300
) -> DataFrame:
    """Predict each document's language from its ``top_k`` most frequent n-grams.

    Returns ``doc_id``, ``lang_pred`` and ``score``. The score is 1 if all ranks match and 0 if no
    n-gram is in the profile. Ties are broken alphabetically by language. Text that is null or has
    no letters gets ``und`` with score 0, as does all text if ``profiles`` is empty. Rows are
    classified independently, so null IDs and duplicates are preserved.
    """
    letter_mask = _build_letter_mask()

    def predict_language(text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text, letter_mask)
        return profiles.nearest(ngrams[np.argsort(-counts, kind="stable")[:top_k]])

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            languages, scores = zip(
                *map(predict_language, arrays.to_strings(batch["text"]))
            )
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": languages,
                "score": scores,
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        predict_batches, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def count_ngrams(text: str, letter_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
    padded = f" {text.lower()}  "
    chunk_counts = []
    for start in range(0, len(padded) - 2, _CHARS_PER_CHUNK):
        chars = np.frombuffer(
            padded[start : start + _CHARS_PER_CHUNK + 2].encode("utf-32-le"), "<u4"
        )
        chars = np.where(letter_mask[chars], chars, _SPACE).astype(np.int64)
        trigrams = (chars[:-2] << _CHAR_BITS | chars[1:-1]) << _CHAR_BITS | chars[2:]
        chunk_counts.append(np.unique(trigrams, return_counts=True))
    trigrams, counts = map(np.concatenate, zip(*chunk_counts))
    order = np.argsort(trigrams, kind="stable")

    # Unigrams and bigrams are prefixes of the sorted trigrams, so they are already sorted.
    trigrams, trigram_counts = _sum_sorted_counts(trigrams[order], counts[order])
    bigrams, bigram_counts = _sum_sorted_counts(trigrams >> _CHAR_BITS, trigram_counts)
    unigrams, unigram_counts = _sum_sorted_counts(bigrams >> _CHAR_BITS, bigram_counts)
    in_word = np.concatenate(
        [
            unigrams != _SPACE,
            bigrams != (_SPACE << _CHAR_BITS | _SPACE),
            (trigrams >> _CHAR_BITS & _CHAR_MASK) != _SPACE,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        ngrams[in_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[in_word],
    )


def _sum_sorted_counts(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_starts = arrays.find_run_offsets(sorted_keys)[:-1]
    return sorted_keys[run_starts], np.add.reduceat(counts, run_starts)


def _count_by_language(
    letter_mask: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        for lang in pc.unique(batch["lang"]):
            texts = arrays.to_strings(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            ngrams, n = count_ngrams(" ".join(texts), letter_mask)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(n)), "ngram": ngrams, "n": n}
            )


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
