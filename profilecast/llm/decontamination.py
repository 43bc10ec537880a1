"""Detect benchmark contamination: passages of benchmark items that appear in a corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
)

from profilecast.llm.corpus import TERMS
from profilecast.llm.positional_index import PositionalIndex
from profilecast.operators.relational import salted_lookup_join
from profilecast.sources.storage import Folder, materialize

_DOCUMENT_KEY = ["segment", "row"]


def find_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Search documents, or a prebuilt index, for every benchmark n-gram of ``window`` words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` yields
    a single window, and a null or empty item yields none. A match may contain up to ``slop`` extra
    words, which also count as matched.

    Returns one row per input document, regardless of its ID: ``doc_id``, ``n_words`` (0 for null
    text), ``n_hit`` (the number of words covered by a match) and ``item_ids`` (the matched items,
    as distinct sorted strings). Items with a null ID count towards ``n_hit`` but are not listed.
    """
    if isinstance(corpus, DataFrame):
        corpus = PositionalIndex.build(
            corpus, Folder.scratch(corpus.sparkSession, "index").root
        )
    windows = extract_benchmark_windows(benchmark, window)

    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    added_coverage = col("end") - greatest("start", F.max("end").over(preceding_rows))
    hits = materialize(
        corpus.search(windows, slop)
        .withColumn("newly_hit", greatest(added_coverage, lit(0)))
        .groupBy(_DOCUMENT_KEY)
        .agg(F.sum("newly_hit").alias("n_hit"), collect_set("phrase").alias("phrases")),
        "hits",
    )
    matched_phrases = hits.select(
        *_DOCUMENT_KEY, "n_hit", explode("phrases").alias("phrase")
    )
    matched_items = (
        salted_lookup_join(matched_phrases, windows, "phrase", spread_by="segment")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.max("n_hit").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    return (
        corpus.documents()
        .join(matched_items, _DOCUMENT_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )
    )


def extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` pairs from a sliding window over each item's words."""
    if window < 1:
        raise ValueError("a window has at least one word")
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        benchmark.select(
            col("item_id").cast("string"), TERMS.words(col("text")).alias("words")
        )
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            "item_id",
            array_join(F.slice("words", "start", window), " ").alias("phrase"),
        )
        .distinct()
    )
