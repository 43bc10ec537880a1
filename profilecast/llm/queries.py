"""Predefined reports, each applying one operator to a full table in ``data_dir``.

Reports return one row per document or page and replace large outputs with hashes, so two runs or
two versions of a corpus can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, expr, length, lit

from profilecast.llm.byte_bpe import ByteBpeEncoder
from profilecast.llm.corpus import read_table, get_tokenizer_path
from profilecast.llm.decontamination import find_contamination
from profilecast.llm.labelled_pages import label_pages
from profilecast.llm.language import identify_languages, train_language_profiles
from profilecast.llm.licenses import scan_licenses
from profilecast.llm.main_text import extract_main_text, train_extractor
from profilecast.llm.maximal_repeats import remove_later_repeats
from profilecast.llm.quality import BASE_RULES, evaluate_quality
from profilecast.llm.repeated_windows import remove_repeated_windows
from profilecast.llm.simhash import find_near_duplicate_groups
from profilecast.llm.stages import tokenize
from profilecast.llm.token_shards import TokenShards
from profilecast.sources.storage import Folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and spans removed from each document as repeated 35-word windows."""
    return remove_repeated_windows(read_table(spark, data_dir), window=35).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "size(spans) AS n_spans",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on a sample of the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_pages(pages)))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics and rule results, flagging short or repetitive text."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_id_output(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token id shards to ``path``, and read back each document's offset and checksum."""
    tokenizer = ByteBpeEncoder(
        spark, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    path = Folder.at(spark, path, "tokens").root
    shards = TokenShards.write(
        read_table(spark, data_dir), path, tokenizer.encode, end_id=0
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded text."""
    return tokenize(spark, read_table(spark, data_dir), data_dir, tokenizer_dir).drop(
        "ids"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as repeats (50+ bytes) of earlier documents."""
    return remove_later_repeats(read_table(spark, data_dir), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, data_dir)
    is_held_out = expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase matches and labels.

    The score is 1 if a phrase matches, otherwise the highest containment among matching templates,
    or 0 if there are none.
    """
    return scan_licenses(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrase_starts) AS BIGINT) AS n_base",
        "array_min(phrase_starts) AS first_word",
        "array_max(phrase_starts) AS last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "IF(size(phrase_starts) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that occurs in a benchmark item."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
