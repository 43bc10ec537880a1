"""Corpus preparation stages, each a function of ``(spark, docs, data_dir)``.

Every stage except ``tokenize`` preserves its input columns, including extra columns of any name.
Nulls pass through unless a stage documents otherwise, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, size, when, xxhash64

from profilecast.llm.corpus import select_id_and_text, read_table, get_tokenizer_path
from profilecast.llm.decontamination import find_contamination
from profilecast.llm.maximal_repeats import remove_later_repeats
from profilecast.llm.quality import evaluate_quality
from profilecast.llm.sentence_pieces import SentencePieceTokenizer
from profilecast.llm.simhash import find_near_duplicate_groups
from profilecast.sources.storage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Null and empty texts fail as too short."""
    return evaluate_quality(docs, carry=docs.columns).filter("kept").select("carried.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Null ids rank last. Duplicate rows collapse to a single row, as do all texts with no words.
    """
    canonical_keys_df = (
        find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
        .filter("doc_id <=> component_id")
        .groupBy("group_key", "doc_id")
        .agg(concat_ws(" ", "doc_id", F.min("text_hash")).alias("identity"))
        .select("identity")
    )
    return (
        select_id_and_text(docs, docs.columns)
        .select(concat_ws(" ", "doc_id", xxhash64("text")).alias("identity"), "carried")
        .join(canonical_keys_df, "identity")
        .dropDuplicates(["identity"])
        .select("carried.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a smaller id.

    All rows are kept, even if their text becomes empty. ``n_chars`` is updated for modified texts.
    """
    passthrough_columns = [name for name in docs.columns if name != "text"]
    deduplicated_df = remove_later_repeats(
        docs, min_bytes=50, carry=passthrough_columns
    )
    columns = {name: col("carried")[name] for name in passthrough_columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("spans") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return deduplicated_df.select(*(columns[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with an item in the ``benchmark`` table.

    Rows with the same id, including null, count as one document and are dropped together.
    """
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    )
    # Materialize so Spark knows the size and can broadcast it if small, avoiding a text shuffle.
    contaminated_ids_df = materialize(
        contamination_df.filter("n_hit > 0").select("doc_id").distinct(), "leaked"
    )
    return docs.join(
        contaminated_ids_df,
        docs["doc_id"].eqNullSafe(contaminated_ids_df["doc_id"]),
        "left_anti",
    )


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return one row per document with its SentencePiece token ``ids`` (empty for a null text).

    ``ids_sha256`` is the checksum of the comma-separated decimal ids and ``decoded_sha256`` is the
    checksum of the decoded text, so downstream consumers can verify both encoding and decoding.
    """
    tokenizer = SentencePieceTokenizer.load(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return tokenizer.encode(docs, decode=True).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )
