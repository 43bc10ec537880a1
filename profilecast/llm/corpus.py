"""Corpus table helpers and word tokenization rules."""

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    translate,
)


@dataclass(frozen=True)
class WordRule:
    """Tokenization rule that splits on ``separators``, a regex class of ASCII characters."""

    separators: str
    lower_case: bool

    @property
    def pattern(self) -> str:
        return f"[^{self.separators}]+"

    def words(self, text: Column) -> Column:
        """Split ``text`` into words, treating null as empty. Lowercasing only affects A-Z."""
        if self.lower_case:
            text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return regexp_extract_all(coalesce(text, lit("")), lit(self.pattern), 0)


SPACED_WORDS = WordRule(r"\x20\x09-\x0D", lower_case=False)
LOWER_SPACED_WORDS = WordRule(r"\x20\x09-\x0D", lower_case=True)
# Matches runs of digits, letters and non-ASCII characters.
TERMS = WordRule(r"\x00-\x2F\x3A-\x60\x7B-\x7F", lower_case=True)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing any ``extra_cols`` into a ``carried`` struct."""
    extra_struct = struct(
        *(col("`" + name.replace("`", "``") + "`") for name in extra_cols)
    )
    return docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        *([extra_struct.alias("carried")] if extra_cols else []),
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
