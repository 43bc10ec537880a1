"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents."""

from pyspark.sql import DataFrame, SparkSession

from profilecast.llm import stages
from profilecast.llm.corpus import read_table
from profilecast.sources.storage import Folder

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("sentencepiece_encoding", stages.tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to ``<output_dir>/<stage>``, which the next stage reads.
    ``output_dir`` defaults to a new shared folder. Existing output is never overwritten.
    """
    folder = Folder.at(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(folder.path(name))
        docs = folder.read(name)
    return docs
