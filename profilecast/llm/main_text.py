"""Extract the main text of HTML pages by labelling leaf blocks with a conditional random field."""

from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from profilecast.llm import arrays
from profilecast.llm.crf import LinearChainCrf
from profilecast.llm.html_blocks import extract_leaf_blocks, extract_leaf_features
from profilecast.llm.labelled_pages import bounded_sample
from profilecast.sources.storage import materialize

_CHAIN_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)
# Maximum training chain length. Longer pages are split into multiple chains.
_BLOCKS_PER_CHAIN = 64
_SLICE_BYTES = 2 << 20


def train_extractor(
    labelled_pages: DataFrame, max_chains: int = 2000
) -> LinearChainCrf:
    """Train a CRF on pages with ``html`` and ``labels`` columns (one label per leaf block).

    Pages are parsed in Spark, and the model is fitted on a deterministic sample of at most
    ``max_chains`` chains of up to 64 blocks. Rows with a null in either column are dropped. A model
    trained on empty input extracts no text.
    """
    chains = labelled_pages.select("html", "labels").dropna()
    chains = materialize(
        chains.mapInArrow(_build_training_chains, from_arrow_schema(_CHAIN_SCHEMA)),
        "chains",
    )
    sample = bounded_sample(chains, max_chains).toArrow()
    return LinearChainCrf.fit(
        arrays.combine_chunks(sample["features"]),
        arrays.combine_chunks(sample["labels"]),
    )


def extract_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of the blocks labelled as main content.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Each page is decoded as one chain, regardless of length. Null or empty
    ``html`` yields an empty string. Rows are processed independently, so other nulls and duplicate
    rows are preserved. Extra columns are ignored.
    """

    def extract_page_text(html: str) -> str:
        leaves = extract_leaf_blocks(html)
        return " ".join(
            leaf.text
            for leaf in compress(leaves, model.decode(extract_leaf_features(leaves)))
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES, "html"):
            texts = pa.array(
                map(extract_page_text, arrays.to_strings(batch["html"])), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages.select(
        "page_id", col("url").cast("string"), col("html").cast("string")
    )
    return html_df.mapInArrow(
        process_batches, html_df.withColumnRenamed("html", "text").schema
    )


def _build_training_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, _SLICE_BYTES, "html"):
        chains = []
        for html, labels in zip(
            arrays.to_strings(batch["html"]), batch["labels"].to_pylist()
        ):
            features = extract_leaf_features(extract_leaf_blocks(html))
            if len(labels) != len(features) or None in labels:
                raise ValueError(
                    f"a page of {len(features)} blocks needs as many labels"
                )
            for start in range(0, len(labels), _BLOCKS_PER_CHAIN):
                chain_slice = slice(start, start + _BLOCKS_PER_CHAIN)
                chains.append(
                    {"features": features[chain_slice], "labels": labels[chain_slice]}
                )
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)
