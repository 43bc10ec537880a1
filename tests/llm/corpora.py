"""Small test corpora covering edge cases. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba be ko ku mi mo na ré sü ta ti vo".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "block key count row spans kept carried identity n_words a.b".split()
)


def generate_prose(seed, n_words):
    """Generate text that passes the quality rules. Different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and"])
            if pos % 6 == 2
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for pos in range(n_words)
    ]
    lines = [" ".join(words[start : start + 15]) for start in range(0, n_words, 15)]
    return "\n".join(line.capitalize() + "." for line in lines)


PASSAGE = generate_prose("passage", 60)
BENCHMARK_ITEMS = [
    (1, generate_prose("item 1", 30)),
    (10, generate_prose("item 1", 30)),
    (2, "Quixotic, ZEPHYR!"),
    (2, "Quixotic, ZEPHYR!"),
    (3, generate_prose("item 3", 10)),
    (4, None),
    (5, " ... "),
    (None, "unnamed item here"),
]
EDGE_CASE_DOCS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c "),
    (3, "one"),
    (4, "Two  WORDS"),
    (5, generate_prose(5, 200)),
    (6, generate_prose(5, 200)),
    (7, generate_prose(7, 400)),
    (8, generate_prose(7, 400).upper() + " tail"),
    (9, f"{generate_prose(9, 80)} {PASSAGE} {generate_prose(90, 70)}"),
    (10, f"{PASSAGE}\n{generate_prose(10, 150)}"),
    (
        11,
        f"{generate_prose(11, 40)} {generate_prose(110, 200)} {generate_prose(11, 40)}",
    ),
    (12, "é" * 3000),
    (13, "ha " * 2000),
    (14, "è" + "é" * 40 + "ê"),
    (15, generate_prose(15, 30_000)),
    (16, generate_prose(15, 30_000) + " changed ending"),
    (17, "漢字 😀 İstanbul x  　 y\x00z \x1c\x85 ▁marked▁ ▁ it's  <|endoftext|> <s>  "),
    (
        18,
        f"{generate_prose(18, 90)} {generate_prose('item 1', 30).upper()} quixotic zephyr",
    ),
    (
        19,
        f"{generate_prose(19, 90)}\nAll rights reserved. Licensed under CC BY-NC 4.0. cc",
    ),
    (20, f"by {generate_prose(20, 70)} unnamed item here quixotic"),
    (21, "zephyr 12345 #### $$$ | | <a> & %\n" * 30),
    (22, generate_prose(22, 100)),
    (22, generate_prose(22, 100)),
    (22, generate_prose(220, 100)),
    (None, generate_prose("no id", 100)),
    (None, generate_prose(5, 200)),
    (-(2**62), generate_prose("lowest id", 60)),
    (2**62, generate_prose("lowest id", 60)[:170]),
]


def create_docs_df(spark, docs, n_partitions=3):
    table = pa.table(_to_arrow_columns(docs, "doc_id"))
    return spark.createDataFrame(table).repartition(n_partitions)


def write_corpus(folder, docs, items):
    """Write the ``documents`` (with extra columns), ``benchmark`` and ``pages`` tables."""
    texts = [text for _, text in docs]
    extra_cols = {
        "lang": pa.array(
            [["en", "fr", None][n % 3] for n in range(len(docs))], pa.string()
        ),
        "source": pa.array(
            [[None, "web"][n % 2] for n in range(len(docs))], pa.string()
        ),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        **{
            name: pa.array(range(len(docs)), pa.int32())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    pq.write_table(
        pa.table(_to_arrow_columns(docs, "doc_id") | extra_cols),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table(_to_arrow_columns(items, "item_id")), folder / "benchmark.parquet"
    )
    html = pa.array(
        [text and f"<nav>menu</nav><article>{text}" for text in texts], pa.string()
    )
    pages = (
        _to_arrow_columns(docs, "page_id")
        | extra_cols
        | {"url": extra_cols["source"], "html": html}
    )
    pq.write_table(pa.table(pages), folder / "pages.parquet")
    return str(folder)


def read_id_text_pairs(folder, table_name="documents"):
    """Read ``(id, text)`` pairs from the first two columns of a table."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def _to_arrow_columns(pairs, id_col):
    return {
        id_col: pa.array([pair[0] for pair in pairs], pa.int64()),
        "text": pa.array([pair[1] for pair in pairs], pa.string()),
    }
