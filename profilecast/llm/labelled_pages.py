"""Generate labelled training pages for the content extractor from an unlabelled crawl.

Pages that mark their article with semantic tags are labelled from that markup. To cover sites that
do not, crawled text is also rendered into varied synthetic layouts whose labels are known by
construction. Some layouts have no semantic markup, so the model learns to use text features.
"""

import math
import random
from collections.abc import Iterable, Iterator
from functools import partial
from html import escape
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from profilecast.llm import arrays
from profilecast.llm.html_blocks import (
    ARTICLE,
    CONTENT_NAMES,
    BOILERPLATE_NAMES,
    extract_leaf_blocks,
    infer_markup_roles,
)
from profilecast.sources.storage import materialize

_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "labels": pa.list_(pa.bool_())})
_PAGES_PER_TASK = 32


def label_pages(
    pages: DataFrame, max_pages: int = 256, n_layouts: int = 1536
) -> DataFrame:
    """Return ``html`` and ``labels``, with one label per leaf block (true for article content).

    The output is built from a deterministic sample of at most ``max_pages`` pages, plus about
    ``n_layouts`` synthetic pages generated from their text.
    """
    sample = materialize(
        bounded_sample(pages.select("page_id", "html"), max_pages), "pages"
    )
    layouts_per_page = math.ceil(n_layouts / max(sample.count(), 1))
    repartitioned = sample.repartition(
        math.ceil(max_pages / _PAGES_PER_TASK), "page_id"
    )
    return repartitioned.mapInArrow(
        partial(_label_batches, layouts_per_page), from_arrow_schema(_LABELLED_SCHEMA)
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by content hash, prefiltering before any shuffle."""
    row_hash = xxhash64(*df.columns)
    candidates = df.where(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(row_hash).limit(max_rows)


def _label_batches(
    n_layouts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in arrays.to_strings(batch["html"]):
            yield pa.RecordBatch.from_pylist(
                list(_generate_examples(html, n_layouts)), _LABELLED_SCHEMA
            )


def _generate_examples(html: str, n_layouts: int) -> Iterator[dict]:
    leaves = extract_leaf_blocks(html)
    labels = [role == ARTICLE for role in infer_markup_roles(leaves)]
    if any(labels):
        yield {"html": html, "labels": labels}
        leaves = compress(leaves, labels)
    paragraphs = [leaf.text for leaf in leaves if 2 * leaf.link_chars < len(leaf.text)]
    for i in range(n_layouts if paragraphs else 0):
        parts = _SyntheticLayout(paragraphs, random.Random(f"{i} {html}")).page()
        labels = [
            is_article for part, is_article in parts for _ in extract_leaf_blocks(part)
        ]
        yield {"html": "".join(part for part, _ in parts), "labels": labels}


class _SyntheticLayout:
    """A random page layout that surrounds an article with typical site boilerplate."""

    def __init__(self, paragraphs: list[str], rng: random.Random):
        self._prose, self._chance = paragraphs, rng
        self._style = rng.choice(["tags", "tags", "names", "bare"])

    def page(self) -> list[tuple[str, bool]]:
        """Generate a page as a list of ``(html_fragment, is_article)`` pairs."""
        rng = self._chance
        opening, closing = self._container(
            ["article", "article", "main"], CONTENT_NAMES
        )
        if rng.random() < 0.15:
            opening, closing = "<div>", "</div>"
        is_marked = opening not in ("<div>", "<section>")
        has_title = rng.random() < 0.9
        article = [(f"<h1>{self._words(9)}</h1>", True)] * has_title
        for _ in range(rng.choice([1, 2, 3, 5, 8, 12])):
            article.append((self._article_block(), True))
            if self._style != "bare" and rng.random() < 0.2:
                article.append((self._furniture(), False))
        wrapper = rng.choice(
            ["<html><body>", "<body><div>", "<body>", "", "<table><tr><td>"]
        )
        if opening == "<article>" and rng.random() < 0.4:
            teaser = (
                f"<article><h3>{self._link()}</h3><p>{self._paragraph()}</p></article>"
            )
            wrapper += "<main>"
            closing = (
                rng.choice([teaser + closing, closing + teaser])
                if has_title
                else closing
            )
        elif opening == "<main>" and has_title and rng.random() < 0.3:
            closing = f"<article>{self._words(1)}</article>{closing}"
        before, after = (
            "".join(
                self._furniture(may_be_unnamed=is_marked)
                for _ in range(rng.randint(0, 3))
            )
            for _ in range(2)
        )
        return [(wrapper + before + opening, False), *article, (closing + after, False)]

    def _article_block(self) -> str:
        rare_blocks = [
            f"<h2>{self._words(6)}</h2>",
            f"<h3>{self._words(6)}</h3>",
            f"<div>{self._paragraph()}</div>",
            f"<p>{self._words(20)} {self._link()} {self._paragraph()}</p>",
            f"<blockquote><p>{self._paragraph()}</p></blockquote>",
            f"<section><p>{self._paragraph()}</p></section>",
            f"<pre>{self._words(30)}</pre>",
            f"<figure><figcaption>{self._words(10)}</figcaption></figure>",
            f"<ul><li>{self._words(12)}<li>{self._words(12)}</ul>",
            f"<ol><li>{self._words(3)}<li>{self._words(12)}</ol>",
            f"<table><tr><th>{self._words(2)}<td>{self._words(4)}</table>",
        ]
        if self._style != "bare":
            rare_blocks += [
                f"<p>{self._link()}</p>",
                f"<ul><li>{self._link()}<li>{self._link()}</ul>",
            ]
        if self._chance.random() < 0.35:
            return self._chance.choice(rare_blocks)
        return f"<p>{self._paragraph()}</p>"

    def _furniture(self, may_be_unnamed: bool = False) -> str:
        """Generate random boilerplate: a menu, notice, ad, teaser, form, footer or user comment."""
        links = [self._link() for _ in range(self._chance.randint(2, 5))]
        choices = [
            f"<ul><li>{'<li>'.join(links)}</ul>",
            " | ".join(links),
            self._words(15),
            f"&copy; {self._words(8)}",
            f"<p>{self._words(15)} {links[0]}</p>",
            f"<h3>{self._words(3)}</h3><ul><li>{'<li>'.join(links)}</ul>",
            f"<form><label>{self._words(4)}</label><button>{self._words(2)}</button></form>",
        ]
        if self._style == "bare":
            wrapper = self._chance.choice(
                ["<div>{}</div>", "<center>{}</center>", "<td>{}</td>"]
            )
            return wrapper.format(self._chance.choice(choices))
        choices += [
            f"<h1>{self._words(4)}</h1>",
            f"<p>{self._paragraph()}</p><p>{self._paragraph()}</p>",
            f"<h2>{self._words(2)}</h2><div>{links[0]}<p>{self._paragraph()}</p></div>",
        ]
        if may_be_unnamed and self._chance.random() < 0.3:
            return f"<div>{self._chance.choice(choices)}</div>"
        choices.append(f"<article><p>{self._paragraph()}</p></article>")
        opening, closing = self._container(
            ["aside", "footer", "header", "nav"], BOILERPLATE_NAMES
        )
        return opening + self._chance.choice(choices) + closing

    def _container(
        self, tags: list[str], class_names: tuple[str, ...]
    ) -> tuple[str, str]:
        if self._style == "tags" and self._chance.random() < 0.8:
            tag, class_attr = self._chance.choice(tags), ""
        else:
            tag = self._chance.choice(["div", "div", "div", "section"])
            class_attr = f' class="{self._chance.choice(class_names)}"' * (
                self._style != "bare"
            )
        return f"<{tag}{class_attr}>", f"</{tag}>"

    def _paragraph(self) -> str:
        return escape(self._chance.choice(self._prose))

    def _words(self, max_words: int) -> str:
        count = self._chance.randint(1, max_words)
        return " ".join(self._paragraph().rsplit(" ", count)[-count:])

    def _link(self) -> str:
        return f'<a href="/">{self._words(3)}</a>'
