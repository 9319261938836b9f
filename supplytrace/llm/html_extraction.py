"""Extract article text from web pages, using :mod:`block_network` to classify each block in context."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supplytrace.llm.block_network import BlockNetwork
from supplytrace.llm.html_blocks import (
    VECTOR_SIZE,
    Block,
    vectorize_blocks,
    parse_blocks,
)
from supplytrace.llm.html_examples import generate_training_examples
from supplytrace.llm.rows import (
    OVERSAMPLING,
    draw,
    select,
    unwrap_rows,
    to_utf8_bytes,
    wrap_rows,
)
from supplytrace.llm.workers import map_column

MAX_SAMPLED_PAGE_SIZE = 1 << 18
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ArticleModel:
    """Classifies blocks as article content or boilerplate, such as menus, notices, ads, forms and comments."""

    network: BlockNetwork

    @classmethod
    def fit(
        cls,
        pages_df: DataFrame,
        html_column: str = "html",
        sample_size: int = 400,
        num_layouts: int = 2400,
        steps: int = 500,
    ) -> ArticleModel:
        """Train on the markup of sampled pages and ``num_layouts`` synthetic layouts (see :mod:`html_examples`).

        Sampling is content-based and limited to ``sample_size`` pages of up to ``MAX_SAMPLED_PAGE_SIZE`` bytes,
        which bounds the data collected to the driver. If there is no training text, the model keeps every block.
        """
        bodies_df = select(pages_df, body=to_utf8_bytes(html_column)).filter(
            F.length("body") <= MAX_SAMPLED_PAGE_SIZE
        )
        (distinct_count,) = bodies_df.agg(F.approx_count_distinct("body")).first()
        candidates_df = bodies_df.filter(
            draw("body") * distinct_count < OVERSAMPLING * sample_size
        ).distinct()
        sample = (
            candidates_df.orderBy(draw("body")).limit(sample_size).toArrow()["body"]
        )
        examples = generate_training_examples(
            _parse_pages(sample), num_layouts, Random(0)
        )
        examples = [
            (vectorize_blocks(blocks), np.array(labels))
            for blocks, labels in examples
            if blocks
        ]
        rng = np.random.default_rng(0)
        network = BlockNetwork.untrained(VECTOR_SIZE, rng)
        if examples:
            network.train(examples, steps, rng)
        return cls(network)

    def extract(self, pages_df: DataFrame, html_column: str = "html") -> DataFrame:
        """Add a ``text`` column containing the article's blocks in page order, joined by two newlines.

        The text is empty if the page is null or has no article. Each row is processed independently and in
        full, and malformed markup is parsed on a best-effort basis.
        """
        text = map_column(
            pages_df.sparkSession,
            self._articles,
            "string",
            to_utf8_bytes(html_column),
            size=CHUNK_BYTES,
        )
        return unwrap_rows(wrap_rows(pages_df, text=text), "text")

    def _articles(self, bodies: pa.Array) -> pa.Array:
        pages = _parse_pages(bodies)
        vectors = vectorize_blocks(list(chain.from_iterable(pages)))
        article_flags = iter(
            (
                self.network.probabilities(vectors, np.array(list(map(len, pages))))
                > 0.5
            ).tolist()
        )
        return pa.array(
            [
                "\n\n".join(block.text for block in blocks if next(article_flags))
                for blocks in pages
            ],
            pa.string(),
        )


def _parse_pages(bodies: pa.Array | pa.ChunkedArray) -> list[list[Block]]:
    return [parse_blocks(body.decode(errors="replace")) for body in bodies.to_pylist()]
