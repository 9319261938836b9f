"""Generate labelled block sequences for the article model without manual annotation.

Labels are derived from each page's markup. Sampled paragraphs are also placed in synthetic layouts, so that
training covers comments, notices and sidebars even if the sample has none. Markers are then dropped from some
examples, forcing the model to also learn from a block's words and its position in the page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import escape
from random import Random
from typing import NamedTuple

from supplytrace.llm.html_blocks import (
    ARTICLE,
    ARTICLE_MARKERS,
    HEADER,
    HEADER_MARKERS,
    STRUCTURAL_TAGS,
    STORY_MARKERS,
    SURROUNDING,
    BOILERPLATE_MARKERS,
    Block,
    path_of,
    parse_blocks,
)

# Longer pages are truncated to their first and last blocks for training.
BLOCKS_PER_EXAMPLE = 48
# Bitmasks of the markers to drop. One is sampled uniformly per example.
MARKER_DROPOUT_MASKS = (0, 0, ARTICLE, ARTICLE | HEADER | SURROUNDING)
# Number of additional content-only pages per synthetic layout.
BARE_LAYOUT_RATE = 0.2
PHRASE_WORDS = 10
TEXT_TAGS = path_of(set(STRUCTURAL_TAGS) - {"div", "section"})


class Example(NamedTuple):
    """The blocks of one page, with labels indicating which belong to its article."""

    blocks: list[Block]
    labels: list[bool]


def is_marked_as_article(path: int) -> bool:
    """Return whether a path marks article content. Headers count only inside a story, where they hold the title."""
    is_page_header = path & HEADER and not path & path_of(STORY_MARKERS)
    return bool(path & ARTICLE) and not path & SURROUNDING and not is_page_header


def generate_training_examples(
    pages: Sequence[Sequence[Block]], num_layouts: int, rng: Random
) -> Iterator[Example]:
    """Yield examples from pages with usable markers and ``num_layouts`` synthetic layouts of all pages' text."""
    texts = [block.text for blocks in pages for block in blocks]
    if not texts:
        return
    generator = _LayoutGenerator(texts, rng)
    for blocks in (
        *pages,
        *(parse_blocks(generator.page()) for _ in range(num_layouts)),
    ):
        half = BLOCKS_PER_EXAMPLE // 2
        blocks = [*blocks[:half], *blocks[half:][-half:]]
        labels = [is_marked_as_article(block.path) for block in blocks]
        if any(labels):
            yield _drop_markers(
                Example(blocks, labels), rng.choice(MARKER_DROPOUT_MASKS)
            )
        elif all(block.path & (SURROUNDING | HEADER) for block in blocks):
            yield Example(blocks, labels)
    for blocks in (
        parse_blocks(generator.bare_page())
        for _ in range(int(num_layouts * BARE_LAYOUT_RATE))
    ):
        yield Example(blocks, [True] * len(blocks))


def _drop_markers(example: Example, marker_mask: int) -> Example:
    """Clear the markers in ``marker_mask`` and drop boilerplate that becomes indistinguishable from article text."""
    labelled_blocks = [
        (block._replace(path=block.path & ~marker_mask), label)
        for block, label in zip(*example, strict=True)
        if label
        or not marker_mask & SURROUNDING
        or block.link_share > 0.5
        or _is_short_untagged_text(block)
    ]
    return Example(*map(list, zip(*labelled_blocks, strict=True)))


def _is_short_untagged_text(block: Block) -> bool:
    return block.text.count(" ") < PHRASE_WORDS and not block.path & TEXT_TAGS


class _LayoutGenerator:
    """Generates synthetic HTML pages with random layouts."""

    def __init__(self, texts: Sequence[str], rng: Random):
        self._texts, self._random = texts, rng

    def page(self) -> str:
        banner = self._maybe(
            0.4, self._marked(HEADER_MARKERS, self._element("h1 div p", self._phrase()))
        )
        article = self._maybe(0.97, self._marked(ARTICLE_MARKERS, self._article()))
        main_section = self._surroundings(0, 1) + article + self._surroundings(0, 2)
        if self._random.random() < 0.3:
            main_section = self._marked(ARTICLE_MARKERS, main_section)
        body = (
            banner + self._surroundings(0, 2) + main_section + self._surroundings(0, 2)
        )
        return self._maybe(0.8, "<html><body>") + self._wrapped(
            self._maybe(0.95, body) or article
        )

    def bare_page(self) -> str:
        title = self._maybe(0.4, self._element("h1 h2", self._phrase()))
        structured_html = self._maybe(
            0.7, title + "".join(self._content() for _ in self._times(1, 4))
        )
        untagged_text = self._random.choice((self._paragraph(), self._phrase()))
        return self._maybe(0.5, "<html><body>") + self._wrapped(
            structured_html or untagged_text
        )

    def _article(self) -> str:
        title = self._element("h1 h1 h2", self._phrase())
        parts = [
            self._content() for _ in range(self._random.choice((0, 1, 1, 2, 4, 6, 10)))
        ]
        parts.insert(
            self._random.randint(0, len(parts)),
            self._maybe(0.4, self._surroundings(1, 1)),
        )
        body = self._wrapped("".join(parts)) + self._maybe(
            0.2, self._surroundings(1, 1)
        )
        if self._random.random() < 0.15:
            return self._marked(
                STORY_MARKERS, self._marked(HEADER_MARKERS, title) + body
            )
        return self._maybe(0.85, title) + body

    def _content(self) -> str:
        random_value = self._random.random()
        if random_value < 0.7:
            return self._element(
                "p p p p p div blockquote pre",
                self._paragraph() + self._maybe(0.1, self._link()),
            )
        if random_value < 0.85:
            return self._element("h2 h2 h3 h4 h5 h6 p", self._phrase())
        parent_tags, child_tags = self._random.choice(
            (
                ("ul ol", "li"),
                ("ul", "li"),
                ("dl", "dt dd"),
                ("tr", "td td th"),
                ("figure", "figcaption"),
            )
        )
        items = self._element(
            parent_tags,
            "".join(
                self._element(child_tags, self._phrase()) for _ in self._times(1, 3)
            ),
        )
        return self._element("table", items) if parent_tags == "tr" else items

    def _surroundings(self, min_count: int, max_count: int) -> str:
        fillers = (
            self._wrapped(self._filler()) for _ in self._times(min_count, max_count)
        )
        return "".join(self._marked(BOILERPLATE_MARKERS, filler) for filler in fillers)

    def _filler(self) -> str:
        random_value = self._random.random()
        heading = self._maybe(0.3, self._element("h2 h3 h4", self._phrase()))
        if random_value < 0.3:
            return heading + self._element(
                "ul ol", "".join(f"<li>{self._link()}" for _ in self._times(2, 5))
            )
        if random_value < 0.7:
            return self._random.choice(
                (
                    self._phrase(),
                    self._phrase() + self._link(),
                    self._link(),
                    self._paragraph(),
                )
            )
        return heading + "".join(self._content() for _ in self._times(1, 3))

    def _marked(self, markers: Sequence[str], inner_html: str) -> str:
        use_tag = self._random.random() < 0.3
        marker = self._random.choice(
            [marker for marker in markers if marker.startswith(".") != use_tag]
        )
        if use_tag:
            return self._element(marker, inner_html)
        return self._element(
            "div div section" if "<" in inner_html else "div div p",
            inner_html,
            f' class="{marker[1:]}"',
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._maybe(0.3, self._element("div div section", inner_html)) or inner_html
        )

    def _element(self, tag_choices: str, inner_html: str, attributes: str = "") -> str:
        tag = self._random.choice(tag_choices.split())
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _paragraph(self) -> str:
        return escape(self._random.choice(self._texts))

    def _phrase(self, max_words: int = PHRASE_WORDS) -> str:
        return " ".join(
            self._paragraph().split(maxsplit=max_words)[
                : self._random.randint(1, max_words)
            ]
        )

    def _link(self) -> str:
        return f" <a>{self._phrase(4)}</a>"

    def _maybe(self, probability: float, fragment: str) -> str:
        return fragment if self._random.random() < probability else ""

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))
