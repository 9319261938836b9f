"""Parse HTML into leaf text blocks and build a feature vector from each block's tag path and words.

A *path* is a bitmask of features: the tags enclosing a block and the words in their ``class``, ``id`` and
``role`` attributes. An element hidden by an attribute or inline style is treated as having the class "hidden".
Like a browser, the parser tolerates malformed markup such as unclosed tags.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from supplytrace.llm.arrays import unpack_binary_array, mix64, lengths_to_segment_ids

# Inline tags do not split a block. Void tags have no content.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
# Tags whose content is never rendered as text.
NON_RENDERED_TAGS = (
    "script style title noscript template textarea select iframe svg".split()
)
# Tags implicitly closed by the next start tag of the same name.
OPTIONAL_END_TAGS = frozenset("li dd dt td th tr".split())
# Maps ARIA roles to their equivalent HTML tags.
ROLE_TAGS = {
    "alertdialog": "dialog",
    "button": "button",
    "dialog": "dialog",
    "form": "form",
    "menubar": "nav",
}

# Tags and attribute keywords that identify article content and boilerplate.
STORY_MARKERS = "article main .article .entry .post .story".split()
ARTICLE_MARKERS = [*STORY_MARKERS, ".content", ".main"]
HEADER_MARKERS = "header .header".split()
BOILERPLATE_MARKERS = (
    "aside button dialog footer form label nav .ad .ads .advert .advertisement .alert .banner .breadcrumb "
    ".breadcrumbs .comment .comments .complementary .consent .contentinfo .cookie .cookies .copyright .discussion "
    ".foot .footer .gdpr .hidden .login .masthead .menu .modal .nav .navbar .navigation .newsletter .notice .pager "
    ".pagination .popup .promo .related .replies .reply .search .share .side .sidebar .signup .social .sponsor "
    ".sponsored .subscribe .toolbar .topbar .widget"
).split()
STRUCTURAL_TAGS = "blockquote dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section table td th tr ul".split()

FEATURES = {
    name: 1 << bit
    for bit, name in enumerate(
        ARTICLE_MARKERS + HEADER_MARKERS + BOILERPLATE_MARKERS + STRUCTURAL_TAGS
    )
}
PATH_BYTES = -(-len(FEATURES) // 8)
WORD_BUCKETS = 32
VECTOR_SIZE = 8 * PATH_BYTES + WORD_BUCKETS + 4

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_TOKEN_RE = re.compile(
    rf"""([^<]++|<(?![a-z/!?]))
    |<({"|".join(NON_RENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\s*+>|\Z))
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |<!--.*?(?:-->|\Z)
    |<[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
# Class names such as "has-sidebar" describe a layout or a topic, not the element itself.
_MODIFIER_RE = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PAIR_HASHES = (mix64(np.arange(1 << 16, dtype=np.uint64)) >> 56).astype(np.uint8)


def path_of(names: Iterable[str]) -> int:
    """Encode feature names as a path bitmask, ignoring unknown names."""
    return sum({FEATURES.get(name, 0) for name in names})


ARTICLE, HEADER, SURROUNDING = map(
    path_of, (ARTICLE_MARKERS, HEADER_MARKERS, BOILERPLATE_MARKERS)
)
# Whole pages are often wrapped in a form or an element named after a sidebar. These tags clear such inherited markers.
OVERRIDDEN_FEATURES = {"main": SURROUNDING | HEADER, "article": path_of(["form"])}


class Block(NamedTuple):
    """A leaf block's plain text, path bitmask, nesting depth and link density (fraction of text inside links)."""

    text: str
    path: int
    depth: int
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with HTML entities decoded and whitespace collapsed."""
    blocks = []
    text_parts = []
    link_chars = 0
    in_link = False
    stack = _OpenElementStack()
    for text, _, closing_slash, tag, attributes in [
        *_TOKEN_RE.findall(html),
        ("", "", "/", "html", ""),
    ]:
        if text:
            text_parts.append(text)
            link_chars += in_link * len(text)
        elif (tag := tag.lower()) == "a":
            in_link = not closing_slash
        elif tag == "br":
            text_parts.append(" ")
        elif tag and tag not in INLINE_TAGS:
            if text_parts and (
                plain_text := " ".join("".join(map(unescape, text_parts)).split())
            ):
                blocks.append(
                    Block(
                        plain_text,
                        stack.paths[-1],
                        len(stack.tags),
                        link_chars / sum(map(len, text_parts)),
                    )
                )
            text_parts, link_chars = [], 0
            if closing_slash:
                stack.close(tag)
                in_link = False
            elif tag not in VOID_TAGS:
                stack.open(tag, attributes)
    return blocks


class _OpenElementStack:
    """Stack of currently open elements and their path bitmasks, outermost first."""

    def __init__(self):
        self.tags = [""]
        self.paths = [0]
        self._counts = Counter()

    def open(self, tag: str, attributes: str) -> None:
        for unclosed_tag in ("p", tag if tag in OPTIONAL_END_TAGS else "head"):
            if self.tags[-1] == unclosed_tag:
                self.close(unclosed_tag)
        self.tags.append(tag)
        self.paths.append(
            self.paths[-1] & ~OVERRIDDEN_FEATURES.get(tag, 0)
            | _encode_element_path(tag, attributes)
        )
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        target_count = self._counts[tag] - 1
        while self._counts[tag] > target_count >= 0:
            self._counts[self.tags.pop()] -= 1
            self.paths.pop()


@lru_cache(maxsize=4096)
def _encode_element_path(tag: str, attributes: str) -> int:
    if tag in ("html", "body", "main"):
        return path_of([tag])
    attribute_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = _MODIFIER_RE.sub(
        "", " ".join(attribute_values.get(name, "") for name in ("class", "id", "role"))
    )
    if "hidden" in attribute_values or _HIDDEN_STYLE_RE.search(
        attribute_values.get("style", "")
    ):
        names += " hidden"
    effective_tag = ROLE_TAGS.get(attribute_values.get("role", "").lower(), tag)
    return path_of(
        [effective_tag, *(f".{word.lower()}" for word in _NAME_WORD_RE.findall(names))]
    )


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Encode each block as its path bits, a normalized hashed bag of words and four structural features."""
    if not blocks:
        return np.empty((0, VECTOR_SIZE), np.float32)
    texts, paths, depths, link_densities = zip(*blocks)
    path_bytes = np.frombuffer(
        b"".join(path.to_bytes(PATH_BYTES) for path in paths), np.uint8
    )

    data, offsets = unpack_binary_array(
        pa.array([f" {text}" for text in texts], pa.large_string())
    )
    word_starts = np.flatnonzero(data == ord(" "))
    hashes = np.add.reduceat(
        _PAIR_HASHES[data[:-1].astype(np.uint16) << 8 | data[1:]],
        word_starts,
        dtype=np.uint8,
    )
    word_counts = np.diff(np.searchsorted(word_starts, offsets))
    bucket_counts = np.bincount(
        lengths_to_segment_ids(word_counts) * WORD_BUCKETS + hashes % WORD_BUCKETS,
        minlength=len(blocks) * WORD_BUCKETS,
    )

    ends_sentence = np.isin(data[offsets[1:] - 1], list(b".!?"))
    feature_columns = (
        np.unpackbits(path_bytes).reshape(len(blocks), -1),
        bucket_counts.reshape(len(blocks), -1) / word_counts[:, None],
        np.column_stack(
            (np.log(word_counts) / 3, link_densities, np.log(depths) / 2, ends_sentence)
        ),
    )
    return np.hstack(feature_columns, dtype=np.float32)
