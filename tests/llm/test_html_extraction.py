"""Tests for HTML block parsing and article extraction. All pages are synthetic."""

from random import Random

import pytest

from supplytrace.llm.html_blocks import parse_blocks
from supplytrace.llm.html_extraction import ArticleModel
from tests.comparing import collect_rows
from tests.llm.corpora import documents, generate_text

PAGE_SCHEMA = "page_id long, html string"

# Only the first layout appears in the training corpus.
PAGE_TEMPLATES = {
    "trained on": "<nav>{menu}</nav><div class=ad>{short}</div><article>{article}</article><footer>{short}</footer>",
    "blog": """<header><h1>{short}</h1>{menu}</header><main><article>{article}<div class="share-bar">{menu}</div>
        <section id="comments"><h3>{short}</h3><article><p>{long}</p></article></section></article>
        <aside><p>{long}</p></aside></main><form><label>{short}</label><button>{short}</button></form>""",
    "classes only": """<div id="cookieNotice"><p>{long}</p></div><div class="top-menu">{menu}</div>
        <div class="entry-content">{article}</div><div class="sidebar"><p>{long}</p></div>""",
    "unmarked article": "<div class=navbar>{menu}</div><div class=x1>{article}</div><div id=footer>{long}</div>",
    "wrapped in a form": "<form><div class=has-sidebar><article>{article}</article><aside>{long}</aside></div></form>",
    "hidden parts": """<div role="dialog"><p>{long}</p></div><article title="a hidden id=ad" style="overflow:hidden">
        {article}<div hidden>{long}</div><div style="color:red; DISPLAY: none"><p>{long}</p></div></article>""",
    "nothing else": "{article}",
    "no marks": "<div>{menu}</div><div>{article}</div><div>{menu}</div>",
}


def page(rng, layout, paragraphs=None):
    """Generate a page and return its HTML and expected article text."""
    blocks = [generate_text(rng, 6)] + [
        f"{generate_text(rng, rng.randint(8, 90))}." for _ in range(paragraphs or 5)
    ]
    body = PAGE_TEMPLATES[layout].format(
        article=f"<h1>{blocks[0]}</h1>"
        + "".join(f"<p>{block}" for block in blocks[1:]),
        menu=f"<ul>{''.join(f'<li><a href=/>{generate_text(rng, 1)}</a>' for _ in range(5))}</ul>",
        short=generate_text(rng, 4),
        long=f"{generate_text(rng, 40)}.",
    )
    return f"<html><head><title>{blocks[0]}</title></head><body>{body}", "\n\n".join(
        blocks
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</B>c<br>d\n\t e<p>f", ["a bc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x41;&eacute;&nbsp;1 < 2", ["<p> &amp; Aé 1 < 2"]),
        (
            '<SCRIPT>x="</p>"</script><style>p{}</style><!-- <p>no --><!DOCTYPE x>yes<script>cut',
            ["yes"],
        ),
        (
            '<div title="a>b" x=\'"\'>one</span></div></div>two<svg/>three<a href="',
            ["one", "twothree"],
        ),
        ("<div>" * 30_000 + "deep" + "</p>" * 30_000 + "<a " * 30_000, ["deep"]),
    ],
    ids=[
        "inline tags",
        "references",
        "unshown content",
        "broken markup",
        "deep nesting",
    ],
)
def test_parse_blocks_returns_visible_text(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


@pytest.fixture(scope="module")
def model(session):
    rng = Random(0)
    return ArticleModel.fit(
        documents(
            session,
            [(page_id, page(rng, "trained on")[0]) for page_id in range(60)],
            PAGE_SCHEMA,
        )
    )


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_articles_from_held_out_pages(session, model, layout):
    pages = [page(Random(seed), layout) for seed in range(100, 140)]
    actual = collect_rows(
        model.extract(documents(session, pages, "html string, wanted string")),
        "text",
        "wanted",
    )
    assert sum(text == expected for text, expected in actual) >= 0.95 * len(pages)


def test_returns_one_row_per_page_for_empty_duplicate_and_long_pages(session, model):
    html, article = page(Random(0), "trained on", paragraphs=3000)
    result_df = model.extract(
        documents(
            session,
            [(None, None), (1, ""), (2, "<p> </p>"), (3, html), (3, html)],
            PAGE_SCHEMA,
        )
    )
    assert collect_rows(result_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, article),
        (3, article),
    ]


def test_extracts_all_text_from_unstructured_pages(session, model):
    result_df = model.extract(
        documents(
            session, [(1, "Just some text"), (2, "<p>Just some text</p>")], PAGE_SCHEMA
        )
    )
    assert collect_rows(result_df, "text") == [("Just some text",)] * 2


def test_untrained_model_keeps_every_block(session):
    empty_df = documents(session, [], PAGE_SCHEMA)
    untrained_model = ArticleModel.fit(empty_df)
    assert untrained_model.extract(empty_df).isEmpty()
    assert collect_rows(
        untrained_model.extract(documents(session, [(1, "<p>a<p>b")], PAGE_SCHEMA)),
        "text",
    ) == [("a\n\nb",)]
