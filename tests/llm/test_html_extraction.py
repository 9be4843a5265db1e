import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm import queries
from casetally.llm.dom import parse
from casetally.llm.html_extraction import (
    compute_densities,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import generate_text, sample, with_clashing_columns
from tests.support import make_df, to_sorted_tuples

# All pages defined here are synthetic.
_rng = random.Random(0)
BLOCKS = [
    "The title",
    generate_text(_rng, 80),
    "Short.",
    generate_text(_rng, 120),
    generate_text(_rng, 60),
    "End.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
LESSER_TITLE = f"<h2>{BLOCKS[0]}</h2>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
START = "".join(PARAGRAPHS[:2])
END = "".join(PARAGRAPHS[2:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(_rng, 3)}</a>' for n in range(8))
    + "</ul>"
)
NOTE = f"<p>{generate_text(_rng, 30)} <a href=/more>More</a></p>"
BOX = f"<div>{NOTE}</div>"


def make_html_comments(count: int, n_words: int) -> str:
    template = '<div><a href="/user">Somebody</a><p>{}</p><a href="#">Reply</a></div>'
    return "".join(template.format(generate_text(_rng, n_words)) for _ in range(count))


LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}
        <p>By somebody</p></header>{BODY}<footer>{NOTE}</footer></article></main><aside>{NOTE}""",
    "named parts": f"""<div id=topNav>{LINKS}</div><div class=cookie-notice>{NOTE}</div>
        <div class="post has-sidebar">{TITLE}{BODY}</div>
        <div id=comments>{make_html_comments(30, 200)}</div>""",
    "unnamed parts": f"""<div>{LINKS}</div><div>{NOTE}</div><div><div>{TITLE}{BODY}</div>
        <div>{make_html_comments(5, 25)}</div></div><div>{NOTE}{LINKS}</div>""",
    "long unnamed thread": f"{LINKS}<div>{TITLE}{BODY}</div><div>{make_html_comments(40, 150)}</div>{BOX}",
    "title apart": f"<div>{LINKS}</div><div>{TITLE}<div class=x>{BODY}</div></div>{BOX}",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>{NOTE}<tr><td>{NOTE}</table>",
    "sections": f"{LINKS}<div>{TITLE}<section>{START}</section><section>{END}</section></div>",
    "lead and section": f"{LINKS}<div>{TITLE}{START}<section>{END}</section></div>{BOX}",
    "split by an advert": f"""{LINKS}{TITLE}<div class=x>{START}</div><div class=y>{NOTE}</div>
        <div class=x>{END}</div>""",
    "furniture inside": f"""<article>{TITLE}{START}<div class="ad-slot">{NOTE}</div>
        <div>{LINKS}</div><form><p>Sign up</p></form>
        <script>"</p>"</script><p hidden>x</p>{END}</article>""",
    "misleading wrappers": f"<form><div class=sidebar-layout><div>{TITLE}{BODY}</div>{LINKS}</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br>'.join(BLOCKS)}</div><div>{NOTE}</div>",
    "divs for paragraphs": f"{LINKS}<div>{TITLE}{BODY.replace('p>', 'div>')}</div>{BOX}",
    "unclosed": f"<nav>{LINKS}</nav><div>{TITLE}{BODY.replace('</p>', '<b><br>')}</div>{LINKS}",
    "lesser headings in headers": f"""<header><h1>Site</h1></header><article><header><h4>Topic</h4>
        {LESSER_TITLE}</header>{PARAGRAPHS[0]}
        <section><header><h3>{BLOCKS[2]}</h3></header>{END}""",
    "named header of a post": f"""<div class=site-header><h1>Site</h1></div><div>
        <div class=post-header>{TITLE}<p>By somebody</p></div>
        <div class=x>{BODY}</div></div>{BOX}""",
    "lesser title apart": f"{LINKS}<div>{LESSER_TITLE}<div class=x>{BODY}</div></div>{BOX}",
    "heading above a titled post": f"{LINKS}<h2>Latest</h2><div class=x>{LESSER_TITLE}{BODY}</div>",
    "thread under a header": f"""<article>{TITLE}{BODY}
        <section><header><h3>Readers say</h3></header>{make_html_comments(4, 60)}</section></article>""",
    "bare": f"<title>Not this</title>{TITLE}{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_article_with_byline_is_not_treated_as_comment_thread():
    page = f"{LINKS}<div><h2>Title</h2><div><b>By me</b>{BODY}</div></div>{BOX}"
    assert main_text(page).endswith("\n\n".join(BLOCKS[1:]))


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><h2> Fish &amp;\n chips&#33; </h2><!-- no --><p>un<b>bro</b>ken<br>line&nbsp;
        <a href=/>&lt;link&gt;</a><p><p><a href=/>A source</a>
        <ul><li>one<li>two</ul>tail</article>"""
    expected_blocks = [
        "Fish & chips!",
        "unbroken line <link>",
        "A source",
        "one",
        "two",
        "tail",
    ]
    assert main_text(page).split("\n\n") == expected_blocks


def test_composite_density_matches_manual_calculation():
    body = parse(f"<div><p>{'x' * 90}</p><p><a href=/>{'y' * 10}</a></p></div>")
    densities, (div,) = compute_densities(body), body.elements()
    base = math.log(100 / 90 * 10 + 0.1 * 100 + math.e)
    assert densities[div].composite == pytest.approx(
        100 / 3 * math.log(100 / 10 * 3 / 1, base)
    )
    assert densities[div].child_sum == pytest.approx(
        90 * math.log(90, math.log(9 + math.e))
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<article><header>" * 5_000 + "<h1>deep") == "deep"
    assert main_text("<b>" * 20_000 + "</i>" * 20_000 + "stray") == "stray"
    assert main_text("<p>again" * 50_000) == "\n\n".join(["again"] * 50_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(re.split("(?=<)", LAYOUTS["landmarks"]) + ["<![x", "&#0;", "<"])
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block == block.strip() for block in main_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_cases_and_duplicate_rows(spark):
    huge_char_ref = f"<p>&#{'9' * 5000};"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}"),
        (4, huge_char_ref),
        *[(None, "<p>é😀")] * 2,
    ]
    pages = with_clashing_columns(
        make_df(spark, "page_id bigint, html string", rows), "text", "url"
    )
    assert to_sorted_tuples(
        extract_main_text(pages), "page_id", "text", "n_chars", "url"
    ) == [
        *[(None, "é😀", 2, "mine")] * 2,
        *[(page_id, "", 0, "mine") for page_id in (1, 2, 3)],
        (4, "�", 1, "mine"),
    ]
    assert extract_main_text(pages.where("page_id < 0")).isEmpty()


def test_report_extracts_article_text_from_sample_pages(spark, data_root):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = to_sorted_tuples(sample(data_root / "sf0.01", "pages"), "page_id", "html")
    result = queries.page_texts(spark, str(data_root / "sf0.01"))
    assert to_sorted_tuples(result, "page_id", "text") == [
        (page_id, get_article_text(page)) for page_id, page in pages
    ]

    def strip_semantic_markup(page: str) -> str:
        return re.sub(r'(</?)(?:article|nav|footer|div class="ad")', r"\1div", page)

    density_only_matches = [
        main_text(strip_semantic_markup(page)) == get_article_text(page)
        for _, page in pages
    ]
    assert sum(density_only_matches) >= 0.95 * len(pages)
