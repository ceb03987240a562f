import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.main_text import composite_density, extract_main_text, main_text

FIRST, SECOND, THIRD = (" ".join(generate_words(70, seed)) for seed in range(3))
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{word}'>{word}</a>" for word in generate_words(12, "links")
    )
    + "</ul>"
)


def test_finds_article_by_density_without_semantic_markup():
    page = f"<div>{LINK_LIST_HTML}</div><div><h2>Title</h2><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>"
    page += f"<div><div>Buy now</div>{LINK_LIST_HTML}</div><div>© 2026 <a href='/'>Imprint</a></div>"
    assert main_text(page) == f"Title {FIRST} Short. {SECOND}"


@pytest.mark.parametrize("between", ["<p>", "<br><br>"])
def test_drops_short_notices_and_comments_without_semantic_markup(between):
    comment_text = " ".join(generate_words(20, "remark"))
    comments = (
        f"<div><div><a href=x>name</a></div><p>{comment_text}</p><a href=y>Reply</a></div>"
        * 4
    )
    article = between.join([FIRST, SECOND, THIRD] * 2)
    page = f"<div>{comment_text}</div>{LINK_LIST_HTML}<div>{article}</div><div>{comments}</div>"
    assert main_text(page) == article.replace(between, " ")


def test_keeps_second_content_block_above_threshold():
    page = f"{LINK_LIST_HTML}<div><p>{FIRST}</p><p>{SECOND}</p></div><div>{LINK_LIST_HTML}</div><div><p>{THIRD}</p></div>"
    assert main_text(page) == f"{FIRST} {SECOND} {THIRD}"


def test_links_and_tags_lower_the_density():
    plain = composite_density(400, 0, 2, 0, 0.1)
    tagged = composite_density(400, 0, 20, 0, 0.1)
    assert (
        plain
        > tagged
        > composite_density(400, 300, 20, 10, 0.1)
        > composite_density(400, 400, 20, 20, 0.1)
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><h1>Site</h1>{}</header>",
        "<aside><article>{}</article></aside>",
        "<div class='cookieNotice'>{}</div>",
        "<section id='comments'><p>{}</section>",
        "<form><label>{}</label></form>",
        "<div style='display: none'>{}</div>",
        "<script>write('</p>{}')</script>",
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_even_when_longer_than_article(furniture):
    assert (
        main_text(f"<body>{furniture.format(FIRST)}<div><p>Two words</p></div>")
        == "Two words"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9; &copy</p>", "a&b <i> éé ©"),
        ("<p> un<b>broken</b>\n\tword<br>next</p><p>block", "unbroken word next block"),
        ("<title>Tab</title>bare text", "bare text"),
        (
            "<article><header><h1>T</h1></header><p><b>a<br><p>b<div class=ad>x</div>c</article>",
            "T a b c",
        ),
        (
            f"<article><p>See <a href=x>this</a>.</p>{LINK_LIST_HTML}</article>",
            "See this.",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>wrapped</p></div></form>",
            "T wrapped",
        ),
        (
            "<table><tr><td>one<td>two<tr><td>three</table></span></div>",
            "one two three",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


HTML_FRAGMENTS = "<p> </p> <a> </a> <div> </div> <li> <svg/> <![ <!-- <? &# < > x <script> </body> <br/> <h1>".split()


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, "<p>y"),
        (3, "<p>y"),
        (4, "<p>word</p>" * 50_000),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, "page_id long, html string"))
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (3, "y"),
        (3, "y"),
        (4, " ".join(["word"] * 50_000)),
    ]
    assert_same_rows(result_df.select("page_id", "text"), expected)
    assert_conflicting_columns_preserved(collect_dicts(result_df))
    assert collect_dicts(extract_main_text(table(spark, [], "html string"))) == []


def test_query_extracts_article_from_each_sample_page(spark, sample_export):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_dicts(queries.read_table(spark, sample_export, "pages"))
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_same_rows(queries.html_main_text(spark, sample_export), expected)
