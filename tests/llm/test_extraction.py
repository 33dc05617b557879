import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starvault.llm.corpus import read_table
from starvault.llm.extraction import (
    BlockRules,
    Label,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from starvault.llm.html_blocks import parse_page
from starvault.llm.queries import page_texts
from tests.llm.texts import create_documents_df, generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60)
OTHER = generate_text(3, 70)
NAV_LINKS_HTML = (
    "<div><a href=/a>Home</a> | <a href=/b>News</a> | <a href=/c>Contact</a></div>"
)


@pytest.mark.parametrize(
    ("markup", "label"),
    [
        (FIRST, Label.GOOD),
        (FIRST[:120], Label.NEAR_GOOD),
        ("Too short to tell.", Label.AMBIGUOUS),
        ("cheap flights hotels cars " * 12, Label.AMBIGUOUS),
        (f"<a href=/>{FIRST}</a> {SECOND}", Label.BAD),
        (f"&copy; {FIRST}", Label.BAD),
    ],
)
def test_classifies_blocks_by_length_stop_words_and_links(markup, label):
    (block,), _ = parse_page(f"<p>{markup}</p>")
    assert classify_block(block, BlockRules()) is label


@pytest.mark.parametrize("title", ["h1", "h2", "p"])
def test_short_blocks_inherit_neighbour_labels_without_markup_hints(title):
    page = (
        f"{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}"
        f"<div><{title}>Title</{title}><p>{FIRST}<p>Indeed.<p>{SECOND}<p>The end.</div>"
        f"<div><h3>More to read</h3>{NAV_LINKS_HTML}</div><div>Est. 1999</div>"
    )
    assert extract_page_text(page) == f"Title {FIRST} Indeed. {SECOND} The end."


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{OTHER}</nav>",
        f"<header><p>{OTHER}</header>",
        f"<aside><article><p>{OTHER}</article></aside>",
        f"<div class='cookie-notice'>{OTHER}</div>",
        f"<div id=leftSidebar><p>{OTHER}</div>",
        f"<form><p>{OTHER}<input name=q><button>Go</button></form>",
        f"<section id=comments><h2>2 comments</h2><article><p>{OTHER}</article></section>",
        f"<div role=contentinfo>{OTHER}</div>",
        f"<span class=ad>{OTHER}</span>",
        f"<p hidden>{OTHER}</p><div style='display: none'>{OTHER}</div>",
        f"<script>var t='</p>{OTHER}'</script><style>p{{}}</style><!-- <p>{OTHER} -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, container):
    article = (
        f"<{container}><h1>Title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}</{container}>"
    )
    assert (
        extract_page_text(furniture + article + furniture) == f"Title {FIRST} {SECOND}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b &#233;&lt;i&gt;\n\t<b>c</b>d<br>e", "a &amp; b é<i> cd e"),
        (
            f"<form id=page><div class=has-sidebar><h1>T</h1><p>{FIRST}</div></form>",
            f"T {FIRST}",
        ),
        (
            f"<article><header><h1>T</h1><p>By someone</header><p>{FIRST}</article>",
            f"T {FIRST}",
        ),
        (
            f"<main><h1>T</h1><article><p>{FIRST}</article><div>{OTHER}</div></main>",
            f"T {FIRST}",
        ),
        (
            f"<article><h1>T</h1><p>{FIRST}<h2>See also</h2>{NAV_LINKS_HTML}</article>",
            f"T {FIRST}",
        ),
        (
            f"<article><p>Teaser</article><div><p>{FIRST}<p>{SECOND}</div>",
            f"{FIRST} {SECOND}",
        ),
        (
            "<article><h1>T</h1><table><tr><td>1<td>2<tr><td>3</table></i></article>",
            "T 1 2 3",
        ),
        (f"<title>T</title>{NAV_LINKS_HTML}<footer>{OTHER}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"a&#{'9' * 5000};<![odd]>b", "a\ufffdb"),
        (
            f"<article><h1>T</h1><div class='body has-ads'>{FIRST}</div></article>",
            f"T {FIRST}",
        ),
        (
            f"<article><p>{FIRST}<div><h3>Comments (1)</h3><p>{OTHER}</div></article>",
            FIRST,
        ),
        (
            f"<div>{OTHER}</div><div><h1>T</h1><p>{FIRST}<p>{SECOND}</div>",
            f"T {FIRST} {SECOND}",
        ),
    ],
    ids=range(13),
)
def test_extracts_main_text(page, text):
    assert extract_page_text(page) == text


HTML_FRAGMENTS = "<p> </p> <li> <td> </a> <article> </article> <h1> <b> <svg> <nav> <main> <![ <!-- &# x > <".split()


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<a href=x>", "<span class=ad>", " "])
        | st.text()
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_existing_text_column(spark):
    long_text = generate_text(4, 200_000)
    rows = [(1, None), (2, ""), (3, "<p>𝒳y"), (3, "<p>𝒳y"), (None, f"<p>{long_text}")]
    pages_df = create_documents_df(
        spark, rows, "page_id bigint, html string"
    ).withColumnRenamed("score", "text")
    actual = extract_main_text(pages_df).select("page_id", "text", "n_chars").collect()
    assert actual == [
        (1, "", 0),
        (2, "", 0),
        (3, "𝒳y", 2),
        (3, "𝒳y", 2),
        (None, long_text, len(long_text)),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_content(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, sample_dir).collect()
    } == expected
