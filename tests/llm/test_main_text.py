import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crosswind.llm.main_text import extract_main_text, extract_page_text
from crosswind.llm.queries import read_corpus_table, page_texts
from tests.helpers import make_df
from tests.llm.corpus import collect_by_id, with_clashing_columns

# The pages, including their notices and reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows lay under a sheet of grey water."
SECOND_PARAGRAPH = "Nobody in the village could remember it coming so far, though the old bridge carries two higher marks."
OTHER = "We keep small files on your device to remember your choices, as is explained at length elsewhere."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story that you may like to read</a>" * 4
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div><p>{OTHER}</p></div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{OTHER}</p></div><div>© Site</div>",
        f"<div class=a>{OTHER}</div><div class=b>{ARTICLE_HTML}</div><div class=c>{f'<div><p>{OTHER}</p></div>' * 9}</div>",
        f"<div class=a><h1>Flood</h1></div><div class=b><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div><div class=c>{OTHER}</div>",
        f"<div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div><div>{OTHER}</div>",
        f"<div id=x><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{LINKS_HTML}<p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div>",
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class='inline-ad'><p>{OTHER}</div><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div>",
        f"<article>{ARTICLE_HTML}<section id=comments><article><p>{OTHER * 9}</p></article></section></article>",
        f"<article><header><h1><a href=/>Flood</a></h1>By us</header><p>{FIRST_PARAGRAPH}<div><p>Yes.</div>{SECOND_PARAGRAPH}</article>",
        f"<body class=has-sidebar><form><input><main>{ARTICLE_HTML}<p hidden>{OTHER}</p></main>{OTHER}</form>",
        f"<table><tr><td>{LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>© Site</td></tr></table>",
        f"<title>{OTHER}</title><SCRIPT>a = '</p>{OTHER}'</SCRIPT><!-- <p>{OTHER} -->{ARTICLE_HTML}<style>{OTHER}",
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=page><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{OTHER}</footer></form>",
        f"<div class=layout-right-sidebar><div>{ARTICLE_HTML}</div><div class=sidebar><p>{OTHER}</div></div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}<div id=comments><p>{OTHER * 9}</div></article>",
        f"<div class=adKxq><div class=bTzw>{ARTICLE_HTML}</div><div class=adSlot>{OTHER}</div></div>",
        "<form><div class=content-sidebar>" * 2000 + ARTICLE_HTML,
    ],
    ids=[
        "form",
        "layout class",
        "article class",
        "generated class",
        "nested and unclosed",
    ],
)
def test_keeps_article_inside_wrapper_named_like_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_removes_boilerplate_containing_a_headline():
    assert (
        extract_page_text(
            "<form><h1>Sign in</h1><p>Name and password, please.</p></form>"
        )
        == ""
    )
    assert (
        extract_page_text(
            f"<div class=cookie-wall><h1>Your privacy</h1><p>{OTHER * 3}</p></div>"
        )
        == ""
    )
    assert (
        extract_page_text(
            f"<div class=sidebar><h1>Site</h1><p>{OTHER * 9}</p></div><div>{ARTICLE_HTML}</div>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("label", ["shareButtons", "InlineAd", "sideBar", "COMMENTS"])
def test_boilerplate_class_names_match_in_any_case_style(label):
    assert (
        extract_page_text(
            f"<article class=hasComments>{ARTICLE_HTML}<div CLASS={label}>{OTHER}</div></article>"
        )
        == ARTICLE_TEXT
    )


def test_long_run_of_short_lines_is_not_main_text():
    tag_cloud = "".join(f"<p>tag {i}</p>" for i in range(200))
    assert (
        extract_page_text(
            f"<div class=a>{tag_cloud}</div><div class=b><p>{FIRST_PARAGRAPH}</p></div>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "container", ["main", "div role=main", "div class=post", "body"]
)
@pytest.mark.parametrize("box", ["section", "div"])
@pytest.mark.parametrize(
    "last",
    [SECOND_PARAGRAPH, " ".join([SECOND_PARAGRAPH] * 20)],
    ids=["even", "uneven"],
)
def test_extracts_full_article_split_across_elements_with_different_ids(
    container, box, last
):
    sections = "".join(
        f"<{box} id=s{i}><p>{text}</p></{box}>"
        for i, text in enumerate([FIRST_PARAGRAPH, "Yes.", last])
    )
    article = f"<{container}><h1>Flood</h1>{sections}<div id=comments>{OTHER}</div>{LINKS_HTML}</{container.split()[0]}>"
    assert (
        extract_page_text(
            f"<div class=a>{OTHER}</div>{article}<div class=b>{OTHER}</div>"
        )
        == f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{last}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<main><div id=a><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div id=b>{SECOND_PARAGRAPH}</div><div id=c>Yes.</div></main>",
        f"<section id=a><h1>Flood</h1><p>{FIRST_PARAGRAPH}</section><section id=b>{SECOND_PARAGRAPH}</section><section id=c>Yes.</section>",
        f"<div id=a><h1>Flood</h1></div><div id=b><div id=c>{FIRST_PARAGRAPH}</div><div id=d>{SECOND_PARAGRAPH}<p>Yes.</div></div>",
    ],
)
def test_article_extends_beyond_headline_container(page):
    assert (
        extract_page_text(f"{page}<div id=z>{OTHER}</div>")
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nYes."
    )


def test_keeps_text_dense_siblings_without_a_headline():
    page = f"<div class=a><p>{FIRST_PARAGRAPH}</p></div><div class=b><p>{SECOND_PARAGRAPH}</p></div>"
    assert (
        extract_page_text(page)
        == extract_page_text(page, window=3)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_larger_window_includes_adjacent_short_block():
    page = f"<div class=a><p>Yes.</p></div><div class=b><p>{SECOND_PARAGRAPH}</p></div>"
    assert (extract_page_text(page), extract_page_text(page, window=3)) == (
        SECOND_PARAGRAPH,
        f"Yes.\n{SECOND_PARAGRAPH}",
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p title='a>b'> Fish &amp;\n\t<b>ch</b>ips&nbsp;&lt;b&gt; 1 < 2 &#x263A; &amp;lt;<br>next <a>one</a></p>"
    assert extract_page_text(page) == "Fish & chips <b> 1 < 2 ☺ &lt;\nnext one"
    assert extract_page_text(f"a&#{'9' * 5000};") == "a�"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <h1> <article> </article> <nav> <li> <td> <!-- < x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_case_rows_long_pages_and_empty_tables(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{OTHER}</nav>": "",
        "plain": "plain",
        "<div>" * 5000 + "deep": "deep",
    }
    expected[f"<p>{FIRST_PARAGRAPH}</p>" * 20_000] = "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    pages = with_clashing_columns(
        make_df(spark, "html string", [(page,) for page in expected] * 2), "text"
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        *expected.values()
    ] * 2
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_full_article_from_sample_pages(spark, medium_dir):
    rows_by_id = collect_by_id(page_texts(spark, medium_dir), "page_id")
    for page in read_corpus_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page.html)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(rows_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
