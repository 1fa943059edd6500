import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnloom.llm.extraction import (
    extract_main_text,
    extract_host,
    learn_content_paths,
)
from churnloom.llm.markup import Page
from churnloom.llm.queries import page_texts, read_corpus_table
from churnloom.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, collect_tuples, values
from tests.llm.corpus import assert_columns_preserved, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic page: an article surrounded by every kind of boilerplate.
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Tab title</title><style>p {}</style></head>
<body class="has-sidebar"><header><h1>The site</h1></header><div id="cookieNotice">We use cookies.</div>
<div><ul><li><a href="/">One</a><li><a href="/">Two</a><li><a href="/?a>b">Three</a></ul></div>
<main><article><header><h1>Fish &amp; chips</h1></header><script>var end = "</article>";</script>
<P>First&nbsp;para,\n  with <b>bold</b>face and <a href=x>a link</a>.<p>1 < 2 &#x26;lt; 3<br>Next line
<div class="ad-slot">Buy now</div><!-- <p>gone</p> --><ul><li>Item one<li>Item two</ul>
<p hidden>Unseen</p><form><label>Mail</label><input name=m>Sign up</form></article>
<section class="comments"><article><p>A reader's comment that is far longer than the article: {0}</article></section>
</main><aside>{0}</aside><footer>&copy; Nobody</footer>""".replace(
    "{0}", prose(1)
)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            BOILERPLATE_HTML,
            "Fish & chips\nFirst para, with boldface and a link.\n1 < 2 &lt; 3\nNext line\nItem one\nItem two",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>Only a menu</nav>", ""),
        ("<p>a</div></b><p>b<script>never closed", "a\nb"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            "<form><div class='sidebar-layout'><h1>Title</h1><p>Wrapped</div></form>",
            "Title\nWrapped",
        ),
        (
            "<article><h1>T</h1><div><div><p>"
            + "long " * 99
            + "end</div></div></article>",
            "T\n" + "long " * 99 + "end",
        ),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>kept" + '<a b="' * 50_000, "kept"),
        (
            '<h2 id="related-work">Work</h2><pre>x = 1 <span class="comment"># one</span></pre>',
            "Work\nx = 1 # one",
        ),
        (
            "<b>a<nav>menu</b> still menu</nav><p>b<button><div>Share</button> c",
            "a\nb\nc",
        ),
    ],
    ids=range(11),
)
def test_extracts_text_from_single_page(markup, text):
    assert Page(markup).text_at(None) == text


ARTICLE_HTML = "<p>The first paragraph says a few things.</p><p>The second one is a little longer than the first.</p>"
ARTICLE_TEXT = "T\nThe first paragraph says a few things.\nThe second one is a little longer than the first."

# Synthetic layouts that wrap the same article, with placeholders for short and long boilerplate text.
LAYOUTS = {
    "form around the page": '<form><div><h1>T</h1>{story}</div><div class="comments">{long}</div></form>',
    "form without a headline": '<form><div class="story"><h2>T</h2>{story}</div></form>',
    "layout class": '<div class="content-sidebar"><article><h1>T</h1>{story}</article><aside>{long}</aside></div>Top',
    "state class": '<article class="post comments-open"><h2>T</h2>{story}</article><footer>{long}</footer>',
    "comments by heading": "<main><h1>T</h1>{story}<section> <h3>Comments (<b>3</b>)</h3><p>{long}</section></main>",
    "comments as articles": "<article><h1>T</h1>{story}<section><article>{long}</article></section></article>",
    "article in an article": "<article><article><h1>T</h1>{story}</article></article>",
    "unnamed column": '<div class="w"><div class="kq"><h1>T</h1>{story}</div><div class="zz">{short}</div></div>',
    "layout table": "<table><tr><td><a href=a>A</a> <a href=b>B</a><td><h1>T</h1>{story}<td>{short}</table>",
    "headline above the body": '<div class="w"><h1>T</h1><div class="entry-content">{story}</div></div>',
    "site name as headline": '<div><div><h1>Site</h1></div><div class="post"><h2>T</h2>{story}</div></div>',
    "self-closed tags": "<article><h1>T</h1><svg/><iframe src='x'/>{story}<iframe>{short}</iframe></article>",
    "joined and short names": '<main><h1>T</h1>{story}<ol class="commentlist"><li>{long}</ol><p id="foot">{short}',
    "a name that only begins alike": '<article><h1>T</h1><section id="side-effects">{story}</section></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    markup = LAYOUTS[layout].format(
        story=ARTICLE_HTML,
        short="Something else. " * 6,
        long="A remark by a reader. " * 30,
    )
    assert Page(markup).text_at(None) == ARTICLE_TEXT


def test_comments_heading_inside_article_drops_no_text():
    assert (
        Page("<div><p>On syntax<h2>Comments</h2><p>Use #</div>").text_at(None)
        == "On syntax\nComments\nUse #"
    )


def test_boilerplate_only_page_yields_empty_text():
    markup = '<div class="header"><h1>Site</h1></div><div><h2>No comments</h2>Be first</div><form>Sign up</form>'
    assert Page(markup).text_at(None) == ""


def test_unclosed_headings_take_linear_time():
    assert Page("<h2>a" * 30_000).text_at(None) == "\n".join("a" * 30_000)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <a> </a> <li> <tr> <td> <b> </b> < > <!-- " & x'.split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(parts):
    text = Page(" ".join(parts)).text_at(None)
    assert text == "" or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def make_templated_html(page_id: int, article: str, teaser: str) -> str:
    return f'<div class="a{page_id} c-{page_id}"><p>{article}</p></div><div class="zz"><p>{teaser}</p></div>'


def test_host_content_path_overrides_longest_text_heuristic(spark):
    typical_rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            make_templated_html(page_id, prose(page_id, 40), "More"),
        )
        for page_id in range(9)
    ]
    long_teaser_html = make_templated_html(9, "A short note.", prose(9, 40))
    outlier_rows = [
        (9, "https://WWW.A.example:80/9", long_teaser_html),
        (10, "http://b.example", long_teaser_html),
    ]
    outlier_rows += [
        (11, None, long_teaser_html),
        (12, "http://a.example/other", "<article>Another template</article>"),
    ]
    extracted_df = extract_main_text(
        create_literal_df(spark, typical_rows + outlier_rows, PAGES_SCHEMA)
    )
    expected = {page_id: prose(page_id, 40) for page_id in range(9)}
    expected |= {
        9: "A short note.",
        10: prose(9, 40),
        11: prose(9, 40),
        12: "Another template",
    }
    assert dict(collect_tuples(extracted_df, "page_id", "text")) == expected
    assert "Exchange hashpartitioning" not in get_physical_plan(extracted_df)


def test_content_path_tie_break_is_independent_of_row_order(spark):
    rows = [
        (0, "http://a.example", "<article>a</article>"),
        (1, "http://a.example", "<main>b</main>"),
    ]
    first, second = (
        collect_tuples(
            learn_content_paths(create_literal_df(spark, ordering, PAGES_SCHEMA))
        )
        for ordering in (rows, rows[::-1])
    )
    assert first == second and len(first[0][1]) == 2


def test_extracts_normalized_host(spark):
    urls = [
        "https://u:p@WWW.A.example:8/x",
        "a.example/x?y=//z",
        "//a.example",
        "",
        "/x",
        None,
    ]
    hosts_df = create_literal_df(spark, [(url,) for url in urls], "url string").select(
        extract_host("url").alias("host")
    )
    assert values(hosts_df, "host") == ["a.example"] * 3 + [None] * 3


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, "x", None),
        (2, None, ""),
        (None, "x", "<p>a"),
        (3, "x", "<p>b"),
        (3, "x", "<p>b"),
    ]
    rows.append((4, "x", "<p>" + long_text.replace("\n", "<p>")))
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA)
    ).withColumn("text", F.lit("mine"))
    extracted_df = extract_main_text(pages_df)
    assert_columns_preserved(extracted_df, pages_df, "text")
    assert sorted(values(extracted_df, "text"), key=len) == [
        "",
        "",
        "a",
        "b",
        "b",
        long_text,
    ]


def test_sample_page_text_matches_article_content(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_corpus_table(spark, sample_dir, "pages").collect()
    }
    rows = page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
