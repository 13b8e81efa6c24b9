"""Test that extraction keeps the full article and drops site templates and markup boilerplate."""

import html
import random
import re

import pytest

from cropledger.llm.queries import main_texts
from cropledger.llm.site_templates import extract_main_text, main_text
from cropledger.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.texts import get_values_ordered_by_id, make_random_text

# All pages defined in this file are synthetic, including the reader comments and malformed markup.
PAGE_SCHEMA = "page_id bigint, url string, html string"
STORY = (
    "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one.</p>"
)
STORY_TEXT = "Title\nThe first paragraph of the story.\nAnd the second one."
LONG_REPLY = "<p>" + "A reader goes on and on. " * 20 + "</p>"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;&amp;amp; &#233;&#x1F642; </p>", "a b &amp; é🙂"),
        ("<p>un<b>bro</b><a href=x>ken</a><p>two<br>three", "unbroken\ntwo\nthree"),
        ("<P TITLE='a > b'>1 < 2 &lt;i&gt;</P></div></b>", "1 < 2 <i>"),
        (
            "<title>x</title><script>a='</p><p>b'</script><!-- <p>c --><style>p{}</style>d",
            "d",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p>a <span class=ad>x<span>y</span>z</span>b<button>c</button><svg/> d",
            "a b d",
        ),
        ("<div hidden><div>x</div>y</div><p style='display: none'>z<p>shown", "shown"),
        ("<div><label>never closed</div><p>kept", "kept"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("<p>See <a class='related-link' href=x>this</a> too.", "See this too."),
        ("<table><tr class=header><th>Name<tr><td>Ann</table>", "Name\nAnn"),
        ("<h2 id='social-life'>Social life</h2><p>Ants.", "Social life\nAnts."),
        ("<nav>only a menu</nav><form><p>Log in</p></form>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(16),
)
def test_extracts_text_blocks(markup, text):
    assert main_text(markup)["text"] == text


@pytest.mark.parametrize(
    "markup",
    [
        f"<header><h1>Site</h1></header><div>Motto</div><article>{STORY}</article><footer>c",
        f"<main><article>{STORY}<div class='shareBar'>Share</div><aside>Quote</aside></article>",
        f"<article>{STORY}<section id=comments><article>{LONG_REPLY}</article></section></article>",
        f"<article>{STORY}</article><article><h2>Next</h2><p>A teaser.</p></article>",
        f"<div class='has-sidebar'><div id=content>{STORY}</div><div>Elsewhere</div></div>",
        f"<form><div class='sidebar-layout'>{STORY}<div class=sidebar>Tags</div></div></form>",
        f"<div><a href=/>Home</a> | <a href=/a>About</a></div>{STORY}<p class=cookie-notice>OK?",
        "<article><header><h1>Title</h1>By someone</header>"
        + STORY.removeprefix("<h1>Title</h1>"),
        STORY.replace("</h1>", "</h1><article>"),
        f"<table><tr><td><p>Weather: fine</p><td>{STORY}</table><div>Imprint</div>",
    ],
    ids=range(10),
)
def test_extracts_single_page_article_from_markup_alone(markup):
    assert main_text(markup)["text"] == STORY_TEXT


def test_removes_template_without_semantic_markup_only_on_its_own_host(spark):
    rng = random.Random(1)
    articles = [[make_random_text(rng, 30) for _ in range(3)] for _ in range(16)]
    for article in articles[:4]:
        article[1] = "A saying that a few articles quote."

    def make_page(page_id: int, url: str | None) -> tuple:
        body = "".join(f"<div>{paragraph}</div>" for paragraph in articles[page_id])
        header = f"<div id=n{page_id}>Welcome!</div><div><div>Offer {page_id % 3}</div></div>"
        return page_id, url, f"{header}<div>{body}<div>All rights are ours.</div></div>"

    urls = ["http://big.example/a", "https://me@BIG.example:8080?b"] * 6
    urls += ["http://small.example/big.example", None, "no host", ""]
    extracted_df = extract_main_text(
        make_df(spark, PAGE_SCHEMA, map(make_page, range(16), urls))
    )
    texts = get_values_ordered_by_id(extracted_df, "text")
    assert texts[:12] == ["\n".join(article) for article in articles[:12]]
    assert all(
        text.startswith("Welcome!\nOffer") and text.endswith("ours.")
        for text in texts[12:]
    )
    assert (
        get_values_ordered_by_id(extracted_df, "n_template_blocks")
        == [3] * 12 + [0] * 4
    )


def test_removes_template_blocks_inside_article_but_keeps_headings(spark):
    rng = random.Random(2)
    articles = [make_random_text(rng, 40) for _ in range(5)]
    layout = (
        "<article><h2>Method</h2><div><p>Tell a friend</p></div><p>{}</p></article>"
    )
    rows = [
        (page_id, "http://a.example/", layout.format(article))
        for page_id, article in enumerate(articles)
    ]
    texts = get_values_ordered_by_id(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text"
    )
    assert texts == [f"Method\n{article}" for article in articles]


def test_removes_section_boilerplate_but_keeps_recurring_content(spark):
    rng = random.Random(4)
    quote = "A saying that many articles quote."
    sections = [
        ("<p>{}</p><div><p>Get our sports letter</p></div><p>{}</p><p>{}</p>", []),
        ("<p>{}</p><section><h3>Offer</h3>Cheap seeds</section><p>{}</p><p>{}</p>", []),
        ("<div>{}</div><div class=x1>Win a trip</div><div>{}</div><div>{}</div>", []),
        ("<p>{}</p><p>{saying}</p><p>{}</p><p>{}</p>", [quote]),
        (
            "<p>{}</p><div><blockquote>{saying}</blockquote></div><p>{}</p><p>{}</p>",
            [quote],
        ),
        ("<div>{}</div><div>{saying}</div><div>{}</div><div>{}</div>", [quote]),
    ]
    rare_section = (
        "<p>{}</p><div>A shared lead</div><p>{}</p><p>{}</p>",
        ["A shared lead"],
    )
    rows, expected = [], []
    for page_id, (layout, retained_blocks) in enumerate(
        12 * sections + 3 * [rare_section]
    ):
        paragraphs = [make_random_text(rng, 30) for _ in range(3)]
        markup = f"<article>{layout.format(*paragraphs, saying=quote)}</article>"
        rows.append((page_id, "http://a.example/", markup))
        expected.append("\n".join([paragraphs[0], *retained_blocks, *paragraphs[1:]]))
    assert (
        get_values_ordered_by_id(
            extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text"
        )
        == expected
    )


def test_handles_duplicates_nulls_and_column_name_collisions(spark):
    url = "http://a.example/"
    long_text = make_random_text(random.Random(3), 200_000)
    rows = [
        (page_id, url, f"<div>{STORY}</div>", "x") for page_id in (1, 1, 2, 3, None)
    ]
    rows += [(4, url, None, None), (5, None, "", "x"), (6, url, f"<p>{long_text}", "x")]
    extracted_df = extract_main_text(
        make_df(spark, f"{PAGE_SCHEMA}, page string", rows)
    )
    expected = [
        (page_id, url, STORY_TEXT, len(STORY_TEXT)) for page_id in (1, 1, 2, 3, None)
    ]
    expected += [(4, url, "", 0), (5, None, "", 0), (6, url, long_text, len(long_text))]
    assert_same_rows(extracted_df.select("page_id", "url", "text", "n_chars"), expected)


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(markup: str) -> str:
        inner_html = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    sample_dir = str(data_dir / "sf0.1")
    extracted_df = main_texts(spark, sample_dir)
    pages = get_values_ordered_by_id(read_table(spark, sample_dir, "pages"), "html")
    assert get_values_ordered_by_id(extracted_df, "text") == list(
        map(extract_article, pages)
    )
    assert any(get_values_ordered_by_id(extracted_df, "n_template_blocks"))
