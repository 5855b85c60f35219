import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelake.llm.html_text import extract_main_text, extract_article

# The pages and reader comments are synthetic test data.
PARAGRAPHS = [
    "The harbour reopened on Monday, after three weeks of repairs, and the first ferry left at dawn. Nobody cheered.",
    "Engineers replaced forty piles; the rest, they said, will last a decade. The cost, however, is still unknown.",
    "It was quiet.",
    "Fishermen, who had waited in the next town, came back by noon. They found their moorings, ropes and all, intact.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Another story, number {n}.</a></li>' for n in range(9)
    )
    + "</ul>"
)
COMMENT_TEXT = "I was there, and honestly, it took far too long. Why, oh why, did they not start in May? Typical."
COMMENTS_HTML = f'<div class="q"><p>{COMMENT_TEXT}</p></div>' * 12
HTML_FRAGMENTS = '<p>,</p>,<div>,</div>,<a href=x>,</a>,<li>,<td>,</table>,<b>,</b>,<h1>,<nav>,<article>,<,", ,x.'.split(
    ","
)


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Daily</h1></header><nav>{LINKS}</nav><div id="cookieNotice">{COMMENT_TEXT}</div>
        <main><article><header><h1>Harbour</h1><p>By a reporter</p></header>{BODY}<div class="ad">{COMMENT_TEXT}</div>
        <section class="comments">{COMMENTS_HTML}</section></article><aside><p>{COMMENT_TEXT * 9}</p></aside></main>
        <form><label>Mail</label><button>Send</button></form><footer>{COMMENT_TEXT}</footer>""",
        f"""<div class="a">{LINKS}</div><div class="b"><h1>Harbour</h1>{BODY}</div><div class="c">{COMMENTS_HTML}</div>
        <div class="d">Daily, 2019.</div>""",
        f'<form><div class="with-sidebar"><div class="x">{LINKS}</div><div><h1>Harbour</h1>{BODY}</div></div></form>',
        f"<div>{LINKS}</div><h1>Harbour</h1>{BODY}<div>Daily</div>",
        f'<div class="a">{LINKS}</div><div class="b"><h2>Harbour</h2>{"<br><br>".join(PARAGRAPHS)}</div><p>Daily</p>',
        f"<table><tr><td class=a>{LINKS}<td class=b><h1>Harbour</h1>{BODY.replace('</p>', '')}<tr><td>Daily</table>",
    ],
    ids=["semantic", "unnamed", "wrapped", "flat", "line-breaks", "table"],
)
def test_extracts_article_and_removes_boilerplate(page):
    assert (
        extract_article(
            f"<html><head><title>Daily</title></head><body>{page}</body></html>"
        )
        == f"Harbour {ARTICLE}"
    )


def test_ratios_alone_distinguish_article_from_longer_comments():
    assert (
        extract_article(
            f'<div class="b">{BODY * 2}</div><div class="c">{COMMENTS_HTML}</div>'
        )
        == f"{ARTICLE} {ARTICLE}"
    )


def test_article_element_is_not_boilerplate_regardless_of_class():
    page = f'<article class="tag-social"><h1>Harbour</h1>{BODY}</article><div id="comments">{COMMENTS_HTML}</div>'
    assert extract_article(page) == f"Harbour {ARTICLE}"


def test_preserves_headings_lists_quotes_and_tables_within_article():
    inner_html = "<h2>Costs</h2><ul><li>Piles<li>Ropes</ul><blockquote>Fine</blockquote><table><tr><td>1<td>2</table>"
    assert (
        extract_article(f"<article>{BODY}{inner_html}{LINKS}</article>")
        == f"{ARTICLE} Costs Piles Ropes Fine 1 2"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#233;&#xE9; &copy &nope;</p>",
            "a &amp; b <p> éé © &nope;",
        ),
        ("<p> a\n\t b<br>c <b>d</b><i>e</i> </p>", "a b c de"),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes</p>',
            "yes",
        ),
        ("<P><b>one<br><p>two</b> 1 < 2</P></div>", "one two 1 < 2"),
        (
            '<p>yes<span hidden>no</span><span style="display: none">no</span></p>',
            "yes",
        ),
        ("<p>a&#" + "9" * 5000 + ";</p>", "a�"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>", ""),
    ],
    ids=[
        "references",
        "blanks",
        "scripts",
        "unclosed",
        "hidden",
        "huge-reference",
        "no-markup",
        "no-article",
    ],
)
def test_markup_parsing_matches_browser_behavior(markup, text):
    assert extract_article(markup) == text


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_article("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_page = "<div>" * 20_000 + f"<p>{PARAGRAPHS[0]}</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>😀 é</p>"),
        (3, "<p>😀 é</p>"),
        (None, long_page),
    ]
    schema = "page_id long, html string, text string, `a.b` int"
    pages_df = spark.createDataFrame([(*row, "old", 7) for row in rows], schema)
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == ["page_id", "html", "text", "a.b", "n_chars"]
    actual = [(row.page_id, row.text, row.n_chars) for row in extracted_df.collect()]
    long_text = " ".join([PARAGRAPHS[0]] * 20_000)
    assert actual == [
        (1, "", 0),
        (2, "", 0),
        (3, "😀 é", 3),
        (3, "😀 é", 3),
        (None, long_text, len(long_text)),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
