import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscope.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    smooth,
)
from tests.llm.corpus import normalize_rows, make_pages_df, make_sentence

# These pages, including their ads and reader comments, are synthetic test data.
PARAGRAPHS = [
    make_sentence(1, 60),
    "Short.",
    make_sentence(2, 45),
    make_sentence(3, 70),
    "End.",
]
ARTICLE = "<h1>The title</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
BODY = ARTICLE.removeprefix("<h1>The title</h1>")
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
COMMENT_HTML = f"<p>{make_sentence(4, 12)}</p>"
LONG_COMMENT_HTML = f"<p>{make_sentence(5, 400)}</p>"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><script>var a = "<p>x</p>";</script></head>
        <header>{COMMENT_HTML}</header><nav>{MENU}</nav><main><article>{ARTICLE}</article></main>
        <aside>{LONG_COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>""",
    "named": f"""<div id="cookieNotice">{COMMENT_HTML}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE}<div class="ad-slot">{COMMENT_HTML}</div></div>
        <div class="comments">{LONG_COMMENT_HTML * 9}</div></div>""",
    "unnamed": f"<body><div>{MENU}</div><div>{ARTICLE}</div><div>{COMMENT_HTML}{MENU}</div></body>",
    "unnamed comments": f"""<div>{MENU}</div><div>{ARTICLE}</div>
        <div>{f"<div><h4>A reader</h4>{LONG_COMMENT_HTML}</div>" * 5}</div>""",
    "flat": f"<body>{MENU}<div>{make_sentence(7, 30)}</div>{ARTICLE}<div>{make_sentence(8, 30)}</div></body>",
    "boxes as paragraphs": f"{MENU}<div>{ARTICLE.replace('p>', 'div>')}</div><div>Imprint</div>",
    "sections": f"""<div>{COMMENT_HTML}{MENU}</div><div><h1>The title</h1><p>{PARAGRAPHS[0]}</p>
        <section><h2>{PARAGRAPHS[1]}</h2><p>{PARAGRAPHS[2]}</p></section>
        <div>Try <a href=x>{make_sentence(9, 5)}</a></div>
        <section><p>{PARAGRAPHS[3]}</p><ul><li>{PARAGRAPHS[4]}</ul></section></div>{COMMENT_HTML}""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{COMMENT_HTML}{MENU}</table><p>Imprint",
    "own header": f"""<article><header><h1>The title</h1><p>Share this</p></header>
        <section>{BODY}</section><form><label>Your reply</label></form></article>""",
    "title outside": f"<body>{MENU}<h1>The title</h1><div>{BODY}</div><div>Imprint</div></body>",
    "wrapped in a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><button>Send</button></form>",
    "hidden parts": f"""<div>{ARTICLE}<p hidden>no<p style="display: none">no</p>
        <noscript><p>no</p></noscript><!-- <p>no</p> -->{MENU}</div>""",
    "comments as articles": f"""<article>{ARTICLE}</article>
        <article><h4>A reader</h4>{LONG_COMMENT_HTML * 9}</article>""",
    "nested comments": f"""<article>{ARTICLE}<section><h2>What readers say</h2>
        <article>{COMMENT_HTML}</article><article>{LONG_COMMENT_HTML * 9}</article></section></article>""",
    "nested body": f"<article><h1>The title</h1><article>{BODY}</article></article>{COMMENT_HTML}",
    "headed links": f"<article>{ARTICLE}<section><h3>Read on</h3>{MENU}</section></article>",
    "title in a box": f"""<article><nav>{MENU}</nav><div><h1>The title</h1>
        <p class="share">Tell a friend</p></div>{BODY}</article>""",
    "cut off": f"<nav>{MENU}</nav><div><div>{ARTICLE.replace('</p>', '')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == "\n".join(
        ["The title", *PARAGRAPHS]
    )


def test_decodes_entities_and_normalizes_whitespace():
    html = "<article><p> Fish\n &amp;\t<b>chi</b>ps &#233;&lt;i&gt; <a href=x>here</a><br>next"
    assert extract_article_text(html) == "Fish & chips é<i> here\nnext"
    assert extract_article_text(f"<p>a&#{'9' * 5000};&#xD800;b") == "a\ufffd\ufffdb"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([1, 1, 1, 1, 90, 80, 2, 85, 95, 1, 1, 1, 1.0]))
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div class>|</div>|<nav>|<h1>|<a href>|<![x|<!--|&#x|<td>|<svg/>".split(
                "|"
            )
            + ["<article>", "<section>", "<header>", "word", "word", " ", "<", ">"]
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_edge_case_pages(spark):
    long_text = make_sentence(6, 100_000)
    rows = [(1, "u", None), (None, None, ""), (2, "v", "<p>x"), (2, "v", "<p>x")]
    rows += [(3, "w", f"{'<div>' * 5000}{long_text}"), (4, "x", f"<nav>{MENU}</nav>")]
    texts = ["", "", "x", "x", long_text, ""]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert normalize_rows(
        extract_main_text(make_pages_df(spark, rows)).collect()
    ) == normalize_rows(expected)
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
