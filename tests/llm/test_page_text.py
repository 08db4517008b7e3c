"""Test main text extraction on small synthetic websites."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from immolake.llm import page_text
from immolake.llm.alignment import find_lcs_positions
from immolake.llm.page_lines import FURNITURE, read_lines
from immolake.llm.page_text import extract_main_text
from tests.compare import assert_same_rows

ARTICLE_HTML = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second one.</p>"
ARTICLE_TEXT = "Title\nFirst paragraph of the story.\nSecond one."


@pytest.fixture
def extract(frame):
    def extract_texts(pages):
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        result = extract_main_text(frame("page_id long, url string, html string", rows))
        return [row.text for row in sorted(result.select("page_id", "text").collect())]

    return extract_texts


def extract_text_by_markup(html):
    return "\n".join(text for text, role in read_lines(html)[1] if role != FURNITURE)


def build_div_only_page(template, article):
    lines = [
        f"{template} top",
        *article.split("\n"),
        f"{template} small print",
        f"{template} end",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        matched = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[pos] in right_iter for pos in positions
    )
    assert len(positions) == lcs_length(0, 0)


@pytest.mark.parametrize(
    "html",
    [
        f"<title>T</title><style>p{{}}</style><script>a='</p>'</script><!-- x -->{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><nav>Home</nav><article>{ARTICLE_HTML}</article><p>Legal",
        f"<main><article>{ARTICLE_HTML}<div class='inline-ad'>Buy</div><footer>Tags</footer></article>"
        f"<section id=comments><article><p>{'Nice one. ' * 30}</article></section></main>",
        f"<div class=cookieBanner>We use cookies</div><div class='post tag-ads'>{ARTICLE_HTML}</div>",
        f"<form><div class=sidebar-layout><div>{ARTICLE_HTML}</div><div>Elsewhere</div></div></form>",
        f"<ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul>{ARTICLE_HTML}<form>Name</form>",
        f"<article>{ARTICLE_HTML}<p hidden>No<p style='display: none'>No</p><button>Like</button>",
        "<p hidden>No" + ARTICLE_HTML.replace("<h1>", "<h1 id='social-life'>"),
    ],
)
def test_removes_boilerplate_identified_by_markup(html):
    assert extract_text_by_markup(html) == ARTICLE_TEXT


def test_removes_unlabelled_comments_even_if_longer_than_article():
    body = "Told at length. " * 40
    comments = "<div><p>Someone wrote this under the story.</p></div>" * 50
    sections = f"<section><h1>Title</h1><p>{body}</section><section>More.</section>"
    html = (
        f"<div><h1>Site</h1></div><div><div class=x1>{sections}</div>{comments}</div>"
    )
    assert extract_text_by_markup(html) == f"Title\n{body.strip()}\nMore."


def test_keeps_all_content_in_labelled_article_container():
    body = "Told at length. " * 40
    html = f"<div class=post><div><h1>Title</h1>{body}</div><div>More.</div></div><div>Other</div>"
    assert extract_text_by_markup(html) == f"Title\n{body.strip()}\nMore."


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    html = (
        "<article><header><h1> A &amp;\n B </h1></header><p><b>un</b>closed&nbsp;&#233;&lt;i&gt;"
        "<br><p>see <a href=/x>this rather long link</a><ul><li>one<li>two</ul>"
        "<table><tr><td>3<td>4</table><blockquote>x &lt; y</blockquote>tail &copy"
    )
    lines = [
        "A & B",
        "unclosed é<i>",
        "see this rather long link",
        "one",
        "two",
        "3",
        "4",
    ]
    assert extract_text_by_markup(html).split("\n") == [*lines, "x < y", "tail ©"]


@given(
    st.lists(
        st.sampled_from("<,>,</,<!,<![,--,&,#,;,',=, ,p,li,div,h1,<p>,x".split(","))
    )
)
def test_parses_malformed_html_without_error(fragments):
    assert all(text for text, _ in read_lines("".join(fragments))[1])


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", '<a x="', "<script>", "<![x"])
def test_drops_unterminated_markup_without_slowdown(unfinished):
    assert extract_text_by_markup("1 < 2" + unfinished * 300_000) == "1 < 2"


def test_replaces_out_of_range_character_reference():
    assert (
        extract_text_by_markup("&#" + "9" * 5000 + ";") == "\N{REPLACEMENT CHARACTER}"
    )


def test_removes_template_lines_per_site_section(extract, any_size, monkeypatch):
    monkeypatch.setattr(page_text, "_BLOCK_PAGES", 2)
    articles = {
        f"https://{host}/{section}/{number}": (
            host + section,
            f"{section} {number}\nby {number}",
        )
        for host in ("a.example", "b.example")
        for section in ("blog", "news", "shop")
        for number in range(3)
    }
    actual = extract(
        [(url, build_div_only_page(*page)) for url, page in articles.items()]
    )
    assert actual == [article for _, article in articles.values()]


def test_preserves_articles_with_duplicate_pages_or_shared_paragraphs(extract):
    first_html = build_div_only_page("site", "one\ntwo")
    second_html = build_div_only_page("site", "three")
    render_article = "<article><h1>{}</h1><p>A quotation.</p><div>Print this page</div></article>".format
    pages = {
        ("http://a.example/1", first_html): "one\ntwo",
        ("http://A.example/1?from=feed", first_html): "one\ntwo",
        ("http://a.example/2", second_html): "three",
        ("http://b.example/1", render_article("x")): "x\nA quotation.",
        ("http://b.example/2", render_article("y")): "y\nA quotation.",
        ("http://c.example/1", "<div>same</div>"): "same",
        ("http://c.example/1#top", "<div>same</div><!-- later -->"): "same",
    }
    assert extract(pages) == list(pages.values())


def test_handles_nulls_duplicates_and_long_or_deeply_nested_pages(frame):
    lines = [f"line {number} 😀" for number in range(20_000)]
    pages = {
        (None, ARTICLE_HTML): ARTICLE_TEXT,
        ("not a url", ARTICLE_HTML): ARTICLE_TEXT,
        ("http://a.example/", None): "",
        ("http://a.example/", ""): "",
        (
            "http://a.example/long",
            build_div_only_page("t", "\n".join(lines)),
        ): "\n".join(lines),
        (
            "http://a.example/deep",
            "<div>" * 5000 + build_div_only_page("t", "deep"),
        ): "deep",
    }
    actual = extract_main_text(frame("url string, html string", [*pages, *pages]))
    expected = [(*page, text, len(text)) for page, text in pages.items()] * 2
    assert_same_rows(actual.drop("shared_lines").collect(), expected)
