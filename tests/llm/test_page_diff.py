import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import queries
from meterhouse.llm.alignment import longest_common_subsequence
from meterhouse.llm.html_lines import parse_html_lines
from meterhouse.llm.page_diff import extract_main_text
from tests.llm import brute_force
from tests.llm.support import make_random_text, read_stored_rows, table
from tests.support import assert_rows

ITEMS = st.lists(st.integers(0, 5), max_size=30)


@settings(deadline=None, max_examples=300)
@given(ITEMS, ITEMS)
def test_alignment_is_longest_common_subsequence(left, right):
    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in remaining for position in positions
    )
    assert len(positions) == brute_force.common_subsequence_length(left, right)


@pytest.mark.parametrize(
    ("page", "content"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;lt; &#233;<br>next<p>1 < 2 <i title='>'>x",
            ["a bold &lt; é", "next", "1 < 2 x"],
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>'</p>'</script >a<!-- <p>b -->c<script>open",
            ["ac"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form><input>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="top-ad">x</div><div id=cookieNotice>y</div><div class="has-sidebar shadow">a</div>',
            ["a"],
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href="/b">B</a> |</ul><p>See <a href="/">this</a>',
            ["See this"],
        ),
        (
            "x<article><header><h1>T</h1><p>By X</header><p>a<article>reply</article><p>b</article>y",
            ["T", "a", "b"],
        ),
        (
            '<form>out<main><p>a<div class="comments"><article>c</article></div></main></form>',
            ["a"],
        ),
        (
            'a<svg/>b<svg><text>c</text></svg><span hidden>d</span><p style="display: none">e</p>f',
            ["ab", "f"],
        ),
        (
            "<b><p>a</b>b</p></div></p><![weird]><table><tr><td>c<td>d</table>",
            ["ab", "c", "d"],
        ),
    ],
)
def test_parser_separates_content_from_boilerplate(page, content):
    assert [
        line.text for line in parse_html_lines(page) if not line.is_furniture
    ] == content


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "</span><b>", "<", '<p a="']
)
def test_parser_handles_large_malformed_html(piece):
    assert parse_html_lines("text<hr>" + piece * 100_000)[0].text == "text"


def test_main_text_matches_article_element(spark, medium_data):
    expected = []
    for page_id, url, page in read_stored_rows(medium_data, "pages"):
        article = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(
        queries.main_texts(spark, medium_data).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_page_diff_removes_boilerplate_without_semantic_markup(spark, many_small_tasks):
    def make_page(section: str, page_id: int) -> str:
        story = f"<p>Story {page_id}</p><p>A line that all stories quote.</p>"
        return f"<div>Welcome to {section}</div><div>{story}</div><div>More of {section}</div>Goodbye"

    sections = {
        page_id: "news" if page_id < 35 else "sport" for page_id in range(10, 60)
    }
    rows = [
        (page_id, f"http://site.test/{section}/{page_id}", make_page(section, page_id))
        for page_id, section in sections.items()
    ]
    neighbours = {
        page_id: page_id + 1 if page_id % 10 == 0 or page_id == 35 else page_id - 1
        for page_id in sections
    }
    assert_rows(
        extract_main_text(table(spark, "pages", rows)).drop("url"),
        [
            (
                page_id,
                f"Story {page_id}\nA line that all stories quote.",
                neighbours[page_id],
                3,
                0,
            )
            for page_id in sections
        ],
    )


def test_page_diff_preserves_content_of_near_duplicate_page(spark):
    def make_page(day: int, story: str) -> str:
        return f'<div>Site</div><div>Day {day}</div><div class="part">{story}</div><div class="part">Quoted</div>'

    story = make_random_text(50, 1)
    other_story = make_random_text(50, 2)
    rows = [
        (1, "http://a.test/x", make_page(1, story)),
        (2, "http://a.test/x?2", make_page(2, story)),
    ]
    result_df = extract_main_text(
        table(
            spark, "pages", [*rows, (3, "http://a.test/y", make_page(3, other_story))]
        )
    )
    assert_rows(
        result_df.where("page_id = 2").select("text", "neighbour_id"),
        [(f"Day 2\n{story}\nQuoted", 3)],
    )


def test_extraction_handles_edge_case_pages(spark, long_text, many_small_tasks):
    duplicate_html = "<nav>Menu</nav><div>Site</div><div>Same story</div>"
    expected_by_row = {
        (1, "http://a.test/x", duplicate_html): ("Site\nSame story", None, 0, 1),
        (2, "http://a.test/x?print", duplicate_html): ("Site\nSame story", None, 0, 1),
        (None, "http://b.test/", f"<div>Site</div><p>{long_text}"): (
            long_text,
            4,
            1,
            0,
        ),
        (4, "http://B.test/y", "<div>Site</div><p>Short"): ("Short", None, 1, 0),
        (5, None, "<div>Site</div><p>One"): ("Site\nOne", None, 0, 0),
        (5, "no url", "<div>Site</div><p>Two"): ("Site\nTwo", None, 0, 0),
        (6, "http://c.test/", None): ("", None, 0, 0),
        (7, "http://c.test/", ""): ("", None, 0, 0),
    }
    input_rows = [*expected_by_row, (1, "http://a.test/x", duplicate_html)]
    assert_rows(
        extract_main_text(table(spark, "pages", input_rows)),
        [(*row[:2], *expected_by_row[row]) for row in input_rows],
    )


def test_empty_input_returns_no_rows(spark, no_data):
    assert queries.main_texts(spark, no_data).collect() == []
