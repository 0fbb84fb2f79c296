"""Tests for main-text extraction by wrapper induction, on synthetic sites and the sample pages."""

import html
import re
from collections import defaultdict
from itertools import count
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesift.llm.dom import parse_page
from namesift.llm.extraction import extract_main_text
from namesift.llm.queries import page_texts
from namesift.llm.tables import PAGES_SCHEMA
from namesift.llm.wrappers import Slot, extract_main_texts, simple_tree_matching
from namesift.sources.tables import create_small_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_same_rows, read_rows


def make_article_blocks(n: int) -> list[str]:
    return [
        random_text(n, 4),
        *(random_text(100 * n + i, 30) for i in range(1, 3 + n % 3)),
    ]


def unlabelled_page(n: int, disclaimer_words: int = 300) -> str:
    """Build a page with no markup hints for boilerplate and a disclaimer as its longest text."""
    headline, *paragraphs = make_article_blocks(n)
    comments = (
        f"<div class=k><b>user {i}</b><p>{random_text(-n - i, 40)}</div>"
        for i in range(n % 4)
    )
    return f"""<div class=a>The Daily Example</div>{"<div class=z>We use biscuits.</div>" * (n % 2)}
        <div class=b>{random_text(900 + n, 8)}</div>
        <div class=c><h1>{headline}</h1><div class=s>Pass this story on</div>
        <div class=d><p>{"<p>".join(paragraphs)}<p>Thank you for reading.</div></div>
        <div class=e>{"".join(comments)}</div>
        <div class=f><p>{random_text(999, disclaimer_words)}</div>"""


def labelled_page(n: int) -> str:
    headline, *paragraphs = make_article_blocks(n)
    return f"""<title>{headline}</title><body class="has-sidebar comments-open"><form id=page>
        <header><h1>The Daily Example</h1></header><nav><a href=/>{random_text(n, 2)}</a></nav>
        <main><article><header><h1 id=share-prices>{headline}</h1></header>
        <div class=inlineAd>{random_text(900 + n, 8)}</div><p>{"</p><p>".join(paragraphs)}
        <span hidden>unseen</span><button>Like</button></p><aside>{random_text(800 + n, 200)}</aside>
        <section id=comments><article>{random_text(700 + n, 300)}</article></section></article></main>
        <footer>{random_text(600 + n, 5)}</footer></form>"""


def extract_texts(*pages: str) -> list[str]:
    return extract_main_texts([parse_page(page) for page in pages])


def make_tree(label: str, *children: Slot) -> Slot:
    return Slot(label, list(children), {})


def test_tree_matching_preserves_hierarchy_and_sibling_order():
    a = make_tree(
        "r",
        make_tree("x", make_tree("p"), make_tree("q")),
        make_tree("y"),
        make_tree("x", make_tree("s")),
    )
    b = make_tree(
        "r",
        make_tree("y"),
        make_tree("x", make_tree("q"), make_tree("p"), make_tree("q")),
        make_tree("z", make_tree("y")),
    )
    assert simple_tree_matching(a, b, {}) == (4, [(0, 1)])
    assert simple_tree_matching(a, a, {})[0] == 7
    assert simple_tree_matching(a, make_tree("other", *a.children), {}) == (0, [])


def test_template_detection_requires_multiple_pages():
    pages = [unlabelled_page(n) for n in range(1, 9)]
    assert extract_texts(*pages) == [
        "\n\n".join(make_article_blocks(n)) for n in range(1, 9)
    ]
    assert random_text(999, 300) in extract_texts(pages[0])[0]


@pytest.mark.parametrize("numbers", [range(1, 5), range(1, 9), [1] * 20 + [2, 3, 4]])
def test_removes_template_much_longer_than_articles(numbers):
    pages = [unlabelled_page(n, disclaimer_words=2000) for n in numbers]
    expected = ["\n\n".join(make_article_blocks(n)) for n in numbers]
    assert extract_texts(*pages) == expected
    assert (
        extract_texts(*pages, *map(labelled_page, range(11, 19)))[: len(pages)]
        == expected
    )


@pytest.mark.parametrize("site_name", ["", "<h1>The Daily Example</h1>"])
def test_removes_long_template_when_articles_have_no_headline(site_name):
    articles = [random_text(n, 40) for n in range(6)]
    pages = (
        f"{site_name}<div class=c>{article}</div><div class=f>{random_text(999, 2000)}"
        for article in articles
    )
    assert extract_texts(*pages) == articles


def test_preserves_article_when_duplicates_differ_in_ads_and_comments():
    headline = random_text(1, 4)
    body = random_text(2, 2000)
    near_duplicates = (
        f"""<div class=b>{random_text(900 + n, 40)}</div><div class=c><h1>{headline}</h1>
        <div class=s>{n} readers</div><p>{body}</div><div class=e>{random_text(800 + n, 40)}</div>"""
        for n in range(8)
    )
    assert all(
        text.startswith(headline) and text.endswith(body)
        for text in extract_texts(*near_duplicates)
    )


def test_template_only_page_returns_empty_text():
    template_only = re.sub(
        r"<div class=b>.*?</div>|<h1>.*?</h1>", "", unlabelled_page(8)
    )
    template_only = template_only.replace("<p>".join(make_article_blocks(8)[1:]), "")
    assert extract_texts(*map(unlabelled_page, range(1, 8)), template_only)[-1] == ""


@pytest.mark.parametrize("pages", [1, 2, 6])
def test_removes_labelled_boilerplate_that_varies_by_page(pages):
    page_ids = range(1, pages + 1)
    assert extract_texts(*map(labelled_page, page_ids)) == [
        "\n\n".join(make_article_blocks(n)) for n in page_ids
    ]


def test_duplicates_and_shared_paragraphs_are_not_treated_as_template():
    near_duplicates = [labelled_page(1).replace("Like", f"{n} likes") for n in range(9)]
    quoting_page = labelled_page(2).replace(
        make_article_blocks(2)[1], make_article_blocks(1)[1]
    )
    *duplicate_texts, quoting_text = extract_texts(*near_duplicates, quoting_page)
    assert (
        set(duplicate_texts) == {"\n\n".join(make_article_blocks(1))}
        and make_article_blocks(1)[1] in quoting_text
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        ("<p>a&amp;b &eacute;&#233;&#xE9;\n\t<b>c</b>d<br>e", "a&b ééé cd e"),
        ("<p>e<p><b>f<br><p>g", "e\n\nf\n\ng"),
        (
            '<script>x = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        ("<ul><li>a<li>b</ul>", "a\n\nb"),
        ("<article><table><tr><td>c<td>d</table>e</article>f", "c\n\nd\n\ne"),
        ("<nav><a>never closed<article><h1>a</h1><p>b", "a\n\nb"),
        ("<p>a<span class=ad>never closed</p><p>b", "a\n\nb"),
        ("<p>a<button>never closed</p><p>b", "a\n\nb"),
        ("<div class=menu><a class=ad><div>x</div>y</a>z</div><p>a", "a"),
        ("<pre>a <span class=comment># b</span></pre>", "a # b"),
        ("<p>cut off" + "<a " * 100_000, "cut off"),
        ("<p>Q&A", "Q&A"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![odd]><p>a &#" + "9" * 5000 + ";", "a �"),
        ("<article><h1><a>only</a></h1><p><a>links</a></article>", "only\n\nlinks"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=count(),
)
def test_converts_html_to_text_blocks(page, text):
    assert extract_texts(page) == [text]


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <a> </a> <nav> <li> <td> <svg> <!-- < &# x y".split()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_malformed_html_returns_one_text_per_page(pages):
    assert len(extract_texts(*pages)) == len(pages)


def test_handles_edge_case_rows_and_host_with_multiple_cohorts(spark):
    cases = [
        (
            n,
            f"https://user@News.example:80/{n}",
            unlabelled_page(n),
            "\n\n".join(make_article_blocks(n)),
        )
        for n in range(1, 91)
    ]
    cases += [cases[0]] * 300 + [
        (None, None, None, ""),
        (0, "::", "", ""),
        (0, None, "<p>a", "a"),
    ]
    cases += [
        (-1, "//long.example", "<p>word" * 20_000, "\n\n".join(["word"] * 20_000))
    ]
    pages = with_conflicting_columns(
        create_small_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_same_rows(extract_main_text(pages), [(*case[:2], case[3]) for case in cases])


@pytest.mark.parametrize(
    "megabytes",
    [[0] * 129, [0] * 131, [0] * 257, [1] * 34, [33] + [0] * 8, [17] * 5],
    ids=[
        "one_left",
        "three_left",
        "three_parts",
        "large_pages",
        "one_huge_page",
        "all_huge",
    ],
)
def test_removes_template_from_every_page_of_chunked_cohort(spark, megabytes):
    sizes_mb = dict(zip(count(1, 2), megabytes))
    rows = [
        (
            n,
            "//news.example",
            f"{unlabelled_page(n)}<script>{' ' * size_mb * 2**20}</script>",
        )
        for n, size_mb in sizes_mb.items()
    ]
    texts = extract_main_text(
        create_small_df(spark, rows, PAGES_SCHEMA), cohort_pages=1000
    )
    assert_same_rows(
        texts["page_id", "text"],
        [(n, "\n\n".join(make_article_blocks(n))) for n in sizes_mb],
    )


def article_element(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n\n".join(filter(None, blocks))


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = [
        (page["page_id"], page["url"], text := article_element(page["html"]), len(text))
        for page in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(page_texts(spark, sample_dir), expected)


def test_wrappers_extract_sample_articles_without_semantic_markup(sample_dir):
    pages_by_host = defaultdict(list)
    for page in read_rows(sample_dir, "pages"):
        pages_by_host[urlsplit(page["url"]).hostname].append(page["html"])
    for pages in (pages for pages in pages_by_host.values() if len(pages) >= 3):
        unlabelled_pages = (
            re.sub(r"<(/?)(?:article|div|footer|nav)[^>]*>", r"<\1div>", page_html)
            for page_html in pages
        )
        assert extract_texts(*unlabelled_pages) == list(map(article_element, pages))
