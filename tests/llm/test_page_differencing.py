"""Tests for main text extraction, using synthetic pages."""

import html
import random
import re
from functools import cache

import pytest

from shoptrail.llm import jobs
from shoptrail.llm.html_lines import FURNITURE, extract_text_lines
from shoptrail.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, collect_rows

SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section, article):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return f"<div>Welcome to {section}</div><p>{article}</p><div>All of {section} is ours</div>"


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            lcs_length(a[1:], b[1:]) + 1
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = random.Random(0)
    for _ in range(300):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(25))) for _ in range(2)
        )
        subsequence = tuple(
            left[index] for index in longest_common_subsequence(left, right)
        )
        assert (
            len(subsequence)
            == lcs_length(subsequence, right)
            == lcs_length(left, right)
        )


def test_aligns_very_long_pages_without_truncation():
    lines = list(range(200_000))
    swapped = [lines[-1], *lines[1:-1], lines[0]]
    assert longest_common_subsequence(lines, swapped) == lines[1:-1]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a&amp;b &#x1F600; &lt;i&gt;\n\t c<p>un<b>bro</b>ken<br>d",
            ["a&b 😀 <i> c", "unbroken", "d"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->kept",
            ["kept"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By me</header>",
            ["Title"],
        ),
        (
            "<div class='has-sidebar'><p>kept</p><div id='userComments'><p>gone</div></div>",
            ["kept"],
        ),
        (
            "<p class=ad>gone<p>kept<ul><li class=share>gone<li>item</ul>",
            ["kept", "item"],
        ),
        ("<div><p>kept<h3>3 Comments</h3><p>gone</div><p>after", ["kept", "after"]),
        (
            "<p hidden>a</p><form>b</form><a href=x>Home</a> | <a href=y>Shop</a><p>kept",
            ["kept"],
        ),
        ("</div></p><div>" * 5000 + "<![junk]>deep <a href='cut", ["deep"]),
        (
            "<p>kept<div>" + "<h2>" * 20_000 + "Comments<br>" * 20_000 + "</div>end",
            ["kept", "end"],
        ),
    ],
    ids=[
        "text",
        "unseen",
        "headers",
        "names",
        "open tags",
        "comments",
        "menus",
        "broken",
        "nest",
    ],
)
def test_extracts_content_lines_from_markup(page, expected):
    assert [
        line.text for line in extract_text_lines(page) if line.zone != FURNITURE
    ] == expected


def test_decodes_character_references_of_any_length():
    zeros, nines = "0" * 5000, "9" * 5000
    page = f"<p title='&#{nines};'>&#{zeros}65; &#{nines}; &#{zeros}; &#{zeros}128512;"
    assert [line.text for line in extract_text_lines(page)] == ["A \ufffd \ufffd 😀"]


def test_differencing_removes_boilerplate_without_markup_hints(spark):
    sections = ["blog", "news", "shop"]
    rows = [
        (
            n,
            f"https://Hot.example:80/{sections[n % 3]}/{n}#top",
            make_non_semantic_page(sections[n % 3], generate_text(n)),
        )
        for n in range(120)
    ]
    rows += [
        (n, f"pair.example/?id={n}", make_non_semantic_page("pair", generate_text(n)))
        for n in (200, 201)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert_rows(
        result_df.select("page_id", "text", "n_shared_lines"),
        [(n, generate_text(n), 2) for n, *_ in rows],
    )


def test_removes_unmarked_page_specific_blocks_outside_article(spark):
    def make_page(n):
        article = f"<h1>Title {n}</h1><div><p>{generate_text(n)}<p>Shared notice</div><p>End {n}"
        blocks = f"<div class=a>Offer {n}</div><div>{article}</div><div class=b><p>Reply {n}</div>"
        return f"<form><nav>Menu</nav><h1>Site</h1>{blocks}</form>"

    pages_df = spark.createDataFrame(
        [(n, f"a/{n}", make_page(n)) for n in range(3)], SCHEMA
    )
    expected = [(f"Title {n} {generate_text(n)} End {n}",) for n in range(3)]
    assert_rows(extract_main_text(pages_df).select("text"), expected)


def test_preserves_article_shared_with_duplicate_page_or_other_host(spark):
    urls = ["a.example/1", "a.example/1?utm=x", "a.example/2", "b.example/1"]
    articles = [generate_text(0), generate_text(0), generate_text(1), generate_text(1)]
    rows = [(n, urls[n], make_non_semantic_page("a", articles[n])) for n in range(4)]
    actual = dict(
        collect_rows(
            extract_main_text(spark.createDataFrame(rows, SCHEMA)).select(
                "page_id", "text"
            )
        )
    )
    assert actual == dict(
        enumerate([*articles[:3], f"Welcome to a {generate_text(1)} All of a is ours"])
    )


@pytest.mark.parametrize("tag", ["div", "article"])
def test_consecutive_duplicates_are_compared_with_nearest_distinct_pages(spark, tag):
    article_ids = [0] * 20 + [1, 2] + [3] * 150 + [4] + [5] * 20
    rows, expected, article_id_by_page = [], [], {}
    for host in ("exact", "near"):
        for article_id in article_ids:
            n = len(rows)
            lines = [generate_text(article_id), *[f"{n} views"] * (host == "near")]
            article = f"<{tag}><p>{'<p>'.join(lines)}</{tag}>"
            rows.append(
                (
                    n,
                    f"{host}/{article_id}?utm={n}",
                    make_non_semantic_page(host, article),
                )
            )
            expected.append((n, " ".join(lines), 2))
            article_id_by_page[n] = article_id
    actual = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (
        sorted((row.page_id, row.text, row.n_shared_lines) for row in actual)
        == expected
    )
    for row in actual:
        current_id = article_id_by_page[row.page_id]
        nearest_ids = sorted(
            range(6), key=lambda article_id: abs(article_id - current_id)
        )[1:5]
        assert [
            article_id_by_page[partner_id] for partner_id in row.partner_ids
        ] == nearest_ids


def test_preserves_article_when_host_has_only_near_duplicates(spark):
    rows = [
        (n, f"{tag}/story?utm={n}", f"<{tag}><p>{generate_text(0)}<p>{n} views</{tag}>")
        for n, tag in enumerate(["div", "article"] * 20)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, f"{generate_text(0)} {n} views") for n in range(40)],
    )


def test_short_articles_in_large_template_are_not_treated_as_duplicates(spark):
    template = "".join(f"<div>{generate_text(100 + n)}</div>" for n in range(30))
    rows = [(n, f"a/{n}", f"{template}<p>{generate_text(n, 24)}") for n in range(20)]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, generate_text(n, 24)) for n in range(20)],
    )


def test_removes_lines_in_article_tag_only_if_shared_by_all_compared_pages(spark):
    def make_page(n):
        return f"<article><p>{generate_text(n)}<p>{'A quote' * (n < 2)}<p>Tell your friends</article>"

    result_df = extract_main_text(
        spark.createDataFrame([(n, f"//a/{n}", make_page(n)) for n in range(6)], SCHEMA)
    )
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, generate_text(n) + " A quote" * (n < 2)) for n in range(6)],
    )


def test_handles_edge_case_pages(spark):
    lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "bare"),
        (4, "a/long", "<p>".join(lines)),
    ]
    rows += [(3, "a/x", "<p>twice")] * 2
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        [
            (1, ""),
            (2, ""),
            (None, "bare"),
            (4, " ".join(lines)),
            (3, "twice"),
            (3, "twice"),
        ],
    )
    assert_rows(extract_main_text(pages_df.limit(0)), [])


def test_extracts_exact_article_text_from_sample_pages(spark, sample_shop):
    expected = []
    for page_id, url, page in collect_rows(
        jobs.read(spark, sample_shop(0.01), "pages")
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    result_df = jobs.page_texts(spark, sample_shop(0.01))
    assert_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)
