import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlewatch.llm import jobs
from candlewatch.llm.html_lines import FURNITURE, select_main_content, extract_lines
from candlewatch.llm.page_diff import find_common_lines, extract_main_text
from tests.llm.corpus import collect_multiset, lines, new_session_with_partitions

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_text_by_markup(page):
    return " ".join(
        line.text
        for line in select_main_content(
            [line for line in extract_lines(page) if line.verdict != FURNITURE]
        )
    )


def make_page_without_semantic_markup(section, article):
    """Build a synthetic page whose markup does not distinguish the template from the article."""
    blocks = [
        f"Welcome to the {section} desk",
        "Sign in to read more",
        *article,
        f"More from {section}",
        "Imprint",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; <b>b</b>c&nbsp;\n d<br>e<p>&#x1F600;&copy 1 < 2",
            "a &lt; bc d e 😀© 1 < 2",
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</SCRIPT>a<!-- <p>b -->c<![x]><?y?>",
            "ac",
        ),
        ("<p title='a>b' lang=it's>a</p><a href=\"cut", "a"),
        (
            "<nav><ul><li>m<li>n</ul></nav><div class='top ad'>x<div>y</div>z</div><p>a</p><footer>f",
            "a",
        ),
        (
            "x<article><header><h1>T</h1></header><p>a <span hidden>h</span> b<form>f</form></article>y",
            "T a b",
        ),
        (
            "<main><article>a</article><section id=comments><article>c</article></section></main>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><article><p>a</article></div><aside>s</aside></form>",
            "a",
        ),
        (
            "<div><a href=1>Home</a> <a href=2>About</a></div><p>see <a href=3>this</a> page</p>",
            "see this page",
        ),
        ("<p class=notice>n<p>a</div></span><table><tr><td>b<td>c</table>", "a b c"),
        (
            "<div><h1>T</h1></div><div><div><p>first<p>second</div><div><p>offer</div></div>",
            "T first second",
        ),
        (
            "<div><p>a</p><div><p>a long<p>boxed quote</div></div><div>offer</div>",
            "a a long boxed quote",
        ),
        ("<div><p>a</div><div><p>much longer</div><div><p>c</div>", "a much longer c"),
    ],
)
def test_extracts_main_text_from_markup(page, text):
    assert extract_text_by_markup(page) == text


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>", "</i><b>", "<", '<p a="', "<script>", "<p>x", "9"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert len(extract_lines("&#" + piece * 100_000)) <= 100_001


@given(st.text("abc", max_size=25), st.text("abcd", max_size=25))
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_table = [[0] * (len(right) + 1)]
    for symbol in left:
        lcs_table.append([0])
        for i, other in enumerate(right):
            lcs_table[-1].append(
                max(
                    lcs_table[-2][i] + (symbol == other),
                    lcs_table[-2][i + 1],
                    lcs_table[-1][-1],
                )
            )
    positions = find_common_lines(left, right)
    right_iter = iter(right)
    assert len(positions) == lcs_table[-1][-1]
    assert positions == sorted(set(positions)) and all(
        left[i] in right_iter for i in positions
    )


def test_diff_removes_unmarked_template_regardless_of_partitioning(spark):
    sections = ["news", "sport", "travel"] * 30
    rows = [
        (
            n,
            f"https://A.example/{s}/{n}",
            make_page_without_semantic_markup(s, lines(n, 3)),
        )
        for n, s in enumerate(sections)
    ]
    single_partition, multi_partition = (
        extract_main_text(
            new_session_with_partitions(spark, n).createDataFrame(rows, PAGE_SCHEMA)
        ).collect()
        for n in (1, 19)
    )
    assert sorted(single_partition) == sorted(multi_partition)
    assert [(row.text, row.n_shared_lines) for row in sorted(multi_partition)] == [
        (" ".join(lines(n, 3)), 4) for n in range(90)
    ]
    assert all(
        sections[row.partner_id] == sections[row.page_id] for row in multi_partition
    )


def test_diff_skips_duplicates_and_other_hosts_and_keeps_quoted_paragraphs(spark):
    story = lines(0, 3)
    quoted = f"<p>{lines(1, 1)[0]}</p><div>Tell a friend</div>"
    rows = [
        (0, "http://a.example/story", make_page_without_semantic_markup("news", story)),
        (
            1,
            "https://a.example:443/story?from=feed#top",
            make_page_without_semantic_markup("news", story),
        ),
        (
            2,
            "http://a.example/tale",
            make_page_without_semantic_markup("news", lines(2, 1)),
        ),
        (3, "http://b.example/1", f"<article>{quoted}<p>{story[0]}</p></article>"),
        (4, "http://b.example/2", f"<article>{quoted}<p>{story[1]}</p></article>"),
        (5, "http://c.example/1", "<div>Tell a friend</div>"),
    ]
    actual = sorted(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    )
    assert [(row.text, row.partner_id) for row in actual] == [
        (" ".join(story), 2),
        (" ".join(story), 2),
        (lines(2, 1)[0], 1),
        (f"{lines(1, 1)[0]} {story[0]}", 4),
        (f"{lines(1, 1)[0]} {story[1]}", 3),
        ("Tell a friend", None),
    ]


@pytest.mark.parametrize("n_partitions", [1, 19])
def test_pairs_each_page_in_long_duplicate_run_with_nearest_distinct_page(
    spark, n_partitions
):
    story = lines(0, 5)
    cases = [
        (n, f"a.example/story?from={n:02}", story, 50 if n < 25 else 51)
        for n in range(50)
    ]
    cases += [
        (50, "a.example/essay", lines(1, 3), 0),
        (51, "a.example/tale", lines(2, 3), 49),
    ]
    cases += [
        (n, f"b.example/story?from={n}", [*story, f"{n} views"], 150)
        for n in range(100, 150)
    ]
    cases += [(150, "b.example/tale", lines(2, 3), 149)]
    cases += [(n, f"c.example/story?from={n}", story, None) for n in range(200, 220)]
    rows = [
        (n, url, make_page_without_semantic_markup("news", article))
        for n, url, article, _ in cases
    ]
    actual = sorted(
        extract_main_text(
            new_session_with_partitions(spark, n_partitions).createDataFrame(
                rows, PAGE_SCHEMA
            )
        ).collect()
    )
    assert [row.partner_id for row in actual] == [
        partner_id for *_, partner_id in cases
    ]
    assert [row.text for row in actual[:-20]] == [
        " ".join(article) for _, _, article, _ in cases[:-20]
    ]


@pytest.mark.parametrize("n_template_lines", [20, 500])
def test_short_articles_in_large_template_are_not_duplicates(spark, n_template_lines):
    template = lines(99, n_template_lines)
    articles = [lines(n, 1, width)[0] for n, width in enumerate((10, 10, 6))]
    rows = [
        (
            n,
            f"a.example/{n}",
            make_page_without_semantic_markup("news", [article, *template]),
        )
        for n, article in enumerate(articles)
    ]
    actual = sorted(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    )
    assert [(row.text, row.partner_id) for row in actual] == list(
        zip(articles, (1, 0, 1))
    )


def test_duplicates_with_different_boilerplate_or_small_edits_are_not_paired(spark):
    story = lines(0, 30)
    articles = [
        story,
        story,
        [*story, "Print version"],
        [f"{story[0]} indeed", *story[1:]],
    ]
    articles += [
        [*story, f"Last updated 2024-08-0{day} 12:34:5{day} UTC"] for day in (1, 2)
    ] + [lines(1, 3)]
    rows = [
        (
            n,
            f"a.example/{n}",
            f"<nav>{lines(100 + n, 1, 100)[0]}</nav>{make_page_without_semantic_markup('news', article)}",
        )
        for n, article in enumerate(articles)
    ]
    actual = sorted(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    )
    assert [row.partner_id for row in actual] == [6] * 6 + [5]
    assert [row.text for row in actual] == [" ".join(article) for article in articles]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    def extract_article(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = jobs.read_table(spark, sample_tables, "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in sorted(pages)
    ]
    assert [
        row[:4] for row in sorted(jobs.page_texts(spark, sample_tables).collect())
    ] == expected


def test_handles_edge_case_rows(spark):
    long_article = lines(0, 20_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<p>😀", "😀"),
        (None, "not a url", "plain", "plain"),
        *[(5, "http://a.example/5", "<p>twice", "twice")] * 2,
        (6, "http://a.example/6", "<p>".join(long_article), " ".join(long_article)),
    ]
    pages = spark.createDataFrame(cases, f"{PAGE_SCHEMA}, text string").selectExpr(
        "*", "1 AS place", "2 AS lines"
    )
    result_df = extract_main_text(pages).select("page_id", "url", "text", "n_chars")
    assert collect_multiset(result_df) == collect_multiset(
        pages.selectExpr("page_id", "url", "text", "length(text)")
    )
    assert extract_main_text(pages.limit(0)).collect() == []
