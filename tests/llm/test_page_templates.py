"""Tests for article extraction from synthetic sites, with and without semantic markup."""

import pytest

from formtally.llm.markup import parse
from formtally.llm.page_templates import extract_articles
from tests.llm.support import (
    sort_rows,
    max_partition_rows,
    prose,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article(n: int) -> list[str]:
    return [prose(n, 5), *(prose(100 * n + k, 30) for k in range(1, 2 + n % 4))]


def body(n: int) -> str:
    return "".join(f"<p>{paragraph}" for paragraph in make_article(n)[1:])


def make_non_semantic_page(n: int, aside_words: int = 8) -> str:
    """Build a page whose markup does not distinguish the article from boilerplate."""
    return f"""<div id=a1><div>Home</div><div>The Daily Site</div></div>
        <div class=b><h1>{make_article(n)[0]}</h1><div class=c>{body(n)}<p>Thank you for reading.</div>
        <div class=d>{prose(9000 + n, aside_words)}</div></div><div class=e>Printed on day {n}</div>"""


def make_semantic_page(n: int) -> str:
    return f"""<header><h1>Site</h1></header><div class="page has-sidebar"><div class=cookie-notice>We use cookies</div>
        <article><header><h1>{make_article(n)[0]}</h1></header>{body(n)}<aside>{prose(n + 50, 9)}</aside>
        <form><p>Sign up</form><section id=comments><article>{prose(n + 60, 300)}</article></section></article></div>"""


def extract_texts(spark, rows: list[tuple]) -> list[str]:
    return [
        row.text
        for row in extract_articles(table(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_host_template_finds_article_when_single_page_extraction_fails(spark):
    pages = [make_non_semantic_page(n) for n in range(1, 12)] + [
        make_non_semantic_page(12, aside_words=90)
    ] * 2
    hosts = ["daily.example"] * 12 + ["alone.example"]
    *texts, single_page_text = extract_texts(
        spark, [(n, f"https://{hosts[n]}/{n}", page) for n, page in enumerate(pages)]
    )
    assert texts == ["\n".join(make_article(n)) for n in range(1, 13)]
    assert single_page_text != texts[-1]


def test_host_template_overrides_teaser_article_element(spark):
    pages = {
        n: f"{make_non_semantic_page(n)}<article><p>{prose(7000 + n, 6)}</article>"
        for n in range(1, 12)
    }
    rows = [(n, f"https://daily.example/{n}", page) for n, page in pages.items()]
    assert extract_texts(spark, rows) == ["\n".join(make_article(n)) for n in pages]


@pytest.mark.usefixtures("as_if_large")
def test_large_host_does_not_skew_partitions(spark):
    rows = [
        (n, f"https://daily.example/{n}", make_non_semantic_page(n)) for n in range(400)
    ]
    assert max_partition_rows(extract_articles(table(spark, rows, PAGES_SCHEMA))) < 160


def test_removes_marked_up_boilerplate_regardless_of_host_size(spark):
    seeds = [1, 2, 3, *range(4, 12), *[12] * 6]
    hosts = ["one", "two", "two", *["many"] * 8, *["copies"] * 6]
    rows = [
        (k, f"http://{host}.example/{k}", make_semantic_page(n))
        for k, (n, host) in enumerate(zip(seeds, hosts))
    ]
    assert extract_texts(spark, rows) == ["\n".join(make_article(n)) for n in seeds]


def test_frequently_quoted_lines_are_not_treated_as_boilerplate(spark):
    quotes = [["A much quoted line.", "And its sequel."][: n % 3] for n in range(30)]
    articles = [make_article(n + 1) + lines for n, lines in enumerate(quotes)] + [
        make_article(40)
    ] * 12
    rows = [
        (n, "http://a.example/", f"<article><p>{'<p>'.join(blocks)}</article>")
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == ["\n".join(blocks) for blocks in articles]


LAYOUTS = {
    "marked": "<nav>Home</nav><article><h1>{0}</h1>{1}<p>Thank you for reading.</article>",
    "unmarked": """<div id=a1><div>Home</div><div>The Daily Site</div></div><div class=b><h1>{0}</h1>
        <div class=c>{1}<p>Thank you for reading.</div><div class=d>{2}</div></div>""",
}
BASE_ARTICLE = [prose(5000, 5), *(prose(5000 + k, 30) for k in range(1, 15))]
DUPLICATE_VARIANTS = {
    "exact": lambda n: BASE_ARTICLE,
    "repeated line": lambda n: [*BASE_ARTICLE, BASE_ARTICLE[2]],
    "changed line": lambda n: [
        *BASE_ARTICLE[:3],
        prose(6000 + n, 40),
        *BASE_ARTICLE[4:],
    ],
    "changed headline": lambda n: [prose(6000 + n, 5), *BASE_ARTICLE[1:]],
    "another line changed in each": lambda n: [
        *BASE_ARTICLE[:n],
        prose(6000 + n, 40),
        *BASE_ARTICLE[n + 1 :],
    ],
    "long changed line": lambda n: [*BASE_ARTICLE[:3], prose(6000 + n, 200)],
    "headline or long line": lambda n: [
        prose(6000 + n // 9, 5),
        *BASE_ARTICLE[1:3],
        prose(7000 + min(n, 4), 200),
    ],
}


def assert_whole_articles(
    spark, layout: str, articles_by_host: list[list[list[str]]]
) -> None:
    articles = [
        (host, blocks)
        for host, host_articles in enumerate(articles_by_host)
        for blocks in host_articles
    ]
    rows = [
        (
            n,
            f"http://h{host}.example/{n}",
            layout.format(headline, f"<p>{'<p>'.join(lines)}", prose(9000 + n, 8)),
        )
        for n, (host, (headline, *lines)) in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == ["\n".join(blocks) for _, blocks in articles]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("copy", DUPLICATE_VARIANTS)
def test_preserves_article_duplicated_on_a_third_or_fifth_of_host_pages(
    spark, layout, copy
):
    duplicates = [DUPLICATE_VARIANTS[copy](n) for n in range(10)]
    articles_by_host = [
        [make_article(n + 1) for n in range(n_unique)] + duplicates
        for n_unique in (20, 40)
    ]
    assert_whole_articles(spark, LAYOUTS[layout], articles_by_host)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_preserves_lines_quoted_from_heavily_duplicated_article(spark, layout):
    unique_articles = [make_article(n + 1) for n in range(19)]
    articles_by_host = [
        [
            *unique_articles,
            make_article(23) + BASE_ARTICLE[1:end],
            *[BASE_ARTICLE] * n_copies,
        ]
        for end in (2, 3)
        for n_copies in (10, 200)
    ]
    assert_whole_articles(spark, LAYOUTS[layout], articles_by_host)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_preserves_article_when_host_has_only_near_duplicates(spark, layout):
    plain_layout = LAYOUTS[layout].replace("<p>Thank you for reading.", "")
    assert_whole_articles(
        spark,
        plain_layout,
        [[[*BASE_ARTICLE, f"Updated on day {n}."] for n in range(8)]],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_longer_than_article(spark, layout):
    verbose_layout = (
        LAYOUTS[layout].replace("Thank you for reading.", prose(8000, 50))
        + f"<div class=e>{prose(8001, 900)}"
    )
    assert_whole_articles(
        spark, verbose_layout, [[make_article(n + 1) for n in range(12)]]
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a&amp;lt; &#233;&nbsp;<B>b</B>c\n d<br/>e", ["a&lt; é bc d", "e"]),
        (
            '<script>"</p>"</script><!-- <p>x --><p title="a>b">1 < 2<style>p{}',
            ["1 < 2"],
        ),
        (
            "<title>t</title></div></p>a<svg/>b<ul><li>c<li>d</ul><p class='",
            ["ab", "c", "d"],
        ),
        ("<div>" * 20_000 + "deep" + "<" * 20_000, ["deep" + "<" * 20_000]),
    ],
    ids=["references", "hidden", "unbalanced", "deep"],
)
def test_malformed_markup(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


def test_edge_case_rows(spark):
    long_article = [prose(n, 20) for n in range(3000)]
    rows = [
        (1, None, None, ""),
        (2, "http://a.example", "", ""),
        (None, None, "<p>a", "a"),
        (3, "::", "plain", "plain"),
        (4, "http://b.example", "<p>b", "b"),
        (4, "http://b.example", "<p>b", "b"),
        (5, "", "<nav>menu</nav>", ""),
        (
            5,
            "http://a.example",
            "<p>" + "<p>".join(long_article),
            "\n".join(long_article),
        ),
    ]
    pages = with_conflicting_columns(table(spark, rows, f"{PAGES_SCHEMA}, text string"))
    assert sort_rows(extract_articles(pages).collect()) == sort_rows(
        (n, url, text) for n, url, _, text in rows
    )


def test_empty_input(spark):
    assert extract_texts(spark, []) == []
