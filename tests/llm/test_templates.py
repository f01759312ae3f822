"""Tests for site template (boilerplate) removal. All pages, including malformed ones, are synthetic."""

import pytest

from sparkspread.llm.markup import Page
from sparkspread.llm.templates import extract_main_text, extract_page_text
from tests.llm.corpus import create_corpus_df, generate_text
from tests.support import values


def article(seed: int) -> list[str]:
    return [
        generate_text(seed, 5),
        generate_text(seed + 1_000, 60),
        generate_text(seed + 2_000, 30),
    ]


def make_unlabelled_page(seed: int, page_number: int) -> str:
    """Build a page whose boilerplate, including one line inside the article, is detectable only by repetition."""
    title, first_paragraph, second_paragraph = article(seed)
    return f"""<html><body><div id=x{page_number}>The Daily Example</div><table><tr><td>News<td>Sport</table>
        <div><h2>{title}</h2><p>{first_paragraph}<p>Tell a friend about us.</p>
        <div>Offer {page_number % 4} ends soon</div><p>{second_paragraph}</div>
        <div>{generate_text(0, 300)}</div>"""


def extract_text(markup: str) -> str:
    return extract_page_text(markup.encode(), {}, 1)[0]


def test_removes_subtrees_repeated_within_a_host(spark, either_join):
    hosts = ("a.example:443", "A.example")
    pages = [
        (n, f"https://{hosts[n % 2]}/{n}", make_unlabelled_page(n, n))
        for n in range(1, 25)
    ]
    other_host_page = (99, "https://b.example/", "<div>The Daily Example</div>")
    actual = values(
        extract_main_text(create_corpus_df(spark, "pages", [*pages, other_host_page])),
        "page_id",
        "text",
        "template_chars",
    )
    articles = [(n, "\n".join(article(n))) for n in range(1, 25)]
    assert [row[:2] for row in actual] == [*articles, (99, "The Daily Example")]
    assert [template_chars > 1_000 for _, _, template_chars in actual] == [
        True
    ] * 24 + [False]


def test_removes_section_repeated_on_three_pages_of_a_large_host(spark, either_join):
    def make_page(page_id: int) -> tuple:
        title, first_paragraph, second_paragraph = article(page_id)
        section_text = (
            "On three pages" if page_id < 3 else "On two pages" if page_id < 5 else ""
        )
        markup = f"<article><h1>{title}</h1><p>{first_paragraph}<p>{second_paragraph}</p><section>{section_text}</section></article>"
        return page_id, f"http://a.example/{page_id}", markup

    actual = values(
        extract_main_text(
            create_corpus_df(spark, "pages", [make_page(n) for n in range(400)])
        ),
        "page_id",
        "text",
    )
    assert actual == [
        (n, "\n".join(article(n) + ["On two pages"] * (n in (3, 4))))
        for n in range(400)
    ]


def test_keeps_article_reposted_on_a_third_of_host_pages(spark):
    seeds = [1 if n % 3 == 0 else n for n in range(1, 61)]
    pages = [
        (page_id, f"http://a.example/{page_id}", make_unlabelled_page(seed, 0))
        for page_id, seed in enumerate(seeds)
    ]
    actual = values(
        extract_main_text(create_corpus_df(spark, "pages", pages)), "page_id", "text"
    )
    assert actual == [
        (page_id, "\n".join(article(seed))) for page_id, seed in enumerate(seeds)
    ]


def test_handles_edge_case_pages(spark, either_join):
    long_text = generate_text(1, 60_000)
    duplicate_page = (
        5,
        "http://a.example/",
        "<nav>Home</nav><article><p>Same</p></article>",
    )
    pages_without_host = [(6, None, "<p>x"), (7, "no url", "<p>x"), (None, "", "<p>x")]
    pages = [
        (1, "http://b.example", None),
        (2, None, ""),
        (3, None, f"<p>{long_text}"),
        *[duplicate_page] * 6,
        *pages_without_host,
    ]
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, long_text),
        *[(5, "Same")] * 6,
        (6, "x"),
        (7, "x"),
    ]
    assert (
        values(
            extract_main_text(create_corpus_df(spark, "pages", pages)),
            "page_id",
            "text",
        )
        == expected
    )
    assert extract_main_text(create_corpus_df(spark, "pages")).collect() == []


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp;lt; b&#33;&#x41;&eacute; 1 < 2", "a &lt; b!Aé 1 < 2"),
        (
            "<p> a\n\t<b>b</b>c<br>d </p><p></p><ul><li>e<li>f</ul>g<hr>h",
            "a bc d\ne\nf\ng\nh",
        ),
        (
            '<title>T</title><script>x="</p><p>"</script><STYLE>p{}</STYLE><!-- <p>no --><P title="a>b">yes',
            "yes",
        ),
        ("<p><b>open<p>next</i></div> one<!-- cut off", "open\nnext one"),
        ('<p>kept<a href="cut off', "kept"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>Home</nav><article></article><footer>Imprint</footer>", ""),
        (
            "<p>See <a href=/a/>this long and useful page</a>.</p>",
            "See this long and useful page.",
        ),
        ('<p hidden>no</p><p title="a hidden b">yes', "yes"),
    ],
)
def test_extracted_text_matches_browser_rendering(markup, expected):
    assert extract_text(markup) == expected


@pytest.mark.parametrize(
    "layout",
    [
        """<header><h1>Site</h1></header><nav>Home</nav><main><article><header><h1>{0}</h1></header><p>{1}</p>
           <div class="ad-slot">Buy</div><section><p>{2}</p></section><footer>Tags</footer></article>
           <section id="comments"><article><p>{3}</p></article></section></main><aside>More</aside>""",
        """<form><div class="page has-sidebar"><div id="cookieNotice">We use cookies</div>
           <div><h1>{0}</h1><p>{1}<p>{2}</div>
           <div class=sidebar><p>Weather</div><button>Send</button></div></form>""",
        """<div><a href=/>Home</a> | <a href=/a>About us</a></div><div><h1>{0}</h1><div><p>{1}</p><p>{2}</p></div></div>
           <div><div><b>Ann</b> Well put.</div><div><b>Bo</b> I doubt it.</div></div><form>Name <input></form>""",
        "<div><h1>{0}</h1><p>{1}<p>{2}</div><div><p>{3}</div>",
        '<div class=header>Site</div><div><div class="entry-header"><h1>{0}</h1></div><div><p>{1}<p>{2}</div></div>',
    ],
)
def test_markup_heuristics_remove_boilerplate_from_a_single_page(layout):
    assert extract_text(layout.format(*article(1), generate_text(7, 200))) == "\n".join(
        article(1)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h1>{0}</h1><p>{1}</p></section><section><p>{2}</p></section></main>",
        "<main><div><h1>{0}</h1><p>{1}</div><div><p>{2}</div><div class=related>More</div></main><p>Imprint",
        "<div><section><h1>{0}</h1><p>{1}</section><section><p>{2}</section></div><div>Imprint</div>",
        "<section><div><h1>{0}</h1><p>{1}</div></section><section><p>{2}</section><section id=comments>No</section>",
        "<div><h1>{0}</h1><p>{1}</div><section><p>{2}</section>",
    ],
)
def test_extracts_all_sections_of_an_article(layout):
    parts = [generate_text(1, 5), generate_text(2, 50), generate_text(3, 200)]
    assert extract_text(layout.format(*parts)) == "\n".join(parts)


def test_removes_recurring_section_between_article_sections():
    title, first_paragraph, second_paragraph = article(1)
    offer = "<section><p>Our offer ends soon</p></section>"
    markup = f"<main><section><h1>{title}</h1><p>{first_paragraph}</section>{offer}<section><p>{second_paragraph}</section></main>"
    digest_counts = {element.digest: 3 for element in Page(offer.encode()).elements}
    assert extract_page_text(markup.encode(), digest_counts, 50) == (
        "\n".join(article(1)),
        len("Our offer ends soon"),
    )
