"""All pages, sites and reader comments in this module are synthetic test data."""

import re
from collections import Counter
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framewell.llm.articles import read_articles
from framewell.llm.html_extraction import extract_articles, infer_wrappers
from framewell.llm.html_tokens import TEXT, tokenize
from framewell.llm.wrappers import infer_wrapper
from tests.llm.texts import collect_row_counts, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": (
        "<!DOCTYPE html><html><head><title>{title}</title><script>var t='</p><p>x';</script></head>"
        "<body><header><h1>The Site</h1></header><nav>{menu}</nav><div class=ad>{advert}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}<aside>{teaser}</aside>"
        "<form><p>Sign up<input></form></article><section id=comments>{comments}</section></main>"
        "<footer>&copy; {advert}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class=cookie-notice>Cookies!"
        "</div><div class=post-{n}><h1>{title}</h1><div class=text>{body}<div class='ad-slot'>"
        "{advert}</div></div></div><div class=sidebar><p>{teaser}</div>"
        "<div class=comment-list>{comments}</div></div>"
    ),
    "opaque": (
        "<div class=xa>{menu}</div><div class=xb><h1>{title}</h1>{body}<div class=xc>{advert}</div>"
        "<p>Thanks for reading this site.</p><div>{menu}</div></div><div class=xd>{teaser}</div>"
        "<div class=xe>{comments}</div><div class=xf>{advert}</div>"
    ),
    "bare": (
        "<div>{menu}</div><div><p>We use cookies.</p></div><div><h1>{title}</h1>{body}</div>"
        "<div>{comments}</div><div><p>{advert}</p></div>"
    ),
    "table": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{teaser}"
        "<tr><td>{advert}</table></form>"
    ),
}


def make_page(layout, n, adverts=2):
    """Return a page's HTML and its expected article text."""
    title = f"Story {n} <&> more"
    paragraphs = [" ".join(prose(10 * n + k, 40).split()) for k in range(2 + n % 4)]
    links = "".join(f"<li><a href='/{k}'>Topic {k}</a>" for k in range(3 + n % 3))
    html = LAYOUTS[layout].format(
        n=n,
        title=escape(title),
        body="".join(f"<p>\n {text.replace(' ', ' <b>', 1)}" for text in paragraphs)
        + "</p>",
        menu=f"<ul>{links}</ul>",
        advert=prose(n % adverts, 12),
        teaser=prose(-n, 15),
        comments="".join(
            f"<div><h4>Reader {n}{k}</h4><p>{prose(f'{n} {k}', 30)}</p></div>"
            for k in range(n % 7)
        ),
    )
    return html, "\n\n".join([title, *paragraphs])


def extract_articles_locally(*pages):
    return read_articles(infer_wrapper([tokenize(html) for html in pages]))


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = infer_wrapper(
        [
            tokenize("<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>A</dl>"),
            tokenize(
                "<h1>Books</h1><p>New!</p><h2>Bo</h2><dl><dt>Title<dd>B<dt>Title<dd>C</dl>"
            ),
        ]
    )
    assert str(wrapper) == (
        "<html><h1>'Books'</>(<p>'New!'</>)?<h2>#text</><dl>(<dt>'Title'</><dd>#text</>)+</></>"
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <ul> <li> </ul> <h1> <td> <br> <!-- --> < > a b &amp; &#0;".split()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14), min_size=1, max_size=5
    )
)
def test_inferred_wrapper_matches_all_input_pages(fragments):
    def to_regex(term):
        body_regex = "".join(
            f"(?:{''.join(map(to_regex, group.terms))}){'+' * group.is_repeated}"
            for group in term.body
        )
        return f"(?:<{term.label}>{body_regex};){'?' * term.is_optional}"

    def serialize(token):
        return f"<{token[0]}>{'' if token[0] == TEXT else ''.join(map(serialize, token[1]))};"

    pages = [tokenize("".join(page)) for page in fragments]
    wrapper = infer_wrapper(pages)
    assert all(re.fullmatch(to_regex(wrapper), serialize(page)) for page in pages)
    assert len(read_articles(wrapper)) == len(pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    markup, expected = zip(*(make_page(layout, n) for n in range(12)))
    assert extract_articles_locally(*markup) == list(expected)


@pytest.mark.parametrize("layout", ["semantic", "named", "bare", "table"])
def test_extracts_article_from_single_page(layout):
    html, expected = make_page(layout, 6)
    assert extract_articles_locally(html) == [expected]


UNMARKED_LAYOUTS = {
    "div paragraphs": "<div class=xb><h1>{title}</h1>{divs}</div><div class=xe>{records}</div>",
    "div paragraphs, no title": "<div class=xb>{divs}</div>",
    "wrapped paragraphs": "<div class=xb><h1>{title}</h1>{wrapped}</div>",
    "distant title": "<div class=xm><div><h1>{title}</h1></div><section><div>{body}</div></div>",
    "lead apart": "<main><h1>{title}</h1><div class=xl>{first}</div><div>{rest}</div></main>",
    "split body": "<main><h1>{title}</h1><div>{first}</div><aside>Buy</aside><div>{rest}</main>",
    "site name": "<div class=xt><h1>The Site</h1><p>{n} online</div><div class=xb>{body}</div>",
    "headed comments": "<div class=xb>{body}</div><div class=xe><h3>Comments</h3>{flat}</div>",
    "inner comments": "<article><h1>{title}</h1>{body}<div><h3>{n} replies</h3>{records}</article>",
    "nested articles": "<article><h1>{title}</h1>{body}<section>{nested}</section></article>",
}


@pytest.mark.parametrize("layout", UNMARKED_LAYOUTS.values(), ids=UNMARKED_LAYOUTS)
def test_extracts_exact_article_text_without_class_hints(layout):
    def render_all(template, texts):
        return "".join(map(template.format, texts))

    markup, expected = [], []
    for n in range(14):
        paragraphs = [" ".join(prose(10 * n + k, 40).split()) for k in range(2 + n % 4)]
        comments = [prose(f"{n} {k}", 60) for k in range(n % 7)]
        content = layout.format(
            n=n,
            title=f"Story {n}",
            body=render_all("<p>{}</p>", paragraphs),
            first=render_all("<p>{}</p>", paragraphs[:1]),
            rest=render_all("<p>{}</p>", paragraphs[1:]),
            divs=render_all("<div>{}</div>", paragraphs),
            wrapped=render_all("<div><p>{}</p></div>", paragraphs),
            flat=render_all("<p>{}</p>", comments),
            records=render_all("<div><b>Reader</b><p>{}</p></div>", comments),
            nested=render_all("<article><p>{}</p></article>", comments),
        )
        markup.append(
            f"<div class=xa><a href=/>Home</a></div>{content}<div class=xf>Imprint</div>"
        )
        expected.append(
            "\n\n".join([f"Story {n}"] * ("{title}" in layout) + paragraphs)
        )
    assert extract_articles_locally(*markup) == expected


def test_keeps_article_section_titled_comments():
    chapters = [["Syntax", "Comments", "Loops"], ["Types", "Names"], ["Files"]]
    markup = (
        "<article>"
        + "".join(f"<section><h2>{name}</h2><p>On {name}.</section>" for name in names)
        for names in chapters
    )
    assert extract_articles_locally(*markup) == [
        "\n\n".join(f"{n}\n\nOn {n}." for n in ns) for ns in chapters
    ]


def test_handles_multiple_layouts_per_host():
    markup, expected = zip(
        *(make_page(k, n) for k in ("semantic", "named", "table") for n in range(5))
    )
    assert extract_articles_locally(*markup) == list(expected)


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    html, expected = make_page("semantic", 3)
    duplicates = [html.replace("Story 3", f"Story {n}") for n in range(9)]
    assert extract_articles_locally(*duplicates) == [
        expected.replace("Story 3", f"Story {n}") for n in range(9)
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just  text", "just text"),
        (
            "<p>a<b>b</b> &lt;p&gt; &#x41;&eacute;&nbsp;&amp;amp;<br>c",
            "ab <p> Aé &amp; c",
        ),
        ("<div>one<br> <br>two<hr>three</div>", "one\n\ntwo\n\nthree"),
        (
            "<P TITLE='a>b'>1 < 2<!-- <p>no --></P><p hidden>no<p style='display: none'>no",
            "1 < 2",
        ),
        (
            "<article><p>same<p>same<ul><li>x<li>y</ul></article>",
            "same\n\nsame\n\nx\n\ny",
        ),
        (
            "<div><header><h1>Site</h1></header><main><div><p>a<p>b</div></main></div>",
            "a\n\nb",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        ("<nav>menu</nav><article></article><footer>imprint</footer>", ""),
        pytest.param(
            "<div>" * 5000 + "deep" + "</span></div>" * 5000, "deep", id="deep"
        ),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="overlong"),
    ],
)
def test_handles_markup_edge_cases(html, expected):
    assert extract_articles_locally(html) == [expected]


def test_extracts_one_article_per_input_row(spark, as_if_large):
    long_text = " ".join(prose(1, 50_000).split())
    cases = [
        (n, f"https://{k}.example/{n}", *make_page(k, n))
        for k in LAYOUTS
        for n in range(12)
    ]
    cases += [
        (n, f"http://HOT.example:80/{n}", *make_page("semantic", n)) for n in range(100)
    ]
    cases += [cases[0]] * 20 + [
        (None, None, *make_page("named", 1)),
        (1, "?", f"<p>{long_text}", long_text),
    ]
    cases += [
        (2, "https://named.example/", None, ""),
        (None, None, None, ""),
        (3, "", "", ""),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA).coalesce(
        2
    )
    pages = pages.withColumns(dict.fromkeys(["host", "text", "copies"], F.lit("mine")))
    expected = Counter((n, url, text, len(text)) for n, url, _, text in cases)
    assert collect_row_counts(extract_articles(pages, cohort_pages=20)) == expected

    cohorts = (
        infer_wrappers(pages, cohort_pages=20).filter("host = 'hot.example'").collect()
    )
    assert len(cohorts) == 5 and sum(row.pages for row in cohorts) == 100
    assert all("(<p>#text</>)+" in row.wrapper for row in cohorts)


def extract_texts(spark, markup, **options):
    rows = [(n, f"https://one.example/{n}", html) for n, html in enumerate(markup)]
    articles_df = extract_articles(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2), **options
    )
    return [row.text for row in sorted(articles_df.collect())]


def test_removes_ads_that_repeat_only_at_host_level(spark):
    markup, expected = zip(*(make_page("opaque", n, adverts=100) for n in range(300)))
    assert extract_texts(spark, markup) == list(expected)


def test_removes_boilerplate_when_layout_is_rare_in_every_cohort(spark):
    markup, expected = zip(
        *(make_page("semantic" if n % 37 else "opaque", n) for n in range(300))
    )
    assert extract_texts(spark, markup) == list(expected)


def test_identifies_unmarked_ad_slot_by_sibling_position(spark):
    layout = "<article><h1>{}</h1><div>{}</div><p>{}</p><div>{advert}</div></article>"
    articles = [
        [" ".join(prose(f"{n} {k}", k).split()) for k in (4, 30, 80)] for n in range(60)
    ]
    markup = [
        layout.format(*blocks, advert=prose(n % 20, 12))
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, markup, cohort_pages=8) == list(
        map("\n\n".join, articles)
    )


def test_near_duplicates_across_cohorts_are_not_treated_as_boilerplate(spark):
    html, text = make_page("semantic", 3)
    duplicates = [html.replace("Story 3", f"Story {n}") for n in range(9)]
    expected = [text.replace("Story 3", f"Story {n}") for n in range(9)]
    assert extract_texts(spark, duplicates, cohort_pages=3) == expected


def test_oversized_pages_use_smaller_cohorts_without_truncation(spark, monkeypatch):
    monkeypatch.setattr("framewell.llm.html_extraction._PAGE_BYTES", 1000)
    texts = {n: " ".join(prose(n, 3000).split()) for n in range(40)}
    rows = [
        (n, f"https://long.example/{n}", f"<article><p>{text}")
        for n, text in texts.items()
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    assert max(row.pages for row in infer_wrappers(pages).collect()) <= 12
    assert dict(extract_articles(pages).select("page_id", "text").collect()) == texts


def test_removes_boilerplate_from_oversized_page(spark, monkeypatch):
    monkeypatch.setattr("framewell.llm.html_extraction._PAGE_BYTES", 3000)
    markup, expected = map(list, zip(*(make_page("opaque", n) for n in range(13))))
    long_text = " ".join(prose(1, 60_000).split())
    markup[0] = markup[0].replace("<div class=xc>", f"<p>{long_text}</p><div class=xc>")
    expected[0] += f"\n\n{long_text}"
    assert extract_texts(spark, markup) == expected


def test_distinguishes_title_from_site_name_on_oversized_page(spark, monkeypatch):
    monkeypatch.setattr("framewell.llm.html_extraction._PAGE_BYTES", 3000)
    distant_title_layout = "<div class=xm><header><h1>{title}</h1></header><section><div>{body}</div></div>"
    markup, expected = [], []
    for n in range(24):
        layout = [UNMARKED_LAYOUTS["site name"], distant_title_layout][n % 2]
        text = " ".join(prose(n, 60_000 if n < 2 else 80).split())
        markup.append(layout.format(n=n, title=f"Story {n}", body=f"<p>{text}</p>"))
        expected.append("\n\n".join([f"Story {n}"] * (n % 2) + [text]))
    assert extract_texts(spark, markup) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
