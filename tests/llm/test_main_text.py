"""All pages, hosts and reader comments in this file are synthetic test data, and some are intentionally malformed."""

import random
import re
from functools import reduce
from html import unescape

import pytest

from stowhouse.llm import main_text as extraction
from stowhouse.llm.main_text import extract_main_text, infer_wrappers, extract_page_text
from stowhouse.llm.markup import Page
from stowhouse.llm.queries import page_texts, read_table
from stowhouse.llm.wrappers import align, from_bytes, prune_wrapper, build_page_wrapper
from stowhouse.session import create_local_df
from tests.llm.support import text
from tests.support import to_multiset


def pages(spark, rows, num_partitions=3):
    schema = "page_id long, url string, html string, host int, text int, wrapper int, n_pages int"
    return create_local_df(
        spark, [(*row, 1, 2, 3, 4) for row in rows], schema
    ).repartition(num_partitions)


def infer_wrapper(*htmls):
    return reduce(align, (build_page_wrapper(Page(html)) for html in htmls))


LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><div id="cookie-bar">{notice}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad">{advert}</div><footer>{advert}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside><footer>{notice}</footer>""",
    "named": """<form><div class="page has-sidebar"><div class="site-header">{advert}</div><div class="post"><h1>{title}</h1>
        {body}<div class="shareBar">{advert}</div></div><div class="sidebar"><p>{teaser}</p></div>
        <div class="comment-list">{comments}</div></div></form>""",
    "obscure": """<div class="q1">{menu}</div><div class="q2"><p>{notice}</p></div><div class="q3"><div class="q4">
        <h1>{title}</h1><div class="q5">{body}<p>{notice}</p></div><div class="q6"><h3>Read on</h3>{menu}</div></div>
        <div class="q7"><h3>Your views</h3>{comments}</div></div><div class="q8"><p>{teaser}</p></div>""",
    "bare": """<div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{body}<div>{notice}</div>
        <div><h4>Your views</h4>{comments}</div></div><div><p>{teaser}</p></div><div>{advert}</div>""",
    "table": """<TABLE><TR><TD colspan=2><H1>The Site</H1><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{teaser}
        <TR><TD>{notice}</TABLE>""",
}


def make_site_page(layout, page_index):
    """Return the HTML of a synthetic page and its expected main text."""
    rng = random.Random(f"{layout}{page_index}")

    def random_text(min_words, max_words):
        return text(rng.random(), rng.randint(min_words, max_words))

    blocks, body = [random_text(3, 7)], ""
    for tag in [
        "p",
        *rng.choices(["p", "p", "p", "h2", "blockquote", "li"], k=rng.randint(0, 9)),
        "p",
    ]:
        items = [
            random_text(15, 50) if tag == "p" else random_text(3, 9)
            for _ in range(3 if tag == "li" else 1)
        ]
        markup = "".join(
            f"<{tag}>{item.replace(' ', ' <a href=x>', 1).replace('> ', '>')}</{tag}>"
            for item in items
        )
        markup = (
            re.sub(r"(<a href=x>[^ <]*)", r"\1</a>", markup)
            if tag == "p"
            else markup.replace("<a href=x>", "")
        )
        body = body + (f"<ul>{markup}</ul>" if tag == "li" else markup)
        blocks = blocks + items
    comment_template = '<div class="z"><div class="y">{}</div><p>{}</p></div>'
    boilerplate = {
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/">{random_text(1, 3)}</a>' for _ in range(rng.randint(3, 7))
        )
        + "</ul>",
        "comments": "".join(
            comment_template.format(random_text(2, 2), random_text(10, 80))
            for _ in range(rng.randint(0, 6))
        ),
        "notice": text("notice", 25),
        "advert": random_text(4, 9),
        "teaser": random_text(10, 30),
    }
    return (
        f"<html><body>{LAYOUTS[layout].format(title=blocks[0], body=body, **boilerplate)}</body></html>",
        "\n".join(blocks),
    )


def make_crawl_data():
    samples = [
        (f"https://{layout}.example.test/{n}", *make_site_page(layout, n))
        for layout in LAYOUTS
        for n in range(30)
    ]
    return [(n, url, html) for n, (url, html, _) in enumerate(samples)], [
        (n, url, body) for n, (url, _, body) in enumerate(samples)
    ]


def test_alignment_generalizes_mismatches_to_slots_repeats_and_optionals():
    first_html = "<h1>Books</h1><ul><li>A</li></ul><dl><dt>k<dd>v</dl>"
    second_html = (
        "<h1>Books</h1><p>Sale</p><ul><li>B<li>C</ul><dl><dt>a<dd>b<dt>c<dd>d</dl>"
    )
    wrapper = infer_wrapper(first_html, second_html)
    groups = "(<p>#text</p>)?<ul>(<li>#text</li>)+</ul><dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    assert wrapper.pattern() == f"<div><h1>#text</h1>{groups}</div>"
    assert [
        bool(node.evidence.constants) for node in wrapper.walk() if node.evidence.chars
    ] == [True, True, False, False, False]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_regex_matches_all_training_pages(layout):
    def serialize_node(node):
        if isinstance(node, int):
            return "#"
        inner = "".join(map(serialize_node, node.children))
        return (
            inner and f"<{' '.join(filter(None, node.label))}>{inner}</{node.label[0]}>"
        )

    htmls = [make_site_page(layout, n)[0] for n in range(12)]
    regex = re.compile(re.sub("#(text|links)", "#", infer_wrapper(*htmls).pattern()))
    assert all(regex.fullmatch(serialize_node(Page(html).root)) for html in htmls)
    assert not regex.fullmatch(serialize_node(Page("<pre>another site</pre>").root))


def test_extracts_main_text_from_all_layouts(spark):
    rows, expected = make_crawl_data()
    assert (
        sorted(map(tuple, extract_main_text(pages(spark, rows)).collect())) == expected
    )


def test_extraction_without_wrapper_keeps_inline_boilerplate():
    html, expected = make_site_page("obscure", 0)
    assert extract_page_text(html) == f"{expected}\n{text('notice', 25)}"


def test_wrappers_are_partition_independent_and_apply_to_new_pages_without_broadcast(
    spark, monkeypatch
):
    rows, expected = make_crawl_data()
    wrappers_df = infer_wrappers(pages(spark, rows[::2], 1))
    assert to_multiset(wrappers_df) == to_multiset(
        infer_wrappers(pages(spark, rows[::2][::-1], 5))
    )
    assert [
        (row.n_pages, from_bytes(row.wrapper).evidence.pages)
        for row in wrappers_df.collect()
    ] == [(15, 15)] * 5
    monkeypatch.setattr(extraction, "BROADCAST_HOSTS", 2)
    assert (
        sorted(
            map(
                tuple,
                extract_main_text(pages(spark, rows[1::2]), wrappers_df).collect(),
            )
        )
        == expected[1::2]
    )


def test_extracts_content_missing_from_pruned_wrapper():
    samples = [make_site_page("semantic", n) for n in range(20)]
    wrapper = prune_wrapper(infer_wrapper(*(html for html, _ in samples)), 40)
    assert 10 < sum(1 for _ in wrapper.walk()) <= 40
    assert [extract_page_text(html, wrapper) for html, _ in samples] == [
        expected for _, expected in samples
    ]


def test_duplicate_and_near_duplicate_pages_are_not_treated_as_boilerplate():
    paragraphs = [text(n, 30) for n in range(6)]
    versions = [["Title", *paragraphs, text("edited", 40) + "!" * n] for n in range(5)]
    htmls = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(rest)}</div><footer>{n}</footer>"
        for n, (title, *rest) in enumerate(versions)
    ]
    assert [extract_page_text(html, infer_wrapper(*htmls)) for html in htmls] == list(
        map("\n".join, versions)
    )
    assert extract_page_text(htmls[0], infer_wrapper(*htmls[:1] * 9)) == "\n".join(
        versions[0]
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a &amp;lt;\n\t b&#233;&#x1F600; <b>c</b>d&nbsp;e </p>",
            "a &lt; bé😀 cd\xa0e",
        ),
        (
            '<p title="a>b">1 < 2<script>x="</p>"</script><!-- <p>no --> and<style>p{}</STYLE > 3<br>next',
            "1 < 2 and 3\nnext",
        ),
        (
            "<title>t</title><p>a<span hidden>b<span>c</span>d</span>e<button>f<p hidden>g</p>",
            "ae",
        ),
        (
            "<p><a href=x>never closed<p>plain words</div></b><p>last<script>cut off",
            "never closed\nplain words\nlast",
        ),
        (
            "<article><p>a<table><tr><th>b<td>c<tr><th>d<td>e</table><form><p>f</form></article>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        (f"no markup &#{'9' * 5000}; &#{'0' * 5000}65;", "no markup � A"),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_malformed_and_unusual_markup(html, expected):
    assert extract_page_text(html) == expected


def test_sample_data_matches_article_elements(spark, sample_dir):
    expected = []
    for row in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1],
        )
        body = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub(r"<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((row.page_id, row.url, body, len(body)))
    assert to_multiset(page_texts(spark, sample_dir)) == to_multiset(expected)


def test_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(40_000)]
    url = "HTTP://user@Odd.example.test:80/"
    cases = [
        (url, None, ""),
        (url, "", ""),
        (None, "<p>a", "a"),
        ("", "<p>b", "b"),
        ("::", " ", ""),
        (None, None, ""),
    ]
    cases += [
        (url, "<p>".join(["", *lines]), "\n".join(lines)),
        (url, "x" * 900_000, "x" * 900_000),
    ]
    rows = [(n, *case) for n, case in enumerate(cases)] + [
        (None, url, "<p>twice", "twice")
    ] * 2
    assert to_multiset(
        extract_main_text(pages(spark, [row[:3] for row in rows]))
    ) == to_multiset((*row[:2], row[3]) for row in rows)


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
