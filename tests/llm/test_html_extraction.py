"""Tests for main text extraction on synthetic pages in several layouts and on the sample pages."""

import html
import random
import re

import pytest

from tests.llm.support import generate_text
from tests.support import create_df, values
from wardledger.llm.html_extraction import (
    find_best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from wardledger.llm.page_tokens import LAYOUT_TAG, SPARSE, WORD
from wardledger.llm.queries import page_texts

# Placeholders: {A} is the article, {M} is a menu, and each {N} is boilerplate text.
LAYOUTS = {
    "semantic": "<header><h1>{N}</h1><nav>{M}</nav></header><main><article>{A}</article>"
    "<section id=comments><article><p>{N}</p></article></section></main>"
    "<aside><p>{N}</p></aside><footer>{N}</footer>",
    "named": '<div id="cookieBar">{N}</div><div class="menu">{M}</div><div class="sidebar-layout">'
    '<div class="post-body">{A}</div><div class="sidebar"><p>{N}</p></div></div>'
    '<div class="comment"><p>{N}</p></div>',
    "unnamed": '<div class="c1">{M}</div><div class="c2"><p>{N}</p></div><div class="c3"><div>{A}'
    "</div><div><div><b>ka</b><p>{N}</p></div><div><b>ki</b><p>{N}</p></div></div></div>"
    "<div>{N}</div>",
    "table": "<TABLE><TR><TD COLSPAN=2>{N}<TR><TD>{M}<TD>{A}<TR><TD>{N}</TABLE>",
    "form": "<form action='/a>b'><div>{M}</div><article>{A}<footer>{N}</footer></article>"
    "<label>{N}</label><textarea><p>{N}</textarea></form>",
    "teasers": "<article><a href=x>{N}</a></article><article>{A}<article>{N}</article></article>"
    "<article><p>{N}</p></article>",
    "column": "<main><div class=c1>{A}</div><div class=c2><div><p>{N}</p></div>"
    "<div><p>{N}</p></div></div></main>",
    "bare": "{M}{A}<form><p>{N}</p></form>",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, first, item, cell, second = (
        generate_text(rng, size) for size in (3, 60, 2, 2, 50)
    )
    article = (
        f"<h1>{title}</h1>\n<p>{first} <a href='/x'>in<b>line</b></a>&nbsp;&amp;\n&#233;"
        f"<div class='ad-slot'><p>{generate_text(rng, 20)}</p></div><!-- <p>no</p> -->"
        "<div class=c9><a href=x>Buy now</a></div><a name=anchor>"
        f"<ul><li>{item}<li>1 < 2</ul><script>a = '</p>no';</script><p hidden>no</p>"
        f"<table><tr><td>{cell}</td></tr></table><p>{second}<br>x</p><p>End.</p>"
    )
    expected = f"{title} {first} inline & \xe9 {item} 1 < 2 {cell} {second} x End."
    menu = "".join(
        f"<li><a href='/{n}'>{generate_text(rng, 2)}</a></li>" for n in range(8)
    )
    body = re.sub(
        "{N}", lambda _: generate_text(rng, rng.randint(5, 45)), LAYOUTS[layout]
    )
    head = "<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body>"
    return head + body.format(A=article, M=f"<ul>{menu}</ul>"), expected


@pytest.fixture(scope="module")
def assumed(spark):
    return fit_weights(create_df(spark, "html string, main_text string", [(None, "x")]))


@pytest.fixture(scope="module")
def learned(spark):
    pages = [
        generate_page(layout, seed)[:1]
        for layout in LAYOUTS
        for seed in range(100, 120)
    ]
    return fit_weights(label_by_markup(create_df(spark, "html string", pages)))


def test_find_best_region_returns_maximum_subarray():
    rng = random.Random(14)
    for size in range(60):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(sum(scores[a:b]) for b in range(size + 1) for a in range(b + 1))
        assert sum(scores[i] for i in find_best_region(scores)) == max_sum
    assert find_best_region([1, -2, 1]) == range(1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_held_out_pages(assumed, learned, layout):
    for source, expected in (generate_page(layout, seed) for seed in range(20)):
        assert (
            extract_page_text(source, learned)
            == extract_page_text(source, assumed)
            == expected
        )


def test_extracts_paragraphs_in_separate_containers(learned):
    parts = [
        generate_text(random.Random(size), size) for size in (9, 70, 3, 50, 40, 12)
    ]
    notice, *paragraphs, footer = (f"<div>{part}</div>" for part in parts)
    source = f"<div><h1>Site</h1></div>{notice}<div>{''.join(paragraphs)}</div>{footer}"
    assert extract_page_text(source, learned) == " ".join(parts[1:-1])


def test_merges_similar_sections_under_one_headline(learned):
    title, *parts = (
        generate_text(random.Random(size), size) for size in (4, 30, 20, 50, 40, 5, 6)
    )
    sections = (
        f"<div class=s><p>{a}<p>{b}</div>" for a, b in zip(parts[::2], parts[1::2])
    )
    comments = f"<div><p>{generate_text(random.Random(0), 60)}</p></div>" * 3
    source = f"<body><div><h1>{title}</h1>{''.join(sections)}<div class=r>{comments}</div></div>"
    assert extract_page_text(source, learned) == " ".join([title, *parts])


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    ("insert", "kept"),
    [
        ("<div><span>Advertisement</span><p>Buy shoes now</p></div>", ""),
        (
            '<div aria-label="Advertisement">Buy</div><div data-ad-slot=1>shoes</div>',
            "",
        ),
        (
            "<section><h2> 3 Comments </h2><p>Nice post</p><p>Thank you</p></section>",
            "",
        ),
        ("<div><p><b>Comments</b> came late</p></div>", "Comments came late"),
        ("<div><p>They had</p><p>comments</p></div>", "They had comments"),
        (
            "<section><header><h2>Part two</h2>by Ka</header><p>More</p></section>",
            "Part two More",
        ),
        (
            "<p>See <a class=legal-link href=x>the law</a><span class=ad> buy</span>",
            "See the law",
        ),
    ],
)
def test_distinguishes_embedded_boilerplate_from_article_text(
    learned, container, insert, kept
):
    title, first, last = (
        generate_text(random.Random(size), size) for size in (4, 50, 40)
    )
    source = f"<nav>menu</nav><{container}><h1>{title}</h1><p>{first}</p>{insert}<p>{last}</p>"
    assert extract_page_text(source, learned) == " ".join(
        filter(None, [title, first, kept, last])
    )


def test_preserves_headline_nested_in_article_header(learned):
    text = generate_text(random.Random(1), 50)
    format_header = "<header><div><h1>{}</h1></div></header>".format
    source = f"{format_header('Site')}<article>{format_header('Comments')}<p>{text}</p></article>"
    assert extract_page_text(source, learned) == f"Comments {text}"


def test_text_without_spaces_scores_higher_than_short_notice(learned):
    paragraph = "\N{CJK UNIFIED IDEOGRAPH-4E2D}" * 200
    source = (
        f"<div><p>We use<p>some cookies</div><div><p>{paragraph}<p>{paragraph}</div>"
    )
    assert extract_page_text(source, learned) == f"{paragraph} {paragraph}"


def test_words_score_positive_and_tags_negative(learned):
    assert all(
        (weight > 0) == kind.endswith("word") for (kind, _), weight in learned.items()
    )


def test_learns_multi_container_articles_from_labelled_pages(spark, assumed):
    def build_page(seed: int) -> tuple[str, str]:
        parts = [
            generate_text(random.Random(seed + size), size) for size in (60, 40, 30)
        ]
        containers = (f"<div><p>{part.replace(' ', '<p>', 1)}</div>" for part in parts)
        return "".join(containers), " ".join(parts)

    fitted = fit_weights(
        create_df(
            spark, "html string, main_text string", map(build_page, range(1, 200))
        )
    )
    assert all(
        fitted[kind, SPARSE] > assumed[kind, SPARSE] for kind in (WORD, LAYOUT_TAG)
    )
    source, expected = build_page(0)
    assert (
        extract_page_text(source, fitted)
        == expected
        != extract_page_text(source, assumed)
    )


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    html_by_id = dict(
        spark.read.parquet(f"{sample_dir}/pages.parquet").drop("url").collect()
    )
    rows = page_texts(spark, sample_dir).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_handles_edge_case_pages_duplicate_rows_and_column_collisions(spark, learned):
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<nav>only a menu</nav><footer>and a footer</footer>": "",
        "<nav>menu</nav><article></article><div class=ad>buy</div>": "",
        "<p>open<script>never closed": "open",
        "<p>cut <a href='": "cut",
        "<div>" * 50_000 + "deep": "deep",
        "<a " * 50_000: "",
        "<article>" + "<p>word</p>" * 50_000: " ".join(["word"] * 50_000),
    }
    rows = [(number, source, 0) for number, source in enumerate(cases)] * 2
    pages = create_df(spark, "number int, html string, text int", rows)
    actual = values(extract_main_text(pages, learned), "number", "text")
    assert actual == sorted([*enumerate(cases.values())] * 2)
    assert extract_main_text(pages.limit(0), learned).collect() == []
    assert label_by_markup(pages.limit(0)).collect() == []
