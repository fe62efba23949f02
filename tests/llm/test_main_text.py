"""Tests for article extraction on synthetic sites and the sample pages."""

import html
import re
from random import Random

import pytest

from kerbflow.llm.main_text import extract_main_text
from kerbflow.llm.page_boxes import Page
from kerbflow.llm.page_scores import ScoredPage
from kerbflow.llm.plans import extract_articles
from tests.llm.corpus import (
    PAGE_SCHEMA,
    create_df,
    sort_nulls_first,
    prose,
    sample,
    collect_sorted_tuples,
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{fixed}</p></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        </header>{first}<div class="ad-slot">{noise}</div>{rest}<footer>{noise}</footer><section id="comments">{thread}
        </section></article><aside>{thread}</aside></main><form><label>{noise}</label></form>
        <footer>{fixed}</footer>""",
    "named": """<div id="cookieNotice">{fixed}</div><div class="page has-sidebar"><div class="menu">{links}</div>
        <div class="post post-{n} tag-social"><h1>{title}</h1><div class="entry-content">{first}{rest}</div></div>
        <div class="comments">{thread}</div><div class="sidebar">{noise}</div></div>""",
    "opaque": """<div class="k3a"><div class="q7b">{links}</div><div class="z1c">{fixed}</div><div class="m5d">
        <h1>{title}</h1>{first}<div class="w9e">{fixed}</div>{rest}<ul>{links}</ul></div>
        <div class="r2f">{rant}</div></div>""",
    "talkative": """<div class="b1x"><h1>Site</h1><ul>{links}</ul></div>
        <div class="b2x"><h2>{title}</h2><div class="b3x">
        By Someone</div><div class="b4x">{first}{rest}</div><div class="b5x">{rant}<p>{noise}<p>{noise}</div></div>""",
    "table": """<form action="/"><table><tr><td class=left>{links}<td class=middle><h1>{title}</h1>{first}{rest}
        <td class=right>{noise}</table></form><div class=footer>{fixed}</div>""",
    "split": """<div><h1>{title}</h1><div class="story-text">{first}</div><div class="promo">{noise}</div>
        <div class="story-text">{rest}</div></div><div style="display: none">{rant}</div>""",
}


def extract_single_page_article(markup):
    return ScoredPage(Page(markup, {})).article()[0]


def generate_page(rng, layout, page_number):
    """Return a page's markup and expected article text. Every fifth page has a short article and a long comment."""

    def generate_text(n_words):
        return " ".join(prose(rng, n_words))

    title = generate_text(5)
    paragraphs = [
        generate_text(rng.randint(30, 80) if page_number % 5 else 6) for _ in range(4)
    ]
    body = LAYOUTS[layout].format(
        n=page_number,
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        links="".join(f'<li><a href="/{word}">{word}</a>' for word in prose(rng, 12)),
        fixed=" ".join(prose(Random(layout), 40)),
        noise=generate_text(20),
        thread="".join(
            f'<article class="c"><p>{generate_text(120)}</p></article>'
            for _ in range(5)
        ),
        rant=f"<p>{generate_text(20 if page_number % 5 else 900)}</p>",
    )
    return f"<html><head><title>{title} | Site</title></head><body>{body}", "\n".join(
        [title, *paragraphs]
    )


def test_host_consensus_extracts_articles_in_every_layout(spark):
    rng, pages, expected = Random(1), [], []
    for layout in LAYOUTS:
        for host in (layout, "mixed"):
            for page_number in range(15):
                markup, article = generate_page(rng, layout, page_number)
                url = f"https://user@{host.upper() if page_number % 2 else host}.invalid:80/{page_number}"
                pages.append((len(pages), url, markup))
                expected.append((len(expected), article))
    assert (
        collect_sorted_tuples(
            extract_main_text(create_df(spark, PAGE_SCHEMA, pages)), "page_id", "text"
        )
        == expected
    )
    assert (
        sum(
            extract_single_page_article(page[2]) != article
            for page, (_, article) in zip(pages, expected)
        )
        >= 6
    )


def count_extraction_errors(spark, site_pages):
    """Count incorrectly extracted pages, given (markup, expected article) pairs for a single host."""
    pages = [
        (page_id, "https://large.invalid/", markup)
        for page_id, (markup, _) in enumerate(site_pages)
    ]
    actual = collect_sorted_tuples(
        extract_main_text(create_df(spark, PAGE_SCHEMA, pages)), "page_id", "text"
    )
    return sum(
        text != article
        for (_, text), (_, article) in zip(actual, site_pages, strict=True)
    )


def test_detects_content_and_boilerplate_for_every_template_on_large_host(spark):
    rng, site_pages = Random(2), []
    for template_id in range(80):
        for layout in ("opaque", "talkative"):
            for page_number in range(10):
                markup, article = generate_page(rng, layout, page_number)
                site_pages.append(
                    (
                        re.sub(
                            'class="(k3a|b2x)"', rf'class="\1 v{template_id}"', markup
                        ),
                        article,
                    )
                )
    assert count_extraction_errors(spark, site_pages) == 0


@pytest.mark.parametrize(("variants", "is_furniture"), [(100, True), (101, False)])
def test_boilerplate_threshold_is_one_distinct_text_per_four_pages_on_large_host(
    spark, variants, is_furniture
):
    rng, site_pages = Random(3), []
    for page_number in range(400):
        body = " ".join(prose(rng, 80))
        notice = " ".join(prose(Random(-1000 - page_number % variants), 10))
        markup = f'<article><h1>Title</h1><p>{body}</p><div class="w9e">{notice}</div></article>'
        site_pages.append(
            (markup, f"Title\n{body}" if is_furniture else f"Title\n{body}\n{notice}")
        )
    assert count_extraction_errors(spark, site_pages) == 0


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#x41;&#66; &lt;p&gt;\n\t c</p>", "a &amp; b AB <p> c"),
        ("<P>un<B>closed<p>next</b> one<BR>line", "unclosed\nnext one\nline"),
        (
            '<script>x = "</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes</p>',
            "yes",
        ),
        (
            "<article><p>1 < 2, <a href=/x>a link</a>.<ul><li>one<li>two</ul></article>",
            "1 < 2, a link.\none\ntwo",
        ),
        (
            "<article><h2 id=comments>Comments</h2><p>kept<button>no</button><p hidden>no</article>",
            "Comments\nkept",
        ),
        (
            "<nav><p>only a menu of some length here</p></nav><div class=cookie-notice>and a notice</div>",
            "",
        ),
        (
            "<div class=sidebar-left><div class=content><p>first<p>second</div><p class=promo>and more",
            "first\nsecond",
        ),
        (
            "<title>Big news</title><form><div><h2>Big news</h2><p>body text</div></form>",
            "Big news\nbody text",
        ),
        ("</div></p>plain text</span>", "plain text"),
        ('<p>cut off<a href="', "cut off"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(12),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_single_page_article(markup) == text


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(f"paragraph number {number}" for number in range(30_000))
    pages = [
        (1, "https://a.invalid/", None),
        (2, "https://a.invalid/", ""),
        (3, None, "<p>no url</p>"),
        (None, "no host", "<p>no id</p>"),
        *[(4, "https://b.invalid/é", "<p>twice</p>")] * 2,
        (5, "https://a.invalid/", "<article><p>" + long_text.replace("\n", "<p>")),
    ]
    expected_texts = ["", "", "no url", "no id", "twice", "twice", long_text]
    actual = collect_sorted_tuples(
        extract_main_text(create_df(spark, PAGE_SCHEMA, pages)),
        "page_id",
        "url",
        "text",
    )
    assert actual == sort_nulls_first(
        (*page[:2], text) for page, text in zip(pages, expected_texts)
    )
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).count() == 0


def test_sample_extraction_matches_article_elements(spark, sample_dir):
    expected = []
    for page in sample(sample_dir, "pages"):
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        extract_articles(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)
