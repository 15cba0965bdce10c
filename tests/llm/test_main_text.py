"""Test that main text extraction returns complete articles without boilerplate. All pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from graftwood.llm import repeats
from graftwood.llm.html_blocks import parse_blocks
from graftwood.llm.jobs import page_texts
from graftwood.llm.main_text import ExtractionSettings, extract_main_text
from graftwood.llm.repeats import TokenStream
from graftwood.llm.sorted_runs import MERGE_WAYS
from graftwood.llm.suffix_array import SuffixArray
from graftwood.llm.unique_runs import select_article_blocks
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_PAGES,
    make_df,
    generate_text,
    read_rows,
)
from tests.llm.measures import measure_shuffle
from tests.support import assert_same_rows, rows_of, session_settings

MENU = generate_text("menu", 12)
NOTICE = generate_text("notice", 30)
SHARE = generate_text("share", 8)


def extract_texts(spark, pages, hosts=None, settings=ExtractionSettings()):
    hosts = hosts or ["one.example"] * len(pages)
    rows = [
        (n, f"http://{host}/{n}", page_html)
        for n, (host, page_html) in enumerate(zip(hosts, pages, strict=True))
    ]
    return [
        row.text
        for row in extract_main_text(make_df(spark, "pages", rows), settings)
        .orderBy("page_id")
        .collect()
    ]


def unmarked_page(*paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><div>{MENU}</div><div>{body}<p>{SHARE}</p></div><div><p>{NOTICE}</div></div>"


def test_extracts_exact_article_text_from_sample_pages(spark, medium):
    expected = []
    for page in read_rows(medium, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows([row[:4] for row in rows_of(page_texts(spark, medium))], expected)


def test_handles_edge_case_pages_and_empty_corpus(spark, odd_corpus, no_corpus):
    texts = [
        *["Same & equal"] * 4,
        "No id",
        "",
        "",
        "WARC/1.1 \x00 é",
        "<",
        "Open tags left",
        "",
    ]
    texts += [" ".join(LONG_TEXT.split()), "deep", "\ufffd"]
    expected = [
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(EDGE_CASE_PAGES, texts, strict=True)
    ]
    assert_same_rows(
        [row[:4] for row in rows_of(page_texts(spark, odd_corpus))], expected
    )
    assert page_texts(spark, no_corpus).count() == 0


@pytest.mark.parametrize("shard_bytes", [2**22, 2**15])
def test_detects_boilerplate_from_repetition_alone(
    spark, large_scale_plans, shard_bytes
):
    articles = [generate_text(n, 40) for n in range(80)]
    pages = list(map(unmarked_page, articles))
    assert (
        extract_texts(
            spark, pages, settings=ExtractionSettings(shard_bytes=shard_bytes)
        )
        == articles
    )


@pytest.mark.parametrize("shard_bytes", [2**22, 2**12])
def test_repeat_counts_are_exact_across_host_shards(spark, shard_bytes):
    """The boilerplate threshold within an article is ten pages. The notice appears on ten and the menu on nine."""
    extras = [NOTICE] * 10 + [MENU] * 9 + [""] * 81
    pages = [
        f"<div><p>{generate_text(n, 30)}<p>{extra}</div>"
        for n, extra in enumerate(extras)
    ]
    expected = [
        f"{generate_text(n, 30)} {extra.removesuffix(NOTICE)}".strip()
        for n, extra in enumerate(extras)
    ]
    with session_settings(spark, {MERGE_WAYS.setting: 5}):
        assert (
            extract_texts(
                spark, pages, settings=ExtractionSettings(shard_bytes=shard_bytes)
            )
            == expected
        )


def test_removes_notice_on_twenty_pages_regardless_of_host_size(spark):
    page_numbers = [*range(1_000), *range(5_000)]
    pages = [
        f"<div>{generate_text(n, 12)}</div><div>{NOTICE * (n < 20)}</div>"
        for n in page_numbers
    ]
    texts = extract_texts(
        spark,
        pages,
        ["small"] * 1_000 + ["large"] * 5_000,
        ExtractionSettings(shard_bytes=2**17),
    )
    assert texts == [generate_text(n, 12) for n in page_numbers]


def test_long_pages_use_suffix_arrays_and_avoid_per_word_shuffle(spark, monkeypatch):
    n_indexed = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        repeats,
        "SuffixArray",
        lambda *args: n_indexed.add(len(args[0])) or SuffixArray(*args),
    )
    articles = [generate_text(n, 1_300) for n in range(100)]
    pages = list(map(unmarked_page, articles))
    settings = ExtractionSettings(shard_bytes=2**18)
    texts, shuffle_metrics = measure_shuffle(
        spark, lambda: extract_texts(spark, pages, settings=settings)
    )
    assert (
        texts == articles
        and n_indexed.value >= 130_000
        and shuffle_metrics.n_rows < 1_000
    )


def test_extracts_only_article_text_across_layouts(spark):
    """The notice is on 20 of each host's 30 pages, and every comment is unique."""
    article_html = "<article><h2>{title}</h2><p>{start}<p>{end}</article>"
    div_html = "<div><h3>{title}</h3><p>{start}<p>{end}</div>"
    wrappers = [
        f'div class="{name}"'
        for name in ("content-sidebar-wrap", "widget Blog", "comments-open")
    ] + ["form"]
    layouts = [
        *(
            f"<{wrapper}>{inner}<div class=sidebar>{{comment}}</div></{wrapper.split()[0]}>"
            for wrapper in wrappers
            for inner in (article_html, div_html)
        ),
        '<div class="widget Blog"><p>{title}<p>{start}<p>{end}</div>',
        '<article><h1>{title}</h1><div class="body share-enabled"><p>{start}<p>{end}</div></article>',
        "<article><h1>{title}</h1><p>{start}<p>{notice}<p>{end}</article>",
        "<div><h1>{title}</h1><p>{start}<p>{notice}<p>{end}</div>",
        "<div><h1>{title}</h1></div><div>Print</div><div class=text>{start}</div>Advert<div class=text>{end}</div>",
        div_html + "<div>Privacy policy</div>",
        div_html + "<div>Leave a reply</div><div><p>{comment} {comment}</div>",
        "<div><p>{title}<p>{start}<p>{end}</div><div>Leave a reply</div><div><p>{comment}</div>",
        div_html
        + "<section id=comments><h3>Replies to {title}</h3><article><p>{comment}<p>{comment}</article></section>",
    ]
    pages, hosts, articles = [], [], []
    for (host, layout), n in itertools.product(enumerate(layouts), range(30)):
        parts = {
            name: generate_text(f"{name} {n}", size)
            for name, size in (("title", 4), ("start", 30), ("end", 25))
        }
        pages.append(
            f"<div>{MENU}</div>"
            + layout.format(
                **parts, notice=NOTICE * (n < 20), comment=generate_text(n, 70)
            )
        )
        hosts.append(host)
        articles.append((layout, " ".join(parts.values())))
    texts = extract_texts(spark, pages, hosts)
    assert {
        layout
        for (layout, article), text in zip(articles, texts, strict=True)
        if text != article
    } == set()


def test_preserves_shared_subheadings_and_table_cells(spark):
    """All 30 pages of a host have the same subheadings and table cells. Every comment is unique."""
    sections = "<section><h2>Ingredients</h2><p>{start}</section><section><h2>Method</h2><p>{end}</section>"
    outlines = {
        sections: "Ingredients {start} Method {end}",
        sections
        + "<section><h2>Comments</h2><p>{comment}</section>": "Ingredients {start} Method {end}",
        "<p>{start}<h2>Past</h2><h3>Youth</h3><ul><li>Birth<li>{end}</ul>": "{start} Past Youth Birth {end}",
        "<p>{start}<table><tr><th>Name<th>In stock<tr><td>{end}<td>Yes</table>": "{start} Name In stock {end} Yes",
        "<p>{start}<h4>Advertisement</h4><p>{end}<h3>Tell a friend</h3><ul><li>Mail<li>Print</ul>": "{start} {end}",
        "<p>{start}<p>{end}<h3>Leave a reply</h3><p>{comment}": "{start} {end}",
        "<p>{start}<div><h3>Top comments</h3></div><p>{end}": "{start} {end}",
    }
    layouts = {
        f"<{wrapper}><h1>{{title}}</h1>{markup}</{wrapper}>": text
        for wrapper in ("article", "main", "div")
        for markup, text in outlines.items()
    } | {
        "<h1>The Site</h1><table><tr><td>Home<td><h2>{title}</h2>{start}<td>Privacy policy</table>": "{start}"
    }
    sizes = {"title": 4, "start": 30, "end": 25, "comment": 40}
    pages = []
    hosts = []
    articles = []
    for (host, layout), n in itertools.product(enumerate(layouts), range(30)):
        parts = {
            name: generate_text(f"{name} {n}", size) for name, size in sizes.items()
        }
        pages.append(f"<div>{MENU}</div>" + layout.format(**parts))
        hosts.append(host)
        articles.append((layout, f"{parts['title']} {layouts[layout].format(**parts)}"))
    texts = extract_texts(spark, pages, hosts)
    assert {
        layout
        for (layout, article), text in zip(articles, texts, strict=True)
        if text != article
    } == set()


def test_excludes_unique_non_article_content(spark):
    """Teasers, links, comments and comment counts are unique to each of a host's 12 pages."""
    body = "<p>{start}<p>{end}"
    full_text = "{title} {start} {end}"
    article_html, div_html = (
        f"<{wrapper}><h1>{{title}}</h1>{body}</{wrapper}>"
        for wrapper in ("article", "div")
    )
    teasers = "<article><h3><a>{link}</a></h3><p>{lead}</article><article><h3><a>{n} {link}</a></h3></article>"
    layouts = dict.fromkeys(
        [
            *(
                content + teasers
                for content in (
                    article_html,
                    div_html,
                    f"<article><h3><a>{{title}}</a></h3>{body}</article>",
                )
            ),
            *(
                f"<main>{teasers}{content}</main>"
                for content in (article_html, div_html)
            ),
            f"<div><a>{{link}}</a></div>{div_html}<div><p><a>{{lead}}</a></div>",
            article_html + "<h3>{n} comments</h3><article><p>{comment}</article>",
            div_html + "<div><h2>Comments ({n})</h2><p>{comment}</div>",
            div_html + "<h3>{n} replies to “{title}”</h3><div><p>{comment}</div>",
            div_html + "<h3>Comments</h3><div>" + "<p>{comment}" * 20 + "</div>",
            f"<div><header><h1>{{title}}</h1></header><div>{body}</div></div>",
            f"<div class=post-header><h2>{{title}}</h2><p>By the editors</div><main>{body}</main>",
            f"<header><h1>The Site</h1></header><div><p>{{title}}{body}</div>",
            f'<div class="content ad-supported"><p>{{title}}{body}</div>',
            f'<h1>{{title}}</h1><div class="entry-content comments-open">{body}</div>',
            div_html + '<div class="comment body"><p>{comment}<p>{comment}</div>',
        ],
        full_text,
    ) | {
        '<div class=comments><div class="comment body"><p>{comment}</div></div><div>Imprint</div>': "",
        teasers: "{link} {lead} {n} {link}",
        "<article><h2><a>{title}</a></h2><p>{start}</article><div><h2>{link}</h2><p>{comment}</div>": "{title} {start}",
        "<div><h1>{n} replies</h1><p>{start}<h2>{n} comments on law</h2><p>{end}</div>": (
            "{n} replies {start} {n} comments on law {end}"
        ),
        "<div><p>{start}<div><a>{link}</a></div><p>{end}<p><a>{lead}</a></div>": "{start} {link} {end} {lead}",
    }
    sizes = dict(title=4, start=30, end=25, comment=60, link=5, lead=20)
    pages = []
    hosts = []
    articles = []
    for (host, layout), n in itertools.product(enumerate(layouts), range(12)):
        parts = {
            name: generate_text(f"{name} {n}", size) for name, size in sizes.items()
        } | {"n": n}
        pages.append(f"<div>{MENU}</div>" + layout.format(**parts))
        hosts.append(host)
        articles.append((layout, layouts[layout].format(**parts)))
    texts = extract_texts(spark, pages, hosts)
    assert {
        layout
        for (layout, article), text in zip(articles, texts, strict=True)
        if text != article
    } == set()


def test_random_markup_yields_valid_ordered_block_indices():
    rng = random.Random(3)
    tags = [
        "article",
        "main",
        "div",
        "header",
        "form",
        "h1",
        "h2",
        "a",
        "p",
        "li",
        "div class='text ad'",
        "aside",
    ]
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag.split()[0]}>" for tag in tags),
    ]
    fragments += [
        "<h2>3 comments</h2>",
        "<h3>Comments</h3>",
        "<h2><a>Link</a></h2>",
        "Word",
        NOTICE,
        MENU,
    ] * 2
    for _ in range(5_000):
        blocks = parse_blocks("".join(rng.choices(fragments, k=rng.randint(0, 25))))
        indices = select_article_blocks(
            blocks,
            rng.choices([1, 1, 2, 12, 30], k=len(blocks)),
            ExtractionSettings().thresholds(30),
        )
        assert indices == sorted(set(indices).intersection(range(len(blocks))))


def test_random_hosts_match_brute_force(spark):
    rng = random.Random(11)
    settings = ExtractionSettings(4, boilerplate_factor=3, shard_bytes=2**12)
    shared_texts = [
        generate_text(f"shared {n}", size)
        for n, size in enumerate([1, 1, 2, 3, 5, 8, 9, 12, 20])
    ]

    def make_paragraph():
        unique = generate_text(rng.random(), rng.choice([1, 3, 8, 15]))
        shared = rng.choices(shared_texts, range(9, 0, -1))[0]
        return rng.choice([unique, shared, shared, f"{unique} {shared}"])

    def make_page():
        return tuple(
            tuple(make_paragraph() for _ in range(rng.randint(1, 3)))
            for _ in range(rng.randint(1, 4))
        )

    hosts = [
        list(dict.fromkeys(make_page() for _ in range(size)))
        for size in [1, 2, 3, 5, 6, 7, 10, 20, 40] * 3
    ]
    html_pages = [
        "".join(f"<div><p>{'<p>'.join(texts)}</div>" for texts in page)
        for pages in hosts
        for page in pages
    ]
    texts = extract_texts(
        spark,
        html_pages,
        [host for host, pages in enumerate(hosts) for _ in pages],
        settings,
    )
    assert texts == [
        article
        for pages in hosts
        for article in brute_force.extract_unmarked_articles(pages, settings)
    ]


def test_large_duplicate_group_does_not_affect_extraction(spark):
    articles = [
        *(generate_text(n, 40) for n in range(80)),
        *[generate_text("copied", 350)] * 600,
    ]
    pages = list(map(unmarked_page, articles))
    assert (
        extract_texts(spark, pages, settings=ExtractionSettings(shard_bytes=2**15))
        == articles
    )


@pytest.mark.parametrize("shard_bytes", [2**22, 2**13, 2**8])
def test_detects_repeats_split_across_shards(spark, shard_bytes):
    articles = [generate_text(n, 30) for n in range(40)]
    pages = [
        f"<div>{article}</div><div>{generate_text(100 + n // 2, 20)}</div>"
        for n, article in enumerate(articles)
    ]
    assert (
        extract_texts(
            spark, pages, settings=ExtractionSettings(shard_bytes=shard_bytes)
        )
        == articles
    )


def test_ignores_repeats_across_hosts(spark):
    texts = extract_texts(
        spark,
        [unmarked_page(generate_text(n, 40)) for n in range(5)],
        [f"host{n}" for n in range(5)],
    )
    assert texts == [
        f"{MENU} {generate_text(n, 40)} {SHARE} {NOTICE}" for n in range(5)
    ]


def test_preserves_article_text_repeated_on_few_pages(spark):
    quote = generate_text("quote", 20)
    story = generate_text("story", 50)
    articles = [
        [generate_text(0, 30), quote],
        [quote, generate_text(1, 30)],
        [story],
        [story],
        *([generate_text(n, 30)] for n in range(2, 8)),
    ]
    pages = [
        f"<!-- {n} -->{unmarked_page(*article)}" for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == [" ".join(article) for article in articles]


def test_boilerplate_only_page_yields_empty_text(spark):
    articles = ["", *(generate_text(n, 30) for n in range(6))]
    assert extract_texts(spark, list(map(unmarked_page, articles))) == articles


def test_preserves_article_when_all_host_pages_are_duplicates(spark):
    assert (
        extract_texts(spark, [f"<!-- {n} --><p>{NOTICE}" for n in range(6)])
        == [NOTICE] * 6
    )


def test_prefers_repeated_article_over_unique_comments(spark):
    pages = [
        f"<article><h1>Title</h1><p>{NOTICE}<div class=comments>{generate_text(n, 50)}</div></article>"
        for n in range(6)
    ]
    assert extract_texts(spark, pages) == [f"Title {NOTICE}"] * 6


def test_merge_handles_shards_without_text(spark):
    pages = [None] * 30 + ["<p>Text"]
    assert extract_texts(
        spark, pages, settings=ExtractionSettings(shard_bytes=2**10)
    ) == [""] * 30 + ["Text"]


def test_detects_boilerplate_from_markup_alone(spark):
    page = """<html><head><title>Title</title><style>p{}</style></head><body class="sidebar-left">
        <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><ul role=navigation><li>Home</ul>
        <div class="content has-sidebar"><main><article class="post tag-ads"><header><h1>Head&shy;line</h1></header>
        <p title="a > b">One <em>wo</em>rd&nbsp;&#x26; <a href="/">a link</a><p class=ad>Buy<p>Two<br/>lines
        <script>var end = "</article>";</script><!-- <p>hidden --><span hidden>no</span>
        <ul><li>First<li>Second</ul><table><tr><td>1 < 2<td>3</table><h2 id="comments-on-style">Style</h2>
        <pre><span class="comment"># code</span></pre><aside>See also</aside><form><label>Name</label></form>
        <section id="comments"><article><p>Nice post</p></article></section></article></main>
        <div>Posted today</div></div><footer>Imprint</footer>"""
    expected = (
        "Head\xadline One word & a link Two lines First Second 1 < 2 3 Style # code"
    )
    assert extract_texts(spark, [page]) == [expected]


def test_treats_link_list_beside_text_as_navigation(spark):
    page = "<div><ul><li><a>Home</a><li><a>News</a></ul><p>Text<ul><li>A point with <a>a link</a></ul></div>"
    assert extract_texts(spark, [page]) == ["Text A point with a link"]


def test_form_wrapping_entire_page_is_not_boilerplate(spark):
    assert extract_texts(
        spark, ["<form><nav>Home</nav><h1>Title</h1><p>Text</form>"]
    ) == ["Title Text"]


def test_block_page_frequencies_match_brute_force():
    rng = random.Random(5)
    paragraphs = [
        [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(n % 4)]
        for n in range(25)
    ]
    pages = [
        parse_blocks("".join(f"<p>{text}" for text in texts)) for texts in paragraphs
    ]
    expected = brute_force.compute_block_page_frequencies(
        [[("p", text) for text in texts] for texts in paragraphs], 5
    )
    stream = TokenStream(pages, 5)
    assert stream.spreads(stream.page_counts(np.ones(25, bool))).tolist() == [
        n for counts in expected for n in counts
    ]
