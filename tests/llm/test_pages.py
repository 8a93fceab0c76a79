"""Tests for main-text extraction from web pages. All pages built here are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from auditlake.llm import queries
from auditlake.llm.html_extraction import extract_main_text, build_suffix_array
from tests.llm.support import random_text, with_colliding_columns
from tests.support.compare import assert_same_rows, collect_rows, table_rows

MENU_HTML = "<div><span>Home</span> <span>News</span></div><div>Write to us, we love to hear it</div>"
COPYRIGHT_HTML = "<div>All rights reserved by the owners of this site.</div>"


def collect_main_text(spark, rows, **options):
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return collect_rows(
        extract_main_text(pages, **options).select("page_id", "text", "n_chars")
    )


def with_lengths(texts):
    return [(page_id, text, len(text)) for page_id, text in texts]


@pytest.mark.parametrize("array_bytes", [4 << 20, 3000])
def test_detects_unmarked_boilerplate_by_repetition(spark, array_bytes):
    rng = random.Random(1)
    bodies = [(random_text(rng, 30), random_text(rng, 2)) for _ in range(40)]
    pages = [
        f"<body>{MENU_HTML}<div><p>{a}</p><p>{b}</p></div>{COPYRIGHT_HTML}</body>"
        for a, b in bodies
    ]
    rows = [(n, f"https://Site.example:8080/{n}", page) for n, page in enumerate(pages)]
    rows.append((99, "http://other.example/", f"<p>Only page</p>{COPYRIGHT_HTML}"))
    expected = [*enumerate("\n\n".join(body) for body in bodies)]
    expected.append((99, f"Only page\n\n{COPYRIGHT_HTML[5:-6]}"))
    assert_same_rows(
        collect_main_text(spark, rows, array_bytes=array_bytes), with_lengths(expected)
    )


@pytest.mark.parametrize("array_bytes", [4 << 20, 8000])
def test_boilerplate_threshold_is_per_host_regardless_of_partitioning(
    spark, array_bytes
):
    rng = random.Random(4)
    quote, below_threshold, at_threshold = (random_text(rng, 20) for _ in range(3))
    texts = [[random_text(rng, 20)] for _ in range(1000)]
    for text in texts[:10]:
        text += [quote] * 6
    for text in texts[10:59]:
        text.append(below_threshold)
    pages = ["<p>" + "<p>".join(text) for text in texts]
    pages[100:150] = [f"{page}<p>{at_threshold}" for page in pages[100:150]]
    rows = [
        (n, f"//a.example/{n}", page + COPYRIGHT_HTML) for n, page in enumerate(pages)
    ]
    expected = enumerate("\n\n".join(text) for text in texts)
    assert_same_rows(
        collect_main_text(spark, rows, array_bytes=array_bytes), with_lengths(expected)
    )


@pytest.mark.parametrize("array_bytes", [4 << 20, 500])
def test_duplicate_pages_do_not_affect_boilerplate_detection(spark, array_bytes):
    rng = random.Random(5)
    texts = [random_text(rng, 30) for _ in range(3)]
    texts += [texts[0]] * 300
    rows = [
        (n, f"//a.example/{n}", f"{MENU_HTML}<p>{text}</p>{COPYRIGHT_HTML}")
        for n, text in enumerate(texts)
    ]
    expected = with_lengths(enumerate(texts))
    assert_same_rows(collect_main_text(spark, rows, array_bytes=array_bytes), expected)


@pytest.mark.parametrize("array_bytes", [4 << 20, 1500, 50])
def test_article_boilerplate_must_appear_on_most_pages_of_the_host(spark, array_bytes):
    rng = random.Random(6)
    below_threshold = random_text(rng, 12)
    at_threshold = random_text(rng, 12)
    texts = [[random_text(rng, 12), *[below_threshold] * (n < 39)] for n in range(50)]
    bodies = [
        "<p>".join([*[at_threshold] * (n >= 10), *text]) for n, text in enumerate(texts)
    ]
    rows = [
        (n, f"//a.example/{n}", f"<article><p>{body}") for n, body in enumerate(bodies)
    ]
    expected = enumerate("\n\n".join(text) for text in texts)
    assert_same_rows(
        collect_main_text(spark, rows, array_bytes=array_bytes), with_lengths(expected)
    )


def test_removes_article_boilerplate_but_keeps_quotes_and_duplicates(spark):
    rng = random.Random(2)
    quote = random_text(rng, 40)
    texts = [[random_text(rng, 20)] for _ in range(10)]
    for text in texts[:4]:
        text.append(quote)
    texts.append(texts[5])
    rows = [
        (
            n,
            f"//a.example/{n}",
            f"<!--{n}--><article><p>{'<p>'.join(text)}</p>{COPYRIGHT_HTML}</article>",
        )
        for n, text in enumerate(texts)
    ]
    rows += [
        (20 + n, f"//b.example/{n}", f"<!--{n}--><p>{quote}</p>") for n in range(2)
    ]
    expected = [
        *enumerate("\n\n".join(text) for text in texts),
        (20, quote),
        (21, quote),
    ]
    assert_same_rows(collect_main_text(spark, rows), with_lengths(expected))


def test_handles_markup_and_edge_case_rows(spark):
    full_page = """<html><head><title>T</title><style>p{}</style><script>x="</p>no"</script></head>
        <body class="has-sidebar"><header>Site</header><nav><a>Menu</a></nav><div>Teaser</div>
        <main><article><header><h1>A &amp; B&#33;</h1></header><p>One\n  t<b>w</b>o<br>three&nbsp;x
        <p class="ad">Buy<p>Four <span class="share">Share</span>five<!-- note --></p>
        <form><p>Sign up</p></form><section id="comments"><article>First!</article></section>
        <ul><li>six<li>🙂 &lt;p&gt;</ul></article></main><aside>More</aside><footer>End"""
    cases = [
        (full_page, "A & B!\n\nOne two three x\n\nFour five\n\nsix\n\n🙂 <p>"),
        (None, ""),
        ("", ""),
        ("bare text", "bare text"),
        ("<nav>only a menu</nav>", ""),
        ("<p><a href=x>Link</a></p></div></b><![bad[ x ]]><p>kept<p hidden>no", "kept"),
        ("<div>" * 5000 + "deep " * 50_000, " ".join(["deep"] * 50_000)),
    ]
    rows = [(n, f"http://h{n}.example", page) for n, (page, _) in enumerate(cases)]
    rows += [rows[0], (None, None, "<p>a</p>"), (3, "no url", "<p>b</p>")]
    expected = [
        *enumerate(text for _, text in cases),
        (0, cases[0][1]),
        (None, "a"),
        (3, "b"),
    ]
    assert_same_rows(collect_main_text(spark, rows), with_lengths(expected))
    assert collect_main_text(spark, []) == []


def test_class_id_and_form_filters_preserve_main_text(spark):
    story = random_text(random.Random(7), 100)
    article = f"<article><p>{story}</article>"
    aside = '<div class="related-posts"><p>More</div>'
    wrapper_classes = [
        "page has-sidebar",
        "content-sidebar-wrap",
        "no-ads",
        "sidebar-left",
    ]
    pages = [
        *(
            f'<div class="{classes}">{article}{aside}</div>'
            for classes in wrapper_classes
        ),
        f'<form><div class="sidebar">{article}</div><form>Search</form>',
        f"<form><p>{story}</p>{aside}</form>",
        f'<article class="post has-comments"><p>{story}<ol class="comment-list"><li>First!',
        f"<main><p>{story}</main><article><p>A teaser</article>",
        f"<div><p>{story}</div><article><p>A teaser</article>",
        f'<article><h2 id="social-policy">{story}</h2></article>',
        f'<article><section id="related-work">{story}</section>{aside}</article>',
        f'{article}<div class="related"><article>{story * 3}</article></div>',
        f'<p>{story}</p><div id="comments"><article>{story * 3}</article></div>',
    ]
    rows = [(n, f"//h{n}.example", page) for n, page in enumerate(pages)]
    assert_same_rows(
        collect_main_text(spark, rows), with_lengths((n, story) for n, *_ in rows)
    )


def test_repetition_detection_matches_brute_force_ngram_counts(spark):
    rng = random.Random(8)
    phrases = [
        " ".join(f"w{rng.randrange(12)}" for _ in range(1 + n % 12)) for n in range(25)
    ]
    rows, expected = [], []
    for host in range(4):
        pages = [[f"own{n}", *rng.choices(phrases, k=4)] for n in range(2 + 6 * host)]
        streams = [
            " ".join(f"<p> {text} </p>" for text in page).split()[:-1] for page in pages
        ]
        ngrams = [
            [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
            for tokens in streams
        ]
        page_counts = Counter(
            ngram for page_ngrams in ngrams for ngram in set(page_ngrams)
        )
        boilerplate = set()
        for page, page_ngrams in zip(pages, ngrams):
            starts = [
                i for i, ngram in enumerate(page_ngrams) if page_counts[ngram] > 1
            ]
            covered = {i + n for i in starts for n in range(8)}
            start = 1
            for text in page:
                end = start + len(text.split())
                if covered.issuperset(range(start, end)):
                    boilerplate.add(text)
                start = end + 2
        for page in pages:
            expected.append(
                (len(rows), "\n\n".join(t for t in page if t not in boilerplate))
            )
            rows.append(
                (len(rows), f"//h{host}.example", "".join(f"<p>{t}</p>" for t in page))
            )
    assert_same_rows(collect_main_text(spark, rows), with_lengths(expected))


def test_suffix_array_is_sorted_by_token_prefix():
    tokens = np.random.default_rng(3).integers(0, 3, 300)
    expected = sorted(range(300), key=lambda start: tokens[start : start + 7].tolist())
    assert build_suffix_array(tokens, 7)[0].tolist() == expected


def test_extracts_articles_from_provided_pages(spark, given_tables):
    expected = []
    for page in table_rows(given_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split(
            "</?(?:p|h1)>", re.sub("</?b>", "", article.replace("<br>", " "))
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = queries.page_texts(spark, given_tables)
    assert_same_rows(collect_rows(result.drop("n_repeated_blocks")), expected)
    assert result.filter("n_repeated_blocks > 0").count() > 0
