"""All pages in this module, including their notices and reader comments, are synthetic test data."""

import html
import random
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortflow.llm.main_text import find_max_subarray, extract_main_text, learn_weights
from cohortflow.llm.markup import Page
from cohortflow.llm.queries import page_articles
from tests.comparison import assert_same_rows
from tests.llm.texts import prose

PAGE_SCHEMA = "page_id long, html string"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "Contact")
)
STORY = "The river rose overnight and the ferry stayed at its mooring until the harbour master gave the word."

CASES = {
    None: "",
    "": "",
    "just  some\ttext": "just some text",
    "<p>1 < 2 &amp;&nbsp;caf&eacute; &#x1F600; &lt;p&gt; un<b>cu</b>t<br>next": "1 < 2 & café 😀 <p> uncut\nnext",
    f"<nav><ul>{MENU}</ul></nav><footer>All rights reserved</footer>": "",
    f"<TITLE>No</TITLE><SCRIPT>a = '</p><p>no'</SCRIPT><!-- <p>no --><P title='a > b'>{STORY}<script>cut": STORY,
    f"<div>{STORY}</div>loose words<article><h1>Hi</h1><p>No.</article>more loose words": "Hi\nNo.",
    f"""<header><h1>Daily</h1></header><div id="cookieBar">{STORY}</div><main><article class="tag-cookies">
    <header><h1>Flood</h1><p class="byline">By Al</p></header><p>{STORY}<div class="ad-slot"><p>Buy boots</div>
    <ul><li>One<li><a href=/two/>Two</a></ul><p hidden>Secret<form><p>Sign up</form><ul>{MENU}</ul><p>End.
    <section id="comments"><article><p>{STORY * 3}</article></section></article><aside>{STORY}</aside></main>""": (
        f"Flood\n{STORY}\nOne\nTwo\nEnd."
    ),
    f'<body class="sidebar"><form><ul>{MENU}</ul><div><h1>Flood</h1><p>{STORY}</div></form>': f"Flood\n{STORY}",
    f"<div><p>{STORY}<p>{STORY}</div><div><article>A teaser</article><article>Another</article></div>": (
        f"{STORY}\n{STORY}"
    ),
    f"<table><tr><td><p>Hello<td><p>{STORY}<p>Short.<td><p>Weather: fine</table>": f"{STORY}\nShort.",
    f"<title>Flood | Daily</title><div><h2>Flood</h2><p>{STORY}</div>"
    + f"<div><p>{STORY * 2}</div>" * 9: (f"Flood\n{STORY}"),
    f"<div><h1>Flood</h1><p>Ferry stopped</div><div>{f'<p>{STORY}' * 6}</div>": "\n".join(
        [STORY] * 6
    ),
    f"<header><h1>Daily</h1><p>News for all<ul>{MENU}</ul></header><footer>Ours</footer>": "",
    f"<nav><ul>{MENU}</ul><div><h1>Flood</h1><p>{STORY}<p class=commentlist>{STORY}": f"Flood\n{STORY}",
    f"<article><h1>Flood</h1><p>Wet.<article>{STORY}</article><article>{STORY}</article></article>": "Flood\nWet.",
    f"<div><h1>Flood</h1><p>{STORY}</div><div><article>The only teaser</article></div>": f"Flood\n{STORY}",
    f"<h1>Flood</h1><p>{STORY}<h3><b>2</b> Comments</h3><h4>Al</h4><p>{STORY * 2}</p>{STORY}": f"Flood\n{STORY}",
    f"<article><h1>Flood</h1><p>Wet.<h2>Kommentare (1)</h2><p>{STORY}</article>": "Flood\nWet.",
    f"<h3>Your comments</h3><p>{STORY}<h1>Flood</h1><p>{STORY}": f"Flood\n{STORY}",
    "<article><h1>C</h1><h2>Comments</h2><p>Use //.<h2>Loops</h2><p>Use for.</article>": (
        "C\nComments\nUse //.\nLoops\nUse for."
    ),
    "<article><h1>Flood</h1><h4><a href=#c>2 comments</a></h4><p>Wet.</article>": "Flood\n2 comments\nWet.",
    "<div><p>first one</div><div><p>other one</div>": "first one",
    f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#;": "\ufffd A &#;",
    "<div>" * 20_000 + f"<p>{STORY}" * 5_000: "\n".join([STORY] * 5_000),
}


def make_non_semantic_page(seed):
    """Return a page built from non-semantic divs with long comments below the article, and the article text."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return prose(rng.randrange(10**9), rng.randint(min_words, max_words))

    blocks = [
        random_text(3, 7),
        random_text(50, 90),
        *(random_text(1, 60) for _ in range(rng.randint(1, 5))),
    ]
    article = f"<h2>{blocks[0]}</h2>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    comments = "".join(
        f'<div class="c"><b>{random_text(1, 2)}</b><p>{random_text(15, 40)}</div>'
        for _ in range(3)
    )
    page = f'<ul>{MENU}</ul><div class="a">{random_text(5, 25)}</div><div class="b">{article}</div><div>{comments}</div>'
    return page, "\n".join(blocks)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(np.array(scores))
    bounds = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[i:j]) for i in bounds for j in bounds
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_articles(spark, data_dir), expected)


def test_extracts_edge_case_pages_before_and_after_training(spark, frame, data_dir):
    pages_df = frame(
        PAGE_SCHEMA, [*enumerate(CASES), (2, "just  some\ttext"), (None, "x")]
    )
    expected = [*enumerate(CASES.values()), (2, "just some text"), (None, "x")]
    sample_df = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        *pages_df.columns
    )
    for weights in ({}, learn_weights(sample_df.union(pages_df))):
        extracted_df = extract_main_text(
            pages_df.selectExpr("*", "'old' AS text", "1 AS `a.b`"), weights
        )
        assert extracted_df.columns == ["page_id", "a.b", "text"]
        assert_same_rows(extracted_df.select("page_id", "text"), expected)


def test_weights_learned_from_labels_outperform_defaults(frame):
    pages_df = frame(
        f"{PAGE_SCHEMA}, wanted string",
        [(seed, *make_non_semantic_page(seed)) for seed in range(400)],
    )
    weights = learn_weights(
        pages_df.where("page_id < 300"), label="wanted", max_pages=250
    )
    assert all(
        (weight > 0) == kind.endswith("word") and weight
        for (_, kind), weight in weights.items()
    )

    def count_exact_matches(model_weights):
        return (
            extract_main_text(pages_df.where("page_id >= 300"), model_weights)
            .where("text = wanted")
            .count()
        )

    assert count_exact_matches({}) < 50 and count_exact_matches(weights) >= 97


def test_menu_item_matching_article_line_does_not_affect_weights(frame):
    def train_with_menu_item(item):
        page = f'<nav><a href="/">{item}</a></nav><aside>{STORY}</aside><article><h1>Flood</h1><p>{STORY}!</article>'
        return learn_weights(frame(PAGE_SCHEMA, [(1, page)]))

    assert train_with_menu_item("Flood") == train_with_menu_item("Home")


def test_empty_input_returns_no_weights_or_rows(frame):
    pages_df = frame(PAGE_SCHEMA, [])
    assert learn_weights(pages_df) == {} and extract_main_text(pages_df, {}).isEmpty()


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        '<a b="',
        "<script ",
        "<!--",
        "</b>",
        "<b>",
        "<li><ul>",
        "&#",
        "<p a=' ",
        "<h2>comments</h2>",
    ],
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 50_000).tokens()
    assert time.process_time() - start_time < 5
