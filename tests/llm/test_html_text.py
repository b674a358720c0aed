"""Tests for HTML main text extraction. All pages are synthetic."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drivegauge.llm.html_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from drivegauge.llm.min_cut import find_source_side
from drivegauge.sources.tables import create_local_dataframe
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import values

SCHEMA = "page_id long, html string"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
LAYOUTS = {
    "landmarks": (
        "<title>Site</title><script>var p = '</p>';</script><header><h1>Site</h1></header>"
        "<nav>{menu}</nav><article><header><h1>{title}</h1><p>By Ada</header>{paragraphs}"
        "<section id=comments><article><p>{other}</article></section></article>"
        "<aside><p>{other}</aside><form><p>{other}<button>Send</button></form><footer>{other}"
    ),
    "class names": (
        "<body class='page has-sidebar'><div class=cookieNotice>{other}</div>"
        "<div id=menu>{menu}</div>"
        "<div class=content-sidebar-wrap><div class=post><h1>{title}</h1>{paragraphs}"
        "<div class='ad wide'>{other}</div></div><div class=sidebar>Links</div></div>"
    ),
    "no hints": (
        "<div>{menu}</div><div><div><h1>{title}</h1>{paragraphs}</div></div>"
        "<div><div>We use cookies.</div><div>© Example. All rights reserved.</div></div>"
    ),
    "nameless neighbours": (
        "<div class=a1>{menu}<div>{other}</div></div><div class=b2><div><h1>{title}</h1>"
        "<section>{paragraphs}</section></div><div><h3>Elsewhere</h3>{menu}<p>{other}</div>"
        "<div><div><b>Ada</b><p>{other}</div><div><b>Ben</b><p>{other}</div></div></div>"
    ),
    "titled comments": (
        "<main><h1>{title}</h1>{paragraphs}<div><h2>3 Comments</h2><p>{other}<p>{other}</div>"
    ),
    "one large form": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}"
        "<tr><td>© Example</table></form>"
    ),
    "comments as inner articles": (
        "<article><h2>{title}</h2>{paragraphs}"
        "<section><article><p>{other}</article><article><p>{other}</article></section></article>"
    ),
    "teasers beside the article": (
        "<main><article><h1>{title}</h1>{paragraphs}</article>"
        "<article><h3><a href=/next>Next</a></h3><p>{other}</article></main>"
    ),
    "only teasers are articles": (
        "<div><h1>{title}</h1>{paragraphs}</div>"
        "<div><article><p>{other}</article><article><p>{other}</article></div>"
    ),
    "body as an inner article": "<article><h1>{title}</h1><article>{paragraphs}</article>",
    "the site's name as headline": (
        "<div><h1>Site</h1><p>{other}</div><article><h2>{title}</h2>{paragraphs}</article>"
    ),
    "names run together": (
        "<article><h1>{title}</h1><div class=adslot>{other}</div>{paragraphs}"
        "<ol class=commentlist><li><p>{other}</ol><div id=pagefooter>{other}</div></article>"
    ),
    "misleading name and many comments": (
        "<article class='post comments-open'><h1>{title}</h1>{paragraphs}</article>"
        "<div id=comments>{paragraphs}{paragraphs}</div>"
    ),
    "longer text beside main": (
        "<div role=main><h2>{title}</h2>{paragraphs}</div><div>{paragraphs}{paragraphs}</div>"
    ),
    "no containers": "{menu}<h1>{title}</h1>{paragraphs}<hr><p>© 2024 Example and others.",
}
FRAGMENTS = [
    *"<>/&#;![]-= x1'",
    *"<p> </p> </a> <li> <nav> </nav> <h1> <form> <article> <svg> </svg> <td> <br/> <div/>".split(),
    "<a href>",
    "<span class=ad>",
    "&#" + "9" * 5000,
]


def page(layout, seed):
    rng = random.Random(seed)
    lines = [
        *generate_prose(rng, 4).split("\n"),
        "Yes.",
        *generate_prose(rng, 4).split("\n"),
    ]
    paragraphs = "".join(f"<p>{line}</p>" for line in lines)
    html = LAYOUTS[layout].format(
        menu=MENU, title="A title", paragraphs=paragraphs, other=generate_prose(rng, 1)
    )
    return html, "\n".join(["A title", *lines])


def test_min_cut_matches_brute_force_labelling():
    rng = random.Random(0)
    for _ in range(300):
        supply = [rng.randint(-6, 6) for _ in range(rng.randrange(8))]
        pairs = combinations(range(len(supply)), 2)
        edges = [(*pair, rng.randint(0, 4)) for pair in pairs if rng.random() < 0.5]

        def compute_cost(labels, supply=supply, edges=edges):
            unary_cost = sum(
                abs(value)
                for value, label in zip(supply, labels)
                if (value > 0) != label
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            )

        best_labels = min(
            product((False, True), repeat=len(supply)),
            key=lambda labels: (compute_cost(labels), sum(labels)),
        )
        assert find_source_side(supply, edges) == list(best_labels)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    for html, article in (page(layout, seed) for seed in range(20)):
        assert extract_page_text(html) == article


def test_smoothness_retains_link_only_block_within_article():
    first, last = generate_prose(random.Random(1), 2).split("\n")
    html = f"<div><p>{first}<p><a href='/x'>the report</a><p>{last}</div>"
    assert extract_page_text(html, smoothness=0) == f"{first}\n{last}"
    assert extract_page_text(html, smoothness=4) == f"{first}\nthe report\n{last}"


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "<p> a &amp;\n\t b&#33; &lt;i&gt; &amp;amp; caf&eacute;&nbsp;",
            "a & b! <i> &amp; café",
        ),
        ("<p><b>one<br><p>t<i>w</i>o</b><br>lines<hr>three", "one\ntwo lines\nthree"),
        ("before<div>inside</div>after", "before\ninside\nafter"),
        (
            "<p>a<!-- <p>b --><style>p{}</style><em hidden>c</em><svg><text>d</text></svg>e",
            "ae",
        ),
        ("<p>same<p>same<p>All rights reserved.", "same\nsame\nAll rights reserved."),
        ("<p>x <![odd]> 1 < 2 <a href='unfinished", "x 1 < 2"),
    ],
)
def test_decodes_entities_and_collapses_whitespace_in_blocks(body, text):
    assert extract_page_text(f"<article>{body}") == text


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    lines = extract_page_text("".join(fragments)).split("\n")
    assert all(line == " ".join(line.split()) for line in lines)


def test_classifier_trained_on_landmark_pages_generalises_to_held_out_layouts(spark):
    train_df = create_local_dataframe(
        spark, [(seed, page("landmarks", seed)[0]) for seed in range(60)], SCHEMA
    )
    weights = fit_block_classifier(train_df, sample_pages=40)
    assert weights != PRIOR_WEIGHTS
    for html, article in (
        page(layout, seed) for layout in LAYOUTS for seed in range(100, 110)
    ):
        assert extract_page_text(html, weights) == article


def test_handles_edge_case_pages_and_empty_input(spark):
    cases = [(None, ""), ("", ""), (f"<nav>{MENU}", ""), *[("<article>😀.", "😀.")] * 2]
    cases.append(("<article>" + "<div>deep" * 20_000, "\n".join(["deep"] * 20_000)))
    pages_df = create_local_dataframe(
        spark, [(None, html) for html, _ in cases], SCHEMA
    ).coalesce(1)
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text"), fit_block_classifier(pages_df)
    )
    assert extracted_df.select("text", "n_chars").collect() == [
        (text, len(text)) for _, text in cases
    ]
    assert fit_block_classifier(pages_df.limit(0)) == PRIOR_WEIGHTS
    assert values(extract_main_text(pages_df.limit(0)), "text", "page_id") == []
