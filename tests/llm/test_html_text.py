"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest

from leadloom.errors import ConfigError
from leadloom.llm.decision_tree import DecisionTree
from leadloom.llm.documents import read_table
from leadloom.llm.html_blocks import extract_text_blocks
from leadloom.llm.html_text import (
    block_features,
    extract_main_text,
    extract_content_batch,
    page_texts,
    train_classifier,
)
from tests.llm.support import generate_text, rows_equal, with_conflicting_columns

LONG = generate_text(1, 60)
OTHER = generate_text(2, 45)
MENU_HTML = "".join(f"<li><a href=/{n}/>item {n}</a>" for n in range(5))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a <B>b</B>c\n\t d<p>e<br>f<br> <br/>g", ["a bc d", "e f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;x &am", ["<p> &amp; é🙂 x &am"]),
        ('<script>var t="</p>";</script ><style>p{}</style>a<!-- <p>b -->c', ["ac"]),
        ("<p title='a > b' data-x=\"'\">1 < 2 <3</p>", ["1 < 2 <3"]),
        (
            "<div hidden><p>a</div>b<i style='display: none'>c</i><svg><g>d</g></svg>e",
            ["be"],
        ),
        ("</div></p>a<!-- never closed <p>b", ["a"]),
        ("a<p class='cut", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_pages_are_flattened_into_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_features_include_previous_and_next_blocks():
    blocks = extract_text_blocks(
        "<nav><a href=x>a</a></nav><main><h1>b c</h1>d <a href=y>e</a> f g</main>"
    )
    assert block_features(blocks).tolist() == [
        [1, -1, 1, 1, 0, 0, 0, 2, 0],
        [0, 1, 0, 2, 1, 1, 1, 4, 0.25],
        [0, 1, 0.25, 4, 0, 2, 0, 0, 0],
    ]


def test_decision_tree_generalises_to_held_out_rows():
    features = np.random.default_rng(0).random((900, 3))
    labels = (features[:, 0] > 0.4) & (features[:, 2] < 0.7)
    tree = DecisionTree.fit(features[:300], labels[:300])
    assert (tree.predict(features[300:]) == labels[300:]).mean() > 0.97


def test_extracts_content_from_layouts_not_in_training_data():
    pages = [
        f"<body class=has-sidebar><header><h1>Site</h1>{OTHER}</header><ul class=menu>{MENU_HTML}</ul>"
        f"<div id=cookie-bar>{OTHER}</div><article><header><h1>Title</h1></header><p>{LONG}"
        f"<div class='ad-slot'>{OTHER}</div><p>End.<form><label>{OTHER}</label></form>"
        f"<section id=comments><article><p>{OTHER}</article></section></article><p>{OTHER}",
        f"<div>{MENU_HTML}</div><div class=post-body><h1>Title</h1>{LONG}<p>End.</div>"
        f"<div>{OTHER}</div>",
        f"<form><nav>{MENU_HTML}</nav><main><h2>Title</h2><p>{LONG}<p>End.</main>{OTHER}</form>",
        f"<ul>{MENU_HTML}</ul><h1>Title</h1><p>{LONG}</p><p>End.</p>"
        f"<ul>{MENU_HTML}</ul><p>All rights reserved",
    ]
    assert extract_content_batch(pages, train_classifier()) == [
        f"Title\n{LONG}\nEnd."
    ] * len(pages)


@pytest.mark.parametrize(
    "opening",
    [
        "<div class=content-sidebar-wrap><article>",
        "<form id=page><div id=mainContent><article>",
        "<article class='post comments-open'>",
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(opening):
    page = (
        f"<header><div class=content><h1>Site</h1></div></header><div class=CookieBanner>{OTHER}"
        f"</div>{opening}<h1>Title</h1><p>{LONG}<div ID=adSlot2>{OTHER}</div><p>End."
        f"<div class=commentList><p>{OTHER}<p>{OTHER}</div></article><div class=SideBar>{OTHER}"
    )
    assert extract_content_batch([page], train_classifier()) == [f"Title\n{LONG}\nEnd."]


def test_boilerplate_with_title_is_not_treated_as_content_wrapper():
    teaser = f"<aside><article><h1>Read on</h1>{OTHER}</article></aside>"
    pages = [
        f"<h1>Title</h1><p>{LONG}</p>{teaser}",
        f"<header><h1>Site</h1>{OTHER}</header>",
    ]
    assert extract_content_batch(pages, train_classifier()) == [f"Title\n{LONG}", ""]


def test_custom_training_data_changes_predictions(spark):
    labelled_df = spark.createDataFrame(
        [(n, 0, n, 0.0, False, False, False, n < 3) for n in range(1, 6)],
        "page int, position int, words int, link_density double, is_title boolean, "
        "in_article boolean, in_furniture boolean, is_content boolean",
    )
    assert extract_content_batch(
        [f"<p>{LONG}<p>End."], train_classifier(labelled_df)
    ) == ["End."]
    with pytest.raises(ConfigError):
        train_classifier(labelled_df, max_blocks=4)


def test_edge_case_rows_and_empty_input(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{MENU_HTML}</nav>", ""),
        (4, "bare text", "bare text"),
        (4, "bare text", "bare text"),
        (5, "<article>" + f"<div><b>{LONG}" * 5000, "\n".join([LONG] * 5000)),
    ]
    rows = [(page_id, page, "old") for page_id, page, _ in cases]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    actual = extract_main_text(pages_df).select("page_id", "text").collect()
    assert rows_equal(actual, [(page_id, text) for page_id, _, text in cases])
    assert extract_main_text(pages_df.filter("page_id = 0")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert rows_equal(page_texts(spark, medium_dir).collect(), expected)
