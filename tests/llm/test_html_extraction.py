"""Test main text extraction on hand-written synthetic pages whose layouts are not in the training data."""

import numpy as np
import pytest

from herdstats.llm.boosted_trees import fit_trees, predict_log_odds
from herdstats.llm.dom import Forest
from herdstats.llm.html_extraction import (
    compose_labelled_pages,
    decode,
    extract_main_text,
    train_extractor,
)
from herdstats.llm.page_layouts import PageLayout
from herdstats.llm.queries import read_table
from tests.llm.support import (
    SCHEMAS,
    assert_passed_through,
    collect_by_id,
    with_colliding_columns,
)
from tests.support import make_dataframe

TITLE = "Deer return to the valley"
BODY = [
    "After three mild winters, the herd has come back to the lower valley, where wardens counted four hundred animals.",
    "Most were does with fawns. Bucks stay higher up until the first snow, and few of them carry a collar.",
    "It was a good year.",
    "The next count is planned for March, weather permitting, and volunteers are welcome to join the northern route.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{paragraph}</p>" for paragraph in BODY)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "About")
    )
    + "</ul>"
)
COMMENT_HTML = "<p>I have lived here for years and never saw that many, so I doubt these figures, to be quite honest.</p>"
PAGES = {
    "semantic": f"""<header><h1>The Post</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id="comments"><h2>Comments</h2>{f"<article>{COMMENT_HTML}</article>" * 9}</section></main>
        <aside>{COMMENT_HTML}</aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div class="cookie-bar">We use cookies to improve your visit. <button>OK</button></div>
        <div id="topMenu">{LINKS}</div><div class="layout has-sidebar"><div class="entry-content">{ARTICLE}</div>
        <div class="widget">{COMMENT_HTML * 3}</div></div><div id="footer">Printed and published in the valley.</div>""",
    "nameless": f"""<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>3 replies</h3>
        {f"<div><b>Kim</b>{COMMENT_HTML}</div>" * 3}</div></div><div>Copyright, The Post. <a href="/">Imprint</a></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}</table><div class='legal'>No copying without consent.</div>",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{BODY[0]}<div class="ad-slot">Buy two boots, get one free.</div>
        <p>{BODY[1]}<form><p>Sign up for our weekly letter.</p><input></form><p>{BODY[2]}<p>{BODY[3]}
        <div class="share">{LINKS}</div><div class="comments">{COMMENT_HTML * 2}</div></article>""",
    "tagged": f"<nav>{LINKS}</nav>"
    + ARTICLE.replace("</h1>", '</h1><article class="post tag-social category-legal">'),
    "anchored": f"""<article><h1>{TITLE}</h1><p>{BODY[0]}<section id="related-work"><p>{BODY[1]}</section>
        <section id="legal-status"><h2 id="discussion">{BODY[2]}</h2><p>{BODY[3]}</section></article>
        <div id="related"><h3>Read on</h3>{LINKS}</div>""",
    "open button": f"<header><button>Menu<div>{LINKS}</div></header><article>{ARTICLE}</article>",
    "inline adverts": f"""<article><h1>{TITLE}</h1><p>{BODY[0]}</p><ins class="adsbygoogle">Buy two boots now.</ins>
        <p>{BODY[1][:27]}<span class="cookie-notice">We use <span>cookies</span> here.</span>{BODY[1][27:]}</p>
        <amp-ad>A truck for every hunter, at a price you will like.</amp-ad><p>{BODY[2]}
        <svg><svg></svg><text>Chart</text></svg><p>{BODY[3]}</article>""",
}


@pytest.fixture(scope="module")
def trees(spark, typical):
    return train_extractor(compose_labelled_pages(read_table(spark, typical, "pages")))


def extract_texts(spark, trees, pages) -> list[str]:
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    text_by_id = collect_by_id(
        extract_main_text(make_dataframe(spark, SCHEMAS["pages"], rows), trees),
        "text",
        key="page_id",
    )
    return [text_by_id[page_id] for page_id in range(len(rows))]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a <B>b</B>c\n\t d</p><p> </p>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", ["<p> &amp; ééé 1 < 2"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ('<a title="1 > 0" href=it\'s>a</a><svg/>b</div></li>', ["ab"]),
        ("a<script>never closed <p>b", ["a"]),
        (
            "<div>a<select><option>x</div>b<template><p>y</template><button>z<main>c",
            ["a", "b", "c"],
        ),
        ("a&#" + "9" * 5000 + ";", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks(page, blocks):
    assert list(Forest([page]).texts.values()) == blocks


def test_inline_nodes_do_not_split_their_block():
    forest = Forest(
        ['<p>a<b class="ad">b </b>c<i hidden>d</i> <b class="ad">e</b></p>f', "g"]
    )
    assert forest.joined(np.ones(len(forest), bool)) == ["ab cd e\nf", "g"]
    assert forest.joined(forest.depths < 3) == ["a c\nf", "g"]


def test_node_features_match_recursive_traversal():
    forest = Forest(PAGES.values())
    nodes = range(len(forest))
    children = {
        node: [child for child in nodes if forest.parents[child] == node != child]
        for node in nodes
    }

    def get_texts(node: int) -> list[str]:
        return (
            [forest.texts[node]]
            if node in forest.texts
            else [text for child in children[node] for text in get_texts(child)]
        )

    def get_depth(node: int) -> int:
        return (
            0 if forest.parents[node] == node else 1 + get_depth(forest.parents[node])
        )

    def get_siblings(node: int) -> list[int]:
        return children[forest.parents[node]] if get_depth(node) else [node]

    reference_features = {
        "depth": get_depth,
        "characters": lambda node: len("".join(get_texts(node))),
        "blocks": lambda node: len(get_texts(node)),
        "density": lambda node: len("".join(get_texts(node)))
        / (len(get_texts(node)) + 1),
        "punctuation": lambda node: sum(map("".join(get_texts(node)).count, ".,"))
        / (len("".join(get_texts(node))) + 1),
        "earlier siblings": lambda node: get_siblings(node).index(node),
        "later siblings": lambda node: get_siblings(node)[::-1].index(node),
        "next sibling": lambda node: sum(
            len("".join(get_texts(sibling)))
            for sibling in [s for s in get_siblings(node) if s > node][:1]
        ),
    }
    features = forest.features()
    for name, feature_fn in reference_features.items():
        assert (
            np.isclose(features, list(map(feature_fn, children))).all(axis=1).any()
        ), name


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (2, 2000)).astype(np.float32)
    labels = rng.random(2000) < np.where(features[0] > 2, features[1] / 9, 0.9)

    def fit_predict(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def leaf_value(mask: np.ndarray) -> float:
            return (labels[mask] - 0.5).sum() / (mask.sum() / 4 + 1)

        if not depth:
            return 0.35 * leaf_value(node_mask) * node_mask
        splits = [
            (node_mask & (row <= threshold), node_mask & (row > threshold))
            for row in features
            for threshold in range(9)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                leaf_value(mask) ** 2 * (mask.sum() / 4 + 1) for mask in split
            ),
        )
        return sum(fit_predict(mask, depth - 1) for mask in best_split)

    np.testing.assert_allclose(
        predict_log_odds(fit_trees(features, labels, 1, 3), features),
        fit_predict(np.ones(2000, bool), 3),
    )


def test_learns_unknown_class_names_from_labelled_pages(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        class_names = np.random.default_rng(seed).choice(
            ["haupttext", "reklame"], len(BODY)
        )
        html = "".join(
            f'<p class="{name}">{text}</p>' for name, text in zip(class_names, BODY)
        )
        return f"{html}<!--{seed}-->", "\n".join(
            text for name, text in zip(class_names, BODY) if name == "haupttext"
        )

    model = train_extractor(
        make_dataframe(
            spark, "html string, main_text string", map(make_labelled_page, range(100))
        )
    )
    pages, expected = zip(*map(make_labelled_page, range(100, 120)))
    assert extract_texts(spark, model, pages) == list(expected)


def test_training_pages_include_text_from_late_in_long_block(spark):
    pages = make_dataframe(
        spark, SCHEMAS["pages"], [(1, None, "early word " * 200 + "late word " * 200)]
    )
    assert (
        compose_labelled_pages(pages, 20)
        .filter("main_text LIKE '%late word late%'")
        .count()
        > 0
    )


def test_decode_drops_descendants_of_dropped_nodes():
    forest = Forest(PAGES.values())
    margins = np.random.default_rng(0).normal(2, 3, len(forest))
    probabilities = np.ones(len(forest))
    for node in np.flatnonzero(forest.depths):
        probabilities[node] = probabilities[forest.parents[node]] / (
            1 + np.exp(-margins[node])
        )
    page_max_probabilities = [
        max(probabilities[i] for i in forest.texts if forest.pages[i] == page)
        for page in forest.pages
    ]
    keep_mask = decode(forest, margins)
    assert (keep_mask == (2 * probabilities > page_max_probabilities)).all() and (
        keep_mask <= keep_mask[forest.parents]
    ).all()
    assert (~keep_mask & (margins > 0)).any()


def test_page_features_are_independent_of_batching():
    unbatched_features = np.hstack(
        [Forest([page]).features() for page in ("", *PAGES.values())]
    )
    np.testing.assert_array_equal(
        Forest(["", *PAGES.values()]).features(), unbatched_features
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 4000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > -0.3)
    trees = fit_trees(features[:, :3000], labels[:3000], 40, 3)
    assert (
        (predict_log_odds(trees, features[:, 3000:].copy()) > 0) == labels[3000:]
    ).mean() > 0.95


def test_extracts_article_from_every_layout(spark, trees):
    actual = dict(zip(PAGES, extract_texts(spark, trees, PAGES.values())))
    assert actual == dict.fromkeys(PAGES, "\n".join([TITLE, *BODY]))


def test_held_out_layouts_are_extracted_accurately(spark, trees):
    layouts = [PageLayout(BODY, seed) for seed in range(300)]
    texts = extract_texts(spark, trees, [layout.html for layout in layouts])
    expected = {
        (page_id, block)
        for page_id, layout in enumerate(layouts)
        for block in layout.main
    }
    actual = {
        (page_id, block)
        for page_id, text in enumerate(texts)
        for block in text.splitlines()
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_handles_empty_malformed_and_large_pages(spark, trees):
    long_page = (
        f"<nav>{LINKS}</nav><article>{ARTICLE}{f'<p>{BODY[0]}' * 12_000}</article>"
    )
    malformed_pages = [
        "<a " * 100_000,
        "<!--" * 100_000,
        '<a b="' * 100_000,
        "<div>" * 50_000,
    ]
    texts = extract_texts(
        spark, trees, [long_page, None, "", f"<nav>{LINKS}</nav>", *malformed_pages]
    )
    assert texts[0].split("\n") == [TITLE, *BODY, *[BODY[0]] * 12_000]
    assert set(texts[1:]) == {""}
    pages = with_colliding_columns(
        make_dataframe(spark, SCHEMAS["pages"], [(1, None, ARTICLE)] * 2 + [()])
    )
    assert_passed_through(extract_main_text(pages, trees), pages, ["text"])
    labelled_df = compose_labelled_pages(
        make_dataframe(
            spark, SCHEMAS["pages"], [(1, None, BODY[0] * 20_000), (2, None, "")]
        ),
        9,
    )
    assert labelled_df.filter("length(html) < 500000").count() == 9
