"""Tests for HTML main-text extraction. All inline pages are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import queries
from meterbook.llm.html_blocks import extract_blocks
from meterbook.llm.html_extraction import (
    LabellerTrainingConfig,
    build_block_features,
    train_labeller,
    with_main_text,
)
from meterbook.llm.lstm import BiLstm
from tests.llm.corpus import (
    to_multiset,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
)

TITLE = "A title of five words"
BODY_PARAGRAPHS = [f"{generate_text(n, 30 + 9 * n)}." for n in range(4)]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in BODY_PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{PARAGRAPHS_HTML}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"


def create_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, html string")


@pytest.fixture(scope="module")
def labeller(spark, given_dir):
    return train_labeller(queries.read_table(spark, given_dir, "pages"))


@pytest.fixture
def extract(spark, labeller):
    return (
        lambda html: with_main_text(create_pages_df(spark, [(1, html)]), labeller)
        .first()
        .text
    )


def test_query_extracts_article_text(spark, given_dir):
    expected = []
    for page_id, url, html in read_input_rows(
        given_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        parts = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, parts))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, given_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "layout",
    [
        f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>@</article><section id=comments>"
        f"<article><p>{generate_text(9, 70)}.</p></article></section></main><aside>{generate_text(8, 30)}</aside>",
        f"<div class=cookieNotice>We use cookies.</div><div class='page has-sidebar'><div "
        f"class=entry-content>@<div class=ad>{generate_text(7, 12)}.</div></div></div><form>Sign up</form>",
        f"<table><tr><td class=menu>{NAV_LINKS_HTML}<td id=content>@<tr><td class=footer>Imprint</table>",
        f"<nav>{NAV_LINKS_HTML}</nav><div class=x1>@</div><footer>{generate_text(6, 14)}.</footer>",
        f"<div>{NAV_LINKS_HTML}</div><div>@</div><div>{NAV_LINKS_HTML}</div><div>© Somebody</div>",
        f"<form><div class=menu>{NAV_LINKS_HTML}</div><article class='post comments-open'>@</article>",
        f"<main><div>@</div><div><h3>Two replies</h3>{f'<div>Ann<p>{generate_text(5, 20)}.</div>' * 2}",
        f"<article class='post tag-social'>@</article><div id=comments><p>{generate_text(4, 900)}.</div>",
        f"<!--><nav>{NAV_LINKS_HTML}</nav><script></script defer><article><i class='share'/>@<!-- x --!>",
        "@",
    ],
)
def test_generalises_to_unseen_layouts(extract, layout):
    assert extract(layout.replace("@", ARTICLE_HTML)) == "\n".join(
        [TITLE, *BODY_PARAGRAPHS]
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<div class=article><div class=article-header><h1>{TITLE}</h1></div>{PARAGRAPHS_HTML}</div>",
        f"<article><header><div><h1>{TITLE}</h1></div><nav><h2>Go</h2></nav></header>{PARAGRAPHS_HTML}",
        f"<header><h1>Site</h1></header><main><header><h1>{TITLE}</h1></header>{PARAGRAPHS_HTML}",
        f"<div class=has-sidebar><article><h2 id=binary-search>{TITLE}</h2>{PARAGRAPHS_HTML}</article>",
        f"<main><h1>{TITLE}</h1>"
        + "".join(f"<section><p>{text}</section>" for text in BODY_PARAGRAPHS),
    ],
    ids=range(5),
)
def test_keeps_nested_headlines_and_paragraphs(extract, html):
    assert extract(html) == "\n".join([TITLE, *BODY_PARAGRAPHS])


def test_extracts_blocks_from_malformed_html():
    html = (
        "<title>no</title><script>'</p>no'</script><p>a &amp;\n <b>b<br>c<!-- no --><p>&#233;</i>"
        "</div><ul><li>x<li>y <button>z</button>w</ul>1 < 2<hr>tail &lt;p&gt;"
    )
    texts = [block.text for block in extract_blocks(html)]
    assert texts == ["a & b", "c", "é", "x", "y w", "z", "1 < 2", "tail <p>"]


def test_unclosed_link_ends_with_parent_and_code_comments_are_preserved():
    blocks = extract_blocks(
        "<li><a href=/>Home</li><pre>x <span class=comment># why</span></pre>"
    )
    assert [(block.text, block.link_chars) for block in blocks] == [
        ("Home", 4),
        ("x # why", 0),
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<![x]>a<?x y> <P TITLE='1 > 0'>b<svg/>c<STYLE>x</Style >", ["a", "bc"]),
        ("&#xD800;&#" + "9" * 5000 + ";", ["\ufffd\ufffd"]),
        *(
            ("a" + prefix * 200_000, ["a"])
            for prefix in ("<a ", "<!--", '<a b="', "<script ")
        ),
    ],
    ids=range(6),
)
def test_adversarial_html_does_not_crash_or_hang(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-='\" x&#;", *"p li td h1 a nav header br svg".split()])
    )
)
def test_features_are_finite_for_arbitrary_html(fragments):
    for html in (
        "".join(fragments),
        "".join(f"<{tag}>x</{tag[::-1]}>" for tag in fragments),
    ):
        assert np.isfinite(build_block_features([extract_blocks(html)])).all()


def test_handles_edge_cases_and_conflicting_columns(spark, labeller):
    paragraphs = [f"{generate_text(n, 12)}." for n in range(3000)]
    article_text = "\n".join([TITLE, *BODY_PARAGRAPHS])
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav><script>x", ""),
        (4, BODY_PARAGRAPHS[0], BODY_PARAGRAPHS[0]),
        (None, ARTICLE_HTML, article_text),
        (5, "<div>" * 5000 + ARTICLE_HTML, article_text),
        *[
            (
                6,
                f"<article><p>{'<p>'.join(paragraphs)}</article><footer>end",
                "\n".join(paragraphs),
            )
        ]
        * 2,
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, (case[:2] for case in cases))
    )
    result_df = with_main_text(pages_df.withColumn("text", pages_df.html), labeller)
    assert to_multiset(result_df.select("page_id", "html", "text")) == to_multiset(
        cases
    )


def test_handles_empty_input(spark):
    pages_df = create_pages_df(spark, [])
    labeller = train_labeller(
        pages_df, LabellerTrainingConfig(made_up_pages=20, steps=2)
    )
    assert with_main_text(pages_df, labeller).collect() == []


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    network = BiLstm(3, 2, rng)
    offsets = np.array([0, 2, 2, 7, 8])
    network.from_input, network.from_state, network.to_output = (
        8 * weights.astype(np.float64) for weights in network.parameters
    )
    features = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)

    def compute_loss():
        logits = network.odds(features, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        network.parameters, network.gradients(features, offsets, labels)
    ):
        for index in np.ndindex(weights.shape):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )

    changed = network.odds(
        features + (np.arange(8) == 4)[:, None], offsets
    ) != network.odds(features, offsets)
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5, 6]
