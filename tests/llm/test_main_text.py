"""Tests for leaf block parsing, CRF inference and main text extraction from unseen pages."""

import random
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.made_up import frame
from tillstar.llm.chain_crf import forward_backward, viterbi
from tillstar.llm.dom_blocks import Page
from tillstar.llm.main_text import extract_main_text, fit_extractor


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "a<p> b\n\t<i>c</i>d<br>e&nbsp;&amp;&#233;&lt;p&gt;</p>f",
            ["a", "b cd e &é<p>", "f"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>x -->y',
            ["y"],
        ),
        ("<p><b>a<br><p>b</b></p></p></div><ul><li>c<li>d</ul>", ["a", "b", "c", "d"]),
        (
            '<p>a<i hidden>x</i><button>x</button>b<div style="display: none"><p>x</div>',
            ["ab"],
        ),
        ("<b><div>a</b>b</div>c<hr>d<h1>e</h2>f", ["ab", "c", "d", "e", "f"]),
        ("<![if x]>a<![ odd ]><svg><title>x</title><path/></svg>b", ["ab"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><p hidden>x<p>d", ["a", "b", "c", "d"]),
    ],
)
def test_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_unclosed_tags_follow_browser_parsing_rules():
    page = Page("<article><p><a>a<p>b<ul><li>c<li>d</article><footer>e")
    paths = [(b.element.parent.tag, b.element.tag, b.linked) for b in page.blocks]
    assert paths[:2] == [("article", "p", 1), ("article", "p", 0)]
    assert paths[2:] == [("ul", "li", 0), ("ul", "li", 0), ("html", "footer", 0)]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([1, 6, 0, 3])
    chains = [rng.normal(size=n) for n in lengths]
    transition_scores = rng.normal(size=(2, 2))
    expected_marginals = []
    expected_counts = np.zeros(4)
    for scores in filter(len, chains):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            paths @ scores + transition_scores[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        assert viterbi(scores, transition_scores) == paths[weights.argmax()].tolist()
        expected_marginals += list(weights @ paths)
        expected_counts += weights @ [
            np.bincount(2 * p[:-1] + p[1:], minlength=4) for p in paths
        ]
    marginals, transition_counts = forward_backward(
        np.concatenate(chains), lengths, transition_scores
    )
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts.ravel() == pytest.approx(expected_counts)


def generate_page(seed, labelled=False, paragraphs=None):
    """Return the HTML and main text of a synthetic page with a menu, inline advert and comments."""
    rng = random.Random(seed)

    def random_text():
        return generate_text(rng.random(), rng.choice([2, 9, 60]))

    main_attr, boilerplate_attr = (
        f' data-main="{value}"' * labelled for value in ("true", "false")
    )
    lines = [random_text() for _ in range(paragraphs or rng.randint(2, 7))]
    blocks = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}" for line in lines[1:])]
    blocks.insert(
        rng.randint(1, len(blocks)),
        f'<div class="advert"{boilerplate_attr}>{random_text()}</div>',
    )
    content_tag = rng.choice(["article", "div"])
    comments = "".join(
        f"<div><p>{random_text()}</div>" for _ in range(rng.randint(0, 5))
    )
    return (
        f'<title>{lines[0]}</title><ul><li><a href="/">{random_text()}</a></ul>'
        f'<{content_tag}{main_attr}>{"".join(blocks)}</{content_tag}><div id="comments">{comments}</div>'
        f"<footer><p>{random_text()}</footer>"
    ), "\n".join(lines)


@pytest.fixture(scope="module")
def extractor(spark):
    pages = [[generate_page(seed % 60, labelled=True)[0]] for seed in range(70)] + [
        [None],
        [""],
    ]
    return fit_extractor(with_conflicting_columns(frame(spark, pages, html="string")))


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark, extractor):
    html, text = generate_page(1)
    pages = [generate_page(seed) for seed in (*range(100, 160), 100)]
    pages += [(None, ""), ("", ""), ("<p> </p>", ""), ("<div>" * 20_000 + html, text)]
    pages.append(generate_page(2, paragraphs=20_000))
    pages_df = with_conflicting_columns(frame(spark, pages, html="string"), "text")
    result_df = extract_main_text(pages_df, extractor)
    assert result_df.columns == pages_df.columns
    assert_same_rows(result_df.select("html", "text"), pages)


def test_labels_have_no_effect_on_extraction(extractor):
    html, text = generate_page(200)
    assert (
        extractor.main_text(html.replace("<footer", '<footer data-main="true"')) == text
    )


def test_empty_input(spark, extractor):
    pages_df = frame(spark, [], html="string")
    assert collect_tuples(extract_main_text(pages_df, extractor)) == []
    assert fit_extractor(pages_df).main_text(generate_page(0)[0]) == ""
