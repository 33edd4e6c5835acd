"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

Each block's features cover its ancestors' tags and names, its own text, and its position relative
to the headline and the element with the most text. The CRF combines these with the labels of
neighbouring blocks, and Viterbi decoding selects the best label sequence for the page.
"""

from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import text_or_empty, with_batch_columns
from tillstar.llm.chain_crf import fit_crf, viterbi
from tillstar.llm.dom_blocks import TAG_STEMS, Block, Element, Page, extract_stems
from tillstar.llm.training import bounded_sample

# Tags and names that commonly indicate boilerplate or content. The CRF learns their weights.
_BOILERPLATE_STEMS = frozenset(
    extract_stems(
        """ad ads advert aside banner breadcrumb byline comment complementary consent cookie
        copyright discussion foot footer form gdpr header masthead menu modal nav navbar navigation
        newsletter notice pagination popup promo recommended related replies reply share sidebar
        social sponsor subscribe widget"""
    )
)
_HEADER_STEMS = frozenset(extract_stems("header"))
_CONTENT_STEMS = frozenset(extract_stems("article content entry main post story"))
# Sentence-ending punctuation.
_SENTENCE_TERMINATORS = frozenset(".!?…。！？")
# Minimum number of pages a name must appear on to be included in the vocabulary.
_MIN_PAGES = 3


def block_features(page: Page, vocabulary: Container[str]) -> Iterator[list[str]]:
    """Yield each block's features. To bound their number, only ``vocabulary`` names propagate."""
    headline_idx, article, main_container = _find_landmarks(page)
    ancestor_features = _ancestor_features(page, vocabulary)
    regions = _classify_regions(page, headline_idx)
    for i, block in enumerate(page.blocks):
        element = block.element
        inherited, nearest = ancestor_features[element]
        parent = element.parent or element
        headline_offset = (
            "none" if headline_idx is None else max(-1, min(i - headline_idx, 2))
        )
        in_article = article is not None and article.first <= i < article.end
        yield [
            *inherited,
            *nearest,
            *_text_features(block),
            f"region={regions[element]}",
            f"tag={element.tag}",
            f"parent={parent.tag}",
            f"path={parent.tag}/{element.tag}",
            f"headline={headline_offset}",
            f"story={article is not None}/{in_article}/{parent is article}",
            f"bulk={main_container.first <= i < main_container.end}/{main_container in (parent, element)}/{in_article}",
        ]


def _ancestor_features(
    page: Page, vocabulary: Container[str]
) -> dict[Element, tuple[frozenset, list]]:
    """Map each element to its inherited tags and names, and its nearest named ancestor's names."""
    features = {None: (frozenset(), [])}
    for element in page.elements:
        inherited, nearest = features[element.parent]
        if names := [name for name in element.names if f"under={name}" in vocabulary]:
            nearest = [f"near={name}" for name in names]
        own = {f"in={element.tag}", *(f"under={name}" for name in names)}
        features[element] = (
            inherited if own <= inherited else inherited | own,
            nearest,
        )
    return features


def _classify_regions(
    page: Page, headline_idx: int | None = None
) -> dict[Element, str]:
    """Assign each element a region type based on common tags and names.

    Elements that contain the headline are never classified as boilerplate.
    """
    regions = {None: "unmarked"}
    for element in page.elements:
        region = regions[element.parent]
        stems = TAG_STEMS[element.tag] + element.names
        has_headline = (
            headline_idx is not None and element.first <= headline_idx < element.end
        )
        boilerplate_stems = _BOILERPLATE_STEMS.intersection(stems)
        if boilerplate_stems and not has_headline:
            region = (
                "own header"
                if (region, boilerplate_stems) == ("content", _HEADER_STEMS)
                else "clutter"
            )
        elif not _CONTENT_STEMS.isdisjoint(stems):
            region = "content in clutter" if "clutter" in region else "content"
        regions[element] = region
    return regions


def _find_landmarks(page: Page) -> tuple[int | None, Element | None, Element]:
    """Return the headline's block index, its article, and the parent of the most non-link text."""
    text_lengths = Counter({page.elements[0]: 0})
    cumulative_lengths = [0.0]
    for block in page.blocks:
        non_link_chars = len(block.text) * (1 - block.linked)
        text_lengths[block.element.parent or block.element] += non_link_chars
        cumulative_lengths.append(
            cumulative_lengths[-1]
            + non_link_chars * (block.element.tag == "p" or non_link_chars > 80)
        )
    main_container = max(text_lengths, key=text_lengths.get)

    def score_heading(idx: int) -> tuple[int, bool, bool]:
        text = page.blocks[idx].text
        element = page.blocks[idx].element
        return (
            len(text) * (text in page.title),
            regions[element] == "content",
            element.tag == "h1",
        )

    regions = _classify_regions(page)
    heading_indices = [
        i
        for i, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2") and regions[block.element] != "clutter"
    ]
    headline_idx = max(heading_indices, key=score_heading, default=None)
    if headline_idx is None or not any(score_heading(headline_idx)):
        return None, None, main_container
    article = page.blocks[headline_idx].element
    while article.parent and (
        cumulative_lengths[article.end] == cumulative_lengths[headline_idx + 1]
        or article.tag == "header"
    ):
        article = article.parent
    return headline_idx, article, main_container


def _text_features(block: Block) -> list[str]:
    text = block.text
    link_density_bin = round(3 * block.linked)
    length_bin = min(text.count(" ").bit_length(), 7)
    return [
        f"words={length_bin}",
        f"linked={link_density_bin}",
        f"linked={link_density_bin}/{block.element.tag}",
        f"stops={text[-1] in _SENTENCE_TERMINATORS}",
        f"marks={'©' in text}/{' | ' in text and length_bin < 5}",
    ]


@dataclass(frozen=True)
class Extractor:
    """A trained CRF, with a weight per feature and a transition weight per pair of labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def train(cls, labelled_html: list[str]) -> "Extractor":
        pages = [Page(html) for html in labelled_html]
        name_counts = Counter(
            n for p in pages for n in {n for e in p.elements for n in e.names}
        )
        vocabulary = {
            f"under={name}"
            for name, count in name_counts.items()
            if count >= _MIN_PAGES
        }
        feature_ids: dict[str, int] = {}
        encoded_blocks = [
            [
                feature_ids.setdefault(feature, len(feature_ids))
                for feature in sorted(features)
            ]
            for page in pages
            for features in block_features(page, vocabulary)
        ]
        labels = np.array(
            [block.element.is_main for p in pages for block in p.blocks], int
        )
        lengths = np.array([len(page.blocks) for page in pages], int)
        weights, transitions = fit_crf(
            encoded_blocks, labels, lengths, len(feature_ids)
        )
        return cls(dict(zip(feature_ids, weights.tolist())), transitions.tolist())

    def main_text(self, html: str) -> str:
        """Return the blocks predicted to be main text, in page order, one per line."""
        page, get_weight = Page(html), self.weights.get
        page_features = block_features(page, self.weights)
        scores = [
            sum([get_weight(feature, 0.0) for feature in features])
            for features in page_features
        ]
        labels = viterbi(scores, self.transitions)
        return "\n".join(
            block.text for block, label in zip(page.blocks, labels) if label
        )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_bytes: int = 16 << 20
) -> Extractor:
    """Train an extractor on up to ``max_pages`` complete pages totalling at most ``max_bytes``.

    In the ``html`` column, ``data-main="true"`` marks block-level elements that contain main text,
    and ``data-main="false"`` marks nested elements that do not. The attribute is only a training
    label and has no effect on extraction. Null pages are skipped and duplicates count once. An
    extractor trained on no pages extracts nothing.
    """
    pages = labelled_pages.select(
        F.make_valid_utf8("html").alias("html"), F.lit(0).alias("label")
    )
    return Extractor.train(
        bounded_sample(pages, max_pages, max_bytes)["html"].to_pylist()
    )


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add or overwrite a ``text`` column with the main text extracted from the full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null HTML or a page without main text yields an empty string. Blocks that score
    equally under both labels are excluded. Runtime is linear in page size regardless of nesting
    depth, and no shuffle is needed. All rows are preserved, including duplicates, and empty input
    produces empty output.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[extractor.main_text(html) for html in batch.to_pylist()]]

    return with_batch_columns(
        pages, text_or_empty("html"), extract_batch, "text string"
    )
