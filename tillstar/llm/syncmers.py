"""Document fingerprinting with closed syncmers (Edgar, 2021), using only Spark SQL functions.

A k-mer (``k`` consecutive tokens) is a closed syncmer if its minimum-hash s-mer is the first or
the last. Selection is context-independent, so a passage has the same anchors wherever it appears.
About ``2 / (k - s + 1)`` of all k-mers are selected, and every passage of ``2 k - s - 1`` tokens
contains at least one.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token patterns. In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor. The defaults guarantee an anchor in any shared 13-word passage."""

    k: int = 8
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def anchors(self, text: Column | str) -> Column:
        """Return all syncmers in a text as an array of ``(position, hash)``, ordered by position.

        Positions are zero-based token offsets. Null text and text with no tokens have no anchors.
        Any other text too short to contain a syncmer gets one anchor covering all its tokens.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbols), 0
        )
        return _let(F.transform(tokens, lambda token: F.xxhash64(token)), self._anchors)

    def _anchors(self, token_hashes: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return F.xxhash64(
                *(token_hashes[start + offset] for offset in range(length))
            )

        def ngram_starts(length: int) -> Column:
            return F.sequence(F.lit(0), F.size(token_hashes) - length)

        def select_syncmers(smer_hashes: Column) -> Column:
            closed_starts = F.filter(
                ngram_starts(self.k), lambda start: self._is_closed(smer_hashes, start)
            )
            return F.transform(
                closed_starts, lambda start: _anchor(start, hash_ngram(start, self.k))
            )

        smer_hashes = F.transform(
            ngram_starts(self.s), lambda start: hash_ngram(start, self.s)
        )
        syncmers = F.when(
            F.size(token_hashes) >= self.k, _let(smer_hashes, select_syncmers)
        )
        fallback = F.array_repeat(
            _anchor(F.lit(0), F.xxhash64(token_hashes)),
            F.least(F.size(token_hashes), F.lit(1)),
        )
        return _let(
            syncmers,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    def _is_closed(self, smer_hashes: Column, start: Column) -> Column:
        """Check whether the k-mer at ``start`` is a closed syncmer.

        The comparisons short-circuit, so most k-mers are rejected after two or three hashes.
        """
        first, *middle, last = (
            smer_hashes[start + offset] for offset in range(self.k - self.s + 1)
        )
        edge_min = F.least(first, last)
        return reduce(
            operator.and_, (edge_min <= other for other in middle), F.lit(True)
        )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlining it in a lambda re-evaluates it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _anchor(position: Column, ngram_hash: Column) -> Column:
    return F.struct(position.alias("position"), ngram_hash.alias("hash"))


def fingerprint(anchors: Column | str) -> Column:
    """Format anchors as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    formatted = F.transform(
        anchors, lambda a: F.concat_ws(":", a["position"], F.hex(a["hash"]))
    )
    return F.array_join(formatted, " ")


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, or 1 if neither has anchors."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns, overwriting any with the same names.

    Identical texts get identical fingerprints, and null or blank text gets an empty one. If the
    minimum hash in a k-mer is tied, the k-mer is selected when any tied s-mer is first or last.
    Runs in time linear in text length, with no shuffle. All rows are preserved, including
    duplicates, and empty input produces empty output.
    """
    anchored_docs = docs.withColumn("anchors", syncmers.anchors(text_col))
    return anchored_docs.withColumn("fingerprint", fingerprint("anchors"))


def matching_positions(left: Column, right: Column) -> Column:
    """Return an array of ``(left, right)`` positions for the anchors shared by two texts.

    A copied passage appears as consecutive matches with a constant offset. A repeated anchor yields
    one match, pairing its last position on the left with its first on the right.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(
                a["hash"].alias("hash"),
                F.lit(side).alias("side"),
                a["position"].alias("position"),
            ),
        )

    def match_pair(a: Column, b: Column) -> Column:
        is_match = (a["hash"] == b["hash"]) & (a["side"] < b["side"])
        return F.when(
            is_match,
            F.struct(a["position"].alias("left"), b["position"].alias("right")),
        )

    def match_adjacent(merged: Column) -> Column:
        return F.transform(
            merged, lambda anchor, i: match_pair(anchor, F.get(merged, i + 1))
        )

    merged = F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1)))
    return F.sort_array(F.array_compact(_let(merged, match_adjacent)))
