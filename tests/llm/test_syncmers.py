"""Tests for closed syncmers against a reference implementation."""

import re

import pytest
from xxhash import xxh64_intdigest

from tests.compare import collect_dicts, collect_tuples
from tests.llm.made_up import make_docs_df, generate_text, with_conflicting_columns
from tillstar.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    anchor_similarity,
    matching_positions,
    with_fingerprints,
)


def spark_hash(values):
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    digest = 42
    for value in values:
        encoded = (
            value.encode()
            if isinstance(value, str)
            else (value % 2**64).to_bytes(8, "little")
        )
        digest = xxh64_intdigest(encoded, digest)
    return digest - (digest >> 63 << 64)


def reference_anchors(symbols, k, s):
    hashes = [spark_hash([symbol]) for symbol in symbols]
    smer_hashes = [spark_hash(hashes[i : i + s]) for i in range(len(hashes) - s + 1)]
    anchors = [
        {"position": i, "hash": spark_hash(hashes[i : i + k])}
        for i in range(len(hashes) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    return anchors or [{"position": 0, "hash": spark_hash(hashes)}] * bool(symbols)


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [
        (Syncmers(), str.split),
        (Syncmers(2, 1), str.split),
        (Syncmers(15, 5, CHARACTER_PATTERN), list),
    ],
)
def test_anchors_match_reference_closed_syncmers(spark, syncmers, split):
    texts = [None, "", " \n", "same " * 30, "é 👩 b\nc", generate_text(0, 20_000, "de")]
    texts += [generate_text(num_words, num_words) for num_words in range(1, 25)] * 2
    for row in collect_dicts(
        with_fingerprints(make_docs_df(spark, enumerate(texts)), syncmers=syncmers)
    ):
        expected = reference_anchors(split(row["text"] or ""), syncmers.k, syncmers.s)
        assert row["anchors"] == expected
        serialized = (
            f"{anchor['position']}:{anchor['hash'] % 2**64:X}" for anchor in expected
        )
        assert row["fingerprint"] == " ".join(serialized)


def test_thirteen_word_passage_matches_in_any_context(spark):
    passages = [
        " ".join(f"p{passage_id}w{i}" for i in range(13)) for passage_id in range(200)
    ]
    pairs = [
        (
            f"{generate_text(p, 5)} {p} {generate_text(p, 9)}",
            f"{generate_text(p, 30, 'de')} {p}",
        )
        for p in passages
    ]
    left, right = map(Syncmers().anchors, "ab")
    matches_df = spark.createDataFrame(pairs, ["a", "b"]).select(
        matching_positions(left, right)
    )
    for (matches,) in collect_tuples(matches_df):
        assert {match["right"] - match["left"] for match in matches} == {25}


def test_anchor_similarity(spark):
    shared_text = generate_text(0, 500)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    pairs = [
        (None, ""),
        ("a b", "a  b"),
        ("a", ""),
        (f"{shared_text} {generate_text(1, 500)}", shared_text),
    ]
    pairs.append((cjk_text, cjk_text[:256]))
    scores_df = spark.createDataFrame(pairs, "a string, b string").select(
        anchor_similarity(*map(Syncmers().anchors, "ab"))
    )
    assert [score for (score,) in collect_tuples(scores_df)] == pytest.approx(
        [1, 1, 0, 0.5, 0.5], abs=0.06
    )


def test_preserves_columns_and_avoids_python_udfs_and_shuffles(spark, capsys):
    docs_df = with_conflicting_columns(
        spark.range(1).selectExpr("string(id) AS text"), "anchors", "fingerprint"
    )
    result_df = with_fingerprints(docs_df)
    assert (
        result_df.columns == docs_df.columns
        and result_df.first().fingerprint.startswith("0:")
    )
    assert collect_tuples(with_fingerprints(docs_df.limit(0))) == []
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
