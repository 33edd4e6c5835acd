"""Tests for the GRU toxicity classifier: gradients, windowing and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, query, collect_tuples
from tests.llm.made_up import (
    INPUT_SCHEMAS,
    TOXIC_WORDS,
    generate_corpus,
    write_input_tables,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import frame
from tillstar.llm.gru import AttentiveGru
from tillstar.llm.toxicity import (
    ToxicitySettings,
    Words,
    document_toxicity,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(3, 2, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = network.backward(
        network.forward(inputs, remember=True), d_logits
    )
    weights_and_grads = (
        (network.weights[name], gradient) for name, gradient in gradients.items()
    )
    for values, gradient in [(inputs, d_inputs), *weights_and_grads]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(network.forward(inputs).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
    assert gradients.keys() == network.weights.keys()


def test_windows_overlap_and_cover_every_word():
    words = Words.of(pa.array(["a b c d e f g h", "", "i,J k l"]))
    windows, offsets = words.windows(np.arange(3), size=4, stride=3)
    decoded = ["".join(words.distinct.take(window).to_pylist()) for window in windows.T]
    assert decoded == ["abcd", "defg", "gh", "", "ijkl"] and list(offsets) == [
        0,
        3,
        4,
        5,
    ]


def test_tokenization_is_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        ["", *(generate_text(seed, seed, "de") for seed in range(30)), " ", ""]
    )
    unchunked = Words.of(texts)
    expected = unchunked.numbers, unchunked.offsets, *unchunked.character_runs()
    monkeypatch.setattr("tillstar.llm.toxicity._BYTES_PER_PORTION", 40)
    chunked = Words.of(texts)
    actual = chunked.numbers, chunked.offsets, *chunked.character_runs()
    assert chunked.distinct == unchunked.distinct and all(
        map(np.array_equal, actual, expected)
    )


@pytest.fixture(scope="module")
def model(spark):
    tables = generate_corpus()
    documents = [
        *tables["documents"],
        *tables["documents"][:9],
        (None, "x"),
        (900, None),
    ]
    labels = [*tables["labels"], (None, 1, 1), (900, 1, 1), (1, 1, None), (7, 1, 0)]
    return fit_toxicity(
        with_conflicting_columns(
            frame(spark, documents, **INPUT_SCHEMAS["documents"]), "toxic"
        ),
        with_conflicting_columns(
            frame(spark, labels, **INPUT_SCHEMAS["labels"]), "text"
        ),
        ToxicitySettings(steps=150),
    )


def test_detects_toxic_words_anywhere_in_long_text_and_unseen_variants(spark, model):
    long_text = generate_text("long", 100_000)
    toxic_phrase = " ".join(TOXIC_WORDS[:2])
    toxic_texts = [
        f"{toxic_phrase} {long_text}",
        f"{long_text} {toxic_phrase}",
        f"{long_text} {toxic_phrase} {long_text}",
    ]
    toxic_texts.append(
        f"{generate_text(1, 9)} GRIMZELLO, grimzaz! {generate_text(2, 9)}"
    )
    docs_df = make_docs_df(spark, enumerate([long_text, *toxic_texts]))
    scores = dict(collect_tuples(score_toxicity(docs_df, model).drop("text")))
    assert scores.pop(0) < 0.1 and min(scores.values()) > 0.5


def test_score_is_independent_of_batch_and_punctuation_style(model):
    text = f"{generate_text(3, 5)} “{TOXIC_WORDS[0]}” … "
    (single_score,) = model.score(
        pa.array([f'{generate_text(3, 5)} "{TOXIC_WORDS[0]}" ... '])
    )
    batch_scores = model.score(pa.array([text, "é", text, "a", text]))
    assert batch_scores[::2] == pytest.approx([single_score] * 3, rel=1e-4)


def test_edge_case_rows_score_zero_and_pass_filter_unchanged(spark, model):
    clean_rows = [(1, None), (2, ""), (2, ""), (None, "?! ")]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*clean_rows, (3, " ".join(TOXIC_WORDS))]), "score"
    )
    scores_df = (
        score_toxicity(docs_df, model)
        .filter("doc_id IS DISTINCT FROM 3")
        .select("score")
    )
    assert collect_tuples(scores_df) == [(0.0,)] * 4
    assert_same_rows(
        drop_toxic(docs_df, model),
        with_conflicting_columns(make_docs_df(spark, clean_rows), "score"),
    )


def test_held_out_accuracy(spark, large_sample_dir):
    labels = dict(query(large_sample_dir, "SELECT doc_id, toxic FROM labels"))
    rows = collect_tuples(document_toxicity(spark, large_sample_dir))
    assert len(rows) == query(large_sample_dir, "SELECT count(*) FROM documents")[0][0]
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert pairs.count((1, 1)) > 4 * pairs.count((1, 0))
    assert pairs.count((0, 0)) > 100 * pairs.count((0, 1))


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [
        (doc_id, 1, 1) for doc_id in range(100) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    input_dir = write_input_tables(
        tmp_path, documents=generate_corpus(100)["documents"], labels=labels
    )
    assert (
        collect_tuples(document_toxicity(spark, input_dir).select("score", "predicted"))
        == [(0, 0)] * 100
    )


def test_empty_input(spark, tmp_path):
    assert collect_tuples(document_toxicity(spark, write_input_tables(tmp_path))) == []
