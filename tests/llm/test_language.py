"""Tests for the n-gram classifier components and for language identification on held-out texts."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, query, collect_tuples
from tests.llm.made_up import (
    INPUT_SCHEMAS,
    generate_corpus,
    write_input_tables,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import frame
from tillstar.llm.language import (
    document_languages,
    fit_language_classifier,
    identify_language,
    filter_by_language,
)
from tillstar.llm.text_classifier import (
    ClassifierSettings,
    TextClassifier,
    fit_temperature,
    fit_classifier,
    ngram_counts,
)
from tillstar.llm.training import bounded_sample, softmax


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        *generate_corpus(200)["documents"],
        (900, None, "xx"),
        (901, "no label", None),
    ]
    return with_conflicting_columns(frame(spark, rows, **INPUT_SCHEMAS["documents"]))


@pytest.fixture(scope="module")
def model(documents):
    return fit_classifier(documents, "lang")


def test_ngram_counts_match_substring_counts():
    padded = " abab é "
    expected = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    assert sorted(ngram_counts("ABab É", ClassifierSettings())[1]) == sorted(
        expected.values()
    )


@pytest.mark.parametrize(
    "text, letters",
    [("«Ab», 12\n c-d!", "ab c d"), ("नमस्ते।", "नमस्ते"), ("𠮷、野", "𠮷 野")],
)
def test_letters_only_collapses_non_letters_and_keeps_combining_marks(text, letters):
    actual = ngram_counts(text, ClassifierSettings(letters_only=True))
    assert np.array_equal(actual, ngram_counts(letters, ClassifierSettings()))


def test_language_id_ignores_numbers_and_rejects_unknown_script(spark, documents):
    # The phone and card numbers are synthetic test data.
    words = generate_text("short", 4)
    numbers = "+1 (619) 555-0168, 4000 1234 5678 9010, 10.82.225.142"
    docs = make_docs_df(
        spark, [(1, words), (2, f"{numbers} {words}"), (3, "これは知らない言語です")]
    )
    model = fit_language_classifier(documents)
    plain, with_numbers, _ = collect_tuples(
        identify_language(docs, model).select("lang_pred", "score")
    )
    assert plain == with_numbers and plain[0] == "en"
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id < 3"))


def test_idf_uses_all_rows_when_training_sample_is_small(documents):
    settings = ClassifierSettings(max_rows=8)
    texts = [text for _, text, *_ in generate_corpus(200)["documents"]]
    feature_indices = np.concatenate(
        [ngram_counts(text, settings)[0] for text in texts]
    )
    expected = 1 + np.log(201 / (1 + np.bincount(feature_indices, minlength=2**18)))
    classifier = fit_classifier(documents, "lang", settings)
    assert np.allclose(classifier.idf, expected) and classifier.classes == [
        "de",
        "en",
        "es",
        "fr",
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    duplicated_rows = [(f"{n:09}", int(n < 20)) for n in range(500)] * 2
    df = frame(spark, duplicated_rows, text="string", label="int")
    sample = bounded_sample(df, max_rows=30, max_bytes=1000)
    assert Counter(sample["label"].to_pylist()) == {0: 15, 1: 15}
    assert bounded_sample(df.repartition(5), 30, 1000) == sample
    assert len(bounded_sample(df, 30, max_bytes=105)) == 10


def test_stronger_l1_penalty_gives_sparser_weights(documents, model):
    sparse_model = fit_classifier(documents, "lang", ClassifierSettings(l1=1.0))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 5
    )
    assert sparse_model.probabilities(
        [generate_text("new", 30, "fr")]
    ).argmax() == sparse_model.classes.index("fr")


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.07)


def test_ambiguous_texts_follow_corpus_priors_not_sample_priors():
    texts = ["the same words"] * 400
    labels = ["common", "rare"] * 200
    settings = ClassifierSettings()
    class_counts = {"common": 8000, "rare": 2000}
    model = TextClassifier(
        texts, labels, class_counts, np.ones(1 << settings.hash_bits), settings
    )
    assert model.probabilities(texts[:1])[0] == pytest.approx([0.8, 0.2], abs=0.02)


def test_language_id_handles_edge_case_rows(spark, model):
    mostly_spanish_text = f"{generate_text(0, 20)} {generate_text(0, 100_000, 'es')}"
    rows = [
        (1, None),
        (2, ""),
        (None, "12 ?!"),
        (4, mostly_spanish_text),
        *[(5, generate_text(5, 9, "de"))] * 2,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "score", "lang_pred")
    predictions = collect_tuples(
        identify_language(docs, model).select("lang_pred", "score")
    )
    assert predictions[:3] == [("und", 0)] * 3 and [
        lang for lang, _ in predictions[3:]
    ] == ["es", "de", "de"]
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id > 3"))
    assert_same_rows(
        filter_by_language(docs, model, languages=["es"]), docs.filter("doc_id = 4")
    )


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    true_labels = dict(query(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = collect_tuples(document_languages(spark, sample_dir))
    assert sorted(doc_id for doc_id, *_ in rows) == sorted(true_labels)
    is_correct, scores = zip(
        *(
            (true_labels[doc_id] == lang, score)
            for doc_id, is_held_out, lang, score in rows
            if is_held_out
        )
    )
    assert np.mean(is_correct) > 0.98 and np.mean(scores) == pytest.approx(
        np.mean(is_correct), abs=0.03
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        row
        for row in generate_corpus(30)["documents"]
        if zlib.crc32(b"%d" % row[0]) % 3 == 1
    ]
    predictions_df = document_languages(
        spark, write_input_tables(tmp_path, documents=rows)
    )
    assert_same_rows(
        predictions_df, [(doc_id, True, "und", 0.0) for doc_id, *_ in rows]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_tuples(document_languages(spark, write_input_tables(tmp_path))) == []
