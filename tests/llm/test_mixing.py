"""Tests that document sampling rates produce the target token totals."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_dicts, query, collect_tuples
from tests.llm.made_up import (
    INPUT_SCHEMAS,
    generate_corpus,
    write_input_tables,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import frame
from tillstar.llm.mixing import (
    BALANCED_MIXTURE,
    Mixture,
    document_rates,
    fit_sampling_rates,
    resample_corpus,
)
from tillstar.llm.text_classifier import fit_classifier


def fit_and_collect_rates(spark, token_counts, posteriors, mixture):
    """Fit sampling rates and return the rates and copy counts in input order."""
    data = {
        "doc_id": range(len(token_counts)),
        "tokens": token_counts,
        "posterior": list(posteriors),
    }
    rates_df = fit_sampling_rates(
        spark.createDataFrame(pa.table(data)), "abc"[: len(posteriors[0])], mixture
    )
    return np.array(
        collect_tuples(rates_df.orderBy("doc_id").select("rate", "copies"))
    ).T


def test_soft_memberships_reach_targets_with_active_rate_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 4000)
    posteriors = rng.dirichlet([1.2, 0.4, 0.2], 4000)
    mixture = Mixture({"a": 3, "b": 3, "c": 4, "unknown": 9}, size=0.5, max_rate=3)
    rates, copies = fit_and_collect_rates(spark, token_counts, posteriors, mixture)
    assert rates.min() == 0 and rates.max() == 3 and np.abs(copies - rates).max() < 1
    budget = token_counts.sum() / 2
    assert (token_counts * rates) @ posteriors / budget == pytest.approx(
        [0.3, 0.3, 0.4], abs=1e-4
    )
    assert (token_counts * copies) @ posteriors / budget == pytest.approx(
        [0.3, 0.3, 0.4], abs=0.02
    )


def test_hard_memberships_give_target_to_source_ratios(spark):
    rates, _ = fit_and_collect_rates(
        spark, [60, 20, 20], np.eye(3), Mixture({"a": 3, "b": 2})
    )
    assert rates == pytest.approx([1, 2, 0], abs=1e-3)


def test_infeasible_targets_are_approximated_with_a_warning(spark, caplog):
    rates, _ = fit_and_collect_rates(
        spark, [99, 1], np.eye(2), Mixture({"a": 1, "b": 1})
    )
    assert (
        rates == pytest.approx([50 / 99, 4], abs=1e-3) and "the mix of" in caplog.text
    )


def test_rates_are_uniform_without_tokens_or_known_domains(spark):
    assert fit_and_collect_rates(spark, [0, 0], np.eye(2), Mixture({"a": 1}))[
        0
    ].tolist() == [1, 1]
    assert fit_and_collect_rates(spark, [5, 9], np.eye(2), Mixture({"z": 1}, size=2))[
        0
    ].tolist() == [2, 2]
    with pytest.raises(ValueError):
        Mixture({"a": -1})


def test_resampling_duplicates_and_drops_whole_rows(spark):
    edge_cases = [
        (900, None, None),
        (None, "", None),
        *[(901, generate_text(0, 3000, "fr"), "fr")] * 2,
    ]
    docs_df = frame(
        spark,
        [*generate_corpus()["documents"], *edge_cases],
        **INPUT_SCHEMAS["documents"]
    )
    docs_df = with_conflicting_columns(docs_df, "rate", "copies", "col")
    resampled_df = resample_corpus(
        docs_df,
        fit_classifier(docs_df, "lang"),
        Mixture({"en": 1, "de": 2, "fr": 1, "es": 1}),
    )
    assert resampled_df.dtypes == docs_df.dtypes and set(
        collect_tuples(resampled_df)
    ) < set(collect_tuples(docs_df))
    token_counts = Counter()
    for lang, text in collect_tuples(resampled_df.select("lang", "text").dropna()):
        token_counts[lang] += len(text.split())
    assert token_counts["de"] / token_counts.total() == pytest.approx(0.4, abs=0.06)


def test_sample_corpus_rates_match_balanced_mixture(spark, sample_dir):
    rows = collect_dicts(document_rates(spark, sample_dir))
    domain_tokens = Counter()
    for row in rows:
        for domain, probability in zip(row["domains"], row["posterior"]):
            domain_tokens[domain] += probability * row["tokens"] * row["rate"]
    texts = query(sample_dir, "SELECT text FROM documents")
    total_tokens = sum(len(text.split()) for (text,) in texts)
    assert len(rows) == len(texts)
    assert {d: t / total_tokens for d, t in domain_tokens.items()} == pytest.approx(
        BALANCED_MIXTURE.weights, abs=1e-4
    )


@pytest.mark.parametrize("documents", [[], [(1, "unlabelled"), (2, None)]])
def test_unlabelled_corpus_keeps_one_copy_per_document(spark, tmp_path, documents):
    rates_df = document_rates(spark, write_input_tables(tmp_path, documents=documents))
    assert collect_tuples(rates_df.select("rate", "copies")) == [(1, 1)] * len(
        documents
    )
