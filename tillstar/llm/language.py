"""Language identification using the calibrated character n-gram classifier."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import text_or_empty, unique_column_name, with_batch_columns
from tillstar.llm.inputs import in_fold, read_corpus
from tillstar.llm.text_classifier import (
    ClassifierSettings,
    TextClassifier,
    fit_classifier,
)

UNDETERMINED = "und"


def identify_language(
    docs: DataFrame,
    model: TextClassifier,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language of each ``text`` and its probability, without a shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training examples. Ties go to the language that sorts first. Texts of any length are
    scored in full. All rows are preserved, including duplicates, and empty input produces empty
    output. Existing columns named ``language_col`` or ``score_col`` are overwritten.
    """

    def predict_batch(batch: pa.Array) -> tuple[list[str], list[float]]:
        languages = [UNDETERMINED] * len(batch)
        scores = [0.0] * len(batch)
        for i, text in enumerate(batch.to_pylist()):
            if model.classes and any(map(str.isalpha, text)):
                (probabilities,) = model.probabilities([text])
                best_idx = probabilities.argmax()
                languages[i], scores[i] = (
                    model.classes[best_idx],
                    probabilities[best_idx],
                )
        return languages, scores

    return with_batch_columns(
        docs,
        text_or_empty("text"),
        predict_batch,
        f"{language_col} string, {score_col} double",
    )


def filter_by_language(
    docs: DataFrame,
    model: TextClassifier,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's classes. Texts that are null or contain no letters
    are always dropped; a model with no classes keeps everything else. The schema is unchanged.
    """
    if not model.classes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    allowed_languages = set(model.classes if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        identify_language(docs, model, language_col, score_col)
        .filter(
            F.col(language_col).isin(allowed_languages)
            & (F.col(score_col) >= min_score)
        )
        .drop(language_col, score_col)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for evaluation."""
    return in_fold(1, 3)


def fit_language_classifier(docs: DataFrame) -> TextClassifier:
    """Fit a classifier that predicts ``lang``, excluding the held-out documents.

    Only letters are used: the rare n-grams of a phone number have a high IDF and would otherwise
    outweigh the words in a short text.
    """
    return fit_classifier(
        docs.filter(~is_held_out()), "lang", ClassifierSettings(letters_only=True)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and predict the language of every document."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_language(docs, fit_language_classifier(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
