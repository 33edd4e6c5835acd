"""Corpus pipeline that filters, deduplicates, resamples and tokenizes raw documents.

Each stage takes the previous stage's output and the data directory containing ``labels``.
All stages except the last preserve the input schema. Models are trained on the stage's own
input, so each stage can be rerun independently.

In every stage, texts are processed without truncation, empty input produces empty output, and extra
columns are preserved regardless of their names. Rows with a null id, language or label are handled
like any other row. Duplicate rows are treated identically until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import bpe, language, mixing, toxicity
from tillstar.llm.inputs import repartition_small_input
from tillstar.llm.jaccard_join import JaccardJoin
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Null and empty texts score 0 and are kept."""
    labels = read_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.drop_toxic(
        repartition_small_input(docs), toxicity.fit_toxicity(docs, labels)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language with probability >= 0.5."""
    docs = repartition_small_input(docs)
    return language.filter_by_language(docs, language.fit_language_classifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of exact or near duplicates."""
    return JaccardJoin(repartition_small_input(docs)).deduplicated()


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the target token shares for languages and low-quality text."""
    classifier = mixing.fit_domain_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    return mixing.resample_corpus(
        repartition_small_input(docs), classifier, mixing.BALANCED_MIXTURE
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Null texts have no tokens."""
    return bpe.round_trip_digests(
        repartition_small_input(docs), bpe.default_tokenizer()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared scratch space."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
