"""Toxicity scoring with a bidirectional GRU and attention.

Each word is represented by its word embedding concatenated with its pooled character n-gram
embeddings, which also cover out-of-vocabulary words. The network scores every overlapping window
of a text, and the text's score is the maximum over its windows. Labels apply to whole texts, so
training likewise backpropagates through the highest-scoring window of each text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_batch_slices,
    text_or_empty,
    unique_column_name,
    utf8_bytes,
    with_batch_columns,
)
from tillstar.llm.gru import AttentiveGru
from tillstar.llm.inputs import in_fold, repartition_small_input
from tillstar.llm.training import Adam, bounded_sample, sigmoid, sample_labelled_docs
from tillstar.sources.inputs import read_tables

# Byte lookup table that maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
# Whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_OTHER_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Subword features: all character 4-grams of a word, plus three longer prefixes.
_RUN, _STEMS = 4, 3
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, and odd.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_TEXTS = 3
_WINDOWS_PER_BATCH = 512
_BYTES_PER_BATCH = 4 << 20
# Tokenization and n-gram extraction use many times the input's memory, so they run in chunks.
_BYTES_PER_PORTION = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. Training uses at most ``max_rows`` whole texts, ``max_bytes`` in total."""

    window: int = 64
    stride: int = 48
    hidden: int = 8
    embedding: int = 4
    vocabulary: int = 20_000
    max_rows: int = 6000
    max_bytes: int = 16 << 20
    steps: int = 300
    texts_per_step: int = 24
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("a stride longer than the window would leave words unread")


class Words(NamedTuple):
    """Texts encoded as token ids into their ``distinct`` lowercase words; id 0 is padding."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokenized = pa.chunked_array(
            list(map(_split, _iter_text_chunks(texts))), pa.list_(pa.string())
        )
        words = pa.chunked_array([[""], *(chunk.values for chunk in tokenized.chunks)])
        encoded = words.dictionary_encode().chunks
        token_ids = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
        offsets = lengths_to_offsets(pc.list_value_length(tokenized).to_numpy()) + 1
        return cls(encoded[-1].dictionary, token_ids, offsets)

    def windows(
        self, texts: np.ndarray, size: int, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' zero-padded sliding windows, one per column, and per-text offsets."""
        starts = self.offsets[texts]
        ends = self.offsets[texts + 1]
        counts = 1 + np.maximum(0, -((starts + size - ends) // stride))
        window_starts = np.repeat(starts, counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = window_starts + np.arange(size)[:, None]
        return self.numbers[
            positions * (positions < np.repeat(ends, counts))
        ], lengths_to_offsets(counts)

    def character_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix and n-gram hashes of each distinct word, and per-word offsets."""
        ngrams, counts = zip(*map(_char_ngrams, _iter_text_chunks(self.distinct)))
        return np.concatenate(ngrams), lengths_to_offsets(np.concatenate(counts))


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for chunk in iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_PORTION
        )
    )


def _split(texts: pa.Array) -> pa.ListArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    content, offsets = utf8_bytes(normalized)
    buffers = pa.py_buffer(offsets), pa.py_buffer(_WORD_BYTES[content])
    # Avoid the UTF-8 variant: the byte following a string affects how it splits the string's end.
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), *buffers))


def _char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padded = [f" {word} ".ljust(_RUN) for word in words.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    counts = np.diff(offsets) - _RUN + 1
    starts = concat_ranges(offsets[:-1], counts)
    ngram_offsets = lengths_to_offsets(counts)[:-1]
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(_RUN):
        hashes = hashes * _MULTIPLIER + code_points[i:][starts]

    prefixes = [hashes[ngram_offsets]]
    for i in range(_RUN, _RUN + _STEMS):
        next_positions = np.minimum(offsets[:-1] + i, offsets[1:] - 1)
        prefixes.append(prefixes[-1] * _MULTIPLIER + code_points[next_positions])
    hashes = np.insert(
        hashes, np.repeat(ngram_offsets, _STEMS), np.stack(prefixes[1:], axis=1).ravel()
    )
    return hashes, counts + _STEMS


class Spelling(NamedTuple):
    """Row indices into the word and character n-gram embedding tables for each distinct word."""

    word_rows: np.ndarray
    run_rows: np.ndarray
    run_offsets: np.ndarray

    def subset(self, words: np.ndarray) -> "Spelling":
        starts = self.run_offsets[words]
        counts = self.run_offsets[words + 1] - starts
        ngram_rows = self.run_rows[concat_ranges(starts, counts)]
        return Spelling(self.word_rows[words], ngram_rows, lengths_to_offsets(counts))


class Embedding:
    """Embedding table for the most useful features; the last (out-of-vocabulary) row stays zero.

    The first dimension is initialized to the feature's log odds ratio for toxicity, where that is
    statistically significant. This lets the network converge with few labels and in few steps.
    """

    def __init__(
        self, features: pa.Array, counts: np.ndarray, settings: ToxicitySettings
    ):
        """``counts`` holds each feature's document frequency in clean and in toxic texts."""
        doc_freq = counts.sum(axis=0)
        is_common = doc_freq >= _MIN_TEXTS
        priors = ((counts.sum(axis=1) + 1) / (counts.sum() + 2))[:, None]
        log_likelihood_ratio = (
            counts * np.log((counts + 1e-9) / (doc_freq * priors + 1e-9))
        ).sum(axis=0)
        log_clean, log_toxic = np.log(counts / priors + 1)
        log_odds = np.where(
            log_likelihood_ratio > np.log1p(is_common.sum()), log_toxic - log_clean, 0
        ).clip(0, 4)

        selected = np.lexsort((-doc_freq, log_odds == 0))[: settings.vocabulary]
        selected = selected[is_common[selected]]
        self.features = features.take(selected)
        self.vectors = np.zeros((len(selected) + 1, settings.embedding), np.float32)
        self.vectors[:-1, 0] = log_odds[selected]

    def rows(self, features: pa.Array) -> np.ndarray:
        return (
            pc.index_in(features, self.features)
            .fill_null(len(self.features))
            .to_numpy()
        )

    def gradient(self, rows: np.ndarray, row_gradients: np.ndarray) -> np.ndarray:
        gradient = _sum_by_index(rows, row_gradients, len(self.vectors))
        gradient[-1] = 0
        return gradient


def _minhash(words: np.ndarray) -> int:
    """Return the minimum five-word shingle hash, which near-duplicates are likely to share."""
    hashes = np.zeros(max(len(words) - 4, 1), np.uint64)
    for i in range(min(len(words), 5)):
        hashes = (hashes + words[i:][: len(hashes)].astype(np.uint64)) * _MULTIPLIER
    return hashes.min()


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, column, size) for column in values.T],
        axis=1,
        dtype=np.float32,
    )


class ToxicityModel:
    """The network and its embeddings, trained on texts with binary toxicity labels."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self.network = AttentiveGru(2 * settings.embedding, settings.hidden, rng)
        words = Words.of(texts)
        release_memory()
        self.words, self.runs = self._embeddings(words, toxic)
        release_memory()
        if 0 < toxic.sum() < len(toxic):
            self._train(words, toxic, rng)
        else:
            self.network.weights["offset"][0] = np.inf if toxic.any() else -np.inf

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over windows, or 0 if it has no words."""
        scores = np.zeros(len(texts))
        for batch in iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            words = Words.of(texts[batch])
            windows, offsets = self._windows(words, np.arange(batch.stop - batch.start))
            logits = self._logits(self._vectors(self._spelling(words)), windows)
            logits[~windows.any(axis=0)] = -np.inf
            scores[batch] = sigmoid(
                np.maximum.reduceat(logits, offsets[:-1]).astype(np.float64)
            )
        return scores

    def _embeddings(
        self, words: Words, toxic: np.ndarray
    ) -> tuple[Embedding, Embedding]:
        ngrams, ngram_offsets = words.character_runs()
        ngrams = pa.array(ngrams).dictionary_encode()
        features = Spelling(
            np.arange(len(words.distinct)), ngrams.indices.to_numpy(), ngram_offsets
        )
        word_counts = np.zeros((2, len(words.distinct)), np.int32)
        ngram_counts = np.zeros((2, len(ngrams.dictionary)), np.int32)
        # Count near-duplicates once, or rare words in a heavily copied text would look predictive.
        docs = zip(toxic, np.split(words.numbers, words.offsets)[1:])
        for label, token_ids in {
            (doc[0], _minhash(doc[1])): doc for doc in docs
        }.values():
            doc_features = features.subset(token_ids)
            word_counts[label, doc_features.word_rows] += 1
            ngram_counts[label, doc_features.run_rows] += 1
        return (
            Embedding(words.distinct, word_counts, self.settings),
            Embedding(ngrams.dictionary, ngram_counts, self.settings),
        )

    def _windows(
        self, words: Words, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return words.windows(texts, self.settings.window, self.settings.stride)

    def _spelling(self, words: Words) -> Spelling:
        ngrams, offsets = words.character_runs()
        return Spelling(
            self.words.rows(words.distinct), self.runs.rows(pa.array(ngrams)), offsets
        )

    def _vectors(self, features: Spelling) -> np.ndarray:
        """Return the network's input vector for each word."""
        pooled = np.add.reduceat(
            self.runs.vectors[features.run_rows], features.run_offsets[:-1]
        )
        pooled /= np.sqrt(np.diff(features.run_offsets))[:, None]
        return np.hstack([self.words.vectors[features.word_rows], pooled])

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, -(-windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        return np.concatenate(
            [self.network.forward(vectors.take(b, 0).mT).logits for b in batches]
        )

    def _train(self, words: Words, toxic: np.ndarray, rng: np.random.Generator) -> None:
        features = self._spelling(words)
        steps = self.settings.steps
        network_optimizer = Adam(self.network.weights, rate=0.03)
        embedding_optimizer = Adam(
            {"words": self.words.vectors, "runs": self.runs.vectors}, rate=0.01
        )
        by_label = [np.flatnonzero(toxic == label) for label in (0, 1)]
        for step in range(steps):
            texts_per_class = self.settings.texts_per_step // 2
            batch = np.concatenate(
                [rng.choice(indices, texts_per_class) for indices in by_label]
            )
            windows, offsets = self._windows(words, batch)
            token_ids, windows = np.unique(windows, return_inverse=True)
            vectors = self._vectors(features.subset(token_ids))
            logits = self._logits(vectors, windows)
            top_windows = windows[
                :, [a + logits[a:b].argmax() for a, b in zip(offsets, offsets[1:])]
            ]

            trace = self.network.forward(vectors[top_windows].mT, remember=True)
            d_logits = ((sigmoid(trace.logits) - toxic[batch]) / len(batch)).astype(
                np.float32
            )
            gradients, d_inputs = self.network.backward(trace, d_logits)
            lr_scale = min(1, 2 * (1 - step / steps))
            network_optimizer.step(gradients, lr_scale)
            input_features = features.subset(token_ids[top_windows.ravel()])
            embedding_optimizer.step(
                self._embedding_gradients(input_features, d_inputs), lr_scale
            )
        # Batches were class-balanced, so shift the bias to restore the sample's class prior.
        self.network.weights["offset"] += np.log(len(by_label[1]) / len(by_label[0]))

    def _embedding_gradients(
        self, features: Spelling, d_inputs: np.ndarray
    ) -> dict[str, np.ndarray]:
        d_words, d_ngrams = np.hsplit(
            d_inputs.mT.reshape(len(features.word_rows), -1), 2
        )
        counts = np.diff(features.run_offsets)
        d_ngrams = np.repeat(d_ngrams / np.sqrt(counts)[:, None], counts, axis=0)
        return {
            "words": self.words.gradient(features.word_rows, d_words),
            "runs": self.runs.gradient(features.run_rows, d_ngrams),
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a bounded sample of ``(doc_id, text)`` rows, using ``(doc_id, toxic)`` labels.

    Null ids, texts and labels are ignored, and duplicate texts count once. An id with conflicting
    labels is treated as toxic. With no toxic examples every text scores 0; with only toxic
    examples every text that has words scores 1.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    labelled = sample_labelled_docs(docs, labels, settings.max_rows)
    examples = labelled.select(F.make_valid_utf8("text").alias("text"), "label")
    sample = bounded_sample(examples, settings.max_rows, settings.max_bytes)
    return ToxicityModel(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the toxicity score of each ``text``, from 0 to 1.

    Null texts and texts without words score 0, and long texts are not truncated. No shuffle is
    needed. All rows are kept, duplicates get equal scores, and empty input gives empty output.
    """
    return with_batch_columns(
        docs,
        text_or_empty("text"),
        lambda texts: [model.score(texts)],
        f"{output_col} double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring strictly below the threshold, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return in_fold(0, 5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels that are not held out, and score every document."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    model = fit_toxicity(docs, labels.filter(~is_held_out()))
    return score_toxicity(repartition_small_input(docs), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
