"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of all distinct words in a batch are stored in one flat array. Each round merges the
lowest-ranked pair in every word, using binary search over the vocabulary's sorted pair keys.
"""

import heapq
import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tillstar.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    text_or_empty,
    utf8_bytes,
    with_batch_columns,
)
from tillstar.llm.inputs import read_corpus

# The two supported pre-tokenization patterns.
_WORDS_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORDS_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Lookup table covering the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_NO_MERGE = np.iinfo(np.int32).max
# Batched merging is quadratic in word length. Longer words use a heap with the same merge order.
_LONGEST_BATCHED_WORD = 512
_SYMBOLS_PER_BATCH = 1 << 17


def _byte_characters() -> list[str]:
    """Return the byte-to-character table: visible bytes map to themselves, others to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_MERGE)
        self.merged = merges[:, 2]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE`` if it has no merge rule."""
        keys = left << 32 | right
        indices = self.keys.searchsorted(keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges within each word of a flat symbol array.

        Each token is stored at the position of its first symbol; all other positions hold -1.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        offsets = lengths_to_offsets(lengths)
        short_words = np.flatnonzero(lengths <= _LONGEST_BATCHED_WORD)
        for batch_slice in iter_batch_slices(lengths[short_words], _SYMBOLS_PER_BATCH):
            words = short_words[batch_slice]
            positions = concat_ranges(offsets[words], lengths[words])
            tokens[positions] = self._in_rounds(
                symbols[positions].astype(np.int64), lengths[words]
            )
        for word in np.flatnonzero(lengths > _LONGEST_BATCHED_WORD):
            positions = slice(offsets[word], offsets[word + 1])
            tokens[positions] = self._by_heap(symbols[positions].astype(np.int64))
        return tokens

    def _in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        tokens = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        ranks = self.rank(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            # Pack the position into the low bits so that ties go to the leftmost pair.
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            tokens[positions[~is_active]] = symbols[~is_active]

            idx = best[has_merge] & 0xFFFFFFFF
            symbols[idx], ranks[idx], is_active[idx + 1] = (
                self.merged[ranks[idx]],
                _NO_MERGE,
                False,
            )
            inner = idx[idx > offsets[:-1][has_merge]]
            ranks[inner - 1] = self.rank(symbols[inner - 1], symbols[inner])
            inner = idx[idx + 2 < offsets[1:][has_merge]]
            ranks[inner] = self.rank(symbols[inner], symbols[inner + 2])

            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]
            lengths = lengths[has_merge] - 1
        return tokens

    def _by_heap(self, symbols: np.ndarray) -> np.ndarray:
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        ranks = [*self.rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        heap = sorted(
            (rank, idx) for idx, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, idx = heapq.heappop(heap)
            if rank != ranks[idx] or rank == _NO_MERGE:
                continue
            right = next_idx[idx]
            symbols[idx], symbols[right] = self.merged[rank], -1
            ranks[idx] = ranks[right] = _NO_MERGE
            next_idx[idx], prev_idx[next_idx[right]] = next_idx[right], idx
            for left in (prev_idx[idx], idx):
                if left >= 0 and next_idx[left] < end:
                    ranks[left] = int(self.rank(symbols[left], symbols[next_idx[left]]))
                    heapq.heappush(heap, (ranks[left], left))
        return symbols


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Two configurations are supported: one preserves case and whitespace; the other lowercases, drops
    whitespace and adds an end-of-word suffix. Any other raises ``ValueError``. Special tokens are
    recognised in the input but never inserted, and no truncation or padding is applied.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self.words = regex.compile(_word_pattern(spec))
        self.lowers = bool(spec["normalizer"])
        self.decodes_bytes = bool(spec["decoder"])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))
        )
        self.specials = regex.compile(f"({special_pattern or '(?!)'})")

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        characters = _byte_characters()
        self.inner_ids = np.array([vocab[c] for c in characters], np.int32)
        self.final_ids = np.array([vocab[c + suffix] for c in characters], np.int32)

        char_to_byte = {c: byte for byte, c in enumerate(characters)}
        to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if self.decodes_bytes
            else str.encode
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        distinct = chunks.dictionary_encode()
        encoded = self._encode_chunks(distinct.dictionary.to_pylist()).take(
            distinct.indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(chunk_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        tokens = self.spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self.decodes_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _split(self, chunk: str) -> list[str]:
        """Split a chunk into words, treating each special token as one word."""
        if not self.specials.search(chunk):
            return self._plain_words(chunk)
        parts = self.specials.split(chunk)
        return [
            w
            for p in parts
            for w in ([p] if p in self.special else self._plain_words(p))
        ]

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii() and _has_post_unicode_3_2_char(text):
            return _pretokenize_with_library(text, self.words.pattern, self.lowers)
        if self.lowers:
            # Match ``tokenizers``, which lowercases per character without Python's final-sigma rule.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(text)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words, word_offsets = [], [0]
        for chunk in chunks:
            words += self._split(chunk)
            word_offsets.append(len(words))
        distinct = pa.array(words, pa.string()).dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(word_offsets), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        content, offsets = utf8_bytes(words)
        symbols = self.inner_ids[content]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self.final_ids[content[last_idx]]
        tokens = self.merges.merge(symbols, np.diff(offsets))
        is_special = pc.is_in(words, pa.array(self.special.keys(), pa.string()))
        for word in np.flatnonzero(is_special):
            tokens[offsets[word] : offsets[word + 1]] = -1
            tokens[offsets[word]] = self.special[words[word].as_py()]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(tokens >= 0)[offsets], tokens[tokens >= 0]
        )


def _has_post_unicode_3_2_char(text: str) -> bool:
    """Check for characters unassigned in Unicode 3.2, which covers everything up to U+0220."""
    return max(text) > "\u0220" and "Cn" in map(unicodedata.ucd_3_2_0.category, text)


def _pretokenize_with_library(text: str, pattern: str, lowercase: bool) -> list[str]:
    """Split text into words using ``tokenizers``, whose Unicode versions differ from Python's."""
    if lowercase:
        text = normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )
    pre_tokenizer = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]


def _word_pattern(spec: dict) -> str:
    """Return the pre-tokenization regex, raising ``ValueError`` for unsupported settings."""
    model = spec["model"]
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    pattern = _WORDS_WITHOUT_SPACES if splits else _WORDS_WITH_SPACES
    split = {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Removed",
        "invert": True,
    }
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": not normalizer
        or (splits and normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS),
        "pre_tokenizer": splits in ([], [split])
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and byte_level.get("use_regex", True) != bool(splits),
        "decoder": not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            or " " in token["content"]
            or regex.fullmatch(pattern, token["content"])
            for token in spec["added_tokens"]
        ),
    }
    if unsupported := [
        name for name, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"the tokenizer has unsupported settings in: {', '.join(unsupported)}"
        )
    return pattern


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks before spaces that end a whitespace run.

    Return the chunks and the index of each text's first chunk. Words never span a chunk boundary,
    so duplicate chunks only need to be encoded once.
    """
    content, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def default_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load ``word_bpe_49k.json`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, replacing any existing column of that name.

    All rows are preserved, including duplicates, and empty input gives empty output. Null or empty
    text yields an empty array. Texts and words may have any length. When pairs have equal rank, the
    leftmost merges first.
    """
    return with_batch_columns(
        docs,
        text_or_empty(text_column),
        lambda texts: [tokenizer.encode(texts)],
        "ids array<int>",
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    A tokenizer with a byte-level decoder restores the original text; any other joins its tokens
    with spaces. A null array yields an empty string, and null or unknown ids are skipped.
    """
    token_ids = F.col(ids_column).cast("array<int>")
    return with_batch_columns(
        df, token_ids, lambda ids: [tokenizer.decode(ids)], "decoded string"
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        ids = tokenizer.encode(texts)
        return ids, tokenizer.decode(ids)

    return with_batch_columns(
        docs,
        text_or_empty(text_column),
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def round_trip_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``ids``, token count, and SHA-256 digests of the ids and decoded text."""
    return round_trip(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs."""
    return round_trip_digests(read_corpus(spark, data_dir), default_tokenizer()).drop(
        "ids"
    )
