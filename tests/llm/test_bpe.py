"""Tests for byte-pair encoding, using the tokenizers library as the reference implementation."""

import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, query, collect_tuples
from tests.llm.made_up import (
    write_input_tables,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.bpe import Tokenizer, decode, document_token_digests, encode

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's  O'Neil's\tcafé, isn't it?\n\n 12345 ",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u212b ﬁ",
    "a\u00a0 b \u0085 c\x1cd \u2003\u3000e\x00f",
    "<|endoftext|>mid<|startoftext|> <|ENDOFTEXT|> !<|endoftext|>!",
    "日本語のテキスト 👩\u200d👩\u200d👧 \U00011938 a\u07fd\u0301 \u088f",
    "a" * 511 + " " + "a" * 3000,
    generate_text(1, 3000).replace(" ", ""),
    generate_text(2, 60_000, "fr"),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    return Tokenizer(get_tokenizer_path(request.param)), tokenizers.Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def assert_tokenizers_match(tokenizer, reference, texts):
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_on_edge_case_texts(both):
    assert_tokenizers_match(*both, EDGE_CASE_TEXTS)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("abe 's\n\u00a0é\u0301Σ1!"), max_size=6))
def test_matches_reference_on_arbitrary_texts(both, texts):
    assert_tokenizers_match(*both, texts)


def test_matches_reference_on_first_two_unicode_planes(both):
    characters = (chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000)
    assert_tokenizers_match(
        *both, [" ".join(f"a{character}\u0301b" for character in characters)]
    )


def test_byte_level_round_trip_preserves_text_and_extra_columns(spark):
    tokenizer = Tokenizer(get_tokenizer_path("byte_bpe_50k"))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (1, " ")]
    result = decode(
        encode(with_conflicting_columns(make_docs_df(spark, rows), "ids"), tokenizer),
        tokenizer,
    )
    expected = [(doc_id, text or "", "mine") for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "decoded", "_results"), expected)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [([0, None, -1, 99_999, 1],), (None,), ([],)], "ids array<long>"
    )
    decoded_df = decode(ids_df, Tokenizer(get_tokenizer_path("word_bpe_49k"))).select(
        "decoded"
    )
    assert collect_tuples(decoded_df) == [('! "',), ("",), ("",)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(get_tokenizer_path("word_bpe_49k")).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(tmp_path / "other.json")


def test_document_token_digests_match_reference(spark, sample_dir, tmp_path):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    expected = []
    for doc_id, text in query(sample_dir, "SELECT doc_id, text FROM documents"):
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in digest_inputs))
        )
    assert_same_rows(document_token_digests(spark, sample_dir), expected)
    assert (
        collect_tuples(document_token_digests(spark, write_input_tables(tmp_path)))
        == []
    )
