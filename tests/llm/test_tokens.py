"""Test pre-tokenization, merges, token counts and byte-level BPE against reference tokenizers."""

import hashlib
import random
import string
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddsmith.frames import create_df_from_rows
from oddsmith.llm import jobs
from oddsmith.llm.arrays import PieceCache, RaggedArray
from oddsmith.llm.byte_bpe import BytePairEncoder, decode, encode
from oddsmith.llm.inputs import (
    BYTE_RANKS_FILE,
    COUNTING_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    get_tokenizer_path,
)
from oddsmith.llm.pretokens import PreTokenizer
from oddsmith.llm.token_counts import TokenCounter, count_tokens
from tests.llm.conftest import PRETOKENIZER_PATTERN, build_tiktoken_encoding
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_documents,
    get_physical_plan,
)


@cache
def encoder_of(name: str) -> tuple:
    return BytePairEncoder(get_tokenizer_path(name)), build_tiktoken_encoding(name)


def reference_token_counts(texts: list) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER_FILE))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srelx1! \n", repeat=length)
    ]
    pieces, text_offsets = PreTokenizer()(RaggedArray.of_bytes(pa.array(texts)))
    actual = pa.LargeListArray.from_arrays(
        text_offsets, pieces.as_binary().cast(pa.string())
    )
    assert actual.to_pylist() == list(
        map(regex.compile(PRETOKENIZER_PATTERN).findall, texts)
    )


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("ab '\n"), min_size=1))
def test_bpe_matches_tiktoken_on_arbitrary_text(name, texts):
    encoder, reference = encoder_of(name)
    assert encoder(
        pa.array(texts)
    ).as_lists().to_pylist() == reference.encode_ordinary_batch(texts)


def test_bpe_matches_tiktoken_on_very_long_word():
    encoder, reference = encoder_of(BYTE_RANKS_FILE)
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=30_000))
    assert encoder(pa.array([word])).values.tolist() == reference.encode_ordinary(word)


@pytest.mark.parametrize("capacity, computed", [(0, 4), (1000, 2)])
def test_piece_cache_results_are_independent_of_capacity(capacity, computed):
    misses = []
    piece_cache = PieceCache(
        lambda uncached: misses.extend(uncached) or RaggedArray.of_bytes(uncached),
        np.uint8,
        capacity,
    )
    for pieces in ([b"ab", b"", b"ab"], [b"", b"ab"]):
        assert piece_cache(pa.array(pieces)).as_binary().to_pylist() == pieces
    assert len(misses) == computed


def test_token_counts_match_reference_on_edge_cases(spark):
    docs = edge_case_documents(spark)
    result = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER_FILE))
    rows = result.collect()
    assert [row.n_tokens for row in rows] == reference_token_counts(
        [row.text for row in rows]
    )
    assert_input_preserved(result, rows, docs, "n_tokens")
    assert "Exchange" not in get_physical_plan(result)


def test_token_counter_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(get_tokenizer_path(WORD_TOKENIZER_FILE))


def test_encode_decode_round_trips_edge_cases(spark, library_bpe):
    docs = edge_case_documents(spark)
    ranks_path = get_tokenizer_path(BYTE_RANKS_FILE)
    result = decode(encode(docs, ranks_path), ranks_path)
    rows = result.collect()
    for row in rows:
        assert row.ids == library_bpe.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        token_lengths = map(len, library_bpe.decode_tokens_bytes(row.ids))
        assert row.offsets == list(accumulate(token_lengths, initial=0))[:-1]
    assert_input_preserved(result, rows, docs, "ids", "offsets", "decoded")


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [64, 65], [64, -1], [50256], [1 << 40], [None]]
    df = create_df_from_rows(
        spark, [(ids,) for ids in id_lists], "ids array<bigint>"
    ).coalesce(1)
    decoded = [
        row.decoded for row in decode(df, get_tokenizer_path(BYTE_RANKS_FILE)).collect()
    ]
    assert decoded == [b"", b"", b"ab", None, None, None, None]


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The bytes are corrupted on purpose.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER_FILE)).select(
        "n_tokens"
    )
    assert list(counts_df.first()) == reference_token_counts(["a\ufffdb"])


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    ranks_path = get_tokenizer_path(BYTE_RANKS_FILE)
    assert (
        count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER_FILE)).collect() == []
    )
    assert decode(encode(docs, ranks_path), ranks_path).collect() == []


def test_token_counts_job_matches_reference(spark, small_dir, small_texts):
    counts = reference_token_counts(list(small_texts.values()))
    byte_lengths = [len(text.encode()) for text in small_texts.values()]
    expected = list(
        zip(small_texts, byte_lengths, counts, (count > 512 for count in counts))
    )
    assert sorted(jobs.token_counts(spark, small_dir).collect()) == expected


def test_byte_bpe_round_trip_job_matches_reference(
    spark, small_dir, small_texts, library_bpe
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_bpe.encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    actual = sorted(jobs.byte_bpe_round_trip(spark, small_dir).collect())
    assert actual == [build_expected_row(*document) for document in small_texts.items()]
