import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from oddsmith.frames import create_df_from_rows
from oddsmith.llm import jobs
from oddsmith.llm.addressable import TokenFileReader, write_token_file
from oddsmith.llm.arrays import RaggedArray
from oddsmith.llm.inputs import (
    COUNTING_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    get_tokenizer_path,
)
from oddsmith.llm.library_encoder import LibraryEncoder
from oddsmith.llm.token_files import read_token_files, lookup_tokens, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_documents


def reference_token_ids(texts, name: str = WORD_TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


class CountingSource:
    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, length: int, offset: int) -> bytes:
        self.bytes_read += length
        return self.content[offset : offset + length]


@pytest.mark.parametrize("vocabulary", [1, 256, 257, 70_000])
def test_random_access_does_not_decode_other_tokens(vocabulary):
    rng = np.random.default_rng(0)
    ids = rng.permutation(
        np.r_[np.arange(vocabulary), rng.zipf(1.3, 5000) % vocabulary] + 7
    )
    sink = io.BytesIO()
    write_token_file(
        sink, pa.array([None, 5]), RaggedArray(ids, np.array([0, 10, len(ids)]))
    )
    source = CountingSource(sink.getvalue())
    reader = TokenFileReader(source)
    for position in [
        0,
        511,
        512,
        513,
        len(ids) - 1,
        *rng.integers(len(ids), size=500).tolist(),
    ]:
        source.bytes_read = 0
        assert reader.token_at(position) == ids[position]
        assert source.bytes_read <= 150
    doc_ids, all_tokens = reader.documents()
    assert doc_ids.to_pylist() == [None, 5] and np.array_equal(all_tokens.values, ids)
    with pytest.raises(IndexError):
        reader.token_at(len(ids))


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, COUNTING_TOKENIZER_FILE])
def test_word_cache_does_not_change_token_ids(name):
    rng, fragments = (
        random.Random(0),
        [*"aabIJsß'..,, Σ漢😀\N{COMBINING CARON}", "<|endoftext|>"] * 9,
    )
    fragments += map(chr, range(256))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    encoder = LibraryEncoder(get_tokenizer_path(name))
    assert encoder.by_words == (name == WORD_TOKENIZER_FILE)
    encoded = encoder(pa.array(["skipped", *texts])[1:])
    assert encoded.as_lists().to_pylist() == reference_token_ids(texts, name)
    assert encoder(pa.array([""])).as_lists().to_pylist() == [[]]


def test_edge_cases_round_trip_in_order_across_multiple_files(unmerged, tmp_path):
    docs = edge_case_documents(unmerged)
    output_dir = tmp_path / "token files"
    encoder = LibraryEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE))
    manifest = write_token_files(
        docs, str(output_dir), encoder, end_id=1, file_tokens=100
    )
    assert manifest.count() == len(list(output_dir.glob("*.dac"))) > 8
    (output_dir / "tokens-000000-0000-failed.dac").write_bytes(b"left by a failed task")

    rows = sorted(
        read_token_files(unmerged, str(output_dir)).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*docs.select("doc_id", "text").collect())
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    expected = [
        (str(doc_id), [*ids, 1])
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    ]
    assert sorted((str(row.doc_id), row.ids) for row in rows) == sorted(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows),
    ][:-1]

    stream = [token for row in rows for token in row.ids]
    positions = [0, 0, len(stream) - 1, *range(3, len(stream), 997)]
    lookup_rows = [(position,) for position in (*positions, None, -1, len(stream))]
    result = lookup_tokens(
        create_df_from_rows(unmerged, lookup_rows, "position bigint"), str(output_dir)
    )
    assert sorted(result.collect()) == sorted(
        (position, stream[position]) for position in positions
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), encoder, end_id=1)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    encoder = LibraryEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE))
    assert (
        write_token_files(documents(spark, []), str(tmp_path), encoder, 1).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_round_trip_job_matches_reference(spark, small_dir, small_texts):
    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(small_texts.values())
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(small_texts, starts, map(len, ids), map(zlib.crc32, ids)))
    assert sorted(jobs.token_file_round_trip(spark, small_dir).collect()) == expected
