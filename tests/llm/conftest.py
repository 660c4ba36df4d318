from __future__ import annotations

import pyarrow.parquet as pq
import pytest
import tiktoken

from oddsmith.llm.byte_bpe import read_ranks
from oddsmith.llm.inputs import BYTE_RANKS_FILE, get_tokenizer_path
from oddsmith.sources.tables import table_path

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(get_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_bpe() -> tiktoken.Encoding:
    return build_tiktoken_encoding(BYTE_RANKS_FILE)


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    table = pq.read_table(table_path(small_dir, "documents")).sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
