"""Store a corpus as a single stream of token ids in files of directly addressable codes (DACs).

Each task writes uniquely named files, and Spark then commits a ``manifest`` that lists every file
with its start offset in the stream. Readers only open files in the manifest, so orphaned files from
failed or retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.llm.addressable import TokenFileReader, write_token_file
from oddsmith.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    run_bounds,
    slice_by_size,
    iter_text_slices,
)
from oddsmith.llm.columns import broadcast_object, clean_text_column
from oddsmith.operators.joins import lookup
from oddsmith.operators.ordering import running_totals
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.folders import list_names, qualify_path, stage, store

TOKENS_PER_FILE = 1 << 24
# Bin size for the range join between requested token positions and the files that contain them.
TOKENS_PER_SPLIT = 1 << 22


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _iter_file_tables(
    batches: Iterator[pa.RecordBatch], encoder: Callable, end_id: int, file_tokens: int
) -> Iterator[pa.Table]:
    """Tokenize documents in order and yield their ``ids`` in tables of about ``file_tokens``."""
    buffered, n_tokens = [], 0
    for batch in batches:
        for part in iter_text_slices(batch["text"]):
            raw_ids = encoder(batch["text"][part])
            terminated_ids = np.insert(raw_ids.values, raw_ids.bounds[1:], end_id)
            ids = RaggedArray(terminated_ids, lengths_to_bounds(raw_ids.lengths + 1))
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"][part], "ids": ids.as_lists()}
            )
            for rows in slice_by_size(ids.lengths, file_tokens):
                buffered.append(encoded[rows])
                n_tokens += ids.bounds[rows.stop] - ids.bounds[rows.start]
                if n_tokens >= file_tokens:
                    yield pa.Table.from_batches(buffered)
                    buffered, n_tokens = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Callable[[pa.Array], RaggedArray],
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each text's token ids followed by ``end_id``, in ascending order of the integer key.

    Returns the manifest. The folder must be new or empty, and accessible to Arrow on the executors.
    Null or empty text is written as just ``end_id``. Null keys sort first; rows with duplicate keys
    are all written, ordered by text hash. Empty input gives an empty manifest.

    Documents are never split across files, so a very long one makes its file exceed
    ``file_tokens``. Columns other than the key and the text are ignored.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    encoder_bc = broadcast_object(spark, encoder)
    uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), partition_id = _resolve_uri(uri), TaskContext.get().partitionId()
        for file_idx, table in enumerate(
            _iter_file_tables(batches, encoder_bc.value, end_id, file_tokens)
        ):
            name = f"tokens-{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex[:12]}.dac"
            doc_ids = table["doc_id"].combine_chunks()
            ids = RaggedArray.of_lists(table["ids"])
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}") as sink:
                write_token_file(sink, doc_ids, ids)
            yield pa.record_batch(
                {
                    "file_id": [partition_id << 32 | file_idx],
                    "file": [name],
                    "first_doc_id": doc_ids[:1],
                    "n_documents": [len(ids)],
                    "n_tokens": [len(ids.values)],
                }
            )

    sort_keys = ("doc_id", F.xxhash64("text"))
    schema = (
        "file_id long, file string, first_doc_id long, n_documents long, n_tokens long"
    )
    written = (
        docs.select(
            column(key).cast("bigint").alias("doc_id"),
            clean_text_column(text).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, schema)
    )
    files = stage(written, "token-files")
    offsets = running_totals(files, F.col("file_id"), {"end": F.col("n_tokens")})
    return store(
        offsets.selectExpr(*files.columns, "end - n_tokens AS start"),
        f"{folder}/manifest",
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                doc_ids, ids = TokenFileReader(source).documents()
            signed_ids = RaggedArray(ids.values.view("<i4"), ids.bounds)
            rows = pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + ids.bounds[:-1],
                    "n_tokens": ids.lengths,
                    "ids": (
                        ids.as_binary().cast(pa.binary())
                        if packed
                        else signed_ids.as_lists()
                    ),
                }
            )
            yield from (rows[part] for part in slice_by_size(ids.lengths))

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    files = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return files.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def lookup_tokens(
    requests: DataFrame, folder: str, position: str = "position"
) -> DataFrame:
    """Look up the ``token_id`` at each stream ``position``, using a few reads of at most 64 bytes.

    Null and out-of-range positions are dropped. Duplicate positions produce duplicate rows.
    """
    spark = requests.sparkSession
    uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_uri(uri)
        for batch in batches:
            for first, end in pairwise(run_bounds(batch["start"].to_numpy()).tolist()):
                positions, file_start = (
                    batch["position"][first:end],
                    batch["start"][first].as_py(),
                )
                with fs.open_input_file(f"{root}/{batch['file'][first]}") as source:
                    reader = TokenFileReader(source)
                    ids = [
                        reader.token_at(pos - file_start)
                        for pos in positions.to_pylist()
                    ]
                yield pa.record_batch({"position": positions, "token_id": ids})

    bins_expr = f"sequence(start DIV {TOKENS_PER_SPLIT}, (start + n_tokens) DIV {TOKENS_PER_SPLIT})"
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.withColumn("stretch", F.explode(F.expr(bins_expr)))
    positions_df = requests.select(column(position).cast("bigint").alias("position"))
    positions_df = positions_df.withColumn(
        "stretch", F.expr(f"position DIV {TOKENS_PER_SPLIT}")
    )
    return (
        lookup(positions_df, files, ["stretch"])
        .filter("position >= start AND position < start + n_tokens")
        .select("file", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(read_partition, "position long, token_id long")
    )
