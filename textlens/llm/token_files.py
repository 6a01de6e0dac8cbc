"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Each part covers one range of ``doc_id`` and consists of three headerless little-endian files:

``NAME.bin``
    The documents' concatenated token ids: unsigned 16-bit integers, or 32-bit for a larger vocabulary.
``NAME.idx``
    Unsigned 64-bit offsets into the token ids: one for the start of each document, plus a final end offset.
``NAME.key``
    For each document, its 64-bit ``doc_id`` and a one-byte flag that is 1 if the id is null.

``manifest.json`` lists the parts in order, each with its ``base``: the total token count of the preceding
parts. Every task attempt writes its own files, and the manifest, written last, lists only those from
successful attempts. Executor loss and speculative execution therefore cannot corrupt the corpus.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from textlens.llm.batches import (
    map_batches,
    cache_per_worker,
    iter_slices,
    split_by_size,
)
from textlens.llm.columns import doc_id, sanitize_text
from textlens.llm.tokenizing import Encoder, IdFormat
from textlens.sources import filesystem

MANIFEST = "manifest.json"
_OFFSET_DTYPE = np.dtype("<u8")
_KEY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: Tokenizer, end_id: int
) -> dict:
    """Tokenize the documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    ``folder`` must be on storage shared by all executors. Returns the manifest, or raises
    ``FileExistsError`` if the folder already contains one.

    A null or empty text is written as just ``end_id``, and texts are never truncated. Null ids sort first.
    Rows that share an id, including exact duplicates, are all written, ordered by text hash. Empty
    input produces a manifest with no parts. Other columns are ignored.
    """
    spark = documents.sparkSession
    if MANIFEST in filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    location = filesystem.qualify_path(spark, folder)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    get_encoder = cache_per_worker(spark, Encoder, tokenizer.to_str())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            part = _write_part(
                chain([first_batch], batches), location, get_encoder(), end_id, id_type
            )
            yield pa.RecordBatch.from_pylist([part])

    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(doc_id(), sanitize_text().alias("text"))
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts_df = map_batches(
        sorted_df,
        write_partition,
        "number bigint, name string, documents bigint, tokens bigint",
    )
    parts = sorted(parts_df.collect())
    base_offsets = accumulate((part.tokens for part in parts), initial=0)
    part_entries = [
        part.asDict() | {"base": base} for part, base in zip(parts, base_offsets)
    ]
    manifest = {"id_type": id_type, "end_id": end_id, "parts": part_entries}
    filesystem.publish_text(spark, folder, MANIFEST, json.dumps(manifest, indent=1))
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, ids_as: IdFormat = IdFormat.LIST
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``.

    Files on a mounted file system are memory-mapped; files in a remote store are read with range requests.
    """
    manifest = json.loads(filesystem.read_text(spark, f"{folder}/{MANIFEST}"))
    location = filesystem.qualify_path(spark, folder)
    id_type = np.dtype(manifest["id_type"])
    parts = spark.sparkContext.broadcast(
        [(part["name"], part["base"]) for part in manifest["parts"]]
    )

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                yield from _read_part(
                    location, *parts.value[part_index], id_type, ids_as
                )

    num_parts = len(manifest["parts"])
    part_indices = spark.range(num_parts, numPartitions=max(num_parts, 1))
    return part_indices.mapInArrow(
        read_parts, f"doc_id bigint, start bigint, ids {ids_as}"
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    location: str,
    encoder: Encoder,
    end_id: int,
    id_type: str,
) -> dict:
    arrow_fs, folder = _resolve_filesystem(location)
    arrow_fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    num_documents = 0
    num_tokens = 0
    with (
        arrow_fs.open_output_stream(f"{folder}/{name}.bin") as id_file,
        arrow_fs.open_output_stream(f"{folder}/{name}.idx") as offset_file,
        arrow_fs.open_output_stream(f"{folder}/{name}.key") as key_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
        for batch in batches:
            keys = np.empty(len(batch), _KEY_DTYPE)
            keys["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            keys["is_null"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            key_file.write(keys.tobytes())
            num_documents += len(batch)
            for texts in iter_slices(batch["text"]):
                ids, offsets = encoder.encode_documents(texts, end_id)
                id_file.write(ids.astype(id_type).tobytes())
                offset_file.write(
                    (num_tokens + offsets[1:]).astype(_OFFSET_DTYPE).tobytes()
                )
                num_tokens += len(ids)
    return {
        "number": partition_id,
        "name": name,
        "documents": num_documents,
        "tokens": num_tokens,
    }


def _read_part(
    location: str, name: str, base_offset: int, id_type: np.dtype, ids_as: IdFormat
) -> Iterator[pa.RecordBatch]:
    arrow_fs, folder = _resolve_filesystem(location)
    with (
        arrow_fs.open_input_file(f"{folder}/{name}.bin") as id_file,
        arrow_fs.open_input_file(f"{folder}/{name}.idx") as offset_file,
        arrow_fs.open_input_file(f"{folder}/{name}.key") as key_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET_DTYPE).astype(
            np.int64
        )
        keys = np.frombuffer(key_file.read_buffer(), _KEY_DTYPE)
        if (
            len(offsets) != len(keys) + 1
            or id_file.size() != offsets[-1] * id_type.itemsize
        ):
            raise OSError(f"the files of {location}/{name} do not fit together")
        for start, stop in split_by_size(np.diff(offsets) * id_type.itemsize):
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            ids = np.frombuffer(
                id_file.read_buffer(int(batch_offsets[-1]) * id_type.itemsize), id_type
            )
            doc_ids = pa.array(
                keys["doc_id"][start:stop].copy(),
                mask=keys["is_null"][start:stop].copy(),
            )
            columns = [
                doc_ids,
                pa.array(base_offset + offsets[start:stop]),
                ids_as.column(ids, batch_offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])
