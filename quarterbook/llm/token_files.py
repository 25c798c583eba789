"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

A folder contains ``part-NNNNN.s8b`` files and ``manifest.json``, which is written last and lists the files in order
with their token counts. Each file has the following layout, with all integers little-endian::

    blocks          64-bit words, see ``simple8b``
    block table     per block: offset in words (u64), code word count (u32), escape word count (u32)
    document table  per document: doc_id (i64), token count (u32), doc_id null flag (u32)
    trailer         word count, block count, document count, bytes per escape (u64 each), "SIMPLE8B"

The tables allow random access: a reader fetches and decodes only the blocks of the requested documents.
"""

import json
import struct
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import DataCheckError, RequestError
from quarterbook.llm import simple8b
from quarterbook.llm.documents import select_texts
from quarterbook.llm.ragged import Ragged, lengths_to_bounds, iter_row_ranges
from quarterbook.llm.simple8b import BLOCK_IDS
from quarterbook.llm.tasks import (
    SLICE_VALUES,
    Batches,
    create_output_folder,
    map_batches,
    broadcast_value,
    iter_batch_slices,
    whole_file,
)
from quarterbook.llm.tokenizer import CachedEncoder, WordEncoder
from quarterbook.session import get_parallelism
from quarterbook.sources.files import open_file
from quarterbook.sources.hadoop import HadoopFolder

MANIFEST = "manifest.json"

_MAGIC = b"SIMPLE8B"
_TRAILER_FORMAT = "<4Q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_BLOCK_DTYPE = np.dtype(
    [("offset", "<u8"), ("code_words", "<u4"), ("escape_words", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("ids", "<u4"), ("id_is_null", "<u4")])


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids to ``folder``, which must be new or empty.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first; duplicates are all written,
    ordered by text hash. Other columns are ignored, and empty input produces a manifest with no files.
    """
    if not 0 <= end_id < 1 << 31:
        raise RequestError(f"{end_id} is not a token id")
    spark = documents.sparkSession
    encoder = WordEncoder(tokenizer_path)
    escape_bytes = 2 if max(encoder.id_limit - 1, end_id) < 1 << 16 else 4
    cached_encoder = broadcast_value(spark, CachedEncoder(encoder))
    output_folder = create_output_folder(spark, folder)
    output_path = output_folder.path

    def write_partition(batches: Batches) -> Batches:
        slices = iter_batch_slices(batches)
        if first_slice := next(slices, None):
            name = f"part-{TaskContext.get().partitionId():05}.s8b"
            with whole_file(f"{output_path}/{name}") as stream:
                writer = _FileWriter(stream, escape_bytes)
                for batch, texts in chain([first_slice], slices):
                    writer.add(
                        batch["doc_id"],
                        cached_encoder.value.encode_texts(texts).ending_with(end_id),
                    )
                num_tokens = writer.finish()
            yield pa.record_batch({"name": [name], "ids": [num_tokens]})

    # Sort before tokenizing: texts are smaller than their token ids, and range partition sampling is cheaper.
    sort_keys = ["doc_id", "tie"]
    texts_df = select_texts(documents).selectExpr("*", "xxhash64(text) AS tie")
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    files = map_batches(sorted_df, write_partition, "name string, ids bigint").collect()
    output_folder.create_text(
        MANIFEST,
        json.dumps({"end_id": end_id, "files": [file.asDict() for file in files]}),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its corpus token offset) and ``ids`` as little-endian uint32."""
    source = HadoopFolder(spark, folder)
    if not source.has_any(MANIFEST):
        raise RequestError(f"{folder} holds no finished token files")
    files = json.loads(source.read_text(MANIFEST))["files"]
    uris = pa.array([f"{source.path}/{file['name']}" for file in files], pa.string())
    files_df = spark.createDataFrame(
        pa.table(
            {
                "uri": uris,
                "start": lengths_to_bounds([file["ids"] for file in files])[:-1],
            }
        )
    )

    def read_partition(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(None, file["uri"]) as stream:
                yield from TokenFile(stream).documents(file["start"])

    repartitioned_df = files_df.repartition(
        max(min(len(files), get_parallelism(spark)), 1)
    )
    return map_batches(
        repartitioned_df, read_partition, "doc_id bigint, start bigint, ids binary"
    )


class _FileWriter:
    def __init__(self, stream: BinaryIO, escape_bytes: int):
        self._stream = stream
        self._escape_bytes = escape_bytes
        self._pending = np.zeros(0, np.int32)
        self._words = 0
        self._blocks, self._documents = [], []

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        columns = doc_ids.fill_null(0), token_ids.lengths, doc_ids.is_null()
        self._documents.append(
            np.rec.fromarrays(list(map(np.asarray, columns)), _DOCUMENT_DTYPE)
        )
        pending = np.concatenate([self._pending, token_ids.values])
        full_blocks, self._pending = np.split(
            pending, [len(pending) // BLOCK_IDS * BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> int:
        """Flush pending ids, write the tables and trailer, and return the file's token count."""
        self._write_blocks(self._pending)
        blocks = np.concatenate(self._blocks)
        documents = np.concatenate(self._documents)
        trailer = struct.pack(
            _TRAILER_FORMAT,
            self._words,
            len(blocks),
            len(documents),
            self._escape_bytes,
            _MAGIC,
        )
        self._stream.write(blocks.tobytes() + documents.tobytes() + trailer)
        return int(documents["ids"].sum())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, code_words, escape_words = simple8b.encode(token_ids, self._escape_bytes)
        offsets = self._words + lengths_to_bounds(code_words + escape_words)[:-1]
        self._blocks.append(
            np.rec.fromarrays([offsets, code_words, escape_words], _BLOCK_DTYPE)
        )
        self._stream.write(words.tobytes())
        self._words += len(words)


class TokenFile:
    """A random-access reader for a single token file."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, size = stream, stream.size()
        trailer = stream.read_at(_TRAILER_BYTES, max(size - _TRAILER_BYTES, 0)).rjust(
            _TRAILER_BYTES
        )
        num_words, num_blocks, num_documents, self._escape_bytes, magic = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        block_bytes = num_blocks * _BLOCK_DTYPE.itemsize
        document_bytes = num_documents * _DOCUMENT_DTYPE.itemsize
        if (
            magic != _MAGIC
            or size != 8 * num_words + block_bytes + document_bytes + _TRAILER_BYTES
        ):
            raise DataCheckError("not a complete token file")
        self._blocks = np.frombuffer(
            stream.read_at(block_bytes, 8 * num_words), _BLOCK_DTYPE
        )
        self._documents = np.frombuffer(
            stream.read_at(document_bytes, 8 * num_words + block_bytes), _DOCUMENT_DTYPE
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the non-empty range ``[start, end)``, reading only the blocks that contain them."""
        blocks = self._blocks[start // BLOCK_IDS : -(-end // BLOCK_IDS)]
        code_words = blocks["code_words"]
        escape_words = blocks["escape_words"]
        packed = self._stream.read_at(
            8 * int((code_words + escape_words).sum()), 8 * int(blocks["offset"][0])
        )
        encoded = simple8b.Blocks(
            np.frombuffer(packed, "<u8"), code_words, escape_words
        )
        return simple8b.decode(encoded, self._escape_bytes)[start % BLOCK_IDS :][
            : end - start
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id``, ``start`` and ``ids`` for every document, in batches of a few megabytes."""
        bounds = lengths_to_bounds(self._documents["ids"])
        doc_ids = pa.array(
            self._documents["doc_id"].copy(), mask=self._documents["id_is_null"] > 0
        )
        for start, end in iter_row_ranges(bounds, SLICE_VALUES // 4):
            token_ids = Ragged(
                self.ids(bounds[start], bounds[end]),
                bounds[start : end + 1] - bounds[start],
            )
            offsets = base_offset + bounds[start:end]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": offsets,
                    "ids": token_ids.to_binary(),
                }
            )
