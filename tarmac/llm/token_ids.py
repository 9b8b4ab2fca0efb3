"""Write a corpus as compressed files of token ids, and read it back.

Documents are tokenized in the order of their ids and written to numbered
files, each an uninterrupted part of the corpus.  A file is a row of runs;
a run has a header, the ids and lengths of its documents, the share of each
token, and coded blocks with a checksum each (``id_coder``):

    4 bytes  TID1
    4 x 8    documents, tokens, blocks, bytes from here to the line feed
    3 x 8    sizes of the three parts below
    part 1   Arrow stream of doc_id and n_tokens
    part 2   Arrow stream of token and share
    part 3   Arrow stream of size and crc32 of each block
    blocks   one after the other
    1 byte   line feed

Numbers are little-endian.  A run holds whole documents.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.id_coder import decode, encode
from tarmac.llm.words import Texts, slices

MAGIC, _HEADER, _SIZES = b"TID1", "<4s4q", "<3q"
#: Text in a run, about; a longer text is a run of its own.
RUN_BYTES = 8 << 20
#: Words tokenized at once; the library's results take far more memory than the ids in them.
WORDS = 10_000
#: Text in a file, at most about; smaller corpora get a file for each core if it holds the lesser size.
LARGEST_FILE, SMALLEST_FILE = 64 << 20, 16 << 20


_tokenizers: dict[str, Tokenizer] = {}


def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    if definition not in _tokenizers:
        _tokenizers[definition] = Tokenizer.from_str(definition)
    return _tokenizers[definition]


def _can_be_cut(definition: str) -> bool:
    """Whether the tokenizer never joins a word to the space after it."""
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    spaced = any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
    return before.get("type") == "ByteLevel" and before.get("use_regex", True) and not parts.get("normalizer") and not spaced


def _is_letter_pair(data: np.ndarray) -> np.ndarray:
    """Where two bytes from U+00C0 to U+07FF start; none of these characters is a space."""
    return (data >= 0xC3) & (data <= 0xDF)


def tokenize(column: pa.Array | pa.ChunkedArray, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, and where those of each text begin; the last entry is the total.

    Tokenizers that part words at spaces see each different word once.  A
    text is cut before a single space between two characters that are surely
    not spaces, so that any run of spaces stays in one piece.
    """
    texts = Texts.of(column)
    data, n = texts.data, len(column)
    starts = texts.offsets[:-1]
    if _can_be_cut(definition) and len(data) > 2:
        graphic = (data > 32) & (data < 127)
        pair = _is_letter_pair(data)
        ends = graphic.copy()
        ends[1:] |= pair[:-1]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & ends[:-2] & (graphic | pair)[2:]
        cut[starts[starts < len(data)]] = False
        last = texts.offsets[1:] - 1
        cut[last[last >= 0]] = False
        starts = np.sort(np.concatenate([starts, np.flatnonzero(cut)]))
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    lengths, known = [], []
    for a in range(0, len(pieces.dictionary), WORDS):
        found = [e.ids for e in _tokenizer(definition).encode_batch_fast(pieces.dictionary[a : a + WORDS].to_pylist(), add_special_tokens=False)]
        lengths.append(np.array([len(ids) for ids in found], np.int64))
        known.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
    sizes, known = (np.concatenate([np.zeros(0, t), *x]) for x, t in ((lengths, np.int64), (known, np.uint32)))
    piece = pieces.indices.to_numpy()
    length = sizes[piece]
    begins = np.append(0, np.cumsum(length))
    shift = (np.cumsum(sizes) - sizes)[piece] - begins[:-1]
    ids = known[np.arange(begins[-1]) + np.repeat(shift, length)]
    return ids, begins[np.searchsorted(starts, np.append(texts.offsets[:-1], len(data) + 1))] if n else np.zeros(1, np.int64)


def _stream(**columns) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def packed(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One run without its line feed: documents with their lengths, and all their token ids."""
    coded, sums, (tokens, shares) = encode(ids)
    parts = _stream(doc_id=doc_ids, n_tokens=lengths), _stream(token=tokens, share=shares), _stream(size=np.array([len(c) for c in coded], np.int64), crc32=sums)
    body = [struct.pack(_SIZES, *map(len, parts)), *parts, *coded]
    return b"".join([struct.pack(_HEADER, MAGIC, len(lengths), len(ids), len(coded), sum(map(len, body))), *body])


def run_sizes(data: memoryview) -> Iterator[int]:
    """The number of tokens in each run of a file, from the headers alone."""
    at = 0
    while at < len(data):
        _, _, tokens, _, length = struct.unpack_from(_HEADER, data, at)
        yield tokens
        at += struct.calcsize(_HEADER) + length + 1


def unpacked(data: memoryview) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The runs of a file, as ``packed`` got them."""
    at = 0
    while at < len(data):
        magic, _, tokens, blocks, _ = struct.unpack_from(_HEADER, data, at)
        if magic != MAGIC:
            raise ValueError(f"no run of token ids at byte {at}")
        at += struct.calcsize(_HEADER)
        tables = []
        sizes = struct.unpack_from(_SIZES, data, at)
        at += struct.calcsize(_SIZES)
        for size in sizes:
            tables.append(pa.ipc.open_stream(data[at : at + size]).read_all().combine_chunks())
            at += size
        documents, shares, found = tables
        coded = []
        for size in found["size"].to_pylist():
            coded.append(bytes(data[at : at + size]))
            at += size
        at += 1
        ids = decode(coded, found["crc32"].to_numpy(), shares["token"].to_numpy(), shares["share"].to_numpy(), tokens) if blocks else np.zeros(0, np.uint32)
        yield documents["doc_id"].combine_chunks(), documents["n_tokens"].to_numpy(), ids


def write(docs: DataFrame, tokenizer: str, path: str, end: int = 0) -> None:
    """Write the token ids of every text to files in ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the JSON text that defines a tokenizer of the tokenizers
    library.  Each document ends with the id ``end``; a null text has only
    that.  Null ids come first, rows that repeat an id stay side by side, and
    other columns are left out.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-size // LARGEST_FILE), min(spark.sparkContext.defaultParallelism, size // SMALLEST_FILE))

    def run(batches):
        for part in slices(batches, most=RUN_BYTES):
            found, begins = tokenize(part["text"], tokenizer)
            ids = np.insert(found, begins[1:], end)
            yield pa.RecordBatch.from_pydict({"run": [packed(part["doc_id"].combine_chunks(), np.diff(begins) + 1, ids)]})

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    # A text file takes bytes as they are and ends each row with a line feed.
    ordered.mapInArrow(run, "run binary").select(F.col("run").cast("string")).write.text(path)


def read(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` as 32-bit little-endian integers.

    ``id_type`` is the type that ``doc_id`` was written with.  A file whose
    tokens don't match their checksums makes the job fail.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("file"), "content")

    def unpack(batches):
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                start = 0
                for names, lengths, ids in unpacked(memoryview(content.as_buffer())):
                    ends = np.append(0, np.cumsum(lengths))
                    bodies = pa.BinaryArray.from_buffers(pa.binary(), len(names), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                    columns = [pa.repeat(file, len(names)), names, pa.array(start + ends[:-1]), pa.array(lengths), bodies]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array([sum(run_sizes(memoryview(c.as_buffer()))) for c in batch["content"]], pa.int64())], names=["file", "n"])

    before = F.expr("coalesce(sum(n) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    offsets = files.mapInArrow(count, "file int, n long").select("file", before.alias("before"))  # one row for each file
    found = files.mapInArrow(unpack, f"file int, doc_id {id_type}, start long, n_tokens long, ids binary")
    return found.join(offsets, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
