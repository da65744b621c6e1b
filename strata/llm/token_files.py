"""Token ids of a whole collection as flat files that can be memory-mapped.

Documents are stored in the order of their ids, in three files for each partition:

- ``.ids``: the token ids, unsigned little-endian integers of 16 or 32 bits;
- ``.offsets``: where each document begins in it, and where the last one ends,
  unsigned little-endian integers of 64 bits, counted in ids;
- ``.docs``: the documents' ids, an Arrow file.

An index has a row for each partition: the files' name, how many ids and documents
they hold, and how many ids and documents come before them in the whole collection.
So any document, or any window of the whole stream of ids, is found without a scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.bpe import encoder, read_spec
from strata.llm.byte_level import ByteLevelEncoder
from strata.llm.parts import groups

INDEX = T.StructType([T.StructField(name, kind) for name, kind in (
    ("path", T.StringType()), ("id_bits", T.IntegerType()), ("first_doc", T.LongType()), ("docs", T.LongType()),
    ("first_token", T.LongType()), ("tokens", T.LongType()))])
#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 16_000_000
#: Documents are read back in groups of about this many ids.
READ_TOKENS = 2_000_000


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_token: int = 0) -> DataFrame:
    """Encode ``text`` of all documents into files in ``folder`` and return their index.

    ``end_token`` follows each text's ids; a NULL text has only that.  Documents are
    ordered by ``doc_id``, NULL first, and rows that share one by a hash of their
    text; repeated rows are all stored.  ``folder`` must be shared by all machines.
    Each attempt of a task writes files of its own, so a task that runs again
    harms nothing; files that the index doesn't name are left from failed attempts.
    """
    spec = read_spec(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(ByteLevelEncoder, spec)
        kind = np.dtype("<u2" if max(words.size - 1, end_token) < 1 << 16 else "<u4")
        store, top = open_folder(folder)
        store.create_dir(top)
        part = TaskContext.get().partitionId()
        path = f"{top}/part-{part:05}-{uuid.uuid4().hex}"
        size = count = 0
        first = next(batches, None)
        if first is None:
            return
        with store.open_output_stream(f"{path}.ids") as ids_file, store.open_output_stream(f"{path}.offsets") as offsets, \
                store.open_output_stream(f"{path}.docs") as names, \
                pa.ipc.new_file(names, pa.schema([("doc_id", first.column(0).type)])) as doc_ids:
            offsets.write(np.zeros(1, "<u8"))
            batch = first
            while batch is not None:
                doc_ids.write_batch(pa.record_batch([batch.column(0)], ["doc_id"]))
                for _, texts in groups(batch.column(1).fill_null("").cast(pa.binary()), GROUP_BYTES):
                    ids, counts = words.encode(texts.cast(pa.string()))
                    ends = np.cumsum(counts)
                    ids_file.write(np.insert(ids.astype(kind), ends, end_token))
                    ends += np.arange(1, len(ends) + 1)
                    offsets.write((ends + size).astype("<u8"))
                    size += int(ends[-1])
                count += batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path.removeprefix(top), "id_bits": 8 * kind.itemsize,
                                           "docs": count, "tokens": size}])

    order = ["doc_id", F.xxhash64("text")]
    written = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(write, "part long, path string, id_bits long, docs long, tokens long")
               .collect())  # a row for each partition
    written.sort(key=lambda row: row["part"])
    before = [(0, 0), *accumulate(((row["docs"], row["tokens"]) for row in written), lambda a, b: (a[0] + b[0], a[1] + b[1]))]
    return docs.sparkSession.createDataFrame(
        [(folder + row["path"], row["id_bits"], d, row["docs"], t, row["tokens"]) for row, (d, t) in zip(written, before)],
        INDEX)


class TokenFile:
    """One partition's files, mapped into memory where the file system is local."""

    def __init__(self, path: str, id_bits: int):
        self.store, self.path = open_folder(path)
        self.kind = np.dtype(f"<u{id_bits // 8}")
        self.ids = self._open("ids")
        self.offsets = np.frombuffer(self._open("offsets").read_buffer(), "<u8").astype(np.int64)

    def _open(self, name: str) -> pa.NativeFile:
        path = f"{self.path}.{name}"
        return pa.memory_map(path) if isinstance(self.store, fs.LocalFileSystem) else self.store.open_input_file(path)

    def doc_ids(self) -> pa.Array:
        return pa.ipc.open_file(self._open("docs")).read_all().column(0).combine_chunks()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop`` of this partition."""
        self.ids.seek(start * self.kind.itemsize)
        return np.frombuffer(self.ids.read_buffer((stop - start) * self.kind.itemsize), self.kind)


def read_tokens(index: DataFrame, doc_id: T.DataType = T.LongType()) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in the collection),
    ``n_tokens`` and ``tokens``, its ids as little-endian 32-bit integers."""
    schema = T.StructType([T.StructField("doc_id", doc_id), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                file = TokenFile(part["path"], part["id_bits"])
                names, ends, first = file.doc_ids(), file.offsets, 0
                while first < part["docs"]:
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + READ_TOKENS, side="right")) - 1)
                    ids = file.tokens(ends[first], ends[last]).astype("<u4")
                    own = ends[first:last + 1] - ends[first]
                    yield pa.RecordBatch.from_arrays([
                        names.slice(first, last - first), pa.array(ends[first:last] + part["first_token"]),
                        pa.array(np.diff(own)),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((4 * own).astype(np.int32)),
                                                                         pa.py_buffer(ids)])], schema.names)
                    first = last

    parts = index.count()
    return index.repartitionByRange(max(1, parts), "first_doc").mapInArrow(read, schema)
