"""Token ids in seekable files: encode documents, write them in doc_id order, read any of them back.

A file is a run of zstandard frames, one per document, holding its ids as
little-endian unsigned 32-bit integers. Two skippable frames end the file:
the doc_ids in frame order, and a seek table in zstandard's seekable format
(compressed size, plain size and checksum of every frame). A reader loads the
two tables, then fetches and decompresses only the frames it was asked for,
while any ordinary zstandard tool still reads the file from start to end.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import stored
from estatelens.session import fresh_dir, ship_library

# Magic numbers of skippable frames and of the seekable format's footer.
DOC_IDS_MAGIC = 0x184D2A5D
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEK_FOOTER_MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
# Encoded words that a worker remembers; the memory is cleared when full.
REMEMBERED_WORDS = 1_000_000


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(out, documents: Iterable[tuple[int, bytes]]) -> None:
    """Write (doc_id, ids as bytes) pairs to the binary stream ``out`` in the given order."""
    packer = zstandard.ZstdCompressor(level=1)
    doc_ids, entries = [], []
    for doc_id, data in documents:
        frame = packer.compress(data)
        out.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(data), _checksum(data)))
    ids = np.array(doc_ids, dtype="<i8").tobytes()
    out.write(struct.pack("<II", DOC_IDS_MAGIC, len(ids)) + ids)
    table = np.array(entries, dtype=ENTRY).tobytes()
    out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + 9) + table)
    out.write(struct.pack("<IBI", len(entries), 1 << 7, SEEK_FOOTER_MAGIC))


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids as bytes) of the wanted documents, or of all, from a seekable binary stream."""
    end = source.seek(0, 2)
    source.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_FOOTER_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    tables = end - 9 - count * ENTRY.itemsize - 8 - count * 8
    source.seek(tables)
    doc_ids = np.frombuffer(source.read(count * 8), dtype="<i8")
    source.seek(8, 1)
    entries = np.frombuffer(source.read(count * ENTRY.itemsize), dtype=ENTRY)
    starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
    unpacker = zstandard.ZstdDecompressor()
    for i, doc_id in enumerate(doc_ids.tolist()):
        if wanted is not None and doc_id not in wanted:
            continue
        source.seek(int(starts[i]))
        data = unpacker.decompress(source.read(int(entries["packed"][i])), max_output_size=int(entries["plain"][i]))
        if _checksum(data) != entries["checksum"][i]:
            raise ValueError(f"document {doc_id} is damaged: its checksum differs")
        yield doc_id, data


class WordwiseEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer cuts a text before every space that follows a visible
    character, so the ids of a text are those of its space-led words, one
    after the other. A text where white space meets a space is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._led_by_space = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for piece, token in self._tokenizer.get_vocab().items():
            self._led_by_space[token] = piece.startswith("Ġ")  # the byte-level name of a space
        self._words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        # The fast variant leaves out the places of the tokens in the text.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(" " + " ".join(words))
        cuts = (np.flatnonzero(self._led_by_space[ids]) * 4).tolist()
        if len(cuts) != len(words):
            self._words.update((w, self._whole(" " + w)) for w in words)
            return
        data = ids.tobytes()
        self._words.update(zip(words, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        known = self._words
        whole = [bool(_SPACE_AFTER_SPACE.search(t)) or t[-1:].isspace() for t in texts]
        split = [None if alone else t.split(" ") for t, alone in zip(texts, whole)]
        unknown = set().union(*(words[1:] for words in split if words)).difference(known)
        if unknown:
            self._learn(list(unknown))
        out = []
        for text, words in zip(texts, split):
            if words is None:
                out.append(self._whole(text))
                continue
            # The first word has no space before it; a leading space marks it in the memory, where no word has one.
            first = " " + words[0]
            if first not in known:
                known[first] = self._whole(words[0])
            words[0] = first
            out.append(b"".join(map(known.__getitem__, words)))
        return out


_SPACE_AFTER_SPACE = re.compile(r"\s ")
_ENCODERS: dict[str, WordwiseEncoder] = {}


def _encoder(definition: str) -> WordwiseEncoder:
    key = xxhash.xxh3_128_hexdigest(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordwiseEncoder(definition)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files; return their manifest.

    A null text is an empty one; every document ends with ``end_id``. The
    manifest has a row per file: path, first_doc_id, n_documents, n_tokens.
    Files hold ascending, disjoint doc_id ranges. A repeated task writes a
    new file, and only files of the manifest count. An empty table has no files.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    folder = fresh_dir(spark, "token-files")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        seen = {"first": None, "documents": 0, "tokens": 0}

        def documents() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    texts = [t or "" for t in part.column("text").to_pylist()]
                    for doc_id, data in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                        seen["first"] = doc_id if seen["first"] is None else seen["first"]
                        seen["documents"] += 1
                        seen["tokens"] += len(data) // 4 + 1
                        yield doc_id, data + end

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{path}/{name}") as out:
            write_frames(out, documents())
        if seen["documents"]:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_doc_id": [seen["first"]],
                                              "n_documents": [seen["documents"]], "n_tokens": [seen["tokens"]]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, first_doc_id long, n_documents long, n_tokens long"),
                  "token-manifest")


def token_digests(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the token files.

    start counts the ids of all documents before it; ids_crc32 is the
    unsigned CRC-32 of the document's ids as they are stored.
    """
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                store, path = fs.FileSystem.from_uri(file)
                rows: dict[str, list[int]] = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
                with store.open_input_file(path) as source:
                    for doc_id, data in read_frames(source):
                        for name, value in zip(rows, (doc_id, start, len(data) // 4, zlib.crc32(data))):
                            rows[name].append(value)
                        start += len(data) // 4
                yield pa.RecordBatch.from_pydict(rows)

    return files.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
