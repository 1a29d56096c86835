"""SentencePiece encoding and decoding with an Aho-Corasick automaton and one Viterbi pass.

The automaton holds every piece of a vocabulary. Reading a word once, it
reports at each position all pieces that end there (the longest, then the
shorter ones its output links lead to), and each relaxes the best score up to
that position. Following the best pieces back gives the ids.

No piece continues past a space that follows a visible character, so words
are independent and each distinct word is worked out once per worker. A
character that no piece covers becomes byte pieces, one per UTF-8 byte, so
every text decodes to exactly itself.

The vocabulary file was made by merging pairs: its scores are merge ranks,
which do not add up along a path. A piece of rank r therefore counts as a
word of a Zipf distribution, with log-probability -log(r + 2).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estatelens.session import ship_library

SPACE_MARK = "▁"  # how a vocabulary writes a space
# Words a worker keeps the ids of. Rare words fill any memory, so it need only be large enough for the common ones.
REMEMBERED_WORDS = 100_000
_CHUNK = re.compile(r" *[^ ]+| +")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def read_vocabulary(model_file: str) -> list[tuple[str, float | None]]:
    """(piece, log-probability) by id; None for control pieces, which never stand for text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), None if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
             else -math.log(2 - model.get_score(i))) for i in range(model.vocab_size())]


class PieceCodec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float | None]]) -> None:
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        self._byte_ids = [0] * 256
        self._bytes = [b""] * len(vocabulary)
        self._single: set[str] = set()
        for i, (piece, score) in enumerate(vocabulary):
            if score is None:
                continue
            if match := _BYTE_PIECE.fullmatch(piece):
                self._byte_ids[int(match[1], 16)] = i
                self._bytes[i] = bytes([int(match[1], 16)])
                continue
            text = piece.replace(SPACE_MARK, " ")
            self._bytes[i] = text.encode()
            self._automaton.add_word(text, (i, len(text), score))
            if len(text) == 1:
                self._single.add(text)
        self._automaton.make_automaton()
        self._byte_score = -10.0 - math.log(len(vocabulary) + 2)
        self._words: dict[str, bytes] = {}

    def _best_path(self, text: str) -> bytes:
        """The ids of one chunk: the pieces of the highest total score."""
        best = [0.0] + [-math.inf] * len(text)
        back: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)  # where the last piece starts, and its id
        gaps = [i for i, c in enumerate(text) if c not in self._single]
        gaps.append(len(text))
        gap = 0
        for end, (piece, length, score) in self._automaton.iter(text):
            while gaps[gap] < end:
                self._relax_bytes(text, gaps[gap], best, back)
                gap += 1
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1] = total
                back[end + 1] = (end + 1 - length, piece)
        for at in gaps[gap:-1]:
            self._relax_bytes(text, at, best, back)
        ids: list[int] = []
        at = len(text)
        while at:
            start, piece = back[at]
            ids.extend([piece] if piece >= 0 else [self._byte_ids[b] for b in reversed(text[start:at].encode())])
            at = start
        return np.array(ids[::-1], dtype="<i4").tobytes()

    def _relax_bytes(self, text: str, at: int, best: list[float], back: list[tuple[int, int]]) -> None:
        total = best[at] + self._byte_score * len(text[at].encode())
        if total > best[at + 1]:
            best[at + 1] = total
            back[at + 1] = (at, -1)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers. A space is put before the text; an empty text has no ids."""
        if not text:
            return b""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        if "  " in text or text[0] == " " or text[-1] == " ":
            chunks = _CHUNK.findall(" " + text)
        else:
            chunks = text.split(" ")
            # One leading space goes without saying: "word" stands for " word" in the memory.
            known = self._words
            for word in {w for w in chunks if w not in known}:
                known[word] = self._best_path(" " + word)
            return b"".join(map(known.__getitem__, chunks))
        return b"".join(map(self._best_path, chunks))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids`` as ``encode`` returns them; broken UTF-8 becomes replacement characters."""
        parts = map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<i4").tolist())
        return b"".join(parts).decode(errors="replace").removeprefix(" ")


_CODECS: dict[int, PieceCodec] = {}


def _codec(vocabulary: list[tuple[str, float | None]]) -> PieceCodec:
    key = hash(tuple(vocabulary))
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(vocabulary)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, decodes) of every document of ``docs`` (doc_id, text).

    decodes tells whether the ids give back the exact text. A null text has
    null ids, no tokens and a null ``decodes``; an empty one an empty list.
    """
    ship_library(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column("text").to_pylist()
                data = [codec.encode(t or "") for t in texts]
                sizes = [len(d) // 4 for d in data]
                missing = pa.array([t is None for t in texts], pa.bool_())
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(data), dtype="<i4"), pa.int32()), mask=missing)
                exact = [None if t is None else codec.decode(d) == t for t, d in zip(texts, data)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), ids,
                                                  pa.array(exact, pa.bool_())],
                                                 names=["doc_id", "n_tokens", "token_ids", "decodes"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>, decodes boolean")
