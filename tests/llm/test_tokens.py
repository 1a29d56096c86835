"""Token ids: exact round trips, and files that give back single documents."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest

from estatelens.llm.pieces import PieceCodec, encode_documents, read_vocabulary
from estatelens.llm.token_store import read_frames, token_digests, write_frames, write_token_files
from frames_of_text import documents, prose

TEXTS = {5: "Plain words, and more words.", 1: None, 2: "", 8: "  two  spaces \n\n and\ttabs ", 9: "ü ▁ 日本 🙂 a\x00b",
         3: "<|endoftext|> inside", 4: "x" * 5000, 6: prose(1, 3000), 7: "Plain words, and more words.", 10: " "}


def test_pieces_decode_to_the_exact_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = {r["doc_id"]: r for r in encode_documents(documents(spark, TEXTS), model).collect()}
    assert set(rows) == set(TEXTS)
    assert all(rows[i]["decodes"] == (None if t is None else True) for i, t in TEXTS.items())
    assert rows[1]["token_ids"] is None and rows[2]["token_ids"] == [] and rows[5]["token_ids"] == rows[7]["token_ids"]
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model)
    assert library.decode(rows[5]["token_ids"]) == TEXTS[5]


def test_pieces_take_the_path_of_the_highest_score():
    codec = PieceCodec([("<unk>", None), (" ", -5.0), ("▁a", -3.0), ("a", -4.0), ("b", -4.0), ("ab", -5.0), ("▁ab", -9.0),
                        *((f"<0x{b:02X}>", -99.0) for b in range(256))])
    assert np.frombuffer(codec.encode("ab"), "<i4").tolist() == [2, 4]
    assert np.frombuffer(codec.encode("aab"), "<i4").tolist() == [2, 5]
    assert codec.decode(codec.encode("a\né")) == "a\né"


def test_vocabulary_words_end_before_a_space():
    pieces = [p for p, s in read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")) if s]
    assert not [p for p in pieces if "▁" in p.lstrip("▁")]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    manifest = write_token_files(documents(spark, TEXTS), file)
    start, expected = 0, []
    for i in sorted(TEXTS):
        ids = [*plain.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_digests(manifest).collect())) == expected
    assert token_digests(write_token_files(documents(spark, TEXTS).limit(0), file)).count() == 0


def test_single_documents_are_read_and_checked():
    data = {i: np.arange(i, dtype="<u4").tobytes() for i in (3, 0, 500)}
    out = io.BytesIO()
    write_frames(out, data.items())
    assert dict(read_frames(io.BytesIO(out.getvalue()))) == data
    assert dict(read_frames(io.BytesIO(out.getvalue()), {500})) == {500: data[500]}
    broken = bytearray(out.getvalue())
    broken[-30] ^= 1  # made up: one wrong bit in the seek table
    with pytest.raises(Exception):
        list(read_frames(io.BytesIO(bytes(broken))))
