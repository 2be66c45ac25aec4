"""SentencePiece encoding and decoding of whole text columns."""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from privwatch.llm.batches import with_columns
from privwatch.llm.bpe import MergeTable
from privwatch.llm.words import WordCache

SPACE = "▁"  # the visible space of SentencePiece vocabularies
_WORD = re.compile(r" +[^ ]*")

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes like the sentencepiece library, for byte-pair models
    with byte fallback, identity normalisation and a leading dummy space.

    No piece of such a vocabulary holds a space after another character, so a
    text's ids are those of its words.  Each distinct word is encoded once.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        names = [model.id_to_piece(i) for i in range(n)]
        self.byte_id = np.zeros(256, np.int32)
        surface: list[bytes] = []
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.byte_id[int(name[3:5], 16)] = i
                surface.append(bytes([int(name[3:5], 16)]))
            elif model.is_unknown(i):
                surface.append(" ⁇ ".encode())
            else:
                surface.append(b"" if special[i] else name.replace(SPACE, " ").encode())
        self.surface = surface
        self.dummy_space = [name.startswith(SPACE) and not odd for name, odd in zip(names, special, strict=True)]
        plain = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in name.lstrip(SPACE) for name in plain):
            raise ValueError("the model has pieces that span several words")
        self.char_id = np.full(0x110000, -1, np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                self.char_id[ord(name)] = i
        scores = -np.array([model.get_score(i) for i in range(n)])
        rank = np.unique(scores, return_inverse=True)[1]
        rows = [
            (plain[name[:k]], plain[name[k:]], rank[i], i)
            for name, i in plain.items()
            for k in range(1, len(name))
            if name[:k] in plain and name[k:] in plain
        ]
        self.table = MergeTable(*np.array(rows, np.int64).reshape(-1, 4).T, n)
        self.words = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end ids."""
        texts = [text.replace(SPACE, " ") for text in texts]  # the library does not tell them apart
        # Spaces in a row may form one piece, so texts that have them are cut before each run.
        plain = [text for text in texts if text and "  " not in text and text[0] != " "]
        found = dict(zip(plain, self.words.join(plain), strict=True)) | {"": b""}
        for text in texts:
            if text not in found:
                found[text] = b"".join(self._encode_words([w[1:] for w in _WORD.findall(" " + text)]))
        return [np.frombuffer(found[text], np.int32) for text in texts]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        code = np.frombuffer((SPACE + SPACE.join(words)).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        known = self.char_id[code]
        symbols, lengths = self.table.merge_words(np.where(known < 0, self.table.n + code, known), lengths)
        if (symbols >= self.table.n).any():
            symbols, lengths = self._as_bytes(symbols, lengths)
        ids = symbols.astype(np.int32).tobytes()
        ends = [0, *accumulate((lengths * 4).tolist())]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _as_bytes(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.table.n)
        parts = [self.byte_id[list(chr(c).encode())] for c in (symbols[odd] - self.table.n).tolist()]
        size = np.ones(len(symbols), np.int64)
        size[odd] = [len(p) for p in parts]
        out = np.repeat(symbols, size)
        out[np.repeat(symbols >= self.table.n, size)] = np.concatenate(parts)
        word = np.repeat(np.arange(len(lengths)), lengths)
        return out, np.bincount(word, size, len(lengths)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; invalid bytes become U+FFFD."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return (raw[1:] if len(ids) and self.dummy_space[ids[0]] else raw).decode("utf-8", "one_mark_per_byte")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec per Python process."""
    return PieceCodec(model_file)


def encode_pieces(df: DataFrame, model_file: str, column: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text those ids give back).

    Null text counts as empty: no ids and an empty string.  Rows keep their
    other columns; existing ``ids`` and ``decoded`` columns are replaced.
    ``model_file`` must be readable on every executor.
    """
    fields = [StructField("ids", ArrayType(IntegerType(), False)), StructField("decoded", StringType())]

    def make():
        own = codec(model_file)

        def run(texts: list[str]) -> list[pa.Array]:
            ids = own.encode(texts)
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            lists = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), values, type=pa.list_(pa.field("element", pa.int32(), nullable=False))
            )
            return [lists, pa.array([own.decode(x) for x in ids], pa.string())]

        return run

    return with_columns(df, column, fields, make)
