"""SentencePiece coding, packing and record files against the libraries themselves."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from privwatch.llm.packing import pack, plan_sequences, token_pieces
from privwatch.llm.pieces import PieceCodec, encode_pieces
from privwatch.llm.token_files import RecordFile, frame, read_token_files, unframe, write_token_files
from privwatch.llm.vocab import WordTokenizer
from privwatch.runtime import scratch_folder

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTES, WORDS = (os.path.join(FOLDER, n) for n in ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", " ", "  ", "the", " of", "\n", "\t", "é", "ﬁ", "漢字", "▁", "!", "12", "😀", "'s", "<s>", "<|endoftext|>", "\x00", "\x1c", "\xa0", "İ", ",", " " * 17]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    r = random.Random(3)
    made = ["".join(r.choices(PARTS, k=r.randint(0, 30))) for _ in range(3000)]
    return [*made, "", " ", "a" * 3000, " " * 2500, "".join(r.choices("abcdefgh", k=2500))]


def test_pieces_equal_the_library(texts):
    own, library = PieceCodec(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = library.encode(texts)
    got = own.encode(texts)
    assert [g.tolist() for g in got] == expected
    assert [own.decode(g) for g in got] == library.decode(expected)


def test_decoding_any_ids_equals_the_library():
    own, library, r = PieceCodec(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES), random.Random(4)
    for _ in range(500):
        ids = r.choices([*range(3, 270), 0, 28705, 5000], k=r.randint(0, 8))
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids)


@pytest.mark.parametrize("file", [BYTES, WORDS])
def test_word_by_word_ids_equal_whole_text_ids(texts, file):
    whole = Tokenizer.from_file(file)
    marks = [t.content for t in whole.get_added_tokens_decoder().values()][:6]
    texts = texts + [f"a {m} b" for m in marks] + [f"{m}x{m}" for m in marks] + marks
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, np.uint32).tolist() for x in WordTokenizer(file).encode(texts)] == expected


@pytest.mark.parametrize("count", [0, 1, 7, 3000, 200_000])
def test_plans_place_every_document_without_gaps(count):
    lengths = np.random.default_rng(count).integers(1, 2049, count)
    histogram = np.bincount(lengths, minlength=2049)
    length, places, first, offset = plan_sequences(histogram)
    assert (np.bincount(length, places, 2049) == histogram).all()
    filled: dict[int, list[tuple[int, int]]] = {}
    for n, k, s, o in zip(length[:2000], places, first, offset, strict=False):
        filled.setdefault(int(s), []).append((int(o), int(n)))
        assert o + n <= 2048 and k > 0
    if count >= 3000:
        assert (first + places).max() <= 1.01 * max(lengths.sum() / 2048, (lengths > 1024).sum()) + 1


def test_packed_documents_keep_their_tokens(spark):
    rows = [(1, "one two " * 900, "x"), (1, "one two " * 900, "x"), (2, None, "y"), (None, "", "y"), (3, "word " * 5000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")  # "length" clashes with a new column
    pieces = token_pieces(df, BYTES, end_id=0)
    out = pack(pieces).collect()
    whole = Tokenizer.from_file(BYTES)
    assert sum(r.length for r in out) == sum(len(whole.encode(t or "").ids) + 1 for _, t, _ in rows)
    for r in out:
        assert len(r.ids) == 4 * r.length and (r.length == 2048 or r.piece == 0)
    for sequence in {r.sequence_id for r in out}:
        at = 0
        for r in sorted((r for r in out if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert pack(pieces.limit(0)).count() == 0


def test_record_files_round_trip_and_tell_damage(spark):
    rows = [(5, "five"), (None, "no key"), (2, None), (5, "again five"), (9, "x " * 20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    folder = scratch_folder(spark, "records")
    files = write_token_files(df, folder, WORDS, end_id=1)
    back = read_token_files(spark, folder, files).orderBy("start").collect()
    assert [r.key for r in back] == [None, 2, 5, 5, 9]
    at = 0
    for r in back:
        assert r.start == at and np.frombuffer(r.ids, np.uint32)[-1] == 1
        at += len(r.ids) // 4
    name = files.first().file
    one = RecordFile(folder, name)
    assert one[len(one) - 1][1].tolist() == [*one.read()][-1][1].tolist()
    record = bytearray(frame(3, np.arange(5), 2))
    assert unframe(bytes(record))[1].tolist() == [0, 1, 2, 3, 4]
    record[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        unframe(bytes(record))
    empty = scratch_folder(spark, "records")
    assert read_token_files(spark, empty, write_token_files(df.limit(0), empty, WORDS, end_id=1)).count() == 0


def test_coded_columns_replace_clashing_ones(spark):
    df = spark.createDataFrame([("a b", 1), (None, 2)], "text string, ids int")
    assert encode_pieces(df, PIECES).select("text", F.size("ids").alias("n"), "decoded").collect() == [("a b", 2, "a b"), (None, 0, "")]
