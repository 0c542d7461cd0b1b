"""How the piece operators cut words, compared with the model's own library."""

import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from nearcopy.llm import pieces, sentence_pieces, token_counts

COMMON = ("the house and international agreement because government people information would should different through "
          "company development language model training data").split()


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces.default_model())


def encoded(texts):
    ids, ends = sentence_pieces.Encoder(pieces.load_pieces()).encode(texts)
    return [ids[lo:hi].tolist() for lo, hi in zip(ends, ends[1:])]


def test_common_words_are_one_piece(library):
    assert encoded(COMMON) == [[library.piece_to_id(f"▁{word}")] for word in COMMON]


def test_length_of_texts_is_near_that_of_the_library_which_decodes_them(library, data_root):
    texts = list(filter(None, pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist()))
    ids = encoded(texts)
    assert library.decode(ids) == texts
    assert abs(sum(map(len, ids)) / sum(map(len, library.encode(texts))) - 1) < 0.02


def test_long_words_are_cut_like_short_ones():
    table = pieces.load_pieces()
    letters = np.random.default_rng(0).choice(list("thearingsoTHE01é中▁\0"), 70_000)  # made up: no spaces in it
    words = ["".join(letters[:size]) for size in (65, 700, 70_000)] + ["中" * 100]
    ids, counts = pieces.segment_long(words, table)
    for word, got in zip(words, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == sentence_pieces._viterbi(pieces.code_points([word])[:, None], table)[0].tolist()
    counted = token_counts.count_pieces(words, table)
    assert [counted[word] for word in words] == sentence_pieces.encode_words(words, table)[1].tolist()


def test_text_without_spaces_is_not_slow():
    letters = np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789"), 140_000)
    start = time.monotonic()
    encoded(["".join(letters)])
    assert time.monotonic() - start < 10  # 0.5 s alone; position by position in NumPy it takes over 30 s
