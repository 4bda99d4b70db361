"""The agenda encoder against the sentencepiece library on odd and random texts."""

import os
import random
from array import array

import pytest
from sentencepiece import SentencePieceProcessor

from propgrid.llm import piece_bpe
from propgrid.llm.piece_bpe import PieceEncoder, encode_pieces

TEXTS = ["", " ", "a ", "  two  spaces  ", "a\tb\r\n\n c", "\x00", "▁ ▁▁x", "<s> <0x0A> </s>", "Größe, naïve; ﬁ 😀　中文",
         "word." * 50, "x" * 3000, " " * 3000, "http://a.b/c?d=1&e=2"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark, docs_of, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("aeinrst  .,-'é\n1", k=rng.randint(1, 200))) for _ in range(200)]
    rows = {r.doc_id: r for r in encode_pieces(docs_of(*enumerate(texts), (900, None)), model_path).collect()}
    for i, text in [*enumerate(texts), (900, "")]:
        ids = array("I", rows[i].ids).tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True) and rows[i].decoded == library.decode(ids)


def test_long_texts_are_encoded_in_chunks(model_path, monkeypatch):
    monkeypatch.setattr(piece_bpe, "CHUNK", 50)
    monkeypatch.setattr(piece_bpe, "CACHED_WORDS", 20)  # forgets words again and again
    encoder, rng = PieceEncoder(model_path), random.Random(6)
    text = " ".join("".join(rng.choices("abcd  ", k=rng.randint(0, 9))) for _ in range(3000))
    assert array("I", encoder.encode([text])[0]).tolist() == encoder.library.encode(text)


def test_a_different_result_is_refused(model_path):
    encoder = PieceEncoder(model_path)
    encoder.pair_ranks[:-1] = encoder.pair_ranks[-2::-1].copy()  # wrong order of merges, made up for the test
    with pytest.raises(ValueError, match="differently"):
        encoder.encode(["then thousands of withered things"])
