"""Encoding and decoding equal the sentencepiece library's."""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from corpora import corpus, frame
from profitlens.llm.piece_encoding import PieceCodec, encode_documents
from profitlens.llm.vocabulary import vocabulary_file

ODD = [None, "", " ", "   ", " a  b\n c\t", "漢字 😀 x\x02", "trail  ", "é\r\n\n  x", "▁a ▁ b", "a" * 500,
       " " * 37 + "x", "<s> </s> <0x0A>", "\x00a", "The quick brown foxes' internationalisation."]


def test_equals_library(spark):
    library = SentencePieceProcessor(model_proto=vocabulary_file("piece_bpe_32k.model"))
    for texts in (ODD, [*ODD, "with \x01 inside"], [t for _, t in corpus()]):
        rows = list(enumerate(texts))
        got = {r["doc_id"]: r for r in encode_documents(frame(spark, rows)).collect()}
        for i, t in rows:
            want = [library.bos_id(), *library.encode(t or ""), library.eos_id()]
            assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want, t
            assert got[i]["decoded"] == library.decode(want)
    assert encode_documents(frame(spark, [])).count() == 0


def test_marks_make_no_new_words():
    codec = PieceCodec(vocabulary_file("piece_bpe_32k.model"))
    codec.encode(pa.array(["word, word. word\nword"]))
    assert set(codec.known) == {" word", ",", ".", "\n", "word"}
