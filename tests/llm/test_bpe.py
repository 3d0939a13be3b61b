import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.bpe import ForcedBoundaryEncoder, Fragments, encode_texts
from tests.llm.rows import by_id, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    "Hello world", " two  spaces   three\n\n\nlines\t\tand tabs \r\n", "it's we'll I'VE ''s 'll'll", "café привет 世界 \U0001f600\U0001f600",
    "a\xa0 b\xa0\n c 　 d\x1f e\x85 f", "<|endoftext|>", "x <|endoftext|>  <|endoftext|> y<|endoftext", None, "", " ", "   ", "\n", "1234567 3.14 abc123def", "!!! *** $$$ ||||   ​",
    "a" * 50_000, "ab1" * 20_000, "世" * 9000, " " * 3000 + "x", "ab " * 20_000, "\x00\x01 \x7f", "the\x0bvertical\x0cfeed  \x0b x",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_equals_the_library(spark, library):
    found = by_id(encode_texts(documents(spark, TEXTS), PATH))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].n_tokens) == (ids, len(ids)), repr(text)[:60]
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("long_space", [2, 100_000])
def test_random_texts(library, long_space):
    encoder = ForcedBoundaryEncoder(open(PATH, encoding="utf-8").read(), long_space=long_space)
    rng = random.Random(2)
    letters = "  \n\t\r\x0b\x1c\x1f\x85\xa0 aabcdeSst'lv019.,!*éßж世\U0001f600́"
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_short_texts_are_cut_and_share_their_fragments(library):
    encoder = ForcedBoundaryEncoder(open(PATH, encoding="utf-8").read())
    known = Fragments(encoder.model)
    for text in ("one two one", "two one two", "one,two 3 one"):
        assert encoder.encode(text, known).tolist() == library.encode(text, add_special_tokens=False).ids
    assert {b"one", b" two", b" one", b"two"} <= known.keys() and len(known) < 9


def test_decoding_can_be_left_out(spark):
    rows = encode_texts(documents(spark, TEXTS), PATH, decode=False).collect()
    assert {r.decoded for r in rows} == {None} and sum(r.n_tokens for r in rows) == sum(len(r.ids) for r in rows) > 0


def test_very_long_white_space(library):
    encoder = ForcedBoundaryEncoder(open(PATH, encoding="utf-8").read())
    for text in ("a" + " " * 2_000_000 + "word", "\n" * 2_000_000):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_clashing_columns_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]).withColumn("ids", F.lit("own"))
    assert sorted((r.doc_id or 0, r.n_tokens) for r in encode_texts(docs, PATH).collect()) == [(0, 1), (1, 2), (1, 2)]
    assert encode_texts(docs.limit(0), PATH).count() == 0
