"""Byte-pair encoding against the tokenizers library, on texts made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from poststream.llm import merge_tokens

PIECES = [
    "a", "aa", "the", "in", "haha", "ooo", "'s", "'", "é", "é", "Σ", "ΑΣ", "İ", "ß", "ﬁ", "日本語", "각", "😀", "٣", "½", "0", "12", "\x00", "\x1c", "\x85",
    "\xa0", "᠎", "​", "﻿", " ", " ", "\n", ".", "..", "---", "_", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>",
]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(7)
    mixed = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    letters = ["".join(rng.choice("aeinrstohl") for _ in range(rng.randint(1, 30))) for _ in range(4000)]
    runs = [rng.choice("aho=.-") * rng.randint(1, 70) + "h" * rng.randint(0, 9) for _ in range(1000)]
    long = ["a" * 100_000, "".join(rng.choice("abcdefgh日本語") for _ in range(100_000)), "one Word more, " * 20_000]
    return [None, "", "  \n ", *mixed, *letters, *runs, *long]


def test_tokens_and_decoded_texts_equal_the_library(spark, file):
    own, library = texts(), Tokenizer.from_file(file)
    df = spark.createDataFrame([(i, t, "replaced", "kept") for i, t in enumerate(own)], "doc_id long, text string, ids string, note string")
    got = merge_tokens.decode(merge_tokens.encode(df.repartition(4), file), file).collect()
    assert len(got) == len(own)
    for r in got:
        want = library.encode(own[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want, repr(own[r.doc_id][:80])
        assert r.decoded == library.decode(want, skip_special_tokens=False)
        assert r.note == "kept"


def test_decoding_passes_over_unknown_ids(spark, file):
    library = Tokenizer.from_file(file)
    lists = [[320, -1, 10**6, 1125], [10**6], [], None, [49407, None, 320]]
    df = spark.createDataFrame(list(enumerate(lists)), "id long, ids array<int>").coalesce(1)
    got = [r.decoded for r in merge_tokens.decode(df, file).orderBy("id").collect()]
    known = [[i for i in own or [] if i is not None and 0 <= i < 49408] for own in lists]
    assert got == [library.decode(own, skip_special_tokens=False) for own in known]
    assert merge_tokens.encode(df.select("id").limit(0).selectExpr("id", "'' AS text"), file).count() == 0
