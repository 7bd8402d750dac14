import os
import random

import pytest
from tokenizers import Tokenizer

from quanta.llm import tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer file")


def odd_texts():
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\x1c", "don't", "12", ",", "é", "　", "<|endoftext|>", "!!", "\t", "a b", "."]
    return ["", " ", "plain text", "x" * 3000] + ["".join(rng.choice(parts) for _ in range(n)) for n in (9, 400, 4000)]


def test_cut_texts_have_the_same_tokens():
    tokenizer = Tokenizer.from_file(FILE)
    for text in odd_texts():
        cut = list(tokens.pieces(text, 50))
        assert "".join(cut) == text
        assert sum(len(tokenizer.encode(x, add_special_tokens=False)) for x in cut) == len(
            tokenizer.encode(text, add_special_tokens=False))


def test_counts_match_single_encoding(spark):
    tokenizer = Tokenizer.from_file(FILE)
    texts = dict(enumerate(odd_texts())) | {50: None}
    rows = [(i, t, "x") for i, t in texts.items()] + [(0, "", "x"), (None, "no id", "x")]
    got = tokens.token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), FILE).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 512)


def test_empty_table(spark):
    assert tokens.token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
