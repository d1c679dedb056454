import os
import random

import numpy as np
import pytest

from enrolkit.llm.tokens import Encoder

ODD = [
    "", " ", "a", " a", "a ", "a  b", "a \n b", "a\nb", "a\n\nb c", "don't 'till we're x'all 'S it's", "\tx\ty", "one,two. Three!?four", "x <|endoftext|>  y", "<|endoftext|>",
    "É été İstanbul ΣΑΣ ß", "x y z q", "日本語 テスト。", "a\x1cb c\x85d", "👩‍👩‍👧 ok", "1234 5 6,7 x²y ½", "a\rb \r\n c", "| a | b\n| c", "_a_b c_d", "a ́b", "x." * 200,
    "so Straße, ÉTÉ. naïve-- it's' it.'s x'll. ªb cµ ÿ!'t À_ Ÿ ǅ a.b " + "Überlänge" * 40 + " end***\nNext",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_ids_equal_those_of_the_whole_text(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    pick = random.Random(4)
    signs = ["a", "The", "é", "Ö", " ", " ", " ", "\n", ".", ",", "'", "s", "t", "7", "\t", "!", "|", "́", "<|endoftext|>", " ", "_", "-"]
    texts = ODD + ["".join(pick.choice(signs) for _ in range(pick.randrange(40))) for _ in range(3000)]
    whole = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == whole
