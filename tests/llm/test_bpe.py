import os
import random

import pytest
from tokenizers import Tokenizer

from enrolkit.llm.bpe import Bpe

ODD = [
    "", " ", "A  b\n", "don't 'TILL x'all it's", "x <|endoftext|>  y<|startoftext|>", "É été é İstanbul ΣΑΣ ß ǅ", "x y z\x1cq\x85r",
    "日本語 テスト。", "👩‍👩‍👧 ok", "12 5,7 x²y ½ Ⅷ", "a" * 3000, "ab!?" * 500, "́x",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library_s(path):
    coder, library = Bpe(path), Tokenizer.from_file(path)
    pick = random.Random(2)
    signs = ["a", "n", "T", "he", "é", "Ω", " ", " ", "\n", ".", "'", "s", "7", "́", "<|endoftext|>", "ing", "世"]
    texts = ODD + ["".join(pick.choice(signs) for _ in range(pick.randrange(40))) for _ in range(3000)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert coder.encode(text) == want.ids, text
        assert coder.decode(want.ids) == library.decode(want.ids, skip_special_tokens=False)
