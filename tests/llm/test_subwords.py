"""Subword ids equal those of the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest

from orderlens.llm.subwords import WordEncoder

#: Invented strings at the edges of the fast path.
ODD = ["", None, " ", "a", "It's 12 don't! x<|endoftext|>y <|zz 'S 're", "naïve ÷ × ß ÀÉ ẞ é \x85a\xa0b c", "日本語 abc日本 x",
       "a\x1cb \x00c \x7f", "99%%%--..!! ??a1b2", "ÿÞþ ª º µ", "it''s 'll'd", "wordword" * 2000]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library(special):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), special)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("aéo THE1'.,\n<|ßñn") for _ in range(rng.randint(0, 80))) for _ in range(500)]
    for _ in range(2):  # the second time from memory
        ids, first = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[first[i]:first[i + 1]].tolist() == encoder.library.encode(text or "", add_special_tokens=False).ids, text
