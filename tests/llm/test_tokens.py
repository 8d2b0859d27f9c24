"""Word-by-word encoding gives the ids that the tokenizers library gives for whole texts."""

import random

import pytest
from tokenizers import Tokenizer

from taxilake.llm.common import tokenizer_file
from taxilake.llm.tokens import encoder, pack_ids

# Made-up texts: letters, contractions, blanks and signs in any order.
LATIN = list("abXYstdrelvmSTD  \n\t.,!%_09²½éÉñßµ\xa0\x85\x1c-") + ["'"] * 4
ANY = [*LATIN, "İ", "ı", "Σ", "ς", "中", "́", "​", "ŉ", "ǅ"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("letters", [LATIN, ANY])
def test_ids_equal_those_of_whole_texts(name, letters):
    draw = random.Random(7)
    texts = ["", " ", "It's 'sword, isn't it?", *("".join(draw.choices(letters, k=draw.randrange(16))) for _ in range(8000))]
    whole = Tokenizer.from_file(tokenizer_file(name))
    found = encoder(tokenizer_file(name))
    for text in texts:
        assert found.encode(text) == pack_ids(whole.encode(text, add_special_tokens=False).ids), repr(text)
