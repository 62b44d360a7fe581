import os
import random

from tokenizers import Tokenizer

from pulsegrid.llm.tokens import encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizers_library():
    rng = random.Random(5)
    parts = ["<|endoftext|>", " ", "  ", "\n", "\t", "\x1c", "\x85", "a", " The", "'s", "'", "12", "é", "　", "漢字", ".", "!!", "<|", "x" * 50, "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["a" + " " * 1_200_000 + "b", "a" + " \n" * 600_000, "é" * 100_000]
    tokenizer = Tokenizer.from_file(PATH)
    for plain in (False, True):
        tokenizer.encode_special_tokens = plain
        for text, ids in zip(texts, encoder(PATH, special=not plain).encode(texts), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_tokens_of_words_add_up():
    text = "Some  words, é and <|endoftext|> more\n of  them "
    chars, tokens = encoder(PATH).measure([text])[0]
    assert chars.sum() == len(text) and tokens.sum() == len(encoder(PATH).encode([text])[0]) and min(tokens) > 0
