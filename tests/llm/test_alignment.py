"""Token alignment on small made-up rows, against a plain version in Python."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import alignment

TEXTS = ["Hello world, it's 12:30.", " two  spaces ", "tab\t\n\n next\n line", "a ▁ b", "<s> </s> x",
         "<|endoftext|> ñandú", "日本語のテキスト 🎉🎉", "\n", " ", "x y 　z", "é ﬁ ²", "don't 'll"]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizers()


def plain_ids():
    """A function that gives both tokenizers' (id, bytes) for a text, encoded as a whole."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_LEVEL}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = dict(zip(map(chr, printable), printable))
    characters |= {chr(256 + i): byte for i, byte in
                   enumerate(byte for byte in range(256) if byte not in printable)}

    def encode(text):
        if not text:
            return [], []
        one = a.encode(f" {text}", add_special_tokens=False)
        left = [(i, bytes(characters[c] for c in name)) for i, name in zip(one.ids, one.tokens)]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                  else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        whole = f" {text}".encode()
        if any(b"".join(own for _, own in side) != whole for side in (left, right)):
            return [], []
        return left, right
    return encode


def spans(tokens):
    ends = np.cumsum([len(own) for _, own in tokens]).tolist()
    return [(i, a, b) for (i, _), a, b in zip(tokens, [0, *ends], ends)]


def plain_alignment(rows):
    encode, links, out = plain_ids(), Counter(), []
    sides = [tuple(map(spans, encode(text))) for _, text in rows]
    own = [[(i, j) for i, a, b in left for j, c, d in right if a < d and c < b]
           for left, right in sides]
    for pairs in own:
        links.update(pairs)
    most = {}
    for (_, j), n in links.items():
        most[j] = max(n, most.get(j, 0))
    for (key, _), (left, right), pairs in zip(rows, sides, own):
        cuts = sorted({b for *_, b in left} & {b for *_, b in right})
        groups = [[",".join(str(i) for i, _, b in side if a < b <= cut) for side in (left, right)]
                  for a, cut in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest()
        out.append((key, len(left), len(right), len(groups), len(pairs),
                    sum(links[pair] == most[pair[1]] for pair in pairs),
                    sum(links[pair] for pair in pairs), digest if groups else ""))
    return sorted(out, key=repr)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab ,'\n\t é▁日1"), max_size=20), max_size=6))
def test_words_give_the_ids_of_whole_texts(tokenizers, texts):
    encode, kind = plain_ids(), np.uint16
    for text, found in zip(texts, alignment.PairEncoder(tokenizers).encode(texts)):
        expected = tuple([i for i, _ in side] for side in encode(text))
        assert tuple(np.frombuffer(own, kind).tolist() for own in found or (b"", b"")) == expected


@given(st.sets(st.integers(0, 500), min_size=1), st.sets(st.integers(0, 500)))
def test_gallop_finds_the_first_value_not_below(short, long):
    short, long = np.array(sorted(short)), np.array(sorted(long | {max(short)}))
    assert alignment.gallop(short, long).tolist() == np.searchsorted(long, short).tolist()
