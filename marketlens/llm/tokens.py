"""Token ids of texts as bytes: little-endian unsigned 32-bit integers.

``TextEncoder`` hands whole texts to the tokenizer. ``WordEncoder`` returns the same ids much
faster, for tokenizers that put text in NFC and lower case, drop white space and keep runs of
letters whole: there a word's ids don't depend on its place, so each worker keeps the words that
it has seen, in a table of bounded size.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

ID = np.dtype("<u4")
KEPT_WORDS = 500_000
WORDS_PER_CALL = 500
MARKS = ".,!?;:|$#%&*"
#: Capital letters whose lower case depends on their neighbours or is more than one letter.
IRREGULAR = frozenset("Σİ")
#: Python splits text at these control characters, tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class TextEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, dtype=ID).tobytes() for f in found]


class WordEncoder:
    def __init__(self, definition: str):
        self.whole = TextEncoder(definition)
        self.letters = Tokenizer(self.whole.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        ids = self.whole.tokenizer.get_vocab()
        self.ends = np.zeros(max(ids.values()) + 1, dtype=bool)
        self.ends[[i for name, i in ids.items() if name.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [text.split() for text in texts]
        self._learn(set().union(*parts))
        whole = [i for i, text in enumerate(texts) if SEPARATORS.search(text)]
        out = [b"".join(map(self.known.__getitem__, words)) for words in parts]
        for i, ids in zip(whole, self.whole.encode([texts[i] for i in whole])):
            out[i] = ids
        return out

    def _learn(self, words: set[str]) -> None:
        """Add the words that are new; a table that would grow too large is begun anew."""
        new = {word for word in words if word not in self.known}
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        plain, other = {}, []
        for word in new:
            stem = word.rstrip(MARKS)
            marks = word[len(stem):]
            if not stem.isascii():
                stem = unicodedata.normalize("NFC", stem)
            if stem.isalpha() and (stem.isascii() or IRREGULAR.isdisjoint(stem)):
                plain[word] = stem.lower(), marks
            else:
                other.append(word)
        other.extend({marks for _, marks in plain.values() if marks and marks not in self.known})
        self.known.update(zip(other, self.whole.encode(other)))
        stems = self._letters(list({stem for stem, _ in plain.values()}))
        for word, (stem, marks) in plain.items():
            self.known[word] = stems[stem] + self.known[marks] if marks else stems[stem]

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words of lower-case letters, from one call for many words."""
        out = {}
        for start in range(0, len(words), WORDS_PER_CALL):
            part = words[start:start + WORDS_PER_CALL]
            found = self.letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(found[0].ids, dtype=ID)
            stops = ((np.flatnonzero(self.ends[ids]) + 1) * ID.itemsize).tolist()
            data = ids.tobytes()
            out.update((word, data[a:b]) for word, a, b in zip(part, [0, *stops], stops))
        return out
