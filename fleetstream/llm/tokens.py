"""Token ids of many texts from a stored tokenizer, with the words met before remembered."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token ids of so many distinct words are remembered by each Python worker. Beyond that, only those of the texts at hand stay.
WORD_CACHE = 500_000
# Texts are best encoded in blocks of about so many bytes: each distinct word of a block is looked up once.
TEXT_BLOCK = 4 << 20
# New words are encoded so many at a time, those made of letters alone in one line.
LINE_WORDS = 500
# Marks that are tokens of their own behind a letter or digit. Apostrophes (as in "it's") and the signs of special tokens are not among them.
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


class WordTokenizer:
    """Token ids of texts from a tokenizer that ignores case and never joins tokens across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[bytes], separator: int) -> Iterator[np.ndarray]:
        """The ids of each text, ended by ``separator``; words not met before are encoded together."""
        column = pa.array(texts, pa.large_binary()).view(pa.large_string())
        # Special tokens are the only ones whose case counts.
        column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        # By way of numpy, which makes the words far faster than Arrow does.
        words = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        own = list(map(self.known.get, words))
        missing = [word for word, ids in zip(words, own) if ids is None]
        if missing:
            if len(self.known) + len(missing) > WORD_CACHE:
                self.known = {word: ids for word, ids in zip(words, own) if ids is not None}
            self._learn(missing)
            own = [self.known[word] if ids is None else ids for word, ids in zip(words, own)]
        found = pa.array(own, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(found.buffers()[1], dtype=np.int64)[split.offsets.to_numpy()] // 4
        ids = np.frombuffer(found.buffers()[2] or b"", dtype=np.uint32)
        end = np.array([separator], dtype=np.uint32)
        for low, high in pairwise(ends.tolist()):
            yield np.concatenate((ids[low:high], end))

    def _learn(self, missing: list[bytes]) -> None:
        """Remember the ids of new words. Marks behind a word are looked up apart, so the word is encoded once."""
        parts: list[tuple[bytes, bytes, bytes]] = []
        new: dict[bytes, None] = {}  # in the order of the texts, which is also that in memory
        for word in missing:
            stem = word.rstrip(_MARKS)
            if stem and len(stem) < len(word) and (stem[-1:].isalnum() or stem.decode()[-1].lower()[-1].isalnum()):
                marks = word[len(stem) :]
                parts.append((word, stem, marks))
                new[stem] = new[marks] = None
            else:
                new[word] = None
        plain, other = [], []
        for word in new:
            if word not in self.known:
                text = word.decode()
                (plain if text.isalpha() else other).append(text)
        # One line at a time, since encodings take far more memory than ids.
        for at in range(0, len(plain), LINE_WORDS):
            line = plain[at : at + LINE_WORDS]
            (encoding,) = self.tokenizer.encode_batch_fast([" ".join(line)], add_special_tokens=False)
            ids = np.array(encoding.ids, dtype=np.uint32)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(line):
                data = ids.tobytes()
                self.known.update((w.encode(), data[a:b]) for w, a, b in zip(line, [0, *ends], ends))
            else:  # a letter became several when its case was changed, or the tokenizer does not mark the ends of words
                other += line
        for at in range(0, len(other), LINE_WORDS):
            line = other[at : at + LINE_WORDS]
            encoded = self.tokenizer.encode_batch_fast(line, add_special_tokens=False)
            self.known.update((w.encode(), array("I", e.ids).tobytes()) for w, e in zip(line, encoded))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in parts)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, so a task finds the words that earlier tasks encoded."""
    return WordTokenizer(path)
