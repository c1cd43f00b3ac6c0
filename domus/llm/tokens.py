"""Token ids of texts, from a tokenizer file, with a cache of words already seen."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A space that continues a run of white space; elsewhere a space always starts a new token.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


# A space behind another character than white space: no token reaches across its left side.
_WORD_START = re.compile(r"(?<!\s) ")

# New words encoded as one text.
_TOGETHER = 32


class TextTokenizer:
    """Ids of whole texts under a byte-level BPE tokenizer that splits words before their space.

    Such a tokenizer gives a word the same ids wherever it stands, so each distinct
    word is encoded once, together with other new ones, and then looked up. A run of white
    space belongs to the words beside it. The result always equals ``Tokenizer.encode``.
    """

    def __init__(self, definition: str, max_words: int = 1_600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.max_words = Tokenizer.from_str(definition), max_words
        self.words: dict[str, bytes] = {}
        self.first_words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_spaced(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space in front.

        Several words are encoded as one text, which is cut where a token begins with a space.
        """
        texts = [" " + " ".join(words[i : i + _TOGETHER]) for i in range(0, len(words), _TOGETHER)]
        ids = b"".join(self._encode(texts))
        starts = np.flatnonzero(self.opens_word[np.frombuffer(ids, np.uint32)]) * 4
        if len(starts) != len(words):
            return self._encode([" " + w for w in words])
        starts = [*starts.tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(starts, starts[1:])]

    def _known(self, known: dict[str, bytes], wanted: set[str], spaced: bool) -> dict[str, bytes]:
        """``known`` with the ids of all ``wanted`` words, with a space in front if ``spaced``."""
        unseen = wanted.difference(known)
        if len(known) + len(unseen) > self.max_words:
            known.clear()
            unseen = wanted
        # white space at a word's border would join the next word's space
        plain = [w for w in unseen if w and " " not in w and not w[0].isspace() and not w[-1].isspace()] if spaced else []
        known.update(zip(plain, self._encode_spaced(plain)))
        others = list(unseen.difference(plain))
        known.update(zip(others, self._encode([" " + w if spaced else w for w in others])))
        return known

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit bytes; none for a null."""
        parts = [_WORD_START.split(t) if _INNER_SPACE.search(t) else t.split(" ") for t in (t or "" for t in texts)]
        words = self._known(self.words, set().union(*[p[1:] for p in parts]), spaced=True)
        firsts = self._known(self.first_words, {p[0] for p in parts}, spaced=False)
        return [b"".join([firsts[p[0]], *map(words.__getitem__, p[1:])]) for p in parts]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer for all tasks of a worker process, so that its words stay known."""
    return TextTokenizer(definition)
