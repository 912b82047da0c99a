"""Token ids of texts, by a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words whose ids a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 800_000
# Marks that end a word for the tokenizer too, if no letter follows.
MARKS = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum())


class WordIds(dict):
    """Ids, as little-endian 32-bit bytes, of words between spaces.

    Right for vocabularies that drop white space, and part letters from marks, before they
    merge symbols: the ids of a text are then those of its words, one after the other.
    ``__missing__`` asks the tokenizer once for each new word.
    """

    def __init__(self, path: str):
        super().__init__()
        self.whole = Tokenizer.from_file(path)
        lowers = self.whole.normalizer is not None and self.whole.normalizer.normalize_str("aZ  B") == "az b"
        self.bare = Tokenizer.from_file(path) if lowers else None
        if lowers:  # Latin words need no more than lower case, which Python does faster
            self.bare.normalizer = None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.bare is not None and word and max(word) < "\u0130" and word.isprintable() and "<" not in word:
            small = word.lower()
            stem = small.rstrip(MARKS)
            if stem != small and stem[-1:].isalnum():
                ids = self[stem] + self[small[len(stem) :]]
            else:
                ids = self[small] if small != word else self._ids(self.bare, word)
        else:
            ids = self._ids(self.whole, word)
        self[word] = ids
        return ids

    @staticmethod
    def _ids(tokenizer: Tokenizer, word: str) -> bytes:
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One memory of word ids per worker process, kept between its tasks."""
    return WordIds(path)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def vocabulary_size(path: str) -> int:
    return _tokenizer(path).get_vocab_size(with_added_tokens=True)


def encode(text: str | None, path: str, end_id: int, by_word: bool) -> np.ndarray:
    """Ids of the whole text (null: empty) and then ``end_id``.

    ``by_word`` encodes word by word, see :class:`WordIds`; otherwise the text goes to the
    tokenizer in one piece, as byte-level vocabularies with leading spaces need.
    """
    if by_word:
        ids = np.frombuffer(word_ids(path).text_ids(text or ""), "<u4")
    else:
        ids = np.array(_tokenizer(path).encode(text or "", add_special_tokens=False).ids, "<u4")
    return np.append(ids, np.uint32(end_id))
