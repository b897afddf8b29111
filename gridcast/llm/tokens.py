"""Fast exact token ids for a BPE tokenizer that drops white space and lower-cases.

Running the tokenizer over whole texts costs more than all other work on them,
yet a text repeats most of its words. White space always ends a token here, so
the ids of a text are those of its words in order, and each word is encoded
once per worker. Words made of lower-case letters, most of all words, go through
the same BPE model without the normaliser, which would not change them.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from gridcast.llm.common import LOWER

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

TOKENIZER_FILE = "word_bpe_49k.json"
MEMO_WORDS = 1_500_000
CHUNK = 200


class WordEncoder:
    """Token ids, as little-endian unsigned 32-bit numbers, of whole texts."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {m.encode(): self._ids(m) for m in ",."}
        self.memo: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        found = self.full.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        stems, marked = set(), []
        for word in words:
            # A comma or stop after a letter is always a token of its own.
            stem = word[:-1] if word[-1:] in self.marks else word
            text = stem.decode("utf-8", "replace")
            if text.isalpha() and text == unicodedata.normalize("NFC", text.lower()):
                stems.add(stem)
                if stem is not word:
                    marked.append(word)
            else:
                self.memo[word] = self._ids(word.decode("utf-8", "replace"))
        fresh = [s for s in stems if s not in self.memo]
        parts = [fresh[i:i + CHUNK] for i in range(0, len(fresh), CHUNK)]
        texts = [b" ".join(p).decode() for p in parts]
        for part, found in zip(parts, self.plain.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            raw, start = ids.tobytes(), 0
            ends = (4 * np.flatnonzero(self.word_end[ids]) + 4).tolist()
            for word, end in zip(part, ends, strict=True):
                self.memo[word] = raw[start:end]
                start = end
        for word in marked:
            self.memo[word] = self.memo[word[:-1]] + self.marks[word[-1:]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, without special tokens added; none for a null or blank text."""
        split = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            # The names of special tokens are only recognised as written.
            split.append((raw if b"<|" in raw else raw.translate(LOWER)).split())
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        fresh = set().union(*split).difference(self.memo)
        if fresh:
            self._learn(fresh)
        return [b"".join(map(self.memo.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept for its later tasks."""
    return WordEncoder(path)
