"""Token ids of many texts, from a tokenizer file, with a cache of words.

A BPE tokenizer whose pattern starts a new piece at every space gives a word
the same ids wherever it stands.  So texts are cut at spaces, each distinct
word is encoded once by the tokenizer, and a text's ids are its words' ids
joined.  Texts in which white space follows a space are encoded whole when the
tokenizer keeps spaces, because there the pieces depend on their neighbours.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
#: Marks a piece that follows the one before it without a space; texts that hold it are encoded whole.
JOINED = "\x01"
_SPACE_RUN = re.compile(r" \s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    The cache of words may grow to ``cache_words`` beyond those of the texts at
    hand; then only these stay.
    """

    def __init__(self, path: str, cache_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        apart = self._ids(["a", "b"])
        self.lead = "" if self._ids(["a b"])[0] == b"".join(apart) else " "
        self.lower = self._ids(["A"])[0] == apart[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words that follow a space, or nothing if they begin with JOINED."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.cache_words:
            self.known = {w: self.known[w] for w in words if w in self.known}
        for k in range(0, len(new), 20_000):
            some = new[k : k + 20_000]
            self.known.update(zip(some, self._ids([w[1:] if w[:1] == JOINED else self.lead + w for w in some])))
        return list(map(self.known.__getitem__, words))

    def _loosen(self, texts: pa.Array) -> pa.Array:
        """Set punctuation apart from words, for fewer distinct ones."""
        if self.lead:
            texts = pc.replace_substring_regex(texts, r"([A-Za-z])\.\n([A-Za-z])", f"\\1 {JOINED}.\n {JOINED}\\2")
            return pc.replace_substring_regex(texts, r"([A-Za-z])([.,]) ", rf"\1 {JOINED}\2 ")
        if self.lower:
            texts = pc.ascii_lower(texts)
        return pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"([A-Za-z])([.,]) ", r"\1 \2 ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = [t or "" for t in texts]
        whole = [JOINED in t or bool(self.lead and _SPACE_RUN.search(t)) for t in texts]
        cut = pc.split_pattern(self._loosen(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string())), " ")
        begins = cut.flatten().take(cut.offsets[:-1]).to_pylist() if texts else []
        firsts = self._ids([t if w else b for t, w, b in zip(texts, whole, begins)])  # these follow no space
        coded = cut.flatten().dictionary_encode()
        ids = self._words(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        # Every word's ids are copied from the pool of distinct words to their place in the texts.
        word, ends = coded.indices.to_numpy(), np.asarray(cut.offsets, np.int64)
        count = sizes[word]
        count[ends[:-1]] = 0
        upto = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat((starts[word] - upto[:-1]).astype(np.int32), count)
        source += np.arange(upto[-1], dtype=np.int32)
        tokens = pool[source]
        place = upto[ends].tolist()
        del cut, coded, word, count, source, upto
        pa.default_memory_pool().release_unused()
        return [f + tokens[a:b].tobytes() for f, a, b in zip(firsts, place, place[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept for its later tasks."""
    return WordEncoder(path)


def slices(texts: list[str | None], chars: int = 16_000_000) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``chars`` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
