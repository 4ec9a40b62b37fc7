"""Token ids of whole texts under a byte-level BPE vocabulary, with a cache per worker.

Such a vocabulary never joins a word with the blank after it, so a text can be cut before
single blanks and each unit encoded by itself. Where the vocabulary splits texts as GPT-2 does, a
word is also cut from the punctuation after it, so that it is one unit wherever it stands. Units
repeat far more often than texts, and a worker encodes each only once while it stays in the cache.
New units are encoded many at a time: joined to one text, whose ids are cut where the units end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np

#: Characters with the Unicode property White_Space, as in the vocabulary's own split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Some letters and some other characters; a word of such letters alone ends before such a character.
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_MARK = r"!-/:-@\[-`{-~"
_ANY_UNIT = f"[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+"
_UNITS = re.compile(_ANY_UNIT)
_WORDS_APART = re.compile(f"[{_SPACE}]?[{_LETTER}]++(?![^{_MARK}{_SPACE}])|{_ANY_UNIT}")
_WORD = re.compile(f"[{_SPACE}][^{_SPACE}]+")
_CACHED_UNITS = 600_000
_LONGEST_CACHED = 64


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._units = _WORDS_APART if getattr(self._tokenizer.pre_tokenizer, "use_regex", False) else _UNITS
        self._cache: dict[str, bytes] = {}
        # Byte-level vocabularies write each byte as one character.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes. Texts that spell out an added token go in whole."""
        units = [[text] if self._added and self._added.search(text) else self._units.findall(text) for text in texts]
        if len(self._cache) > _CACHED_UNITS:
            self._cache = {}
        cache = self._cache
        missing = list(set().union(*units).difference(cache)) if units else []
        long = []
        for start in range(0, len(missing), 10_000):
            part = missing[start:start + 10_000]
            cache.update(self._encode_units(part))
            long += [unit for unit in part if len(unit) > _LONGEST_CACHED]
        for parts in units:
            yield b"".join(map(cache.__getitem__, parts))
        for unit in long:
            del cache[unit]

    def _encode_units(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        words, others = [], []
        for unit in units:
            (words if _WORD.fullmatch(unit) else others).append(unit)
        text = "".join(words)
        if words and not (self._added and self._added.search(text)):
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            token_ends = np.cumsum(self._n_bytes[ids])
            word_ends = np.cumsum([len(word.encode()) for word in words])
            last = np.searchsorted(token_ends, word_ends)
            # Where a token reaches over the end of a word, the words are encoded one by one.
            if last[-1] == len(ids) - 1 and np.array_equal(token_ends[last], word_ends):
                joined, ends = ids.tobytes(), (4 * (last + 1)).tolist()
                yield from zip(words, map(joined.__getitem__, map(slice, [0, *ends], ends)))
                units = others
        for unit, encoding in zip(units, self._tokenizer.encode_batch_fast(units, add_special_tokens=False)):
            yield unit, np.array(encoding.ids, dtype="<u4").tobytes()


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a vocabulary, made on first use."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]
