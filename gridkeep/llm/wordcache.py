"""Exact tokenization through the ``tokenizers`` library with a cache of encoded words.

Running the library over whole texts spends most of its time encoding the same
words again.  The byte-level and word-level pre-tokenizers both end a pre-token
at white space, so a text can be cut at single spaces and line feeds between
visible characters and the pieces encoded on their own: the ids are those of
the whole text.  Texts with any other white space are encoded whole.

New words go to the library many to a text, with a mark between them, since a
call for each word costs more than its merges.  A normalizer that lower-cases
is the slowest part; Latin words are lower-cased here and pass it by.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space next to white space or at either end, and any white space (or NUL, the cutting mark) that isn't a
#: space or line feed: such texts aren't cut.
_OTHER = r"\t\v\f\r\x00\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNCUT = rf"[ \n][ \n]|^[ \n]|[ \n]$|[{_OTHER}]"
#: Encoded words kept from task to task (about 40 bytes each): the first ones seen, since frequent words come early.
CACHE_WORDS = 400_000
#: New words in one text for the library.
TOGETHER = 256


class WordCache:
    """Encodes texts to token ids, as encoding each whole text with the library does."""

    def __init__(self, path: str, max_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._max_words = max_words
        self._joining = self._tokenizer
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None
        if self._lower:
            self._joining = Tokenizer.from_file(path)
            self._joining.encode_special_tokens = True
            self._joining.normalizer = None
            # No two of these characters affect each other, so lower-casing each is all that the normalizer does.
            same = all(normalizer.normalize_str(c) == c.lower() for c in map(chr, range(0x21, 0x100)) if not c.isspace())
            self._joinable = re.compile(r"[\x20-\xff]+" if same else r"(?!)")
        else:
            self._joinable = re.compile(r"[^\n\x01]+")
        # White space keeps the mark apart from the words; it is a token itself or leaves none.
        for self._mark in ("\n", "\n\x01\n"):
            ids = self._joining.encode(self._mark, add_special_tokens=False).ids
            if len(ids) == 1:
                self._mark_id = ids[0]
                break
        else:
            self._joinable = re.compile(r"(?!)")
        self.clear()

    def clear(self) -> None:
        """Forgets all words."""
        self._useful = True
        self._words = pa.array([], pa.large_string())
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, encoded in one piece."""
        return self._whole(self._tokenizer, texts)

    @staticmethod
    def _whole(tokenizer, texts: list[str]) -> list[np.ndarray]:
        # The library's results take 30 times the memory of their ids, so few are held at once.
        few = (texts[i : i + 16] for i in range(0, len(texts), 16))
        return [np.array(e.ids, np.uint32) for own in few for e in tokenizer.encode_batch_fast(own, add_special_tokens=False)]

    def _trim(self) -> None:
        """Keeps as many words as allowed, or none if the last texts had few of them."""
        if not self._useful:
            return self.clear()
        self._words = pa.concat_arrays([self._words[: self._max_words]])
        self._starts = self._starts[: self._max_words + 1].copy()
        self._ids = self._ids[: self._starts[-1]].copy()

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        texts = [self._mark.join([*words[i : i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)]
        if self._lower:
            texts = [t.lower() for t in texts]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._whole(self._joining, texts)])
        marks = ids == self._mark_id
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def _places(self, words: pa.LargeStringArray) -> np.ndarray:
        """Each word's place in the cache, after learning those not seen before."""
        if len(self._words) > self._max_words:
            self._trim()
        known = pc.index_in(words, value_set=self._words)
        places = pc.fill_null(known, -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        self._useful = 4 * len(new) < 3 * len(words)
        if len(new):
            texts = words.take(pa.array(new)).to_pylist()
            joinable = np.array([self._joinable.fullmatch(w) is not None for w in texts])
            new = np.concatenate([new[joinable], new[~joinable]])
            ids, lengths = self._joined([w for w, j in zip(texts, joinable) if j])
            found = self.whole([w for w, j in zip(texts, joinable) if not j])
            places[new] = np.arange(len(self._words), len(self._words) + len(new))
            self._words = pa.concat_arrays([self._words, words.take(pa.array(new))])
            ends = self._starts[-1] + np.cumsum(np.concatenate([lengths, np.array([len(x) for x in found], np.int64)]))
            self._starts = np.concatenate([self._starts, ends])
            self._ids = np.concatenate([self._ids, ids, *found])
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        uncut = pc.match_substring_regex(texts, _UNCUT).to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        rest = np.flatnonzero(uncut)
        for i, ids in zip(rest, self.whole(texts.take(pa.array(rest)).to_pylist()) if len(rest) else ()):
            out[i] = ids
        plain = np.flatnonzero(~uncut)
        if not len(plain):
            return out
        # A space stays at the front of its word; a line feed is a piece of its own.
        marked = pc.replace_substring(texts.take(pa.array(plain)), "\n", "\0\n\0")
        pieces = pc.split_pattern(pc.replace_substring(marked, " ", "\0 "), "\0")
        coded = pieces.flatten().dictionary_encode()
        at = self._places(coded.dictionary)[coded.indices.to_numpy()]
        starts = self._starts[at]
        lengths = self._starts[at + 1] - starts
        ends = np.cumsum(lengths)
        own = np.repeat(starts - ends + lengths, lengths)
        own += np.arange(ends[-1])
        flat = self._ids[own]
        bounds = np.concatenate([[0], ends])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        for i, a, b in zip(plain, bounds, bounds[1:]):
            out[i] = flat[a:b]
        return out


@functools.lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    """The worker's own cache for a tokenizer file, kept from task to task."""
    return WordCache(path)
