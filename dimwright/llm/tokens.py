"""Token ids of whole texts with a public tokenizer file, encoding repeated words once.

The word-level BPE vocabularies this module is for drop white space and never
merge across it, so a text's ids are those of its words in order.  Words
recur far more often than they are new: each worker keeps the ids of the words
it has met, and the tokenizer sees only new ones.  :func:`check_word_level`
refuses a tokenizer file for which this does not hold.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimwright.llm.words import split_words

#: Words whose ids a worker keeps; beyond it, the store starts anew.
MAX_KEPT_WORDS = 400_000
#: Plain words handed to the tokenizer in one string.
WORDS_PER_CALL = 2_000

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord(",")]] = True

PROBE = "Aé, b1. it's  \t x\n\n«y» 3,4 ..., don't..."


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _before_stop(data: np.ndarray) -> np.ndarray:
    """Full stops and commas after an ASCII letter or digit, where words end for the tokenizer too."""
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = _STOP[data[1:]] & _ALNUM[data[:-1]]
    return cut


class WordEncoder:
    """Encodes columns of texts with one tokenizer, remembering the ids of each word."""

    def __init__(self, path: str, max_words: int = MAX_KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends_word = np.zeros(size, dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        self._forget()
        self.check_word_level()

    def check_word_level(self) -> None:
        whole = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        ids, _ = self.encode(pa.array([PROBE]))
        if ids.tolist() != whole:
            raise ValueError("the tokenizer does not encode texts word by word")
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words and the number of ids of each, in the given order."""
        lengths = np.zeros(len(words), dtype=np.int64)
        plain = pc.match_substring_regex(words, r"^\pL+$").to_numpy(zero_copy_only=False)
        values = words.to_numpy(zero_copy_only=False)
        groups, parts, single = np.flatnonzero(plain), [], [np.flatnonzero(~plain)]
        chunks = [groups[i : i + WORDS_PER_CALL] for i in range(0, len(groups), WORDS_PER_CALL)]
        found = self.tokenizer.encode_batch_fast([" ".join(values[c]) for c in chunks], add_special_tokens=False)
        for chunk, encoding in zip(chunks, found, strict=True):
            ids = np.array(encoding.ids, dtype=np.uint32)
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == len(chunk):
                lengths[chunk] = np.diff(last, prepend=-1)
                parts.append((chunk, ids))
            else:  # lower-casing made one of them more than one word
                single.append(chunk)
        rest = np.concatenate(single)
        found = self.tokenizer.encode_batch_fast(list(values[rest]), add_special_tokens=False)
        own = [encoding.ids for encoding in found]
        lengths[rest] = [len(ids) for ids in own]
        parts.append((rest, np.array([i for ids in own for i in ids], dtype=np.uint32)))
        order = np.concatenate([chunk for chunk, _ in parts])
        ids = np.concatenate([ids for _, ids in parts])
        taken = gather_runs(np.cumsum(lengths[order]) - lengths[order], lengths[order], np.argsort(order))
        return ids[taken], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in a row, and the offsets of each text in them."""
        words = split_words(texts, _before_stop)
        if len(self.numbers) > self.max_words:
            self._forget()
        values = words.distinct.to_numpy(zero_copy_only=False)
        known = self.numbers
        place = np.fromiter((known.get(w, -1) for w in values), dtype=np.int64, count=len(values))
        new = np.flatnonzero(place < 0)
        if len(new):
            ids, lengths = self._encode_new(words.distinct.take(pa.array(new)))
            place[new] = len(known) + np.arange(len(new))
            known.update(zip(values[new], place[new].tolist(), strict=True))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(lengths))
            self.ids = np.append(self.ids, ids)
        number = place[words.codes]
        starts, lengths = self.bounds[:-1], np.diff(self.bounds)
        ends = np.append(0, np.cumsum(lengths[number]))
        return self.ids[gather_runs(starts, lengths, number)], ends[words.rows]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after every text, and the new offsets."""
    longer = bounds + np.arange(len(bounds))
    out = np.full(longer[-1], end_id, dtype=np.uint32)
    own = np.ones(len(out), dtype=bool)
    own[longer[1:] - 1] = False
    out[own] = ids
    return out, longer


def gather_runs(starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] .. starts[i] + lengths[i]`` of each chosen ``i``, in order."""
    sizes = lengths[chosen]
    begin = np.cumsum(sizes) - sizes
    return np.repeat(starts[chosen] - begin, sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; its known words last as long as the worker."""
    return WordEncoder(path)
