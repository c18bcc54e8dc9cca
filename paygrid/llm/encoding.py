"""Token ids of many texts, encoding each distinct word once per worker.

In a byte-level BPE a single space between two non-blank characters always
starts a new unit, so a text's ids are those of its space-led words in
order. Most words of a corpus repeat; they are looked up, and only new ones
reach the tokenizer. Texts with other blanks next to a space are encoded
whole, as their units may span several words, and so are texts that spell out
an added token such as <|endoftext|>, which becomes that token's id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np

from .words import Growing, WordTable, chunks


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of runs that begin at ``starts`` and have the given sizes, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class Encoder:
    """Encodes texts with one tokenizer file; one per process is enough."""

    def __init__(self, path: str, most_words: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        # Byte-level vocabularies write a leading space as U+0120.
        self.leads = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ")
                               for i in range(size)])
        self._empty()
        self.words = WordTable(self._fill, self._keep, most_words)

    def _empty(self) -> None:
        self.ids, self.starts = Growing(np.uint32), Growing(np.int64)
        self.sizes, self.apart = Growing(np.int64), Growing(np.bool_)

    def _keep(self, numbers: np.ndarray) -> None:
        """Drop the ids of all words but those with the given numbers."""
        starts, sizes, apart = (x.data[numbers] for x in (self.starts, self.sizes, self.apart))
        ids = self.ids.data[_runs(starts, sizes)]
        self._empty()
        self._add(ids, sizes, apart)

    def _add(self, ids: np.ndarray, sizes: np.ndarray, apart: np.ndarray) -> None:
        """Store words with their numbers of ids, which follow each other in ``ids``."""
        self.starts.extend(self.ids.size + np.cumsum(sizes) - sizes)
        for column, values in ((self.sizes, sizes), (self.apart, apart), (self.ids, ids)):
            column.extend(values)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [x.ids for x in found]

    def _fill(self, new: list[str]) -> None:
        """Encode new words, many to a text, and cut the ids where a space leads.

        Words with a blank at either end are never looked up: they only mark
        their text as one to encode whole.
        """
        apart = ["" != w == w.strip() for w in new]
        good = list(compress(new, apart))
        runs = ["".join(f" {w}" for w in good[i:i + 500]) for i in range(0, len(good), 500)]
        ids = np.fromiter(chain.from_iterable(self._encode(runs)), np.uint32)
        at = np.flatnonzero(self.leads[ids])
        if len(at) != len(good):
            raise ValueError("the vocabulary is not byte-level: words and ids do not align")
        sizes = np.zeros(len(new), np.int64)
        sizes[apart] = np.diff(at, append=len(ids))
        self._add(ids, sizes, np.array(apart, np.bool_))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, without adding special tokens.

        Only about a million characters are encoded ahead of what is read.
        """
        for start, end in chunks(texts):
            yield from self._encode_some(texts[start:end])

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        firsts, words, counts = [], [], []
        for text in texts:
            # Without a first word a text is encoded whole.
            first, *rest = [""] if any(token in text for token in self.added) else text.split(" ")
            firsts.append(first)
            words += rest
            counts.append(len(rest))
        found = self.words.lookup(words)
        sizes, after = self.sizes.data[found], np.cumsum([0, *counts])
        flat = self.ids.data[_runs(self.starts.data[found], sizes)]
        cuts = np.concatenate([[0], np.cumsum(sizes)])[after]
        trouble = np.concatenate([[0], np.cumsum(~self.apart.data[found])])[after]
        whole = (np.diff(trouble) > 0) | [f == "" or f[-1].isspace() for f in firsts]
        heads = self._encode([t if w else f for t, w, f in zip(texts, whole, firsts)])
        return [np.array(head, np.uint32) if w else
                np.concatenate([np.array(head, np.uint32), flat[a:b]])
                for head, w, a, b in zip(heads, whole, cuts[:-1], cuts[1:])]


@lru_cache(maxsize=2)
def encoder(path: str, most_words: int = 1_200_000) -> Encoder:
    """The process-wide encoder of a tokenizer file, which remembers up to ``most_words`` words."""
    return Encoder(path, most_words)
