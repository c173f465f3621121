"""Token ids of whole Arrow text batches, from a tokenizers file of the byte-level kind.

Running text repeats its words, and a byte-level tokenizer never joins a word to the text
before the single space that leads it, nor letters to punctuation. So a batch is cut
there, each distinct piece is encoded once, and the ids are put back in place: the same ids as encoding every
text whole, for a fraction of the work.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankflow.llm.words import text_buffers

# Bytes that can start no white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xF5] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False
# Punctuation that ends a word; an apostrophe may belong to the letters after it.
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_MARK = np.array([0x21 <= i < 0x7F and i != 0x27 and not chr(i).isalnum() for i in range(256)])


class Encoder:
    """Encodes texts with the tokenizer in a file."""

    def __init__(self, path: str, remember: int = 150_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.width = np.zeros(self.vocabulary, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token)  # this kind of tokenizer writes each byte as one character
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.remember = remember
        self.forget()

    def forget(self) -> None:
        """Free the memory of pieces encoded so far."""
        self.place: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.bounds = np.zeros(1 << 18, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Those led by a space can stand in one text, whose ids are
        then dealt out by the bytes that each id stands for."""
        joined = [p for p in pieces if p[:1] == " " and p[1:2] and not p[1:2].isspace()]
        known = set(joined)
        pieces = joined + [p for p in pieces if p not in known]
        texts = ["".join(joined[i:i + 1_000]) for i in range(0, len(joined), 1_000)]
        texts += pieces[len(joined):]
        # The tokenizer's results take far more memory than their ids, so only a few exist at once.
        flat = np.concatenate([np.array(x.ids, np.uint32) for i in range(0, len(texts), 10)
                               for x in self.tokenizer.encode_batch_fast(texts[i:i + 10], add_special_tokens=False)])
        ends = np.cumsum([len(p.encode()) for p in pieces])
        stops = np.searchsorted(np.cumsum(self.width[flat]), ends) + 1
        n = len(self.place)
        start = self.bounds[n]
        if n + len(pieces) + 1 > len(self.bounds):
            self.bounds = np.resize(self.bounds, 2 * (n + len(pieces) + 1))
        if start + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (start + len(flat)))
        self.bounds[n + 1:n + 1 + len(pieces)] = start + np.where(ends > 0, stops, 0)
        self.ids[start:start + len(flat)] = flat
        self.place.update(zip(pieces, range(n, n + len(pieces))))

    def _with_specials(self, texts: pa.Array, marked: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids where the ``marked`` rows are encoded whole, with their special strings."""
        ids, rows = self.encode(pc.if_else(pa.array(marked), "", texts), end_id)
        self.tokenizer.encode_special_tokens = False
        found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(pa.array(marked)).to_pylist()]
        self.tokenizer.encode_special_tokens = True
        sizes = np.zeros(len(rows), np.int64)
        sizes[1:][marked] = [len(x) for x in found]
        ids = np.insert(ids, np.repeat(rows[:-1], sizes[1:]), np.concatenate(found).astype(np.uint32))
        return ids, rows + np.cumsum(sizes)

    def encode(self, texts: pa.Array, end_id: int | None = None, specials: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in turn, and the offsets of each row's ids. Null texts count as
        empty. With ``end_id``, every row ends with it. A special string in a text is ordinary
        text, or with ``specials`` gives its own id, as the tokenizer does by default."""
        if specials and self.specials:
            marked = np.any([pc.match_substring(texts, s).fill_null(False).to_numpy(zero_copy_only=False) for s in self.specials], axis=0)
            if marked.any():
                return self._with_specials(texts, marked, end_id)
        data, offsets = text_buffers(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1:-2] = (data[1:-1] == 0x20) & _SOLID[data[2:]]
            cut[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
            cut[offsets] = True
            cut[-1] = False
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds),
                                             pa.py_buffer(np.ascontiguousarray(data)))
        coded = pc.dictionary_encode(pieces)
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.place) > self.remember:
            self.forget()
        place = np.array([self.place.get(w, -1) for w in words], np.int64)
        if len(fresh := np.flatnonzero(place < 0)):
            self._learn(words[fresh].tolist())
            place[fresh] = [self.place[w] for w in words[fresh]]
        place = place[coded.indices.to_numpy(zero_copy_only=False)] if len(starts) else place
        first, size = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], size)]
        rows = before[np.searchsorted(starts, offsets)]
        if end_id is None:
            return ids, rows
        n = len(rows) - 1
        out = np.full(len(ids) + n, end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(rows))] = ids
        return out, rows + np.arange(n + 1)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)


def releasing(run: Callable, path: str) -> Callable:
    """A task's function that frees the encoder's memory when the task ends; the process may
    go on to other work."""
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            encoder(path).forget()

    return released


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
