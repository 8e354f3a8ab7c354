"""Exact token ids of whole texts, at the price of each distinct word once.

The vocabulary's tokenizer encodes every word on its own. Corpora repeat their
words, so a word's ids are kept and looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts of these characters alone are lower-cased and normalised one character at a time,
# so their words can be encoded apart. Other texts are encoded whole.
PLAIN = r"\A[\t\n\r\x20-\x7e¡-įı-ňŊ-ž]*\z"
# A mark that no plain text holds, to encode many words in one go.
BETWEEN = "\x01"
KEPT_WORDS = 1_200_000
# Texts of about so many bytes are encoded together.
TOGETHER = 6_000_000


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file; ids come as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.whole(BETWEEN)[0]
        self.kept: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def keep(self, words: list[str]) -> None:
        """Look up words that were not seen yet; one sign after letters is encoded apart from them."""
        parts = {w: (w[:-1], w[-1]) if not w[-1].isalnum() and w[:-1].isalpha() else (w,) for w in words}
        new = list({p for both in parts.values() for p in both} - self.kept.keys())
        for k in range(0, len(new), 10_000):
            some = new[k:k + 10_000]
            ids = self.whole(f" {BETWEEN} ".join(some))
            stops = (np.append(np.flatnonzero(ids == self.between), len(ids)) * 4).tolist()
            raw, start = ids.tobytes(), 0
            for word, stop in zip(some, stops):
                self.kept[word] = raw[start:stop]
                start = stop + 4
        for word, both in parts.items():
            if len(both) == 2:
                self.kept[word] = self.kept[both[0]] + self.kept[both[1]]

    def encode(self, texts: pa.Array | Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text; a NULL text has none."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="int64") // TOGETHER
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, stop in zip(starts, starts[1:]):
            yield from self.encode_together(texts[start:stop])

    def encode_together(self, texts: pa.Array) -> list[bytes]:
        plain = pc.and_not(pc.match_substring_regex(texts, PLAIN), pc.match_substring(texts, "<|"))
        words = pc.ascii_split_whitespace(pc.utf8_lower(pc.if_else(plain, texts, "")))
        # Each distinct word is looked up once; its ids are then copied to all its places.
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.to_pylist()
        if len(self.kept) > KEPT_WORDS:
            self.kept = {"": b""}
        self.keep([w for w in distinct if w not in self.kept])
        known = [self.kept[w] for w in distinct]
        stops = np.cumsum([0, *map(len, known)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), np.frombuffer(b"".join(known), "<u4"))
        ids = ids.take(places.indices)
        raw = ids.flatten().to_numpy().tobytes()
        bounds = (ids.offsets.to_numpy()[words.offsets.to_numpy()] * 4).tolist()
        out = [raw[start:stop] for start, stop in zip(bounds, bounds[1:])]
        for n in np.flatnonzero(~plain.to_numpy(zero_copy_only=False)).tolist():
            out[n] = self.whole(texts[n].as_py()).tobytes()
        return out


ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, which later batches and tasks share."""
    if path not in ENCODERS:
        ENCODERS[path] = WordEncoder(path)
    return ENCODERS[path]
