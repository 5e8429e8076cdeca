"""Token ids by a byte-level tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

# Kinds of ASCII characters.
BLANK, LETTER, OTHER = 1, 2, 3
KINDS = np.array([BLANK if chr(c) in " \t\n\v\f\r" else LETTER if chr(c).isalpha() else OTHER for c in range(128)] + [0] * 128, np.uint8)
# The last bytes of white space beyond ASCII.
WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()[-3:]) for c in range(128, 1 << 16) if chr(c).isspace()])
LONG = 100  # bytes; longer parts seldom come again
TOGETHER = 1 << 20  # characters of texts whose new parts go to the library in one call


class ByteTokenizer:
    """Encodes whole texts with the tokenizer in ``file``, a JSON file of the ``tokenizers`` library.

    Most parts of a text have been seen before, so the ids of up to about
    ``keep`` parts are kept, and the library encodes the others. A tokenizer
    that may join a word with the white space after it gets whole texts.
    Special tokens inside a text get their own ids; none are added.
    """

    def __init__(self, file: str, keep: int = 1_000_000):
        # Spark runs one worker for each core, so the library must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(file)
        self.model.no_truncation()
        self.model.no_padding()
        self.vocabulary = max(self.model.get_vocab(with_added_tokens=True).values()) + 1
        self.by_word = self._ends_tokens_at_words()
        special = [t["content"] for t in json.loads(self.model.to_str())["added_tokens"]]
        # Bytes of each token: the vocabulary writes every byte as one character, special tokens as they are.
        self.sizes = np.zeros(self.vocabulary, np.int64)
        for token, number in self.model.get_vocab(with_added_tokens=True).items():
            self.sizes[number] = len(token.encode()) if token in special else len(token)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.keep, self.known = keep, {}

    def _ends_tokens_at_words(self) -> bool:
        from tokenizers.pre_tokenizers import ByteLevel

        settings = json.loads(self.model.to_str())
        split, model = settings["pre_tokenizer"] or {}, settings["model"]
        return (
            split.get("type") == "ByteLevel"
            and model["type"] == "BPE"
            and not model["continuing_subword_prefix"]
            and not model["end_of_word_suffix"]
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and split["use_regex"]
            and not split["add_prefix_space"]
            and not settings["normalizer"]
            and not model["dropout"]
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                for t in settings["added_tokens"]
            )
        )

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        # The batch call leaves out offsets.
        found = self.model.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in found]

    def _new_ids(self, parts: list[bytes]) -> Iterator[bytes]:
        """The ids of each part; words with a blank before them go to the library as texts of many words."""
        if not self.by_word:
            return iter(self._ids(parts))
        among = [KINDS[part[0]] == BLANK and KINDS[part[-1]] > BLANK for part in parts]
        words = list(compress(parts, among))
        ids = b"".join(self._ids([b"".join(words[at : at + 1000]) for at in range(0, len(words), 1000)]))
        # Tokens stand for as many bytes as they have, so words end where their bytes do.
        upto = np.cumsum(self.sizes[np.frombuffer(ids, np.uint32)])
        ends = (4 * np.searchsorted(upto, np.cumsum(list(map(len, words))), "right")).tolist()
        of_words = (ids[start:end] for start, end in zip([0, *ends], ends))
        others = iter(self._ids([part for part, word in zip(parts, among) if not word]))
        return (next(of_words if word else others) for word in among)

    def _starts(self, data: np.ndarray, special: np.ndarray) -> np.ndarray:
        """Which bytes begin a part: white space after a word, and ASCII signs and digits after a letter.

        No token reaches over such a border. Special tokens have letters and
        signs, so texts with some (``special`` bytes) are cut at white space only.
        """
        starts = np.zeros(len(data), bool)
        if not self.by_word:
            return starts
        kinds = KINDS[data]
        here, before = kinds[1:], kinds[:-1]
        blank, sign = here == BLANK, here == OTHER
        starts[1:] = (blank & (before > BLANK)) | (sign & (before == LETTER))
        # The character before may have several bytes.
        at = np.flatnonzero((blank | sign) & (before == 0)) + 1
        if len(at):
            two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
            three = np.where(at > 2, data[at - 3], 0).astype(np.int64) << 16 | two
            # Latin and Cyrillic letters, without the signs × and ÷.
            letter = (two >= 0xC380) & (two <= 0xC98F) & (two != 0xC397) & (two != 0xC3B7) | (two >= 0xD080) & (two <= 0xD1BF)
            word = ~np.isin(two, WIDE_BLANKS) & ~np.isin(three, WIDE_BLANKS)
            starts[at] = np.where(blank[at - 1], word, letter)
        if special.any():
            starts[1:] &= blank | ~special[1:]
        return starts

    def encode(self, texts: list[str], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text and ``end_id`` after them, as unsigned 32-bit numbers."""
        first, size = 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= TOGETHER or at == len(texts):
                yield from self._encode_together(texts[first:at], end_id)
                first, size = at, 0

    def _encode_together(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        written = [text.encode() for text in texts]
        sizes = np.array([len(text) for text in written])
        data = np.frombuffer(b"".join(written), np.uint8)
        text_starts = np.cumsum(sizes) - sizes
        starts = self._starts(data, np.repeat([bool(self.special.search(text)) for text in texts], sizes))
        starts[text_starts[sizes > 0]] = True
        starts = np.flatnonzero(starts)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()

        if len(self.known) > self.keep:
            self.known.clear()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, different))
        places = [at for at, ids in enumerate(found) if ids is None]
        new = [different[at] for at in places]
        for at, part, ids in zip(places, new, self._new_ids(new)):
            found[at] = ids
            if len(part) <= LONG:
                self.known[part] = ids

        # Lay out the ids of the different parts in the order of the texts.
        ids, lengths = np.frombuffer(b"".join(found), np.uint32), np.array([len(x) // 4 for x in found], np.int64)
        order = parts.indices.to_numpy()
        counts = lengths[order]
        upto = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(lengths) - lengths)[order] - upto[:-1]
        tokens = ids[np.repeat(shift, counts) + np.arange(upto[-1])]
        text_ends = upto[np.searchsorted(starts, text_starts + sizes)]
        tokens = np.insert(tokens, text_ends, end_id)
        return np.split(tokens, text_ends[:-1] + np.arange(1, len(texts)))


@lru_cache(maxsize=1)
def byte_tokenizer(file: str) -> ByteTokenizer:
    """The tokenizer that a Python worker keeps between tasks."""
    return ByteTokenizer(file)
