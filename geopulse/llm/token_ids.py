"""Token ids of texts through the tokenizers library, at one library call per distinct word."""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from geopulse.llm.storage import spans_of

#: Latin letters. Each stays one letter in lower case and never merges with the character before it.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words of letters alone go to the tokenizer's model at once: nothing in them is left to normalise or to cut.
PLAIN = f"^ ?[{LETTERS}]+$"
#: Bytes of text that are searched for cuts at once.
STRETCH = 1 << 18


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer definition in folder, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.cache
def _cuts() -> tuple[np.ndarray, np.ndarray]:
    """Where the tokenizers used here always start a new word, as bits: for the two bytes before a place, and for the byte after it.

    1: a space or line break after a visible character. 2: punctuation after a
    letter. 4: a visible character after a visible one and a single line break.
    """
    before, after = np.zeros((256, 256), np.uint8), np.zeros(256, np.uint8)
    visible = np.arange(0x21, 0x7F)
    letters = [i for i in visible if chr(i).isalpha()]
    before[:, visible] = before[0x80:, 0x80:] = 1
    for blank in [*filter(str.isspace, map(chr, range(0x80, 0xD800))), "\u180e"]:  # the last was white space in older Unicode
        before[tuple(blank.encode()[-2:])] = 0
    before[:, letters] |= 2
    before[0xC3, [i for i in range(0x80, 0xC0) if chr(i + 0x40).isalpha()]] |= 2
    before[visible, 0x0A] = 4
    after[[0x0A, 0x20]] = 1
    after[[i for i in visible if not chr(i).isalnum()]] = 2
    after[[*visible, 0xC3]] |= 4
    return before.ravel(), after


def cut_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cuts texts without nulls into words that are encoded independently; returns all of them and the number per text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    before, after = _cuts()
    ends = offsets - offsets[0]
    cut = np.zeros(len(data), bool)
    for at in range(2, len(data), STRETCH):
        part = data[at - 2 : at + STRETCH].astype(np.uint16)
        cut[at : at + STRETCH] = before[part[:-2] << 8 | part[1:-1]] & after[part[2:]]
    cut[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return words, np.diff(np.searchsorted(starts, ends))


class WordEncoder:
    """Encodes whole texts; words already seen are looked up instead of being encoded again.

    The ids equal those of Tokenizer.encode on the whole text. At most about
    memo_words words are remembered; then those that came up only once are forgotten,
    or all if that frees too few. Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, memo_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = {ord(c): self._spelt(c) for c in letters} | {ord(" "): self._spelt(" a").removesuffix("a")}
        self.memo_words = memo_words
        self._forget()

    def _spelt(self, text: str) -> str:
        """A text of one word as the model reads it."""
        normalizer = self.tokenizer.normalizer
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))

    def _forget(self) -> None:
        self.codes = pa.array([], pa.large_string())  # the remembered words; the place of each is its number
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > self.memo_words // 2:
            return self._forget()
        self.codes = self.codes.take(pa.array(kept))
        self.ids, self.lengths = self.ids[spans_of(self.starts[kept], self.lengths[kept])], self.lengths[kept]
        self.starts, self.uses = np.cumsum(self.lengths) - self.lengths, np.ones(len(kept), np.int64)

    def _learn(self, new: pa.LargeStringArray) -> None:
        """Finds the ids of new words and remembers them in the order given."""
        plain = pc.match_substring_regex(new, PLAIN)
        found = [[token.id for token in self.model.tokenize(word.translate(self.spelling))] for word in new.filter(plain).to_pylist()]
        other = new.filter(pc.invert(plain)).to_pylist()
        found += [encoding.ids for encoding in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))  # of each word in found
        self.codes = pa.concat_arrays([self.codes, new])
        self.starts = np.concatenate([self.starts, len(self.ids) + (np.cumsum(lengths) - lengths)[place]])
        self.lengths = np.concatenate([self.lengths, lengths[place]])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32, lengths.sum())])
        self.uses = np.pad(self.uses, (0, len(new)))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text followed by end_id, and the number of ids per text."""
        if len(self.codes) > self.memo_words:
            self._forget_rare()
        words, counts = cut_words(pa.array([text or "" for text in texts], pa.large_string()))
        words = words.dictionary_encode()  # each distinct word is looked up once
        known = pc.index_in(words.dictionary, self.codes)
        codes, new = known.fill_null(0).to_numpy().astype(np.int64), known.is_null()
        if known.null_count:
            codes[new.to_numpy(zero_copy_only=False)] = len(self.codes) + np.arange(known.null_count)
            self._learn(words.dictionary.filter(new))
        codes = codes[words.indices.to_numpy()]
        self.uses += np.bincount(codes, minlength=len(self.codes))
        lengths = self.lengths[codes]
        before_end = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        ids = self.ids[spans_of(self.starts[codes], lengths)]
        ids = np.insert(ids, before_end, np.uint32(end_id))
        return ids, np.diff(before_end, prepend=0) + 1


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return WordEncoder(definition)
