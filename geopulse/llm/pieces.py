"""SentencePiece encoding by suffix-array matching, and decoding."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from geopulse.llm.storage import map_batches, row_groups, spans_of

SPACE = "▁"
#: Punctuation and line breaks, as in a class of a regular expression.
MARKS = "!-/:-@\\n"

#: Characters of new units that are indexed at once, which bounds the memory for their edges.
LEARN_CHARS = 200_000
#: Units up to this length are encoded side by side, longer ones one position after the other.
SHORT = 64
#: Places for remembered pairs of pieces, as a power of two.
PAIR_BITS = 22
#: Room for remembered ids. Text without blanks falls into long units, so their number alone does not bound memory.
IDS_PER_UNIT = 8
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Marks of positions: no encoding ends here, and a character without a piece, spelt in bytes, ends here.
OPEN, BYTES = -2, -1
NO_PIECE = -np.inf


class Codes(dict):
    """Numbers units in the order they are first asked for and keeps the new ones."""

    def __init__(self):
        self.new = []

    def __missing__(self, unit):
        self[unit] = code = len(self)
        self.new.append(unit)
        return code


def unit_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Finds the units into which a text falls without loss, because no piece reaches from one into the next.

    No piece holds a blank after another character. A unit also ends between another
    character and a mark that stand side by side in no piece.
    """
    before = defaultdict(set)
    for piece in pieces:
        for other, mark in re.findall(f"([^{SPACE}{MARKS}])(?=([{MARKS}]))", piece):
            before[mark].add(re.escape(other))
    word = f"[{MARKS}]*[^{SPACE}{MARKS}]*"
    joined = "|".join(f"{re.escape(mark)}(?<=[{''.join(sorted(others))}].)" for mark, others in sorted(before.items()))
    more = f"(?:(?:{joined}){word})*" if joined else ""
    return re.compile(f"{SPACE}*(?=[^{SPACE}]){word}{more}|{SPACE}+", re.DOTALL)


class PieceMatcher:
    """Encodes texts like the library does for a byte-pair model with byte fallback and no text normalisation.

    At most about memo_units units with IDS_PER_UNIT ids each on average are remembered. Beyond
    that, those that came up in the fewest calls are forgotten until half of the room is free.
    """

    def __init__(self, model: bytes, memo_units: int = 300_000):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.size = size
        # Plain blanks instead of the pieces' own sign: most units then take one byte per character.
        self.unit = re.compile(unit_pattern(map(library.id_to_piece, plain)).pattern.replace(SPACE, " "), re.DOTALL)
        self.names = {i: library.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.scores = {name: library.get_score(i) for i, name in self.names.items()}
        # Pieces that merging never produces cannot occur in an encoding.
        made = [i for i in plain if len(self.names[i]) == 1 or self._merge(self.names[i]) == [self.names[i]]]
        self.ids = np.array(sorted(made, key=self.names.get), np.int32)
        self.lengths = np.array([len(self.names[i]) for i in self.ids], np.int32)
        self.letters = np.zeros((len(self.ids), self.lengths.max()), np.int32)
        for row, i in enumerate(self.ids):
            self.letters[row, : self.lengths[row]] = [ord(c) for c in self.names[i]]
        self.fits = functools.lru_cache(1 << 14)(self._fits)
        self.pairs, self.pair_fits = np.full(1 << PAIR_BITS, -1, np.min_scalar_type(-(size**2))), np.zeros(1 << PAIR_BITS, bool)
        self.memo_units = memo_units
        self.codes, self.ids_of = Codes(), np.zeros(0, np.int32)
        self.starts, self.counts, self.uses = np.zeros((3, 0), np.int32)

    def _forget_rare(self) -> None:
        often = np.argsort(-self.uses, kind="stable")[: self.memo_units // 2]
        kept = np.sort(often[np.cumsum(self.counts[often]) <= self.memo_units * IDS_PER_UNIT // 2])
        units, self.codes = list(self.codes), Codes()
        self.codes.update(zip(map(units.__getitem__, kept.tolist()), range(len(kept)), strict=True))
        self.ids_of, self.counts = self.ids_of[spans_of(self.starts[kept], self.counts[kept])], self.counts[kept]
        self.starts, self.uses = np.cumsum(self.counts, dtype=np.int32) - self.counts, self.uses[kept] // 2

    def _merge(self, text: str) -> list[str]:
        """Joins the neighbours with the best score, leftmost first, until no pair is a piece."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > NO_PIECE:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        return self._merge(self.names[left] + self.names[right]) == [self.names[left], self.names[right]]

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """fits for many pairs; most are found in a table in which a new pair takes the place of an older one."""
        keys = left.astype(np.int64) * self.size + right
        place = (keys.astype(np.uint64) * SPREAD >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        out, missing = self.pair_fits[place], self.pairs[place] != keys
        if missing.any():
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            found = np.array([self.fits(*divmod(k, self.size)) for k in new.tolist()])
            out[missing] = found[back]
            # Of two new pairs with one place, the same one must win in both tables.
            at, winner = np.unique(place[missing][first], return_index=True)
            self.pairs[at], self.pair_fits[at] = new[winner], found[winner]
        return out

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence in the text.

        The suffix array orders all positions by the characters that follow, as many
        as the longest piece has. Each piece then narrows its range of the array
        character by character through binary search.
        """
        size, reach = len(codes), self.letters.shape[1]
        padded = np.concatenate([codes, np.zeros(reach + 2, codes.dtype)]).astype(np.int64)
        keys, width = padded[:size] << 42 | padded[1 : size + 1] << 21 | padded[2 : size + 2], 3
        order = np.argsort(keys)
        while width < reach:
            rank = np.zeros(size + width, np.int64)
            rank[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
            keys = rank[:size] * (size + 1) + rank[width:]
            order = np.argsort(keys)
            width *= 2
        order = order.astype(np.int32)
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), size)
        for depth in range(reach):
            live = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted = self.letters[live, depth]
            bounds = []
            for goal in (wanted, wanted + 1):
                a, b = low[live].copy(), high[live].copy()
                while (open_ := a < b).any():
                    middle = (a + b) // 2
                    less = padded[order[np.minimum(middle, size - 1)] + depth] < goal
                    a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
                bounds.append(a)
            low[live], high[live] = bounds
        counts = high - low
        starts = order[spans_of(low, counts)]
        return starts, starts + np.repeat(self.lengths, counts), np.repeat(self.ids, counts)

    def _relax_side_by_side(self, codes: np.ndarray, begins: np.ndarray, last: np.ndarray, piece_of: np.ndarray) -> None:
        """Continues the encodings of all units by one character at a time."""
        starts, ends, ids = self.edges(codes)
        unknown = (np.flatnonzero(~np.isin(codes, self.letters[self.lengths == 1, 0])) + 1).astype(np.int32)
        starts, ends = np.concatenate([starts, unknown - 1]), np.concatenate([ends, unknown])
        ids = np.concatenate([ids, np.full(len(unknown), BYTES, np.int32)])
        depth = (np.arange(len(codes)) - np.repeat(begins, np.diff(begins, append=len(codes))) + 1).astype(np.uint8)[ends - 1]
        order = np.argsort(depth, kind="stable")
        starts, ends, ids = starts[order], ends[order], ids[order]
        steps = np.concatenate([[0], np.cumsum(np.bincount(depth)[1:])])
        for at, to in zip(steps, steps[1:], strict=False):
            before, after = piece_of[starts[at:to]], ids[at:to]
            good = (before != OPEN) & ((before == BYTES) | (after == BYTES))
            ask = np.flatnonzero((before >= 0) & (after >= 0))
            good[ask] = self._all_fit(before[ask], after[ask])
            last[ends[at:to][good]], piece_of[ends[at:to][good]] = starts[at:to][good], after[good]

    def _relax_in_order(self, codes: np.ndarray, last: np.ndarray, piece_of: np.ndarray) -> None:
        """Goes through all positions of long units: of the edges that end at one, one continues the encoding before it."""
        starts, ends, ids = self.edges(codes)
        by_end = np.argsort(ends)
        starts, ends, ids = (x[by_end].tolist() for x in (starts, ends, ids))
        piece, before_end = piece_of.tolist(), last.tolist()
        at, fits, size = 0, self.fits, len(ends)
        for end, letter in enumerate(map(chr, codes.tolist()), 1):
            while at < size and ends[at] == end:
                if piece[end] == OPEN:
                    before = piece[starts[at]]
                    if before == BYTES or (before != OPEN and fits(before, ids[at])):
                        before_end[end], piece[end] = starts[at], ids[at]
                at += 1
            if piece[end] == OPEN and piece[end - 1] != OPEN and letter not in self.scores:
                before_end[end], piece[end] = end - 1, BYTES
        last[:], piece_of[:] = before_end, piece

    def _encode_units(self, units: list[str], short: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new units in one array, and their number per unit."""
        codes = np.frombuffer(("\0".join(units) + "\0").encode("utf-32-le"), np.int32)
        stops = np.cumsum([len(u) + 1 for u in units]) - 1
        begins = np.concatenate([[0], stops[:-1] + 1])
        # Start and piece of the edge that ends at each position; BYTES fits every neighbour, as does the start of a unit.
        last, piece_of = np.zeros(len(codes) + 1, np.int32), np.full(len(codes) + 1, OPEN, np.int32)
        piece_of[begins] = BYTES
        if short:
            self._relax_side_by_side(codes, begins, last, piece_of)
        else:
            self._relax_in_order(codes, last, piece_of)
        used, at, first = np.zeros(len(codes) + 1, bool), stops, begins
        while len(at):
            used[at] = True
            at = last[at]
            at, first = at[at > first], first[at > first]
        path = np.flatnonzero(used)
        spelt = [list(map(self.bytes.__getitem__, chr(codes[p - 1]).replace(" ", SPACE).encode())) for p in path[piece_of[path] == BYTES]]
        width = np.ones(len(path), np.int64)
        width[piece_of[path] == BYTES] = list(map(len, spelt))
        ids = np.repeat(piece_of[path], width)
        ids[ids == BYTES] = [i for own in spelt for i in own]
        return ids, np.bincount(np.searchsorted(stops, path), width, len(units)).astype(np.int64)

    def _learn(self) -> None:
        new, self.codes.new = self.codes.new, []
        base, size = len(self.starts), len(self.ids_of)
        lengths, parts = np.fromiter(map(len, new), np.int64, len(new)), [self.ids_of]
        self.starts, self.counts, self.uses = (np.pad(x, (0, len(new))) for x in (self.starts, self.counts, self.uses))
        for short in (True, False):
            group = np.flatnonzero((lengths <= SHORT) == short)
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths[group] + 1) // LEARN_CHARS)) + 1
            for rows in np.split(group, cuts):
                if len(rows):
                    ids, counts = self._encode_units([new[i] for i in rows], short)
                    self.starts[base + rows], self.counts[base + rows] = size + np.cumsum(counts) - counts, counts
                    parts.append(ids)
                    size += len(ids)
        self.ids_of = np.concatenate(parts)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and their number per text."""
        if len(self.codes) > self.memo_units or len(self.ids_of) > self.memo_units * IDS_PER_UNIT:
            self._forget_rare()
        codes, ends = [], []
        for text in texts:
            if text:
                codes += map(self.codes.__getitem__, self.unit.findall(" " + text.replace(SPACE, " ")))
            ends.append(len(codes))
        if self.codes.new:
            self._learn()
        found = np.array(codes, np.int32)
        used = np.zeros(len(self.uses), bool)
        used[found] = True
        self.uses += used
        counts = self.counts[found]
        totals = np.concatenate([[0], np.cumsum(counts)])[np.array(ends, np.int64)]
        return self.ids_of[spans_of(self.starts[found], counts)], np.diff(totals, prepend=0)


@functools.lru_cache(maxsize=1)
def piece_matcher(model: bytes) -> PieceMatcher:
    """The matcher of this Python worker, which keeps its units from one task to the next."""
    return PieceMatcher(model)


@functools.lru_cache(maxsize=1)
def piece_bytes(model: bytes) -> pa.BinaryArray:
    """The bytes that each piece stands for; control pieces and the unknown one stand for none."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelt(i: int) -> bytes:
        name = library.id_to_piece(i)
        if library.is_byte(i):
            return bytes([int(name[3:5], 16)])
        return b"" if library.is_control(i) or library.is_unknown(i) else name.replace(SPACE, " ").encode()

    return pa.array(map(spelt, range(library.get_piece_size())), pa.binary())


def texts_of(ids: pa.ListArray, pieces: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of ids without the blank that encoding puts first; broken bytes become replacement characters."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int32)
    parts = pa.ListArray.from_arrays(np.insert(ends, 0, 0), pieces.take(ids.flatten()), mask=ids.is_null())
    return pa.array([None if text is None else text.decode("utf-8", "replace").removeprefix(" ") for text in pc.binary_join(parts, b"").to_pylist()], pa.string())


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Replaces text by piece_ids, the pieces of the whole text; a null or empty text has none. Other columns stay."""
    kept = documents.drop("text", "piece_ids")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = piece_matcher(model)
        for batch in batches:
            for first, last in row_groups(batch.column("text"), 2_000_000):
                rows = batch.slice(first, last - first)
                flat, counts = matcher.encode(rows.column("text").to_pylist())
                ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), flat)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], ids], [*names, "piece_ids"])

    schema = StructType(list(kept.schema.fields)).add("piece_ids", ArrayType(IntegerType()))
    return map_batches(documents.select(*kept.columns, F.col("text").cast("string").alias("text")), run, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds text to rows of piece_ids; null ids give a null text. An existing text column is replaced."""
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_groups(batch.column("piece_ids"), 500_000):
                rows = batch.slice(first, last - first)
                texts = texts_of(rows.column("piece_ids"), piece_bytes(model))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "text"])

    return map_batches(kept, run, StructType(list(kept.schema.fields)).add("text", StringType()))
