"""Repairs the structure of conversations: an optional system turn, then user and assistant in turns."""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import map_batches, stored

#: Costs of keeping, renaming and deleting a turn and of inserting an empty one, and of leaving a turn that breaks off.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States by the last role so far: none yet, system, user, assistant. A conversation may end in the first or the last.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The user or assistant turn that may follow each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: From any state two inserts and a deletion lead to what any other could do next, so a survivor that costs more than this can't win.
REACH = 4 * INSERT
BLANKS = " \t\n\x0b\f\r"


def _after_inserts(state: int) -> Iterator[tuple[int, str]]:
    """States within two inserted turns; more would only come back to one of them."""
    edits = ""
    for _ in range(3):
        yield state, edits
        state, edits = NEXT[state], edits + "I"


def _edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """What may be done with a turn in a state: the next state, the edit and its cost."""
    yield state, "D", DELETE
    if fault in ("blank", "duplicate"):
        return
    extra, following = TRUNCATED if fault == "truncated" else 0, NEXT[state]
    if initial == "s" and state == START:
        yield SYSTEM, "K", KEEP + extra
    yield (following, "K", KEEP + extra) if initial == NAMES[following][0] else (following, "R", REROLE + extra)


@functools.lru_cache(maxsize=65536)
def advance(survivors: tuple[tuple[int, int, int], ...], initial: str, fault: str | None) -> tuple:
    """One Viterbi step. survivors are (state, cost, rank) of the best edits up to here.

    rank compares the whole texts of unresolved edits: all end with an edit of the same
    turn, so none starts another, and their order can't change later. Equal texts share
    a rank. Returns the new survivors, with costs relative to the cheapest, and for
    each the place of the old survivor it continues and the edits since.
    """
    best: dict[int, tuple] = {}
    for place, (state, cost, rank) in enumerate(survivors):
        for middle, inserts in _after_inserts(state):
            for end, edit, price in _edits(middle, initial, fault):
                option = (cost + INSERT * len(inserts) + price, rank, inserts + edit, place)
                best[end] = min(best.get(end, option), option)
    low = min(option[0] for option in best.values())
    best = {state: option for state, option in best.items() if option[0] <= low + REACH}
    texts = sorted({(rank, edits) for _, rank, edits, _ in best.values()})
    after = tuple((state, cost - low, texts.index((rank, edits))) for state, (cost, rank, edits, _) in sorted(best.items()))
    return after, tuple((best[state][3], best[state][2]) for state, _, _ in after)


class Step:
    """A node of the tree of edits; later nodes refer back to it, and one that nobody refers to is dropped."""

    __slots__ = ("before", "edits", "later", "state")

    def __init__(self, before: Step | None, state: int, edits: str):
        self.before, self.state, self.edits, self.later = before, state, edits, []
        if before:
            before.later.append(self)


def _drop(step: Step) -> None:
    while not step.later and step.before:
        step.before.later.remove(step)
        step = step.before


def repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Cheapest edits that give one conversation a legal order of roles; ties go to the first in ASCII order.

    turns are (turn, role, text, fault) in order. Yields (turn, fault, edit, old role,
    role, text) in order; inserted turns have no turn, fault or old role. Edits are
    given out as soon as all survivors descend from them, so memory holds only the
    turns that are still open.
    """
    root = Step(None, START, "")
    survivors, tips, waiting = ((START, 0, 0),), [root], deque()
    for row in turns:
        waiting.append(row)
        old, initial = tips, row[1][:1]
        survivors, moves = advance(survivors, initial if initial in ("s", "u", "a") else "", row[3])
        tips = [Step(old[place], state[0], edits) for state, (place, edits) in zip(survivors, moves, strict=True)]
        for step in old:
            while not step.later and step.before:
                step.before.later.remove(step)
                step = step.before
        while len(root.later) == 1:
            step = root.later[0]
            yield from _written(root.state, step.edits, step.state, waiting.popleft())
            step.before, root = None, step
    ends = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    step = tips[min((cost + INSERT * len(ends[state]), rank, ends[state], i) for i, (state, cost, rank) in enumerate(survivors))[3]]
    state, chosen = step.state, []
    while step is not root:
        chosen.append(step)
        step = step.before
    for step in reversed(chosen):
        yield from _written(step.before.state, step.edits, step.state, waiting.popleft())
    yield from _written(state, ends[state], ASSISTANT, ())


def _written(state: int, edits: str, end: int, row: tuple) -> Iterator[tuple]:
    """The rows that some edits between two states leave; all but inserted turns belong to row."""
    for edit in edits:
        if edit == "I":
            state = NEXT[state]
            yield None, None, edit, None, NAMES[state], ""
        else:
            turn, role, text, fault = row
            yield turn, fault, edit, role, NAMES[end] if edit == "R" else role, text


def with_faults(conversations: DataFrame) -> DataFrame:
    """Adds fault: blank (no visible character), duplicate (role and text of an earlier turn), truncated (no mark at the end), or null."""
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ).withColumn("mark", F.md5("text"))
    keys = ["conv_id", "role", "mark"]
    # Only texts that come back in a later turn are joined; copies within a turn lie side by side once sorted.
    order = F.coalesce("turn", F.lit(-(2**63)))
    first = rows.groupBy(*keys).agg(F.min(order).alias("first"), F.max(order).alias("last")).where("last > first")
    first = stored(first.select(*[F.col(k).alias(f"_{k}") for k in keys], "first"), "repeated-turns")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("mark") == F.col("_mark"))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", "blank").when(order > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.join(first, same, "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _adjacent(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Marks copies that follow each other within a turn."""
    last = None
    for turn, role, text, fault in turns:
        yield turn, role, text, "duplicate" if last == (turn, role, text) and fault != "blank" else fault
        last = turn, role, text


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in itertools.chain(rows, [None]):
        if held and (row is None or size > limit):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema.names)
            held, size = [], 0
        if row is not None:
            held.append(row)
            size += 200 + len(row[text])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))


EDITS = [("turn", pa.int64()), ("fault", pa.string()), ("edit", pa.string()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())]


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Repairs every conversation so that its roles are none, or an optional system and then user and assistant in turns.

    conversations has conv_id, turn, role and text. The result lists the edits in order,
    conversation by conversation within each partition: conv_id, turn, fault, edit
    (Keep, Rerole, Delete or Insert by initial), old_role, role and text. Blank and
    repeated turns are always deleted. A role counts by its first letter. Turns are
    taken by number, null first, and those of one number by role and text. A null role
    is an unknown one, a null text is blank, and rows without conv_id are one
    conversation. An empty table gives an empty result.

    One task reads a conversation as a sorted stream and holds only its open turns, so
    its length is not limited by memory.
    """
    known = conversations.schema["conv_id"].dataType.simpleString()
    ordered = with_faults(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *EDITS])
        groups = itertools.groupby(_rows(itertools.chain([first], batches)), lambda r: r[0])
        yield from _batches(((conv, *edit) for conv, own in groups for edit in repair(_adjacent(r[1:] for r in own))), schema, 6)

    return map_batches(ordered, run, f"conv_id {known}, turn long, fault string, edit string, old_role string, role string, text string")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summary(turns: Iterator[tuple]) -> tuple:
    """Counts of one conversation's faults, its edits, and the SHA-256 of what is left."""
    counts, audit, digest, separator = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), b""
    lowest = highest = before = None
    numbers = 0
    for turn, fault, edit, old_role, role, text in turns:
        audit.append(edit)
        counts["cost"] += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if fault:
            counts[fault] += 1
            counts["cost"] += TRUNCATED if fault == "truncated" and edit != "D" else 0
        if edit != "I":
            counts["illegal"] += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
            before = old_role
        if turn is not None and turn != highest:
            lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
        if edit != "D":
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
    counts["gaps"] = highest - lowest + 1 - numbers if numbers else 0
    return *counts.values(), "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults by kind, illegal neighbours, and the cost, edits and digest of its repair."""
    repaired = repaired_turns(conversations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        fields = [("conv_id", first.schema.field("conv_id").type), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
        groups = itertools.groupby(_rows(itertools.chain([first], batches)), lambda r: r[0])
        yield from _batches(((conv, *_summary(r[1:] for r in own)) for conv, own in groups), pa.schema(fields), 7)

    known = repaired.schema["conv_id"].dataType.simpleString()
    return map_batches(repaired, run, f"conv_id {known}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
