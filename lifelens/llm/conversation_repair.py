"""Cheapest repair of conversations whose turns are faulty or out of order.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Edits keep, re-role or
delete a turn, or insert an empty one.  The cheapest series of edits is the
best path through four states (nothing yet, after the system, the user, the
assistant), found by the Viterbi algorithm as the turns stream by.

The paths that may still win, one a state, form a tree of edits.  Each node
counts the paths through it.  As soon as all of them share an edit, it is
final and is given out, so a conversation of any length takes no more memory
than its undecided end.  Of equally cheap repairs, the one whose edit letters
sort first wins; how the whole undecided ends compare is carried along as a
ranking of the paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state that a user or an assistant turn leads to; the other one isn't allowed there.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {(state, ROLES[then][0]): then for state, then in _NEXT.items()} | {(NOTHING, "s"): SYSTEM}
# Up to two turns may be inserted before an edit: (letters, cost, states entered).  Three lead where one does.
_INSERTS = {s: [("", 0, ()), ("I", INSERT, (_NEXT[s],)), ("II", 2 * INSERT, (_NEXT[s], _NEXT[_NEXT[s]]))] for s in _NEXT}
# What it costs at most to go on from one state as from another: (from, as from) -> cost.
_INSTEAD = {
    (ASSISTANT, SYSTEM): 0, (NOTHING, SYSTEM): 0, (ASSISTANT, NOTHING): DELETE,
    (ASSISTANT, USER): INSERT, (SYSTEM, USER): INSERT, (NOTHING, USER): INSERT, (USER, ASSISTANT): INSERT,
    (USER, SYSTEM): INSERT, (USER, NOTHING): INSERT + DELETE,
    (NOTHING, ASSISTANT): 2 * INSERT, (SYSTEM, ASSISTANT): 2 * INSERT, (SYSTEM, NOTHING): 2 * INSERT + DELETE,
}


class _Edit:
    """A node of the tree: the edits of one turn, and how many paths and later edits hold it."""

    __slots__ = ("parent", "after", "held", "edits")

    def __init__(self, parent: _Edit | None, edits: list[tuple[str, str | None, str | None]]) -> None:
        self.parent, self.after, self.held, self.edits = parent, [], 1, edits
        if parent is not None:
            parent.after.append(self)
            parent.held += 1

    def release(self) -> None:
        node = self
        node.held -= 1
        while not node.held and node.parent is not None:
            node.parent.after.remove(node)
            node = node.parent
            node.held -= 1


class Repair:
    """The repair of one conversation, fed turn by turn; gives out edits (letter, role, text) once they are final."""

    def __init__(self) -> None:
        self.final = _Edit(None, [])
        # Per state: cost and node of its best path.  The paths are listed in the order of their letters.
        self.paths: dict[int, tuple[int, _Edit]] = {NOTHING: (0, self.final)}
        self.cost = 0

    def add(self, role: str, text: str, *, unusable: bool, truncated: bool) -> Iterator[tuple[str, str | None, str | None]]:
        """Take the next turn.  An unusable one must be deleted; keeping a truncated one costs extra."""
        best: dict[int, tuple] = {}
        extra = TRUNCATED if truncated else 0
        for rank, (state, (cost, node)) in enumerate(self.paths.items()):
            for letters, paid, entered in _INSERTS[state]:
                at = entered[-1] if entered else state
                choices = [("D", DELETE, at)]
                if not unusable:
                    choices.append(("R", RE_ROLE + extra, _NEXT[at]))
                    if (at, role[:1]) in _KEPT:
                        choices.append(("K", extra, _KEPT[at, role[:1]]))
                for letter, price, then in choices:
                    path = (cost + paid + price, rank, letters + letter, entered, node)
                    if then not in best or path[:3] < best[then][:3]:
                        best[then] = path
        # Drop a path when another one can do whatever it may do later for less.
        kept = [
            (path[1:3], then, path)
            for then, path in best.items()
            if not any(other[0] + _INSTEAD[state, then] < path[0] for state, other in best.items() if state != then)
        ]
        old = [node for _, node in self.paths.values()]
        self.paths = {}
        for _, then, (cost, _, letters, entered, node) in sorted(kept, key=lambda k: k[0]):
            edits = [("I", ROLES[state], "") for state in entered]
            edits.append((letters[-1], *{"D": (None, None), "R": (ROLES.get(then), text), "K": (role, text)}[letters[-1]]))
            self.paths[then] = cost, _Edit(node, edits)
        for node in old:
            node.release()
        yield from self._decided()

    def _decided(self) -> Iterator[tuple[str, str | None, str | None]]:
        while self.final.held == 1 and len(self.final.after) == 1:
            self.final = self.final.after[0]
            self.final.parent = None
            yield from self.final.edits

    def finish(self) -> Iterator[tuple[str, str | None, str | None]]:
        """End the conversation and give out all remaining edits; `cost` is then the price of the repair."""
        missing = {NOTHING: (), ASSISTANT: (), USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}
        ends = [(cost + INSERT * len(missing[s]), rank, s) for rank, (s, (cost, _)) in enumerate(self.paths.items())]
        self.cost, _, state = min(ends)
        node, left = self.paths[state][1], []
        while node is not self.final:
            left.append(node.edits)
            node = node.parent
        for edits in reversed(left):
            yield from edits
        yield from (("I", ROLES[s], "") for s in missing[state])


class _Conversation:
    """Counts, faults and repair of one conversation as its turns arrive."""

    def __init__(self) -> None:
        self.repair, self.audit, self.digest = Repair(), bytearray(), hashlib.sha256()
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.repaired = 0
        self.first = self.last = self.role = None

    def _note(self, edits: Iterator[tuple]) -> Iterator[tuple]:
        for letter, role, text in edits:
            self.audit += letter.encode()
            if role is not None:
                self.digest.update((("\n" if self.repaired else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                self.repaired += 1
            yield letter, role, text

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        said = text.rstrip(WHITE_SPACE)
        blank, cut = not said, said[-1:] not in SENTENCE_ENDS
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut and not repeated and not blank
        return self._note(self.repair.add(role, text, unusable=blank or repeated, truncated=cut))

    def finish(self) -> Iterator[tuple]:
        return self._note(self.repair.finish())

    def summary(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        faults = (self.blank, self.duplicate, self.truncated, self.illegal)
        return gaps, *faults, self.repair.cost, self.audit.decode(), self.digest.hexdigest()


SUMMARY_TYPES = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
TURN_TYPES = "conv_id long, step long, edit string, role string, text string"
# Text characters that a task hands to Spark at once.
_OUTPUT_CHARS = 8_000_000


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation and turn number, with whether role and text were there before.

    One shuffle, by conversation, serves the search for repeats and the order.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    seen = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(earlier) > 1)
    return seen.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")


def _repaired(turns: DataFrame, types: str, *, summaries: bool) -> DataFrame:
    names = [field.split()[0] for field in types.split(", ")]
    kinds = [pa.string() if field.endswith("string") else pa.int64() for field in types.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, conv_id, step = None, None, 0
        rows, size = [], 0

        def results(edits: Iterator[tuple], ended: bool) -> Iterator[tuple]:
            nonlocal step
            for edit in edits:
                step += 1
                if not summaries:
                    yield conv_id, step, *edit
            if ended and summaries:
                yield conv_id, *conversation.summary()

        def all_results() -> Iterator[tuple]:
            nonlocal conversation, conv_id, step
            for source in batches:
                for own_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in source.columns), strict=True):
                    if conversation is None or own_id != conv_id:
                        if conversation is not None:
                            yield from results(conversation.finish(), True)
                        conversation, conv_id, step = _Conversation(), own_id, 0
                    yield from results(conversation.add(turn, role, text, repeated), False)
            if conversation is not None:
                yield from results(conversation.finish(), True)

        for row in all_results():
            rows.append(row)
            size += 100 + len(row[-1] or "") + len(row[-2] or "")
            if size > _OUTPUT_CHARS:
                yield batch(rows)
                rows, size = [], 0
        yield batch(rows)

    return _in_order(turns).mapInArrow(run, types)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation's cheapest repair, in order: conv_id, step, edit, role and text.

    `turns` has conv_id, turn, role and text.  The edits are K (keep), R
    (re-role), I (insert) and D (delete, without role and text); without the
    deleted ones, the rows are the repaired conversation.  A turn that is
    blank or repeats an earlier one is always deleted.

    Turns are taken by turn number, those without one first; equal numbers by
    role and text.  A null role or text counts as one space.  Repeated rows
    are repeats.  Other columns are ignored, and an empty table stays empty.
    """
    return _repaired(turns, TURN_TYPES, summaries=False)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its cheapest repair, and the repaired text's digest.

    gaps counts missing turn numbers, and illegal neighbours whose roles don't
    follow each other; blank, duplicate and truncated count turns by their
    first fault.  Rows are treated as in `repair_turns`.  `conversations` may
    name conversations (conv_id) to report even if no turn is left of them.
    """
    found = _repaired(turns, SUMMARY_TYPES, summaries=True)
    if conversations is None:
        return found
    names = [field.split()[0] for field in SUMMARY_TYPES.split(", ")]
    nothing = _Conversation()
    for _ in nothing.finish():
        pass
    defaults = dict(zip(names[1:], nothing.summary(), strict=True))
    known = conversations.select(F.col("conv_id").cast("long").alias("known_id")).distinct()
    return known.join(found, F.col("known_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("known_id").alias("conv_id"), *(F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items())
    )
