"""Repair chat conversations with the fewest edits, and keep an audit of them.

A repaired conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Dynamic programming goes through the turns in
order and keeps the cheapest edits for each role that the repaired turns may end with.
These edit sequences share their beginnings as linked nodes. Sequences of equal cost are
compared by finding their common prefix through the nodes' 1st, 2nd, 4th... ancestors.
As soon as all sequences agree on a beginning, its turns are put out and forgotten, so a
task holds the undecided end of one conversation, however long that is.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotgrid.session import ship_by_value

ship_by_value(__name__)

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 3
WHITE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: What the repaired turns end with ("" before the first), and what each next role leads to.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
LEGAL = ("su", "ua", "au")
#: Nodes after which the settled beginning is looked for.
SETTLE = 4096

EDITS = ("conv_id long, step long, edit string, fault string, illegal boolean, new_turn boolean, cost long, "
         "turn long, role string, text string")


class Sequences:
    """Edit sequences as linked nodes; equal sequences are the same node."""

    def __init__(self) -> None:
        self.edit, self.depth, self.hash = [""], [0], [7]
        #: Each node's ancestors 1, 2, 4, ... steps up.
        self.above: list[list[int]] = [[]]
        self.known: dict[int, int] = {}

    def extended(self, node: int, edit: str) -> int:
        """The node of a sequence with one more edit; equal hashes are settled by comparing the nodes."""
        rolled = key = (self.hash[node] * 1_000_003 + ord(edit)) % ((1 << 61) - 1)
        while (found := self.known.get(key)) is not None:
            if self.edit[found] == edit and self.above[found][0] == node:
                return found
            key += 1
        new, above, up = len(self.edit), [node], node
        while len(self.above[up]) >= len(above):
            up = self.above[up][len(above) - 1]
            above.append(up)
        self.known[key] = new
        self.edit.append(edit)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(rolled)
        self.above.append(above)
        return new

    def ancestor(self, node: int, depth: int) -> int:
        while (up := self.depth[node] - depth) > 0:
            node = self.above[node][up.bit_length() - 1]
        return node

    def fork(self, a: int, b: int) -> tuple[int, int]:
        """The first nodes, at equal depth, in which two sequences differ; a node twice if one begins the other."""
        depth = min(self.depth[a], self.depth[b])
        a, b = self.ancestor(a, depth), self.ancestor(b, depth)
        if a != b:
            for k in reversed(range(len(self.above[a]))):
                if k < len(self.above[a]) and self.above[a][k] != self.above[b][k]:
                    a, b = self.above[a][k], self.above[b][k]
        return a, b

    def less(self, a: int, b: int) -> bool:
        """Whether sequence a comes before b in the order of their letters."""
        x, y = self.fork(a, b)
        return self.depth[a] < self.depth[b] if x == y else self.edit[x] < self.edit[y]

    def letters(self, node: int, start: int = 0) -> str:
        found = []
        while node != start:
            found.append(self.edit[node])
            node = self.above[node][0]
        return "".join(reversed(found))


class Conversation:
    """Repairs one conversation whose turns are added in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.step, self.ends = conv_id, 0, ""
        self.last_turn = self.last_role = None
        self.waiting: deque[tuple] = deque()
        self.sequences, self.limit = Sequences(), SETTLE
        self.best = self._with_inserts({"": (0, 0)})

    def _offer(self, best: dict, end: str, cost: int, node: int, edit: str) -> None:
        held = best.get(end)
        if held is None or cost < held[0]:
            best[end] = (cost, self.sequences.extended(node, edit))
        elif cost == held[0] and self.sequences.less(new := self.sequences.extended(node, edit), held[1]):
            best[end] = (cost, new)

    def _with_inserts(self, best: dict) -> dict:
        for _ in range(2):
            for end in tuple(best):
                cost, node = best[end]
                for role, then in FOLLOWS[end].items():
                    if role in ROLES:
                        self._offer(best, then, cost + COST[INSERT], node, INSERT)
        # An end that every continuation can do better without is given up, so that the others come to agree.
        if "a" in best:
            for end, gain in (("", COST[DELETE]), ("s", 0)):
                if end in best and best[end][0] > best["a"][0] + gain:
                    del best[end]
        return best

    def add(self, turn: int | None, role: str | None, text: str | None, repeated: bool) -> Iterator[tuple]:
        """Take the next turn; yields the edits that are settled by now."""
        initial = (role or " ")[0]
        last = (text or "").rstrip(WHITE)[-1:]
        fault = BLANK if not last else DUPLICATE if repeated else None if last in ".!?" else TRUNCATED
        illegal = self.last_role is not None and self.last_role + initial not in LEGAL
        new_turn = turn is not None and turn != self.last_turn
        self.last_role, self.last_turn = initial, turn
        self.waiting.append((fault, illegal, new_turn, turn, role, text))
        best: dict = {}
        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        for end, (cost, node) in self.best.items():
            self._offer(best, end, cost + COST[DELETE], node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            for to, then in FOLLOWS[end].items():
                if to == initial:
                    self._offer(best, then, cost + stays, node, KEEP)
                elif to in ROLES:
                    self._offer(best, then, cost + COST[REROLE] + stays, node, REROLE)
        self.best = self._with_inserts(best)
        if len(self.sequences.edit) > self.limit:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Put out the edits that all sequences begin with, and keep only what differs."""
        old, nodes = self.sequences, [node for _, node in self.best.values()]
        common = nodes[0]
        for node in nodes[1:]:
            a, b = old.fork(common, node)
            common = a if a == b else old.above[a][0]
        yield from self._edits(old.letters(common))
        self.sequences = Sequences()
        for end, (cost, node) in self.best.items():
            new = 0
            for edit in old.letters(node, common):
                new = self.sequences.extended(new, edit)
            self.best[end] = (cost, new)
        self.limit = SETTLE + 2 * len(self.sequences.edit)

    def _edits(self, letters: str) -> Iterator[tuple]:
        for edit in letters:
            row = (None, False, False, None, None, "") if edit == INSERT else self.waiting.popleft()
            fault, illegal, new_turn, turn, role, text = row
            cost = COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            if edit != DELETE:
                self.ends = role[0] if edit == KEEP else next(r for r in FOLLOWS[self.ends] if r in ROLES)
                role = role if edit == KEEP else ROLES[self.ends]
            yield self.conv_id, self.step, edit, fault, illegal, new_turn, cost, turn, role, text
            self.step += 1

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, once all turns are added."""
        (cost, node), *others = (self.best[end] for end in COMPLETE if end in self.best)
        for other_cost, other in others:
            if other_cost < cost or (other_cost == cost and self.sequences.less(other, node)):
                cost, node = other_cost, other
        yield from self._edits(self.sequences.letters(node))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of all conversations in sorted batches of (conv_id, turn, role, text, repeated)."""
    now = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield from now.finish()
                now = Conversation(conv_id)
            yield from now.add(*turn)
    if now is not None:
        yield from now.finish()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[text_at] or "")
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation and sorted within it, each told whether its role and text stood there before."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return (rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))


def repair(turns: DataFrame) -> DataFrame:
    """One row for every edit that repairs the conversations in `turns` (conv_id, turn, role, text).

    Turns are taken in order of `turn` (nulls first; equal ones by role and text). Blank
    and repeated turns are deleted; others are kept (K), given another role (R) or deleted
    (D), and empty ones are inserted (I), whichever costs least. Of equal costs, the edits
    whose letters come first in the alphabet are taken. `role` and `text` are those of the repaired
    conversation, but for deleted turns, which show what was deleted. `illegal` marks turns that
    may not follow the one before them; `new_turn` marks a turn number's first row.
    Null roles and texts count as blank. Other columns are ignored; an empty table gives no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                        ("illegal", pa.bool_()), ("new_turn", pa.bool_()), ("cost", pa.int64()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])
    return _in_order(turns).mapInArrow(lambda batches: _in_batches(_edited(batches), schema, -1), EDITS)


AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _summed(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its edits in order, whose texts are hashed as they pass."""
    conv_id, started = None, False

    def row() -> tuple:
        gaps = high - low + 1 - turns if turns else 0
        return (conv_id, gaps, *(faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), wrong, total, "".join(audit),
                digest.hexdigest())

    for conv, _, edit, fault, illegal, new_turn, cost, turn, role, text in edits:
        if not started or conv != conv_id:
            if started:
                yield row()
            conv_id, started, digest, audit = conv, True, hashlib.sha256(), []
            faults = dict.fromkeys((None, BLANK, DUPLICATE, TRUNCATED), 0)
            wrong = total = turns = 0
            low = high = None
            between = b""
        faults[fault] += 1
        wrong += illegal
        total += cost
        audit.append(edit)
        if new_turn:
            turns += 1
            low, high = turn if low is None else low, turn
        if edit != DELETE:
            digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            between = b"\n"
    if started:
        yield row()


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation in `turns`: its faults, the cost and letters of its edits, and a digest.

    `gaps` counts the turn numbers missing between the least and the greatest; `illegal` the
    turns that may not follow the one before. The digest is the SHA-256 of the repaired turns as
    `role:text`, joined by line feeds. See `repair` for the rules and for unusual rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return _in_order(turns).mapInArrow(lambda batches: _in_batches(_summed(_edited(batches)), schema, -2), AUDITS)
