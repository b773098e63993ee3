"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A repaired conversation may start with a system turn and then alternates between user and assistant, ending with the
assistant. The cheapest edits are found by a Viterbi search over the role of the last turn kept. Its surviving paths
form a tree of back pointers; as soon as all of them go through one node, the edits before it are certain and are
given out, so only the undecided end of a conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodweave.llm.tables import strings

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# From any state, the future of any other one can be followed with at most two more insertions.
HOPELESS = 2 * INSERT_COST
ROLES = {"u": "user", "a": "assistant"}
LEGAL = frozenset(("su", "ua", "au"))
ROWS_OUT = 1024
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


class Step:
    """What a path does with one turn: a node of the back-pointer tree."""

    __slots__ = ("before", "after", "state", "cost", "rank", "edits", "role", "text")

    def __init__(self, before: Step | None, state: str, cost: int, edits: str, role: str, text: str) -> None:
        self.before, self.state, self.cost, self.edits, self.role, self.text = before, state, cost, edits, role, text
        # Paths that go on from here.
        self.after: list[Step] = []
        # Place among the survivors by all edits so far, in code-point order.
        self.rank = 0


class Repair:
    """The search over one conversation. States are the initial of the last turn kept, or nothing."""

    def __init__(self) -> None:
        self.root = Step(None, "", 0, "", "", "")
        self.survivors = [self.root]

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple[str, str, str]]:
        """Read one more turn; yields the edits that are certain by now: letter, role and text of the result."""
        best: dict[str, tuple[int, int, str, Step, str]] = {}

        def offer(state: str, cost: int, last: Step, edits: str, new_role: str) -> None:
            # Two survivors never differ by insertions at the end alone, so their ranks compare all of their edits.
            found = (cost, last.rank, edits, last, new_role)
            if state not in best or found[:3] < best[state][:3]:
                best[state] = found

        initial, extra = role[:1], TRUNCATED_COST if fault == TRUNCATED else 0
        for last in self.survivors:
            offer(last.state, last.cost + DELETE_COST, last, "D", "")
            if fault in (BLANK, DUPLICATE):
                continue
            if initial == "s" and not last.state:
                offer("s", last.cost + extra, last, "K", role)
            for state, name in ROLES.items():
                insert = (last.state == "u") == (state == "u")
                cost = last.cost + extra + INSERT_COST * insert + REROLE_COST * (initial != state)
                offer(state, cost, last, "I" * insert + ("K" if initial == state else "R"), role if initial == state else name)
        lowest = min(found[0] for found in best.values())
        kept = sorted((rank, edits, cost, state, last, new) for state, (cost, rank, edits, last, new) in best.items()
                      if cost <= lowest + HOPELESS)
        old, self.survivors = self.survivors, []
        for place, (_, edits, cost, state, last, new_role) in enumerate(kept):
            step = Step(last, state, cost, edits, new_role, text)
            step.rank = place
            last.after.append(step)
            self.survivors.append(step)
        for step in old:
            while not step.after and step.before is not None:
                step.before.after.remove(step)
                step = step.before
        yield from self._certain()

    def _certain(self) -> Iterator[tuple[str, str, str]]:
        while len(self.root.after) == 1:
            last, self.root = self.root.state, self.root.after[0]
            self.root.before = None
            yield from self._results(self.root, last)

    def _results(self, step: Step, last: str) -> Iterator[tuple[str, str, str]]:
        if step.edits[0] == "I":
            yield "I", ROLES["a" if last == "u" else "u"], ""
        yield step.edits[-1], step.role, step.text

    def end(self) -> tuple[int, list[tuple[str, str, str]]]:
        """The cost of the whole repair and the edits that were still open."""
        missing = {"": [], "s": ["u", "a"], "u": ["a"], "a": []}
        last = min(self.survivors, key=lambda step: (step.cost + INSERT_COST * len(missing[step.state]), step.rank))
        path, step = [], last
        while step is not self.root:
            path.append(step)
            step = step.before
        edits = [edit for step in reversed(path) for edit in self._results(step, step.before.state)]
        added = missing[last.state]
        return last.cost + INSERT_COST * len(added), edits + [("I", ROLES[state], "") for state in added]


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, turn, role, text and fault of each row, few at a time as Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            ids, turns, roles, texts, faults = batch.slice(at, 64).columns[:5]
            yield from zip(ids.to_pylist(), turns.to_pylist(), strings(roles), strings(texts), faults.to_pylist())


class Report:
    """Counts over one conversation's turns as they come in, and a digest of the repaired ones."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.distinct = 0
        self.initial = self.first = self.last = None
        self.repair, self.audit, self.digest, self.separator = Repair(), [], hashlib.sha256(), b""

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in LEGAL
        self.initial = role[:1]
        self._write(self.repair.add(role, text, fault))

    def _write(self, edits: Iterable[tuple[str, str, str]]) -> None:
        for edit, role, text in edits:
            self.audit.append(edit)
            if edit != "D":
                self.digest.update(self.separator + f"{role}:{text}".encode("utf-8", "replace"))
                self.separator = b"\n"

    def end(self) -> tuple:
        cost, edits = self.repair.end()
        self._write(edits)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest()


REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
EDITS = "place bigint, edit string, role string, text string"


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    report, current = None, None
    for ident, turn, role, text, fault in _turns(batches):
        if report is None or ident != current:
            if report is not None:
                yield current, *report.end()
            report, current = Report(), ident
        report.add(turn, role, text, fault)
    if report is not None:
        yield current, *report.end()


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    repair, current, place = None, None, 0
    for ident, _, role, text, fault in _turns(batches):
        if repair is None or ident != current:
            if repair is not None:
                yield from ((current, place + i, *edit) for i, edit in enumerate(repair.end()[1]))
            repair, current, place = Repair(), ident, 0
        for edit in repair.add(role, text, fault):
            yield current, place, *edit
            place += 1
    if repair is not None:
        yield from ((current, place + i, *edit) for i, edit in enumerate(repair.end()[1]))


def _streamed(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, results, columns: str) -> DataFrame:
    """Run ``results`` over the ordered turns of every conversation, with each turn's first fault."""
    spaces = r"[\x20\x09-\x0D]"
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).try_cast("bigint").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text.alias("text"),
                        F.md5(text.cast("binary")).alias("digest"))
    # One shuffle serves both the search for repeated turns and the ordered stream.
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(order[0])) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("seen"), DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?]{spaces}*\z"), TRUNCATED))
    ordered = (rows.repartition("id").withColumn("seen", seen).sortWithinPartitions("id", *order)
               .select("id", "turn", "role", "text", fault.alias("fault")))
    schema = T.StructType([T.StructField(id_col, turns.schema[id_col].dataType), *T.StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        kind, found = to_arrow_schema(schema), []
        for row in results(batches):
            found.append(row)
            if len(found) == ROWS_OUT:
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*found), kind)], schema=kind)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*found), kind)], schema=kind)
    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, one row per edit: the id, ``place``, ``edit``, ``role`` and ``text``.

    Turns are taken by number, null first, equal numbers by role and text. Edit ``K`` keeps a turn, ``R`` (cost 1) gives it the role user
    or assistant, ``D`` (2) deletes it and ``I`` (5) inserts an empty one. Blank turns and those that repeat an
    earlier role and text must be deleted; a turn that doesn't end in ``.``, ``!`` or ``?`` costs 5 unless it is deleted. Among equally
    cheap repairs, the one whose edits come first in code-point order is taken. A deleted turn
    has an empty role. Null roles and texts count as empty, rows with a null id as one conversation; other columns are ignored.
    """
    return _streamed(turns, id_col, turn_col, role_col, text_col, _edits, EDITS)


def conversation_reports(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and ``cost``, ``audit`` and digest of the repair that ``repair_conversations`` makes.

    ``gaps`` counts turn numbers missing between the lowest and the highest. ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``illegal`` neighbouring turns whose roles may not follow each other. ``audit`` holds the
    letters of the edits. ``repaired_sha256`` is taken over the lines ``role:text`` that result, joined by newlines.
    """
    return _streamed(turns, id_col, turn_col, role_col, text_col, _reports, REPORT)
