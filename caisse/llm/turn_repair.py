"""Repair of conversations whose turns do not alternate.

A conversation is an optional system turn and then user and assistant turns by
turns. Broken ones get the cheapest edits that make them so. Spark brings each
conversation's turns to one task in order; the task reads them as a stream and
keeps only the cheapest way to each of four states, so a conversation may be of
any length. What led to each state is noted in four bytes a turn, in a file
where there are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
COMPLETE = (".", "!", "?")
SPILL_BYTES = 4 << 20
RESULT_ROWS = 5000

# what a conversation holds so far: nothing, a system turn only, or a last turn of the user or the assistant
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# edits of one turn in the order of their letters: delete, insert one before and keep or rerole, keep, rerole
EDITS = ("D", "IK", "IR", "K", "R")
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_SHORT = 1
# turns missing at the end: a user's and an assistant's, or an assistant's
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NAMES = {USER: "user", ASSISTANT: "assistant"}
REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string, with_system boolean")
UNTOUCHED = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
             "repaired_sha256": hashlib.sha256().hexdigest(), "with_system": False}


def _answer(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _choices(initial: str) -> list[tuple[int, int, int, int]]:
    """(state before, state after, edit, cost) of all useful edits of a turn whose role begins so."""
    own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    found = []
    for before in range(4):
        for number, edit in enumerate(EDITS):
            if edit == "D":
                after = before
            else:
                reached = _answer(before) if edit[0] == "I" else before
                after = own if edit[-1] == "K" else _answer(reached)
                if after is None or after != _answer(reached) and (after, reached) != (SYSTEM, NOTHING):
                    continue
            found.append((before, after, number, sum(COSTS[letter] for letter in edit)))
    return found


CHOICES = {initial: _choices(initial) for initial in ("s", "u", "a", "")}
DELETE = [choice for choice in CHOICES[""] if EDITS[choice[2]] == "D"]


class Repair:
    """The cheapest repair of the turns read so far."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        # per state: cost, place of its edits in the order of all states' edits, digest of the repaired turns
        self.ways = {NOTHING: (0, 0, None)}
        self.notes = SpooledTemporaryFile(SPILL_BYTES)
        self.last_initial = self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, role: str, text: str, turn: int | None, repeated: bool) -> None:
        initial, said = role[:1], text.strip(SPACE)
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if not said.endswith(COMPLETE) else None
        if fault:
            self.counts[fault] += 1
        self._edit(role, text, DELETE if fault in ("blank", "duplicate") else CHOICES.get(initial, CHOICES[""]), fault == "truncated")

    def _edit(self, role: str, text: str, choices: list[tuple[int, int, int, int]], cut_short: bool) -> None:
        best: dict[int, tuple[int, int, int, int]] = {}
        for before, after, edit, cost in choices:
            if before in self.ways:
                way = (self.ways[before][0] + cost + (CUT_SHORT if cut_short and edit else 0), self.ways[before][1], edit, before)
                if after not in best or way < best[after]:
                    best[after] = way
        # no edit of one turn begins another's, so lists of edits compare by the first turn on which they differ
        order = sorted(best, key=lambda state: best[state][1:3])
        note, ways = bytearray(4), {}
        for place, after in enumerate(order):
            cost, _, edit, before = best[after]
            note[after] = before * len(EDITS) + edit
            ways[after] = (cost, place, self._digest(before, after, EDITS[edit], role, text))
        self.notes.write(note)
        self.ways = ways

    def _digest(self, before: int, after: int, edit: str, role: str, text: str):
        digest = self.ways[before][2]
        if edit[0] == "I":
            digest = _with_line(digest, f"{NAMES[_answer(before)]}:")
        if edit[-1] == "D":
            return digest
        return _with_line(digest, f"{role if edit[-1] == 'K' else NAMES[after]}:{text}")

    def result(self) -> dict:
        cost, _, closing, state = min((cost + len(CLOSING[state]) * COSTS["I"], place, CLOSING[state], state) for state, (cost, place, _) in self.ways.items())
        digest, last = self.ways[state][2], state
        for _ in closing:
            last = _answer(last)
            digest = _with_line(digest, f"{NAMES[last]}:")
        audit, with_system = bytearray(closing.encode()), state == SYSTEM
        for note in self._notes_from_the_end():
            state, edit = divmod(note[state], len(EDITS))
            audit += EDITS[edit][::-1].encode()
            with_system |= state == SYSTEM
        self.notes.close()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": audit[::-1].decode(),
                "repaired_sha256": (digest or hashlib.sha256()).hexdigest(), "with_system": with_system}

    def _notes_from_the_end(self) -> Iterator[bytes]:
        end = self.notes.tell()
        while end:
            begin = max(0, end - SPILL_BYTES)
            self.notes.seek(begin)
            block = self.notes.read(end - begin)
            for at in range(len(block) - 4, -4, -4):
                yield block[at : at + 4]
            end = begin


def _with_line(digest, line: str):
    """The digest of the lines so far and one more; the old digest stays as it is."""
    new = hashlib.sha256() if digest is None else digest.copy()
    new.update((line if digest is None else f"\n{line}").encode())
    return new


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of a sorted stream of turns; one may span many batches."""
    columns = [field.split()[0] for field in REPAIRS.split(", ")]
    current, done = None, []
    for batch in batches:
        for conv_id, turn, has_turn, role, text, repeated in batch.itertuples(index=False, name=None):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                if len(done) >= RESULT_ROWS:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
                current = Repair(conv_id)
            current.add(role, text, turn if has_turn else None, repeated)
    if current:
        done.append(current.result())
    yield pd.DataFrame(done, columns=columns)


def _in_order(turns: DataFrame) -> tuple[DataFrame, list]:
    """Turns without nulls, with ``copy``, how often role and text were said up to there, and what orders them."""
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = Window.partitionBy("conv_id", "role", "text").orderBy("has_turn", "turn")
    return known.withColumn("copy", F.row_number().over(said)), [F.col(c) for c in ("has_turn", "turn", "role", "text", "copy")]


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    Input: conv_id, turn, role and text; other columns are ignored. Turns are
    taken by ``turn``, unnumbered ones first, equal numbers by role and text.
    Null roles and texts count as empty, and an empty role fits nowhere; rows
    without conv_id are left out. A turn is blank, else a duplicate of an earlier one, else truncated when it
    does not end with one of ``.!?``. Keeping a turn costs nothing, giving it the user's or
    assistant's role 2, deleting it 3, inserting an empty one 2, leaving a
    truncated one 1; blank and duplicate turns must go. Of equally cheap
    repairs the one whose letters come first is taken. ``conversations``
    (conv_id) names those to report even if they have no turns.

    Output: conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost, audit (a letter
    an edit: D, I, K, R), repaired_sha256 (of lines ``role:text``) and
    with_system (whether the repaired conversation begins with a system turn).
    """
    known, order = _in_order(turns)
    stream = known.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    repairs = stream.select("conv_id", "turn", "has_turn", "role", "text", (F.col("copy") > 1).alias("repeated")).mapInPandas(_repairs, REPAIRS)
    if conversations is None:
        return repairs
    return conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(repairs, "conv_id", "left").fillna(UNTOUCHED)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The conversations with their cheapest repairs made: conv_id, turn (from 0), role, text."""
    known, order = _in_order(turns)
    in_conversation = Window.partitionBy("conv_id")
    known = known.withColumn("place", F.row_number().over(in_conversation.orderBy(*order))).select("conv_id", "place", "role", "text")
    edits = plan_repairs(turns).where("audit != ''").select("conv_id", "with_system", F.posexplode(F.split("audit", "")).alias("at", "edit"))
    so_far = in_conversation.orderBy("at")
    edits = edits.where("edit != ''").withColumns({
        "place": F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)),
        "turn": F.count_if(F.col("edit") != "D").over(so_far) - 1}).where("edit != 'D'")
    asks = F.pmod(F.col("turn") - F.col("with_system").cast("int"), F.lit(2)) == 0
    role = F.when(F.col("edit") == "K", F.col("role")).when(asks, NAMES[USER]).otherwise(NAMES[ASSISTANT])
    return edits.join(known, ["conv_id", "place"], "left").select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
