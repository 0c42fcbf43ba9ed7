"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Each turn is kept, given another role or deleted, and
empty turns are inserted, so that the roles fit.

Each conversation becomes a signature, one letter for the role and fault of each
turn. Signatures sorted from their ends share suffixes with their neighbours, so
each suffix is a node of an automaton whose cost-to-go and best next edit, for
every state of the role grammar, are computed once and serve all conversations
that end alike. (A suffix on the border of two tasks is computed in both.) Costs
are kept relative to the cheapest state, so equal decisions are one shared entry
and memory grows with the longest conversation only. Common signatures spread
over tasks by id.

Defined results: null roles and texts count as empty, and null turns as no turns.
A conversation without turns is sound. Empty tables give empty results. Rows that
repeat a ``conv_id`` are repaired each for itself. Other columns stay, except
those named like the new ones, which are replaced.
"""

from __future__ import annotations

from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

from barkeep.llm.rows import annotate
from barkeep.session import stage

# Grammar states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
# The state that a user or assistant turn leads to from each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
# The letter of a turn that must go; others are s, u, a or x by role, in upper case if truncated.
GONE = "d"

# Only these are white space; wider Unicode spaces are text.
WHITE = " \t\n\v\f\r"

FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
REPAIR = "cost long, audit string, repaired array<struct<role:string,text:string>>"


def _turns(batch: pa.RecordBatch) -> list[list[tuple]]:
    return [[(t["turn"], t["role"] or "", t["text"] or "") for t in turns or ()]
            for turns in batch.column("turns").to_pylist()]


def _faults(turns: list[tuple]) -> tuple:
    """Counts of one conversation's faults, and its signature from the last turn to the first."""
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    seen, letters = set(), []
    blank = duplicate = truncated = 0
    for _, role, text in turns:
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        said = text.rstrip(WHITE)
        if not said:
            blank, letter = blank + 1, GONE
        elif (role, text) in seen:
            duplicate, letter = duplicate + 1, GONE
        elif said[-1] not in ".!?":
            truncated, letter = truncated + 1, letter.upper()
        seen.add((role, text))
        letters.append(letter)
    illegal = sum(a[1][:1] + b[1][:1] not in SOUND_PAIRS for a, b in zip(turns, turns[1:]))
    return gaps, blank, duplicate, truncated, illegal, "".join(reversed(letters))


def _find_faults():
    names = [field.split()[0] for field in FAULTS.split(", ")]
    return lambda batch: dict(zip(names, map(list, zip(*map(_faults, _turns(batch)))))) or {n: [] for n in names}


@cache
def _decide(letter: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """Cheapest edits before a turn, given the costs after it.

    Returns the least cost over the grammar states, each state's cost above it,
    and each state's next edit. Of equally cheap edits the first by initial is
    taken. As an edit's initial settles what follows, this gives the least
    sequence of initials. An empty letter stands for the end.
    """
    options = []
    for state in range(4):
        edits = {}
        if not letter:
            if state in (START, ASSISTANT):
                edits[""] = 0
        else:
            edits["D"] = DELETE_COST + after[state]
            if letter != GONE:
                extra = TRUNCATED_COST if letter.isupper() else 0
                kept = KEEP.get((state, letter.lower()))
                if kept is not None:
                    edits["K"] = extra + after[kept]
                edits["R"] = ROLE_COST + extra + after[NEXT[state]]
        options.append(edits)
    costs = [min(edits.values(), default=10 ** 9) for edits in options]
    for _ in range(4):  # insertions lead from state to state before the same turn
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    for state, edits in enumerate(options):
        edits["I"] = INSERT_COST + costs[NEXT[state]]
    best = [min(edit for edit, cost in edits.items() if cost == costs[state])
            for state, edits in enumerate(options)]
    least = min(costs)
    return least, tuple(cost - least for cost in costs), tuple(best)


class SuffixAutomaton:
    """Nodes of the current signature's suffixes, the shared ones kept from the signature before."""

    def __init__(self) -> None:
        least, costs, edits = _decide("", ())
        self.signature, self.nodes = "", [(least, costs, edits)]

    def read(self, signature: str) -> None:
        """Move to a signature, given from its end."""
        shared = len(commonprefix((self.signature, signature)))
        del self.nodes[shared + 1:]
        for letter in signature[shared:]:
            before = self.nodes[-1]
            least, costs, edits = _decide(letter, before[1])
            self.nodes.append((before[0] + least, costs, edits))
        self.signature = signature

    def repair(self, turns: list[tuple]) -> tuple[int, str, list[dict]]:
        """Cost, initials of the edits, and the repaired turns of the current signature's conversation."""
        least, costs, _ = self.nodes[-1]
        left, state, audit, repaired = len(turns), START, [], []
        while edit := self.nodes[left][2][state]:
            audit.append(edit)
            if edit == "I":
                state = NEXT[state]
                repaired.append({"role": ROLES[state], "text": ""})
                continue
            _, role, text = turns[len(turns) - left]
            left -= 1
            if edit == "D":
                continue
            state = KEEP[state, role[:1]] if edit == "K" else NEXT[state]
            repaired.append({"role": role if edit == "K" else ROLES[state], "text": text})
        return least + costs[START], "".join(audit), repaired


def _repair_all():
    automaton = SuffixAutomaton()

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        out = {"cost": [], "audit": [], "repaired": []}
        for turns, signature in zip(_turns(batch), batch.column("signature").to_pylist()):
            if signature != automaton.signature:
                automaton.read(signature)
            for column, value in zip(out.values(), automaton.repair(turns)):
                column.append(value)
        return out

    return run


def repair_turns(conversations: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``conversations (conv_id, turns)`` with their faults, the cheapest edits and the repaired turns.

    ``turns`` is an array of ``(turn, role, text)`` in order. Each turn's first
    fault counts: ``blank`` text, ``duplicate`` of an earlier role and text, or
    ``truncated``, without a final stop. Blank and duplicate turns are deleted.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    don't follow each other. ``audit`` holds the initials of the edits: keep,
    re-role, delete, insert.

    The result reads a table under the session's checkpoint folder.
    """
    signed, _ = stage(annotate(conversations, FAULTS, _find_faults), "turn-signatures")
    near = signed.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature", "conv_id")
    return annotate(near, REPAIR, _repair_all, drop=("signature", *drop))
