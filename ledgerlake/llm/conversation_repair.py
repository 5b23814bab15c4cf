"""Repair of a conversation's structure with the fewest costly edits.

A sound conversation has turns of the roles user and assistant in alternation,
whole pairs only, after at most one system turn; a conversation without turns is sound,
too.  Turns can be kept, given another role or deleted, and empty turns inserted.
All ways to do so form a lattice: a node is the number of turns read and the last
role written, an edge is one edit.  Two Dijkstra searches, from the start and from
the sound ends, meet in its middle and give the cheapest edits.  Among equally
cheap ones the audit decides, the string of the edits' initials.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results

#: What the edits cost.  A turn that stays although its text is cut off costs more.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: Last role written: none, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (NOTHING, ASSISTANT)
_AFTER = {
    "s": [(NOTHING, SYSTEM)],
    "u": [(NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
_INSERTS = [(was, now, INSERT, "I") for was, now in _AFTER["u"] + _AFTER["a"]]

#: Turns searched at once.  Longer conversations are searched in stretches, from every state to every other.
STRETCH = 256

_NO_TEXT = re.compile(r"[\x20\x09-\x0D]*")
_ENDED = re.compile(r"(?s).*[.!?][\x20\x09-\x0D]*")


@lru_cache(maxsize=None)
def _edits(kind: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, initial) of each edit of a turn.

    A kind is the role's initial, '-' for other roles, as a capital if the text is cut off; or 'x' if the turn must go.
    """
    edits = [(state, state, DELETE, "D") for state in range(4)]
    if kind != "x":
        stays = CUT_OFF if kind.isupper() or kind == "_" else 0
        edits += [(was, now, stays, "K") for was, now in _AFTER.get(kind.lower(), [])]
        edits += [(was, now, stays + RELABEL, "R") for was, now in _AFTER["u"] + _AFTER["a"]]
    return edits


def _search(kinds: str, start: int, goals: tuple[int, ...]) -> tuple[float, str]:
    """Cost and audit of the best way from one state to any goal, over all these turns."""
    n, best = len(kinds), (float("inf"), "")
    if not n:
        return (0, "") if start in goals else best
    # per side: cost and audit of every node reached, the nodes whose label is final, and the heap
    labels = {(0, start): (0, "")}, {(n, goal): (0, "") for goal in goals}
    final = set(), set()
    heaps = [(0, 0, start)], [(0, 0, goal) for goal in goals]
    # Heaps are ordered by cost, then by turns read, so that edits without cost come in order, too.  They stop only
    # when no crossing can be as cheap as the best one, so that all equally cheap ones are compared.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        back = heaps[1][0] < heaps[0][0]
        cost, depth, state = heapq.heappop(heaps[back])
        read = n - depth if back else depth
        if (read, state) in final[back]:
            continue
        final[back].add((read, state))
        audit = labels[back][read, state][1]
        turn = _edits(kinds[read - 1 if back else read]) if depth < n else []
        for moves, step in ((turn, 1), (_INSERTS, 0)):
            for was, now, price, initial in moves:
                if state != (now if back else was):
                    continue
                node = (read - step, was) if back else (read + step, now)
                label = cost + price, initial + audit if back else audit + initial
                if node not in labels[back] or label < labels[back][node]:
                    labels[back][node] = label
                    heapq.heappush(heaps[back], (label[0], depth + step, node[1]))
                if node in final[not back]:
                    far_cost, far_audit = labels[not back][node]
                    whole = far_audit + label[1] if back else label[1] + far_audit
                    best = min(best, (label[0] + far_cost, whole))
    return best


@lru_cache(maxsize=1 << 14)
def _short_audit(kinds: str) -> tuple[int, str]:
    return _search(kinds, NOTHING, SOUND)


def cheapest_audit(kinds: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given its turns' kinds."""
    if len(kinds) <= STRETCH:
        return _short_audit(kinds)
    reached = {NOTHING: (0, "")}
    for i in range(0, len(kinds), STRETCH):
        following: dict[int, tuple[int, str]] = {}
        for state, (cost, audit) in reached.items():
            for goal in range(4):
                more, edits = _search(kinds[i : i + STRETCH], state, (goal,))
                following[goal] = min(following.get(goal, (float("inf"), "")), (cost + more, audit + edits))
        reached = following
    return min(reached[goal] for goal in SOUND)


def _repaired(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits."""
    kept, rest = [], iter(turns)
    state = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == USER else "user"
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        kept.append({"role": role, "text": text})
    return kept


def repair(turns: list[dict]) -> tuple:
    """Faults, gaps, cost, audit and repaired turns of one conversation, whose turns come in order (with ``copies``)."""
    said = [(t["role"] or "", t["text"] or "") for t in turns for _ in range(t["copies"])]
    seen, kinds, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in said:
        fault = (
            "blank" if _NO_TEXT.fullmatch(text)
            else "duplicate" if (role, text) in seen
            else None if _ENDED.fullmatch(text)
            else "truncated"
        )
        seen.add((role, text))
        kind = role[0] if role[:1] in ("s", "u", "a") else "-"
        if fault:
            faults[fault] += 1
            kind = "x" if fault != "truncated" else "_" if kind == "-" else kind.upper()
        kinds.append(kind)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_audit("".join(kinds))
    return gaps, *faults.values(), illegal, cost, audit, _repaired(said, audit)


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that make it sound, and the turns after them.

    Turns are taken by their number, those without one first; where several share a
    number, by role and text.  A turn's first fault counts: ``blank`` without any
    character but ASCII white space, ``duplicate`` if role and text occurred before,
    ``truncated`` if it does not end with a full stop, exclamation or question mark.  Blank
    turns and duplicates must be deleted.  ``gaps`` counts the missing turn numbers
    and ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order: K(eep), R(ole changed), D(elete),
    I(nsert); of equally cheap audits the first in ASCII order is taken.

    Missing roles and texts count as empty.  A missing conversation id is one more
    conversation.  Exact copies of a turn are counted before they are brought
    together.  A conversation is one row here, so it has to fit a row of Spark; the search
    goes by stretches of bounded size.
    """
    given = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    counted = given.groupBy("conversation", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    whole = counted.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "copies"))).alias("turns")
    )
    fields = (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role: string, text: string>>"
    )

    def run(conversations):
        return list(zip(*map(repair, conversations)))

    found = with_results(whole, [F.col("turns")], run, fields, keep=["conversation"])
    return found.select(F.col("row.conversation").alias(conversation), *found.columns[1:])
