"""Repair of conversations whose turns were lost, doubled, emptied, cut or misattributed.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Its role initials are thus an alternating string that is fixed by
where it starts and how long it is.  The turns are aligned with each feasible length
of that string (Wagner-Fischer), inside a band that no alignment cheaper than the
best one so far can leave (Ukkonen).  Of equally cheap repairs the one whose audit
comes first in ASCII order counts.

Turns are read in order, a few at a time, and only the best repair for each state of
the grammar is carried on, so a conversation of any length needs no more memory than
its audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.text import map_batches

KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5  # costs; CUT is added for a truncated turn that stays
BLOCK = 6  # turns aligned at once
KNOWN_BLOCKS = 50_000  # alignments that a task remembers

# What the grammar can have read: nothing, a system turn, a user's turn, a whole pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
ENDINGS = {NOTHING: 0, USER: 1, PAIR: 0, SYSTEM: 2}  # turns still missing at the end
ROLES = {"s": None, "u": "user", "a": "assistant"}  # roles that a turn can be given
FAR = 10**9


def targets(start: int, length: int) -> Iterator[tuple[str, int]]:
    """The stretches of ``length`` initials that the grammar allows after ``start``, and the state after each."""
    if not length:
        yield "", start
        return
    pairs = lambda n: ("ua" * n)[:n]
    after = lambda text: USER if text[-1] == "u" else PAIR
    if start == USER:
        text = "a" + pairs(length - 1)
        yield text, after(text)
        return
    yield pairs(length), after(pairs(length))
    if start == NOTHING:
        text = "s" + pairs(length - 1)
        yield text, after(text) if length > 1 else SYSTEM


def align(turns: str, faults: str, target: str, most: int) -> tuple[int, str] | None:
    """Cost and first audit of the cheapest repair that turns ``turns`` into ``target``.

    ``turns`` holds role initials; ``faults`` marks turns that must go ("x") or are
    truncated ("t").  None if every repair costs more than ``most``.  The last edit is
    never an insertion: it counts with the turns that follow.
    """
    n, m = len(turns), len(target)
    # Shifted by d places, a repair has d more insertions than deletions, and must shift back by the end.
    bound = lambda d: INSERT * max(0, d) + DELETE * max(0, -d)
    reach = [d for d in range(-n, m + 1) if bound(d) + bound(m - n - d) <= most]
    if not reach:
        return None
    low, high = reach[0], reach[-1]
    rest = [[FAR] * (m + 2) for _ in range(n + 1)]
    rest[n][m] = 0

    def stay(i: int, j: int) -> int:
        """Cost of keeping turn i as the target's place j."""
        if j == m or faults[i] == "x":
            return FAR
        cost = KEEP if turns[i] == target[j] else REROLE if ROLES[target[j]] else FAR
        return cost + CUT * (faults[i] == "t")

    for i in range(n - 1, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            added = INSERT + rest[i][j + 1] if j < m and ROLES[target[j]] else FAR
            rest[i][j] = min(added, DELETE + rest[i + 1][j], stay(i, j) + rest[i + 1][j + 1])
    if rest[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n:
        left = rest[i][j]
        if left == DELETE + rest[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and ROLES[target[j]] and left == INSERT + rest[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i] == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def repairs(turns: str, faults: str, start: int) -> dict[int, tuple[int, str, str]]:
    """For each state that the grammar can reach from ``start`` the best repair: cost, audit and initials.

    Lengths near that of ``turns`` come first; their cost soon rules out the others.
    """
    best: dict[int, tuple[int, str, str]] = {}
    n = len(turns)
    for length in sorted(range(n + DELETE * n // INSERT + 4), key=lambda m: abs(m - n)):
        for target, state in targets(start, length):
            most = best[state][0] if state in best else FAR - 1
            found = align(turns, faults, target, most)
            if found and (state not in best or found < best[state][:2]):
                best[state] = (*found, target)
    return best


class Repair:
    """The cheapest repair of the turns so far for one state: its cost, audit and the digest of its text."""

    __slots__ = ("cost", "rank", "audit", "digest", "empty")

    def __init__(self, cost=0, rank=0, audit=None, digest=None, empty=True):
        self.cost, self.rank, self.audit, self.digest, self.empty = cost, rank, audit, digest or hashlib.sha256(), empty

    def extended(self, cost: int, rank: int, audit: str, target: str, rows: list[tuple[str, str]]) -> Repair:
        new = Repair(self.cost + cost, rank, (self.audit, audit), self.digest.copy(), self.empty)
        rows, letters, lines = iter(rows), iter(target), []
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            letter = next(letters)
            lines.append(f"{role if edit == 'K' else ROLES[letter]}:{text}")
        if lines:
            new.digest.update((("" if self.empty else "\n") + "\n".join(lines)).encode("utf-8", "replace"))
            new.empty = False
        return new

    def whole_audit(self) -> str:
        parts, at = [], self.audit
        while at:
            at, part = at
            parts.append(part)
        return "".join(reversed(parts))


class Conversation:
    """The state of one conversation while its turns are read in order."""

    COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")

    def __init__(self, key: int, repairs: Callable[[str, str, int], dict]):
        self.repairs = repairs
        self.key, self.best, self.rows, self.kinds = key, {NOTHING: Repair()}, [], []
        self.counts = dict.fromkeys(self.COUNTS, 0)
        self.last_turn = self.last_initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last_turn:
            if self.last_turn is not None:
                self.counts["gaps"] += turn - self.last_turn - 1
            self.last_turn = turn
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = initial
        self.rows.append((role, text))
        self.kinds.append((initial if initial and initial in ROLES else "-", {"": ".", "truncated": "t"}.get(fault, "x")))
        if len(self.rows) == BLOCK:
            self.best = self._next(last=False)
            self.rows, self.kinds = [], []

    def _next(self, last: bool) -> dict[int, Repair]:
        """The best repairs after the turns held; of the last ones only that of the whole conversation."""
        turns, faults = ("".join(k) for k in zip(*self.kinds, strict=True)) if self.kinds else ("", "")
        options: dict[int, tuple] = {}
        for start, repair in self.best.items():
            for state, (cost, audit, target) in self.repairs(turns, faults, start).items():
                if last:  # what is still missing is inserted
                    missing = ENDINGS[state]
                    cost, audit, target = cost + INSERT * missing, audit + "I" * missing, target + "ua"[2 - missing :]
                    state = NOTHING
                option = (repair.cost + cost, repair.rank, audit, cost, target, start)
                options[state] = min(option, options.get(state, option))
        # No audit is the beginning of another one, so ranks and the new part order them all.
        order = sorted(options, key=lambda s: options[s][1:3])
        found = {}
        for rank, state in enumerate(order):
            _, _, audit, cost, target, start = options[state]
            found[state] = self.best[start].extended(cost, rank, audit, target, self.rows)
        return found

    def result(self) -> dict:
        repair = self._next(last=True)[NOTHING]
        return {"conv_id": self.key, **self.counts, "cost": repair.cost, "audit": repair.whole_audit(),
                "repaired_sha256": repair.digest.hexdigest()}


SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def repair_conversations(turns: DataFrame, present: Column | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are read by number,
    those without one first, and by role and text where numbers repeat.  Rows for which
    ``present`` is not true only name their conversation, so that one that lost all its
    turns still has a row: no faults, an empty audit and the digest of an empty text.

    A turn's first fault counts: ``blank`` (no text), ``duplicate`` (role and text came
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end).  ``gaps`` is how many
    numbers are missing, ``illegal`` how many neighbours break the order of roles.  The
    audit has a letter for every edit: Keep, Rerole, Delete or Insert.  A null role or
    text counts as empty; turns without ``conv_id`` are one conversation.

    Turns are shuffled once, by conversation; Spark sorts them on disk if need be.
    """
    held = F.coalesce(F.lit(True) if present is None else present, F.lit(False))
    filled = lambda c: F.when(held, F.coalesce(F.col(c), F.lit("")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.when(held, F.col("turn").cast("long")).alias("turn"),
                        filled("role").alias("role"), filled("text").alias("text"), held.alias("held")).repartition("conv_id")
    order = ["turn", "role", "text"]
    # Copies are found by a digest, in partitions that hold whole conversations already.
    copies = Window.partitionBy("conv_id", "_digest").orderBy("turn")
    rows = rows.withColumn("_digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    rows = rows.withColumn("_copy", F.row_number().over(copies) > 1)
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(~F.col("held"), "").when(end == "", "blank").when(F.col("_copy"), "duplicate")
    fault = fault.when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    rows = rows.select("conv_id", *order, "held", fault.alias("fault")).sortWithinPartitions("conv_id", *order)

    def run(batches: Iterator[dict]):
        # Made here, as workers without this package could not load a cached function.
        known = lru_cache(KNOWN_BLOCKS)(repairs)
        now = None
        for batch in batches:
            done = []
            for key, turn, role, text, held, fault in zip(*batch.values(), strict=True):
                if now is None or key != now.key:
                    if now:
                        done.append(now.result())
                    now = Conversation(key, known)
                if held:
                    now.add(turn, role, text, fault)
            if done:
                yield {name: [r[name] for r in done] for name in done[0]}
        if now:
            yield {name: [value] for name, value in now.result().items()}

    return map_batches(rows, run, SCHEMA)
