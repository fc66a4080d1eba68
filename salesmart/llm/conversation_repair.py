"""Find faults in conversations and the cheapest way to repair their structure.

A conversation is right when it is empty, or runs user, assistant, user,
assistant and so on to an assistant's turn, with or without a system turn
before all.  Only the first letter of a role counts.  Its turns can be

* kept (K, free),
* given the role user or assistant (R, cost 2),
* deleted (D, cost 3; required for turns that are blank or repeat an earlier one),
* joined by a new, empty turn of user or assistant anywhere (I, cost 2).

A turn whose text breaks off (its last character other than white space is
none of ``.!?``) costs 1 more unless it is deleted.  Of equally cheap repairs
the one whose letters, in order, sort first is taken.

Conversations are dealt over partitions by id and sorted by turn; each passes
through its task as a stream.  After every turn only four states matter: no
turn so far, a system, a user or an assistant turn last.  For each the task
keeps the least cost, the rank of its letters among the four, and the running
hash of the repaired text, so neither texts nor letters are looked at again.
One byte per turn and state leads back to the letters.  These bytes go to a
file when a conversation has very many turns, so memory stays bounded however
long it is.

Null roles and texts count as one space.  Turns are taken in ascending order,
nulls first; those with the same number by role, then text.  Null ids form one
conversation.  An empty table gives none.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPILL_BYTES = 1 << 26
_CHUNK = 1 << 20

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STEPS = ("D", "K", "R", "IK", "IR")
_ROLES = {"user": _USER, "assistant": _ASSISTANT}
_BY_INITIAL = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
# For a turn in each state: the states it can follow, with the role of the new turn needed between them.
_FOLLOWS = {
    _SYSTEM: ((_NOTHING, None),),
    _USER: ((_NOTHING, None), (_SYSTEM, None), (_ASSISTANT, None), (_USER, "assistant")),
    _ASSISTANT: ((_USER, None), (_NOTHING, "user"), (_SYSTEM, "user"), (_ASSISTANT, "user")),
}
# The new turns that complete a conversation.
_ENDINGS = {_NOTHING: (), _ASSISTANT: (), _USER: ("assistant",), _SYSTEM: ("user", "assistant")}


class _BackPointers:
    """Four bytes per turn, read back from the last turn to the first; those of very long conversations lie in a file."""

    def __init__(self):
        self.recent, self.file = bytearray(), None

    def add(self, four: bytes) -> None:
        self.recent += four
        if len(self.recent) >= SPILL_BYTES:
            if self.file is None:
                self.file = TemporaryFile()  # gone as soon as it is closed
            self.file.write(self.recent)
            self.recent = bytearray()

    def chunks_backwards(self) -> Iterator[bytes]:
        yield bytes(self.recent)
        end = self.file.tell() if self.file else 0
        while end:
            begin = max(0, end - _CHUNK)
            self.file.seek(begin)
            yield self.file.read(end - begin)
            end = begin
        if self.file:
            self.file.close()


class Repair:
    """The cheapest repairs of one conversation, turn by turn."""

    def __init__(self):
        # State -> (cost, rank of its letters, hash of the repaired text); the hash is None before the first turn.
        self.best = {_NOTHING: (0, 0, None)}
        self.pointers = _BackPointers()

    @staticmethod
    def _written(digest, roles: tuple[str, ...], line: bytes | None = None):
        """``digest`` carried on over new, empty turns and then ``line``."""
        lines = [f"{role}:".encode() for role in roles] + ([] if line is None else [line])
        if not lines:
            return digest
        if digest is None:
            return hashlib.sha256(b"\n".join(lines))
        digest = digest.copy()
        for each in lines:
            digest.update(b"\n")
            digest.update(each)
        return digest

    def turn(self, role: str, text: str, must_go: bool, cut_short: bool) -> None:
        # Options are (cost, rank so far, step, state before, role written, new turn before it), so the least is the best.
        options = {state: [(cost + 3, rank, "D", state, None, None)] for state, (cost, rank, _) in self.best.items()}
        if not must_go:
            kept = _BY_INITIAL.get(role[:1])
            written = [] if kept is None else [(kept, "K", 0, role)]
            for target, step, price, name in written + [(state, "R", 2, name) for name, state in _ROLES.items()]:
                for before, added in _FOLLOWS[target]:
                    if before in self.best:
                        cost, rank, _ = self.best[before]
                        options.setdefault(target, []).append(
                            (cost + price + cut_short + (2 if added else 0), rank, "I" + step if added else step, before, name, added))
        chosen = {state: min(each, key=lambda o: o[:3]) for state, each in options.items()}
        # All letters so far end with this turn's, so none continue others and their order is final.
        ranks = {letters: i for i, letters in enumerate(sorted({o[1:3] for o in chosen.values()}))}
        best, four = {}, bytearray(4)
        for state, (cost, rank, step, before, name, added) in chosen.items():
            digest = self.best[before][2]
            if name is not None:
                digest = self._written(digest, (added,) if added else (), f"{name}:{text}".encode())
            best[state] = (cost, ranks[rank, step], digest)
            four[state] = 4 * _STEPS.index(step) + before
        self.best = best
        self.pointers.add(four)

    def result(self) -> tuple[int, str, str]:
        """(cost, letters, SHA-256 of the repaired conversation)."""
        ends = [(cost + 2 * len(_ENDINGS[state]), rank, "I" * len(_ENDINGS[state]), state) for state, (cost, rank, _) in self.best.items()]
        cost, _, letters, state = min(ends)
        digest = self._written(self.best[state][2], _ENDINGS[state])
        backwards = [letters]
        for chunk in self.pointers.chunks_backwards():
            steps = []
            for at in range(len(chunk) - 4, -1, -4):
                step, state = divmod(chunk[at + state], 4)
                steps.append(_STEPS[step][::-1])
            backwards.append("".join(steps))
        return cost, "".join(backwards)[::-1], (digest or hashlib.sha256()).hexdigest()


class _Report:
    """What a conversation's turns add up to."""

    def __init__(self):
        self.repair, self.before = Repair(), None
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:  # turns come in order
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.repair.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self, conversation: int | None) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (conversation, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result())


_COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
_RESULT = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _repair_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations whose turns follow each other in order, also across batches."""
    current, report = None, None
    for batch in batches:
        done = []
        for conversation, turn, role, text, fault in batch.itertuples(index=False, name=None):
            if report is None or conversation != current:
                if report is not None:
                    done.append(report.row(current))
                current, report = conversation, _Report()
            report.add(None if turn is None else int(turn), role, text, fault)
        yield pd.DataFrame(done, columns=_COLUMNS)
    if report is not None:
        yield pd.DataFrame([report.row(current)], columns=_COLUMNS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault;
    ``illegal`` the neighbours whose roles may not follow each other.  ``cost``
    and ``audit`` (its letters) are those of the cheapest repair, and
    ``repaired_sha256`` is the hash of its lines ``role:text``.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    # The partitions by conversation also hold all copies of a turn, so this sorts but moves nothing.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = F.when(end == "", "blank").when(F.row_number().over(copies) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    space = F.lit(" ")
    # Numbers travel as text, since pandas would round long ones in columns with nulls.
    columns = [F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault"]
    repaired = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
        .repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(*columns).mapInPandas(_repair_sorted, _RESULT)
    )
    return repaired.withColumn("conv_id", F.col("conv_id").cast("long"))
