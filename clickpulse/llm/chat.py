r"""Conversations as training texts of limited length, and back.

A template marks where turns begin and end. Whatever looks like one of its
marks inside a turn gets a backslash after its first character, which reading
takes out again, so a turn can't end early or pose as another.

A conversation longer than the token budget becomes several windows. Running
sums of the turns' tokens tell where a window must end; windows always end
between turns. Each later window opens with the conversation's system turn and
a limited stretch of the turns before it. The loss mask covers what assistants
say, but not where it is repeated, so every answer is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import small_batches
from clickpulse.llm.packing import word_tokenizer

BUDGET_TOKENS = 4096
HISTORY_TOKENS = 1024
HISTORY_TURNS = 8
# A conversation is dealt over tasks in parts of this many turn numbers.
PART_BITS = 10

# How the turns of each role are marked; those of any other role name it.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
OTHER_MARKS = ("[TURN] ", " [SAYS] ", " [/TURN]")

_MARK = r"/?s>|/?SYS\]|/?INST\]|/?TURN\]|SAYS\]"
_MARKED = re.compile(rf"([<\[])(?=\\*(?:{_MARK}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_MARK}))")
_TURN = re.compile(
    "|".join(f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items())
    + r"|\[TURN\] (?P<role>.*?) \[SAYS\] (?P<said>.*?) \[/TURN\]",
    re.DOTALL,
)

WINDOWS = "conv_id {id}, part long, window int, text string, loss array<struct<start:int,end:int>>, repeated int, tokens int, whole boolean"


def escape(text: str) -> str:
    return _MARKED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the text, and what stands behind it."""
    if role in MARKS:
        before, after = MARKS[role]
    else:
        before, after = OTHER_MARKS[0] + escape(role) + OTHER_MARKS[1], OTHER_MARKS[2]
    return before, escape(text), after


def turns_of(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` of every turn of a formatted text."""
    found = []
    for turn in _TURN.finditer(text):
        role = turn.lastgroup
        if role == "said":
            found.append((unescape(turn["role"]), unescape(turn["said"])))
        else:
            found.append((role, unescape(turn[role])))
    return found


@dataclass
class _Part:
    """The windows of one part of a conversation, built turn by turn."""

    budget: int
    history: int
    key: tuple = ()
    split: bool = False
    system: tuple | None = None
    # Turns are (role, rendered, tokens).
    before: list = field(default_factory=list)
    repeated: list = field(default_factory=list)
    turns: list = field(default_factory=list)
    tokens: int = 0
    number: int = 0

    def add(self, kind: int, turn: tuple) -> tuple | None:
        """Takes the next turn; returns a window if it had to end before that."""
        if kind == 0:
            self.split = True
            self.system = turn if turn[0] == "system" else None
            return None
        if kind == 1:
            self._remember(turn)
            return None
        done = None
        if self.turns and self.tokens + turn[2] > self.budget:
            done = self.close(last=False)
        if not self.turns:
            self._open(self.budget - turn[2])
        self.turns.append(turn)
        self.tokens += turn[2]
        if turn[0] == "system" and self.system is None:
            self.system = turn
        self._remember(turn)
        return done

    def _remember(self, turn: tuple) -> None:
        if turn[0] != "system":
            self.before = [*self.before[1 - HISTORY_TURNS :], turn]

    def _open(self, room: int) -> None:
        """Starts a window with the system turn and as much history as fits beside the first new turn."""
        self.repeated = [self.system] if self.system else []
        self.tokens = sum(turn[2] for turn in self.repeated)
        room = min(self.history, room - self.tokens)
        first = len(self.before)
        while first and self.before[first - 1][2] <= room:
            first -= 1
            room -= self.before[first][2]
        self.repeated += self.before[first:]
        self.tokens = sum(turn[2] for turn in self.repeated)

    def close(self, last: bool = True) -> tuple | None:
        if not self.turns:
            return None
        pieces, loss, at = [], [], 0
        for i, (role, (before, text, after), _) in enumerate(self.repeated + self.turns):
            at += len(before)
            if role == "assistant" and i >= len(self.repeated):
                loss.append({"start": at, "end": at + len(text)})
            at += len(text) + len(after)
            pieces += before, text, after
        whole = last and self.number == 0 and not self.split
        window = (*self.key, self.number, "".join(pieces), loss, len(self.repeated), self.tokens, whole)
        self.number, self.turns = self.number + 1, []
        return window


def _formatted(tokenizer_file: str, budget: int, history: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(tokenizer_file), _Part(budget, history)
        for batch in small_batches(batches, 4, 4_000_000):
            conv, place, kind, role, text = (column.to_pylist() for column in batch.columns)
            rendered = [render(*turn) for turn in zip(role, text, strict=True)]
            ids = [tokenizer.ids("".join(pieces).encode()) for pieces in rendered]
            windows = []
            for key, kind_, *turn in zip(zip(conv, place, strict=True), kind, role, rendered, map(len, ids), strict=True):
                if key != part.key:
                    windows.append(part.close())
                    part = _Part(budget, history, key)
                windows.append(part.add(kind_, (turn[0], turn[1], turn[2] // 4)))
            yield _batch([window for window in windows if window], schema)
        yield _batch([window for window in [part.close()] if window], schema)

    return run


def _dealt(turns: DataFrame) -> DataFrame:
    """The turns with their part of the conversation, and what a part needs from earlier ones.

    ``kind`` 2 are the part's own turns, 1 those just before them, and 0 a row
    for each part of a conversation that has several, with the first system turn
    if that lies in an earlier part.
    """
    own = turns.withColumn("part", F.shiftright("turn", PART_BITS)).withColumn("kind", F.lit(2))
    before = own.withColumn("part", F.shiftright(F.col("turn") + HISTORY_TURNS, PART_BITS)).where(
        F.col("part") > F.shiftright("turn", PART_BITS)
    )
    parts = own.select("conv", "part").distinct()
    several = parts.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv").alias("long_conv"))
    is_long = F.col("conv").eqNullSafe(F.col("long_conv"))
    system = (
        own.where("role = 'system'")
        .join(several, is_long, "left_semi")
        .groupBy(F.col("conv").alias("long_conv"))
        .agg(F.min(F.struct("part", "turn", "text")).alias("first"))
    )
    earlier = F.col("first.part") < F.col("part")
    heads = (
        parts.join(several, is_long, "left_semi")
        .join(system, is_long, "left")
        .select(
            "conv",
            F.lit(None).cast("long").alias("turn"),
            F.when(earlier, "system").otherwise("").alias("role"),
            F.when(earlier, F.col("first.text")).otherwise("").alias("text"),
            "part",
            F.lit(0).alias("kind"),
        )
    )
    return own.unionByName(before.withColumn("kind", F.lit(1))).unionByName(heads)


def format_conversations(
    turns: DataFrame, tokenizer_file: str, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """Training texts of all conversations, from rows of ``conv_id, turn, role, text``.

    Returns one row per window: ``conv_id``, its place (``part``, ``window``),
    ``text``, the spans of ``loss`` in it (code points, end exclusive), how many
    turns at its start are ``repeated``, its ``tokens``, and whether it holds the
    ``whole`` conversation. ``tokenizer_file`` is one that `packing.WordTokenizer` reads.

    Turns go by ``turn`` (nulls first), then role, then text; repeated rows are
    turns like any other. A null role or text is an empty one, and rows without
    ``conv_id`` are one conversation. A turn is never cut: one beyond the budget
    gets a window to itself, longer than the budget. An empty table gives no
    rows; other columns are ignored.

    A conversation may hold any share of all rows. It is dealt over tasks by
    turn number, a thousand numbers each, and a window doesn't go on from one to
    the next; tasks read their turns in order and keep one window at a time.
    """
    least = F.lit(-(1 << 63))
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("long"), least).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    output = WINDOWS.format(id=turns.schema["conv_id"].dataType.simpleString())
    order = ["conv", "part", "kind", "turn", "role", "text"]
    dealt = _dealt(rows).repartition("conv", "part").sortWithinPartitions(*order)
    return dealt.select("conv", "part", "kind", "role", "text").mapInArrow(
        _formatted(tokenizer_file, budget, history, _arrow_schema(turns, output)), output
    )


DIGESTS = "conv_id {id}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
SAID = DIGESTS + ", part long, window int, turns string, loss string"


def _columns(batch: pa.RecordBatch, names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names.split()), strict=True)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _read(schema: pa.Schema):
    """Takes the turns and the learned text out of windows again, without what they repeat.

    Windows that hold a whole conversation come back as digests, others as text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, part, window, text, spans, repeated, whole in _columns(batch, "conv_id part window text loss repeated whole"):
                new = turns_of(text)[repeated:]
                turns = "".join(f"{role}\n{words}\n" for role, words in new)
                loss = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                digests = (_sha256(turns), len(loss), _sha256(loss)) if whole else (None, len(loss), None)
                rows.append((conv, len(new), *digests, len(text), part, window, *((None, None) if whole else (turns, loss))))
            yield _batch(rows, schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _digested(schema: pa.Schema):
    """Digests of conversations whose windows come one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = turns = loss = None
        counts = [0, 0, 0]

        def finished() -> list[tuple]:
            return [(conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])] if turns else []

        for batch in batches:
            done = []
            for key, *row in _columns(batch, "conv_id turns loss n_turns loss_chars formatted_chars turns_sha256 loss_sha256"):
                if row[0] is None:
                    done.append((key, row[2], row[5], row[3], row[6], row[4]))
                    continue
                if turns is None or key != conv:
                    done += finished()
                    conv, turns, loss, counts = key, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                turns.update(row[0].encode())
                loss.update(row[1].encode())
                counts = [a + b for a, b in zip(counts, row[2:5], strict=True)]
            yield _batch(done, schema)
        yield _batch(finished(), schema)

    return run


def _arrow_schema(frame: DataFrame, schema: str) -> pa.Schema:
    return frame.sparkSession.createDataFrame([], schema).toArrow().schema


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of `format_conversations` say, as digests, to compare with the conversations.

    Returns per conversation ``conv_id, n_turns, turns_sha256`` (of role, line
    feed, text, line feed per turn), ``loss_chars, loss_sha256`` (of all text
    under the loss mask) and ``formatted_chars``. Only the text of conversations
    with several windows is brought together; a task reads those in order, one
    window at a time, since a digest can't be worked out in parts.
    """
    key = windows.schema["conv_id"].dataType.simpleString()
    said, digests = SAID.format(id=key), DIGESTS.format(id=key)
    read = windows.mapInArrow(_read(_arrow_schema(windows, said)), said)
    together = read.repartition("conv_id").sortWithinPartitions("conv_id", "part", "window")
    return together.mapInArrow(_digested(_arrow_schema(windows, digests)), digests)
