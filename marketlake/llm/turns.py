"""Repairing the turn order of conversations at the least cost.

A conversation should read as an optional system turn followed by pairs of user
and assistant turns.  The repair grammar, in Chomsky normal form, has a symbol
[p q] for every two places p and q in that pattern: it derives any turns that lead,
once edited, from p to q.  Its rules are [p r] -> [p q] [q r], and one for each
edit of a single turn.  A span's cell holds, for each symbol, the least cost and
the first audit of that cost; inserted turns, which need no input, are closed over
beforehand.  Cells are combined bottom-up by span length.  As every symbol splits
at every place, one split per span finds the same cells as trying all of them, so
long conversations take linear time and their blocks are parsed in parallel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.session import materialize

# Places in the pattern, and where a turn with a given initial leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
# Costs of edits.  Inserting or changing a turn is noted as I or R if it becomes the user's
# and as J or S if the assistant's; from one place only one of them fits, so audits keep their order.
RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SOUND, TRUNCATED, BLANK, DUPLICATE = ".", "t", "b", "d"
BLOCK_BITS = 12           # a block holds up to 4,096 rows
WHITE = r"\x20\x09-\x0D"

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for (again, end), (more, rest) in right.items():
            if again == middle:
                found = cost + more, audit + rest
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def over_span(cells: list[Cell]) -> Cell:
    """The cell of all spans together, built from ever longer ones."""
    while len(cells) > 1:
        cells = [combined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@cache
def _insertions() -> Cell:
    """What inserted turns alone can do: the closure of single insertions."""
    one: Cell = {(p, p): (0, "") for p in range(4)}
    for (p, initial), q in LEADS.items():
        if initial != "s":
            one[p, q] = INSERT, "I" if initial == "u" else "J"
    return combined(combined(one, one), one)


@cache
def turn_cell(initial: str, fault: str) -> Cell:
    """Cell of a single turn with the insertions around it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault in (SOUND, TRUNCATED):
        extra = UNFINISHED if fault == TRUNCATED else 0
        for (p, role), q in LEADS.items():
            if role == initial:
                cell[p, q] = extra, "K"
            elif role != "s":
                cell.setdefault((p, q), (RENAME + extra, "R" if role == "u" else "S"))
    return combined(combined(_insertions(), cell), _insertions())


CELL = "array<struct<start: int, end: int, cost: bigint, audit: string>>"


def _block_cells(initials: pa.Array, faults: pa.Array) -> pa.Array:
    cells = [over_span([*map(turn_cell, some, bad)]) for some, bad in zip(initials.to_pylist(), faults.to_pylist())]
    return pa.array([[{"start": p, "end": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cell.items()]
                     for cell in cells], pa.list_(pa.struct([
                         ("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))


EDITS = "array<struct<first: bigint, edits: array<string>>>"


def _cheapest_edits(blocks: pa.Array) -> pa.Array:
    """The cheapest audit of each conversation, cut into what happens at each row of its blocks."""
    out = []
    for own in blocks.to_pylist():
        whole = over_span([{(c["start"], c["end"]): (c["cost"], c["audit"]) for c in b["cell"]} for b in own])
        _, audit = min(whole[START, end] for end in ENDS if (START, end) in whole)
        edits, at, cut = re.findall(r"[IJ]*[DKRS](?:[IJ]+\Z)?", audit), 0, []
        for block in own:
            cut.append({"first": block["first"], "edits": edits[at:at + block["size"]]})
            at += block["size"]
        out.append(cut)
    return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.list_(pa.string()))])))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row per step of each conversation's cheapest repair.

    A turn is faulty if it is blank, else if the conversation had the same role and
    text before, else if its last visible character is none of ``.!?``
    (truncated).  Steps are ``K`` (keep, free), ``R`` (change the role to user or
    assistant, 1), ``D`` (delete, 2; the only choice for blank and repeated turns)
    and ``I`` (insert an empty turn, 5); a truncated turn that stays costs 5
    more.  Among equally cheap repairs the one whose letters sort first is taken.

    The columns are the conversation, ``place`` and ``step`` (the order of steps),
    ``edit``, ``fault``, ``turn``, ``old_role``, and ``role`` and ``text`` after the step.
    Turns go by number, those without one first, and equal numbers by role and text.  Null roles
    and texts count as empty; a null conversation is one of its own.  Other columns are ignored.
    """
    order = [F.col("conversation"), F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    # ranges of rows in order, so that a long conversation spreads over many tasks
    ordered = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    seen = ordered.select(
        "conversation", "place", "role", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"),
        F.sha2("text", 256).alias("digest"), (~F.col("text").rlike(f"[^{WHITE}]")).alias("blank"),
        F.col("text").rlike(rf"[.!?][{WHITE}]*\z").alias("ended"))
    first = seen.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("new"))
    judged = seen.join(first, "place", "left").select(
        "conversation", "place", "initial",
        F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), DUPLICATE)
        .when(~F.col("ended"), TRUNCATED).otherwise(SOUND).alias("fault"))
    letters = lambda name: F.array_join(F.transform("rows", lambda r: r[name]), "")
    blocks = (judged.groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("rows"))
              .select("conversation", F.col("rows")[0]["place"].alias("first"), F.size("rows").alias("size"),
                      letters("fault").alias("faults"), F.arrow_udf(_block_cells, CELL)(letters("initial"), letters("fault")).alias("cell")))
    blocks = materialize(blocks, "turn-blocks")
    edits = (blocks.groupBy("conversation")
             .agg(F.array_sort(F.collect_list(F.struct("first", "size", "cell"))).alias("blocks"))
             .select(F.explode(F.arrow_udf(_cheapest_edits, EDITS)("blocks")).alias("block"))
             .select("block.first", "block.edits")
             .join(blocks.select("first", "faults"), "first")
             .select("first", "faults", F.posexplode("edits").alias("at", "edits"))
             .select((F.col("first") + F.col("at")).alias("place"), "edits",
                     F.substring("faults", F.col("at") + 1, F.lit(1)).alias("fault")))
    steps = ordered.join(edits, "place").select("*", F.posexplode(F.split("edits", "")).alias("step", "letter"))
    inserted = F.col("letter").isin("I", "J")
    own = lambda column: F.when(~inserted, F.col(column))
    return steps.select(
        F.col("conversation").alias(conversation), "place", "step", F.translate("letter", "JS", "IR").alias("edit"),
        own("fault").alias("fault"), own("turn").alias("turn"), own("role").alias("old_role"),
        F.when(F.col("letter").isin("I", "R"), "user").when(F.col("letter").isin("J", "S"), "assistant")
        .otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Summary:
    """Figures of one conversation, gathered step by step."""

    def __init__(self, conversation):
        self.conversation, self.counts, self.audit = conversation, dict.fromkeys(COUNTS, 0), []
        self.initial = self.turn = None
        self.digest, self.written = hashlib.sha256(), False

    def add(self, step: dict) -> None:
        counts, edit, fault = self.counts, step["edit"], step["fault"]
        self.audit.append(edit)
        counts["cost"] += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
                counts[name] += fault == letter
            counts["cost"] += UNFINISHED * (fault == TRUNCATED and edit != "D")
            initial = step["old_role"][:1]
            counts["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if step["turn"] is not None and step["turn"] != self.turn:
                if self.turn is not None:
                    counts["gaps"] += step["turn"] - self.turn - 1
                self.turn = step["turn"]
        if edit != "D":
            self.digest.update(f"{chr(10) * self.written}{step['role']}:{step['text']}".encode())
            self.written = True

    def row(self) -> dict:
        return {"conversation": self.conversation, **self.counts, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}


def summarise(steps: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair``: its missing turn numbers (``gaps``), faults by
    kind, neighbouring turns that shouldn't follow each other (``illegal``), cost and audit, and
    the SHA-256 of its repaired ``role:text`` lines.

    A digest must read the text in order, so each conversation streams through one task, which
    keeps no more of it than the audit.
    """
    schema = StructType([StructField("conversation", steps.schema[conversation].dataType),
                         *(StructField(name, LongType()) for name in COUNTS),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for step in batch.to_pylist():
                if current is None or current.conversation != step["conversation"]:
                    if current:
                        done.append(current.row())
                    current = _Summary(step["conversation"])
                current.add(step)
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], arrow)

    arrow = to_arrow_schema(schema)
    return (steps.withColumnRenamed(conversation, "conversation").repartition("conversation")
            .sortWithinPartitions("conversation", "place", "step").mapInArrow(run, schema)
            .withColumnRenamed("conversation", conversation))
