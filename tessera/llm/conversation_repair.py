"""Repair of conversations whose turns were lost, cut off, repeated or mislabelled.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant; or it is empty. Each row can be
kept, given another role, or deleted, and empty turns can be inserted. The
cheapest repair is found by weighted interval parsing: the grammar has one symbol
``(p, q)`` for "these rows lead from state p to state q" and the binary rules
``(p, q) -> (p, r) (r, q)``. The table cell of a span has the least cost and, for
equal costs, the first audit text of every symbol; a closure under insertions is
taken of each row's cell. Spans are combined from short to long.

Such rules describe a regular language, so every way to split a span gives the same
cell: it is enough to join neighbouring spans pairwise, and a conversation of n
rows takes n joins instead of the cube of n. Keeping only the first of equally
cheap audits is right because none of them can be the beginning of another: with
the same edits of the same rows it would have fewer insertions and cost less.

Results for odd rows: a null role or text counts as empty, so the row is blank or
has no known role; rows without a turn number come first; rows with equal numbers
stand in the order of role and text hash; rows without a conversation id are left
out; an empty table gives an empty result. Columns other than the four named ones
are ignored.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.batches import prepare_workers

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a role's first letter.
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND = (START, ASSISTANT)
NAMES = {"u": "user", "a": "assistant"}
INSERT, RENAME, DELETE, CUT_OFF = 2, 2, 3, 1
GONE = "x"  # the kind of rows that must be deleted
PLAN = "cost bigint, audit string, steps array<struct<place:int,role:string>>"

Cell = dict[tuple[int, int], tuple[int, str]]


def _offer(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = cost, audit


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                _offer(cell, (p, q), cost + more, audit + rest)
    return cell


def _insertions() -> Cell:
    """Cheapest insertions that lead from one state to another, none included."""
    once: Cell = {(p, p): (0, "") for p in range(4)}
    for (p, letter), q in MOVES.items():
        if letter in NAMES:
            _offer(once, (p, q), INSERT, "I")
    return _join(_join(once, once), once)


@lru_cache(maxsize=64)
def _row(kind: str) -> Cell:
    """The closed cell of one row: the first letter of its role, in upper case if its text is cut off, or ``GONE``."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != GONE:
        extra = CUT_OFF if kind.isupper() else 0
        for (p, letter), q in MOVES.items():
            if letter == kind.lower():
                _offer(cell, (p, q), extra, "K")
            if letter in NAMES:
                _offer(cell, (p, q), RENAME + extra, "R")
    return _join(_join(_insertions(), cell), _insertions())


@lru_cache(maxsize=1 << 14)
def cheapest_repair(kinds: str) -> tuple[int, str]:
    """Least cost and first audit text (K keep, R rename, D delete, I insert) for rows of these kinds."""
    spans = [_row(kind) for kind in kinds] or [_insertions()]
    while len(spans) > 1:
        odd = spans[-1:] if len(spans) % 2 else []
        spans = [_join(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)] + odd
    return min(spans[0][START, end] for end in SOUND if (START, end) in spans[0])


def repair_steps(kinds: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired turns: place of the row each comes from (null if inserted) and its new role (null if kept)."""
    state, place, steps = START, 0, []
    for edit in audit:
        place += edit != "I"
        if edit == "K":
            steps.append((place, None))
            state = MOVES[state, kinds[place - 1].lower()]
        elif edit != "D":
            letter = "a" if state == USER else "u"
            steps.append((None if edit == "I" else place, NAMES[letter]))
            state = MOVES[state, letter]
    return steps


def _rows(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows with their ``place`` in the conversation, from 1."""
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "same")
    return rows.withColumn("same", F.xxhash64("role", "text")).withColumn("place", F.row_number().over(order))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None, *, key: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and its ``steps``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` rows by their first fault, and
    ``illegal`` neighbours whose roles may not follow each other. ``conversations`` may name more conversations by ``key``,
    which then have no rows to repair.
    """
    prepare_workers(turns.sparkSession)
    rows = _rows(turns, key, turn, role, text)
    conversation = Window.partitionBy("conv_id")
    initial = F.substring("role", 1, 1)
    rows = rows.select("conv_id", "turn", "role", "same", "place", initial.alias("initial"),
                       (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                       (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    rows = rows.withColumns({
        "repeated": F.row_number().over(conversation.partitionBy("conv_id", "role", "same").orderBy("place")) > 1,
        "pair": F.concat(F.lag("initial").over(conversation.orderBy("place")), "initial")})
    kind = (F.when(F.col("blank") | F.col("repeated"), GONE).when(~F.col("initial").isin("s", "u", "a"), F.when(F.col("cut"), "O").otherwise("o"))
            .when(F.col("cut"), F.upper("initial")).otherwise(F.col("initial")))
    follows = F.col("pair").isin("su", "ua", "au")
    placed = F.array_sort(F.collect_list(F.struct("place", kind.alias("kind"))))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.count_if("blank").alias("blank"), F.count_if(~F.col("blank") & F.col("repeated")).alias("duplicate"),
        F.count_if(~F.col("blank") & ~F.col("repeated") & F.col("cut")).alias("truncated"),
        F.count_if(F.col("pair").isNotNull() & ~follows).alias("illegal"), F.array_join(placed["kind"], "").alias("kinds"))
    if conversations is not None:
        found = conversations.where(F.col(key).isNotNull()).select(F.col(key).alias("conv_id")).distinct().join(found, "conv_id", "left")
        found = found.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal"]).fillna("", ["kinds"])

    @F.pandas_udf(PLAN)
    def plan(kinds: pd.Series) -> pd.DataFrame:
        best = [cheapest_repair(k) for k in kinds]
        return pd.DataFrame({"cost": [cost for cost, _ in best], "audit": [audit for _, audit in best],
                             "steps": [[{"place": p, "role": r} for p, r in repair_steps(k, audit)] for k, (_, audit) in zip(kinds, best, strict=True)]})

    return found.withColumn("plan", plan("kinds")).select(
        F.col("conv_id").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "plan.*")


def apply_repairs(turns: DataFrame, plans: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The repaired turns, numbered from 0: ``plans`` from :func:`plan_repairs` applied to the same ``turns``."""
    steps = plans.select(F.col(key).alias("conv_id"), F.posexplode("steps").alias("n", "step")).select("conv_id", "n", "step.place", F.col("step.role").alias("new"))
    rows = _rows(turns, key, turn, role, text).select("conv_id", "place", "role", "text")
    return steps.join(rows, ["conv_id", "place"], "left").select(
        F.col("conv_id").alias(key), F.col("n").cast("bigint").alias(turn), F.coalesce("new", "role").alias(role), F.coalesce("text", F.lit("")).alias(text))
