"""Chat transcripts with legal turns, at the least cost of repairs."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.llm.common import attach, saved

#: States of the turn automaton: nothing said yet, or the role that spoke last.
STATES = ("start", "system", "user", "assistant")

#: Who may speak next. A transcript may end after any turn.
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

#: Costs of a repair; a missing or unknown role costs less to set than a known one to change.
MERGE, SET_ROLE, RELABEL, INSERT = 1.0, 1.0, 2.0, 3.0

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

#: Turns that one task repairs together; longer conversations are handed on in parts.
PART_TURNS = 4096


@dataclass(frozen=True)
class Step:
    """One way to place a turn: its role, whether it joins the previous turn, and an empty turn put before it."""

    to: int
    cost: float
    merged: bool = False
    inserted: str | None = None


def steps(role: str | None) -> list[list[Step]]:
    """For each state, the ways to go on with a turn of this role."""
    def label(to: str) -> float:
        return 0.0 if to == role else RELABEL if role in STATES[1:] else SET_ROLE

    out: list[list[Step]] = []
    for state in STATES:
        ways = [Step(STATES.index(to), label(to)) for to in NEXT[state]]
        ways += [Step(STATES.index(to), label(to) + INSERT, inserted=between) for between in NEXT[state] for to in NEXT[between]]
        if state != "start":
            ways.append(Step(STATES.index(state), label(state) + MERGE, merged=True))
        out.append(ways)
    return out


STEPS = {role: steps(role) for role in (None, *STATES[1:])}


def steps_of(role: str | None) -> list[list[Step]]:
    return STEPS.get(role, STEPS[None])


def part_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of the turns for each pair of states before and after them."""
    costs = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for role in roles:
        after = np.full_like(costs, np.inf)
        for state, ways in enumerate(steps_of(role)):
            for way in ways:
                after[:, way.to] = np.minimum(after[:, way.to], costs[:, state] + way.cost)
        costs = after
    return costs


def cheapest_states(parts: list[np.ndarray]) -> list[int]:
    """The states before, between and after the parts on the cheapest way from the start."""
    total = np.where(np.arange(len(STATES)) == 0, 0.0, np.inf)
    back = []
    for costs in parts:
        ways = total[:, None] + costs
        back.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    states = [int(total.argmin())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def repairs(roles: list[str | None], first: int, last: int) -> list[Step]:
    """The cheapest steps that lead from one state to another."""
    # Least cost from each state to the end, from the last turn backwards.
    rest = np.where(np.arange(len(STATES)) == last, 0.0, np.inf)
    chosen: list[list[Step]] = []
    for role in reversed(roles):
        best = [min(ways, key=lambda w: w.cost + rest[w.to]) for ways in steps_of(role)]
        rest = np.array([w.cost + rest[w.to] for w in best])
        chosen.append(best)
    path, state = [], first
    for best in reversed(chosen):
        path.append(best[state])
        state = path[-1].to
    return path


@dataclass
class Transcript:
    """Turns written out one after another."""

    state: int
    pieces: list[str] = field(default_factory=list)

    def open(self, role: str) -> None:
        self.pieces.append(f"{CLOSE}\n{OPEN}{role}\n" if self.state else f"{OPEN}{role}\n")
        self.state = STATES.index(role)

    def add(self, step: Step, text: str | None) -> None:
        plain = (text or "").replace("<|", "< |")  # no text can open or close a turn
        if step.merged:
            self.pieces.append(f"\n\n{plain}")
            return
        if step.inserted:
            self.open(step.inserted)
        self.open(STATES[step.to])
        self.pieces.append(plain)


def with_parts(rows: DataFrame) -> DataFrame:
    """Add ``part``: which 4096 turns of its conversation a row of distinct ``rows`` belongs to.

    Only conversations longer than that are sorted, in ranges over all columns,
    so no task holds a whole one.
    """
    long = saved(rows.groupBy("conv_id").count().where(F.col("count") > PART_TURNS).select("conv_id"), "chat_format")
    short = attach(rows, long, ["conv_id"], "left_anti").withColumn("part", F.lit(0).cast("long"))
    if long.isEmpty():
        return short
    order = ["conv_id", "turn", "role", "text"]
    many = attach(rows, long, ["conv_id"], "left_semi")
    ranges = many.count() // (16 * PART_TURNS) + 1
    placed = saved(many.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                   .select(*order, F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")),
                   "chat_format")
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    spans = saved(placed.groupBy("conv_id", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
                  .select("conv_id", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")),
                  "chat_format")
    part = F.floor((F.col("_at") + F.col("_shift")) / PART_TURNS).cast("long")
    return short.unionByName(attach(placed, spans, ["conv_id", "_range"]).select(*order, part.alias("part")))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the conversations of ``turns`` (conv_id, turn, role, text) with legal turns.

    Legal are an optional system turn, then user and assistant in turn. Other
    sequences are repaired at the least cost by joining a turn to the one
    before, changing its role or inserting an empty turn; no text is lost.

    Returns (conv_id, part, text, cost, n_merged, n_relabelled, n_inserted).
    Every 4096 turns of a conversation make a part, whatever their numbers, and
    its parts, put together in order, make its transcript. The costs of a
    part between any two states of the turn automaton are all that others need
    to know of it, so a conversation of any length spreads over many tasks.

    Turns count in the order of ``turn``, then role and text; null numbers come
    first. Equal rows count once. Null and unknown roles are set to fit. A null
    text is empty. Rows without conv_id make one conversation. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = saved(turns.select("conv_id", "turn", "role", "text").distinct(), "chat_format")
    parts = saved(with_parts(rows)
                  .groupBy("conv_id", "part")
                  .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")), "chat_format")

    @F.pandas_udf("array<double>")
    def costs(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: part_costs(list(r)).ravel())

    @F.pandas_udf("array<struct<part:bigint,first:int,last:int,ends:boolean>>")
    def ways(found: pd.Series) -> pd.Series:
        def walk(rows) -> list[dict]:
            states = cheapest_states([np.array(r["costs"]).reshape(len(STATES), -1) for r in rows])
            return [{"part": r["part"], "first": a, "last": b, "ends": r is rows[-1]}
                    for r, a, b in zip(rows, states[:-1], states[1:], strict=True)]
        return found.map(walk)

    planned = (parts.select("conv_id", "part", costs(F.col("turns.role")).alias("costs"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
               .select("conv_id", F.explode(ways.asNondeterministic()("parts")).alias("way"))
               .select("conv_id", "way.*"))

    @F.pandas_udf("struct<text:string,cost:double,n_merged:int,n_relabelled:int,n_inserted:int>")
    def render(found: pd.Series, first: pd.Series, last: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for rows, a, b, end in zip(found, first, last, ends, strict=True):
            path = repairs([r["role"] for r in rows], a, b)
            script = Transcript(a)
            for row, step in zip(rows, path, strict=True):
                script.add(step, row["text"])
            relabelled = sum(STATES[s.to] != r["role"] for r, s in zip(rows, path, strict=True))
            out.append(("".join(script.pieces) + f"{CLOSE}\n" * bool(end), sum(s.cost for s in path),
                        sum(s.merged for s in path), relabelled, sum(s.inserted is not None for s in path)))
        return pd.DataFrame(out, columns=["text", "cost", "n_merged", "n_relabelled", "n_inserted"])

    return (attach(parts, planned, ["conv_id", "part"])
            .select("conv_id", "part", render.asNondeterministic()("turns", "first", "last", "ends").alias("chat"))
            .select("conv_id", "part", "chat.*"))
