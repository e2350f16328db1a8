"""Repair the structure of conversations with the least edits.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant. Each turn can be kept, given
another role or deleted, and empty turns can be inserted. All ways to do so
form a lattice of (turns read, role written last). The cheapest way through is
found by a Dijkstra search from both ends: once the two meet, all crossings of
the same cost are finished, and of all cheapest ways the one whose edits come
first in the alphabet is taken.

Conversations of more than ``SEGMENT`` turns are searched in pieces, for every
role that a piece can follow and end with, and the pieces are joined, so no
conversation is bound to one task. Only flags of the turns are gathered per
conversation; texts are read in order and never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewise.llm.common import map_texts

SEGMENT = 2048
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = ("", "system", "user", "assistant")  # what can have been written last; "" is nothing yet
NEXT = (2, 2, 3, 2)  # the role that may follow; a system turn may also come first
COMPLETE = (0, 3)
SPACE = " \t\n\x0b\f\r"
ORDER = ("turn", "role", "digest")  # equal turn numbers are told apart by role and text

# A turn is one letter: s, u, a or o for its role, upper case if truncated, and x if it must go.
Edge = tuple[int, str, int]
FAULTS = ("blank", "duplicate", "truncated")
ROUTES = "array<struct<last: int, end: int, cost: long, edits: string>>"


def _edges(turn: str) -> list[list[Edge]]:
    """By role written last: (role written then, edit, cost) of every edit of a turn."""
    extra = TRUNCATED_COST if turn.isupper() else 0
    out: list[list[Edge]] = []
    for last, follows in enumerate(NEXT):
        edges = [(last, DELETE, DELETE_COST)]
        if turn != "x":
            edges.append((follows, RENAME, RENAME_COST + extra))
            role = "osua".find(turn.lower())
            if role == follows or (role == 1 and last == 0):
                edges.append((role, KEEP, extra))
        out.append(edges)
    return out


def _reversed(edges: list[list[Edge]]) -> list[list[Edge]]:
    return [[(last, edit, cost) for last in range(4) for to, edit, cost in edges[last] if to == role] for role in range(4)]


AHEAD = {turn: _edges(turn) for turn in "suaoSUAOx"}
BEHIND = {turn: _reversed(edges) for turn, edges in AHEAD.items()}
INSERTS = [[(follows, INSERT, INSERT_COST)] for follows in NEXT]
INSERTS_BEHIND = _reversed(INSERTS)


@lru_cache(1 << 14)
def cheapest_edits(turns: str, last: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from role ``last`` through all turns to one of the roles ``ends``.

    Of equally cheap ways, the one whose edits are the least string. None if there is no way.
    """

    def ahead(node: int) -> Iterator[Edge]:
        at, role = divmod(node, 4)
        yield from ((node - role + to, edit, cost) for to, edit, cost in INSERTS[role])
        if at < len(turns):
            yield from ((node - role + 4 + to, edit, cost) for to, edit, cost in AHEAD[turns[at]][role])

    def behind(node: int) -> Iterator[Edge]:
        at, role = divmod(node, 4)
        yield from ((node - role + to, edit, cost) for to, edit, cost in INSERTS_BEHIND[role])
        if at:
            yield from ((node - role - 4 + to, edit, cost) for to, edit, cost in BEHIND[turns[at - 1]][role])

    forward: dict[int, int] = {}
    backward: dict[int, int] = {}
    heaps = [(0, last)], [(0, 4 * len(turns) + end) for end in ends]
    best = inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        first = heaps[0][0][0] <= heaps[1][0][0]
        heap, known, other, edges = (heaps[0], forward, backward, ahead) if first else (heaps[1], backward, forward, behind)
        level = heap[0][0]
        while heap and heap[0][0] == level:  # a level is always finished, so no equally cheap crossing is missed
            node = heappop(heap)[1]
            if node in known:
                continue
            known[node] = level
            best = min(best, level + other.get(node, inf))
            for to, _, cost in edges(node):
                best = min(best, level + cost + other.get(to, inf))
                if to not in known:
                    heappush(heap, (level + cost, to))
    if best == inf:
        return None

    # Nodes reached from the front that lie on a cheapest way: those with a crossing, and what leads to them.
    useful = {
        node
        for node, cost in forward.items()
        if any(cost + more + backward.get(to, inf) == best for to, _, more in ahead(node))
    }
    pending = list(useful)
    while pending:
        node = pending.pop()
        for to, _, cost in behind(node):
            if to not in useful and forward.get(to, inf) + cost == forward[node]:
                useful.add(to)
                pending.append(to)

    edits, spent, nodes = [], 0, {last}
    while True:
        # Equal edits have equal costs, so all nodes reached by the least string so far have cost ``spent``.
        options = [
            (edit, cost, to)
            for node in nodes
            for to, edit, cost in ahead(node)
            if spent + cost + backward.get(to, inf) == best or (to in useful and forward[to] == spent + cost)
        ]
        if not options:
            return int(best), "".join(edits)
        edit, cost, _ = min(options)
        nodes = {to for other, _, to in options if other == edit}
        edits.append(edit)
        spent += cost


Routes = dict[tuple[int, int], tuple[int, str]]  # (role before, role after) -> cost and edits


def routes(turns: str, first: bool, final: bool) -> Routes:
    """The cheapest edits of a piece of a conversation, for every role before and after it."""
    found = {}
    for last in (0,) if first else range(4):
        for ends in (COMPLETE,) if final else ((0,), (1,), (2,), (3,)):
            edits = cheapest_edits(turns, last, ends)
            if edits:
                found[last, 0 if final else ends[0]] = edits
    return found


def join_routes(pieces: Sequence[Routes]) -> tuple[int, str]:
    """The cheapest edits of all pieces together, joined in pairs."""
    while len(pieces) > 1:
        joined = []
        for left, right in zip(pieces[::2], pieces[1::2], strict=False):
            both: Routes = {}
            for (last, middle), (cost, edits) in left.items():
                for (before, end), (more, rest) in right.items():
                    if before == middle:
                        option = (cost + more, edits + rest)
                        both[last, end] = min(both.get((last, end), option), option)
            joined.append(both)
        pieces = [*joined, *pieces[2 * len(joined) :]]
    return min(edits for (last, end), edits in pieces[0].items() if last == 0 and end in COMPLETE)


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns that are used, under fixed names, with missing roles and texts as empty ones."""
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    return turns.select(
        F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(text.cast("binary")).alias("digest"),
    )


def turn_faults(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation and its first fault: blank, duplicate, truncated or none."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    fault = (
        F.when(trimmed == "", "blank")
        .when(seen, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    found = turns.select("conv", "turn", "role", "digest", fault.alias("fault"), F.left("role", F.lit(1)).alias("initial"))
    order = Window.partitionBy("conv").orderBy(*ORDER)
    return found.select(
        "conv", "turn", "fault", "initial",
        (F.row_number().over(order) - 1).alias("place"),
        F.lag("turn").over(order).alias("turn_before"),
        F.lag("initial").over(order).alias("initial_before"),
    )


def plan_repairs(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Per conversation: what is wrong with it, and the ``cost`` and ``edits`` of its cheapest repair.

    ``gaps`` counts turn numbers missing between the least and the greatest.
    Each turn counts for its first fault: ``blank``, ``duplicate`` (its role and
    text came before) or ``truncated`` (no closing mark at its end). ``illegal``
    counts neighbours whose roles may not follow each other. ``edits`` has a
    letter for each turn, K kept, R given another role, D deleted, and I for
    each empty turn inserted. Turns without a number come first; a missing role
    or text counts as an empty one; repeated rows are duplicates. Turns without
    a conversation id form one conversation.
    """
    found = turn_faults(_turns(turns, conv_col, turn_col, role_col, text_col))
    fault, initial = F.col("fault"), F.col("initial")
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(role)).otherwise(role)
    in_order = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    new_number = F.col("turn_before").isNull() | (F.col("turn") != F.col("turn_before"))
    pieces = found.groupBy("conv", F.floor(F.col("place") / SEGMENT).alias("piece")).agg(
        F.array_join(F.transform(in_order, lambda t: t["letter"]), "").alias("letters"),
        F.min("turn").alias("least"),
        F.max("turn").alias("greatest"),
        F.count_if(F.col("turn").isNotNull() & new_number).alias("numbers"),
        *(F.count_if(fault == name).alias(name) for name in FAULTS),
        F.count_if(~F.concat("initial_before", "initial").isin("su", "ua", "au")).alias("illegal"),
    )
    # Pieces of a long conversation spread over tasks; the first one is marked.
    marked = pieces.repartition("conv", "piece").withColumn("letters", F.concat(F.when(F.col("piece") == 0, "^").otherwise(""), "letters"))
    counts = ["least", "greatest", "numbers", *FAULTS, "illegal"]
    searched = map_texts(marked, "letters", lambda: _piece_routes, f"routes {ROUTES}", keep=("conv", "piece", *counts))
    joined = searched.groupBy("conv").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("piece", "routes"))), lambda p: p["routes"]).alias("pieces"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        *(F.sum(name).alias(name) for name in ("numbers", *FAULTS, "illegal")),
    )
    gaps = F.coalesce(F.col("greatest") - F.col("least") + 1 - F.col("numbers"), F.lit(0))
    repair = F.arrow_udf(_join_pieces, "cost long, edits string")("pieces")
    return joined.select(
        F.col("conv").alias(conv_col), gaps.cast("long").alias("gaps"), *FAULTS, "illegal", repair.alias("repair")
    ).select(conv_col, "gaps", *FAULTS, "illegal", "repair.*")


def _piece_routes(pieces: list[str]) -> list[list]:
    found = []
    for letters in pieces:
        turns = letters.removeprefix("^")
        ways = routes(turns, turns != letters, len(turns) < SEGMENT)
        found.append([(last, end, cost, edits) for (last, end), (cost, edits) in ways.items()])
    return [found]


def _join_pieces(conversations: pa.Array) -> pa.Array:
    repairs = [
        join_routes([{(r["last"], r["end"]): (r["cost"], r["edits"]) for r in piece} for piece in pieces])
        for pieces in conversations.to_pylist()
    ]
    return pa.array(repairs, pa.struct([("cost", pa.int64()), ("edits", pa.string())]))


def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Apply edits to turns in order: per batch, (conversation, place, role, text) of each turn that results.

    A conversation's edits come before its turns. It ends with a row without
    place, role and text.
    """
    conv, edits, last, place, out = None, None, 0, 0, []

    def write(until_turn: tuple[str, str] | None) -> None:
        """Follow the edits up to and including that of a turn, or to the end."""
        nonlocal last, place
        for edit in edits:
            if edit == DELETE:
                return
            role, text = until_turn or ("", "")
            if edit == KEEP:
                last = "osua".find(role[:1])
            else:
                last = NEXT[last]
                role, text = ROLES[last], "" if edit == INSERT else text
            out.append((conv, place, role, text))
            place += 1
            if edit != INSERT:
                return

    def finish() -> None:
        if edits is not None:
            write(None)
            out.append((conv, None, None, None))

    for batch in batches:
        for new_conv, plan, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if plan is None:
                write((role, text))
            else:
                finish()
                conv, edits, last, place = new_conv, iter(plan), 0, 0
        yield out
        out = []
    finish()
    yield out


def _in_order(turns: DataFrame, plans: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """All turns, each conversation together and in order behind its edits."""
    both = _turns(turns, *columns).unionByName(
        plans.select(F.col(f"`{columns[0]}`").alias("conv"), "edits"), allowMissingColumns=True
    )
    placed = both.repartition("conv").sortWithinPartitions("conv", F.col("edits").isNull(), *ORDER)
    return placed.select("conv", "edits", "role", "text")


def repair_turns(
    turns: DataFrame,
    plans: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The repaired conversations: conversation id, new turn number from 0, role and text.

    ``plans`` are the edits that ``plan_repairs`` found for the same ``turns``.
    A conversation of which nothing is left has no rows.
    """
    ordered = _in_order(turns, plans, (conv_col, turn_col, role_col, text_col))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in repaired(batches):
            columns = zip(*(r for r in rows if r[1] is not None), strict=True)
            arrays = [pa.array(c, t) for c, t in zip(list(columns) or [()] * 4, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names, types = [conv_col, turn_col, role_col, text_col], [_conv_type(ordered), pa.int64(), pa.string(), pa.string()]
    conv = ordered.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(write, f"`{conv_col}` {conv}, `{turn_col}` long, `{role_col}` string, `{text_col}` string")


def transcript_digests(
    turns: DataFrame,
    plans: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Per conversation the SHA-256 ``digest`` of its repaired turns, written as ``role:text`` lines.

    Texts are hashed as they are read, so a conversation of any length takes no more memory than its edits.
    """
    ordered = _in_order(turns, plans, (conv_col, turn_col, role_col, text_col))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transcript = hashlib.sha256()
        for rows in repaired(batches):
            convs, digests = [], []
            for conv, place, role, text in rows:
                if place is None:
                    convs.append(conv)
                    digests.append(transcript.hexdigest())
                    transcript = hashlib.sha256()
                else:
                    transcript.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(convs, conv_type), pa.array(digests, pa.string())], names=names)

    names, conv_type = [conv_col, "digest"], _conv_type(ordered)
    return ordered.mapInArrow(digest, f"`{conv_col}` {ordered.schema['conv'].dataType.simpleString()}, digest string")


def _conv_type(ordered: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(ordered.schema["conv"].dataType)
