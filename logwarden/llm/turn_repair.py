"""Repair of conversations whose turns were lost, blanked, repeated, cut off or given a wrong role.

A sound conversation is empty or has an optional system turn and then user and assistant
turns in pairs. Keeping a turn is free, giving it another role costs 1, deleting it 2 and
leaving a cut-off text in place 5; blank and repeated turns must go. Putting in an empty
turn would cost 5 and never pays: without it, its neighbour and at most a system turn
left alone, the conversation is sound too, for 4 at most.

The cheapest edits are found by divide and conquer. What a stretch of turns can do is a
small table: the cost from each of four states before it to each state after it. The
forward costs of the first half meet the backward costs of the second half in the middle;
the best crossing fixes both halves, which are then solved alone. Memory grows with
the number of turns, and a conversation that spans many partitions is cut at their edges in the same way.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.ordered import in_parts, joined_sha256
from logwarden.sources.session import cut_lineage

WHITE = " \t\n\x0b\x0c\r"
ROLES = "sua?"  # initials of system, user and assistant, and any other role
FINE, CUT_OFF, UNFIT = range(3)  # may stay, may stay at a price, must go
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last kept turn was
NEVER = 1 << 40

Table = tuple[tuple[tuple[int, int], ...], ...]  # [state before][state after] = (cost, rank of the edits)


def _edits(code: str, state: int) -> dict[int, tuple[int, str]]:
    """What one turn can become: the state after it, with the cost and the edit.

    ``K`` keeps the turn, ``D`` deletes it, ``U`` and ``A`` make it a user or assistant turn.
    """
    role, fault = divmod(ord(code) - ord("A"), 3)
    found = {state: (2, "D")}
    if fault != UNFIT:
        price, following = 5 * (fault == CUT_OFF), ASSISTANT if state == USER else USER
        if ROLES[role] == "s" and state == START:
            found[SYSTEM] = (price, "K")
        same = ROLES[role] == ("a" if following == ASSISTANT else "u")
        found[following] = (price, "K") if same else (price + 1, "A" if following == ASSISTANT else "U")
    return found


def _joined(a: Table, b: Table) -> Table:
    """The table of two stretches in a row.

    Edits of equal length compare by the first stretch, then by the second. Different
    edits lead to different states, so ranks of one row tell all edits apart.
    """
    rows = []
    for ahead in a:
        best = [min((cost + b[m][q][0], rank, b[m][q][1]) for m, (cost, rank) in enumerate(ahead)) for q in range(4)]
        places = sorted(range(4), key=lambda q: best[q][1:])
        rows.append(tuple((min(best[q][0], NEVER), places.index(q)) for q in range(4)))
    return tuple(rows)


@lru_cache(maxsize=50_000)
def table(codes: str) -> Table:
    """Costs and ranks of the cheapest edits of a stretch between all states."""
    if len(codes) > 1:
        half = len(codes) // 2
        return _joined(table(codes[:half]), table(codes[half:]))
    rows = []
    for state in range(4):
        edits = _edits(codes, state)
        order = "DKUA"
        rows.append(tuple((edits[q][0], order.index(edits[q][1])) if q in edits else (NEVER, 4) for q in range(4)))
    return tuple(rows)


def crossing(forward: tuple[tuple[int, int], ...], backward: list[int]) -> int:
    """The state in which the cheapest edits cross; of equally cheap ones, that of the first in the alphabet."""
    return min(range(4), key=lambda q: (forward[q][0] + backward[q], forward[q][1]))


def edits(codes: str, before: int, after: int) -> str:
    """The cheapest edits that lead from one state to another, one letter per turn."""
    if len(codes) == 1:
        return _edits(codes, before)[after][1]
    half = len(codes) // 2
    second = table(codes[half:])
    middle = crossing(table(codes[:half])[before], [row[after][0] for row in second])
    return edits(codes[:half], before, middle) + edits(codes[half:], middle, after)


def states(tables: list[Table]) -> tuple[list[int], int]:
    """The states between the stretches of one conversation, ends included, and the total cost."""
    none = tuple(tuple((0 if p == q else NEVER, abs(p - q)) for q in range(4)) for p in range(4))
    forward = [none[START]]
    for t in tables:
        forward.append(_joined((forward[-1],), t)[0])
    backward = [[0, NEVER, NEVER, 0]]
    for t in reversed(tables):
        backward.append([min(cost + backward[-1][q] for q, (cost, _) in enumerate(row)) for row in t])
    found = [crossing(f, b) for f, b in zip(forward, reversed(backward))]
    return found, forward[-1][found[-1]][0]


def _tables(codes: pa.Array) -> pa.Array:
    return pa.array([[n for row in table(c) for cell in row for n in cell] for c in codes.to_pylist()], pa.list_(pa.int64()))


def _states(parts: pa.Array) -> pa.Array:
    cells = lambda flat: tuple(tuple((flat[i], flat[i + 1]) for i in range(r, r + 8, 2)) for r in range(0, 32, 8))
    found = [states([cells(flat) for flat in tables]) for tables in parts.to_pylist()]
    return pa.array([{"states": s, "cost": c} for s, c in found], pa.struct([("states", pa.list_(pa.int32())), ("cost", pa.int64())]))


def _letters(codes: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    return pa.array([edits(*row) for row in zip(codes.to_pylist(), before.to_pylist(), after.to_pylist())], pa.string())


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations``: its faults, the cheapest repair and the result.

    ``turns`` has ``conv_id, turn, role, text``; turns stand in order of ``turn`` (NULL first), turns
    that share a number in order of role and a digest. NULL roles and texts count as empty, rows without
    ``conv_id`` belong to no conversation. A conversation without turns has zeros and an empty audit.

    * ``gaps``: numbers missing between the first and the last ``turn``.
    * ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no ``.``, ``!`` or ``?`` at the
      end): turns by their first fault.
    * ``illegal``: neighbouring turns whose roles may not follow each other.
    * ``cost`` and ``audit``: the cheapest edits, as ``K``, ``D`` and ``R`` (new role) in order of turns; of
      equally cheap ones the first in the alphabet.
    * ``repaired_sha256``: digest of the repaired ``role:text`` lines.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    distinct = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id", "turn", role.alias("role"), text.alias("text"))
                .agg(F.count(F.lit(1)).alias("copies"))
                .withColumns({"a": F.xxhash64(F.lit(1), "role", "text"), "b": F.xxhash64(F.lit(2), "role", "text")}))
    placed, part = in_parts(distinct, ["conv_id"], ["turn", "role", "a", "b"]), ["conv_id", "_part"]

    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    firsts = placed.groupBy("conv_id", "a", "b").agg(F.min("_at").alias("_at"), F.lit(True).alias("_first"))
    seen = placed.select(*part, "_at", "turn", "copies", F.left("role", F.lit(1)).alias("_r"), ending.alias("_end")).join(
        firsts.select("_at", "_first"), "_at", "left")
    blank, first = F.col("_end") == "", F.col("_first").isNotNull()
    cut_off = ~F.col("_end").isin(".", "!", "?")
    fault = F.when(blank | ~first, UNFIT).when(cut_off, CUT_OFF).otherwise(FINE)
    role_number = F.when(F.col("_r") == "s", 0).when(F.col("_r") == "u", 1).when(F.col("_r") == "a", 2).otherwise(3)
    coded = seen.select(
        *part, "_at", "turn", "copies", F.char(F.lit(ord("A")) + 3 * role_number + fault).alias("code"), "_r",
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).otherwise(F.col("copies") - first.cast("int")).alias("duplicate"),
        (~blank & first & cut_off).cast("int").alias("truncated"), (2 * (F.col("copies") - 1)).alias("_more"))

    tables_of, states_of = F.arrow_udf(_tables, "array<bigint>"), F.arrow_udf(_states, "struct<states: array<int>, cost: bigint>")
    letters_of = F.arrow_udf(_letters, "string")
    listed = F.sort_array(F.collect_list(F.struct("_at", "code", "copies", "_r")))
    pair = lambda a, b: (~F.concat(a, b).isin("su", "ua", "au")).cast("int")
    own = Window.partitionBy(*part).orderBy("_at")
    pieces = cut_lineage(
        coded.withColumn("illegal", F.col("copies") - 1 + F.coalesce(pair(F.lag("_r").over(own), F.col("_r")), F.lit(0)))
        .groupBy(*part).agg(listed.alias("_l"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "_more")))
        .withColumn("codes", F.array_join(F.transform("_l", lambda t: t["code"]), "")))
    before = F.lag(F.element_at("_l", -1)["_r"]).over(Window.partitionBy("conv_id").orderBy("_part"))
    edges = pieces.select(*part, F.coalesce(pair(before, F.col("_l")[0]["_r"]), F.lit(0)).alias("_edge"))

    tables = F.sort_array(F.collect_list(F.struct("_part", "_t")))
    solved = cut_lineage(
        pieces.select(*part, tables_of("codes").alias("_t")).groupBy("conv_id").agg(tables.alias("_p"))
        .select("conv_id", F.transform("_p", lambda p: p["_part"]).alias("_parts"),
                states_of(F.transform("_p", lambda p: p["_t"])).alias("_s")))
    spans = solved.select("conv_id", "_s.states", F.posexplode("_parts").alias("_k", "_part")).select(
        *part, F.get("states", F.col("_k")).alias("_from"), F.get("states", F.col("_k") + 1).alias("_to"))
    edited = cut_lineage(pieces.select(*part, "codes", "_l").join(spans, part).select(
        *part, "_l", F.split(letters_of("codes", "_from", "_to"), "").alias("_e")))

    letter = lambda e, t: F.concat(F.translate(e, "UA", "RR"), F.repeat(F.lit("D"), t["copies"].cast("int") - 1))
    audits = edited.select(*part, F.array_join(F.zip_with("_e", "_l", letter), "").alias("_a")).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_part", "_a"))), lambda p: p["_a"]), "").alias("audit"))
    rows = edited.select(F.explode(F.arrays_zip("_e", F.transform("_l", lambda t: t["_at"]).alias("_at"))).alias("_z")).select(
        F.col("_z._e").alias("_e"), F.col("_z._at").alias("_at")).where("_e != 'D'")
    new_role = F.when(F.col("_e") == "U", "user").when(F.col("_e") == "A", "assistant").otherwise(F.col("role"))
    kept = placed.join(rows, "_at").select("conv_id", "_at", F.concat(new_role, F.lit(":"), "text").alias("_line"))

    counts = pieces.join(edges, part).groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "_more")), F.sum(F.col("illegal") + F.col("_edge")).alias("illegal"))
    numbers = coded.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    found = [numbers, counts, solved.select("conv_id", F.col("_s.cost").alias("_cost")), audits, joined_sha256(kept, ["conv_id"], ["_at"], "_line", "\n")]
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    return reduce(lambda a, b: a.join(b, "conv_id", "left"), found, conversations.select("conv_id")).select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in longs),
        F.coalesce(F.col("_cost") + F.col("_more"), F.lit(0)).alias("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
