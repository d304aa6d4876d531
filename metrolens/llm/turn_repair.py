"""Repair conversations whose turns are blank, repeated, cut off or out of order, with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation. To get there, a turn can be
kept (K, free), given the role of user or assistant (R, 1) or deleted (D, 2), and an empty turn can be inserted (I, 5). Blank
and repeated turns have to go. A truncated turn that stays costs 5 more. Of equally cheap edits, the first in the alphabet count.

Only the first letter of a turn's role and its fault matter, so a conversation is a string over sixteen symbols. Re-Pair turns
the strings of all conversations into a grammar: Spark counts adjacent pairs, frequent ones become new symbols, and so on. For
each rule, a min-plus matrix holds the cheapest edits from each state of the dialogue to each other one. It is the product of
the matrices of the rule's two symbols and serves all conversations. Edits are ropes that share their parts.

Turns count in the order of ``turn``, null first, then by a checksum of role and text. Null roles and texts are empty. An empty
text is blank, and a role of any other first letter can't be kept. Rows without ``conv_id`` are one conversation, and other
columns are ignored. Conversations and texts may be of any length: rows are never gathered but in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.tables import stored

ROLES = "sua"  # first letters of system, user and assistant
SOUND, TRUNCATED, BLANK, REPEATED = range(4)
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
BLANKS = " \t\n\x0b\x0c\r"

# The grammar only saves work, whatever its size. These bound it.
ROUNDS = 8
RULES_A_ROUND = 16
BLOCK_ROWS = 8192
_FIRST_SYMBOL, _FIRST_RULE = ord("A"), 0xE000

# States of the dialogue: before the first turn, or after a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_REPLY = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LEGAL = {(0, 1), (1, 2), (2, 1)}


class Edits:
    """A rope of edits: one letter, or two ropes in a row. ``mark`` is a checksum of the letters."""

    __slots__ = ("left", "right", "letter", "size", "mark", "power")

    def __init__(self, letter: str = "", left: Edits | None = None, right: Edits | None = None) -> None:
        self.letter, self.left, self.right = letter, left, right
        if left is None:
            self.size, self.mark, self.power = len(letter), ord(letter or "\0"), 1_000_003 if letter else 1
        else:
            self.size = left.size + right.size
            self.mark = (left.mark * right.power + right.mark) % ((1 << 61) - 1)
            self.power = left.power * right.power % ((1 << 61) - 1)

    def __add__(self, other: Edits) -> Edits:
        return Edits(left=self, right=other) if self.size and other.size else self if self.size else other

    def __lt__(self, other: Edits) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a is b or (a.size, a.mark) == (b.size, b.mark):
                continue
            if a.size <= 1 and b.size <= 1:
                return a.letter < b.letter
            if a.size >= b.size:
                mine += [a.right, a.left]
                others.append(b)
            else:
                others += [b.right, b.left]
                mine.append(a)
        return len(others) > len(mine)

    def __str__(self) -> str:
        letters, rest = [], [self]
        while rest:
            one = rest.pop()
            if one.left is None:
                letters.append(one.letter)
            else:
                rest += [one.right, one.left]
        return "".join(letters)


Ways = list[dict[int, tuple[int, Edits]]]  # by state before: the cheapest edits to each state after


def then(first: Ways, second: Ways) -> Ways:
    """The min-plus product of two matrices."""
    out: Ways = []
    for ways in first:
        best: dict[int, tuple[int, Edits]] = {}
        for middle, (cost, edits) in ways.items():
            for state, (more, further) in second[middle].items():
                known = best.get(state)
                if known is None or cost + more <= known[0]:
                    found = (cost + more, edits + further)
                    if known is None or found[0] < known[0] or found[1] < known[1]:
                        best[state] = found
        out.append(best)
    return out


def _inserts() -> Ways:
    """No, one or two turns more; further ones lead to the same states."""
    out: Ways = []
    for state in range(4):
        ways, at, edits = {state: (0, Edits())}, state, Edits()
        for number in (1, 2):
            at, edits = _REPLY[at], edits + Edits("I")
            ways.setdefault(at, (number * COSTS["I"], edits))
        out.append(ways)
    return out


INSERTS = _inserts()


def _edits_of_turn(role: int, fault: int) -> Ways:
    out: Ways = []
    for state in range(4):
        ways = {state: (COSTS["D"], Edits("D"))}
        if fault in (SOUND, TRUNCATED):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            reply = _REPLY[state]
            ways[reply] = (COSTS["R"] + more, Edits("R"))
            kept = SYSTEM if role == 0 and state == START else reply if role + 1 == reply else None
            if kept is not None:
                ways[kept] = (COSTS["K"] + more, Edits("K"))
        out.append(ways)
    return then(INSERTS, out)


class Span:
    """What one symbol of the grammar stands for: its turns' cheapest edits, faults and neighbouring roles."""

    def __init__(self, ways: Ways, faults: tuple[int, ...], illegal: int, first: int, last: int) -> None:
        self.ways, self.faults, self.illegal, self.first, self.last = ways, faults, illegal, first, last

    def __add__(self, other: Span) -> Span:
        faults = tuple(a + b for a, b in zip(self.faults, other.faults, strict=True))
        illegal = self.illegal + other.illegal + ((self.last, other.first) not in _LEGAL)
        return Span(then(self.ways, other.ways), faults, illegal, self.first, other.last)


@lru_cache(maxsize=4)
def spans(rules: tuple[str, ...]) -> dict[str, Span]:
    """Every symbol of the grammar, from the turns up."""
    out = {}
    for fault in range(4):
        for role in range(4):
            faults = tuple(int(fault == kind) for kind in (BLANK, REPEATED, TRUNCATED))
            out[chr(_FIRST_SYMBOL + 4 * fault + role)] = Span(_edits_of_turn(role, fault), faults, 0, role, role)
    for number, (left, right) in enumerate(rules):
        out[chr(_FIRST_RULE + number)] = out[left] + out[right]
    return out


@lru_cache(maxsize=100_000)
def _short_audit(symbols: str, rules: tuple[str, ...]) -> dict:
    return audit(symbols, rules)


def audit(symbols: str, rules: tuple[str, ...]) -> dict:
    """Faults and cheapest edits of the conversation that some symbols of the grammar stand for."""
    known, faults, illegal, last = spans(rules), [0, 0, 0], 0, None
    ways: Ways = [{START: (0, Edits())}]
    for symbol in symbols:
        span = known[symbol]
        ways = then(ways, span.ways)
        faults = [a + b for a, b in zip(faults, span.faults, strict=True)]
        illegal += span.illegal + (last is not None and (last, span.first) not in _LEGAL)
        last = span.last
    ends = then(ways, INSERTS)[0]
    cost, edits = min(ends[state] for state in (START, ASSISTANT) if state in ends)
    counts = dict(zip(("blank", "duplicate", "truncated"), faults, strict=True))
    return counts | {"illegal": illegal, "cost": cost, "audit": str(edits)}


def _turns(turns: DataFrame) -> DataFrame:
    """The rows with plain roles and texts, and ``key``, which equal turns share."""
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role, text)
    return rows.withColumn("key", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def _symbol(fault: Column) -> Column:
    role = F.instr(F.lit(ROLES), F.substring("role", 1, 1)) - 1
    role = F.when((F.col("role") == "") | (role < 0), len(ROLES)).otherwise(role)
    return F.char(F.lit(_FIRST_SYMBOL) + 4 * fault + role)


def conversation_symbols(turns: DataFrame) -> DataFrame:
    """A symbol for each turn, joined in order in blocks: ``conv_id, block, symbols``."""
    rows = _turns(turns)
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    own = F.when(end == "", BLANK).when(~end.isin(*".!?"), TRUNCATED).otherwise(SOUND)
    rows = rows.select("conv_id", "turn", "key", _symbol(own).alias("own"), _symbol(F.lit(REPEATED)).alias("again"), own.alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("n"))
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    firsts = rows.groupBy(F.col("conv_id").alias("conv"), F.col("key").alias("same")).agg(F.min(order).alias("first"))
    rows = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("key") == F.col("same")))
    repeated = (F.col("fault") != BLANK) & (F.struct(F.col("turn").isNotNull().alias("known"), "turn") > F.col("first"))
    head = F.when(repeated, F.col("again")).otherwise(F.col("own"))
    more = F.when(F.col("fault") == BLANK, F.col("own")).otherwise(F.col("again"))
    rows = rows.select("conv_id", "turn", "key", F.concat(head, F.repeat(more, F.col("n") - 1)).alias("symbols"))
    order = ["conv_id", "turn", "key"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / BLOCK_ROWS).alias("block"))
    parts = F.sort_array(F.collect_list(F.struct("place", "symbols")))
    return blocks.agg(F.array_join(parts["symbols"], "").alias("symbols"))


def _packed(symbols: str, rules: list[str]) -> Column:
    """The column with each rule's pair replaced by its own symbol, one rule after the other."""
    if not rules:
        return F.col(symbols)
    pairs = F.array(*[F.struct(F.lit(pair).alias("pair"), F.lit(chr(_FIRST_RULE + i)).alias("rule")) for i, pair in enumerate(rules)])
    return F.reduce(pairs, F.col(symbols), lambda text, one: F.replace(text, one["pair"], one["rule"]))


def grammar(symbols: DataFrame) -> list[str]:
    """Pairs of symbols, each of which the next symbol of the grammar replaces."""
    strings = stored(symbols.groupBy("symbols").agg(F.count("*").alias("n")), "turn-symbols")
    rules: list[str] = []
    for _ in range(ROUNDS):
        letters = strings.select(F.split(_packed("symbols", rules), "").alias("x"), "n").where("size(x) > 1")
        pairs = letters.select(F.explode(F.expr("transform(sequence(1, size(x) - 1), i -> x[i - 1] || x[i])")).alias("pair"), "n")
        counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        found = [row.pair for row in counts.orderBy(F.desc("n"), "pair").limit(RULES_A_ROUND).collect()]
        rules += found
        if not found:
            break
    return rules


def audits(turns: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost of the cheapest repair, and its edits in order as ``audit``.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours that can't follow each
    other, and ``gaps`` the missing numbers between the least and the greatest ``turn``.
    """
    symbols = stored(conversation_symbols(turns), "turn-blocks")
    rules = tuple(grammar(symbols))
    packed = symbols.select("conv_id", "block", _packed("symbols", list(rules)).alias("symbols"))
    whole = packed.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "symbols")))["symbols"], "").alias("symbols")
    )
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(name, pa.int64()) for name in ["conv_id", *names]] + [("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                {"conv_id": conv_id} | (_short_audit if len(text) < 100 else audit)(text, rules)
                for conv_id, text in zip(batch["conv_id"].to_pylist(), batch["symbols"].to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    found = whole.mapInArrow(run, ", ".join(f"{name} bigint" for name in ["conv_id", *names]) + ", audit string")
    gaps = turns.groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    joined = found.join(gaps, F.col("conv_id").eqNullSafe(F.col("conv")))
    return joined.select("conv_id", "gaps", *names, "audit")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits; those of a conversation come before its turns."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    )
    conv_id, edits, at, state, place = None, "", 0, START, 0
    names = {USER: "user", ASSISTANT: "assistant"}
    out: list[dict] = []

    def add(edit: str, role: str, text: str) -> None:
        nonlocal state, place
        state = SYSTEM if edit == "K" and role[:1] == "s" else _REPLY[state]
        place += 1
        out.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role if edit == "K" else names[state], "text": text})

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            add("I", "", "")
            at += 1

    for batch in batches:
        for conv, is_turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                insert()
                conv_id, edits, at, state, place = conv, text, 0, START, 0
                continue
            insert()
            if edits[at] != "D":
                add(edits[at], role, text)
            at += 1
        yield pa.RecordBatch.from_pylist(out, schema=schema)
        out.clear()
    insert()
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the edits that ``audits`` found: ``conv_id, place, edit, role, text``.

    The turns of a conversation come one after the other in the same partition.
    """
    order = ["conv_id", "is_turn", "turn", "key"]
    rows = _turns(turns).select(*order[:1], F.lit(True).alias("is_turn"), "turn", "key", "role", "text")
    heads = edits.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    kinds = "conv_id bigint, place bigint, edit string, role string, text string"
    return both.select("conv_id", "is_turn", "role", "text").mapInArrow(_repair, kinds)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv", pa.int64()), ("repaired_sha256", pa.string())])
    conv_id, digest = None, None
    for batch in batches:
        out = []
        for conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
            if place == 1:
                out += [{"conv": conv_id, "repaired_sha256": digest.hexdigest()}] if digest else []
                conv_id, digest = conv, sha256()
            digest.update(f"{'' if place == 1 else '\n'}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv": conv_id, "repaired_sha256": digest.hexdigest()}], schema=schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``audits`` with ``repaired_sha256``, the checksum of the repaired turns as lines of ``role:text``."""
    found = stored(audits(turns), "turn-audits")
    digests = repaired_turns(turns, found).mapInArrow(_digest, "conv bigint, repaired_sha256 string")
    joined = found.join(digests, F.col("conv_id").eqNullSafe(F.col("conv")), "left").drop("conv")
    return joined.fillna({"repaired_sha256": sha256().hexdigest()})
