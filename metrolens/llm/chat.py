"""Turn chat records of different layouts into one text format for training.

A record is a JSON object. The nested paths of its fields, sorted and hashed, are the fingerprint of its layout. It selects
a mapping that says which fields make up the role and the text of each turn. Fields that no mapping uses don't count. A
record that also has fields of other layouts gets the mapping with the most fields among those it has in full.

A formatted turn is ``<|im_start|>role``, a line end, the text and ``<|im_end|>`` with a line end. Control strings inside
texts and roles get a backslash after their first character, so a tokenizer doesn't take them for control tokens;
``unescape`` removes it again. The turns of a conversation in order are its training text, and the loss covers exactly the
texts of the assistant.

Formatting is local to each record. Only reading whole conversations back sorts turns by conversation; it passes over
them one by one, so a conversation may be of any length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each layout: the list that holds its turns ("" if the record itself does), and for each turn the role and the fields
# whose texts form it. A role that begins with "." is read from that field. With each layout, the record may have a field
# ``system``, which is a turn before the others.
LAYOUTS = [
    ("", [(".role", ["text"])]),
    ("", [(".role", ["content"])]),
    ("", [(".from", ["value"])]),
    ("", [("user", ["prompt"]), ("assistant", ["completion"])]),
    ("", [("user", ["prompt"]), ("assistant", ["response"])]),
    ("", [("user", ["question"]), ("assistant", ["answer"])]),
    ("", [("user", ["instruction"]), ("assistant", ["output"])]),
    ("", [("user", ["instruction", "input"]), ("assistant", ["output"])]),
    ("messages", [(".role", ["content"])]),
    ("conversations", [(".from", ["value"])]),
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
TURNS = "array<struct<text: string, loss_from: bigint, loss_to: bigint>>"

_CONTROL = r"(?=\||/?s>|/?INST\])"
_ESCAPE = re.compile(rf"(<|\[)(\\*){_CONTROL}")
_UNESCAPE = re.compile(rf"(<|\[)\\(\\*){_CONTROL}")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields; the elements of a list share ``[]``."""
    if isinstance(value, dict):
        return {p for key, x in value.items() for p in field_paths(x, f"{path}.{key}")} or {path}
    if isinstance(value, list):
        return {p for x in value for p in field_paths(x, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _paths_of(within: str, turns: list[tuple[str, list[str]]]) -> set[str]:
    fields = {role[1:] for role, _ in turns if role.startswith(".")} | {f for _, fields in turns for f in fields}
    return {f".{within}[].{f}" if within else f".{f}" for f in fields}


# Paths, whether a system turn comes first, and the layout. Of equally many paths, those of a list of turns come first.
_CHOICES = [(_paths_of(*x) | ({".system"} if system else set()), system, x) for x in LAYOUTS for system in (False, True)]
_CHOICES.sort(key=lambda choice: (-len(choice[0]), choice[2][0] == ""))
_MAPPINGS = {fingerprint(paths): (system, layout) for paths, system, layout in _CHOICES}
_KNOWN = {path for paths, _, _ in _CHOICES for path in paths}


def _mapping(paths: set[str]) -> tuple[bool, tuple] | None:
    """The mapping of exactly these paths, else the most specific one whose paths are all among them."""
    exact = _MAPPINGS.get(fingerprint(paths))
    return exact or next(((system, layout) for some, system, layout in _CHOICES if some <= paths), None)


def canonical_turns(record: object) -> list[tuple[str, str]]:
    """Role and text of each turn; none if no mapping fits. Null roles and texts are empty."""
    mapping = _mapping(field_paths(record) & _KNOWN)
    if mapping is None:
        return []
    system, (within, turns) = mapping
    out = [("system", str(record["system"] or ""))] if system else []
    for one in record[within] if within else [record]:
        for role, fields in turns:
            name = str(one.get(role[1:]) or "") if role.startswith(".") else role
            texts = [str(one[f]) for f in fields if one.get(f) not in (None, "")]
            out.append((ROLES.get(name, name), "\n\n".join(texts)))
    return out


def format_turn(role: str, text: str) -> dict:
    """The formatted turn, and where in it the loss begins and ends (null: no loss)."""
    head = f"<|im_start|>{escape(role.replace('%', '%25').replace('\n', '%0A'))}\n"
    body = escape(text)
    loss = (len(head), len(head) + len(body)) if role == "assistant" else (None, None)
    return {"text": f"{head}{body}<|im_end|>\n", "loss_from": loss[0], "loss_to": loss[1]}


def format_records(records: DataFrame) -> DataFrame:
    """``conv_id, turn, record`` to a row for each formatted turn: ``conv_id, turn, part, text, loss_from, loss_to``.

    ``record`` is JSON, ``turn`` the order of records in the conversation, and ``part`` counts the turns of one record.
    A record that is null, isn't JSON or has an unknown layout gives one row with null text.
    """
    kind = pa.list_(pa.struct([("text", pa.string()), ("loss_from", pa.int64()), ("loss_to", pa.int64())]))

    def load(record: str | None) -> object:
        try:
            return json.loads(record or "null")
        except ValueError:
            return None

    @F.arrow_udf(TURNS)
    def formatted(rows: pa.Array) -> pa.Array:
        return pa.array([[format_turn(*turn) for turn in canonical_turns(load(x))] for x in rows.to_pylist()], kind)

    turns = records.select("conv_id", "turn", formatted("record").alias("turns"))
    parts = turns.select("conv_id", "turn", F.posexplode_outer("turns").alias("part", "one"))
    return parts.select("conv_id", "turn", "part", "one.*")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts back from formatted text."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(body)) for role, body in _TURN.findall(text)]


class _Digest:
    """Counts and checksums of one conversation, from its formatted turns in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, text: str | None, loss_from: int | None, loss_to: int | None) -> None:
        for role, body in read_turns(text or ""):
            self.n_turns += 1
            self.turns.update(f"{role}\n{body}\n".encode())
        if loss_from is not None:
            learned = unescape(text[loss_from:loss_to])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        self.formatted_chars += len(text or "")

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars,
        }


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    now: _Digest | None = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss_from", "loss_to")), strict=True):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema=schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: per conversation the number and SHA-256 of its turns, and of the text under the loss.

    Equal turn numbers are taken in the order of their text. Rows without ``conv_id`` are one conversation.
    """
    order = ["conv_id", "turn", "part", "text"]
    rows = formatted.withColumn("conv_id", F.col("conv_id").cast("bigint"))
    rows = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "text", "loss_from", "loss_to")
    kinds = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return rows.mapInArrow(_digest, kinds)


def check_conversations(turns: DataFrame) -> DataFrame:
    """Format a table with one row per turn (``conv_id, turn, role, text``) and read the conversations back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return read_conversations(format_records(turns.select("conv_id", "turn", record.alias("record"))))
