"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them, without replaying merges.

Every prefix of a word has exactly one possible last token. A token that ends the prefix is the last one if it is compatible
with the last token of the shorter prefix before it: no merge across their border may come before the merges that build
them. So one pass over a word, with an automaton that reports all vocabulary tokens ending at each place, stores the last
token of each prefix, and the tokens of the word follow from its end backwards.

Distinct words are encoded once per task while they recur; the memory for them has a fixed size. Texts may be of any length.
Null texts count as empty. Rows that repeat an id stay apart, null ids are kept, and other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrolens.llm.tables import read_table
from metrolens.llm.words import SPACES, UNCOMMON, chunks, common_characters

TOKENIZER = "word_bpe_49k.json"
WORD_END = "</w>"
KNOWN_WORDS = 200_000

# The vocabulary writes each byte as one character: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(_OTHERS)}
_LAST = 0x100  # added to the code of a word's last byte

_LETTERS, _NUMBERS = common_characters("L"), common_characters("N")
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{SPACES}{_LETTERS}{_NUMBERS}]+")


class Pairs:
    """Numbers stored by pairs of small numbers, looked up for many pairs at once."""

    def __init__(self, numbers: dict[tuple[int, int], int], missing: int) -> None:
        keys = np.array([a << 20 | b for a, b in numbers], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.numbers = np.append(np.array([*numbers.values()], np.int64)[order], missing)
        self.missing = missing

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 20 | second
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.numbers[place], self.missing)


class Merges:
    """Tells which tokens can stand side by side."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int) -> None:
        self.made, self.first, self.second = np.full((3, size), -1, np.int64)
        for number, (first, second, token) in enumerate(merges):
            if self.made[token] >= 0:
                raise ValueError(f"two merges build token {token}")
            self.made[token], self.first[token], self.second[token] = number, first, second
        self.last = len(merges)
        self.numbers = Pairs({(first, second): i for i, (first, second, _) in enumerate(merges)}, self.last)
        self.asked, self.answers = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether no merge across the border of the two tokens comes before the merge ``before``.

        Merges are undone from the last to the first. Until then the tokens at the border stood side by side, and a merge
        of the two would have come first if its number is lower. Equal merges run from left to right.
        """
        out, rows = np.ones(len(left), bool), np.arange(len(left))
        while len(rows):
            merged = self.numbers.find(left, right) < before
            out[rows[merged]] = False
            a, b = self.made[left], self.made[right]
            more = np.flatnonzero(~merged & (np.maximum(a, b) >= 0))
            rows, left, right, a, b = rows[more], left[more], right[more], a[more], b[more]
            before = np.where(a > b, a, b + 1)
            left, right = np.where(a > b, self.second[left], left), np.where(a > b, right, self.first[right])
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the tokens of a text can follow each other so; the latest answers are remembered."""
        keys = left << 20 | right
        place = (keys * 0x9E3779B97F4A7C1 >> 40) & (len(self.asked) - 1)
        new = np.flatnonzero(self.asked[place] != keys)
        found = self.answers[place]
        found[new] = self.apart(left[new], right[new], np.full(len(new), self.last))
        self.asked[place[new]], self.answers[place[new]] = keys[new], found[new]
        return found


class Suffixes:
    """Automaton over all tokens. Its state after some bytes is their longest suffix that begins a token.

    The longest token that ends in a state is ``token[state]``, and the next shorter one that of ``state = rest[state]``.
    """

    def __init__(self, keys: dict[str, int]) -> None:
        follow: dict[tuple[int, int], int] = {}
        token, shorter, rest = [-1], [0], [0]
        nodes = [(0, key, number) for key, number in keys.items()]
        for depth in range(max(map(len, keys))):
            deeper = []
            for state, key, number in nodes:
                code = ord(key[depth])
                found = follow.get((state, code))
                if found is None:
                    short = shorter[state]
                    while depth and short and (short, code) not in follow:
                        short = shorter[short]
                    found = follow[state, code] = len(token)
                    token.append(-1)
                    shorter.append(follow.get((short, code), 0) if depth else 0)
                if len(key) == depth + 1:
                    token[found] = number
                else:
                    deeper.append((found, key, number))
            nodes = deeper
        for state in range(1, len(token)):  # shorter states have smaller numbers
            short = shorter[state]
            rest.append(short if token[short] >= 0 else rest[short])
            if token[state] < 0:
                token[state], rest[state] = token[rest[state]], rest[rest[state]]
        self.follow = Pairs(follow, -1)
        self.token, self.shorter, self.rest = np.array([token, shorter, rest], np.int64)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        out = self.follow.find(states, codes)
        stuck = np.flatnonzero(out < 0)
        while len(stuck):
            states = self.shorter[states[stuck] if len(states) == len(out) else states]
            out[stuck] = found = self.follow.find(states, codes[stuck])
            states, stuck = states[found < 0], stuck[found < 0]
        return out


class WordPieces:
    """A tokenizer file of this kind: byte-level BPE in lower case with word ends, white space dropped, no decoder."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model, added = spec["model"], spec["added_tokens"]
        plain = not any(x["normalized"] or x["single_word"] or x["lstrip"] or x["rstrip"] for x in added)
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"] or not plain:
            raise ValueError("this needs a BPE vocabulary with word ends and no decoder")
        self.library = Tokenizer.from_str(tokenizer)
        ids = model["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        size = max([*ids.values(), *(x["id"] for x in added)]) + 1
        self.merges = Merges([(ids[a], ids[b], ids[a + b]) for a, b in pairs], size)
        token = np.arange(size)
        # A token that other merges would always break up never occurs.
        whole = self.merges.made < 0
        built = token[~whole]
        whole[built] = self.merges.apart(self.merges.first[built], self.merges.second[built], self.merges.made[built])
        keys, self.sizes = {}, np.zeros(size, np.int64)
        for text, number in ids.items():
            if whole[number]:
                key = self._key(bytes(_BYTE_OF[c] for c in text.removesuffix(WORD_END)), text.endswith(WORD_END))
                keys[key], self.sizes[number] = number, len(key)
        self.suffixes = Suffixes(keys)
        self.special = {x["content"]: np.array([x["id"]], "<i4").tobytes() for x in added}
        self.cut = re.compile("|".join(f"({re.escape(x)})" for x in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.known = dict(self.special)
        names = [""] * size
        for text, token in [*ids.items(), *((x["content"], x["id"]) for x in added)]:
            names[token] = text
        self.names = pa.array(names)

    @staticmethod
    def _key(word: bytes, whole: bool) -> str:
        text = word.decode("latin-1")
        return text[:-1] + chr(ord(text[-1]) + _LAST) if whole else text

    def words(self, text: str) -> list[str]:
        """Words as the tokenizer file splits them, in lower case; special tokens are words of their own."""
        if "<" in text and self.cut.search(text):
            parts = [x for x in self.cut.split(text) if x]
            return [w for part in parts for w in ([part] if part in self.special else self.words(part))]
        if not UNCOMMON.search(text):
            return _WORD.findall(text.lower())
        normal = self.library.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def _learn(self, words: list[str]) -> None:
        """Remember the token ids of new words: one step for each place in a word, over all words that are so long."""
        coded = sorted([word.encode() for word in words], key=len, reverse=True)
        if not coded:
            return
        sizes = np.array([*map(len, coded)])
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
        codes[starts + sizes - 1] += _LAST
        last = np.full(len(codes), -1)  # the last token of each prefix
        states = np.zeros(len(coded), np.int64)
        for place in range(sizes[0]):
            here = starts[: np.searchsorted(-sizes, -place, "left")] + place
            states = self.suffixes.step(states[: len(here)], codes[here])
            open_, at = here, states
            while len(open_):
                token = self.suffixes.token[at]
                before = open_ - self.sizes[token]
                fits = self.sizes[token] == place + 1
                inner = np.flatnonzero(~fits)
                fits[inner] = self.merges.compatible(last[before[inner]], token[inner])
                last[open_[fits]] = token[fits]
                open_, at = open_[~fits], self.suffixes.rest[at[~fits]]
        used = np.zeros(len(codes), bool)
        begins, ends = starts, starts + sizes - 1
        while len(ends):
            used[ends] = True
            ends = ends - self.sizes[last[ends]]
            begins, ends = begins[ends >= begins], ends[ends >= begins]
        ids = last[used].astype("<i4").tobytes()
        bounds = [0, *(4 * np.add.reduceat(used, starts, dtype=np.int64).cumsum()).tolist()]
        for word, begin, end in zip(coded, bounds[:-1], bounds[1:], strict=True):
            self.known[word.decode()] = ids[begin:end]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        split = [self.words(text) for text in texts]
        seen = set().union(*split)
        if len(self.known) > KNOWN_WORDS:  # common words are in every chunk
            self.known = {word: ids for word, ids in self.known.items() if word in seen} | self.special
        self._learn(list(seen - self.known.keys()))
        get = self.known.__getitem__
        ids = [b"".join(map(get, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The names of all tokens with spaces between them, as a tokenizer without a decoder writes them."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@lru_cache(maxsize=1)
def _loaded(tokenizer: str) -> WordPieces:
    return WordPieces(tokenizer)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of the whole text, and ``decoded``, the text that these ids stand for."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(tokenizer)
        for batch in batches:
            begin = 0
            for texts in chunks(batch["text"]):
                ids = pieces.encode([text or "" for text in texts.to_pylist()])
                doc_id = batch["doc_id"].slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays([doc_id, ids, pieces.decode(ids)], ["doc_id", "ids", "decoded"])
                begin += len(texts)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text decoded from them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
