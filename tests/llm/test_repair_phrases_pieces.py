"""Conversation repair, phrases and word pieces against plain versions of the same rules. All texts are made up for the tests."""

import heapq
import os
import random
import re
from collections import Counter
from hashlib import md5, sha256

import pytest
from tokenizers import Tokenizer

from metrolens.llm import phrases, turn_repair, word_bpe

TURNS = "conv_id bigint, turn bigint, role string, text string"
DOCS = "doc_id bigint, text string, lang string"


def cheapest_repair(turns):
    """Shortest path over turns and dialogue states. ``turns`` holds (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda v: (v[0] is not None, v[0] or 0, _key(v)))
    faults, seen = [], set()
    for _, role, text in turns:
        plain = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else "")
        seen.add((role, text))
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, lines = heapq.heappop(paths)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(paths, (cost + 5, edits + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(paths, (cost + 2, edits + "D", at + 1, last, lines))
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                heapq.heappush(paths, (cost + more + 1, edits + "R", at + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heapq.heappush(paths, (cost + more, edits + "K", at + 1, own[0], (*lines, f"{own}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest())


def _key(turn):
    return md5(f"{len(turn[1])}:{turn[1]}:{turn[2]}".encode()).hexdigest()


def test_repairs_are_the_cheapest_ones(spark):
    pick = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Well", " \n", None, "", "Really? ", "A long answer. " * 3000, "é…"]
    rows = [
        (conv, pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts))
        for conv in [None, *range(150)]
        for _ in range(pick.randrange(1, 9))
    ]
    rows += [(999, n, ("user", "assistant")[n % 2], f"{n % 7000}.") for n in range(20_000)]  # longer than a block
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], TURNS + ", edit int, audit string")
    report = turn_repair.repair_report(turns.repartition(5)).collect()
    got = {row[0]: tuple(row)[1:] for row in report}
    conversations = {}
    for conv, *turn in rows:
        conversations.setdefault(conv, []).append(tuple(turn))
    assert len(report) == len(conversations)
    assert got == {conv: cheapest_repair(turns) for conv, turns in conversations.items()}


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 2, "bot", "So?"), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, TURNS)
    found = turn_repair.audits(turns)
    assert {row.conv_id: row.audit for row in found.collect()} == {1: "RDR", 2: "D"}
    repaired = turn_repair.repaired_turns(turns, found).orderBy("conv_id", "place").collect()
    assert [tuple(row) for row in repaired] == [(1, 1, "R", "user", "Hello."), (1, 2, "R", "assistant", "So?")]


def plain_phrases(rows, least, most=2000):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts.update((lang, tuple(found[i : i + size])) for i in range(len(found) - size + 1))
    some = {p for p, n in counts.items() if n >= least and len(p[1]) > 1}
    within = {
        (lang, p[i:j]) for lang, p in some for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if p[i:j] != p and counts[lang, p] == counts[lang, p[i:j]]
    }
    out = {}
    for lang, p in some - within:
        a, n = counts[lang, p], words[lang]
        score, k = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        row = (-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], n)
        out.setdefault(lang, []).append(row)
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(found)[:most], 1)
    }


@pytest.mark.parametrize("buckets", [8, 1 << 16])
def test_phrases_equal_plain_counts(spark, buckets):
    pick = random.Random(5)
    words = ["New", "York", "new", "york", "the", "of", "É", "é", "—", "city,", "\t", "hall.", "\nA", "\x0bb", "or\x00", "x" * 300]
    rows = [(pick.choice(["en", "fr", None]), " ".join(pick.choices(words, k=pick.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, None), ("de", ""), ("en", "New York of the " * 5000), ("en", "a a a a a a a a")]
    docs = spark.createDataFrame([(1, text, lang, 3, "x") for lang, text in rows], DOCS + ", n int, phrase string")
    got = phrases.collocations(docs.repartition(4), most=40, least=6, buckets=buckets).collect()
    assert {tuple(row) for row in got} == plain_phrases(rows, 6, 40) and len(got) == len(set(got))


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, n, l, r = 3 * 10**12 + 1, 7 * 10**15 + 3, 4 * 10**12 + 7, 5 * 10**12 + 9
    rows = [("en", 0, "", n), ("en", 1, "a", l), ("en", 1, "b", r), ("en", 2, "a b", a)]
    counts = spark.createDataFrame(rows, "lang string, size int, phrase string, n bigint")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    assert [row.score for row in phrases.collocations(None).collect()] == [1000 * a * n // (l * r)]


def test_word_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER)
    library, pick = Tokenizer.from_file(path), random.Random(7)
    texts = ["".join(pick.choices("aeinthers' .1é\nZ", k=pick.randrange(80))) for _ in range(2000)]
    texts += [f"a{chr(c)}b {chr(c)} 1{chr(c)}'{chr(c)}" for c in range(0x2100)]
    texts += [None, "", " \n", "a" * 20_000, "word " * 20_000, "a <|endoftext|>b<|startoftext|>", "<|ENDOFTEXT|>", "é 漢字 ΣΑΣ"]
    docs = spark.createDataFrame([(i // 2, text, "x", [1]) for i, text in enumerate(texts)], DOCS + ", ids array<int>")
    coded = word_bpe.encode_and_decode(docs.repartition(3), path).collect()
    wanted = Counter()
    for i, found in enumerate(library.encode_batch([text or "" for text in texts], add_special_tokens=False)):
        wanted[i // 2, tuple(found.ids), library.decode(found.ids, skip_special_tokens=False)] += 1
    assert Counter((row.doc_id, tuple(row.ids), row.decoded) for row in coded) == wanted


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="word ends"):
            word_bpe.WordPieces(file.read())


def test_empty_tables_give_no_rows(spark):
    docs, turns = spark.createDataFrame([], DOCS), spark.createDataFrame([], TURNS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER)
    assert phrases.collocations(docs).count() == 0
    assert word_bpe.encode_and_decode(docs, path).count() == 0
    assert turn_repair.repair_report(turns).count() == 0
