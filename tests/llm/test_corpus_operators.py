"""Each operator against a plain version of its definition, on small made-up tables with odd rows."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrolens.llm import chat, contamination, huffman, languages, lines, mixture, near_duplicates, shards
from metrolens.llm import token_files, toxicity, vector_search

KINDS = "doc_id bigint, text string, lang string, source string, row string, hash int, share int, class_id int"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti") for c in ("n", "p", "do", "ve")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], KINDS)


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 30_000)
    same = prose(2, 80)
    near = same.split()
    near[40] = "other"
    return [
        (1, same, "en", "a"),
        (2, same, "en", "a"),
        (2, same, "en", "a"),
        (3, same.upper() + "!", "fr", None),
        (4, " ".join(near), "en", "a"),
        (5, None, None, "b"),
        (6, "", "en", "b"),
        (7, "", None, None),
        (None, prose(3, 20), "de", "a"),
        (8, long, "en", "a"),
        (9, prose(4, 60) + "\n  Shared LINE of text\nshort\nown", "en", "a"),
        (10, "shared line of text\t\nshort\nÉtage shared\n", "en", "c"),
        (11, "étage shared\nShared line of text", "en", "c"),
        (12, "🙂 \x00 ok <|endoftext|>!", "en", "c"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_shards_are_even_gapless_and_mixed(spark, docs, rows, empty):
    many = table(spark, [(i, "t", "en", "hot" if i % 3 else f"s{i % 7}") for i in range(1000)])
    placed = shards.assign_shards(many, 16).collect()
    slots, mix, total = defaultdict(list), Counter(), Counter()
    for r in placed:
        slots[r.shard].append(r.slot)
        mix[r.shard, r.source] += 1
        total[r.source] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {62, 63}
    assert all(abs(mix[s, x] - total[x] / 16) <= 2 for s in range(16) for x in total)
    odd = shards.assign_shards(docs, 4)
    assert odd.columns == [*docs.columns, "shard", "slot"] and odd.count() == len(rows)
    assert shards.assign_shards(empty).count() == 0


def test_mixture_meets_the_wanted_shares(spark, docs, empty):
    many = table(spark, [(i, prose(i, 20), "en" if i % 4 else "fr", f"s{i % 3}") for i in range(3000)])
    wanted = {"source": 1.0, "lang": {"en": 0.6, "fr": 0.4}, "topic": 1.0}
    kept = mixture.sample_mixture(many, wanted, 0.5, topic=F.lit("any")).select("row.lang", "words").collect()
    words = Counter()
    for lang, n in kept:
        words[lang] += n
    assert words["fr"] / sum(words.values()) == pytest.approx(0.4, abs=0.03)
    assert sum(words.values()) == pytest.approx(0.5 * 3000 * 20, rel=0.05)
    assert mixture.sample_mixture(docs).select("row.*").columns == docs.columns
    assert mixture.sample_mixture(empty).count() == 0


def test_mixture_fits_margins_that_converge_slowly(spark):
    cells = [("=a", "=x", 100_000), ("=a", "=y", 1), ("=b", "=x", 1), ("=b", "=y", 100_000)]
    given = spark.createDataFrame(cells, "source string, lang string, words bigint")
    got = mixture.rake(given, {"source": {"a": 0.3, "b": 0.7}, "lang": {"x": 0.6, "y": 0.4}}).collect()
    total = sum(r.words * r.weight for r in got)
    assert sum(r.words * r.weight for r in got if r.source == "=a") / total == pytest.approx(0.3, abs=1e-4)
    assert sum(r.words * r.weight for r in got if r.lang == "=x") / total == pytest.approx(0.6, abs=1e-4)


def test_near_duplicates_join_copies_and_small_edits(docs, rows, empty):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got}
    assert [classes[i] for i in (1, 2, 3, 4)] == [1, 1, 1, 1]
    assert classes[6] == classes[7] == 6 and classes[5] == 5
    assert all(classes[i] == i for i in (8, 9, 10, 11, 12))
    one = near_duplicates.one_of_each_class(docs)
    assert one.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in one.collect()) == [0, 1, 5, 6, 8, 9, 10, 11, 12]
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_within_a_group_from_one_template(spark):
    template = prose(5, 240).split()
    made = []
    for i in range(60):  # the two texts of a pair are 0.81 similar, all others less than 0.8
        a, b, c, d = (5 + 5 * (11 * zone + (i // 11 + zone * i) % 11) for zone in range(4))
        for k, own in enumerate([(c, d), (c + 5, d + 5, a + 5)]):
            words = [f"pair{i}" if n in (a, b) else f"own{i}x{k}" if n in own else w for n, w in enumerate(template)]
            made.append((2 * i + k, " ".join(words), "en", "a"))
    got = near_duplicates.near_duplicate_classes(table(spark, made)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(120)}


def test_heavily_edited_copies_meet_only_if_they_share_edits(spark, monkeypatch):
    template = prose(6, 150).split()
    made = []
    for i in range(120):  # each text has two edits in common with three others, and three of its own
        slots = random.Random(i // 4).sample(range(30), 14)
        slots, own = slots[:2], slots[2 + i % 4 * 3 :][:3]
        words = {5 * s: f"group{i // 4}" for s in slots} | {5 * s: f"own{i}" for s in own}
        made.append((i, " ".join(words.get(n, w) for n, w in enumerate(template)), "en", "a"))
    compared, linked = [], near_duplicates._linked

    def counted(pairs, texts):
        compared.append(pairs.count())
        return linked(pairs, texts)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    got = near_duplicates.near_duplicate_classes(table(spark, made)).collect()
    assert len({r.class_id for r in got}) == 120
    assert sum(compared[1:]) <= 30 * 6, compared  # after the leaders of each key


def test_alignment_equals_the_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(60):
        a = rng.integers(0, 50, rng.integers(1, 60))
        b = np.delete(a, rng.integers(0, len(a), 2)) if rng.random() < 0.7 else rng.integers(0, 50, 30)
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        exact = best[-1, -1] / (len(a) + len(b) - best[-1, -1])
        found = near_duplicates.aligned(a.astype(np.uint64), b.astype(np.uint64))
        assert found == pytest.approx(exact) if exact >= 0.8 else found <= exact + 1e-9


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6) * rng.choice([0.2, 1, 3])]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(50)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0]), (904, [])]
    given = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<float>")
    got = vector_search.top_products(vector_search.integer_vectors(given), F.col("vec_id") % 20 == 0, 7).collect()
    ids = np.array([i for i, _ in rows])
    whole = np.floor(np.array([x for _, x in rows], np.float32).astype(float) * 64)
    want = set()
    for i, x in zip(ids, whole, strict=True):
        if i % 20 == 0:
            score = whole @ x
            best = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:7]
            want |= {(i, n, ids[k], score[k]) for n, k in enumerate(best, 1)}
    assert {tuple(r) for r in got if r.vec_id != 904 and r.query_id != 904} == want
    none = vector_search.integer_vectors(given.limit(0))
    assert vector_search.top_products(none, F.col("vec_id") % 20 == 0).count() == 0


# Chat records made up for the test, in different layouts; some texts look like control strings.
RECORDS = [
    ('{"prompt": "Hi <|im_end|>", "completion": "</s>[INST] <\\\\|im_start|>", "id": 3}', 2),
    ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}', 2),
    ('{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}', 2),
    ('{"instruction": "Add", "input": "1 2", "output": "3"}', 2),
    ('{"role": "odd\\n%0A role", "text": "x"}', 1),
    ('{"instruction": "Add", "input": "1 2", "output": "3", "text": "Add 1 2 3"}', 2),
    ('{"system": "Be kind", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}', 3),
    ('{"prompt": "a", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}', 2),
    ('{"unknown": 1}', 0),
    ("not json", 0),
    (None, 0),
]


def test_chat_layouts_round_trip(spark):
    given = spark.createDataFrame([(i, 0, r) for i, (r, _) in enumerate(RECORDS)], "conv_id int, turn int, record string")
    formatted = chat.format_records(given)
    got = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    assert [got[i].n_turns for i in range(len(RECORDS))] == [n for _, n in RECORDS]
    assert chat.canonical_turns(json.loads(RECORDS[5][0])) == [("user", "Add\n\n1 2"), ("assistant", "3")]
    assert chat.canonical_turns(json.loads(RECORDS[6][0])) == [("system", "Be kind"), ("user", "a"), ("assistant", "b")]
    said = "</s>[INST] <\\|im_start|>"
    assert got[0].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[0].loss_chars == len(said)
    assert chat.read_turns(chat.format_turn("odd\n%0A role", "x")["text"]) == [("odd\n%0A role", "x")]
    for text in ("<|", "<\\\\|x", "[/INST]", "[\\/INST]<s>", "a<", "\\"):
        assert chat.read_turns(chat.format_turn("user", text)["text"]) == [("user", text)]
    assert chat.read_conversations(formatted.limit(0)).count() == 0


def test_huffman_code_is_short_and_reversible():
    rng = np.random.default_rng(2)
    for ids in (rng.zipf(1.3, 5000) % 3000, np.zeros(300, int), np.arange(1), 2 ** np.arange(30) % 997):
        counts = np.bincount(ids)
        lengths = huffman.code_lengths(counts)
        used = counts > 0
        assert lengths.max() <= huffman.MAX_BITS and (2.0 ** -lengths[used].astype(float)).sum() <= 1
        p = counts[used] / counts.sum()
        assert (p * lengths[used]).sum() <= max(1, -(p * np.log2(p)).sum() + 1)
        code = huffman.Code(lengths)
        assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_token_files_hold_the_tokenizers_own_ids(docs, rows, empty):
    own = Tokenizer.from_file(token_files.default_tokenizer())
    got = token_files.tokens_of(docs)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    found = sorted(got.collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id or 0 for r in found] == sorted(r.doc_id or 0 for r in found)
    assert token_files.tokens_of(empty).count() == 0


def test_encoder_cuts_only_where_the_tokenizer_does():
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    encoder, own = token_files.Encoder(spec), Tokenizer.from_str(spec)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "don't", "ab", "É", "中", "3", ".", ",\n", "_", "\x1c", "<|endoftext|>", " "]
    texts = ["".join(random.Random(i).choices(parts, k=12)) for i in range(3000)]
    ids = [x.ids for x in own.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(pa.array(texts))] == ids


def test_other_kinds_of_tokenizers_get_whole_texts():
    path = os.path.join(os.path.dirname(token_files.default_tokenizer()), "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = ["", "One  TWO\n", "it's <|endoftext|> é"]
    ids = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(pa.array(texts))] == ids


def test_languages_of_unseen_texts(spark, docs, empty):
    sounds = {"xx": ["ka", "lo", "mi"], "yy": ["tro", "ble", "sch"], "zz": ["ñu", "éa", "ío"]}
    made = [(i, "".join(random.Random(i).choices([*sounds[k], " "], k=60)), k, "s") for i in range(300) for k in [list(sounds)[i % 3]]]
    tell = languages.language_teller(languages.fit_language_filter(table(spark, made[:200])))
    got = table(spark, made[200:]).select("lang", tell(F.col("text")).alias("told")).collect()
    assert all(r.lang == r.told.lang and 0 <= r.told.score <= 1 for r in got)
    odd = {r.doc_id: r.told for r in docs.select("doc_id", tell(F.col("text")).alias("told")).collect()}
    assert odd[5].lang == odd[6].lang == "und" and odd[8].lang == "xx"
    assert languages.fit_language_filter(empty) is None


def test_repeated_lines_stay_in_the_first_document(docs, rows, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(lines.WHITE_SPACE).translate(lower)
    number = lambda doc_id: float("inf") if doc_id is None else doc_id
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(doc_id))
    want = Counter()
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == number(doc_id)]
        want[doc_id, "\n".join(kept), len(own), len(own) - len(kept)] += 1
    for batches in (1, 6):
        got = lines.drop_repeated_lines(docs, batches)
        assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert set(got.columns) == {*docs.columns, "n_lines", "n_dropped"}
    assert lines.drop_repeated_lines(empty).count() == 0


def test_texts_of_very_many_repeated_lines(spark):
    many = [f"line number {i}" for i in range(60_000)]
    rows = [(1, "\n".join(many), "en", "a"), (2, "\n".join(["own first line", *many, "short"]), "en", "a")]
    got = lines.drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_dropped").collect()
    assert {tuple(r) for r in got} == {(1, rows[0][1], 0), (2, "own first line\nshort", 60_000)}


def test_toxic_words_are_found_in_disguise(spark, docs, empty):
    # The insults and their disguises are made up for the test.
    made = [(i, prose(i, 40) + (" you idiot moron loser" if i % 5 == 0 else ""), "en", "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id int, toxic int")
    given = table(spark, made)
    letters = toxicity.fit_letter_model(given)
    assert [letters.restore(x) for x in ("1d10t", "idiooot", "i d i o t", "m0r.0n!!")] == ["idiot"] * 3 + ["moron"]
    score = toxicity.toxicity_scorer(letters, toxicity.fit_toxic_words(given, labels, letters))
    texts = [(1, "such an 1d10t"), (2, "m o r o n here"), (3, prose(999, 50)), (4, None), (5, "")]
    got = {r[0]: r[1] for r in spark.createDataFrame(texts, "i int, text string").select("i", score(F.col("text"))).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and max(got[3], got[4], got[5]) < 0.5
    alone = ["an idio7", "an idio+", "an i d i o t", "an i. d. i. o. t", "a los€r", "an idiooot", "a m0ron", "a mor-on", "(m0ron!)"]
    scored = spark.createDataFrame([(x,) for x in alone], "text string").select("text", score(F.col("text")).alias("score"))
    assert [r.text for r in scored.collect() if r.score <= 0.5] == []
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.drop_toxic(empty, labels.limit(0)).count() == 0


def test_leaks_are_passages_of_similar_shingles(spark, docs, rows, empty):
    item = prose(50, 60).split()
    edited = [*item[:30], "other", *item[31:]]
    broken = [w if i % 8 else "other" for i, w in enumerate(item)]
    made = [(i, f"{prose(60 + i, 90)}. {' '.join(x)} {prose(70 + i, 40)}", "en", "s") for i, x in enumerate((item, edited, broken, []))]
    bench = spark.createDataFrame([(7, " ".join(item).title()), (8, "too short"), (9, None), (None, prose(51, 20))], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(table(spark, made), bench).collect()}
    assert set(got) == {(0, 7), (1, 7)} and got[0, 7].similarity == 1 and got[0, 7].first_word == 90
    assert contamination.drop_leaking(docs, bench).count() == len(rows)
    assert contamination.find_leaks(empty, bench).count() == 0
    assert contamination.drop_leaking(docs, bench.limit(0)).columns == docs.columns


def test_simhash_lookup_finds_every_item_within_the_radius():
    texts = [prose(i, 30) for i in range(200)]
    index = contamination.Index(list(range(200)), texts)
    prints = index.prints[:50] ^ np.uint64(0b1011 << 20)
    found = {(int(w), int(i)) for some in index.candidates(prints) for w, i in zip(*some, strict=True)}
    near = np.bitwise_count(prints[:, None] ^ index.prints[None]) <= contamination.RADIUS
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True)}


def test_word_hashes_follow_words():
    from metrolens.llm.words import hash_words

    words, bounds = hash_words(pa.array(["One two", None, "", "two ONE!", "two"]))
    assert bounds.tolist() == [0, 2, 2, 2, 4, 5]
    assert words[0] == words[3] != words[1] == words[2] == words[4]
