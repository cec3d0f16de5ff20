"""The corpus operators against brute force, on rows made up for the tests."""

import base64
import hashlib
import random
import re
import string
import zlib
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roofline.llm import (
    components, embeddings, linededup, mixing, neardup, packing, pii, quality, sharding, suffixes, tokenfile, tokens,
)

DOCS = "doc_id long, text string, source string, node string, size int"


def words(rng, n, pool=4000):
    return " ".join("".join(rng.choice("abdefgilmnorstu") for _ in range(rng.randint(2, 8))) if rng.random() < 0.5
                    else f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose with copies, edits, shared passages, repeats, and odd rows.

    Two columns have names that the operators use for columns of their own.
    """
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 300)) for _ in range(60)]
    passage = "\n".join(words(rng, 20) + "." for _ in range(6))
    texts += [f"{words(rng, 40)}\n{passage}\n{words(rng, 60)}" for _ in range(5)]
    texts += [texts[0]] * 4 + [texts[61].replace("w1", "x"), texts[3] + " and more"]
    texts += [None, "", "  \n\t ", "one two", "ONE two", "same words " * 300, "a" * 5000, "\x00 é ü x\n" * 50]
    texts += [words(rng, 30_000), "x y z. " * 20]
    made = [(i, t, rng.choice(["b", "a", "c", None]), "n", 1) for i, t in enumerate(texts)]
    return made + [made[1], (None, texts[5], "a", "n", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def raw(text):
    return (text or "").encode()


def linked(nodes, pairs):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    pairs += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = linked({x for p in pairs for x in p}, pairs)
    assert all(found[n] == expected[n] for n in found)
    assert {n for p in pairs if p[0] != p[1] for n in p} == set(found)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = raw(text).lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = linked(ids, pairs)
    found = neardup.link_documents(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == expected.get(r.doc_id)
        assert r.kept == (r.doc_id is None or r.doc_id == expected[r.doc_id])


def test_repeated_row_links_with_its_near_duplicate(spark):
    text = words(random.Random(6), 200)
    made = [(4, text), (4, text), (9, text + " and more"), (9, text + " and more"), (2, "one two")]
    found = neardup.link_documents(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (2, 2, True), (4, 4, True), (4, 4, True), (9, 4, False), (9, 4, False)
    ]


def test_pipeline_drops_documents_alike_at_eighty_percent(spark):
    rng = random.Random(7)
    made = []
    for i in range(20):
        # Of 396 shingles 40 end up in one text only: 82 % of the union is shared.
        text = words(rng, 400).split()
        made += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(f"new{k}" if k % 50 == 25 else w for k, w in enumerate(text)))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == set(range(0, 40, 2))
    assert neardup.link_documents(docs, percent=85).where("kept").count() == 40


def test_agreement_asked_for_rarely_misses_a_pair():
    assert [neardup.least_agreeing(n, p) for p in (85, 80) for n in (128, 24)] == [90, 12, 82, 10]
    assert neardup.least_agreeing(24, 100) == 24


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3_000, 20_000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        two = np.unique(np.append(one[size // 9 :], rng.integers(0, 1 << 63, 25, dtype=np.uint64)))
        odd = [np.frombuffer(neardup.parities(s), "<u8")[None] for s in (one, two)]
        apart = len(np.setxor1d(one, two))
        bits = neardup.differing(*odd)[0, 0]
        assert bits <= apart and (bits - apart) % 2 == 0
        assert apart > 100 or bits > apart // 2


def test_first_match_is_the_smallest_node():
    ok = np.array([[True, False, True], [False, True, True]])
    assert neardup.first_match(ok, np.array([9, 4, 7])).tolist() == [2, 1]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    made = [(base[rng.integers(40)] + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.4])).tolist() for _ in range(400)]
    made += [made[0]] * 3 + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i % 50 == 7 else i % 3) for i, v in enumerate(made)]
    rows.append(rows[2])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {}
    for i, v, label in rows:
        x = np.array([np.nan if a is None else np.float32(a) for a in v or []], np.float64)
        if label is not None and len(x) == 16 and np.isfinite(x).all() and x.any():
            unit[i] = (x / np.linalg.norm(x), label)
    pairs = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.93]
    degree, expected = Counter(x for p in pairs for x in p), linked([r[0] for r in rows], pairs)
    found = embeddings.link_vectors(frame).collect()
    assert len(pairs) > 100 and len(found) == len(rows)
    assert sum(r.n_links for r in {r.vec_id: r for r in found}.values()) >= 0.99 * sum(degree.values())
    assert sum(r.component_id == expected[r.vec_id] for r in found) >= 0.99 * len(found)
    assert all(r.n_links <= degree[r.vec_id] for r in found)


@pytest.mark.parametrize("shard", [suffixes.SHARD, 3_000])
def test_repeated_bytes_match_brute_force(docs, rows, shard):
    counts = Counter(t[i : i + 200] for _, text, *_ in rows for t in [raw(text)] for i in range(len(t) - 199))
    expected = {}
    for i, text, *_ in rows:
        t = raw(text)
        out = np.zeros(len(t) + 1, int)
        for k in range(len(t) - 199):
            if counts[t[k : k + 200]] > 1:
                out[k] += 1
                out[k + 200] -= 1
        gone = np.cumsum(out)[: len(t)] > 0
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[i] = (len(t), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), kept)
    found = suffixes.remove_repeats(docs, shard).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id]


def test_phrase_of_many_documents_never_fills_one_task(spark, monkeypatch):
    rng = random.Random(10)
    phrase, shared = words(rng, 60)[:150], words(rng, 60)[:60]
    made = [(i, f"{words(rng, 60)} {phrase} {words(rng, 60)}") for i in range(200)]
    made += [(i, f"{words(rng, 60)}|{phrase}{shared}|{words(rng, 60)}") for i in (200, 201)]
    sizes, sort_shards = [], suffixes.sort_shards

    def watched(texts, *rest):
        sizes.extend(r.size for r in texts.groupBy("key").agg(F.sum(F.length("text")).alias("size")).collect())
        return sort_shards(texts, *rest)

    monkeypatch.setattr(suffixes, "sort_shards", watched)
    found = suffixes.remove_repeats(spark.createDataFrame(made, "doc_id long, text string"), 20_000).collect()
    assert max(sizes, default=0) <= 20_000
    assert {r.doc_id: r.n_removed for r in found} == {i: 212 * (i >= 200) for i in range(202)}


def test_line_dedup_keeps_the_first_of_each_passage(spark):
    a, b, c, d, e = ("alpha one", "beta two", "gamma three", "delta four", "epsilon five")
    made = [
        (1, "\n".join([a, b, c, d])), (2, "\n".join(["x", a, b, "", c, "y"])), (3, "\n".join([b, c, d, e])),
        (4, "\n".join([a, b])), (5, None), (6, ""), (7, "\n".join([a, b, c, d])), (1, "\n".join([a, b, c, d])),
        (None, "p\nq\nr"), (8, "p\nq\nr\ns"),
    ]
    frame = spark.createDataFrame([(*r, "keep") for r in made], "doc_id long, text string, first string")
    found = linededup.dedup_lines(frame)
    got = sorted(((r.doc_id or 0, r.text, r.first) for r in found.collect()), key=str)
    expected = dict(made) | {2: "x\ny", 3: e, 7: "", 8: "s"}
    assert got == sorted(((i or 0, expected[i], "keep") for i, _ in made), key=str)


def test_line_dedup_ignores_white_space_at_the_ends_of_lines(spark):
    made = [(1, "one\ntwo\nthree\nrest"), (2, "one\r\ntwo\r\nthree\r\nmore\r"), (3, "\tone\n \x0b two\f\n\t\tthree\nlast")]
    found = linededup.dedup_lines(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: made[0][1], 2: "more\r", 3: "last"}


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    made = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["s1", "s2", "s2", "s2", "s3", None])) for i in range(3000)]
    made += [(3000, None, "s1"), (3001, "a b", "empty"), (3002, "", "void")]
    found = mixing.mix(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert len(found) == len(made)
    by_id = {i: (len((t or "").split()), s) for i, t, s in made}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        size, source = by_id[r.doc_id]
        assert r.size == size and r.taken in (0, size, 2 * size)
        sizes[source] += size
        taken[source] += r.taken
        targets[source] = r.target
    order = sorted((s for s in sizes if s), key=str.encode) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    budget, expected = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in expected]
        level = (budget - sum(expected.values())) / sum(weight[s] for s in rest)
        full = {s: 2.0 * sizes[s] for s in rest if 2 * sizes[s] < level * weight[s]}
        if not full:
            break
        expected |= full
    expected |= {s: level * weight[s] for s in rest}
    for s in order:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 60


def test_mixed_documents_repeat_rows(docs):
    taken = {r.doc_id: r.taken // r.size for r in mixing.mix(docs).where("size > 0").collect()}
    rows = mixing.mixed_documents(docs)
    assert rows.columns == docs.columns
    assert {r.doc_id: r.n for r in rows.groupBy("doc_id").agg(F.countDistinct("doc_id", "text").alias("n")).collect()}.keys() == {
        i for i, n in taken.items() if n
    }


def test_packing_holds_every_id_once(docs, rows):
    definition = tokens.tokenizer_text("word_bpe_49k.json")
    coder = Tokenizer.from_str(definition)
    coder.encode_special_tokens = True
    ids = {i: np.array([*coder.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in rows}
    found = packing.pack(docs, definition).toPandas()
    assert found.length.sum() == sum(len(ids[r[0]]) for r in rows)
    for r in found.itertuples():
        own = ids[None if r.doc_id != r.doc_id else int(r.doc_id)]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
    for _, s in found.sort_values("offset").groupby("sequence_id"):
        assert (s.length.cumsum() - s.length == s.offset).all() and s.length.sum() <= 4096
    assert found.sequence_id.nunique() <= found.length.sum() / 4096 * 1.02 + 3


def test_window_choice_is_optimal():
    rng = random.Random(8)
    for _ in range(50):
        place = np.cumsum([0, *(rng.randint(1, 9) for _ in range(12))])
        fine = np.array([0, *(rng.choice([0, 3, 7]) for _ in range(12))])
        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + fine[i] + 20 - (place[j] - place[i]) for i in range(j) if place[j] - place[i] <= 20)
        cuts = packing.choose_windows(place, fine, 20)
        assert sum(fine[a] + 20 - (place[b] - place[a]) for a, b in zip(cuts, cuts[1:])) == best[12]


def test_token_files_come_back(spark, docs, rows):
    from roofline.session import new_run_dir

    definition = tokens.tokenizer_text("byte_bpe_50k.json")
    coder = Tokenizer.from_str(definition)
    coder.encode_special_tokens = True
    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(docs, path, definition)
    start = 0
    found = tokenfile.read_tokens(spark, path).orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(found) == len(order)
    for r, (i, text, *_) in zip(found, order):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (i, start, len(ids), ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("top", [1, 2, 300, 1 << 20, 1 << 59, 1 << 63])
def test_word_aligned_coding_round_trip(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 1023, 1024, 5000):
        values = rng.integers(0, top, n, dtype=np.uint64, endpoint=True) * (rng.random(n) < 0.6).astype(np.uint64)
        assert (tokenfile.decode(*tokenfile.encode(values), n) == values).all()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "phone": 9 <= len(digits) <= 15, "card": 13 <= len(digits) <= 19 and luhn,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))}[kind]:
                yield kind, m.start(), m.end()


def test_personal_data_matches_plain_rules_and_finds_secrets(spark):
    rng = random.Random(4)  # all addresses, numbers and keys below are made up
    piece = lambda: "".join(rng.choice("0123456789.-+ @_a%():") for _ in range(rng.randint(5, 60)))
    made = [piece() for _ in range(400)]
    made += ["é " + "a.b@c.de_x@y.org 1.2.3.4.5.6.7.8 4111 1111 1111 1111 +31 (20) 555-0100", None, "", "9" * 50_000, "a" * 50_000 + "@"]
    secret = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    made += [f'he wrote api_key="{s}" there' for s in secret] + [f"chapter section-{i}-of-part{i} was read" for i in range(60)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert len(found) == len(made)
    hits = 0
    for r in found:
        spans = [(s.kind, s.start, s.stop) for s in r.spans]
        assert [s for s in spans if s[0] != "secret"] == list(plain_spans(made[r.doc_id] or ""))
        if r.doc_id >= len(made) - 120:
            hits += any(s[0] == "secret" for s in spans) == (r.doc_id < len(made) - 60)
    assert hits >= 114


def test_quality_measures_and_verdict(docs, rows):
    found = quality.quality_rules(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", texts[r.doc_id]) if x]
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip(" \t\n\r\x0b\f")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), len("".join(w)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r.kept and r.base_failed)
    assert quality.keep_good(docs).count() == sum(r.kept for r in found)
    noise = hashlib.shake_256(b"made up").hexdigest(4000).encode()
    assert not quality.in_band(len(noise), 1.0) and not quality.in_band(5000, 9.0) and quality.in_band(5000, 2.2)


def test_random_text_fails_and_documentation_does_not_compress_too_little():
    rng = random.Random(9)  # the random words and base64 lines are made up
    compress = zstandard.ZstdCompressor(level=quality.LEVEL).compress
    signs = string.ascii_letters + string.digits
    for size in (800, 1_024, 2_000, 4_096, 5_000, 20_000, 70_000):
        noise = " ".join("".join(rng.choices(signs, k=rng.randint(2, 10))) for _ in range(size // 3))[:size].encode()
        coded = base64.encodebytes(rng.randbytes(size))[:size]
        assert quality.measure(noise, compress)[-2:] == (False, False)
        assert not quality.in_band(size, size / len(compress(coded)))
        if size > 4_000:  # shorter ones have fewer than 50 lines, which count as words
            assert quality.measure(coded, compress)[-2:] == (False, False)
    for topic in map(str.encode, topics.values()):
        assert quality.in_band(len(topic), min(2.5, len(topic) / len(compress(topic))))


def test_shards_are_gapless_and_move_only_to_the_new_one(docs, rows):
    found = sharding.assign_shards(docs, 5).toPandas()
    assert len(found) == len(rows)
    for _, s in found.groupby("shard"):
        assert sorted(s.slot) == list(range(len(s)))
    assert set(found.grown_shard[found.shard != found.grown_shard]) <= {5}
    keys = np.arange(200_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    eight, nine = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert np.bincount(eight).min() > 24_000 and (nine[eight != nine] == 8).all()
    assert abs((eight != nine).mean() - 1 / 9) < 0.01


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    word, byte = (tokens.tokenizer_text(f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    from roofline.session import new_run_dir

    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(none, path, byte)
    for result in (
        quality.quality_rules(none), sharding.assign_shards(none, 8), mixing.mix(none), mixing.mixed_documents(none),
        linededup.dedup_lines(none), packing.pack(none, word), tokenfile.read_tokens(spark, path),
        pii.find_personal_data(none), suffixes.remove_repeats(none), neardup.link_documents(none), embeddings.link_vectors(vectors),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("every", [False, True])
def test_rows_dealt_grow_with_a_group_of_copies(spark, every):
    def dealt(n):
        # One list of near copies: all apart at first, later in one component but for three.
        part = "IF(id < 3, id, 3)" if every else "id"
        rows = spark.range(n).selectExpr("1 at", "7 value", "id node", f"{part} part")
        return neardup.deal(rows, every).count()

    assert dealt(20_000) < 5 * dealt(5_000) and dealt(20_000) < 80_000


def test_all_pairs_of_different_components_meet(spark):
    part = {k: min(k % 7, 4) for k in range(60)}
    rows = spark.createDataFrame([(1, 7, k, p) for k, p in part.items()], "at int, value int, node long, part long")
    met = {}
    for r in neardup.deal(rows, True, block=8).collect():
        met.setdefault(r.meeting, []).append((r.node, r.side))
    pairs = [
        (a, b)
        for group in met.values()
        for a, s in group
        for b, t in group
        if a < b and part[a] != part[b] and (s == t == 2 or s != t)
    ]
    assert sorted(pairs) == [(a, b) for a in part for b in part if a < b and part[a] != part[b]]


def test_lists_within_one_component_are_left_out(spark):
    rows = spark.range(5000).selectExpr("1 at", "7 value", "id node", "0L part")
    assert neardup.deal(rows, True).count() == 0


def test_rows_without_id_are_mixed_one_by_one(spark):
    rows = [(None, f"w{k} " * 6, s) for s in "ab" for k in range(50)]
    taken = {}
    for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(t) - target) <= 6 for target, t in taken.items())
