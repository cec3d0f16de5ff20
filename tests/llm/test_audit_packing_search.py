"""Filter audit, whole-document packing and ranked search against brute force.

All texts are made up for the tests.
"""

import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roofline.llm import audit, binpack, search, tokens

DOCS = "doc_id long, text string, lang string, task string, fails int, terms int"


def prose(rng, n, pool=900):
    return " ".join(rng.choice(["w", "W", "Zé", "u#"][: 2 + (k % 97 == 5) * 2]) + str(rng.randrange(pool)) for k in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, repeats and odd rows; three columns clash with names used inside."""
    rng = random.Random(12)
    texts = [prose(rng, rng.choice([5, 40, 120, 300, 900])) for _ in range(150)]
    texts += [texts[3]] * 9 + [texts[4], None, "", "", " \t\n ", "AB CD", "x " * 400, "lone" * 3000, prose(rng, 9_000)]
    texts += ["\x00 a\x7fb\x1cc É é", "…a1…"]
    rng.shuffle(texts)
    made = [(i, t, rng.choice(["en", "en", "en", "de", None, ""]), "t", 1, 2) for i, t in enumerate(texts)]
    return made + [made[7], (None, texts[3], "en", "t", 1, 2), (None, "only here", "en", "t", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)),
    ]


def test_audit_applies_every_order_of_the_filters(docs, rows):
    ids = {}
    for i, text, *_ in rows:
        ids.setdefault(text or "", set()).add(i)
    state = []
    for i, text, lang, *_ in rows:
        copy = i is not None and any(j is not None and j < i for j in ids[text or ""])
        state.append((lang or "", [*failed(text or ""), copy], i is not None and i % 3 == 0, i is not None and i % 5 == 0))
    expected = {}
    for part in {s[0] for s in state}:
        everyone = [s for s in state if s[0] == part]
        totals = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = everyone
            for step, f in enumerate(order, 1):
                fails = [s for s in everyone if s[1]["ABCDE".index(f)]]
                gone = [s for s in left if s[1]["ABCDE".index(f)]]
                left = [s for s in left if not s[1]["ABCDE".index(f)]]
                totals[f] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(sum(s[1]) == 1 for s in fails),
                    sum(s[2] for s in gone), sum(s[3] for s in gone),
                ]
        for part_, order, step in expected:
            if part_ == part:
                expected[part_, order, step].append(totals[order[step - 1]])
    marked = audit.document_failures(docs).select(
        "part", "fails", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)).alias("good"),
        F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)).alias("toxic"),
    )
    found = audit.audit_filters(marked).collect()
    assert len(found) == len(expected) == 3 * 600
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == expected


def test_wide_counters_do_not_run_over():
    total = sum(audit.outcomes(m) * (1 << 50) for m in range(32))
    counts = audit.unpack(total)
    assert counts.shape == (120, 5) and (counts == [2**54, 2**53, 2**52, 2**51, 2**50]).all()


def test_words_of_long_texts_are_counted_in_blocks(monkeypatch):
    raw = prose(random.Random(1), 5_000).encode()
    whole = audit.word_counts(raw)
    monkeypatch.setattr(audit, "BLOCK", 100)
    assert audit.word_counts(raw) == whole == (5_000, len(set(raw.split())))


def test_whole_documents_are_packed_tightly(docs, rows, monkeypatch):
    monkeypatch.setattr(binpack, "PROBLEM", 64)
    definition = tokens.tokenizer_text("word_bpe_49k.json")
    coder = Tokenizer.from_str(definition)
    coder.encode_special_tokens = True
    ids = {i: np.array([*coder.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, *_ in rows if i is not None}
    found = binpack.pack_whole(docs, definition).toPandas()
    named = found[found.doc_id.notna()].drop_duplicates(["doc_id", "piece"])
    assert named.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for r in found[found.doc_id.notna()].itertuples():
        own = ids[int(r.doc_id)]
        assert r.start == 2048 * r.piece and r.length == min(2048, len(own) - r.start)
        assert r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes()) == zlib.crc32(r.ids)
    for _, s in found.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert (s.length.cumsum() - s.length == s.offset).all() and s.length.sum() <= 2048
    # Best fit by falling length, over all pieces at once; a problem may end in one more sequence.
    plain = max(binpack.best_fit(sorted(found.length.tolist(), reverse=True), [], 2048)) + 1
    assert found.sequence_id.nunique() <= plain + len(found) // 64 + 1


def test_islands_find_better_packings_than_best_fit():
    rng = np.random.default_rng(4)
    parts = [np.diff([0, *np.sort(rng.choice(np.arange(1, 2048), 3, False)), 2048]) for _ in range(60)]
    sizes = rng.permutation(np.concatenate(parts))  # 60 full bins exist
    first = binpack.breed(sizes, [], 2048, rng)
    plain = np.empty(len(sizes), int)
    order = np.argsort(-sizes, kind="stable")
    plain[order] = binpack.best_fit(sizes[order].tolist(), [], 2048)
    assert binpack.score(first[0], sizes, 2048) >= binpack.score(plain, sizes, 2048)
    for _ in range(20):
        child = binpack.cross(first[0], first[-1], sizes, 2048, rng)
        assert binpack.fill(child, sizes).max() <= 2048 and set(child) == set(range(child.max() + 1))


def test_search_matches_brute_force(spark, docs, rows):
    rng = random.Random(2)
    items = [(i, prose(rng, n, 300), 1) for i, n in enumerate([3, 10, 80, 1])]
    items += [(9, "é É ABSENT", 1), (10, None, 1), (11, "...", 1), items[1], (3, "w5 w5 w6", 1), (None, "w1 w2", 1), (12, "a1 ONLY", 1)]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(term.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))

    bags = [(i, terms(t)) for i, t, *_ in rows]
    n_docs, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    wanted = {}
    for i, text in {(i, t) for i, t, _ in items}:
        wanted[i] = wanted.get(i, Counter()) + terms(text)
    expected = []
    for item, query in wanted.items():
        scored = []
        for doc_id, bag in bags:
            m, score = 75 + 25 * sum(bag.values()) * n_docs // total, 0
            for t, r in query.items():
                df = sum(t in b for _, b in bags)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += r * w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        expected += [(item, k, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scored)[:20], 1)]
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string, term int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_encoder_gives_the_ids_of_the_library(monkeypatch):
    rng = random.Random(3)
    signs = ["a", "The", "cat's", "İ", "ß", "é", "\xa0", "\t", "\n", "  ", " ", " ", "***", "x.", "4", "½ª", "中文", "\x00", "\r\n", "don't"]
    texts = ["".join(rng.choice(signs) + rng.choice([" ", " ", "", "\n"]) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += ["One line.\nAnother, longer line!", " leading", "trailing ", "", "<|endoftext|> x"]
    long = prose(rng, 60_000)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        coder = tokens.Encoder(tokens.tokenizer_text(name))
        for text, ids in zip(texts, coder.encode(texts)):
            assert ids.tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
        monkeypatch.setattr(tokens, "PART", 20_000)
        assert coder.encode([long])[0].tolist() == coder.tokenizer.encode(long, add_special_tokens=False).ids


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    marked = audit.document_failures(none).selectExpr("part", "fails", "true as good", "true as toxic")
    assert audit.audit_filters(marked).count() == 0
    assert binpack.pack_whole(none, tokens.tokenizer_text("word_bpe_49k.json")).count() == 0
    assert search.search(none, items).count() == 0
    assert search.search(none, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
