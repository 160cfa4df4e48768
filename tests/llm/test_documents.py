"""Operators on documents, against brute force, round trips and held-out rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from gelsift.llm import (
    decontamination,
    language,
    mixing,
    packing,
    ranked_search,
    simhash,
    spelling,
    token_files,
    toxicity,
)
from gelsift.llm.components import connected_components
from gelsift.session import stored
from gelsift.sources.tables import read_table


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def _slow_groups(prints):
    """Smallest id reachable from each id over fingerprints at most 4 bits apart."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= low < root[a]
            root[a] = min(low, root[a])
    return root


def test_simhash_groups_equal_brute_force(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {r.doc_id: _slow_fingerprint(r.text) for r in docs.collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _slow_groups(prints)


def test_full_cells_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 8)
    rnd = random.Random(1)
    base = rnd.getrandbits(63)
    prints = {i: base ^ sum(1 << b for b in rnd.sample(range(63), rnd.randrange(7))) for i in range(150)}
    by_print = {fp: i for i, fp in reversed(prints.items())}
    table = rows([(fp, i) for fp, i in by_print.items()], "fp long, node long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(table)).collect()}
    want = _slow_groups({i: fp for fp, i in by_print.items()})
    assert {i: roots.get(i, i) for i in want} == want


def test_components_of_a_long_chain_and_a_star(rows):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    roots = {r.node: r.root for r in connected_components(rows(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 140)}}


def test_simhash_of_odd_rows(odd_documents):
    got = simhash.simhash_groups(odd_documents).collect()
    assert len(got) == odd_documents.count()
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].fingerprint == "0" * 16 and by_id[2].component_id == 0
    assert by_id[4].component_id == 3 and by_id[6].component_id == 5
    kept = simhash.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 3, 5, None}
    assert simhash.simhash_groups(odd_documents.limit(0)).count() == 0


def _edited(words, edits, rnd):
    """The words with some replaced, inserted or deleted."""
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at : at + rnd.randrange(2)] = [f"new{rnd.randrange(10**9)}"] * rnd.randrange(2)
    return words


def test_leaks_are_found_despite_edits(spark, small_root):
    items = [(r.item_id, r.text) for r in read_table(spark, small_root, "benchmark").collect()]
    index, rnd = decontamination.ItemIndex(items), random.Random(2)
    for share, recall in ((0, 1.0), (0.1, 0.98), (0.2, 0.9)):
        found = tried = 0
        for _ in range(5):
            texts = [" ".join(["aa", "bb", *_edited(t.split(), int(share * len(t.split())), rnd), "cc"]) for _, t in items]
            hits = {(items[n][0], item) for n, item, _ in index.search(texts)}
            found += sum((i, i) in hits for i, _ in items)
            tried += len(items)
        assert found >= recall * tried


def test_edits_within_equals_plain_dynamic_programming():
    rnd = np.random.default_rng(4)
    for _ in range(50):
        item, text = rnd.integers(0, 4, rnd.integers(1, 8)), rnd.integers(0, 4, rnd.integers(1, 12))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            before, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(before[j - 1] + (a != b), before[j] + 1, row[-1] + 1))
        assert decontamination.edits_within(item, text) == min(row)


def test_leaks_of_odd_rows(rows, odd_documents):
    item = "w5 W6, w7 w8 w9\nw10 w11 w12 w13"
    items = rows([(1, item), (2, None), (3, ""), (4, "one"), (1, item)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(odd_documents, items).collect())
    assert got == [(3, 4, 0)] * 2 + [(4, 4, 0)] * 2 + [(5, 1, 0)] * 2 + [(6, 1, 0)] * 2
    assert decontamination.drop_leaks(odd_documents, items).count() == odd_documents.count() - 6
    assert decontamination.find_leaks(odd_documents, items.limit(0)).count() == 0
    assert decontamination.find_leaks(odd_documents.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces():
    items = ["Who wrote it?", "who", "wrote it all", "水の沸点は何度ですか。", "น้ำเดือดที่อุณหภูมิเท่าใด", "!?"]  # made up
    texts = ["so, who wrote it", "who? wrote", "it all wrote", "it", None, "問：水の沸点は約何度ですか", "ถามน้ำเดือดที่อุณหภูมิเท่าใด", "wrote", "it all"]
    index = decontamination.ItemIndex(list(enumerate(items)))
    assert sorted(index.search(texts)) == [(0, 0, 0), (0, 1, 0), (1, 1, 0), (5, 3, 1), (6, 4, 0)]


def test_toxicity_of_unseen_misspellings():
    rnd = random.Random(6)  # made-up insults in made-up prose
    texts, labels = [], []
    for i in range(600):
        words = ["".join(rnd.choices("aeiorstln", k=rnd.randrange(2, 8))) for _ in range(60)]
        if i % 5 == 0:
            words[3], words[40] = rnd.choice(["grumblehead", "numbskull"]), "grumblehead"
        texts.append(" ".join(words))
        labels.append(float(i % 5 == 0))
    model = toxicity.train(texts[:500], np.array(labels[:500]))
    right = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[500:], labels[500:], strict=True)]
    assert np.mean(right) > 0.95
    plain = texts[1]
    assert model.score(plain + " grumblehaed numbskul") > model.score(plain + " something ordinary")


def test_toxicity_on_held_out_rows(spark, mid_root):
    scores = toxicity.document_toxicity(spark, mid_root)
    labels = read_table(spark, mid_root, "labels").select("doc_id", "toxic")
    known = scores.where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in known)
    assert np.mean([r.predicted == r.toxic for r in known]) > 0.9


def test_scores_of_odd_rows(rows, odd_documents):
    model = toxicity.train(["a b", "c d"], np.array([0.0, 1.0]))
    got = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(got) == odd_documents.count() and all(0 <= r.score <= 1 for r in got)
    assert toxicity.fit_toxicity(odd_documents.limit(0), rows([], "doc_id long, toxic int")).score("x") == 0.5
    assert toxicity.drop_toxic(odd_documents, model).columns == odd_documents.columns


def test_languages_on_held_out_rows(spark, mid_root):
    got = language.document_languages(spark, mid_root)
    truth = read_table(spark, mid_root, "documents").select("doc_id", "lang")
    known = got.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in known]) > 0.95


def test_code_switched_words_get_their_own_language():
    one, two = "kato miro kasu", "wexthy gronth wexlth"  # two made-up languages
    field = language.train([one * 30, two * 30] * 20, ["aa", "bb"] * 20)
    marginal, _ = field.label([" ".join([one] * 4 + [two] * 4)])
    assert marginal.argmax(axis=1).tolist() == [0] * 12 + [1] * 12
    assert np.allclose(marginal.sum(axis=1), 1)


def test_forward_backward_equals_all_paths():
    rnd = np.random.default_rng(8)
    emission, transition = rnd.normal(size=(1, 4, 2)), rnd.normal(size=(2, 2))
    weight = np.zeros((2,) * 3)
    for path in np.ndindex(weight.shape):
        weight[path] = np.exp(sum(emission[0, i, y] for i, y in enumerate(path)) + sum(transition[a, b] for a, b in zip(path, path[1:])))
    marginal, moves = language.forward_backward(emission, np.array([3]), transition)
    for i in range(3):
        assert np.allclose(marginal[0, i], weight.sum(axis=tuple(k for k in range(3) if k != i)) / weight.sum())
    assert np.allclose(moves, (weight.sum(axis=2) + weight.sum(axis=0)) / weight.sum())


def test_cuts_of_long_texts_change_no_word(monkeypatch):
    one, two = "kato miro kasu", "wexthy gronth wexlth"  # two made-up languages
    field = language.train([one * 30, two * 30] * 20, ["aa", "bb"] * 20)
    field.weights *= 0.05  # words say so little that their neighbours decide
    rnd = random.Random(6)
    texts = [" ".join(rnd.choice((one, two, "mith")) for _ in range(n)) for n in (1, 60, 150, 400)]
    cut = [field.label([t])[0] for t in texts]
    together, sizes = field.label(texts)
    assert np.allclose(np.concatenate(cut), together) and sizes.max() > 5 * language.CHAIN
    found = field.predict(texts)
    monkeypatch.setattr(language, "PIECE", 700)
    assert [lang for lang, _ in field.predict(texts)] == [lang for lang, _ in found]
    assert np.allclose([score for _, score in field.predict(texts)], [score for _, score in found])
    monkeypatch.setattr(language, "CHAIN", 2048)
    assert np.allclose(field.label(texts)[0], together)


def test_languages_of_odd_rows(odd_documents):
    field = language.train(["the end of the line", "der und die das"] * 9, ["en", "de"] * 9)
    got = {r.doc_id: r for r in language.predict_languages(odd_documents, field).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4
    assert got[7].lang_pred == "en" and 0 < got[5].score <= 1
    assert language.fit_languages(odd_documents.limit(0)).predict(["x"]) == [("und", 0.0)]


def _slow_targets(sizes, weights):
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while True:
        total = sum(weights[s] for s in open_)
        over = [s for s in open_ if left * weights[s] / total > 3 * sizes[s]]
        if not over:
            return out | {s: left * weights[s] / total for s in open_}
        for s in over:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
            open_.remove(s)


def test_mix_reaches_its_targets(rows):
    rnd = random.Random(3)
    names = ["a"] * 6000 + ["b"] * 300 + ["c"] * 40 + [None] * 900
    docs = rows([(i, "w " * rnd.randrange(1, 30), s) for i, s in enumerate(names)], "doc_id long, text string, source string")
    mix = mixing.training_mix(docs).collect()
    size, taken, target = {}, {}, {}
    for r in mix:
        s = r.doc.source
        size[s], target[s] = size.get(s, 0) + r.size, r.target
        taken[s] = taken.get(s, 0) + r.size * len(r.positions)
        assert len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions)
    want = _slow_targets(size, {"a": 1, "b": 2, "c": 3, None: 1})
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 30
    assert sorted(map(str, mix)) == sorted(map(str, mixing.training_mix(docs).collect()))


def test_mix_follows_the_schedule(rows):
    docs = rows([(i, "w", "up" if i % 2 else "down") for i in range(4000)], "doc_id long, text string, source string")
    plan = rows([("up", 0.0, 2.0), ("down", 2.0, 0.0)], "source string, start double, end double")
    early = [r.doc.source for r in mixing.training_mix(docs, plan).collect() if r.positions and r.positions[0] < 0.5]
    assert early.count("up") / len(early) == pytest.approx(0.25, abs=0.02)


def test_mix_of_odd_rows(odd_documents):
    assert mixing.training_mix(odd_documents).count() == odd_documents.count()
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mixed_documents(odd_documents.limit(0)).count() == 0


def test_token_files_follow_the_mix(spark, rows):
    data = [(i, f"w{i}", "abc"[i % 3]) for i in range(300)]
    docs = stored(corpus_pipeline.mixed(spark, rows(data, "doc_id long, text string, source string"), ""), "mixed")
    want = [r.doc_id for r in sorted(docs.collect(), key=lambda r: (r.mix_position, r.doc_id))]
    got = [r.doc_id for r in sorted(corpus_pipeline.tokens(spark, docs, "").collect(), key=lambda r: r.start)]
    assert got == want and len(set(want)) < len(want)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def test_words_encode_like_whole_texts(tokenizer_json):
    tokenizer, encode = Tokenizer.from_str(tokenizer_json), token_files.word_encoder(tokenizer_json)
    for text in ('Hello  wOrld\n<|endoftext|>a b', '"" ́a é \xa0x', "ΑΣ ΑΣ. İI", "a\x1cb\x85c\x0bd", "it's 12,5%", "J\u030ca T\u0308a H\u0331 W\u030a", ""):
        ids = np.frombuffer(encode([text.encode()])[0], "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_shards_decode_any_range():
    rnd = np.random.default_rng(5)
    sizes = rnd.integers(1, 40, 4000)
    ids = (rnd.zipf(1.3, sizes.sum()) % 49_000).astype("<u4")
    shard = token_files.TokenShard(token_files.shard_bytes([None, *range(1, 4000)], sizes.tolist(), ids))
    assert len(shard.rules) and len(shard.symbols) < len(ids) and shard.doc_ids[:2] == [None, 1]
    for k, text in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
        a, b = sorted(rnd.integers(0, len(text) + 1, 2))
        assert (shard.document(k) == text).all() and (shard.tokens(k, a, b) == text[a:b]).all()


def test_token_files_keep_all_ids_in_order(spark, small_root, odd_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for docs in (read_table(spark, small_root, "documents"), odd_documents):
        start, want = 0, []
        for r in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
            ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
            want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        got = sorted(map(tuple, token_files.tokenize_to_files(docs).collect()), key=lambda r: r[1])
        assert got == want
    assert token_files.tokenize_to_files(odd_documents.limit(0)).count() == 0


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def test_spelling_variants_equal_brute_force(rows, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_WORDS", 3)  # long grams also for few words
    rnd = random.Random(9)
    bases = ["".join(rnd.choices("abé", k=rnd.randrange(6, 13))) for _ in range(150)] + ["a" * 9, "a" * 10, "abababab"]
    counts = {w: rnd.randrange(5, 4000) for w in bases}
    for w in bases:
        at = rnd.randrange(len(w))
        for new in (w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w[:at] + "c" + w[at + 1 :]):
            if len(new) >= 6:
                counts.setdefault(new, rnd.randrange(5, 60))
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    root = dict(zip(counts, counts))
    for _ in counts:
        root = {w: form[r] or r for w, r in root.items()}
    got = {r.word: r for r in spelling.spelling_variants(rows(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near) for w, r in got.items()} == {
        w: (form[w], root[w], n, len(near[w])) for w, n in counts.items()
    }
    assert all(r.form_n == (counts[r.form] if r.form else None) for r in got.values())


def test_words_of_odd_rows(rows, odd_documents):
    texts = [("Größe GRÖSSE größe×Größe, größe1größe", 1), (None, 2), ("", 3), ("x" * 100_000 + " ", 4)]
    docs = rows(texts * 2, "text string, word int")
    assert {tuple(r) for r in spelling.word_counts(docs, 5, 2).collect()} == {
        ("größe", 6), ("größe×größe", 2), ("x" * 100_000, 2), ("grÖsse", 2),
    }
    assert spelling.document_spellings(odd_documents.limit(0)).count() == 0
    assert spelling.document_spellings(rows(texts * 5, "text string, word int")).count() == 3


def _slow_ranking(docs, items, top):
    found = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = [(i, Counter(found.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    for item, text in items:
        wanted = set(found.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for i, c in terms:
            length = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in wanted & c.keys())
            scores += [(-score, i is not None, i or 0, i)] if score else []
        yield from ((item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1))


def test_ranking_equals_brute_force(spark, rows, small_root, odd_documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 60)
    monkeypatch.setattr(ranked_search, "WINDOW_DOCS", 16)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 3000)
    items = [(r.item_id, r.text) for r in read_table(spark, small_root, "benchmark").collect()]
    items += [(7, None), (None, "the end"), (7, "One two W5 w5"), (8, "?!")]
    asked = rows(items, "item_id long, text string")
    for docs in (read_table(spark, small_root, "documents"), odd_documents):
        want = list(_slow_ranking([(r.doc_id, r.text) for r in docs.collect()], items, 10))
        got = [tuple(r) for r in ranked_search.rank_documents(docs, asked, 10).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert ranked_search.rank_documents(odd_documents.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(odd_documents, asked.limit(0)).count() == 0


def _slow_best_fit(lengths, capacity):
    room = []
    for n in sorted(lengths, reverse=True):
        tightest = min((r for r in room if r >= n), default=capacity)
        if tightest in room:
            room.remove(tightest)
        room.append(tightest - n)
    return sorted(room)


def test_packing_equals_best_fit_one_by_one(rows):
    rnd = random.Random(11)
    for capacity in (1, 7, 20, 64):
        lengths = [min(capacity, 1 + int(rnd.expovariate(4 / capacity))) for _ in range(400)]
        data = [(n, None if i % 9 else "x", i) for i, n in enumerate(lengths)]
        pieces = rows(data, "length int, sequence string, part int").repartition(5)
        packed = packing.pack(pieces, capacity).collect()
        assert sorted((r.length, r.sequence, r.part) for r in packed if r.sequence) == sorted(d for d in data if d[1])
        used = {}
        for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == used.get(r.sequence_id, 0)
            used[r.sequence_id] = r.offset + r.length
        assert sorted(capacity - n for n in used.values()) == _slow_best_fit(lengths, capacity)
    assert packing.pack(pieces.limit(0), capacity).count() == 0


def test_packed_sequences_hold_all_tokens(odd_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces = stored(packing.token_pieces(odd_documents, tokenizer_json), "pieces")
    texts = sorted(
        np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        for r in odd_documents.collect()
    )
    packed = packing.pack(pieces.withColumn("length", (F.length("ids") / 4).cast("int"))).collect()
    by_start = sorted(packed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.start))
    assert sum(len(r.ids) for r in packed) == sum(map(len, texts))
    assert b"".join(r.ids for r in by_start if r.doc_id == 5 and r.piece == 0) == max(texts, key=len)[:8192]
    sequences = packing.packed_sequences(packing.pack(pieces.withColumn("length", (F.length("ids") / 4).cast("int"))))
    joined = {r.sequence_id: bytes(r.ids) for r in sequences.collect()}
    assert all(len(ids) <= 8192 for ids in joined.values()) and sum(map(len, joined.values())) == sum(map(len, texts))
    assert packing.token_pieces(odd_documents.limit(0), tokenizer_json).count() == 0


def test_taken_words_fit_each_target(spark, rows, mid_root):
    tables = [read_table(spark, mid_root, "documents"), rows([(i, "w " * 5, "a" if i else "b") for i in range(9)], "doc_id long, text string, source string")]
    for docs in tables:
        mix = mixing.training_mix(docs).collect()
        taken, target, shortest = Counter(), {}, {}
        for r in mix:
            taken[r.doc.source] += r.size * len(r.positions)
            target[r.doc.source] = r.target
            shortest[r.doc.source] = min(r.size or 9, shortest.get(r.doc.source, 9))
        assert all(abs(taken[s] - t) <= max(shortest[s], 0.01 * t) for s, t in target.items())


def test_other_forms_of_digits_are_no_letters():
    field = language.train(["the end of the line", "der und die das"] * 9, ["en", "de"] * 9)
    assert [p[0] for p in field.predict(["10²", "½ ①", "²a", None])] == ["und", "und", field.predict(["a"])[0][0], "und"]


def test_long_texts_are_labelled_in_pieces(monkeypatch):
    field = language.train(["the end of the line", "der und die das"] * 9, ["en", "de"] * 9)
    text = "the end of the line " * 64
    whole = field.predict([text, "der das"])
    monkeypatch.setattr(language, "PIECE", 1280)
    assert [p[0] for p in field.predict([text, "der das"])] == [p[0] for p in whole]
    assert field.predict([text])[0][1] == pytest.approx(whole[0][1], abs=0.01)


def test_pipeline_of_odd_rows(spark, odd_documents, tmp_path):
    odd = odd_documents.withColumn("mix_position", F.lit("x")).withColumn("leaking", F.lit(1)).withColumn("copy_id", F.lit(1))
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 0), (9, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "w5 w6 w7 w8 w9 w10")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    written = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert written <= {r.doc_id for r in odd.collect()} and not written & {5, 6}
