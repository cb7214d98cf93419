"""The text and vector operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from fleetwise.llm import (byte_bpe, embedding_dedup, fingerprints, license_scan, minhash_dedup, mixing, passages, token_counts,
                           token_files, toxicity, training_order)
from fleetwise.llm.components import connected_components

DOCS = "doc_id long, text string, source string"
rnd = random.Random(7)
WORDS = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(3, 9))) for _ in range(3000)]
ODD = [(900, None, None), (901, "", "a"), (902, " \n ", "b"), (903, "one", "b"), (904, "One", None), (905, "é" * 3000, "a")]


def sentence() -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(5, 14))).capitalize() + "."


def text(sentences: int) -> str:
    return " ".join(sentence() for _ in range(sentences))


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {k: 7 for k in range(200, 260)}


def test_components_with_a_node_near_all_others(spark):
    star = [(5000, n) for n in range(10, 4000)] + [(n, n + 6000) for n in range(10, 4000, 7)] + [(5000, 3), (1, 9999), (9999, 9998)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(star, "a long, b long")).collect()}
    nodes = {n for edge in star for n in edge}
    assert found == {n: 1 if n in (9998, 9999) else 3 for n in nodes - {1, 3}}


def test_near_duplicates_equal_brute_force(spark):
    rows = [(i, text(6), "s") for i in range(12)]
    for i in range(12, 40):  # copies with up to six changed words
        words = rows[i % 4][1].split()
        for _ in range(i % 7):
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
        rows.append((i, " ".join(words).upper() if i % 5 == 0 else " ".join(words), "s"))
    rows += ODD + [(None, rows[0][1], "s")]
    sets = {i: shingle_set(t) for i, t, _ in rows if i is not None}
    linked = lambda a, b: bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = smallest_reachable(sorted(sets), linked)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], DOCS + ", buckets string")
    got = minhash_dedup.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (i, len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    kept = minhash_dedup.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(i for i in sets if expected[i] == i)


def test_corpus_drops_documents_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:50], "x", *words[51:80], "y", *words[81:]]  # 90 of 110 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words), "s"), (2, " ".join(near), "s")], DOCS)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_superminhash_estimates_similarity():
    sets = [np.arange(0, 300, dtype=np.uint64), np.arange(100, 400, dtype=np.uint64), np.arange(3, dtype=np.uint64)]
    signs = minhash_dedup.superminhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 1000)
    assert abs((signs[0] == signs[1]).mean() - 0.5) < 0.06
    assert abs((signs[0] == signs[2]).mean() - 0.01) < 0.02


def test_passages_are_found_wherever_they_stand(spark):
    shared = text(9)
    rows = [(i, text(1 + i % 30), "s") for i in range(40)]
    rows += [(50, f"{text(3)} {shared} {text(3)}", "s"), (51, f"{text(8)} {shared}", "s"), (52, f"{shared}\n{text(2)}", "s"), *ODD, (None, shared, "s")]
    docs = spark.createDataFrame(rows, DOCS)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.kept_in) for r in found} == {(51, 50), (52, 50)}
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert len(left) == len(rows) and left[52].strip() == rows[42][1].removeprefix(shared).strip()
    assert all(left[i] == t for i, t, _ in rows if i not in (51, 52))


def test_passages_are_found_in_the_middle_of_sentences(spark):
    rows, expected = [], {}
    for k in range(40):
        passage = text(12).split()[: 51 + k % 20]
        changed = (25, 2, len(passage) - 3)[k % 3]
        near = passage[:changed] + ["changed"] + passage[changed + 1 :] if k % 2 else passage
        for i, words in ((2 * k, passage), (2 * k + 1, near)):
            host = text(20).split()
            at = rnd.randrange(len(host))
            rows.append((i, " ".join(host[:at] + words + host[at:]), "s"))
        expected[2 * k + 1] = (2 * k, " ".join(near))
    # A third document that quotes only the middle of a passage doesn't hide it.
    passage = text(12).split()[:52]
    rows += [(100, f"{text(9)} {' '.join(passage[3:48])} {text(9)}", "s"), *((i, f"{text(9)} {' '.join(passage)} {text(9)}", "s") for i in (101, 102))]
    expected[102] = (101, " ".join(passage))
    texts = {i: t.split() for i, t, _ in rows}
    found = {r.doc_id: (r.kept_in, " ".join(texts[r.doc_id][r.word : r.word + r.words])) for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found.keys() == expected.keys()
    for i, (kept_in, passage) in expected.items():  # a change near an end may become the end
        assert found[i][0] == kept_in and found[i][1] in passage and len(found[i][1].split()) >= max(50, len(passage.split()) - 3)


def test_no_similar_passage_lacks_a_common_anchor():
    for k in range(1000):
        passage = [rnd.getrandbits(63) for _ in range(50 + k % 11)]
        at = rnd.randrange(len(passage))
        near = passage[:at] + [rnd.getrandbits(63)] * (k % 3 > 0) + passage[at + (k % 3 < 2) :]
        keys = []
        for words in (passage, near):
            host = [rnd.getrandbits(63) for _ in range(80)]
            cut = rnd.randrange(80)
            hashes = np.array(host[:cut] + words + host[cut:], dtype=np.uint64)
            keys.append(set(passages.anchors(hashes, np.array([0, len(hashes)]))[1].tolist()))
        assert keys[0] & keys[1]


def test_passages_of_one_repeated_word_are_found(spark):
    rows = [(i, f"{text(1)} {'la ' * 60}{text(1)} {'la ' * 60}", "s") for i in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {" ".join(rows[r.doc_id][1].split()[r.word : r.word + r.words]) for r in found} == {" ".join(["la"] * 60)}


def test_vectors_equal_brute_force(spark):
    gen = np.random.default_rng(1)
    base = gen.normal(size=(40, 16))
    near = [base[k % 5] + gen.normal(size=16) * 0.12 * (k % 4) for k in range(60)]
    vectors = {i: v for i, v in enumerate([*base, *near, base[0] * 1e-30, -base[1]])}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None] + [1.0] * 15), (505, [1.0, 2.0])]
    cosine = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    linked = {a: [b for b in vectors if b != a and cosine(a, b) >= 0.95] for a in vectors}
    expected = smallest_reachable(sorted(vectors), lambda a, b: b in linked[a])
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (len(linked[i]), expected[i]) for i in vectors} | {i: (0, i) for i, _ in odd}


@pytest.mark.parametrize("width", [1, 2, 64, 3000])
def test_linked_pairs_close_to_the_threshold(width):
    """Pairs whose cosine is a hair above or below the threshold, with dense and sparse vectors of all lengths."""
    gen = np.random.default_rng(width)
    a = gen.normal(size=(300, width)) * (gen.random((300, width)) < gen.choice([0.01, 1], size=(300, 1)))
    a[:, 0] += 0.1
    a /= np.linalg.norm(a, axis=1)[:, None]
    across = gen.normal(size=a.shape)
    across -= np.einsum("ij,ij->i", a, across)[:, None] * a
    across /= np.linalg.norm(across, axis=1)[:, None] + 1e-300
    cosine = 0.95 + gen.choice([-1e-3, -1e-9, 1e-9, 1e-3], size=(300, 1))
    b = (cosine * a + np.sqrt(1 - cosine**2) * across)[: 290] * 10.0 ** gen.integers(-9, 9, size=(290, 1))
    exact = (a @ b.T) / np.linalg.norm(b, axis=1) >= 0.95
    found = [(int(i), int(j)) for x, y in embedding_dedup.linked_pairs(a, b, 0.95) for i, j in zip(x, y)]
    assert found == [(int(i), int(j)) for i, j in zip(*np.nonzero(exact))]
    assert found


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES["bsd"][0]
    rows = [(1, "Under the MIT license, or the Apache-License; MIT LICENSE", "s"), (2, f"{text(5)} {notice.replace('source', 'origin')} {text(5)}", "s"),
            (3, "mit\n" + text(3) + " license", "s"), (4, "All rights, reserved", "s"), *ODD]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert tuple(got[1])[1:7] == (10, 3, 2, 8, "apache,mit", "apache,mit")
    assert got[2].labels == "bsd" and 0.8 <= got[2].score < 1 and got[2].n_base == 0 and got[2].first_word is None
    assert got[3].labels == "" and got[4].labels == "reserved" and got[900].n_words == 0


def test_notices_equal_comparing_every_block(spark):
    """Planted license texts with words left out or replaced, against a search through every block of every text."""
    rng, rows = random.Random(3), []
    notices = [(label, t) for label, texts in license_scan.NOTICES.items() for t in texts]
    for doc_id, (label, notice) in enumerate(notices * 6):
        damage = rng.choice([0, 0.1, 0.18, 0.25, 0.5])
        words = [w for w in re.findall("[a-z0-9]+", notice.lower()) for w in ([w] if rng.random() >= damage else rng.choice([[], ["zz"]]))]
        rows.append((doc_id, f"{text(rng.randrange(40))} {' '.join(words)} {text(rng.randrange(40))}", label))
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    found = 0
    for doc_id, body, _ in rows:
        words, want = re.findall("[a-z0-9]+", body.lower()), set(got[doc_id].base_labels.split(",")) - {""}
        for label, notice in notices:
            known = re.findall("[a-z0-9]+", notice.lower())
            own, span = set(known), len(known) * 5 // 4
            need = len(own) if len(own) <= license_scan.FEW_WORDS else 0.8 * len(own) - 1e-9
            if any(len(own & set(words[i : i + span])) >= need for i in range(len(words))):
                want.add(label)
        assert got[doc_id].labels == ",".join(sorted(want))
        found += bool(want)
    assert 20 < found < len(rows)


def test_fingerprints_follow_similarity(spark):
    rows = [(i, text(4 + i % 20), "s") for i in range(40)] + ODD
    order = sorted(rows, key=lambda r: -r[0])
    texts = [t or "" for _, t, _ in order]
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, DOCS)).collect()}
    errors = []
    for (i, _, _), own, following in zip(order, texts, texts[1:] + texts[:1]):
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingle_set(own), shingle_set(edited)
        errors.append(abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)))
    assert np.mean(errors) < 0.05 and max(errors) < 0.2
    assert got[900].fingerprint == got[901].fingerprint == got[902].fingerprint


@pytest.fixture(scope="module")
def ranks() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    return byte_bpe.vocabulary()


def test_encoding_equals_the_library_and_decodes(spark, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_vocabulary(ranks).ranks, special_tokens={})
    parts = ["a", "b", "'s", "'re", " ", "  ", "\n", "12", "é", "!", "''", "the", "  \n", "x" * 90, "　", "\x1c", "😀", "½", "<|endoftext|>"]
    rows = [(i, "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 50))), "s") for i in range(300)] + ODD
    tokens = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, DOCS), ranks), ranks)
    got = {r.doc_id: r for r in tokens.collect()}
    for i, t, _ in rows:
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(t or "")
        assert bytes(got[i].decoded).decode() == (t or "")


def test_a_repeated_word_is_looked_up_once_per_block(ranks, monkeypatch):
    encoder, lookups, search = byte_bpe.Encoder(byte_bpe.read_vocabulary(ranks)), [], np.searchsorted

    def searchsorted(items, values, **options):
        if items is encoder.known:
            lookups.append(len(values))
        return search(items, values, **options)

    monkeypatch.setattr(np, "searchsorted", searchsorted)
    ids, cuts = encoder.encode(["red blue" + " red blue" * 500, " blue"])
    assert lookups and max(lookups) == 3  # "red", " red" and " blue"
    assert ids[cuts[1] :].tolist() == ids[cuts[1] - (cuts[2] - cuts[1]) : cuts[1]].tolist()


def test_token_files_count_and_order_every_token(spark, ranks, tmp_path):
    rows = [(i, text(1 + i % 9), "s") for i in range(200)] + ODD
    tokens = byte_bpe.encode(spark.createDataFrame(rows, DOCS).repartition(3), ranks)
    expected = {r.doc_id: r.n_tokens for r in tokens.collect()}
    places = token_counts.write_token_stream(tokens, str(tmp_path / "flat")).cache()
    files = places.where("items IS NOT NULL").select("path", "items")
    for block in (7, 1 << 20):
        counts = token_counts.count_tokens(files, block_items=block)
        assert {r.doc_id: r.n_tokens for r in places.join(counts, ["path", "place"]).collect()} == expected
    packed = training_order.pack_sequences(tokens, length=64).cache()
    order = training_order.write_training_order(packed, str(tmp_path / "shards"), key=5, per_shard=10).orderBy("slot").collect()
    assert [r.slot for r in order] == list(range(len(order)))
    assert all((r.path, r.offset) == (training_order.shard_path(str(tmp_path / "shards"), r.slot // 10), r.slot % 10 * 128) for r in order)
    plain = packed.orderBy("part", "n").collect()
    assert [order[slot].doc_ids for slot in training_order.permute(np.arange(len(plain)), len(plain), 5)] == [r.doc_ids for r in plain]
    assert len(list((tmp_path / "shards").iterdir())) == -(-len(order) // 10)
    ids = np.concatenate([np.frombuffer(token_files.read(r.path, r.offset, 128), "<u2") for r in order])
    assert len(ids) == 64 * len(order) and (ids != token_files.END_OF_DOCUMENT).sum() == sum(expected.values())
    assert {i for r in order for i in r.doc_ids} == set(expected)


def test_texts_are_encoded_and_packed_in_one_python_step(spark, ranks):
    docs = spark.createDataFrame([(i, text(1 + i % 9), "s") for i in range(200)] + ODD, DOCS).repartition(3).cache()
    packed = training_order.pack_sequences(docs, length=64, ranks_file=ranks)
    apart = training_order.pack_sequences(byte_bpe.encode(docs, ranks), length=64)
    assert packed.orderBy("part", "n").collect() == apart.orderBy("part", "n").collect()
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permute(np.arange(size), size, 3)) == list(range(size))


def test_mix_meets_its_targets(spark):
    rows = [(i, text(1 + i % 7), f"s{i % 5}" if i % 11 else None) for i in range(600)] + [(999, "word", "tiny"), (1000, "", "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = {i: len((t or "").split()) for i, t, _ in rows}
    drawn = mixing.draw_documents(docs.select("doc_id", "source", mixing.word_count(docs.text).alias("_size"))).collect()
    assert {r.doc_id: r._size for r in drawn} == sizes
    total = {s: sum(sizes[i] for i, _, x in rows if x == s) for s in {r[2] for r in rows}}
    names = sorted((s for s in total if s is not None)) + [None]
    weights, targets, open_ = {s: 1 + k % 3 for k, s in enumerate(names)}, dict.fromkeys(names, 0.0), set(names)
    while open_:  # reshare until no source is above its limit
        rest = sum(total.values()) - sum(targets[s] for s in names if s not in open_)
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * total[s]}
        targets |= {s: 3.0 * total[s] for s in full} if full else share
        open_ = open_ - full if full else set()
    for s in names:
        own = [r for r in drawn if r.source == s]
        assert all(abs(r._target - targets[s]) < 1e-6 and len(r._copies) <= 3 for r in own)
        assert abs(sum(r._size * len(r._copies) for r in own) - targets[s]) <= 12
    assert mixing.mix_sources(docs).count() == sum(len(r._copies) for r in drawn)


def test_stages_keep_columns_with_clashing_names_and_repeated_rows(spark, tmp_path):
    names = ["passages", "passage_doc", "_size", "_row", "_copies", "toxicity", "at", "key"]
    shared = text(12)
    rows = [(i, f"{text(4)} {shared} {text(i % 5)}", "s", *names) for i in range(30)] + [(3, text(20), "s", *names), (0, None, None, *names)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {n} string" for n in names))
    spark.createDataFrame([(1, text(9), "s", 0)], DOCS + ", n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = {"passages": passages.drop_repeated_passages, "mixing": mixing.mix_sources, "toxicity": lambda d: toxicity.drop_toxic(spark, d, str(tmp_path))}
    for stage, run in stages.items():
        kept = run(docs)
        assert kept.columns == docs.columns
        kept = kept.collect()
        assert len(kept) >= 20 and all(list(r)[3:] == names for r in kept), stage
        if stage == "passages":  # two texts share an id; only the one that repeats the passage loses it
            assert sum(shared in (r.text or "") for r in kept) == 1 and rows[30][1] in {r.text for r in kept if r.doc_id == 3}


def test_toxicity_on_texts_not_trained_on(spark):
    insults = ["idiot", "moron", "scum"]  # the generator's made-up toxic texts contain one of these
    rows = [(i, f"{text(6)} {rnd.choice(insults)} {text(6)}" if i % 4 == 0 else text(12), "s") for i in range(600)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    right = [(r.toxicity >= toxicity.TOXIC_AT) == (r.doc_id % 4 == 0) for r in scored if 300 <= r.doc_id < 600]
    assert np.mean(right) > 0.97
    assert all(0 <= r.toxicity < toxicity.TOXIC_AT for r in scored if r.doc_id >= 900)


def test_empty_tables(spark, ranks, tmp_path):
    none = spark.createDataFrame([], DOCS)
    assert minhash_dedup.near_duplicates(none).count() == passages.repeated_passages(none).count() == 0
    assert license_scan.scan_licenses(none).count() == fingerprints.fingerprint_documents(none).count() == 0
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert mixing.mix_sources(none).count() == byte_bpe.encode(none, ranks).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    tokens = byte_bpe.encode(none, ranks)
    assert training_order.write_training_order(training_order.pack_sequences(tokens), str(tmp_path)).count() == 0
