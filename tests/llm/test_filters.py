"""Rules, resampling, near-duplicates, personal data and secrets against plain readings of small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import embeddings, personal_data, quality_rules, resampling, secrets, simhash
from tickwise.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, kept string"
PROSE = "The river ran past the old mill while children counted boats and sang about summer rain near {} fields of barley"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "host", "clash") for i, t in enumerate(texts)], SCHEMA)


def test_measures(spark):
    texts = [None, "", " \n ", "a b c a b c a b c", "x # y\nx # y\n\n x # y ", "one two three " * 40, "alone"]
    for row in quality_rules.measure(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        at = defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i : i + 3])].append(i)
        again = {k for v in at.values() if len(v) > 1 for i in v for k in (i, i + 1, i + 2)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_common_lines_go_and_copies_stay(spark):
    notice = "Share this page with 7 friends"
    own = [" ".join("w" * (1 + i) + "x" * k for k in range(60)) for i in range(30)]
    mixed = [f"{t}\n{notice}\nend {i} of page {'abcdefghijklmnopqrstuvwxyz'[i % 26] * (1 + i // 26)}" for i, t in enumerate(own)]
    copies = [f"{own[0]} copy\nsecond line of the copy\nthird line\n{'z' * i}" for i in range(1, 31)]
    depleted = [f"few {'y' * i}\n" + "\n".join([notice] * 40) for i in range(1, 3)]
    texts = mixed + copies + depleted
    rows = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in (60, 61))
    cleaned = {r.doc_id: r.text for r in quality_rules.clean(frame(spark, texts)).collect()}
    assert all(notice not in t for t in cleaned.values()) and cleaned[35] == texts[35]


def test_common_passages_go_beside_many_near_copies(spark):
    # Made-up pages: a notice of three lines, alone, under different texts and in near copies of one text.
    draw = np.random.default_rng(7)
    words = lambda n: " ".join("".join(draw.choice(list("abcdefghij"), 6)) for _ in range(n))
    notice = [words(9), words(7), words(8)]
    base = [words(20) for _ in range(8)]
    pages = ["\n".join([words(30), words(30), *notice]) for _ in range(30)]
    copies = ["\n".join([*base[: i % 8], f"{base[i % 8]} {words(1)}", *base[i % 8 + 1 :], *notice]) for i in range(300)]
    bare = ["\n".join([words(3), *notice * 3]) for _ in range(3)]
    texts = pages + copies + bare
    cleaned = {r.doc_id: r.text for r in quality_rules.clean(frame(spark, texts)).collect()}
    assert cleaned == {i: t.removesuffix("\n" + "\n".join(notice)) for i, t in enumerate(pages + copies)}


def test_resampling_rejects_junk(spark):
    good = [PROSE.format(i) + f" {i * 7919}" for i in range(200)]
    docs = frame(spark, good + ["!!" * 400] * 20 + [None, "", "a"])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)] + [(None, 1), (200, 0)], "doc_id long, quality int")
    kept = {r.doc_id for r in resampling.resample(docs, labels).where("kept").collect()}
    assert kept >= set(range(200)) and not kept & set(range(200, 220))
    assert resampling.resample(docs, labels, share=0.1).where("kept").count() == 22  # of 223
    assert resampling.resample(docs.limit(0), labels).count() == 0


def test_draws_the_largest_noisy_weights(spark):
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice(["river", "mill", "élan", "junk", "spam"], n)) for n in draw.integers(0, 40, 150)] + [None, "", "abc"]
    good = {i for i in range(0, 150, 3) if "spam" not in texts[i]}
    labels = spark.createDataFrame([(i, int(i in good)) for i in range(0, 150, 3)], "doc_id long, quality int")
    rows = resampling.resample(frame(spark, texts), labels, share=0.4).collect()
    learnt = {r.doc_id for r in labels.where(F.pmod(F.xxhash64("doc_id", F.lit(resampling.SEED)), F.lit(resampling.HELD_OUT)) != 0).collect()} & good
    grams = lambda text, at: [text[at : at + n] for n in resampling.ORDERS if at + n <= len(text)]
    bucket = lambda gram: int(resampling.ngram_buckets(np.frombuffer(gram, np.uint8), len(gram))[0])
    raw, target = Counter(), Counter()
    encoded = [(t or "").encode() for t in texts]
    for i, text in enumerate(encoded):
        found = [bucket(g) for at in range(len(text)) for g in grams(text, at)]
        raw.update(found)
        target.update(found if i in learnt else [])
    ratio = lambda b: np.log((target[b] + resampling.PRIOR) / (raw[b] * target.total() / raw.total() + resampling.PRIOR))
    for row in rows:
        each = [sum(ratio(bucket(g)) for g in grams(encoded[row.doc_id], at)) for at in range(len(encoded[row.doc_id]))]
        passages = [sum(each[at : at + resampling.PASSAGE]) for at in range(max(1, len(each) - resampling.PASSAGE + 1))]
        assert row.log_weight == pytest.approx(min(passages), abs=1e-9)
    noise = [r.score - r.log_weight for r in rows]
    assert 0.3 < np.mean(noise) < 0.9 and 0.9 < np.std(noise) < 1.7  # Gumbel noise has 0.58 and 1.28
    assert {r.doc_id for r in rows if r.kept} == {r.doc_id for r in sorted(rows, key=lambda r: -r.score)[: round(0.4 * len(rows))]}


def test_stages_leave_other_columns_alone(spark):
    # Made-up documents and address; the other columns have the names of those that the stages add.
    names = ["kept", "spans", "_key", "n_words", "_id", "score", "print", "a.b", "_others"]
    texts = [f"{PROSE.format(i)} {' '.join(f'w{i}x{k}' for k in range(60))} write to me{i}@mail.org" for i in range(30)] + [None, ""]
    rows = [(i, text, "host", "en", *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"`{name}` string" for name in names)
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for stage in (quality_rules.clean, lambda d: resampling.draw(d, labels), simhash.keep_one, personal_data.redact):
            result = stage(docs)
            assert result.columns == docs.columns
            found = result.collect()
            assert len(found) >= (25 if docs.count() else 0)
            assert all(tuple(r)[2:] == rows[r.doc_id][2:] for r in found)


def test_resampling_rejects_insults_in_well_written_text(spark):
    # Made-up insults.
    texts = [PROSE.format(i) for i in range(200)] + [f"You are a pathetic clown and a worthless moron, number {i} of all idiots" for i in range(60)]
    labels = spark.createDataFrame([(i, 1, int(i >= 200)) for i in range(0, 260, 2)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in resampling.resample(frame(spark, texts), labels).where("kept").collect()} == set(range(200))


def test_resampling_rejects_a_bad_passage_in_a_long_text(spark):
    # Made-up insults.
    long = [" ".join(PROSE.format(i * k) for k in range(1, 31)) for i in range(300)]
    texts = [f"{t[:1500]} you pathetic worthless clown {t[1500:]}" if i % 5 == 0 else t for i, t in enumerate(long)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in resampling.resample(frame(spark, texts), labels).where("kept").collect()} == {i for i in range(300) if i % 5}


def test_kth_largest_with_ties(spark):
    values = [3.0, 1.0, 1.0, 2.5, 2.5, 2.5, -7.0, 1e9]
    scores = spark.createDataFrame([(v,) for v in values], "x double")
    assert [resampling.kth_largest(scores, "x", k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_codewords_meet_within_one_bit():
    segments = np.arange(1 << 16)
    nearest, close = simhash.nearest_codeword(segments), simhash.close_codewords(segments)
    for bit in range(16):
        assert (close == nearest[segments ^ (1 << bit)][:, None]).any(axis=1).all()
    assert (close == nearest[:, None]).any(axis=1).all()


def test_close_fingerprints_are_all_found_once(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 60, dtype=np.int64)
    near = [int(b) ^ int(sum(1 << int(k) for k in draw.choice(63, n, replace=False))) for b in base for n in (1, 2, 3, 4)]
    prints = sorted({*map(int, base), *near, 0, -1, -2})
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = Counter(tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long")).collect())
    assert got == Counter(want)


def test_fingerprint_keys_stay_off_the_driver(spark):
    pairs = simhash.close_pairs(spark.range(1000).select(F.col("id").alias("print")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_copies_are_dropped_without_a_broadcast(spark):
    docs = frame(spark, [PROSE.format(i) for i in range(20)])
    for result in (simhash.near_duplicates(docs), simhash.keep_one(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert plan.count("Exchange hashpartitioning(_key") == 2  # each side of the last join once


def test_near_copies_leave_one(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = frame(spark, [long, long, long + " end", "another text entirely, with words of its own", None, ""])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == 0 and groups[3] == 3 and groups[4] == groups[5] == 4
    assert {r.doc_id for r in simhash.keep_one(docs.union(docs)).collect()} == {i for i, c in groups.items() if i == c}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 16))
    x = np.concatenate([centres, centres + 0.05 * draw.standard_normal((30, 16)), centres[:3]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == [int(np.flatnonzero(n)[0]) for n in near]
    assert [got[100 + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1] and got[106].component_id == 105


def test_personal_data(spark):
    # Invented people, numbers and addresses.
    texts = [f"note {w} from my customer number {x}, thanks" for w, x in zip("abcdefg", ["4041894974608795", "a1.b@mail.com", "10.20.30.40", "x7@mail.org", "c9@mail.net", "b8@web.de", "QX-77-1234"])]
    texts += [None, "", "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 +1 (988) 555-2485", "4041894974608796", "é 4041 8949 7460 8795"]
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert [s[0][0] for i, s in spans.items() if i < 7] == ["card", "email", "ip", "email", "email", "email", "context"]
    assert spans[7] == spans[8] == spans[10] == [] and spans[11] == [("card", 2, 21)]
    assert [texts[9][a:b] for _, a, b in spans[9]] == ["a@b.c", "_d@e.f", "1.2.3.4", "5.6.7.8", "+1 (988) 555-2485"]
    clean = {r.doc_id: r.text for r in personal_data.redact(frame(spark, texts)).collect()}
    assert clean[1] == "note b from my customer number <email>, thanks" and clean[11] == "é <card>" and clean[7] is None


def test_all_known_forms_reveal_identifiers(spark):
    # Invented people, numbers and addresses.
    known = ["anna.lind@mail.org", "+15551234567", "4041 8949 7460 8795", "+1 (988) 555-2485", "bo@web.de"]
    texts = [f"Please note my member code {x} for later" for x in [*known, "QX-77-1234"]]
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert spans[5] == [("context", 27, 37)] and all(len(spans[i]) == 1 for i in range(5))


def test_numbers_before_an_identifier_are_part_of_its_context(spark):
    # Invented people, numbers and addresses.
    known = [f"p{c}@mail.org" for c in "abcde"]
    texts = [f"our customer 2024-05-0{i + 1} number {x}" for i, x in enumerate([*known, "QX-77-1234"])]
    texts += [f"see invoice A1234{i}, {x}" for i, x in enumerate([*known, "B98765"])] + ["97.51.17.173 ueadoos 4041894974608795"]
    docs = frame(spark, texts)
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[5] == ["QX-77-1234"] and spans[11] == ["B98765"] and all(spans[i] == [known[i % 6]] for i in range(11) if i != 5)
    text = F.col("text")
    found = personal_data.candidates(docs.select(F.col("doc_id").alias("_id"), F.xxhash64(text).alias("_key"), text.alias("_text")))
    assert found.where("_id = 12 AND seed").select("name", "pattern").collect() == [("4041894974608795", "0 ueadoos")]


def test_context_finds_planted_identifiers_and_little_else(spark):
    # Invented numbers and addresses. Two phrases introduce personal data, mostly of known forms; the other two introduce harmless numbers.
    code = lambda i: f"QX-{i:03d}-{'z' * (i % 5 * 40)}{7 * i}"
    texts, planted = [], {}
    for i in range(400):
        known = f"p{i}@mail.org" if i % 2 else f"10.0.{i % 200}.{i // 2}"
        secret = code(i // 4 * 4)
        kind = i % 10
        phrase, word = [
            ("the member code", known), ("the member code", known), ("the member code", known), ("the member code", known), ("his private login", known),
            ("his private login", known), ("the member code", secret), ("his private login", secret), ("in order number", f"A{i}5550"), ("on page range", f"{i}-10{i}"),
        ][kind]
        texts.append(f"Line {'abcdefghij'[kind]} says {phrase} {word} and goes on")
        if kind in (6, 7):
            planted[i] = word
    found = personal_data.find_personal_data(frame(spark, texts)).select("doc_id", F.explode("spans").alias("s")).where("s.kind = 'context'")
    hits = {(r.doc_id, texts[r.doc_id][r.s.start : r.s.end]) for r in found.collect()}
    right = len(hits & set(planted.items()))
    assert right >= 0.95 * len(planted)  # recall
    assert right >= 0.95 * len(hits)  # precision


def test_long_words_are_searched_whole(spark):
    # Made-up text: long runs without a space, with and without digits.
    texts = ["(a" * 200_000, "x" * 300_000, "\"key\":\"value\"," * 20_000, "our long code " + "ab-" * 5000 + "7"]
    rows = frame(spark, texts).select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), F.col("text").alias("_text"))
    assert personal_data.candidates(rows).select("_id", "start", "end").collect() == []
    rows = rows.withColumn("_text", F.concat(F.lit("our long code 7"), "_text"))
    found = {r._id: (r.start, r.end) for r in personal_data.candidates(rows).collect()}
    assert found[1] == (14, 14 + 300_001) and set(found) == {0, 1, 2}


def test_secrets(spark):
    # Invented credentials.
    texts = [None, "", "Password = 'abcdef123456' token: short", "AKIA" + "Q" * 16 + " AKIAQ", "0123456789abcdef0 deadbeef", "-----BEGIN RSA PRIVATE KEY-----", "API_KEY=" + "x" * 12, "pass"]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert spans == {0: [], 1: [], 2: [("assign", 0, 24)], 3: [("access", 0, 20)], 4: [("hex", 0, 17)], 5: [("private_key", 0, 31)], 6: [("assign", 0, 20)], 7: []}


@pytest.mark.parametrize("rule", secrets.BASE_RULES + secrets.FORMAT_RULES, ids=lambda r: r.name)
def test_trigram_conditions_hold_for_what_patterns_match(rule):
    samples = ["api-key apikey='a1b2c3d4e5f6'", "passwd:zzzzzzzzzzzz", "AKIA" + "A" * 14, "f" * 16, "-----BEGIN PRIVATE KEY-----", "ghp_" + "a" * 36, "xoxb-1234567890", "eyJabcdefgh.eyJabcdefgh.abcdefgh", "ftp://me:secret@host"]
    condition = secrets.trigram_condition(rule.pattern)
    assert bool(condition) == (rule.name != "hex")
    for text in filter(re.compile(rule.pattern, rule.flags).search, samples):
        assert all(any(all(t in text.lower() for t in all_of) for all_of in any_of) for any_of in condition)


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
