"""Each operator against a plain version of what it computes, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from inkstream.llm import attention, decontamination, packing, quality, repeats, sanitising, scoring, sharding, simhash, token_counts, warc
from inkstream.llm.tokens import encode, encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, words=12):
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "né", "sul", "ke"]) for _ in range(rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(6, 20))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[2].replace("ta", "ri", 1), None, "", " \n ", "one", "ab " * 400, "x" * 5000, texts[3][:150] + texts[4][50:400]]
    return [(i, t, "en", "s", len(t or ''), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_a_search_of_every_window(docs, rows, empty):
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            gone[i : i + 100] |= window in seen
            seen.add(window)
        expected[doc] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert repeats.remove_repeats(docs.union(docs)).where("n_removed > 0").count() == 2 * sum(n > 0 for _, n, _ in expected.values())
    assert repeats.remove_repeats(empty).count() == 0


def test_merged_transforms_give_the_repeated_intervals():
    rng = random.Random(1)
    for _ in range(50):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(6)]
        built = [repeats.transform(texts[:3]), repeats.transform(texts[3:])]
        suffix, _ = repeats.merge([letters for letters, _, _ in built], [depth for _, _, depth in built], 4)
        counts = Counter(t[i : i + 4] for t in texts for i in range(len(t) - 3))
        assert len(suffix) == sum(n for n in counts.values() if n > 1)


def test_shards_are_full_and_growth_moves_little(spark, empty):
    keys = spark.range(4000).select("id", F.lit("x").alias("shard"))
    found = sharding.assign_shards(keys, "id", 7, part_rows=100).toPandas()
    assert sorted(found.groupby("shard").size())[0] >= 571 and found.groupby("shard").size().max() <= 572
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    small, large = (sharding.assign_shards(keys, "id", n, slack=0.25).toPandas().set_index("id").shard for n in (7, 8))
    assert small.value_counts().max() <= math.ceil(4000 * 1.25 / 7) and (small != large).mean() < 0.35
    same = spark.range(100).select(F.lit(None).cast("long").alias("id"))
    assert sharding.assign_shards(same, "id", 4).groupBy("shard").count().where("count = 25").count() == 4
    assert sharding.assign_shards(empty, "doc_id", 4).count() == 0


def test_token_counts_follow_random_edits():
    rng, words = random.Random(1), encoder(VOCABULARY)

    def count(text):
        return len(encode(words, text))

    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", "\n", "é", "1", "'s", ".", "\xa0", " x"]) for _ in range(rng.randint(0, 60)))
        pieces = token_counts.leaves(text, 4)
        chars, tokens = token_counts.tree([len(p) for p in pieces]), token_counts.tree([count(p) for p in pieces])
        for _ in range(4):
            a = rng.randint(0, len(text))
            b, new = rng.randint(a, min(len(text), a + 12)), rng.choice(["", " ", "a b", "\n"])
            expected = text[:a] + new + text[b:]
            text, _ = token_counts.edit(text, chars, tokens, a, b, new, count)
            assert (text, chars[1], tokens[1]) == (expected, len(expected), count(expected))


def test_edits_of_documents(docs, rows):
    edits = F.array(F.struct(F.lit(3).alias("start"), F.lit(9).alias("end"), F.lit("new").alias("text")), F.lit(None))
    found = token_counts.apply_edits(token_counts.build_trees(docs.withColumn("edits", edits), VOCABULARY), VOCABULARY)
    for r in found.collect():
        text = rows[r.doc_id][1] or ""
        assert r.text == text[:3] + "new" + text[9:] and r.tokens[1] == len(encode(encoder(VOCABULARY), r.text)) and r["size"] == "clash"


def test_attention_gradients_and_coverage():
    rng = np.random.default_rng(0)
    ids = 3 * attention.INNER
    w = {k: v.astype(float) + rng.normal(size=v.shape) * 0.1 for k, v in attention.start_weights(np.ones(ids, bool), 6).items()}
    seen, goal = rng.integers(0, ids, (2, 3, attention.WINDOW))

    def log_p(targets):
        h = attention.hidden(w, seen)[0]
        return attention.predicted(w, h.reshape(-1, 6), targets)[0]

    assert sum(np.exp(log_p(np.full(goal.size, i))) for i in range(ids)) == pytest.approx(np.ones(goal.size))
    for name, g in attention.gradients(w, seen, goal, np.ones(seen.shape)).items():
        at = tuple(rng.integers(0, n) for n in w[name].shape) if name != "embed" else (seen[0, 3], 2)
        w[name][at] += 1e-5
        high = -log_p(goal.ravel()).mean()
        w[name][at] -= 2e-5
        assert (high + log_p(goal.ravel()).mean()) / 2e-5 == pytest.approx(g[at], abs=1e-5)
        w[name][at] += 1e-5
    _, _, weight, place = attention.windows(np.arange(200), np.array([0, 1, 1, 130, 200]), 11)
    assert sorted(place[weight > 0]) == list(range(200))


def test_scores_beat_word_counts_on_held_out_texts(docs, rows):
    found = scoring.score_documents(docs, F.col("doc_id") % 3 != 1, VOCABULARY, common=0.01).toPandas().set_index("doc_id")
    words = {i: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) + [None] for i, t, *_ in rows}
    counts = Counter(w for i, some in words.items() if i % 3 != 1 for w in some)
    total = sum(counts.values())
    for i, some in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in some)
        assert found.base_score[i] == pytest.approx(base) and found.n_known[i] == sum(w in counts for w in some)
    held_out = found[found.index % 3 == 1]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_quoted_and_edited_items_are_found(spark, docs, rows, empty):
    words = rows[5][1].split()
    edited = " ".join("other" if i % 8 == 5 else f"({w})," for i, w in enumerate(words[:40]))
    items = spark.createDataFrame([(1, " ".join(words[10:40])), (2, edited), (3, "never said in any document at all"), (4, None), (5, "one")], "item_id long, text string")
    found = decontamination.quoted_items(docs, items, words_at_once=20)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(5, 1), (5, 2)}
    assert decontamination.keep_clean(docs, items).count() == len(rows) - 1
    assert decontamination.keep_clean(docs, items.limit(0)).count() == len(rows) and decontamination.quoted_items(empty, items).count() == 0


def test_fingerprints_and_components(docs, rows, empty):
    def fingerprint(text):
        words = [w.encode() for w in WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))]
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for _, text, *_ in rows]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(zip(prints, label)))
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(label)
    assert simhash.near_duplicates(empty).count() == 0


def test_personal_data_and_a_name_that_reveals_it(spark, empty):
    rng = random.Random(4)
    texts = [f"{sentence(rng)} Zorvane wrote to joé.z@mail.example.com {sentence(rng)}" for _ in range(8)]
    texts += [sentence(rng, 200) for _ in range(20)] + ["call +1 (555) 010-9999 or 10.0.0.256 10.0.0.25, card 4539 1488 0343 6467", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "clash") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in sanitising.find_personal_data(docs).collect()}
    assert ("email", ".z@mail.example.com") in found[0] and ("term", "Zorvane") in found[0]
    assert found[28] == [("ip", "10.0.0.25"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")] and found[29] == found[30] == []
    clean = {r.doc_id: r for r in sanitising.find_personal_data(docs, sanitise=True).collect()}
    assert "Zorvane" not in clean[0].text and "[EMAIL]" in clean[0].text and clean[0].n_chars == len(clean[0].text) and clean[29].text is None
    assert sanitising.find_personal_data(empty).count() == 0


def test_packing_loses_no_token(docs, rows, empty):
    pieces = packing.pack(docs.coalesce(1), VOCABULARY, size=512, stream_tokens=6000).toPandas()
    for doc, group in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(group.ids) == np.array([*encode(encoder(VOCABULARY), rows[doc][1]), 1], "<u4").tobytes()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert set(pieces.doc_id) == {r[0] for r in rows} and sizes.max() <= 512 and sizes.sum() / (512 * len(sizes)) > 0.85
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_best_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 5, 12))])
        costs = rng.integers(0, 6, 13)
        best = {0: 0}
        for i in range(1, 13):
            best[i] = min(best[j] + 9 - (places[i] - places[j]) + costs[i] for j in range(i) if places[i] - places[j] <= 9)
        cuts = packing.best_cuts(places, costs, 9)
        assert best[12] == sum(9 - (places[b] - places[a]) + costs[b] for a, b in zip(cuts, cuts[1:]))


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é WARC/1.1\r\n\r\n</p>" * 90
    rows = [(1, "u\r\nX: 1", page), (2, None, page), (3, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(warc.page_records(pages)), str(tmp_path / "a"), records_per_file=2)
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.refers_to} == {1: ("revisit", 3), 2: ("revisit", 3)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].payload == (None if i in (1, 2) else html or "")


def test_quality_counts_and_verdicts(spark, docs, rows, empty):
    found = {r.doc_id: r for r in quality.rate_documents(docs).collect()}
    for doc, text, *_ in rows:
        words, text = WORD.findall(text or ""), text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert [found[doc][c] for c in quality.COUNTS] == [len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated)]
    junk = spark.createDataFrame([(99, " ".join(f"q{i}#%zx|" for i in range(90)), "en", "s", 0, "")], SCHEMA)
    kept = {r.doc_id for r in quality.keep_good(docs.union(junk)).collect()}
    assert 99 not in kept and len(kept & set(range(40))) >= 36 and not kept & {44, 45, 46, 47, 48}
    assert quality.rate_documents(empty).count() == 0


def test_a_text_copied_often_does_not_narrow_the_band(spark):
    rng = random.Random(8)
    texts = [" ".join(sentence(rng) for _ in range(12)) for _ in range(40)]
    copies = [texts[0]] * 40 + [texts[0].replace(" ", f" {sentence(rng, 1)} ", 1) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "de", "s", 0, "") for i, t in enumerate(texts + copies)], SCHEMA)
    kept = {r.doc_id for r in quality.rate_documents(docs).where("kept").collect()}
    assert len(kept & set(range(40))) >= 36 and kept >= set(range(40, 120))
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


def test_different_texts_that_quote_one_passage_all_count_in_the_models(spark):
    rng = random.Random(12)
    passage = sentence(rng, 400)
    texts = [f"{passage} {sentence(rng, 12)}" for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "de", "s", 0, "") for i, t in enumerate(texts + texts[:5])], SCHEMA)
    assert sorted(r.text for r in quality.distinct_texts(docs).collect()) == sorted(texts)


def test_copies_neither_hide_nor_make_a_revealing_name(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(6)

    def mail(name):
        return f"{sentence(rng, 30)} {name} wrote to {name[:3]}@mail.example.com {sentence(rng, 30)}"

    many, one = [mail("Zorvane") for _ in range(10)], mail("Quistel").split(" ")
    edited = [" ".join([*one[:i], f"new{i}", *one[i + 1 :]]) for i in range(len(one)) if not 28 < i < 36]
    texts = many + [many[0]] * 100 + edited + [sentence(rng, 200) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "") for i, t in enumerate(texts)], SCHEMA)
    clean = [r.text for r in sanitising.find_personal_data(docs, sanitise=True).collect()]
    assert not any("Zorvane" in text for text in clean) and sum("Quistel" in text for text in clean) == len(edited)


def test_scrambled_letters_fail_in_every_script(spark):
    # Texts are made up for the test; the last five have their letters shuffled within each word on purpose.
    rng = random.Random(9)
    for syllables in (["при", "вет", "мо", "ло", "ко", "стра"], ["κα", "λη", "μέρα", "σπί", "τι", "νε"], ["学习", "今天", "我们", "中国", "朋友", "高兴"]):
        texts = [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(300)) for _ in range(45)]
        texts[40:] = [" ".join("".join(rng.sample(word, len(word))) for word in text.split()) for text in texts[40:]]
        docs = spark.createDataFrame([(i, t, "xx", "s", 0, "") for i, t in enumerate(texts)], SCHEMA)
        kept = {r.doc_id for r in quality.keep_good(docs).collect()}
        assert len(kept & set(range(40))) >= 36 and not kept & set(range(40, 45))


def test_attention_trains_on_every_window_and_its_share_follows_the_texts(spark):
    rng = random.Random(2)
    ids = [sentence(rng, 300) for _ in range(6)]
    batch = pa.RecordBatch.from_arrays([pa.array(ids)], ["text"])
    trained = sum(weight.sum() for _, _, weight in scoring.all_windows(iter([batch]), VOCABULARY))
    assert trained == sum(len(some) for _, _, _, some, _ in scoring.encoded(batch.column(0), VOCABULARY))
    # Each word follows from the one before, which word counts cannot see.
    cycle = ["tari", "mo", "sulke", "ri", "keta", "mori", "sul", "tamo", "ke", "risul", "ta", "kemo"] * 20
    texts = [(i, " ".join(cycle[i % 12 : i % 12 + 200 + i % 7])) for i in range(300)]
    found = scoring.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 != 1, VOCABULARY).where("doc_id % 5 = 1").toPandas()
    assert (found.score.sum() - found.base_score.sum()) / found.n_tokens.sum() > 0.5
