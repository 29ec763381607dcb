"""Corpus operators on small made-up texts, against plain versions of the same rules."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortlab.llm import exact_dedup, mixing, neighbours, packed_ids, packing, quality, span_dedup, token_counts, toxicity
from cohortlab.llm.tokens import Encoder, encoder, tokenizer_path
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# `keep_id` and `shard` also name columns that the operators add or use.
SCHEMA = "doc_id bigint, text string, lang string, source string, keep_id string, shard int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 200]))) for _ in range(60)]
    edited = texts[1].split(" ") if len(texts[1]) > 300 else max(texts, key=len).split(" ")
    texts += [" ".join(edited[:-1] + [w]) for w in words[:12]] + [texts[0]] * 30 + ["  ", "", None, "\t", "One Ünï  cødé\n", "x" * 5000, " ".join(words * 12)]
    return [(i, t, "en", rng.choice(["a", "a", "b", None]), "x", 0) for i, t in enumerate(texts)] + [(3, texts[3], None, "b", None, None)] * 2 + [(5, "same id, other text", "en", "a", "x", 1), (None, texts[0], "en", "b", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts_keep_the_smallest_id(docs, rows, nothing):
    same = {}
    for r in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or ""), []).append(r[0])
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows) and got[0].row.keep_id in ("x", None)
    for r in got:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r.row.text or "")
        assert (r.keep_id, r.group_size) == (min(i for i in same[text] if i is not None), len(same[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256: 1 for r in got})
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_packed_ids_round_trip_and_random_access(spark, docs, rows, nothing, scratch_dir):
    enc = encoder(tokenizer_path())
    packed_ids.write_packed(docs, f"{scratch_dir}/p", tokenizer_path(), block_ids=300)
    got = packed_ids.read_packed(spark, f"{scratch_dir}/p").orderBy("start").collect()
    whole = {(r[0], enc.encode_whole(r[1] or "") + (1).to_bytes(4, "little")) for r in rows}
    assert {(r.doc_id, bytes(r.ids)) for r in got} == whole and len(got) == len(rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got[:-1]] == sorted(r[0] for r in rows if r[0] is not None) and got[-1].doc_id is None
    flat = np.frombuffer(b"".join(bytes(r.ids) for r in got), "<u4")
    assert packed_ids.read_ids(spark, f"{scratch_dir}/p", 250, 900).tolist() == flat[250:1150].tolist()
    packed_ids.write_packed(nothing, f"{scratch_dir}/none", tokenizer_path())
    assert packed_ids.read_packed(spark, f"{scratch_dir}/none").count() == 0


def test_checksums_are_those_of_the_tokenizers_ids(spark, scratch_dir):
    texts = {2**62 + 1: "One, two\nthree.", 2**62 + 2: None, 7: "Ünï " * 3_000, None: "no id"}
    packed_ids.write_packed(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1), scratch_dir + "/p", tokenizer_path())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want, start = [], 0
    for i in sorted(texts, key=lambda i: (i is None, i)):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in packed_ids.packed_checksums(spark, scratch_dir + "/p").orderBy("start").collect()] == want


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_any_width_unpacks_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101, dtype=np.uint64).astype("<u4")
    payload = packed_ids.pack(ids, bits)
    assert len(payload) == -(-101 * bits // 8)
    assert packed_ids.unpack(payload, bits, 37, 50).tolist() == ids[37:87].tolist()


@pytest.mark.parametrize("shares", [None, {"a": 1.0, "b": 3.0, None: 1.0}])
def test_packing_places_every_id_once(docs, rows, nothing, shares):
    pieces = packing.pack_sequences(docs, tokenizer_path(), shares, sequence_ids=64, window_sequences=4)
    got = pieces.collect()
    enc = encoder(tokenizer_path())
    assert sum(r.length for r in got) == sum(len(enc.encode_whole(r[1] or "")) // 4 + 1 for r in rows)
    lengths = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id] and len(r.ids) == 4 * r.length
        lengths[r.sequence_id] += r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths.values()) and max(lengths) == len(lengths) - 1
    first = Counter()
    for r in got:
        if r.sequence_id < 4:
            first[r.source] += r.length
    if shares:
        assert abs(first["b"] - 0.6 * 256) < 4
    assert packing.assembled(pieces).filter("length(ids) != 4 * n_tokens").count() == 0
    assert packing.pack_sequences(nothing, tokenizer_path()).count() == 0


def test_long_texts_are_packed_in_small_batches(spark, monkeypatch):
    docs = spark.range(0, 250, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("word "), 20_000).alias("text"))

    def watched(self, encode, schema, plain=type(docs).mapInPandas):
        def small(batches):
            for batch in batches:
                assert batch["text"].str.len().sum() < 4_000_000
                yield batch

        return plain(self, lambda batches: encode(small(batches)), schema)

    monkeypatch.setattr(type(docs), "mapInPandas", watched)
    pieces = packing.pack_sequences(docs, tokenizer_path())
    assert pieces.agg(F.sum("length"), F.sum(F.length("ids"))).first() == (250 * 20_001, 4 * 250 * 20_001)


def test_the_encoder_agrees_with_the_tokenizer():
    enc = encoder(tokenizer_path())
    for text in ["Don't  STOP,\tnow é é ß ﬁ İ Σ", "a\x1cb \x85", "<|endoftext|> x", "日本 語 42%", " ", "it's" * 40]:
        assert enc.encode(text) == enc.encode_whole(text)
    # Everything that some rule takes for white space, between words, signs and combining marks.
    for c in map(chr, [*range(0x21), 0x7F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000, 0xFEFF]):
        for text in (f"One{c}two, {c}{c}it's{c}4", f"e{c}\u0301a {c}\n.{c}."):
            assert enc.encode(text) == enc.encode_whole(text), hex(ord(c))


def test_mix_comes_near_its_targets(docs, rows, nothing):
    got = mixing.mix_sources(docs, block_words=8).collect()
    total = sum(r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    mix = mixing.mixed_rows(mixing.mix_sources(docs, block_words=8))
    assert mix.columns == docs.columns
    assert mix.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).head()[0] == sum(taken.values())
    assert mixing.mix_sources(nothing).count() == 0


def test_a_small_source_gets_its_words_beside_a_large_one(spark):
    size = F.when(F.col("id") < 60, 5).otherwise(20)
    source = F.when(F.col("id") < 60, "a").when(F.col("id") < 90_000, "b").otherwise("c")
    docs = spark.range(150_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), size).alias("text"), source.alias("source"))
    for r in mixing.mix_sources(docs).groupBy("row.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 64 + 0.001 * r.target


def test_apportionment_deals_seats_one_by_one(spark):
    rng = random.Random(2)
    for seats in (0, 1, 7, 50):
        votes = [rng.randint(0, 90) for _ in range(9)] + [1000]
        want = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))
            want[best] += 1
        parties = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)], "p int, v int, s int")
        assert [r.got for r in mixing.apportion(parties, [], ["p"], "v", "s", "got").orderBy("p").collect()] == want


def test_later_spans_go_and_first_ones_stay(spark, nothing):
    passage = "One little thing here. Another thing there. And a third one too."
    texts = [(1, f"Alpha begins. {passage} Alpha ends."), (2, f"Beta has its own start. {passage} Beta ends."), (3, None), (4, "Short. Text."), (4, "Short. Text.")]
    got = {r.doc_id: r for r in span_dedup.remove_repeated_spans(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert got[1].text == texts[0][1] and got[2].text == "Beta has its own start. Beta ends."
    assert (got[2].removed, got[2].source_docs) == ([1, 2, 3], [1]) and got[3].text is None and got[4].text == "Short. Text."
    assert span_dedup.remove_repeated_spans(nothing).count() == 0


@pytest.mark.parametrize("lengths", [(33, 8, 15), (50, 8), (8, 50), (45, 3, 3), (30, 20, 5, 4)])
def test_a_repeated_passage_goes_to_its_last_sentence(spark, lengths):
    passage = " ".join(" ".join(f"w{i}x{j}" for j in range(n)) + "." for i, n in enumerate(lengths))
    texts = [(1, f"Alpha begins. {passage} Alpha ends."), (2, f"Beta begins. {passage} Beta ends.")]
    got = {r.doc_id: r.text for r in span_dedup.remove_repeated_spans(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert got == {1: texts[0][1], 2: "Beta begins. Beta ends."}


def test_token_totals_follow_signed_batches(spark, docs, nothing, scratch_dir):
    counts = token_counts.count_tokens(docs, tokenizer_path(), "v1").persist()
    store = f"{scratch_dir}/ledger"
    assert token_counts.totals(spark, store).count() == 0
    for _ in range(2):  # the second is a repeated delivery
        token_counts.commit_batch(spark, store, "b1", token_counts.inserted(counts))
    some = counts.filter("source = 'a'")
    token_counts.commit_batch(spark, store, "b2", token_counts.revised(some, some.withColumn("tokens", F.col("tokens") + 1)))
    token_counts.commit_batch(spark, store, "b3", token_counts.deleted(counts.filter("source IS NULL")))
    got = token_counts.totals(spark, store).groupBy("source").agg(F.sum("tokens").alias("t"), F.sum("documents").alias("d"))
    want = counts.filter("source IS NOT NULL").groupBy("source").agg(F.sum(F.col("tokens") + (F.col("source") == "a").cast("int")).alias("t"), F.count("*").alias("d"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_scores_of_held_out_documents(spark, sf01):
    known = spark.read.parquet(f"{sf01}/labels.parquet").toPandas().set_index("doc_id")
    for job, label, least in ((quality.quality_scores, "quality", 0.93), (toxicity.toxicity_scores, "toxic", 0.9)):
        got = job(spark, sf01).toPandas()
        held = got[got.held_out & got.doc_id.isin(known.index)]
        assert got.score.between(0, 1).all() and (held.predicted.to_numpy() == known.loc[held.doc_id, label].to_numpy()).mean() >= least


def test_the_kernel_sees_through_inserted_characters():
    # Insults are the test's own examples of what the kernel compares.
    near = toxicity.Features(("idiot", "clown")).similar(["idiot", "i-d.i_o-t", "idxiot", "window", ""])
    assert near[0, 0] == pytest.approx(1) and near[1, 0] == pytest.approx(1)
    assert near[2, 0] > 5 * near[3, 0] and near[4].max() == 0


def test_every_insult_is_a_landmark():
    # Made-up words stand for insults: 30 common ones, and 20 forms of one stem that only a few texts have.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    plain, common, rare = [word() for _ in range(300)], [word() for _ in range(30)], ["zzyxw" + word()[:3] for _ in range(20)]
    texts = [" ".join(rng.choices(plain, k=30)) for _ in range(1000)]
    toxic = [" ".join(rng.choices(plain, k=30) + rng.sample(common, 8)) for _ in range(100)]
    toxic += [" ".join(rng.choices(plain, k=30) + [rare[(i + j) % 20] for j in range(4)]) for i in range(20)]
    sample = pd.DataFrame({"text": texts + toxic, "label": [0] * len(texts) + [1] * len(toxic)})
    found = set(toxicity._landmarks(sample))
    assert found >= {*common, *rare} and len(found) <= 53  # chance may add a few


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(150, 6)), np.ones((40, 6))])
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6), (904, [1.0]), (7, [float(v) for v in x[7]])]
    table = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5, block_rows=16).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(x), 10):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        want += [(q, k + 1, int(i)) for k, i in enumerate(np.lexsort((np.arange(len(x)), d))[:5])]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == want
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_western_letters_are_encoded_without_the_normaliser():
    fresh = Encoder(tokenizer_path())
    letters = "".join(c for c in map(chr, range(192, 256)) if c.isalpha())
    texts = [f"Déjà-vu, GRÖSSE {letters} x{letters[::-1]}9 señor's ÀÉ!", *letters]
    whole = [fresh.encode_whole(t) for t in texts]
    fresh.normalizer = None
    assert [fresh.encode(t) for t in texts] == whole
