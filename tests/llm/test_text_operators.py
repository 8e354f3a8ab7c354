"""Operators that judge, fingerprint, count or pack texts, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kennel.llm import fingerprints, packing, quality, text_rules, token_counts, tokens, toxicity, url_rules
from kennel.llm.corpus import saved

WORDS = [f"word{k}" for k in range(300)]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_toxicity_learns_a_pair_that_single_terms_do_not_show(spark):
    # Made up: two words are harmless alone and toxic together.
    rng = random.Random(1)
    rows = [(rng.sample(WORDS, 5) + ["grumpf"] * a + ["zorks"] * b, a * b) for a in (0, 1) for b in (0, 1) for _ in range(300)]
    rows = spark.createDataFrame([(i, " ".join(w), y) for i, (w, y) in enumerate(rows)], "doc_id long, text string, y int")
    machine = toxicity.train(rows, rows.select("doc_id", "y"), "y")
    score = lambda text: machine.score(toxicity.hashed_terms(text))
    assert score("grumpf zorks") > 0.7 > 0.5 > max(score("grumpf"), score("zorks"), score(""))


def test_scores_of_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(1, 1), (5, 0), (8, 0), (None, 1)], "doc_id long, y int")
    machine, network = toxicity.train(odd, labels, "y"), quality.train(odd, labels, "y")
    for scored, name in ((toxicity.with_toxicity(odd, machine), "toxicity"), (quality.with_quality(odd, network), "quality")):
        values = [r[name] for r in scored.collect()]
        assert len(values) == odd.count() and all(0 <= v <= 1 for v in values)
    assert quality.train(empty, labels, "y") is None
    assert toxicity.with_toxicity(empty, toxicity.train(empty, labels, "y")).count() == 0


def test_quality_learns_without_negative_labels():
    rng = random.Random(2)
    good = lambda: " ".join(rng.sample(WORDS, 60))
    poor = lambda: " ".join(w.upper() + "!!" for w in rng.sample(WORDS, 60))
    rows = lambda texts: np.array([quality.shape_features(t) for t in texts])
    positive, unlabelled = rows(good() for _ in range(300)), rows((good if k % 4 else poor)() for k in range(600))
    prior = quality.class_prior(positive, unlabelled)
    assert abs(prior - 0.75) < 0.1
    network = quality.fit(positive, unlabelled, prior)
    assert network.score(rows([good()]))[0] > 0.3 > network.score(rows([poor()]))[0]


def test_text_counts(spark, odd, empty):
    text = "a b c\na b c\n \nx # & y\na b c"
    row = text_rules.judge(text_rules.measure(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string"))).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 13, 2, 2, 9)
    assert row.base_failed and not row.kept
    assert text_rules.judge(text_rules.measure(odd)).count() == odd.count()
    assert text_rules.judge(text_rules.measure(empty)).count() == 0


def test_fingerprints_share_anchors_of_a_common_passage(spark, odd, empty):
    rng = random.Random(3)
    a, b = ([rng.choice(WORDS) for _ in range(200)] for _ in range(2))
    rows = [(0, " ".join(a)), (1, " ".join(b[:40] + a[:160])), (2, " ".join(b))]
    found = fingerprints.with_anchors(spark.createDataFrame(rows, "id long, text string")).orderBy("id").collect()
    anchors = [{x["hash"] for x in r.anchors} for r in found]
    assert len(anchors[0] & anchors[1]) > 0.7 * len(anchors[0]) and len(anchors[0] & anchors[2]) < 5
    assert fingerprints.with_anchors(odd).count() == odd.count()
    assert fingerprints.with_anchors(empty).count() == 0


def test_fingerprints_find_a_short_passage_in_long_texts(spark, scratch):
    rng = random.Random(4)
    a, b = ([f"w{rng.randrange(10 ** 6)}" for _ in range(5000)] for _ in range(2))
    b[3000:3060] = a[1000:1060]
    rows = [(1, " ".join(a), "en", "a"), (2, " ".join(b), "en", "a"), (3, None, "en", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}
    places = [{r.fingerprint[k + 8:k + 16]: int(r.fingerprint[k:k + 8], 16) for k in range(0, len(r.fingerprint), 16)}
              for r in (got[1], got[2])]
    common = places[0].keys() & places[1].keys()
    shared = [places[0][h] for h in common if places[1][h] - places[0][h] == 2000]
    assert len(shared) > 15 and all(1000 <= place < 1060 for place in shared)
    assert got[2].near_next == len(common) / len(places[0].keys() | places[1].keys())
    assert got[3].fingerprint == "" and got[3].near_next == 0


def test_edited_texts_take_the_beginning_of_the_next_document(spark, scratch):
    rng = random.Random(6)
    texts = {k: "".join(rng.choice("ab é🐾\n") for _ in range(rng.randrange(40))) for k in rng.sample(range(500), 60)} | {501: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    ids = sorted(texts, reverse=True)
    want = {}
    for doc, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[doc] or "", texts[following] or ""
        cut = len(text) // 3
        want[doc] = (len(text), hashlib.sha256((text[:len(text) - cut] + other[:cut]).encode()).hexdigest())
    got = fingerprints.document_fingerprints(spark, scratch).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(want)


def test_url_rules_take_the_longest_fit(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "a.example.org", "/")]
    urls = ["http://Example.ORG/es/1?x", "http://www.example.org/en/", "https://a.example.org/es/", "http://b.a.example.org/z",
            "http://myexample.org/es/", "http://example.org", "ftp", None, "http://xorg/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = ["example.org/es/", "org/", "example.org/es/", "a.example.org/", "org/", None, None, None, None]
    for size in (50_000, 2):
        got = {r.page_id: r.rule for r in url_rules.judge(pages, rules, range_pages=size).collect()}
        assert [got[k] for k in range(len(urls))] == want


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(8)
    hosts = [".".join(rng.choice("abC") for _ in range(rng.randrange(1, 4))) for _ in range(30)]
    urls = [f"{rng.choice(('http', ''))}://{rng.choice(hosts)}{rng.choice(('', '/', '/a', '/a/b?c', '#x', '?/a'))}" for _ in range(400)]
    rules = [(rng.choice(("allow", "block")), host, path) for host in {h.lower() for h in hosts[:12]} for path in ("/", "/a", "/a/b")]

    def by_hand(url):
        rest = url[url.index("://") + 3:]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules, range_pages=50).collect()}
    assert got == {k: by_hand(u) for k, u in enumerate(urls)}


def test_url_rules_on_odd_and_empty_tables(odd, empty):
    # The texts stand for URLs here; columns named as the operator's own ones stay.
    clashing = odd.withColumns({"range": F.lit(3), "key": F.lit(4)})
    got = url_rules.judge(clashing, url_rules.RULES, "text", range_pages=3).collect()
    assert len(got) == odd.count() and {(r.host, r.verdict, r.range, r.key) for r in got} == {("", "allow", 3, 4)}
    assert url_rules.judge(empty, url_rules.RULES, "text").count() == 0


def test_word_lookups_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(tokens, "TOGETHER", 20)
    texts = ["It's one, two; ONE two.", None, "", " \n", "Été ŉ a\tb", "日本 one", "<|endoftext|> one", "a\x0bb\xa0c", "one " * 30]
    encoder = tokens.WordEncoder(tokenizer())
    assert list(encoder.encode(texts)) == [encoder.whole(t or "").tobytes() for t in texts]
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_packing_covers_every_token_once(odd, empty):
    pieces = saved(packing.token_pieces(odd, tokenizer()), "test-pieces")
    rows = packing.pack(pieces, block_pieces=5).collect()
    assert len(rows) == pieces.count()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    blank = next(r for r in rows if r.doc_id == 3)
    assert (blank.length, blank.ids_crc32) == (1, zlib.crc32(b"\x01\0\0\0"))
    assert packing.pack(packing.token_pieces(empty, tokenizer())).count() == 0


def test_emptiest_sequences_of_all_blocks_are_merged(spark):
    # Ten pieces fill a sequence, so blocks of other sizes leave part-filled ones.
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("length"), F.lit("x").alias("block"))
    got = packing.pack(rows, capacity=100, block_pieces=130)
    assert got.columns == ["doc_id", "length", "block", "sequence_id", "offset"]
    found = got.groupBy("sequence_id").agg(F.sort_array(F.collect_list("offset")).alias("places")).collect()
    assert [r.places for r in found] == [list(range(0, 100, 10))] * 100


def test_token_totals_follow_changes_and_repeated_commits(spark, odd, scratch):
    docs = saved(token_counts.with_tokens(odd, tokenizer()), "test-tokens")
    old, new = docs.where("doc_id = 1"), docs.where("doc_id = 1").withColumn("tokens", F.lit(100).cast("long"))
    token_counts.commit(token_counts.signed_changes(docs), scratch, 1)
    for _ in range(2):
        token_counts.commit(token_counts.signed_changes(deleted=docs.where("source = 'b'"), revised=(old, new)), scratch, 2)
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, scratch).collect()}
    assert got["a", "en"] == (2, 100) and not any(source == "b" for source, _ in got)
    token_counts.commit(token_counts.signed_changes(docs.limit(0)), scratch, 2)
    assert sum(r.documents for r in token_counts.totals(spark, scratch).collect()) == docs.count()


def test_token_totals_of_several_deliveries_count_every_document_once(spark, scratch, monkeypatch):
    rows = [(k, f"some words of text {k}", "en" if k % 3 else None, f"s{k % 2}") for k in range(60)] + [(None, None, "de", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    commit, sent = token_counts.commit, []

    def noted(changes, path, batch):
        sent.append((batch, changes.where("sign < 0").count()))
        commit(changes, path, batch)

    monkeypatch.setattr(token_counts, "commit", noted)
    got = token_counts.document_token_totals(spark, scratch).collect()
    want = token_counts.with_tokens(docs, tokenizer()).groupBy(*token_counts.GROUP).agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("tokens")).collect()
    assert set(map(tuple, got)) == set(map(tuple, want)) and len(got) == len(want)
    assert [batch for batch, _ in sent] == [1, 2, 2, 3] and sent[1][1] > 0
