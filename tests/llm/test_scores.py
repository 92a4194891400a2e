"""Rules, learned scores, languages and packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from revtide.llm import boosting, language_id, packing, quality_classifier, queries, toxicity, url_filter
from tests.llm.texts import SCHEMA, documents


def _accuracy(scores, labels, label):
    known = scores.where("held_out").join(labels.groupBy("doc_id").agg(F.max(label).alias("y")), "doc_id").where("y is not null").collect()
    return sum(r.predicted == r.y for r in known) / len(known)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert _accuracy(queries.toxic_documents(spark, folder), labels, "toxic") > 0.9
    assert _accuracy(queries.document_quality(spark, folder), labels, "quality") > 0.95
    found = queries.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_scores_of_odd_rows(spark):
    """Without labels, or without texts, scores are still defined."""
    docs, none = documents(spark), spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    everyone = F.lit(True)
    model = quality_classifier.fit(docs, labels, "toxic", everyone)
    assert {r.score for r in quality_classifier.score(docs, model).collect()} == {0.5}
    letters = toxicity.letter_model(docs)
    got = toxicity.score(docs, letters, toxicity.fit(docs, labels, "toxic", everyone, letters)).collect()
    assert len(got) == docs.count() and all(r.score == 0.5 and r.restored is not None for r in got)
    found = language_id.predict(docs, language_id.fit(docs, everyone)).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert {r.lang_pred for r in language_id.predict(docs, language_id.fit(none, everyone)).collect()} == {"und"}
    assert toxicity.score(none, letters, toxicity.fit(none, labels, "toxic", everyone, letters)).count() == 0


def test_disguised_words_are_restored(spark):
    """The disguised spellings are made up for the test."""
    plain = spark.createDataFrame([(1, "the donkey ate the green carrot and another carrot near the donkey " * 20)], "doc_id long, text string")
    import pyarrow as pa

    decode = toxicity.decoder(toxicity.letter_model(plain))
    texts = ["a d0nk3y!", "the c a r r o t", None, "", "greeeen", "see ab 12", "c-a-r-r-o-t", "é 4"]
    want = ["a donkey!", "the carrot", "", "", "green", "see ab 12", "carrot", "é 4"]
    assert toxicity.restore(pa.array(texts), decode).to_pylist() == want


def test_look_alikes_at_the_end_and_wide_gaps(spark):
    """The disguised spellings are made up for the test."""
    plain = spark.createDataFrame([(1, "the donkeys ate the green carrot and the cat sat near the glass " * 20)], "doc_id long, text string")
    import pyarrow as pa

    decode = toxicity.decoder(toxicity.letter_model(plain))
    texts = ["a carro7", "gla$$, gla55", "the c a t sat", "c  a  r  r  o  t", "c - a - t", "Donkeys! ate", "5.0.1", "green 55"]
    want = ["a carrot", "glass, glass", "the cat sat", "carrot", "cat", "Donkeys! ate", "5.0.1", "green 55"]
    assert toxicity.restore(pa.array(texts), decode).to_pylist() == want


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 1] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = boosting.fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_url_rules_and_parts(spark):
    urls = ["HTTP://A.Example.NET/en/1?x#y", "https://net", "https://x.org/fr/2", "no scheme", None, "https://notexample.com/de/", "https://example.com?q=/de/", "https://example.com/de/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, queries.URL_RULES, trees=2).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("net", "", None), 2: ("x.org", "/fr/2", "org/fr/"), 3: ("", "", None),
        4: ("", "", None), 5: ("notexample.com", "/de/", None), 6: ("example.com", "", None), 7: ("example.com", "/de/3", "example.com/de/"),
    }
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_urls_of_hosts_without_a_rule(spark):
    """Hosts of two kinds, which differ only in how their URLs are written. Rules
    decide half of each kind; the URLs are made up for the test."""
    rng = random.Random(2)
    urls = []
    for site in range(60):
        for _ in range(20):
            n = rng.randrange(10**6, 10**9)
            urls.append((f"https://s{site}.site{site}.com/" + (f"go?id={n}&ref={n % 997}&x=1" if site % 2 else f"guide/{rng.choice(['a', 'bc'])}/intro"), site))
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    rules = [url_filter.Rule("block" if site % 2 else "allow", f"site{site}.com") for site in range(30)]
    got = url_filter.judge_urls(pages, rules).collect()
    unseen = [(r.verdict == "block") == (urls[r.page_id][1] % 2 == 1) for r in got if r.rule is None]
    assert len(got) == len(urls) and len(unseen) == 600 and sum(unseen) / 600 > 0.95


def test_token_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library, encode = Tokenizer.from_file(path), packing.encoder(open(path, encoding="utf-8").read())
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "é", "1", "!", " ", "　", "<|endoftext|>", "\x1c", "'ll", "中", "😀", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_a_round_trip(spark):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    encode = packing.encoder(open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8").read())
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs, size=128).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = [x for _, part in sorted(pieces[r.doc_id].items()) for x in part]
        assert ids == [*np.frombuffer(encode(r.text or ""), "<u4").tolist(), 1]
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 128
    total = sum(length for spans in sequences.values() for _, length in spans)
    assert len(sequences) <= total / 128 * 1.05 + 1
