"""The corpus operators against brute force, exact round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchlens.llm import (
    exact_dedup,
    host_reputation,
    language,
    line_dedup,
    main_text,
    order_minhash,
    packing,
    secret_scan,
    segmentation,
    simhash,
)

# Made-up documents: repeats, ties, nulls, empty, odd white space, and a very long text.
LINE = "This line is long enough to count, and many documents hold it."
ODD = [(1, "Hello World"), (2, "hello world"), (3, None), (4, ""), (5, "  \t\n\n x"), (6, "É é É"),
       (7, f"a\n{LINE}\nb"), (8, f"  {LINE.upper()}\t\n{LINE}"), (9, LINE), (10, LINE), (11, LINE + "\nc"),
       (12, "word " * 30_000), (13, "日本語 𝄞 ▁ <|endoftext|>"), (14, "Hello World"), (15, "1234 5678")]


def _docs(spark, rows=ODD, parts=3):
    """With extra columns that have the names of columns which the operators use or return."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts, "doc_id")
    return df.select("doc_id", "text", F.lit("en").alias("lang"), F.lit(1).alias("hash"),
                     F.lit(2).alias("kept"), F.lit(3).alias("fingerprint"), F.lit(4).alias("key"))


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.lpad(F.hex(F.length(c)), 8, "0")])
def test_exact_copies_even_when_hashes_collide(spark, content_hash):
    got = {r["doc_id"]: r for r in exact_dedup.exact_copies(
        _docs(spark), keep=F.max, content_hash=content_hash).collect()}
    groups = defaultdict(list)
    for doc, text in ODD:
        groups[_lower(text)].append(doc)
    assert len(got) == len(ODD)
    for text, members in groups.items():
        for doc in members:
            r = got[doc]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(members), len(members), doc == max(members))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines(spark):
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(_docs(spark)).collect()}
    holders = defaultdict(set)
    for doc, text in ODD:
        for line in (text or "").split("\n"):
            key = _lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) >= 40:
                holders[key].add(doc)
    for doc, text in ODD:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(h := holders.get(_lower(x.strip(" \t\n\x0b\x0c\r")), ())) < 5
                or max(h) == doc]
        assert (got[doc]["text"], got[doc]["n_lines"], got[doc]["n_dropped"]) \
            == ("\n".join(left), len(lines), len(lines) - len(left))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = set()
    for x in base * 15:  # families of near copies, large enough to be chained
        for _ in range(rng.randrange(5)):
            x ^= 1 << rng.randrange(64)
        values.add(x - (1 << 64) if x >> 63 else x)
    df = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    near = {frozenset(p) for p in combinations(values, 2) if ((p[0] ^ p[1]) & (2**64 - 1)).bit_count() <= 2}

    def groups(pairs):
        parent = {x: x for x in values}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[find(a)] = find(b)
        return {frozenset(y for y in values if find(y) == find(x)) for x in values}

    for crowd in (3, 1000):
        found = {frozenset((r["a"], r["b"])) for r in simhash.near_pairs(df, 2, crowd=crowd).collect()}
        assert found <= near and groups(found) == groups(near)


def test_simhash_of_odd_texts(spark):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark)).collect()}
    assert len(got) == len(ODD)
    assert {got[i]["fingerprint"] for i in (3, 4)} == {"0" * 16} and got[4]["component_id"] == 3
    assert {got[i]["component_id"] for i in (1, 2, 14)} == {1}
    df = spark.createDataFrame([("Two words",)], "text string")
    value = df.select(F.xxhash64(F.lower("text")).alias("h")).first()["h"]
    assert simhash.simhash("Two \n words") == value & (2**64 - 1)


def test_order_minhash_follows_order_and_edits(spark):
    got = {r["doc_id"]: r for r in order_minhash.compare_with_edits(_docs(spark)).collect()}
    for i, (doc, text) in enumerate(ODD):
        new = order_minhash.edited(text or "", ODD[(i + 1) % len(ODD)][1] or "")
        assert got[doc]["edited_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        assert got[doc]["n_chars"] == len(text or "")
    assert got[3]["near_next"] == 1.0 and got[1]["fingerprint"] == got[14]["fingerprint"]
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 9)) for _ in range(400)]
    text, swapped = " ".join(words), " ".join(words[200:] + words[:200])
    one_edit = text.replace(words[50], "x", 1)
    own, moved, edit = map(order_minhash.signature, (text, swapped, one_edit))
    assert order_minhash.likeness(own, edit) > 0.8 > order_minhash.likeness(own, moved)


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = ODD + [(i, "some words " * (i % 40)) for i in range(100, 300)]
    pieces = packing.pack_documents(_docs(spark, rows), most_waiting=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert len(r["ids"]) == 4 * r["length"] > 0 and zlib.crc32(r["ids"]) == r["ids_crc32"]
    for doc, text in rows:
        parts = sorted(documents[doc], key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == ids
        assert {r["doc_tokens"] for r in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == [sum(x["length"] for x in parts[:i]) for i in range(len(parts))]
        assert sum(r["length"] for r in parts).bit_count() == 1


def test_nonnegative_least_squares():
    a = packing.combinations(8, 3).T.astype(float)
    assert (np.arange(1, 9) @ a == 8).all()
    x = np.array([0, 2, 0, 5, 0, 0, 1, 0, 0, 0])[:a.shape[1]]
    x = np.pad(x, (0, a.shape[1] - len(x)))
    found = packing.nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x)


def test_segmentations_are_distinct_and_decode(spark):
    got = segmentation.sample_segmentations(_docs(spark), k=3)
    texts = {(r["doc_id"], r["sample"]): r["text"] for r in segmentation.decode_segmentations(got).collect()}
    assert all(text == (dict(ODD)[doc] or "") for (doc, _), text in texts.items())
    rows = got.collect()
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)
    assert {r["doc_id"] for r in rows} == {doc for doc, _ in ODD}
    again = segmentation.sample_segmentations(_docs(spark, parts=1), k=3)
    assert sorted(map(repr, rows)) == sorted(map(repr, again.collect()))


def test_segmentations_follow_their_probabilities():
    vocabulary = segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = 20_000
    found = list(segmentation.sample(["then"] * n, np.arange(n, dtype=np.uint64), 2, vocabulary))
    chance = {tuple(x[2].tolist()): np.exp(x[3]) for x in found}
    first, second = (Counter(tuple(x[2].tolist()) for x in found if x[1] == k) for k in (1, 2))
    for ids, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(first[ids] / n - p) < 0.015 and abs(second[ids] / n - after) < 0.02


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_languages(docs, learn_from=~held_out, per_language=200)
    rows = docs.where(held_out).select("doc_id", "lang").join(found, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert np.mean([r["accepted"] for r in rows]) > 0.98
    odd = {r["doc_id"]: r for r in language.identify_languages(_docs(spark)).collect()}
    assert {odd[i]["lang_pred"] for i in (3, 4, 15)} == {"und"} and odd[1]["lang_pred"] == "en"
    unlabelled = _docs(spark).withColumn("lang", F.lit(None).cast("string"))
    assert not language.identify_languages(unlabelled).where("accepted").count()
    kept = {r["doc_id"] for r in language.in_known_languages(unlabelled).collect()}
    assert kept == {doc for doc, text in ODD if any(c.isalpha() for c in text or "")}


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_texts_in_an_unlearned_language_are_rejected(spark, data_root, unlearned):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    learned = (F.col("lang") != unlearned) & (F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    found = language.identify_languages(docs, learn_from=learned, per_language=200)
    rows = docs.where(~learned).join(found, "doc_id").collect()
    assert np.mean([r["accepted"] for r in rows if r["lang"] == unlearned]) < 0.06
    assert np.mean([r["accepted"] for r in rows if r["lang"] != unlearned]) > 0.99


def test_every_label_is_learned(spark):
    # Made-up labels: one whose only texts are very long, and over a thousand others.
    rows = [(i, f"text number {i}", f"x{i % 1100}") for i in range(2200)]
    rows.append((9000, "ночь улица фонарь аптека " * 2000, "long"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, per_language=5)
    assert {lang for _, lang in sample} == {r[2] for r in rows}
    assert max(len(text) for text, _ in sample) == 20_000


def test_a_text_in_two_learned_languages_stays(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).orderBy("doc_id").collect()
    model = language.train([r["text"] for r in rows[::2]], [r["lang"] for r in rows[::2]])
    german, french = ([r["text"] for r in rows[1::2] if r["lang"] == x] for x in ("de", "fr"))
    assert all(model.predict(a[:500] + "\n" + b[:500])[2] for a, b in zip(german, french, strict=False))


def test_secrets(spark):
    # Made-up credentials.
    key = "0123456789abcdef01234567"
    rows = ODD + [(20, f'é password = "hunter22" and AKIA{"A1B2" * 4} {key}'), (21, f'API_KEY: "{key}"'),
                  (22, "token = ab secret: no"), (23, "saved Zk3JqP9xWv7RtY2mBn8LcD5f in a file"),
                  (24, "card 4556737586899855 and report_final_version_2")]
    got = {r["doc_id"]: r for r in secret_scan.scan_secrets(_docs(spark, rows)).collect()}
    assert got[20]["pattern_spans"] == "assign:2:22,access:28:48,hex:49:73"
    assert got[21]["pattern_spans"] == "assign:0:34,hex:10:34"
    assert not got[22]["all_spans"] and not got[24]["all_spans"]
    assert got[23]["all_spans"] == "model:6:30"
    assert all(not got[doc]["all_spans"] for doc, _ in ODD)
    clean = {r["doc_id"]: r["text"] for r in secret_scan.without_secrets(_docs(spark, rows)).collect()}
    assert clean[21] == '[removed]"' and clean[3] is None and clean[12] == dict(ODD)[12]


def test_secret_models_learn_from_every_finding(spark):
    # Made-up keys and order numbers.
    rows = [(i, f"token = {i:024x} for order-number-{i:08d}") for i in range(600)]
    found = secret_scan.labelled_findings(_docs(spark, rows))
    assert found.where("secret").count() == found.where("NOT secret").count() == 600
    harmless = secret_scan.train(*secret_scan.made_up_findings(20))
    harmless.threshold = 2.0  # takes nothing for a secret
    shares = secret_scan.shared_out(found, {False: harmless, True: harmless}, size=100).collect()
    assert len(shares) == 12 and sum(len(r["findings"]) for r in shares) == 1200


def test_character_model_on_new_findings():
    model = secret_scan.train(*secret_scan.made_up_findings(1_500))
    x, y = secret_scan.made_up_findings(500, seed=9)
    hits = model.scores(x) >= model.threshold
    assert hits[y].mean() > 0.95 and hits[~y].mean() < 0.02


def test_keys_of_letters_and_beside_other_findings():
    # Made-up keys.
    model = secret_scan.train(*secret_scan.made_up_findings(1_500))
    key, number = "Zk3JqP9xWv7RtY2mBn8LcD5f", "0123456789abcdef01234567"
    models = secret_scan.SecretModels(model, model)
    found = secret_scan.find_spans([f"{number}/{key}", "use qzxkvjwpbtgfhmrd here"], models)
    assert found[0][1] == [(0, 24, "hex"), (24, 49, "model")]
    assert found[1][1] == [(4, 20, "model")]


def test_short_passwords():
    # Made-up passwords, and names with a number.
    model = secret_scan.train(*secret_scan.made_up_short_findings(1_500), recall=0.9)
    x, y = secret_scan.made_up_short_findings(500, seed=9)
    hits = model.scores(x) >= model.threshold
    assert hits[y].mean() > 0.8 and hits[~y].mean() < 0.1
    assert secret_scan.candidates("words alone, 12345678 and a1b2, but Xk9q2LmZ too") == [(36, 44)]


def test_threshold_keeps_the_recall():
    # Made-up findings; a tenth of the secrets look like harmless runs.
    x, y = secret_scan.made_up_findings(1_500)
    x[:150] = x[-150:]
    model = secret_scan.train(x, y)
    assert (model.scores(x[y]) >= model.threshold).mean() > 0.97 and model.threshold < 0.5


def test_a_key_at_the_end_of_a_long_run():
    # A made-up key.
    model = secret_scan.train(*secret_scan.made_up_findings(1_500))
    run = "com/api/v2/organisations/acme/projects/billing/webhooks/Zk3JqP9xWv7RtY2mBn8LcD5fHs4G"
    (_, found), = secret_scan.find_spans([f"see {run} for it"], secret_scan.SecretModels(model, model))
    assert found == [(4, 4 + len(run), "model")]


PAGE = """<!doctype html><html><head><title>T</title><script>var a = "</p><p>no";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, and this notice is long enough to look like text.</div>
<div id=content><h2>Head &amp; tail</h2><p>First  <b>bold<br>line</p><p>Second <a href=x>link</a>
<ul><li>one<li>two</ul></div><section id="comments"><p>What a nice article, thank you for it!</p></section>
<form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut &am"), (5, "u", "<div>" * 5000 + "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_texts(pages).collect()}
    assert got == {1: "Head & tail\nFirst bold line\nSecond link\none\ntwo", 2: "", 3: "", 4: "cut &am", 5: "x"}


def test_articles_in_marked_wrappers():
    text = "".join(f"<p>Paragraph {i} of an article that is long enough to be one.</p>" for i in range(5))
    for start, end in (('<div class="content has-sidebar">', "</div>"),
                       ('<article class="post category-social">', "</article>")):
        page = f"<body>{start}<h2>Title</h2>{text}<div class=share>Share this</div>{end}<p>Imprint</p></body>"
        got = main_text.main_text(page)
        assert got.count("Paragraph") == 5 and "Share" not in got
    comments = "<p>I liked this article very much, thank you.</p>" * 12
    got = main_text.main_text(f"<body><div><h2>Title</h2>{text}</div><div id=comments>{comments}</div></body>")
    assert got.count("Paragraph") == 5 and "liked" not in got


def test_a_thin_line_between_sections():
    part = "<p>" + "word text " * 33 + "</p>"
    byline = "<div><span>By</span> <span>A</span> <span>B</span></div>"
    links = "<ul><li><a href=x>More of this</a><li><a href=y>And that</a></ul>"
    for start, end in (("<body><div class=post>", "</div></body>"), ("", "")):
        got = main_text.main_text(f"{start}<div>{part * 4}</div>{byline}<div>{part * 3}</div>{links}{end}")
        assert got.count("\n") == 7 and "By A B" in got and "More" not in got


def test_url_verdicts(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x")]
    urls = ["HTTP://A.Org/p?q#f", "x://bad.org/xy", "x://sub.bad.org/y", "no host", None, "x://org?/", "x://evil.net/a"]
    rows = list(enumerate(urls))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labelled = spark.createDataFrame([("evil.net", True)] * 50 + [("good.net", False)] * 50
                                     + [("other.com", False)] * 50, "host string, bad boolean")
    got = {r["page_id"]: tuple(r)[1:5] for r in host_reputation.judge_urls(pages, rules, labelled).collect()}
    assert got == {0: ("a.org", "/p", "org/", "allow"), 1: ("bad.org", "/xy", "bad.org/x", "block"),
                   2: ("sub.bad.org", "/y", "org/", "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("org", "", None, "allow"), 6: ("evil.net", "/a", None, "block")}
    hosts = spark.createDataFrame([("evil.net",), ("new.evil.net",), ("new.com",)], "host string")
    share = {r["host"]: r["bad_share"] for r in host_reputation.host_reputation(labelled, hosts).collect()}
    assert share["evil.net"] > share["new.evil.net"] > 0.5 > share["new.com"]


def test_empty_tables(spark):
    docs = _docs(spark).where("doc_id < 0")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for df in (exact_dedup.exact_copies(docs), line_dedup.drop_repeated_lines(docs), simhash.near_duplicates(docs),
               order_minhash.compare_with_edits(docs), packing.pack_documents(docs),
               segmentation.sample_segmentations(docs), language.identify_languages(docs),
               secret_scan.scan_secrets(docs), main_text.extract_main_texts(pages),
               host_reputation.judge_urls(pages, [])):
        assert df.count() == 0


#: The units of a text that starts with a space, as a pattern.
UNITS = re.compile(r" *[A-Za-zÀ-ɏ]++(?=[.,])| *[^ \n]+| +|\n")


@given(st.lists(st.text("ab Zé.,\n\t1漢", max_size=12), max_size=4))
def test_units_follow_their_pattern(texts):
    units = segmentation.Units(texts)
    joined = "".join(" " + x for x in texts if x)
    found = [joined[a:a + n] for a, n in zip(units.starts, units.sizes, strict=True)]
    assert found == [u for x in texts if x for u in UNITS.findall(" " + x)]


def test_units_with_equal_hashes_keep_their_own_lattices(monkeypatch):
    vocabulary = segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["one two three, four", "five two\nsix  seven", ""]

    class Alike(segmentation.Units):
        def __init__(self, texts):
            super().__init__(texts)
            self.hashes = self.hashes % np.uint64(2)

    monkeypatch.setattr(segmentation, "Units", Alike)
    common = segmentation.common_lattices(texts, vocabulary)
    found = list(segmentation.sample(texts, np.arange(3, dtype=np.uint64), 2, vocabulary, common))
    assert len(found) == 5
    assert all(segmentation.decode(x[2].tolist(), vocabulary) == texts[x[0]] for x in found)


def test_probabilities_are_those_of_all_segmentations():
    """Every segmentation of a few words, listed one by one, against the sampled ones."""
    vocabulary = segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {int(i): float(s) for _, ids, values in vocabulary.tables for i, s in zip(ids, values, strict=True)}
    pieces = {vocabulary.pieces[i].decode(): s for i, s in scores.items()}

    def ways(text: str) -> list[float]:
        if not text:
            return [0.0]
        return [pieces[text[:n]] + x for n in range(1, len(text) + 1) if text[:n] in pieces for x in ways(text[n:])]

    texts = ["then", "a cat", "in, on"]
    for i, rank, ids, log_probability, log_inclusion in segmentation.sample(
            texts, np.arange(3, dtype=np.uint64), 3, vocabulary):
        total = np.logaddexp.reduce(ways(" " + texts[i]))
        assert np.isclose(log_probability, sum(scores[x] for x in ids.tolist()) - total, atol=1e-4)
        assert log_inclusion <= 0 and rank <= 3
