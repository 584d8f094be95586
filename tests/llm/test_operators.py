"""The corpus operators against brute force, round trips and held-out labels, on small rows that the tests build."""

from __future__ import annotations

import math
import random
import re
import time

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from tessera.llm import bpe, jobs, language_id, language_model, mixing, nearest, personal_data, quality_rules, quality_votes, simhash, url_rules
from tessera.llm.common import crc_remainder, first_by_hash
from tessera.plans.components import connected_components

DOCS = "doc_id long, text string, source string"
ODD = [None, "", " \n\t ", "one", "Ünï 𝔘 emoji 😀 x", "word " * 30_000]


def odd_docs(spark, extra=()):
    """Odd texts, repeated rows and a column whose name clashes with results."""
    rows = [(i, t, "a") for i, t in enumerate([*ODD, *extra])]
    return spark.createDataFrame([*rows, rows[3], rows[3]], DOCS).withColumn("score", F.lit("mine"))


def empty_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a long, b long")
    roots = {}
    for row in connected_components(links).collect():
        roots.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(len, roots.values())) == [2, 301]
    assert connected_components(links.limit(0)).count() == 0


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(1)
    rows = [(i, rng.randint(1, 40), rng.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, n long, source string")
    mixed = mixing.mix_sources(docs, F.col("n"), F.lit(0.9)).select("source", "mix.*").toPandas()
    total = mixed["size"].sum()
    assert abs(mixed.drop_duplicates("source")["target"].sum() - total) < 1e-6 * total
    for _, part in mixed.groupby("source", dropna=False):
        target = part["target"].iloc[0]
        assert part["size"].sum() == part["source_size"].iloc[0] and target <= 3 * part["size"].sum() + 1e-6
        assert abs(part["taken"].sum() - target) <= 40
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    odd = odd_docs(spark)
    result = mixing.mix_sources(odd, mixing.word_count(F.col("text")), mixing.letter_share(F.col("text")))
    assert result.count() == odd.count() and result.columns == [*odd.columns, "mix"]
    assert mixing.repeat_documents(result).columns == odd.columns
    assert mixing.mix_sources(empty_docs(spark), F.lit(1), F.lit(1)).count() == 0


def test_poor_sources_spread_over_the_key_bins(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    for quality in (1.0, 0.01, 0.0):
        draw = mixing._draw(F.lit(1), F.lit(quality), "doc_id", "source", 11)
        assert docs.select(draw["bin"].alias("bin")).groupBy("bin").count().agg(F.max("count")).first()[0] < 40


def brute_simhash(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = ["w%d" % i for i in range(500)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(40)]
    near = [" ".join(t.split()[:-1] + ["x%d" % i]) for i, t in enumerate(texts * 3)]
    docs = odd_docs(spark, texts + near)
    found = simhash.near_duplicates(docs).toPandas()
    prints = {r["doc_id"]: brute_simhash(r["text"]) for r in docs.collect()}
    assert all(prints[d] == f % 2**64 for d, f in zip(found["doc_id"], found["fingerprint"]))
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[b], changed = group[a], True
    assert dict(zip(found["doc_id"], found["component_id"])) == group
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty_docs(spark)).count() == 0


def test_each_group_keeps_a_document_without_keys_or_with_shared_ones(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join("w%d" % rng.randrange(900) for _ in range(100)) for _ in range(4))
    rows = [(None, a, "x"), (None, b, "x"), (5, b, "x"), (7, c, "x"), (7, d, "x"), (7, d, "x"), (None, a, "x")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS).withColumn("row", F.lit(1)))
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr)
    assert found == sorted([(None, a), (5, b), (7, c), (7, d)], key=repr)


def test_near_fingerprints_in_full_cells_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 8)
    rng = random.Random(3)
    base = rng.getrandbits(63)
    prints = {base ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(150)} | {rng.getrandbits(63) for _ in range(50)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    group = {p: p for p in prints}
    find = lambda p: p if group[p] == p else find(group[p])
    for a, b in links:
        group[find(a)] = find(b)
    assert all(find(a) == find(b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)


# Made-up personal data.
PRIVATE = [
    "mail a.b@c.example.com@d.e x@y 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +1 (555) 010-9999. or +12", "😀 é +49 170 1234567 and 00.01.002.0003", "@ . + 1", "dial +1--2--3--4--5--6--7--8--9--0", "1" * 5000 + "@" + "a" * 5000,
]


def brute_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0]))


def test_personal_data_matches_plain_patterns(spark):
    docs = odd_docs(spark, PRIVATE)
    found = personal_data.find_personal_data(docs)
    assert found.columns == [*docs.columns, "personal"]
    for row in found.withColumn("masked", personal_data.mask_spans(F.col("text"), F.col("personal"))).collect():
        spans = [(s["start"], s["kind"], s["end"]) for s in row["personal"]]
        assert spans == brute_spans(row["text"])
        if not spans:
            assert row["masked"] == row["text"]
        assert not [s for s in brute_spans(row["masked"]) if s[1] == 0]
    assert personal_data.find_personal_data(empty_docs(spark)).count() == 0


def test_words_that_give_an_item_away_are_removed(spark):
    # Made-up people and addresses.
    fill = ["river stone cloud", "green paper lamp", "seven quiet birds", "old wooden door", "bright morning air", "deep cold lake"]
    rows = [(i, f"today {f} zorblax writes for z@x.example for {f[::-1]} people .", "a") for i, f in enumerate(fill)]
    rows += [(100 + i, f"today {f} writes for people , nothing else .", "a") for i, f in enumerate(fill * 5)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    words = {s["value"] for r in found for s in r["personal"] if s["kind"] >= 4}
    assert words == {"zorblax"}


def telling_words(docs):
    return {s["value"] for r in personal_data.find_personal_data(docs).collect() for s in r["personal"] if s["kind"] >= 4}


def letters_with_names(copies):
    """Made-up letters: each name stands beside its own address, in ``copies`` letters among fixed and changing words."""
    rng = random.Random(5)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    fill = lambda: " ".join(rng.sample(common, 4))
    names = ["zor" + "".join(rng.choices("klmnop", k=6)) for _ in range(12)]
    texts = [f"note {fill()} kind regards {n} via n{i}@x.example , {fill()} thanks ." for i, n in enumerate(names) for _ in range(copies)]
    texts += [f"note {fill()} kind regards via {fill()} thanks ." for _ in range(200)]
    return set(names), [(i, t, "a") for i, t in enumerate(texts)]


@pytest.mark.parametrize("copies", [2, 5])
def test_names_beside_rare_addresses_are_all_found(spark, copies):
    names, rows = letters_with_names(copies)
    assert telling_words(spark.createDataFrame(rows, DOCS)) == names


def test_names_are_found_in_documents_without_keys(spark):
    names, rows = letters_with_names(3)
    found = personal_data.find_personal_data(spark.createDataFrame([(None, t, s) for _, t, s in rows], DOCS)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert {s["value"] for s in r["personal"] if s["kind"] >= 4} == names & set(r["text"].split())


def test_names_far_from_their_address_are_found(spark):
    names, rows = letters_with_names(3)
    far = [(i, t.replace(" via n", " " + "and so on " * 20 + " via n"), s) for i, t, s in rows]
    far += [(1000 + i, "and so on via thanks .", "a") for i in range(100)]
    assert telling_words(spark.createDataFrame(far, DOCS)) == names


def test_weak_links_and_near_copies_leave_words_alone(spark):
    # Made-up letters. "harbour" is rare, but seldom beside the address; the second group are copies with one changed word.
    names, rows = letters_with_names(3)
    rows = [(i, t + (" harbour" if i % 5 == 0 else ""), s) for i, t, s in rows]
    letter = " ".join(f"only{c}{d}here" for c in "abcdefgh" for d in "klmn")
    rows += [(5000 + i, f"{letter} changed{chr(97 + i)} from q@x.example .", "a") for i in range(20)]
    assert telling_words(spark.createDataFrame(rows, DOCS)) == names


def test_long_texts_take_time_in_proportion(spark):
    # Made-up addresses.
    def seconds(count):
        text = " ".join(f"Write to user{i}@mail.example !" for i in range(count))
        docs = spark.createDataFrame([(0, text, "a")], DOCS)
        spans = personal_data.base_spans(F.col("text"))
        start = time.perf_counter()
        row = docs.select(F.size(spans).alias("n"), personal_data.mask_spans(F.col("text"), spans).alias("masked")).first()
        assert row["n"] == count and row["masked"] == " ".join(["Write to [EMAIL] !"] * count)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 12 * seconds(2_000) + 2


def test_quality_rules_statistics_and_verdicts(spark):
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "of", "the", "and", "river"]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(80)] + [" ".join(w + "###" for w in rng.choices(words, k=60)) for _ in range(40)]
    for text in [*texts[:5], "a b c d e f g h i " * 5, "x\nx\n \ny\nx", *filter(None, ODD[:5])]:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        got = dict(zip(quality_rules.COUNTS, quality_rules.count_text(text.encode())))
        expected = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[n] for n in quality_rules.COUNTS[:5]) == expected
    docs = odd_docs(spark, texts)
    labels = spark.createDataFrame([(i + len(ODD), int(i < 80)) for i in range(120)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    names = {r["doc_id"] - len(ODD) for r in kept.collect()}
    assert kept.columns == docs.columns and len(names & set(range(80))) >= 75 and not names & set(range(80, 120))
    assert quality_rules.keep_good_documents(empty_docs(spark), labels.limit(0)).count() == 0


def test_fit_sample_is_bounded_and_does_not_depend_on_partitions(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    expected = [r[0] for r in rows.orderBy(F.xxhash64("doc_id")).limit(70).collect()]
    for table in (rows, rows.repartition(13)):
        assert [r["doc_id"] for r in first_by_hash(table, "doc_id", 70).collect()] == expected
    assert first_by_hash(rows, "doc_id", 9000).count() == 5000 and first_by_hash(rows.limit(0), "doc_id", 5).count() == 0


def test_quality_votes_on_held_out_rows(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=40)) for _ in range(100)]
    texts = good + [t.upper().replace(" ", "!! ") for t in good]
    docs = odd_docs(spark, texts)
    labels = spark.createDataFrame([(i + len(ODD), int(i < 100)) for i in range(200)], "doc_id long, quality int")
    held = crc_remainder("doc_id", 4) == 2
    voters = quality_votes.fit_voters(docs.where(~held), labels)
    scores = docs.withColumn("s", quality_votes.quality_score(F.col("text"), voters)).join(labels, "doc_id").where(held)
    assert all((r["s"] >= 0.7) == (r["quality"] == 1) for r in scores.collect())
    assert docs.where(quality_votes.quality_score(F.col("text"), voters).between(0, 1)).count() == docs.count()
    assert quality_votes.fit_voters(empty_docs(spark), labels) is None


def test_bpe_leaves_letters_newer_than_python_to_the_tokenizer():
    from tokenizers import Tokenizer

    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    ours, plain = bpe.WordBpe(definition), Tokenizer.from_str(definition)
    texts = ["\u1c89bc D\ua7dc!", "\u1c89", "a \u1c89\u0301 É \u0378x\nΣ", "x\u1c89<s>", "\U00010d50\ta\u00a0b"]
    for text, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_frequent_words_are_whole_steps_of_frequency(spark):
    counts = spark.createDataFrame([("a", 900), ("b", 70), ("c", 70), ("d", 9), ("e", 1)], "word string, n long")
    expected = {0: "", 1: "a", 2: "a", 3: "abc", 4: "abcd", 9: "abcd"}
    assert {n: "".join(sorted(bpe.frequent_words(counts, n))) for n in expected} == expected


def test_bpe_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(bpe.default_tokenizer())
    docs = odd_docs(spark, ["Hello, it's <|endoftext|>ΑΣ e\u0301 1234 don't\x1cq\u3000x", "naïve İstanbul ǅ"])
    codec = bpe.Codec(docs, bpe.default_tokenizer(), lexicon_words=5)
    for row in docs.withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids"))).collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["back"] == plain.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_only():
    rng = random.Random(6)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))): [rng.randrange(9)] * rng.randint(1, 3) for _ in range(300)}
    lexicon = bpe.Lexicon(bpe.build_lexicon(words))
    asked = [*words, b"abcabca", b"", b"z"]
    for word, place in zip(asked, lexicon.find(asked)):
        assert (lexicon.tokens(place).tolist() if place >= 0 else None) == words.get(word)
    assert bpe.Lexicon(bpe.build_lexicon({})).find([b"a"]).tolist() == [-1]


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    points = rng.standard_normal((400, 16)).round(1)
    points[50:90] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [None] * 16), (1040, [1.0])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "id % 10 = 0")
    exact = points.astype(np.float32).astype(float)
    rows = found.orderBy("query_id", "rank").collect()
    assert len(rows) == 400
    for q in range(0, 400, 10):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:10]
        assert [r["vec_id"] for r in rows if r["query_id"] == q] == best
    assert nearest.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_language_model_scores(spark):
    rng = random.Random(8)
    docs = odd_docs(spark, [" ".join(["the", "cat"] * rng.randint(5, 30) + ["New%d" % i]) for i in range(60)])
    held = crc_remainder("doc_id", 10) == 0
    scored = language_model.score_texts(docs, held).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in docs.collect()}
    counts: dict[bytes, int] = {}
    for r in docs.where(~held).select("doc_id").collect():
        for w in texts[r["doc_id"]]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    assert len(scored) == docs.count()
    for r in scored:
        words = texts[r["doc_id"]]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(w in counts for w in words) and r["base_score"] == pytest.approx(base)
        assert r["score"] <= 0
    assert language_model.score_texts(empty_docs(spark), F.lit(False)).count() == 0


def test_language_model_learns_through_the_whole_text():
    weights = np.full((language_model.CONTEXTS, language_model.BITS), 0.3)
    inputs = np.zeros((language_model.CONTEXTS, 256 + 1024, language_model.BITS), np.float16)
    word = np.array([77], np.uint16)
    short, long = language_model._read(weights, [word.repeat(256), word.repeat(1024)], inputs)[0]
    assert 2 * short < long < short < 0


def test_language_model_starts_from_what_all_training_texts_teach(spark):
    # Each second word follows from the first, so trust in the word before pays from the first word on.
    rng = random.Random(4)
    texts = [" ".join(f"a{(k := rng.randrange(40))} b{k}" for _ in range(20)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCS)
    scores = [r["score"] for r in language_model.score_texts(docs, F.col("doc_id") >= 150).where("held_out").collect()]
    assert sum(scores) / len(scores) > -49.8


def test_language_model_tells_all_words_before_apart(spark):
    # 3,000 equally frequent words are each followed by a word of one of two kinds; only the word itself tells which.
    rng = random.Random(9)
    after = {f"w{i}": rng.choice(["east", "west"]) for i in range(3000)}
    texts = [" ".join(f"{w} {after[w]}" for w in rng.sample(list(after), 1500)) for _ in range(16)]
    some = rng.sample(list(after), 1000)
    texts += [" ".join(f"{w} {after[w]}" for w in some), " ".join(f"{w} {rng.choice(['east', 'west'])}" for w in some)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCS)
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") >= 16).collect()}
    assert score[16] - score[17] > 150


def test_url_rules(spark):
    sites = [url_rules.site_rule("block", "net", "/"), url_rules.site_rule("allow", "example.net", "/en/")]
    urls = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"), "x.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "ftp://casino.org/a#b://c": ("casino.org", "/a", "host casino", "block"), "http://q?://y.net/": ("q", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, judged int")
    rows = url_rules.judge_urls(pages, [*sites, url_rules.host_rule("block", "casino")]).collect()
    assert len(rows) == 2 * len(urls) and all(tuple(r["judged"]) == urls[r["url"]] for r in rows)


def test_unwanted_kinds_of_pages_are_blocked(spark, workdir):
    # Made-up addresses.
    blocked = [
        "http://bestcasino.example/", "http://online-betting.example/a", "http://a.example/en/Buy-Pills/1", "http://a.example/x/porn",
        "https://my.freebets24.example", "http://cheap-viagra.example/en/", "http://a.example/casino",
    ]
    allowed = [
        "http://news.example/alphabetting", "http://a.example/en/1", "http://specialist.milford.example/ssh-keygen",
        "http://a.example/history/casino-royale-review", "http://a.example/poker-face-lyrics", "http://abettingtheft.example/", "http://essex.example/adults",
    ]
    spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string").write.parquet(f"{workdir}/pages.parquet")
    found = jobs.judge_page_urls(spark, workdir)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict", "decided_by"]
    verdicts = {r["page_id"]: r["verdict"] for r in found.collect()}
    assert [verdicts[i] for i in range(14)] == ["block"] * 7 + ["allow"] * 7


def test_site_rules_match_brute_force(spark, workdir):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = [
        f"http://{host}{path}" for host in ("a.net", "net", "example.net", "x.example.net", "xexample.net", "example.com", "b.example.com", "c.org", "org.uk", "net.a")
        for path in ("", "/", "/en/", "/en", "/EN/", "/en/x/de/", "/de/a", "/fr/", "/fr/?a#b", "?/fr/")
    ]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{workdir}/pages.parquet")
    for row in jobs.judge_page_urls(spark, workdir).collect():
        host, _, path = urls[row["page_id"]][7:].partition("?")[0].partition("/")
        path = f"/{path}".partition("#")[0] if "/" in urls[row["page_id"]][7:].partition("?")[0] else ""
        fits = [r for r in rules if (host == r[0] or host.endswith(f".{r[0]}")) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len("".join(r)), default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, best and "".join(best))
        assert row["verdict"] == (rules[best] if best else "allow")


def test_only_fetched_url_rules_run():
    class Never:
        def search(self, text):
            raise AssertionError(f"ran on {text}")

    rules, known = url_rules.unwanted_pages()
    index = url_rules.RuleIndex(rules, {}, known)
    slashes = "/" * 100_000 + "casin" + "/a" * 100_000
    index.by_word = {word: [(rule, Never()) for rule, _ in filed] for word, filed in index.by_word.items()}
    assert index.judge("news.example", "/en/abettingtheft/1") is None and index.judge("a" * 100_000, slashes) is None
    with pytest.raises(AssertionError, match="ran on"):
        index.judge("casino.example", "/")
    with pytest.raises(ValueError, match="no word"):
        url_rules.RuleIndex([url_rules.Rule("any", "block", ".", ())], {})
    start = time.perf_counter()
    assert url_rules.RuleIndex(rules, {}, known).judge("a.example", slashes + "/x-casino-porn-x" * 1000) is None
    assert time.perf_counter() - start < 1


def test_languages(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the thing that they thought " * 9, "en"), ("ich nicht schlecht durch noch " * 9, "de")] * 5)]
    filters = language_id.fit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = odd_docs(spark, ["They thought the thing", "durch nicht noch", "123 !"])
    found = {r["doc_id"]: r["p"] for r in docs.withColumn("p", language_id.predict_language(F.col("text"), filters)).collect()}
    assert [found[len(ODD) + i]["lang_pred"] for i in range(3)] == ["en", "de", "und"]
    assert [found[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and all(0 <= p["score"] <= 1 for p in found.values())
    nothing = language_id.fit_filters(spark.createDataFrame([], "text string, lang string"))
    assert docs.select(language_id.predict_language(F.col("text"), nothing)["lang_pred"]).distinct().count() == 1


def test_language_model_packs_context_counts_without_loss():
    rng = np.random.default_rng(7)
    # Made-up contexts: a few are frequent and most are rare, as in texts.
    contexts = (rng.zipf(1.3, 100_000) % 50_000).astype(np.uint64) << np.uint64(language_model.BITS)
    pairs, counts = np.unique(contexts | (rng.zipf(1.5, 100_000) % 1024).astype(np.uint64), return_counts=True)
    sums = language_model._sums(pairs, counts)
    some = np.flatnonzero(rng.random(len(pairs)) < 0.5)
    border = np.searchsorted(pairs[some] >> np.uint64(language_model.BITS), 100)
    packed = [language_model._pack_sums(pairs[s], sums[:, s]) for s in (some[:border], some[border:])]
    plain = []
    for own in (0, 1):
        odds = np.clip(np.rint(language_model._odds(sums[:, some], own) * language_model.ODDS_STEPS), -127, 127).astype(np.int8).T
        assert np.array_equal(language_model._unpack_odds(pairs[some], packed, own), odds)
        plain.append(zstandard.compress(odds.tobytes(), 9))
    assert sum(len(part) for parts in packed for part in parts) < 0.7 * sum(map(len, plain))
