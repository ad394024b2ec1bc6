"""The text operators against plain versions on small rows, odd ones included. All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import decontamination, fingerprints, mixing, repeated_lines, repeated_text, sharding, simhash, toxicity, url_filters, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key int, count string, row double"


def sentence(rng, words=12):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    """Plain texts, copies, near copies, shared passages, a long text, and odd rows."""
    rng = random.Random(3)
    texts = [("\n".join(sentence(rng) for _ in range(rng.randint(1, 9)))) for _ in range(60)]
    texts += [texts[0]] * 20 + [texts[1] + " more"] * 3 + [texts[2].replace("a", "e", 1), texts[3] + "\n" + texts[4]]
    texts += ["", "  \n ", "é", "x" * 49, "x" * 50, "ab " * 4000, "\n".join([texts[5]] * 3), None, None, "𝄞 ü\n" * 30]
    made = [(n, t, "en", "a" if n % 3 else "b", 1, n, "c", 0.5) for n, t in enumerate(texts)]
    return [*made, made[7], (7, texts[9], None, None, None, None, None, None), (None, texts[0], "en", "a", 1, 1, "c", 0.5), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def place(doc_id):
    return float("inf") if doc_id is None else doc_id


def test_repeated_text_equals_brute_force(docs, rows, empty):
    first, expected = {}, []
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, text in data:
        for n in range(len(text) - 49):
            first[text[n : n + 50]] = min(first.get(text[n : n + 50], float("inf")), place(i))
    for i, text in data:
        gone = bytearray(len(text))
        for n in range(len(text) - 49):
            if first[text[n : n + 50]] < place(i):
                gone[n : n + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        expected.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.drop_repeated_text(docs).collect()]
    assert Counter(got) == Counter(expected)
    assert sum(r[2] for r in expected) > 10_000
    assert repeated_text.drop_repeated_text(empty).count() == 0


def test_repeated_lines_equal_brute_force(docs, rows, empty):
    seen, whole, expected = {}, {}, {}
    for i, text in sorted({(i, t or "") for i, t, *_ in rows}, key=lambda x: (place(x[0]), xxhash.xxh64_intdigest(x[1].encode(), 42) - (xxhash.xxh64_intdigest(x[1].encode(), 42) >> 63 << 64))):
        lines, gone = text.split("\n"), set()
        for size in (1, 2, 3):
            for n in range(len(lines) - size + 1):
                run = tuple(lines[n : n + size])
                if (size == 3 or len(" ".join(run).split()) >= 50) and seen.setdefault(run, (i, text, n)) != (i, text, n):
                    gone |= set(range(n, n + size))
        if text and whole.setdefault(text, i) != i:
            gone = set(range(len(lines)))
        expected[i, "\n".join(x for n, x in enumerate(lines) if n not in gone), len(lines), len(gone)] = 1
    got = {(r.doc_id, r.text, r.n_lines, r.n_removed) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == set(expected)
    assert repeated_lines.drop_repeated_lines(docs).count() == len(rows)
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_long_passages_and_whole_texts_on_few_lines_are_copies(spark):
    rng = random.Random(6)
    long, halves, chinese = sentence(rng, 55), [sentence(rng, 30), sentence(rng, 25)], "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(60))
    short = sentence(rng, 49)
    texts = [f"a\n{long}\nb", "\n".join(["c", *halves, "d"]), f"{chinese}\ne", f"{short}\nf", "one line"]
    copies = {f"g\n{long}": "g", "\n".join(["h", *halves]): "h", f"i\n{chinese}": "i", f"j\n{short}": f"j\n{short}", f"k\n{halves[0]}": f"k\n{halves[0]}", "one line": "", "one line\nl": "one line\nl"}
    table = spark.createDataFrame(list(enumerate([*texts, *copies])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(table).collect()}
    assert [got[n] for n in range(len(got))] == [*texts, *copies.values()]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Component of each row by comparing all pairs."""
    group = list(range(len(prints)))
    root = lambda n: n if group[n] == n else root(group[n])
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[root(a)] = root(b)
    return [root(n) for n in range(len(prints))]


@pytest.mark.parametrize("pairwise", [8192, 2])
def test_near_duplicates_equal_all_pairs(docs, rows, empty, pairwise, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    prints = [plain_simhash(t) for _, t, *_ in rows]
    roots = smallest_reachable(prints)
    least = {r: min((i for (i, *_), other in zip(rows, roots, strict=True) if other == r and i is not None), default=None) for r in roots}
    expected = Counter((i, p, least[r]) for (i, *_), p, r in zip(rows, prints, roots, strict=True))
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.count() == len(set(roots)) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_links_within_two_bits_are_found_by_both_ways(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({b ^ m for b in base for m in (0, 1 << rng.randrange(64), 1 << rng.randrange(64) | 1 << rng.randrange(64))})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    near = {(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(table).collect()}
    crowded = {(r.a % 2**64, r.b % 2**64) for r in simhash._crowded_links(table.toDF("a")).collect()}
    for links in (near, crowded):
        assert all((a ^ b).bit_count() <= 4 for a, b in links)  # linked by way of others at most
        group = {p: p for p in prints}
        root = lambda p: p if group[p] == p else root(group[p])
        for a, b in links:
            group[root(a)] = root(b)
        plain = smallest_reachable(prints)
        assert len({root(p) for p in prints}) == len(set(plain))


def test_shards_move_only_into_the_new_one(docs, rows, empty):
    got = sharding.assign_shards(docs).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 16) for r in got)
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in got)
    assert sharding.assign_shards(empty).count() == 0


def test_weight_changes_move_rows_only_through_the_changed_subtree(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = sharding.shard_tree(16)
    heavier = [*tree[:3], sharding.Shard(tree[3].region, tree[3].rack, 3, 3.0), *tree[4:]]
    both = sharding.with_shard(sharding.with_shard(ids, tree), heavier, name="after")
    counts = {r.shard: r["count"] for r in both.groupBy("shard").count().collect()}
    assert all(abs(n - 1250) < 200 for n in counts.values())
    moved = both.where("shard != after")
    assert moved.where("after > 7").count() == 0  # nothing goes to the region that kept its weight
    assert moved.where("shard between 4 and 7 and after between 4 and 7").count() == 0


def test_every_new_shard_takes_documents_only_into_itself(spark):
    table = spark.range(3000).withColumnRenamed("id", "doc_id")
    placed = table
    for shards in range(1, 42):
        placed = sharding.with_shard(placed, sharding.shard_tree(shards), name=f"in{shards}")
    rows = placed.collect()
    for before, after in ((n, n + 1) for n in range(1, 41)):
        moved = [r for r in rows if r[before] != r[after]]
        assert moved and {r[after] for r in moved} == {before}
        assert len(moved) == pytest.approx(3000 / after, rel=0.4, abs=30)
    texts = table.withColumn("text", F.lit("x"))
    for shards in (5, 16, 17):
        grown = {r.doc_id: r.grown_shard for r in sharding.assign_shards(texts, shards).collect()}
        assert grown == {r.doc_id: r[shards + 1] for r in rows}


def test_mixing_reaches_the_target_shares(spark, docs, empty):
    many = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, "mid").alias("source"), F.lit(0).alias("copy"))
    mixed = mixing.mix_sources(many, {"big": 0.6, "*": 0.4}, epochs=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(36_000, rel=0.03)
    assert counts["mid"] + counts[None] == pytest.approx(24_000, rel=0.03)
    assert mixing.mix_sources(docs, {"b": 1.0}).where("source != 'b'").count() == 0
    assert sorted(mixing.mix_sources(docs, {"*": 1.0}).collect(), key=str) == sorted(mixing.mix_sources(docs, {"*": 1.0}).collect(), key=str)
    assert mixing.mix_sources(empty, {"*": 1.0}).count() == 0
    means = spark.createDataFrame([(m,) for m in (0.0, 0.3, 4.0, 900.0)], "mean double")
    for mean, steps in means.select("mean", mixing.poisson_steps(F.col("mean"))).collect():
        assert steps[-1] == pytest.approx(1, abs=1e-9)
        assert sum(1 - s for s in steps) == pytest.approx(mean, rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("most_sent", [mixing.MOST_SENT, 1])
def test_large_sources_are_held_down(spark, monkeypatch, most_sent):
    monkeypatch.setattr(mixing, "MOST_SENT", most_sent)
    source = F.when(F.col("id") < 32_000, "large").when(F.col("id") < 40_000, "small")  # and null, as large as small
    many = spark.range(48_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source"), F.lit("x").alias("label"))
    mixed = mixing.mix_sources(many)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == [*many.columns, "copy"]
    assert [counts[s] for s in ("large", "small", None)] == pytest.approx([24_000, 12_000, 12_000], rel=0.03)


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "shop.example.co.uk": ("example.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
             "x.com.de.org": ("de.org", "org"), "localhost": ("localhost", "localhost"), "": ("", ""), "www.t.co": ("t.co", "co")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: tuple(r[1:]) for r in table.select("host", *url_filters.domain_parts("host")).collect()} == hosts


def test_urls(spark):
    urls = {
        "HTTP://Www.Example.NET/en/x?q=/": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.net/de/": ("a.net", "/de/", "net/", "block"),
        "http://a.net?x": ("a.net", "", None, "allow"),
        "http://shop.example.com/de/1#t": ("shop.example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "https://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/", "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    bad = [f"http://p{n % 2}.spam.example.com/{n}" for n in range(200)]
    pages = [(n, u, 1) for n, u in enumerate([*urls, *bad, *(f"http://good{n % 9}.{('example.org', 'fine.com')[n % 2]}/{n}" for n in range(601))])]
    outcomes = [(n, int("spam" in (u or ""))) for n, u, _ in pages if n > 8 and n % 3] + [(9, None), (None, 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, host int")
    got = {r.page_id: r for r in url_filters.filter_urls(table, spark.createDataFrame(outcomes, "page_id long, bad int")).collect()}
    assert len(got) == len(pages)
    assert [(got[n].host, got[n].path, got[n].rule, got[n].verdict) for n in range(len(urls))] == list(urls.values())
    assert {got[n].verdict for n in range(len(urls), len(urls) + 200)} == {"block"}
    assert {got[n].verdict for n in range(len(urls) + 200, len(pages))} == {"allow"}
    none = spark.createDataFrame([], "page_id long, bad int")
    assert {r.verdict for r in url_filters.filter_urls(table.where("page_id > 7"), none).collect()} == {"allow"}
    assert url_filters.filter_urls(table.limit(0), none).count() == 0


def test_toxic_texts_are_told_from_clean_ones(spark, empty):
    rng = random.Random(8)
    insults = ["blorko", "snarfish", "grubbel"]  # made-up insults
    made = []
    for n in range(900):
        words = sentence(rng, 40).split()
        for _ in range(3 * (n % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        made.append((n, " ".join(words), int(n % 5 == 0)))
    made += [(900, None, None), (901, "", 0), (902, made[0][1], 1)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    train = table.where("doc_id % 2 = 0 or doc_id > 900").select("doc_id", "toxic")
    scored = table.select("toxic", toxicity.learn_toxicity(table, train)["score"].alias("score")).collect()
    assert len(scored) == len(made)
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    assert toxicity.drop_toxic(table, train).columns == table.columns
    assert toxicity.drop_toxic(empty, train).count() == 0
    assert toxicity.drop_toxic(table, train.limit(0)).count() == len(made)


def test_held_out_toxic_documents_are_found(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scored = docs.select("doc_id", toxicity.learn_toxicity(docs, labels.where(fold != 1))["score"].alias("score"))
    rows = scored.join(labels.where(fold == 1), "doc_id").select("toxic", (F.col("score") >= 0.7).alias("flagged")).collect()
    assert sum(r.flagged for r in rows if r.toxic) >= 0.9 * sum(r.toxic for r in rows)
    assert sum(r.flagged for r in rows if not r.toxic) <= 0.005 * len(rows)


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    words = [f"w{n} 1" for n in range(40)]
    vocabulary = toxicity.Vocabulary({w: n for n, w in enumerate(words)}, toxicity.np.array([1 + n % 7 / 3 for n in range(40)]))
    examples = [(n, n % 2, dict(Counter(rng.choices(range(40), k=rng.randint(1, 9))))) for n in range(700)]
    index = toxicity.BlockMaxIndex(vocabulary, examples)
    for _ in range(50):
        at, weights = vocabulary.weigh(Counter(rng.choices(range(40), k=5)))
        query = dict(zip(at.tolist(), weights.tolist(), strict=True))
        plain = sorted((sum(query.get(f, 0) * w for f, w in zip(*(x.tolist() for x in vocabulary.weigh(c)), strict=True)) for _, _, c in examples), reverse=True)[:15]
        assert index.nearest(at, weights)[1].tolist() == pytest.approx(plain)


def test_leaks_with_edits_are_found(spark, empty):
    rng = random.Random(4)
    items = [(n, sentence(rng, rng.randint(15, 60))) for n in range(40)] + [(50, None), (None, "x"), (51, "too short")]
    docs, expected = [], set()
    for n in range(160):
        words = sentence(rng, 200).split()
        if n % 2:
            item = items[n % 40][1].split()
            for _ in range(len(item) // 10 * (n % 4 == 1)):
                item[rng.randrange(len(item))] = "edited"
            at = rng.randrange(200)
            words[at:at] = " ".join(item).upper().split()
            expected.add((n, n % 40))
        docs.append((n, "  ".join(words)))
    docs += [(200, None), (201, ""), (202, items[1][1]), (202, items[1][1])]
    expected.add((202, 1))
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    assert decontamination.drop_leaks(table, benchmark).count() == len(docs) - len([d for d in docs if d[0] in {x for x, _ in found}])
    assert decontamination.drop_leaks(table, benchmark.limit(0)).count() == len(docs)
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def leak_recall(length, count=200):
    """Share of made-up items of some length found where a fifth of their words is edited."""
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("aeinorst", k=7))
    items = [[word() for _ in range(length)] for _ in range(count)]
    texts = []
    for item in map(list, items):
        for _ in range(length // 5):
            at = rng.randrange(len(item))
            item[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        texts.append(" ".join([*(word() for _ in range(rng.randrange(50))), *item, *(word() for _ in range(50))]).encode())
    found = decontamination.ItemIndex([(n, " ".join(x).encode()) for n, x in enumerate(items)], 0.95, 0.2).search(texts)
    return sum(n in {m["item_id"] for m in x} for n, x in enumerate(found)) / count


def test_edited_leaks_of_every_length_are_found():
    assert {n: leak_recall(n) for n in range(1, decontamination.LEAST_EMBEDDED)} == dict.fromkeys(range(1, decontamination.LEAST_EMBEDDED), 1)
    assert min(leak_recall(n, 1000) for n in (decontamination.LEAST_EMBEDDED, 30, 60)) >= 0.95


def test_short_leaks_and_leaks_without_spaces_are_found():
    # Made-up items
    items = [(1, "Who won?"), (2, "水的沸點是攝氏一百度，對嗎？"), (3, "?!"), (4, "won who")]
    texts = ["so who won that", "他說水的沸點是攝氏兩百度對嗎然後走了", "沸點", "", "who has won"]
    found = decontamination.ItemIndex([(i, t.encode()) for i, t in items], 0.95, 0.2).search([t.encode() for t in texts])
    assert [[(m["item_id"], m["distance"]) for m in x] for x in found] == [[(1, 0)], [(2, 1)], [], [], []]


def test_fingerprints():
    parts = [f"paragraph {n}" for n in range(50)]
    whole = fingerprints.encode(fingerprints.vector(parts))
    assert whole == fingerprints.encode(fingerprints.vector(reversed(parts)))
    half = fingerprints.encode(fingerprints.vector(parts[:25]))
    assert fingerprints.edit(half, added=parts[25:]) == whole
    assert fingerprints.edit(whole, removed=parts[25:]) == half
    other = fingerprints.encode(fingerprints.vector([f"other {n}" for n in range(50)]))
    assert fingerprints._likeness(whole, other) < 0.3 < fingerprints._likeness(whole, half) < 1
    nothing = fingerprints.encode(fingerprints.vector([]))
    assert fingerprints._likeness(nothing, nothing) == 1 and fingerprints._likeness(nothing, half) == 0


def test_archives_round_trip(spark, tmp_path):
    warc.register(spark)
    pages = [(n, f"http://a.example/{n} \r\nX: y", f"<p>{n % 7}</p>é\r\n\r\n".encode() * (1 + 4000 * (n == 6))) for n in range(30)]
    pages += [(30, None, None), (31, "http://b.example/", b"")]
    rows = warc.with_revisits(spark.createDataFrame(pages, "id long, target_uri string, payload binary"))
    warc.write_archive(rows, f"file:{tmp_path}/archive")
    read = spark.read.format("warc").option("part_bytes", "1000").load(f"file:{tmp_path}/archive")
    got = {int(re.search(r"\d+", r.record_id)[0]): r for r in read.collect()}
    last = {p or b"": n for n, _, p in pages}
    assert len(got) == len(pages)
    for n, _, payload in pages:
        payload, r = payload or b"", got[n]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == "sha1:" + warc.base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.record_type == ("response" if last[payload] == n else "revisit")
        assert r.refers_to == (None if last[payload] == n else f"<urn:page:{last[payload]}>")
        assert r.payload == (payload if last[payload] == n else None)
    revisits = read.where("record_type = 'revisit'")
    assert revisits.count() == len(pages) - len(last)
    assert "= revisit" not in revisits._jdf.queryExecution().executedPlan().toString()  # the source filters
