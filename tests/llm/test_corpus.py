"""Corpus operators against small rows with known answers and brute force. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layercake.llm import (
    archives,
    decontamination,
    fingerprints,
    language,
    language_model,
    packing,
    personal_data,
    shards,
    similarity_join,
    toxicity,
)
from layercake.llm.text import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, score string"


def sentences(seed: int, words: int, of: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(of, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = sentences(1, 120)
    cut = base.split()
    texts = [None, "", " \n\t", "one", "One", "two words", base, base, base.upper(), "new start " + base, " ".join(cut[:-2] + ["other", "end"]),
             " ".join(cut[:60]), sentences(2, 90), "ein Haus " * 40, "x" * 50_000, "é ü ñ " + sentences(3, 30), "12 34 !!", sentences(4, 3000)]
    return [(k, t, None if k % 5 == 0 else "en", None, None, "clash", "clash") for k, t in enumerate(texts)] + [(6, base, "en", None, None, "clash", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 3]) for k in range(len(words) - 2)) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def brute_groups(texts: dict[int, str | None], percent: int = 90) -> dict[int, int]:
    group = {k: k for k in texts}
    sets = {k: shingle_set(t) for k, t in texts.items()}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_similar_groups_equal_all_pairs(spark, docs, rows, nothing):
    found = {r["doc_id"]: r for r in similarity_join.similar_groups(docs).collect()}
    texts = {r[0]: r[1] for r in rows}
    assert {k: r["component_id"] for k, r in found.items()} == brute_groups(texts)
    assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(shingle_set(t)) for k, t in texts.items()}
    assert similarity_join.similar_groups(nothing).count() == 0


def test_similar_groups_near_the_threshold(spark):
    """Copies with one to four changed words link in chains, and not all of them."""
    base, rng, texts = sentences(5, 90).split(), random.Random(6), {}
    for k in range(150):
        own = list(base)
        for _ in range(rng.randint(1, 4)):
            own[rng.randrange(90)] = f"w{rng.randrange(40)}"
        texts[k] = " ".join(own)
    expected = brute_groups(texts)
    assert 2 < len(set(expected.values())) < 150
    found = similarity_join.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_contamination_finds_reordered_parts(spark, docs, nothing):
    item = sentences(7, 40, "klmnop").split()
    filler = sentences(8, 200).split()
    reordered = filler[:50] + item[20:] + filler[50:90] + item[:20] + filler[90:]
    half = filler + item[:20]
    texts = [(1, " ".join(filler + item).upper()), (2, " ".join(reordered)), (3, " ".join(half)), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(1, 9, 1.0), (2, 9, 1.0)}
    assert sorted(tuple(t) for r in found if r["doc_id"] == 2 for t in r["tiles"]) == [(0, 110, 20), (20, 50, 20)]
    assert decontamination.without_benchmark(docs, benchmark).count() == docs.count()
    assert decontamination.contaminated(nothing, benchmark).count() == 0


def test_contamination_by_short_and_unspaced_items(spark):
    items = [(1, "Blue zebra?"), (2, "今日は良い天気ですね"), (3, "zebra"), (4, "zebra blue"), (5, "?!")]
    texts = [(1, "A blue zebra, one more blue zebra."), (2, "彼は言った今日は良い天気ですねと言った"), (3, "blue zebras"), (4, "今日は雨です")]
    docs, benchmark = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((texts, "doc_id"), (items, "item_id")))
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): [tuple(t) for t in r["tiles"]] for r in found} == {(1, 1): [(0, 1, 2)], (1, 3): [(0, 2, 1)], (2, 2): [(0, 5, 10)]}


def test_tiles_mark_each_word_once():
    # abcabc in the item against one abc: three words match once.
    assert decontamination.tiles({0: [0], 3: [0]}, 3) == [(0, 0, 3)]


def plain_tiles(item: str, text: str, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling on the words themselves: the longest match of unmarked words, the first of equals."""
    free_item, free_text, found = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for i, t in itertools.product(range(len(item)), range(len(text))):
            n = 0
            while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n] and free_item[i + n] and free_text[t + n]:
                n += 1
            best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < least:
            return found
        found.append((i, t, n))
        free_item[i : i + n] = free_text[t : t + n] = [False] * n


@pytest.mark.parametrize("width", [1, 2, 3])
def test_tiles_equal_plain_tiling(width):
    """Letters stand for words; few different ones, so that most matches overlap others."""
    rng = random.Random(width)
    for _ in range(150):
        item, text = ("".join(rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 14))) for _ in range(2))
        seeds = {i: [t for t in range(len(text) - width + 1) if text[t : t + width] == item[i : i + width]] for i in range(len(item) - width + 1)}
        assert decontamination.tiles(seeds, width) == plain_tiles(item, text, width)


def test_pieces_round_trip_and_pack_without_gaps(docs, rows, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = packing.pack_pieces(packing.tokenize_pieces(docs, folder)).toPandas()
    expected = Counter(tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    packed["ids"] = packed["ids"].map(lambda b: tuple(np.frombuffer(b, "<u4")))
    whole = packed[packed["doc_id"] != 6].sort_values("piece").groupby("doc_id")["ids"].sum()
    assert Counter(whole) + Counter(packed.loc[packed["doc_id"] == 6, "ids"]) == expected
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= packing.CAPACITY
    assert packing.pack_pieces(packing.tokenize_pieces(nothing, folder)).count() == 0


def test_special_tokens_are_one_id(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a<|endoftext|>b", "<|endoftext|><|endoftext|>", "one  <|endoftext|>  two\n<|endoftext", "<|ENDOFTEXT|>"]
    pieces = packing.tokenize_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces} == {k: tokenizer.encode(t).ids + [packing.END_TOKEN] for k, t in enumerate(texts)}


def test_long_runs_of_white_space_are_encoded(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a" + "\n" * 1_000_000, " " * 1_000_001 + "b", "short"]
    pieces = packing.tokenize_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).toPandas()
    for k, own in pieces.sort_values("piece").groupby("doc_id")["ids"]:
        ids = np.frombuffer(b"".join(own), "<u4").tolist()
        assert ids == tokenizer.encode(texts[k], add_special_tokens=False).ids + [packing.END_TOKEN]


def test_plan_is_optimal_on_small_instances():
    def fewest(items: list[int], bins: tuple[int, ...] = ()) -> int:
        if not items:
            return len(bins)
        tries = {b: k for k, b in enumerate(bins) if b + items[0] <= 10}
        return min([fewest(items[1:], bins[:k] + (b + items[0],) + bins[k + 1 :]) for b, k in tries.items()] + [fewest(items[1:], (*bins, items[0]))])

    rng, over = random.Random(9), 0
    for _ in range(60):
        items = sorted((rng.randint(1, 10) for _ in range(8)), reverse=True)
        plan = packing.plan_sequences(Counter(items), 10)
        held = Counter()
        for n, fixed in plan:
            assert n > 0 and sum(s * k for s, k in fixed) <= 10
            for s, k in fixed:
                held[s] += n * k
        assert held == Counter(items)
        over += sum(n for n, _ in plan) - fewest(items)
    assert over <= 2


def test_shards_are_even_and_gapless(spark, docs, nothing):
    placed = shards.shard_documents(docs, 4).toPandas()
    assert len(placed) == docs.count()
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    many = spark.range(4000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'the same text' ELSE repeat(string(id), int(id % 50)) END AS text")
    size = shards.shard_documents(many, 8).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(size) == 8 and size.max() <= 1.01 * size.min()
    assert shards.shard_documents(nothing).count() == 0


def test_shards_measure_whole_texts(docs, rows):
    placed = shards.shard_documents(docs, 4).collect()
    expected = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == expected
    assert {r.shard for r in placed} <= set(range(4))


def test_personal_data_and_masks(spark, docs, nothing):
    secret = "0123456789abcdef0123"
    texts = [(1, "é mail a.b@c.example.org, ip 1.2.3.4 and 1.2.3.999"), (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 555-0100"),
             *((k, f"see password={secret}{k} or reference release{k}2024final") for k in range(3, 30)), (30, None), (31, "")]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), ("doc_id", "text"))
    shown = {r["doc_id"]: r for r in found.select("doc_id", personal_data.span_texts(found["spans"]).alias("s"), personal_data.mask(found["text"], found["spans"]).alias("t")).collect()}
    assert shown[1]["s"] == "email:7:24,ip:29:36"
    assert shown[2]["t"] == "card <card>, not 4111 1111 1111 1112; <phone>"
    assert shown[5]["t"] == "see password=<identifier> or reference release52024final"
    assert (shown[30]["s"], shown[30]["t"], shown[31]["t"]) == ("", None, "")
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_pattern_spans_equal_plain_expressions(spark):
    """Random texts of the characters that matter, each kind found by one expression and filtered without retries."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind: str, value: str) -> bool:
        digits = [int(d) for d in value if d.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    rng = random.Random(12)
    alphabets = ["01259. ", "0123456789 -", "+()0123456789 .-", "ab1@.-_%é ", "a@.0123 -+", "0. "]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 120))) for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r[0]: r[1] for r in frame.select("doc_id", personal_data.span_texts(personal_data.pattern_spans(F.col("text")))).collect()}
    kinds, seen = list(plain), Counter()
    for k, text in enumerate(texts):
        own = sorted((m.start(), kinds.index(kind), m.end()) for kind in kinds for m in re.finditer(plain[kind], text) if right(kind, m[0]))
        seen.update(kind for _, kind, _ in own)
        assert found[k] == ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in own), text
    assert len(seen) == 4 and min(seen.values()) > 20


def test_addresses_with_parts_of_zero(spark):
    text = "10.0.0.1 0.0.0.0 127.0.0.1 192.168.0.1 010.000.0.0255 10.0.0.256 0.0.0.0300"
    found = spark.createDataFrame([(text,)], "text string").select(personal_data.span_texts(personal_data.pattern_spans(F.col("text")))).first()[0]
    assert found == "ip:0:8,ip:9:16,ip:17:26,ip:27:38,ip:39:53"


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://A.example.com/x?q=1", "<p>é</p>"), (2, "http://b.example.com/", "<p>é</p>"), (3, None, None), (4, "http://a.example.com/\ny", ""), (5, "http://a.example.com/x?q=1", "WARC/1.0\r\n\r\n" * 9)]
    out = f"file://{scratch}/web"
    directory = archives.write_index(archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), out), out)
    read = {r["page_id"]: r for r in archives.read_archives(directory, out).collect()}
    assert [(k, r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in sorted(read.items())] == [
        (1, "response", None, 9), (2, "revisit", 1, 9), (3, "response", None, 0), (4, "revisit", 3, 0), (5, "response", None, 108)]
    assert bytes(read[5]["payload"]) == pages[4][2].encode()
    assert {r[0] for r in archives.find_url(directory, out, "http://a.EXAMPLE.com/x?q=1")} == {1, 5}
    assert archives.find_url(directory, out, "http://nowhere.example.com/") == []


def test_every_capture_of_a_url_is_found(spark, scratch, monkeypatch, nothing):
    """URLs that fill several index blocks, each looked up and compared with a plain filter."""
    monkeypatch.setattr(archives, "LINES_PER_BLOCK", 3)
    rng = random.Random(11)
    urls = [f"http://{host}.example.com/{path}" for host in "abc" for path in range(4)]
    pages = [(k, rng.choice(urls[: 1 + k % 12]), f"<p>{k % 20}</p>") for k in range(120)]
    out = f"file://{scratch}/captures"
    written = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), out)
    directory = archives.write_index(written, out)
    for url in urls:
        found = sorted(archives.find_url(directory, out, url))
        assert [r[0] for r in found] == [k for k, own, _ in pages if own == url]
        assert all(r[3] == base64.b32encode(hashlib.sha1(pages[r[0]][2].encode()).digest()).decode() for r in found)
    empty = nothing.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    out = f"file://{scratch}/no-captures"
    directory = archives.write_index(archives.write_archives(empty, out), out)
    assert archives.read_archives(directory, out).count() == 0 and archives.find_url(directory, out, urls[0]) == []


def test_languages_of_mixed_texts(spark, docs, nothing):
    taught = [(k, sentences(k, 80, "abcdefg"), "aa") for k in range(20)] + [(k, sentences(k, 80, "stuvwxyz"), "zz") for k in range(20, 40)]
    model = language.train(spark.createDataFrame(taught, "doc_id long, text string, lang string"))
    asked = [(1, sentences(50, 60, "abcdefg")), (2, sentences(51, 90, "abcdefg") + " " + sentences(52, 30, "stuvwxyz")), (3, "12 !"), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert (found[1]["lang_pred"], found[1]["languages"]) == ("aa", {"aa": 1.0})
    assert found[2]["lang_pred"] == "aa" and abs(found[2]["languages"]["zz"] - 0.25) < 0.08
    assert all(found[k]["lang_pred"] == "und" and found[k]["score"] == 0 for k in (3, 4, 5))
    assert language.identify_languages(docs, language.train(nothing)).count() == docs.count()


def test_toxicity_on_texts_held_out(spark, docs, nothing):
    rng = random.Random(3)
    rows = []
    for k in range(900):
        words = sentences(k + 100, 60).split()
        if k % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["zorkish", "zorkishly", "zorkisher"])
        rows.append((k, " ".join(words), "en", int(k % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(frame.where("doc_id < 700").drop("toxic"), frame.select("doc_id", "toxic"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame, model).collect()}
    right = [(scored[k] >= 0.5) == bool(toxic) for k, _, _, toxic in rows[700:]]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, toxicity.train(docs, frame.where("false"))).collect())


def test_all_other_labels_set_the_thresholds(spark, monkeypatch):
    """Few documents are fitted, yet a rare language has a threshold of its own from all its labels."""
    rows = [(k, sentences(k, 30, "stuvwxyz" if k % 20 == 0 else "abcdefg"), "zz" if k % 20 == 0 else "aa", int(k % 3 == 0)) for k in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, threshold = [], toxicity._threshold
    monkeypatch.setattr(toxicity, "_threshold", lambda counts: seen.append(int(counts["count"].sum())) or threshold(counts))
    toxicity.train(frame.drop("toxic"), frame.select("doc_id", "toxic"), 100)
    assert len(seen) == 3 and seen[0] == seen[1] + seen[2] > 1050 and 40 <= seen[2] <= 60


def test_toxicity_reads_whole_words_and_unspaced_scripts():
    words = toxicity.words_of(pa.array(["conformist conformable Conformist", "今日は良い天気です", "ตัวอย่าง", None]))
    first, second, again = words.places[:3]
    assert first == again != second
    parts = [set(words.parts[words.ends[k] : words.ends[k + 1]].tolist()) for k in (first, second)]
    assert parts[0] != parts[1] and len(parts[0] & parts[1]) == 4
    assert np.diff(words.bounds).tolist() == [5, 11, 10, 2]


def test_fingerprints_follow_shared_text(spark, docs, nothing):
    ranks = fingerprints.rarity_ranks(docs)
    a, b = sentences(60, 400), sentences(61, 400)
    whole, same, half, other = fingerprints.digests(pa.array([a, a, a[:1000] + b[1000:], b]), ranks)
    assert whole == same and fingerprints.likeness(whole, same) == 1
    assert fingerprints.likeness(whole, other) < 0.15 < 0.3 < fingerprints.likeness(whole, half) < 0.9
    assert len(set(fingerprints.digests(pa.array(["", None, "a", "b"]), ranks))) == 3
    assert fingerprints.fingerprint(docs, ranks).count() == docs.count()
    assert fingerprints.fingerprint(nothing, ranks).count() == 0


def plain_digest(text: str, ranks: np.ndarray) -> bytes:
    """The digest of one text, window by window."""
    data, f = text.encode(), fingerprints
    rank = [int(ranks[level]) for level in f.entropy_levels(np.frombuffer(data, np.uint8))]
    wins = Counter(min((rank[j], j) for j in range(k, min(k + f.NEIGHBOURS, len(rank)))) for k in range(len(rank)) if rank[k] < f.LEVELS)
    features = []
    for place in sorted(j for (_, j), n in wins.items() if n >= f.WINS):
        h = np.zeros(1, np.uint64)
        for at in range(place, place + f.WINDOW, 8):
            h = mix(h + np.uint64(int.from_bytes(data[at : at + 8], "little")))
        features.append(int(h[0]))
    features = features or [int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")]
    filters = []
    for n, feature in enumerate(dict.fromkeys(features)):
        if n % f.FILTER_FEATURES == 0:
            filters.append([0] * f.FILTER_BITS)
        for k in range(f.BITS_PER_FEATURE):
            filters[-1][(feature >> 11 * k) % f.FILTER_BITS] = 1
    return b"".join(int("".join(map(str, bits)), 2).to_bytes(f.FILTER_BITS // 8, "big") for bits in filters)


def test_digests_equal_plain_ones(docs, rows):
    """Texts side by side in one column don't touch each other's digests."""
    ranks = fingerprints.rarity_ranks(docs)
    texts = [r[1] or "" for r in rows if len(r[1] or "") < 20_000] + [sentences(71, 30) + " " + "=" * 90 + sentences(72, 9), "a" * 31, sentences(73, 7)[:32]]
    assert fingerprints.digests(pa.array(texts), ranks) == [plain_digest(t, ranks) for t in texts]


def test_entropy_levels_equal_direct_counts():
    data = np.frombuffer(sentences(70, 60).encode(), np.uint8)
    levels = fingerprints.entropy_levels(data)
    for k in range(0, len(levels), 7):
        n = np.array(list(Counter(data[k : k + fingerprints.WINDOW].tolist()).values()))
        assert abs(levels[k] - 255 * (1 - (n * np.log2(n)).sum() / (32 * 5))) <= 1.01


def test_tree_weighting_equals_recursion(spark, monkeypatch):
    """The mixture of a tiny corpus against the textbook recursion over explicit contexts."""
    texts = ["abab", "abba", "b"]
    frame = spark.createDataFrame([*((k, t, True) for k, t in enumerate(texts)), (9, "abc", False), (10, None, False)], "doc_id long, text string, learned boolean")
    found = {r["doc_id"]: r for r in language_model.score_texts(frame).collect()}
    depth, edge = language_model.DEPTH, language_model.EDGE

    def steps(text: str):
        data = [edge] * depth + list(text.encode()) + [edge]
        for k in range(depth, len(data)):
            for bit in range(8):
                yield tuple(reversed(data[k - depth : k])), (bit, data[k] >> (8 - bit)), data[k] >> (7 - bit) & 1

    seen: Counter = Counter()
    for context, spelled, one in (s for t in texts for s in steps(t)):
        for d in range(depth + 1):
            seen[context[:d], spelled, one] += 1

    def log_kt(zeros: int, ones: int) -> float:
        return sum(np.log(k + 0.5) for k in range(zeros)) + sum(np.log(k + 0.5) for k in range(ones)) - sum(np.log(k + 1) for k in range(zeros + ones))

    def weighted(context: tuple, spelled: tuple) -> tuple[float, float]:
        own = log_kt(seen[context, spelled, 0], seen[context, spelled, 1])
        if len(context) == depth:
            return own, own
        below = {c for c, s, _ in list(seen) if s == spelled and len(c) == len(context) + 1 and c[:-1] == context}
        return np.logaddexp(own, sum(weighted(c, spelled)[0] for c in below)) - np.log(2), own

    def chance(context: tuple, spelled: tuple, one: int, d: int = 0) -> float:
        n = [seen[context[:d], spelled, b] for b in (0, 1)]
        estimate = (n[one] + 0.5) / (sum(n) + 1)
        if d == depth:
            return estimate
        both, own = weighted(context[:d], spelled)
        share = np.exp(own - np.log(2) - both)
        return share * estimate + (1 - share) * chance(context, spelled, one, d + 1)

    for doc_id, text in ((0, "abab"), (9, "abc"), (10, "")):
        assert found[doc_id]["score"] == pytest.approx(sum(np.log10(chance(*s)) for s in steps(text)), rel=1e-4)
    counts = Counter(["abab", "abba", "b", "", "", ""])
    expected = sum(np.log10((counts[t] + 0.1) / (6 + 0.1 * 5)) for t in ("abc", ""))
    assert (found[9]["n_tokens"], found[9]["n_known"], found[9]["train_tokens"]) == (2, 1, 6)
    assert found[9]["base_score"] == pytest.approx(expected)


def test_probabilities_do_not_depend_on_blocks(docs, monkeypatch):
    """Many small blocks find what one block finds; only texts and what was found for them are shuffled after the counts are stored."""
    learned = docs.selectExpr("*", "doc_id % 3 != 0 AS learned")
    one = language_model.score_texts(learned)
    assert one._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    rows = lambda scored: sorted(scored.toPandas().fillna(-1).itertuples(index=False, name=None))
    for a, b in zip(rows(one), rows(language_model.score_texts(learned)), strict=True):
        assert a == pytest.approx(b, rel=1e-5)


def test_probabilities_of_odd_rows(docs, nothing):
    scored = language_model.score_texts(docs.selectExpr("*", "true AS learned")).toPandas()
    assert len(scored) == docs.count() and (scored["score"] < 0).all()
    assert language_model.score_texts(nothing.selectExpr("*", "true AS learned")).count() == 0
