"""Operators on documents against brute-force versions, over small rows that the tests make up."""

import hashlib
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import chunks, decontaminate, quality, sentencepieces, sharding, simhash, substrings, suffixes, token_files

SCHEMA = "doc_id bigint, text string, chunk string, row int"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list:
    """Random words, shared passages, copies, near copies, odd white space, control characters and empty texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdéßñ漢", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = words(40)
    texts = [" ".join(words(rng.randint(1, 120))) for _ in range(60)]
    texts += [" ".join(words(15) + passage[k:k + 30] + words(9)) for k in range(8)]
    texts += [texts[3]] * 3 + [texts[5] + " end", texts[5].upper(), "\n".join(passage), " ".join(passage) + "\t"]
    texts += ["a " * 300, "x" * 500, None, "", " ", "\x00\x01 \x00", "one", "two  spaces\r\n here ", "▁mark ▁", "  wide　 \n x"]
    return texts + [" ".join(words(6000))]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    random.Random(1).shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "other", i) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, none):
    seen, expected = set(), {}
    for i, text in rows:
        words = SPACE.findall(text or "")
        cut = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                cut[k:k + 20] = [True] * 20
            seen.add(window)
        left = " ".join(w for w, c in zip(words, cut, strict=True) if not c) if any(cut) else text
        expected[i] = (left, len(words), sum(cut))
    # Tiny chunks and buckets, so that windows meet across them.
    got = substrings.remove_repeats(docs, chunk_bytes=2000, bucket_bytes=4000).collect()
    assert {r.row.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected
    assert sum(r.n_removed for r in got) > 200
    assert substrings.remove_repeats(none).count() == 0


def test_repeated_strings(docs, rows, none):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        cut = np.zeros(len(data), bool)
        for k, string in enumerate(own):
            if string in seen:
                cut[k:k + 50] = True
        seen.update(own)
        spans = int((cut & ~np.r_[False, cut[:-1]][: len(cut)]).sum())
        expected[i] = (np.frombuffer(data, np.uint8)[~cut].tobytes(), len(data), int(cut.sum()), spans)
    # Tiny chunks, and ranges so small that frequent tokens fill several.
    for bucket_bytes in (200, 4000):
        got = suffixes.remove_repeats(docs, chunk_bytes=2000, bucket_bytes=bucket_bytes, sampled=1).collect()
        assert {r.row.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected
    assert suffixes.remove_repeats(none).count() == 0


@pytest.fixture()
def range_sizes(scratch, monkeypatch):
    """Bytes of text that each range of suffixes has compared so far."""
    compare = suffixes.compare

    def measured(rows, length):
        with open(os.path.join(scratch, uuid.uuid4().hex), "w") as file:
            file.write(str(sum(len(text) for row in rows["texts"].to_pylist() for text in row)))
        return compare(rows, length)

    monkeypatch.setattr(suffixes, "compare", measured)
    return lambda: [int(open(os.path.join(scratch, name)).read()) for name in os.listdir(scratch)]


def test_strings_around_a_frequent_line_are_spread(spark, range_sizes):
    """Made-up texts that share one line after different words: no range gets the blocks of all of them."""
    rng = random.Random(5)
    line = "this made-up line stands in every one of the texts, whatever comes before it"
    texts = ["".join(rng.choices("abcdefgh ", k=90)) + line + "".join(rng.choices("abcdefgh ", k=60)) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = [text[k:k + 50] for k in range(len(text) - 49)]
        expected[i] = len({k + j for k, string in enumerate(own) if string in seen for j in range(50)})
        seen.update(own)
    got = suffixes.remove_repeats(table, chunk_bytes=4000, bucket_bytes=4000, sampled=1).collect()
    assert {r.row.doc_id: r.n_removed for r in got} == expected
    assert max(range_sizes()) < 10_000


def test_many_copies_of_one_text_leave_all_ranges(spark, range_sizes):
    """Made-up texts, two of each, and 200 of the one with the smallest hash."""
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(300)]
    copied = min(texts, key=lambda t: np.uint64(xxhash.xxh64_intdigest(t.encode(), 42)).astype(np.int64))
    table = spark.createDataFrame(list(enumerate(texts * 2 + [copied] * 200)), "doc_id bigint, text string").repartition(3)
    got = suffixes.remove_repeats(table, chunk_bytes=8000, bucket_bytes=4000, sampled=1).collect()
    assert sum(r.n_removed for r in got) == 500 * 200
    assert len(range_sizes()) == 800 * 200 // 4000


def test_strings_of_a_few_short_texts(spark):
    table = spark.createDataFrame([(1, "x" * 40), (2, None), (3, "")], "doc_id bigint, text string")
    assert {r.row.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(table).collect()} == {1: b"x" * 40, 2: b"", 3: b""}


def test_rows_with_the_same_or_no_id(spark):
    text = " ".join(map(str, range(30)))
    odd = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text)], "doc_id bigint, text string")
    cut = substrings.remove_repeats(odd).collect()
    assert sorted((r.row.doc_id or 99, r.n_removed) for r in cut) == [(4, 0), (4, 30), (99, 30), (99, 30)]
    strings = suffixes.remove_repeats(odd).collect()
    assert sorted((r.row.doc_id or 99, r.n_removed > 0) for r in strings) == [(4, False), (4, False), (99, True), (99, True)]


def test_rows_without_ids_are_dealt_over_chunks(spark):
    """Made-up texts that share a passage, all without an id or all with the same one."""
    shared = " ".join(f"s{k}" for k in range(25))
    texts = [f"{shared} " + " ".join(f"t{i}x{k}" for k in range(30)) for i in range(60)]
    for same in (None, 7):
        table = spark.createDataFrame([(same, t) for t in texts], "doc_id bigint, text string")
        dealt = chunks.into_chunks(table, id_col="doc_id", text_col="text", chunk_bytes=1000, bucket_bytes=1000)
        assert max(r["count"] for r in dealt.docs.groupBy("chunk").count().collect()) < 15
        cut = substrings.remove_repeats(table, chunk_bytes=1000, bucket_bytes=1000).collect()
        first = min(texts, key=lambda t: np.uint64(xxhash.xxh64_intdigest(t.encode(), 42)).astype(np.int64))
        assert sorted(r.text for r in cut) == sorted([first] + [t[len(shared) + 1:] for t in texts if t != first])
        strings = suffixes.remove_repeats(table, chunk_bytes=1000, bucket_bytes=1000).collect()
        assert {r.n_removed for r in strings} == {0}


def test_near_duplicates(docs, rows, none):
    prints = {}
    for i, text in rows:
        words = SPACE.findall((text or "").translate(LOWER))
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = simhash.group_near_duplicates(docs).collect()
    assert {r.id: (r.fingerprint % 2 ** 64, r.component) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 5
    assert simhash.group_near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up copies with missing and repeated ids."""
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(None, a), (3, a), (None, b), (None, b), (5, c), (5, c.upper()), (5, c), (9, c)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, b), (3, a), (5, c)]


def test_near_links_connect_a_chain():
    chain = np.array([(1 << k) - 1 for k in range(0, 60, 3)], np.int64)
    assert len(simhash.near_links(chain, 3)) == len(chain) - 1
    assert not simhash.near_links(np.array([0, 15], np.int64), 3)


def test_near_links_of_many_prints_under_one_key_connect_the_same_groups():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 32, 900)
    prints = np.unique(np.r_[base, base[:300] ^ (1 << rng.integers(0, 32, 300)), base[:200] ^ 7 << 5]) + (5 << 40)

    def groups(links):
        names = {p: p for p in prints.tolist()}
        for _ in range(20):
            for a, b in links:
                names[a] = names[b] = min(names[a], names[b])
        return names

    assert len(prints) > simhash.MANY
    assert groups(simhash.near_links(prints, 3)) == groups(simhash.near_links_among(prints, 3))


def test_benchmark_passages(spark, docs, rows, none):
    texts = [t or "" for _, t in rows]
    items = [("a", " ".join(texts[9].split()[2:30]).upper()), ("b", texts[11] + "!"), ("b", texts[11]), ("c", "ONE"), ("d", None), ("e", "..."), (None, "two spaces"), ("f", "nowhere to be found")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for name, text in items:
        words = word.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(name)
    expected = {}
    for i, text in rows:
        words = word.findall((text or "").translate(LOWER))
        hit, found = [False] * len(words), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if names := windows.get(tuple(words[k:k + n])):
                    hit[k:k + n] = [True] * n
                    found |= names
        expected[i] = (len(words), sum(hit), sorted(found - {None}))
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.find_contamination(docs, bench).collect()
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    assert decontaminate.find_contamination(none, bench).count() == 0
    assert {r.n_hit for r in decontaminate.find_contamination(docs, bench.limit(0)).collect()} == {0}


def test_piece_ids(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentencepieces.encode_and_decode(docs, path, batch_rows=17).collect()
    assert {r.row.doc_id: (r.ids, r.decoded) for r in got} == {
        i: (whole.encode(t or ""), whole.decode(whole.encode(t or ""))) for i, t in rows}
    assert sentencepieces.encode_and_decode(none, path).count() == 0


def test_token_files(spark, docs, rows, none, scratch):
    named = ["x<|endoftext|>y", "a <|endoftext|> b c", "<|endoftext|>", "<|endoftext |>"]
    rows = rows + [(2000 + i, t) for i, t in enumerate(named)]
    docs = docs.union(spark.createDataFrame([(i, t, "other", i) for i, t in rows[-4:]], SCHEMA))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    token_files.write_token_ids(docs, f"{scratch}/ids", path, end_id=2, batch_rows=17)
    got = token_files.read_token_ids(spark, f"{scratch}/ids")
    expected, start = {}, 0
    for i, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    checked = got.withColumn("crc", token_files.ids_crc32(got["ids"])).collect()
    assert {r.doc_id: (r.start, r.ids, r.crc) for r in checked} == expected
    token_files.write_token_ids(none, f"{scratch}/none", path, end_id=2)
    assert token_files.read_token_ids(spark, f"{scratch}/none").count() == 0


def repeated_words(words: list) -> int:
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    return len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)})


def test_repeated_windows_with_similar_hashes(spark):
    """Two different windows whose hashes share their leading bits stand between each other's copies."""
    windows = [(7 << 24) + 1 if k in (10, 30) else (7 << 24) + 2 if k in (20, 40) else k for k in range(50)]
    table = spark.createDataFrame([(windows,)], "grams array<bigint>").withColumn("ordered", quality.ordered_windows(F.col("grams")))
    assert table.select(quality.repeat_words(F.col("ordered"))).first()[0] == 4 * 5


def test_quality_counts_and_verdicts(spark, docs, rows, none):
    extra = [(1000, "x y z q w e r t y u\nx y z q w e r t y u\n \n# | $ a"), (1001, "a b c d e f a b c d e f a b c d e")]
    table = docs.union(spark.createDataFrame([(i, t, "other", i) for i, t in extra], SCHEMA))
    trusted = docs.where("doc_id % 2 = 0")
    got = {r.doc_id: r for r in quality.assess_quality(table, trusted).collect()}
    for i, text in [r for r in rows if len(r[1] or "") < 5000] + extra:
        words = SPACE.findall(text or "")
        lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
        q, repeats = got[i].quality, repeated_words(words)
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeats, failed)
        assert not (failed and q.kept)
    assert got[0].chunk == "other"
    assert quality.assess_quality(none, trusted).count() == 0


def test_quality_score_separates_held_out_junk(spark):
    """Trusted prose against shouted text; the even half is labelled, the odd half is judged."""
    rng = random.Random(3)
    prose = [f"w{k}" for k in range(300)]
    made_up = [(i, " ".join(w.upper() + "!!" if i % 10 < 2 else w for w in rng.choices(prose, k=80))) for i in range(400)]
    table = spark.createDataFrame(made_up, "doc_id bigint, text string")
    trusted = table.where("doc_id % 2 = 0 AND doc_id % 10 >= 2")
    kept = {r.doc_id for r in quality.assess_quality(table, trusted).where("quality.kept").collect()}
    assert kept == {i for i, _ in made_up if i % 10 >= 2}


def test_shards(spark, docs, none):
    shards = [f"s{i}" for i in range(40)]
    table = sharding.lookup_table(shards)
    loads = np.bincount(table)
    assert len(table) == 65537 and loads.max() - loads.min() <= 1
    fewer = sharding.lookup_table(shards[:-1])
    assert np.mean(np.array(table) != np.array(fewer)) < 0.1
    placed = sharding.assign_shards(docs.union(docs), shards)
    assert placed.count() == 2 * docs.count()
    assert placed.groupBy("row.doc_id").agg({"shard": "collect_set"}).where("size(`collect_set(shard)`) <> 1").count() == 0
    assert sharding.assign_shards(none, shards).count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_word_digest_of_spaces(spark):
    text = spark.createDataFrame([(" a\t\tb \n",)], "text string")
    assert text.select(substrings.one_spaced(text["text"])).first()[0] == "a b"
    assert hashlib.sha256(b"a b").hexdigest()
