"""Document operators against plain Python versions, on made-up texts with odd rows."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from linework.llm import decontamination, packing, sharding, simhash, substrings, tokens
from linework.llm.queries import tokenizer_path

DOC_COLUMNS = "doc_id long, text string, lang string, fingerprint string, words string, quality string"


def texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["été", "Straße", "中文", "a b", "x y"]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, base, rows = words(60), words(200), [None, "", "  \t\n", "one", "Two words", "one", None]
    for i in range(60):
        own = words(rng.randint(1, 120))
        if i % 3 == 0:
            own[len(own) // 2:0] = passage[i % 7:50 + i % 9]
        if i % 5 == 0:
            own = list(base)
            own[i] = f"changed{i}"
        rows.append(rng.choice([" ", "\n", " \v"]).join(own))
    return rows + rows[10:20] + ["same " * 500, "same " * 700, "  ".join(base) + "\n"]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts under shuffled ids, with columns named like the operators' own."""
    ids = list(range(0, 10 * len(texts()), 10))
    random.Random(1).shuffle(ids)
    rows = [(i, t, "en", "f", "w", "q") for i, t in zip(ids, texts())]
    return spark.createDataFrame(rows, DOC_COLUMNS).repartition(5).checkpoint()


def as_dict(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def removed_by_hand(rows: dict[int, str | None], window: int) -> dict[int, tuple]:
    words = {i: (t or "").encode().split() for i, t in rows.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("at_once, most", [(1_500_000, 3_000_000), (400, 3_000_000), (400, 100)])
def test_repeated_passages_equal_a_search_over_all_windows(spark, documents, monkeypatch, at_once, most):
    monkeypatch.setattr(substrings, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(substrings, "MATCHED_BYTES", 6 * at_once)
    monkeypatch.setattr(substrings, "MOST_WORDS", most)  # beyond it, windows are dealt out again
    expected = removed_by_hand({r.doc_id: r.text for r in documents.collect()}, 13)
    cut = substrings.remove_repeated_passages(documents).select("doc_id", "cut.*").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(b" ".join(r.text.encode().split())).hexdigest())
            for r in cut} == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_the_rest_of_an_overfull_bucket_is_compared_as_well(spark, monkeypatch):
    """The last document comes after the others were dealt out, and repeats the first one."""
    monkeypatch.setattr(substrings, "MATCHED_BYTES", 100)
    monkeypatch.setattr(substrings, "WORDS_AT_ONCE", 250)
    monkeypatch.setattr(substrings, "MOST_WORDS", 249)
    texts = {i: " ".join(f"w{i % 4}x{k}" for k in range(40)) for i in range(1, 6)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.cut.n_removed for r in substrings.remove_repeated_passages(df).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 0, 5: 40}


def test_white_space_between_kept_words_stays(spark):
    long = "\n".join(f"v{i}" for i in range(20))
    df = spark.createDataFrame([(1, long), (2, f"  a\n\n  b\n{long}\n\tc  d\n"), (3, "x\n y")], "doc_id long, text string")
    found = {r.doc_id: r.cut.text for r in substrings.remove_repeated_passages(df).collect()}
    assert found == {1: long, 2: "  a\n\n  b\nc  d\n", 3: "x\n y"}


def test_passages_of_rows_without_id_and_repeated_rows_stay(spark):
    long = " ".join(f"v{i}" for i in range(20))
    df = spark.createDataFrame([(None, long), (1, long), (1, long), (2, long), (3, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.cut.n_removed) for r in substrings.remove_repeated_passages(df).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 20), (3, 0)]


def simhash_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked) -> dict:
    """Smallest node reachable from each node, by repeated merging."""
    group = {n: n for n in nodes}
    for a, b in linked:
        a, b = group[a], group[b]
        if a != b:
            group = {n: min(a, b) if g in (a, b) else g for n, g in group.items()}
    return group


def test_simhash_groups_equal_a_comparison_of_all_pairs(documents):
    prints = {r.doc_id: simhash_by_hand(r.text) for r in documents.collect()}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    group = components(prints, pairs)
    assert as_dict(simhash.near_duplicates(documents)) == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = {r.doc_id for r in simhash.drop_near_duplicates(documents).collect()}
    assert kept == set(group.values())


@pytest.mark.parametrize("pairs_at_once", [1 << 17, 50])
def test_trie_join_finds_every_near_pair(monkeypatch, pairs_at_once):
    import numpy as np
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", pairs_at_once)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(50, rng.integers(0, 5), replace=False))
            for c in centres for _ in range(12)]
    values = np.unique(np.array(near, dtype=np.uint64))
    pairs = [(a, b) for a in range(len(values)) for b in range(a) if values[a] >> np.uint64(56) == values[b] >> np.uint64(56)
             and int(values[a] ^ values[b]).bit_count() <= 3]
    assert dict(enumerate(simhash.trie_links(values, 8, 3).tolist())) == components(range(len(values)), pairs)


def test_benchmark_items_are_found_exact_and_nearly_so(spark, documents, monkeypatch):
    rng = random.Random(9)
    items = [[f"item{i}x{j}" for j in range(n)] for i, n in enumerate([5, 9, 14, 30, 60])]
    filler = [f"filler{i}" for i in range(500)]

    def around(words: list[str]) -> str:
        return " ".join(rng.sample(filler, 40) + words + rng.sample(filler, 33))

    changed, short = list(items[4]), items[3][:28]
    changed[1] = "other"
    half = items[3][:15]
    planted = [(10_000 + i, around(words)) for i, words in enumerate([*items, changed, short, half])]
    planted += [(10_100, " ".join(items[3]).upper().replace(" ", ", ")), (None, around(items[3])), (10_000, planted[0][1])]
    benchmark = spark.createDataFrame(
        [(i, " ".join(words)) for i, words in enumerate(items)] + [(7, None), (8, "too short"), (None, "a b c d e f")],
        "item_id long, text string")
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {(10_000, 0), (10_001, 1), (10_002, 2), (10_003, 3), (10_004, 4), (10_005, 4), (10_006, 3), (10_100, 3)}
    assert found[10_004, 4].similarity == 1 and found[10_004, 4].first_word == 40 and found[10_004, 4].n_words == 60
    assert found[10_005, 4].similarity == pytest.approx(54 / 58)
    left = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert left == {r.doc_id for r in docs.collect()} - {d for d, _ in found}
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)  # as for a large benchmark
    assert {(r.doc_id, r.item_id): r for r in decontamination.find_passages(docs, benchmark).collect()} == found


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_benchmark_items_are_found_with_parts_in_another_order(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    question, answer, other = ([f"{kind}{i}" for i in range(n)] for kind, n in (("q", 40), ("a", 10), ("o", 60)))
    texts = [answer + question + other, other + answer + question, answer + question, (question + answer)[:47]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(question + answer))], "item_id long, text string")
    found = {r.doc_id: (r.similarity, r.first_word) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {0: (42 / 50, 0), 1: (42 / 50, 60), 2: (42 / 50, 0), 3: (43 / 46, 0)}


def test_sequences_hold_every_text_once_within_their_tokens(spark, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    lengths, odd = (16, 64, 128), ["中文字" * 300, "a\n  b\n\n" * 200, "x<|endoftext|> y" * 90, "Zm9v" * 400]
    documents = documents.select("doc_id", "text").union(
        spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    rows = packing.pack_documents(documents, tokenizer_path(), lengths).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.first_token, r.text))
        sequences[r.sequence].append(r)
        assert len(tokenizer.encode(r.text, add_special_tokens=False).ids) == r.n_tokens
    whole = {r.doc_id: r.text for r in documents.collect() if r.text and not r.text.isspace()}
    assert {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()} == whole
    for own in sequences.values():
        held = sum(r.n_tokens for r in own)
        assert {r.sequence_length for r in own} == {min(x for x in lengths if x >= held)}
        assert sorted(r.position for r in own) == list(range(len(own)))
    assert sum(r.n_tokens for r in rows) > 0.85 * sum(own[0].sequence_length for own in sequences.values())


def test_packing_takes_one_python_worker_for_each_task(spark, documents):
    packed = packing.pack_documents(documents, tokenizer_path())
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_counting_tokens_takes_less_memory_than_the_texts():
    texts = pa.array([b"the cat sat on a mat " * 1000] * 300)
    usual = pa.default_memory_pool()
    counted = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(counted)
    try:
        counts = tokens.count_tokens(texts, tokenizer_path())
    finally:
        pa.set_memory_pool(usual)
    assert len(set(counts.tolist())) == 1 and counts[0] >= 6000
    assert counted.max_memory() < texts.nbytes / 2


def test_equal_texts_share_a_shard_and_shards_are_even(spark, documents):
    placed = {r.doc_id: r for r in sharding.assign_shards(documents, shards=4).collect()}
    text = {r.doc_id: r.text or "" for r in documents.collect()}
    assert placed.keys() == text.keys()
    assert all(placed[i].size == len(t.encode()) + 16 for i, t in text.items())
    shards, homes = defaultdict(list), defaultdict(set)
    for i, r in placed.items():
        shards[r.shard].append(r)
        homes[text[i]].add(r.shard)
    assert all(len(h) == 1 for h in homes.values()) and sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) < 1.05 * min(sizes)


def test_a_large_group_gets_a_shard_of_its_own():
    sizes = [1000] + [1] * 900
    chosen = sharding.balance(sizes, 4)
    assert sorted(Counter(chosen).values()) == [1, 300, 300, 300]
    assert sharding.balance([], 4) == [] and sharding.balance([5], 4) == [0]


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for result in (substrings.remove_repeated_passages(empty), simhash.near_duplicates(empty),
                   packing.pack_documents(empty, tokenizer_path()), sharding.assign_shards(empty)):
        assert result.count() == 0
