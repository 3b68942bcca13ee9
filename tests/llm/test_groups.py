"""Near duplicates, mixing, placement and neighbours against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedstar.llm.components import connected_components
from feedstar.llm.mixing import mix_sources
from feedstar.llm.neighbours import nearest_vectors
from feedstar.llm.sharding import assign_shards, fill_slots
from feedstar.llm.simhash import keep_one_of_each, link_fingerprints, near_duplicates


def groups_of(nodes, links):
    """The least reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = groups_of({n for link in links for n in link}, links)
    assert found == {n: least for n, least in expected.items() if any(n in link and link[0] != link[1] for link in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_keep_every_group_across_tiles(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(150)}
    for seed in list(bits)[:20]:
        for _ in range(6):
            seed ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            bits.add(seed)
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = link_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"), radius=4, tile=16)
    distance = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    found = [tuple(row) for row in links.collect()]
    assert all(distance(a, b) for a, b in found)
    near = [(a, b) for a in signed for b in signed if a < b and distance(a, b) <= 4]
    assert groups_of(signed, found) == groups_of(signed, near)


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) for _ in range(n))
    long = text(800)
    texts = [None, "", " \n", long, long.upper(), long + " one more word", text(300), "two words", "Two\twords", *(text(60) for _ in range(20))]
    docs = spark.createDataFrame([(10 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    expected = {}
    for i, t in enumerate(texts):
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        expected[10 + i] = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in expected for b in expected if a < b and (expected[a] ^ expected[b]).bit_count() <= 4]
    found = {row[0]: (row[1] % (1 << 64), row[2]) for row in near_duplicates(docs).collect()}
    least = groups_of(expected, links)
    assert found == {i: (expected[i], least[i]) for i in expected}
    loose = spark.createDataFrame([(None, long, "x"), (None, long, "x"), (13, long, "x")], docs.schema)
    kept = keep_one_of_each(docs.union(loose))
    assert kept.columns == docs.columns
    assert Counter(row[0] for row in kept.collect()) == Counter(set(least.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_capped_targets(spark):
    sizes = {"a": 400, "b": 3000, None: 500, "c": 40}
    docs = [(f"{s}{i}", s, "w " * (1 + i % 7), 0) for s, n in sizes.items() for i in range(n)] + [("none", "b", None, 0), ("blank", "b", " ", 0)]
    df = spark.createDataFrame(docs, "doc_id string, source string, text string, size int")
    rows = mix_sources(df).collect()
    assert len(rows) == len(docs)
    held, taken, target = defaultdict(int), defaultdict(int), {}
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        held[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    weights, full = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        level = (1.5 * sum(held.values()) - sum(full.values())) / sum(free.values())
        over = {s: 2 * held[s] for s, w in free.items() if level * w > 2 * held[s]}
        if not over:
            break
        full |= over
    expected = full | {s: level * w for s, w in free.items()}
    assert {s: round(t, 6) for s, t in target.items()} == {s: round(t, 6) for s, t in expected.items()}
    assert all(abs(taken[s] - expected[s]) <= 7 for s in expected)
    assert {tuple(r) for r in mix_sources(df.repartition(5)).collect()} == {tuple(r) for r in rows}
    assert mix_sources(df.limit(0)).count() == 0


def test_mixed_documents_without_or_with_shared_ids(spark):
    # Every id, and none, occurs in all three sources.
    docs = spark.createDataFrame([(None if i < 5 else i, s, f"{s} {i} two three") for i in range(60) for s in ("a", "b", "c")], "doc_id long, source string, text string")
    wanted = Counter()
    for row in mix_sources(docs).collect():
        wanted[row["doc_id"], row["source"]] += row["times"]
    assert len({wanted[None, s] for s in ("a", "b", "c")}) > 1
    assert Counter((row["doc_id"], row["source"]) for row in corpus_pipeline.mix(spark, docs, "").collect()) == +wanted


def test_slots_are_even_and_move_little():
    names = [f"s{i}" for i in range(20)]
    before = fill_slots(names, 10_007)
    shares = Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    after = fill_slots(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.15 * len(before)


def test_shards_cover_every_row(spark):
    docs = spark.createDataFrame([(i % 500 if i % 10 else None, f"t{i}", "old") for i in range(3000)], "doc_id long, text string, shard string")
    placed = assign_shards(docs, ["a", "b", "c"]).cache()
    assert placed.count() == 3000 and set(placed.columns) == set(docs.columns)
    assert placed.where("doc_id is not null").groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert all(800 < n < 1200 for n in Counter(r["shard"] for r in placed.collect()).values())
    assert assign_shards(docs.limit(0), ["a"]).count() == 0


def test_nearest_vectors_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[30] = vectors[20]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_vectors(df, df.where("vec_id % 20 == 0"), count=10, block=400).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    assert set(found) == set(range(0, 1500, 20)) and all(len(rows) == 10 for rows in found.values())
    right = 0
    for query, rows in found.items():
        products = (vectors * vectors[query]).sum(1)
        assert all(vec != query and abs(products[vec] - score) < 1e-9 for vec, score in rows)
        assert rows == sorted(rows, key=lambda x: (-x[1], x[0]))
        products[query] = -np.inf
        right += len({vec for vec, _ in rows} & set(np.argsort(-products)[:10].tolist()))
    assert right >= 0.9 * 10 * len(found)
    few = df.where("vec_id < 4")
    assert nearest_vectors(few, few.where("vec_id = 0")).count() == 3
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0
