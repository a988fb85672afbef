import random
import re

import xxhash

from orderflux.llm import near_dedup as nd
from orderflux.llm.common import read_table
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=3):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def flipped(value, bits, r):
    for b in r.sample(range(64), bits):
        value ^= 1 << b
    return value


def test_groups_equal_brute_force_on_crowded_fingerprints(spark):
    """A dense cluster, a long chain and scattered fingerprints, with blocks small enough to split cells."""
    r = random.Random(5)
    centre, chain = r.getrandbits(64), [r.getrandbits(64)]
    for _ in range(40):
        chain.append(flipped(chain[-1], 3, r))
    values = {*chain, centre, 0, 1, *(flipped(centre, r.randint(1, 5), r) for _ in range(300)), *(r.getrandbits(64) for _ in range(200))}
    values = r.sample(sorted(values), len(values))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(signed, "node bigint, print bigint").repartition(4)
    want = plain_groups(dict(enumerate(values)))
    for block in (2048, 16):
        edges = nd.near_edges(nodes, block_nodes=block)
        got = {i: i for i in want} | {x["node"]: x["component"] for x in nd.components(edges).collect()}
        assert got == want


def test_odd_texts(spark):
    texts = odd_texts()
    got = {r["doc_id"]: r for r in nd.near_groups(documents(spark, texts, print="1", node="2", component="3")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints)
    assert nd.near_groups(documents(spark, [])).count() == 0


def test_removal_keeps_one_of_each_group(spark):
    docs = documents(spark, odd_texts(), _x="map(1, 2)")
    kept = nd.remove_near_duplicates(docs)
    want = {*plain_groups({i: plain_fingerprint(t) for i, t in enumerate(odd_texts())}).values()}
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == want


def test_report_on_tables(spark):
    folder = data_dir("sf0.001")
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in read_table(spark, folder, "documents").collect()}
    got = nd.near_duplicates(spark, folder).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(prints)
    assert all(r["fingerprint"] == f"{prints[r['doc_id']]:016x}" for r in got)
