"""SimHash groups, boilerplate lines and benchmark matches against plain searches."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import simhash
from quayside.llm.boilerplate import drop_boilerplate
from quayside.llm.components import component_of
from quayside.llm.contamination import contamination

ODD = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (None, "no id here"), (905, "word " * 5000)]


def groups(prints: list[int], ids: list, distance: int = 3) -> list:
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    known = np.array([np.inf if i is None else i for i in ids])
    while True:
        further = np.where(near, known, np.inf).min(axis=1)
        if (further == known).all():
            return [None if x == np.inf else int(x) for x in known]
        known = further


def test_near_duplicates(spark, small_documents):
    docs = spark.read.parquet(small_documents).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(ODD + ODD[:2], docs.schema)).withColumn("component_id", F.lit("other"))
    rows = simhash.near_duplicates(docs.repartition(3)).collect()
    assert len(rows) == docs.count()
    assert [r.component_id for r in rows] == groups([int(r.fingerprint, 16) for r in rows], [r.doc_id for r in rows])
    assert {r.fingerprint for r in rows if r.doc_id in (900, 901, 902)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_fingerprint_bits():
    import xxhash

    text = "A b C d  e\ta B c"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == bits


def test_full_files_are_split(spark, monkeypatch):
    """With room for four in a file, a dense cluster goes through all three steps."""
    draw = random.Random(3)
    prints = {sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for _ in range(300)}
    prints = sorted(prints | {draw.getrandbits(64) for _ in range(100)})
    monkeypatch.setattr(simhash, "FULL_FILE", 40)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    low = {r.node: r.low for r in component_of(links).collect()}
    found, wanted = {}, {}
    for k, (x, group) in enumerate(zip(signed, groups(prints, list(range(len(prints)))), strict=True)):
        found.setdefault(low.get(x, x), []).append(k)
        wanted.setdefault(group, []).append(k)
    assert sorted(found.values()) == sorted(wanted.values())


def test_components_of_a_chain(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 102), (101, 102), (7, 7), (None, 3)]
    found = {r.node: r.low for r in component_of(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {101: 100, 102: 100}
    assert component_of(spark.createDataFrame([], "a long, b long")).collect() == []


def test_boilerplate(spark):
    rows = [(k, "s", f"own {k}\n  menu \n\nmenu\nend {k % 3}") for k in range(30)]
    rows += [(100, "t", "menu"), (101, None, "menu"), (102, "s", None), (103, "s", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"site": F.lit(1), "boilerplate": F.lit(2)})
    found = {r.doc_id: (r.text, r.lines_dropped) for r in drop_boilerplate(docs, max_share=0.5).collect()}
    wanted = {k: (f"own {k}\n\nend {k % 3}", 2) for k in range(30)}
    assert found == wanted | {100: ("menu", 0), 101: ("menu", 0), 102: (None, 0), 103: ("", 0)}
    assert drop_boilerplate(docs.limit(0)).collect() == []


def test_boilerplate_of_the_corpus(spark, small_documents):
    docs = spark.read.parquet(small_documents).select("doc_id", "source", "text")
    menu = "\n".join(f"menu {k}" for k in range(5))
    docs = docs.union(spark.createDataFrame([(10**6 + k, "made up", f"{menu}\ntext {k}\n" + "x " * 50_000 * (k == 0)) for k in range(9)], docs.schema))
    rows = docs.collect()
    pages, holding = Counter(r.source for r in rows), Counter()
    for r in rows:
        holding.update({(r.source, line.strip(" ")) for line in (r.text or "").split("\n")})
    gone = {key for key, n in holding.items() if key[1] and n >= 5 and n > 0.05 * pages[key[0]]}
    found = {r.doc_id: (r.text, r.lines_dropped) for r in drop_boilerplate(docs).collect()}
    assert len(found) == len(rows) and gone
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [line for line in lines if (r.source, line.strip(" ")) not in gone]
        assert found[r.doc_id] == (None if r.text is None else "\n".join(kept), len(lines) - len(kept))


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower) if w]


def test_contamination(spark, small_documents):
    docs = spark.read.parquet(small_documents).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(ODD, docs.schema)).withColumn("term", F.lit("other"))
    items = spark.read.parquet(small_documents.replace("documents", "benchmark")).collect()
    first = words(items[0].text)
    items = [(r.item_id, r.text) for r in items] + [(0, items[0].text), (77, "One"), (78, None), (79, "..."), (80, " ".join(first[3:7]))]
    windows = {}
    for item, text in items:
        said = words(text)
        for k in range(max(len(said) - 9, 1) if said else 0):
            windows.setdefault(tuple(said[k : k + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        said, hit, named = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(said) - size + 1):
                if ids := windows.get(tuple(said[k : k + size])):
                    hit |= set(range(k, k + size))
                    named |= ids
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(found[doc_id])[1:] == (len(said), len(hit), len(named), digest, bool(hit)), doc_id
    assert contamination(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text").limit(0)).collect() == []


def test_passages_with_changed_words(spark):
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima"
    said = item.split()
    texts = {
        1: f"before it {item} and after",
        2: " ".join([*said[:5], "new", *said[5:]]),
        3: " ".join([*said[:5], "new", *said[6:]]),
        4: " ".join([*said[:5], *said[6:]]),
        5: " ".join(w for pair in zip(said[::2], said[1::2], strict=True) for w in [*pair, *["far"] * 5]),
        6: " ".join(reversed(said)),
        7: "so so",
        8: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "so so so so so so so so so so")], "item_id long, text string")
    found = {r.doc_id: (r.contaminated, r.near_items) for r in contamination(docs, items, proximity=True).collect()}
    assert found == {1: (True, ["1"])} | {k: (False, ["1"]) for k in (2, 3, 4)} | {k: (False, []) for k in (5, 6, 7, 8)}
