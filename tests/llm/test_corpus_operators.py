"""Operators that compare documents or vectors, against brute force on small made-up tables."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cohortcast.llm import block_naming, chosen_path_join, keyed, mixture, projection_forest, warc_revisits, worker_memory
from cohortcast.llm.components import connected_components


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


def test_exact_duplicates_at_block_boundaries(spark):
    texts = ["", None, "a", "a", "a ", "é" * 9, "é" * 9, "x" * 16, "x" * 17, "x" * 33, "x" * 33, "x" * 32 + "y", "\0", "ab" * 5000, "ab" * 5000]
    docs = table(spark, list(enumerate(texts)), "doc_id long, text string")
    names = {r.doc: r for r in block_naming.document_names(docs.withColumnRenamed("doc_id", "doc"), block_bytes=8).collect()}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            same = (names[i].bytes, names[i].name) == (names[j].bytes, names[j].name)
            assert same == ((a or "") == (b or "")), (i, j)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in block_naming.exact_duplicates(docs).collect()}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True) and found[4] == (4, 1, True) and found[13] == (14, 2, False)


def near_copies(rng):
    """Random texts, copies with a few words changed, exact copies, and short texts; all made up."""
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 150))] for _ in range(60)]
    for base in texts[:20]:
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    return [" ".join(t) for t in texts] + ["one two", "One  two", "one", "", None]


def test_near_duplicates_equal_brute_force(spark):
    texts = near_copies(random.Random(4))
    found = {r.doc_id: r for r in chosen_path_join.similar_documents(
        table(spark, [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")).collect()}
    words = [(t or "").lower().split() for t in texts]
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in words]
    near = [[j for j, b in enumerate(grams) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(grams)]
    for i, linked in enumerate(near):
        reached, ahead = {i}, [i]
        while ahead:
            ahead = [k for j in ahead for k in near[j] if k not in reached and not reached.add(k)]
        assert (found[i].n_links, found[i].class_id) == (len(linked), min(reached)), texts[i]


def test_large_nodes_and_clusters_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(chosen_path_join, "NODE_ROWS", 7)
    test_near_duplicates_equal_brute_force(spark)


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres[rng.integers(0, 30, 300)] + 0.1 * rng.normal(size=(300, 16)), centres[:3], centres[:3] * 2])
    labels = [int(i % 2) for i in range(300)] + [0, 0, None] * 2
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    forest = projection_forest.Forest(leaf=12, block=9, trees=10)
    found = {r.vec_id: r for r in projection_forest.similar_vectors(
        table(spark, rows, "vec_id long, embedding array<double>, label int"), forest).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    near = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(near, False)
    assert near.sum() > 300
    assert [found[i].n_links for i in range(len(near))] == near.sum(1).tolist()
    assert all((found[1000 + i].n_links, found[1000 + i].kept) == (0, True) for i in range(len(odd)))
    assert len(found) == len(rows)


def test_null_and_repeated_ids_pass_the_pipeline_stages(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(20))  # made up
    rows = [(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (8, text(4)), (9, text(4) + " more")]
    docs = table(spark, [(i, t, "en", "web1") for i, t in rows], "doc_id long, text string, lang string, source string")
    left = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted(t for _, t in rows[:5])
    classes = chosen_path_join.similar_documents(docs).where("doc_id is null").collect()
    assert [(r.class_id, r.n_links, r.n_grams) for r in classes] == [(None, 0, 16)] * 2
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(t for _, t in rows)


def test_similar_sets_meet_though_all_nodes_are_split():
    join, rng, pairs = chosen_path_join.Join(), np.random.default_rng(6), 20_000
    first = rng.integers(0, 2**32, (pairs, chosen_path_join.SAMPLES), np.uint64).astype(np.uint32)
    second = np.where(rng.random(first.shape) < join.threshold, first, first + np.uint32(1))
    met = np.zeros(pairs, bool)
    for root in chosen_path_join._mix(np.arange(1, join.runs + 1, dtype=np.uint64)):
        # Every pair has a tree of its own, as choices are the same for all that are in a node.
        pair, node = np.arange(pairs), chosen_path_join._mix(root + np.arange(pairs, dtype=np.uint64) * np.uint64(1_000_003))
        for _ in range(chosen_path_join.DEPTH):
            row, child = chosen_path_join.paths(node, first[pair], join.branches)
            other, same = chosen_path_join.paths(node, second[pair], join.branches)
            shared = child == same  # both pick the same samples
            assert (row == other).all()
            pair, node = pair[row[shared]], child[shared]
        met[pair] = True
    assert met.mean() >= join.recall - 0.0007  # three standard errors


def concentrated_pairs():
    """Unit vectors with a mean cosine of about 0.85, each of the first half with a partner just above 0.98."""
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(2.4 * np.eye(32)[0] + unit(rng.normal(size=(6_000, 32))))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    return np.concatenate([first, 0.9801 * first + np.sqrt(1 - 0.9801**2) * aside])


def test_links_within_a_large_concentrated_label(spark):
    vectors = concentrated_pairs()
    near = sum(int((vectors[i : i + 1000] @ vectors.T >= 0.98).sum()) for i in range(0, len(vectors), 1000)) - len(vectors)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = projection_forest.similar_vectors(
        table(spark, rows, "vec_id long, embedding array<double>, label int"), projection_forest.Forest(leaf=32))
    assert near >= 12_000 and 0.998 * near <= found.agg(F.sum("n_links")).first()[0] <= near


def test_components_of_a_long_chain(spark):
    edges = table(spark, [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_shortages_go_to_siblings_first(spark):
    leaves = table(spark, [("a", "x", 10), ("a", "y", 100), ("b", "x", 100)], "domain string, lang string, tokens long")
    mix = mixture.Mix(levels=("domain", "lang"), epochs=1, budget=100 / 210, weights=(
        (("a",), 1.0), (("b",), 1.0), (("a", "x"), 1.0), (("a", "y"), 1.0), (("b", "x"), 1.0)))
    take = {(r.domain, r.lang): round(r.take, 6) for r in mixture.leaf_budgets(leaves, mix).collect()}
    assert take == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}


def test_epochs_fill_each_budget_exactly(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("ab"), rng.choice(["u", "v", None]), rng.randint(0, 30)) for i in range(400)]
    docs = table(spark, rows, "doc_id long, domain string, lang string, words long")
    mix = mixture.Mix(levels=("domain", "lang"), budget=1.3, epochs=3)
    chosen = mixture.mix_documents(docs, F.col("words"), mix)
    leaves = docs.groupBy("domain", "lang").agg(F.sum("words").alias("tokens"))
    budgets = {(r.domain, r.lang): round(r.take) for r in mixture.leaf_budgets(leaves, mix).collect()}
    taken = {(r.domain, r.lang): r.n for r in chosen.groupBy("domain", "lang").agg(F.sum("taken").alias("n")).collect()}
    assert taken == budgets
    assert chosen.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixture.mix_documents(docs.where("false"), F.col("words"), mix).isEmpty()


def test_revisits_find_the_latest_earlier_response(spark):
    rows = [  # captures made up for the test
        ("r1", "http://www.A.com/p/#x", 100, "response", 200, {"ETag": '"1"', "Content-Type": "text/html"}),
        ("r2", "https://a.com/p", 86_500, "response", 200, {"ETag": '"2"', "Content-Length": "9"}),
        ("r3", "https://a.com/p", 86_600, "response", 500, {}),
        ("v0", "http://a.com/p", 100, "revisit", 304, None),
        ("v1", "http://a.com/p", 200, "revisit", 304, {"etag": 'W/"1"', "Date": "d", "Content-Type": "x"}),
        ("v2", "http://a.com/p", 400_000, "revisit", 304, {"etag": '"1"'}),
        ("v3", "http://a.com/p", 400_001, "revisit", 304, {"Date": "d"}),
        ("v4", None, 5, "revisit", 304, {}),
    ]
    records = table(spark, rows, "record_id string, url string, at long, record_type string, status int, headers map<string,string>")
    found = {r.record_id: r for r in warc_revisits.resolve_revisits(records.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert {k: (r.state, r.response_id) for k, r in found.items()} == {
        "v0": ("missing", None), "v1": ("confirmed", "r1"), "v2": ("changed", "r2"), "v3": ("unconfirmed", "r2"), "v4": ("missing", None)}
    assert found["v1"].headers == {"etag": 'W/"1"', "date": "d", "content-type": "text/html"}
    assert found["v3"].headers == {"etag": '"2"', "date": "d", "content-length": "9"}


def test_comparing_groups_starts_without_earlier_memories(spark):
    def remember(batches):
        worker_memory.remembered("words", lambda: {"a": 1})
        yield from batches

    def held(table):
        return {"held": np.array([len(worker_memory._HELD)])}

    rows = spark.range(40).repartition(4)
    rows.mapInArrow(remember, "id long").collect()
    assert [r.held for r in keyed.map_groups(rows, "id", held, "held long").collect()] == [0] * 40


def test_intersections_are_counted_in_little_memory():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 100_000, 3000)) for _ in range(300)]
    grams, offsets = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    tracemalloc.start()
    common = chosen_path_join.shared_counts(grams, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in (0, 7, 299) for j in range(300))
    assert peak < 10 * grams.nbytes
