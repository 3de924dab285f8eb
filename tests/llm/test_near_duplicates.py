import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from certkeep.llm import near_duplicates
from certkeep.llm.components import connected_components
from certkeep.llm.minhash import CirculantMinHash, shingle_sets
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, tokenize_words


def shingles(text: str | None, size: int) -> set:
    words = tokenize_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if doc_shingles[a]
        and 100 * len(doc_shingles[a] & doc_shingles[b])
        >= 80 * len(doc_shingles[a] | doc_shingles[b])
    ]
    cluster_ids = reference_connected_components(doc_shingles, edges)
    return sorted(
        (i, len(doc_shingles[i]), cluster_ids[i], cluster_ids[i] == i)
        for i in doc_shingles
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate copies with varying edit counts, chains of small edits, and texts sharing a passage."""
    rng = random.Random(0)

    def apply_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
        "two words more",
    ]
    texts += [apply_edits(generate_text(1, 80), i % 6) for i in range(60)]
    texts += [
        f"{generate_text(2, 60)} {generate_text(100 + i // 2, 3 + i)}"
        for i in range(50)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        generate_text(4, 30_000),
        apply_edits(generate_text(4, 30_000), 300),
    ]
    texts.append(generate_text(3, 90))
    for _ in range(25):
        texts.append(apply_edits(texts[-1], 2))
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def test_groups_match_brute_force(documents):
    rows = make_near_duplicate_corpus()
    docs = documents(rows).withColumns(
        {name: F.lit("clash") for name in ("size", "version")}
    )
    assert sorted(
        near_duplicates.group_near_duplicates(docs, 4).collect()
    ) == brute_force_clusters(rows, 4)


def test_finds_edges_missed_by_pivot_pairs(documents, monkeypatch):
    original_pivot_pairs = near_duplicates._pivot_pairs

    def pair_size_two_buckets(members_df):
        return original_pivot_pairs(members_df.filter("population = 2"))

    monkeypatch.setattr(near_duplicates, "_pivot_pairs", pair_size_two_buckets)
    rows = make_near_duplicate_corpus()
    groups_df = near_duplicates.group_near_duplicates(documents(rows))
    assert sorted(groups_df.collect()) == brute_force_clusters(rows, 5)


def test_templated_pages_avoid_all_pairs_verification(documents, monkeypatch):
    """Pages share a 400-word template with 40 three-valued slots; ten have a near-duplicate."""
    rng = random.Random(0)
    template = generate_text(0, 400).split()
    pair_counts = []
    slot_values = [rng.choices("abc", k=40) for _ in range(590)]
    slot_values += [rng.choices("abc", k=12) + slots[12:] for slots in slot_values[:10]]
    rows = [
        (
            doc_id,
            " ".join(
                slots[i // 10] if i % 10 == 5 else word
                for i, word in enumerate(template)
            ),
        )
        for doc_id, slots in enumerate(slot_values)
    ]
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("a", "b").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    monkeypatch.setattr(near_duplicates, "_TILE_HOLDERS", 64)
    groups = near_duplicates.group_near_duplicates(documents(rows), 4).collect()

    assert (
        sorted(groups) == brute_force_clusters(rows, 4)
        and sum(row.kept for row in groups) <= 590
    )
    # Each page is compared with at most one pivot in each of its 39 LSH bands.
    num_pivot_pairs, num_extra_pairs = pair_counts
    assert num_pivot_pairs <= 39 * len(rows) and num_extra_pairs < 3 * len(rows)


def test_deduplication_keeps_one_row_per_group(documents):
    rows = [
        (3, "same text"),
        (2, "Same text"),
        (2, "Same text"),
        (None, "x"),
        (4, None),
        (5, None),
    ]
    docs = documents(rows).withColumns(
        {"kept": F.lit(False), "rank": F.lit(9), "row": F.lit(1)}
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "x"), (2, "Same text"), (4, None), (5, None)]
    assert [row[:2] for row in deduplicated_df.orderBy("doc_id").collect()] == expected


def test_empty_table(documents):
    assert near_duplicates.group_near_duplicates(documents([])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=40, rows=5, seed=0)
    errors = []
    for seed in range(60):
        texts = [generate_text(seed, 300), generate_text(seed, 100 + 3 * seed)]
        signature_a, signature_b = map(
            minhash.signature, shingle_sets(pa.array(texts), 5)
        )
        shingles_a, shingles_b = (shingles(text, 5) for text in texts)
        errors.append(
            np.mean(signature_a == signature_b)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.045


def test_connected_components_of_long_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i != 150] + [
        (7, 7)
    ]
    component_ids = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert {
        node: component_ids.get(node, node) for node in nodes
    } == reference_connected_components(nodes, edges)
