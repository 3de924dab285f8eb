"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are never expanded into all pairs, and never truncated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member of an LSH bucket is verified against one pivot, which fully connects most buckets.
3. Buckets that still span several components may contain more matches. Their documents are joined
   on their rarest shingles (prefix filtering), which misses no match and yields only cross-component
   pairs. When no shingle is rare, as on templated pages, the join is partitioned into tiles, and a
   pair is emitted only if a longer signature is similar enough. The pair must also share a band.

Candidate pairs are verified on their full shingle sets, in tiles of bounded size. Each text is sent
to a tile once, regardless of how many of its pairs the tile contains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.llm.arrays import sizes_to_bounds, to_list_array, split_text_batches
from certkeep.llm.columns import restore_columns, prefix_columns
from certkeep.llm.components import connected_components
from certkeep.llm.minhash import CirculantMinHash, shingle_sets
from certkeep.llm.staging import self_cleaning, write_staging_table
from certkeep.llm.workers import configure_python_workers
from certkeep.operators.skew import skew_join, skew_semi_join

ROWS_PER_BAND = 5
# Probability that a pair exactly at the threshold shares no bucket; this sets the number of bands.
# It also bounds the probability that such a pair fails the signature Hamming distance check.
FALSE_NEGATIVE_RATE = 2e-7

_SIGNATURE_WORDS = 16
_TILE_HOLDERS = 2048
_TILE_SHINGLES = 1 << 18
# Approximate fixed overhead of verifying a document of any length, measured in shingles.
_DOCUMENT_COST = 1000


@dataclass(frozen=True)
class _SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int
    percent: int

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - (self.percent / 100) ** ROWS_PER_BAND, FALSE_NEGATIVE_RATE
        )
        return math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(band_miss_probability)
        )

    def allows(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def links(self, a: np.ndarray, b: np.ndarray) -> bool:
        return self.allows(
            len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
        )

    def bits_agree(self, left_col: str, right_col: str) -> Column:
        """Check whether the Hamming distance between two signatures is low enough for a match."""
        num_bits = 64 * _SIGNATURE_WORDS
        p_mismatch = (1 - self.percent / 100) / 2
        pmf = (
            math.comb(num_bits, n) * p_mismatch**n * (1 - p_mismatch) ** (num_bits - n)
            for n in count()
        )
        max_distance = next(
            n
            for n, total in enumerate(accumulate(pmf))
            if total >= 1 - FALSE_NEGATIVE_RATE
        )
        distance_exprs = (
            f"bit_count({left_col}[{n}] ^ {right_col}[{n}])"
            for n in range(_SIGNATURE_WORDS)
        )
        return F.expr(" + ".join(distance_exprs)) <= max_distance


def _sketches(texts: DataFrame, likeness: _SimilarityConfig, seed: int) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = None
        for docs in split_text_batches(batches, 1 << 22):
            minhash = minhash or CirculantMinHash(likeness.bands, ROWS_PER_BAND, seed)
            doc_shingles = list(shingle_sets(docs["text"], likeness.words))
            bounds = np.arange(len(doc_shingles) + 1) * likeness.bands
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "version": docs["version"],
                    "size": pa.array(map(len, doc_shingles), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, doc_shingles), pa.binary()
                    ),
                    "buckets": to_list_array(
                        minhash.band_keys(doc_shingles).ravel(), bounds
                    ),
                }
            )

    schema = "doc_id long, version long, size long, digest binary, buckets array<long>"
    return texts.mapInArrow(compute_sketches, schema)


def _deduplicate_by_id(rows: DataFrame, *order: Column | str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    return rows.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, with the bucket size as ``population``."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("population"))
    return skew_join(
        entries, bucket_sizes.filter("population > 1"), ["bucket"], "inner"
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot, which has the most collisions and is likely the original."""
    collisions = members.groupBy("doc_id").agg(F.sum("population").alias("collisions"))
    pivots = (
        members.join(collisions, "doc_id")
        .groupBy("bucket")
        .agg(F.min(F.struct(-F.col("collisions"), "doc_id")).doc_id.alias("b"))
    )
    pairs = skew_join(members, pivots, ["bucket"]).filter("doc_id != b")
    return pairs.selectExpr("doc_id AS a", "b", "b AS family")


def _verified(
    pairs: DataFrame, sketches: DataFrame, texts: DataFrame, likeness: _SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold.

    Pairs in the same ``family`` share many documents. Those documents are hash-partitioned into
    parts of bounded size, and each tile holds the pairs between two parts.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, shingles_by_id = None, {}
        for docs in split_text_batches(batches, 1 << 22):
            edges = []
            columns = docs.select(["tile", "doc_id", "partners"]).to_pydict().values()
            for tile, doc_id, candidate_ids, shingles in zip(
                *columns, shingle_sets(docs["text"], likeness.words)
            ):
                if tile != current_tile:
                    current_tile, shingles_by_id = tile, {}
                shingles_by_id[doc_id] = shingles
                edges += [
                    (doc_id, other_id)
                    for other_id in candidate_ids
                    if likeness.links(shingles, shingles_by_id[other_id])
                ]
            yield pa.record_batch(
                [*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"]
            )

    pair_key = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = write_staging_table(
        pairs.groupBy(*pair_key).agg(F.min("family").alias("family"))
    )
    part_counts = (
        pairs.select("family", F.explode(F.array("a", "b")).alias("doc_id"))
        .distinct()
        .join(sketches, "doc_id")
        .groupBy("family")
        .agg(
            F.ceil(F.sum(F.col("size") + _DOCUMENT_COST) / _TILE_SHINGLES).alias(
                "parts"
            )
        )
    )
    part_ids = [F.pmod(F.xxhash64(side), "parts") for side in "ab"]
    tile = F.xxhash64("family", F.least(*part_ids), F.greatest(*part_ids)).alias("tile")
    tile_members = (
        skew_join(pairs, part_counts, ["family"])
        .select(tile, F.expr("stack(2, a, b, b, NULL) AS (doc_id, partner)"))
        .groupBy("tile", "doc_id")
        .agg(F.collect_list("partner").alias("partners"))
    )
    tiled_texts = tile_members.join(
        texts.select("doc_id", "text"), "doc_id"
    ).repartition("tile")
    return tiled_texts.sortWithinPartitions("tile", "doc_id").mapInArrow(
        verify_pairs, "a long, b long"
    )


def _with_component_id(
    rows: DataFrame, components: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    labelled = rows.join(components.withColumnRenamed("doc_id", id_col), id_col, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_col))


def _has_multiple_components() -> Column:
    return (F.min("component_id") < F.max("component_id")).alias("mixed")


def _unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents in buckets that still have unverified cross-component pairs."""
    labelled = _with_component_id(members.filter("population > 2"), components)
    unresolved_buckets = (
        labelled.groupBy("bucket").agg(_has_multiple_components()).filter("mixed")
    )
    return (
        skew_join(labelled, unresolved_buckets, ["bucket"], "semi")
        .select("doc_id", "component_id")
        .distinct()
    )


def _prefix_filter_shingles(texts: DataFrame, likeness: _SimilarityConfig) -> DataFrame:
    """Return each document's prefix, which holds the rarest shingle shared with any cross-component match.

    ``rest`` counts the shingle itself plus the document's more frequent cross-component shingles. It
    is an upper bound on the overlap with a candidate that shares no rarer shingle.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in split_text_batches(batches, 1 << 22):
            doc_shingles = list(shingle_sets(docs["text"], likeness.words))
            bounds = sizes_to_bounds([len(shingles) for shingles in doc_shingles])
            shingle_lists = to_list_array(
                np.concatenate(doc_shingles).view(np.int64), bounds
            )
            yield docs.select(["doc_id", "component_id"]).append_column(
                "shingles", shingle_lists
            )

    shingled_df = texts.mapInArrow(
        compute_shingles, "doc_id long, component_id long, shingles array<long>"
    )
    size = F.size("shingles").cast("long")
    shingle = F.explode("shingles").alias("shingle")
    exploded_df = shingled_df.withColumn("size", size).select(
        "doc_id", "component_id", "size", shingle
    )
    shared_shingles = write_staging_table(
        exploded_df.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), _has_multiple_components())
        .filter("mixed")
        .select("shingle", "frequency")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        exploded_df.join(shared_shingles, "shingle")
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(likeness.allows(F.col("rest"), F.col("size"), F.col("rest")))
        .drop("frequency")
    )


def _signature_bits(
    texts: DataFrame, likeness: _SimilarityConfig, seed: int
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        minhash = None
        for docs in split_text_batches(batches, 1 << 22):
            minhash = minhash or CirculantMinHash(_SIGNATURE_WORDS, 64, seed)
            bits = np.concatenate(
                [*map(minhash.bits, shingle_sets(docs["text"], likeness.words))]
            )
            bounds = np.arange(len(docs) + 1) * _SIGNATURE_WORDS
            yield pa.record_batch(
                {"doc_id": docs["doc_id"], "bits": to_list_array(bits, bounds)}
            )

    return texts.select("doc_id", "text").mapInArrow(
        compute_signatures, "doc_id long, bits array<long>"
    )


def _join_on_shingles(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join ``a`` and ``b`` on shingle, salting frequent shingles across tiles to avoid skew."""
    occurrences = a.selectExpr("shingle", "true AS in_a").union(
        b.selectExpr("shingle", "false")
    )
    part_counts = (
        F.ceil(F.count_if(F.expr(condition)) / _TILE_HOLDERS)
        for condition in ("in_a", "NOT in_a")
    )
    grid_sizes = (
        occurrences.groupBy("shingle")
        .agg(*part_counts)
        .toDF("shingle", "a_parts", "b_parts")
    )
    grid_sizes = grid_sizes.filter("a_parts > 0 AND b_parts > 0")

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            skew_join(rows, grid_sizes, ["shingle"], "inner")
            .withColumn(f"{side}_part", F.expr(f"pmod(xxhash64(doc_id), {side}_parts)"))
            .withColumn(
                f"{other_side}_part",
                F.expr(f"explode(sequence(0L, {other_side}_parts - 1))"),
            )
            .alias(side)
        )

    join_keys = ["shingle", "a_part", "b_part"]
    return assign_tiles(a, "a", "b").join(
        assign_tiles(b, "b", "a").hint("merge"), join_keys
    )


def _cross_component_pairs(
    texts: DataFrame, likeness: _SimilarityConfig, seed: int
) -> DataFrame:
    """Generate candidate pairs by prefix and positional filtering (Xiao et al., 2008).

    ``a`` is the smaller document. Most documents containing a given shingle belong to one dominant
    component, so they are joined only with documents outside it, never with each other.
    """
    max_overlap, size = F.col("rest"), F.col("size")
    prefixes = write_staging_table(_prefix_filter_shingles(texts, likeness))
    can_be_smaller = likeness.allows(max_overlap, size, size)
    shingle_stats = (
        prefixes.filter(can_be_smaller)
        .groupBy("shingle", "component_id")
        .agg(F.count("*").alias("holders"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max_by("component_id", "holders").alias("main"),
            F.min("size").alias("smallest"),
        )
    )
    is_viable = likeness.allows(max_overlap, size, F.col("smallest"))
    prefixes = write_staging_table(
        skew_join(prefixes, shingle_stats, ["shingle"], "inner").filter(is_viable)
    )
    signatures = write_staging_table(
        _signature_bits(skew_semi_join(texts, prefixes, ["doc_id"]), likeness, seed)
    )
    prefixes = prefixes.join(signatures, "doc_id")
    is_outside_main = F.col("component_id") != F.col("main")

    def find_candidates(smaller_filter: Column, larger_filter: Column) -> DataFrame:
        joined_df = _join_on_shingles(
            prefixes.filter(can_be_smaller & smaller_filter),
            prefixes.filter(larger_filter),
        )
        can_meet_threshold = likeness.allows(
            F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size")
        )
        is_ordered_pair = F.expr(
            "a.component_id != b.component_id AND a.size <= b.size"
        )
        signatures_match = likeness.bits_agree("a.bits", "b.bits")
        return joined_df.filter(
            is_ordered_pair & can_meet_threshold & signatures_match
        ).select("a.doc_id", "b.doc_id")

    return (
        find_candidates(is_outside_main, F.lit(True))
        .union(find_candidates(~is_outside_main, is_outside_main))
        .toDF("a", "b")
        .distinct()
    )


def _filter_by_shared_band(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Keep the pairs that share an LSH bucket, using the lowest shared bucket key as ``family``."""
    for side in "ab":
        pairs = pairs.join(
            sketches.selectExpr(f"doc_id AS {side}", f"buckets AS of_{side}"), side
        )
    return pairs.selectExpr(
        "a", "b", "array_min(array_intersect(of_a, of_b)) AS family"
    ).dropna()


@self_cleaning
def _find_duplicate_components(
    originals: DataFrame, texts: DataFrame, likeness: _SimilarityConfig, seed: int
) -> DataFrame:
    members = write_staging_table(_bucket_members(originals))
    colliding_docs = originals.join(
        members.select("doc_id").distinct(), "doc_id", "semi"
    )
    texts = write_staging_table(
        _deduplicate_by_id(
            texts.join(colliding_docs, ["doc_id", "version"], "semi"), "version"
        )
    )
    components = connected_components(
        _verified(_pivot_pairs(members), originals, texts, likeness)
    )
    unresolved_texts = write_staging_table(
        texts.join(_unresolved_documents(members, components), "doc_id")
    )
    if unresolved_texts.isEmpty():
        return components
    candidates = write_staging_table(
        _cross_component_pairs(unresolved_texts, likeness, seed)
    )
    new_edges = _verified(
        _filter_by_shared_band(candidates, originals),
        originals,
        unresolved_texts,
        likeness,
    )
    return connected_components(new_edges.union(components))


@self_cleaning
def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per ``doc_id``.

    Two documents match if the Jaccard similarity of their word shingles (ASCII case-insensitive) is
    at least ``percent``. Each connected component is identified by its lowest ID, and that document
    is marked ``kept``. Texts that are null or have no words match nothing, and long texts are not
    truncated. For duplicate IDs, the text with the lowest hash is used; rows with a null ID are
    excluded. Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 50 <= percent <= 100:
        raise ValueError(
            "shingles need a word at least, and percent must be from 50 to 100"
        )
    configure_python_workers(docs.sparkSession)
    config = _SimilarityConfig(shingle_words, percent)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    texts = texts.filter("doc_id IS NOT NULL")
    sketches = write_staging_table(
        _deduplicate_by_id(_sketches(texts, config, seed), "version")
    )
    digests = write_staging_table(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    representatives = write_staging_table(
        sketches.join(digests, F.col("doc_id") == F.col("first"), "semi")
    )
    components = _find_duplicate_components(representatives, texts, config, seed)
    digest_components = _with_component_id(digests, components, "first")
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(digest_components, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, seed: int = 0
) -> DataFrame:
    """Keep one row per cluster found by ``group_near_duplicates``, preserving the input schema.

    Rows with a null ID are never compared, so they are all retained.
    """
    representatives = group_near_duplicates(docs, shingle_words, percent, seed).filter(
        "kept"
    )
    retained_df = docs.select(F.col("doc_id").cast("long"), *prefix_columns(docs)).join(
        representatives, "doc_id", "semi"
    )
    deduplicated_df = _deduplicate_by_id(retained_df, F.xxhash64("own_text")).select(
        restore_columns(docs)
    )
    return deduplicated_df.union(docs.filter("doc_id IS NULL"))
