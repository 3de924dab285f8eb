"""Find and remove passages that occur more than once in a corpus.

Scanning the suffix index gives each sampled suffix its match length against the other suffixes in
its run. Long matches are repeats, which covers exact duplicates and the interior of every shared
passage. Runs that match only on their prefix, such as at passage boundaries, need further checks:

- Identical contexts are marked as repeats in full.
- Distinct contexts that share a prefix are extracted from the texts and compared by sliding window.
- A skewed prefix with many distinct contexts is split into partitions, which are compared locally
  and then shuffle their deduplicated windows, so each task processes a bounded amount of data.

Contexts and windows are compared by 64-bit hash, and only within the same prefix.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    sliding_uint64,
    extend_hash,
    flatten_bytes,
    pack_ragged,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_text_batches,
    unpack_ragged,
)
from certkeep.llm.columns import restore_columns, prefix_columns
from certkeep.llm.staging import (
    self_cleaning,
    get_shuffle_partitions,
    write_staging_table,
)
from certkeep.llm.suffix_index import SuffixIndex, sample_suffixes
from certkeep.llm.workers import configure_python_workers
from certkeep.operators.selection import union_all
from certkeep.operators.skew import skew_join

# Roughly 50 short words.
SHORT_PASSAGE_BYTES = 256

_KEY_COLUMNS = ["doc", "version"]
_CONTEXT_COLUMNS = [*_KEY_COLUMNS, "start", "size", "beyond"]
_SPAN_COLUMNS = [*_KEY_COLUMNS, "start", "stop", "least"]
_SPAN_SCHEMA = "doc long, version long, start int, stop int, least int"
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("seed", "i8"), ("doc", "i8"), ("version", "i8"), ("start", "i4")]
)
_CONTEXTS_PER_PART = 1000
_HASH_BATCH_BYTES = 1 << 15


def _keys() -> list[Column]:
    """Return the join keys: the id, plus a text hash to disambiguate duplicate or null ids."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
        F.xxhash64("text").alias("version"),
    ]


@self_cleaning
def _matched_suffixes(
    texts: DataFrame, min_bytes: int, reach: int, batches: int
) -> DataFrame:
    suffixes = write_staging_table(sample_suffixes(texts, min_bytes, reach))
    index = SuffixIndex(get_shuffle_partitions(texts.sparkSession))
    batch_id = F.pmod(F.hash(*_KEY_COLUMNS), F.lit(batches))
    matches = [index.add(suffixes.filter(batch_id == i)) for i in range(batches)]
    lengths = write_staging_table(
        union_all(df.select("prefix", "length") for df in matches)
    )
    min_lengths = lengths.groupBy("prefix").agg(F.min("length").alias("length"))
    matched = skew_join(suffixes, min_lengths.hint("shuffle_hash"), ["prefix"], "inner")
    return matched.withColumn("seed", F.xxhash64("prefix")).drop("prefix")


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_text_batches(batches, 1 << 19):
        data, bounds = flatten_bytes(docs["text"])
        contexts = pa.RecordBatch.from_struct_array(docs["wanted"].flatten())
        doc_offsets = np.repeat(bounds[:-1], docs["wanted"].value_lengths().to_numpy())
        sizes = contexts["size"].to_numpy()
        content = data[concat_ranges(doc_offsets + contexts["start"].to_numpy(), sizes)]
        yield contexts.append_column(
            "content", pack_ragged(content, sizes_to_bounds(sizes))
        )


def _with_context_bytes(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each context's bytes as ``content``, grouping first so each text is joined only once."""
    contexts_by_doc = contexts.groupBy(_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*contexts.columns)).alias("wanted")
    )
    schema = contexts.withColumn(
        "content", F.lit(None).cast("binary")
    ).schema.toNullable()
    joined = texts.join(contexts_by_doc.hint("shuffle_hash"), _KEY_COLUMNS)
    return joined.select("text", "wanted").mapInArrow(_extract_contexts, schema)


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` bytes at each position, using prefix doubling."""
    prefix_length = min(size, 8)
    hashes = splitmix64(sliding_uint64(data) << np.uint64(64 - 8 * prefix_length))
    while prefix_length < size:
        step = min(prefix_length, size - prefix_length)
        hashes = extend_hash(hashes[:-step], hashes[step:])
        prefix_length = prefix_length + step
    return hashes


def _build_windows(contexts: pa.Table, size: int, sampled_size: int) -> np.ndarray:
    """Build ``size``-byte windows at the start positions of contexts' ``sampled_size`` windows."""
    data, bounds = flatten_bytes(contexts["content"])
    last_size = np.maximum(size, sampled_size + contexts["beyond"].to_numpy())
    counts = (np.diff(bounds) - last_size + 1).clip(min=0)
    hashes = []
    for chunk in chunk_slices(bounds, _HASH_BATCH_BYTES):
        chunk_start = bounds[chunk.start]
        chunk_stop = bounds[chunk.stop]
        starts = concat_ranges(bounds[chunk] - chunk_start, counts[chunk])
        hashes.append(_window_hashes(data[chunk_start:chunk_stop], size)[starts])
    windows = np.empty(counts.sum(), _WINDOW_DTYPE)
    windows["hash"] = np.concatenate(hashes)
    for name in _WINDOW_DTYPE.names[1:]:
        windows[name] = np.repeat(contexts[name].to_numpy(), counts)
    windows["start"] += concat_ranges(0, counts)
    return windows


def _group_equal_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal windows, and a mask of the run starts in that order."""
    order = np.argsort(windows["hash"] ^ windows["seed"].view(np.uint64))
    return order, run_start_mask(windows["hash"][order], windows["seed"][order])


def _repeated_window_spans(windows: np.ndarray, size: int) -> pa.Table:
    """Return the spans of windows that occur more than once, merging consecutive windows."""
    order, is_run_start = _group_equal_windows(windows)
    is_repeated = np.zeros(len(windows), bool)
    is_repeated[order] = ~(is_run_start & np.append(is_run_start[1:], True))
    doc, version, start = (windows[name][is_repeated] for name in _SPAN_COLUMNS[:3])
    is_span_start = run_start_mask(doc, version, start - np.arange(len(start)))
    stop = start[np.roll(is_span_start, -1)] + size
    min_length = np.full_like(stop, size)
    return pa.table(
        [
            doc[is_span_start],
            version[is_span_start],
            start[is_span_start],
            stop,
            min_length,
        ],
        _SPAN_COLUMNS,
    )


def _distinct_by_shard(windows: np.ndarray, size: int, num_shards: int) -> pa.Table:
    order, is_run_start = _group_equal_windows(windows)
    distinct = windows[order[is_run_start]]
    shard = (distinct["hash"] % np.uint64(num_shards)).astype(np.int64)
    shard_ids, shard_sizes = np.unique(shard, return_counts=True)
    payloads = pack_ragged(distinct[np.argsort(shard)], sizes_to_bounds(shard_sizes))
    return pa.table(
        {"shard": shard_ids, "size": np.full_like(shard_ids, size), "windows": payloads}
    )


def _find_partial_repeats(
    contexts: DataFrame, texts: DataFrame, sizes: Sequence[int], part_size: int
) -> DataFrame:
    """Find the spans of windows shared by distinct contexts with the same prefix."""
    seeds = write_staging_table(
        contexts.groupBy("seed")
        .agg(F.count("*").alias("rivals"), F.min("count").alias("fewest"))
        .filter("rivals > 1 AND fewest = 1")
        .withColumn("parts", F.ceil(F.col("rivals") / part_size))
    )
    total_count, skewed_count = seeds.agg(
        F.sum("rivals"), F.sum(F.expr("if(parts > 1, rivals, 0)"))
    ).first()
    num_cells, num_shards = (
        1 + (count or 0) // (2 * part_size) for count in (total_count, skewed_count)
    )
    cell_id = F.pmod(
        F.xxhash64("seed", F.pmod("context", "parts")), F.lit(num_cells)
    ).alias("cell")
    candidates = contexts.join(seeds, "seed").select(
        "seed", *_CONTEXT_COLUMNS, "parts", cell_id
    )
    candidates = write_staging_table(_with_context_bytes(candidates, texts))

    def find_cell_repeats(group: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _repeated_window_spans(_build_windows(group, n, sizes[0]), n) for n in sizes
        )

    def emit_distinct_windows(group: pa.Table) -> pa.Table:
        tables = (
            _distinct_by_shard(_build_windows(group, n, sizes[0]), n, num_shards)
            for n in sizes
        )
        return pa.concat_tables(tables)

    def find_shard_repeats(group: pa.Table) -> pa.Table:
        return _repeated_window_spans(
            unpack_ragged(group["windows"], _WINDOW_DTYPE)[0], group["size"][0].as_py()
        )

    within_parts = candidates.groupBy("cell").applyInArrow(
        find_cell_repeats, _SPAN_SCHEMA
    )
    across_parts = (
        candidates.filter("parts > 1")
        .groupBy("cell")
        .applyInArrow(emit_distinct_windows, "shard long, size long, windows binary")
        .groupBy("shard", "size")
        .applyInArrow(find_shard_repeats, _SPAN_SCHEMA)
    )
    return write_staging_table(within_parts).unionByName(
        write_staging_table(across_parts)
    )


def _merge_spans(spans: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document and minimum length."""
    window_spec = Window.partitionBy(*_KEY_COLUMNS, "least").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_arrays = (
        F.sort_array(
            F.collect_list(F.when(F.col("least") == min_length, F.col("span")))
        ).alias(name)
        for name, min_length in lengths.items()
    )
    return (
        spans.repartition(*_KEY_COLUMNS)
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*_KEY_COLUMNS, "least", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(_KEY_COLUMNS)
        .agg(*span_arrays)
    )


@self_cleaning
def _find_repeated_spans(
    texts: DataFrame, lengths: Mapping[str, int], batches: int, part_size: int
) -> DataFrame:
    """Return a repeated-span column for each of one or two minimum ``lengths``, using one index."""
    sizes = sorted(set(lengths.values()))
    min_size, max_size = sizes[0], sizes[-1]
    matched = _matched_suffixes(texts, min_size, max_size - min_size, batches)
    first_occurrence = (F.first(name).alias(name) for name in _CONTEXT_COLUMNS)
    long_matches, short_matches = (
        matched.filter(f"length {op} {min_size}") for op in (">=", "<")
    )
    contexts = write_staging_table(
        short_matches.groupBy("seed", "context").agg(
            F.sum("count").alias("count"), *first_occurrence
        )
    )
    duplicate_contexts = short_matches.join(
        contexts.filter("count > 1"), ["seed", "context"], "semi"
    )
    full_repeats = (
        long_matches.unionByName(duplicate_contexts)
        .withColumn("least", F.explode(F.lit(sizes)))
        .filter("size >= least")
        .withColumn("stop", F.expr(f"if(least = {min_size}, stop - beyond, stop)"))
    )
    partial_repeats = _find_partial_repeats(contexts, texts, sizes, part_size)
    return _merge_spans(
        full_repeats.select(_SPAN_COLUMNS).unionByName(partial_repeats), lengths
    )


def _with_repeats(
    docs: DataFrame, batches: int, part_size: int, **lengths: int
) -> DataFrame:
    """Prefix the input columns and add a column of repeated spans for each named minimum length."""
    if min(batches, part_size, *lengths.values()) < 1:
        raise ValueError("lengths, batches and part_size must be at least 1")
    configure_python_workers(docs.sparkSession)
    spans = _find_repeated_spans(
        docs.select(*_keys(), "text"), lengths, batches, part_size
    )
    # Use a shuffle hash join: spans compress so well that their file size understates the cost of
    # a broadcast, and a sort-merge join would needlessly sort the texts.
    rows = docs.select(*prefix_columns(docs), *_keys()).join(
        spans.hint("shuffle_hash"), _KEY_COLUMNS, "left"
    )
    return rows.withColumns({name: F.coalesce(name, F.array()) for name in lengths})


def _text_without_spans(whole_characters: bool, spans: str = "repeats") -> Column:
    def remove_spans(text: bytes, text_spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        pieces = [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]
        if whole_characters:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        return b"".join(pieces)

    @F.arrow_udf("binary")
    def remove_spans_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = zip(texts.fill_null(b"").to_pylist(), repeats.to_pylist())
        return pa.array(
            [remove_spans(text, spans) for text, spans in rows], pa.binary()
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    remove_spans_udf = remove_spans_batch.asNondeterministic()
    text = F.col("own_text").cast("binary")
    has_repeats = F.size(spans) > 0
    original_text = F.coalesce(text, F.lit(b""))
    return F.when(
        has_repeats, remove_spans_udf(F.when(has_repeats, text), spans)
    ).otherwise(original_text)


def split_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    batches: int = 4,
    part_size: int = _CONTEXTS_PER_PART,
    trim_from: int | None = None,
) -> DataFrame:
    """Add ``repeats``, the text's maximal repeated byte spans, and ``kept``, its remaining bytes.

    A byte is repeated if it lies within a substring of ``min_bytes`` bytes that also occurs at
    another position, in any document. Every occurrence is marked, so no tie-breaking is needed, and
    duplicate rows count as repeats of each other regardless of their ids. Null text is treated as
    empty, and very long texts are processed whole. All rows and columns are preserved, except that
    the added columns replace any with the same name; empty input produces empty output. The result
    does not depend on ``batches``, the number of batches indexed sequentially, or on ``part_size``,
    the number of contexts per prefix that a task compares at once.

    If ``trim_from`` is set, also adds ``trimmed``: the text that ``remove_repeats`` returns for
    that minimum length, or an empty string if none remains. Both lengths share one index.
    """
    trim_lengths = {} if trim_from is None else {"short_repeats": trim_from}
    rows = _with_repeats(docs, batches, part_size, repeats=min_bytes, **trim_lengths)
    new_columns = {
        "repeats": F.col("repeats"),
        "kept": _text_without_spans(whole_characters=False),
    }
    if trim_from is not None:
        new_columns["trimmed"] = _text_without_spans(
            whole_characters=True, spans="short_repeats"
        ).cast("string")
    input_columns = restore_columns(docs, without=new_columns)
    return rows.select(
        *input_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, batches: int = 4
) -> DataFrame:
    """Remove the ``split_repeats`` spans from ``text``, including partially covered characters.

    Rows whose entire text is removed are dropped. Null and empty texts are preserved, as are all
    other columns.
    """
    rows = _with_repeats(docs, batches, _CONTEXTS_PER_PART, repeats=min_bytes)
    has_no_repeats = F.size("repeats") == 0
    text = F.when(has_no_repeats, F.col("own_text")).otherwise(
        F.col("kept").cast("string")
    )
    return (
        rows.withColumn("kept", _text_without_spans(whole_characters=True))
        .filter(has_no_repeats | (F.octet_length("kept") > 0))
        .withColumn("own_text", text)
        .select(restore_columns(docs))
    )
