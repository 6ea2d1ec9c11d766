"""A self-join on the Jaccard similarity of word shingles, pruned as in BayesLSH (Satuluri, 2012).

1. Exact duplicates are collapsed into one node, which has a MinHash signature.
2. Nodes are bucketed by each band of their signature. A pair is compared only in the first band
   that it shares, and large buckets are split into tiles of bounded size.
3. Each tile compares signatures incrementally and prunes pairs unlikely to reach the threshold.
4. Only the texts of the remaining pairs are fetched, and their shingles are compared exactly.

Pairs are never materialized as rows. They are shuffled as bitsets, and each tile returns one row
per node, with its link count and the lowest node reachable from it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from presstone.llm import minhash
from presstone.llm.batches import (
    lengths_to_offsets,
    limit_batch_bytes,
    releases_memory,
    find_run_offsets,
    runs,
    iter_text_chunks,
    rebatch_by_key,
)
from presstone.llm.components import find_component_roots
from presstone.llm.corpus import stage_for_join, row_key, text_bytes, text_digest
from presstone.llm.minhash import MinHashConfig
from presstone.llm.words import WordSplitter, lower_alphanumeric
from presstone.operators.joins import salted_join
from presstone.sources.scratch import stage

TEXTS_PER_TILE = 1_000

# A text with up to this many shingles takes one tile slot; longer texts take proportionally more.
_SHINGLES_PER_TILE_SLOT = 1_000
_PAIRS_PER_BATCH = 1 << 16
# A tile pairs one part of a bucket with itself, or a left part with a right one.
_BOTH, _LEFT, _RIGHT = range(3)


def jaccard_join(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``, its count of other linked rows.

    A cluster is a connected component of the link graph; ``class_id`` is its lowest non-null id.
    Words are case-insensitive runs of letters and digits. Identical texts are always linked, and a
    text without words links only to identical ones. Null texts are treated as empty, and repeated
    rows count as duplicates. ``tile_texts`` bounds task memory and does not change the result.
    """
    rows, nodes = _cluster_documents(documents, config, tile_texts)
    cluster_ids = nodes.groupBy("root").agg(F.min("first.doc_id").alias("class_id"))
    labeled = salted_join(nodes, cluster_ids, "root").select(
        "digest", "class_id", "n_links"
    )
    return salted_join(rows.select("doc_id", "digest"), labeled, "digest").drop(
        "digest"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster, with all its columns."""
    rows, nodes = _cluster_documents(documents, config, tile_texts)
    canonical_keys = nodes.groupBy("root").agg(F.min("first")["key"].alias("key"))
    key_counts = stage_for_join(
        rows.groupBy("key").count().join(canonical_keys, "key", "semi")
    )
    selected = documents.select(row_key().alias("key"), struct("*").alias("row")).join(
        key_counts, "key"
    )
    # Only rows that share both id and text need a shuffle to be deduplicated.
    duplicates = selected.filter(col("count") > 1).groupBy("key")
    deduplicated = duplicates.agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return (
        selected.filter(col("count") == 1)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _cluster_documents(
    documents: DataFrame, config: MinHashConfig, tile_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their text ``digest``, and each digest's ``root`` and ``n_links``."""
    limit_batch_bytes(documents.sparkSession)
    keys = ("doc_id", row_key().alias("key"), text_digest().alias("digest"))
    rows = stage(documents.select(*keys, _compute_sketch(config).alias("sketch")))
    nodes = stage(
        rows.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias(
                "first"
            ),
            first("sketch").alias("sketch"),
        )
        .select("digest", "copies", "first", "sketch.*")
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = stage(_find_candidates(nodes, config, tile_texts))
    links = stage(_verify_candidates(candidates, nodes, documents, config))
    link_counts = links.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    edges = links.select(col("node").alias("high"), "low").filter(
        col("high") > col("low")
    )
    clustered = (
        nodes.join(link_counts, "node", "left")
        .join(find_component_roots(edges), "node", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + zeroifnull("linked_rows")).alias("n_links"),
        )
    )
    return rows, stage(clustered)


def _compute_sketch(config: MinHashConfig) -> Column:
    @arrow_udf("shingles long, signature binary")
    @releases_memory
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter(lower_alphanumeric)
        for column in columns:
            counts, signatures = [], []
            for _, texts in iter_text_chunks(column):
                shingles = minhash.shingles(splitter, texts, config.shingle_words)
                counts.extend(map(len, shingles))
                signatures.extend(
                    map(bytes, minhash.compute_signatures(shingles, config.values))
                )
            fields = [pa.array(counts, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.StructArray.from_arrays(fields, ["shingles", "signature"])

    return sketch(text_bytes())


def _find_candidates(
    nodes: DataFrame, config: MinHashConfig, tile_texts: int
) -> DataFrame:
    """Return one row per ``tile`` and candidate ``node``, with a bitset of its ``partners``."""
    band_bytes = 2 * config.band_values
    band_slice = substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    banded = (
        nodes.filter(col("shingles") > 0)
        .withColumn("band", explode(lit(list(range(config.bands)))))
        .withColumn("bucket", xxhash64("band", band_slice))
    )
    num_slots = (
        F.sum(greatest("shingles", lit(_SHINGLES_PER_TILE_SLOT)))
        / _SHINGLES_PER_TILE_SLOT
    )
    candidate_buckets = stage(
        banded.groupBy("bucket")
        .agg(count("*").alias("members"), ceil(num_slots / tile_texts).alias("parts"))
        .filter(col("members") > 1)
        .drop("members")
    )
    part = pmod(xxhash64("node"), "parts")
    other_part = col("other")
    members = (
        salted_join(
            banded.select("bucket", "band", "node"), candidate_buckets, "bucket"
        )
        .join(nodes.select("node", "signature"), "node")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64(
                "bucket", least(part, other_part), greatest(part, other_part)
            ).alias("tile"),
            when(part == other_part, _BOTH)
            .when(part < other_part, _LEFT)
            .otherwise(_RIGHT)
            .alias("side"),
            "band",
            "node",
            "signature",
        )
    )

    @releases_memory
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            offsets = find_run_offsets(tiles["tile"].to_numpy())
            for chunk in runs(np.diff(offsets) ** 2, _PAIRS_PER_BATCH):
                yield from _prune_tiles(
                    tiles[offsets[chunk.start] : offsets[chunk.stop]], config
                )

    partitioned = members.repartition("tile").sortWithinPartitions("tile", "side")
    return partitioned.mapInArrow(
        prune, "tile long, place long, node long, partners binary"
    )


def _prune_tiles(
    tiles: pa.RecordBatch, config: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    tile, side, band, node = (
        tiles[name].to_numpy() for name in ("tile", "side", "band", "node")
    )
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(tiles), -1)
    band_keys = minhash.compute_band_keys(signatures, config)
    candidates = []
    for pairs in _iter_tile_pairs(tile, side):
        for earlier_band in range(band.max()):
            is_new = (
                band_keys[earlier_band][pairs[0]] != band_keys[earlier_band][pairs[1]]
            )
            pairs = pairs[:, is_new | (band[pairs[0]] <= earlier_band)]
        candidates.append(minhash.filter_candidate_pairs(signatures, pairs, config))
    pairs = np.concatenate(candidates, axis=1)
    rows = []
    offsets = find_run_offsets(tile[pairs[0]])
    for start, stop in zip(offsets, offsets[1:]):
        members = np.unique(pairs[:, start:stop])
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[tuple(np.searchsorted(members, pairs[:, start:stop]))] = True
        rows.extend(
            {
                "tile": tile[row],
                "place": index,
                "node": node[row],
                "partners": bytes(bits),
            }
            for index, (row, bits) in enumerate(
                zip(members, np.packbits(adjacency, axis=1))
            )
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_tile_pairs(tile: np.ndarray, side: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tile's row pairs in bounded batches. Rows must be sorted by tile and side."""

    def get_run_ends(offsets: np.ndarray) -> np.ndarray:
        return np.repeat(offsets[1:], np.diff(offsets))

    rows = np.arange(len(tile))
    tile_offsets = find_run_offsets(tile)
    side_ends = get_run_ends(np.union1d(tile_offsets, find_run_offsets(side)))
    partner_starts = np.where(side == _BOTH, rows + 1, side_ends)
    counts = get_run_ends(tile_offsets) - partner_starts
    for chunk in runs(counts, _PAIRS_PER_BATCH):
        offsets = lengths_to_offsets(counts[chunk])
        shifts = np.repeat(partner_starts[chunk] - offsets[:-1], counts[chunk])
        yield np.stack(
            [np.repeat(rows[chunk], counts[chunk]), np.arange(offsets[-1]) + shifts]
        )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, documents: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return verified ``linked_rows`` and the lowest reachable node, ``low``, per tile and node."""
    candidate_nodes = nodes.join(candidates.select("node").distinct(), "node")
    texts = (
        documents.select(row_key().alias("key"), text_bytes().alias("text"))
        .join(
            stage_for_join(candidate_nodes.select("first.key", "node", "copies")), "key"
        )
        .groupBy("node")
        .agg(first("copies").alias("copies"), first("text").alias("text"))
    )

    @releases_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(lower_alphanumeric)
        for tiles in rebatch_by_key(batches, "tile"):
            offsets = find_run_offsets(tiles["tile"].to_numpy())
            tile_batches = (
                tiles[start:stop] for start, stop in zip(offsets, offsets[1:])
            )
            yield pa.concat_batches(
                [_verify_tile(tile, splitter, config) for tile in tile_batches]
            )

    partitioned = candidates.join(texts, "node").repartition("tile")
    sorted_tiles = partitioned.sortWithinPartitions("tile", "place")
    return sorted_tiles.mapInArrow(verify, "node long, linked_rows long, low long")


def _verify_tile(
    tile: pa.RecordBatch, splitter: WordSplitter, config: MinHashConfig
) -> pa.RecordBatch:
    shingles = [
        hashes
        for _, texts in iter_text_chunks(tile["text"])
        for hashes in minhash.shingles(splitter, texts, config.shingle_words)
    ]
    bits = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    is_candidate = np.unpackbits(bits, axis=1, count=len(tile)).view(bool)
    adjacency = (is_candidate | is_candidate.T) & minhash.meets_jaccard_threshold(
        shingles, config.threshold
    )
    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    linked_rows = np.einsum("ij,j->i", adjacency, copies)
    return pa.record_batch(
        {
            "node": node,
            "linked_rows": linked_rows,
            "low": _find_min_reachable_nodes(adjacency, node),
        }
    )


def _find_min_reachable_nodes(adjacency: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Return the lowest node reachable from each node, given a symmetric adjacency matrix."""
    min_reachable = node.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(node):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_reachable[frontier], unvisited[frontier] = node[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_reachable
