"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and Golay-code fuzzy hashing.

Texts are never shuffled. Fingerprints are deduplicated first, so exact duplicates add no further cost. Each task emits
a spanning forest of its verified edges, so a cluster of near-duplicates never expands into all of its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.components import LINKS, connected_components, contract_edges
from slotcast.llm.corpus import select_texts
from slotcast.llm.golay import MAX_DISTANCE, GolayKeys
from slotcast.llm.joins import salted_join, materialize, filter_by_verdicts

HASH_SEED = 42
# Hot buckets are split into tiles with about this many indexed and probe fingerprints, respectively.
TILE_FILED, TILE_PROBING = 4096, 32768
# Sample one in this many fingerprints to detect hot buckets. This only affects where they are compared, not the result.
CROWD_SAMPLE = 32

_SHINGLES_AT_ONCE = 32768


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id, fingerprint, component_id, kept, row`, one per input row, so empty input gives empty output. A
    component's id is its smallest `doc_id`, and that row is kept. Null, empty and blank texts have fingerprint 0 and
    are linked normally; long texts are not truncated. A row with a null id is linked normally, but only represents a
    component whose ids are all null. Duplicate rows get the same result. Other columns are ignored.
    """
    doc_fingerprints = materialize(
        select_texts(docs).select(
            "row", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("lacks_id"), "row")
    fingerprint_groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    labels = connected_components(
        link_fingerprints(fingerprint_groups.select("fingerprint"), max_distance)
    )
    labelled = fingerprint_groups.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    representatives = labelled.groupBy("label").agg(
        F.min("first")["row"].alias("leader"), F.count("*").alias("classes")
    )
    assignments = salted_join(
        labelled, materialize(representatives), ["label"], "classes", "fingerprint"
    )
    assignments = materialize(assignments.select("fingerprint", "rows", "leader"))
    return salted_join(
        doc_fingerprints, assignments, ["fingerprint"], "rows", "row"
    ).selectExpr(
        "row.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row = leader AS kept",
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row per cluster found by `find_near_duplicates`, preserving all columns."""
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, shingle_words, max_distance), once=True
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in batch], pa.int64()
        )

    return simhash(text.cast("binary"))


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `node, label` edges with the same connectivity as all distinct pairs within `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find distances from 0 to {MAX_DISTANCE} bits, not {max_distance}."
        )
    sample = _build_bucket_entries(
        fingerprints.filter(F.pmod(F.xxhash64("fingerprint"), CROWD_SAMPLE) == 0)
    )
    grid_sizes = sample.groupBy("key").agg(
        (F.floor(F.count_if(~F.col("probes")) * CROWD_SAMPLE / TILE_FILED) + 1).alias(
            "down"
        ),
        (F.floor(F.count_if("probes") * CROWD_SAMPLE / TILE_PROBING) + 1).alias(
            "across"
        ),
    )
    tiled_entries = _assign_tiles(
        _build_bucket_entries(fingerprints),
        materialize(grid_sizes.filter("down * across > 1")),
    )
    sorted_entries = tiled_entries.repartition("tile").sortWithinPartitions(
        "tile", "probes"
    )
    return sorted_entries.mapInArrow(
        partial(_verify_links, max_distance=max_distance), LINKS
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _build_bucket_entries(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per index key and one per probe key, distinguished by `probes`."""
    golay = GolayKeys()

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for is_probe, keys in zip([False, True], golay.keys(values)):
                row_idx, col_idx = np.nonzero(keys >= 0)
                probe_flags = np.full(len(row_idx), is_probe)
                yield pa.record_batch(
                    {
                        "key": keys[row_idx, col_idx],
                        "probes": probe_flags,
                        "fingerprint": values[row_idx],
                    }
                )

    return fingerprints.mapInArrow(
        explode_keys, "key long, probes boolean, fingerprint long"
    )


def _assign_tiles(entries: DataFrame, grid_sizes: DataFrame) -> DataFrame:
    """Split each bucket into a tile grid, replicating indexed fingerprints across a row and probes down a column."""
    with_grid = entries.join(grid_sizes, "key", "left").fillna(1, ["down", "across"])
    replicated = with_grid.selectExpr(
        "*",
        "pmod(hash(fingerprint), if(probes, across, down)) AS own",
        "explode(sequence(0, if(probes, down, across) - 1)) AS other",
    )
    tile_index_sql = "if(probes, other * across + own, own * across + other)"
    return replicated.selectExpr(
        f"shiftleft(key, 32) + {tile_index_sql} AS tile", "probes", "fingerprint"
    )


def _verify_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        pairs
        for batch in _rebatch_by_tile(batches)
        for pairs in _find_close_pairs(batch, max_distance)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile spans two batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield batch[:last_tile_start]
        carryover = [batch[last_tile_start:]]
    yield from carryover


def _find_close_pairs(
    entries: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within `max_distance` bits, comparing all probes with each indexed fingerprint in their tile."""
    tiles, is_probe, values = (
        column.to_numpy(zero_copy_only=False) for column in entries.columns
    )
    probe_values = values[is_probe]
    indexed_pos = np.searchsorted(tiles, tiles[is_probe])
    while (is_indexed := ~is_probe[indexed_pos]).any():
        probe_values = probe_values[is_indexed]
        indexed_pos = indexed_pos[is_indexed]
        distance = np.bitwise_count(
            (probe_values ^ values[indexed_pos]).view(np.uint64)
        )
        is_match = (distance > 0) & (distance <= max_distance)
        if is_match.any():
            yield np.stack([probe_values[is_match], values[indexed_pos[is_match]]])
        indexed_pos += 1
