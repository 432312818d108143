"""Near-duplicate detection with an exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Prefilter. A pigeonhole semi-join over all sketches finds documents with enough shared signatures to have a match.
2. Deduplicate. Identical shingle sets are collapsed, so a text is processed once regardless of its number of copies.
3. Bucket. Each set joins only on its rarest signatures, so boilerplate does not pair up unrelated documents.
4. Cluster. Each bucket's members are compared with its most central member, which connects a cluster of near
   duplicates in linear time. After that, members of a bucket are compared only if they are still in different
   components and have few enough exclusive shingles.

Each candidate pair must pass a Hamming distance bound on its sketches and is then verified on the full shingle sets.
No step caps the number of candidates, so the connected components match those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.arrays import (
    from_list_array,
    find_run_starts,
    to_binary_array,
    to_list_array,
)
from guildhall.llm.parity_sketches import BITMAP_WORDS, ShingleSets, SimilarityConfig
from guildhall.llm.steps import StepMaterializer, document_key, slice_batches
from guildhall.llm.words import to_strings
from guildhall.operators.components import connected_components
from guildhall.session import shuffle_partitions
from guildhall.tasks import Batches, Columns, map_batches

KNOWN_SHARED_KEY = 0
PACKED_DTYPES = {"keys": np.uint64, "holders": np.int64, "needed": np.int32}
# A task loads one logical partition of signatures at a time, so this bounds its memory regardless of the task count.
TEXT_BYTES_PER_PART = 24 << 20
TILE_MEMBERS = 256


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    Groups are the connected components of the similarity graph. A component's id is its smallest `doc_id`, and is
    null only if every `doc_id` in it is null. Null or blank texts have no shingles and match nothing. Every row counts
    as a document, including duplicate ids and fully duplicated rows.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each component, preserving the columns of `docs`.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    key_columns = ["id_key", "row_key"]
    duplicate_keys = (
        _cluster_documents(docs, similarity)
        .filter(~F.col("leads"))
        .select(key_columns)
        .distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *document_key()
    ).dropDuplicates(key_columns)
    return keyed_docs.join(duplicate_keys, key_columns, "left_anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their sets.

    Each set is identified by its smallest `doc_id`. The first DataFrame has one row per pair: `doc_id`, the larger
    `other_id` and their `jaccard` index. The second has the `doc_id` and `representative_id` of each row of `docs`.
    The number of pairs is quadratic in cluster size, so prefer `near_duplicate_groups` when groups are sufficient.
    """
    output_materializer = StepMaterializer(docs.sparkSession)
    with StepMaterializer(docs.sparkSession) as steps:
        shingled, sets = _build_shingle_sets(docs, similarity, steps)
        candidates = shingled.filter("suspect")
        representatives = steps.keep(
            candidates.groupBy("set_id").agg(F.min("doc_id").alias("representative_id"))
        )
        bucket_members = _assign_buckets(sets, similarity, steps).withColumn(
            "component", F.col("set_id")
        )
        id_columns = "representative_id", "other_id"
        pairs = (
            _verify_pairs(
                _find_cross_component_candidates(
                    bucket_members, sets, similarity, steps
                ),
                sets,
                similarity,
            )
            .join(representatives, "set_id")
            .join(representatives.toDF("other", "other_id"), "other")
            .select(
                F.least(*id_columns).alias("doc_id"),
                F.greatest(*id_columns).alias("other_id"),
                "jaccard",
            )
        )
        singletons = shingled.filter(~F.col("suspect")).select("doc_id", "doc_id")
        members = (
            candidates.join(representatives, "set_id")
            .select("doc_id", "representative_id")
            .union(singletons)
        )
        return output_materializer.keep(pairs), output_materializer.keep(members)


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's key and component, with `leads` marking the component's representative."""
    with StepMaterializer(docs.sparkSession) as steps:
        shingled, sets = _build_shingle_sets(docs, similarity, steps)
        return StepMaterializer(docs.sparkSession).keep(
            _assign_component_ids(
                shingled, _find_components(sets, similarity, steps), steps
            )
        )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, steps: StepMaterializer
) -> tuple[DataFrame, DataFrame]:
    """Return all documents, with prefilter candidates flagged as `suspect`, and the candidates' distinct sets."""
    docs = docs.select(F.col("doc_id").cast("long"), *document_key(), "text")
    # The candidates grow with the corpus but contain only keys. A shuffle hash join avoids sorting the texts.
    candidates = (
        steps.keep(_prefilter_candidates(docs, similarity))
        .withColumn("suspect", F.lit(True))
        .hint("shuffle_hash")
    )
    schema = (
        "doc_id long, id_key long, row_key long, n_shingles long, suspect boolean, "
        "set_id binary, shingles array<long>, bitmap array<long>"
    )
    shingled = steps.keep(
        map_batches(
            docs.join(candidates, "row_key", "left"),
            partial(_shingle_batches, similarity),
            schema,
        )
    )
    sets = shingled.filter("suspect").select(
        "set_id", "n_shingles", "bitmap", "shingles"
    )
    return shingled, steps.keep(sets.dropDuplicates(["set_id"]))


def _prefilter_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `row_key` of each document that meets its minimum signature overlap with all others combined.

    This is the only step that shuffles every signature in the corpus, so many signatures are packed into each row.
    They are shuffled first by key to find the shared ones, which are then shuffled by document to be counted.
    """
    n_tasks = shuffle_partitions(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    n_parts = n_tasks * (1 + (text_bytes or 0) // (n_tasks * TEXT_BYTES_PER_PART))
    packed_schema = "part int, holders binary, needed binary"
    # A signature's partition depends on the other rows in its batch, so task retries need a deterministic row order.
    texts = docs.select("row_key", "text").sortWithinPartitions("row_key")
    return (
        map_batches(
            texts,
            partial(_emit_packed_signatures, similarity, n_parts),
            f"{packed_schema}, keys binary",
        )
        .repartitionById(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(
            lambda packs: _find_shared_signatures(packs, n_parts), packed_schema
        )
        .repartitionById(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(_filter_by_min_overlap, "row_key long")
    )


def _emit_packed_signatures(
    similarity: SimilarityConfig, n_parts: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        signatures = similarity.signatures(
            ShingleSets.of(batch["text"], similarity.shingle_words)
        )
        keys = signatures.key
        partition_ids = signatures.key % n_parts
        # Two occurrences prove that a signature is shared. Spread the rest across partitions to avoid hot keys.
        order = np.argsort(keys)
        excess_indices = order[2:][keys[order[2:]] == keys[order[:-2]]]
        keys[excess_indices], partition_ids[excess_indices] = (
            KNOWN_SHARED_KEY,
            excess_indices % n_parts,
        )
        yield _pack_by_partition(
            partition_ids,
            keys=keys,
            holders=batch["row_key"].to_numpy()[signatures.owner],
            needed=signatures.needed,
        )


def _find_shared_signatures(packs: pa.Table, n_parts: int) -> pa.Table:
    keys, holders, needed = _unpack_columns(packs, "keys", "holders", "needed")
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_shared = (key_counts[key_indices] > 1) | (keys == KNOWN_SHARED_KEY)
    holders, needed, counts = _count_by_document(holders[is_shared], needed[is_shared])
    # Capping counts at the minimum overlap preserves the result and avoids skew from heavily duplicated rows.
    holders, needed = (
        np.repeat(column, np.minimum(counts, needed)) for column in (holders, needed)
    )
    return pa.table(
        _pack_by_partition(holders % n_parts, holders=holders, needed=needed)
    )


def _filter_by_min_overlap(packs: pa.Table) -> pa.Table:
    holders, needed, counts = _count_by_document(
        *_unpack_columns(packs, "holders", "needed")
    )
    return pa.table({"row_key": np.unique(holders[counts >= needed])})


def _count_by_document(
    holders: np.ndarray, needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((needed, holders))
    starts = find_run_starts(holders[order], needed[order])
    return (
        holders[order[starts]],
        needed[order[starts]],
        np.diff(starts, append=len(order)),
    )


def _pack_by_partition(partition_ids: np.ndarray, **columns: np.ndarray) -> Columns:
    """Return one row per logical partition, with each column's values packed into a binary field."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    offsets = np.append(find_run_starts(partition_ids[order]), len(order))
    packed = {
        name: to_binary_array(values[order].astype(PACKED_DTYPES[name]), offsets)
        for name, values in columns.items()
    }
    return {"part": partition_ids[order[offsets[:-1]]].astype(np.int32), **packed}


def _unpack_columns(packs: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(to_strings(packs[name])), PACKED_DTYPES[name])
        for name in names
    ]


def _shingle_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Yield the shingle count for every document, and the shingle set for candidates only."""
    for batch in slice_batches(batches, "text"):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        is_candidate = batch["suspect"].is_valid().to_numpy(zero_copy_only=False)
        candidate_sets = sets.smallest(sets.sizes * is_candidate)
        row_offsets = np.arange(len(batch) + 1)
        yield {
            **{name: batch[name] for name in ("doc_id", "id_key", "row_key")},
            "n_shingles": sets.sizes,
            "suspect": is_candidate,
            "set_id": to_binary_array(candidate_sets.digests(), row_offsets * 2),
            "shingles": to_list_array(
                candidate_sets.hashes.view(np.int64), candidate_sets.bounds
            ),
            "bitmap": to_list_array(
                candidate_sets.bitmaps().view(np.int64).ravel(),
                row_offsets * BITMAP_WORDS,
            ),
        }


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, steps: StepMaterializer
) -> DataFrame:
    """Return the connected `component` of each `set_id` that shares a bucket with another set."""
    members = steps.keep(_assign_buckets(sets, similarity, steps))
    centres = steps.keep(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "set_id")).set_id.alias("other")
        )
    )
    centre_pairs = (
        members.join(centres, "bucket")
        .filter(F.col("set_id") != F.col("other"))
        .select("set_id", "other")
    )
    singletons = members.select("set_id", F.col("set_id").alias("component")).distinct()
    components = steps.keep(
        _merge_components(
            singletons,
            _verify_pairs(centre_pairs.distinct(), sets, similarity).drop("jaccard"),
            steps,
        )
    )

    candidate_pairs = _find_cross_component_candidates(
        members.join(components, "set_id"), sets, similarity, steps
    )
    component_edges = (
        _verify_pairs(candidate_pairs, sets, similarity)
        .join(components, "set_id")
        .join(components.toDF("other", "other_component"), "other")
        .select("component", "other_component")
    )
    return _merge_components(components, component_edges, steps)


def _assign_buckets(
    sets: DataFrame, similarity: SimilarityConfig, steps: StepMaterializer
) -> DataFrame:
    """Assign sets to buckets by prefix filtering, so that any two similar sets share at least one bucket.

    Similar sets have at least `needed` signatures in common. With signatures ordered by ascending frequency, the first
    shared one cannot be among a set's last `needed - 1`, so those are skipped. Signatures that occur in exactly the
    same sets form one bucket, so two near duplicates are paired once rather than once per signature.
    """
    signatures = map_batches(
        sets.select("set_id", "shingles"),
        partial(_emit_signatures, similarity),
        "set_id binary, band int, needed int, key long",
    )
    key_stats = signatures.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("set_id", "band")).alias("bucket"),
    )
    sketch_window = Window.partitionBy("set_id", "band")
    frequency_window = sketch_window.orderBy(F.desc("holders"), F.desc("bucket"))
    return (
        signatures.join(steps.keep(key_stats.filter(F.col("holders") > 1)), "key")
        .groupBy("set_id", "band", "needed", "bucket", "holders")
        .count()
        .withColumn("from_the_end", F.sum("count").over(frequency_window))
        .withColumn(
            "centrality",
            F.sum(F.col("count") * F.col("holders")).over(sketch_window)
            / F.col("needed"),
        )
        .filter(F.col("from_the_end") >= F.col("needed"))
        .select("bucket", "set_id", "centrality")
    )


def _emit_signatures(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "shingles"):
        hashes, offsets = from_list_array(batch["shingles"])
        signatures = similarity.signatures(ShingleSets(hashes.view(np.uint64), offsets))
        set_ids = batch["set_id"].take(signatures.owner)
        yield {
            "set_id": set_ids,
            "band": signatures.band,
            "needed": signatures.needed,
            "key": signatures.key.view(np.int64),
        }


def _find_cross_component_candidates(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    steps: StepMaterializer,
) -> DataFrame:
    """Return the cross-component pairs (`set_id`, `other`) that share a bucket and pass the size and bitmap filters.

    Only members outside a bucket's largest component form the left side of the join. Large buckets are salted by
    `tile` to limit skew.
    """
    members = steps.keep(
        _contenders(members, sets, similarity, steps).join(
            sets.select("set_id", "bitmap"), "set_id"
        )
    )
    left = members.filter("outsider").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    right = members.withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles"))
    is_canonical_pair = ~F.col("two.outsider") | (
        F.col("one.component") < F.col("two.component")
    )
    return (
        left.alias("one")
        .join(right.alias("two"), ["bucket", "tile"])
        .filter(is_canonical_pair & _passes_size_and_bitmap_filters(similarity))
        .select(
            F.least("one.set_id", "two.set_id"), F.greatest("one.set_id", "two.set_id")
        )
        .toDF("set_id", "other")
        .distinct()
    )


def _contenders(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    steps: StepMaterializer,
) -> DataFrame:
    """Return the members that could still match another component in their bucket, with the bucket's `tiles` count.

    Shingles exclusive to one set cannot contribute to an overlap. This prunes templated documents with too much
    unique text before any pairs are generated.
    """
    numerator, denominator = similarity.ratio
    size = F.col("n_shingles")

    def can_reach_threshold(other_size: Column) -> Column:
        return (size - F.col("n_own")) * (denominator + numerator) >= (
            size + other_size
        ) * numerator

    members = members.select("bucket", "set_id", "component").join(
        _count_exclusive_shingles(sets), "set_id"
    )
    members = steps.keep(
        members.filter((size - F.col("n_own")) * denominator >= size * numerator)
    )
    # The smaller set of a similar pair also has enough overlap to reach the threshold against a set of its own size.
    multi_component_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("count"),
            F.min(F.when(can_reach_threshold(size), size)).alias("smallest"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("count", "component")).component.alias("largest"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("count") / TILE_MEMBERS).alias("tiles"),
        )
        .filter(F.col("components") > 1)
    )
    is_outside_largest = (F.col("component") != F.col("largest")).alias("outsider")
    candidates = members.join(steps.keep(multi_component_buckets), "bucket").filter(
        can_reach_threshold(F.col("smallest"))
    )
    return candidates.select(
        "bucket", "tiles", "set_id", "n_shingles", "component", is_outside_largest
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Return each `set_id` with its `n_shingles` and `n_own`, the number of shingles found in no other set."""
    # Numeric hashes replace the binary id so the large aggregation can be hash-based instead of sort-based.
    sets = sets.withColumns({"tag": F.xxhash64("set_id"), "check": F.hash("set_id")})
    exclusive_counts = (
        sets.select("tag", "check", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("tag").alias("tag"),
            F.min("check").alias("check"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("tag", "check")
        .count()
    )
    return sets.join(exclusive_counts, ["tag", "check"], "left").select(
        "set_id", "n_shingles", F.zeroifnull("count").alias("n_own")
    )


def _passes_size_and_bitmap_filters(similarity: SimilarityConfig) -> Column:
    """Check whether the rows aliased `one` and `two` could reach the threshold, given their sizes and bitmaps."""
    numerator, denominator = similarity.ratio
    size = F.col("one.n_shingles")
    other_size = F.col("two.n_shingles")
    xor_words = (
        F.get("one.bitmap", i).bitwiseXOR(F.get("two.bitmap", i))
        for i in range(BITMAP_WORDS)
    )
    min_distance = F.greatest(
        reduce(add, map(F.bit_count, xor_words)), F.abs(size - other_size)
    )
    return min_distance * (denominator + numerator) <= (size + other_size) * (
        denominator - numerator
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`set_id`, `other`) that meet the similarity threshold, with their exact `jaccard` index."""
    numerator, denominator = similarity.ratio
    overlap = F.size(F.array_intersect("one.shingles", "two.shingles")).cast("long")
    total_size = F.col("one.n_shingles") + F.col("two.n_shingles")
    return (
        pairs.join(sets.alias("one"), "set_id")
        .join(sets.withColumnRenamed("set_id", "other").alias("two"), "other")
        .filter(
            F.when(
                _passes_size_and_bitmap_filters(similarity),
                overlap * (denominator + numerator) >= total_size * numerator,
            )
        )
        .select("set_id", "other", (overlap / (total_size - overlap)).alias("jaccard"))
    )


def _merge_components(
    components: DataFrame, edges: DataFrame, steps: StepMaterializer
) -> DataFrame:
    """Merge the components connected by `edges` and return the updated (`set_id`, `component`) mapping."""
    merged = connected_components(edges.toDF("node", "neighbour"), steps).toDF(
        "component", "merged"
    )
    relabelled = components.join(merged, "component", "left")
    return relabelled.select(
        "set_id", F.coalesce("merged", "component").alias("component")
    )


def _assign_component_ids(
    docs: DataFrame, components: DataFrame, steps: StepMaterializer
) -> DataFrame:
    doc_columns = ["doc_id", "id_key", "row_key", "n_shingles"]
    key = F.struct("id_key", "row_key")
    candidates = docs.filter("suspect").join(components, "set_id", "left")
    candidates = steps.keep(
        candidates.select(
            *doc_columns, F.coalesce("component", "set_id").alias("component")
        )
    )
    component_stats = candidates.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min(key).alias("leader"),
    )
    clustered = candidates.join(steps.keep(component_stats), "component")
    return clustered.select(
        *doc_columns,
        "component_id",
        "component_size",
        (key == F.col("leader")).alias("leads"),
    ).union(
        docs.filter(~F.col("suspect")).select(
            *doc_columns, "doc_id", F.lit(1), F.lit(True)
        )
    )
