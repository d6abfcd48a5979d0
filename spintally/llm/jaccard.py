"""An exact Jaccard similarity self-join on document word shingles, using set-relation skipping.

1. Shingles are globally ordered, rarest first. Sets that link (meet the similarity threshold) must share
   several shingles in their prefixes.
2. Identical shingle sets are deduplicated. Sets with the same representative MinHash (a *family*) are
   likely to be near-duplicates, and are grouped into *bundles* of bounded size.
3. Each bundle's prefixes are added to an inverted index, where block skipping over the posting lists finds
   candidate bundle pairs.
4. Only the sets in candidate bundles are shuffled. Each bundle pair is compared once, using its pivots, and
   emits a link count and one connected set for each set, rather than every linked pair.

Ordering and bundling only affect performance: no link is missed and no similarity is estimated.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle
is treated as a single shingle. Rows with no words, a null text or a null id have no links. Duplicate rows
link to each other, and different texts with the same id are evaluated separately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spintally.llm.arrays import HashIndex, is_run_start, distinct, mix64
from spintally.llm.batches import map_texts, chunk_text_batches
from spintally.llm.frames import wrap_row, join_texts, null_safe_id, temporary_tables
from spintally.llm.set_relations import (
    Bundle,
    generate_candidate_pairs,
    prefix_length,
    min_prefix_overlap,
)
from spintally.llm.words import Words, hash_windows
from spintally.operators.components import (
    find_local_components,
    find_connected_components,
)
from spintally.operators.joins import (
    get_broadcast_limit,
    join_lookup,
    broadcast_join_if_small,
    join_salted,
)
from spintally.operators.tasks import Columns, map_batches
from spintally.sources.scratch import materialize

Materializer = Callable[[DataFrame], DataFrame]

# Sample one in _VOTING_STRIDE shingles per document. A shingle sampled at least _FREQUENT_VOTES times is frequent.
_VOTING_STRIDE, _FREQUENT_VOTES = 16, 3

# Approximate upper bounds on the number of sets and shingles per bundle.
_BUNDLE_SETS, _BUNDLE_SHINGLES = 1 << 10, 1 << 20

_PROFILE_SCHEMA = "doc_id long, digest binary, size long, family long, witnesses long, prefix array<long>"


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text, in ascending order."""
        words = Words.of(pc.ascii_lower(texts))
        shingles = hash_windows(words.hashes, self.shingle_words).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                yield distinct(shingles[start : end - self.shingle_words + 1])
            else:
                yield hash_windows(words.hashes[start:end], end - start).view(np.int64)


def find_jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id (the smallest id in its connected component) and n_links.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least `threshold`.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    similarity = _Similarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with temporary_tables(docs.sparkSession, "jaccard") as checkpoint:
        profiles = _build_profiles(texts, similarity, checkpoint)
        valid_profiles = profiles.filter("doc_id IS NOT NULL AND size > 0")
        sets = checkpoint(_assign_bundles(valid_profiles))
        pairs = checkpoint(
            _find_candidate_pairs(valid_profiles, sets, similarity.threshold)
        )
        bundles = checkpoint(
            _build_bundles(
                texts, checkpoint(_select_sets_to_compare(sets, pairs)), similarity
            )
        )
        links = checkpoint(_compare_bundles(bundles, pairs, similarity.threshold))
        keyed = profiles.select(
            "doc_id",
            "size",
            F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"),
        )
        with_components = broadcast_join_if_small(
            keyed,
            checkpoint(_assign_components(sets, links)),
            ["digest"],
            "left",
            otherwise=join_salted,
        )
        result = with_components.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl(component_id, doc_id) AS component_id",
            "nvl(n_links, 0) AS n_links",
        )
        return materialize(result, "components")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep all unlinked rows and one copy of the document with the smallest id in each connected component.

    All columns are preserved. Different texts with the same id are all kept if any one of them is.
    """
    by_id = find_jaccard_components(docs, shingle_words, threshold).groupBy(
        null_safe_id()
    )
    keep_flags = by_id.agg(
        F.max("n_links").alias("n_links"),
        F.bool_or(F.expr("doc_id = component_id")).alias("stays"),
    )
    linked_ids = materialize(keep_flags.filter("n_links > 0").drop("n_links"), "linked")
    marked_docs = join_texts(wrap_row(docs, null_safe_id()), linked_ids, ["id"], "left")
    deduplicated = (
        marked_docs.filter("stays")
        .groupBy("id", F.xxhash64("row.text"))
        .agg(F.first("row").alias("row"))
    )
    return (
        marked_docs.filter("stays IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _build_profiles(
    texts: DataFrame, similarity: _Similarity, checkpoint: Materializer
) -> DataFrame:
    """Compute the digest, size, family and prefix of each row's shingle set.

    Frequent shingles are broadcast if they fit within the broadcast limit. Otherwise a Bloom filter of them is
    broadcast, and the shingles it rejects sort first. Most sets have enough of those to fill their prefix;
    only the remaining sets need a join to look up their shingle counts.
    """
    spark = texts.sparkSession
    sampled_shingles = map_texts(
        texts, partial(_sample_shingles, similarity=similarity), "shingle long"
    )
    frequent = checkpoint(
        sampled_shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") >= _FREQUENT_VOTES)
    )
    if frequent.count() <= get_broadcast_limit(spark):
        index_bc = spark.sparkContext.broadcast(
            _build_frequency_index(*frequent.toArrow().columns)
        )
        profiles = checkpoint(
            map_texts(
                texts,
                lambda batch: _profile_batch(batch, similarity, index_bc.value),
                _PROFILE_SCHEMA,
            )
        )
        index_bc.destroy()
        return profiles

    bloom_bc = spark.sparkContext.broadcast(
        _BloomFilter(frequent, words=max(get_broadcast_limit(spark), 1))
    )

    def profile_with_joined_counts(batch: pa.RecordBatch) -> Columns:
        return _profile_batch(
            batch,
            similarity,
            _build_frequency_index(*batch["votes"].flatten().flatten()),
            bloom_bc.value,
        )

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    lookup_keys = map_texts(
        texts_with_id,
        lambda batch: _find_shingles_to_look_up(batch, similarity, bloom_bc.value),
        "doc_id long, shingle long",
    )
    counts_agg = F.collect_set(F.struct("shingle", "count")).alias("votes")
    counts_by_doc = checkpoint(
        lookup_keys.join(frequent, "shingle").groupBy("doc_id").agg(counts_agg)
    )
    texts_with_counts = join_texts(
        texts, counts_by_doc, ["doc_id"], "left", entries=F.size("votes")
    )
    profiles = checkpoint(
        map_texts(texts_with_counts, profile_with_joined_counts, _PROFILE_SCHEMA)
    )
    bloom_bc.destroy()
    return profiles


class _BloomFilter:
    """A shingle Bloom filter with a fixed number of 64-bit words. It allows false positives but no false negatives."""

    def __init__(self, shingles: DataFrame, words: int) -> None:
        by_word = shingles.groupBy(F.pmod(F.shiftright("shingle", 6), F.lit(words)))
        word_indices, bitmasks = (
            by_word.agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
            .toArrow()
            .columns
        )
        self._words = np.zeros(words, np.int64)
        self._words[word_indices.to_numpy()] = bitmasks.to_numpy()

    def passes(self, shingles: np.ndarray) -> np.ndarray:
        return (
            self._words[(shingles >> 6) % len(self._words)] >> (shingles & 63) & 1
        ).astype(bool)


def _find_shingles_to_look_up(
    batch: pa.RecordBatch, similarity: _Similarity, bloom_filter: _BloomFilter
) -> Columns:
    """Return the Bloom filter hits of sets with too few known-rare shingles to cover their prefix and median."""
    sets = list(similarity.sets(batch["text"]))
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    maybe_frequent = bloom_filter.passes(shingles)
    rare_counts = np.bincount(rows[~maybe_frequent], minlength=len(sets))
    needs_lookup = rare_counts < np.maximum(
        prefix_length(sizes, similarity.threshold), sizes // 2 + 1
    )
    lookup_mask = maybe_frequent & needs_lookup[rows]
    return {
        "doc_id": batch["doc_id"].take(rows[lookup_mask]),
        "shingle": shingles[lookup_mask],
    }


def _sample_shingles(batch: pa.RecordBatch, similarity: _Similarity) -> Columns:
    """Sample shingles by a hash salted with the whole set, so near-duplicates contribute different samples."""
    sets = list(similarity.sets(batch["text"]))
    shingles = np.concatenate(sets)
    salted = np.concatenate([members + members.sum() for members in sets])
    return {"shingle": shingles[mix64(salted.view(np.uint64)) % _VOTING_STRIDE == 0]}


def _build_frequency_index(shingles: pa.Array, counts: pa.Array) -> HashIndex:
    hashes, first_indices = np.unique(shingles.to_numpy(), return_index=True)
    return HashIndex(hashes, counts.to_numpy()[first_indices])


def _profile_batch(
    batch: pa.RecordBatch,
    similarity: _Similarity,
    frequency_index: HashIndex,
    bloom_filter: _BloomFilter | None = None,
) -> Columns:
    """Compute each row's shingle set profile. Bloom filter false positives are given a count of 1."""
    sets = list(similarity.sets(batch["text"]))
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate(sets)
    all_counts = (
        bloom_filter.passes(shingles).astype(np.int64)
        if bloom_filter
        else np.zeros(len(shingles), np.int64)
    )
    positions, matched_counts = frequency_index.find(shingles)
    all_counts[positions] = matched_counts
    prefixes, families = [], []
    for members, counts in zip(sets, np.split(all_counts, np.cumsum(sizes))):
        frequency_order = np.argsort(counts, kind="stable")
        prefixes.append(
            members[
                frequency_order[: prefix_length(len(members), similarity.threshold)]
            ]
        )
        families.append(
            _compute_family_hash(
                members, counts, counts[frequency_order[len(counts) // 2]]
            )
            if len(counts)
            else 0
        )
    return {
        "doc_id": batch["doc_id"],
        "digest": [xxh3_128_digest(members.tobytes()) for members in sets],
        "size": sizes,
        "family": families,
        "witnesses": min_prefix_overlap(sizes, similarity.threshold),
        "prefix": prefixes,
    }


def _compute_family_hash(members: np.ndarray, counts: np.ndarray, median: int) -> int:
    """Return the minimum hash among shingles of near-median frequency, which excludes typos and boilerplate."""
    return int(members[np.argmax((2 * counts >= median) & (counts <= 2 * median))])


def _assign_bundles(profiles: DataFrame) -> DataFrame:
    """Return each distinct set's digest, smallest doc_id, row count, bundle, and whether its family has other sets."""
    sets = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.min("family").alias("family"),
        F.greatest(F.min("size"), F.lit(_BUNDLE_SHINGLES // _BUNDLE_SETS)).alias(
            "load"
        ),
    )
    # For parallelism, split large families more than memory requires, but keep fewer bundle pairs than sets.
    num_bundles = F.greatest(
        F.ceil(F.sum("load") / _BUNDLE_SHINGLES), F.floor(F.sqrt(F.count("*")) / 2)
    )
    families = sets.groupBy("family").agg(
        F.count("*").alias("members"), num_bundles.alias("parts")
    )
    return join_lookup(
        sets, families.filter("members > 1"), ["family"], "left"
    ).selectExpr(
        "digest",
        "doc_id",
        "copies",
        "xxhash64(family, pmod(xxhash64(digest), parts)) AS bundle",
        "members IS NOT NULL AS has_relatives",
    )


def _find_candidate_pairs(
    profiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (bundle, other) pairs that pass the length and positional filters in enough posting lists."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    # Positional filter: the overlap is bounded by the shingles remaining at a shared prefix token,
    # and must be at least t / (1 + t) of the combined set sizes.
    positional_bound = f"(size - position + witnesses - 1) * {numerator + denominator} DIV {numerator} - size"
    max_match_size = F.expr(
        f"greatest(least({positional_bound}, size * {denominator} DIV {numerator}), 0)"
    )
    prefixes = broadcast_join_if_small(
        profiles, sets.select("doc_id", "digest", "bundle"), ["doc_id", "digest"]
    )
    postings = prefixes.repartition("bundle").select(
        "*", F.posexplode("prefix").alias("position", "token")
    )
    entries = postings.groupBy("token", "bundle").agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("reach")
    )
    posting_lists = entries.repartition("token").sortWithinPartitions(
        "token", "size", F.desc("reach")
    )
    matches = map_batches(
        posting_lists,
        partial(_scan_posting_lists, threshold=threshold),
        "bundle long, other long, needed long",
    )
    pairs = matches.groupBy("bundle", "other").agg(
        (F.count("*") >= F.min("needed")).alias("enough")
    )
    return pairs.filter("enough").drop("enough")


def _scan_posting_lists(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    for entries in _rebatch_by_token(batches):
        is_list_start = is_run_start(entries[0])
        tokens, bundles, sizes, max_match_sizes = entries[
            :, ~(is_list_start & np.append(is_list_start[1:], True))
        ]
        for smaller, larger in (
            generate_candidate_pairs(tokens, sizes, max_match_sizes)
            if len(tokens)
            else ()
        ):
            low, high = np.sort([bundles[smaller], bundles[larger]], axis=0)
            yield {
                "bundle": low,
                "other": high,
                "needed": min_prefix_overlap(sizes[smaller], threshold),
            }


def _rebatch_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries into column arrays so that no token's posting list spans multiple batches."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            entries, [entries[0].searchsorted(entries[0, -1])]
        )
        if complete.size:
            yield complete
    if pending.size:
        yield pending


def _select_sets_to_compare(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    paired_ids = pairs.select(
        F.explode(F.array("bundle", "other")).alias("bundle")
    ).distinct()
    candidates = sets.filter("has_relatives").unionByName(
        sets.filter("NOT has_relatives").join(paired_ids, "bundle")
    )
    return candidates.drop("has_relatives")


def _build_bundles(
    texts: DataFrame, sets: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Build (bundle, members, content) rows, recomputing each set from the document with its smallest doc_id."""

    def recompute_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen_digests = set()
        for batch in chunk_text_batches(batches):
            sets_by_row = {}
            for row, (digest, members) in enumerate(
                zip(batch["digest"].to_pylist(), similarity.sets(batch["text"]))
            ):
                # Ids are not unique: other rows can share this id, with the same or a different text.
                if digest not in seen_digests and digest == xxh3_128_digest(
                    members.tobytes()
                ):
                    seen_digests.add(digest)
                    sets_by_row[row] = members.tobytes()
            rows = np.array(list(sets_by_row), int)
            yield {
                name: batch[name].take(rows) for name in ("bundle", "digest", "copies")
            } | {"set": [*sets_by_row.values()]}

    def serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for bundle_id, members in groupby(rows, itemgetter(0)):
            # Deduplicate by digest, since every task that reads a copy of a row emits its set.
            _, digests, copies, contents = zip(
                *(next(group) for _, group in groupby(members, itemgetter(1)))
            )
            bundle = Bundle.of(
                digests,
                copies,
                [np.frombuffer(content, np.int64) for content in contents],
            )
            yield {
                "bundle": [bundle_id],
                "members": [len(digests)],
                "content": [bundle.to_bytes()],
            }

    selected_texts = join_texts(texts, sets, ["doc_id"])
    recomputed_sets = map_batches(
        selected_texts,
        recompute_sets,
        "bundle long, digest binary, copies long, set binary",
    )
    partitioned_sets = recomputed_sets.repartition("bundle").sortWithinPartitions(
        "bundle", "digest"
    )
    return map_batches(
        partitioned_sets, serialize_bundles, "bundle long, members int, content binary"
    )


def _compare_bundles(
    bundles: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets within bundles and across candidate pairs, returning (digest, connected, n_links) per linked set."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for content, other_content in zip(*batch.columns):
                bundle = Bundle.from_bytes(content.as_py())
                other = (
                    Bundle.from_bytes(other_content.as_py())
                    if other_content.is_valid
                    else bundle
                )
                adjacency = bundle.links(other, threshold)
                if adjacency.any():
                    yield _summarize_links(bundle, other, adjacency)

    contents = bundles.select("bundle", "content")
    cross_pairs = join_lookup(
        join_lookup(pairs, contents, ["bundle"]),
        contents.toDF("other", "other_content"),
        ["other"],
    )
    self_pairs = bundles.filter("members > 1").select(
        "content", F.lit(None).cast("binary")
    )
    all_pairs = cross_pairs.select("content", "other_content").union(self_pairs)
    return map_batches(
        all_pairs, compare, "digest binary, connected binary, n_links long"
    )


def _summarize_links(bundle: Bundle, other: Bundle, adjacency: np.ndarray) -> Columns:
    rows, columns = np.nonzero(adjacency)
    if other is bundle:
        digests = bundle.digests
        n_links = adjacency @ bundle.copies + bundle.copies @ adjacency
    else:
        digests = np.append(bundle.digests, other.digests)
        n_links = np.append(adjacency @ other.copies, bundle.copies @ adjacency)
        columns += len(bundle.digests)
    roots = find_local_components(len(digests), rows, columns)
    has_links = n_links > 0
    return {
        "digest": digests[has_links].tolist(),
        "connected": digests[roots[has_links]].tolist(),
        "n_links": n_links[has_links],
    }


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return (digest, component_id, n_links) for each set whose documents have at least one link."""
    roots = find_connected_components(
        links.selectExpr("0 AS group_id", "digest AS node", "connected AS other")
    )
    degrees = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    linked_sets = (
        sets.join(degrees, "digest", "left")
        .join(roots.selectExpr("node AS digest", "root"), "digest", "left")
        .selectExpr(
            "digest",
            "doc_id",
            "nvl(root, digest) AS root",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    component_ids = linked_sets.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(linked_sets, component_ids, ["root"]).select(
        "digest", "component_id", "n_links"
    )
