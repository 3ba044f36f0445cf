"""Near-duplicate document clustering by weighted Jaccard similarity over bags of word shingles.

1. Deduplicate identical texts and split each BagMinHash signature into locality-sensitive hashing (LSH) bands.
   Texts that match in a band share a bucket.
2. Verify each text against the most central text in its buckets. This resolves a group of near duplicates with
   one comparison per member, regardless of its size.
3. Buckets that still span several clusters may contain missed edges. An exact prefix filter finds them without
   pairing members of the same cluster, or texts that only share boilerplate.
4. Compute the clusters as the connected components of the verified edges.

No exact method can prune pairs that fall just below the threshold, each differing in different places, without
comparing them. Step 3 checks such pairs with a small bitmap filter in the join, and emits only those that pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_count,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from ebbline.llm.bag_minhash import (
    compute_band_keys,
    occurrence_tokens,
    build_shingle_bags,
)
from ebbline.llm.components import connected_components
from ebbline.llm.frames import broadcast_if_small, materialise_compacted, text_or_empty
from ebbline.llm.text import make_text_udf
from ebbline.sources.scratch import materialise

# Computing signatures is fastest when the working arrays fit in the CPU cache.
CHUNK_BYTES = 2**19
# Bitmaps are stored in these long columns. With more, or with an array, the join exceeds the JVM's compilation limit.
BITMAP_COLUMNS = tuple(f"bits_{n}" for n in range(16))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. By default that
    is 5 in a million at 0.8, and 6 in a billion at 0.85. A lower threshold needs more bands or fewer rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two bags with this overlap meet the Jaccard threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        overlap = overlap.cast("long")
        total_size = total_size.cast("long")
        return overlap * ratio.denominator >= (total_size - overlap) * ratio.numerator


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the minimum id in its cluster, for every input row.

    Documents are linked when their full-text similarity is greater than or equal to the threshold. Texts are
    lowercased and split on whitespace. A text shorter than one shingle only matches texts with the same words, so
    null, empty and blank texts form one cluster. Other columns are ignored. Rows with duplicate ids are all returned,
    and such an id links through any of its texts. A null-id row gets the cluster of an identical text, or else null.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    shingle_words = similarity.shingle_words
    bands = similarity.bands
    band_rows = similarity.band_rows
    buckets_udf = make_text_udf(
        lambda chunk: compute_band_keys(
            build_shingle_bags(chunk, shingle_words), bands, band_rows
        ),
        "array<long>",
        CHUNK_BYTES,
    )
    tokens_udf = make_text_udf(
        lambda chunk: occurrence_tokens(build_shingle_bags(chunk, shingle_words)),
        "array<long>",
        CHUNK_BYTES,
    )

    digest = unhex(sha2("text", 256)).alias("digest")
    signatures = materialise(
        texts.select("doc_id", digest, buckets_udf("text").alias("buckets"))
    )
    deduplicated = materialise(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
    )
    members = _shared_buckets(deduplicated.filter(col("doc_id").isNotNull()))
    candidates = broadcast_if_small(
        materialise_compacted(members.select("doc_id").distinct(), members)
    )
    bags = materialise(
        texts.join(candidates, "doc_id")
        .distinct()
        .select("doc_id", tokens_udf("text").alias("tokens"))
    )

    components = connected_components(
        _verified(_bucket_candidate_pairs(members), bags, similarity)
    )
    missed_edges = _verified(
        _cross_class_pairs(
            _find_unresolved_texts(members, components), bags, similarity
        ),
        bags,
        similarity,
    )
    if not missed_edges.isEmpty():
        components = connected_components(components.union(missed_edges))

    clusters = _with_class_id(
        deduplicated.select("digest", "doc_id"), components
    ).select("digest", "class_id")
    return signatures.join(clusters, "digest").select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from ``cluster_near_duplicates``, preserving all columns.

    Rows sharing that id are deduplicated by text. Rows with a null id are kept, also deduplicated by text.
    """
    clusters = cluster_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    should_keep = coalesce(bool_or(col("class_id") == col("doc_id")), lit(True))
    id_stats = clusters.groupBy("doc_id").agg(
        should_keep.alias("stays"), count("*").alias("rows")
    )
    affected_ids = broadcast_if_small(
        materialise(id_stats.filter(~col("stays") | (col("rows") > 1)))
    )
    join_condition = docs[id_column].eqNullSafe(affected_ids["doc_id"])
    unaffected_docs = docs.join(affected_ids, join_condition, "anti")
    duplicate_ids = affected_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        docs.join(duplicate_ids, join_condition, "semi").dropDuplicates(
            [id_column, text_column]
        )
    )


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts. A text's centrality is the sum of its shared bucket sizes."""
    entries = signed.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("members"))
    shared_buckets = broadcast_if_small(
        materialise_compacted(bucket_sizes.filter(col("members") > 1), signed)
    )
    centrality = F.sum("members").over(Window.partitionBy("doc_id"))
    return materialise_compacted(
        entries.join(shared_buckets, "bucket").withColumn("centrality", centrality),
        signed,
    )


def _bucket_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each text with the most central text across its buckets, and pair the members of every two-text bucket."""
    leader = F.max(struct("centrality", "doc_id")).alias("leader")
    leaders = broadcast_if_small(
        materialise_compacted(members.groupBy("bucket").agg(leader), members)
    )
    non_leaders = members.join(leaders, "bucket").filter(
        col("doc_id") != col("leader.doc_id")
    )
    pair_leader_ids = collect_set(when(col("members") == 2, col("leader.doc_id")))
    candidate_ids = array_union(array(F.max("leader").doc_id), pair_leader_ids)
    return (
        non_leaders.groupBy("doc_id")
        .agg(candidate_ids.alias("others"))
        .select("doc_id", explode("others").alias("other_id"))
    )


def _verified(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialise the candidate pairs whose exact similarity meets the threshold.

    ``other_id`` may be skewed, so it is joined last, when the rows are at full size and adaptive query execution
    can detect which partitions to split.
    """
    pairs_with_tokens = pairs.join(bags, "doc_id").join(
        bags.toDF("other_id", "other_tokens"), "other_id"
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    is_similar = similarity.reached(overlap, F.size("tokens") + F.size("other_tokens"))
    return materialise_compacted(
        pairs_with_tokens.filter(is_similar).select("doc_id", "other_id"), bags
    )


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(components.toDF("doc_id", "root")), "doc_id", "left"
    )
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")


def _find_unresolved_texts(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the id and cluster of texts that share a bucket with another cluster and may still need comparing."""
    clustered = _with_class_id(members.filter(col("members") > 2), components)
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = clustered.join(
        broadcast_if_small(materialise_compacted(mixed_buckets, members)),
        "bucket",
        "semi",
    )
    return materialise_compacted(
        unresolved.select("doc_id", "class_id").distinct(), members
    )


def _prefix_filter_tokens(
    texts: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix: tokens that could be the rarest it shares with a similar text in another cluster.

    ``reach`` counts the text's tokens that are at least as frequent and occur in other clusters. It bounds the
    overlap of any pair with this as its rarest shared token (Xiao et al., "Efficient Similarity Joins", 2008).
    Each of the ``n_shared`` tokens that occur in other clusters flips one bit of the text's bitmap.
    """
    postings = bags.join(broadcast_if_small(texts), "doc_id").select(
        "doc_id",
        "class_id",
        F.size("tokens").alias("size"),
        F.hash("tokens").alias("text_hash"),
        "tokens",
    )
    postings = postings.withColumn("token", explode("tokens")).drop("tokens")
    token_stats = postings.groupBy("token").agg(
        count("*").alias("texts"),
        (F.min("class_id") < F.max("class_id")).alias("mixed"),
    )
    shared_tokens = broadcast_if_small(
        materialise_compacted(token_stats.filter("mixed").drop("mixed"), bags)
    )
    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        desc("texts"), "token"
    )
    text_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    column_index = pmod(shiftright("token", 6), lit(len(BITMAP_COLUMNS)))
    bit_mask = F.expr("shiftleft(1L, int(token & 63))")
    bitmap_exprs = (
        bit_xor(when(column_index == n, bit_mask).otherwise(0))
        for n in range(len(BITMAP_COLUMNS))
    )
    ranked = postings.join(shared_tokens, "token").select(
        "doc_id",
        "class_id",
        "size",
        "token",
        row_number().over(frequency_window).alias("reach"),
        count("*").over(text_window).alias("n_shared"),
        *(
            expr.over(text_window).alias(name)
            for expr, name in zip(bitmap_exprs, BITMAP_COLUMNS, strict=True)
        ),
    )
    return materialise(
        ranked.filter(similarity.reached(col("reach"), col("size") + col("reach")))
    )


def _cross_class_pairs(
    texts: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster candidate pairs of the given texts, including every such pair that meets the threshold."""
    prefixes = _prefix_filter_tokens(texts, bags, similarity)
    cluster_stats = prefixes.groupBy("token", "class_id").agg(
        count("*").alias("texts"), F.min("size").alias("size")
    )
    token_stats = cluster_stats.groupBy("token").agg(
        F.max(struct("texts", "class_id")).class_id.alias("main_class"),
        F.min("size").alias("least_size"),
        count("*").alias("classes"),
    )
    max_overlap, size = col("reach"), col("size")
    candidates = (
        prefixes.join(
            broadcast_if_small(
                materialise_compacted(token_stats.filter(col("classes") > 1), prefixes)
            ),
            "token",
        )
        .filter(similarity.reached(max_overlap, size + col("least_size")))
        .withColumn("in_main", col("class_id") == col("main_class"))
    )
    # Give each token's largest cluster a separate join key, so it only joins with other clusters.
    smaller = candidates.filter(similarity.reached(max_overlap, 2 * size)).alias("a")
    join_flags = when(col("in_main"), lit([False])).otherwise(lit([False, True]))
    larger = candidates.withColumn("in_main", explode(join_flags)).alias("b")
    # Each bit that differs between two bitmaps implies a token present in only one of the texts.
    hamming_distance = sum(
        bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}")))
        for name in BITMAP_COLUMNS
    )
    total_size = col("a.size") + col("b.size")
    is_candidate = (
        (col("a.class_id") != col("b.class_id"))
        & (col("a.size") <= col("b.size"))
        & similarity.reached(least("a.reach", "b.reach"), total_size)
        & similarity.reached(
            shiftright(col("a.n_shared") + col("b.n_shared") - hamming_distance, 1),
            total_size,
        )
    )
    id_columns = "a.doc_id", "b.doc_id"
    pairs = smaller.join(larger, ["token", "in_main"]).filter(is_candidate)
    return pairs.select(
        greatest(*id_columns).alias("doc_id"), least(*id_columns).alias("other_id")
    ).distinct()
