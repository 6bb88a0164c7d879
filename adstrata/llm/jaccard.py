"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose MinHash signatures match in a band share an LSH bucket.
3. Members of oversized buckets are grouped into clusters. Either all or none of a cluster's pairs are linked,
   so they need no comparison. See `jaccard_crowds` for the rules.
4. All other pairs in a bucket are candidates, processed in tiles of bounded size. Their signatures are compared
   incrementally, and a pair is pruned once its probability of reaching the threshold is negligible.
5. Texts are fetched only for documents in the remaining pairs, and these pairs are verified exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.jaccard_crowds import (
    ALONE,
    CLUSTERS,
    CLOSE,
    assign_candidate_groups,
    find_clusters,
    build_intra_cluster_links,
)
from adstrata.llm.jaccard_tiles import (
    BUCKET_KEYS,
    SIGNATURE_SCHEMA,
    TILE_KEYS,
    JaccardComparator,
)
from adstrata.llm.minhash import VALUES_PER_BAND, compute_min_matches
from adstrata.llm.tables import read_documents, sanitized_text
from adstrata.operators.graphs import connected_components
from adstrata.operators.joins import join_summary
from adstrata.session import materialize, get_parallelism

# Broadcast up to this many ids to filter texts before the shuffle. Above this limit, all texts are shuffled.
BROADCAST_IDS = 2_000_000

_DOCUMENT_KEYS = ["doc_id", "version"]
_FINGERPRINT_KEYS = ["digest", "check"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents with a Jaccard similarity of at least `threshold` on shingles of `shingle_words` lower-cased words.

    There are no false positives. A pair exactly at the threshold is missed by LSH banding with probability
    (1 - threshold^4)^bands, and pruned with a probability of a few times `tolerance`; about 1e-7 in total by default.
    Buckets are split into parts of about `part_docs` documents or `part_shingles` shingles, and count as oversized
    above `part_docs` documents. Neither setting affects the result.

    Texts are never truncated. A text shorter than one shingle is linked only to texts with the same words, and a null
    or blank text is never linked. Rows with the same `doc_id` are treated as one document, using the text with the
    smallest hash. Rows with a null id are excluded, other columns are ignored, and empty input gives empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    tolerance: float = 1e-8
    part_docs: int = 256
    part_shingles: int = 2**19

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `class_id` (the smallest id in its connected component) and degree `n_links`."""
        return self._classes(docs).drop("version")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each class. Rows with a null id belong to no class and are kept."""
        retained_keys = (
            self._classes(docs).filter("doc_id = class_id").select(*_DOCUMENT_KEYS)
        )
        keyed_docs = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
        deduplicated = (
            keyed_docs.join(retained_keys, _DOCUMENT_KEYS, "left_semi")
            .dropDuplicates(_DOCUMENT_KEYS)
            .select("row.*")
        )
        return deduplicated.union(docs.filter(F.col("doc_id").isNull()))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between representatives, and a mapping from each `doc_id` to its `representative`.

        A link has `doc_id`, the larger `other_id` and their `similarity`. A group of n distinct near-duplicates
        produces n(n-1)/2 links, so prefer `classes` when such groups can be large.
        """
        membership, representatives = self._collapse_copies(docs)
        members = _get_bucket_members(representatives)
        unlinked_clusters = self._circles(members, representatives, docs).filter(
            F.col("standing") != CLOSE
        )
        tiles = self._tiles(members, representatives, unlinked_clusters)
        schema = "doc_id long, other_id long, similarity double"
        links = self._hopeful_with_texts(tiles, docs).mapInArrow(
            self._comparison.list_links, schema
        )
        return links, membership.select("doc_id", "representative")

    @property
    def _comparison(self) -> JaccardComparator:
        min_matches = compute_min_matches(
            self.threshold, self.tolerance, self.bands * VALUES_PER_BAND
        )
        return JaccardComparator(
            self.threshold, self.shingle_words, self.bands, min_matches
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        membership, representatives = self._collapse_copies(docs)
        members = _get_bucket_members(representatives)
        clusters = self._circles(members, representatives, docs)
        tiles = self._hopeful_with_texts(
            self._tiles(members, representatives, clusters), docs
        )
        verified_edges = tiles.mapInArrow(
            self._comparison.report_links, "node long, other long, links long"
        )
        edges = materialize(
            verified_edges.union(build_intra_cluster_links(clusters, representatives))
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = (
            connected_components(edges)
            .join(link_counts, "node")
            .withColumnRenamed("node", "representative")
        )
        return join_summary(membership, components, ["representative"], "left").select(
            *_DOCUMENT_KEYS,
            F.coalesce("component", "representative").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )

    def _collapse_copies(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document with its `representative` and `copies` count, and the representatives with signatures."""
        row_signatures = (
            docs.dropna(subset="doc_id")
            .select(*_document_key_columns(), sanitized_text())
            .mapInArrow(self._comparison.sign, SIGNATURE_SCHEMA)
        )
        doc_signatures = materialize(
            row_signatures.groupBy("doc_id")
            .agg(F.min(F.struct("*")).alias("row"))
            .select("row.*")
        )
        first_doc = F.min(F.struct(*_DOCUMENT_KEYS, "shingles", "signature")).alias(
            "first"
        )
        duplicate_groups = (
            doc_signatures.filter("shingles > 0")
            .groupBy(*_FINGERPRINT_KEYS)
            .agg(first_doc, F.count("*").alias("copies"))
        )
        representatives = materialize(
            duplicate_groups.select(*_FINGERPRINT_KEYS, "copies", "first.*")
        )
        representative_lookup = representatives.select(
            *_FINGERPRINT_KEYS, "copies", F.col("doc_id").alias("representative")
        )
        membership = doc_signatures.join(
            representative_lookup, _FINGERPRINT_KEYS, "left"
        ).selectExpr(
            *_DOCUMENT_KEYS,
            "coalesce(representative, doc_id) AS representative",
            "coalesce(copies, 1) AS copies",
        )
        return membership, representatives.drop(*_FINGERPRINT_KEYS)

    def _circles(
        self, members: DataFrame, representatives: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Cluster the members of oversized buckets, returning rows with the `CLUSTERS` schema."""
        oversized_buckets = members.filter(F.col("size") > self.part_docs)
        if oversized_buckets.isEmpty():
            return CLUSTERS.empty(docs.sparkSession)
        candidate_groups = materialize(
            assign_candidate_groups(oversized_buckets).join(
                representatives.select(*_DOCUMENT_KEYS), "doc_id"
            )
        )
        return find_clusters(
            materialize(
                candidate_groups.join(_lookup_texts(docs, candidate_groups), "doc_id")
            ),
            self._comparison,
        )

    def _tiles(
        self, members: DataFrame, representatives: DataFrame, clusters: DataFrame
    ) -> DataFrame:
        """Assign representatives to tiles, returning one row per representative and tile.

        In a large bucket, the largest cluster is split into inner parts, which are paired only with the outer parts
        that hold all other documents. `ALONE` documents are excluded from oversized buckets.
        """
        load = F.greatest(
            F.lit(1 / self.part_docs), F.col("shingles") / self.part_shingles
        )
        derived_columns = {"circle": F.coalesce("circle", "doc_id"), "load": load}
        enriched_members = members.join(
            representatives.join(clusters, "doc_id", "left").withColumns(
                derived_columns
            ),
            "doc_id",
        )
        eligible_members = enriched_members.filter(
            (F.col("size") <= self.part_docs) | ~F.col("standing").eqNullSafe(ALONE)
        )
        cluster_loads = eligible_members.groupBy(*BUCKET_KEYS, "circle").agg(
            F.sum("load").alias("load")
        )
        inner_load = F.when(F.sum("load") > 1, F.max("load")).otherwise(0)
        buckets = cluster_loads.groupBy(*BUCKET_KEYS).agg(
            F.count("*").alias("circles"),
            F.max(F.struct("load", "circle"))["circle"].alias("main"),
            F.ceil(inner_load).alias("inner_parts"),
            F.ceil(F.sum("load") - inner_load).alias("outer_parts"),
        )
        # Materialize the part counts because floating-point sums can differ when a task is retried.
        part_counts = materialize(buckets.filter("circles > 1"))
        is_inner = F.expr("inner_parts > 0 AND circle = main")
        doc_hash = F.xxhash64("doc_id")
        inner_parts = F.col("inner_parts")
        outer_parts = F.col("outer_parts")
        assignments = eligible_members.join(part_counts, BUCKET_KEYS).select(
            "*",
            F.when(is_inner, outer_parts + F.pmod(doc_hash, inner_parts))
            .otherwise(F.pmod(doc_hash, outer_parts))
            .alias("part"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_inner, outer_parts).otherwise(outer_parts + inner_parts)
                    - 1,
                )
            ).alias("facing"),
        )
        tile_columns = [
            F.least("part", "facing").alias("low_part"),
            F.greatest("part", "facing").alias("high_part"),
        ]
        return assignments.select(
            *BUCKET_KEYS,
            *tile_columns,
            "part",
            *_DOCUMENT_KEYS,
            "circle",
            "copies",
            "signature",
        )

    def _hopeful_with_texts(self, tiles: DataFrame, docs: DataFrame) -> DataFrame:
        candidates = materialize(
            _by_tile(tiles).mapInArrow(self._comparison.keep_hopeful, tiles.schema)
        )
        return _by_tile(candidates.join(_lookup_texts(docs, candidates), "doc_id"))


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles and a 0.8 threshold."""
    return JaccardJoin().classes(read_documents(spark, sf_dir))


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per `doc_id` and LSH bucket, with the bucket's `size`. Singleton buckets are dropped."""
    entries = representatives.select(
        "doc_id", F.posexplode("signature").alias(*BUCKET_KEYS)
    )
    bucket_sizes = entries.groupBy(*BUCKET_KEYS).agg(F.count("*").alias("size"))
    return materialize(
        join_summary(entries, bucket_sizes.filter("size > 1"), BUCKET_KEYS)
    )


def _lookup_texts(docs: DataFrame, requested_docs: DataFrame) -> DataFrame:
    """Return one row of `doc_id` and `text` per document in `requested_docs`, which should be materialized."""
    keys = requested_docs.select(*_DOCUMENT_KEYS).distinct()
    texts = docs.select(*_document_key_columns(), sanitized_text())
    if requested_docs.count() <= BROADCAST_IDS:
        keys = F.broadcast(keys)
    return (
        texts.join(keys, _DOCUMENT_KEYS, "left_semi")
        .groupBy("doc_id")
        .agg(F.first("text").alias("text"))
    )


def _by_tile(seats: DataFrame) -> DataFrame:
    """Repartition and sort by tile. Tiles are expensive for their size, so a fixed count prevents AQE coalescing."""
    return seats.repartition(
        get_parallelism(seats.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, "part")
