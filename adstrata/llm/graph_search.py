"""Approximate nearest neighbour search: query one small-world graph per shard in parallel and merge the results."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
    to_matrix,
)
from adstrata.llm.small_world import (
    NO_NODE,
    SEARCH_BATCH_SIZE,
    SmallWorld,
    to_scaled_float32,
)
from adstrata.llm.tables import EMBEDDINGS
from adstrata.llm.vectors import (
    Vectors,
    select_top_k,
    cogroup_shards_with_queries,
    merge_shards,
)
from adstrata.session import materialize, get_parallelism
from adstrata.sources.snapshot import read_table

INDEX_SCHEMA = (
    "shard long, width long, vectors array<double>, ids array<long>, id_counts array<long>, "
    "neighbours array<int>, layer_sizes array<long>, layer_degrees array<long>"
)


def build_index(
    vectors: DataFrame, shard_rows: int = 8_192, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Index all valid rows of `vec_id` and `embedding`, returning one row of flat arrays per shard.

    The result is a regular table that can be written and read back. A node has `degree` neighbours in the upper
    layers and twice as many in the base layer, chosen from the top `beam_width` candidates found on insertion.
    Duplicate vectors share one node, so that they cannot fill up each other's neighbour lists.

    A row is invalid if its id is null, or its vector is null, all zeros, or has a null or non-finite component.
    For duplicate ids, the smallest vector is kept. Shorter vectors are zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    shards, num_shards = valid_vectors.split("shard", shard_rows)
    width = valid_vectors.width

    def build_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        matrix = to_matrix(rows["embedding"], width)
        unique_vectors, inverse_indices = np.unique(matrix, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes = np.argsort(permutation)[inverse_indices.ravel()]
        graph = SmallWorld.build(unique_vectors[permutation], degree, beam_width)
        shard = _Shard(
            unique_vectors[permutation],
            ids[np.lexsort((ids, nodes))],
            np.bincount(nodes),
            graph,
        )
        return shard.to_row(rows["shard"][0].as_py())

    repartitioned = shards.repartition(
        min(num_shards, get_parallelism(vectors.sparkSession)) * 2, "shard"
    )
    return materialize(
        repartitioned.groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    A larger `beam_width` improves recall, as measured by `vectors.recall`. Retrieved candidates are scored exactly,
    in double precision. A query never matches its own id, and ties go to the smaller id. Queries are validated as
    in `build_index`, and other columns are ignored. If the index or the queries are empty, so is the result.
    """
    query_vectors = _filter_valid_vectors(queries)
    max_shard_id = index.agg(F.max("shard")).first()[0]
    query_width = query_vectors.width

    def search_shard(index_row: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(index_row):
            shard = _Shard.from_row(index_row)
            width = shard.vectors.shape[1]
            for batch in query_block.combine_chunks().to_batches(SEARCH_BATCH_SIZE):
                matrix = to_matrix(batch["embedding"], max(width, query_width))[
                    :, :width
                ]
                results.append(
                    shard.nearest(
                        batch["vec_id"].to_numpy(),
                        matrix,
                        k,
                        max(beam_width, 2 * k + 1),
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            names=["query_id", "vec_id", "score"],
        )

    cogrouped = cogroup_shards_with_queries(
        index, (max_shard_id or 0) + 1, query_vectors, block_rows
    )
    return merge_shards(
        cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        ),
        k,
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, EMBEDDINGS)
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


@dataclass(frozen=True)
class _Shard:
    """One index shard. Node `i` represents `vectors[i]` and the next `id_counts[i]` `ids`, sorted within each node."""

    vectors: np.ndarray
    ids: np.ndarray
    id_counts: np.ndarray
    graph: SmallWorld

    def to_row(self, shard_id: int) -> pa.Table:
        sizes, degrees = np.array([layer.shape for layer in self.graph.layers]).T
        arrays = {
            "vectors": self.vectors.ravel(),
            "ids": self.ids,
            "id_counts": self.id_counts,
            "neighbours": np.concatenate(
                [layer.ravel() for layer in self.graph.layers]
            ),
            "layer_sizes": sizes,
            "layer_degrees": degrees,
        }
        list_columns = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        return pa.table(
            {"shard": [shard_id], "width": [self.vectors.shape[1]], **list_columns}
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "_Shard":
        def read_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        vectors = read_array("vectors").reshape(-1, row["width"][0].as_py())
        sizes = read_array("layer_sizes")
        flat_layers = np.split(
            read_array("neighbours"),
            np.cumsum(sizes * read_array("layer_degrees"))[:-1],
        )
        layers = [
            layer.reshape(size, -1)
            for layer, size in zip(flat_layers, sizes, strict=True)
        ]
        return cls(
            vectors,
            read_array("ids"),
            read_array("id_counts"),
            SmallWorld(to_scaled_float32(vectors), layers),
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam_width: int
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, neighbour ids and exact scores. Only a node's first `k + 1` ids can be in the top `k`."""
        candidate_nodes = self.graph.search(queries, beam_width)
        scores = np.column_stack(
            [(queries * self.vectors[nodes]).sum(axis=1) for nodes in candidate_nodes.T]
        )
        rows, columns = np.nonzero(candidate_nodes != NO_NODE)
        nodes = candidate_nodes[rows, columns]
        ids_per_node = np.minimum(self.id_counts[nodes], k + 1)
        ids = self.ids[
            concat_ranges(sizes_to_offsets(self.id_counts)[nodes], ids_per_node)
        ]
        pair_query_ids = np.repeat(query_ids[rows], ids_per_node)
        scores = np.repeat(scores[rows, columns], ids_per_node)
        not_self_match = pair_query_ids != ids
        return select_top_k(
            pair_query_ids[not_self_match],
            ids[not_self_match],
            scores[not_self_match],
            k,
        )


def _filter_valid_vectors(df: DataFrame) -> Vectors:
    double_vectors = df.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    return Vectors.of(
        double_vectors.filter(F.exists("embedding", lambda value: value != 0))
    )
