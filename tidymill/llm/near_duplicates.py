"""Cluster near-duplicate documents using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Compute a signature for every row, and collapse identical texts into one node.
2. Compare nodes that share an LSH band by odd sketch, and group the matches into candidate clusters.
3. Fetch each cluster's texts once and compare their full shingle sets. The verified links define the final clusters.

No step materializes all pairs, caps a bucket or loads a large one into one task; see `tidymill.llm.linking`. Links are
verified on all 64-bit shingle hashes. The false negative rate exactly at the threshold is about 1 in 100,000 or less.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column, as_columns
from tidymill.llm.batches import MIB, map_rows, text_key, utf8
from tidymill.llm.components import connected_components
from tidymill.llm.linking import IsolatedNodeFinder, spanning_links
from tidymill.llm.loners import find_loners
from tidymill.llm.minhash import Similarity
from tidymill.operators.combine import merge, disable_broadcast
from tidymill.storage import materialize_as_parquet

_TEXT_BYTES_PER_ROW = 8192


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    doc_id: str = "doc_id",
    tile_rows: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    `kept` is true if `component_id` is the row's own id. A null text or a text without words forms a singleton cluster.
    Rows are matched on text only, so duplicate rows are preserved, and rows with the same id may be in different
    clusters. Null ids sort last. Each task compares about `tile_rows` texts at a time, or fewer if they are long.
    """
    signatures, clusters = _cluster_documents(docs, similarity, text, doc_id, tile_rows)
    component_id = F.coalesce("keeper", _row_identity())["doc_id"]
    return signatures.join(_get_canonical_rows(clusters), "text_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    doc_id: str = "doc_id",
    tile_rows: int = 256,
) -> DataFrame:
    """Return exactly one row with the smallest id from each `near_duplicate_classes` cluster, keeping all columns.

    Rows with the same id and text are deduplicated, even if the text has no words.
    """
    signatures, clusters = _cluster_documents(docs, similarity, text, doc_id, tile_rows)
    blank_rows = signatures.filter(F.col("n_shingles") == 0).select(
        "doc_id", "text_key"
    )
    canonical_rows = (
        _first_row_per_cluster(clusters)
        .select("keeper.doc_id", "keeper.text_key")
        .union(blank_rows)
    )
    canonical_keys = canonical_rows.select(
        _row_key(F.col("doc_id"), F.col("text_key"))
    ).distinct()
    rows = docs.select(
        _row_key(as_column(doc_id), text_key(text)),
        F.struct(*as_columns(docs.columns)).alias("row"),
    )
    return (
        disable_broadcast(rows.dropDuplicates(["row_key"]))
        .join(canonical_keys, "row_key")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, text: str, doc_id: str, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row signatures, and the `first_row` and cluster `root` of each distinct non-blank text."""
    rows = docs.select(
        as_column(doc_id).alias("doc_id"),
        text_key(text).alias("text_key"),
        utf8(text).alias("text"),
    )
    signature_schema = "n_shingles long, bands array<long>, sketch binary"
    rows_with_size = rows.withColumn("size", F.length("text"))
    signatures = materialize_as_parquet(
        map_rows(
            rows_with_size,
            ["text"],
            similarity.sign,
            signature_schema,
            ["doc_id", "text_key", "size"],
            MIB // 2,
        )
    )

    nodes = materialize_as_parquet(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("text_key", "size", "n_shingles", "bands", "sketch")
        .agg(F.min(_row_identity()).alias("first_row"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = rows.select("text_key", F.col("text").alias("payload"))
    find_isolated = partial(find_loners, nodes=nodes, similarity=similarity)
    candidates = materialize_as_parquet(
        _candidate_clusters(
            nodes, similarity, partial(find_isolated, texts=texts), tile_rows
        )
    )
    candidate_texts = materialize_as_parquet(
        texts.dropDuplicates(["text_key"]).join(
            candidates.select("text_key", "node"), "text_key"
        )
    )
    members = candidates.drop("text_key")
    payloads = candidate_texts.drop("text_key")
    links = spanning_links(
        members,
        payloads,
        similarity.exact_test,
        partial(find_isolated, texts=candidate_texts),
        tile_rows,
    )

    return signatures, _with_roots(
        nodes.select("node", "text_key", "first_row"), connected_components(links)
    )


def _candidate_clusters(
    nodes: DataFrame,
    similarity: Similarity,
    find_isolated: IsolatedNodeFinder,
    tile_rows: int,
) -> DataFrame:
    """Return the nodes that match another node by odd sketch, with their candidate cluster as `group`."""
    buckets = materialize_as_parquet(_shared_buckets(nodes))
    # The text from which others were derived falls in the largest buckets, which makes it the best hub.
    centrality = buckets.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = materialize_as_parquet(
        nodes.select("node", "text_key", "size", "sketch").join(centrality, "node")
    )

    members = buckets.join(candidates, "node").select(
        "group", "node", "centrality", F.lit(1).alias("weight")
    )
    sketches = candidates.select("node", F.col("sketch").alias("payload"))
    clusters = connected_components(
        spanning_links(
            members, sketches, similarity.sketch_test, find_isolated, tile_rows
        )
    )
    clusters = clusters.union(clusters.select("root", "root").distinct())
    weight = F.ceil(F.col("size") / _TEXT_BYTES_PER_ROW)
    return candidates.join(clusters, "node").select(
        F.col("root").alias("group"),
        "node",
        "text_key",
        "centrality",
        weight.alias("weight"),
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` and LSH bucket (`group`) with the bucket's `count`, excluding single-node buckets."""
    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    return merge(
        disable_broadcast(node_bands),
        node_bands.groupBy("group").count().filter(F.col("count") > 1),
        ["group"],
    )


def _row_identity() -> Column:
    """Return a struct that identifies a row and sorts by id with nulls last."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_key")


def _first_row_per_cluster(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("root").agg(F.min("first_row").alias("keeper"))


def _get_canonical_rows(clusters: DataFrame) -> DataFrame:
    """Map each `text_key` to the canonical row of its cluster (`keeper`)."""
    return merge(clusters, _first_row_per_cluster(clusters), ["root"]).select(
        "text_key", "keeper"
    )


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    return F.concat(text_hash, utf8(F.to_json(F.array(doc_id)))).alias("row_key")
