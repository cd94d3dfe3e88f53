"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles, in ascending order.

The sketch of a union is the bottom k of the combined sketches, so sketches can be merged across chunks of a text and
across documents. Everything is implemented with Spark SQL expressions. A sketch with fewer than k hashes contains the
full set, so estimates from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column, as_columns

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1
_SKETCHES_PER_MERGE = 256


def bottom_k_sketch(
    text: ColumnOrName,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    part_shingles: int = 4096,
) -> Column:
    """Compute the bottom-k sketch of a text as an array of longs.

    Text is lowercased and split on whitespace. A text with fewer than `shingle_words` words forms a single shingle;
    null and blank texts produce an empty sketch. Long texts are sketched incrementally in chunks of `part_shingles`
    shingles to avoid materializing or sorting all hashes at once.
    """

    def sketch_words(words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *[F.get(words, start + offset) for offset in range(shingle_words)]
            )

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            shingle_starts = F.sequence(
                chunk_start, F.least(chunk_start + part_shingles, num_shingles) - 1
            )
            return merge_sketches(sketch, F.transform(shingle_starts, hash_shingle), k)

        chunk_starts = F.sequence(F.lit(0), num_shingles - 1, F.lit(part_shingles))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        ).otherwise(_empty_sketch())

    return _bind_once(
        F.array_remove(F.split(F.lower(as_column(text)), r"\s+"), ""), sketch_words
    )


def merge_sketches(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return F.slice(F.sort_array(F.array_union(as_column(left), as_column(right))), 1, k)


def estimate_distinct_shingles(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate set cardinality from the fraction of the hash space below the k-th smallest hash."""
    sketch = as_column(sketch)
    hash_fraction = F.get(sketch, k - 1) / 2.0**64 + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch)).otherwise(
        F.greatest((k - 1) / hash_fraction, F.lit(k))
    )


def resemblance(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sets from their sketches. Return 1 if both are empty."""
    left, right = as_columns([left, right])
    return _estimate_overlap(
        F.array_union(left, right), left, right, k, otherwise=F.lit(1.0)
    )


def containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`.

    Returns 1 if `query` is empty, and null if `reference` is so much larger that no hashes from `query` are sampled.
    """
    query, reference = as_columns([query, reference])
    return _estimate_overlap(
        query, query, reference, k, otherwise=F.when(F.size(query) == 0, 1.0)
    )


def sketch_hex(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(as_column(sketch), lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each row's `keep` columns, `sketch`, hex-encoded `fingerprint` and estimated `n_shingles`.

    Identical texts have identical fingerprints; null and blank texts have an empty one. Duplicate rows are preserved,
    outputs replace passthrough columns of the same name, and no shuffle is required.
    """
    return _with_sketches(docs, {"sketch": text}, keep, k, shingle_words).withColumns(
        {
            "fingerprint": sketch_hex("sketch"),
            "n_shingles": estimate_distinct_shingles("sketch", k),
        }
    )


def compare_texts(
    df: DataFrame,
    text: str,
    other_cols: Sequence[str],
    keep: Sequence[str] = ("doc_id",),
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
) -> DataFrame:
    """Compare each row's `text` column with `other_cols`, such as later versions, by fingerprint.

    Returns the `keep` columns, the text's `fingerprint` and `n_shingles`, and for each compared column
    `<name>_fingerprint`, `near_<name>` (resemblance) and `within_<name>` (containment of `text` in that column). Edge
    cases are handled as in `fingerprint_documents`.
    """
    sketch_sources = {"sketch": text} | {f"{name}_sketch": name for name in other_cols}
    output_cols = {
        "fingerprint": sketch_hex("sketch"),
        "n_shingles": estimate_distinct_shingles("sketch", k),
    }
    for name in other_cols:
        output_cols[f"{name}_fingerprint"] = sketch_hex(f"{name}_sketch")
        output_cols[f"near_{name}"] = resemblance("sketch", f"{name}_sketch", k)
        output_cols[f"within_{name}"] = containment("sketch", f"{name}_sketch", k)
    return (
        _with_sketches(df, sketch_sources, keep, k, shingle_words)
        .withColumns(output_cols)
        .drop(*sketch_sources)
    )


def merge_by_group(
    df: DataFrame, keys: Sequence[str], sketch: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one union `sketch` per group. Null keys form a group; null sketches are treated as empty.

    Tree aggregation merges a few hundred sketches at a time, so arbitrarily skewed groups are supported.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    level_df = df.select(
        *as_columns(keys), F.coalesce(as_column(sketch), _empty_sketch())
    ).toDF(*key_aliases, "sketch")
    num_branches = (
        level_df.groupBy(*key_aliases).count().agg(F.max("count")).first()[0] or 1
    )
    level_df = level_df.distinct().withColumn("branch", F.xxhash64("sketch"))
    merge_expr = merge_sketches(
        F.flatten(F.collect_list("sketch")), _empty_sketch(), k
    ).alias("sketch")
    while num_branches > 1:
        num_branches = -(-num_branches // _SKETCHES_PER_MERGE)
        level_df = level_df.groupBy(
            *key_aliases, F.pmod("branch", F.lit(num_branches)).alias("branch")
        ).agg(merge_expr)
    return level_df.drop("branch").toDF(*keys, "sketch")


def _with_sketches(
    df: DataFrame,
    texts: dict[str, str],
    keep: Sequence[str],
    k: int,
    shingle_words: int,
) -> DataFrame:
    keep_cols = [name for name in keep if name.lower() not in map(str.lower, texts)]
    sketch_cols = [
        bottom_k_sketch(text, k, shingle_words).alias(name)
        for name, text in texts.items()
    ]
    return df.select(*as_columns(keep_cols), *sketch_cols)


def _estimate_overlap(
    hashes: Column, left: Column, right: Column, k: int, otherwise: Column
) -> Column:
    """Estimate the fraction of `hashes` shared by both sets.

    Both sketches are complete up to the smaller of their k-th hashes, so that range is an unbiased sample.
    """
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    sample_size = F.size(F.filter(hashes, lambda value: value <= threshold))
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), sample_size), otherwise
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def _empty_sketch() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), 0)
