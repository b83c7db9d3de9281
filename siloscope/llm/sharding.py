"""Size-bounded corpus sharding using extendible hashing, run entirely in the JVM.

A bucket holds the documents whose hashes share a prefix, and an oversized bucket splits on the
next bit. As the corpus grows, only documents in overflowing shards are reassigned.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.llm.corpus import temp_column_name, text_or_empty
from siloscope.llm.relational import number_hot_key_rows
from siloscope.session import broadcast_if_small, checkpoint

HASH_BITS = 62
DEFAULT_SHARD_BYTES = 64 << 20

# Extra prefix bits per directory page, beyond what its largest bucket is expected to need.
_SPARE_BITS = 2


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Assign each document to a shard that holds at most ``max_bytes`` of text.

    Adds ``n_bytes``, ``shard_depth`` (prefix length in bits), ``shard_id`` (a 1 bit followed by the
    prefix, so shard s splits into 2s and 2s + 1), ``shard_bytes`` and ``oversized``.

    The hash covers id and text, so duplicate texts, rows from one source and rows with null ids
    are distributed evenly. Duplicate rows share a shard if they fit; otherwise they are salted with
    a row number. Null text counts as 0 bytes. A shard is ``oversized`` only when a single text
    exceeds the limit, in which case it holds only that document. Empty input gives empty output.
    Existing columns are preserved unless they share a name with an added column.
    """
    size = F.octet_length(text_or_empty()).cast("bigint")
    hash_col = temp_column_name()
    docs = docs.withColumn(hash_col, _hash("doc_id", "text"))
    pages = _build_directory(docs.select(hash_col, size), max_bytes)
    if not (oversized_hashes := _find_oversized_hashes(pages, max_bytes)).isEmpty():
        docs = _salt_oversized_hashes(docs, hash_col, oversized_hashes)
        pages = _build_directory(docs.select(hash_col, size), max_bytes)

    slot_col = temp_column_name()
    entry_cols = [temp_column_name() for _ in pages]
    for entry_col, (depth, page) in zip(entry_cols, pages.items()):
        page = broadcast_if_small(page.toDF(slot_col, entry_col))
        docs = docs.join(
            page, _prefix(F.col(hash_col), depth) == F.col(slot_col), "left"
        ).drop(slot_col)
    entry = F.coalesce(*entry_cols)
    shard_columns = {
        "n_bytes": size,
        "shard_id": entry["bucket"],
        "shard_depth": entry["depth"],
        "shard_bytes": entry["size"],
        "oversized": entry["size"] > max_bytes,
    }
    return docs.withColumns(shard_columns).drop(hash_col, *entry_cols)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file under a new ``path``, and return the stored rows."""
    sharded = assign_shards(docs, max_bytes)
    ordered = sharded.repartition("shard_id").sortWithinPartitions("shard_id", "doc_id")
    ordered.write.parquet(path, partitionBy="shard_id", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _find_oversized_hashes(pages: dict[int, DataFrame], max_bytes: int) -> DataFrame:
    """Return hashes shared by multiple rows whose total size exceeds ``max_bytes``.

    Splitting on a longer prefix cannot separate these rows.
    """
    entries = reduce(DataFrame.union, pages.values()).select("entry.*")
    return entries.where((F.col("size") > max_bytes) & (F.col("rows") > 1)).select(
        "low"
    )


def _salt_oversized_hashes(
    docs: DataFrame, hash_col: str, oversized_hashes: DataFrame
) -> DataFrame:
    salt_col = temp_column_name()
    salted_hash = F.when(F.isnull(salt_col), F.col(hash_col)).otherwise(
        _hash(hash_col, salt_col)
    )
    numbered = number_hot_key_rows(
        docs, hash_col, oversized_hashes, [hash_col], salt_col
    )
    return numbered.withColumn(hash_col, salted_hash).drop(salt_col)


def _prefix(hash_value: Column, depth: int) -> Column:
    return F.shiftrightunsigned(hash_value, HASH_BITS - depth)


def _build_directory(df: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build the directory pages, keyed by depth. Each maps prefixes of that depth to buckets.

    A flat directory would double with each split of its deepest bucket, and a few large documents
    can force many splits. Slots that still overflow are therefore resolved in an additional page.
    """
    df = checkpoint(df.toDF("hash", "size"))
    largest_size = df.agg(F.sum("size")).first()[0] or 0
    pages, depth = {}, 0
    while largest_size is not None:
        min_depth = depth
        depth = min(
            depth + (largest_size // max_bytes).bit_length() + _SPARE_BITS, HASH_BITS
        )
        slot = _prefix(F.col("hash"), depth)
        page = checkpoint(
            _build_directory_page(
                df.withColumn("slot", slot), min_depth, depth, max_bytes
            )
        )
        pages[depth] = page.where(F.isnotnull("entry")).select("slot", "entry")
        overflowing = page.where(F.isnull("entry"))
        largest_size = overflowing.agg(F.max("size")).first()[0]
        if largest_size is not None:
            slots = broadcast_if_small(overflowing.select("slot"))
            df = checkpoint(df.join(slots, slot == F.col("slot"), "semi"))
    return pages


def _build_directory_page(
    df: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Return the ``size`` and directory ``entry`` of each occupied slot.

    The entry is the shallowest enclosing bucket that fits or cannot be split, or null if none does.
    """
    agg_funcs = {"size": F.sum, "rows": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    hashes = df.withColumns(
        {"rows": F.lit(1), "low": F.col("hash"), "high": F.col("hash")}
    )
    slot_ancestors = (
        hashes.groupBy("slot")
        .agg(*agg_exprs)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth))))
        .withColumn(
            "bucket", F.expr(f"shiftright(slot + {1 << depth}L, {depth} - depth)")
        )
    )
    candidate_buckets = (
        slot_ancestors.groupBy("bucket", "depth")
        .agg(*agg_exprs)
        .where((F.col("size") <= max_bytes) | (F.col("low") == F.col("high")))
        .select(
            "bucket", F.struct("depth", "bucket", "size", "rows", "low").alias("entry")
        )
    )
    return (
        slot_ancestors.join(candidate_buckets, "bucket", "left")
        .groupBy("slot")
        .agg(F.min("entry").alias("entry"), F.max("size").alias("size"))
    )
