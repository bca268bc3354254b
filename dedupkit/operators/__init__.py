"""DataFrame -> DataFrame deduplication operators, usable with ``df.transform``."""

from dedupkit.operators.aggregates import (
    approx_distinct_count,
    coalesce_duplicates,
    dense_codes,
    distinct_bitmap,
    distinct_count,
    distinct_sketch,
    distinct_values,
    duplicate_groups,
    extend_dense_codes,
    merge_bitmaps,
    merge_duplicates,
    merge_sketches,
)
from dedupkit.operators.batches import batch_fingerprints, drop_replayed_batches, replayed_batches
from dedupkit.operators.graph import connected_components, follow_pointers
from dedupkit.operators.joins import new_rows, upsert
from dedupkit.operators.rows import (
    current_rows,
    dedup_by_content,
    dedup_in_bucket,
    distinct_rows,
    drop_repeats,
    flag_duplicates,
    keep_first,
    keep_latest,
    keep_n,
    keep_top,
    with_neighbor,
)
from dedupkit.operators.sets import common_rows, rows_only_in, union_distinct

__all__ = [
    "approx_distinct_count",
    "batch_fingerprints",
    "coalesce_duplicates",
    "common_rows",
    "connected_components",
    "current_rows",
    "dense_codes",
    "dedup_by_content",
    "dedup_in_bucket",
    "distinct_bitmap",
    "distinct_count",
    "distinct_rows",
    "distinct_sketch",
    "distinct_values",
    "drop_repeats",
    "drop_replayed_batches",
    "duplicate_groups",
    "extend_dense_codes",
    "flag_duplicates",
    "follow_pointers",
    "keep_first",
    "keep_latest",
    "keep_n",
    "keep_top",
    "merge_bitmaps",
    "merge_duplicates",
    "merge_sketches",
    "new_rows",
    "replayed_batches",
    "rows_only_in",
    "union_distinct",
    "upsert",
    "with_neighbor",
]
