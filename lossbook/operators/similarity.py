"""Similarity join for strings at edit distance 1, without an all-pairs comparison.

Two strings differ by one insertion, deletion or substitution if and only if they match when one
position of the longer string is masked. Each masked form is therefore used as a blocking key, and
only strings that share a form are paired. Masking every position of a long string takes quadratic
time, so masking runs in two stages: whole segments first, then individual positions within the
segments whose masked form is shared with another string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    char_length,
    col,
    concat,
    explode,
    least,
    left,
    lit,
    right,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize


def find_one_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Find pairs of strings that differ by one code point within each group of ``keys``.

    ``df`` must be unique and non-null on the key and text columns, and is scanned twice.
    Returns one row per pair, with the keys, ``<text_col>_a`` and ``<text_col>_b``.
    """
    length = char_length(text_col)
    # Each string can be the longer side of a pair, or the shorter side with one position missing.
    variants_df = df.select(
        *keys, text_col, explode(array(length, length + 1)).alias("_longer")
    )
    fully_masked_df = variants_df.filter(col("_longer") > 0).withColumns(
        {
            "_form": xxhash64(*keys, "_longer"),
            "_offset": lit(0),
            "_width": col("_longer"),
            "_masked": col(text_col),
        }
    )
    segment_size = ceil(least(col("_width") / 2, 2 * sqrt("_width"))).cast("int")
    segments_df = _filter_shared_forms(_refine_masks(fully_masked_df, segment_size))
    positions_df = _filter_shared_forms(_refine_masks(segments_df, lit(1)))

    def get_unmasked_text(col_name: str) -> Column:
        suffix_length = col("_longer") - col("_offset") - 1
        return concat(left(col_name, "_offset"), right(col_name, suffix_length))

    # Forms are hashes and may collide, so verify each pair against the actual strings.
    col_a = f"{text_col}_a"
    col_b = f"{text_col}_b"
    join_keys = [*keys, "_form", "_longer", "_offset"]
    pairs_df = lookup(
        positions_df.select(*join_keys, col(text_col).alias(col_a)),
        positions_df.select(*join_keys, col(text_col).alias(col_b)),
        join_keys,
        "inner",
        where=(col(col_a) < col(col_b))
        & (get_unmasked_text(col_a) == get_unmasked_text(col_b)),
    )
    return pairs_df.select(*keys, col_a, col_b).distinct()


def _refine_masks(forms_df: DataFrame, segment_size: Column) -> DataFrame:
    """Split each mask into narrower masks of up to ``segment_size`` positions, one per row.

    A mask covers ``_width`` positions from ``_offset``. ``_masked`` is the masked substring, which
    is one character shorter for the shorter side of a pair. ``_form`` is a hash of everything
    outside the mask.
    """
    start = col("_start")
    width = least(segment_size, col("_width") - start)
    masked_length = width - (col("_width") - char_length("_masked"))
    prefix = left("_masked", start)
    suffix = substr("_masked", start + masked_length + 1)
    return (
        forms_df.withColumn(
            "_start", explode(sequence(lit(0), col("_width") - 1, segment_size))
        )
        .withColumns(
            {
                "_form": xxhash64("_form", start, prefix, suffix),
                "_offset": col("_offset") + start,
                "_width": width,
                "_masked": substr("_masked", start + 1, masked_length),
            }
        )
        .drop("_start")
    )


def _filter_shared_forms(forms_df: DataFrame) -> DataFrame:
    """Keep only the rows whose masked form is shared with another string."""
    shared_forms_df = (
        forms_df.groupBy("_form").count().filter(col("count") > 1).select("_form")
    )
    return materialize(
        lookup(forms_df, materialize(shared_forms_df), ["_form"], "left_semi")
    )
