"""A size-bounded Bloom filter for pre-filtering joins, built and probed with native Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash sets a few bits in one 64-bit cell. Cells are broadcast in pages to amortise the per-row overhead.
_BITS_PER_HASH = 4
_CELLS_PER_PAGE = 64
_PAGE_BYTES = 8 * _CELLS_PER_PAGE + 64


def apply_bloom_filter(
    df: DataFrame, members: DataFrame, hash_col: str, n_members: int, max_bytes: int
) -> DataFrame:
    """Return the rows of ``df`` whose 64-bit ``hash_col`` appears in ``members``, plus some false positives.

    The filter uses one cell per member, capped at ``max_bytes``, with a minimum of one page. At one byte per
    member, the false positive rate is about 1 in 30. ``df`` is not shuffled.
    """
    n_pages = max(
        1, min(math.ceil(n_members / _CELLS_PER_PAGE), max_bytes // _PAGE_BYTES)
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {6 * k}) & 63))"
            for k in range(_BITS_PER_HASH)
        )
    )
    cell_hash = F.shiftrightunsigned(hash_col, 6 * _BITS_PER_HASH)
    page = F.shiftright(cell_hash, 6) % n_pages
    slot = (cell_hash % _CELLS_PER_PAGE).cast("int")

    cells = members.groupBy(page.alias("page"), slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )
    pages = cells.groupBy("page").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("cells")
    )
    slots = F.sequence(F.lit(0), F.lit(_CELLS_PER_PAGE - 1))
    pages = pages.withColumn(
        "cells", F.transform(slots, lambda i: F.coalesce(F.col("cells")[i], F.lit(0)))
    )
    joined = df.withColumn("page", page).join(F.broadcast(pages), "page")
    return joined.filter(F.get("cells", slot).bitwiseAND(mask) == mask).select(
        df.columns
    )
