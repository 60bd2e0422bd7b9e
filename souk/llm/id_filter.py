"""Which rows can hold one of many ids, told by a small table of bits instead of a shuffle of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for each id, and those of them that it sets: less than one in a hundred other rows is then taken for a match.
BITS_PER_ID, BITS_SET = 16, 4
# Words of 64 bits at most, some 80 MB in each executor. More ids only mean more false matches.
MOST_WORDS = 1 << 21


def part_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``doc_id`` may be among ``ids``, and those whose ``doc_id`` surely isn't.

    Both keep the columns of ``rows`` and need no exchange of them. The first part
    holds every match and a few other rows, so an exact join of it may follow.
    """
    count = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    words = min(MOST_WORDS, 1 + count * BITS_PER_ID // 64)
    doc_id = F.col("doc_id").cast("long")
    word, mixed = F.pmod(F.xxhash64(doc_id), F.lit(words)), F.xxhash64(doc_id, F.lit(1))

    def bit(k: int) -> Column:
        place = F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    mask = reduce(Column.bitwiseOR, map(bit, range(BITS_SET)))
    table = ids.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    marked = rows.join(F.broadcast(table), word == F.col("_word"), "left")
    held = F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return marked.where(held).select(*columns), marked.where(~held).select(*columns)
