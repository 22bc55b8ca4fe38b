"""A filter of fixed size for rows that a join would drop anyway."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: Bits in the filter: 8 MB at any number of values. It lets more rows through as values fill it, and never drops a wanted one.
BITS, PART = 2**26, 32768


def likely_among(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in ``values``, and a few others. Put before a join, it spares most rows the shuffle."""
    at = F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    set_bits = values.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for row in set_bits.collect():
        bits[(row.part - 1) * PART // 8 : row.part * PART // 8] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def is_set(places: pa.Array) -> pa.Array:
        place = places.to_numpy() - 1
        return pa.array(shared.value[place >> 3] >> (place & 7) & 1 == 1)

    return rows.where(F.arrow_udf(is_set, BooleanType())(at))
