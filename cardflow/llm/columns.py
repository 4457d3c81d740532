"""Arrow UDFs that process text columns in blocks, without splitting individual texts."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.blocks import BLOCK_BYTES, block_ranges
from cardflow.llm.corpus import text_or_empty
from cardflow.tasks import ship_library


def make_text_udf(
    process_block: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF that calls ``process_block`` on blocks of whole texts; nulls become empty."""

    def apply(texts: pa.Array) -> pa.Array:
        blocks = block_ranges(texts, block_bytes)
        return pa.concat_arrays(
            [process_block(texts[start:end]) for start, end in blocks]
        )

    ship_library(SparkSession.active())
    udf = F.arrow_udf(apply, return_type)
    return lambda text: udf(text_or_empty(text))
