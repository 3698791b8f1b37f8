"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from bankstrata.llm.tasks import BATCH_BYTES_CONF, SLICE_BYTES, limit_arrow_batch_size

TEXT_BYTES = 100_000


def test_arrow_batches_exceed_byte_limit_by_at_most_one_row(spark, set_conf):
    set_conf({BATCH_BYTES_CONF: None})
    limit_arrow_batch_size(spark)
    texts = spark.range(0, 100, 1, 1).selectExpr(
        f"repeat(string(id % 10), {TEXT_BYTES}) AS text"
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert batch_sizes.agg(F.sum("n"), F.max("n")).first() == (
        100,
        SLICE_BYTES // TEXT_BYTES + 1,
    )


def test_configured_batch_size_is_not_overridden(spark, set_conf):
    set_conf({BATCH_BYTES_CONF: "5m"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONF) == "5m"
