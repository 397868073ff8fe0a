import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, rpad

from salesflow.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches

TEXTS, TEXT_BYTES = 1000, 10_000


@pytest.mark.parametrize("own_limit", [None, 5_000_000])
def test_batch_size_uses_default_unless_session_overrides_it(spark, own_limit):
    def measure_batch_bytes(batches):
        for batch in batches:
            yield [[pc.sum(pc.binary_length(batch["text"])).as_py()]]

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    text = rpad(col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    df = session.range(TEXTS, numPartitions=1).select(text)
    sizes = [
        size
        for (size,) in map_batches(df, measure_batch_bytes, "size bigint").collect()
    ]
    assert sum(sizes) == TEXTS * TEXT_BYTES
    assert max(sizes) == pytest.approx(own_limit or BATCH_BYTES, abs=2 * TEXT_BYTES)
