"""Test that publishing shuffles and stores IDs more compactly than text. The IDs are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length

from marketloom.functions.ids import pack_id, unpack_id
from marketloom.plans.republishing import PublishTarget
from marketloom.session import create_small_df
from marketloom.sources.marketplace import Marketplace
from tests.support import (
    get_parquet_codecs,
    configured,
    make_shop_with_hashed_ids,
    traffic,
    write_tables,
)


def test_pack_id_round_trips_without_collisions(spark):
    ids = ["", "0", "00", "0a", "0A", "a", "61", "ab", "ab ", "ab\n"]
    ids += ["\x00", "\x01a", "é", "f" * 32]
    df = create_small_df(spark, [(text,) for text in [*ids, None]], "id string")
    df = df.union(spark.sql("SELECT CAST(x'ab' AS STRING)"))
    df = df.withColumn("short", pack_id("id"))
    assert df.filter(~unpack_id("short").eqNullSafe(col("id"))).isEmpty()
    stats = df.agg(count_distinct("short"), F.max(length("short"))).first()
    assert tuple(stats) == (len(ids) + 1, 17)


def test_republish_shuffles_packed_ids_and_writes_zstd(spark, tmp_path):
    export = Marketplace.open(
        spark, write_tables(tmp_path / "export", make_shop_with_hashed_ids(5000))
    )
    without_broadcasts = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with without_broadcasts, traffic(spark) as io_metrics:
        PublishTarget(spark, str(tmp_path / "target")).republish(export)
    assert io_metrics["shuffleWriteBytes"] < 320 * 5000
    assert get_parquet_codecs(tmp_path / "target" / "tables") == {"ZSTD"}
