"""Tables kept between steps leave no exchanged files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from airshed.workspace import FREE_SHUFFLES, materialize


def test_shuffle_files_go_with_the_computation(spark):
    def held() -> int:
        return sum(block.isShuffle() for block in
                   spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                       spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
                       .getAllBlocks()))

    before, setting = held(), spark.conf.get(FREE_SHUFFLES)
    table = materialize(spark.range(1000).withColumn("x", F.col("id") % 7).repartition(5, "x"))
    for _ in range(50):
        if held() <= before:
            break
        time.sleep(0.1)
    assert held() <= before
    assert table.count() == 1000
    assert spark.conf.get(FREE_SHUFFLES) == setting
