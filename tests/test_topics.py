"""Topics stored as folders, and Kafka records with equal offsets."""

import shutil
from pathlib import Path

from tickwise.sources.topics import kafka_messages


def test_equal_offsets_of_two_partitions_stay_apart(spark):
    records = spark.sql("select p as partition, o as offset, now() as timestamp, binary('x') as value "
                        "from values (0, 5L), (1, 5L), (1, 6L) as t(p, o)")
    assert kafka_messages(records).select("seq").distinct().count() == 3
