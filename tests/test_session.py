from demandloom.session import ROWS_PER_PARTITION, scale_shuffle_partitions


def test_shuffle_partitions_scale_with_row_count_and_reset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")

    def count_shuffle_partitions():
        return session.range(500).repartition("id").rdd.getNumPartitions()

    with scale_shuffle_partitions(session.range(9 * ROWS_PER_PARTITION)):
        assert count_shuffle_partitions() == 9
    with scale_shuffle_partitions(session.range(1)):
        assert count_shuffle_partitions() == 3
