import numpy as np

from demandloom.arrow_batches import serialize_batches, sum_arrow_batches


def test_serialized_batches_have_fewer_rows_and_same_sums(spark):
    def count_and_sum(batch):
        values = batch["pair"].flatten().to_numpy()
        return np.array([len(values), values.sum()])

    source_df = spark.range(0, 100, 1, 2).selectExpr("array(id, 1) AS pair")
    serialized_df = serialize_batches(source_df, batch_rows=30)
    assert serialized_df.count() == 4
    for df in (source_df, serialized_df):
        assert list(sum_arrow_batches(df, count_and_sum, (2,))) == [200, 5050]
