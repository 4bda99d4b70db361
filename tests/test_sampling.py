from pyspark.sql import functions as F

from propgrid.operators.sampling import class_weights, hash_rank, sample_exact, split_quotas, stratified_folds, stratified_split


def labelled(spark, sizes):
    rows = []
    k = 0
    for code, n in enumerate(sizes):
        for _ in range(n):
            rows.append((1000 + k * 37, code))
            k += 1
    return spark.createDataFrame(rows, "propid long, condition_code int")


def test_split_quotas_example():
    assert split_quotas({0: 50, 1: 30, 2: 21}, 0.2) == {0: 39, 1: 24, 2: 17}


def test_stratified_split_sizes_and_partition_independence(spark):
    df = labelled(spark, [50, 30, 21])
    s = stratified_split(df, "propid", "condition_code", 0.2, 133)
    counts = {(r.condition_code, r.split): r["count"] for r in s.groupBy("condition_code", "split").count().collect()}
    assert counts == {(0, "train"): 39, (1, "train"): 24, (2, "train"): 17, (0, "test"): 11, (1, "test"): 6,
                      (2, "test"): 4}
    again = stratified_split(df.repartition(5), "propid", "condition_code", 0.2, 133)
    assert sorted(s.collect()) == sorted(again.select(*s.columns).collect())


def test_exact_sample_and_folds(spark):
    df = labelled(spark, [40, 33, 8])
    samp = sample_exact(df, "propid", 0.8, 133)
    assert samp.count() == round(0.8 * 81) and samp.select("propid").distinct().count() == samp.count()
    assert sorted(samp.collect()) == sorted(sample_exact(df.repartition(3), "propid", 0.8, 133).collect())
    folds = stratified_folds(df, "propid", "condition_code", 3, 133)
    sizes = folds.groupBy("condition_code", "fold").count().groupBy("condition_code").agg(
        (F.max("count") - F.min("count")).alias("spread"))
    assert sizes.where("spread > 1").count() == 0


def test_rank_with_many_buckets_is_a_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    ranked = hash_rank(df, "k", 7, rows_per_bucket=100)
    got = sorted(r._rank for r in ranked.collect())
    assert got == list(range(1, 5001))


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "condition_code int")
    w = {r.condition_code: (r.weight_balanced, r.weight_max_ratio) for r in class_weights(df, "condition_code").collect()}
    assert abs(w[0][0] - 2 / 3) < 1e-12 and w[1] == (2.0, 3.0) and w[0][1] == 1.0
