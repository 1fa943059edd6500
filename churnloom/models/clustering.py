"""K-means over sparse vectors with a unique index per item, regardless of cardinality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from churnloom.operators.joins import join_group_stats
from churnloom.operators.ordering import with_row_number
from churnloom.session import run_concurrently
from churnloom.sources.scratch import materialize


def build_sparse_vectors(
    df: DataFrame, key: str, item_col: str, weight_col: str
) -> DataFrame:
    """Aggregate one row per key and item into a materialized MLlib ``features`` vector of weights per key."""
    item_index, size = with_row_number(
        df.select(item_col).distinct(), item_col, item_col
    )
    entry = F.struct(
        (F.col("rank") - 1).cast("int").alias("position"),
        F.col(weight_col).cast("double").alias("weight"),
    )
    indexed = join_group_stats(df, item_index, item_col)
    grouped = indexed.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("own"))
    # Match MLlib's sparse vector storage format, so the table can be read back as vectors without a Python UDF.
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.col("own.position").alias("indices"),
        F.col("own.weight").alias("values"),
    )
    schema = StructType([grouped.schema[key], StructField("features", VectorUDT())])
    return materialize(
        grouped.select(key, vector_struct.alias("features")).sortWithinPartitions(key),
        "vectors",
        schema,
    )


def assign_clusters(
    vectors: DataFrame,
    output_col: str,
    k: int,
    restarts: int,
    seed: int,
    distance: str = "euclidean",
) -> DataFrame:
    """Replace each row's ``features`` with its cluster ID, from 0 to ``k`` - 1.

    K-means can converge to a poor local optimum, so it runs with several seeds and keeps the lowest-cost model.
    """
    if vectors.isEmpty():
        return vectors.drop("features").withColumn(output_col, F.lit(0))
    make_kmeans = partial(
        KMeans,
        k=k,
        maxIter=50,
        tol=1e-3,
        predictionCol=output_col,
        distanceMeasure=distance,
    )
    fit_tasks = [
        partial(make_kmeans(seed=seed + restart).fit, vectors)
        for restart in range(restarts)
    ]
    best_model = min(
        run_concurrently(vectors.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")
