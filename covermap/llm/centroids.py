"""Centroid clustering of vectors in whole numbers, in column expressions only.

The centroids are a literal array of the query: ``zip_with`` and ``aggregate`` give each
vector's squared distances to them, and ``array_min`` of (distance, number) structs picks the
cluster. New centroids come from one sum per component and cluster, which Spark adds up before
it shuffles anything, so a cluster of any size costs one small row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import settled
from .vectors import finite

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2

Centroids = list[list[int]]


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component x, in double precision."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))


def _total(numbers: Column, start: Column) -> Column:
    return F.aggregate(numbers, start, lambda total, x: total + x)


def nearest_centroid(vector: Column, centroids: Centroids) -> Column:
    """The nearest centroid's number, with the centroid's part of the squared distance; ties go to the smaller number.

    In |v - c|^2 = |v|^2 + (|c|^2 - 2vc) only the part in brackets differs between centroids.
    """
    literal = ", ".join(f"struct(array({', '.join(f'{-2 * x}L' for x in c)}) AS twice, {sum(x * x for x in c)}L AS square)" for c in centroids)

    def beyond_own(centroid: Column, number: Column) -> Column:
        products = F.zip_with(vector, centroid["twice"], lambda x, c: x * c)
        return F.struct(_total(products, centroid["square"]).alias("part"), number.alias("cluster"))

    return F.array_min(F.transform(F.expr(f"array({literal})"), beyond_own))


def own_square(vector: Column) -> Column:
    return _total(F.transform(vector, lambda x: x * x), F.lit(0).cast("long"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> Centroids:
    """The vectors whose ids have the smallest hashes; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row["v"] for row in vectors.orderBy(order, "v").limit(count).collect()]


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    cluster = nearest_centroid(F.col("v"), centroids)["cluster"]
    after = list(centroids)
    for cluster_number, count, *totals in vectors.select(cluster.alias("cluster"), "v").groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[cluster_number] = [total // count for total in totals]
    return after


def digest(centroid: Sequence[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def clustered(vectors: DataFrame, size: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving the centroids, with its squared distance.

    ``vectors`` has vec_id and embedding; other columns are ignored. Components x count as
    floor(scale * x). Returned are vec_id, cluster, distance, cluster_inertia and inertia (the
    distances summed over the cluster and over all), and centroid_sha256, which identifies the
    cluster's final centroid.

    Only vectors of ``size`` components take part; null vectors, those with null or non-finite
    components and rows without vec_id don't. A repeated row counts and is returned each time.
    With fewer vectors than clusters every vector starts one. Without vectors the result is
    empty. Squared distances and component sums must fit in a long.
    """
    usable = finite(F.col("embedding")) & (F.size("embedding") == size) & F.col("vec_id").isNotNull()
    used = settled(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("v")))
    centroids = first_centroids(used, clusters, seed) or [[0] * size]
    for _ in range(rounds):
        centroids = moved(used, centroids)
    assigned = settled(used.select("vec_id", own_square(F.col("v")).alias("own"), nearest_centroid(F.col("v"), centroids).alias("best")).select("vec_id", "best.cluster", (F.col("own") + F.col("best.part")).alias("distance")))
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(number, total, sum(inertia.values()), digest(centroids[number])) for number, total in inertia.items()]
    per_cluster = used.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
