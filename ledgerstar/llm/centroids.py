"""K-means clustering of embedding vectors in whole numbers.

Components become whole numbers first, so sums don't depend on the order in which Spark
adds them and every run gives the same clusters.  A round is one pass over the stored
vectors: ``zip_with`` and ``aggregate`` give the squared distance to each centroid, which
is a literal array in the plan, ``array_min`` over (distance, number) pairs picks the
cluster, and one sum per component and cluster gives the next centroids.  Each task sums
its own rows first, so only (clusters x tasks) rows are shuffled, and the driver only
sees one row per cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ledgerstar.session import stored


#: Whole numbers up to this size keep squared distances of 4,096 components in a long.
LARGEST = 1 << 24


def whole_vectors(table: DataFrame, key: str, vector: str, components: int, scale: int) -> DataFrame:
    """``key`` and ``whole``, the vector with each component x as floor(scale * x).

    Vectors that are null, have another length, or hold a null, NaN or infinite component
    are left out.  A component beyond ``LARGEST / scale`` stops the job with a message,
    since distances would no longer be exact.
    """

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled).otherwise(
            F.raise_error(F.lit("a vector component is too large for exact distances"))
        )

    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    fits = table.select(key, vector).where((F.size(vector) == components) & finite)
    return fits.select(F.col(key).alias("key"), F.transform(vector, whole).alias("whole"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:key``, in hash order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    return [r["whole"] for r in vectors.orderBy(drawn, "whole").select("whole").limit(k).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; the smaller number wins ties."""

    def distance(centroid: list[int]) -> Column:
        apart = F.zip_with("whole", F.lit(centroid).cast("array<long>"), lambda x, c: x - c)
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)

    return F.array_min(
        F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)])
    )


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: each the floor of its vectors' mean; empty ones stay."""
    size = len(centroids[0])
    assigned = vectors.select(nearest(centroids)["cluster"].alias("cluster"), "whole")
    columns = assigned.select("cluster", *[F.col("whole")[i].alias(f"x{i}") for i in range(size)])
    sums = columns.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"x{i}") for i in range(size)])
    after = list(centroids)
    for row in sums.collect():
        after[row["cluster"]] = [row[f"x{i}"] // row["n"] for i in range(size)]
    return after


def clustered(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 8,
    rounds: int = 10,
    components: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> DataFrame:
    """One row per usable vector (see ``whole_vectors``): ``key`` under its own name,
    ``cluster``, squared ``distance`` to its centroid, ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), ``centroid`` (its final components)
    and ``centroid_sha256``.

    Rows that repeat are clustered each for itself.  With fewer than ``k`` usable vectors
    there are as many clusters as vectors; without any, no rows.  Other columns of the
    table are not read, so their names can't clash.  A round that moves no centroid ends
    the loop, since all later ones would repeat it.
    """
    vectors = stored(whole_vectors(table, key, vector, components, scale), "whole_vectors")
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, moved(vectors, centroids)
        if centroids == before:
            break
    near = nearest(centroids) if centroids else F.lit(None).cast("struct<distance: bigint, cluster: int>")
    assigned = stored(vectors.select("key", near.alias("near")).select("key", "near.*"), "clusters")
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    whole = sum(inertia.values())
    report = [
        (i, inertia.get(i, 0), whole, c, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids)
    ]
    clusters = table.sparkSession.createDataFrame(
        report, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string"
    )
    # one row per centroid
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"
    )
