"""Find the most similar vectors of each vector through an index of coarse cells.

Cell centres are fitted on a bounded sample, and every vector belongs to the cell of its
nearest centre.  The same sample tells how many cells around a vector must be searched to
find most of its neighbours: a few where vectors form clusters, most of them where they
don't.  Queries and cells meet in blocks of bounded size, so a cell that holds a large share of
all vectors is searched by many tasks.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.session import stored

NEIGHBOURS = 10
# Vectors per cell aimed at, most cells, and vectors sampled for each cell.
CELL_SIZE, MAX_CELLS, SAMPLE_PER_CELL = 2_000, 1_024, 32
# Share of neighbours within the sample that the searched cells must hold.
RECALL = 0.96
# Most vectors of a cell, and most queries, that one group of rows compares; and queries at once.
BLOCK, AT_ONCE = 8_192, 256


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """[vec_id, vector, width]: vectors of length 1, of rows without missing, non-finite or only zero elements."""
    values = F.col("embedding").cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = embeddings.where(values.isNotNull() & good).select("vec_id", values.alias("v"))
    # Dividing by the largest element first keeps very large and small ones in range.  Divisors
    # are repeated into arrays, since a function of single elements would work them out for each.
    divided = lambda by: F.zip_with("v", F.array_repeat(by, F.size("v")), lambda x, y: x / y)
    rows = rows.withColumn("v", divided(F.array_max(F.transform("v", F.abs))))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return rows.select("vec_id", divided(length).cast("array<float>").alias("vector"), F.size("v").alias("width"))


def fit_cells(sample: np.ndarray, cells: int, neighbours: int, recall: float = RECALL, rounds: int = 12, seed: int = 3) -> tuple[np.ndarray, int]:
    """(centres, probes): cell centres of unit vectors, and how many cells around a vector to search."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        # An empty cell keeps its centre.
        centres = np.where(length > 0, sums / np.maximum(length, 1e-30), centres).astype(np.float32)
    own = (sample @ centres.T).argmax(axis=1)
    tried = rng.choice(len(sample), min(500, len(sample)), replace=False)
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -2
    best = np.argpartition(-scores, neighbours, axis=1)[:, :neighbours]
    place = np.argsort(np.argsort(-(sample[tried] @ centres.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, own[best], axis=1).ravel())
    return centres, int(needed[ceil(recall * len(needed)) - 1]) + 1


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def search_cells(queries: DataFrame, rows: DataFrame, neighbours: int) -> DataFrame:
    """[vec_id, neighbour, similarity, rank] for ``queries`` [vec_id, vector, width, cell], one row per cell to search.

    ``rows`` has the same columns, with each vector's own cell.
    """
    key = ["width", "cell"]
    sizes = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    # Each block of a cell's queries meets each block of its vectors.
    blocks = F.broadcast(stored(sizes(queries, "q").join(sizes(rows, "r"), key)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(blocks, key).withColumn("part", place("q")).withColumn("block", every("r"))
    right = rows.join(blocks, key).withColumn("block", place("r")).withColumn("part", every("q"))

    def compare(near: pa.Table, far: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if near.num_rows and far.num_rows:
            ids, vectors = far["vec_id"].to_numpy(), _matrix(far["vector"])
            for start in range(0, near.num_rows, AT_ONCE):
                some = near.slice(start, AT_ONCE)
                own, scores = some["query"].to_numpy(), _matrix(some["searched"]) @ vectors.T
                # One more than wanted, for the vector itself may be among them.
                count = min(neighbours + 1, len(ids))
                best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                row = np.repeat(np.arange(len(own)), count)
                other = own[row] != ids[best.ravel()]
                found.append((own[row][other], ids[best.ravel()][other], scores[row, best.ravel()][other].astype(float)))
        return pa.table(dict(zip(("vec_id", "neighbour", "similarity"), map(np.concatenate, zip(*found)))))

    group = [*key, "part", "block"]
    # Both sides may come from one table; new names for one of them keep their columns apart.
    left = left.select(*[F.col(c).alias(f"{c}_searched") for c in group], F.col("vec_id").alias("query"), F.col("vector").alias("searched"))
    best = left.groupBy(*[f"{c}_searched" for c in group]).cogroup(right.select(*group, "vec_id", "vector").groupBy(*group)).applyInArrow(
        compare, "vec_id long, neighbour long, similarity double"
    )
    order = Window.partitionBy("vec_id").orderBy(F.desc("similarity"), "neighbour")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def nearest_embeddings(embeddings: DataFrame, neighbours: int = NEIGHBOURS, cell_size: int = CELL_SIZE) -> DataFrame:
    """[vec_id, rank, neighbour, similarity]: the vectors most similar to each one by cosine.

    ``embeddings`` has [vec_id, embedding] with unique ids.  Vectors with a missing or
    non-finite element or only zeros take no part, and only those of equal length are compared.
    Each vector gets ``neighbours`` rows, or all others if there are fewer: vectors whose cells
    hold too few are searched for in all cells.
    """
    rows = stored(unit_vectors(embeddings))
    counts = {r["width"]: r["count"] for r in rows.groupBy("width").count().orderBy(F.desc("count")).limit(1_000).collect()}
    indexes = {}
    for width, count in counts.items():
        cells = min(MAX_CELLS, count // cell_size)
        if cells > 1:
            wanted = cells * SAMPLE_PER_CELL
            share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < int(1.2 * wanted / count * 1_000_003) + 1
            sample = rows.where((F.col("width") == width) & share).select("vector").limit(wanted).toArrow()
            indexes[width] = fit_cells(_matrix(sample["vector"]), cells, neighbours)

    def probe(batches):
        """Each vector with its own cell first and then the others to search."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for width in set(batch["width"].to_pylist()):
                some = table.filter(pc.equal(table["width"], width))
                nearest = np.zeros((len(some), 1), np.int64)
                if width in indexes:
                    centres, probes = indexes[width]
                    nearest = np.argsort(-(_matrix(some["vector"]) @ centres.T), axis=1, kind="stable")[:, :probes]
                yield from some.append_column("cells", pa.array(nearest.astype(np.int32).tolist(), pa.list_(pa.int32()))).to_batches()

    celled = stored(rows.mapInArrow(probe, "vec_id long, vector array<float>, width int, cells array<int>"))
    indexed = celled.select("vec_id", "vector", "width", F.element_at("cells", 1).alias("cell"))
    found = stored(search_cells(celled.select("vec_id", "vector", "width", F.explode("cells").alias("cell")), indexed, neighbours))
    # Exact search for the vectors that met too few others.
    sizes = indexed.groupBy("width").agg(F.least(F.count(F.lit(1)) - 1, F.lit(neighbours)).alias("due"))
    short = indexed.drop("cell").join(F.broadcast(sizes), "width").join(found.groupBy("vec_id").agg(F.count(F.lit(1)).alias("got")), "vec_id", "left").where(
        F.coalesce("got", F.lit(0)) < F.col("due")
    )
    cells = indexed.select("width", "cell").distinct()
    rest = search_cells(short.select("vec_id", "vector", "width").join(F.broadcast(cells), "width"), indexed, neighbours)
    whole = found.join(short.select("vec_id"), "vec_id", "left_anti").unionByName(rest)
    return whole.select("vec_id", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")
