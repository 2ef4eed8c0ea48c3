"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated pseudo-randomly (signs, then a fast Hadamard transform,
three times) and lives in the cell of the axis it lies closest to.  It is also
sent to the cells of axes that are almost as close, where its near duplicates
may live.  Each cell is compared by itself and yields counts and a few links for
each vector, never its pairs, so what is written grows with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pricewell.llm.components import connected_components
from pricewell.llm.tables import materialize

SEED = 11
ROWS_PER_CELL = 20_000
MARGIN = 1.3
_NO_ID = np.iinfo(np.int64).max
_PLACED = ("label string, size int, node long, weight long, least_id long, home int, looks array<int>, vector binary, "
           "cell int, part int, lives boolean")


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        step *= 2
    return rows / np.sqrt(width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_of(units: np.ndarray, cells: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell each unit vector lives in, and whether it is sent to each cell.

    Cells are both ends of the first axes.  Another vector at cosine ``least``
    differs along an axis by about ``sqrt(1 - least ** 2)`` of the spread of all
    vectors; axes within ``MARGIN`` times that of the closest one are tried.
    """
    count, size = units.shape
    width = max(8, 1 << (size - 1).bit_length())
    turned = np.zeros((count, width))
    turned[:, :size] = units
    rng = np.random.default_rng(SEED)
    for _ in range(3):
        turned = _hadamard(turned * rng.choice((-1.0, 1.0), width))
    axes = turned[:, :max(1, cells // 2)]
    closeness = np.concatenate([axes, -axes], axis=1) if cells > 1 else np.zeros((count, 1))
    near = closeness >= closeness.max(axis=1, keepdims=True) - MARGIN * np.sqrt(max(0.0, 1 - least * least) / width)
    return closeness.argmax(axis=1), near


def _place(batches: Iterator[pa.RecordBatch], least: float, cells: dict, parts: dict) -> Iterator[pa.RecordBatch]:
    """Rows of ``_PLACED``: each different vector of a batch, once for every part of a cell it is sent to.

    ``cells`` has the number of cells of labels with more than one, ``parts``
    the number of parts of cells with more than one.  In its own cell, a vector
    lives in one part and is sent to the later ones.
    """
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        split = np.array([cells.get(label, 1) for label in batch.column("label").to_pylist()], np.int64)
        for size, count in {*zip(lengths.tolist(), split.tolist(), strict=True)}:
            rows = batch.filter(pa.array((lengths == size) & (split == count)))
            node, first, copy = np.unique(rows.column("node").to_numpy(), return_index=True, return_inverse=True)
            least_id = np.full(len(node), _NO_ID)
            np.minimum.at(least_id, copy, rows.column("vec_id").fill_null(_NO_ID).to_numpy())
            vectors = rows.column("embedding").flatten().to_numpy().reshape(-1, size)[first]
            count = min(count, 2 * max(8, 1 << (size - 1).bit_length()))
            home, near = cells_of(_unit(vectors), count, least)
            row, cell = np.nonzero(near)
            looks = pa.ListArray.from_arrays(pa.array(np.append(0, near.sum(axis=1).cumsum()), pa.int32()),
                                             pa.array(cell, pa.int32()))
            label = rows.column("label").take(pa.array(first))
            whole = pa.RecordBatch.from_arrays(
                [label, pa.array(np.full(len(node), size), pa.int32()), pa.array(node),
                 pa.array(np.bincount(copy)), pa.array(least_id, mask=least_id == _NO_ID), pa.array(home, pa.int32()), looks,
                 pa.array([v.astype(vectors.dtype).tobytes() for v in vectors], pa.binary())],
                ["label", "size", "node", "weight", "least_id", "home", "looks", "vector"])
            n_parts = np.ones(len(row), np.int64)
            if parts and count > 1:
                names = label.to_pylist()
                n_parts[:] = [parts.get((names[r], size, c), 1) for r, c in zip(row.tolist(), cell.tolist(), strict=True)]
            part = np.arange(n_parts.sum()) - np.repeat(n_parts.cumsum() - n_parts, n_parts)
            row, cell, n_parts = (np.repeat(x, n_parts) for x in (row, cell, n_parts))
            own, at_home = node[row] % n_parts, home[row] == cell
            sent = ~at_home | (part >= own)
            placed = whole.take(pa.array(row[sent]))
            yield pa.RecordBatch.from_arrays(
                [*placed.columns, pa.array(cell[sent], pa.int32()), pa.array(part[sent], pa.int32()),
                 pa.array((at_home & (part == own))[sent])], [*placed.schema.names, "cell", "part", "lives"])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair ``a, b``; ``root`` has every row's root, its smallest row."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(rows: pa.Table, least: float, wide: bool) -> pa.Table:
    """Links of the vectors that live in a part of a cell with all that were sent there.

    Returns ``node, n_links, root, least_id`` of vectors with links; copies are
    counted where they live.  A pair that meets in two cells counts in the first.
    """
    node, first, copy = np.unique(rows["node"].to_numpy(), return_index=True, return_inverse=True)
    order = np.argsort(~rows["lives"].to_numpy()[first], kind="stable")
    place = np.argsort(order)[copy]
    node, rows_of = node[order], rows.take(pa.array(first[order]))
    weight = np.bincount(place, rows["weight"].to_numpy())
    least_id = np.full(len(node), _NO_ID)
    np.minimum.at(least_id, place, rows["least_id"].fill_null(_NO_ID).to_numpy())
    here, living = rows_of["cell"][0].as_py(), int(rows_of["lives"].to_numpy().sum())
    home = rows_of["home"].to_numpy()
    units = _unit(np.frombuffer(b"".join(rows_of["vector"].to_pylist()), np.float64 if wide else np.float32).reshape(len(node), -1))
    short, slack = units.astype(np.float32), 1e-7 * (units.shape[1] + 2)
    # Earlier cells that each vector living here was sent to as well.
    looks = rows_of["looks"].slice(0, living).combine_chunks()
    earlier = np.zeros((living, here + 1), bool)
    owner, cell = np.repeat(np.arange(living), looks.value_lengths().to_numpy()), looks.flatten().to_numpy()
    earlier[owner[cell < here], cell[cell < here]] = True

    links, root = np.where(np.arange(len(node)) < living, weight - 1, 0), np.arange(len(node))
    for top in range(0, len(node), 512):
        for left in range(top // 4096 * 4096 if top < living else 0, living, 4096):
            cosine = short[top:top + 512] @ short[left:min(left + 4096, living)].T
            near = cosine >= least - slack
            a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(a):
                continue
            near, cosine, a, b = near[np.ix_(a, b)], cosine[np.ix_(a, b)], a + top, b + left
            near &= (a[:, None] < b) | (a[:, None] >= living)
            near &= ~earlier[b][:, np.minimum(home[a], here)].T
            i, j = np.nonzero(near & (cosine < least + slack))
            near[i, j] = np.einsum("ij,ij->i", units[a[i]], units[b[j]]) >= least
            links[a] += near @ weight[b]
            links[b] += weight[a] @ near
            i, j = np.nonzero(near & (root[a][:, None] != root[b]))
            _join(root, a[i], b[j])
    found = links > 0
    return pa.table({"node": node[found], "n_links": links[found].astype(np.int64), "root": node[root[found]],
                     "least_id": pa.array(least_id[found], mask=least_id[found] == _NO_ID)})


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, least: float, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id, embedding, label``.  Returns for each row
    ``vec_id, n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (the row has that id).
    Vectors that are null, zero or hold null or non-finite components, and
    rows with a null label, link with nothing; so do vectors of unlike length.

    Equal vectors are one node with a weight, however many there are.  Labels of
    up to ``rows_per_cell`` rows are compared whole; larger ones are dealt to
    cells of about that size, where about 3 in 100 pairs right at the threshold
    are missed, and fewer of closer ones.  Cells that stay larger, as those of
    many near copies, are compared in parts.
    """
    wide = vectors.schema["embedding"].dataType.elementType.typeName() != "float"
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                           F.col("embedding").cast("array<double>" if wide else "array<float>").alias("embedding"))
    node = F.when(F.col("label").isNotNull() & _usable(F.col("embedding")), F.xxhash64("label", "embedding"))
    usable = plain.withColumn("node", node).where("node is not null")

    def placed(parts):
        return usable.mapInArrow(lambda batches: _place(batches, least, cells, parts), _PLACED)

    # At most one label, and one cell, for every ``rows_per_cell`` rows.
    large = usable.groupBy("label").count().where(F.col("count") > rows_per_cell).collect()
    cells = {label: 1 << int(np.ceil(np.log2(count / rows_per_cell))) for label, count in large}
    parts = {}
    if cells:
        full = (placed({}).where("lives").groupBy("label", "size", "cell").count()
                .where(F.col("count") > 2 * rows_per_cell).collect())
        parts = {(label, size, cell): -(-count // (2 * rows_per_cell)) for label, size, cell, count in full}
    found = materialize(
        placed(parts).groupBy("label", "size", "cell", "part")
        .applyInArrow(lambda rows: _compare(rows, least, wide), "node long, n_links long, root long, least_id long"), "links")

    nodes = found.groupBy("node").agg(F.sum("n_links").alias("n_links"), F.min("least_id").alias("least_id"))
    classes = nodes.join(connected_components(found.select("node", "root")), "node", "left").withColumn(
        "class", F.coalesce("component", "node"))
    least_ids = classes.groupBy("class").agg(F.min("least_id").alias("component_id"))
    known = classes.join(least_ids, "class").select("node", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return plain.select("vec_id", node.alias("node")).join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
