"""Map shapes that overlap each other.

Shapes meet through a grid of square cells whose size fits the shape: a shape belongs to the
at most four cells of its own size that its bounding box touches, and visits the larger cells
around them. Two shapes can only overlap where the smaller one visits a cell of the larger, so
the join on cells compares close shapes only, however crowded a region is. Only pairs whose
boxes meet go on to the exact area.

Outlines travel to the cells, not to the pairs: a crowded cell has far more pairs than shapes.
Its shapes are dealt into blocks, and every two blocks meet in a group of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from covermap.functions.regions import Borders, Box, Region, borders, shared_areas
from covermap.operators.features import parsed_features, projected_positions
from covermap.session import checkpoint_dir

#: The National Grid, in metres; what lies outside is not on the map.
FRAME = Box(0.0, 0.0, 700_000.0, 1_300_000.0)
#: Cells measure 2^level metres: from 128 m to one cell over the whole frame.
LEVELS = (7, 21)
#: Least shared area of an overlap, in square metres.
LEAST_SHARED = 100.0
BOX = ("left", "low", "right", "high")
CELL = ("level", "cx", "cy")
BORDERS = ("low_ends", "high_ends", "starts", "slopes", "signs")
#: Shapes in one block of a crowded cell.
BLOCK = 400
#: Shapes that another one is measured against at once.
MEASURED_AT_ONCE = 64
OUTLINE = "parts array<int>, rings array<int>, xs array<double>, ys array<double>"


def spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` over a fixed number of tasks, as small shapes take long to measure and adaptive plans go by size only."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def projected_outlines(features: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """feature_id, code, geometry_type and the projected positions of the readable geometries of some types."""
    read = parsed_features(spread(features, "feature_id"), partitioned=True).where(F.col("geometry_type").isin(*types) & F.col("c4").isNotNull())
    points = F.array_sort(F.collect_list(F.struct("part", "ring", "vertex", "easting", "northing")))
    keys = ("feature_id", "code", "geometry_type")
    shapes = projected_positions(read, ["code", "geometry_type"]).groupBy(*keys).agg(points.alias("p"))
    flat = shapes.select(*keys, F.col("p.part").alias("parts"), F.col("p.ring").alias("rings"), F.col("p.easting").alias("xs"), F.col("p.northing").alias("ys"))
    # NaN counts as the greatest number.
    return flat.where(~F.isnan(F.array_max("xs")) & ~F.isnan(F.array_max("ys")))


def outlines(features: DataFrame) -> DataFrame:
    """feature_id, code, projected outline, borders, bounding box within the frame and area of each shape in the frame."""
    placed = projected_outlines(features, ("Polygon", "MultiPolygon")).drop("geometry_type")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shapes in batches:
            found = [borders(Region.of_rings(*outline), FRAME) for outline in zip(shapes["parts"], shapes["rings"], shapes["xs"], shapes["ys"], strict=True)]
            lines = {name: [getattr(b, part) for b in found] for name, part in zip(BORDERS, Borders.__dataclass_fields__, strict=True)}
            yield shapes.assign(**lines, area=[b.area() for b in found])

    sides = (F.greatest(F.array_min("xs"), F.lit(FRAME.left)), F.greatest(F.array_min("ys"), F.lit(FRAME.low)), F.least(F.array_max("xs"), F.lit(FRAME.right)), F.least(F.array_max("ys"), F.lit(FRAME.high)))
    found = placed.mapInPandas(measured, f"feature_id long, code string, {OUTLINE}, {', '.join(f'{name} array<double>' for name in BORDERS)}, area double").where("area > 0")
    return found.select("*", *[side.alias(name) for name, side in zip(BOX, sides, strict=True)])


def _cell(at: str, level: Column) -> Column:
    return F.floor(F.col(at) / F.pow(F.lit(2.0), level)).cast("int")


def own_level() -> Column:
    """The level whose cells fit a shape's bounding box."""
    extent = F.greatest(F.col("right") - F.col("left"), F.col("high") - F.col("low"), F.lit(1.0))
    return F.greatest(F.lit(LEVELS[0]), F.least(F.lit(LEVELS[1]), F.ceil(F.log2(extent)))).cast("int")


def visited_cells(boxes: DataFrame) -> DataFrame:
    """feature_id, box and the cells (level, cx, cy) that each shape visits, from the level of its own size upwards."""
    levels = boxes.select("feature_id", *BOX, own_level().alias("own")).select("*", F.explode(F.sequence(F.col("own"), F.lit(LEVELS[1]))).alias("level"))
    level = F.col("level")
    columns = levels.select("*", F.explode(F.sequence(_cell("left", level), _cell("right", level))).alias("cx"))
    return columns.select("*", F.explode(F.sequence(_cell("low", level), _cell("high", level))).alias("cy"))


def meeting_groups(boxes: DataFrame, block: int = BLOCK) -> DataFrame:
    """feature_id, is_large and the group (level, cx, cy, large_block, small_block) of each shape's meetings.

    In a group, the large shapes, which are of the cell's own size, meet the small ones, which
    are of that size or below. A group has about ``block`` of each.
    """
    cells = visited_cells(boxes).select(*CELL, "feature_id", (F.col("level") == F.col("own")).alias("fits"))
    blocks = [F.ceil(n / block).cast("int").alias(name) for n, name in ((F.count_if("fits"), "large_blocks"), (F.count(F.lit(1)), "small_blocks"))]
    crowds = cells.groupBy(*CELL).agg(*blocks).where("large_blocks > 0")
    placed = cells.join(crowds, list(CELL))

    def dealt(own: str, other: str) -> list[Column]:
        """A shape has one block on its own side and meets all blocks of the other."""
        return [F.pmod(F.xxhash64("feature_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"), F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")]

    large = placed.where("fits").select("feature_id", F.lit(True).alias("is_large"), *CELL, *dealt("large", "small"))
    small = placed.select("feature_id", F.lit(False).alias("is_large"), *CELL, *dealt("small", "large"))
    return large.unionByName(small)


def close_to(boxes: np.ndarray, ids: np.ndarray, other_boxes: np.ndarray, other_ids: np.ndarray, fits: np.ndarray, cell: tuple[int, int, int]) -> np.ndarray:
    """Which large shapes (rows) and small ones (columns) have boxes that share an area and are to be compared in this cell.

    ``fits`` says which small shapes are of the cell's own size.
    """
    level, cx, cy = cell
    left, low = (np.maximum(boxes[:, None, k], other_boxes[None, :, k]) for k in (0, 1))
    right, high = (np.minimum(boxes[:, None, k], other_boxes[None, :, k]) for k in (2, 3))
    # Boxes may meet in several cells; the one with their common corner counts. Of two shapes
    # of one level, each finds the other.
    here = (np.floor(left / 2.0**level) == cx) & (np.floor(low / 2.0**level) == cy)
    return (left < right) & (low < high) & here & (~fits[None, :] | (ids[:, None] < other_ids[None, :]))


def met_in_group(key: tuple, shapes: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """A group's large shapes, its small ones, and which of them are close."""
    large, small = (shapes[shapes["is_large"] == side].reset_index(drop=True) for side in (True, False))
    boxes, others = (side[list(BOX)].to_numpy() for side in (large, small))
    return large, small, close_to(boxes, large["feature_id"].to_numpy(), others, small["feature_id"].to_numpy(), small["own"].to_numpy() == key[0], key[:3])


def paired(large: pd.DataFrame, small: pd.DataFrame, i: np.ndarray, j: np.ndarray, names: dict[str, str]) -> pd.DataFrame:
    """Pairs of the large shapes ``i`` and small shapes ``j``, the smaller feature_id as side a, with some columns of both."""
    swapped = large["feature_id"].to_numpy()[i] > small["feature_id"].to_numpy()[j]
    columns = {}
    for column, name in names.items():
        one, other = large[column].to_numpy()[i], small[column].to_numpy()[j]
        columns |= {f"{name}_a": np.where(swapped, other, one), f"{name}_b": np.where(swapped, one, other)}
    return pd.DataFrame(columns)


def close_in_group(key: tuple, shapes: pd.DataFrame) -> pd.DataFrame:
    large, small, close = met_in_group(key, shapes)
    return paired(large, small, *np.nonzero(close), {"feature_id": "feature"})


def shared_in_group(key: tuple, shapes: pd.DataFrame) -> pd.DataFrame:
    """The close pairs of a group with the area that they share."""
    large, small, close = met_in_group(key, shapes)
    shared = np.zeros(close.shape)
    outlines_of_large = [Borders(*lines) for lines in zip(*(large[name] for name in BORDERS), strict=True)]
    for k in range(0, len(small), MEASURED_AT_ONCE):
        some = small.iloc[k : k + MEASURED_AT_ONCE]
        owner = np.repeat(np.arange(len(some)), some["signs"].map(len))
        lines = Borders(*(np.concatenate(some[name].to_list()) for name in BORDERS))
        order = np.argsort(lines.low, kind="stable")
        lines, owner = lines.at(order), owner[order]
        for i in np.flatnonzero(close[:, k : k + len(some)].any(axis=1)):
            chosen = np.flatnonzero(close[i, k : k + len(some)][owner])
            shared[i, k : k + len(some)] = shared_areas(outlines_of_large[i], lines.at(chosen), owner[chosen], len(some))
    i, j = np.nonzero(close)
    return paired(large, small, i, j, {"feature_id": "feature", "code": "code", "area": "area"}).assign(shared=shared[i, j])


def in_groups(shapes: DataFrame, block: int) -> GroupedData:
    """The shapes, with all their columns, in each group where they meet others."""
    group = (*CELL, "large_block", "small_block")
    tasks = int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = shapes.withColumn("own", own_level())
    return meeting_groups(shapes, block).join(sized, "feature_id").repartition(tasks, *group).groupBy(*group)


def close_pairs(boxes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of features, once each and the smaller id first, whose bounding boxes share an area."""
    return in_groups(boxes, block).applyInPandas(close_in_group, "feature_a long, feature_b long")


def overlapping_shapes(features: DataFrame, least_shared: float = LEAST_SHARED, block: int = BLOCK) -> DataFrame:
    """Pairs of polygon features that share more than ``least_shared`` square metres of the map.

    Shapes without readable coordinates or outside the frame overlap nothing. Shares are of
    each shape's own area within the frame.
    """
    checkpoint_dir(features.sparkSession)
    shapes = outlines(features).select("feature_id", "code", "area", *BOX, *BORDERS).checkpoint()
    found = in_groups(shapes, block).applyInPandas(shared_in_group, "feature_a long, feature_b long, code_a string, code_b string, area_a double, area_b double, shared double")
    return found.where(F.col("shared") > least_shared).select(
        "feature_a",
        "feature_b",
        "code_a",
        "code_b",
        (F.col("shared") / 1e6).alias("shared_km2"),
        (F.col("shared") / F.col("area_a")).alias("share_of_a"),
        (F.col("shared") / F.col("area_b")).alias("share_of_b"),
    )
