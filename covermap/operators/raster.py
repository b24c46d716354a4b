"""The coloured map as a grid of square cells, and the areas where one supplier leads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermap.functions.regions import Region, covered_cells
from covermap.operators.graph import components
from covermap.operators.overlaps import FRAME, projected_outlines

CELL = 1_000.0
SHAPES = ("Point", "Polygon", "MultiPolygon")


def map_cells(features: DataFrame, coloured: DataFrame, size: float = CELL) -> DataFrame:
    """The cells that the features of coloured networks cover, each with the feature on top.

    ``coloured`` has pcn_code, emis_share and colour_bin; networks without a share are
    transparent. Points lie above polygons, then the greatest feature_id is on top. Cells are
    reduced to their top feature before they are shuffled, so shapes may overlap at will.
    """
    visible = coloured.where(F.col("emis_share").isNotNull()).select("pcn_code", "emis_share", "colour_bin")
    drawn = features.withColumn("pcn_code", F.col("properties")["code"]).join(visible.select("pcn_code"), "pcn_code", "left_semi")

    def cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shapes in batches:
            for shape in shapes.itertuples():
                if shape.geometry_type == "Point":
                    at = np.array([[shape.xs[0], shape.ys[0]]])
                    inside = (at >= (FRAME.left, FRAME.low)) & (at < (FRAME.right, FRAME.high))
                    cells = np.floor(at[inside.all(axis=1)] / size).astype(int)
                else:
                    cells = covered_cells(Region.of_rings(shape.parts, shape.rings, shape.xs, shape.ys), size, FRAME)
                if len(cells):
                    yield pd.DataFrame({"grid_x": cells[:, 0], "grid_y": cells[:, 1], "is_point": shape.geometry_type == "Point", "feature_id": shape.feature_id, "pcn_code": shape.code})

    covered = projected_outlines(drawn, SHAPES).mapInPandas(cover, "grid_x int, grid_y int, is_point boolean, feature_id long, pcn_code string")
    top = covered.groupBy("grid_x", "grid_y").agg(F.max(F.struct("is_point", "feature_id", "pcn_code")).alias("top"))
    return top.select("grid_x", "grid_y", "top.feature_id", "top.pcn_code").join(visible, "pcn_code").select("grid_x", "grid_y", "feature_id", "pcn_code", "emis_share", "colour_bin")


def supplier_territories(cells: DataFrame) -> DataFrame:
    """Largest sets of neighbouring cells in which the same supplier leads, named by their first cell.

    Cells of one row that follow each other are a run; runs touch where a cell lies above
    another. Only the runs take part in the search for connected areas.
    """
    leads = F.when(F.col("emis_share") > 0.5, "EMIS").when(F.col("emis_share") < 0.5, "TPP")
    held = cells.select("grid_x", "grid_y", "pcn_code", leads.alias("supplier")).where(F.col("supplier").isNotNull())
    along = Window.partitionBy("grid_y", "supplier").orderBy("grid_x")
    runs = held.withColumn("gap", F.col("grid_x") - F.row_number().over(along))
    start = F.min("grid_x").over(Window.partitionBy("grid_y", "supplier", "gap"))
    placed = runs.select("grid_x", "grid_y", "pcn_code", "supplier", F.struct("grid_y", start.alias("grid_x")).alias("run"))
    above = placed.select("grid_x", (F.col("grid_y") - 1).alias("grid_y"), "supplier", F.col("run").alias("upper"))
    # A link is the lower run with one it touches; each run is linked to itself as well.
    touching = placed.join(above, ["grid_x", "grid_y", "supplier"]).select("run", "upper").union(placed.select("run", F.col("run").alias("upper"))).distinct()
    link = F.struct("run", "upper").alias("link")
    edges = touching.select(link, F.col("run").alias("node")).union(touching.select(link, F.col("upper").alias("node")))
    area = components(edges).withColumnRenamed("node", "run")
    return placed.join(area, "run").groupBy("label", "supplier").agg(F.count(F.lit(1)).alias("area_km2"), F.countDistinct("pcn_code").alias("n_networks")).select(
        F.col("label.grid_x").alias("first_x"), F.col("label.grid_y").alias("first_y"), "supplier", "area_km2", "n_networks"
    )
