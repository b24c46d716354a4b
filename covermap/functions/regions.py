"""Areas of regions bounded by straight edges, exact but for rounding.

A region is a set of polygons, each a set of rings: a point lies inside a polygon when a line
from it crosses the rings an odd number of times, and inside the region when inside any
polygon. Regions are cut into horizontal slabs at every corner and every crossing of edges.
Within a slab no edges cross, so a region's part of it consists of trapezoids, whose area is
the slab's height times their width at half height.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Most numbers that one step holds at once.
CELLS = 2_000_000


@dataclass(frozen=True)
class Box:
    """A rectangle along the axes."""

    left: float
    low: float
    right: float
    high: float

    def shared(self, other: Box) -> Box:
        return Box(max(self.left, other.left), max(self.low, other.low), min(self.right, other.right), min(self.high, other.high))


@dataclass(frozen=True)
class Region:
    """Edges from (x0, y0) to (x1, y1) with the number of the polygon they belong to."""

    part: np.ndarray
    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray

    @classmethod
    def of_rings(cls, part: np.ndarray, ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> Region:
        """The region of positions in order, each with its polygon and ring; open rings are closed."""
        starts = np.ones(len(x), dtype=bool)
        starts[1:] = (part[1:] != part[:-1]) | (ring[1:] != ring[:-1])
        first = np.flatnonzero(starts)
        following = np.arange(1, len(x) + 1)
        following[np.append(first[1:], len(x)) - 1] = first
        return cls(part, x, y, x[following], y[following])

    def box(self) -> Box:
        return Box(self.x0.min(), self.y0.min(), self.x0.max(), self.y0.max())

    def at(self, chosen: np.ndarray) -> Region:
        return Region(self.part[chosen], self.x0[chosen], self.y0[chosen], self.x1[chosen], self.y1[chosen])


def _crossings(edges: Region, box: Box) -> np.ndarray:
    """Heights at which edges that reach into the box cross each other."""
    near = (np.minimum(edges.x0, edges.x1) <= box.right) & (np.maximum(edges.x0, edges.x1) >= box.left)
    e = edges.at(near)
    dx, dy = e.x1 - e.x0, e.y1 - e.y0
    found = [np.empty(0)]
    step = max(1, CELLS // max(1, len(dx)))
    for k in range(0, len(dx), step):
        some = slice(k, k + step)
        turn = dx[some, None] * dy - dy[some, None] * dx
        from_x, from_y = e.x0 - e.x0[some, None], e.y0 - e.y0[some, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            along = (from_x * dy - from_y * dx) / turn
            along_other = (from_x * dy[some, None] - from_y * dx[some, None]) / turn
        row, column = np.nonzero((along > 0) & (along < 1) & (along_other > 0) & (along_other < 1))
        found.append(e.y0[some][row] + along[row, column] * dy[some][row])
    return np.concatenate(found)


def shared_area(regions: list[Region], frame: Box) -> float:
    """The area inside all regions and the frame."""
    box = frame
    for region in regions:
        if not len(region.x0):
            return 0.0
        box = box.shared(region.box())
    if box.left >= box.right or box.low >= box.high:
        return 0.0
    own = [r.at((r.y0 != r.y1) & (np.minimum(r.y0, r.y1) < box.high) & (np.maximum(r.y0, r.y1) > box.low)) for r in regions]
    owner = np.repeat(np.arange(len(own)), [len(r.x0) for r in own])
    edges = Region(*(np.concatenate([getattr(r, name) for r in own]) for name in ("part", "x0", "y0", "x1", "y1")))
    slope = (edges.x1 - edges.x0) / (edges.y1 - edges.y0)
    with np.errstate(divide="ignore", invalid="ignore"):
        sides = [edges.y0 + (x - edges.x0) / slope for x in (box.left, box.right)]
    heights = np.concatenate([edges.y0, edges.y1, *sides, _crossings(edges, box), [box.low, box.high]])
    heights = np.unique(heights[(heights >= box.low) & (heights <= box.high)])
    low, high = np.minimum(edges.y0, edges.y1), np.maximum(edges.y0, edges.y1)
    total = 0.0
    step = max(1, CELLS // max(1, len(low)))
    for k in range(0, len(heights) - 1, step):
        ends = heights[k : k + step + 1]
        middle = ((ends[:-1] + ends[1:]) / 2)[:, None]
        met = (low < middle) & (middle < high)
        at = np.where(met, np.clip(edges.x0 + (middle - edges.y0) * slope, box.left, box.right), box.right)
        order = np.argsort(at, axis=1)
        at, met = np.take_along_axis(at, order, axis=1), np.take_along_axis(met, order, axis=1)
        inside = np.ones(at.shape, dtype=bool)
        for n, region in enumerate(own):
            within = np.zeros(at.shape, dtype=bool)
            for part in np.unique(region.part):
                ours = ((owner == n) & (edges.part == part))[order] & met
                within |= np.cumsum(ours, axis=1) % 2 == 1
            inside &= within
        total += float((np.diff(at, axis=1) * inside[:, :-1]).sum(axis=1) @ np.diff(ends))
    return total


@dataclass(frozen=True)
class Borders:
    """The lines at which a region begins (sign 1) or ends (sign -1) for one who walks along x.

    Lines go from (x, low) up to ``high`` and are sorted by ``low``; ``slope`` is x per y. At
    every height the signs add up to 0.
    """

    low: np.ndarray
    high: np.ndarray
    x: np.ndarray
    slope: np.ndarray
    sign: np.ndarray

    def at(self, chosen: np.ndarray) -> Borders:
        return Borders(self.low[chosen], self.high[chosen], self.x[chosen], self.slope[chosen], self.sign[chosen])

    def area(self) -> float:
        height = self.high - self.low
        return float(-(self.sign * height * (self.x + self.slope * height / 2)).sum())


def borders(region: Region, frame: Box) -> Borders:
    """The borders of the region's part within the frame."""
    none = np.empty(0)
    if not len(region.x0):
        return Borders(none, none, none, none, none)
    box = frame.shared(region.box())
    e = region.at((region.y0 != region.y1) & (np.minimum(region.y0, region.y1) < box.high) & (np.maximum(region.y0, region.y1) > box.low))
    if box.left >= box.right or box.low >= box.high or not len(e.x0):
        return Borders(none, none, none, none, none)
    slope = (e.x1 - e.x0) / (e.y1 - e.y0)
    with np.errstate(divide="ignore", invalid="ignore"):
        sides = [e.y0 + (x - e.x0) / slope for x in (frame.left, frame.right)]
    heights = np.concatenate([e.y0, e.y1, *sides, _crossings(e, box), [box.low, box.high]])
    heights = np.unique(heights[(heights >= box.low) & (heights <= box.high)])
    low, high = np.minimum(e.y0, e.y1), np.maximum(e.y0, e.y1)
    # Every edge in every slab that it passes through, slab by slab and from left to right.
    first, last = np.searchsorted(heights, np.maximum(low, box.low)), np.searchsorted(heights, np.minimum(high, box.high))
    edge, slab = _ranges(first, last)
    middle = (heights[slab] + heights[slab + 1]) / 2
    order = np.lexsort((e.x0[edge] + (middle - e.y0[edge]) * slope[edge], slab))
    edge, slab = edge[order], slab[order]
    starts = np.flatnonzero(np.diff(slab, prepend=-1))
    count = np.zeros(len(edge), dtype=int)
    for part in np.unique(e.part):
        passed = np.cumsum(e.part[edge] == part)
        before = np.concatenate([[0], passed])[starts]
        count += (passed - np.repeat(before, np.diff(starts, append=len(edge)))) % 2
    inside = count > 0
    was_inside = np.concatenate([[False], inside[:-1]])
    was_inside[starts] = False
    sign = inside.astype(int) - was_inside
    # An edge's neighbouring slabs with the same sign make one line.
    order = np.lexsort((slab, edge))
    edge, slab, sign = edge[order], slab[order], sign[order]
    new = np.ones(len(edge), dtype=bool)
    crosses = (np.minimum(e.x0, e.x1) < frame.left) | (np.maximum(e.x0, e.x1) > frame.right)
    new[1:] = (edge[1:] != edge[:-1]) | (sign[1:] != sign[:-1]) | crosses[edge[1:]]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(edge)) - 1
    edge, sign, low, high = edge[begin], sign[begin], heights[slab[begin]], heights[slab[end] + 1]
    x, above = (np.clip(e.x0[edge] + (y - e.y0[edge]) * slope[edge], frame.left, frame.right) for y in (low, high))
    found = Borders(low, high, x, (above - x) / (high - low), sign.astype(float))
    kept = np.flatnonzero(sign)
    return found.at(kept[np.argsort(low[kept], kind="stable")])


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``first`` up to but not including ``last``, with the index of its range."""
    n = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(n) - n - first, n)


def shared_areas(one: Borders, others: Borders, owner: np.ndarray, n: int) -> np.ndarray:
    """The area that a region shares with each of ``n`` others, whose borders are sorted by ``low`` together.

    Two regions share, at a height, minus half the sum of |distance| * sign * sign over all
    pairs of their borders there, as the signs of each add up to 0. A distance is linear between
    two heights, so its integral is exact. ``owner`` says whose border each one is.
    """
    total = np.zeros(n)
    met = _ranges(np.searchsorted(others.low, one.low, "left"), np.searchsorted(others.low, one.high, "left"))
    met_later = _ranges(np.searchsorted(one.low, others.low, "right"), np.searchsorted(one.low, others.high, "left"))
    for lower, upper, (i, j), whose in ((one, others, met, owner[met[1]]), (others, one, met_later, owner[met_later[0]])):
        start, slope = upper.low[j], lower.slope[i]
        height = np.minimum(lower.high[i], upper.high[j]) - start
        at_start = lower.x[i] + (start - lower.low[i]) * slope - upper.x[j]
        at_end = at_start + (slope - upper.slope[j]) * height
        apart = np.abs(at_start) + np.abs(at_end)
        # Lines that cross: two triangles instead of a trapezoid.
        crossed = np.flatnonzero(at_start * at_end < 0)
        apart[crossed] = (at_start[crossed] ** 2 + at_end[crossed] ** 2) / apart[crossed]
        total -= np.bincount(whose, apart * height * lower.sign[i] * upper.sign[j], n) / 4
    return total


def covered_cells(region: Region, size: float, frame: Box) -> np.ndarray:
    """Columns and rows, counted from the frame's corner, of the square cells whose centre lies in the region."""
    box = region.box().shared(frame)
    first, last = (np.floor((np.array(side) - (frame.left, frame.low)) / size).astype(int) for side in ((box.left, box.low), (box.right, box.high)))
    columns = np.arange(max(first[0], 0), min(last[0], int((frame.right - frame.left) / size) - 1) + 1)
    found = [np.empty((0, 2), dtype=int)]
    for row in range(max(first[1], 0), min(last[1], int((frame.high - frame.low) / size) - 1) + 1):
        middle = frame.low + (row + 0.5) * size
        met = region.at((region.y0 <= middle) != (region.y1 <= middle))
        crossed = met.x0 + (middle - met.y0) / (met.y1 - met.y0) * (met.x1 - met.x0)
        inside = np.zeros(len(columns), dtype=bool)
        for part in np.unique(met.part):
            inside |= np.searchsorted(np.sort(crossed[met.part == part]), frame.left + (columns + 0.5) * size) % 2 == 1
        found.append(np.stack([columns[inside], np.full(inside.sum(), row)], axis=1))
    return np.concatenate(found)
