"""Boundary edges joined into ordered rings and written as one geometry with holes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RINGS = "relation_id long, polygons int, holes int, outline_wkt string"


def closed_rings(starts: list[int], ends: list[int]) -> list[list[int]]:
    """Edges between nodes, each used once, as simple rings of nodes without the first one repeated.

    Every node must end an even number of edges. Where rings share a node, each passes it once.
    """
    meeting: dict[int, list[int]] = {}
    for k, (a, b) in enumerate(zip(starts, ends, strict=True)):
        meeting.setdefault(a, []).append(k)
        meeting.setdefault(b, []).append(k)
    used, rings = [False] * len(starts), []
    for first in range(len(starts)):
        if used[first]:
            continue
        walk, place = [starts[first]], {starts[first]: 0}
        while True:
            here = meeting[walk[-1]]
            while here and used[here[-1]]:
                here.pop()
            if not here:
                break
            k = here.pop()
            used[k] = True
            node = ends[k] if starts[k] == walk[-1] else starts[k]
            if node in place:
                at = place[node]
                rings.append(walk[at:])
                for passed in walk[at + 1 :]:
                    del place[passed]
                del walk[at + 1 :]
            else:
                place[node] = len(walk)
                walk.append(node)
    return [r for r in rings if len(r) > 2]


def _inside(px: float, py: float, ring: np.ndarray) -> bool:
    ax, ay = ring.T
    bx, by = np.roll(ax, -1), np.roll(ay, -1)
    level = (ay > py) != (by > py)
    cross = ax[level] + (py - ay[level]) * (bx[level] - ax[level]) / (by[level] - ay[level])
    return bool((cross > px).sum() % 2)


def _around(rings: list[list[int]], shapes: list[np.ndarray]) -> list[list[int]]:
    """For each ring, the others that hold it."""
    boxes = [(*s.min(axis=0), *s.max(axis=0)) for s in shapes]
    nodes = [set(r) for r in rings]
    found = []
    for i, shape in enumerate(shapes):
        own = []
        for j, box in enumerate(boxes):
            if i == j or boxes[i][0] < box[0] or boxes[i][1] < box[1] or boxes[i][2] > box[2] or boxes[i][3] > box[3]:
                continue
            # a node of the other ring lies on it, so a free node tells, or else the middle of an edge
            free = next((k for k, node in enumerate(rings[i]) if node not in nodes[j]), None)
            if _inside(*(shape[free] if free is not None else (shape[0] + shape[1]) / 2), shapes[j]):
                own.append(j)
        found.append(own)
    return found


def _text(shape: np.ndarray) -> str:
    corners = [f"{np.format_float_positional(x, trim='-')} {np.format_float_positional(y, trim='-')}" for x, y in [*shape, shape[0]]]
    return f"({', '.join(corners)})"


def outline(edges: pd.DataFrame) -> pd.DataFrame:
    """The outline of one relation from its edges ``n1, x1, y1, n2, x2, y2``."""
    low, high = edges[["n1", "n2"]].min(axis=1), edges[["n1", "n2"]].max(axis=1)
    # an edge that occurs twice bounds nothing
    odd = edges.assign(low=low, high=high)[low != high]
    odd = odd[odd.groupby(["low", "high"])["low"].transform("size") % 2 == 1].drop_duplicates(["low", "high"])
    places = {n: (x, y) for a in "12" for n, x, y in edges[[f"n{a}", f"x{a}", f"y{a}"]].itertuples(index=False)}
    rings = closed_rings(odd["n1"].tolist(), odd["n2"].tolist())
    shapes = [np.array([places[n] for n in r]) for r in rings]
    around = _around(rings, shapes)
    areas = [abs(np.sum(s[:, 0] * np.roll(s[:, 1], -1) - np.roll(s[:, 0], -1) * s[:, 1])) for s in shapes]
    polygons = {i: [i] for i in range(len(rings)) if len(around[i]) % 2 == 0}
    for i in range(len(rings)):
        if i not in polygons:
            outer = [j for j in around[i] if j in polygons]
            polygons[min(outer or polygons, key=lambda j: areas[j])].append(i)
    texts = [f"({', '.join(_text(shapes[k]) for k in own)})" for own in polygons.values()]
    return pd.DataFrame({"relation_id": edges["relation_id"].iloc[:1], "polygons": len(polygons), "holes": len(rings) - len(polygons),
                         "outline_wkt": f"MULTIPOLYGON ({', '.join(texts)})" if texts else "MULTIPOLYGON EMPTY"})


def outlines(edges: DataFrame) -> DataFrame:
    """``relation_id, polygons, holes, outline_wkt`` for each relation's closed boundary edges.

    A ring inside an even number of other rings bounds a polygon, any other is a hole of the smallest polygon around
    it. Coordinates read back to the stored numbers. A task joins the rings of one relation, whose text it returns.
    """
    return edges.select("relation_id", "n1", "x1", "y1", "n2", "x2", "y2").groupBy("relation_id").applyInPandas(outline, RINGS)
