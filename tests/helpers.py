import math

from trafficgeo.schemas import EMISSION_SCHEMA, LANE_SCHEMA


def norm(v, digits=6):
    """Comparable form of a value: floats rounded, structs and lists as tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows, digits=6):
    return sorted((norm(tuple(r), digits) for r in rows), key=repr)


def emission_rows(spark, rows):
    """Emission samples from partial dicts; missing columns are null."""
    full = [tuple(r.get(f.name) for f in EMISSION_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, EMISSION_SCHEMA)


def lane_rows(spark, rows):
    full = [tuple(r.get(f.name) for f in LANE_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, LANE_SCHEMA)


def sample(lane, vid, pos, x, y, co=0.0, co2=0.0, hc=0.0, nox=0.0, pmx=0.0, t=0.0):
    co, co2, hc, nox, pmx = (float(v) for v in (co, co2, hc, nox, pmx))
    return {"timestep_time": t, "vehicle_CO": co, "vehicle_CO2": co2, "vehicle_HC": hc, "vehicle_NOx": nox,
            "vehicle_PMx": pmx, "vehicle_eclass": "e", "vehicle_type": "car", "vehicle_id": vid, "lane_id": lane,
            "vehicle_pos": pos, "vehicle_x": x, "vehicle_y": y}
