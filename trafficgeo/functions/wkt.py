"""Well-known text (WKT) for points, lines and polygons, as column expressions.

Numbers are written in plain decimal notation with the fewest digits that read back to the
same double: no exponent, no trailing zeros and no trailing point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficgeo.functions.geometry import col_

_SCI_NUMBER = r"^(-?)([0-9]+)\.?([0-9]*)(?:[Ee]\+?(-?[0-9]+))?$"
_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"^\s*({_NUM})\s+({_NUM})\s*$"
_WKT = r"^\s*(?i:(POINT|LINESTRING))\s*\(([^()]*)\)\s*$"
_POLYGON = r"(?is)^\s*POLYGON\s*\(\s*\((.*)\)\s*\)\s*$"
_TMP = "__num_"


def _strip_fraction(s: Column) -> Column:
    """Remove trailing zeros of a fraction, then a trailing point."""
    no_zeros = F.when(F.instr(s, ".") > 0, F.regexp_replace(s, "0+$", "")).otherwise(s)
    return F.regexp_replace(no_zeros, r"\.$", "")


def _place_point(digits: Column, pos: Column) -> Column:
    """Digits with the decimal point after the first ``pos`` of them, filled up with zeros."""
    n = F.length(digits)
    body = (
        F.when(pos <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -pos), digits))
        .when(pos >= n, F.concat(digits, F.repeat(F.lit("0"), pos - n)))
        .otherwise(F.concat(F.substring(digits, F.lit(1), pos), F.lit("."), F.substring(digits, pos + 1, n)))
    )
    return F.regexp_replace(body, r"^0+(?=[0-9])", "")


def _with_plain(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Scientific or plain number text (``1.5``, ``1.0E7``, ``8.5e+18``) to plain decimal text."""
    t = _TMP + dst
    s = F.col(src)
    df = df.withColumns({
        t + "sign": F.regexp_extract(s, _SCI_NUMBER, 1),
        t + "ip": F.regexp_extract(s, _SCI_NUMBER, 2),
        t + "fp": F.regexp_extract(s, _SCI_NUMBER, 3),
        t + "ex": F.regexp_extract(s, _SCI_NUMBER, 4),
    })
    ip, fp, ex = F.col(t + "ip"), F.col(t + "fp"), F.col(t + "ex")
    df = df.withColumns({
        t + "digits": F.concat(ip, fp),
        t + "pos": F.length(ip) + F.when(ex == "", F.lit(0)).otherwise(ex.cast("int")),
    })
    digits, pos = F.col(t + "digits"), F.col(t + "pos")
    df = df.withColumn(t + "body", _place_point(digits, pos))
    out = F.concat(F.col(t + "sign"), _strip_fraction(F.col(t + "body")))
    df = df.withColumn(dst, F.when(F.col(src).isNull(), F.lit(None).cast("string"))
                       .when(out == "-0", F.lit("0")).otherwise(out))
    return df.drop(*[t + c for c in ("sign", "ip", "fp", "ex", "digits", "pos", "body")])


def _significant(text: Column) -> Column:
    """How many significant digits a plain number text has."""
    return F.length(F.regexp_replace(F.regexp_replace(text, r"[-.]", ""), "^0+|0+$", ""))


def with_number_text(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the shortest round-trip plain decimal text of double column ``src``.

    Java 17 sometimes prints 17 significant digits where 16 suffice, so a 16-digit rounding is
    kept when it reads back to the same double.
    """
    t = _TMP + dst
    x = F.col(src).cast("double")
    df = df.withColumns({t + "a": x.cast("string"), t + "b": F.format_string("%.15e", x)})
    df = _with_plain(df, t + "a", t + "pa")
    df = _with_plain(df, t + "b", t + "pb")
    pa = F.col(t + "pa")
    shorter_ok = (_significant(pa) >= 17) & F.coalesce(F.col(t + "b").try_cast("double") == x, F.lit(False))
    df = df.withColumn(dst, F.when(~F.isnan(x) & shorter_ok, F.col(t + "pb")).otherwise(pa))
    return df.drop(t + "a", t + "b", t + "pa", t + "pb")


def with_point_wkt(df: DataFrame, x: str, y: str, dst: str) -> DataFrame:
    """Add ``dst`` = ``POINT (X Y)``; null when either coordinate is null."""
    t = _TMP + dst
    df = with_number_text(df, x, t + "x")
    df = with_number_text(df, y, t + "y")
    wkt = F.concat(F.lit("POINT ("), F.col(t + "x"), F.lit(" "), F.col(t + "y"), F.lit(")"))
    return df.withColumn(dst, F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), wkt)).drop(t + "x", t + "y")


def _bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def number_text(x: Column) -> Column:
    """The text that :func:`with_number_text` gives, as one expression, for numbers inside arrays."""
    def plain(text: Column) -> Column:
        sign, whole, fraction, exponent = (F.regexp_extract(text, _SCI_NUMBER, i) for i in range(1, 5))
        shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.cast("int"))
        parts = F.struct(sign.alias("sign"), F.concat(whole, fraction).alias("digits"), (F.length(whole) + shift).alias("pos"))
        out = _bind(parts, lambda p: F.concat(p["sign"], _strip_fraction(_place_point(p["digits"], p["pos"]))))
        return F.regexp_replace(out, "^-0$", "0")

    text = x.cast("string")
    # most coordinates are already written in full with at most 16 digits
    simple = ~text.contains("E") & (F.length(text) <= 17)
    texts = F.struct(plain(text).alias("a"), plain(F.format_string("%.15e", x)).alias("b"))
    shorter = _bind(texts, lambda t: F.when((_significant(t["a"]) >= 17) & (t["b"].try_cast("double") == x), t["b"])
                    .otherwise(t["a"]))
    return F.when(x == 0, "0").when(simple, F.regexp_replace(text, r"\.0$", "")).when(x.isNotNull(), shorter)


def _vertices_text(path: Column) -> Column:
    pairs = F.transform(path, lambda p: F.concat(number_text(p["x"]), F.lit(" "), number_text(p["y"])))
    return F.concat(F.lit("("), F.array_join(pairs, ", "), F.lit(")"))


def line_wkt(path) -> Column:
    """``LINESTRING (x y, ...)`` of a path's vertices (``struct<x, y>``)."""
    return F.concat(F.lit("LINESTRING "), _vertices_text(col_(path)))


def polygon_wkt(rings) -> Column:
    """``POLYGON ((x y, ...), ...)`` of closed rings, the outer one first."""
    return F.concat(F.lit("POLYGON ("), F.array_join(F.transform(col_(rings), _vertices_text), ", "), F.lit(")"))


def _vertices(text: Column) -> Column:
    """Vertices of ``x y, x y, ...``, or null if one of them does not parse."""
    points = F.transform(F.split(text, ","), lambda p: F.struct(
        F.regexp_extract(p, _PAIR, 1).try_cast("double").alias("x"),
        F.regexp_extract(p, _PAIR, 2).try_cast("double").alias("y")))
    return _bind(points, lambda v: F.when(F.forall(v, lambda p: p["x"].isNotNull()), v))


def parse_wkt(text) -> tuple[Column, Column]:
    """(kind, vertices) of a ``POINT`` or ``LINESTRING`` text; both null when it does not parse.

    Case and white space around parentheses and commas do not matter; a point has one vertex.
    """
    text = col_(text)
    kind = F.upper(F.regexp_extract(text, _WKT, 1))
    verts = _bind(_vertices(F.regexp_extract(text, _WKT, 2)), lambda v: F.when((kind != "POINT") | (F.size(v) == 1), v))
    return F.when(verts.isNotNull(), kind), verts


def parse_polygon_wkt(text) -> Column:
    """The rings of a ``POLYGON`` text, the outer one first, each an array of ``struct<x, y>``.

    Null when the text does not parse. Case and white space do not matter.
    """
    rings = F.transform(F.split(F.regexp_extract(col_(text), _POLYGON, 1), r"\)\s*,\s*\("), _vertices)
    return _bind(rings, lambda r: F.when(F.forall(r, lambda ring: ring.isNotNull()), r))


def parse_delimited_points(text, sep: str = ",") -> Column:
    """Points from delimited coordinate text ``x1<sep>y1<sep>x2<sep>y2...``; null when a number
    does not parse or the count is odd."""
    import re
    nums = F.transform(F.split(F.trim(col_(text)), r"\s*" + re.escape(sep) + r"\s*"),
                       lambda s: s.try_cast("double"))
    n = F.size(nums)
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(n / 2 - 1, F.lit(0)).cast("int")),
                        lambda i: F.struct(F.get(nums, i * 2).alias("x"), F.get(nums, i * 2 + 1).alias("y")))
    ok = (n >= 2) & (n % 2 == 0) & F.forall(nums, lambda v: v.isNotNull())
    return F.when(ok, pairs)
