"""GeoJSON text <-> geometry struct columns, built from Spark SQL functions only.

A geometry column has the type GEOM:

    struct<kind: string, srid: int,
           xmin: double, ymin: double, xmax: double, ymax: double,
           parts: array<struct<dim: int, rings: array<array<struct<x: double, y: double>>>>>>

`x` is longitude.  A point part (dim 0) has one one-vertex ring, a line part
(dim 1) one open ring, a polygon part (dim 2) its closed shell followed by its
holes.  Multi-geometries have several parts.

Parsing reads the `coordinates` member as raw JSON text and parses it again at
the depth its `type` implies, so one column can hold every kind.  A geometry
that is not well formed (wrong depth, a position that is not two finite
numbers, a polygon ring that is open or shorter than four positions) parses to
NULL.  GeometryCollection is not supported and parses to NULL as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEOM_DDL = (
    "struct<kind:string,srid:int,xmin:double,ymin:double,xmax:double,ymax:double,"
    "parts:array<struct<dim:int,rings:array<array<struct<x:double,y:double>>>>>>"
)

_DEPTH_TYPE = {
    1: "array<double>",
    2: "array<array<double>>",
    3: "array<array<array<double>>>",
    4: "array<array<array<array<double>>>>",
}

# GeoJSON geometry types and the depth of their `coordinates` arrays.
KIND_DEPTH = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}

KIND_DIM = {
    "Point": 0,
    "MultiPoint": 0,
    "LineString": 1,
    "MultiLineString": 1,
    "Polygon": 2,
    "MultiPolygon": 2,
}


def _finite(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) < double('Infinity'))"


def _raw_parts_sql(kind: str, coords: str) -> str:
    """parts -> rings -> positions -> [x, y] as nested double arrays."""
    p = {d: f"from_json({coords}, '{t}')" for d, t in _DEPTH_TYPE.items()}
    t4 = _DEPTH_TYPE[4]
    return (
        f"CASE {kind} "
        f"WHEN 'Point' THEN CAST(array(array(array({p[1]}))) AS {t4}) "
        f"WHEN 'MultiPoint' THEN CAST(transform({p[2]}, q -> array(array(q))) AS {t4}) "
        f"WHEN 'LineString' THEN CAST(array(array({p[2]})) AS {t4}) "
        f"WHEN 'MultiLineString' THEN CAST(transform({p[3]}, l -> array(l)) AS {t4}) "
        f"WHEN 'Polygon' THEN CAST(array({p[3]}) AS {t4}) "
        f"WHEN 'MultiPolygon' THEN CAST({p[4]} AS {t4}) END"
    )


def _dim_sql(kind: str) -> str:
    return (
        f"CASE WHEN {kind} IN ('Point', 'MultiPoint') THEN 0 "
        f"WHEN {kind} IN ('LineString', 'MultiLineString') THEN 1 "
        f"WHEN {kind} IN ('Polygon', 'MultiPolygon') THEN 2 END"
    )


def _valid_sql(raw: str, dim: str) -> str:
    pos_ok = f"size(q) = 2 AND {_finite('q[0]')} AND {_finite('q[1]')}"
    ring_ok = (
        f"size(r) >= CASE {dim} WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 4 END "
        f"AND ({dim} < 2 OR r[0] = r[size(r) - 1]) "
        f"AND forall(r, q -> {pos_ok})"
    )
    return (
        f"({raw} IS NOT NULL AND size({raw}) > 0 AND "
        f"forall({raw}, p -> p IS NOT NULL AND size(p) > 0 AND forall(p, r -> r IS NOT NULL AND {ring_ok})))"
    )


def _geom_sql(kind: str, raw: str, dim: str, srid: int) -> str:
    pts = f"flatten(flatten({raw}))"
    parts = (
        f"transform({raw}, p -> named_struct('dim', {dim}, 'rings', "
        f"transform(p, r -> transform(r, q -> named_struct('x', q[0], 'y', q[1])))))"
    )
    return (
        f"named_struct('kind', {kind}, 'srid', {srid}, "
        f"'xmin', array_min(transform({pts}, q -> q[0])), 'ymin', array_min(transform({pts}, q -> q[1])), "
        f"'xmax', array_max(transform({pts}, q -> q[0])), 'ymax', array_max(transform({pts}, q -> q[1])), "
        f"'parts', {parts})"
    )


def with_geometry(df: DataFrame, text_col: str, out_col: str, srid: int = 4326, keep_status: bool = False) -> DataFrame:
    """Add `out_col` (GEOM, NULL when unusable) parsed from the GeoJSON text in `text_col`.

    With keep_status, also adds `<out_col>_status`: 'null' (no text or empty
    text), 'unparseable' (not a well-formed geometry of a supported kind) or
    'ok'.  The parse runs in three projections so that each JSON document is
    parsed once per row, and the geometry comes out of a one-element explode:
    filters stay above that, where they cannot repeat the parse.
    """
    j, kind, raw, dim = f"__{out_col}_j", f"__{out_col}_kind", f"__{out_col}_raw", f"__{out_col}_dim"
    staged = df.withColumn(j, F.expr(f"from_json(`{text_col}`, 'struct<type:string,coordinates:string>')"))
    staged = staged.withColumn(kind, F.col(f"{j}.type")).withColumn(
        raw, F.expr(_raw_parts_sql(f"`{kind}`", f"`{j}`.coordinates"))
    )
    staged = staged.withColumn(dim, F.expr(_dim_sql(f"`{kind}`")))
    valid = _valid_sql(f"`{raw}`", f"`{dim}`")
    parsed = F.expr(f"CASE WHEN {valid} THEN {_geom_sql(f'`{kind}`', f'`{raw}`', f'`{dim}`', srid)} END")
    out = staged.select(*[c for c in staged.columns if c != out_col], F.explode(F.array(parsed)).alias(out_col))
    if keep_status:
        out = out.withColumn(
            f"{out_col}_status",
            F.when(F.col(text_col).isNull() | (F.trim(F.col(text_col)) == ""), F.lit("null"))
            .when(F.col(out_col).isNull(), F.lit("unparseable"))
            .otherwise(F.lit("ok")),
        )
    return out.drop(j, kind, raw, dim)


def load_geometries(df: DataFrame, text_col: str, out_col: str = "geom", srid: int = 4326) -> DataFrame:
    """ST_GeomFromGeoJSON + ST_SetSRID over a whole table."""
    return with_geometry(df, text_col, out_col, srid=srid)


def set_srid(geom: Column, srid: int) -> Column:
    """Label coordinates with a coordinate system id, without reprojecting."""
    return geom.withField("srid", F.lit(srid))


def make_point(lon: Column, lat: Column, srid: int = 4326) -> Column:
    """A GEOM point from longitude and latitude columns (longitude first, as in GeoJSON)."""
    pos = F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y"))
    part = F.struct(F.lit(0).alias("dim"), F.array(F.array(pos)).alias("rings"))
    return F.struct(
        F.lit("Point").alias("kind"),
        F.lit(srid).alias("srid"),
        lon.cast("double").alias("xmin"),
        lat.cast("double").alias("ymin"),
        lon.cast("double").alias("xmax"),
        lat.cast("double").alias("ymax"),
        F.array(part).alias("parts"),
    )


def to_geojson_sql(g: str) -> str:
    """SQL text of the GeoJSON geometry object (as JSON text) of GEOM expression `g`."""
    xy = "q -> array(q.x, q.y)"
    return (
        f"CASE {g}.kind "
        f"WHEN 'Point' THEN to_json(named_struct('type', 'Point', 'coordinates', "
        f"array({g}.parts[0].rings[0][0].x, {g}.parts[0].rings[0][0].y))) "
        f"WHEN 'MultiPoint' THEN to_json(named_struct('type', 'MultiPoint', 'coordinates', "
        f"transform({g}.parts, p -> array(p.rings[0][0].x, p.rings[0][0].y)))) "
        f"WHEN 'LineString' THEN to_json(named_struct('type', 'LineString', 'coordinates', "
        f"transform({g}.parts[0].rings[0], {xy}))) "
        f"WHEN 'MultiLineString' THEN to_json(named_struct('type', 'MultiLineString', 'coordinates', "
        f"transform({g}.parts, p -> transform(p.rings[0], {xy})))) "
        f"WHEN 'Polygon' THEN to_json(named_struct('type', 'Polygon', 'coordinates', "
        f"transform({g}.parts[0].rings, r -> transform(r, {xy})))) "
        f"WHEN 'MultiPolygon' THEN to_json(named_struct('type', 'MultiPolygon', 'coordinates', "
        f"transform({g}.parts, p -> transform(p.rings, r -> transform(r, {xy}))))) END"
    )


def to_geojson(geom_col: str) -> Column:
    """Serialise a GEOM column to GeoJSON geometry text."""
    return F.expr(to_geojson_sql(f"`{geom_col}`"))


def vertex_count(geom_col: str) -> Column:
    """Number of positions, closing positions included."""
    return F.expr(f"aggregate(`{geom_col}`.parts, 0, (a, p) -> a + aggregate(p.rings, 0, (b, r) -> b + size(r)))")


def area_parts(geom_col: str) -> Column:
    """Number of polygon parts (dim 2)."""
    return F.expr(f"size(filter(`{geom_col}`.parts, p -> p.dim = 2))")


def is_area(geom_col: str) -> Column:
    """True for Polygon and MultiPolygon geometries."""
    return F.col(geom_col)["kind"].isin("Polygon", "MultiPolygon")


def planar_area_sql(g: str) -> str:
    """Even-odd planar area in square degrees: |shell| minus |holes| per polygon part."""
    ring_area = (
        "abs(aggregate(sequence(0, size(r) - 2), cast(0 as double), "
        "(s, i) -> s + r[i].x * r[i + 1].y - r[i + 1].x * r[i].y)) / 2"
    )
    return (
        f"aggregate(filter({g}.parts, p -> p.dim = 2), cast(0 as double), (acc, p) -> acc + "
        f"aggregate(sequence(0, size(p.rings) - 1), cast(0 as double), (s, k) -> s + "
        f"(CASE WHEN k = 0 THEN 1 ELSE -1 END) * (transform(array(p.rings[k]), r -> {ring_area}))[0]))"
    )
