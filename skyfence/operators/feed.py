"""The landed cell feed: pages -> features -> accepted features -> airport slots.

A feed is a set of page fetches `(page_offset, fetched_at, http_status, body)`.
Only the latest fetch of each offset counts.  The feed ends at the first page
(least offset) whose body is not JSON or has no non-empty `features` array; an
error document counts as such a page, a short page does not.  A feature is bad
when its properties or integer OBJECTID is missing, its CEILING is present but
not an integer, or its geometry is missing or malformed.  One bad feature
rejects its page and every later page (the fetcher's transaction per page,
restated as a data-quality gate); earlier pages stay accepted.

Pages are few (one per 2,000 features), so the page summary is a small
aggregate; its two thresholds reach the features through a one-row broadcast.
Features keep `(page_offset, pos)`, the feed order, because Spark rows have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfence.session import checkpoint_dir
from skyfence.functions.geojson import with_geometry

PAGE_SIZE = 2000
SLOTS = 5
_MAX_OFFSET = 9223372036854775807

_INT_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUM_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def prop(v: str, name: str):
    """The variant member `name` of variant column `v` (NULL when absent)."""
    return F.expr(f"try_variant_get(`{v}`, '$.{name}', 'variant')")


def is_int_variant(c):
    return F.schema_of_variant(c).rlike(_INT_TYPE)


def is_number_variant(c):
    return F.schema_of_variant(c).rlike(_NUM_TYPE)


def is_string_variant(c):
    return F.schema_of_variant(c) == F.lit("STRING")


def scan_pages(pages: DataFrame, offset: int | None = None, max_offset: int | None = None) -> DataFrame:
    """Page fetches with `offset <= page_offset < max_offset` (both optional).

    As the fetcher's (offset, max) parameters, `max_offset` bounds the page
    start, not the rows: (0, 1) keeps the whole page at offset 0.  The filter
    is on a plain column, so it reaches the Parquet scan.
    """
    out = pages
    if offset is not None:
        out = out.where(F.col("page_offset") >= F.lit(offset))
    if max_offset is not None:
        out = out.where(F.col("page_offset") < F.lit(max_offset))
    return out


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per page_offset: its latest fetch, plus `fetches` (rows with that offset)."""
    return pages.groupBy("page_offset").agg(
        F.max_by(F.struct("fetched_at", "http_status", "body"), "fetched_at").alias("__l"),
        F.count(F.lit(1)).alias("fetches"),
    ).select("page_offset", "__l.fetched_at", "__l.http_status", "__l.body", "fetches")


def feature_texts(body):
    """array<string> of the raw feature objects, NULL when the body is not a feature page.

    Read as the only element of an array, so that a body with anything after its document is no JSON.
    """
    pages = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<features:array<string>>>")
    return F.when(F.size(pages) == 1, pages[0]["features"])


def feature_count(body):
    f = feature_texts(body)
    return F.coalesce(F.size(f), F.lit(0)).cast("int")


def _with_feature_fields(feats: DataFrame) -> DataFrame:
    """Parse feature text into properties (variant), geometry text, ids, checks and geometry."""
    parsed = F.from_json(F.col("feature"), "struct<properties:variant,geometry:string>")
    out = feats.withColumn("__f", parsed)
    out = out.withColumn("props", F.col("__f.properties")).withColumn("geometry", F.col("__f.geometry")).drop("__f")
    out = out.withColumn("__oid", prop("props", "OBJECTID")).withColumn("__ceil", prop("props", "CEILING"))
    has_props = F.col("props").isNotNull() & F.schema_of_variant(F.col("props")).startswith("OBJECT")
    out = out.withColumn("has_props", F.coalesce(has_props, F.lit(False)))
    out = out.withColumn(
        "object_id",
        F.when(F.col("has_props") & is_int_variant(F.col("__oid")), F.expr("try_variant_get(__oid, '$', 'bigint')")),
    )
    ceiling_ok = F.col("__ceil").isNull() | (F.schema_of_variant(F.col("__ceil")) == "VOID") | (
        is_int_variant(F.col("__ceil")) & F.expr("try_variant_get(__ceil, '$', 'int')").isNotNull()
    )
    out = out.withColumn("ceiling_ok", F.coalesce(ceiling_ok, F.lit(False)))
    out = out.withColumn("max_height", F.expr("try_variant_get(__ceil, '$', 'int')"))
    out = out.withColumn("unit", F.expr("CASE WHEN schema_of_variant(try_variant_get(props, '$.UNIT', 'variant')) = 'STRING' "
                                        "THEN try_variant_get(props, '$.UNIT', 'string') END"))
    out = with_geometry(out, "geometry", "geom")
    out = out.withColumn(
        "reason",
        F.when(~F.col("has_props"), F.lit("no_properties"))
        .when(F.col("object_id").isNull(), F.lit("bad_object_id"))
        .when(~F.col("ceiling_ok"), F.lit("bad_ceiling"))
        .when(F.col("geom").isNull(), F.lit("bad_geometry")),
    )
    return out.drop("__oid", "__ceil", "ceiling_ok")


def explode_all_features(latest: DataFrame) -> DataFrame:
    """One row per feature of every latest page, with parsed fields and `reason` (NULL when good)."""
    feats = latest.select("page_offset", F.posexplode(feature_texts(F.col("body"))).alias("pos", "feature"))
    feats = feats.withColumn("pos", F.col("pos").cast("int"))
    return _with_feature_fields(feats)


def fetched_features(pages: DataFrame) -> DataFrame:
    """Features of every good page fetch, superseded ones too: page_offset, fetched_at, pos and the parsed fields.

    A fetch is good if it holds features and none of them is bad.
    """
    fetches = pages.dropDuplicates(["page_offset", "fetched_at"])
    feats = fetches.select("page_offset", "fetched_at", F.posexplode(feature_texts(F.col("body"))).alias("pos", "feature"))
    checkpoint_dir(pages.sparkSession)
    parsed = _with_feature_fields(feats).select("page_offset", "fetched_at", "pos", "object_id", "max_height", "unit", "reason").checkpoint()
    return parsed.join(parsed.where("reason IS NOT NULL").select("page_offset", "fetched_at").distinct(), ["page_offset", "fetched_at"], "left_anti")


def page_summary(latest: DataFrame, features: DataFrame) -> DataFrame:
    """Per latest page: features, bad_features and the least bad position."""
    counts = latest.select("page_offset", "fetched_at", "fetches", feature_count(F.col("body")).alias("features"))
    bad = features.where(F.col("reason").isNotNull()).groupBy("page_offset").agg(
        F.count(F.lit(1)).cast("int").alias("bad_features"), F.min("pos").alias("first_bad_pos")
    )
    return counts.join(bad, "page_offset", "left").fillna({"bad_features": 0})


def feed_thresholds(summary: DataFrame) -> DataFrame:
    """One row: end_offset (least page without features) and bad_offset (least page
    before the end holding a bad feature); NULL when there is none."""
    end = summary.agg(F.min(F.when(F.col("features") == 0, F.col("page_offset"))).alias("end_offset"))
    with_end = summary.crossJoin(F.broadcast(end))
    before_end = F.col("page_offset") < F.coalesce(F.col("end_offset"), F.lit(_MAX_OFFSET))
    return with_end.agg(
        F.first("end_offset").alias("end_offset"),
        F.min(F.when(before_end & (F.col("bad_features") > 0), F.col("page_offset"))).alias("bad_offset"),
    )


class Feed:
    """The parsed feed with its gate applied.

    The pages are read and their features parsed once, into the checkpoint folder;
    the frames below are lazy views of that.

    latest      one row per page_offset (latest fetch)
    features    every feature of every latest page, with `reason`
    summary     per page: fetches, features, bad_features, first_bad_pos
    thresholds  one row: end_offset, bad_offset
    kept        features of pages before the end of feed (bad ones included)
    accepted    features of accepted pages, in feed order (page_offset, pos)
    """

    def __init__(self, pages: DataFrame):
        checkpoint_dir(pages.sparkSession)
        self.latest = latest_pages(pages).checkpoint()
        self.features = explode_all_features(self.latest).checkpoint()
        self.summary = page_summary(self.latest, self.features)
        self.thresholds = feed_thresholds(self.summary)

    @classmethod
    def from_parsed(cls, summary: DataFrame, features: DataFrame) -> Feed:
        """A feed whose pages were parsed before: `summary` and `features` as above, one fetch for each page."""
        feed = cls.__new__(cls)
        feed.latest, feed.features, feed.summary = summary, features, summary
        feed.thresholds = feed_thresholds(summary)
        return feed

    def before_limit(self, df: DataFrame) -> DataFrame:
        """Rows of accepted pages: those before the end of the feed and before the first bad page."""
        t = self._with_thresholds(df)
        limit = F.least(F.coalesce(F.col("end_offset"), F.lit(_MAX_OFFSET)), F.coalesce(F.col("bad_offset"), F.lit(_MAX_OFFSET)))
        return t.where(F.col("page_offset") < limit).drop("end_offset", "bad_offset")

    def _with_thresholds(self, df: DataFrame) -> DataFrame:
        return df.crossJoin(F.broadcast(self.thresholds))

    @property
    def kept(self) -> DataFrame:
        t = self._with_thresholds(self.features)
        return t.where(F.col("page_offset") < F.coalesce(F.col("end_offset"), F.lit(_MAX_OFFSET))).drop("end_offset", "bad_offset")

    @property
    def accepted(self) -> DataFrame:
        return self.before_limit(self.features)

    def page_report(self, page_size: int = PAGE_SIZE) -> DataFrame:
        s = self._with_thresholds(self.summary)
        end = F.coalesce(F.col("end_offset"), F.lit(_MAX_OFFSET))
        bad = F.coalesce(F.col("bad_offset"), F.lit(_MAX_OFFSET))
        status = (
            F.when(F.col("page_offset") == F.col("end_offset"), F.lit("end"))
            .when(F.col("page_offset") > end, F.lit("after_end"))
            .when(F.col("page_offset") >= bad, F.lit("rejected"))
            .otherwise(F.lit("accepted"))
        )
        return s.select(
            "page_offset",
            F.col("fetches").cast("long").alias("fetches"),
            "features",
            F.col("bad_features").cast("int").alias("bad_features"),
            status.alias("status"),
            ((F.col("features") >= 1) & (F.col("features") < page_size)).alias("short"),
        )

    def gate(self) -> DataFrame:
        """Pages before the end of feed: accepted flag and first bad position."""
        s = self._with_thresholds(self.summary)
        s = s.where(F.col("page_offset") < F.coalesce(F.col("end_offset"), F.lit(_MAX_OFFSET)))
        return s.select(
            "page_offset",
            (F.col("page_offset") < F.coalesce(F.col("bad_offset"), F.lit(_MAX_OFFSET))).alias("accepted"),
            F.col("first_bad_pos").cast("int").alias("first_bad_pos"),
        )

    def cut(self) -> DataFrame:
        s = self._with_thresholds(self.summary)
        return s.where(F.col("page_offset") < F.coalesce(F.col("end_offset"), F.lit(_MAX_OFFSET))).select("page_offset", "features")

    def rejected_features(self) -> DataFrame:
        """Bad features of pages before the end of feed, with the first reason."""
        return self.kept.where(F.col("reason").isNotNull()).select("page_offset", "pos", "object_id", "reason", "feature")


def unpivot_slots(features: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Five rows per feature (slot 1..5): faa_id, icao, name as JSON strings and the raw LAANC JSON text."""
    def text(member: str):
        return F.expr(
            f"CASE WHEN schema_of_variant(try_variant_get(props, '$.{member}', 'variant')) = 'STRING' "
            f"THEN try_variant_get(props, '$.{member}', 'string') END"
        )

    structs = [
        F.struct(
            F.lit(n).alias("slot"),
            text(f"APT{n}_FAAID").alias("faa_id"),
            text(f"APT{n}_ICAO").alias("icao"),
            text(f"APT{n}_NAME").alias("name"),
            prop("props", f"APT{n}_LAANC").alias("laanc_v"),
        )
        for n in range(1, slots + 1)
    ]
    out = features.select("page_offset", "pos", "object_id", F.inline(F.array(*structs)))
    return out.withColumn("laanc_raw", F.to_json(F.col("laanc_v")))


def laanc_flag(v) -> object:
    """True only for the JSON number 1 (1.0 too); strings, booleans, null and missing give false."""
    one = is_number_variant(v) & (F.expr("try_variant_get(laanc_v, '$', 'double')") == F.lit(1.0))
    return F.coalesce(one, F.lit(False))


def filled_slots(slots: DataFrame) -> DataFrame:
    """Slots whose APTn_FAAID is a non-empty JSON string (" " and "0" included)."""
    out = slots.where(F.col("faa_id").isNotNull() & (F.col("faa_id") != ""))
    return out.withColumn("laanc", laanc_flag(F.col("laanc_v")))
