"""App log posts: decode, quarantine, route and type startups and action events.

A post is decoded once into a VARIANT; later field accesses navigate that
binary value inside the JVM, and no Python runs. Only the page and item ids of
actions are read from the text again, since a VARIANT does not keep how a number was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import columns as C
from shopstream.operators.frames import materialize

# JSON white space that may surround a posted object.
_JSON_SPACE = " \t\n\r"

STARTUP_FIELDS = ["os", "appid", "area", "ch", "vs"]
EVENT_FIELDS = ["os", "appid", "area"]
EVENT_ID_FIELDS = ["pgid", "npgid", "itemid"]

STARTUP_COLUMNS = ["post_id", "mid", "uid", "os", "appid", "area", "ch", "vs",
                   "log_type", "ts", "log_date", "log_hour"]
EVENT_COLUMNS = ["post_id", "mid", "uid", "os", "appid", "area", "log_type", "evid",
                 "pgid", "npgid", "itemid", "ts", "log_date", "log_hour"]


def _field(doc: Column, key: str, as_type: str = "string") -> Column:
    return F.try_variant_get(doc, f"$.{key}", as_type)


def decode_posts(posts: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``is_object``, ``log_type``, ``mid`` and ``reason``.

    ``reason`` is ``bad_json`` when the body is not one JSON object, ``no_mid``
    when ``mid`` is missing, null, not a string or blank, else null.
    """
    body = F.col("body")
    # The parser stops after the first value. Between brackets, with its own hash as an
    # end mark, a body of two objects, or with anything after the first, has another shape.
    mark = F.xxhash64(body)
    bracketed = F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = materialize(posts, "_all", F.try_parse_json(bracketed))
    whole = (F.try_variant_get("_all", "$[1]", "long").eqNullSafe(mark)
             & F.try_variant_get("_all", "$[2]", "variant").isNull()
             & F.trim(body, F.lit(_JSON_SPACE)).startswith("{"))
    parsed = materialize(parsed, "doc", F.when(whole, F.try_variant_get("_all", "$[0]", "variant")))
    doc = F.col("doc")
    is_object = doc.isNotNull()
    mid_is_text = F.schema_of_variant(F.try_variant_get(doc, "$.mid", "variant")) == F.lit("STRING")
    checks = F.struct(is_object.alias("is_object"), _field(doc, "type").alias("log_type"),
                      F.when(mid_is_text, C.strip_space(_field(doc, "mid"))).alias("mid"))
    checked = materialize(parsed, "_flags", checks)
    mid = F.col("_flags.mid")
    return checked.select(
        *posts.columns,
        F.when(F.col("_flags.is_object"), doc).alias("doc"),
        F.col("_flags.is_object").alias("is_object"),
        F.col("_flags.log_type").alias("log_type"),
        F.when(F.length(mid) > 0, mid).alias("mid"),
        F.when(~F.col("_flags.is_object"), F.lit("bad_json"))
         .when(F.coalesce(F.length(mid), F.lit(0)) == 0, F.lit("no_mid")).alias("reason"))


def route_of(decoded: DataFrame) -> Column:
    """Topic of a decoded post: ``startup`` only for type exactly "startup"."""
    return F.when(~F.col("is_object"), F.lit("rejected")) \
        .when(F.col("log_type").eqNullSafe(F.lit("startup")), F.lit("startup")) \
        .otherwise(F.lit("event"))


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Decoded posts no downstream job can use, with the reason and the body as posted."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("post_id", "received_at", "reason", "body"))


def log_rejects(posts: DataFrame) -> DataFrame:
    """Posts no downstream job can use, with the reason and the body as posted."""
    return rejects_of(decode_posts(posts))


def log_route_counts(posts: DataFrame) -> DataFrame:
    """Posts per ingest day and route (startup, event or rejected)."""
    d = decode_posts(posts)
    return (d.select(C.utc_date(F.col("received_at")).alias("ingest_date"),
                     route_of(d).alias("route"))
            .groupBy("ingest_date", "route")
            .agg(F.count(F.lit(1)).alias("posts")))


def stamp_server_time(doc: Column, received_at: Column) -> Column:
    """The posted object as JSON with ``ts`` replaced by the server's receive time (ms)."""
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _: k != F.lit("ts"))
    stamp = F.create_map(F.lit("ts"), F.parse_json(C.epoch_ms(received_at).cast("string")))
    return F.to_json(F.map_concat(kept, stamp))


def routed_logs(posts: DataFrame) -> DataFrame:
    """Every JSON-object post with its topic and its server-stamped value."""
    return routed_of(decode_posts(posts))


def routed_of(decoded: DataFrame) -> DataFrame:
    """Routed messages of decoded posts."""
    d = decoded.where(F.col("is_object"))
    return d.select(
        "post_id", "received_at",
        C.utc_date(F.col("received_at")).alias("ingest_date"),
        route_of(d).alias("topic"),
        stamp_server_time(F.col("doc"), F.col("received_at")).alias("value"))


def _with_time(df: DataFrame) -> DataFrame:
    return (df.withColumn("ts", C.epoch_ms(F.col("received_at")))
              .withColumn("log_date", C.utc_date(F.col("received_at")))
              .withColumn("log_hour", C.two_digit_hour(F.col("received_at"))))


def _uid(doc: Column) -> Column:
    u = C.strip_space(_field(doc, "uid"))
    return F.when(F.length(u) > 0, u)


def parse_startups(posts: DataFrame) -> DataFrame:
    """Typed startup records; time, date and hour come from the server receive time."""
    return startups_of(decode_posts(posts))


def startups_of(decoded: DataFrame) -> DataFrame:
    """Typed startup records of decoded posts."""
    d = decoded.where(F.col("reason").isNull() & (F.col("log_type") == F.lit("startup")))
    doc = F.col("doc")
    d = d.select("post_id", "received_at", "mid", _uid(doc).alias("uid"),
                 *[_field(doc, f).alias(f) for f in STARTUP_FIELDS], "log_type")
    return _with_time(d).select(*STARTUP_COLUMNS)


def parse_visits(posts: DataFrame) -> DataFrame:
    """(mid, uid, ts, is_launch) of every usable post, startups and actions alike."""
    d = decode_posts(posts).where(F.col("reason").isNull())
    return d.select("mid", _uid(F.col("doc")).alias("uid"), C.epoch_ms(F.col("received_at")).alias("ts"),
                    F.col("log_type").eqNullSafe(F.lit("startup")).alias("is_launch"))


def parse_events(posts: DataFrame) -> DataFrame:
    """Typed action records: every usable post whose type is not exactly "startup"."""
    return events_of(decode_posts(posts))


def events_of(decoded: DataFrame) -> DataFrame:
    """Typed action records of decoded posts."""
    d = decoded.where(F.col("reason").isNull()
                      & ~F.col("log_type").eqNullSafe(F.lit("startup")))
    doc = F.col("doc")
    # ids are kept as written, so 12.0 stays 12.0; a variant would normalise the number
    d = materialize(d, "_ids", F.from_json("body", ", ".join(f"{f} string" for f in EVENT_ID_FIELDS)))
    d = d.select("post_id", "received_at", "mid", _uid(doc).alias("uid"),
                 *[_field(doc, f).alias(f) for f in EVENT_FIELDS], "log_type",
                 _field(doc, "evid").alias("evid"),
                 *[F.col(f"_ids.{f}").alias(f) for f in EVENT_ID_FIELDS])
    return _with_time(d).select(*EVENT_COLUMNS)
