"""From logged search calls to rows of the two raw logs.

    search_responses --triage--> ok / skip / fatal
        ok --decode--> places --explode--> elements --complete?--> place sightings
                                                 \\--coordinates?--> contour rows
        fatal --> quarantine;  incomplete elements --> rejects

Surrogate ids follow arrival order: the stored maximum plus the global rank
of (response_seq, position).  The rank is computed in response-sequence
buckets, never in a single task.  One load time is shared by the whole run.
A run appends contour rows before place rows, so a failure in between can
leave only unused contours, never places without a contour.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions import grid
from zonescore.operators.relational import global_row_number, latest_per_key
from zonescore.operators.search import prepare_probes
from zonescore.session import ensure_checkpoint_dir
from zonescore.sources import tables
from zonescore.sources.responses import decode_places, read_responses

SIGHTING_COLUMNS = [f.name for f in tables.PLACE_SIGHTINGS.fields]
CONTOUR_COLUMNS = [f.name for f in tables.CELL_CONTOURS.fields]
REQUIRED = ["id_location", "latitude", "longitude", "place_name"]
# Responses per bucket when ranking elements; a response holds at most a
# few dozen elements, so a bucket stays well inside one task's memory.
SEQ_BUCKET = 100_000


def outcome(status="status", error="error") -> Column:
    """'ok' for 2xx/3xx, 'skip' for 429 or a timeout/connection failure, else 'fatal'."""
    s = F.col(status) if isinstance(status, str) else status
    e = F.col(error) if isinstance(error, str) else error
    return (F.when((s >= 200) & (s <= 399), F.lit("ok"))
             .when(s == 429, F.lit("skip"))
             .when(s.isNull() & e.isin("timeout", "connection"), F.lit("skip"))
             .otherwise(F.lit("fatal")))


def triage_responses(responses: DataFrame) -> DataFrame:
    return responses.select("response_seq", "status", "error", outcome().alias("outcome"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Decoded 'ok' calls only."""
    return read_responses(responses.filter(outcome() == "ok"))


def fatal_responses(responses: DataFrame) -> DataFrame:
    """Calls whose failure must not be retried silently, kept for inspection."""
    return responses.filter(outcome() == "fatal").select("response_seq", "probe_id", "requested_at",
                                                         "status", "error")


def explode_places(responses: DataFrame) -> DataFrame:
    """One row per place element of every usable response, none filtered out."""
    parsed = usable_responses(responses)
    ex = parsed.select("response_seq", F.posexplode("places").alias("position", "p"))
    return ex.select(
        "response_seq",
        F.col("position").cast("int").alias("position"),
        F.col("p.id").alias("id_location"),
        F.col("p.location.latitude").alias("latitude"),
        F.col("p.location.longitude").alias("longitude"),
        F.col("p.rating").alias("rating"),
        F.col("p.userRatingCount").alias("userratingcount"),
        F.col("p.displayName.text").alias("place_name"),
        F.col("p.displayName.languageCode").alias("language"),
        F.coalesce(F.col("p.delivery"), F.lit(False)).alias("hasdelivery"),
    )


FLAT_COLUMNS = ["response_seq", "position", "id_location", "latitude", "longitude", "rating",
                "userratingcount", "place_name", "hasdelivery"]


def flatten_places(elements: DataFrame) -> DataFrame:
    """Place elements with the stored field names, without the name's language code."""
    return elements.select(*FLAT_COLUMNS)


def drop_incomplete(elements: DataFrame) -> DataFrame:
    """Only the flattened elements that can become sightings (id, both coordinates, name)."""
    return flatten_places(elements.filter(is_complete()))


def is_complete(prefix: str = "") -> Column:
    """An element can become a sighting: id, both coordinates and a name (empty strings pass)."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(prefix + c).isNotNull()
    return cond


def has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def rejected_places(elements: DataFrame) -> DataFrame:
    """Elements missing a required field, with the missing ones listed in order."""
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    return (elements.filter(~is_complete())
            .select("response_seq", "position", reason.alias("reason"),
                    has_coordinates().alias("contour_ok")))


def _rank_ids(df: DataFrame, base_id: Column | int) -> DataFrame:
    """id = base + global rank of (response_seq, position), from 1."""
    order = [F.col("response_seq").asc(), F.col("position").asc()]
    buckets = [(F.floor(F.col("response_seq") / SEQ_BUCKET), False)]
    ranked = global_row_number(df, order, buckets, "_rank")
    base = base_id if isinstance(base_id, Column) else F.lit(int(base_id))
    return ranked.withColumn("id", base.cast("long") + F.col("_rank")).drop("_rank")


def max_id(log: DataFrame) -> DataFrame:
    """One row: the largest stored id, 0 for an empty log."""
    return log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))


def _with_base(df: DataFrame, log: DataFrame | None) -> DataFrame:
    if log is None:
        return df.withColumn("_base", F.lit(0).cast("long"))
    return df.crossJoin(F.broadcast(max_id(log)))


def new_sightings(elements: DataFrame, log: DataFrame | None, load_time: dt.datetime) -> DataFrame:
    """Sighting rows of the complete elements, numbered after the log's largest id."""
    rows = elements.filter(is_complete()).withColumn(
        "hex_id", grid.cell_id("latitude", "longitude"))
    rows = _rank_ids(_with_base(rows, log), F.col("_base"))
    return rows.withColumn("inserted_at", F.lit(load_time).cast("timestamp_ntz")).select(*SIGHTING_COLUMNS)


def new_contours(elements: DataFrame, log: DataFrame | None, load_time: dt.datetime) -> DataFrame:
    """One contour row per element with coordinates, numbered after the log's largest id."""
    rows = elements.filter(has_coordinates()).withColumn(
        "_cell", grid.point_to_axial("latitude", "longitude"))
    rows = (rows.withColumn("hex_id", grid.axial_to_id("_cell.q", "_cell.r"))
                .withColumn("hex_contour", grid.contour_json(grid.axial_corners("_cell.q", "_cell.r"))))
    rows = _rank_ids(_with_base(rows, log), F.col("_base"))
    return rows.withColumn("inserted_at", F.lit(load_time).cast("timestamp_ntz")).select(*CONTOUR_COLUMNS)


def load_time_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_ingest(responses: DataFrame, sightings_path: str, contours_path: str, runs_path: str,
               load_time: dt.datetime | None = None, sightings_log: DataFrame | None = None,
               contours_log: DataFrame | None = None, run_id: str | None = None) -> dict[str, int]:
    """Append one batch of responses to both raw logs, contours before places.

    ``<runs_path>/<run_id>`` first receives the rows to append
    (``cell_contours``, ``place_sightings``) and the quarantine
    (``fatal_responses``, ``rejected_places``).  Calling again with the same
    ``run_id`` after a failure appends only what the logs still lack; without
    one, every call is a new run.  Ids follow the largest one in the given
    logs.  Returns the number of rows per log.
    """
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    run = f"{runs_path}/{run_id or uuid.uuid4().hex}"
    outputs = ["fatal_responses", "rejected_places", "cell_contours", "place_sightings"]
    if not all(tables.is_stored(spark, f"{run}/{name}") for name in outputs):
        load_time = load_time or load_time_now()
        elements = explode_places(responses).checkpoint()
        made = [fatal_responses(responses), rejected_places(elements),
                new_contours(elements, contours_log, load_time), new_sightings(elements, sightings_log, load_time)]
        for name, rows in zip(outputs, made, strict=True):
            rows.write.mode("overwrite").parquet(f"{run}/{name}")
    tables.append_missing(spark, f"{run}/cell_contours", contours_path, tables.CELL_CONTOURS, "hex_id")
    tables.append_missing(spark, f"{run}/place_sightings", sightings_path, tables.PLACE_SIGHTINGS, "id_location")
    return {name: spark.read.parquet(f"{run}/{name}").count() for name in outputs[2:]}


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Calls per (day, outcome) and the place elements they returned (only 'ok' calls count)."""
    o = outcome()
    places = F.when(o == "ok", F.coalesce(F.array_size(decode_places("body")), F.lit(0))).otherwise(F.lit(0))
    return (responses.select(F.to_date("requested_at").alias("day"), o.alias("outcome"),
                             places.alias("_n"))
            .groupBy("day", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"), F.sum("_n").cast("long").alias("places")))


def latest_response_per_probe(responses: DataFrame) -> DataFrame:
    """The newest 'ok' call of every probe (ties to the larger response_seq)."""
    places = F.coalesce(F.array_size(decode_places("body")), F.lit(0)).cast("int").alias("places")
    ok = responses.filter(outcome() == "ok").select("probe_id", "response_seq", "requested_at", places)
    return latest_per_key(ok, "probe_id", ts="requested_at", tie="response_seq")


def is_answer() -> Column:
    """A usable call whose body is a JSON object, also one without places."""
    body = F.try_parse_json("body")
    return (outcome() == "ok") & F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False))


def unanswered_probes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requested probes that no search call has answered yet, with what their calls came to.

    ``last_outcome`` is that of the latest call; 'ok' there means an unusable body.
    """
    calls = responses.groupBy("probe_id").agg(
        F.count("*").alias("attempts"), F.max(is_answer()).alias("answered"),
        F.max_by(outcome(), F.struct("requested_at", "response_seq")).alias("last_outcome"))
    return (prepare_probes(requests).join(calls, "probe_id", "left").filter(~F.coalesce("answered", F.lit(False)))
            .select("probe_id", "latitude", "longitude", "radius_m", "place_type",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_outcome"))
