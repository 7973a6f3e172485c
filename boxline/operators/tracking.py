"""Tracking lookups: URLs, raw responses, usable documents and lookup reports.

Raw responses are stored before any filtering (one row per lookup, with the
HTTP status, body and error), so every report here is a job over that
table; nothing has to be fetched again to change a filter.  The same
``response_id`` may be stored twice (an exact copy), so each job first
keeps one row per id.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxline.functions import iso6346
from boxline.functions.responses import CMACGM_MEMBER, json_members, read_members, usable
from boxline.operators import feed as fd
from boxline.operators.allocation import running_total
from boxline.util import cut_lineage, ship_package, utc_day

#: 9999-12-31 23:59:59 UTC, the last time an event may carry.
LAST_SECOND = 253_402_300_799

DOC_COLS = ["response_id", "container_number", "fetched_at", "document"]


def distinct_lookups(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["response_id"])


def successful_lookups(responses: DataFrame) -> DataFrame:
    """Lookups that completed with any HTTP status (error is null).

    The filter runs before the de-duplication so failed rows are never
    shuffled; copies are exact, so the order does not change the result.
    """
    ok = responses.where(F.col("error").isNull())
    return distinct_lookups(ok).select(
        "response_id", "carrier", "container_number", "status", "body", "fetched_at"
    )


def _documents(responses: DataFrame, carrier: str) -> DataFrame:
    sel = responses.where((F.col("carrier") == F.lit(carrier)) & F.col("error").isNull())
    sel = sel.where(usable(F.col("carrier"), F.col("status"), F.col("body"), F.col("error")))
    return distinct_lookups(sel).select(
        "response_id", "container_number", "fetched_at", F.col("body").alias("document")
    )


def maersk_documents(responses: DataFrame) -> DataFrame:
    return _documents(responses, "maersk")


def cosco_documents(responses: DataFrame) -> DataFrame:
    return _documents(responses, "cosco")


def cmacgm_documents(responses: DataFrame) -> DataFrame:
    return _documents(responses, "cmacgm")


def extract_documents(responses: DataFrame) -> DataFrame:
    """Usable documents of every carrier, one row per response_id.

    One scan and one filter for all carriers instead of a union of three.
    """
    sel = responses.where(usable(F.col("carrier"), F.col("status"), F.col("body"), F.col("error")))
    return distinct_lookups(sel).select(
        "carrier", "response_id", "container_number", "fetched_at", F.col("body").alias("document")
    )


def latest_documents(responses: DataFrame) -> DataFrame:
    """Newest usable document per (carrier, container): latest fetch, then highest id.

    The newest lookups are chosen without their bodies; then only the chosen
    bodies are fetched.
    """
    newest = flagged_lookups(responses).where("_usable").groupBy("carrier", "container_number").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("d"), F.count(F.lit(1)).alias("documents")
    )
    bodies = responses.select("response_id", F.col("body").alias("document"))
    chosen = newest.select("carrier", "container_number", "d.response_id", "d.fetched_at", "documents")
    # A copied response matches as often as it is stored.
    found = chosen.join(bodies, "response_id").dropDuplicates(["response_id"])
    return found.select("carrier", "container_number", "response_id", "fetched_at", "document", "documents")


def flagged_answers(causes: DataFrame, responses: DataFrame) -> DataFrame:
    """One narrow row per lookup that a feed record caused: the record's position and how the lookup ended."""
    caused = causes.where(F.col("feed_partition").isNotNull() & F.col("feed_offset").isNotNull())
    ended = flagged_lookups(responses).select("response_id", "fetched_at", "_usable", "_failed")
    return caused.select("response_id", *fd.POSITION, "batch_id").join(ended, "response_id")


def tracked_records(routed: DataFrame, answers: DataFrame, responses: DataFrame) -> DataFrame:
    """How tracking ended for each routed feed record, with its document if it has one.

    Of a record's ``answers`` (see ``flagged_answers``) the latest usable one
    counts, else the latest of all.  Bodies are fetched for chosen documents
    only.  ``carrier`` is that of the document's lookup.
    """
    records = routed.select(*fd.POSITION, "route", F.col("value").alias("container_number"))
    order = F.struct("_usable", "fetched_at", "response_id", "_failed", "batch_id")
    chosen = answers.groupBy(*fd.POSITION).agg(F.count(F.lit(1)).alias("lookups"), F.max(order).alias("best"))
    documents = extract_documents(responses).select(F.col("response_id").alias("_id"), "carrier", "document")
    found = chosen.join(records.select(*fd.POSITION), fd.POSITION, "left_semi").join(
        documents, F.col("best._usable") & (F.col("best.response_id") == F.col("_id")), "left"
    )
    outcome = (
        F.when(F.col("best").isNull(), "pending").when(F.col("best._usable"), "document")
        .when(F.col("best._failed"), "failed").otherwise("unusable")
    )
    return records.join(found, fd.POSITION, "left").select(
        *fd.POSITION, "route", "container_number", F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups"),
        outcome.alias("outcome"), "best.response_id", "best.batch_id", "document", "carrier",
        F.col("best.fetched_at").alias("fetched_at"),
    )


def _event_lists(document: F.Column, carrier: F.Column) -> F.Column:
    """The elements of a document's event lists, as variants."""
    body = F.try_parse_json(document)
    many = lambda v, path: F.try_variant_get(v, path, "array<variant>")
    nothing = F.array().cast("array<variant>")
    boxes = F.coalesce(many(body, "$.data.content.containers"), nothing)
    cosco = F.flatten(F.transform(boxes, lambda b: F.coalesce(many(b, "$.history"), nothing)))
    return (
        F.when(carrier == F.lit("maersk"), many(body, "$.events"))
        .when(carrier == F.lit("cosco"), cosco)
        .when(carrier == F.lit("cmacgm"), many(body, f"$.{CMACGM_MEMBER}"))
    )


def _event_lists_with_repeats(document: F.Column, carrier: F.Column) -> F.Column:
    """The same for documents that repeat members, which a variant cannot hold: lists are read level by level."""
    lists = f"events array<string>, {CMACGM_MEMBER} array<string>, data struct<content: struct<containers: array<string>>>"
    read = read_members(document, lists)
    boxes = read["data"]["content"]["containers"]
    history = lambda b: F.coalesce(read_members(b, "history array<string>")["history"], F.array().cast("array<string>"))
    elements = (
        F.when(carrier == F.lit("maersk"), read["events"])
        .when(carrier == F.lit("cosco"), F.flatten(F.transform(boxes, history)))
        .when(carrier == F.lit("cmacgm"), read[CMACGM_MEMBER])
    )
    members = "time variant, eventType variant, location variant, status variant, place variant"
    return F.transform(elements, lambda e: F.try_parse_json(F.to_json(read_members(e, members))))


EVENT_KEY = ["carrier", "container_number", "_time", "event_type", "location"]


def reported_events(documents: DataFrame) -> DataFrame:
    """Each container event of each document: ``EVENT_KEY``, ``response_id`` and ``fetched_at``.  Elements that lack a time, a type or a location, or
    hold another JSON type there, give no event; neither do documents that are
    not one complete JSON object.  Of members that an object repeats, the last
    counts.
    """
    is_cma = F.col("carrier") == F.lit("cmacgm")
    source = (F.col("document"), F.col("carrier"))
    single = F.try_parse_json("document").isNotNull()
    elements = F.when(single, _event_lists(*source)).otherwise(_event_lists_with_repeats(*source))
    # The parsers ignore what follows the object.
    elements = F.when(json_members(F.col("document")).isNotNull(), elements)
    events = documents.select("carrier", "container_number", "response_id", "fetched_at", F.explode(elements).alias("e"))

    def member(name: str, kind: str, json_type: str) -> F.Column:
        value = F.try_variant_get("e", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == F.lit(json_type), F.try_variant_get("e", f"$.{name}", kind))

    text = lambda name, cma_name: F.when(is_cma, member(cma_name, "string", "STRING")).otherwise(member(name, "string", "STRING"))
    return events.select(
        "carrier", "container_number", "response_id", "fetched_at", member("time", "bigint", "BIGINT").alias("_time"),
        text("eventType", "status").alias("event_type"), text("location", "place").alias("location"),
    ).where(F.col("_time").between(0, LAST_SECOND) & F.col("event_type").isNotNull() & F.col("location").isNotNull())


def event_history(reported: DataFrame) -> DataFrame:
    """One row per distinct event, with the number of lookups that reported it and the earliest of them."""
    once = reported.groupBy(*EVENT_KEY, "response_id").agg(F.min("fetched_at").alias("fetched_at"))
    return once.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("reports"), F.min("fetched_at").alias("first_fetched_at")).select(
        "carrier", "container_number", F.timestamp_seconds("_time").alias("event_time"),
        "event_type", "location", "reports", "first_fetched_at",
    )


def container_events(documents: DataFrame) -> DataFrame:
    """One history of container events from the carriers' differently shaped documents."""
    return event_history(reported_events(documents))


def container_stays(events: DataFrame) -> DataFrame:
    """Where each container has been, from when to when: unbroken runs of events at one location."""
    return _stays(events).select("carrier", "container_number", "stay", "location", "arrived_at", "left_at", "events")


def _stays(events: DataFrame) -> DataFrame:
    """The stays with the time of their last event and the location that follows."""
    box = Window.partitionBy("carrier", "container_number")
    order = box.orderBy("event_time", "location", "event_type")
    moved = ~F.col("location").eqNullSafe(F.lag("location").over(order))
    runs = events.withColumn("_moved", moved.cast("int")).withColumn("stay", F.sum("_moved").over(order))
    stays = runs.groupBy("carrier", "container_number", "stay").agg(
        F.first("location").alias("location"), F.min("event_time").alias("arrived_at"),
        F.max("event_time").alias("last_event_at"), F.count(F.lit(1)).alias("events"),
    )
    following = box.orderBy("stay")
    return stays.select("*", F.lead("arrived_at").over(following).alias("left_at"), F.lead("location").over(following).alias("next_location"))


def _seconds(start: str, end: str) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("bigint")


def transit_times(events: DataFrame) -> DataFrame:
    """How long containers take from one location to the next: from a stay's last event to the next stay's first."""
    moves = _stays(events).where("left_at is not null").withColumn("_took", _seconds("last_event_at", "left_at"))
    return moves.groupBy(F.col("location").alias("from_location"), F.col("next_location").alias("to_location")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct(F.struct("carrier", "container_number")).alias("containers"),
        F.min("_took").alias("fastest_seconds"), F.median("_took").alias("median_seconds"),
    )


def idle_containers(reported: DataFrame) -> DataFrame:
    """Containers whose current stay is longer than more than half of the ended stays at its location.

    A current stay has lasted until the container's newest document with an
    event.  Stays are counted per location and length, and the counts summed in
    ranges of lengths, so a busy port is no more work for one task than others.
    """
    box = ["carrier", "container_number"]
    stays = cut_lineage(_stays(event_history(reported)), "stays")
    seen = reported.groupBy(*box).agg(F.max("fetched_at").alias("last_seen_at"))
    current = stays.where("left_at is null").select(*box, "location", "arrived_at").join(seen, box).where("arrived_at <= last_seen_at")
    current = current.withColumn("idle_seconds", _seconds("arrived_at", "last_seen_at"))
    ended = stays.where("left_at is not null").select("location", _seconds("arrived_at", "left_at").alias("_length"), F.lit(1).alias("_n"))
    lengths = ended.unionByName(current.select("location", F.col("idle_seconds").alias("_length"), F.lit(0).alias("_n")))
    counted = running_total(lengths.groupBy("location", "_length").agg(F.sum("_n").alias("_n")), ["location"], "_length", ["_n"])
    shorter = counted.select("location", F.col("_length").alias("idle_seconds"), (F.col("total__n") - F.col("_n")).alias("shorter_stays"))
    every = ended.groupBy("location").agg(F.count(F.lit(1)).alias("ended_stays"))
    found = current.join(shorter, ["location", "idle_seconds"]).join(every, "location")
    return found.where(2 * F.col("shorter_stays") > F.col("ended_stays")).select(
        *box, "location", "arrived_at", "last_seen_at", "idle_seconds", "ended_stays", "shorter_stays"
    )


def fleet_ranges(events: DataFrame, gap: int = 1000) -> DataFrame:
    """The serials with events, ``found``, each with the range of its neighbours at most ``gap`` apart.

    Only valid, well-formed numbers count.  ``next_serial`` is the following
    serial of the same range.  A prefix has a million serials at most, which
    bounds the windows.
    """
    number = F.col("container_number")
    boxes = events.where(iso6346.is_valid(number) & iso6346.well_formed(number)).select(
        "carrier", F.substring(number, 1, 4).alias("prefix"), F.substring(number, 5, 6).cast("bigint").alias("found")
    ).distinct()
    order = Window.partitionBy("carrier", "prefix").orderBy("found")
    starts = F.coalesce(F.col("found") - F.lag("found").over(order) > gap, F.lit(True))
    boxes = boxes.withColumns({"_start": F.when(starts, F.col("found")), "_next": F.lead("found").over(order)})
    near = F.when(F.col("_next") - F.col("found") <= gap, F.col("_next"))
    return boxes.select("carrier", "prefix", F.max("_start").over(order).alias("first_serial"), "found", near.alias("next_serial"))


def untried_numbers(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """The numbers between the found serials of each range that no lookup of the carrier has completed for."""
    between = F.sequence(F.col("found") + 1, F.col("next_serial") - 1)
    missing = ranges.where(F.col("next_serial") > F.col("found") + 1).select("carrier", "prefix", "first_serial", F.explode(between).alias("serial"))
    stem = F.concat("prefix", F.lpad(F.col("serial").cast("string"), 6, "0"))
    numbers = missing.withColumn("_stem", stem).select(
        "carrier", "prefix", "first_serial",
        F.concat("_stem", iso6346.check_value(iso6346.weighted_sum(F.col("_stem"))).cast("string")).alias("container_number"),
    )
    tried = responses.where(F.col("error").isNull()).select("carrier", "container_number")
    return numbers.join(tried, ["carrier", "container_number"], "left_anti")


def fleet_range_report(ranges: DataFrame, untried: DataFrame) -> DataFrame:
    """One row per range with its ends and the number of found and untried serials."""
    key = ["carrier", "prefix", "first_serial"]
    sizes = ranges.groupBy(*key).agg(F.max("found").alias("last_serial"), F.count(F.lit(1)).alias("found"))
    left = untried.groupBy(*key).agg(F.count(F.lit(1)).alias("untried"))
    return sizes.join(left, key, "left").fillna(0, ["untried"]).select(*key, "last_serial", "found", "untried")


def flagged_lookups(responses: DataFrame) -> DataFrame:
    """One row per lookup, telling whether it is usable instead of carrying its body."""
    is_usable = usable(F.col("carrier"), F.col("status"), F.col("body"), F.col("error"))
    return distinct_lookups(responses.select(
        "response_id", "carrier", "container_number", "status", "fetched_at",
        F.col("error").isNotNull().alias("_failed"), is_usable.alias("_usable"),
    ))


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    d = flagged_lookups(responses)
    st = F.col("status")
    flags = d.select(
        "carrier",
        utc_day(F.col("fetched_at")).alias("day"),
        "container_number",
        "_failed",
        st.between(200, 299).alias("_2"),
        st.between(300, 399).alias("_3"),
        st.between(400, 499).alias("_4"),
        st.between(500, 599).alias("_5"),
        "_usable",
    )
    return flags.groupBy("carrier", "day").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.count(F.when(F.col("_2"), 1)).alias("status_2xx"),
        F.count(F.when(F.col("_3"), 1)).alias("status_3xx"),
        F.count(F.when(F.col("_4"), 1)).alias("status_4xx"),
        F.count(F.when(F.col("_5"), 1)).alias("status_5xx"),
        F.count(F.when(F.col("_usable"), 1)).alias("usable"),
        F.count_distinct("container_number").alias("containers"),
    )


def lookup_latency(responses: DataFrame, timeout_ms: int = 50_000, accuracy: int = 10_000) -> DataFrame:
    """Per carrier and UTC day: lookups, time-outs and call durations.

    ``timeouts`` counts calls that ran into the time-out (``elapsed_ms`` at
    or above ``timeout_ms``); median and 95th percentile of ``elapsed_ms``
    are approximate (values from the data, within 1/accuracy in rank) and
    aggregate partially, so a busy carrier costs no more than a quiet one.
    """
    d = distinct_lookups(responses.select("response_id", "carrier", "elapsed_ms", "error", "fetched_at"))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    agg = d.groupBy("carrier", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("elapsed_ms") >= timeout_ms, 1)).alias("timeouts"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        q.alias("_q"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    return agg.select(
        "carrier", "day", "lookups", "timeouts", "failed",
        F.col("_q")[0].alias("median_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms",
    )


def lookup_stats(responses: DataFrame) -> DataFrame:
    """Per (carrier, container_number): lookups, usable, failed, first/last fetch."""
    return flagged_lookups(responses).groupBy("carrier", "container_number").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("_usable"), 1)).alias("usable"),
        F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def carrier_coverage(records: DataFrame, carriers: DataFrame, responses: DataFrame) -> DataFrame:
    """Per carrier: valid published numbers, how many have a usable document, the newest one.

    Numbers are the distinct valid, well-formed values of the feed, owned by
    a carrier through their prefix.  ``coverage`` is documented / numbers.
    Both sides are reduced to one row per (carrier, number) before the join,
    so a hot container weighs no more than any other.
    """
    good = records.where(iso6346.is_valid(F.col("value")) & iso6346.well_formed(F.col("value")))
    numbers = fd.with_prefix_carrier(good.select("value").distinct(), "value", carriers).where(
        F.col("_carrier").isNotNull()
    ).select(F.col("_carrier").alias("carrier"), F.col("value").alias("container_number"))
    docs = extract_documents(responses).groupBy("carrier", "container_number").agg(
        F.max("fetched_at").alias("_last")
    )
    j = numbers.join(docs, ["carrier", "container_number"], "left")
    agg = j.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("numbers"),
        F.count("_last").alias("documented"),
        F.max("_last").alias("newest_document_at"),
    )
    return agg.select(
        "carrier", "numbers", "documented",
        (F.col("documented") / F.col("numbers")).alias("coverage"), "newest_document_at",
    )


def repeated_lookups(responses: DataFrame) -> DataFrame:
    return lookup_stats(responses).where(F.col("lookups") >= 2).select(
        "carrier", "container_number", "lookups", "usable", "failed",
        "first_fetched_at", "last_fetched_at",
    )


def untracked_containers(
    records: DataFrame, carriers: DataFrame, responses: DataFrame,
    tracked: tuple[str, ...] = ("maersk", "cosco", "cmacgm"),
) -> DataFrame:
    """Valid published numbers of tracked carriers with no usable document yet."""
    good = records.where(iso6346.is_valid(F.col("value")) & iso6346.well_formed(F.col("value")))
    per_value = good.groupBy("value").agg(
        F.count(F.lit(1)).alias("records"), F.max("published_at").alias("last_published_at")
    )
    with_carrier = fd.with_prefix_carrier(per_value, "value", carriers).where(
        F.col("_carrier").isin(*tracked)
    ).select(F.col("value").alias("container_number"), F.col("_carrier").alias("carrier"), "records", "last_published_at")
    stats = lookup_stats(responses).select("carrier", "container_number", "lookups", "failed", "usable")
    j = with_carrier.join(stats, ["carrier", "container_number"], "left")
    return j.where(F.coalesce(F.col("usable"), F.lit(0)) == 0).select(
        "container_number", "carrier", "records",
        F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        "last_published_at",
    )


FETCHED = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("container_number", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# A transport takes a URL and a timeout in seconds and returns (status, body);
# it raises on failure.
Transport = Callable[[str, float], tuple[int, str]]


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET with the standard library; no retry, failure raises."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def fetch_tracking(
    targets: DataFrame,
    transport: Transport = http_transport,
    tasks: int = 8,
    pause_ms: tuple[int, int] = (1000, 2999),
    timeout_s: float = 50.0,
) -> DataFrame:
    """Look up each (carrier, container_number, url) once; failures kept as rows.

    Lookups run in ``tasks`` parallel tasks with a random pause before each
    call, so the total request rate stays polite.  Results should be written
    out before they are filtered: a retried task repeats its calls.
    """
    ship_package()
    lo, hi = pause_ms

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for carrier, number, url in zip(pdf["carrier"], pdf["container_number"], pdf["url"]):
                if hi > 0:
                    time.sleep(random.randint(lo, hi) / 1000.0)
                start = time.time()
                status = body = error = None
                try:
                    status, body = transport(url, timeout_s)
                except Exception as e:  # the failure is data, not a crash
                    error = f"{type(e).__name__}: {e}"
                elapsed = int((time.time() - start) * 1000)
                rows.append((carrier, number, url, status, body, error, elapsed, pd.Timestamp.now(tz="UTC")))
            out = pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])
            out["status"] = out["status"].astype("Int32")
            yield out

    return targets.select("carrier", "container_number", "url").repartition(tasks).mapInPandas(run, FETCHED)
