"""Structured Streaming versions of the activity jobs.

The earn and play tables arrive as streams of Parquet files (read with their
declared schema); profiles and the catalogue are static and are staged once
when a stream starts, so each micro-batch joins against files instead of
re-running the crosswalk plan. Progress lives in the stream's checkpoint
folder; every sink is exactly-once across restarts:

- ``start_user_trophy`` dedups in the streaming state store (no watermark:
  a late earn is never dropped) and appends to a file sink whose commit log
  makes each batch visible exactly once.
- ``start_user_game`` upserts with ``gamekeep.plans.increments``.
- the other jobs keep what they have seen in the state store too, and write
  only what a batch adds, with the idempotent sink of ``gamekeep.streaming.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamekeep.functions.keys import key_bytes, key_text, stable_key
from gamekeep.functions.time import hour_start
from gamekeep.operators import crosswalks as xw
from gamekeep.operators.joins import salted_join
from gamekeep.plans import activity, increments
from gamekeep.session import STATE_ON_DISK, STATE_STORE
from gamekeep.sinks.refresh import ParquetTarget, stage
from gamekeep.sources.tables import SOURCE_SCHEMAS, Sources
from gamekeep.streaming.sinks import read_batches, write_batches


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files of source ``name`` as a stream."""
    r = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def _start(rows: DataFrame, writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream whose state lies on disk, unless the session names another state store.

    These streams never forget a key, so their state outgrows any heap. A stream
    takes its settings as it starts; the session gets its own back at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    conf = rows.sparkSession.conf
    chosen = conf.getAll
    added = {} if STATE_STORE in chosen else {k: v for k, v in STATE_ON_DISK.items() if k not in chosen}
    try:
        for key, value in added.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key in added:
            conf.unset(key)


def _static_users(src: Sources) -> Sources:
    """Sources whose profile table is a staged list of distinct ids."""
    ids = stage(src.user_profile.select("id").distinct(), "stream-users")
    none = F.lit(None).cast("string")
    return src.replace(user_profile=ids.select("id", none.alias("name"), none.alias("avatar_url")))


def start_user_trophy(
    src: Sources, earns: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the player-trophy table current from a stream of raw earns.

    Gives the rows of ``tables.user_trophy_table``. Distinct rows are kept in the
    state store, so a row already written is never written again. Until they are
    written, players go by their source id and trophies by the bytes of their key.
    Checkpoints from before that can't be resumed: start with a new one and a new sink.
    """
    key = key_bytes(F.col("trophy_uuid")).alias("trophy")
    trophies = stage(xw.trophy_crosswalk(src).select("trophy_id", key).distinct(), "stream-trophies")
    known = xw.known_users(_static_users(src), earns.select("user_id", "trophy_id", "earned_at"))
    new = salted_join(known, trophies, "trophy_id").select("user_id", "trophy", "earned_at").dropDuplicates()
    rows = new.select(stable_key(F.col("user_id")).alias("user_id"), key_text(F.col("trophy")).alias("trophy_id"), "earned_at")
    w = rows.writeStream.format("parquet").option("path", sink_path).outputMode("append")
    return _start(rows, w, checkpoint, trigger)


def start_user_game(
    src: Sources,
    plays: DataFrame,
    target: ParquetTarget,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the player-game table of ``target`` current from a stream of raw plays (upsert by key).

    Every batch writes the merged table anew, so batches should be large:
    hours of plays, not seconds.
    """
    spark = plays.sparkSession
    static = _static_users(src)
    links = stage(xw.game_crosswalk(src), "stream-links")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        increments.merge_user_game(spark, static, batch, target, links=links)

    return _start(plays, plays.writeStream.foreachBatch(upsert), checkpoint, trigger)


def start_dedup_earned(
    earns: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Forward each distinct raw earn once, with the fetch time of its first arrival.

    The state store keeps every key with the time of the batch that brought it
    first, and only keys of the current batch are forwarded. If a batch holds a
    key several times, its earliest fetch wins. Spark records a batch's time
    before running it, so a replayed batch forwards the same rows.
    """
    arrived = F.current_timestamp()
    firsts = (
        earns.withColumn("arrived", arrived)
        .groupBy("user_id", "trophy_id", "earned_at")
        .agg(F.min("fetched_at").alias("first_fetched_at"), F.min("arrived").alias("arrived"))
        .where(F.col("arrived") == arrived)
        .drop("arrived")
    )
    writer = firsts.writeStream.outputMode("update").foreachBatch(write_batches(sink_path))
    return _start(firsts, writer, checkpoint, trigger)


def read_dedup_earned(spark: SparkSession, sink_path: str) -> DataFrame:
    """The forwarded earns, with the batch that brought each."""
    columns = "user_id string, trophy_id string, earned_at timestamp_ntz, first_fetched_at timestamp_ntz"
    return read_batches(spark, sink_path, columns)


def start_hourly_earn_counts(
    earns: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count distinct earns and distinct players by hour of earning.

    Each earn stands for two keys: itself, and its player in its hour. The state
    store lets every key through once, so a batch only adds what it brings
    to the counts of its hours, and a late earn adds to an old hour.
    ``read_hourly`` sums the additions.
    """
    hour = hour_start("earned_at").alias("window_start")
    itself = F.struct("trophy_id", "earned_at")
    player = F.lit(None).cast("struct<trophy_id:string,earned_at:timestamp_ntz>")
    keys = earns.where(F.col("earned_at").isNotNull()).select(
        hour, "user_id", F.explode(F.array(itself, player)).alias("earn")
    )
    new = keys.select("window_start", "user_id", "earn.trophy_id", "earn.earned_at").dropDuplicates()
    write = write_batches(sink_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        is_player = F.col("earned_at").isNull()
        write(
            batch.groupBy("window_start").agg(
                F.count_if(~is_player).alias("n_earns"), F.count_if(is_player).alias("n_players")
            ),
            batch_id,
        )

    return _start(new, new.writeStream.foreachBatch(add), checkpoint, trigger)


def read_hourly(spark: SparkSession, sink_path: str) -> DataFrame:
    """Per hour with an earn: distinct earns and players so far."""
    added = read_batches(spark, sink_path, "window_start timestamp_ntz, n_earns long, n_players long")
    return added.groupBy("window_start").agg(F.sum("n_earns").alias("n_earns"), F.sum("n_players").alias("n_players"))


def start_trophy_rarity(
    src: Sources, earns: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the counts behind trophy rarity current while earns stream in.

    Each earn stands for two keys: its player with the trophy, and its player
    with the trophy's collection. The state store keeps their 16-byte digests and lets
    every key through once, so a batch only adds what it brings to the counts of its
    trophies and collections. Until they are written, stable keys travel as bytes, not text.
    Checkpoints from before keys were digests can't be resumed: start with a new one and a new sink. ``read_rarity`` turns the counts into rarity.
    """
    counted = F.array(*[key_bytes(F.col(c)) for c in ("trophy_uuid", "trophy_collection_uuid")]).alias("counted")
    keys = stage(xw.trophy_crosswalk(src).select(F.col("trophy_id").alias("source_id"), counted), "stream-trophy-keys")
    known = xw.known_users(_static_users(src), earns.select("user_id", F.col("trophy_id").alias("source_id")))
    credited = salted_join(known, keys, "source_id").select("user_id", F.explode("counted").alias("counted"))
    seen = F.unhex(F.md5(F.concat("counted", F.col("user_id").cast("binary")))).alias("seen")
    new = credited.select("counted", seen).dropDuplicates(["seen"])
    write = write_batches(sink_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        players = batch.groupBy("counted").agg(F.count("*").alias("players"))
        write(players.withColumn("counted", key_text(F.col("counted"))), batch_id)

    return _start(new, new.writeStream.foreachBatch(add), checkpoint, trigger)


def read_rarity(src: Sources, sink_path: str) -> DataFrame:
    """Rarity of every trophy of the catalogue, earned or not, as of the earns seen so far."""
    spark = src.trophy.sparkSession
    added = read_batches(spark, sink_path, "counted string, players long")
    players = stage(added.groupBy("counted").agg(F.sum("players").alias("players")), "stream-players")
    return activity.rarity_from_counts(
        activity.Facts(src).trophy_info,
        players.select(F.col("counted").alias("trophy_id"), F.col("players").alias("earners")),
        players.select(F.col("counted").alias("trophy_collection_id"), F.col("players").alias("collection_players")),
    )
