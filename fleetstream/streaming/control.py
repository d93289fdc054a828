"""Jobs whose rules arrive on a stream of their own while they run.

The control stream and the data stream are read as one, so every micro-batch holds what is new in
both, and one checkpoint covers the two read positions. All rules are kept: a row is judged by the
rule of its own time, however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators import rules as pair_rules
from fleetstream.operators.requests import latest_event, pass_live, pass_snapshots, ride_rules
from fleetstream.session import Scratch
from fleetstream.streaming.live import LiveTable

# The replaceable ride filter ---------------------------------------------------------------------

_RIDES = (
    "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, end_lon float, "
    "end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrival_time timestamp"
)
_RIDE_COLUMNS = [part.split()[0] for part in _RIDES.split(", ")]
_PASSED = f"rule_id long, origin string, {_RIDES.rsplit(', ', 1)[0]}"
_RULES = "rule_id long, issued_at timestamp, predicate string"


def follow_ride_filter(rides: DataFrame, rules: DataFrame, path: str, checkpoint: str, memory: str = "8 hours") -> None:
    """Apply a replaceable rule to ride events while both the events and the rules arrive.

    What a rule lets pass is final once event time is ``memory`` beyond it. Until then a rule that arrives
    late still takes over from its time of issue, and late events still change the snapshots. An
    event later than that is tested by the rule of its time and leaves snapshots as they are; a
    rule later than that is applied to what is still held. The state holds the rules, the events
    within ``memory``, and each taxi's latest event before them.
    """
    table, time = LiveTable(rides.sparkSession, path), ride_event_time()

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        events = batch.filter("rule_id is null").select(*_RIDE_COLUMNS)
        known = table.state("rules", f"{_RULES}, applied boolean", batch_id)
        fresh = batch.filter("rule_id is not null").select("rule_id", "issued_at", "predicate").distinct()
        fresh = fresh.join(known, ["rule_id", "issued_at"], "left_anti").withColumn("applied", F.lit(False))
        known = scratch.store(known.unionByName(fresh), "rules")
        held = table.state("held", f"{_RIDES}, applied boolean", batch_id).unionByName(events.withColumn("applied", F.lit(False)))
        held = scratch.store(held, "held")
        progress = table.progress(batch_id).after(events, time)
        bound = F.lit(progress.upto).cast("timestamp") - F.expr(f"INTERVAL {memory}")
        final = F.coalesce(time < bound, F.lit(False))
        due = F.coalesce(F.col("issued_at") <= bound, F.lit(False))
        live = pass_live(held.filter(final & ~F.col("applied")), ride_rules(known))
        snapshots = pass_snapshots(held, ride_rules(known.filter(due & ~F.col("applied"))))
        table.emit("passed", live.unionByName(snapshots), batch_id)
        others = [c for c in _RIDE_COLUMNS if c != "taxi_id"]
        latest = held.filter(final).groupBy("taxi_id").agg(latest_event(others).alias("e")).select("taxi_id", "e.*", F.lit(True).alias("applied"))
        table.commit(
            batch_id, progress, rules=known.withColumn("applied", F.col("applied") | due), held=held.filter(~final).unionByName(latest)
        )

    table.follow(rides.select(*_RIDE_COLUMNS).unionByName(rules.select("rule_id", "issued_at", "predicate"), allowMissingColumns=True), apply, checkpoint)


def filtered_rides(spark: SparkSession, path: str) -> DataFrame:
    """What the rules let pass so far: the final rows, and the newer ones as they stand now."""
    table = LiveTable(spark, path)
    known, held = table.state("rules", f"{_RULES}, applied boolean"), table.state("held", f"{_RIDES}, applied boolean")
    live = pass_live(held.filter("not applied"), ride_rules(known))
    return table.emitted("passed", _PASSED).unionByName(live).unionByName(pass_snapshots(held, ride_rules(known.filter("not applied"))))


# Pair rules -------------------------------------------------------------------------------------------

_PAIR_RULES = "rule_id long, first string, second string, since long"
_WAITING = "rule_id long, color string, seq long, is_first boolean, is_second boolean"
_PAIRS = "rule_id long, color string, first_seq long, second_seq long"


def follow_pair_rules(items: DataFrame, rules: DataFrame, path: str, checkpoint: str) -> None:
    """Pair items by rules that may arrive at any time; a rule counts for the items of its own batch and all later ones.

    Items arrive in the order of ``seq``; within a batch they may lie in any order. A rule that is sent
    again changes nothing. The state holds the rules and, for each, the items that still wait for a partner.
    """
    table = LiveTable(items.sparkSession, path)

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        new = batch.filter("seq is not null").withColumn("arrival_time", F.timestamp_micros("seq"))
        known = table.state("rules", _PAIR_RULES, batch_id)
        last = F.lit(progress.last).cast("timestamp")
        fresh = batch.filter("rule_id is not null").select("rule_id", "first", "second").distinct()
        fresh = fresh.join(known, "rule_id", "left_anti").withColumn("since", F.coalesce(F.unix_micros(last), F.lit(0)))
        known = scratch.store(known.unionByName(fresh), "rules")
        roles = table.state("waiting", _WAITING, batch_id).unionByName(pair_rules.pair_roles(new, known))
        marked = scratch.store(pair_rules.marked(roles), "marked")
        table.emit("pairs", pair_rules.pairs(marked), batch_id)
        waiting = marked.filter("is_first and second_seq is null").drop("second_seq").withColumn("is_second", F.lit(False))
        table.commit(batch_id, progress.after(new, F.col("arrival_time")), rules=known, waiting=waiting)

    sent = items.select("seq", "color", "shape").unionByName(rules.select("rule_id", "first", "second"), allowMissingColumns=True)
    table.follow(sent, apply, checkpoint)


def paired_items(spark: SparkSession, path: str) -> DataFrame:
    """All pairs found so far."""
    return LiveTable(spark, path).emitted("pairs", _PAIRS)


def pair_rules_since(spark: SparkSession, path: str) -> DataFrame:
    """The rules in force, each with the item after which it began to count."""
    return LiveTable(spark, path).state("rules", _PAIR_RULES)
