"""Combat analytics over telemetry: kills, attacks and damage per player, attack and weapon.

Each report is a single aggregation over deduplicated events. Where a result
combines several event types (an attack and the damage it caused, a player's
kills and deaths), the event types are folded into the same aggregation key
instead of being joined, so there is one shuffle and partial aggregation
absorbs hot matches and players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import seconds_between, utc_instant
from matchlake.operators.silver import KILL_PATHS, kill_feed_from_events
from matchlake.session import checkpoint_root
from matchlake.sources.telemetry import events

_KILL = "LogPlayerKill"
_ATTACK = "LogPlayerAttack"
_DAMAGE = "LogPlayerTakeDamage"


def player_match_stats(raw_telemetry: DataFrame) -> DataFrame:
    """Per (match_id, account_id): kills, deaths, attacks, damage dealt and taken."""
    ev = events(
        raw_telemetry,
        ["_T", "killer.accountId", "victim.accountId", "attacker.accountId", "damage"],
        types=[_KILL, _ATTACK, _DAMAGE],
    )
    t = F.col("_T")

    def role(account, kills=0, deaths=0, attacks=0, dealt=None, taken=None):
        return F.struct(
            F.col(account).alias("account_id"),
            F.lit(kills).alias("kills"),
            F.lit(deaths).alias("deaths"),
            F.lit(attacks).alias("attacks"),
            (F.col("damage") if dealt else F.lit(None).cast("double")).alias("dealt"),
            (F.col("damage") if taken else F.lit(None).cast("double")).alias("taken"),
        )

    roles = (
        F.when(t == _KILL, F.array(role("killer.accountId", kills=1), role("victim.accountId", deaths=1)))
        .when(t == _ATTACK, F.array(role("attacker.accountId", attacks=1)))
        .otherwise(F.array(role("attacker.accountId", dealt=True), role("victim.accountId", taken=True)))
    )
    contributions = (
        ev.select("match_id", F.explode(roles).alias("r"))
        .select("match_id", "r.*")
        .where(F.col("account_id").isNotNull())
    )
    return contributions.groupBy("match_id", "account_id").agg(
        F.sum("kills").cast("bigint").alias("kills"),
        F.sum("deaths").cast("bigint").alias("deaths"),
        F.sum("attacks").cast("bigint").alias("attacks"),
        F.coalesce(F.sum("dealt"), F.lit(0.0)).alias("damage_dealt"),
        F.coalesce(F.sum("taken"), F.lit(0.0)).alias("damage_taken"),
    )


def attack_hits(raw_telemetry: DataFrame) -> DataFrame:
    """Each attack with the damage events it caused, linked by (match_id, attack id).

    Attacks and damage events share the aggregation key, so the link is a
    single grouped pass rather than a join.
    """
    ev = events(raw_telemetry, ["_T", "attackId", "weapon.itemId", "attacker.accountId", "damage"], types=[_ATTACK, _DAMAGE])
    t = F.col("_T")
    is_attack = t == _ATTACK
    is_damage = t == _DAMAGE
    linked = (
        ev.where(F.col("attackId").isNotNull())
        .groupBy("match_id", F.col("attackId").alias("attack_id"))
        .agg(
            F.count_if(is_attack).alias("attacks"),
            F.min(F.when(is_attack, F.col("attacker.accountId"))).alias("attacker_account_id"),
            F.min(F.when(is_attack, F.col("weapon.itemId"))).alias("weapon_id"),
            F.count_if(is_damage).alias("hits"),
            F.coalesce(F.sum(F.when(is_damage, F.col("damage"))), F.lit(0.0)).alias("damage"),
        )
    )
    return linked.where(F.col("attacks") > 0).select(
        "match_id", "attack_id", "attacker_account_id", "weapon_id", "hits", "damage"
    )


def weapon_hit_rates(raw_telemetry: DataFrame) -> DataFrame:
    """Per weapon: attacks, attacks that hit, hit rate and total damage."""
    hits = attack_hits(raw_telemetry)
    return hits.groupBy("weapon_id").agg(
        F.count("*").alias("attacks"),
        F.count_if(F.col("hits") > 0).alias("hit_attacks"),
        (F.count_if(F.col("hits") > 0) / F.count("*")).cast("double").alias("hit_rate"),
        F.sum("damage").alias("damage"),
    )


def first_kills(raw_telemetry: DataFrame, k: int = 5) -> DataFrame:
    """The first k kills of each match in event-time order, with a total tie order."""
    return first_kills_of(events(raw_telemetry, KILL_PATHS, types=[_KILL]), k)


def first_kills_of(typed_events: DataFrame, k: int = 5) -> DataFrame:
    """``first_kills`` of events already parsed.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so at most k rows per match leave each task.
    """
    kills = kill_feed_from_events(typed_events)
    w = Window.partitionBy("match_id").orderBy(
        F.col("event_time").asc_nulls_last(),
        F.col("victim_name").asc_nulls_first(),
        F.col("killer_name").asc_nulls_first(),
        F.col("damage_type_category").asc_nulls_first(),
        F.col("seq").asc(),
    )
    return (
        kills.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("match_id", "rank", "event_time", "victim_name", "killer_name", "damage_type_category")
    )


def approx_damage_quantiles(raw_telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of damage per damage type category.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds the data shuffled per category. With accuracy 10,000
    the rank error is at most 0.01% of the group size.
    """
    ev = events(raw_telemetry, ["_T", "damageTypeCategory", "damage"], types=[_DAMAGE])
    rows = ev.where(
        (F.col("_T") == _DAMAGE) & F.col("damage").isNotNull() & ~F.isnan("damage")
    )
    q = F.percentile_approx("damage", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(F.col("damageTypeCategory").alias("damage_type_category"))
        .agg(F.count("*").alias("damage_events"), q.alias("q"))
        .select(
            "damage_type_category",
            "damage_events",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def kills_by_killer(raw_telemetry: DataFrame) -> DataFrame:
    """Per match with events: one row with killer NULL, plus kills per killer account.

    A single parse and aggregation: every event lands in its match's NULL-key
    row, and each LogPlayerKill with a killer also in that killer's row.
    """
    ev = events(raw_telemetry, ["_T", "killer.accountId"])
    is_kill = (F.col("_T") == _KILL) & F.col("killer.accountId").isNotNull()
    keys = F.when(is_kill, F.array(F.lit(None).cast("string"), F.col("killer.accountId"))).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    # ``is_match_row`` is an aggregate output, so filters on it stay above the
    # aggregation and both uses of this result share one parse.
    return (
        ev.select("match_id", F.explode(keys).alias("player_id"))
        .groupBy("match_id", "player_id")
        .agg(F.count("*").alias("rows"), F.max(F.col("player_id").isNull()).alias("is_match_row"))
    )


def reconcile_participant_kills(participants: DataFrame, raw_telemetry: DataFrame) -> DataFrame:
    """Participants whose document kill count differs from the kills their telemetry shows.

    Only matches with at least one telemetry event are compared. Telemetry is
    parsed once into one aggregate keyed by (match_id, killer or NULL); each
    participant probes it with two keys, its own id (its kills) and NULL (the
    match has events), so the join is an equi-join returning at most two rows
    per participant.
    """
    per_key = kills_by_killer(raw_telemetry).select(
        "match_id", F.col("player_id").alias("key"), "rows", "is_match_row"
    )
    doc = participants.groupBy("match_id", F.col("playerId").alias("player_id")).agg(
        F.sum(F.coalesce(F.col("kills"), F.lit(0))).cast("bigint").alias("doc_kills")
    )
    probes = doc.select(
        "match_id",
        "player_id",
        "doc_kills",
        F.explode(F.array(F.struct(F.lit(True).alias("marker"), F.lit(None).cast("string").alias("key")),
                          F.struct(F.lit(False).alias("marker"), F.col("player_id").alias("key")))).alias("p"),
    ).select("match_id", "player_id", "doc_kills", "p.marker", "p.key")
    hits = probes.join(
        per_key,
        (probes["match_id"] == per_key["match_id"])
        & probes["key"].eqNullSafe(per_key["key"])
        & (probes["marker"] == per_key["is_match_row"]),
        "left",
    )
    summary = hits.groupBy(probes["match_id"], probes["player_id"]).agg(
        F.first("doc_kills").alias("doc_kills"),
        F.bool_or(F.coalesce(per_key["is_match_row"], F.lit(False))).alias("has_events"),
        F.coalesce(F.sum(F.when(~probes["marker"], per_key["rows"])), F.lit(0)).cast("bigint").alias("telemetry_kills"),
    )
    return summary.where(F.col("has_events") & (F.col("doc_kills") != F.col("telemetry_kills"))).select(
        "match_id", "player_id", "doc_kills", "telemetry_kills"
    )


def survival_times(raw_telemetry: DataFrame) -> DataFrame:
    """Per match and killed player: time of the first death and seconds since the match's first event.

    The match start is the earliest readable event time of the match (all
    event types); a death is a LogPlayerKill with the player as victim. One
    parse feeds one aggregation keyed by (match_id, victim or NULL): the NULL
    row of a match holds its start, attached to the match's death rows with a
    window over the aggregate (one row per killed player and match).
    """
    ev = events(raw_telemetry, ["_T", "_D", "victim.accountId"])
    t = utc_instant(F.col("_D"))
    is_death = (F.col("_T") == _KILL) & F.col("victim.accountId").isNotNull() & t.isNotNull()
    keys = F.when(is_death, F.array(F.lit(None).cast("string"), F.col("victim.accountId"))).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    per_key = (
        ev.select("match_id", t.alias("t"), F.explode(keys).alias("account_id"))
        .groupBy("match_id", "account_id")
        .agg(
            F.min("t").alias("first_t"),
            F.count("*").alias("rows"),
            F.max(F.col("account_id").isNull()).alias("is_match_row"),
        )
    )
    by_match = Window.partitionBy("match_id")
    deaths = per_key.withColumn(
        "match_start", F.min(F.when(F.col("is_match_row"), F.col("first_t"))).over(by_match)
    ).where(~F.col("is_match_row"))
    return deaths.select(
        "match_id",
        "account_id",
        F.col("first_t").alias("death_time"),
        F.col("rows").alias("deaths"),
        seconds_between(F.col("first_t"), F.col("match_start")).alias("seconds_survived"),
    )


def team_placements(members: DataFrame, raw_telemetry: DataFrame) -> DataFrame:
    """Per roster: its document rank, members, members killed in telemetry and the last death.

    ``members`` are roster member rows (match_id, roster_id, rank, player_id).
    Deaths are each player's first LogPlayerKill as victim with a readable
    time, one aggregation keyed by (match, player); both sides are per-player
    tables joined on (match_id, player id).
    """
    ev = events(raw_telemetry, ["_T", "_D", "victim.accountId"], types=[_KILL])
    deaths = (
        ev.where((F.col("_T") == _KILL) & F.col("victim.accountId").isNotNull())
        .select("match_id", F.col("victim.accountId").alias("player_id"), utc_instant(F.col("_D")).alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("match_id", "player_id")
        .agg(F.min("t").alias("death_time"))
    )
    joined = members.join(deaths, ["match_id", "player_id"], "left")
    return joined.groupBy("match_id", "roster_id").agg(
        F.min("rank").alias("rank"),
        F.count("*").alias("members"),
        F.count("death_time").alias("members_killed"),
        F.max("death_time").alias("last_death_time"),
    )


# Passes over the kill graph between two checkpoints of the scores.
STRENGTH_PASSES = 4


def player_strength(raw_telemetry: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """Rate players over all matches: killing a strong player counts for more than killing a weak one.

    A player's score is ``1 - damping`` plus ``damping`` times the scores of the
    players they killed, each shared out among that player's killers by kills.
    Kills without a killer or victim, or of oneself, don't count. Kills are first
    reduced to one row per (killer, victim); every pass is one join and one
    aggregation over these. Passes go on until no score moves by more than
    ``tolerance * (1 - damping)``, which bounds every score's relative error by
    ``tolerance``.
    """
    checkpoint_root(raw_telemetry.sparkSession)
    ev = events(raw_telemetry, ["_T", "killer.accountId", "victim.accountId"], types=[_KILL])
    pairs = (
        ev.where("killer.accountId != victim.accountId")
        .groupBy(F.col("killer.accountId").alias("winner"), F.col("victim.accountId").alias("loser"))
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    roles = pairs.select(F.col("winner").alias("account_id"), F.col("n").alias("kills"), F.lit(0).alias("deaths")).unionByName(
        pairs.select(F.col("loser").alias("account_id"), F.lit(0).alias("kills"), F.col("n").alias("deaths"))
    )
    players = roles.groupBy("account_id").agg(F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths")).checkpoint()
    # A link of every player to themselves, worth nothing, keeps players without kills and carries the score before.
    own = players.select(F.col("account_id").alias("winner"), F.col("account_id").alias("loser"), F.lit(0.0).alias("share"))
    links = (
        pairs.join(players, F.col("loser") == F.col("account_id"))
        .select("winner", "loser", (F.col("n") / F.col("deaths")).alias("share"))
        .unionByName(own)
        .checkpoint()
    )
    scores = players.select("account_id", F.lit(1.0).alias("score"))
    moved = float("inf")
    while moved > tolerance * (1 - damping):
        for _ in range(STRENGTH_PASSES):
            scores = (
                links.join(scores, F.col("loser") == F.col("account_id"))
                .groupBy("winner")
                .agg(
                    (F.lit(1 - damping) + F.lit(damping) * F.sum(F.col("share") * F.col("score"))).alias("score"),
                    F.max(F.when(F.col("winner") == F.col("loser"), F.col("score"))).alias("before"),
                )
                .withColumnRenamed("winner", "account_id")
            )
        scores = scores.checkpoint()
        moved = scores.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
    return players.join(scores, "account_id").select("account_id", "kills", "deaths", "score")


def revenge_kills(raw_telemetry: DataFrame) -> DataFrame:
    """Kills that a team mate of the victim avenged by killing the killer later in the match.

    Columns: match_id, kill_seq, revenge_seq (the first kill that avenges it),
    victim_id, killer_id, avenger_id and seconds between the two kills. Kills are
    ordered by event time, then seq; ones without a time, or without ids and teams
    of both players, take no part.

    A kill and its revenge meet in the timeline of the player who dies in the
    revenge and the team that takes it. Each timeline is walked once from its end,
    with the next revenge in hand and the next one by somebody else, which counts
    when the first avenger is the victim in person.
    """
    ev = events(
        raw_telemetry,
        ["_T", "_D", "victim.accountId", "victim.teamId", "killer.accountId", "killer.teamId"],
        types=[_KILL],
    )
    kills = ev.select(
        "match_id",
        F.struct(utc_instant(F.col("_D")).alias("time"), "seq").alias("at"),
        F.col("victim.accountId").alias("victim"),
        F.col("victim.teamId").alias("victim_team"),
        F.col("killer.accountId").alias("killer"),
        F.col("killer.teamId").alias("killer_team"),
    ).where("at.time IS NOT NULL AND victim IS NOT NULL AND victim_team IS NOT NULL AND killer IS NOT NULL AND killer_team IS NOT NULL")

    def role(player: str, team: str, revenge: bool):
        # Nobody avenges a kill by killing themselves.
        avenger = F.when(F.col("killer") != F.col("victim"), F.struct("at", F.col("killer").alias("id")))
        return F.struct(
            F.col(player).alias("player"),
            F.col(team).alias("team"),
            F.lit(revenge).alias("is_revenge"),
            (avenger if revenge else F.lit(None).cast("struct<at:struct<time:timestamp,seq:bigint>,id:string>")).alias("revenge"),
        )

    roles = F.inline(F.array(role("killer", "victim_team", False), role("victim", "killer_team", True)))
    timeline = kills.select("match_id", "at", "victim", roles)
    backwards = Window.partitionBy("match_id", "player", "team").orderBy(F.desc("at"), "is_revenge")
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    # Walking backwards, a revenge by another avenger than the one in hand makes that one "the next by somebody else".
    timeline = timeline.withColumn("next", F.last("revenge", ignorenulls=True).over(later))
    changed = F.when(F.col("revenge").isNotNull() & (F.col("next.id") != F.col("revenge.id")), F.col("next"))
    timeline = timeline.withColumn("changed", changed)
    timeline = timeline.withColumn("other", F.last("changed", ignorenulls=True).over(later)).where("NOT is_revenge")
    taken = F.when(F.col("next.id") != F.col("victim"), F.col("next")).otherwise(F.col("other"))
    return timeline.withColumn("taken", taken).where("taken IS NOT NULL").select(
        "match_id",
        F.col("at.seq").alias("kill_seq"),
        F.col("taken.at.seq").alias("revenge_seq"),
        F.col("victim").alias("victim_id"),
        F.col("player").alias("killer_id"),
        F.col("taken.id").alias("avenger_id"),
        seconds_between(F.col("taken.at.time"), F.col("at.time")).alias("seconds"),
    )
