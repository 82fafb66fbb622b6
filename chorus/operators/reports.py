"""Group reports derived from the message log and the directory.

Every report aggregates the log to one row per sender (or per sender and day, or per
pair of correspondents) before joining the directory, so a very active sender is
absorbed by the map-side partial aggregate and each join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions import calendar_date, ratio_half_up, week_start
from chorus.operators.activity import count_by_sender, group_order, member_message_counts, sort_by_group
from chorus.operators.ranking import dense_rank_desc
from chorus.session import cut_lineage, dealt_by_rows


def memberships(directory: DataFrame) -> DataFrame:
    """Distinct (group, username) pairs with a non-null username; a null group stays a group."""
    return directory.select("group", "username").where(F.col("username").isNotNull()).distinct()


def _pair_counts(log: DataFrame) -> DataFrame:
    """Messages per (sender, receiver) with both ends known."""
    return (
        log.select("sender", "receiver")
        .where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
        .groupBy("sender", "receiver")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def silent_members(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct (group, username) members equal to no log sender."""
    senders = log.select(F.col("sender").alias("username")).where(F.col("username").isNotNull()).distinct()
    return memberships(directory).join(senders, "username", "left_anti").select("group", "username")


def group_activity_summary(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per group: directory rows, distinct members, active members, their messages, silent share."""
    counts = count_by_sender(log.select("sender"))
    per_member = (
        directory.select("group", "username")
        .groupBy("group", "username")
        .agg(F.count(F.lit(1)).alias("row_n"))
        .join(counts, F.col("username") == F.col("sender"), "left")
    )
    known = F.col("username").isNotNull()
    sent = F.coalesce(F.col("count"), F.lit(0))
    summary = per_member.groupBy("group").agg(
        F.sum("row_n").alias("member_rows"),
        F.count("username").alias("members"),
        F.count(F.when(known & (sent > 0), True)).alias("active_members"),
        F.sum(F.when(known, sent).otherwise(0)).alias("messages"),
    )
    return summary.select(
        "group",
        F.col("member_rows").cast("long"),
        F.col("members").cast("long"),
        F.col("active_members").cast("long"),
        F.col("messages").cast("long"),
        F.when(F.col("members") > 0, 1 - F.col("active_members") / F.col("members")).alias("silent_share"),
    )


def messages_per_user_rollup(log: DataFrame, directory: DataFrame) -> DataFrame:
    """The group report with totals per group plus one grand-total row (level 'all')."""
    mc = member_message_counts(log, directory)
    groups = mc.groupBy("group").agg(F.count(F.lit(1)).alias("member_rows"), F.sum("count").alias("messages"), F.lit(0).alias("_total"))
    # A total over no groups is still a row, so an empty directory has its 'all' row too.
    total = groups.agg(
        F.lit(None).cast("string").alias("group"), F.coalesce(F.sum("member_rows"), F.lit(0)).alias("member_rows"),
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"), F.lit(1).alias("_total"),
    )
    rolled = groups.unionByName(total)
    return rolled.select(
        F.when(F.col("_total") == 1, "all").otherwise("group").alias("level"),
        "group",
        F.col("member_rows").cast("long"),
        F.col("messages").cast("long"),
        ratio_half_up("messages", "member_rows").alias("messages_per_user"),
    )


def messages_received_per_user(log: DataFrame, directory: DataFrame) -> DataFrame:
    """As the group report, counting messages received instead of sent."""
    received = count_by_sender(log.select(F.col("receiver").alias("sender")))
    joined = directory.select("group", "username").join(received, F.col("username") == F.col("sender"), "left")
    agg = joined.groupBy("group").agg(
        ratio_half_up(F.sum(F.coalesce("count", F.lit(0))), F.count(F.lit(1))).alias("messages_received_per_user")
    )
    return sort_by_group(agg)


def intra_group_messages_per_user(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per group: mean messages a directory row's user sent inside the group, and the share sent outside."""
    members = memberships(directory)
    pairs = _pair_counts(log)
    # Rows with a null receiver still count as sent (outside) for the share.
    to_null = (
        log.select("sender").where(F.col("receiver").isNull() & F.col("sender").isNotNull())
        .groupBy("sender").agg(F.count(F.lit(1)).alias("n")).withColumn("receiver", F.lit(None).cast("string"))
    )
    all_pairs = pairs.unionByName(to_null)
    sent = all_pairs.join(members.withColumnRenamed("username", "sender"), "sender")
    receiver_in = members.select(F.col("group").alias("r_group"), F.col("username").alias("r_user"), F.lit(True).alias("inside"))
    tagged = sent.join(
        receiver_in,
        F.col("group").eqNullSafe(F.col("r_group")) & (F.col("receiver") == F.col("r_user")),
        "left",
    )
    per_member = tagged.groupBy("group", "sender").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"),
        F.sum("n").alias("total"),
    )
    share = per_member.groupBy("group").agg(
        F.sum("total").alias("total"), F.sum(F.col("total") - F.col("within")).alias("outside")
    )
    rows = directory.select("group", "username").join(
        per_member.select(F.col("group").alias("m_group"), "sender", "within"),
        F.col("group").eqNullSafe(F.col("m_group")) & (F.col("username") == F.col("sender")),
        "left",
    )
    value = rows.groupBy("group").agg(
        ratio_half_up(F.sum(F.coalesce("within", F.lit(0))), F.count(F.lit(1))).alias("intra_messages_per_user")
    )
    out = value.join(
        share.select(F.col("group").alias("s_group"), "total", "outside"),
        F.col("group").eqNullSafe(F.col("s_group")),
        "left",
    ).select(
        "group",
        "intra_messages_per_user",
        F.when(F.col("total") > 0, F.col("outside") / F.col("total")).alias("outside_share"),
    )
    return sort_by_group(out)


def group_to_group_matrix(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Messages from members of each group to members of each group (a user in two groups adds to both)."""
    members = memberships(directory)
    pairs = _pair_counts(log)
    s = members.select(F.col("group").alias("sender_group"), F.col("username").alias("sender"))
    r = members.select(F.col("group").alias("receiver_group"), F.col("username").alias("receiver"))
    return (
        pairs.join(s, "sender").join(r, "receiver")
        .groupBy("sender_group", "receiver_group")
        .agg(F.sum("n").cast("long").alias("messages"))
    )


def top_senders_per_group(log: DataFrame, directory: DataFrame, k: int = 10) -> DataFrame:
    """The k most active members of each group, by messages sent then username.

    ``row_number() <= k`` plans as a per-partition group limit before the shuffle, so a
    large group sends at most k rows per map task to the final ranking.
    """
    counts = count_by_sender(log.select("sender")).where(F.col("sender").isNotNull())
    active = memberships(directory).join(counts, F.col("username") == F.col("sender")).select(
        "group", "username", F.col("count").alias("messages")
    )
    w = Window.partitionBy("group").orderBy(F.col("messages").desc(), F.col("username").asc())
    return (
        active.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("group", F.col("rank").cast("int"), "username", F.col("messages").cast("long"))
    )


def daily_message_counts(log: DataFrame) -> DataFrame:
    """Per date text: rows, distinct non-null senders and receivers."""
    return log.groupBy("date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("sender").alias("senders"),
        F.countDistinct("receiver").alias("receivers"),
    )


def sender_receiver_pairs(log: DataFrame) -> DataFrame:
    """Messages per ordered pair with the count in the opposite direction.

    Both directions are counted in one aggregation keyed by the unordered pair, so
    no self-join of the pair table is needed.
    """
    known = log.select("sender", "receiver").where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    lo, hi = F.least("sender", "receiver"), F.greatest("sender", "receiver")
    by_pair = known.groupBy(lo.alias("a"), hi.alias("b")).agg(
        F.count(F.when(F.col("sender") == lo, True)).alias("ab"),
        F.count(F.when(F.col("sender") != lo, True)).alias("ba"),
    )
    forward = by_pair.where(F.col("ab") > 0).select(
        F.col("a").alias("sender"), F.col("b").alias("receiver"), F.col("ab").alias("messages"),
        F.when(F.col("a") == F.col("b"), F.col("ab")).otherwise(F.col("ba")).alias("replies"),
    )
    backward = by_pair.where((F.col("ba") > 0) & (F.col("a") != F.col("b"))).select(
        F.col("b").alias("sender"), F.col("a").alias("receiver"), F.col("ba").alias("messages"), F.col("ab").alias("replies")
    )
    return forward.unionByName(backward).select(
        "sender", "receiver", F.col("messages").cast("long"), F.col("replies").cast("long")
    )


def _nearest_rank(p: int) -> F.Column:
    """Smallest value whose cumulative frequency reaches position ceil(p * n / 100)."""
    return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * p / 100), F.col("count")))


def member_activity_percentiles(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th percentile and max of messages per directory row.

    Works on a histogram of (group, count) rather than on the members themselves, so a
    group with millions of members becomes a few hundred histogram rows.
    """
    hist = member_message_counts(log, directory).groupBy("group", "count").agg(F.count(F.lit(1)).alias("freq"))
    by_group = Window.partitionBy("group")
    running = by_group.orderBy("count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("freq").over(running)).withColumn("n", F.sum("freq").over(by_group))
    return hist.groupBy("group").agg(
        _nearest_rank(50).cast("long").alias("p50"),
        _nearest_rank(90).cast("long").alias("p90"),
        F.max("count").cast("long").alias("max"),
    )


def message_length_by_group(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per group: messages its members sent, how many had text, mean and max length in code points."""
    length = F.char_length("message")
    per_sender = log.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("message").alias("with_text"),
        F.sum(length).alias("chars"),
        F.max(length).alias("max_chars"),
    )
    joined = memberships(directory).join(per_sender, F.col("username") == F.col("sender"))
    agg = joined.groupBy("group").agg(
        F.sum("messages").alias("messages"),
        F.sum("with_text").alias("with_text"),
        F.sum("chars").alias("chars"),
        F.max("max_chars").alias("max_chars"),
    )
    return agg.select(
        "group",
        F.col("messages").cast("long"),
        F.col("with_text").cast("long"),
        F.when(F.col("with_text") > 0, F.col("chars") / F.col("with_text")).alias("avg_chars"),
        F.col("max_chars").cast("int"),
    )


def member_activity_span(log: DataFrame, directory: DataFrame) -> DataFrame:
    """For each directory member who sent: messages, first and last valid day, active days."""
    rows = log.count()
    per_day = dealt_by_rows(log.select("sender", calendar_date("date").alias("day")), rows, "sender", "day").groupBy("sender", "day").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_sender = dealt_by_rows(per_day, rows, "sender").groupBy("sender").agg(
        F.sum("n").alias("messages"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("day").alias("active_days"),
    )
    usernames = directory.select(F.col("username").alias("sender")).where(F.col("sender").isNotNull()).distinct()
    return per_sender.join(usernames, "sender", "left_semi").select(
        F.col("sender").alias("username"),
        F.col("messages").cast("long"),
        "first_date",
        "last_date",
        F.col("active_days").cast("long"),
    )


def weekly_active_members(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct members of each group who sent in each Monday-to-Sunday week."""
    weeks = (
        log.select("sender", week_start(calendar_date("date")).alias("week_start"))
        .where(F.col("week_start").isNotNull() & F.col("sender").isNotNull())
        .distinct()
    )
    return (
        memberships(directory)
        .join(weeks, F.col("username") == F.col("sender"))
        .groupBy("group", "week_start")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )


def new_senders_by_date(log: DataFrame) -> DataFrame:
    """How many senders send for the first time on each valid day."""
    firsts = (
        log.select("sender", calendar_date("date").alias("day"))
        .where(F.col("sender").isNotNull() & F.col("day").isNotNull())
        .groupBy("sender")
        .agg(F.min("day").alias("date"))
    )
    return firsts.groupBy("date").agg(F.count(F.lit(1)).alias("new_senders"))


def group_activity_rank(report: DataFrame) -> DataFrame:
    """Dense rank of groups by messages_per_user, most active first.

    Ranked by ``dense_rank_desc``, which sorts only the distinct values and spreads
    them over range partitions, so no single task holds every group.
    """
    ranked = dense_rank_desc(report.select("group", "messages_per_user"), "messages_per_user")
    return ranked.select("group", "messages_per_user", F.col("rank").cast("int"))


def _group_sizes(directory: DataFrame) -> DataFrame:
    return directory.groupBy("group").agg(F.count(F.lit(1)).alias("member_rows"))


def messages_per_user_by_period(log: DataFrame, directory: DataFrame, period, name: str, slots: int = 16) -> DataFrame:
    """The group report for every pair of a directory group and a period of the log.

    ``period`` maps a log row to its period (null rows are left out).  The output is by
    definition the full group-by-period grid.  Groups hash into rows of slots and periods
    into columns of slots; each group is repeated over the columns and each period over the
    rows, and an equi-join on both slots then meets every pair once, spread over
    ``slots * slots`` keys whatever the number of groups and periods.
    """
    rows = log.select("sender", period.alias(name)).where(F.col(name).isNotNull())
    per_sender = rows.groupBy("sender", name).agg(F.count(F.lit(1)).alias("n"))
    sums = (
        directory.select("group", "username")
        .join(per_sender, F.col("username") == F.col("sender"))
        .groupBy("group", name)
        .agg(F.sum("n").alias("messages"))
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))
    sizes = _group_sizes(directory).withColumns({"_row": F.pmod(F.hash("group"), F.lit(slots)), "_column": every})
    periods = rows.select(name).distinct().withColumns({"_column": F.pmod(F.hash(name), F.lit(slots)), "_row": every})
    grid = sizes.join(periods, ["_row", "_column"]).select("group", name, "member_rows")
    joined = grid.join(
        sums.select(F.col("group").alias("s_group"), F.col(name).alias("s_period"), "messages"),
        F.col("group").eqNullSafe(F.col("s_group")) & (F.col(name) == F.col("s_period")),
        "left",
    )
    return joined.select(
        "group", name, ratio_half_up(F.coalesce("messages", F.lit(0)), "member_rows").alias("messages_per_user")
    )


def report_change_since_cutoff(log: DataFrame, directory: DataFrame, cutoff: str = "2021-07-01") -> DataFrame:
    """Each group's report on valid days before ``cutoff`` and on the whole log, and the change."""
    day = calendar_date("date")
    per_sender = log.groupBy("sender").agg(
        F.count(F.lit(1)).alias("all_n"),
        F.count(F.when(day < F.lit(cutoff).cast("date"), True)).alias("before_n"),
    )
    joined = directory.select("group", "username").join(per_sender, F.col("username") == F.col("sender"), "left")
    rows = F.count(F.lit(1))
    agg = joined.groupBy("group").agg(
        ratio_half_up(F.sum(F.coalesce("before_n", F.lit(0))), rows).alias("before"),
        ratio_half_up(F.sum(F.coalesce("all_n", F.lit(0))), rows).alias("after"),
    )
    return agg.select("group", "before", "after", F.round(F.col("after") - F.col("before"), 2).alias("change"))


def normalized_messages_per_user(log: DataFrame, directory: DataFrame) -> DataFrame:
    """The group report matching trimmed, lower-cased names, each member counted once."""
    from chorus.functions import normalized_name

    members = (
        directory.select("group", normalized_name("username").alias("member"))
        .where(F.col("member").isNotNull() & (F.col("member") != ""))
        .distinct()
    )
    sent = log.select(normalized_name("sender").alias("s")).where(F.col("s").isNotNull()).groupBy("s").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = members.join(sent, F.col("member") == F.col("s"), "left")
    agg = joined.groupBy("group").agg(
        ratio_half_up(F.sum(F.coalesce("n", F.lit(0))), F.count(F.lit(1))).alias("messages_per_user")
    )
    return agg.orderBy(group_order())


def sender_streaks(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Each sending member's longest run of consecutive valid days with a message.

    Gaps and islands: over a member's distinct active days in order, day minus its
    rank is constant along a run.  A window holds one member's distinct days, at most
    one row per calendar day, however many messages the member wrote.  The earliest
    of equally long runs is reported.
    """
    rows = log.count()
    sent = log.select("sender", calendar_date("date").alias("day")).where(F.col("day").isNotNull() & F.col("sender").isNotNull())
    days = dealt_by_rows(sent, rows, "sender", "day").distinct()
    usernames = directory.select(F.col("username").alias("sender")).where(F.col("sender").isNotNull()).distinct()
    days = dealt_by_rows(days, rows, "sender").join(usernames, "sender", "left_semi")
    ranked = days.withColumn("k", F.row_number().over(Window.partitionBy("sender").orderBy("day")))
    runs = ranked.groupBy("sender", F.date_sub("day", F.col("k")).alias("island")).agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start")
    )
    best = runs.groupBy("sender").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("start"))).alias("best"),
        F.sum("length").alias("active_days"),
    )
    return best.select(
        F.col("sender").alias("username"),
        (-F.col("best.neg")).cast("int").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("active_days").cast("long"),
    )


def group_churn_by_month(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per group and calendar month of the log: members active, retained, lost and gained.

    A member is active in a month when they sent on a valid day of it.  Against the
    previous calendar month: retained were active in both, lost only in the previous,
    gained only in this one.  Months are those holding valid log rows; the first of
    them has no previous month and counts everyone active as gained.
    """
    month = F.trunc(calendar_date("date"), "month")
    active_senders = log.select("sender", month.alias("month")).where(
        F.col("month").isNotNull() & F.col("sender").isNotNull()
    ).distinct()
    months = log.select(month.alias("month")).where(F.col("month").isNotNull()).distinct()
    active = memberships(directory).join(active_senders, F.col("username") == F.col("sender")).select(
        "group", "username", "month"
    )
    previous = active.select(
        F.col("group").alias("p_group"), F.col("username").alias("p_user"), F.add_months("month", 1).alias("p_month")
    )
    both = active.join(
        previous,
        F.col("group").eqNullSafe(F.col("p_group")) & (F.col("username") == F.col("p_user"))
        & (F.col("month") == F.col("p_month")),
        "full",
    ).select(
        F.coalesce("month", "p_month").alias("month"),
        F.when(F.col("username").isNotNull(), F.col("group")).otherwise(F.col("p_group")).alias("group"),
        F.col("username").isNotNull().alias("now"),
        F.col("p_user").isNotNull().alias("before"),
    )
    counted = both.join(months, "month", "left_semi").groupBy("group", "month").agg(
        F.count(F.when(F.col("now"), True)).alias("active_members"),
        F.count(F.when(F.col("now") & F.col("before"), True)).alias("retained"),
        F.count(F.when(~F.col("now") & F.col("before"), True)).alias("lost"),
        F.count(F.when(F.col("now") & ~F.col("before"), True)).alias("gained"),
    )
    return counted.select(
        "group", F.date_format("month", "yyyy-MM").alias("month"),
        *[F.col(c).cast("long") for c in ("active_members", "retained", "lost", "gained")],
    )


def reply_pairs_by_day(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per sender group and valid day: messages, and those answered by their receiver that day or the next.

    A message a->b on day d is answered when some message b->a is dated d or d+1,
    that is when its first reply on or after d (``_first_reply_day``) is at most d+1.
    A message counts once in every group of its sender.
    """
    matched = _first_reply_day(log).select(
        "sender", "day", "n", (F.datediff("reply_day", "day") <= 1).alias("answered")
    )
    per_sender = matched.groupBy("sender", "day").agg(
        F.sum("n").alias("messages"), F.sum(F.when(F.col("answered"), F.col("n")).otherwise(0)).alias("answered")
    )
    joined = memberships(directory).join(per_sender, F.col("username") == F.col("sender"))
    return joined.groupBy("group", F.col("day").alias("date")).agg(
        F.sum("messages").cast("long").alias("messages"), F.sum("answered").cast("long").alias("answered")
    )


def cross_group_bridges(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per user with correspondents: how many distinct correspondents, and how many groups they span.

    Correspondents are users exchanged messages with in either direction (oneself
    excluded); a correspondent counts toward every group they belong to.
    """
    links = 2 * log.count()
    pairs = log.where(F.col("sender") != F.col("receiver"))
    either = pairs.select(F.col("sender").alias("u"), F.col("receiver").alias("v")).union(
        pairs.select(F.col("receiver").alias("u"), F.col("sender").alias("v"))
    )
    both = dealt_by_rows(either, links, "u", "v").distinct()
    partners = both.groupBy("u").agg(F.count(F.lit(1)).alias("correspondents"))
    member_groups = directory.select(F.col("username").alias("v"), "group").where(
        F.col("v").isNotNull() & F.col("group").isNotNull()
    ).distinct()
    met = dealt_by_rows(both, links, "v").join(member_groups, "v").select("u", "group")
    reached = dealt_by_rows(met, links, "u", "group").distinct().groupBy("u").agg(
        F.count(F.lit(1)).alias("groups_reached")
    )
    return partners.join(reached, "u", "left").select(
        F.col("u").alias("username"), F.col("correspondents").cast("long"),
        F.coalesce("groups_reached", F.lit(0)).cast("long").alias("groups_reached"),
    )


def _first_reply_day(log: DataFrame) -> DataFrame:
    """[sender, receiver, day, n, reply_day]: per (sender, receiver, valid day), n messages and
    the earliest day on or after it on which the receiver wrote back (null if never).

    An as-of match, expressed without a range join: both directions of a pair of users
    share one window partition, keyed by the unordered pair, and are walked newest day
    first; the minimum day of the other direction within the frame of days at or after
    the row's own day is its first reply.  The log is reduced to one row per (sender,
    receiver, day) first, so a partition holds at most two rows per calendar day of
    the pair, however many messages the pair exchanged.  A message to oneself answers
    itself.
    """
    sent = (
        log.select("sender", "receiver", calendar_date("date").alias("day"))
        .where(F.col("sender").isNotNull() & F.col("receiver").isNotNull() & F.col("day").isNotNull())
        .groupBy("sender", "receiver", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    forward = F.col("sender") < F.col("receiver")
    newest_first = Window.partitionBy(
        F.least("sender", "receiver"), F.greatest("sender", "receiver")
    ).orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    backward_days = F.min(F.when(F.col("sender") > F.col("receiver"), F.col("day"))).over(newest_first)
    forward_days = F.min(F.when(forward, F.col("day"))).over(newest_first)
    reply_day = (
        F.when(F.col("sender") == F.col("receiver"), F.col("day"))
        .when(forward, backward_days)
        .otherwise(forward_days)
    )
    return sent.withColumn("reply_day", reply_day)


def reply_latency_by_group(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per sender group: how long its members' messages wait for an answer, in whole days.

    A message a->b on a valid day d is answered when b later (or the same day) writes to
    a; its latency is the days from d to the first such message.  Per group: messages
    sent, those answered, the share never answered, and over answered messages the mean
    (two decimals, halves up), nearest-rank median and maximum latency.  Messages with a
    missing end or an invalid date are left out; a message counts once in every group
    of its sender.  Latencies are aggregated per (sender, latency) before the directory
    join, and the median works on a (group, latency) histogram.
    """
    matched = _first_reply_day(log).select(
        "sender", "n", F.datediff("reply_day", "day").alias("latency")
    )
    per_sender = matched.groupBy("sender", "latency").agg(F.sum("n").alias("n"))
    hist = (
        memberships(directory).join(per_sender, F.col("username") == F.col("sender"))
        .groupBy("group", "latency").agg(F.sum("n").alias("n"))
    )
    # One window pass per group over its histogram (unanswered rows sort last and add 0
    # to the running count), then one aggregate: no second pass or join for the totals.
    answered_n = F.when(F.col("latency").isNotNull(), F.col("n")).otherwise(F.lit(0))
    running = Window.partitionBy("group").orderBy(F.col("latency").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("cum", F.sum(answered_n).over(running)).withColumn(
        "total", F.sum(answered_n).over(Window.partitionBy("group"))
    )
    joined = hist.groupBy("group").agg(
        F.sum("n").alias("messages"),
        F.sum(answered_n).alias("answered"),
        F.sum(F.col("latency") * F.col("n")).alias("latency_days"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("total") / 2), F.col("latency"))).alias("median"),
        F.max("latency").alias("max"),
    )
    return joined.select(
        "group",
        F.col("messages").cast("long"),
        F.col("answered").cast("long"),
        ratio_half_up(F.col("messages") - F.col("answered"), "messages").alias("unanswered_share"),
        ratio_half_up("latency_days", "answered").alias("mean_latency_days"),
        F.col("median").cast("long").alias("median_latency_days"),
        F.col("max").cast("long").alias("max_latency_days"),
    )


def pair_reciprocity_by_group(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per sender group: members' ordered correspondent pairs and the share written back to at some time.

    One aggregate per unordered pair tells which directions occur, and each sender's pairs
    are counted before the directory is joined.
    """
    known = log.where(F.col("sender") != F.col("receiver"))
    upward = F.col("sender") < F.col("receiver")
    both = known.groupBy(F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b")).agg(
        F.max(upward).alias("a_wrote"), F.max(~upward).alias("b_wrote")
    )
    mutual = (F.col("a_wrote") & F.col("b_wrote")).cast("long")
    senders = both.select(
        F.explode(F.array(F.struct(F.col("a").alias("sender"), F.col("a_wrote").alias("wrote")), F.struct(F.col("b").alias("sender"), F.col("b_wrote").alias("wrote")))).alias("s"),
        mutual.alias("mutual"),
    ).where("s.wrote")
    per_sender = senders.groupBy("s.sender").agg(F.count(F.lit(1)).alias("n"), F.sum("mutual").alias("mutual"))
    found = memberships(directory).join(per_sender, F.col("username") == F.col("sender")).groupBy("group").agg(
        F.sum("n").alias("pairs"), F.sum("mutual").alias("reciprocated")
    )
    return found.withColumn("reciprocated_share", F.col("reciprocated") / F.col("pairs"))


def group_keywords(log: DataFrame, directory: DataFrame, top: int = 10) -> DataFrame:
    """Per group, the ``top`` words most characteristic of its members' messages: [group, rank, word, messages, score].

    The score is the log-likelihood ratio of a word's share of the group's messages against
    all other messages; only words more frequent inside than outside qualify.  Words are
    counted per sender before the directory is joined.
    """
    words = F.array_distinct(F.transform(F.split("message", r"[^\p{L}\p{Nd}]+"), F.lower))
    # The empty word stands for the message itself, so one pass counts words and messages.
    found = F.array_union(F.coalesce(words, F.array().cast("array<string>")), F.array(F.lit("")))
    # Most words of a sender occur once, so a task counts about as many as it reads; whole rows
    # are dealt out, which spreads a busy sender too.
    messages = dealt_by_rows(log.select("sender", "message", F.xxhash64(*log.columns).alias("row")), log.count(), "row")
    per_sender = messages.select("sender", F.explode(found).alias("word")).groupBy("sender", "word").agg(F.count(F.lit(1)).alias("k"))
    per_sender = cut_lineage(per_sender)
    overall = per_sender.groupBy("word").agg(F.sum("k").alias("all_k"))
    inside = cut_lineage(
        memberships(directory).join(per_sender, F.col("username") == F.col("sender")).groupBy("group", "word").agg(F.sum("k").alias("a"))
    )
    sizes = inside.where("word = ''").select(F.col("group").alias("of"), F.col("a").alias("n"))
    total = overall.where("word = ''").select(F.col("all_k").alias("total"))
    counted = (
        inside.where("word != ''").join(overall, "word").join(sizes, F.col("group").eqNullSafe(F.col("of"))).join(F.broadcast(total))
        .select("group", "word", "a", "n", (F.col("all_k") - F.col("a")).alias("b"), (F.col("total") - F.col("n")).alias("m"))
        .where("m > 0 AND a / n > b / m")
    )
    rate = (F.col("a") + F.col("b")) / (F.col("n") + F.col("m"))
    outside = F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (F.col("m") * rate))).otherwise(0.0)
    scored = counted.withColumn("score", 2 * (F.col("a") * F.log(F.col("a") / (F.col("n") * rate)) + outside))
    order = Window.partitionBy("group").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "group", "rank", "word", F.col("a").alias("messages"), "score"
    )
