"""Inbox analysis: who wrote how much in which thread, and who never got an answer.

A message export may hold the same message several times (overlapping
exports); a message is identified by ``msg_id`` and counted once.  The owner
of an inbox is recognised by exact equality of the sender with the owner's
display name, so case, trailing spaces and Unicode form all matter.

Plan shape of :func:`conversation_summary` (the base of most queries here):

1. drop repeated ``msg_id`` rows of the four needed columns (partial
   aggregation collapses copies before the shuffle, so even a message copied
   a million times stays cheap);
2. count messages per (owner, thread, sender) with a partial aggregate;
3. attach the owner's display name to these counts, not to the raw rows, so
   the join input is already aggregated (AQE broadcasts the accounts side
   only when its measured size is small, else sort-merges and splits skew);
4. one shuffle on (owner, thread) serves both the per-name grouping and the
   per-thread window that spreads the owner's count over the thread's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.functions.text import full_name
from inboxsweep.schemas import DEFAULT_MIN_MESSAGES


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``.

    Rows with the same ``msg_id`` are whole copies, so a plain ``distinct`` of
    a projection that keeps ``msg_id`` removes them; it plans as a hash
    aggregate on all kept columns, which spreads even a hot thread or owner
    evenly and collapses copies inside each map task before the shuffle.
    """
    if "msg_id" not in messages.columns:
        raise ValueError("unique_messages needs the msg_id column")
    return messages.distinct()


def split_by_owner(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct message with ``is_owner``: sender equals the owner's display name exactly.

    A null sender is never the owner.  Owners sharing a display name are each
    matched against their own rows only, because the join key is ``owner_id``.
    """
    msgs = unique_messages(messages.select("msg_id", "owner_id", "conversation_id", "sender"))
    names = accounts.select("owner_id", "display_name")
    return (msgs.join(names, "owner_id", "left")
            .select("msg_id", "owner_id", "conversation_id", "sender",
                    F.coalesce(F.col("sender") == F.col("display_name"), F.lit(False)).alias("is_owner")))


def thread_sender_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per (owner_id, conversation_id, sender), null keys kept as groups.

    Messages without a thread count for no sender, so each owner has one row for all of them.
    """
    return sender_counts(unique_messages(messages.select("msg_id", "owner_id", "conversation_id", "sender")))


def sender_counts(distinct_messages: DataFrame) -> DataFrame:
    """:func:`thread_sender_counts` of messages that hold each message once."""
    sender = F.when(F.col("conversation_id").isNotNull(), F.col("sender")).alias("sender")
    return distinct_messages.groupBy("owner_id", "conversation_id", sender).agg(F.count(F.lit(1)).alias("n"))


def conversation_summary(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per owner and thread, every other sender's count beside the owner's own count.

    Columns: owner_id, conversation_id, from_name, from_count, user_count.
    A thread without other senders gives one row with a null name and count 0;
    the null thread of an owner always gives exactly (owner_id, null, null, 0, 0).
    Null senders count for nobody but still make their thread exist.
    """
    return summary_from_counts(thread_sender_counts(messages), accounts)


def summary_from_counts(counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """The conversation summary from distinct-message counts per (owner_id, conversation_id, sender) in ``n``."""
    names = accounts.select("owner_id", "display_name")
    tagged = counts.join(names, "owner_id", "left")

    is_owner = F.coalesce(F.col("sender") == F.col("display_name"), F.lit(False))
    in_thread = F.col("conversation_id").isNotNull()
    other = F.when(in_thread & ~is_owner, F.col("sender"))
    per_name = (
        tagged.repartition("owner_id", "conversation_id")
        .groupBy("owner_id", "conversation_id", other.alias("from_name"))
        .agg(F.sum(F.when(other.isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("from_count"),
             F.sum(F.when(in_thread & is_owner, F.col("n")).otherwise(F.lit(0))).alias("owner_count"))
    )
    thread = Window.partitionBy("owner_id", "conversation_id")
    return (
        per_name
        .withColumn("user_count", F.sum("owner_count").over(thread))
        .withColumn("other_senders", F.count("from_name").over(thread))
        .filter(F.col("from_name").isNotNull() | (F.col("other_senders") == 0))
        .select("owner_id", "conversation_id", "from_name",
                F.col("from_count").cast("long").alias("from_count"),
                F.col("user_count").cast("long").alias("user_count"))
    )


def unreplied_conversations(summary: DataFrame) -> DataFrame:
    """Summary rows of threads where the owner wrote nothing (null rows included)."""
    return summary.filter(F.col("user_count") == 0)


def contact_full_names(contacts: DataFrame) -> DataFrame:
    """Contact rows with ``full_name`` = first name, space, last name (null if a part is null)."""
    return contacts.select("owner_id", "first_name", "last_name",
                           full_name("first_name", "last_name").alias("full_name"), "url")


def _qualifying(summary: DataFrame, min_messages: int) -> DataFrame:
    return summary.filter((F.col("user_count") == 0) & F.col("from_name").isNotNull()
                          & (F.col("from_count") >= min_messages))


def _named_contacts(contacts: DataFrame) -> DataFrame:
    # Contacts that can resolve a sender: a full name and a URL.
    return (contacts.filter(F.col("url").isNotNull())
            .select("owner_id", full_name("first_name", "last_name").alias("from_name"), "url")
            .filter(F.col("from_name").isNotNull()))


def removal_candidates(summary: DataFrame, contacts: DataFrame,
                       min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Contacts who sent ``min_messages`` or more messages in one thread the owner never wrote in.

    Counts are per thread and never summed.  The sender is matched to every
    contact row of the same owner whose full name equals it exactly and that
    has a URL: namesakes give one row each, and repeated contact rows repeat
    the output row.  The threshold is applied before the join, so the join
    only sees qualifying senders.
    """
    return (_qualifying(summary, min_messages)
            .join(_named_contacts(contacts), ["owner_id", "from_name"])
            .select("owner_id", "from_name", "from_count", "url"))


def candidate_review(messages: DataFrame, summary: DataFrame, contacts: DataFrame,
                     min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Per candidate profile, the unanswered messages behind it and whether that profile really sent them.

    ``own_messages`` counts those sent from the profile itself: 0 warns of a
    namesake.  ``answered_threads`` counts threads in which the profile wrote
    and the owner did too.  Message texts are read last, for the latest
    message of each candidate only.
    """
    msgs = messages.select("msg_id", "owner_id", "conversation_id", "sender", "sender_profile_url", "sent_at").distinct()
    leads = (_qualifying(summary, min_messages).join(_named_contacts(contacts).distinct(), ["owner_id", "from_name"])
             .select("owner_id", "conversation_id", F.col("from_name").alias("sender"), "url"))
    sheet = (msgs.join(leads, ["owner_id", "conversation_id", "sender"])
             .groupBy("owner_id", "url", "conversation_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sender_profile_url") == F.col("url")).alias("own"),
                  F.max(F.struct("sent_at", "msg_id", "sender")).alias("last"))
             .groupBy("owner_id", "url")
             .agg(F.count(F.lit(1)).alias("threads"), F.sum("n").alias("messages"), F.sum("own").alias("own_messages"),
                  F.max("last").alias("last"))
             .select("*", F.col("last.msg_id").alias("msg_id")))
    replied = summary.filter((F.col("user_count") > 0) & F.col("conversation_id").isNotNull())
    answered = (msgs.select("owner_id", F.col("sender_profile_url").alias("url"), "conversation_id")
                .join(leads.select("owner_id", "url").distinct(), ["owner_id", "url"], "left_semi").distinct()
                .join(replied.select("owner_id", "conversation_id"), ["owner_id", "conversation_id"], "left_semi")
                .groupBy("owner_id", "url").agg(F.count(F.lit(1)).alias("answered")))
    texts = (messages.select("msg_id", "content").join(sheet.select("msg_id"), "msg_id", "left_semi")
             .dropDuplicates(["msg_id"]))
    return (sheet.join(answered, ["owner_id", "url"], "left").join(texts, "msg_id", "left")
            .select("owner_id", "url", F.col("last.sender").alias("from_name"), "threads", "messages", "own_messages",
                    F.coalesce("answered", F.lit(0)).cast("long").alias("answered_threads"),
                    F.col("last.sent_at").alias("last_sent_at"), F.col("content").alias("last_message")))


def unmatched_senders(summary: DataFrame, contacts: DataFrame,
                      min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Qualifying unreplied senders that match no contact with a URL (what the candidate join drops)."""
    return (_qualifying(summary, min_messages)
            .join(_named_contacts(contacts).select("owner_id", "from_name"), ["owner_id", "from_name"], "left_anti")
            .select("owner_id", "conversation_id", "from_name", "from_count"))


def namesake_contacts(contacts: DataFrame) -> DataFrame:
    """Full names that map to two or more distinct URLs in one owner's contacts."""
    return (contacts.select("owner_id", full_name("first_name", "last_name").alias("full_name"), "url")
            .filter(F.col("full_name").isNotNull())
            .groupBy("owner_id", "full_name")
            .agg(F.count_distinct("url").alias("url_count"), F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("url_count") >= 2))


def messages_per_sender(messages: DataFrame) -> DataFrame:
    """Distinct messages per owner and exact sender name; null senders give no row."""
    msgs = unique_messages(messages.select("msg_id", "owner_id", "sender"))
    return (msgs.filter(F.col("sender").isNotNull())
            .groupBy("owner_id", "sender").agg(F.count(F.lit(1)).alias("message_count")))


def messages_per_conversation(messages: DataFrame) -> DataFrame:
    """Distinct messages per owner and non-null thread, null senders included."""
    msgs = unique_messages(messages.select("msg_id", "owner_id", "conversation_id"))
    return (msgs.filter(F.col("conversation_id").isNotNull())
            .groupBy("owner_id", "conversation_id").agg(F.count(F.lit(1)).alias("message_count")))


def top_per_owner(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per owner in ``order``, numbered from 1.

    ``row_number() <= k`` is planned as a window group limit, which also runs
    before the shuffle, so a very active owner sends at most ``k`` rows per
    map task instead of all of its rows.
    """
    w = Window.partitionBy("owner_id").orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_senders(per_sender: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most active senders per owner; ties by sender name in binary order."""
    return (top_per_owner(per_sender, [F.desc("message_count"), F.asc("sender")], k)
            .select("owner_id", "rank", "sender", "message_count"))


def top_conversations(per_thread: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest threads per owner; ties by thread id in binary order."""
    return (top_per_owner(per_thread, [F.desc("message_count"), F.asc("conversation_id")], k)
            .select("owner_id", "rank", "conversation_id", "message_count"))


def rank_unreplied(unreplied: DataFrame, n: int = 20) -> DataFrame:
    """Unreplied rows by sender count, descending, the first ``n`` per owner."""
    order = [F.desc("from_count"), F.asc_nulls_last("conversation_id"), F.asc_nulls_last("from_name")]
    return (top_per_owner(unreplied, order, n)
            .select("owner_id", "rank", "conversation_id", "from_name", "from_count"))


def duplicate_message_rows(messages: DataFrame) -> DataFrame:
    """Per owner: stored rows, distinct messages and the difference (copies)."""
    return (messages.groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("msg_id").alias("distinct_messages"))
            .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_messages")))


def shared_candidates(summary: DataFrame, contacts: DataFrame, min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Per candidate profile URL: how many owners would remove it, over how many unanswered threads.

    A URL flagged by many owners is typically a mass sender.  Columns: url,
    owners (distinct owners), threads (distinct qualifying threads) and
    messages (the sum of their per-thread counts).  Repeated contact rows do
    not count twice; namesakes credit each of their URLs.
    """
    pairs = (_qualifying(summary, min_messages)
             .join(_named_contacts(contacts).distinct(), ["owner_id", "from_name"])
             .select("url", "owner_id", "conversation_id", "from_count"))
    threads = pairs.groupBy("url", "owner_id", "conversation_id").agg(F.sum("from_count").alias("from_count"))
    return (threads.groupBy("url")
            .agg(F.count_distinct("owner_id").alias("owners"), F.count(F.lit(1)).alias("threads"),
                 F.sum("from_count").alias("messages")))


def _by_owner_or_profile(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    # Distinct messages with ``is_owner``: sent under the owner's name or from the owner's profile.
    msgs = unique_messages(messages.select("msg_id", "owner_id", "conversation_id", "sender", "sender_profile_url",
                                           "recipients", "sent_at"))
    own = (F.coalesce(F.col("sender") == F.col("display_name"), F.lit(False))
           | F.coalesce(F.col("sender_profile_url") == F.col("profile_url"), F.lit(False)))
    return (msgs.join(accounts.select("owner_id", "display_name", "profile_url"), "owner_id", "left")
            .withColumn("is_owner", own).withColumn("has_account", F.col("display_name").isNotNull())
            .drop("sender", "display_name", "profile_url"))


def contact_overview(messages: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per contact of an owner: messages received from the profile and sent to one of its names, and the last of each.

    ``recipients`` is a list of names set apart by commas.  A message to a name that several contacts
    share counts for each of them, and once for a contact that it names twice.
    """
    msgs = _by_owner_or_profile(messages, accounts)
    listed = contacts.filter(F.col("url").isNotNull())
    received = (msgs.filter(~F.col("is_owner"))
                .groupBy("owner_id", F.col("sender_profile_url").alias("url"))
                .agg(F.count(F.lit(1)).alias("received"), F.max("sent_at").alias("last_received_at")))
    names = (listed.select("owner_id", F.trim(full_name("first_name", "last_name")).alias("name"), "url")
             .filter(F.col("name") != "").distinct())
    addressed = F.array_distinct(F.transform(F.split("recipients", ","), lambda name: F.trim(name)))
    sent = (msgs.filter("is_owner").select("owner_id", "msg_id", "sent_at", F.explode(addressed).alias("name"))
            .join(names, ["owner_id", "name"]).select("owner_id", "url", "msg_id", "sent_at").distinct()
            .groupBy("owner_id", "url").agg(F.count(F.lit(1)).alias("sent"), F.max("sent_at").alias("last_sent_at")))
    return (listed.select("owner_id", "url").distinct()
            .join(received, ["owner_id", "url"], "left").join(sent, ["owner_id", "url"], "left")
            .select("owner_id", "url", F.coalesce("received", F.lit(0)).cast("long").alias("received"),
                    F.coalesce("sent", F.lit(0)).cast("long").alias("sent"), "last_received_at", "last_sent_at"))


def overlooked_candidates(messages: DataFrame, accounts: DataFrame, contacts: DataFrame, candidates: DataFrame,
                          min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Contacts with ``min_messages`` or more messages in a thread since the owner last wrote there.

    Senders are known by their profile, so the spelling of a name doesn't matter.  ``candidates``
    (owner_id, url) are left out.  The owner's last message is one row per thread, joined to the other
    messages, so a very long thread is never gathered in one task.
    """
    thread = ["owner_id", "conversation_id"]
    msgs = (_by_owner_or_profile(messages, accounts).filter(F.col("conversation_id").isNotNull() & F.col("has_account"))
            .withColumn("at", F.struct("sent_at", "msg_id")))
    replies = msgs.filter("is_owner").groupBy(*thread).agg(F.max("at").alias("reply"))
    people = (contacts.filter(F.col("url").isNotNull()).select("owner_id", "url")
              .join(candidates, ["owner_id", "url"], "left_anti"))
    return (msgs.filter(~F.col("is_owner")).withColumnRenamed("sender_profile_url", "url")
            .join(people, ["owner_id", "url"], "left_semi").join(replies, thread, "left")
            .filter(F.col("reply").isNull() | (F.col("at") > F.col("reply")))
            .groupBy(*thread, "url")
            .agg(F.count(F.lit(1)).alias("unanswered"), F.max("reply.sent_at").alias("last_reply_at"),
                 F.max("sent_at").alias("last_sent_at"))
            .filter(F.col("unanswered") >= min_messages))
