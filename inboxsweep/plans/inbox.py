"""Inbox analysis jobs over ``inbox_messages``, ``accounts`` and ``contacts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxsweep.operators import inbox, profiling, sketches
from inboxsweep.schemas import CONTACTS, DEFAULT_MIN_MESSAGES, INBOX_MESSAGES
from inboxsweep.session import work_dir
from inboxsweep.sources.sinks import write_candidates, write_review
from inboxsweep.sources.tables import read_table, stored


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_messages")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox.conversation_summary(_messages(spark, data_dir), read_table(spark, data_dir, "accounts"))


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and thread, each other sender's message count beside the owner's own count."""
    return _summary(spark, data_dir)


def unreplied_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of threads where the owner sent nothing."""
    return inbox.unreplied_conversations(_summary(spark, data_dir))


def removal_candidates(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES,
                       out_dir: str | None = None) -> DataFrame:
    """Contacts with ``min_messages``+ messages in one thread the owner never wrote in.

    The list is also written as CSV per owner (header ``from name,from count,URL``,
    most messages first) to ``out_dir``, by default a new work folder.
    """
    found = inbox.removal_candidates(_summary(spark, data_dir), read_table(spark, data_dir, "contacts"), min_messages)
    found = stored(found, "candidates")  # computed once for the CSV files and the answer
    write_candidates(found, out_dir or work_dir(spark, "candidate-lists"))
    return found


def candidate_review(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES,
                     out_dir: str | None = None) -> DataFrame:
    """The sheet a member reviews before removing anyone: per candidate profile, the unanswered messages behind it.

    Also written as CSV per owner to ``out_dir``, by default a new work folder.
    """
    summary = stored(_summary(spark, data_dir), "summary")
    sheet = inbox.candidate_review(_messages(spark, data_dir), summary, read_table(spark, data_dir, "contacts"), min_messages)
    sheet = stored(sheet, "review")
    write_review(sheet, out_dir or work_dir(spark, "review-sheets"))
    return sheet


def overlooked_candidates(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Contacts who keep writing without an answer but aren't on the candidate list."""
    contacts = read_table(spark, data_dir, "contacts")
    listed = inbox.removal_candidates(_summary(spark, data_dir), contacts, min_messages)
    return inbox.overlooked_candidates(_messages(spark, data_dir), read_table(spark, data_dir, "accounts"), contacts,
                                       listed.select("owner_id", "url"), min_messages)


def unmatched_senders(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Qualifying unreplied senders who match no contact with a URL."""
    return inbox.unmatched_senders(_summary(spark, data_dir), read_table(spark, data_dir, "contacts"), min_messages)


def shared_candidates(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Candidate profile URLs with the number of owners and unanswered threads behind them."""
    return inbox.shared_candidates(_summary(spark, data_dir), read_table(spark, data_dir, "contacts"), min_messages)


def split_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message marked as the owner's or someone else's."""
    return inbox.split_by_owner(_messages(spark, data_dir), read_table(spark, data_dir, "accounts"))


def messages_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per owner and sender name, owners included."""
    return inbox.messages_per_sender(_messages(spark, data_dir))


def messages_per_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per owner and thread."""
    return inbox.messages_per_conversation(_messages(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most active senders per owner."""
    return inbox.top_senders(inbox.messages_per_sender(_messages(spark, data_dir)), k)


def top_conversations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` longest threads per owner."""
    return inbox.top_conversations(inbox.messages_per_conversation(_messages(spark, data_dir)), k)


def rank_unreplied(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Unreplied rows ranked by sender count, the first ``n`` per owner."""
    return inbox.rank_unreplied(inbox.unreplied_conversations(_summary(spark, data_dir)), n)


def contact_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows with the full name used to match senders."""
    return inbox.contact_full_names(read_table(spark, data_dir, "contacts"))


def namesake_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full names with more than one profile URL in an owner's contacts."""
    return inbox.namesake_contacts(read_table(spark, data_dir, "contacts"))


def duplicate_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: stored message rows, distinct messages and repeats."""
    return inbox.duplicate_message_rows(_messages(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column of the message and contact tables."""
    return profiling.column_profile({"inbox_messages": _messages(spark, data_dir),
                                     "contacts": read_table(spark, data_dir, "contacts")})


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per owner."""
    return sketches.approx_distinct_senders(_messages(spark, data_dir))


def approx_thread_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90 and p99 thread length per owner, by nearest rank (exact, from a length histogram); null without threads."""
    messages = _messages(spark, data_dir)
    quantiles = sketches.approx_thread_length_quantiles(inbox.messages_per_conversation(messages))
    return messages.select("owner_id").distinct().join(quantiles, "owner_id", "left")


def heavy_hitter_senders(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Senders of at least ``share`` of all messages, across owners."""
    return sketches.heavy_hitter_senders(_messages(spark, data_dir), share)


# What the jobs above return, stated as DuckDB SQL over the stored tables registered as views under
# their names; the tests compare the jobs above with these statements.

_SUMMARY_CTE = """
m AS (SELECT DISTINCT msg_id, owner_id, conversation_id, sender FROM inbox_messages),
t AS (SELECT m.*, coalesce(m.sender = a.display_name, false) AS is_owner
      FROM m LEFT JOIN accounts a USING (owner_id)),
threads AS (SELECT owner_id, conversation_id,
                   CASE WHEN conversation_id IS NULL THEN 0 ELSE count(*) FILTER (WHERE is_owner) END AS user_count
            FROM t GROUP BY owner_id, conversation_id),
senders AS (SELECT owner_id, conversation_id, sender AS from_name, count(*) AS from_count
            FROM t WHERE conversation_id IS NOT NULL AND NOT is_owner AND sender IS NOT NULL
            GROUP BY owner_id, conversation_id, sender),
summary AS (SELECT th.owner_id, th.conversation_id, s.from_name,
                   CAST(coalesce(s.from_count, 0) AS BIGINT) AS from_count, CAST(th.user_count AS BIGINT) AS user_count
            FROM threads th LEFT JOIN senders s
              ON s.owner_id = th.owner_id AND s.conversation_id = th.conversation_id)
"""

CONVERSATION_SUMMARY_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary"

UNREPLIED_CONVERSATIONS_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary WHERE user_count = 0"

_QUALIFYING = "user_count = 0 AND from_name IS NOT NULL AND from_count >= 3"

REMOVAL_CANDIDATES_SQL = f"""WITH {_SUMMARY_CTE}
SELECT s.owner_id, s.from_name, s.from_count, c.url
FROM summary s JOIN contacts c
  ON c.owner_id = s.owner_id AND c.first_name || ' ' || c.last_name = s.from_name
WHERE {_QUALIFYING} AND c.url IS NOT NULL"""

UNMATCHED_SENDERS_SQL = f"""WITH {_SUMMARY_CTE}
SELECT s.owner_id, s.conversation_id, s.from_name, s.from_count
FROM summary s
WHERE {_QUALIFYING} AND NOT EXISTS (
  SELECT 1 FROM contacts c WHERE c.owner_id = s.owner_id AND c.url IS NOT NULL
     AND c.first_name || ' ' || c.last_name = s.from_name)"""

SHARED_CANDIDATES_SQL = f"""WITH {_SUMMARY_CTE},
pairs AS (SELECT DISTINCT s.owner_id, s.conversation_id, s.from_name, s.from_count, c.url
          FROM summary s JOIN contacts c
            ON c.owner_id = s.owner_id AND c.first_name || ' ' || c.last_name = s.from_name
          WHERE {_QUALIFYING} AND c.url IS NOT NULL)
SELECT url, count(DISTINCT owner_id) AS owners, count(*) AS threads, CAST(sum(from_count) AS BIGINT) AS messages
FROM (SELECT url, owner_id, conversation_id, sum(from_count) AS from_count FROM pairs GROUP BY ALL) GROUP BY url"""

SPLIT_BY_OWNER_SQL = """
SELECT DISTINCT m.msg_id, m.owner_id, m.conversation_id, m.sender,
       coalesce(m.sender = a.display_name, false) AS is_owner
FROM inbox_messages m LEFT JOIN accounts a USING (owner_id)"""

MESSAGES_PER_SENDER_SQL = """
SELECT owner_id, sender, count(DISTINCT msg_id) AS message_count
FROM inbox_messages WHERE sender IS NOT NULL GROUP BY owner_id, sender"""

MESSAGES_PER_CONVERSATION_SQL = """
SELECT owner_id, conversation_id, count(DISTINCT msg_id) AS message_count
FROM inbox_messages WHERE conversation_id IS NOT NULL GROUP BY owner_id, conversation_id"""

TOP_SENDERS_SQL = f"""
SELECT owner_id, CAST(rank AS INTEGER) AS rank, sender, message_count FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY message_count DESC, sender) AS rank
  FROM ({MESSAGES_PER_SENDER_SQL})) WHERE rank <= 5"""

TOP_CONVERSATIONS_SQL = f"""
SELECT owner_id, CAST(rank AS INTEGER) AS rank, conversation_id, message_count FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY message_count DESC, conversation_id) AS rank
  FROM ({MESSAGES_PER_CONVERSATION_SQL})) WHERE rank <= 5"""

RANK_UNREPLIED_SQL = f"""WITH {_SUMMARY_CTE}
SELECT owner_id, CAST(rank AS INTEGER) AS rank, conversation_id, from_name, from_count FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY from_count DESC,
         conversation_id ASC NULLS LAST, from_name ASC NULLS LAST) AS rank
  FROM summary WHERE user_count = 0) WHERE rank <= 20"""

CONTACT_FULL_NAMES_SQL = """
SELECT owner_id, first_name, last_name, first_name || ' ' || last_name AS full_name, url FROM contacts"""

NAMESAKE_CONTACTS_SQL = """
SELECT owner_id, full_name, count(DISTINCT url) AS url_count, count(*) AS row_count
FROM (SELECT owner_id, first_name || ' ' || last_name AS full_name, url FROM contacts)
WHERE full_name IS NOT NULL GROUP BY owner_id, full_name HAVING count(DISTINCT url) >= 2"""

DUPLICATE_MESSAGE_ROWS_SQL = """
SELECT owner_id, count(*) AS row_count, count(DISTINCT msg_id) AS distinct_messages,
       count(*) - count(DISTINCT msg_id) AS repeated_rows
FROM inbox_messages GROUP BY owner_id"""

HEAVY_HITTER_SENDERS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, sender FROM inbox_messages), n AS (SELECT count(*) AS n FROM m)
SELECT sender, CAST(count(*) AS DOUBLE) AS approx_count
FROM m CROSS JOIN n WHERE sender IS NOT NULL GROUP BY sender, n.n HAVING count(*) >= 0.01 * n.n"""


def _column_profile_sql() -> str:
    parts = []
    for name, schema in (("inbox_messages", INBOX_MESSAGES), ("contacts", CONTACTS)):
        for f in schema.fields:
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
                         f"count(*) AS row_count FROM {name}")
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

CANDIDATE_REVIEW_SQL = f"""WITH summary AS ({CONVERSATION_SUMMARY_SQL}),
named AS (SELECT DISTINCT owner_id, first_name || ' ' || last_name AS from_name, url FROM contacts WHERE url IS NOT NULL),
msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS copy FROM inbox_messages) WHERE copy = 1),
behind AS (SELECT m.*, n.url, row_number() OVER (PARTITION BY m.owner_id, n.url ORDER BY m.sent_at DESC, m.msg_id DESC) AS age
           FROM summary s JOIN named n ON n.owner_id = s.owner_id AND n.from_name = s.from_name
           JOIN msgs m ON m.owner_id = s.owner_id AND m.conversation_id = s.conversation_id AND m.sender = s.from_name
           WHERE s.user_count = 0 AND s.from_count >= 3),
answered AS (SELECT m.owner_id, m.sender_profile_url AS url, count(DISTINCT m.conversation_id) AS n
             FROM msgs m JOIN (SELECT DISTINCT owner_id, conversation_id FROM summary WHERE user_count > 0) s
               ON s.owner_id = m.owner_id AND s.conversation_id = m.conversation_id
             GROUP BY m.owner_id, m.sender_profile_url)
SELECT b.owner_id, b.url, max(b.sender) FILTER (WHERE age = 1) AS from_name,
       count(DISTINCT b.conversation_id) AS threads, count(*) AS messages,
       count(*) FILTER (WHERE b.sender_profile_url = b.url) AS own_messages,
       coalesce(max(a.n), 0) AS answered_threads, max(b.sent_at) AS last_sent_at,
       max(b.content) FILTER (WHERE age = 1) AS last_message
FROM behind b LEFT JOIN answered a ON a.owner_id = b.owner_id AND a.url = b.url GROUP BY b.owner_id, b.url"""

# Distinct messages, told apart by the owner's name or profile.
TOLD_APART_CTE = """
told AS (SELECT DISTINCT m.*, coalesce(m.sender = a.display_name, false)
                         OR coalesce(m.sender_profile_url = a.profile_url, false) AS own, a.owner_id IS NOT NULL AS has_account
         FROM inbox_messages m LEFT JOIN accounts a ON a.owner_id = m.owner_id)
"""

OVERLOOKED_CANDIDATES_SQL = f"""WITH candidates AS ({REMOVAL_CANDIDATES_SQL}), {TOLD_APART_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY owner_id, conversation_id ORDER BY sent_at, msg_id) AS n
             FROM told WHERE has_account AND conversation_id IS NOT NULL),
since AS (SELECT *, max(n) FILTER (WHERE own) OVER thread AS reply_n, max(sent_at) FILTER (WHERE own) OVER thread AS reply_at
          FROM numbered WINDOW thread AS (PARTITION BY owner_id, conversation_id))
SELECT owner_id, conversation_id, sender_profile_url AS url, count(*) AS unanswered,
       max(reply_at) AS last_reply_at, max(sent_at) AS last_sent_at
FROM since s
WHERE NOT own AND n > coalesce(reply_n, 0)
  AND EXISTS (SELECT 1 FROM contacts c WHERE c.owner_id = s.owner_id AND c.url = s.sender_profile_url)
  AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.owner_id = s.owner_id AND c.url = s.sender_profile_url)
GROUP BY owner_id, conversation_id, sender_profile_url HAVING count(*) >= 3"""
