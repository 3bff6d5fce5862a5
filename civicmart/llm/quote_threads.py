"""Reconstruct reply-ordered chats from quoted messages, using native Spark expressions.

In email and forums, a reply quotes its parent with ``>`` prefixes, one per nesting level. Quoted
passages are normalised, hashed and joined to the message where they first appeared. This
identifies each message's parent, after which the quotes are redundant and are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.execution import checkpoint_and_cleanup, sanitise_text
from civicmart.llm.tree_order import depth_first_order, with_row_numbers
from civicmart.operators.frames import with_column_evaluated_once
from civicmart.operators.joins import join_lookup

# Treat a fenced code block as one line, since a ``>`` inside it is a prompt rather than a quote.
_LINE = r"(?msd)^```.*?^```[^\n]*|^[^\n]*"
_QUOTE_PREFIX = r"^[ \t]*+>[ \t>]*"
# The attribution line that English, German, French and Spanish email clients put before a quote.
_ATTRIBUTION = (
    r"(?md)^(?=[^\n]*:[ \t]*+\n\s*+>)"
    r"(?=[^\n]*? (?:wrote|writes|schrieb|a écrit|escribió)[ :])[^\n]*\n"
)
_SENTENCE_ENDS = ".!?。！？"


def link_replies(
    messages: DataFrame,
    *,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per message with its thread position and with quotes removed from ``text``.

    The output also has ``conv_id``, ``turn``, ``role``, ``reply_to`` (the parent's turn),
    ``position`` (zero-based), ``depth``, ``quote_levels`` (the maximum quote nesting) and
    ``linked`` (whether a quote matched an earlier message). Other columns are dropped.

    A passage is attributed to the first message in the conversation that contains it as a line or
    sentence, ignoring case, whitespace and punctuation. A message's parent is the earlier message
    it quotes at the shallowest level, with ties broken by most quoted text, then by recency. With
    no matching quote, the parent is the previous message. Ordering is depth-first, oldest first.

    Duplicate rows are removed. Distinct messages with the same turn are all kept, ordered by hash.
    Null text is treated as empty, null turns sort first, and null ids form one conversation.
    """
    text = F.regexp_replace(sanitise_text(text_column), r"\r\n?", "\n")
    key = F.struct(
        F.col(conversation_column).alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.xxhash64(role_column, F.lit(0), text).alias("variant"),
    )
    parsed = _with_lines(
        messages.select(key, role_column, text).toDF("key", "role", "text")
    )

    nodes = checkpoint_and_cleanup(_with_parents(_build_message_digests(parsed)))
    positioned_nodes = nodes.join(
        depth_first_order(nodes.select("node", "parent")), "node"
    )
    unquoted_text = F.regexp_replace(_text_at_quote_level(F.lit(0)), r"\n{3,}", "\n\n")
    unquoted = parsed.select(
        "key",
        "role",
        F.btrim(unquoted_text, F.lit("\n")).alias("text"),
        F.coalesce(F.array_max("lines.level"), F.lit(0)).alias("quote_levels"),
    )
    replies = unquoted.dropDuplicates(["key"]).join(positioned_nodes, "key")
    thread_columns = ("reply_to", "position", "depth")
    return replies.select(
        "key.conv_id",
        "key.turn",
        "role",
        "text",
        *thread_columns,
        "quote_levels",
        "linked",
    )


def format_chats(replies: DataFrame, *, part_messages: int = 64) -> DataFrame:
    """Format ``link_replies`` output as chats: ``<|role|>`` and the text of each message in order.

    Conversations longer than ``part_messages`` are split into rows numbered by ``part`` to bound
    row size. Each row also has its messages' ``turns`` and ``reply_to``, and counts of quoting and
    linked messages. A null role is written as ``unknown``.
    """
    formatted = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text"
    )
    message = F.struct("position", "turn", "reply_to", formatted.alias("shown"))
    parts = replies.groupBy(
        "conv_id", F.expr(f"position div {part_messages:d}").alias("part")
    ).agg(
        F.sort_array(F.collect_list(message)).alias("messages"),
        F.count_if(F.col("quote_levels") > 0).alias("n_quoting"),
        F.count_if("linked").alias("n_linked"),
    )
    return parts.select(
        "conv_id",
        "part",
        F.col("messages.turn").alias("turns"),
        "messages.reply_to",
        "n_quoting",
        "n_linked",
        F.array_join("messages.shown", "\n").alias("text"),
    )


def _build_message_digests(parsed: DataFrame) -> DataFrame:
    """Reduce each message to the hashes of its unquoted (``said``) and ``quoted`` passages."""

    def hash_quoted_passages(level: Column) -> Column:
        def to_quote_struct(text: Column) -> Column:
            passage_hash = F.xxhash64(text).alias("passage")
            size = F.length(text).alias("size")
            return F.struct(level.alias("level"), passage_hash, size)

        return F.transform(_extract_passages(level), to_quote_struct)

    levels = F.array_remove(F.array_distinct("lines.level"), 0)
    return parsed.select(
        "key",
        F.transform(_extract_passages(F.lit(0)), lambda text: F.xxhash64(text)).alias(
            "said"
        ),
        F.flatten(F.transform(levels, hash_quoted_passages)).alias("quoted"),
    ).dropDuplicates(["key"])


def _with_parents(digests: DataFrame) -> DataFrame:
    """Assign each message ``key`` a sequential ``node`` id and resolve its ``parent`` node."""
    numbered = with_row_numbers(digests, ["key"]).withColumnRenamed("number", "node")
    keys = numbered.select("node", "key")
    nodes = keys.join(_find_quoted_messages(numbered), "node", "left")
    nodes = nodes.withColumn("parent", F.coalesce("original", F.col("node") - 1))
    has_parent = (F.col("node") > 0) & F.col("answered.conv_id").eqNullSafe(
        F.col("key.conv_id")
    )
    return join_lookup(nodes, keys.toDF("parent", "answered"), ["parent"]).select(
        "key",
        "node",
        F.when(has_parent, F.col("parent")).alias("parent"),
        F.when(has_parent, F.col("answered.turn")).alias("reply_to"),
        F.col("original").isNotNull().alias("linked"),
    )


def _find_quoted_messages(digests: DataFrame) -> DataFrame:
    """Map each ``node`` that quotes an earlier message to its best-matching ``original`` node."""
    join_keys = ["conv_id", "passage"]
    unquoted = digests.select("key.conv_id", "node", F.explode("said").alias("passage"))
    quoted = digests.select("key.conv_id", "node", F.inline("quoted"))
    sources = unquoted.groupBy(join_keys).agg(F.min("node").alias("original"))
    # Most passages are never quoted, so filter them out here to avoid shuffling them again.
    sources = sources.join(quoted.select(join_keys).distinct(), join_keys, "left_semi")
    matches = join_lookup(quoted, sources, join_keys, "inner").filter(
        F.col("original") < F.col("node")
    )
    candidates = matches.groupBy("node", "original", "level").agg(
        F.sum("size").alias("size")
    )
    best_match = F.max(F.struct(-F.col("level"), "size", "original"))
    return candidates.groupBy("node").agg(best_match["original"].alias("original"))


def _extract_passages(level: Column) -> Column:
    """Return the distinct lines and sentences at a quote level as lowercase alphanumeric strings.

    Lines match quoted list items, and sentences match text that has been rewrapped.
    """

    def split_passages(text: Column) -> Column:
        lines = F.split(F.regexp_replace(text, f"[{_SENTENCE_ENDS}]", ""), "\n")
        sentences = F.split(F.replace(text, F.lit("\n")), f"[{_SENTENCE_ENDS}]")
        return F.array_remove(F.array_union(lines, sentences), "")

    strip_pattern = rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_ENDS}]+"
    # Wrap the text in a single-element array so it is normalised only once for both splits.
    return F.transform(
        F.array(
            F.regexp_replace(F.lower(_text_at_quote_level(level)), strip_pattern, "")
        ),
        split_passages,
    )[0]


def _with_lines(messages: DataFrame) -> DataFrame:
    """Add a ``lines`` array with each line's quote ``level`` and its unprefixed ``body``."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("body"),
        )

    text = F.col("text")
    lines = F.regexp_extract_all(
        F.regexp_replace(text, _ATTRIBUTION, ""), F.lit(_LINE), 0
    )
    # Skip line parsing for texts with no quote marker.
    unsplit_text = F.array(F.struct(F.lit(0).alias("level"), text.alias("body")))
    parsed_lines = F.when(text.contains(">"), F.transform(lines, parse_line))
    return with_column_evaluated_once(
        messages, "lines", parsed_lines.otherwise(unsplit_text)
    )


def _text_at_quote_level(level: Column) -> Column:
    return F.array_join(
        F.filter("lines", lambda line: line["level"] == level)["body"], "\n"
    )
