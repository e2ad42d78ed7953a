"""Turning mail and forum messages into chat conversations, by linking what they quote to who wrote it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rolebook.functions.frames import union_all
from rolebook.operators.ordered import OrderedGroups, previous_non_null, sum_before
from rolebook.workspace import materialize

# How the line ends that mail programs put above a quotation, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|a écrit|schrieb[^:]{0,200}|escribió) ?: *\z"
_MAX_LINES_TO_QUOTE = 3
# Signs that end a sentence as a full stop does.
_SENTENCE_TERMINATORS = "!?。！？"
# How closely a quotation fits a message, from least to most. Its context is the next deeper level.
(
    _SHORT_FRAGMENT,
    _OUT_OF_CONTEXT,
    _FRAGMENT,
    _WHOLE,
    _IN_TRIMMED_CONTEXT,
    _IN_CONTEXT,
) = range(6)


def link_replies(messages: DataFrame, min_letters: int = 12) -> DataFrame:
    """Per message: message_id, role, its ``text`` without quotations, and its place among the replies.

    ``messages`` has message_id, sent_at, role and text. The quote level of a line is its number of leading ``>``.
    Paragraphs, lines and sentences are compared by their letters and digits alone, in lower case, so trimmed and
    re-wrapped quotations match. Each quoted passage votes for the last message before it that has the passage as its
    own words, the more the longer and rarer it is. The shallowest level with any vote decides ``parent_id``, so a reply
    to a missing message goes to that one's parent, and ``quote_level`` tells so. A tie goes to the later message. A
    message without a parent starts a thread: its id is the ``thread_id``, and ``depth`` counts the replies from there.

    A level that is the whole text of a message, however short, outranks fragments; a text without letters is compared
    by its signs. Among equal texts the last one that itself quotes the next deeper level wins, or else the last of all.
    A text under ``min_letters`` that lacks this deeper level is the parent only if no level finds another.

    A ``>`` may also be a prompt or a stray sign, unless an attribution such as "Ana wrote:" announces a quotation. Only
    then does an empty level vote, and, last of all, a fragment under ``min_letters``. A message without a parent keeps
    all its lines, unless it has an attribution; ``unmatched_lines`` counts the quoted ones that it then loses.

    Messages are ordered by time and then id, nulls first, so there are no cycles. Rows equal in all four columns are
    one message; others are separate even under the same or a null id. A null text is empty, and a null role stays
    null. Texts are read whole, however long. Other columns are ignored, and no rows give no rows.
    """
    threaded = _build_threads(messages, min_letters)
    return threaded.select(
        "message_id",
        "parent_id",
        "quote_level",
        "thread_id",
        "depth",
        "role",
        "text",
        "unmatched_lines",
    )


def build_conversations(
    messages: DataFrame,
    turn_format: str = "<|%s|>\n%s<|end|>\n",
    part_turns: int = 4096,
    min_letters: int = 12,
) -> DataFrame:
    """The threads of :func:`link_replies` as conversations, in which each message answers the one before it.

    A message's first reply continues its conversation, and each later reply starts a new one, so every message is in
    exactly one. A row has the thread_id, the id of the first message as ``conversation_id``, the message that the row
    ``follows``, the ``turns`` (message_id, role, text), their ``unmatched_lines``, and the ``chat``: each role and text
    in ``turn_format``, a null role as ``unknown``. So that no task has to hold a conversation of any length, one of
    more than ``part_turns`` goes on in further rows under the same id, numbered by ``part``.
    """
    turn = struct("message_id", "role", "text").alias("turn")
    part = expr(f"branch.turn DIV {int(part_turns)} AS part")
    chains = _build_threads(messages, min_letters).groupBy(
        "thread_id", "branch.start", "branch.conversation_id", part
    )
    chains = chains.agg(
        sort_array(collect_list(struct("depth", "parent_id", turn))).alias("chain"),
        F.sum("unmatched_lines").alias("unmatched_lines"),
    )

    def rendered(turn: Column) -> Column:
        return format_string(
            turn_format, coalesce(turn["role"], lit("unknown")), turn["text"]
        )

    return chains.select(
        "thread_id",
        "conversation_id",
        "part",
        expr("chain[0].parent_id AS follows"),
        col("chain.turn").alias("turns"),
        "unmatched_lines",
        array_join(transform("chain.turn", rendered), "").alias("chat"),
    )


def _build_threads(messages: DataFrame, min_letters: int) -> DataFrame:
    """Replies are linked and threaded by number alone. The texts and ids join them only at the end."""
    parsed = materialize(_parse_messages(messages, min_letters), "parsed_messages")
    # Distinct sorted keys get the same numbers in every attempt of a task.
    in_order = parsed.select("key").distinct().orderBy("key")
    numbers = materialize(
        in_order.withColumn("message", monotonically_increasing_id()), "message_numbers"
    )

    passages = (
        parsed.select("key", "passages").dropDuplicates(["key"]).join(numbers, "key")
    )
    parents = materialize(_find_parents(passages), "reply_parents")

    ids = numbers.select("message", "key.message_id")
    named_parents = parents.join(ids.toDF("parent", "parent_id"), "parent")
    links = numbers.join(named_parents, "message", "left").join(
        _compute_thread_positions(ids, parents), "message"
    )
    links = links.join(ids.toDF("root", "thread_id"), "root")
    texts = parsed.drop("passages").dropDuplicates(["key"])
    return texts.join(links, "key").withColumns(
        {
            "message_id": col("key.message_id"),
            "text": expr("if(parent IS NULL, coalesce(unannounced, text), text)"),
            "unmatched_lines": expr(
                "if(parent IS NULL AND unannounced IS NULL, quoted_lines, 0)"
            ),
        }
    )


def _parse_messages(messages: DataFrame, min_letters: int) -> DataFrame:
    """Per row: the ``key`` that orders it, role, its own ``text``, ``passages`` (level, passage, letters, fit),
    the number of ``quoted_lines``, and the text with these if they are ``unannounced``.
    """
    text = coalesce(col("text"), lit(""))
    key = struct("sent_at", "message_id", xxhash64("role", text).alias("content"))
    unified = when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )

    def is_no_attribution(line: Column, place: Column) -> Column:
        below = ltrim(
            array_join(F.slice("lines", place + 2, _MAX_LINES_TO_QUOTE), ""), lit(" \t")
        )
        return ~(
            rtrim(line).endswith(":")
            & line.rlike(_ATTRIBUTION_PATTERN)
            & below.startswith(">")
        )

    def with_level(line: Column) -> Column:
        marker = left(line, octet_length(line) - octet_length(ltrim(line, lit("> \t"))))
        level = length(replace(replace(marker, lit(" ")), lit("\t")))
        return struct(level.alias("level"), line.alias("line"))

    split = messages.select(
        key.alias("key"), "role", F.split(unified, "\n").alias("lines")
    )
    split = split.withColumns(
        {
            "all_lines": size("lines"),
            "lines": transform(F.filter("lines", is_no_attribution), with_level),
        }
    )
    own_lines = F.filter("lines", lambda line: line["level"] == 0)["line"]
    levels = transform(array_distinct("lines.level"), _extract_level_text)
    quoted_lines = size("lines") - size(own_lines)
    split = split.withColumns(
        {"levels": levels, "announced": size("lines") < col("all_lines")}
    )
    passages = transform(
        "levels", lambda wording: _extract_passages(wording, min_letters)
    )
    return split.select(
        "key",
        "role",
        btrim(array_join(own_lines, "\n"), lit("\n")).alias("text"),
        flatten(passages).alias("passages"),
        quoted_lines.alias("quoted_lines"),
        when(
            ~col("announced") & (quoted_lines > 0), array_join("lines.line", "\n")
        ).alias("unannounced"),
    )


def _extract_level_text(level: Column) -> Column:
    """The ``whole`` text at one ``level``, and its distinct paragraphs, lines and sentences as ``fragments``.

    A line of another level ends a paragraph.
    """
    at_level = transform(
        "lines", lambda line: when(line["level"] == level, line["line"]).otherwise("")
    )
    unspaced = replace(lower(array_join(at_level, "\n")), lit(" "))
    stopped = reduce(
        lambda text, end: replace(text, lit(end), lit(".")),
        _SENTENCE_TERMINATORS,
        unspaced,
    )
    # Most characters are settled by the first class, which is far cheaper to test than the second.
    squeezed = regexp_replace(stopped, r"[[^a-z]&&[^.\n\p{L}\p{N}]]", "")

    def pieces(paragraph: Column) -> Column:
        lines = F.split(replace(paragraph, lit(".")), "\n")
        sentences = F.split(replace(paragraph, lit("\n")), r"\.")
        return concat(
            array(replace(replace(paragraph, lit(".")), lit("\n"))), lines, sentences
        )

    def hashed(form: Column) -> Column:
        return struct(xxhash64(form).alias("hash"), length(form).alias("letters"))

    def described(text: Column) -> Column:
        forms = array_distinct(flatten(transform(F.split(text, "\n\n"), pieces)))
        fragments = transform(array_remove(forms, ""), hashed)
        letters = replace(replace(text, lit(".")), lit("\n"))
        whole = when(text.rlike(r"[^.\n]"), letters).otherwise(
            regexp_replace(unspaced, r"[>\s]", "")
        )
        return struct(
            level.alias("level"),
            hashed(whole).alias("whole"),
            fragments.alias("fragments"),
        )

    # As the argument of a function, the text is squeezed only once.
    return transform(array(squeezed), described)[0]


def _extract_passages(wording: Column, min_letters: int) -> Column:
    """What one of the ``levels`` is matched by: its fragments, its whole text, and that text along with its context."""
    level, whole = wording["level"], wording["whole"]
    deeper = F.filter("levels", lambda other: other["level"] == level + 1)
    is_short = whole["letters"] < min_letters
    has_context = size(deeper) > 0

    def listed(forms: Column, fit: Column | int, *along_with: Column) -> Column:
        def passage(form: Column) -> Column:
            key = xxhash64(form["hash"], *along_with).alias("passage")
            return struct(
                level.alias("level"),
                key,
                form["letters"].alias("letters"),
                lit(fit).alias("fit"),
            )

        return transform(forms, passage)

    def is_long(form: Column) -> Column:
        return form["letters"] >= min_letters

    is_certain = (level == 0) | col("announced")
    # Blank lines around a deeper quotation say nothing by themselves.
    alone = F.filter(
        array(whole), lambda form: (form["letters"] > 0) | (is_certain & ~has_context)
    )
    context_fragments = F.filter(
        flatten(F.filter(deeper, lambda _: is_short)["fragments"]), is_long
    )
    return concat(
        listed(
            F.filter(wording["fragments"], lambda form: is_certain & ~is_long(form)),
            _SHORT_FRAGMENT,
        ),
        listed(F.filter(wording["fragments"], is_long), _FRAGMENT),
        listed(
            alone,
            when(is_short & has_context, _OUT_OF_CONTEXT).otherwise(_WHOLE),
            lit("whole"),
        ),
        listed(deeper["whole"], _IN_CONTEXT, lit("whole"), whole["hash"]),
        listed(context_fragments, _IN_TRIMMED_CONTEXT, whole["hash"]),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """The ``parent`` and ``quote_level`` of each ``message`` that has one.

    Quotations are joined to originals as of their time, by one ordered scan over the uses of each passage. So a passage
    that many wrote and many quote costs their sum and not their product, and a very common one is cut into slices.
    """
    uses = parsed.select("message", inline("passages")).withColumn(
        "own_last", -col("level")
    )
    is_own = col("level") == 0
    scanned = OrderedGroups(uses, ["passage"], ["message", "own_last"]).scan(
        uses,
        parent=previous_non_null(when(is_own, col("message"))),
        authors=sum_before(is_own.cast("int")),
    )
    votes = scanned.filter(~is_own & col("parent").isNotNull()).groupBy(
        "message", "own_last", "parent"
    )
    votes = votes.agg(
        F.max("fit").alias("fit"),
        F.sum(expr("1000000L * letters DIV authors")).alias("weight"),
    )
    rank = struct(col("fit") > _OUT_OF_CONTEXT, "own_last", "fit", "weight", "parent")
    best = votes.groupBy("message").agg(F.max(rank).alias("best"))
    return best.selectExpr("message", "best.parent", "-best.own_last AS quote_level")


def _compute_thread_positions(messages: DataFrame, parents: DataFrame) -> DataFrame:
    """Per message: the ``root`` of its thread, its ``depth``, and its ``branch``: the message that is the
    ``start`` of that, the start's id, and the own ``turn`` counted from there.

    In each pass a message that has not reached its root takes over what its farthest known ancestor knows. That doubles
    its reach, so a thread of any depth needs few passes.
    """
    first_replies = parents.groupBy("parent").agg(F.min("message").alias("message"))
    first_replies = first_replies.selectExpr("message", "true AS first")
    linked = messages.join(parents, "message", "left").join(
        first_replies, "message", "left"
    )
    places = linked.selectExpr(
        "message",
        "coalesce(parent, message) AS root",
        "nvl2(parent, 1L, 0L) AS depth",
        "if(first, NULL, struct(message AS start, message_id AS conversation_id, 0L AS turn)) AS branch",
        "parent IS NULL AS arrived",
    )
    settled = []
    while (
        not (places := materialize(places, "thread_places"))
        .filter("NOT arrived")
        .isEmpty()
    ):
        everyone = union_all([*settled, places])
        ancestors = everyone.selectExpr(
            "message AS root", "struct(root, depth, branch, arrived) AS known"
        )
        settled.append(places.filter("arrived"))
        onward = places.filter("NOT arrived").join(ancestors, "root")
        inherited = col("known.branch").withField(
            "turn", expr("known.branch.turn + depth")
        )
        places = onward.select(
            "message",
            "known.root",
            expr("depth + known.depth AS depth"),
            coalesce("branch", inherited).alias("branch"),
            "known.arrived",
        )
    return union_all([*settled, places]).drop("arrived")
