"""Reply tree reconstruction from quoted passages, and thread formatting with quotes removed.

A line that starts with ``>`` is a quote, and the number of markers is its nesting level. Every line
and sentence at each level is normalised and hashed, so a quote still matches after truncation,
rewrapping or case changes. Quote hashes are joined to the earlier messages in the same conversation
that contain them as original text, and the matches are scored to select the parent message.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.llm.documents import join_to_corpus, let, text_or_empty
from lendloom.llm.tasks import ship_library
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.operators.running import running_totals
from lendloom.scratch import materialize, materialize_step

PART_CHARS = 1_000_000

# Added to each message's text length to bound the number of messages in a part.
MESSAGE_OVERHEAD = 100

# The attribution line that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = (
    r"\n(?=.*+(?<=: {0,9})\r?\n\s*>)"
    r".{0,200} (?:wrote|writes|schrieb|a écrit|escribió)(?: .{0,100})?: *\r?(?=\n)"
)
_QUOTE_MARKS = r"^[ \t]*>[> \t]*"
_BEFORE_CODE_FENCE = r"\r?\n(?=```)"
_NON_WORD_CHARS = r"[^a-z\p{L}\p{N}]+"
_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n\n"

_MESSAGE_KEYS = ["thread", "message"]
_PART_KEYS = ["thread", "part"]
_PASSAGE_KEYS = ["thread", "hash"]
_REPLY_KEYS = ["thread", "number"]
_TURN_ORDER = ["undated", "turn", "message"]


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``text``. Fenced code is never a quote."""

    def parse_line(line: Column, is_code: Column) -> Column:
        prefix = F.when(is_code, "").otherwise(F.regexp_extract(line, _QUOTE_MARKS, 0))
        level = F.length(F.translate(prefix, " \t", ""))
        return F.struct(
            level.alias("level"), F.substr(line, F.length(prefix) + 1).alias("text")
        )

    padded = F.regexp_replace(F.concat(F.lit("\n"), text), _ATTRIBUTION, "")
    return F.flatten(
        F.transform(
            F.split(padded, _BEFORE_CODE_FENCE),
            lambda segment, i: F.transform(
                F.split(segment, r"\r?\n"), lambda x: parse_line(x, i % 2 == 1)
            ),
        )
    )


def _unquoted_text(lines: Column) -> Column:
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["text"], "\n"
    )
    return F.btrim(unquoted, F.lit("\n"))


def _extract_passages(lines: Column) -> Column:
    """Return the ``level``, ``hash`` and ``length`` of each level's distinct lines and sentences."""

    def normalise(passage: Column) -> Column:
        return F.lower(F.regexp_replace(passage, _NON_WORD_CHARS, ""))

    def extract_at_level(level: Column) -> Column:
        level_lines = F.transform(
            lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("")
        )
        sentences = F.split(F.array_join(level_lines, "\n"), _SENTENCE_BREAK)
        distinct = F.array_distinct(
            F.transform(F.array_union(level_lines, sentences), normalise)
        )
        return F.transform(
            F.array_remove(distinct, ""),
            lambda passage: F.struct(
                level.alias("level"),
                F.xxhash64(passage).alias("hash"),
                F.length(passage).alias("length"),
            ),
        )

    return F.flatten(F.transform(F.array_distinct(lines["level"]), extract_at_level))


def _parse_message(lines: Column) -> Column:
    """Return the unquoted ``text``, its passage hashes (``written``) and the ``quoted`` passages."""

    def split_passages(passages: Column) -> Column:
        return F.struct(
            _unquoted_text(lines).alias("text"),
            F.filter(passages, lambda passage: passage["level"] == 0)["hash"].alias(
                "written"
            ),
            F.filter(passages, lambda passage: passage["level"] > 0).alias("quoted"),
        )

    return let(_extract_passages(lines), split_passages)


def link_replies(messages: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to the message it replies to.

    Returns those columns with quotes removed from ``text``, plus ``number`` (the one-based position
    in the conversation by turn), ``reply_to`` (the parent's number), ``quotes_parent`` and ``part``.

    The parent is the earlier message with the most text quoted at the shallowest level; ties go to
    the latest. If no quote matches, it is the previous message. Duplicate rows count once, equal
    turns are ordered deterministically, null turns sort last, null text is treated as empty, and
    messages with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    return _build_linked_parts(messages, part_chars).select(
        "conv_id", F.inline("by_turn"), "part"
    )


def _build_linked_parts(messages: DataFrame, part_chars: int) -> DataFrame:
    """Return one row per conversation ``part``, with its linked messages in the ``by_turn`` array.

    Links are computed from hashes and numbers only. Text is shuffled once, when grouping by part.
    """
    columns = ["conv_id", "turn", "role", "text"]
    input_df = messages.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    parsed = materialize(
        input_df.select(
            "conv_id",
            "turn",
            "role",
            F.isnull("turn").alias("undated"),
            F.xxhash64("conv_id", F.isnull("conv_id")).alias("thread"),
            F.xxhash64(*columns, *map(F.isnull, columns)).alias("message"),
            F.inline(F.array(let(_parse_lines(F.col("text")), _parse_message))),
        )
    )
    positions = materialize_step(
        messages.sparkSession, lambda: _assign_positions(parsed, part_chars)
    )
    links = summarize(
        positions.join(
            _find_quoted_parents(parsed, positions), ["thread", "number"], "left"
        ),
        _PART_KEYS,
        links=F.sort_array(F.collect_list(F.struct("number", "parent"))),
    )

    def attach_link(message: Column, link: Column) -> Column:
        previous = F.when(link["number"] > 1, link["number"] - 1)
        return F.struct(
            *(message[name].alias(name) for name in ("turn", "role", "text")),
            link["number"].alias("number"),
            F.coalesce(link["parent"], previous).alias("reply_to"),
            F.isnotnull(link["parent"]).alias("quotes_parent"),
        )

    parts = _group_messages_by_part(parsed, positions).join(links, _PART_KEYS)
    return parts.select(
        "conv_id", "part", F.zip_with("texts", "links", attach_link).alias("by_turn")
    )


def _group_messages_by_part(parsed: DataFrame, positions: DataFrame) -> DataFrame:
    """Collect each part's distinct messages in turn order. Only parts above 0 need a lookup."""
    join_key = F.struct(*_MESSAGE_KEYS)
    part_lookup = positions.where("part > 0").select(join_key.alias("identity"), "part")
    with_parts = join_to_corpus(parsed, join_key, part_lookup, "left").fillna(
        {"part": 0}
    )
    texts = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "role", "text")))
    return summarize(
        with_parts, _PART_KEYS, conv_id=F.any_value("conv_id"), texts=texts
    )


def _assign_positions(parsed: DataFrame, part_chars: int) -> DataFrame:
    """Assign each distinct message a ``number`` and ``part`` without collecting its whole thread."""
    sizes = parsed.select(
        *_MESSAGE_KEYS,
        "turn",
        "undated",
        F.lit(1).alias("messages"),
        (F.length("text") + MESSAGE_OVERHEAD).alias("room"),
    ).distinct()
    aggregations = {"messages": "sum", "room": "sum"}
    return running_totals(sizes, "thread", _TURN_ORDER, aggregations).select(
        *_MESSAGE_KEYS,
        F.col("running_messages").alias("number"),
        F.floor((F.col("running_room") - F.col("room")) / part_chars).alias("part"),
    )


def _find_quoted_parents(parsed: DataFrame, positions: DataFrame) -> DataFrame:
    """Find the ``parent`` of each message that quotes an earlier one.

    The latest origin of each quoted passage is scored first. Other origins are only looked up for
    passages that could still change the result. This avoids a many-to-many join explosion on
    frequently repeated text, such as a shared signature.
    """

    def explode_passages(column: str) -> DataFrame:
        non_empty = parsed.select(*_MESSAGE_KEYS, column).where(F.size(column) > 0)
        numbered = non_empty.dropDuplicates(_MESSAGE_KEYS).join(
            positions, _MESSAGE_KEYS
        )
        return numbered.select("thread", "number", F.explode(column).alias("passage"))

    quotes = materialize(explode_passages("quoted").select(*_REPLY_KEYS, "passage.*"))
    originals = explode_passages("written").toDF("thread", "origin", "hash")
    all_originals = parsed.select("thread", F.explode("written").alias("hash"))
    quoted_keys = quotes.select(*_PASSAGE_KEYS).distinct()
    originals = materialize(
        lookup_join(originals, quoted_keys, _PASSAGE_KEYS, "left_semi", all_originals)
    )
    matches = materialize_step(
        parsed.sparkSession, lambda: _trace_quote_origins(quotes, originals)
    )
    initial_best = materialize(
        _select_best_origin(matches.select(*_REPLY_KEYS, "origin"), matches, originals)
    )

    # A message's score is bounded by the ``reach`` of its rarest passage, and a message that matches
    # only the most common passage cannot outrank that passage's latest origin.
    ambiguous = matches.where("writers > 1 AND reach > length").drop("origin")
    unresolved = ambiguous.join(initial_best.drop("origin"), _REPLY_KEYS).where(
        "reach >= score"
    )
    origins = lookup_join(originals, unresolved, _PASSAGE_KEYS, "inner")
    candidates = origins.where("origin < number").select(*_REPLY_KEYS, "origin")
    best = _select_best_origin(
        candidates.union(initial_best.select(*_REPLY_KEYS, "origin")),
        matches,
        originals,
    )
    return best.select(*_REPLY_KEYS, F.col("origin").alias("parent"))


def _trace_quote_origins(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Match each reply's quotes to earlier messages, keeping the shallowest level with a match.

    ``writers`` counts the matching messages and ``origin`` is the latest. ``reach`` is the
    cumulative ``length`` of the passage and all more common passages in the reply.
    """
    quote_events = quotes.withColumn("writers", F.lit(0))
    origin_events = originals.withColumns(
        {"number": F.col("origin"), "level": F.lit(0), "writers": F.lit(1)}
    )
    timeline = quote_events.unionByName(origin_events, allowMissingColumns=True)
    aggregations = {"writers": "sum", "origin": "max"}
    cumulative = running_totals(
        timeline, _PASSAGE_KEYS, ["number", "writers", "level"], aggregations
    )
    matches = cumulative.where("writers = 0 AND running_writers > 0").select(
        *quotes.columns,
        *(F.col(f"running_{name}").alias(name) for name in aggregations),
    )
    window = Window.partitionBy(*_REPLY_KEYS).orderBy(
        "level", F.desc("writers"), "hash"
    )
    ranked = matches.withColumns(
        {
            "shallowest": F.min("level").over(window),
            "reach": F.sum("length").over(window),
        }
    )
    return ranked.where("level = shallowest").drop("level", "shallowest")


def _select_best_origin(
    candidates: DataFrame, matches: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return each reply's best ``origin`` and its ``score``, the total length quoted from it."""
    ambiguous = (
        matches.where("writers > 1")
        .drop("origin")
        .join(candidates.distinct(), _REPLY_KEYS)
    )
    verified = ambiguous.join(originals, [*_PASSAGE_KEYS, "origin"], "left_semi")
    votes = verified.unionByName(matches.where("writers = 1"))
    scores = summarize(votes, [*_REPLY_KEYS, "origin"], score=F.sum("length"))
    best = summarize(scores, _REPLY_KEYS, best=F.max(F.struct("score", "origin")))
    return best.select(*_REPLY_KEYS, "best.*")


def _depth_first_order(parents: list[int]) -> list[int]:
    """Traverse a forest depth first, given each node's parent; a negative parent marks a root."""
    children = defaultdict(list)
    for node, parent in enumerate(parents):
        children[max(parent, -1)].append(node)
    order, stack = [], children[-1][::-1]
    while stack:
        order.append(stack.pop())
        stack += children[order[-1]][::-1]
    return order


def format_threads(messages: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Return one row per conversation, with each message followed by its replies.

    The columns are ``conv_id``, ``part``, ``n_messages``, ``n_quote_links``, the ``messages`` array
    (see ``link_replies``) and ``text``, where each message starts with a ``<|role|>`` line. A null
    role is rendered as ``unknown``. Conversations longer than ``part_chars`` are split into parts,
    so no task holds all of one. Links span parts, and a reply to an earlier part starts a branch.
    """
    ship_library(messages.sparkSession)

    @F.arrow_udf("array<int>")
    def reply_order(parents: pa.Array) -> pa.Array:
        return pa.array(
            [_depth_first_order(row) for row in parents.to_pylist()],
            pa.list_(pa.int32()),
        )

    def render_message(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit("unknown"))
        return F.concat(F.lit("<|"), role, F.lit("|>\n"), message["text"])

    by_turn = F.col("by_turn")
    first_number = by_turn[0]["number"]
    parents = F.transform(
        by_turn, lambda x: F.coalesce(x["reply_to"], F.lit(0)) - first_number
    )
    parts = _build_linked_parts(messages, part_chars).withColumn(
        "order", reply_order(parents)
    )
    return parts.select(
        "conv_id",
        "part",
        F.size(by_turn).cast("long").alias("n_messages"),
        F.size(F.filter(by_turn, lambda x: x["quotes_parent"]))
        .cast("long")
        .alias("n_quote_links"),
        F.transform("order", lambda index: by_turn[index]).alias("messages"),
    ).withColumn("text", F.array_join(F.transform("messages", render_message), "\n"))
